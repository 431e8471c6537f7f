"""Ready-made jobs over a folder of Parquet tables (``documents``, ``labels``, ``embeddings``).

Each job runs one operator over its whole table and returns digests of its result, which can be
compared between runs and systems without moving texts. Tokenizer files are looked for in the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.llm import (
    alignment,
    decontamination,
    license_scan,
    near_duplicates,
    packing,
    personal_data,
    ranked_search,
    repeated_passages,
    spot_signatures,
    token_store,
    toxicity,
    vector_links,
)
from cabmetrics.llm.byte_bpe import ByteBpe
from cabmetrics.sources.fs import scratch_dir


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of the ids of every document and of the text they decode to."""
    bpe = ByteBpe(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = documents(spark, root).select("doc_id", bpe.encode("text").alias("ids"))
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )


def spot_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    compared = spot_signatures.fingerprint_with_neighbours(documents(spark, root))
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
    )


def stored_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to a compressed token store and report what is read back."""
    path = scratch_dir(spark, "token-store")
    token_store.write_token_store(documents(spark, root), tokenizer_file("word_bpe_49k.json"), path)
    stored = token_store.read_token_store(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents, packed into training sequences of 2048 ids."""
    pieces = packing.pack_documents(documents(spark, root), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def toxicity_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of every document, and whether it is more likely toxic than not."""
    docs = documents(spark, root).select("doc_id", "text")
    model = toxicity.train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    graded = toxicity.with_severity(docs, model)
    return graded.select("doc_id", "severity", (F.col("severity") >= toxicity.TOXIC).alias("toxic"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices found in every document, one row per document and licence."""
    return license_scan.scan_licenses(documents(spark, root))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = documents(spark, root).select("doc_id", "text")
    found = personal_data.with_spans(docs, personal_data.train(docs))
    of = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
    base = F.filter("spans", lambda s: s["kind"] != "other")
    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS[:4]],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages that appeared earlier are removed."""
    kept = repeated_passages.remove_repeats(documents(spark, root))
    return kept.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles; the first one is kept."""
    groups = near_duplicates.near_duplicate_groups(documents(spark, root), words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of embeddings of one label; the first vector of a group is kept."""
    linked = vector_links.link_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document lies in ten-word passages of benchmark items, and of which ones."""
    found = decontamination.find_item_passages(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, hit: total + hit["end"] - hit["start"])
    in_order = F.array_join(F.array_sort(F.transform("item_ids", lambda item: item.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(in_order, 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.rank_documents(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer meet in every document."""
    return alignment.align_documents(
        documents(spark, root), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    )
