"""Prepares a document corpus for training, one written stage after the other.

Every stage takes (spark, docs, root) and returns the documents it keeps with their columns; the last
one returns training sequences. ``root`` is the folder of the tables, of which the toxicity stage
reads ``labels`` to fit its model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.llm import near_duplicates, packing, personal_data, repeated_passages, toxicity
from cabmetrics.llm.jobs import tokenizer_file
from cabmetrics.sources.fs import scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents whose expected severity says that they are toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    severity = _new_name(docs)
    graded = toxicity.with_severity(docs, model, to=severity)
    return graded.where(F.col(severity) < toxicity.TOXIC).drop(severity)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one of repeated rows.

    Rows are repeated if they share id and text; the one whose other values come first as JSON stays.
    """
    groups = near_duplicates.near_duplicate_groups(docs)
    path = scratch_dir(spark, "dropped-documents")
    groups.where("doc_id <> component_id").select("doc_id").write.parquet(path)
    kept = docs.join(spark.read.parquet(path), "doc_id", "left_anti")
    # Few ids occur twice, so only their texts are grouped.
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    others = F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")])
    once = kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id", "text").agg(F.min_by(others, F.to_json(others)).alias("least"))
    return (
        kept.join(repeated, "doc_id", "left_anti")
        .select(*docs.columns)
        .unionByName(once.select("doc_id", "text", "least.*"))
    )


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove passages that appeared before; a character cut in part goes as a whole.

    Documents of which nothing is left are dropped; those without text before stay.
    """
    had_text = _new_name(docs)
    marked = docs.withColumn(had_text, F.coalesce(F.col("text") != "", F.lit(False)))
    cut = _counted(repeated_passages.replace_texts(marked))
    return cut.where((F.col("text") != "") | ~F.col(had_text)).drop(had_text)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put the kind of personal data in its place."""
    return _counted(personal_data.redacted(docs, personal_data.train(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 ids."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


def _new_name(docs: DataFrame) -> str:
    """A name for a column that the documents don't have."""
    return "_" + max(docs.columns, key=len)


def _counted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result to the shared folder."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_dir(spark, f"stage-{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
