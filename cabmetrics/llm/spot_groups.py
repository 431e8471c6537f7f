"""Groups of documents whose spot signatures are alike, found without comparing all with all.

Documents with equal signature sets are one from here on. The others are partitioned by the length of their
sets, so that sets alike enough lie in the same class or in neighbouring ones, and only these are compared:

1. Every set's signatures are ordered from rare to common. Two sets that are alike enough share one of the
   first few of each, so only those few are listed.
2. Sets that meet in a list are compared in full by Jaccard similarity, in blocks of bounded size.

How common a signature is must be known only for the commonest, of which there are at most ``COMMON``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.components import connected_components
from cabmetrics.llm.meetings import arrange_meetings, meetings, roots
from cabmetrics.llm.near_duplicates import overlaps
from cabmetrics.llm.spot_signatures import signatures
from cabmetrics.llm.units import released
from cabmetrics.sources.fs import scratch_dir

# A signature is common if it makes up more than one in so many of all signatures.
COMMON = 50_000
BLOCK_ROWS = 512


def rare_first(spots: np.ndarray, common: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``spots`` in ascending order of how often they occur; ``common`` is sorted, all others are rarer."""
    if not len(common):
        return spots
    place = np.minimum(np.searchsorted(common, spots), len(common) - 1)
    return spots[np.lexsort((spots, np.where(common[place] == spots, counts[place], 0)))]


def _spots(packed: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(value, np.uint32) for value in packed.to_pylist()]


def similar_groups(
    docs: DataFrame, *, least: float = 0.8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_signatures`` and ``component_id``, the least id reachable over links.

    Documents are linked if the Jaccard similarity of their signature sets is ``least`` or more, which lies
    between 0 and 1. Null, empty and blank texts have no signatures and are linked with nothing. Rows without an
    id take no part; rows with the same id count as one document.
    """
    if not 0 < least < 1:
        raise ValueError("least must lie between 0 and 1")
    spark = docs.sparkSession

    def written(rows: DataFrame, label: str) -> DataFrame:
        path = scratch_dir(spark, label)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in released(batches):
            found = [signatures(text.as_py() or "").astype(np.uint32) for text in rows["text"]]
            packed = [spots.tobytes() for spots in found]
            yield pa.record_batch(
                [
                    rows["doc_id"],
                    pa.array([len(spots) for spots in found], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(p) for p in packed], pa.binary()),
                    pa.array(packed, pa.binary()),
                ],
                names=["doc_id", "n_signatures", "name", "spots"],
            )

    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    signed = written(source.mapInArrow(sign, "doc_id long, n_signatures long, name binary, spots binary"), "signed")
    taking_part = signed.where("n_signatures > 0 and doc_id is not null")
    firsts = taking_part.groupBy("name").agg(F.min(F.struct("doc_id", "n_signatures", "spots")).alias("first"))
    sets = written(firsts.select("name", "first.*"), "signature-sets")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in released(batches):
            spot, times = np.unique(np.concatenate([np.empty(0, np.uint32), *_spots(rows["spots"])]), return_counts=True)
            yield pa.record_batch([pa.array(spot.astype(np.int64)), pa.array(times)], names=["spot", "times"])

    total = sets.agg(F.sum("n_signatures")).first()[0] or 0
    counted = sets.select("spots").mapInArrow(count, "spot long, times long").groupBy("spot").agg(F.sum("times").alias("times"))
    often = sorted(tuple(row) for row in counted.where(F.col("times") > total / COMMON).collect())
    common = np.array([spot for spot, _ in often], np.uint32)
    counts = np.array([times for _, times in often], np.int64)

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in released(batches):
            # Two sets of which one lacks all of these share too few of the rest.
            needed = [rare_first(s, common, counts)[: len(s) - int(np.ceil(least * len(s) - 1e-9)) + 1] for s in _spots(rows["spots"])]
            held = np.repeat(np.arange(len(needed)), [len(s) for s in needed])
            spot = np.concatenate([np.empty(0, np.uint32), *needed]).astype(np.int64)
            yield pa.record_batch(
                [rows["doc_id"].take(pa.array(held)), rows["n_signatures"].take(pa.array(held)), pa.array(spot)],
                names=["doc_id", "n_signatures", "spot"],
            )

    length_class = F.floor(F.log("n_signatures") / -float(np.log(least)) * 0.999)
    listed = (
        sets.select("doc_id", "n_signatures", "spots")
        .mapInArrow(lists, "doc_id long, n_signatures long, spot long")
        .withColumn("class", length_class)
        .select("doc_id", F.explode(F.array(F.xxhash64("spot", "class"), F.xxhash64("spot", F.col("class") + 1))).alias("list"))
    )
    # Of lists that hold the same documents one is enough.
    kept = (
        listed.groupBy("list")
        .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("docs"), F.min("doc_id").alias("first"))
        .where("n > 1")
        .groupBy("n", "docs", "first")
        .agg(F.min("list").alias("list"))
        .select("list")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in meetings(batches):
            found, sizes = _spots(rows["spots"]), rows["n_signatures"].to_numpy()
            shared = overlaps(np.repeat(np.arange(len(found)), sizes), np.concatenate(found), len(found))
            near = shared >= least * (sizes[:, None] + sizes - shared) - 1e-9
            root = roots(len(found), *np.nonzero(near))
            moved = np.flatnonzero(root != np.arange(len(found)))
            ids = rows["doc_id"].to_numpy()
            yield pa.record_batch([pa.array(ids[moved]), pa.array(ids[root[moved]])], names=["a", "b"])

    met = listed.join(kept, "list").join(sets.select("doc_id", "n_signatures", "spots"), "doc_id")
    alike = arrange_meetings(met, "list", "doc_id", BLOCK_ROWS).mapInArrow(compare, "a long, b long")
    # Each id is linked to the first one with the same set; so rows of one id with different texts are one document too.
    equal = taking_part.select("name", F.col("doc_id").alias("a")).join(sets.select("name", F.col("doc_id").alias("b")), "name")
    connected = connected_components(written(alike.union(equal.select("a", "b").where("a <> b")), "links"))
    return signed.join(connected.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_signatures", F.coalesce("component_id", "doc_id").alias("component_id")
    )
