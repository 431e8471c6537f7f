"""Near-duplicate documents by word shingles, exact to the last link.

Two documents are linked if the Jaccard similarity of their shingle sets reaches a threshold.

1. Each set keeps a bottom-k sketch: its ``SKETCH`` least values under one hash function.
   Documents with equal sets are one from here on.
2. Inverted lists of the ``LISTED`` least values bring documents of similar size together. In
   each list the overlaps of the sketches, taken over the sketch of the union, estimate the
   similarity. Pairs estimated far below the threshold are dropped, and the others put
   documents into clusters. At a similarity of 0.85 a pair shares no listed value with
   a chance of 0.15 ** 8, and an estimate strays by five standard deviations with one of a millionth.
3. Within a cluster every pair is compared on the full sets, in blocks of bounded size.

A set without shingles (null, empty or blank text) is linked with nothing. Rows without an id
take no part. Words are lower-cased in the ASCII range and end at ASCII white space.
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
from cabmetrics.llm.units import Memory, released
from cabmetrics.sources.fs import scratch_dir

SKETCH = 64
LISTED = 8
BLOCK_ROWS = 1024

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _words_memory() -> Memory:
    return Memory(xxhash.xxh3_64_intdigest, 200_000)


def shingle_set(text: bytes, words: int, memory: Memory) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles; a shorter text is one shingle."""
    found = np.array([memory[w] for w in text.lower().split()], np.uint64)
    if not len(found):
        return found
    width = min(words, len(found))
    hashed = np.full(len(found) - width + 1, width, np.uint64)
    for i in range(width):
        hashed = (hashed ^ found[i : i + len(hashed)]) * _MIX
        hashed ^= hashed >> np.uint64(29)
    return np.unique(hashed * _MIX)


def overlaps(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """How many values each two of ``n`` rows share; ``values[i]`` belongs to ``rows[i]``."""
    order = np.argsort(values, kind="stable")
    rows, values = rows[order], values[order]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    held_by = np.diff(np.r_[first, len(values)])
    column, held_by = np.repeat(np.arange(len(first)), held_by), np.repeat(held_by, held_by)
    shared = np.zeros((n, n), np.float32)
    # Widely held values: products of incidence matrices, some columns at a time.
    wide = held_by > max(8, n // 32)
    wide_rows, wide_columns = rows[wide], np.unique(column[wide], return_inverse=True)[1]
    for start in range(0, int(wide_columns.max(initial=-1)) + 1, 4096):
        part = (wide_columns >= start) & (wide_columns < start + 4096)
        held = np.zeros((n, 4096), np.float32)
        held[wide_rows[part], wide_columns[part] - start] = 1
        shared += held @ held.T
    # Others: rows that follow one another in a value's list, one distance after the other.
    keep = ~wide & (held_by > 1)
    rows, column, distance = rows[keep], column[keep], 1
    flat = shared.reshape(-1)
    while distance < len(rows) and (same := column[distance:] == column[:-distance]).any():
        a, b = rows[:-distance][same], rows[distance:][same]
        pair, times = np.unique(np.r_[a * n + b, b * n + a], return_counts=True)
        flat[pair] += times
        distance += 1
    return shared


def _estimated(sketches: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Similarity of each two sets, from the part of both sketches that both cover."""
    n = len(sketches)
    lengths = np.array([len(s) for s in sketches])
    shared = overlaps(np.repeat(np.arange(n), lengths), np.concatenate(sketches), n)
    # A sketch covers the values up to its last one, or all if it holds the whole set.
    reach = np.where(sizes <= SKETCH, 1 << 32, np.array([int(s[-1]) for s in sketches], np.int64))
    below = np.stack([np.searchsorted(s, reach, "right") for s in sketches])
    return shared / np.maximum(below + below.T - shared, 1)


_LINKS = "a long, b long"


def spanning_links(ids: np.ndarray, near: np.ndarray, blocks: np.ndarray) -> pa.RecordBatch | None:
    """Links from rows to the first one they are connected to, enough to connect all that ``near`` does.

    The rows of a block also meet on their own. So where two blocks meet, what is connected within
    one of them counts as one row, and the links of a large group grow with its rows, not with the
    meetings that they take part in.
    """
    left, right = np.nonzero(np.triu(near, 1))
    across = blocks[left] != blocks[right]
    if (blocks != blocks[0]).any():
        within = roots(len(ids), left[~across], right[~across])
        left, right = within[left[across]], within[right[across]]
    if not len(left):
        return None
    root = roots(len(ids), left, right)
    moved = np.flatnonzero(root != np.arange(len(ids)))
    return pa.record_batch([pa.array(ids[moved]), pa.array(ids[root[moved]])], names=["a", "b"])


def near_duplicate_groups(
    docs: DataFrame,
    *,
    words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the least id reachable over links.

    Documents are linked if ``100 * shared >= percent * union`` holds for their sets of
    ``words``-word shingles.
    """
    spark = docs.sparkSession
    likeness = percent / 100
    doubtful = likeness - 5 * (likeness * (1 - likeness) / SKETCH) ** 0.5
    source = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"),
    )

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _words_memory()
        for rows in released(batches):
            found = [shingle_set(t.as_py(), words, memory) for t in rows["text"]]
            names = np.array([list(divmod(xxhash.xxh3_128_intdigest(s.tobytes()), 1 << 64)) for s in found], np.uint64)
            least = [np.unique((np.partition(s, SKETCH - 1)[:SKETCH] if len(s) > SKETCH else s) >> np.uint64(32)) for s in found]
            yield pa.record_batch(
                [
                    rows["doc_id"],
                    pa.array([len(s) for s in found], pa.int64()),
                    pa.array(names.reshape(-1, 2)[:, 0].view(np.int64)),
                    pa.array(names.reshape(-1, 2)[:, 1].copy().view(np.int64)),
                    pa.array([s.astype(np.uint32).tobytes() for s in least], pa.binary()),
                    pa.array([s[:LISTED].astype(np.int64) for s in least], pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "name1", "name2", "sketch", "listed"],
            )

    path = scratch_dir(spark, "sketches")
    schema = "doc_id long, n_shingles long, name1 long, name2 long, sketch binary, listed array<long>"
    source.mapInArrow(sketch, schema).write.parquet(path)
    sketches = spark.read.parquet(path)
    taking_part = sketches.where("n_shingles > 0 and doc_id is not null")
    leaders = taking_part.groupBy("name1", "name2").agg(
        F.min(F.struct("doc_id", "n_shingles", "sketch", "listed")).alias("leader")
    )
    path = scratch_dir(spark, "distinct-sets")
    leaders.select("name1", "name2", "leader.*").write.parquet(path)
    leaders = spark.read.parquet(path)

    # Sets that may be linked lie in the same size class or in neighbouring ones.
    size_class = F.floor(F.log("n_shingles") / -float(np.log(likeness)) * 0.999)
    near_sizes = F.array(
        F.xxhash64("value", "size_class"), F.xxhash64("value", F.col("size_class") + 1)
    )
    lists = leaders.select(
        "doc_id", size_class.alias("size_class"), F.explode("listed").alias("value")
    ).select("doc_id", F.explode(near_sizes).alias("list"))
    # Near duplicates share many lists; of lists with the same documents one is enough.
    shared = (
        lists.groupBy("list")
        .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("docs"), F.min("doc_id").alias("first"))
        .where("n > 1")
        .groupBy("n", "docs", "first")
        .agg(F.min("list").alias("list"))
        .select("list")
    )
    listed = lists.join(shared, "list").join(leaders.select("doc_id", "n_shingles", "sketch"), "doc_id")

    def cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in meetings(batches):
            found = [np.frombuffer(s.as_py(), np.uint32) for s in rows["sketch"]]
            near = _estimated(found, rows["n_shingles"].to_numpy()) >= doubtful
            links = spanning_links(rows["doc_id"].to_numpy(), near, rows["block"].to_numpy())
            if links:
                yield links

    # Links are read several times, and comparing sets costs far more than storing what it finds.
    path = scratch_dir(spark, "candidate-links")
    arrange_meetings(listed, "list", "doc_id", BLOCK_ROWS).mapInArrow(cluster, _LINKS).write.parquet(path)
    clusters = connected_components(spark.read.parquet(path))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = _words_memory()
        for rows in released(batches):
            found = [shingle_set(t.as_py(), words, memory).tobytes() for t in rows["text"]]
            yield pa.record_batch(
                [rows["doc_id"], rows["cluster"], pa.array(found, pa.binary())], names=["doc_id", "cluster", "shingles"]
            )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in meetings(batches):
            found = [np.frombuffer(s.as_py(), np.uint64) for s in rows["shingles"]]
            sizes = np.array([len(s) for s in found])
            both = overlaps(np.repeat(np.arange(len(found)), sizes), np.concatenate(found), len(found))
            near = 100 * both.astype(np.int64) >= percent * (sizes[:, None] + sizes - both.astype(np.int64))
            links = spanning_links(rows["doc_id"].to_numpy(), near, rows["block"].to_numpy())
            if links:
                yield links

    members = source.join(clusters.toDF("doc_id", "cluster"), "doc_id").select("doc_id", "cluster", "text")
    path = scratch_dir(spark, "clustered-sets")
    members.mapInArrow(sets, "doc_id long, cluster long, shingles binary").write.parquet(path)
    full = spark.read.parquet(path)
    path = scratch_dir(spark, "near-links")
    arrange_meetings(full, "cluster", "doc_id", BLOCK_ROWS).mapInArrow(verify, _LINKS).write.parquet(path)
    connected = connected_components(spark.read.parquet(path))

    named = leaders.select("name1", "name2", F.col("doc_id").alias("node")).join(connected, "node", "left").select(
        "name1", "name2", F.coalesce("component_id", "node").alias("component_id")
    )
    grouped = taking_part.join(named, ["name1", "name2"]).select("doc_id", "n_shingles", "component_id")
    alone = sketches.where("n_shingles = 0 or doc_id is null").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
    )
    return grouped.unionByName(alone)
