"""Removal of passages that repeat earlier text, within and across documents.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts earlier: in a document
with a smaller id, or earlier in the same one. Strings never span two documents, and all are
judged on the text as given.

Equal strings are found by refining buckets. Each offset starts in the bucket of its byte, and
the bucket of 2L bytes is named by the buckets of L bytes at the offset and L bytes later, with
the new names used for the next step, up to ``LENGTH`` bytes. Names are 64-bit
hashes, so they hold across documents without a shuffle. Three steps keep the shuffled data
far below one row per offset:

1. Every string belongs to the least bucket of ``GRAM`` bytes in it, its anchor, so strings
   next to each other mostly share one anchor and form a run. Runs are compared first, by
   anchor and content. Each worker settles repeats within its own rows before the
   shuffle, so a passage that a third of all documents share gives one row per
   worker batch, not one per document.
2. The first of equal runs is settled too if no other run has its anchor. Else it may repeat an
   earlier one in part: the text of such runs is sent to the task of their anchor, which takes
   them apart into strings. An anchor with very many runs is dealt to several tasks, whose
   first strings are then compared with one another.
3. Strings that start earlier elsewhere, and runs, are merged into spans and cut from the text.

Null texts count as empty, and rows without an id are returned whole. A repeated row (same id and
text) is the same document and keeps the same text. Different texts with one id are documents of
their own, in the order of their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmetrics.llm.units import released
from cabmetrics.sources.fs import scratch_dir

LENGTH = 100
GRAM = 16
# Bytes of text hashed together (the arrays then fit a core's cache), and rows settled together.
_BYTES, _ROWS = 1 << 18, 1 << 18
# Runs of one anchor that a task takes apart at a time.
_CROWD = 1 << 13

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_BYTE_NAMES = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64)
# Bits for an offset in the bytes hashed together, of which there are fewer than 2 * _BYTES + LENGTH.
_PLACE_BITS = np.uint64(24)
# What tells documents apart.
_KEY = ["doc_id", "text_hash"]


def _refined(names: np.ndarray, later: int) -> np.ndarray:
    """Names of the buckets given by the names at each offset and ``later`` bytes on."""
    mixed = names[:-later] * _A
    mixed ^= mixed >> np.uint64(32)
    mixed += names[later:]
    mixed *= _B
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _string_names(half: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Names of the ``LENGTH``-byte strings at some offsets, from the names of 64 bytes."""
    mixed = (half[at] * _B) ^ half[at + LENGTH - 64]
    mixed *= _A
    return mixed ^ mixed >> np.uint64(31)


def _buckets(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the buckets of ``GRAM`` and of 64 bytes at each offset."""
    names, length, grams = _BYTE_NAMES[data], 1, None
    while length < 64:
        names = _refined(names, length)
        length *= 2
        if length == GRAM:
            grams = names
    return grams, names


def _runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: anchor and content names, first and last offset.

    ``data`` holds texts one after the other, of which ``ends`` are the end offsets.
    """
    grams, halves = _buckets(data)
    reach = LENGTH - GRAM + 1
    least = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while width * 2 <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (reach - width)], least[reach - width :])
    valid = np.ones(len(data) - LENGTH + 1, bool)
    for end in ends[:-1]:
        valid[max(0, end - LENGTH + 1) : end] = False
    at = np.flatnonzero(valid)
    anchor = (least[at] & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    new = np.flatnonzero(np.r_[True, (np.diff(anchor) != 0) | (np.diff(at) != 1)][: len(at)])
    first, last = at[new], at[np.r_[new[1:], len(at)] - 1] if len(new) else at[:0]
    place = anchor[new]
    content = _string_names(halves, first) * _A + _string_names(halves, last)
    content ^= (place - first).astype(np.uint64) << np.uint64(8) ^ (last - first).astype(np.uint64)
    return grams[place], content * _B, first, last


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Long enough texts put together: bytes, end offsets, ids, text hashes and offsets in the text.

    Longer texts come in slices, which overlap so that each string lies in exactly one.
    """
    held, keys, size = [], [], 0
    for rows in released(batches):
        for *key, text in zip(rows["doc_id"].to_pylist(), rows["text_hash"].to_pylist(), rows["text"]):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            for at in range(0, len(data) - LENGTH + 1, _BYTES):
                held.append(data[at : at + _BYTES + LENGTH - 1])
                keys.append((*key, at))
                size += len(held[-1])
                if size >= _BYTES:
                    yield np.concatenate(held), np.cumsum([len(h) for h in held]), *np.array(keys, np.int64).T
                    held, keys, size = [], [], 0
    if held:
        yield np.concatenate(held), np.cumsum([len(h) for h in held]), *np.array(keys, np.int64).T


_FOUND = "bucket long, content long, doc_id long, text_hash long, start int, stop int, repeated boolean"


def _settled(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Rows of (bucket, content, doc_id, text_hash, start, stop), marked if equal ones lie earlier here."""
    found = [np.concatenate(column) for column in zip(*parts)]
    order = np.lexsort(found[4::-1])
    bucket, content, doc_id, text_hash, start, stop = (column[order] for column in found)
    new = np.r_[True, (bucket[1:] != bucket[:-1]) | (content[1:] != content[:-1])]
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    # Rows at the place of the first one come from a repeated row, not from earlier text.
    repeated = (doc_id != doc_id[first]) | (text_hash != text_hash[first]) | (start != start[first])
    # Settled rows only pass through the shuffle: merge touching ones and spread them by document.
    done = np.flatnonzero(repeated)
    done = done[np.lexsort((start[done], text_hash[done], doc_id[done]))]
    d, h, a, b = doc_id[done], text_hash[done], start[done], stop[done]
    new = np.flatnonzero(np.r_[True, (d[1:] != d[:-1]) | (h[1:] != h[:-1]) | (a[1:] > b[:-1])][: len(d)])
    d, h, a, b = d[new], h[new], a[new], np.maximum.reduceat(b, new) if len(new) else b
    spread = d.astype(np.uint64) * _A + a.astype(np.uint64)
    open_ = ~repeated
    columns = [
        np.r_[bucket[open_], spread].astype(np.uint64).view(np.int64),
        np.r_[content[open_], spread].astype(np.uint64).view(np.int64),
        np.r_[doc_id[open_], d],
        np.r_[text_hash[open_], h],
        np.r_[start[open_], a].astype(np.int32),
        np.r_[stop[open_], b].astype(np.int32),
        np.r_[np.zeros(open_.sum(), bool), np.ones(len(d), bool)],
    ]
    return pa.record_batch([pa.array(c) for c in columns], names=[f.split()[0] for f in _FOUND.split(", ")])


def _in_rows(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= _ROWS:
            yield _settled(held)
            held, size = [], 0
    if size:
        yield _settled(held)


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def parts():
        for data, ends, ids, hashes, starts in _batches(batches):
            bucket, content, first, last = _runs(data, ends)
            doc = np.searchsorted(ends, first, "right")
            offset = np.r_[0, ends][doc] - starts[doc]
            yield bucket, content, ids[doc], hashes[doc], first - offset, last - offset + LENGTH

    return _in_rows(parts())


_TAKEN = "task long, whole boolean, doc_id long, text_hash long, start int, text binary"


def _take_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each run listed beside a document."""
    for rows in released(batches):
        taken = [
            (run["task"], run["whole"], doc_id, text_hash, run["start"], text[run["start"] : run["stop"]])
            for doc_id, text_hash, text, runs in zip(*(rows[c].to_pylist() for c in (*_KEY, "text", "runs")))
            for run in runs
        ]
        kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        columns = list(zip(*taken)) or [[]] * len(kinds)
        names = [f.split()[0] for f in _TAKEN.split(", ")]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the strings of the runs of each task; first strings only go on if others may match."""

    def compared(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        texts = [np.frombuffer(t.as_buffer(), np.uint8) for t in rows["text"]]
        size = np.array([len(t) for t in texts])
        _, halves = _buckets(np.concatenate(texts))
        count = size - LENGTH + 1
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        run = np.repeat(np.arange(len(texts)), count)
        name = _string_names(halves, within + (np.cumsum(size) - size)[run])
        start = within + rows["start"].to_numpy()[run]
        doc_id, text_hash = (rows[c].to_numpy()[run] for c in _KEY)
        found = _settled([(name, name, doc_id, text_hash, start, start + LENGTH)])
        return found if not rows["whole"][0].as_py() else found.filter(found["repeated"])

    held, size = [], 0
    for rows in released(batches):
        if not rows.num_rows:
            continue
        task = rows["task"].to_numpy()
        edges = np.r_[0, np.flatnonzero(task[1:] != task[:-1]) + 1, len(task)].tolist()
        for start, stop in zip(edges, edges[1:]):
            part = rows.slice(start, stop - start)
            new = not held or held[-1]["task"][0] != part["task"][0]
            if held and new and (size >= _CROWD or held[-1]["whole"][0] != part["whole"][0]):
                yield compared(held)
                held, size = [], 0
            held.append(part)
            size += part.num_rows
    if held:
        yield compared(held)


def _repeats(found: DataFrame) -> DataFrame:
    """Rows with an equal one earlier, and those whose bucket holds different contents.

    The latter are given the task that takes them apart, and whether it sees the whole bucket.
    """
    same = Window.partitionBy("bucket", "content")
    bucket = Window.partitionBy("bucket")
    place = F.struct(*_KEY, "start")
    parts = F.ceil(F.count(F.lit(1)).over(bucket) / _CROWD)
    return (
        found.withColumn("repeated", F.col("repeated") | (F.min(place).over(same) < place))
        .withColumn("mixed", F.min("content").over(bucket) != F.max("content").over(bucket))
        .withColumn("parts", parts)
        .where(F.col("repeated") | F.col("mixed"))
        .withColumn("task", F.xxhash64("bucket", F.pmod(F.xxhash64(*_KEY), F.col("parts"))))
        .select(*_KEY, "start", "stop", "repeated", "task", (F.col("parts") == 1).alias("whole"))
    )


def _spans(found: DataFrame) -> DataFrame:
    return found.groupBy(*_KEY).agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))


def cut(text: bytes, starts: list[int], stops: list[int]) -> tuple[bytes, int]:
    """The bytes outside the given spans, and the number of spans that do not touch."""
    parts, done, count = [], 0, 0
    reach = -1
    for start, stop in sorted(zip(starts, stops)):
        if start > reach:
            count += 1
            parts.append(text[done:start])
        done = reach = max(reach, stop)
    return b"".join(parts) + text[done:], count


def _cut_all(docs: DataFrame, kept_type: str = "binary") -> DataFrame:
    """Add ``kept`` (what remains) and ``n_spans`` to the columns ``doc_id``, ``text`` (bytes)
    and, if there is one, ``row``.

    As a string, what remains lacks characters that were cut in part.
    """
    spark = docs.sparkSession
    known = docs.where(F.col("doc_id").isNotNull()).withColumn("text_hash", F.xxhash64("text"))
    texts = known.select(*_KEY, "text")
    path = scratch_dir(spark, "repeated-runs")
    _repeats(texts.mapInArrow(_find_runs, _FOUND)).write.parquet(path)
    runs = spark.read.parquet(path)

    mixed = runs.where(~F.col("repeated")).groupBy(*_KEY).agg(
        F.collect_list(F.struct("task", "whole", "start", "stop")).alias("runs")
    )
    taken = texts.join(mixed, _KEY).mapInArrow(_take_runs, _TAKEN)
    strings = taken.repartition("task").sortWithinPartitions("whole", "task").mapInArrow(_take_apart, _FOUND)
    spans = _spans(runs.where("repeated").unionByName(_repeats(strings).where("repeated")))

    @F.arrow_udf(f"struct<kept:{kept_type},n_spans:long>")
    def cut_all(text: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        rows = [
            cut(t.as_py(), a.as_py() or [], b.as_py() or []) for t, a, b in zip(text, starts, stops)
        ]
        if kept_type == "string":
            kept = pa.array([r[0].decode(errors="ignore") for r in rows], pa.string())
        else:
            kept = pa.array([r[0] for r in rows], pa.binary())
        return pa.StructArray.from_arrays([kept, pa.array([r[1] for r in rows], pa.int64())], names=["kept", "n_spans"])

    # Otherwise every later use of its columns would call the function, and start a worker, again.
    once = cut_all.asNondeterministic()
    done = known.join(spans, _KEY, "left").withColumn("cut", once("text", "starts", "stops"))
    unknown = docs.where(F.col("doc_id").isNull())
    return done.select(*docs.columns, "cut.kept", "cut.n_spans").unionByName(
        unknown.withColumn("kept", F.col("text").cast(kept_type)).withColumn("n_spans", F.lit(0).cast("long"))
    )


def _bytes(text_column: str) -> Column:
    return F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text")


def remove_repeats(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` (remaining bytes) and ``n_spans`` of every document."""
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), _bytes(text_column))
    return _cut_all(source).select("doc_id", F.length("text").cast("long").alias("n_bytes"), "kept", "n_spans")


def replace_texts(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with repeats removed from the text column; texts without repeats stay as they are.

    What is left of a character that was cut in part is dropped.
    """
    source = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), _bytes(text_column), F.struct(*docs.columns).alias("row")
    )
    text = F.when(F.col("n_spans") == 0, F.col("row")[text_column]).otherwise(F.col("kept"))
    done = _cut_all(source, "string").withColumn("text", text)
    return done.select(
        *[F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns]
    )
