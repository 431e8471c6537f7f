"""Finding passages of evaluation items in training documents.

Items are cut into windows of consecutive words, and a document is searched for windows that occur
in it whole. The search is a prefix-filtered set join. A window is a set of shingles (three words
in a row), ordered by how rare they are in all documents. A document that holds the window holds
all its shingles, so joining on the rarest one finds every occurrence. Where it stands in the
window gives the one place where the window can lie; it must fit into the document there, and then
all its words are compared.

Item windows are sent to every task in parts of bounded size; documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.words import item_blocks, numbered_texts, split_words

SHINGLE = 3
# Bytes of item text searched for at a time; its windows take about twenty times as much memory.
BLOCK_BYTES = 4 << 20
# Occurrences compared at a time.
_CANDIDATES = 1 << 20

_NOT_NEGATIVE = np.iinfo(np.int64).max

_FOUND = "doc_id long, text string, n_words long, hits array<struct<start: long, end: long>>, item_ids array<long>"


class _Windows:
    """Distinct windows of a block of items, by length, with the items that hold each."""

    def __init__(self, block: pa.Table, length: int):
        texts = block["text"].combine_chunks()
        words, edges = split_words(texts) if len(texts) else (pa.array([], pa.binary()), np.zeros(1, np.int64))
        found = words.dictionary_encode()
        self.vocabulary = found.dictionary
        ids, owners = found.indices.to_numpy(), block["id"].to_numpy()
        counts = np.diff(edges)
        # (length, windows as rows of word numbers, items of each window, where each window's items begin)
        self.groups = []
        for n in np.unique(np.minimum(counts, length)).tolist():
            if not n:
                continue
            whole = (counts == n) if n < length else (counts >= n)
            starts = np.concatenate([np.arange(a, b - n + 1) for a, b in zip(edges[:-1][whole], edges[1:][whole])])
            items = np.repeat(owners[whole], counts[whole] - n + 1)
            windows, place = np.unique(ids[starts[:, None] + np.arange(n)], axis=0, return_inverse=True)
            held = np.unique(np.c_[place.ravel(), items], axis=0)
            self.groups.append((n, windows, held[:, 1], np.searchsorted(held[:, 0], np.arange(len(windows) + 1))))

    def keys(self, ids: np.ndarray, n: int) -> np.ndarray:
        """A number for every ``n`` consecutive words (-1 if one of them is in no item)."""
        places = max(len(ids) - n + 1, 0)
        key, known = np.zeros(places, np.int64), np.ones(places, bool)
        for i in range(n):
            part = ids[i : i + places]
            key = key * len(self.vocabulary) + part
            known &= part >= 0
        return np.where(known, key & _NOT_NEGATIVE, -1)

    def shingles(self) -> dict[int, np.ndarray]:
        """Distinct keys of the shingles in all windows, by shingle length."""
        keys = {}
        for n, windows, _, _ in self.groups:
            size = min(n, SHINGLE)
            keys.setdefault(size, []).append(self._of_windows(windows, size).ravel())
        return {size: np.unique(np.concatenate(found)) for size, found in keys.items()}

    def _of_windows(self, windows: np.ndarray, size: int) -> np.ndarray:
        return np.stack([self.keys(windows[:, i : i + size].ravel(), size)[::size] for i in range(windows.shape[1] - size + 1)], 1)

    def by_rarest(self, counts: dict[int, np.ndarray]) -> list[tuple]:
        """Windows in order of the key of their rarest shingle, given how often each occurs."""
        shingles, index = self.shingles(), []
        for n, windows, items, first_item in self.groups:
            size = min(n, SHINGLE)
            keys = self._of_windows(windows, size)
            rarest = np.argmin(counts[size][np.searchsorted(shingles[size], keys)], 1)
            key = keys[np.arange(len(keys)), rarest]
            order = np.argsort(key, kind="stable")
            index.append((n, size, windows, items, first_item, key[order], order, rarest))
        return index


def _places(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key is among the sorted ones; -1 if it isn't."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, at, -1)


def _count_shingles(docs: DataFrame, windows: _Windows) -> dict[int, np.ndarray]:
    """How often each shingle of the windows occurs in all documents."""
    shingles = windows.shingles()
    shared = docs.sparkSession.sparkContext.broadcast((windows, shingles))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, shingles = shared.value
        totals = {size: np.zeros(len(keys), np.int64) for size, keys in shingles.items()}
        for _, ids, _ in numbered_texts(batches, windows.vocabulary):
            for size, keys in shingles.items():
                key = windows.keys(ids, size)
                at = _places(keys, key[key >= 0])
                totals[size] += np.bincount(at[at >= 0], minlength=len(keys))
        for size, total in totals.items():
            seen = np.flatnonzero(total)
            columns = [np.full(len(seen), size), seen, total[seen]]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["size", "place", "n"])

    found = docs.mapInArrow(count, "size long, place long, n long").groupBy("size", "place").agg(F.sum("n").alias("n")).toArrow()
    size, place, n = (found[name].to_numpy() for name in ("size", "place", "n"))
    counts = {length: np.zeros(len(keys), np.int64) for length, keys in shingles.items()}
    for length, total in counts.items():
        total[place[size == length]] = n[size == length]
    return counts


def _occurrences(windows: _Windows, index: list[tuple], ids: np.ndarray, edges: np.ndarray) -> Iterator[tuple]:
    """(window length, first words, item lists) of all windows that occur in the texts."""
    for n, size, rows, items, first_item, keys, order, offset in index:
        key = windows.keys(ids, size)
        known = np.flatnonzero(key >= 0)
        first = np.searchsorted(keys, key[known])
        several = np.searchsorted(keys, key[known], "right") - first
        known, first, several = (a[several > 0] for a in (known, first, several))
        parts = np.cumsum(several) // _CANDIDATES
        for part in np.unique(parts).tolist():
            where, begin, many = (a[parts == part] for a in (known, first, several))
            before = np.cumsum(many) - many
            window = order[np.repeat(begin - before, many) + np.arange(many.sum())]
            place = np.repeat(where, many)
            start = place - offset[window]
            text = np.searchsorted(edges, place, "right") - 1
            fits = (start >= edges[text]) & (start + n <= edges[text + 1])
            window, start, text = window[fits], start[fits], text[fits]
            same = (ids[start[:, None] + np.arange(n)] == rows[window]).all(1)
            yield n, start[same], text[same], window[same], items, first_item


def _lists(counts: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), values)


def _search(windows: _Windows, index: list[tuple], rows: pa.RecordBatch, ids: np.ndarray, edges: np.ndarray, keep_text: bool):
    """The rows with the hits of this block joined to those they already have."""
    doc_id, text, _, hits, item_ids = rows.columns
    change = np.zeros(len(ids) + 1, np.int64)
    owners = [np.zeros((0, 2), np.int64)]
    earlier = hits.flatten()
    if len(earlier):
        owner = np.repeat(np.arange(len(rows)), hits.value_lengths().to_numpy(zero_copy_only=False))
        np.add.at(change, edges[owner] + earlier.field("start").to_numpy(), 1)
        np.add.at(change, edges[owner] + earlier.field("end").to_numpy(), -1)
        owner = np.repeat(np.arange(len(rows)), item_ids.value_lengths().to_numpy(zero_copy_only=False))
        owners.append(np.c_[owner, item_ids.flatten().to_numpy()])
    for n, start, at, window, items, first_item in _occurrences(windows, index, ids, edges):
        np.add.at(change, start, 1)
        np.add.at(change, start + n, -1)
        pairs = np.unique(np.c_[at, window], axis=0)
        many = np.diff(first_item)[pairs[:, 1]]
        before = np.cumsum(many) - many
        held = items[np.repeat(first_item[pairs[:, 1]] - before, many) + np.arange(many.sum())]
        owners.append(np.unique(np.c_[np.repeat(pairs[:, 0], many), held], axis=0))
    # Hits that meet are joined, but not over the end of a text.
    hit = np.cumsum(change[:-1]) > 0
    filled = np.diff(edges) > 0
    begins, ends = hit.copy(), hit.copy()
    begins[1:] &= ~hit[:-1]
    ends[:-1] &= ~hit[1:]
    first, last = edges[:-1][filled], edges[1:][filled] - 1
    begins[first], ends[last] = hit[first], hit[last]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    at = np.searchsorted(edges, begins, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array(begins - edges[at]), pa.array(ends - edges[at])], names=["start", "end"])
    found = np.unique(np.concatenate(owners), axis=0)
    columns = [
        doc_id,
        text if keep_text else pa.nulls(len(rows), pa.string()),
        pa.array(np.diff(edges)),
        _lists(np.bincount(at, minlength=len(rows)), spans),
        _lists(np.bincount(found[:, 0], minlength=len(rows)), pa.array(found[:, 1])),
    ]
    return pa.record_batch(columns, names=rows.schema.names)


def find_item_passages(
    docs: DataFrame,
    items: DataFrame,
    *,
    words: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Where documents hold ``words`` consecutive words of an item, or a shorter item whole.

    Returns a row per document: ``doc_id``, ``n_words``, ``hits`` (the ranges of words that lie in any such
    window, joined where they meet) and ``item_ids``, the items found, in ascending order. Case A-Z and
    everything between words are ignored. Null and empty texts have no words; items without an id or
    without words are found nowhere; items that share an id count as one.
    """
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(text_column).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start: long, end: long>>").alias("hits"),
        F.array().cast("array<long>").alias("item_ids"),
    )
    plain = rows.select("doc_id", "text")
    blocks = item_blocks(items, item_id_column, item_text_column, block_bytes)
    for i, block in enumerate(blocks):
        windows = _Windows(block.toArrow(), words)
        index = windows.by_rarest(_count_shingles(plain, windows))
        shared = docs.sparkSession.sparkContext.broadcast((windows, index))
        more = i + 1 < len(blocks)

        def search(batches: Iterator[pa.RecordBatch], shared=shared, more=more) -> Iterator[pa.RecordBatch]:
            windows, index = shared.value
            for part, ids, edges in numbered_texts(batches, windows.vocabulary):
                yield _search(windows, index, part, ids, edges, keep_text=more)

        rows = rows.mapInArrow(search, _FOUND)
        if more:
            rows = rows.checkpoint()
    return rows.drop("text")
