"""Ranked lexical search of a document collection for the best documents of many items.

Scores are sums over an item's terms of the term's weight in the collection times its impact in
the document, all in whole numbers. They come from dense matrix products: items are taken in
tiles, whose terms form a compact vocabulary, and multiplied with the impacts of a tile of
documents. Matrix products run in doubles, which are exact up to 2**53; the terms of a tile are
therefore cut so that no partial sum exceeds that, and partial sums are added as integers.

Every worker keeps the best documents of each item it has seen, ties by ascending id, so only
those leave it. Items are sent to every task in parts of bounded size; documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabmetrics.llm.words import item_blocks, numbered_texts, split_words

# Bytes of item text searched for at a time.
BLOCK_BYTES = 1 << 20
ITEM_TILE = 64
# Cells of a dense tile of impacts, one column per document.
_CELLS = 1 << 21

_IMPACT = 1_000_000_000
_MOST_IMPACT = _IMPACT // 1000
_EXACT = 1 << 53
_SCHEMA = "item_id long, doc_id long, score long"


@dataclass
class _Items:
    """A block of items: their distinct ids, the vocabulary, and the (item, term) pairs in order."""

    ids: np.ndarray
    vocabulary: pa.Array
    pairs: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> _Items:
        texts = block["text"].combine_chunks()
        words, edges = split_words(texts) if len(texts) else (pa.array([], pa.binary()), np.zeros(1, np.int64))
        found = words.dictionary_encode()
        ids, item = np.unique(block["id"].to_numpy(), return_inverse=True)
        pairs = np.unique(np.c_[np.repeat(item, np.diff(edges)), found.indices.to_numpy()], axis=0)
        return cls(ids, found.dictionary, pairs)

    def tiles(self, weights: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Per tile of items and part of its terms: the first item, the terms, and the matrix of weights."""
        most = max(int(weights.max(initial=0)), 1) * _MOST_IMPACT
        tiles = []
        for first in range(0, len(self.ids), ITEM_TILE):
            item, term = self.pairs[slice(*np.searchsorted(self.pairs[:, 0], [first, first + ITEM_TILE]))].T
            terms, column = np.unique(term, return_inverse=True)
            matrix = np.zeros((min(ITEM_TILE, len(self.ids) - first), len(terms)))
            matrix[item - first, column] = weights[term]
            part = _EXACT // most
            tiles += [(first, terms[a : a + part], matrix[:, a : a + part]) for a in range(0, len(terms), part)]
        return tiles


@dataclass
class _Collection:
    """What scores need to know about all documents."""

    documents: int
    terms: int
    weights: np.ndarray

    def impacts(self, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Impact of terms that occur ``count`` times in documents of ``length`` terms."""
        if int(length.max(initial=0)) * 50 * self.documents >= 1 << 63:
            length = length.astype(object)
        longer = (100 - 50 + (50 * length * self.documents) // max(self.terms, 1)).astype(np.int64)
        return (_IMPACT * count) // (1000 * count + 20 * longer)


def _term_counts(ids: np.ndarray, edges: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, occurrences) of the known terms of each text, in order."""
    text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    known = ids >= 0
    pair, count = np.unique(text[known] * vocabulary + ids[known], return_counts=True)
    return pair // max(vocabulary, 1), pair % max(vocabulary, 1), count


def _survey(docs: DataFrame, items: _Items) -> _Collection:
    """Count documents, their terms, and the documents that hold each item term."""
    shared = docs.sparkSession.sparkContext.broadcast(items.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        held = np.zeros(len(vocabulary) + 2, np.int64)
        for _, ids, edges in numbered_texts(batches, vocabulary):
            held[:-2] += np.bincount(_term_counts(ids, edges, len(vocabulary))[1], minlength=len(vocabulary))
            held[-2:] += np.count_nonzero(np.diff(edges)), len(ids)
        place = np.flatnonzero(held)
        yield pa.record_batch([pa.array(place), pa.array(held[place])], names=["place", "n"])

    found = docs.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    held = np.zeros(len(items.vocabulary) + 2, np.int64)
    held[found["place"].to_numpy()] = found["n"].to_numpy()
    documents, terms = held[-2:].tolist()
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held[:-2].tolist()]
    return _Collection(documents, terms, np.array(weights, np.int64))


class _Best:
    """The best documents of each item so far: highest score first, ties by ascending document id."""

    def __init__(self, items: int, k: int):
        self._k, self._least = k, np.ones(items, np.int64)
        self._kept = np.zeros((0, 3), np.int64)
        self._new: list[np.ndarray] = []

    def offer(self, first_item: int, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        item, doc = np.nonzero(scores >= self._least[first_item : first_item + len(scores), None])
        self._new.append(np.c_[item + first_item, scores[item, doc], doc_ids[doc]])
        if sum(map(len, self._new)) > max(len(self._kept), 1 << 16):
            self.settle()

    def settle(self) -> np.ndarray:
        rows = np.concatenate([self._kept, *self._new])
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        rank = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self._kept, self._new = rows[rank < self._k], []
        # A document that ties with the last one kept may still come before it.
        last = rows[rank == self._k - 1]
        self._least[last[:, 0]] = last[:, 1]
        return self._kept


def _search(docs: DataFrame, items: _Items, collection: _Collection, k: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((items, collection))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, collection = shared.value
        tiles = items.tiles(collection.weights)
        best = _Best(len(items.ids), k)
        for rows, ids, edges in numbered_texts(batches, items.vocabulary):
            doc_ids, length = rows[0].to_numpy(), np.diff(edges)
            text, term, count = _term_counts(ids, edges, len(items.vocabulary))
            impact = collection.impacts(count, length[text])
            width = max(1, _CELLS // max(1, len(items.vocabulary)))
            for a in range(0, len(rows), width):
                b = min(a + width, len(rows))
                here = slice(*np.searchsorted(text, [a, b]))
                impacts = np.zeros((len(items.vocabulary), b - a))
                impacts[term[here], text[here] - a] = impact[here]
                scores, at = np.zeros((0, b - a), np.int64), 0
                for first, terms, weights in tiles:
                    part = (weights @ impacts[terms]).astype(np.int64)
                    if first == at and len(scores):
                        scores += part
                        continue
                    if len(scores):
                        best.offer(at, scores, doc_ids[a:b])
                    scores, at = part, first
                best.offer(at, scores, doc_ids[a:b])
        item, score, doc_id = best.settle().T
        yield pa.record_batch([pa.array(items.ids[item]), pa.array(doc_id), pa.array(score)], names=["item_id", "doc_id", "score"])

    return docs.mapInArrow(search, _SCHEMA)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    *,
    k: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The ``k`` best documents of each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    A term's weight falls with the number of documents that hold it; its impact rises with its
    occurrences in the document and falls with the document's length. Only scores above 0 count, and
    equal scores rank by ascending document id. Null and empty texts have no terms, documents
    without an id are left out of the ranking, and so are items without an id. Items that share
    an id count as one with the terms of all.
    """
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    found = docs.sparkSession.createDataFrame([], _SCHEMA)
    for block in item_blocks(items, item_id_column, item_text_column, block_bytes):
        of_block = _Items.of(block.toArrow())
        collection = _survey(source, of_block)
        found = found.unionByName(_search(source.where("doc_id IS NOT NULL"), of_block, collection, k))
    in_order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
