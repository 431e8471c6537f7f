"""Packing tokenised documents into fixed-length training sequences.

Harmonic packing: a document's ids are cut into full sequences, and what remains into at most
``PIECES`` pieces, all but the last as long as a reciprocal part (1/2, 1/3, ...) of a
sequence. Pieces of up to 1/k of a sequence form class k, and every sequence of class k takes
exactly k of them. So each worker fills its sequences on its own, without a shuffle, holding
back only the pieces of the one sequence it is filling in each class. Pieces left over when a
worker has read its rows are put together across classes, longest first.

A null text counts as empty; every document ends with the end id, so none is without a piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.tokens import share_tokenizer, shared_tokenizer
from cabmetrics.llm.units import released

PIECES = 3

_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def piece_lengths(remainder: int, capacity: int) -> list[int]:
    """Lengths of the pieces into which fewer than ``capacity`` ids are cut."""
    lengths = []
    while remainder and len(lengths) < PIECES - 1:
        lengths.append(capacity // -(-capacity // remainder))
        remainder -= lengths[-1]
    return lengths + [remainder] * (remainder > 0)


class _Packer:
    """Fills the sequences of one worker."""

    def __init__(self, capacity: int, first_sequence: int):
        self._capacity, self._next = capacity, first_sequence
        self._open: dict[int, list[tuple]] = {}

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            length = len(ids) // 4
            yield doc_id, start, length, ids, doc_tokens, self._next, offset
            offset += length
        self._next += 1

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        total, start = len(ids) // 4, 0
        full = total // self._capacity
        lengths = [self._capacity] * full + piece_lengths(total % self._capacity, self._capacity)
        for length in lengths:
            size_class = self._capacity // length
            pieces = self._open.setdefault(size_class, [])
            pieces.append((doc_id, start, ids[4 * start : 4 * (start + length)], total))
            start += length
            if len(pieces) == size_class:
                yield from self._close(self._open.pop(size_class))

    def finish(self) -> Iterator[tuple]:
        rest = sorted((p for ps in self._open.values() for p in ps), key=lambda p: -len(p[2]))
        room, bins = np.zeros(len(rest), np.int64), []
        for piece in rest:
            length = len(piece[2]) // 4
            at = int(np.argmax(room[: len(bins)] >= length)) if bins else 0
            if not bins or room[at] < length:
                at = len(bins)
                bins.append([])
                room[at] = self._capacity
            bins[at].append(piece)
            room[at] -= length
        for pieces in bins:
            yield from self._close(pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int = 1,
    capacity: int = 2048,
) -> DataFrame:
    """One row per piece: its document, place, packed ids, sequence and offset therein.

    ``start`` counts the document's ids before the piece and ``doc_tokens`` all its ids,
    end id included. Sequences are filled from offset 0 without gaps.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()
    names = [field.split()[0] for field in _SCHEMA.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.binary() if name == "ids" else pa.int64() for name in names]
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(shared)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 40)
        for rows in released(batches):
            for at in range(0, rows.num_rows, 500):
                part = rows.slice(at, 500)
                found = []
                for doc_id, ids in zip(part[0].to_pylist(), tokenizer.encode_all(part[1])):
                    found += packer.add(doc_id, ids + end)
                yield batch(found)
        yield batch(list(packer.finish()))

    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return source.mapInArrow(pack, _SCHEMA)
