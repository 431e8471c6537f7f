"""The words of many texts at once, as numbers.

A word is a run of digits, ASCII letters and characters beyond ASCII; letters A-Z count as a-z.
NumPy cuts a slice of texts into words, and Arrow numbers them, so no word passes through Python on
its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmetrics.llm.units import released, slices

_SPACE = 32


def _folded() -> np.ndarray:
    """For each byte, what it is in a word: itself, lower-cased, or a space if it ends words."""
    table = np.full(256, _SPACE, np.uint8)
    for first, last in (b"09", b"az", (0x80, 0xFF)):
        table[first : last + 1] = range(first, last + 1)
    table[ord("A") : ord("Z") + 1] = range(ord("a"), ord("z") + 1)
    return table


_FOLDED = _folded()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts``, each with a space behind it, and where each text's words begin and end."""
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts.cast(pa.binary())), b" ")
    folded = _FOLDED[np.frombuffer(joined[0].as_py() + b" ", np.uint8)]
    letter = folded != _SPACE
    after_letter = np.r_[False, letter[:-1]]
    starts = np.flatnonzero(letter & ~after_letter)
    edges = np.searchsorted(starts, np.r_[0, np.cumsum(lengths + 1)])
    letters = folded[letter | after_letter]
    ends = np.flatnonzero(letters == _SPACE) + 1
    places = pa.py_buffer(np.r_[0, ends].astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, places, pa.py_buffer(letters)]), edges


def number_words(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each word's place in ``vocabulary`` (-1 if it is not there), and where each text's words begin and end."""
    words, edges = split_words(texts)
    found = words.dictionary_encode()
    places = pc.index_in(found.dictionary, value_set=vocabulary).fill_null(-1).to_numpy(zero_copy_only=False)
    return places[found.indices.to_numpy()] if len(words) else np.zeros(0, np.int32), edges


def numbered_texts(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of rows, whose second column is a text, with :func:`number_words` of their texts."""
    for rows in released(batches):
        at = 0
        for texts in slices(rows[1]):
            yield rows.slice(at, len(texts)), *number_words(texts, vocabulary)
            at += len(texts)


def item_blocks(items: DataFrame, id_column: str, text_column: str, block_bytes: int) -> list[DataFrame]:
    """A set of texts in parts of about ``block_bytes``, each small enough to be sent to every task.

    Columns are ``id`` and ``text``. Rows without an id or a text are left out; rows of one id stay together.
    """
    rows = items.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).dropna()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    return [rows.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block) for block in range(blocks)]
