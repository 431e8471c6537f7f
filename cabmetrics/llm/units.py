"""Working on the distinct words of many texts at once, with a bounded memory of earlier ones.

Natural text repeats its words. A batch of texts is therefore split into units by Arrow, each
distinct unit is looked up once, and NumPy puts the results back in the order of the text. A
unit is encoded on its own only where that gives the ids of the whole text: a single space
between two visible characters is always a token boundary for tokenizers that split before words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from itertools import pairwise
from time import monotonic
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text split at a time; a longer text is a slice of its own.
SLICE_BYTES = 1 << 22

# Two white-space characters in a row, or the character that marks the units' ends.
_NOT_SPLIT = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]{2}|\x00"

# A capital with an accent of its own: accents may join with small letters only, so it can't be made small before.
_ACCENTED_CAPITAL = r"[A-Z]\p{M}"

# Marks that form one token candidate after a word (an apostrophe may start a contraction).
_MARKS = "!#$%&()*+,-./:;<=>?@[]^_{|}~"


class Memory(dict):
    """Remembers ``compute(key)`` for the keys met lately, at most ``2 * limit`` of them.

    Keys live in two generations; a full one becomes the old one, from which keys that are
    still in use move back.
    """

    def __init__(self, compute: Callable[[Any], Any], limit: int):
        super().__init__()
        self._compute, self._limit, self._old = compute, limit, {}

    def __missing__(self, key: Any) -> Any:
        value = self._old.get(key)
        if value is None:
            value = self._compute(key)
        if len(self) >= self._limit:
            self._old = dict(self)
            self.clear()
        if len(key) <= 64:
            self[key] = value
        return value


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU systems only
    if trim:
        trim(0)


def released(batches: Iterator[Any]) -> Iterator[Any]:
    """Pass ``batches`` on and give memory that is no longer used back to the system in between.

    A worker process outlives its task. What it has freed but still holds, often more than what it
    uses, would be missing for the workers and the executor beside it.
    """
    last = monotonic()
    _release_memory()  # what an earlier task has left
    for batch in batches:
        yield batch
        del batch
        if monotonic() - last > 1:
            _release_memory()
            last = monotonic()
    _release_memory()


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """``texts`` in order, in parts of about ``size`` bytes; null texts become empty ones."""
    texts = texts.fill_null("" if pa.types.is_string(texts.type) else b"")
    place = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(texts)]
    return (texts.slice(a, b - a) for a, b in pairwise(edges) if b > a)


def distinct_units(lists: pa.ListArray) -> tuple[list, np.ndarray, np.ndarray]:
    """The distinct units in lists of units, each unit's place among them, and the lists' edges."""
    found = lists.flatten().dictionary_encode()
    edges = lists.offsets.to_numpy()
    units = found.dictionary.to_numpy(zero_copy_only=False).tolist()
    return units, found.indices.to_numpy(), edges - edges[0]


def encode_units(lists: pa.ListArray, encode: Callable[[list[str]], list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all units in lists of units, one after another, and where each list's ids begin and end.

    ``encode`` gives the packed ids of distinct units.
    """
    units, places, edges = distinct_units(lists)
    packed = encode(units)
    sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
    ids = np.frombuffer(b"".join(packed), "<u4")
    taken = sizes[places]
    after = np.cumsum(taken)
    shift = (np.cumsum(sizes) - sizes)[places] - (after - taken)
    return ids[np.repeat(shift, taken) + np.arange(len(places) and after[-1])], np.r_[0, after][edges]


def encode_texts(texts: pa.Array, memory: Memory, *, drops_space: bool = False) -> list[bytes]:
    """Packed 32-bit ids of each text, given a memory of the ids of units.

    With ``drops_space`` the tokenizer gives white space no ids and ignores case; otherwise a word takes
    the one space before it. Null texts count as empty.
    """
    recall = lambda units: [memory[unit] if unit else b"" for unit in units]
    encoded: list[bytes] = []
    for part in slices(texts):
        whole = []
        if drops_space:
            # Words that differ only in case are then looked up once.
            small = pc.if_else(pc.match_substring_regex(part, _ACCENTED_CAPITAL), part, pc.ascii_lower(part))
            lists = pc.split_pattern(pc.replace_substring(small, "\n", " "), " ")
        else:
            not_split = pc.match_substring_regex(part, _NOT_SPLIT)
            whole = np.flatnonzero(not_split.to_numpy(zero_copy_only=False)).tolist()
            plain = pc.if_else(not_split, "", part)
            marked = pc.replace_substring(pc.replace_substring(plain, " ", "\0 "), "\n", "\0\n\0")
            lists = pc.split_pattern(marked, "\0")
        ids, ends = encode_units(lists, recall)
        joined = ids.tobytes()
        found = [joined[4 * a : 4 * b] for a, b in pairwise(ends.tolist())]
        for i in whole:
            found[i] = memory[part[i].as_py()]
        encoded += found
    return encoded


def word_and_marks(unit: str) -> tuple[str, str]:
    """A unit's word, with the space before it, and the marks after it; no word if it is not so built."""
    word = unit.rstrip(_MARKS)
    if word.isalpha() or (word[:1] == " " and word[1:].isalpha()):
        return word, unit[len(word) :]
    return "", unit
