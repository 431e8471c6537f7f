"""Byte-level BPE encoding and decoding over a rank file.

A text is cut by the vocabulary's split pattern. Each pre-token is looked up in two tiers:

1. a minimal perfect hash finds pre-tokens that are vocabulary entries as a whole;
2. the others start as single bytes in a linked list, and a heap yields the pair of
   neighbours with the lowest rank, leftmost first, until no neighbours form an entry.

Null texts encode like empty ones, to no ids. Ids travel packed as little-endian unsigned
32-bit integers, the layout that training loaders map into memory.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cabmetrics.llm.units import Memory, encode_texts, released, word_and_marks

# Splits text into contractions, words, numbers, other symbols and white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

NO_ENTRY = 1 << 30

# Odd multiplier (2 ** 64 over the golden ratio) that spreads hashes over the slots.
_ODD, _ALL = 0x9E3779B97F4A7C15, (1 << 64) - 1
_SPREAD = np.uint64(_ODD)


class PerfectHash:
    """Minimal perfect hash from ``n`` distinct byte strings to the slots 0 to n - 1.

    Keys fall into small buckets; each bucket, largest first, gets the first displacement that
    sends all its keys to free slots, and a bucket of one key names its slot directly.
    """

    def __init__(self, keys: list[bytes]):
        n = self._n = len(keys)
        self._buckets = max(1, n // 4)
        hashes = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], np.uint64)
        bucket = (hashes % np.uint64(self._buckets)).astype(np.int64)
        self._shift = [0] * self._buckets
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if n else []
        slots, taken = np.empty(n, np.int64), np.zeros(n, bool)
        free = None
        for members in sorted(groups, key=len, reverse=True):
            home = int(bucket[members[0]])
            if len(members) == 1:
                free = iter(np.flatnonzero(~taken).tolist()) if free is None else free
                slots[members[0]] = slot = next(free)
                self._shift[home] = -slot - 1
                continue
            for start in range(0, 1 << 24, 256):
                tries = np.arange(start, start + 256, dtype=np.uint64)[:, None] * _SPREAD
                mixed = (hashes[members] ^ tries) * _SPREAD >> np.uint64(32)
                at = (mixed % np.uint64(n)).astype(np.int64)
                ordered = np.sort(at, axis=1)
                fits = ~taken[at].any(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                if fits.any():
                    found = int(np.argmax(fits))
                    slots[members], taken[at[found]] = at[found], True
                    self._shift[home] = start + found
                    break
            else:
                raise ValueError("two keys share a 64-bit hash")
        self.slots = slots

    def slot(self, key: bytes) -> int:
        """The slot of ``key`` if it is one of the keys, else any slot."""
        h = xxhash.xxh3_64_intdigest(key)
        shift = self._shift[h % self._buckets]
        if shift < 0:
            return -shift - 1
        return ((h ^ shift * _ODD & _ALL) * _ODD >> 32 & 0xFFFFFFFF) % self._n


def _ranks(rank_file: bytes) -> dict[bytes, int]:
    pairs = [line.split() for line in rank_file.splitlines() if line.strip()]
    return {base64.b64decode(key): int(rank) for key, rank in pairs}


class Vocabulary:
    """Byte strings and their ranks, which are also their ids."""

    def __init__(self, rank_file: bytes, remembered: int = 200_000):
        ranks = _ranks(rank_file)
        keys = list(ranks)
        self._hash = PerfectHash(keys)
        self._keys, self._ranks = [b""] * len(keys), [0] * len(keys)
        for slot, key in zip(self._hash.slots.tolist(), keys):
            self._keys[slot], self._ranks[slot] = key, ranks[key]
        self._bytes = [ranks.get(bytes([b]), NO_ENTRY) for b in range(256)]
        # Every way to put an entry together from two others.
        self._joined = {
            ranks[key[:i]] << 32 | ranks[key[i:]]: rank
            for key, rank in ranks.items()
            for i in range(1, len(key))
            if key[:i] in ranks and key[i:] in ranks
        }
        self._split = regex.compile(SPLIT_PATTERN)
        self._pieces = Memory(self._encode_piece, remembered)
        self._units = Memory(self._encode_unit, remembered // 4)

    def _encode_unit(self, text: str) -> bytes:
        word, marks = word_and_marks(text)
        if word:
            return self._pieces[word] + self._pieces[marks] if marks else self._pieces[word]
        return b"".join(map(self._pieces.__getitem__, self._split.findall(text)))

    def _encode_piece(self, piece: str) -> bytes:
        key = piece.encode()
        slot = self._hash.slot(key)
        ids = [self._ranks[slot]] if self._keys[slot] == key else self.merge(key)
        return array("I", ids).tobytes()

    def merge(self, key: bytes) -> list[int]:
        """Ids of ``key`` by merging neighbours, lowest rank first.

        Heap entries hold a rank and, below it, the offset of the pair's first part, so that
        equal ranks come out leftmost first.
        """
        n, joined = len(key), self._joined.get
        ids = [self._bytes[b] for b in key]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pair = [joined(a << 32 | b, NO_ENTRY) for a, b in zip(ids, ids[1:])]
        pair.append(NO_ENTRY)
        heap = [rank << 32 | i for i, rank in enumerate(pair) if rank != NO_ENTRY]
        heapify(heap)
        while heap:
            least = heappop(heap)
            rank, i = least >> 32, least & 0xFFFFFFFF
            if pair[i] != rank:
                continue  # one of the two has been merged since
            gone = after[i]
            end = after[i] = after[gone]
            ids[i], ids[gone], pair[gone], pair[i] = rank, -1, NO_ENTRY, NO_ENTRY
            if end < n:
                before[end] = i
                if (new := joined(rank << 32 | ids[end], NO_ENTRY)) != NO_ENTRY:
                    pair[i] = new
                    heappush(heap, new << 32 | i)
            if (left := before[i]) >= 0:
                pair[left] = new = joined(ids[left] << 32 | rank, NO_ENTRY)
                if new != NO_ENTRY:
                    heappush(heap, new << 32 | left)
        return [i for i in ids if i >= 0]

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        return encode_texts(texts, self._units)


class Entries:
    """The bytes of every id: all that decoding needs."""

    def __init__(self, rank_file: bytes):
        ranks = _ranks(rank_file)
        entries: list[bytes | None] = [None] * (max(ranks.values(), default=-1) + 1)
        for key, rank in ranks.items():
            entries[rank] = key
        self._bytes = pa.array(entries, pa.binary())

    def decode_all(self, packed: pa.Array) -> pa.Array:
        """The bytes of each list of packed ids; none for a null one."""
        packed = packed.fill_null(b"")
        lengths = pc.binary_length(packed).to_numpy(zero_copy_only=False)
        ids = np.frombuffer(b"".join(packed.to_pylist()), "<u4")
        taken = self._bytes.take(pa.array(ids))
        if taken.null_count:
            raise ValueError("an id is not in the vocabulary")
        ends = np.frombuffer(taken.buffers()[1], np.int32)[: len(ids) + 1]
        ends = ends[np.r_[0, np.cumsum(lengths, dtype=np.int64) // 4]]
        return pa.Array.from_buffers(pa.binary(), len(packed), [None, pa.py_buffer(ends), taken.buffers()[2]])


@lru_cache(maxsize=2)
def _vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


@lru_cache(maxsize=2)
def _entries(rank_file: bytes) -> Entries:
    return Entries(rank_file)


class ByteBpe:
    """Column functions that encode and decode with one vocabulary.

    ``rank_file`` is read where the job is started; workers get its bytes by broadcast, whose
    size is that of the vocabulary and does not grow with the corpus.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        with open(rank_file, "rb") as f:
            shared = spark.sparkContext.broadcast(f.read())

        @F.arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = _vocabulary(shared.value)
            for texts in released(batches):
                yield pa.array(vocabulary.encode_all(texts), pa.binary())

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            entries = _entries(shared.value)
            for packed in released(batches):
                yield entries.decode_all(packed)

        self._encode, self._decode = encode, decode

    def encode(self, text: Column | str) -> Column:
        """Packed ids of a text column."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """UTF-8 bytes of a column of packed ids."""
        return self._decode(ids)
