"""Aligning the tokens that two tokenizers cut texts into.

Both tokenizers cut the same bytes. Where tokens of both end, a group ends; two tokens whose byte
ranges overlap are linked. How often two ids are linked in a collection shows which tokens stand
for each other, for instance to carry embeddings from one vocabulary to another.

Documents often repeat. They are therefore brought together by their full text, and each distinct
text is tokenised and aligned once; what it links counts for all its copies. Only numbers are
joined back to the documents.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cabmetrics.llm.tokens import UnitTokenizer, byte_letters
from cabmetrics.llm.units import encode_units, released, slices
from cabmetrics.sources.fs import scratch_dir

# Id pairs whose counts are sent to every task at a time.
BLOCK_PAIRS = 4_000_000
# Id pairs that a task gathers before it passes their counts on.
_GATHERED = 2_000_000
# Bytes of text aligned at a time; the arrays take about a hundred times as much.
_SLICE_BYTES = 2 << 20
# A text with more than this share of all documents is joined to them by broadcast; there are fewer than 1000.
_COMMON = 1000

_MEASURES = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNED = "digest binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"


def _piece_bytes(model: SentencePieceProcessor, token: int) -> bytes:
    piece = model.id_to_piece(token)
    return bytes([int(piece[3:5], 16)]) if model.is_byte(token) else piece.replace("▁", " ").encode()


class _Byte:
    """Tokens of a byte-level tokenizer file of the ``tokenizers`` library."""

    def __init__(self, definition: bytes, remembered: int):
        self._units = UnitTokenizer(definition, remembered)
        hidden = byte_letters()
        letters = {chr(hidden.get(byte, byte)): byte for byte in range(256)}
        known = Tokenizer.from_str(definition.decode()).get_vocab()
        tokens = [b""] * (max(known.values()) + 1)
        for token, place in known.items():
            tokens[place] = bytes(letters[letter] for letter in token) if set(token) <= letters.keys() else token.encode()
        self.bytes = pa.array(tokens, pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        packed = self._units.encode_all(texts)
        return np.frombuffer(b"".join(packed), "<u4"), np.r_[0, np.cumsum([len(ids) // 4 for ids in packed])]


class _Pieces:
    """Tokens of a model of the ``sentencepiece`` library, which puts a space before each text.

    No piece goes on after a space that follows another character, so what lies between two such
    places is encoded on its own, once for many texts.
    """

    def __init__(self, definition: bytes):
        self._model = SentencePieceProcessor(model_proto=definition)
        self._space = np.array([self._model.piece_to_id("▁")], "<u4").tobytes()
        pieces = [self._model.id_to_piece(i) for i in range(self._model.vocab_size())]
        self._splits = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self.bytes = pa.array([_piece_bytes(self._model, i) for i in range(len(pieces))], pa.binary())

    def _encode_units(self, units: list[str]) -> list[bytes]:
        # The model adds the first space, but not to an empty text.
        encoded = self._model.encode([unit[1:] for unit in units], num_threads=1)
        return [array("I", ids).tobytes() if unit != " " else self._space for unit, ids in zip(units, encoded)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that begin with the space that the model would add."""
        if not self._splits or pc.any(pc.match_substring(texts, "\0")).as_py():
            packed = self._encode_units(texts.to_pylist())
            return np.frombuffer(b"".join(packed), "<u4"), np.r_[0, np.cumsum([len(ids) // 4 for ids in packed])]
        marked = pc.replace_substring(texts, " ", "\0 ")
        while pc.any(pc.match_substring(marked, " \0 ")).as_py():
            marked = pc.replace_substring(marked, " \0 ", "  ")
        return encode_units(pc.split_pattern(marked, "\0"), self._encode_units)


@lru_cache(maxsize=1)
def _tokenizers(byte_file: bytes, piece_file: bytes) -> tuple[_Byte, _Pieces]:
    return _Byte(byte_file, 50_000), _Pieces(piece_file)


def _ends(tokens: pa.Array, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that ids stand for, joined, and where each id's bytes end."""
    taken = tokens.take(pa.array(ids))
    ends = np.frombuffer(taken.buffers()[1], np.int32)[: len(ids) + 1].astype(np.int64)
    return np.frombuffer(taken.buffers()[2] or b"", np.uint8)[: ends[-1]], ends


def _same_texts(texts: pa.Array, text_ends: np.ndarray, joined: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which texts equal the bytes that their tokens stand for."""
    whole = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    if np.array_equal(text_ends, ends) and np.array_equal(whole, joined):
        return np.ones(len(texts), bool)
    spans = zip(text_ends[:-1], text_ends[1:], ends[:-1], ends[1:])
    return np.array([np.array_equal(whole[a:b], joined[c:d]) for a, b, c, d in spans], bool)


_DIGITS = np.frombuffer(b"".join(b"%10d" % i for i in range(1 << 16)), np.uint8).reshape(-1, 10)


def _listed(tokens: np.ndarray, last_mark: np.ndarray) -> np.ndarray:
    """Decimal numbers, each followed by a mark, as rows of bytes padded in front with spaces."""
    if len(tokens) and tokens.max() >= len(_DIGITS):
        digits = np.frombuffer(b"".join(b"%10d" % i for i in tokens.tolist()), np.uint8).reshape(-1, 10)
    else:
        digits = _DIGITS[:, 4:][tokens]
    return np.concatenate([digits, last_mark[:, None]], 1)


def _group_texts(a: np.ndarray, b: np.ndarray, a_last: np.ndarray, b_last: np.ndarray, text_groups: np.ndarray) -> list[bytes]:
    """Each text's groups as ``a1,a2|b1;a3|b2``, given the last token of each group."""
    a_group = np.searchsorted(a_last, np.arange(len(a)))
    b_group = np.searchsorted(b_last, np.arange(len(b)))
    # In the list, a group's tokens of the first kind come before those of the second.
    a_place = np.arange(len(a)) + np.r_[0, b_last + 1][a_group]
    b_place = np.arange(len(b)) + (a_last + 1)[b_group]
    tokens, marks = np.zeros(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    tokens[a_place], tokens[b_place] = a, b
    marks[a_place[a_last]], marks[b_place[b_last]] = ord("|"), ord(";")
    rows = _listed(tokens, marks)
    shown = rows != ord(" ")
    line_ends = np.r_[0, np.cumsum(shown.sum(1))]
    # Groups end with their last token of the second kind; a text's last mark is left out.
    after = line_ends[np.r_[0, b_place[b_last] + 1][text_groups]]
    written = rows[shown].tobytes()
    return [written[start : max(start, end - 1)] for start, end in zip(after[:-1].tolist(), after[1:].tolist())]


def _packed(values: np.ndarray, edges: np.ndarray) -> list[bytes]:
    data, size = values.tobytes(), values.itemsize
    return [data[size * a : size * b] for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]


def _align(first: _Byte, second: _Pieces, texts: pa.Array) -> dict[str, object]:
    """Measures, linked id pairs and how often each is linked, per text that is not empty."""
    texts = pc.binary_join_element_wise("", texts, " ")
    text_ends = np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)]
    sides = []
    right = np.ones(len(texts), bool)
    for tokenizer in (first, second):
        ids, edges = tokenizer.encode(texts)
        joined, ends = _ends(tokenizer.bytes, ids)
        right &= _same_texts(texts, text_ends, joined, ends[edges])
        sides.append((ids, edges, np.diff(ends)))
    ends, tokens, counts = [], [], []
    for ids, edges, lengths in sides:
        # Without the texts whose tokens stand for other bytes, both sides have the same bytes.
        kept = np.repeat(right, np.diff(edges))
        ends.append(np.cumsum(lengths[kept]))
        tokens.append(ids[kept].astype(np.int64))
        counts.append(np.where(right, np.diff(edges), 0))
    (a_ends, b_ends), (a, b) = ends, tokens
    cuts = np.concatenate(ends)
    cuts.sort(kind="stable")
    common = np.flatnonzero(cuts[1:] == cuts[:-1])
    group_ends = cuts[common]
    cuts = np.delete(cuts, common)
    kept_ends = np.cumsum(np.where(right, np.diff(text_ends), 0))
    text_groups = np.r_[0, np.searchsorted(group_ends, kept_ends, "right")]
    text_links = np.r_[0, np.searchsorted(cuts, kept_ends, "right")]
    # Every stretch between two cuts lies in one token of each side, and links them.
    key = a[np.searchsorted(a_ends, cuts)] * len(second.bytes) + b[np.searchsorted(b_ends, cuts)]
    pairs_in_all = len(first.bytes) * len(second.bytes)
    pair, times = np.unique(np.repeat(np.arange(len(texts)), np.diff(text_links)) * pairs_in_all + key, return_counts=True)
    edges = np.searchsorted(pair, np.arange(len(texts) + 1) * pairs_in_all)
    lists = _group_texts(a, b, np.searchsorted(a_ends, group_ends), np.searchsorted(b_ends, group_ends), text_groups)
    return {
        "n_a": counts[0],
        "n_b": counts[1],
        "n_groups": np.diff(text_groups),
        "n_links": np.diff(text_links),
        "groups_sha256": [hashlib.sha256(text).hexdigest() if text else "" for text in lists],
        "pairs": _packed((pair % pairs_in_all).astype(pair_type(pairs_in_all)), edges),
        "times": _packed(times.astype("<u4"), edges),
    }


def pair_type(pairs_in_all: int) -> str:
    """Packed numbers as short as all pairs of two vocabularies allow."""
    return "<u4" if pairs_in_all <= 1 << 32 else "<i8"


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def align_texts(docs: DataFrame, byte_file: str, piece_file: str, path: str, *, text_column: str = "text") -> DataFrame:
    """Align each distinct text once and write the result to the new folder ``path``.

    One row per text that is neither null nor empty: the ``digest`` (SHA-256) of the text, its ``copies`` in
    ``docs``, the numbers of tokens, groups and links, a digest of its groups, and its distinct linked id
    pairs with the ``times`` each is linked in it.
    """
    shared = docs.sparkSession.sparkContext.broadcast((_read(byte_file), _read(piece_file)))
    distinct = docs.select(F.col(text_column).alias("text")).where("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    names = [field.split()[0] for field in _ALIGNED.split(", ")]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(*shared.value)
        for rows in released(batches):
            at = 0
            for texts in slices(rows["text"], _SLICE_BYTES):
                part = rows.slice(at, len(texts))
                at += len(texts)
                found = {"digest": part["digest"], "copies": part["copies"], **_align(*tokenizers, texts)}
                yield pa.record_batch([pa.array(found[name]) for name in names], names=names)

    keyed = distinct.select(F.unhex(F.sha2("text", 256)).alias("digest"), "copies", "text")
    keyed.mapInArrow(align, _ALIGNED).write.mode("errorifexists").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _unpacked(rows: pa.RecordBatch, dtype: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of all rows, the times of each, and each row's number of pairs."""
    pairs = np.frombuffer(b"".join(rows["pairs"].to_pylist()), dtype)
    times = np.frombuffer(b"".join(rows["times"].to_pylist()), "<u4")
    return pairs, times, pc.binary_length(rows["times"]).to_numpy(zero_copy_only=False) // 4


def count_pairs(aligned: DataFrame, dtype: str) -> DataFrame:
    """How many documents hold each id pair linked: columns ``pair`` and ``n``."""

    def combined(held: list[np.ndarray]) -> np.ndarray:
        pair, n = np.concatenate(held, 1)
        order = np.argsort(pair, kind="stable")
        pair, n = pair[order], n[order]
        first = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]][: len(pair)])
        return np.stack([pair[first], np.add.reduceat(n, first) if len(first) else n])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros((2, 0), np.int64)]
        for rows in released(batches):
            pairs, _, sizes = _unpacked(rows, dtype)
            held.append(np.stack([pairs.astype(np.int64), np.repeat(rows["copies"].to_numpy(), sizes)]))
            if sum(part.shape[1] for part in held) > 2 * _GATHERED:
                held = [combined(held)]
                if held[0].shape[1] > _GATHERED:
                    yield pa.record_batch([pa.array(c) for c in held.pop()], names=["pair", "n"])
                    held = [np.zeros((2, 0), np.int64)]
        yield pa.record_batch([pa.array(c) for c in combined(held)], names=["pair", "n"])

    counted = aligned.select("copies", "pairs", "times").mapInArrow(count, "pair long, n long")
    return counted.groupBy("pair").agg(F.sum("n").alias("n"))


def _blocks(counts: DataFrame, second_size: int, block_pairs: int) -> list[tuple[int, int]]:
    """Ranges of first ids that have about ``block_pairs`` pairs each. There is one row per first id."""
    per_id = counts.groupBy(F.floor(F.col("pair") / second_size).alias("a")).agg(F.count(F.lit(1)).alias("n")).orderBy("a").toArrow()
    ids, place = per_id["a"].to_numpy(), np.cumsum(per_id["n"].to_numpy()) // block_pairs
    first = ids[np.flatnonzero(np.r_[True, place[1:] != place[:-1]][: len(ids)])].tolist()
    return list(zip(first, first[1:] + [1 << 31]))


def _score_links(aligned: DataFrame, counts: DataFrame, second_size: int, dtype: str) -> DataFrame:
    """Per text, its links whose count is the highest of their first id, and the counts of all its links."""
    rows = counts.toArrow()
    pair, n = rows["pair"].to_numpy(), rows["n"].to_numpy()
    order = np.argsort(pair)
    pair, n = pair[order], n[order]
    first = np.flatnonzero(np.r_[True, np.diff(pair // second_size) > 0][: len(pair)])
    highest = np.repeat(np.maximum.reduceat(n, first), np.diff(np.r_[first, len(pair)]))
    shared: Broadcast = aligned.sparkSession.sparkContext.broadcast((pair.astype(dtype), n, n == highest))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for rows in released(batches):
            pairs, times, sizes = _unpacked(rows, dtype)
            at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
            times = np.where(known[at] == pairs, times, 0).astype(np.int64)
            ends = np.r_[0, np.cumsum(sizes)]
            totals = [np.r_[0, np.cumsum(times * of)][ends] for of in (best[at], n[at])]
            columns = [rows["digest"], *[pa.array(np.diff(total)) for total in totals]]
            yield pa.record_batch(columns, names=["digest", "n_best", "count_sum"])

    return aligned.select("digest", "pairs", "times").mapInArrow(score, "digest binary, n_best long, count_sum long")


def align_documents(
    docs: DataFrame,
    byte_file: str,
    piece_file: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_pairs: int = BLOCK_PAIRS,
) -> DataFrame:
    """How the tokens of a byte-level and a ``sentencepiece`` tokenizer meet in every document.

    Both encode a space and the text. Returns per document ``doc_id``, the numbers of tokens ``n_a`` and
    ``n_b``, of groups and of links, ``n_best`` (links whose id pair is linked in as many documents as any
    pair of its first id), ``count_sum`` (documents that hold each link's pair linked, over all links) and
    ``groups_sha256``, a digest of the groups' ids. Texts that are null or empty, or whose tokens stand for
    other bytes, have no tokens: zeros and ''. Repeated rows are documents of their own.
    """
    spark: SparkSession = docs.sparkSession
    aligned = align_texts(docs, byte_file, piece_file, scratch_dir(spark, "aligned-texts"), text_column=text_column)
    sizes = len(_Byte(_read(byte_file), 1).bytes), SentencePieceProcessor(model_file=piece_file).vocab_size()
    dtype = pair_type(sizes[0] * sizes[1])
    path = os.path.join(scratch_dir(spark, "pair-counts"), "pairs")
    count_pairs(aligned, dtype).write.parquet(path)
    counts = spark.read.parquet(path)
    scores = spark.createDataFrame([], "digest binary, n_best long, count_sum long")
    for first, stop in _blocks(counts, sizes[1], block_pairs):
        block = counts.where((F.col("pair") >= first * sizes[1]) & (F.col("pair") < stop * sizes[1]))
        scores = scores.unionByName(_score_links(aligned, block, sizes[1], dtype))
    scores = scores.groupBy("digest").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    measures = aligned.drop("pairs", "times").join(scores, "digest")

    # A text with many copies would bring all of them to one task, so it goes to the documents instead.
    total = aligned.agg(F.sum("copies")).first()[0] or 0
    is_common = F.col("copies") > total / _COMMON
    keyed = docs.select(F.col(id_column).alias("doc_id"), F.unhex(F.sha2(text_column, 256)).alias("digest"))
    common = F.broadcast(measures.where(is_common))
    rest = keyed.join(F.broadcast(aligned.where(is_common).select("digest")), "digest", "left_anti")
    joined = keyed.join(common, "digest").unionByName(rest.join(measures.where(~is_common), "digest", "left"), allowMissingColumns=True)
    numbers = [*_MEASURES, "n_best", "count_sum"]
    return joined.select("doc_id", *numbers, "groups_sha256").fillna(0, numbers).fillna("", ["groups_sha256"])
