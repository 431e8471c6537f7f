"""A compressed store of token ids with random access.

Documents are tokenised in ascending id order and written in blocks. Each block is compressed
by a grammar in the manner of Re-Pair: frequent pairs of neighbouring symbols are replaced by
new symbols, round after round, with a quarter of the frequency asked of each next round, until no pair
is frequent enough to pay for its rule. Rules never span two documents. A block keeps its rules with the lengths to which they expand, so any slice of a
document can be decoded without the rest.

The store is a Parquet folder with one row per block:

====================  =======================================================================
shard, block          place of the block: shards in id order, blocks in order within a shard
start, tokens         ids of the shard before the block, ids in the block
doc_ids               the block's document ids
doc_symbols           packed 32-bit counts of each document's symbols
doc_tokens            packed 32-bit counts of each document's token ids
first_rule            symbols from here on are rules, smaller ones are token ids
rules                 packed 32-bit pairs, the two symbols of each rule
lengths               packed 32-bit number of token ids to which each rule expands
symbols               packed 32-bit symbols of all documents
====================  =======================================================================

A null text counts as empty and has only the end id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabmetrics.llm.tokens import share_tokenizer, shared_tokenizer
from cabmetrics.llm.units import released

BLOCK_TOKENS = 1 << 20
# A pair becomes a rule if a block has it at least this often: a rule takes the room of three symbols.
LEAST_PAIRS = 4

_SCHEMA = (
    "shard long, block long, start long, tokens long, doc_ids array<long>, doc_symbols binary, doc_tokens binary,"
    " first_rule long, rules binary, lengths binary, symbols binary"
)


def _frequent_pairs(symbols: np.ndarray, at: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of neighbours that begin ``at`` some places ``least`` times or more: sorted,
    where they are, and which is where."""
    pairs = symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]
    # Few pairs are very frequent: a small table, which stays in the processor's cache, then rules out most others.
    bits = 15 if least >= 256 else 20
    slot = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).view(np.int64)
    likely = np.flatnonzero((np.bincount(slot, minlength=1 << bits) >= least)[slot])  # never too few
    values, which, counts = np.unique(pairs[likely], return_inverse=True, return_counts=True)
    frequent = counts >= least
    kept = frequent[which]
    return values[frequent], at[likely][kept], (np.cumsum(frequent) - 1)[which[kept]]


def compress(
    symbols: np.ndarray, ends: np.ndarray, least: int = LEAST_PAIRS
) -> tuple[np.ndarray, np.ndarray, int, np.ndarray, np.ndarray]:
    """Grammar of a block.

    ``ends`` marks the last symbol of each document. Returns the remaining symbols and marks,
    the first rule's symbol, the rules' pairs and their expansion lengths.
    """
    first_rule = int(symbols.max(initial=0)) + 1
    rules, lengths = [np.empty((0, 2), np.uint32)], np.empty(0, np.uint32)
    asked = max(least, len(symbols) // 64)
    counted = 0  # pairs of symbols below this one are known to be rarer than asked
    while True:
        recent = symbols >= counted
        frequent, where, which = _frequent_pairs(symbols, np.flatnonzero((recent[:-1] | recent[1:]) & ~ends[:-1]), asked)
        fresh = first_rule + len(lengths)
        if len(frequent):
            # Of overlapping pairs in a row, every other one is replaced.
            run_start = np.maximum.accumulate(np.where(np.diff(where, prepend=-2) > 1, where, 0))
            first_of_two = (where - run_start) % 2 == 0
            where, which = where[first_of_two], which[first_of_two]
            new = np.stack([frequent >> np.uint64(32), frequent & np.uint64(0xFFFFFFFF)], 1)
            size = np.r_[np.ones(first_rule, np.uint32), lengths]
            rules.append(new.astype(np.uint32))
            lengths = np.r_[lengths, size[new[:, 0]] + size[new[:, 1]]]
            symbols = symbols.copy()
            symbols[where] = fresh + which
            keep = np.ones(len(symbols), bool)
            keep[where + 1] = False
            ends = ends.copy()
            ends[where] = ends[where + 1]
            symbols, ends = symbols[keep], ends[keep]
        elif asked == least:
            return symbols, ends, first_rule, np.concatenate(rules), lengths
        # All places of a frequent pair were replaced or cut, so only pairs with a new symbol can be
        # as frequent again.
        counted = fresh if asked == least else 0
        asked = max(least, asked // 4)


def expand(symbols: np.ndarray, first_rule: int, rules: np.ndarray) -> np.ndarray:
    """Token ids of a run of symbols."""
    while (is_rule := symbols >= first_rule).any():
        out = np.repeat(symbols, 1 + is_rule)
        left = (np.cumsum(1 + is_rule) - 2)[is_rule]
        pair = rules[symbols[is_rule] - first_rule]
        out[left], out[left + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def expand_block(symbols: np.ndarray, first_rule: int, rules: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Token ids of all symbols of a block. Each rule is expanded once and copied to its places."""
    expanded = expand(rules.ravel(), first_rule, rules)
    begins = np.cumsum(lengths, dtype=np.int64) - lengths
    is_rule = symbols >= first_rule
    used = symbols[is_rule] - first_rule
    taken = lengths[used].astype(np.int64)
    size = np.ones(len(symbols), np.int64)
    size[is_rule] = taken
    ids = np.repeat(symbols, size)
    shift = begins[used] - (np.cumsum(taken) - taken)
    ids[np.repeat(is_rule, size)] = expanded[np.repeat(shift, taken) + np.arange(taken.sum())]
    return ids


def expand_slice(
    symbols: np.ndarray, first_rule: int, rules: np.ndarray, lengths: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Token ids ``start`` to ``stop`` of a document, expanding only the symbols they lie in."""
    size = np.ones(len(symbols), np.int64)
    is_rule = symbols >= first_rule
    size[is_rule] = lengths[symbols[is_rule] - first_rule]
    after = np.cumsum(size)
    first, last = np.searchsorted(after, start, "right"), np.searchsorted(after, stop, "left")
    skipped = int(after[first - 1]) if first else 0
    return expand(symbols[first : last + 1], first_rule, rules)[start - skipped : stop - skipped]


def write_token_store(
    docs: DataFrame,
    tokenizer_file: str,
    path: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int = 1,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenise all documents, append ``end_id`` to each and write them to a new folder."""
    shared = share_tokenizer(docs.sparkSession, tokenizer_file)
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(shared)
        shard, block, start = TaskContext.get().partitionId(), 0, 0
        held: list[tuple[int | None, bytes]] = []
        size = 0

        def written() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(packed for _, packed in held), "<u4")
            tokens = np.array([len(packed) // 4 for _, packed in held], np.uint32)
            ends = np.zeros(len(ids), bool)
            ends[np.cumsum(tokens) - 1] = True
            symbols, ends, first_rule, rules, lengths = compress(ids, ends)
            counts = np.diff(np.flatnonzero(ends), prepend=-1).astype(np.uint32)
            doc_ids = [i for i, _ in held]
            ids_in_block = int(tokens.sum())
            values = [shard, block, start, ids_in_block, doc_ids, counts, tokens, first_rule, rules, lengths, symbols]
            return pa.RecordBatch.from_pylist(
                [{n: v.tobytes() if isinstance(v, np.ndarray) else v for n, v in zip(names, values)}],
                schema=schema,
            )

        for rows in released(batches):
            for doc_id, ids in zip(rows[0].to_pylist(), tokenizer.encode_all(rows[1])):
                packed = ids + end
                held.append((doc_id, packed))
                size += len(packed) // 4
                if size >= block_tokens:
                    yield written()
                    start, block, held, size = start + size, block + 1, [], 0
        if held:
            yield written()

    names = [field.split()[0] for field in _SCHEMA.split(",")]
    kinds = {"long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    schema = pa.schema([(n, kinds[f.split()[1]]) for n, f in zip(names, _SCHEMA.split(","))])
    ordered = (
        docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(blocks, _SCHEMA).write.mode("errorifexists").parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and its packed ``ids``."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in released(batches):
            for row in rows.to_pylist():
                read = lambda name: np.frombuffer(row[name], "<u4")
                tokens = read("doc_tokens").astype(np.int64)
                ids = expand_block(read("symbols"), row["first_rule"], read("rules").reshape(-1, 2), read("lengths"))
                after = np.cumsum(tokens)
                packed = ids.astype("<u4").tobytes()
                yield pa.record_batch(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["start"] + after - tokens, pa.int64()),
                        pa.array(tokens, pa.int64()),
                        pa.array([packed[4 * (b - n) : 4 * b] for b, n in zip(after, tokens)], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    stored = spark.read.parquet(path)
    # One row per shard: as many as the writing job had partitions.
    shards = stored.groupBy("shard").agg(F.sum("tokens").alias("shard_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select(
        "shard", F.coalesce(F.sum("shard_tokens").over(before), F.lit(0)).alias("shard_start")
    )
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return (
        stored.join(F.broadcast(shards), "shard")
        .withColumn("start", F.col("start") + F.col("shard_start"))
        .mapInArrow(documents, schema)
    )
