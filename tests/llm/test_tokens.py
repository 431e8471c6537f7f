import base64

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from cabmetrics.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, PerfectHash
from cabmetrics.llm.packing import pack_documents
from cabmetrics.llm.token_store import compress, expand, expand_block, expand_slice, read_token_store, write_token_store
from cabmetrics.llm.tokens import UnitTokenizer


def _ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_perfect_hash_has_a_slot_for_each_key():
    keys = [f"key {i}".encode() for i in range(3000)]
    table = PerfectHash(keys)
    assert sorted(map(table.slot, keys)) == list(range(3000))


def test_byte_bpe_equals_the_reference_encoder_and_decodes(spark, odd_docs, no_docs, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.tiktoken"
    ranks = {base64.b64decode(k): int(r) for k, r in (line.split() for line in open(path, "rb"))}
    want = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = ByteBpe(spark, path)
    rows = odd_docs.select("text", bpe.encode("text").alias("packed")).select("*", bpe.decode("packed").alias("back"))
    for text, packed, back in rows.collect():
        assert _ids(packed) == want.encode_ordinary(text or "")
        assert bytes(back) == (text or "").encode()
    assert no_docs.select(bpe.encode("text")).collect() == []


def _encoded(docs, path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    rows = docs.select("doc_id", "text").orderBy("doc_id").collect()
    return {i: tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for i, text in rows}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_units_encode_like_whole_texts(tokenizers_dir, name):
    # Made-up texts in which words, marks and white space meet in unusual ways.
    texts = [
        "Wow!! a-b -- ab,.;c , .", "don't!'s WE'LL go'll 's", "a  b\n\n c\na \n", "a\u00a0b \u3000c\x1cd", "x\0y z\0",
        "\u00c9t\u00e9$$$ stra\u00dfe. e\u0301te\u0301", "\u0130x A\u0130B. \u0149 \u01c4\u01c5", "\u03a3\u0391\u03a3, 12 345,67.", "", None,
    ]
    path = f"{tokenizers_dir}/{name}"
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    with open(path, "rb") as f:
        packed = UnitTokenizer(f.read()).encode_all(pa.array(texts, pa.string()))
    for text, ids in zip(texts, packed, strict=True):
        assert _ids(ids) == whole.encode(text or "", add_special_tokens=False).ids, text


def test_token_store_round_trip(spark, odd_docs, no_docs, workdir, tokenizers_dir):
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    want, start = _encoded(odd_docs, path), 0
    write_token_store(odd_docs, path, f"{workdir}/store", block_tokens=5000)
    for row in read_token_store(spark, f"{workdir}/store").orderBy("doc_id").collect():
        assert (row.start, row.n_tokens, _ids(row.ids)) == (start, len(want[row.doc_id]), want[row.doc_id])
        start += row.n_tokens
    assert start == sum(map(len, want.values()))
    write_token_store(no_docs, path, f"{workdir}/empty")
    assert read_token_store(spark, f"{workdir}/empty").count() == 0


def test_grammar_expands_slices_without_the_rest():
    ids = np.tile(np.array([5, 6, 7, 7, 7, 8, 5, 6], np.uint32), 500)
    ends = np.zeros(len(ids), bool)
    ends[-1] = True
    symbols, _, first_rule, rules, lengths = compress(ids, ends, least=4)
    assert len(symbols) < len(ids) / 20
    assert (expand(symbols, first_rule, rules) == ids).all()
    for start, stop in ((0, 1), (17, 93), (3999, 4000), (0, 4000)):
        assert (expand_slice(symbols, first_rule, rules, lengths, start, stop) == ids[start:stop]).all()


def test_packing_places_every_id_once(odd_docs, no_docs, tokenizers_dir):
    path = f"{tokenizers_dir}/byte_bpe_50k.json"
    want = _encoded(odd_docs, path)
    pieces = pack_documents(odd_docs, path, capacity=256).collect()
    got = {i: [] for i in want}
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert piece.start == len(got[piece.doc_id]) and piece.doc_tokens == len(want[piece.doc_id])
        got[piece.doc_id] += _ids(piece.ids)
    assert got == want
    end = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == end.get(piece.sequence_id, 0)
        end[piece.sequence_id] = piece.offset + piece.length
    assert max(end.values()) <= 256 and sum(end.values()) > 0.9 * 256 * len(end)
    assert pack_documents(no_docs, path).collect() == []


def test_passages_with_few_copies_shrink_to_a_few_symbols():
    draw = np.random.default_rng(11)
    passage = draw.integers(2, 40_000, 1000)
    ids = np.concatenate([np.r_[passage, 1] for _ in range(5)]).astype(np.uint32)
    symbols, _, first_rule, rules, _ = compress(ids, ids == 1)
    assert len(symbols) <= 5 * 12
    assert (expand(symbols, first_rule, rules) == ids).all()


def test_store_keeps_null_and_negative_ids(spark, tokenizers_dir, workdir):
    docs = spark.createDataFrame([(None, "a"), (-1, "b"), (0, None)], "doc_id long, text string")
    write_token_store(docs, f"{tokenizers_dir}/word_bpe_49k.json", f"{workdir}/ids")
    stored = read_token_store(spark, f"{workdir}/ids").orderBy("start").collect()
    assert [(r["doc_id"], r["start"], r["n_tokens"]) for r in stored] == [(None, 0, 2), (-1, 2, 2), (0, 4, 1)]


def test_words_that_differ_in_case_are_looked_up_once(tokenizers_dir):
    path = f"{tokenizers_dir}/word_bpe_49k.json"
    with open(path, "rb") as f:
        tokenizer = UnitTokenizer(f.read())
    whole = Tokenizer.from_file(path)
    # The last two hold capitals with accents that join with small letters only.
    texts = ["Harbour harbour HARBOUR", "hArbour \u00c9t\u00e9 \u00e9t\u00e9", "H\u0331arbour T\u0308 J\u030c", "W\u030a x\u0323Y\u030a"]
    found = [_ids(ids) for ids in tokenizer.encode_all(pa.array(texts))]
    assert found == [whole.encode(text, add_special_tokens=False).ids for text in texts]
    looked_up = []
    tokenizer._memory._compute = lambda unit: looked_up.append(unit) or b""
    tokenizer.encode_all(pa.array(["Lantern lantern LANTERN"]))
    assert looked_up == ["lantern"]


def test_whole_blocks_expand_to_their_ids():
    rng = np.random.default_rng(5)
    for ids in (np.tile(np.arange(3, 40, dtype=np.uint32), 300), rng.integers(0, 9, 20_000).astype(np.uint32)):
        ends = np.arange(1, len(ids) + 1) % 1000 == 0
        ends[-1] = True
        symbols, _, first_rule, rules, lengths = compress(ids, ends)
        assert (expand_block(symbols, first_rule, rules, lengths) == ids).all()
