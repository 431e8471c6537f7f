"""Aligned tokens of two tokenizers against the libraries' own tokens, walked one by one."""

import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from cabmetrics.llm.alignment import align_documents

EXTRA = ["a   b  c ", "zero\0byte  x", "under▁score", "\n\n lines\n", "word word word", "naïve café ﬁ"]


@pytest.fixture(scope="module")
def files(tokenizers_dir):
    return os.path.join(tokenizers_dir, "byte_bpe_50k.json"), os.path.join(tokenizers_dir, "piece_bpe_32k.model")


def _tokens(files, text):
    """Ids and byte ends of both tokenizers; None if they don't stand for the text."""
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    encoded = first.encode(" " + text, add_special_tokens=False)
    ends, at = [], 0
    for i in range(len(encoded.ids)):
        # a byte-level token has one character a byte
        at += len(encoded.tokens[i])
        ends.append(at)
    second = SentencePieceProcessor(model_file=files[1])
    ids = second.encode(text)
    pieces = [
        bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
        for i in ids
    ]
    if b"".join(pieces) != (" " + text).encode():
        return None
    assert ByteLevel().decode(encoded.tokens) == " " + text
    return encoded.ids, ends, ids, [len(b"".join(pieces[: i + 1])) for i in range(len(pieces))]


def _brute_force(files, texts):
    links, counts, rows = {}, Counter(), {}
    for doc, text in texts.items():
        found = _tokens(files, text) if text else None
        rows[doc] = (0, 0, 0, 0, 0, 0, "")
        if not found:
            continue
        a, a_ends, b, b_ends = found
        links[doc] = [
            (x, y)
            for i, x in enumerate(a)
            for j, y in enumerate(b)
            if max([0, *a_ends][i], [0, *b_ends][j]) < min(a_ends[i], b_ends[j])
        ]
        counts.update(set(links[doc]))
        groups, i, j = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            k, m = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append(",".join(map(str, a[i:k])) + "|" + ",".join(map(str, b[j:m])))
            i, j = k, m
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        rows[doc] = (len(a), len(b), len(groups), len(links[doc]), 0, 0, digest)
    highest = {}
    for (x, _), n in counts.items():
        highest[x] = max(n, highest.get(x, 0))
    for doc, linked in links.items():
        best = sum(counts[pair] == highest[pair[0]] for pair in linked)
        rows[doc] = (*rows[doc][:4], best, sum(counts[pair] for pair in linked), rows[doc][6])
    return rows


@pytest.fixture()
def docs(spark, odd_docs):
    rows = [(100 + i, text, "x", 0) for i, text in enumerate(EXTRA + EXTRA[:1])]
    return odd_docs.where("length(text) < 5000 OR text IS NULL").unionByName(spark.createDataFrame(rows, odd_docs.schema))


@pytest.mark.parametrize("block_pairs", [4_000_000, 20])
def test_equals_brute_force(docs, files, block_pairs):
    got = align_documents(docs, *files, block_pairs=block_pairs).collect()
    want = _brute_force(files, {r["doc_id"]: r["text"] for r in docs.collect()})
    assert len(got) == len(want)
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == want
    assert want[102] == (0,) * 6 + ("",)


def test_many_copies_count_like_any_others(spark, files):
    # more than a thousand rows, so that only one text counts as common
    rows = [(i, "the same text" if i % 2 else f"text {i}") for i in range(2400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = align_documents(docs, *files)
    assert got.count() == 2400 == got.select("doc_id").distinct().count()
    same = got.where("doc_id % 2 = 1").drop("doc_id").distinct().collect()
    assert len(same) == 1 and same[0]["n_best"] == same[0]["n_links"] == 3
    assert same[0]["count_sum"] == 1200 * 2 + 2400


def test_long_text_and_empty_table(odd_docs, no_docs, files):
    long = align_documents(odd_docs.where("length(text) > 5000"), *files).first()
    assert long["n_a"] > 10_000 and long["n_links"] == long["n_a"] + long["n_b"] - long["n_groups"]
    assert align_documents(no_docs, *files).count() == 0
