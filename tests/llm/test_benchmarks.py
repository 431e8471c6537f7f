"""Passages of items in documents and ranked search, against brute force over made-up rows."""

import math
import re
from collections import Counter

import pytest

from cabmetrics.llm.decontamination import find_item_passages
from cabmetrics.llm.ranked_search import rank_documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

ITEMS = [
    (7, "The quick brown fox is jumping over a lazy dog"),
    (7, "word1 and THE thing1, word2 and the thing2, word3 and the thing3, word4 and the thing4"),
    (3, "It's  12"),
    (4, "x"),
    (5, "aa " * 14),
    (6, "word1 and the thing1 word2 and the thing2 word3 and the thing3"),
    (8, "日本語 の"),
    (9, None),
    (10, " ?! "),
    (None, "x"),
]
EXTRA = [
    (20, "aa " * 30 + "b " + "aa " * 9),
    (21, "over a lazy dog. The quick brown fox is jumping over"),
    (22, "the Quick-brown\nfox is... jumping over a lazy DOG x it s 12"),
    (23, "It's 12 it's 13 word1"),
    (24, "É é x"),
]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


@pytest.fixture()
def items(spark):
    rows = [(i, text, "clash", n) for n, (i, text) in enumerate(ITEMS)]
    return spark.createDataFrame(rows, "item_id long, text string, doc_id string, score long")


@pytest.fixture()
def docs(spark, odd_docs):
    extra = spark.createDataFrame([(i, text, "src", i) for i, text in EXTRA], odd_docs.schema)
    return odd_docs.unionByName(extra)


def _hits(text, length):
    text, hit, found = words(text), set(), set()
    for item, content in ITEMS:
        content = words(content)
        n = min(length, len(content))
        if item is None or not n:
            continue
        for a in range(len(content) - n + 1):
            for b in range(len(text) - n + 1):
                if text[b : b + n] == content[a : a + n]:
                    found.add(item)
                    hit.update(range(b, b + n))
    spans = []
    for place in sorted(hit):
        if spans and spans[-1][1] == place:
            spans[-1][1] += 1
        else:
            spans.append([place, place + 1])
    return len(text), [tuple(span) for span in spans], sorted(found)


@pytest.mark.parametrize("length, block_bytes", [(10, 1 << 20), (4, 1 << 20), (10, 60), (1, 1 << 20)])
def test_passages_equal_brute_force(docs, items, length, block_bytes):
    # with small blocks the documents are searched several times, and the hits are joined
    found = find_item_passages(docs, items, words=length, block_bytes=block_bytes).collect()
    got = {r["doc_id"]: (r["n_words"], [tuple(hit) for hit in r["hits"]], r["item_ids"]) for r in found}
    short = {r["doc_id"]: r["text"] for r in docs.collect() if len(r["text"] or "") < 10_000}
    assert len(got) == docs.count()
    for doc_id, text in short.items():
        assert got[doc_id] == _hits(text, length), doc_id


def test_repeated_rows_and_empty_tables(docs, items, no_docs):
    one = docs.where("doc_id = 20")
    twice = find_item_passages(one.unionByName(one), items).collect()
    assert len(twice) == 2 and twice[0] == twice[1]
    assert find_item_passages(no_docs, items).count() == 0
    assert {len(r["hits"]) for r in find_item_passages(docs, items.limit(0)).collect()} == {0}


def _ranking(rows, k):
    counts = {i: Counter(words(text)) for i, text in rows}
    n_docs, n_terms = sum(map(bool, counts.values())), sum(map(Counter.total, counts.values()))
    held = Counter(term for count in counts.values() for term in count)
    terms = {}
    for item, text in ITEMS:
        if item is not None:
            terms.setdefault(item, set()).update(words(text))
    for item, wanted in terms.items():
        scores = []
        for doc, count in counts.items():
            longer = 50 + 50 * count.total() * n_docs // n_terms
            score = 0
            for term in wanted & count.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1)))
                score += weight * (1_000_000_000 * count[term] // (1000 * count[term] + 20 * longer))
            if score > 0:
                scores.append((-score, doc))
        for rank, (score, doc) in enumerate(sorted(scores)[:k], 1):
            yield item, rank, doc, -score


@pytest.mark.parametrize("k, block_bytes", [(50, 1 << 20), (2, 1 << 20), (3, 60)])
def test_ranking_equals_brute_force(docs, items, k, block_bytes):
    got = rank_documents(docs.repartition(3), items, k=k, block_bytes=block_bytes).collect()
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    assert sorted(map(tuple, got)) == sorted(_ranking(rows, k))


def test_ranking_of_empty_tables(docs, items, no_docs):
    assert rank_documents(no_docs, items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0


def test_partial_sums_beyond_doubles_are_added_as_integers(monkeypatch, docs, items):
    want = sorted(map(tuple, rank_documents(docs, items).collect()))
    # few terms a product, as for very heavy weights
    monkeypatch.setattr("cabmetrics.llm.ranked_search._EXACT", 5_000_000_000)
    assert sorted(map(tuple, rank_documents(docs, items).collect())) == want
