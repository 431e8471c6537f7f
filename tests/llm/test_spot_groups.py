"""Groups by spot signatures equal those of comparing all documents with all."""

import random

import numpy as np
import pytest

from cabmetrics.llm import spot_groups
from cabmetrics.llm.spot_groups import rare_first, similar_groups
from cabmetrics.llm.spot_signatures import likeness, signatures

ANCHORS = ["the", "of", "and", "a"]


def _texts():
    """Made-up texts: groups of edited copies, some around the threshold, that all share common phrases."""
    draw = random.Random(11)
    common = [f"the shared{i % 7} phrase{i % 5}" for i in range(12)]
    texts = []
    for size in [1] * 40 + [2, 3, 5, 30]:
        phrases = [f"{draw.choice(ANCHORS)} w{draw.randrange(10**6)} x{draw.randrange(9)}" for _ in range(draw.randint(3, 90))]
        for _ in range(size):
            copy = [p if draw.random() > 0.06 else f"the edit{draw.randrange(10**6)} here" for p in phrases]
            texts.append(" ".join(copy + draw.sample(common, 4)))
    draw.shuffle(texts)
    return texts


def _groups_by_comparing_all(docs, least):
    sets = {i: signatures(text or "") for i, text in docs}
    group = {i: i for i, _ in docs}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and len(sets[i]) and len(sets[j]) and likeness(sets[i], sets[j]) >= least:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    return group


@pytest.mark.parametrize("least", [0.5, 0.8])
@pytest.mark.parametrize("block_rows", [512, 8])
def test_equals_comparing_all(spark, monkeypatch, least, block_rows):
    monkeypatch.setattr(spot_groups, "BLOCK_ROWS", block_rows)
    texts = _texts()
    docs = list(enumerate([None, "", " ", *texts, texts[0], texts[0], "the", "of the"]))
    rows = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, component_id string")
    got = {r.doc_id: r.component_id for r in similar_groups(rows, least=least).collect()}
    want = _groups_by_comparing_all(docs, least)
    assert got == want and 10 < len(set(want.values())) < len(want) - 20


def test_odd_rows(spark, no_docs):
    assert similar_groups(no_docs).collect() == []
    docs = [(5, "the one text"), (5, "the other text"), (3, "the other text"), (None, "the one text"), (9, None)]
    found = similar_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (3, 3), (5, 3), (5, 3), (9, 9)]


def test_common_signatures_come_last():
    spots = np.array([2, 5, 7, 9], np.uint32)
    common, counts = np.array([2, 7, 8], np.uint32), np.array([30, 20, 50])
    assert rare_first(spots, common, counts).tolist() == [5, 9, 7, 2]
    assert rare_first(spots, common[:0], counts[:0]).tolist() == [2, 5, 7, 9]
