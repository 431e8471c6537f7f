import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from cabmetrics.llm import near_duplicates
from cabmetrics.llm.near_duplicates import near_duplicate_groups, spanning_links
from cabmetrics.llm.repeated_passages import remove_repeats, replace_texts
from cabmetrics.llm.vector_links import link_vectors


def _components(ids, linked):
    least = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def _copies():
    """Made-up texts: a base text, copies with more and more words replaced, and strangers."""
    draw = random.Random(4)
    base = [f"w{draw.randrange(5000)}" for _ in range(300)]
    texts = []
    for edits in [0, 0, *range(1, 40)]:
        words = list(base)
        for at in draw.sample(range(300), edits):
            words[at] = f"e{draw.randrange(10**6)}"
        texts.append(" ".join(words))
    return texts + [" ".join(f"v{draw.randrange(9000)}" for _ in range(n)) for n in (1, 2, 40, 900)]


def test_near_duplicates_equal_brute_force(spark, odd_docs, no_docs):
    rows = [(row.doc_id, row.text) for row in odd_docs.collect()]
    rows += [(100 + i, text) for i, text in enumerate(_copies())]
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    linked = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    ]
    least = _components(list(sets), linked)
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=85)
    assert {tuple(r) for r in got.collect()} == {(i, len(s), least[i]) for i, s in sets.items()}
    assert near_duplicate_groups(no_docs).collect() == []


def test_documents_are_compared_once(spark, monkeypatch):
    """The search for components reads its links several times, so they must not be computed anew each time."""
    plans = []

    def noted(links):
        plans.append(links._jdf.queryExecution().toString())
        return connected_components(links)

    connected_components = near_duplicates.connected_components
    monkeypatch.setattr(near_duplicates, "connected_components", noted)
    docs = spark.createDataFrame(list(enumerate(_copies())), "doc_id long, text string")
    assert near_duplicate_groups(docs).where("doc_id <> component_id").count() > 0
    assert len(plans) == 2 and not any("MapInArrow" in plan for plan in plans)


def test_links_of_a_large_group_grow_with_its_rows():
    """Two groups dealt into five blocks; within a group, rows of the same parity are alike, and two others."""
    ids = np.arange(100, 160)
    group, block = ids % 3 == 0, ids % 5
    near = (group[:, None] == group) & (ids[:, None] % 2 == ids % 2)
    near[0, 1] = near[1, 0] = True
    links = []
    for first in range(5):
        for second in range(first, 5):
            rows = np.flatnonzero((block == first) | (block == second))
            found = spanning_links(ids[rows], near[np.ix_(rows, rows)], block[rows])
            links += zip(*found.to_pydict().values()) if found else []
    pairs = [(ids[i], ids[j]) for i, j in zip(*np.nonzero(near))]
    assert _components(ids.tolist(), links) == _components(ids.tolist(), pairs)
    # Each of the four kinds of rows needs one link less than it has rows in a block, and one for every two blocks.
    assert len(links) <= len(ids) - 4 * 5 + 4 * 10 + 1


def _without_repeats(texts):
    seen, kept = set(), []
    for text in texts:
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i : i + 100])
        spans = sum(i - 1 not in gone for i in gone)
        kept.append((len(data), bytes(b for i, b in enumerate(data) if i not in gone), spans))
    return kept


def test_repeated_passages_equal_brute_force(spark, odd_docs, no_docs):
    copies = [text for text in _copies() if len(text) > 1000][:12]
    texts = [row.text for row in odd_docs.orderBy("doc_id").collect()][:9] + copies + [copies[0][50:149], copies[0][50:150]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_bytes, bytes(r.kept), r.n_spans) for r in remove_repeats(docs).collect()}
    assert got == dict(enumerate(_without_repeats(texts)))
    assert remove_repeats(no_docs).collect() == []
    replaced = replace_texts(odd_docs)
    assert replaced.columns == odd_docs.columns and replaced.count() == odd_docs.count()


def test_repeated_rows_keep_their_text(spark):
    """Made-up texts: a document whose row is repeated, a later copy, and another text with the same id."""
    first, other = _copies()[0], _copies()[-1]
    rows = [(1, first), (1, first), (2, first + other), (3, other[:300]), (3, other[300:] + first), (3, other[:300])]
    want = sorted([(1, first), (1, first), (2, other), (3, ""), (3, ""), (3, "")])
    for parts in (1, 6):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        assert sorted((r.doc_id, bytes(r.kept).decode()) for r in remove_repeats(docs).collect()) == want


def test_repeats_are_found_anywhere_in_long_texts(spark):
    """Made-up letters, over 16 MiB of them, with repeats near the end and where slices meet."""
    long = np.random.default_rng(8).integers(97, 123, (1 << 24) + 900_000, np.uint8).tobytes().decode()
    passages = [long[at : at + 500] for at in (1000, (1 << 18) - 250, (1 << 24) - 250, (1 << 24) + 700_001)]
    docs = spark.createDataFrame([*enumerate(passages), (9, long)], "doc_id long, text string")
    want = long
    for passage in passages:
        want = want.replace(passage, "")
    row = remove_repeats(docs).where("doc_id = 9").first()
    assert row.n_spans == len(passages) and bytes(row.kept).decode() == want


def test_pipeline_keeps_one_of_repeated_rows(spark):
    first, other = _copies()[0], _copies()[-1]
    rows = [(1, first), (1, first), (2, first), (3, other), (4, None), (4, None), (None, other), (None, other)]
    docs = spark.createDataFrame([(*row, len(row[1] or "")) for row in rows], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.coalesce(1), "")
    left = corpus_pipeline.cut_repeated_passages(spark, kept, "")
    assert kept.columns == left.columns == docs.columns
    want = [(1, first), (3, other), (4, None), (None, other), (None, other)]
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter(want)


def test_pipeline_drops_only_documents_it_emptied(spark):
    text = _copies()[0]
    docs = spark.createDataFrame([(1, text), (2, text), (3, ""), (4, None)], "doc_id long, text string")
    left = corpus_pipeline.cut_repeated_passages(spark, docs.withColumn("n_chars", F.length("text")), "")
    assert {r.doc_id: r.text for r in left.collect()} == {1: text, 3: "", 4: None}


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 16))
    vectors = [c + s * draw.normal(size=16) for c in centres for s in (0, 0, 0.05, 0.1, 0.12, 0.15, 0.2)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, rows[0][1], None), (904, [], 1), (905, [None, 1.0], 1)]
    schema = "vec_id long, embedding array<double>, label int"
    unit = np.array([v / np.linalg.norm(v) for v in vectors])
    near = unit @ unit.T >= 0.98
    linked = [(i, j) for i in range(len(rows)) for j in range(i) if near[i, j] and i % 2 == j % 2]
    least = _components(range(len(rows)), linked)
    count = {i: sum(i in pair for pair in linked) for i in least}
    got = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(spark.createDataFrame(rows + odd, schema)).collect()}
    assert linked and got == {i: (count[i], least[i]) for i in least} | {i: (0, i) for i, _, _ in odd}
    assert link_vectors(spark.createDataFrame([], schema)).collect() == []
