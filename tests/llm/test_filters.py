"""Quality, toxicity and near-duplicates on made-up documents."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest

from ledgerline.llm import near_duplicates as near_dup_module
from ledgerline.llm.components import connected_components
from ledgerline.llm.decontamination import Pieces
from ledgerline.llm.near_duplicates import near_duplicates, without_near_duplicates
from ledgerline.llm.quality import chosen_documents, resample
from ledgerline.llm.tables import kth_largest
from ledgerline.llm.toxicity import _toxic_words, maximal_segments, score_toxicity, without_toxic

DOC = "doc_id bigint, text string, label string, weight string, component string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in texts], DOC).repartition(4)


def _prose(rng, n, words=400):
    return [rng.choice(["the", "of", "and", f"word{rng.randrange(words)}"]) for _ in range(n)]


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up prose; every fifth text is junk and every seventh holds made-up insults."""
    rng = random.Random(11)
    texts = []
    for i in range(600):
        words = _prose(rng, rng.randrange(20, 200))
        if i % 5 == 0:
            words = [f"{w.upper()}!!" for w in words]
        elif i % 7 == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["blockhead,", "nitwit", "Dunce."]))
        texts.append((i, " ".join(words)))
    labels = spark.createDataFrame([(i, int(i % 5 > 0), int(i % 5 > 0 and i % 7 == 0)) for i in range(400)]
                                   + [(None, 1, 1), (5, None, None), (77777, 0, 1)],
                                   "doc_id bigint, quality int, toxic int")
    return texts, labels


def test_quality_keeps_good_and_drops_junk(spark, labelled):
    texts, labels = labelled
    docs = _docs(spark, texts + [(1000, None), (1001, ""), (1, texts[1][1])])
    kept = chosen_documents(docs, labels)
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert kept.columns == docs.columns
    assert sorted(ids) == sorted([1] + [i for i in range(600) if i % 5])
    assert resample(docs, labels.limit(0)).where("chosen").count() == 601  # nothing to part good from bad by
    assert resample(docs.limit(0), labels).count() == 0


def test_quality_keeps_long_good_documents_without_a_label(spark):
    rng = random.Random(6)
    texts = []  # made-up prose with many rare words; every fifth text is short junk
    for i in range(400):
        words = _prose(rng, 300, 20_000) if i % 5 else [f"{w.upper()}!!" for w in _prose(rng, 12)]
        texts.append((i, " ".join(words)))
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(200)], "doc_id bigint, quality int")
    kept = {r.doc_id for r in chosen_documents(_docs(spark, texts), labels).select("doc_id").collect()}
    assert [i for i in range(200, 400) if i % 5 and i not in kept] == []


def test_kth_largest(spark):
    values = [random.Random(4).randrange(-10**12, 10**12) for _ in range(500)] + [7] * 50
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v bigint")
    for k in (1, 77, 300, 550):
        assert kth_largest(df, "v", k) == sorted(values, reverse=True)[k - 1]
    assert kth_largest(df, "v", 551) is None


def test_toxicity_on_held_out_documents(spark, labelled):
    texts, labels = labelled
    docs = _docs(spark, texts + [(1000, None), (1001, ""), (None, "nitwit and more of the word1")])
    rows = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    held_out = range(400, 600)
    assert [i for i in held_out if rows[i].score >= 0.5] == [i for i in held_out if i % 5 and i % 7 == 0]
    assert all(0 <= r.score <= 1 for r in rows.values()) and rows[1000].score == rows[1001].score < 0.5
    words = texts[406][1].lower().replace(",", "").replace(".", "").split()
    assert [words[a] in ("blockhead", "nitwit", "dunce") for a in rows[406].starts] == [True]
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 603 - 1 - sum(1 for i in range(600) if i % 5 and i % 7 == 0)
    assert score_toxicity(docs, labels.limit(0)).where("score >= 0.5").count() == 0
    assert score_toxicity(docs.limit(0), labels).count() == 0


def test_no_toxic_word_is_left_out_for_their_number(spark):
    # Made-up words: 120,000 of them, each in six of 60 toxic documents and in no other.
    toxic = [" ".join(f"x{w}" for w in range(d, 120_000, 10)) for d in range(10)]
    texts = [f"{toxic[i % 10]} copy {i}" for i in range(60)] + [f"plain words {i}" for i in range(600)]
    sample = spark.createDataFrame([(i, int(i < 60)) for i in range(660)], "doc_id bigint, label int")
    words = _toxic_words(_docs(spark, enumerate(texts)).select("doc_id", "text"), sample)
    assert len(words) >= 120_000


def test_rare_words_of_toxic_documents_only_count(spark):
    rng = random.Random(5)
    texts = []
    for i in range(3000):  # made-up insults, each in six toxic documents and in no other
        texts.append((i, " ".join(_prose(rng, 40) + ([f"insult{i // 50 % 10}"] if i % 50 == 0 else []))))
    labels = spark.createDataFrame([(i, int(i % 50 == 0)) for i in range(2500)], "doc_id bigint, toxic int")
    flagged = score_toxicity(_docs(spark, texts), labels).where("score >= 0.5").select("doc_id").collect()
    assert sorted(r.doc_id for r in flagged) == list(range(0, 3000, 50))


def _segments_by_definition(scores):
    """Take the best segment, then the same left and right of it."""
    best = max(((sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)),
               default=(0, 0, 0, 0))
    total, _, a, b = best
    if total <= 0:
        return []
    return (_segments_by_definition(scores[:a]) + [(a, b, total)]
            + [(a2 + b, b2 + b, t) for a2, b2, t in _segments_by_definition(scores[b:])])


def test_maximal_segments_follow_their_definition():
    rng = random.Random(2)
    for _ in range(300):
        scores = [rng.choice([-0.5, -0.5, -0.5, rng.uniform(0.1, 3)]) for _ in range(rng.randrange(25))]
        places = [i for i, s in enumerate(scores) if s > 0]
        got = maximal_segments(places, [scores[i] for i in places], 0.5)
        want = _segments_by_definition(scores)
        assert [g[:2] for g in got] == [w[:2] for w in want]
        assert [g[2] for g in got] == pytest.approx([w[2] for w in want])


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 540)] + [(7, 7), (9, 8), (8, 9), (8, 9)]
    random.Random(1).shuffle(edges)
    df = spark.createDataFrame(edges, "u bigint, v bigint")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys(range(500, 540), 500), 8: 8, 9: 8}
    assert connected_components(df.limit(0)).count() == 0


def test_components_of_few_links_are_kept_in_few_files(spark):
    names = {"spark.sql.shuffle.partitions": "97", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    old = set(folder.glob("rdd-*"))
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)], "u bigint, v bigint")
    try:
        for name, value in names.items():
            spark.conf.set(name, value)
        assert {r.component for r in connected_components(edges).collect()} == {0}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    files = [len(list(step.glob("part-*"))) for step in set(folder.glob("rdd-*")) - old]
    assert files and max(files) <= 3 * spark.sparkContext.defaultParallelism


def test_links_of_a_tile_join_what_belongs_together():
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.integers(0, 2**63, 20_000, dtype=np.uint64)) for _ in range(100)]  # long and unlike
    base = sets[0]
    chain = [np.sort(np.concatenate([base[600 * i:], sets[1][:600 * i]])) for i in range(1, 6)]
    sets += chain
    marks = [m.astype(np.uint8).tobytes() for m in near_dup_module.signatures(sets)]
    rows = list(zip(range(len(sets)), range(len(sets)), marks, (s.tobytes() for s in sets)))
    links = list(near_dup_module._joining_links(rows, 85))
    assert {i for link in links for i in link} == {0, *range(100, 105)} and len(links) == 5


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


@pytest.mark.parametrize("tile_docs, tile_shingles", [(2_000, 1_000_000), (3, 150)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, tile_docs, tile_shingles):
    monkeypatch.setattr(near_dup_module, "TILE_DOCS", tile_docs)
    monkeypatch.setattr(near_dup_module, "TILE_SHINGLES", tile_shingles)
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randrange(1, 150))) for _ in range(60)]
    for base in list(texts[:25]):  # chains of copies, each a little further from the first
        words = base.split()
        for _ in range(8):
            words[rng.randrange(len(words))] = f"w{rng.randrange(5000)}"
            texts.append(" ".join(words))
    texts += [None, "", " \n", None, "One two", "one  TWO", "one two three", texts[3], texts[3].upper(), "É a b c d e"]
    order = rng.sample(range(10_000), len(texts))
    sets = {i: _shingles(t) for i, t in zip(order, texts)}
    component = {i: i for i in sets}

    def find(i):
        while component[i] != i:
            i = component[i]
        return i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                component[high] = low
    docs = _docs(spark, list(zip(order, texts)))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}
    first = docs.where("text is not null").limit(1)
    assert without_near_duplicates(docs.union(docs)).count() == len({find(i) for i in sets})
    assert near_duplicates(first).count() == 1 and near_duplicates(docs.limit(0)).count() == 0


def test_long_items_are_found_without_allowed_errors():
    words = [f"word{i}" for i in range(200)]
    pieces = Pieces([(7, " ".join(words))], error_share=0.0, min_words=8)
    changed = " ".join(words[:100] + ["other"] + words[101:])
    texts = [f"before {' '.join(words)} after".encode(), changed.encode()]
    assert list(pieces.matches(texts)) == [(0, 7, 1, 200, 0)]
