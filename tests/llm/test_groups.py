"""Clusters of vectors, spelling variants and MinHash near duplicates against plain Python versions, on
invented rows with nulls, ties, repeats, missing ids, clashing column names, and none at all."""

import random
from collections import Counter
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest

from quarry.llm import clustering, minhash, spelling


def test_clusters(spark):
    dice = random.Random(1)
    rows = [(i, [dice.choice([-1.5, 0.0, 0.1, 2.25]) for _ in range(4)]) for i in range(300)] + [(7, [0.1] * 4), (None, [9.0] * 4)]
    odd = [(400, None), (401, [1.0] * 3), (402, [1.0, None, 1.0, 1.0]), (403, [float("nan")] * 4), (404, [float("inf")] * 4), (405, [1e9] * 4), (406, [])]
    schema = "vec_id long, embedding array<double>, cluster int, sums int, vector string"
    df = spark.createDataFrame([(*r, 1, 2, "x") for r in rows + odd], schema).repartition(3)
    found = clustering.cluster(df, clusters=5, rounds=3, dimensions=4, scale=10).collect()

    vectors = np.floor(10 * np.array([v for _, v in rows])).astype(int)
    key = lambda j: ("g" if rows[j][0] is None else sha256(f"2:{rows[j][0]}".encode()).hexdigest(), vectors[j].tolist())
    centroids = vectors[sorted(range(len(rows)), key=key)[:5]]
    for step in range(4):
        apart = ((vectors[:, None] - centroids) ** 2).sum(2)
        nearest = apart.argmin(1)
        for k in set(nearest) if step < 3 else ():
            centroids[k] = vectors[nearest == k].sum(0) // (nearest == k).sum()
    least = apart.min(1)
    names = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    want = [(i, k, d, least[nearest == k].sum(), least.sum(), names[k]) for (i, _), k, d in zip(rows, nearest, least)]
    assert Counter(map(tuple, found)) == Counter(want)
    assert clustering.cluster(df.where("vec_id > 400"), dimensions=4).count() == 0
    assert clustering.cluster(df.where("vec_id = 5"), dimensions=4).first().distance == 0


def test_subvectors_keep_every_vector():
    dice = np.random.default_rng(2)
    for part in (dice.integers(-3, 3, (500, 8)), np.zeros((100, 8), int), dice.integers(-9999, 9999, (50, 5))):
        blocks = clustering.subvectors(part)
        assert (np.hstack([dictionary[codes] for dictionary, codes in blocks]) == part).all()


def near(a, b):
    """Whether one inserted, deleted or replaced character turns one word into the other."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(counts, ratio):
    found = {}
    for word, n in counts.items():
        others = [w for w in counts if near(w, word)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        found[word] = (best if best and counts[best] >= ratio * n else None, n, len(others))
    root = lambda w: root(found[w][0]) if found[w][0] else w
    return {w: (form, root(w), n, k, counts.get(form)) for w, (form, n, k) in found.items()}


@pytest.mark.parametrize("group", [1 << 14, 2])
def test_spelling_variants(spark, monkeypatch, group):
    monkeypatch.setattr(spelling, "GROUP", group)
    dice = random.Random(3)
    words = {"".join(dice.choice("abé") for _ in range(dice.randint(2, 6))) for _ in range(200)} | {"aaaa", "aaaaa", "aaaaaa"}
    counts = {w: dice.choice([1, 2, 2, 5, 20, 300, 4000]) for w in sorted(words)}
    rows = [(w, n) for w, n in counts.items() for _ in range(n)] + [(None, 0)] * 3
    df = spark.createDataFrame(rows, "word string, n long")
    want = variants({w: n for w, n in counts.items() if n > 1 and len(w) > 2}, 4)
    got = spelling.variants(df, min_chars=3, min_count=2, ratio=4).collect()
    assert {r.word: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert any(root != form for form, root, *_ in want.values() if form)
    assert spelling.variants(df.where("word IS NULL")).count() == 0


def test_words(spark):
    texts = [(1, "Élan ÉLAN x-ray\nÿ×÷ 42 don't", 0), (2, None, 0), (3, "", 0), (None, "Z" * 50000, 0)]
    found = spelling.words(spark.createDataFrame(texts, "doc_id long, text string, word int")).collect()
    assert [r.word for r in found if r.doc_id == 1] == ["Élan", "Élan", "x", "ray", "ÿ×÷", "don", "t"]
    assert [r.word for r in found if r.doc_id is None] == ["z" * 50000]


def similar(texts, words, per_cent):
    """For each text its number of shingles and its group, as its first member's place."""
    sets = []
    for text in texts:
        tokens = (text or "").encode().lower().split()
        runs = range(max(1, len(tokens) - words + 1)) if tokens else ()
        sets.append({b" ".join(tokens[i : i + words]) for i in runs})
    group = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= per_cent * len(sets[i] | sets[j]):
            old, new = sorted((group[i], group[j]), reverse=True)
            group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


@pytest.mark.parametrize("group", [512, 3])
def test_near_duplicates(spark, monkeypatch, group):
    monkeypatch.setattr(minhash, "GROUP", group)
    dice = random.Random(4)
    texts = [None, "", " \t\n", "one", "ONE ", "É one", "é one"]
    for size in (12, 80, 300):
        words = [f"w{dice.randrange(10**6)}" for _ in range(size)]
        for _ in range(30):
            # A chain of edits: its ends have less in common than its neighbours.
            words = [f"w{dice.randrange(10**6)}" if dice.random() < 0.03 else w for w in words]
            texts.append(" ".join(words))
    texts += [texts[-1], texts[-1].upper(), " ".join(f"w{i}" for i in range(20000))]
    df = spark.createDataFrame([(i, t, 1, "x", 2) for i, t in enumerate(texts)], "doc_id long, text string, node int, band string, guest int").repartition(4)
    want = {i: (n, g, g == i) for i, (n, g) in enumerate(similar(texts, 2, 80))}
    assert {r.doc_id: tuple(r)[1:] for r in minhash.near_duplicates(df, words=2).collect()} == want
    assert 10 < len({g for _, g, _ in want.values()}) < 90


def test_near_duplicates_without_ids(spark):
    rows = [(None, "a b c"), (5, "a b c"), (None, "d e"), (None, "d e"), (None, None), (5, "other words")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter(map(tuple, minhash.near_duplicates(df, words=2).collect()))
    want = [(None, 2, 5, False), (5, 2, 5, True), (None, 1, None, True), (None, 1, None, True), (None, 0, None, True), (5, 1, 5, True)]
    assert found == Counter(want)
    assert minhash.near_duplicates(df.where("doc_id = 6")).count() == 0


def test_fewest_matches():
    least = minhash.fewest_matches(0.8, 1e-4)
    assert len(least) == 5 and all(a < b for a, b in zip(least, least[1:]))
    # Pairs exactly at the limit pass all batches almost always.
    agree = (np.random.default_rng(5).random((20000, 160)) < 0.8).cumsum(1)[:, 31::32]
    assert (agree >= least).all(1).mean() > 0.99
    assert (agree / 2 < least).any(1).all()
