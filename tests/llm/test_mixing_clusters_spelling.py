"""Source mixing, vector clusters and spelling variants against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from vireo.llm import clustering, mixing, spelling

WEIGHTS, SHARE, PASSES = (5, 2, 1), 1.5, 2


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected_targets(sizes):
    """Share out by weight; what a full source cannot take is shared again by the others."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(order)}
    left, open_, target = SHARE * sum(sizes.values()), set(order), {}
    while True:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] > PASSES * sizes[s] * total}
        if not full:
            return target | {s: left * weight[s] / total for s in open_}
        for s in full:
            target[s] = PASSES * sizes[s]
            left -= target[s]
        open_ -= full


@pytest.fixture(scope="module")
def mixed_rows():
    made = random.Random(5)
    texts = [" ".join(f"w{made.randrange(99)}" for _ in range(made.choice([0, 1, 3, 10, 60]))) for _ in range(300)]
    rows = [(i, text, made.choice(["a", "a", "a", "b", "ä", "", None, "z"])) for i, text in enumerate(texts)]
    return [*rows, (300, None, "a"), (301, "\t one word\n", "z"), (None, "no id", "b"), (None, "no id", "b"), (302, "", "empty")]


def test_mix_meets_the_targets_of_all_sources(spark, mixed_rows):
    documents = spark.createDataFrame(mixed_rows, "id long, text string, source string").repartition(5)
    out = mixing.mix(documents, "id", "text", "source", WEIGHTS, SHARE, PASSES)
    got = {(r["id"], r["size"]): r for r in out.collect()}
    assert out.count() == len(mixed_rows)
    sizes, took = defaultdict(int), defaultdict(int)
    for i, text, source in mixed_rows:
        sizes[source] += len(words(text))
        row = got[i, len(words(text))]
        assert 0 <= row["taken"] <= PASSES * row["size"]
        took[source] += row["taken"]
    for source, target in expected_targets(sizes).items():
        assert all(got[i, len(words(t))]["target"] == pytest.approx(target) for i, t, s in mixed_rows if s == source)
        # Two equal rows may share what is left of a budget and round it down.
        assert abs(took[source] - target) <= 1.5
    again = mixing.mix(documents.repartition(3), "id", "text", "source", WEIGHTS, SHARE, PASSES)
    assert sorted(map(str, again.collect())) == sorted(map(str, out.collect()))


def test_mixed_texts_hold_the_words_taken(spark, mixed_rows):
    documents = spark.createDataFrame([r for r in mixed_rows if r[0] is not None], "id long, text string, source string")
    taken = {r["id"]: r["taken"] for r in mixing.mix(documents, "id", "text", "source", WEIGHTS, SHARE, PASSES).collect()}
    texts, found = {r[0]: r[1] for r in mixed_rows}, Counter()
    for row in mixing.mixed_texts(documents, "id", "text", "source", WEIGHTS, SHARE, PASSES).collect():
        assert texts[row["id"]].startswith(row["text"]) and row["text"]
        found[row["id"]] += len(words(row["text"]))
    assert found == Counter({i: n for i, n in taken.items() if n})


def test_mix_of_nothing(spark):
    empty = spark.createDataFrame([], "id long, text string, source string")
    assert mixing.mix(empty, "id", "text", "source").collect() == []
    blank = spark.createDataFrame([(1, None, None), (2, " ", "a")], "id long, text string, source string")
    assert [(r["size"], r["target"], r["taken"]) for r in mixing.mix(blank, "id", "text", "source").collect()] == [(0, 0.0, 0)] * 2


def plain_clusters(vectors, k, rounds, scale):
    """Nearest centroids by full distances; ``vectors`` maps ids to components."""
    points = {i: [math.floor(scale * x) for x in v] for i, v in vectors.items()}
    centroids = [points[i] for i in sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for left in range(rounds, -1, -1):
        home = {i: min(range(len(centroids)), key=lambda c: (distance(p, centroids[c]), c)) for i, p in points.items()}
        if not left:
            return {i: (c, distance(points[i], centroids[c])) for i, c in home.items()}, centroids
        for c in range(len(centroids)):
            if held := [points[i] for i in home if home[i] == c]:
                centroids[c] = [sum(x) // len(held) for x in zip(*held)]


@pytest.mark.parametrize("spread", [1.5, 40.0])
def test_clusters_equal_full_distances(spark, spread):
    made = random.Random(3)
    # Few different values, so that ties and repeated vectors are common.
    vectors = {i: [made.choice([-1, -0.5, 0, 0.25, 1]) * spread for _ in range(4)] for i in range(400)}
    odd = [(-1, None), (-2, [1.0]), (-3, [1.0, None, 0.0, 0.0]), (-4, [math.nan] * 4), (-5, [math.inf] * 4), (-6, [1e30] * 4), (-7, [])]
    table = spark.createDataFrame([*vectors.items(), *odd], "id long, v array<double>").repartition(4)
    found, points = clustering.cluster(table, "id", "v", k=7, dims=4, scale=4.0)
    expected, centroids = plain_clusters(vectors, 7, 3, 4.0)
    assert points == centroids
    rows = clustering.with_inertia(found, points).collect()
    assert {r["id"]: (r["cluster"], r["distance"]) for r in rows} == expected
    assert {r["inertia"] for r in rows} == {sum(d for _, d in expected.values())}
    for row in rows:
        assert row["cluster_inertia"] == sum(d for c, d in expected.values() if c == row["cluster"])


def test_clusters_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [9.0, 9.0])], "id long, v array<float>")
    found, points = clustering.cluster(table, "id", "v", k=5, dims=2)
    assert len(points) == 3 and sorted(r["distance"] for r in found.collect()) == [0, 0, 0]
    found, points = clustering.cluster(table.where("id = 7"), "id", "v", k=5, dims=2)
    assert points == [] and clustering.with_inertia(found, points).collect() == []


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(counts, min_length, min_count, ratio):
    kept = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    form, near = {}, {}
    for word, n in kept.items():
        close = [w for w in kept if one_edit(word, w)]
        near[word] = len(close)
        best = min(close, key=lambda w: (-kept[w], w), default=None)
        form[word] = best if best and kept[best] >= ratio * n else None

    def root(word):
        return root(form[word]) if form[word] else word
    return {(w, form[w], root(w), n, near[w], kept.get(form[w])) for w, n in kept.items()}


@pytest.mark.parametrize("tile", [2, 2048])
def test_variants_equal_all_pairs(spark, tile, monkeypatch):
    monkeypatch.setattr(spelling.near_words, "__defaults__", (tile,))
    made = random.Random(11)
    counts = {"".join(made.choice("abé") for _ in range(made.randint(1, 8))): made.choice([1, 2, 3, 10, 60, 400, 3000]) for _ in range(500)}
    rows = spark.createDataFrame([*counts.items(), (None, 50)], "word string, n long").repartition(3)
    got = {tuple(r) for r in spelling.variants(rows, min_length=1, min_count=2, ratio=5).collect()}
    assert got == plain_variants(counts, 1, 2, 5)


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Über-Élan élan ÉLAN", None, "", "straße×tag l'été 12ab", "ab " * 70_000]
    got = {r["word"]: r["n"] for r in spelling.count_words(spark.createDataFrame([(t,) for t in texts], "text string"), "text").collect()}
    # × lies between the letters of the range and counts as one; only A-Z are lowered.
    assert got == {"Über": 1, "Élan": 2, "élan": 1, "straße×tag": 1, "l": 1, "été": 1, "ab": 70_001}


def test_variants_of_nothing(spark):
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).collect() == []
