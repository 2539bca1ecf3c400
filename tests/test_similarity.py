"""Exact set-similarity joins against brute force; LSH precision and recall."""

from __future__ import annotations

import math
import random

import pytest

from vireo.operators import lsh
from vireo.operators.evaluate import pair_precision_recall
from vireo.operators.setjoin import overlap_join, similarity_join


def _tokens(spark, sets, token_type="long"):
    rows = [(s, t) for s, toks in sets.items() for t in toks]
    return spark.createDataFrame(rows, f"set_id long, token {token_type}").distinct()


def _brute(sets, measure, threshold):
    out = {}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            A, B = set(sets[a]), set(sets[b])
            ov = len(A & B)
            if not A or not B:
                continue
            sim = {"jaccard": ov / len(A | B), "cosine": ov / math.sqrt(len(A) * len(B)), "overlap": ov}[measure]
            if sim >= threshold:
                out[(a, b)] = sim
    return out


def _join(spark, sets, measure, threshold):
    res = similarity_join(_tokens(spark, sets), measure, threshold).collect()
    return {(r.set_a, r.set_b): r.similarity for r in res}


def test_small_scores(spark):
    sets = {1: [1, 2, 3], 2: [2, 3, 4]}
    assert _join(spark, sets, "jaccard", 0.5) == {(1, 2): 0.5}
    assert _join(spark, sets, "cosine", 0.5) == pytest.approx({(1, 2): 2 / 3})


def _random_sets(seed, n_sets=70, universe=40):
    rnd = random.Random(seed)
    sets = {}
    for s in range(n_sets):
        base = rnd.sample(range(universe), rnd.randint(1, 12))
        # Planted near-copies of earlier sets, so that pairs exist at every level.
        if s > 5 and rnd.random() < 0.4:
            src = sets[rnd.randrange(s)]
            base = list(src[: max(1, len(src) - rnd.randint(0, 3))]) + rnd.sample(range(universe), rnd.randint(0, 2))
        sets[s] = sorted(set(base))
    # One hot token shared by most sets.
    for s in list(sets)[::2]:
        sets[s] = sorted(set(sets[s]) | {999})
    return sets


@pytest.mark.parametrize("measure,threshold", [("jaccard", 0.5), ("jaccard", 0.8), ("cosine", 0.5),
                                                ("cosine", 0.9), ("overlap", 3), ("overlap", 1)])
def test_exact_join_matches_brute_force(spark, measure, threshold):
    sets = _random_sets(11)
    got = _join(spark, sets, measure, threshold)
    want = _brute(sets, measure, threshold)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_sets_in_different_blocks_meet_once(spark):
    sets = _random_sets(4, n_sets=40)
    got = [(r.set_a, r.set_b, r.n_a, r.n_b, r.overlap) for r in overlap_join(_tokens(spark, sets), "overlap", 0, block_tokens=40).collect()]
    want = [(a, b, len(sets[a]), len(sets[b]), len(set(sets[a]) & set(sets[b]))) for a in sets for b in sets if a < b]
    assert sorted(got) == sorted(want)


def test_string_ids_use_binary_order(spark):
    rows = [("b", "x"), ("a", "x"), ("B", "x"), ("a", "y"), ("b", "y"), ("B", "y")]
    df = spark.createDataFrame(rows, "set_id string, token string")
    res = sorted((r.set_a, r.set_b) for r in similarity_join(df, "jaccard", 1.0).collect())
    assert res == [("B", "a"), ("B", "b"), ("a", "b")]


def test_minhash_join_has_precision_one_and_finds_high_similarity_pairs(spark):
    sets = _random_sets(5, n_sets=120)
    tokens = _tokens(spark, sets)
    found = lsh.minhash_join(tokens, "jaccard", 0.5, 25, 4)
    truth = similarity_join(tokens, "jaccard", 0.5)
    q = pair_precision_recall(found, truth, ["set_a", "set_b"]).first()
    assert q.n_truth > 0 and q.precision == 1.0
    high = {k for k, v in _brute(sets, "jaccard", 0.8).items()}
    assert high <= {(r.set_a, r.set_b) for r in found.collect()}


def test_cosine_lsh_join_precision_and_recall(spark):
    sets = _random_sets(3, n_sets=120)
    tokens = _tokens(spark, sets)
    found = lsh.minhash_join(tokens, "cosine", 0.5, 50, 2)
    truth = similarity_join(tokens, "cosine", 0.5)
    q = pair_precision_recall(found, truth, ["set_a", "set_b"]).first()
    assert q.precision == 1.0 and q.recall >= 0.7


def test_band_candidates_agree_with_signatures(spark):
    sets = _random_sets(9)
    sigs = {r.set_id: r.signature for r in lsh.minhash_signatures(_tokens(spark, sets), 100).collect()}
    got = {(r.set_a, r.set_b): r.n_bands
           for r in lsh.band_candidates(lsh.minhash_signatures(_tokens(spark, sets), 100), 25, 4).collect()}
    ids = sorted(sigs)
    want = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            n = sum(1 for k in range(25) if sigs[a][4 * k:4 * k + 4] == sigs[b][4 * k:4 * k + 4])
            if n:
                want[(a, b)] = n
    assert got == want


def test_precision_recall_nulls_for_empty_sets(spark):
    empty = spark.createDataFrame([], "item_a long, item_b long")
    q = pair_precision_recall(empty, empty).first()
    assert (q.n_found, q.n_truth, q.tp, q.precision, q.recall) == (0, 0, 0, None, None)
