"""The parallel running sum and dense numbering, against plain Python."""

from __future__ import annotations

import itertools
import random

from vireo.operators.indexing import dense_index, running_sum


def test_global_running_sum_across_ranges(spark):
    rnd = random.Random(2)
    rows = [(i, rnd.randint(-5, 9)) for i in rnd.sample(range(1000), 300)]
    df = spark.createDataFrame(rows, "k long, x long")
    got = {r.k: r.x_cum for r in running_sum(df, ["k"], ["x"], n_ranges=7).collect()}
    want = dict(zip(sorted(k for k, _ in rows), itertools.accumulate(x for _, x in sorted(rows))))
    assert got == want


def test_grouped_running_sum_with_a_hot_group(spark):
    rnd = random.Random(4)
    # One group holds most rows, so it spans several ranges.
    rows = [(0 if rnd.random() < 0.7 else rnd.randint(1, 5), t, rnd.randint(0, 3)) for t in range(400)]
    df = spark.createDataFrame(rows, "g long, t long, x long")
    got = {(r.g, r.t): r.x_cum for r in running_sum(df, ["t"], ["x"], partition_cols=["g"], n_ranges=6).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        total = 0
        for _, t, x in sorted(r for r in rows if r[0] == g):
            total += x
            want[(g, t)] = total
    assert got == want


def test_dense_index_is_order_preserving_and_dense(spark):
    values = ["b", "a", "c", "a", None, "B"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = {r.s: r.idx for r in dense_index(df, "s").collect()}
    assert got == {"B": 0, "a": 1, "b": 2, "c": 3}


def test_prior_min_with_a_hot_group(spark):
    from vireo.operators.indexing import prior_min
    rnd = random.Random(8)
    rows = [(0 if rnd.random() < 0.7 else rnd.randint(1, 4), t, rnd.randint(0, 50)) for t in range(300)]
    df = spark.createDataFrame(rows, "g long, t long, x long")
    got = {(r.g, r.t): r.prior for r in prior_min(df, ["t"], "x", ["g"], n_ranges=5).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        best = None
        for _, t, x in sorted(r for r in rows if r[0] == g):
            want[(g, t)] = best
            best = x if best is None else min(best, x)
    assert got == want
