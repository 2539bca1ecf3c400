"""Neighbourhood CF worked example, Pearson edge cases, evaluation, ALS behaviour."""

from __future__ import annotations

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from vireo.operators import evaluate, recommend

TRAIN = {1: {1: 5, 2: 3, 3: 4}, 2: {1: 4, 2: 2, 4: 5}, 3: {1: 1, 2: 5, 4: 2}, 4: {3: 2, 5: 4}, 5: {6: 3}}


def _train(spark, table=TRAIN):
    rows = [(u, i, float(r)) for u, items in table.items() for i, r in items.items()]
    return spark.createDataFrame(rows, "user_id long, item_id long, rating double")


def test_user_cf_worked_example(spark):
    pairs = spark.createDataFrame([(1, 4), (1, 5), (2, 3), (1, 6), (9, 1)], "user_id long, item_id long")
    got = {(r.user_id, r.item_id): r.prediction for r in recommend.user_cf_predict(_train(spark), pairs).collect()}
    assert got.keys() == {(1, 4), (1, 5), (2, 3)}
    assert got[(1, 4)] == pytest.approx(5.0)
    assert got[(1, 5)] == pytest.approx(4.0)
    assert got[(2, 3)] == pytest.approx(11 / 3)


def test_pearson_constant_ratings_give_zero_and_weights_are_bounded(spark):
    w = {(r.user_a, r.user_b): (r.n_shared, r.weight) for r in recommend.user_pearson(_train(spark)).collect()}
    assert w[(1, 2)] == (2, pytest.approx(1.0))
    assert w[(1, 3)] == (2, pytest.approx(-1.0))
    assert w[(1, 4)] == (1, 0.0)
    assert all(-1.0 <= v <= 1.0 for _, v in w.values())


def test_rmse_and_histogram(spark):
    pred = spark.createDataFrame([(1, 1, 1.0), (1, 2, 3.5), (2, 1, 0.0), (3, 3, 4.0)],
                                 "user_id long, item_id long, prediction double")
    truth = spark.createDataFrame([(1, 1, 1.5), (1, 2, 1.0), (2, 1, 5.0)], "user_id long, item_id long, rating double")
    r = evaluate.rmse(pred, truth).first()
    assert r.n == 3 and r.rmse == pytest.approx(math.sqrt((0.25 + 6.25 + 25) / 3))
    hist = [tuple(x) for x in evaluate.error_histogram(pred, truth).orderBy("bucket").collect()]
    assert hist == [(0, 1), (1, 0), (2, 1), (3, 0), (4, 1)]


def _planted(spark, n_users=60, n_items=40, rank=2, seed=3):
    rnd = random.Random(seed)
    U = [[rnd.uniform(0.5, 1.5) for _ in range(rank)] for _ in range(n_users)]
    V = [[rnd.uniform(0.5, 1.5) for _ in range(rank)] for _ in range(n_items)]
    rows = []
    for u in range(n_users):
        for i in range(n_items):
            if rnd.random() < 0.6:
                rows.append((10_000_000_000 + u, 7_000_000_000 + i, sum(a * b for a, b in zip(U[u], V[i]))))
    return spark.createDataFrame(rows, "user_id long, item_id long, rating double")


def test_als_recovers_planted_low_rank_matrix_and_is_repeatable(spark):
    ratings = _planted(spark)
    test = ratings.sample(fraction=0.1, seed=1)
    train = ratings.join(test, ["user_id", "item_id"], "left_anti")
    data = recommend.index_for_als(train, test)
    pred = recommend.als_raw_predictions(data, rank=2, reg=0.01, iters=15, seed=7)
    r = evaluate.rmse(pred, test).first()
    mu = train.agg(F.avg("rating")).first()[0]
    base = test.agg(F.sqrt(F.avg((F.col("rating") - mu) ** 2))).first()[0]
    assert r.rmse < 0.5 * base
    again = recommend.als_raw_predictions(data, rank=2, reg=0.01, iters=15, seed=7)
    a = sorted(tuple(x) for x in pred.collect())
    b = sorted(tuple(x) for x in again.collect())
    assert a == b


def test_als_drops_unseen_users_and_items(spark):
    train = _planted(spark, 10, 8)
    pairs = spark.createDataFrame([(1, 7_000_000_000), (10_000_000_000, 5), (10_000_000_000, 7_000_000_001)],
                                  "user_id long, item_id long")
    data = recommend.index_for_als(train, pairs)
    got = [(r.user_id, r.item_id) for r in recommend.als_raw_predictions(data, 2, 0.1, 5, 1).collect()]
    assert got == [(10_000_000_000, 7_000_000_001)]


def test_rescale_and_grid_selection(spark):
    pred = spark.createDataFrame([(1, 1, 2.0), (1, 2, 4.0), (2, 1, 3.0)], "user_id long, item_id long, prediction double")
    out = sorted(r.prediction for r in recommend.rescale(pred, 2.0, 4.0).collect())
    assert out == [0.0, 2.5, 5.0]
    same = sorted(r.prediction for r in recommend.rescale(pred, 3.0, 3.0).collect())
    assert same == [2.5, 2.5, 2.5]
    truth = spark.createDataFrame([(1, 1, 1.0), (1, 2, 5.0), (2, 1, 2.0)], "user_id long, item_id long, rating double")
    fast = recommend._rescaled_rmse(pred, truth, 0.0, 5.0)[0]
    slow = evaluate.rmse(recommend.rescale(pred, 2.0, 4.0), truth).first().rmse
    assert fast == pytest.approx(slow)


def test_als_grid_on_data_meets_baseline(spark, data_root):
    from vireo.plans import video
    d = f"{data_root}/sf0.001"
    grid = video.als_grid_rmse(spark, d).collect()
    assert len(grid) == 36 and sum(r.selected for r in grid) == 1
    best = min(grid, key=lambda r: r.rmse)
    assert best.selected and all(r.rmse >= 0 and math.isfinite(r.rmse) for r in grid)
    pred = video.als_predictions(spark, d)
    values = [r.prediction for r in pred.collect()]
    assert min(values) == pytest.approx(0.0) and max(values) == pytest.approx(5.0)
    hist = video.als_error_histogram(spark, d).collect()
    assert sum(r.n for r in hist) == len(values)


def test_rescaled_predictions_stay_in_range(spark):
    rng = random.Random(5)
    for _ in range(20):
        low, high = sorted((rng.uniform(-2, 3), rng.uniform(3, 7)))
        pred = spark.createDataFrame([(low,), (high,)], "prediction double")
        first, last = sorted(r.prediction for r in recommend.rescale(pred, low, high).collect())
        assert first == 0.0 and last <= 5.0 and math.isclose(last, 5.0)


@pytest.mark.parametrize("block", [3, 4096])
def test_top_unrated_equals_scoring_every_pair(spark, block):
    rnd = random.Random(2)
    users = {u: [rnd.uniform(-1, 1) for _ in range(3)] for u in range(8)}
    items = {i: [rnd.uniform(-1, 1) for _ in range(3)] for i in range(11)}
    # User 0 rated nothing, user 1 everything, user 2 all but one.
    rated = {(u, i) for u in users for i in items if u == 1 or u == 2 and i != 7 or u > 2 and rnd.random() < 0.4}
    table = lambda factors: spark.createDataFrame([*factors.items()], "id int, features array<float>")
    got = {(r.uidx, r["rank"]): (r.iidx, round(r.prediction, 5)) for r in recommend.top_unrated(
        table(users), table(items), spark.createDataFrame(sorted(rated), "uidx int, iidx int"), 4, block).collect()}
    want = {}
    for u, x in users.items():
        free = sorted((-sum(a * b for a, b in zip(x, items[i])), i) for i in items if (u, i) not in rated)
        want |= {(u, n + 1): (i, round(-score, 5)) for n, (score, i) in enumerate(free[:4])}
    assert got.keys() == want.keys() and all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-4 for k in want)


def test_recommendations_need_ratings(spark):
    out = recommend.recommend_unrated(_train(spark).where("false"))
    assert out.columns == ["user_id", "rank", "item_id", "prediction"] and out.count() == 0


def test_tiles_of_a_hot_item_hold_every_pair_once(spark):
    rnd = random.Random(6)
    rows = sorted({(u, 1 if rnd.random() < 0.6 else rnd.randint(2, 5)) for u in range(60)} | {(u, 1) for u in range(20)})
    train = spark.createDataFrame([(u, i, float(u % 5)) for u, i in rows], "user_id long, item_id long, rating double")
    pairs = lambda tile: sorted(map(tuple, recommend.corated_all_pairs(train, tile).select("user_a", "user_b", "item_id", "x", "y").collect()))
    want = sorted((a, b, i, float(a % 5), float(b % 5)) for a, i in rows for b, j in rows if i == j and a < b)
    assert pairs(7) == pairs(2000) == want


@pytest.mark.parametrize("block_ratings", [40, 500_000])
def test_weights_and_predictions_in_blocks_equal_plain_python(spark, block_ratings):
    rnd = random.Random(4)
    table = {u: {i: rnd.choice([1, 2, 2.5, 4, 5]) for i in rnd.sample(range(15), rnd.randint(1, 8))} for u in range(40)}
    table[40] = {i: 1 / 3 for i in range(6)}

    def weight(a, b):
        both = sorted(table[a].keys() & table[b].keys())
        x, y = ([table[u][i] for i in both] for u in (a, b))
        if len(set(x)) < 2 or len(set(y)) < 2:
            return len(both), 0.0
        return len(both), statistics.correlation(x, y)

    weights = {(a, b): weight(a, b) for a in table for b in table if a != b and table[a].keys() & table[b].keys()}
    pearson = recommend.user_pearson(_train(spark, table), block_ratings)
    got = {(r.user_a, r.user_b): (r.n_shared, r.weight) for r in pearson.collect()}
    assert got.keys() == {(a, b) for a, b in weights if a < b}
    assert all(got[k][0] == weights[k][0] and got[k][1] == pytest.approx(weights[k][1], abs=1e-9) for k in got)
    # No pair of users is ever a row of a shuffle.
    plan = pearson._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and plan.count("Join") == 1

    pairs = [(a, i) for a in table for i in range(15) if i not in table[a]]
    want = {}
    for a, i in pairs:
        near = [(weights[a, u][1], r[i] - (sum(r.values()) - r[i]) / max(len(r) - 1, 1)) for u, r in table.items() if i in r and (a, u) in weights]
        den = sum(abs(w) for w, _ in near)
        if near:
            want[a, i] = min(5.0, max(0.0, statistics.fmean(table[a].values()) + (sum(w * d for w, d in near) / den if den > 1e-9 else 0.0)))
    found = recommend.user_cf_predict(_train(spark, table), spark.createDataFrame(pairs, "user_id long, item_id long"), block_ratings=block_ratings)
    assert {(r.user_id, r.item_id): r.prediction for r in found.collect()} == pytest.approx(want)


def test_factor_models_use_few_blocks():
    # Every further block gets its own copy of most factors in each iteration.
    assert [recommend.als_blocks(n) for n in (0, 25_000, 2_500_000, 5_000_000, 15_000_000)] == [2, 2, 2, 2, 3]
