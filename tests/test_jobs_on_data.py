"""Jobs without reference SQL, checked on the real tables against brute-force versions."""

from __future__ import annotations

import collections
import itertools
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.helpers import duck_rows, rows_of
from tests.test_graph import brandes, sweep
from vireo.plans import reviews, streams, video


def _con(data_dir):
    con = duckdb.connect()
    for t in ["product_reviews", "product_meta", "video_ratings", "video_holdout", "posts", "user_id_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def apriori(baskets, min_count):
    """Level-wise brute force: count every candidate of size k built from frequent (k-1)-sets."""
    baskets = [frozenset(b) for b in baskets]
    counts = collections.Counter(i for b in baskets for i in b)
    frequent = {frozenset([i]): c for i, c in counts.items() if c >= min_count}
    out = dict(frequent)
    k = 2
    while frequent:
        items = sorted({i for s in frequent for i in s})
        cands = [frozenset(c) for c in itertools.combinations(items, k)
                 if all(frozenset(sub) in frequent for sub in itertools.combinations(c, k - 1))]
        frequent = {}
        for c in cands:
            n = sum(1 for b in baskets if c <= b)
            if n >= min_count:
                frequent[c] = n
        out.update(frequent)
        k += 1
    return {tuple(sorted(s)): n for s, n in out.items()}


@pytest.mark.parametrize("job,key,item,min_count", [
    (reviews.frequent_products_by_reviewer, "reviewer_id", "asin", 20),
    (reviews.frequent_reviewers_by_product, "asin", "reviewer_id", 12),
])
def test_frequent_review_sets_match_brute_force(spark, data_root, workdir, job, key, item, min_count):
    d = f"{data_root}/sf0.01"
    rows = _con(d).sql(f"SELECT {key}, list(DISTINCT {item}) FROM product_reviews GROUP BY {key}").fetchall()
    want = apriori([r[1] for r in rows], min_count)
    got = {tuple(r["items"]): r["support"] for r in job(spark, d, min_count=min_count, out_dir=workdir).collect()}
    assert got == want
    report = [r.value for r in spark.read.text(f"{workdir}/report").collect()]
    assert len(report) == 2 * len({len(k) for k in want}) and report[1] == ""


def test_frequent_video_sets_match_brute_force(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = _con(d).sql("SELECT user_id, list(DISTINCT item_id) FROM video_ratings WHERE rating IS NOT NULL "
                       "GROUP BY user_id").fetchall()
    want = apriori([r[1] for r in rows], 40)
    got = {tuple(r["items"]): r["support"] for r in video.frequent_video_sets(spark, d, 40).collect()}
    assert got == want


def test_frequent_brand_sets_match_brute_force(spark, data_root):
    d = f"{data_root}/odd"
    rows = _con(d).sql("SELECT r.reviewer_id, list(DISTINCT m.brand) FROM product_reviews r JOIN product_meta m "
                       "ON r.asin = m.asin WHERE m.brand IS NOT NULL AND m.brand <> '' "
                       "GROUP BY r.reviewer_id").fetchall()
    want = apriori([r[1] for r in rows], 10)
    got = {tuple(r["items"]): r["support"] for r in reviews.frequent_brand_sets(spark, d, 10).collect()}
    assert got == want


def _user_edges(data_dir):
    return [(a, b) for a, b, _ in duck_rows(data_dir, video.USER_COOCCURRENCE_EDGES_SQL)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_user_graph_betweenness_and_paths(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    edges = _user_edges(d)
    bet, paths = brandes(edges)
    got = {(r.src, r.dst): r.betweenness for r in video.user_graph_betweenness(spark, d).collect()}
    assert got == pytest.approx(bet)
    if folder == "sf0.001":
        sp = {(r.root, r.vertex): (r.depth, r.n_paths) for r in video.user_graph_shortest_paths(spark, d).collect()}
        assert sp == paths


def test_community_detection_matches_brute_force_sweep(spark, data_root, workdir):
    d = f"{data_root}/sf0.001"
    edges = _user_edges(d)
    bet, _ = brandes(edges)
    scores = {e: round(bet[e], 9) for e in edges}
    want = sweep(edges, scores)
    levels = {r.threshold: r for r in video.community_sweep_levels(spark, d).collect()}
    assert levels.keys() == want.keys()
    for t, (ne, nc, q, _) in want.items():
        assert (levels[t].n_edges, levels[t].n_communities) == (ne, nc)
        assert levels[t].modularity == pytest.approx(q, abs=1e-12)
    best = max(want, key=lambda t: (round(want[t][2], 12), t))
    members = video.community_detection_report(spark, d, out_dir=workdir)
    assert {r.vertex: r.community for r in members.collect()} == want[best][3]
    lines = [r.value for r in spark.read.text(f"{workdir}/communities").collect()]
    assert len(lines) == len(set(want[best][3].values()))


def test_reviewer_graph_betweenness(spark, data_root):
    d = f"{data_root}/sf0.01"
    edges = [(a, b) for a, b, _ in duck_rows(d, reviews.REVIEWER_COOCCURRENCE_EDGES_SQL)]
    bet, _ = brandes(edges)
    got = {(r.src, r.dst): r.betweenness for r in reviews.reviewer_graph_betweenness(spark, d).collect()}
    assert got == pytest.approx(bet)


def test_trending_tags_have_the_top_counts(spark, data_root):
    d = f"{data_root}/sf0.001"
    counts = duck_rows(d, streams.HASHTAG_COUNTS_BY_ARRIVAL_SQL)
    per_window = collections.defaultdict(list)
    for start, _, tag, n in counts:
        per_window[start].append(n)
    got = collections.defaultdict(list)
    n_tags = {}
    for r in rows_of(streams.trending_hashtags(spark, d)):
        got[r[0]].append((r[2], r[4]))
        n_tags[r[0]] = r[5]
    assert got.keys() == per_window.keys()
    for w, ns in per_window.items():
        assert [n for _, n in sorted(got[w])] == sorted(ns, reverse=True)[:5]
        assert n_tags[w] == len(ns)


def test_distinct_estimates_within_bounds(spark, data_root):
    d = f"{data_root}/sf0.1"
    exact = duck_rows(d, streams.DISTINCT_USERS_EXACT_SQL)[0][2]
    est = streams.distinct_user_estimate(spark, d).first().estimate
    assert exact / 2 <= est <= 2 * exact
    approx = streams.distinct_users_approx(spark, d).first().n_distinct
    assert abs(approx - exact) <= 0.05 * exact


def test_lsh_quality_on_data(spark, data_root):
    d = f"{data_root}/sf0.01"
    for q in (video.jaccard_lsh_quality(spark, d).first(), video.cosine_lsh_quality(spark, d).first()):
        assert q.precision in (None, 1.0)
        if q.n_truth >= 50:
            assert q.recall >= 0.7


def test_als_fixed_predictions_meet_baseline(spark, data_root):
    d = f"{data_root}/sf0.01"
    train = video.training_ratings(spark, d)
    truth = video.holdout(spark, d)
    pred = video.als_fixed_predictions(spark, d)
    eligible = (truth.join(train.select("user_id").distinct(), "user_id", "left_semi")
                .join(train.select("item_id").distinct(), "item_id", "left_semi"))
    assert sorted((r.user_id, r.item_id) for r in pred.collect()) == \
        sorted((r.user_id, r.item_id) for r in eligible.collect())
    mu = train.agg(F.avg("rating")).first()[0]
    base = eligible.agg(F.sqrt(F.avg((F.col("rating") - mu) ** 2))).first()[0]
    j = pred.join(truth, ["user_id", "item_id"])
    rmse = j.agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2))).first()[0]
    assert math.isfinite(rmse) and rmse <= 1.2 * base


def test_recommenders_are_compared_on_the_same_pairs(spark, data_root):
    d = f"{data_root}/odd"
    row = video.recommender_comparison(spark, d).first()
    assert tuple(row)[:5] == pytest.approx(duck_rows(d, video.RECOMMENDER_COMPARISON_SQL)[0], abs=1e-5)
    assert 0 <= row.rmse_als <= 1.5 * row.rmse_global


def test_recommended_games_are_new_and_complete(spark, data_root):
    d = f"{data_root}/sf0.01"
    matrix = {(r.user_id, r.item_id): r.rating for r in video.rating_matrix(spark, d).collect()}
    users, items = collections.Counter(u for u, _ in matrix), {i for _, i in matrix}
    got = collections.defaultdict(list)
    for r in video.recommended_games(spark, d).collect():
        assert (r.user_id, r.item_id) not in matrix and math.isfinite(r.prediction)
        got[r.user_id].append((r["rank"], r.item_id, r.prediction))
    assert got.keys() == users.keys()
    for u, rows in got.items():
        rows.sort()
        assert [n for n, _, _ in rows] == list(range(1, min(10, len(items) - users[u]) + 1)) and len({i for _, i, _ in rows}) == len(rows)
        assert all(a[2] >= b[2] for a, b in zip(rows, rows[1:]))


def test_community_game_profile(spark, data_root):
    d = f"{data_root}/sf0.01"
    members = {r.vertex: r.community for r in video.community_detection_report(spark, d).collect()}
    rated = collections.defaultdict(list)
    for r in video.rating_matrix(spark, d).collect():
        if r.user_id in members:
            rated[members[r.user_id], r.item_id].append(r.rating)
    size = collections.Counter(members.values())
    got = {(r.community, r.item_id): (r.n_members, r.n_raters, round(r.rating_avg, 9)) for r in video.community_game_profile(spark, d).collect()}
    assert got == {k: (size[k[0]], len(x), round(sum(x) / len(x), 9)) for k, x in rated.items()}


def test_frequent_sets_by_year(spark, data_root):
    d = f"{data_root}/sf0.01"
    yearly, whole = collections.defaultdict(set), collections.defaultdict(set)
    for reviewer, asin, year in _con(d).sql("SELECT reviewer_id, asin, year(review_time) FROM product_reviews").fetchall():
        yearly[reviewer, year].add(asin)
        whole[reviewer].add(asin)
    want = {}
    for items in apriori(whole.values(), 30):
        for year in {y for _, y in yearly}:
            baskets = [b for (_, y), b in yearly.items() if y == year]
            want[items, year] = (sum(set(items) <= b for b in baskets), len(baskets))
    got = {(tuple(r["items"]), r.year): (r.support, r.n_baskets) for r in reviews.frequent_sets_by_year(spark, d, 30).collect()}
    assert got == want and any(len(items) > 1 for items, _ in want)
