"""Jobs over the video-game ratings (``video_ratings``, ``video_holdout``).

The rating source is read by position (user, item, rating).  The rating
matrix -- one mean rating per rated (user, item) pair -- is the common input
of the similarity, graph and recommendation jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vireo.functions.hashing import digest_coefficients
from vireo.operators import evaluate, graph, lsh, ratings, recommend
from vireo.operators.itemsets import frequent_itemsets
from vireo.operators.setjoin import similarity_join, token_sets
from vireo.plans.common import output_dir
from vireo.session import reliable
from vireo.sources import readers, writers

# ------------------------------------------------------------ inputs ---


def valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating rows with a non-null rating (0.0 is a real rating)."""
    return readers.video_ratings(spark, data_dir).where(
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull())


def holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.video_holdout(spark, data_dir).where(
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull())


def rater_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game's distinct raters as (set_id = item_id, token = user_id)."""
    return token_sets(valid_ratings(spark, data_dir), "item_id", "user_id")


# ---------------------------------------------------------- aggregates ---

def video_item_avg_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of valid ratings and mean rating per game, repeats and re-ratings included."""
    return ratings.item_rating_summary(valid_ratings(spark, data_dir)).select("item_id", "n", "rating_avg")


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rating per rated (user, game) pair: the mean of its non-null ratings."""
    return ratings.rating_matrix(readers.video_ratings(spark, data_dir))


def training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating matrix minus every held-out (user, game) pair."""
    # Every held-out pair goes, also one whose own rating is missing.
    return ratings.holdout_split(rating_matrix(spark, data_dir), readers.video_holdout(spark, data_dir))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, count and mean of each user's training ratings."""
    return ratings.user_rating_stats(training_ratings(spark, data_dir)).select("user_id", "total", "n", "mean")


# ---------------------------------------------- neighbourhood filtering ---

def user_pearson_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every two users over the games both rated in training."""
    return recommend.user_pearson(training_ratings(spark, data_dir))


def _user_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    train = training_ratings(spark, data_dir)
    return recommend.user_cf_predict(train, holdout(spark, data_dir))


def user_cf_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Neighbourhood predictions of the held-out ratings, clamped to 0-5.

    Writes the predictions as CSV without header sorted by user and item,
    plus the RMSE and the five-bucket error counts beside them.
    """
    out = output_dir(spark, out_dir, "user_cf_predictions")
    pred = _user_cf(spark, data_dir)
    writers.write_csv(pred, f"{out}/predictions", ["user_id", "item_id"], header=False)
    written = writers.read_csv(spark, f"{out}/predictions", _PRED_SCHEMA, header=False)
    truth = holdout(spark, data_dir)
    writers.write_csv(evaluate.rmse(written, truth), f"{out}/rmse")
    writers.write_csv(evaluate.error_histogram(written, truth), f"{out}/error_histogram", ["bucket"])
    return written


def user_cf_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the neighbourhood predictions over the held-out pairs that got one."""
    return evaluate.rmse(_user_cf(spark, data_dir), holdout(spark, data_dir))


def user_cf_error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of absolute errors of the neighbourhood predictions in five one-star buckets."""
    return evaluate.error_histogram(_user_cf(spark, data_dir), holdout(spark, data_dir))


# ------------------------------------------------------------- ALS ---

_PRED_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("item_id", T.LongType()),
                             T.StructField("prediction", T.DoubleType())])

GRID_RANKS = (3, 5)
GRID_REGS = (0.5, 0.7, 1.0)
GRID_ITERS = tuple(range(10, 16))


def _als_inputs(spark: SparkSession, data_dir: str):
    train = training_ratings(spark, data_dir)
    truth = holdout(spark, data_dir)
    return recommend.index_for_als(train, truth), truth


def _als_grid(spark: SparkSession, data_dir: str, seed: int):
    """The 36-point grid search with the inputs it ran on."""
    data, truth = _als_inputs(spark, data_dir)
    return recommend.als_grid_search(data, truth, GRID_RANKS, GRID_REGS, GRID_ITERS, seed=seed), data, truth


def _grid_table(spark: SparkSession, result: recommend.GridResult) -> DataFrame:
    return spark.createDataFrame(result.rows, "rank INT, reg DOUBLE, iters INT, rmse DOUBLE, selected BOOLEAN")


def als_grid_rmse(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Held-out RMSE of the rescaled factor-model predictions at every grid point."""
    return _grid_table(spark, _als_grid(spark, data_dir, seed)[0])


def _als_best_predictions(spark: SparkSession, data_dir: str, seed: int = 42):
    """Predictions of the best grid point, and the grid."""
    result, data, truth = _als_grid(spark, data_dir, seed)
    return recommend.als_rescaled_predictions(data, truth, *result.best, seed), result


def als_predictions(spark: SparkSession, data_dir: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Held-out predictions of the grid's best factor model, rescaled to 0-5.

    Writes the predictions as CSV without header sorted by user and item, and
    reports the chosen grid point, the RMSE and the five-bucket error counts.
    """
    out = output_dir(spark, out_dir, "als_predictions")
    pred, result = _als_best_predictions(spark, data_dir, seed)
    pred = reliable(pred.select("user_id", "item_id", "prediction"))
    writers.write_csv(pred, f"{out}/predictions", ["user_id", "item_id"], header=False)
    truth = holdout(spark, data_dir)
    writers.write_csv(_grid_table(spark, result).where("selected"), f"{out}/chosen")
    writers.write_csv(evaluate.rmse(pred, truth), f"{out}/rmse")
    writers.write_csv(evaluate.error_histogram(pred, truth), f"{out}/error_histogram", ["bucket"])
    return pred


def als_holdout_rmse(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """RMSE of the chosen factor model's rescaled predictions on the held-out pairs."""
    return evaluate.rmse(_als_best_predictions(spark, data_dir, seed)[0], holdout(spark, data_dir))


def als_error_histogram(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Five-bucket absolute error counts of the chosen factor model's rescaled predictions."""
    return evaluate.error_histogram(_als_best_predictions(spark, data_dir, seed)[0], holdout(spark, data_dir))


def recommender_comparison(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Errors of five ways to predict the same held-out ratings, in one row.

    They are the mean of all training ratings, of the user's and of the game's,
    the neighbourhood prediction and the grid's best factor model.  Only pairs
    that both models predict count.
    """
    train, truth = reliable(training_ratings(spark, data_dir)), holdout(spark, data_dir)
    mean = lambda key: train.groupBy(key).agg(F.avg("rating").alias(f"{key}_mean"))
    pairs = (truth.select("user_id", "item_id", "rating")
             .join(recommend.user_cf_predict(train, truth).withColumnRenamed("prediction", "user_cf"), ["user_id", "item_id"])
             .join(_als_best_predictions(spark, data_dir, seed)[0].withColumnRenamed("prediction", "als"), ["user_id", "item_id"])
             .join(mean("user_id"), "user_id").join(mean("item_id"), "item_id")
             .withColumn("global", F.lit(train.agg(F.avg("rating")).first()[0]).cast("double")))
    return pairs.agg(F.count("*").alias("n"), *[
        F.sqrt(F.avg((F.col(column) - F.col("rating")) ** 2)).alias(f"rmse_{name}") for name, column in
        [("global", "global"), ("user", "user_id_mean"), ("item", "item_id_mean"), ("user_cf", "user_cf"), ("als", "als")]])


def als_fixed_predictions(spark: SparkSession, data_dir: str, rank: int = 5, reg: float = 0.5,
                          iters: int = 10, seed: int = 42) -> DataFrame:
    """Raw predictions of one factor model with fixed parameters (no rescaling)."""
    data, _ = _als_inputs(spark, data_dir)
    return recommend.als_raw_predictions(data, rank, reg, iters, seed)


def recommended_games(spark: SparkSession, data_dir: str, k: int = 10, rank: int = 5, reg: float = 0.5, iters: int = 10,
                      seed: int = 42) -> DataFrame:
    """The ``k`` games each user is predicted to rate highest among those they have not rated.

    A factor model of the given rank, regularisation and iterations is fitted to
    all ratings; users get fewer games where fewer are left.
    """
    return recommend.recommend_unrated(reliable(rating_matrix(spark, data_dir)), k, rank, reg, iters, seed)


# ------------------------------------------------------- similarity ---

def _as_items(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("set_a").alias("item_a"), F.col("set_b").alias("item_b"), "similarity")


def item_rater_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game's distinct raters, sorted, with their number."""
    return (valid_ratings(spark, data_dir).groupBy("item_id")
            .agg(F.sort_array(F.collect_set("user_id")).alias("raters"))
            .withColumn("n_raters", F.size("raters")))


def minhash_signatures(spark: SparkSession, data_dir: str, n_hashes: int = 100) -> DataFrame:
    """A 100-value min-hash signature per game over its rater set."""
    return lsh.minhash_signatures(rater_tokens(spark, data_dir), n_hashes).withColumnRenamed("set_id", "item_id")


def lsh_band_candidates(spark: SparkSession, data_dir: str, bands: int = 25, rows: int = 4) -> DataFrame:
    """Game pairs whose signatures agree on all rows of at least one band, with the band count.

    The rows of a band are unrelated hashes, so a pair of similarity s shares a
    band with probability 1 - (1 - s^rows)^bands.
    """
    sigs = lsh.minhash_signatures(rater_tokens(spark, data_dir), coefficients=digest_coefficients(bands * rows))
    return lsh.band_candidates(sigs, bands, rows).select(
        F.col("set_a").alias("item_a"), F.col("set_b").alias("item_b"), "n_bands")


def hyperplane_signatures(spark: SparkSession, data_dir: str, bits: int = 20) -> DataFrame:
    """A 20-bit random-hyperplane sign signature per game."""
    return lsh.hyperplane_signatures(rater_tokens(spark, data_dir), bits).withColumnRenamed("set_id", "item_id")


def exact_jaccard_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """All game pairs whose rater sets have Jaccard similarity >= threshold, exactly."""
    return _as_items(similarity_join(rater_tokens(spark, data_dir), "jaccard", threshold))


def exact_cosine_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """All game pairs whose binary rater vectors have cosine similarity >= threshold, exactly."""
    return _as_items(similarity_join(rater_tokens(spark, data_dir), "cosine", threshold))


def _jaccard_lsh(spark, data_dir, threshold=0.5, bands=25, rows=4, tokens=None):
    tokens = tokens if tokens is not None else rater_tokens(spark, data_dir)
    return _as_items(lsh.minhash_join(tokens, "jaccard", threshold, bands, rows))


# Cosine >= t implies Jaccard >= t^2 on binary vectors; 50 bands of 2 rows
# find a pair at Jaccard 0.25 with probability 0.96 and at 0.81 (cosine 0.9)
# with probability 1 - 1e-22.
COSINE_BANDS, COSINE_ROWS = 50, 2


def _cosine_lsh(spark, data_dir, threshold=0.5, tokens=None):
    tokens = tokens if tokens is not None else rater_tokens(spark, data_dir)
    return _as_items(lsh.minhash_join(tokens, "cosine", threshold, COSINE_BANDS, COSINE_ROWS))


def _write_pairs_with_quality(spark, found, truth, out):
    writers.write_csv(found, f"{out}/pairs", ["item_a", "item_b"], header=False)
    schema = T.StructType([T.StructField("item_a", T.LongType()), T.StructField("item_b", T.LongType()),
                           T.StructField("similarity", T.DoubleType())])
    written = writers.read_csv(spark, f"{out}/pairs", schema, header=False)
    writers.write_csv(evaluate.pair_precision_recall(written, truth), f"{out}/quality")
    return written


def jaccard_similar_items(spark: SparkSession, data_dir: str, threshold: float = 0.5,
                          out_dir: str | None = None) -> DataFrame:
    """Min-hash LSH self-join (25 bands x 4 rows) of games by rater sets, exact scores.

    Writes the pairs as CSV without header sorted by pair, and their precision
    and recall against the exact join.
    """
    out = output_dir(spark, out_dir, "jaccard_similar_items")
    tokens = reliable(rater_tokens(spark, data_dir))
    return _write_pairs_with_quality(spark, _jaccard_lsh(spark, data_dir, threshold, tokens=tokens),
                                     _as_items(similarity_join(tokens, "jaccard", threshold)), out)


def cosine_similar_items(spark: SparkSession, data_dir: str, threshold: float = 0.5,
                         out_dir: str | None = None) -> DataFrame:
    """Approximate cosine self-join of games' binary rater vectors, exact scores.

    Writes the pairs as CSV without header sorted by pair, and their precision
    and recall against the exact join.
    """
    out = output_dir(spark, out_dir, "cosine_similar_items")
    tokens = reliable(rater_tokens(spark, data_dir))
    return _write_pairs_with_quality(spark, _cosine_lsh(spark, data_dir, threshold, tokens=tokens),
                                     _as_items(similarity_join(tokens, "cosine", threshold)), out)


def jaccard_lsh_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the Jaccard LSH join against the exact pairs at 0.5."""
    tokens = reliable(rater_tokens(spark, data_dir))
    return evaluate.pair_precision_recall(_jaccard_lsh(spark, data_dir, tokens=tokens),
                                          _as_items(similarity_join(tokens, "jaccard", 0.5)))


def cosine_lsh_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the cosine LSH join against the exact pairs at 0.5."""
    tokens = reliable(rater_tokens(spark, data_dir))
    return evaluate.pair_precision_recall(_cosine_lsh(spark, data_dir, tokens=tokens),
                                          _as_items(similarity_join(tokens, "cosine", 0.5)))


# ---------------------------------------------------------- itemsets ---

def frequent_video_sets(spark: SparkSession, data_dir: str, min_count: int = 100) -> DataFrame:
    """Every set of games rated together by at least ``min_count`` users."""
    rows = valid_ratings(spark, data_dir).select(F.col("user_id").alias("basket_id"), F.col("item_id").alias("item"))
    return frequent_itemsets(rows, min_count)


# ------------------------------------------------------------- graph ---

def user_cooccurrence_edges(spark: SparkSession, data_dir: str, min_shared: int = 7) -> DataFrame:
    """Every two users who rated at least ``min_shared`` of the same games."""
    return graph.cooccurrence_edges(valid_ratings(spark, data_dir), "user_id", "item_id", min_shared)


def _user_graph(spark, data_dir, min_shared=7):
    return reliable(user_cooccurrence_edges(spark, data_dir, min_shared).select("src", "dst"))


def user_graph_components(spark: SparkSession, data_dir: str, min_shared: int = 7) -> DataFrame:
    """Connected components of the user co-rating graph, labelled by their smallest user."""
    return graph.connected_components(_user_graph(spark, data_dir, min_shared))


def user_graph_shortest_paths(spark: SparkSession, data_dir: str, min_shared: int = 7) -> DataFrame:
    """Hop distance and number of shortest paths between every two connected users."""
    return graph.shortest_paths(_user_graph(spark, data_dir, min_shared))


def user_graph_betweenness(spark: SparkSession, data_dir: str, min_shared: int = 7) -> DataFrame:
    """Exact edge betweenness of the user co-rating graph."""
    return graph.edge_betweenness(_user_graph(spark, data_dir, min_shared))


def edge_betweenness_report(spark: SparkSession, data_dir: str, min_shared: int = 7,
                            out_dir: str | None = None) -> DataFrame:
    """Edge betweenness of the user graph; writes lines ``(src,dst,score)`` in edge order."""
    out = output_dir(spark, out_dir, "edge_betweenness_report")
    scores = reliable(user_graph_betweenness(spark, data_dir, min_shared))
    writers.write_lines(graph.betweenness_report_lines(scores), f"{out}/betweenness", ["src", "dst"])
    return scores


def _user_communities(spark, data_dir, min_shared=7):
    return graph.betweenness_communities(user_graph_betweenness(spark, data_dir, min_shared))


def community_detection_report(spark: SparkSession, data_dir: str, min_shared: int = 7,
                               out_dir: str | None = None) -> DataFrame:
    """Best betweenness-sweep partition of the user graph; writes one ``[v1,v2,...]`` line per community."""
    out = output_dir(spark, out_dir, "community_detection_report")
    members, _ = _user_communities(spark, data_dir, min_shared)
    members = reliable(members)
    writers.write_lines(graph.community_report_lines(members), f"{out}/communities", ["community"])
    return members


def community_sweep_levels(spark: SparkSession, data_dir: str, min_shared: int = 7) -> DataFrame:
    """Edges, communities and modularity at every betweenness threshold of the sweep."""
    _, levels = _user_communities(spark, data_dir, min_shared)
    return levels.select("threshold", "n_edges", "n_communities", "modularity")


def community_game_profile(spark: SparkSession, data_dir: str, min_shared: int = 7) -> DataFrame:
    """The games that each community of the user graph has rated, by how many members and how well."""
    members, _ = _user_communities(spark, data_dir, min_shared)
    return ratings.group_profile(reliable(members.select(F.col("vertex").alias("user_id"), "community")), rating_matrix(spark, data_dir))


# ------------------------------------------------------ reference SQL ---
# Plain SQL over the raw tables stating what the jobs above return.

_VALID = "SELECT user_id, item_id, rating FROM video_ratings WHERE rating IS NOT NULL"
_MATRIX = f"SELECT user_id, item_id, avg(rating) AS rating FROM ({_VALID}) v GROUP BY user_id, item_id"
_TRAIN = (f"SELECT m.* FROM ({_MATRIX}) m WHERE NOT EXISTS (SELECT 1 FROM video_holdout h "
          "WHERE h.user_id = m.user_id AND h.item_id = m.item_id)")
_RATERS = f"WITH r AS (SELECT DISTINCT item_id AS s, user_id AS tok FROM ({_VALID}) v)"

VIDEO_ITEM_AVG_RATING_SQL = f"""
SELECT item_id, count(*) AS n, avg(rating) AS rating_avg FROM ({_VALID}) v GROUP BY item_id
"""

RATING_MATRIX_SQL = _MATRIX

TRAINING_RATINGS_SQL = _TRAIN

USER_RATING_STATS_SQL = f"""
SELECT user_id, sum(rating) AS total, count(*) AS n, sum(rating) / count(*) AS mean
FROM ({_TRAIN}) t GROUP BY user_id
"""

USER_PEARSON_WEIGHTS_SQL = f"""
WITH t AS ({_TRAIN}),
p AS (SELECT a.user_id AS user_a, b.user_id AS user_b, a.rating AS x, b.rating AS y
      FROM t a JOIN t b ON a.item_id = b.item_id AND a.user_id < b.user_id),
m AS (SELECT user_a, user_b, count(*) AS n, avg(x) AS mx, avg(y) AS my FROM p GROUP BY 1, 2),
s AS (SELECT p.user_a, p.user_b, m.n, sum((x - mx) * (y - my)) AS sxy,
             sum((x - mx) * (x - mx)) AS sxx, sum((y - my) * (y - my)) AS syy
      FROM p JOIN m USING (user_a, user_b) GROUP BY p.user_a, p.user_b, m.n)
SELECT user_a, user_b, n AS n_shared,
       CASE WHEN sxx * syy = 0 THEN 0.0 ELSE sxy / sqrt(sxx * syy) END AS weight
FROM s
"""

USER_CF_PREDICTIONS_SQL = f"""
WITH t AS ({_TRAIN}),
st AS (SELECT user_id, sum(rating) AS total, count(*) AS n, sum(rating) / count(*) AS mean FROM t GROUP BY user_id),
h AS (SELECT DISTINCT user_id AS a, item_id AS i FROM video_holdout),
nb AS (SELECT h.a, h.i, t.user_id AS u, t.rating AS r_ui FROM h JOIN t ON t.item_id = h.i WHERE t.user_id <> h.a),
cand AS (SELECT DISTINCT a, u FROM nb),
p AS (SELECT c.a, c.u, ta.rating AS x, tu.rating AS y
      FROM cand c JOIN t ta ON ta.user_id = c.a JOIN t tu ON tu.user_id = c.u AND tu.item_id = ta.item_id),
m AS (SELECT a, u, avg(x) AS mx, avg(y) AS my FROM p GROUP BY 1, 2),
s AS (SELECT p.a, p.u, sum((x - mx) * (y - my)) AS sxy, sum((x - mx) * (x - mx)) AS sxx,
             sum((y - my) * (y - my)) AS syy FROM p JOIN m USING (a, u) GROUP BY p.a, p.u),
w AS (SELECT a, u, CASE WHEN sxx * syy = 0 THEN 0.0 ELSE sxy / sqrt(sxx * syy) END AS w FROM s),
c AS (SELECT nb.a, nb.i, w.w, nb.r_ui - (su.total - nb.r_ui) / (su.n - 1) AS d
      FROM nb JOIN w USING (a, u) JOIN st su ON su.user_id = nb.u),
g AS (SELECT a, i, sum(w * d) AS num, sum(abs(w)) AS den FROM c GROUP BY a, i)
SELECT g.a AS user_id, g.i AS item_id,
       least(5.0, greatest(0.0, sa.mean + CASE WHEN den = 0 THEN 0.0 ELSE num / den END)) AS prediction
FROM g JOIN st sa ON sa.user_id = g.a
"""

USER_CF_RMSE_SQL = f"""
SELECT count(*) AS n, sqrt(avg((p.prediction - h.rating) * (p.prediction - h.rating))) AS rmse
FROM ({USER_CF_PREDICTIONS_SQL}) p JOIN video_holdout h USING (user_id, item_id)
"""

USER_CF_ERROR_HISTOGRAM_SQL = f"""
WITH e AS (SELECT CAST(least(floor(abs(p.prediction - h.rating)), 4) AS INTEGER) AS bucket
           FROM ({USER_CF_PREDICTIONS_SQL}) p JOIN video_holdout h USING (user_id, item_id))
SELECT CAST(b.bucket AS INTEGER) AS bucket, CAST(count(e.bucket) AS BIGINT) AS n
FROM (SELECT range AS bucket FROM range(5)) b LEFT JOIN e ON e.bucket = b.bucket
GROUP BY b.bucket
"""

ITEM_RATER_SETS_SQL = f"""
SELECT item_id, list_sort(list(DISTINCT user_id)) AS raters, CAST(count(DISTINCT user_id) AS INTEGER) AS n_raters
FROM ({_VALID}) v GROUP BY item_id
"""

MINHASH_SIGNATURES_SQL = _RATERS + """,
h AS (SELECT s, i, min(((48271 * (i + 1)) % 2147483647 * ((tok % 2147483647 + 2147483647) % 2147483647)
                        + (16807 * (i + 1)) % 2147483647) % 2147483647) AS v
      FROM r, range(100) t(i) GROUP BY s, i)
SELECT s AS item_id, list(v ORDER BY i) AS signature FROM h GROUP BY s
"""

LSH_BAND_CANDIDATES_SQL = _RATERS + """,
c AS (SELECT i, 1 + CAST('0x' || substr(md5('a' || i), 1, 15) AS BIGINT) % 2147483646 AS a,
             CAST('0x' || substr(md5('b' || i), 1, 15) AS BIGINT) % 2147483647 AS b FROM range(100) t(i)),
h AS (SELECT s, i, min((a * ((tok % 2147483647 + 2147483647) % 2147483647) + b) % 2147483647) AS v FROM r, c GROUP BY s, i),
sig AS (SELECT s AS item_id, list(v ORDER BY i) AS signature FROM h GROUP BY s),
b AS (SELECT item_id, k, list_slice(signature, 4 * k + 1, 4 * k + 4) AS key FROM sig, range(25) t(k))
SELECT x.item_id AS item_a, y.item_id AS item_b, CAST(count(*) AS INTEGER) AS n_bands
FROM b x JOIN b y ON x.k = y.k AND x.key = y.key AND x.item_id < y.item_id
GROUP BY 1, 2
"""

HYPERPLANE_SIGNATURES_SQL = _RATERS + """,
hh AS (SELECT s, CAST('0x' || substr(md5(CAST(tok AS VARCHAR)), 1, 15) AS BIGINT) AS h FROM r),
sums AS (SELECT s, j, sum(CASE WHEN (h >> j) & 1 = 1 THEN 1 ELSE -1 END) AS w FROM hh, range(20) t(j) GROUP BY s, j)
SELECT s AS item_id, CAST(sum(CASE WHEN w >= 0 THEN CAST(1 AS BIGINT) << j ELSE 0 END) AS BIGINT) AS signature
FROM sums GROUP BY s
"""

_ITEM_OVERLAP = _RATERS + """,
n AS (SELECT s, count(*) AS n FROM r GROUP BY s),
o AS (SELECT a.s AS item_a, b.s AS item_b, count(*) AS ov FROM r a JOIN r b ON a.tok = b.tok AND a.s < b.s GROUP BY 1, 2)
"""

EXACT_JACCARD_PAIRS_SQL = _ITEM_OVERLAP + """
SELECT item_a, item_b, ov / (na.n + nb.n - ov) AS similarity
FROM o JOIN n na ON na.s = item_a JOIN n nb ON nb.s = item_b
WHERE ov / (na.n + nb.n - ov) >= 0.5
"""

EXACT_COSINE_PAIRS_SQL = _ITEM_OVERLAP + """
SELECT item_a, item_b, ov / sqrt(na.n * nb.n) AS similarity
FROM o JOIN n na ON na.s = item_a JOIN n nb ON nb.s = item_b
WHERE ov / sqrt(na.n * nb.n) >= 0.5
"""

USER_COOCCURRENCE_EDGES_SQL = f"""
WITH r AS (SELECT DISTINCT user_id, item_id FROM ({_VALID}) v)
SELECT a.user_id AS src, b.user_id AS dst, count(*) AS shared
FROM r a JOIN r b ON a.item_id = b.item_id AND a.user_id < b.user_id
GROUP BY 1, 2 HAVING count(*) >= 7
"""

USER_GRAPH_COMPONENTS_SQL = f"""
WITH RECURSIVE e AS (SELECT src AS v, dst AS w FROM ({USER_COOCCURRENCE_EDGES_SQL}) x
                     UNION ALL SELECT dst, src FROM ({USER_COOCCURRENCE_EDGES_SQL}) y),
reach(v, w) AS (SELECT DISTINCT v, v FROM e UNION SELECT reach.v, e.w FROM reach JOIN e ON reach.w = e.v)
SELECT v AS vertex, min(w) AS component FROM reach GROUP BY v
"""

# All columns but the error of the factor model, whose fit has no SQL.
RECOMMENDER_COMPARISON_SQL = f"""
WITH t AS ({_TRAIN}),
u AS (SELECT user_id, avg(rating) AS um FROM t GROUP BY user_id),
i AS (SELECT item_id, avg(rating) AS im FROM t GROUP BY item_id),
p AS (SELECT h.rating AS r, c.prediction, um, im, (SELECT avg(rating) FROM t) AS gm
      FROM ({USER_CF_PREDICTIONS_SQL}) c JOIN video_holdout h USING (user_id, item_id) JOIN u USING (user_id) JOIN i USING (item_id))
SELECT count(*) AS n, sqrt(avg((gm - r) ** 2)) AS rmse_global, sqrt(avg((um - r) ** 2)) AS rmse_user,
       sqrt(avg((im - r) ** 2)) AS rmse_item, sqrt(avg((prediction - r) ** 2)) AS rmse_user_cf FROM p
"""
