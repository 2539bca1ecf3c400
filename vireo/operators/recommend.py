"""Recommendation: Pearson user weights, neighbourhood CF and ALS factor models."""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vireo.operators.indexing import dense_index
from vireo.operators.ratings import user_rating_stats
from vireo.session import reliable


# Raters of one item that are joined with as many others in one piece.
RATERS_PER_TILE = 2000


def rater_pairs(left: DataFrame, right: DataFrame, item: str, by: tuple[str, str], tile: int = RATERS_PER_TILE) -> DataFrame:
    """Join two tables on ``item``, the rows of a hot item in tiles.

    ``by`` names a column of each side.  Where an item has over ``tile`` rows in
    ``right``, a hash of these columns deals both of its sides into parts, and
    every part of the one meets every part of the other under a key of its own.
    So all pairs come out once, and no task has to make all pairs of one item.
    """
    parts = (right.groupBy(item).agg(F.ceil(F.count("*") / tile).cast("int").alias("parts")).where("parts > 1")
             .select(F.col(item).alias("hot_item"), "parts"))
    # Only hot items are listed: at most one for every ``tile`` rows.
    dealt = []
    for rows, own, other, column in ((left, "part_l", "part_r", by[0]), (right, "part_r", "part_l", by[1])):
        n = F.coalesce("parts", F.lit(1))
        dealt.append(rows.join(parts, rows[item] == F.col("hot_item"), "left")
                     .withColumn(own, F.pmod(F.xxhash64(column), n).cast("int"))
                     .withColumn(other, F.explode(F.sequence(F.lit(0), n - 1))).drop("hot_item", "parts"))
    return dealt[0].join(dealt[1], [item, "part_l", "part_r"]).drop("part_l", "part_r")


def corated_all_pairs(train: DataFrame, tile: int = RATERS_PER_TILE) -> DataFrame:
    """Rows (user_a < user_b, x, y) for every item both users rated."""
    l = train.select(F.col("user_id").alias("user_a"), "item_id", F.col("rating").alias("x"))
    r = train.select(F.col("user_id").alias("user_b"), "item_id", F.col("rating").alias("y"))
    return rater_pairs(l, r, "item_id", ("user_a", "user_b"), tile).where(F.col("user_a") < F.col("user_b"))


# Ratings in a block of users, and pairs of users that a task compares at a time.
BLOCK_RATINGS, PAIRS_AT_ONCE = 500_000, 1 << 19


def _blocks(train: DataFrame, block_ratings: int) -> int:
    """Number of blocks of users; small inputs get enough to keep all cores busy."""
    return max(-(-train.count() // block_ratings), math.isqrt(2 * train.sparkSession.sparkContext.defaultParallelism) + 1)


def _user_blocks(rows: DataFrame, blocks: int, names: list[str]) -> DataFrame:
    """All rows (user_id, item_id, rating) in one row per block of users: block and three arrays under the given names."""
    return (rows.where("user_id is not null and item_id is not null")
            .groupBy(F.pmod(F.xxhash64("user_id"), F.lit(blocks)).cast("int").alias("block"))
            .agg(F.collect_list(F.struct("user_id", "item_id", F.col("rating").cast("double").alias("rating"))).alias("rows"))
            .select("block", *[F.col(f"rows.{column}").alias(name) for column, name in zip(("user_id", "item_id", "rating"), names)]))


def _by_item(user: np.ndarray, item: np.ndarray, rating: np.ndarray, n_items: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Raters and ratings item by item, and where each item starts."""
    order = np.argsort(item, kind="stable")
    return user[order], rating[order], np.r_[0, np.cumsum(np.bincount(item, minlength=n_items))]


def _places(first: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of raters of each given item, and the places of them all one after the other."""
    n = first[item + 1] - first[item]
    return n, np.repeat(first[item] - np.cumsum(n) + n, n) + np.arange(n.sum())


def pearson_blocks(user: np.ndarray, item: np.ndarray, rating: np.ndarray, n_users: int, raters: tuple[np.ndarray, np.ndarray, np.ndarray],
                   width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Pearson correlation of users with the ``width`` users of ``raters``, a bounded number of pairs at a time.

    Each side is centred on its mean over the shared items only, and the weight
    is 0 when a variance is zero.  Users and items are numbers from 0.  Yields
    the first user and the one after the last, the pairs with a shared item as
    places in the matrix of these users and the raters, the number of shared
    items and the weights.
    """
    holder, given, first = raters
    order = np.argsort(user, kind="stable")
    user, item, rating = user[order], item[order], rating[order]
    ends = np.searchsorted(user, np.arange(n_users + 1))
    work, start = np.r_[0, np.cumsum(first[item + 1] - first[item])][ends], 0
    while start < n_users:
        most = int(np.searchsorted(work, work[start] + PAIRS_AT_ONCE, "right")) - 1
        end = max(start + 1, min(most, start + PAIRS_AT_ONCE // width, n_users))
        part = slice(ends[start], ends[end])
        n, at = _places(first, item[part])
        cell = np.repeat((user[part] - start) * width, n) + holder[at]
        shared = np.bincount(cell, minlength=(end - start) * width)
        pairs = np.flatnonzero(shared)
        shared[pairs], count = np.arange(pairs.size), shared[pairs]
        pair, x, y = shared[cell], np.repeat(rating[part], n), given[at]
        # Measured from one of the pair's own ratings, equal ratings have a variance of exactly zero.
        for values in (x, y):
            base = np.empty(pairs.size)
            base[pair] = values
            values -= base[pair]
        total = lambda values: np.bincount(pair, values, pairs.size)
        sx, sy = total(x), total(y)
        spread = np.sqrt(np.maximum(total(x * x) - sx * sx / count, 0.0) * np.maximum(total(y * y) - sy * sy / count, 0.0))
        weight = np.divide(total(x * y) - sx * sy / count, spread, out=np.zeros(pairs.size), where=spread != 0)
        yield start, end, pairs, count, weight.clip(-1.0, 1.0)
        start = end


def _numbered(*columns: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct values of all columns, and each column as places among them."""
    values, place = np.unique(np.concatenate([c.to_numpy(zero_copy_only=False) for c in columns]), return_inverse=True)
    return values, np.split(place, np.cumsum([len(c) for c in columns])[:-1])


def user_pearson(train: DataFrame, block_ratings: int = BLOCK_RATINGS) -> DataFrame:
    """Pearson weight of every pair of users sharing at least one training item.

    Users are dealt into blocks, and every two blocks meet in one task, so pairs
    are never shuffled.  Returns user_a < user_b, n_shared, weight.
    """
    train = reliable(train.select("user_id", "item_id", "rating").where("rating is not null"))
    blocks = _blocks(train, block_ratings)
    packed = reliable(_user_blocks(train, blocks, ["users", "items", "ratings"]))
    left = packed.select(F.col("block").alias("left"), *[F.col(c).alias(f"left_{c}") for c in ("users", "items", "ratings")],
                         F.explode(F.sequence("block", F.lit(blocks - 1))).alias("block"))
    met = left.join(packed, "block").repartition(blocks * (blocks + 1) // 2, "left", "block")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            users_l, items_l, x, users_r, items_r, y = (row.column(c)[0].values for c in (
                "left_users", "left_items", "left_ratings", "users", "items", "ratings"))
            (ids_l, (user_l,)), (ids_r, (user_r,)), (items, (item_l, item_r)) = _numbered(users_l), _numbered(users_r), _numbered(items_l, items_r)
            raters = _by_item(user_r, item_r, y.to_numpy(), items.size)
            for start, _, pairs, count, weight in pearson_blocks(user_l, item_l, x.to_numpy(), ids_l.size, raters, ids_r.size):
                a, b = ids_l[start + pairs // ids_r.size], ids_r[pairs % ids_r.size]
                # Both orders of a pair are met within a block.
                kept = a < b if row.column("left")[0] == row.column("block")[0] else slice(None)
                a, b = a[kept], b[kept]
                yield pa.RecordBatch.from_arrays([pa.array(np.where(a < b, a, b)), pa.array(np.where(a < b, b, a)), pa.array(count[kept]),
                                                  pa.array(weight[kept])], ["user_a", "user_b", "n_shared", "weight"])

    kind = train.schema["user_id"].dataType.simpleString()
    return met.mapInArrow(weigh, f"user_a {kind}, user_b {kind}, n_shared long, weight double")


def user_cf_predict(train: DataFrame, pairs: DataFrame, lo: float = 0.0, hi: float = 5.0, block_ratings: int = BLOCK_RATINGS) -> DataFrame:
    """Neighbourhood prediction for each (user_id, item_id) of ``pairs``.

    prediction = mean(a) + sum(w(a,u) d(u)) / sum(|w(a,u)|), clamped to [lo, hi],
    with d(u) = r(u,i) - (total(u) - r(u,i)) / (n(u) - 1) and the fraction 0
    when sum |w| = 0.  Neighbours are all users u != a who rated i and share a
    training item with a (no top-k).  Every block of target users meets every
    block of users in one task, which weighs them and hands on the sums of its
    neighbours for each pair.  Pairs without a neighbour get no row.
    """
    train = reliable(train.select("user_id", "item_id", "rating").where("rating is not null"))
    blocks = _blocks(train, block_ratings)
    targets = pairs.select("user_id", "item_id").distinct()
    # The pairs to predict go with their users' ratings, as rows without a rating.
    wanted = (train.join(targets.select("user_id").distinct(), "user_id", "left_semi")
              .unionByName(targets.withColumn("rating", F.lit(None).cast("double"))))
    left = (_user_blocks(wanted, blocks, ["left_users", "left_items", "left_ratings"]).withColumnRenamed("block", "left")
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    met = left.join(_user_blocks(train, blocks, ["users", "items", "ratings"]), "block").repartition(blocks * blocks, "left", "block")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            users_l, items_l, x, users_r, items_r, y = (row.column(c)[0].values for c in (
                "left_users", "left_items", "left_ratings", "users", "items", "ratings"))
            (ids_l, (user_l,)), (ids_r, (user_r,)), (items, (item_l, item_r)) = _numbered(users_l), _numbered(users_r), _numbered(items_l, items_r)
            rated, x, y = x.is_valid().to_numpy(zero_copy_only=False), x.to_numpy(zero_copy_only=False), y.to_numpy()
            raters = holder, given, first = _by_item(user_r, item_r, y, items.size)
            total, n_rated = np.bincount(user_r, y), np.bincount(user_r)
            order = np.argsort(user_l[~rated], kind="stable")
            target, goal = user_l[~rated][order], item_l[~rated][order]
            for start, end, met_users, _, weight in pearson_blocks(user_l[rated], item_l[rated], x[rated], ids_l.size, raters, ids_r.size):
                weights = np.full((end - start) * ids_r.size, np.nan)
                weights[met_users] = weight
                part = slice(*np.searchsorted(target, [start, end]))
                n, at = _places(first, goal[part])
                a, u, r = np.repeat(np.arange(n.size), n), holder[at], given[at]
                w = weights[(target[part][a] - start) * ids_r.size + u]
                near = ~np.isnan(w) & (ids_l[target[part][a]] != ids_r[u])
                a, u, r, w = a[near], u[near], r[near], w[near]
                # Who rated nothing else has no mean to differ from, and a weight of 0.
                d = r - (total[u] - r) / np.maximum(n_rated[u] - 1, 1)
                found = np.flatnonzero(np.bincount(a, minlength=n.size))
                sums = [np.bincount(a, values, n.size)[found].astype(float) for values in (w * d, np.abs(w))]
                yield pa.RecordBatch.from_arrays([pa.array(ids_l[target[part][found]]), pa.array(items[goal[part][found]]), *map(pa.array, sums)],
                                                 ["user_id", "item_id", "num", "den"])

    kinds = [train.schema[c].dataType.simpleString() for c in ("user_id", "item_id")]
    sums = (met.mapInArrow(add_up, "user_id {}, item_id {}, num double, den double".format(*kinds))
            .groupBy("user_id", "item_id").agg(*[F.sum(c).alias(c) for c in ("num", "den")]))
    raw = F.col("mean") + F.when(F.col("den") == 0, F.lit(0.0)).otherwise(F.col("num") / F.col("den"))
    return (sums.join(user_rating_stats(train).select("user_id", "mean"), "user_id")
            .select("user_id", "item_id", F.least(F.lit(hi), F.greatest(F.lit(lo), raw)).alias("prediction")))


# ---------------------------------------------------------------- ALS ---

@dataclass
class IndexedRatings:
    """Training ratings and query pairs with dense INT ids, as ALS requires."""
    train: DataFrame
    pairs: DataFrame
    users: DataFrame
    items: DataFrame
    n_ratings: int
    blocks: int


# Ratings per ALS block (12 bytes each): blocks grow with the data instead of a fixed
# count, so tasks stay bounded.  In every iteration the factors of a user go to each
# block with an item of theirs, so many small blocks would multiply what is shuffled.
RATINGS_PER_BLOCK = 5_000_000


def als_blocks(n_ratings: int) -> int:
    return max(2, -(-n_ratings // RATINGS_PER_BLOCK))


def index_for_als(train: DataFrame, pairs: DataFrame) -> IndexedRatings:
    """Map 64-bit ids to dense INT ids; pairs whose user or item is unseen are dropped."""
    users = dense_index(train, "user_id", "uidx")
    items = dense_index(train, "item_id", "iidx")
    t = reliable(train.join(users, "user_id").join(items, "item_id").select("uidx", "iidx", "rating"))
    p = pairs.select("user_id", "item_id").distinct().join(users, "user_id").join(items, "item_id")
    n = t.count()
    return IndexedRatings(t, p, users, items, n, als_blocks(n))


def als_estimator(rank: int, reg: float, iters: int, seed: int, blocks: int = 10) -> ALS:
    return ALS(rank=rank, regParam=reg, maxIter=iters, seed=seed, userCol="uidx", itemCol="iidx",
               ratingCol="rating", coldStartStrategy="drop", nonnegative=False, implicitPrefs=False,
               numUserBlocks=blocks, numItemBlocks=blocks)


def als_raw_predictions(data: IndexedRatings, rank: int = 5, reg: float = 0.5, iters: int = 10,
                        seed: int = 42) -> DataFrame:
    """Fit explicit-feedback ALS and predict the indexed pairs (raw model values)."""
    model = als_estimator(rank, reg, iters, seed, data.blocks).fit(data.train)
    return (model.transform(data.pairs)
            .select("user_id", "item_id", F.col("prediction").cast("double").alias("prediction"))
            .where(~F.isnan("prediction")))


def _rescaled_rmse(pred: DataFrame, truth: DataFrame, lo: float, hi: float) -> tuple[float, float, float, int]:
    """RMSE of min-max rescaled predictions, from one aggregate pass.

    With s = (hi-lo)/(max-min) and q = p - min, the rescaled error is
    lo + s q - r, so sum(err^2) follows from sums of q, q^2, q r, r, r^2.
    Returns (rmse, min, max, n).
    """
    j = pred.join(truth.select("user_id", "item_id", "rating"), ["user_id", "item_id"])
    row = j.agg(F.count(F.lit(1)).alias("n"), F.min("prediction").alias("mn"), F.max("prediction").alias("mx"),
                F.sum("prediction").alias("sp"), F.sum(F.col("prediction") ** 2).alias("spp"),
                F.sum(F.col("prediction") * F.col("rating")).alias("spr"), F.sum("rating").alias("sr"),
                F.sum(F.col("rating") ** 2).alias("srr")).first()
    n = row["n"]
    if n == 0:
        return float("nan"), float("nan"), float("nan"), 0
    mn, mx = row["mn"], row["mx"]
    if mx == mn:
        # Every prediction becomes the midpoint of the range.
        mid = (lo + hi) / 2.0
        sse = row["srr"] - 2 * mid * row["sr"] + n * mid * mid
        return math.sqrt(max(sse, 0.0) / n), mn, mx, n
    s = (hi - lo) / (mx - mn)
    sq = row["sp"] - n * mn
    sqq = row["spp"] - 2 * mn * row["sp"] + n * mn * mn
    sqr = row["spr"] - mn * row["sr"]
    c = lo
    # err = c + s q - r
    sse = (n * c * c + 2 * c * s * sq - 2 * c * row["sr"] + s * s * sqq - 2 * s * sqr + row["srr"])
    return math.sqrt(max(sse, 0.0) / n), mn, mx, n


def rescale(pred: DataFrame, mn: float, mx: float, lo: float = 0.0, hi: float = 5.0) -> DataFrame:
    """Global min-max rescaling to [lo, hi]; the midpoint when all predictions are equal."""
    if mx == mn:
        value = F.lit((lo + hi) / 2.0)
    else:
        # Multiplied first and clamped: a rounded quotient could push the top value past ``hi``.
        value = F.lit(lo) + (F.col("prediction") - F.lit(mn)) * F.lit(hi - lo) / F.lit(mx - mn)
        value = F.greatest(F.lit(lo), F.least(F.lit(hi), value))
    return pred.withColumn("prediction", value.cast("double"))


@dataclass
class GridResult:
    rows: list[tuple[int, float, int, float, bool]]
    best: tuple[int, float, int]


def als_grid_search(data: IndexedRatings, truth: DataFrame, ranks=(3, 5), regs=(0.5, 0.7, 1.0),
                    iters=range(10, 16), seed: int = 42, parallelism: int | None = None,
                    lo: float = 0.0, hi: float = 5.0) -> GridResult:
    """Fit every grid point and score its rescaled predictions against ``truth``.

    Fits run concurrently (``parallelism`` Spark jobs at a time) over the
    cached training set; the lowest RMSE wins, the first in grid order on ties.
    """
    grid = [(r, g, i) for r in ranks for g in regs for i in iters]
    if parallelism is None:
        parallelism = min(8, data.train.sparkSession.sparkContext.defaultParallelism)
    data.train.persist()
    data.pairs.persist()
    try:
        def score(point):
            r, g, i = point
            pred = als_raw_predictions(data, r, g, i, seed)
            return _rescaled_rmse(pred, truth, lo, hi)[0]
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            scores = list(pool.map(score, grid))
    finally:
        data.train.unpersist()
        data.pairs.unpersist()
    best_i = min(range(len(grid)), key=lambda k: (scores[k], k))
    rows = [(r, float(g), i, float(s), k == best_i) for k, ((r, g, i), s) in enumerate(zip(grid, scores))]
    return GridResult(rows, grid[best_i])


def als_rescaled_predictions(data: IndexedRatings, truth: DataFrame, rank: int, reg: float, iters: int,
                             seed: int = 42, lo: float = 0.0, hi: float = 5.0) -> DataFrame:
    """Predictions of one fit, min-max rescaled over all predicted pairs."""
    pred = als_raw_predictions(data, rank, reg, iters, seed)
    mm = pred.agg(F.min("prediction").alias("mn"), F.max("prediction").alias("mx")).first()
    if mm["mn"] is None:
        return pred
    return rescale(pred, mm["mn"], mm["mx"], lo, hi)


# ------------------------------------------------- top-k for all users ---

# Users and items scored in one piece: at most this many of each, so a piece holds at most BLOCK * BLOCK scores.
BLOCK = 4096


def _packed(factors: DataFrame, side: str, block: int) -> DataFrame:
    """Factor vectors in blocks of consecutive ids: <side>_block, <side>_ids, <side>_factors."""
    return (factors.groupBy(F.floor(F.col("id") / block).cast("int").alias(f"{side}_block"))
            .agg(F.collect_list(F.struct("id", "features")).alias("rows"))
            .select(f"{side}_block", F.col("rows.id").alias(f"{side}_ids"), F.flatten("rows.features").alias(f"{side}_factors")))


def top_unrated(users: DataFrame, items: DataFrame, rated: DataFrame, k: int, block: int = BLOCK) -> DataFrame:
    """The ``k`` items with the highest scores for each user, among those the user has not rated.

    ``users`` and ``items`` hold factor vectors (id, features) under dense ids, a
    score is their dot product, and ``rated`` has the pairs (uidx, iidx) to leave
    out.  Every block of users meets every block of items together with the
    ratings between the two.  Rated items are removed there before the best ``k``
    are picked, so only ``k`` rows per user and item block leave a task.
    Returns uidx, iidx, prediction and rank, from 1; equal scores rank by item.
    """
    seen = (rated.groupBy(F.floor(F.col("uidx") / block).cast("int").alias("user_block"),
                          F.floor(F.col("iidx") / block).cast("int").alias("item_block"))
            .agg(F.collect_list(F.struct("uidx", "iidx")).alias("seen"))
            .select("user_block", "item_block", F.col("seen.uidx").alias("seen_users"), F.col("seen.iidx").alias("seen_items")))
    item_blocks = reliable(_packed(items, "item", block))
    last = item_blocks.agg(F.max("item_block")).first()[0]
    user_blocks = _packed(users, "user", block).withColumn("item_block", F.explode(F.sequence(F.lit(0), F.lit(last or 0))))
    pieces = user_blocks.join(item_blocks, "item_block").join(seen, ["user_block", "item_block"], "left")
    columns = ["user_ids", "user_factors", "item_ids", "item_factors", "seen_users", "seen_items"]

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                u, uf, i, vf, su, si = (np.asarray(batch.column(c)[row].values if batch.column(c)[row].is_valid else []) for c in columns)
                order = np.argsort(i)
                i, vf = i[order], vf.reshape(i.size, -1)[order]
                scores = uf.reshape(u.size, -1) @ vf.T
                if su.size:
                    by_user = np.argsort(u)
                    scores[by_user[np.searchsorted(u[by_user], su)], np.searchsorted(i, si)] = -np.inf
                n = min(k, i.size)
                top = np.sort(np.argpartition(-scores, n - 1, axis=1)[:, :n], axis=1)
                found = np.take_along_axis(scores, top, 1)
                fine = np.isfinite(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(u, n).reshape(-1, n)[fine].astype(np.int32)), pa.array(i[top][fine].astype(np.int32)),
                     pa.array(found[fine].astype(np.float64))], ["uidx", "iidx", "prediction"])

    scored = pieces.select(*columns).mapInArrow(best, "uidx int, iidx int, prediction double")
    ranked = F.row_number().over(Window.partitionBy("uidx").orderBy(F.desc("prediction"), "iidx"))
    return scored.withColumn("rank", ranked).where(F.col("rank") <= k)


def recommend_unrated(matrix: DataFrame, k: int = 10, rank: int = 5, reg: float = 0.5, iters: int = 10, seed: int = 42,
                      block: int = BLOCK) -> DataFrame:
    """Fit ALS to the ratings (user_id, item_id, rating) and recommend ``k`` unrated items to every user.

    Returns user_id, rank, item_id, prediction (the raw model value).
    """
    data = index_for_als(matrix, matrix)
    if not data.n_ratings:
        return matrix.select("user_id", F.lit(1).alias("rank"), "item_id", F.col("rating").alias("prediction")).where(F.lit(False))
    model = als_estimator(rank, reg, iters, seed, data.blocks).fit(data.train)
    best = top_unrated(model.userFactors, model.itemFactors, data.train, k, block)
    return best.join(data.users, "uidx").join(data.items, "iidx").select("user_id", "rank", "item_id", "prediction")
