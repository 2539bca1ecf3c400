"""Exact set-similarity self-joins, counted block by block.

Sets are rows ``(set_id, token)``.  They are dealt into blocks, and every two
blocks meet in one task, which counts the common tokens of their sets and hands
on only the pairs that reach the threshold.

Why this scales: a token that most sets hold (a blockbuster product, a game
everybody rated) makes pairs in the memory of a task, a bounded number at a
time, and never rows of a shuffle.  What is shuffled is each block once for
every other block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vireo.session import reliable

MEASURES = ("jaccard", "cosine", "overlap")
_EPS = 1e-9
# Tokens in a block of sets.
BLOCK_TOKENS = 500_000
# Pairs of sets that a task counts at a time.
PAIRS_AT_ONCE = 1 << 21


def token_sets(df: DataFrame, set_col: str, token_col: str) -> DataFrame:
    """Distinct (set_id, token) rows, dropping nulls."""
    return (df.select(F.col(set_col).alias("set_id"), F.col(token_col).alias("token"))
            .where(F.col("set_id").isNotNull() & F.col("token").isNotNull())
            .distinct())


def set_sizes(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("set_id").agg(F.count(F.lit(1)).alias("n"))


def similarity(measure: str, overlap: Column, na: Column, nb: Column) -> Column:
    if measure == "jaccard":
        return overlap / (na + nb - overlap)
    if measure == "cosine":
        return overlap / F.sqrt(na * nb)
    return overlap


def pair_overlap(pairs: DataFrame, tokens: DataFrame, sizes: DataFrame | None = None,
                 keep_zero: bool = False) -> DataFrame:
    """Exact |A ∩ B| for given pairs ``(set_a, set_b)``, with both set sizes.

    Each pair expands only the tokens of its smaller set and probes the larger
    set by an equi-join on (set, token), so the cost is sum(min(|A|, |B|)).
    Returns set_a, set_b, n_a, n_b, overlap; pairs without a common token are
    kept with overlap 0 only when ``keep_zero``.
    """
    sizes = sizes if sizes is not None else set_sizes(tokens)
    p = (pairs.select("set_a", "set_b")
         .join(sizes.select(F.col("set_id").alias("set_a"), F.col("n").alias("n_a")), "set_a")
         .join(sizes.select(F.col("set_id").alias("set_b"), F.col("n").alias("n_b")), "set_b"))
    a_small = (F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("set_a") <= F.col("set_b")))
    p = (p.withColumn("small", F.when(a_small, F.col("set_a")).otherwise(F.col("set_b")))
         .withColumn("large", F.when(a_small, F.col("set_b")).otherwise(F.col("set_a"))))
    expanded = p.select("set_a", "set_b", "small", "large").join(
        tokens.select(F.col("set_id").alias("small"), "token"), "small")
    hits = expanded.join(tokens.select(F.col("set_id").alias("large"), "token"), ["large", "token"])
    counts = hits.groupBy("set_a", "set_b").agg(F.count(F.lit(1)).alias("overlap"))
    how = "left" if keep_zero else "inner"
    out = p.select("set_a", "set_b", "n_a", "n_b").join(counts, ["set_a", "set_b"], how)
    return out.withColumn("overlap", F.coalesce(F.col("overlap"), F.lit(0).cast("bigint")))


def common_tokens(left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray,
                  right_sizes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Matrices with the number of common tokens of left sets (rows) and right sets (columns).

    ``left`` and ``right`` hold the tokens of all sets one after the other, as
    numbers from 0.  Yields the first left set of each matrix with the matrix.
    """
    width = right_sizes.size
    order = np.argsort(right, kind="stable")
    holders = np.repeat(np.arange(width), right_sizes)[order]
    first = np.r_[0, np.cumsum(np.bincount(right, minlength=int(left.max(initial=-1)) + 1))]
    met, ends = first[left + 1] - first[left], np.r_[0, np.cumsum(left_sizes)]
    work, owner = np.r_[0, np.cumsum(met)][ends], np.repeat(np.arange(left_sizes.size), left_sizes)
    start = 0
    while start < left_sizes.size:
        most = int(np.searchsorted(work, work[start] + PAIRS_AT_ONCE, "right")) - 1
        end = max(start + 1, min(most, start + PAIRS_AT_ONCE // width, left_sizes.size))
        part = slice(ends[start], ends[end])
        n = met[part]
        at = np.repeat(first[left[part]] - np.cumsum(n) + n, n) + np.arange(n.sum())
        cell = np.repeat((owner[part] - start) * width, n) + holders[at]
        yield start, np.bincount(cell, minlength=(end - start) * width).reshape(-1, width)
        start = end


def overlap_join(tokens: DataFrame, measure: str, threshold: float, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Pairs set_a < set_b at or above the threshold, up to rounding, with sizes and overlap.

    A threshold of 0 returns all pairs, also those without a common token.
    Returns set_a, set_b, n_a, n_b, overlap.
    """
    spark = tokens.sparkSession
    sets = reliable(tokens.groupBy("set_id").agg(F.collect_list("token").alias("tokens")).withColumn("n", F.size("tokens")))
    total = sets.agg(F.sum("n")).first()[0] or 0
    # Small inputs get enough blocks to keep all cores busy.
    blocks = max(-(-total // block_tokens), math.isqrt(2 * spark.sparkContext.defaultParallelism) + 1)
    packed = reliable(sets.groupBy(F.pmod(F.xxhash64("set_id"), F.lit(blocks)).cast("int").alias("block"))
                      .agg(F.collect_list(F.struct("set_id", "n", "tokens")).alias("rows"))
                      .select("block", F.col("rows.set_id").alias("ids"), F.col("rows.n").alias("sizes"), F.flatten("rows.tokens").alias("tokens")))
    left = packed.select(F.col("block").alias("left"), *[F.col(c).alias(f"left_{c}") for c in ("ids", "sizes", "tokens")],
                         F.explode(F.sequence("block", F.lit(blocks - 1))).alias("block"))
    met = left.join(packed, "block").repartition(blocks * (blocks + 1) // 2, "left", "block")
    columns = ["left_ids", "left_sizes", "left_tokens", "ids", "sizes", "tokens"]
    least = max(int(threshold), 1) if measure == "overlap" and threshold > 0 else int(threshold > 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids_l, sizes_l, tokens_l, ids_r, sizes_r, tokens_r = (batch.column(c)[row].values for c in columns)
                same = batch.column("left")[row] == batch.column("block")[row]
                ids, sizes = pa.concat_arrays([ids_l, ids_r]), np.r_[sizes_l.to_numpy(), sizes_r.to_numpy()].astype(np.int64)
                place = pc.rank(ids, tiebreaker="dense").to_numpy()
                numbers = pa.concat_arrays([tokens_l, tokens_r]).dictionary_encode().indices.to_numpy()
                for start, overlap in common_tokens(numbers[:len(tokens_l)], sizes[:len(ids_l)], numbers[len(tokens_l):], sizes[len(ids_l):]):
                    x, y = np.nonzero(overlap >= least)
                    both, x, y = overlap[x, y], x + start, y + len(ids_l)
                    if measure != "overlap":
                        size = sizes[x] + sizes[y] - both if measure == "jaccard" else np.sqrt(sizes[x] * sizes[y])
                        near = both >= (threshold - _EPS) * size
                        both, x, y = both[near], x[near], y[near]
                    ahead = place[x] < place[y]
                    if same:
                        # Both orders of a pair are counted within a block.
                        both, x, y, ahead = both[ahead], x[ahead], y[ahead], ahead[ahead]
                    a, b = np.where(ahead, x, y), np.where(ahead, y, x)
                    if a.size:
                        yield pa.RecordBatch.from_arrays(
                            [ids.take(pa.array(a)), ids.take(pa.array(b)), pa.array(sizes[a]), pa.array(sizes[b]), pa.array(both)],
                            ["set_a", "set_b", "n_a", "n_b", "overlap"])

    kind = tokens.schema["set_id"].dataType
    schema = T.StructType([T.StructField("set_a", kind), T.StructField("set_b", kind),
                           *[T.StructField(c, T.LongType()) for c in ("n_a", "n_b", "overlap")]])
    return met.select("left", "block", *columns).mapInArrow(count, schema)


def similarity_join(tokens: DataFrame, measure: str, threshold: float) -> DataFrame:
    """All pairs set_a < set_b whose similarity reaches ``threshold`` (inclusive), exactly.

    measure: 'jaccard' (|A∩B|/|A∪B|), 'cosine' (|A∩B|/sqrt(|A||B|)) or
    'overlap' (|A∩B|, threshold an integer count).
    Returns set_a, set_b, n_a, n_b, overlap, similarity.
    """
    if measure not in MEASURES:
        raise ValueError(f"unknown measure {measure!r}; use one of {MEASURES}")
    scored = overlap_join(tokens, measure, threshold)
    sim = similarity(measure, F.col("overlap"), F.col("n_a"), F.col("n_b"))
    scored = scored.withColumn("similarity", sim.cast("double") if measure != "overlap" else sim)
    limit = F.lit(int(threshold)) if measure == "overlap" else F.lit(float(threshold))
    return scored.where(F.col("similarity") >= limit)
