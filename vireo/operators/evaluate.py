"""Evaluation: RMSE, error histograms, precision and recall of pair sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matched_errors(pred: DataFrame, truth: DataFrame, keys=("user_id", "item_id")) -> DataFrame:
    """Join predictions to true ratings on ``keys``; adds ``err = prediction - rating``."""
    keys = list(keys)
    return (pred.select(*keys, "prediction")
            .join(truth.select(*keys, "rating"), keys)
            .withColumn("err", F.col("prediction") - F.col("rating")))


def rmse(pred: DataFrame, truth: DataFrame, keys=("user_id", "item_id")) -> DataFrame:
    """One row: n matched pairs and sqrt(mean(err^2)) (null when n = 0)."""
    e = matched_errors(pred, truth, keys)
    return e.agg(F.count(F.lit(1)).alias("n"),
                 F.sqrt(F.avg(F.col("err") * F.col("err"))).alias("rmse"))


def error_histogram(pred: DataFrame, truth: DataFrame, keys=("user_id", "item_id"),
                    n_buckets: int = 5) -> DataFrame:
    """Counts of |err| in [0,1), [1,2), ..., with the last bucket open; empty buckets show 0."""
    e = matched_errors(pred, truth, keys)
    last = n_buckets - 1
    counts = (e.groupBy(F.least(F.floor(F.abs("err")), F.lit(last)).cast("int").alias("bucket"))
              .agg(F.count(F.lit(1)).alias("n")))
    buckets = e.sparkSession.range(n_buckets).select(F.col("id").cast("int").alias("bucket"))
    return (buckets.join(F.broadcast(counts), "bucket", "left")
            .select("bucket", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def pair_precision_recall(found: DataFrame, truth: DataFrame, keys=("item_a", "item_b")) -> DataFrame:
    """One row: n_found, n_truth, tp, precision, recall (null for a zero denominator)."""
    keys = list(keys)
    f = found.select(*keys).distinct().withColumn("_f", F.lit(1))
    t = truth.select(*keys).distinct().withColumn("_t", F.lit(1))
    j = f.join(t, keys, "full")
    agg = j.agg(F.count("_f").alias("n_found"), F.count("_t").alias("n_truth"),
                F.count(F.when(F.col("_f").isNotNull() & F.col("_t").isNotNull(), 1)).alias("tp"))
    return agg.select("n_found", "n_truth", "tp",
                      F.try_divide(F.col("tp").cast("double"), F.col("n_found")).alias("precision"),
                      F.try_divide(F.col("tp").cast("double"), F.col("n_truth")).alias("recall"))
