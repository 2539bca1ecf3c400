"""Order-dependent helpers that avoid single-partition windows.

A window ``ORDER BY x`` without ``PARTITION BY`` moves every row to one task,
and a window partitioned by a skewed key moves that key's rows to one task.
``running_sum`` instead range-partitions the rows on (group, order), sums
inside each range and adds the totals of the earlier ranges of the same
group -- the classic two-pass parallel scan.  Only one row per (range, group)
is ever ordered across ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vireo.session import reliable


def running_sum(df: DataFrame, order_cols: list[str], value_cols: list[str],
                partition_cols: list[str] | None = None, n_ranges: int | None = None,
                suffix: str = "_cum") -> DataFrame:
    """Add inclusive running sums of ``value_cols`` ordered by ``order_cols`` within each group.

    ``partition_cols`` name the groups (none: one global order); within a group
    ``order_cols`` must identify rows uniquely.  Output columns are named
    ``<value><suffix>``.
    """
    spark = df.sparkSession
    groups = list(partition_cols or [])
    n = n_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Materialise the range split once so the range ids are stable.
    ranged = reliable(df.repartitionByRange(n, *groups, *order_cols).withColumn("_range", F.spark_partition_id()))
    local = Window.partitionBy("_range", *groups).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    for v in value_cols:
        ranged = ranged.withColumn(f"_{v}_local", F.sum(v).over(local))
    totals = ranged.groupBy("_range", *groups).agg(*[F.sum(v).alias(f"_{v}_total") for v in value_cols])
    # At most n rows per group: one per range the group spans.
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", *groups, *[F.coalesce(F.sum(f"_{v}_total").over(earlier), F.lit(0))
                                                 .alias(f"_{v}_offset") for v in value_cols])
    # Without groups the offsets table has at most n rows.
    offsets = offsets if groups else F.broadcast(offsets)
    out = ranged.join(offsets, ["_range", *groups])
    for v in value_cols:
        out = out.withColumn(f"{v}{suffix}", F.col(f"_{v}_local") + F.col(f"_{v}_offset"))
    drop = ["_range"] + [c for v in value_cols for c in (f"_{v}_local", f"_{v}_offset")]
    return out.drop(*drop)


def dense_index(values: DataFrame, col: str, index_col: str = "idx") -> DataFrame:
    """Map each distinct value of ``col`` to a dense 0-based INT index, in value order."""
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct().withColumn("_one", F.lit(1))
    ranked = running_sum(distinct, [col], ["_one"])
    return ranked.select(col, (F.col("_one_cum") - 1).cast("int").alias(index_col))


def prior_min(df: DataFrame, order_cols: list[str], value_col: str, partition_cols: list[str],
              out_col: str = "prior", n_ranges: int | None = None) -> DataFrame:
    """Add the minimum of ``value_col`` over the earlier rows of each group (null for the first).

    The same two-pass scan as :func:`running_sum`: ranges of (group, order)
    compute local minima and each group combines the minima of its earlier
    ranges, so one group's rows never have to meet in one task.
    """
    spark = df.sparkSession
    n = n_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = reliable(df.repartitionByRange(n, *partition_cols, *order_cols)
                      .withColumn("_range", F.spark_partition_id()))
    local = Window.partitionBy("_range", *partition_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    ranged = ranged.withColumn("_local", F.min(value_col).over(local))
    totals = ranged.groupBy("_range", *partition_cols).agg(F.min(value_col).alias("_range_min"))
    earlier = Window.partitionBy(*partition_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", *partition_cols, F.min("_range_min").over(earlier).alias("_offset"))
    return (ranged.join(offsets, ["_range", *partition_cols])
            .withColumn(out_col, F.least("_local", "_offset"))
            .drop("_range", "_local", "_offset"))
