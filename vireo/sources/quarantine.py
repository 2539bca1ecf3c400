"""Loaders that split a raw table into valid rows and a quarantine.

A rule is a (reason, condition) pair; a row is valid when no rule fires.
The quarantine keeps every input column plus the first failing ``reason``.
Outputs are written with ``overwrite`` so a rerun replaces, never appends.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vireo.session import claim_output


@dataclass
class LoadResult:
    table_path: str
    quarantine_path: str


def blank(col: Column) -> Column:
    """True when the value is null or only white space (Unicode aware)."""
    return col.isNull() | (F.length(F.regexp_replace(col, r"(?U)^\s+|\s+$", "")) == 0)


def reason_column(rules: list[tuple[str, Column]]) -> Column:
    """The first failing rule's reason, or null for a valid row."""
    expr = F.lit(None).cast("string")
    for reason, failed in reversed(rules):
        expr = F.when(F.coalesce(failed, F.lit(True)), F.lit(reason)).otherwise(expr)
    return expr


def split_and_write(df: DataFrame, rules: list[tuple[str, Column]], out_dir: str,
                    helper_cols: tuple[str, ...] = ()) -> LoadResult:
    """Write valid rows to ``out_dir/table`` and failures to ``out_dir/quarantine``.

    The input is scanned once per output; both writes are deterministic, so a
    rerun over the same input yields the same tables.  ``helper_cols`` are
    columns the rules needed that are not part of the outputs.
    """
    claim_output(df.sparkSession, out_dir)
    tagged = df.withColumn("_reason", reason_column(rules)).drop(*helper_cols)
    table_path = f"{out_dir}/table"
    quarantine_path = f"{out_dir}/quarantine"
    (tagged.where(F.col("_reason").isNull()).drop("_reason")
     .write.mode("overwrite").parquet(table_path))
    (tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
     .write.mode("overwrite").parquet(quarantine_path))
    return LoadResult(table_path, quarantine_path)


def read_loaded(spark: SparkSession, result: LoadResult) -> DataFrame:
    return spark.read.parquet(result.table_path)
