"""Idempotent micro-batch sinks and readers of their latest state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vireo.session import exists


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its batch id, replacing a previous attempt."""
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by :func:`write_batch`, with ``batch_id``."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    if not exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", path).parquet(path)


def latest(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """For each key (or globally when ``keys`` is empty) the row of the last batch that wrote it."""
    rows = read_batches(spark, path, schema)
    values = [f.name for f in schema.fields if f.name not in keys]
    picked = F.max_by(F.struct(*values), "batch_id").alias("_v")
    grouped = rows.groupBy(*keys).agg(picked) if keys else rows.agg(picked)
    return grouped.where(F.col("_v").isNotNull()).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run(query_writer, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a configured ``DataStreamWriter`` and, for a finite trigger, wait for it.

    ``trigger`` defaults to ``{"availableNow": True}`` (consume what is there,
    then stop); pass ``{"processingTime": "2 seconds"}`` for a running job.
    """
    trigger = trigger or {"availableNow": True}
    q = query_writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if trigger.get("availableNow") or trigger.get("once"):
        q.awaitTermination()
    return q
