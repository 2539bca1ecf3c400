"""Readers for the raw tables.

Every reader declares its schema (no inference pass over the data) and keeps
scans prunable: callers select the columns they need and Catalyst pushes the
projection and filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vireo.session import exists
from vireo.sources import schemas

# Formats a table of a data folder may have, by the ending of its name.
FORMATS = ("parquet", "json", "csv")


def find_table(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Location and format of table ``name``: Parquet where the folder has it, else JSON lines, else CSV with a header."""
    paths = {fmt: f"{data_dir.rstrip('/')}/{name}.{fmt}" for fmt in FORMATS}
    fmt = next((fmt for fmt, path in paths.items() if exists(spark, path)), FORMATS[0])
    return paths[fmt], fmt


def named_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder under its declared schema."""
    path, fmt = find_table(spark, data_dir, name)
    return read_table(spark, path, schemas.TABLE_SCHEMAS[name], fmt, **({"header": True} if fmt == "csv" else {}))


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = "parquet", **options) -> DataFrame:
    """Scan a table under a declared schema (Parquet, JSON lines or CSV)."""
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan line-delimited JSON (reviews or metadata dumps) under a declared schema."""
    return spark.read.schema(schema).json(path)


def by_position(df: DataFrame, fields: list[tuple[str, str]]) -> DataFrame:
    """Take the first ``len(fields)`` columns by position, rename and cast them.

    Header names of the source are ignored.  Values that do not parse become
    null (``try_cast``) so that loaders can quarantine them instead of failing.
    """
    cols = df.columns
    if len(cols) < len(fields):
        raise ValueError(f"source has {len(cols)} columns, expected at least {len(fields)}")
    return df.select(*[F.col(f"`{cols[i]}`").try_cast(t).alias(name)
                       for i, (name, t) in enumerate(fields)])


def read_interactions(spark: SparkSession, path: str, fmt: str = "parquet",
                      fields: list[tuple[str, str]] | None = None) -> DataFrame:
    """Scan a (user, item, rating) source by position.

    ``fmt='csv'`` reads a headed CSV whose header names are ignored; Parquet
    sources are read as stored.  Output columns: user_id, item_id, rating.
    """
    fields = fields or schemas.RATING_FIELDS
    if fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    elif fmt == "json":
        # Fields of a JSON object have names but no order.
        raw = spark.read.schema(", ".join(f"`{name}` {kind}" for name, kind in fields)).json(path)
    else:
        raw = spark.read.format(fmt).load(path)
    return by_position(raw, fields)


def read_pairs(spark: SparkSession, path: str, header: bool = True,
               id_type: str = "bigint") -> DataFrame:
    """Scan ground-truth pairs (first two CSV columns) as a distinct set."""
    raw = spark.read.option("header", header).csv(path)
    return by_position(raw, [("item_a", id_type), ("item_b", id_type)]).distinct()


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return named_table(spark, data_dir, "product_reviews")


def product_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    return named_table(spark, data_dir, "product_meta")


def video_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The video rating source, read by position as user_id, item_id, rating."""
    return read_interactions(spark, *find_table(spark, data_dir, "video_ratings"))


def video_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out (user, item, rating) test pairs, read by position."""
    return read_interactions(spark, *find_table(spark, data_dir, "video_holdout"))
