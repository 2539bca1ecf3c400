"""Loaders: read a raw source under a declared schema, quarantine bad rows, write a table.

Each loader writes ``<out_dir>/table`` (valid rows, values unchanged) and
``<out_dir>/quarantine`` (rejected rows with a ``reason``) with overwrite, so
a rerun replaces rather than appends, and returns the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vireo.plans.common import output_dir
from vireo.sources import readers
from vireo.sources.quarantine import blank, read_loaded, split_and_write


def load_product_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Review table: rows with a reviewer and a product, and a rating that is null or in [0, 5]."""
    out = output_dir(spark, out_dir, "load_product_reviews")
    raw = readers.reviews(spark, data_dir)
    rules = [
        ("missing reviewer_id", blank(F.col("reviewer_id"))),
        ("missing asin", blank(F.col("asin"))),
        ("overall out of range", F.col("overall").isNotNull() & ~F.col("overall").between(0.0, 5.0)),
    ]
    return read_loaded(spark, split_and_write(raw, rules, out))


def load_product_meta(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Metadata table: every row with a product id; repeated asins and copies are kept."""
    out = output_dir(spark, out_dir, "load_product_meta")
    raw = readers.product_meta(spark, data_dir)
    rules = [("missing asin", blank(F.col("asin")))]
    return read_loaded(spark, split_and_write(raw, rules, out))


def load_video_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ratings table read by position; rows whose user, item or rating did not parse are quarantined."""
    out = output_dir(spark, out_dir, "load_video_ratings")
    raw = readers.video_ratings(spark, data_dir)
    rules = [("user_id did not parse", F.col("user_id").isNull()),
             ("item_id did not parse", F.col("item_id").isNull()),
             ("rating did not parse", F.col("rating").isNull())]
    return read_loaded(spark, split_and_write(raw, rules, out))


def load_video_holdout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Holdout table read by position; null fields and (user, item) pairs given twice are quarantined."""
    out = output_dir(spark, out_dir, "load_video_holdout")
    raw = readers.video_holdout(spark, data_dir)
    per_pair = Window.partitionBy("user_id", "item_id")
    counted = raw.withColumn("_copies", F.count(F.lit(1)).over(per_pair))
    rules = [("user_id did not parse", F.col("user_id").isNull()),
             ("item_id did not parse", F.col("item_id").isNull()),
             ("rating did not parse", F.col("rating").isNull()),
             ("pair given more than once", F.col("_copies") > 1)]
    return read_loaded(spark, split_and_write(counted, rules, out, helper_cols=("_copies",)))


# ------------------------------------------------------ reference SQL ---
# The valid rows each loader keeps, as plain SQL over the raw tables.

LOAD_PRODUCT_REVIEWS_SQL = r"""
SELECT * FROM product_reviews
WHERE reviewer_id IS NOT NULL AND regexp_replace(reviewer_id, '^\s+|\s+$', '', 'g') <> ''
  AND asin IS NOT NULL AND regexp_replace(asin, '^\s+|\s+$', '', 'g') <> ''
  AND (overall IS NULL OR overall BETWEEN 0 AND 5)
"""

LOAD_PRODUCT_META_SQL = r"""
SELECT * FROM product_meta WHERE asin IS NOT NULL AND regexp_replace(asin, '^\s+|\s+$', '', 'g') <> ''
"""

LOAD_VIDEO_RATINGS_SQL = """
SELECT user_id, item_id, rating FROM video_ratings
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
"""

LOAD_VIDEO_HOLDOUT_SQL = """
SELECT user_id, item_id, rating FROM (
  SELECT *, count(*) OVER (PARTITION BY user_id, item_id) AS copies FROM video_holdout) h
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND copies = 1
"""
