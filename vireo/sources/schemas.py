"""Declared schemas of the raw tables, so that no job infers types."""

from __future__ import annotations

from pyspark.sql import types as T

PRODUCT_REVIEWS = T.StructType([
    T.StructField("reviewer_id", T.StringType()),
    T.StructField("asin", T.StringType()),
    T.StructField("reviewer_name", T.StringType()),
    T.StructField("helpful", T.ArrayType(T.IntegerType())),
    T.StructField("review_text", T.StringType()),
    T.StructField("overall", T.DoubleType()),
    T.StructField("summary", T.StringType()),
    T.StructField("review_time", T.TimestampType()),
])

PRODUCT_META = T.StructType([
    T.StructField("asin", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("also_bought", T.ArrayType(T.StringType())),
])

# Rating sources are read by position: user, item, rating.
RATING_FIELDS = [("user_id", "bigint"), ("item_id", "bigint"), ("rating", "double")]

POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
])

USER_ID_LINES = T.StructType([
    T.StructField("seq_no", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

TABLE_SCHEMAS = {
    "product_reviews": PRODUCT_REVIEWS,
    "product_meta": PRODUCT_META,
    "posts": POSTS,
    "user_id_lines": USER_ID_LINES,
}
