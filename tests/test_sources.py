"""Readers and writers: headed CSV by position, pair files, JSON under a schema, CSV round trips."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from tests.helpers import rows_of
from vireo.plans import reviews, streams, video
from vireo.sources import readers, schemas


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_interactions_by_position_with_crlf_extra_columns_and_bad_numbers(spark, workdir):
    # Made-up rating file: CRLF line ends, no final newline, an extra column,
    # header names that differ from the output names, and a malformed rating.
    _write(f"{workdir}/r/ratings.csv", "reviewer,product,stars,extra\r\n1,10,4.0,x\r\n2,11,oops,y\r\n3,12,0,z")
    rows = [tuple(r) for r in readers.read_interactions(spark, f"{workdir}/r/ratings.csv", fmt="csv").collect()]
    assert rows == [(1, 10, 4.0), (2, 11, None), (3, 12, 0.0)]


def test_pairs_are_read_as_a_set(spark, workdir):
    _write(f"{workdir}/p/truth.csv", "a,b\n1,2\n1,2\n3,4\n")
    assert sorted(tuple(r) for r in readers.read_pairs(spark, f"{workdir}/p/truth.csv").collect()) == [(1, 2), (3, 4)]


def test_json_lines_under_declared_schema(spark, workdir):
    # Made-up review records; an unknown field is ignored, a missing one is null.
    _write(f"{workdir}/j/reviews.json",
           '{"reviewerID": "x", "asin": "B1", "overall": 4.0, "other": 1}\n{"asin": "B2"}\n')
    schema = T.StructType([T.StructField("asin", T.StringType()), T.StructField("overall", T.DoubleType())])
    rows = [tuple(r) for r in readers.read_json(spark, f"{workdir}/j/reviews.json", schema).collect()]
    assert rows == [("B1", 4.0), ("B2", None)]


def test_declared_schemas_match_the_tables(spark, data_root):
    for name, schema in schemas.TABLE_SCHEMAS.items():
        stored = spark.read.parquet(readers.find_table(spark, f"{data_root}/sf0.001", name)[0]).schema
        assert [(f.name, f.dataType) for f in stored.fields] == [(f.name, f.dataType) for f in schema.fields]


def test_jobs_read_json_and_csv_like_parquet(spark, data_root, workdir):
    data = f"{data_root}/sf0.001"
    read = lambda name: spark.read.parquet(f"{data}/{name}.parquet")
    for name in ("product_reviews", "product_meta", "posts", "video_ratings"):
        read(name).write.json(f"{workdir}/json/{name}.json")
    for name in ("video_ratings", "video_holdout"):
        read(name).toDF("a", "b", "c").write.option("header", True).csv(f"{workdir}/csv/{name}.csv")
    for job, fmt in ((reviews.brand_rating_report, "json"), (reviews.reviewer_baskets, "json"), (streams.running_avg_post_length, "json"),
                     (video.rating_matrix, "json"), (video.rating_matrix, "csv"), (video.user_cf_rmse, "csv")):
        assert rows_of(job(spark, f"{workdir}/{fmt}")) == rows_of(job(spark, data)), (job.__name__, fmt)
