"""Rating aggregates, the training split and the quarantining loaders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vireo.session import build_session
from vireo.operators import ratings
from vireo.plans import loads, reviews


def test_brand_average_keeps_grouping_before_comma_removal(spark):
    rev = spark.createDataFrame(
        [("p1", 5.0), ("p1", 3.0), ("p2", 1.0), ("p3", 2.0), ("p4", 4.0), ("p5", 4.0)], "asin string, overall double")
    meta = spark.createDataFrame(
        [("p1", "A,B"), ("p2", "A,B"), ("p3", "AB"), ("p4", ""), ("p5", None)], "asin string, brand string")
    out = [tuple(r) for r in ratings.brand_avg_rating(rev, meta).collect()]
    assert out == [("AB", 3.0), ("AB", 2.0)]


def test_brand_average_counts_every_metadata_match_and_keeps_blank_brands(spark):
    rev = spark.createDataFrame([("p1", 4.0), ("p1", None), ("p2", 2.0), ("p3", None)],
                                "asin string, overall double")
    # p1 crawled twice with different brands; p2's brand is white space only;
    # p3 has only null ratings, so its brand's mean is null and dropped.
    meta = spark.createDataFrame([("p1", "Acme"), ("p1", "ACME"), ("p2", "  "), ("p3", "Zed")],
                                 "asin string, brand string")
    out = sorted(tuple(r) for r in ratings.brand_avg_rating(rev, meta).collect())
    assert out == [("  ", 2.0), ("ACME", 4.0), ("Acme", 4.0)]


def test_item_average_keeps_all_null_groups(spark):
    rev = spark.createDataFrame([("a", None), ("a", None), ("b", 1.0), ("b", 2.0)], "asin string, overall double")
    out = dict((r[0], r[1]) for r in ratings.item_avg_rating(rev).collect())
    assert out == {"a": None, "b": 1.5}


def test_rating_matrix_means_repeats_and_keeps_zero(spark):
    df = spark.createDataFrame([(1, 10, 0.0), (1, 10, 1.0), (1, 11, None), (2, 10, 5.0)],
                               "user_id long, item_id long, rating double")
    out = sorted(tuple(r) for r in ratings.rating_matrix(df).collect())
    assert out == [(1, 10, 0.5), (2, 10, 5.0)]


def test_holdout_split_removes_pairs_whatever_their_rating(spark):
    m = spark.createDataFrame([(1, 10, 3.0), (1, 11, 4.0)], "user_id long, item_id long, rating double")
    h = spark.createDataFrame([(1, 10, 1.0)], "user_id long, item_id long, rating double")
    assert [tuple(r) for r in ratings.holdout_split(m, h).collect()] == [(1, 11, 4.0)]


def test_report_files_are_sorted_csv(spark, data_root, workdir):
    out = f"{workdir}/brands"
    df = reviews.brand_rating_report(spark, f"{data_root}/sf0.001", out_dir=out)
    lines = spark.read.text(f"{out}/csv").collect()
    assert lines[0].value == "brand,rating_avg"
    assert df.count() == len(lines) - 1


def test_loader_quarantines_with_reason_and_rerun_replaces(spark, data_root, workdir):
    out = f"{workdir}/reviews"
    first = loads.load_product_reviews(spark, f"{data_root}/odd", out_dir=out).count()
    second = loads.load_product_reviews(spark, f"{data_root}/odd", out_dir=out).count()
    assert first == second
    bad = spark.read.parquet(f"{out}/quarantine")
    total = spark.read.parquet(f"{data_root}/odd/product_reviews.parquet").count()
    assert first + bad.count() == total
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_holdout_loader_quarantines_both_copies_of_a_repeated_pair(spark, workdir):
    src = f"{workdir}/holdout_src"
    spark.createDataFrame([(1, 10, 3.0), (1, 10, 4.0), (2, 10, 5.0), (3, None, 1.0)],
                          "u long, i long, r double").write.parquet(f"{src}/video_holdout.parquet")
    kept = loads.load_video_holdout(spark, src, out_dir=f"{workdir}/holdout").collect()
    assert [tuple(r) for r in kept] == [(2, 10, 5.0)]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{workdir}/holdout/quarantine").collect())
    assert reasons == ["item_id did not parse", "pair given more than once", "pair given more than once"]


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_video_loader_reads_by_position(spark, workdir, folder):
    src = f"{workdir}/ratings_src"
    # Header names differ from the output names; only positions matter.
    spark.createDataFrame([(1, 2, 0.0), (3, 4, None)], "a long, b long, c double") \
        .write.parquet(f"{src}/video_ratings.parquet")
    rows = loads.load_video_ratings(spark, src, out_dir=f"{workdir}/ratings").collect()
    assert [tuple(r) for r in rows] == [(1, 2, 0.0)]


def _csv_lines(folder):
    import glob
    lines = []
    for part in sorted(glob.glob(f"{folder}/part-*")):
        with open(part, encoding="utf-8") as fh:
            lines.extend(line.rstrip("\n") for line in fh)
    return lines


def test_csv_outputs_are_sorted_across_part_files(spark, data_root, workdir):
    from vireo.plans import video
    d = f"{data_root}/sf0.01"
    reviews.product_rating_report(spark, d, out_dir=f"{workdir}/products")
    lines = [line for line in _csv_lines(f"{workdir}/products/csv") if line != "asin,rating_avg"]
    asins = [line.split(",")[0] for line in lines]
    assert asins == sorted(asins) and len(asins) == len(set(asins))
    video.user_cf_predictions(spark, d, out_dir=f"{workdir}/cf")
    keys = [tuple(int(x) for x in line.split(",")[:2]) for line in _csv_lines(f"{workdir}/cf/predictions")]
    assert keys == sorted(keys) and keys


def test_jobs_refuse_folders_they_did_not_write(spark, data_root, workdir):
    import os
    foreign = f"{workdir}/foreign"
    os.makedirs(foreign)
    with open(f"{foreign}/keep.txt", "w") as fh:
        fh.write("not ours")
    with pytest.raises(ValueError):
        loads.load_product_meta(spark, f"{data_root}/sf0.001", out_dir=foreign)
    assert os.path.exists(f"{foreign}/keep.txt")


def test_quality_against_a_given_file_of_pairs(spark, data_root, workdir):
    data = f"{data_root}/sf0.001"
    found = reviews.similar_reviewed_products(spark, data, 0.2).select("asin_b", "asin_a")
    found.write.option("header", True).csv(f"{workdir}/truth")
    row = reviews.similar_products_truth_quality(spark, data, f"{workdir}/truth", 0.2).first()
    assert row.n_found == row.n_truth == row.tp == found.count() > 0 and row.precision == row.recall == 1.0


def test_launcher_keeps_its_partition_count(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    try:
        assert build_session(None).conf.get("spark.sql.shuffle.partitions") == "17"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
