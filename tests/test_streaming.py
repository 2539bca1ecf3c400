"""Streams: results independent of the batch split, restarts from checkpoints, replays."""

from __future__ import annotations

import datetime
import glob
import os
import shutil
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import rows_of
from vireo.functions.hashing import trailing_zeros_62
from vireo.streaming import ids as id_jobs
from vireo.streaming import posts as post_jobs
from vireo.streaming.sources import read_line_source


def split_into_files(spark, src, dest, order_col, n_chunks):
    """Write ``src`` as ``n_chunks`` Parquet files in ``order_col`` order, one folder per chunk."""
    df = spark.read.parquet(src)
    # A global window is fine here: the test tables are tiny.
    ranked = df.withColumn("_chunk", F.ntile(n_chunks).over(Window.orderBy(order_col)))
    paths = []
    for c in range(1, n_chunks + 1):
        path = f"{dest}/chunk={c:03d}"
        ranked.where(F.col("_chunk") == c).drop("_chunk").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def copy_chunks(spark, chunk_paths, stream_dir):
    """Stage chunk folders into the stream folder as single files, oldest first."""
    os.makedirs(stream_dir, exist_ok=True)
    for p in chunk_paths:
        part = sorted(glob.glob(f"{p}/part-*.parquet"))[0]
        shutil.copy(part, f"{stream_dir}/{os.path.basename(p)}.parquet")


@pytest.fixture()
def post_chunks(spark, data_root, workdir):
    return split_into_files(spark, f"{data_root}/sf0.001/posts.parquet", f"{workdir}/post_chunks", "received_at", 6)


def test_tag_counts_same_for_any_split_and_after_restart(spark, data_root, workdir, post_chunks):
    whole = post_jobs.hashtag_counts_job(spark, f"{data_root}/sf0.001/post[s].parquet", f"{workdir}/whole")
    stream_dir = f"{workdir}/posts_in"
    copy_chunks(spark, post_chunks[:3], stream_dir)
    out = f"{workdir}/split"
    post_jobs.hashtag_counts_job(spark, stream_dir, out, max_files_per_trigger=1).count()
    copy_chunks(spark, post_chunks[3:], stream_dir)
    resumed = post_jobs.hashtag_counts_job(spark, stream_dir, out, max_files_per_trigger=1)
    assert rows_of(resumed) == rows_of(whole)


def test_order_and_age_of_files_do_not_matter(spark, data_root, workdir, post_chunks):
    stream_dir = f"{workdir}/posts_in"
    copy_chunks(spark, post_chunks, stream_dir)
    now = time.time()
    # The latest posts come in the oldest file; ten days lie between two files.
    for age, name in enumerate(sorted(os.listdir(stream_dir))):
        os.utime(f"{stream_dir}/{name}", (now - age * 864_000,) * 2)
    posts = spark.read.parquet(f"{data_root}/sf0.001/posts.parquet")
    for column in ("received_at", "created_at"):
        split = post_jobs.hashtag_counts_job(spark, stream_dir, f"{workdir}/{column}", column, max_files_per_trigger=1)
        assert rows_of(split) == rows_of(post_jobs.hashtag_window_counts(posts, column))


def test_old_file_is_ingested_after_a_newer_one(spark, data_root, workdir, post_chunks):
    stream_dir, out = f"{workdir}/posts_in", f"{workdir}/ingest"
    copy_chunks(spark, post_chunks[:3], stream_dir)
    post_jobs.ingest_posts_job(spark, stream_dir, out).count()
    copy_chunks(spark, post_chunks[3:], stream_dir)
    for path in post_chunks[3:]:
        os.utime(f"{stream_dir}/{os.path.basename(path)}.parquet", (time.time() - 864_000,) * 2)
    whole = spark.read.parquet(f"{data_root}/sf0.001/posts.parquet").count()
    assert post_jobs.ingest_posts_job(spark, stream_dir, out).count() == whole


def test_trending_ranks_by_count_then_tag(spark):
    start = datetime.datetime(2024, 1, 1)
    counts = spark.createDataFrame([(start, start, "#b", 2), (start, start, "#a", 2), (start, start, "#c", 5)],
                                   "window_start timestamp, window_end timestamp, tag string, n long")
    assert sorted((r["rank"], r.tag, r.n_tags) for r in post_jobs.trending(counts, 2).collect()) == [(1, "#c", 3), (2, "#a", 3)]


def test_posts_are_kept_once_as_first_delivered(spark, data_root, workdir, post_chunks):
    stream_dir = f"{workdir}/posts_in"
    copy_chunks(spark, post_chunks[::-1], stream_dir)
    kept = post_jobs.deduplicated_posts_job(spark, stream_dir, f"{workdir}/once", max_files_per_trigger=1).collect()
    first = {}
    for row in spark.read.parquet(f"{data_root}/sf0.001/posts.parquet").collect():
        if row.post_id not in first or row.received_at < first[row.post_id]:
            first[row.post_id] = row.received_at
    assert {r.post_id: r.received_at for r in kept} == first and len(kept) == len(first)


def test_visits_from_plain_text_lines(spark, workdir):
    os.makedirs(f"{workdir}/lines")
    with open(f"{workdir}/lines/a.txt", "w") as f:
        f.write("42\n +042\nx\n7\n\n42 \n")
    lines = read_line_source(spark, "text", path=f"{workdir}/lines")
    assert sorted(map(tuple, id_jobs.visits_job(lines, f"{workdir}/visits").collect())) == [(7, 1), (42, 3)]


def test_estimator_is_unbiased(spark):
    def estimate(ids):
        aggs = [F.max(trailing_zeros_62(F.xxhash64("user_id", F.lit(j)))).alias(f"z{j}") for j in range(id_jobs.FM64_HASHES)]
        return ids.groupBy("g").agg(*aggs).select("g", (F.pow(F.lit(2.0), id_jobs._median_of_group_means(
            [F.col(f"z{j}").cast("double") for j in range(id_jobs.FM64_HASHES)], id_jobs.FM64_PER_GROUP, False))
            / id_jobs.FM64_BIAS).alias("e"))
    ratios = sorted(r.e / 1000 for r in estimate(spark.range(100_000).selectExpr("id % 100 as g", "hash(id) as user_id")).collect())
    assert 0.85 < ratios[50] < 1.15 and ratios[0] > 0.5 and ratios[-1] < 2


def test_hashtag_rules(spark):
    t = datetime.datetime(2024, 1, 1, 0, 0, 1)
    # Made-up posts exercising case, a bare '#', 'x#b', trailing punctuation and the language filter.
    posts = spark.createDataFrame([(t, "en", "#a #a #A x#b #"), (t, "ar", "#a"), (t, None, "#a,")],
                                  "received_at timestamp, lang string, text string")
    counts = post_jobs.hashtag_window_counts(posts)
    one = counts.where(F.col("window_start") == datetime.datetime(2024, 1, 1, 0, 0, 0))
    assert sorted((r.tag, r.n) for r in one.collect()) == [("#", 1), ("#A", 1), ("#a", 2), ("#a,", 1)]
    assert counts.select("window_start").distinct().count() == 60


def test_running_average_over_batches(spark, workdir):
    src = f"{workdir}/len_in"
    t = datetime.datetime(2024, 1, 1)
    schema = "post_id long, created_at timestamp, received_at timestamp, user_id long, screen_name string, " \
             "lang string, text string"
    spark.createDataFrame([(1, t, t, 1, "u", "en", "ab"), (2, t, t, 1, "u", "en", "abcd")], schema) \
        .coalesce(1).write.parquet(f"{src}/b1")
    out = f"{workdir}/len"
    first = post_jobs.running_avg_job(spark, f"{src}/*", out).collect()
    assert [tuple(r) for r in first] == [(2, 3.0)]
    spark.createDataFrame([(3, t, t, 1, "u", "en", "abcdef")], schema).coalesce(1).write.parquet(f"{src}/b2")
    second = post_jobs.running_avg_job(spark, f"{src}/*", out).collect()
    assert [tuple(r) for r in second] == [(3, 4.0)]


def test_ingest_writes_each_row_once_across_restarts(spark, data_root, workdir, post_chunks):
    stream_dir = f"{workdir}/posts_in"
    out = f"{workdir}/ingest"
    copy_chunks(spark, post_chunks[:2], stream_dir)
    post_jobs.ingest_posts_job(spark, stream_dir, out).count()
    post_jobs.ingest_posts_job(spark, stream_dir, out).count()
    copy_chunks(spark, post_chunks[2:], stream_dir)
    table = post_jobs.ingest_posts_job(spark, stream_dir, out)
    assert rows_of(table) == rows_of(spark.read.parquet(f"{data_root}/sf0.001/posts.parquet"))


def test_id_stream_estimates_survive_replay(spark, data_root, workdir):
    chunks = split_into_files(spark, f"{data_root}/sf0.01/user_id_lines.parquet", f"{workdir}/id_chunks",
                              "seq_no", 4)
    stream_dir = f"{workdir}/ids_in"
    copy_chunks(spark, chunks, stream_dir)
    exact_ids, bad = id_jobs.parse_ids_job(spark, stream_dir, f"{workdir}/parse", max_files_per_trigger=1)
    exact = id_jobs.exact_counts(exact_ids, bad).first()
    assert exact.n_lines == spark.read.parquet(f"{data_root}/sf0.01/user_id_lines.parquet").count()
    out = f"{workdir}/fm"
    first = id_jobs.fm_estimate_job(spark, stream_dir, out, max_files_per_trigger=1).first().estimate
    assert exact.n_distinct / 2 <= first <= 2 * exact.n_distinct
    # Replay: the same lines arrive again as new files.
    for name in sorted(os.listdir(stream_dir)):
        shutil.copy(f"{stream_dir}/{name}", f"{stream_dir}/replay-{name}")
    assert id_jobs.fm_estimate_job(spark, stream_dir, out).first().estimate == first
    approx = id_jobs.approx_distinct_job(spark, stream_dir, f"{workdir}/hll").first().n_distinct
    assert abs(approx - exact.n_distinct) <= 0.05 * exact.n_distinct
    sketch = id_jobs.fm_sketch_job(spark, stream_dir, f"{workdir}/sketch", max_files_per_trigger=2).first()
    once = id_jobs.fm_sketch_job(spark, f"{data_root}/sf0.01/user_id_line[s].parquet", f"{workdir}/sketch1").first()
    assert sketch.estimate == once.estimate
