"""Visitor jobs and post parsing: results independent of the batch split and kept over a restart."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import duck_rows, rows_of
from tests.test_streaming import copy_chunks, split_into_files
from vireo.plans import streams, video
from vireo.streaming import posts, visitors
from vireo.streaming.sources import read_id_stream


def _known(spark, data_dir):
    return video.valid_ratings(spark, data_dir).select("user_id", "item_id").distinct()


@pytest.mark.parametrize("job,sql", [
    (lambda lines, out, known: visitors.sessions_job(lines, out), streams.VISIT_SESSIONS_SQL),
    (lambda lines, out, known: visitors.known_games_job(lines, known, out), streams.GAMES_AMONG_VISITORS_SQL),
    (lambda lines, out, known: visitors.users_by_period(visitors.minute_sketches_job(lines, out)), streams.USERS_BY_PERIOD_SQL),
], ids=["sessions", "games", "periods"])
def test_same_for_any_split_and_after_restart(spark, data_root, workdir, job, sql):
    data = f"{data_root}/sf0.001"
    # Batches in an order unrelated to time, so that late lines join what came before.
    chunks = split_into_files(spark, f"{data}/user_id_lines.parquet", f"{workdir}/chunks", F.xxhash64("seq_no"), 5)
    for part in (chunks[:2], chunks[2:]):
        copy_chunks(spark, part, f"{workdir}/in")
        out = job(read_id_stream(spark, f"{workdir}/in", max_files_per_trigger=1), f"{workdir}/out", _known(spark, data))
        got = rows_of(out)
    want = duck_rows(data, sql)
    if sql != streams.USERS_BY_PERIOD_SQL:
        assert got == want
    else:
        assert [r[:2] for r in got] == [r[:2] for r in want]
        assert all(abs(a[2] - b[2]) <= math.ceil(0.05 * b[2]) for a, b in zip(got, want))


def test_any_period_from_stored_minutes(spark):
    # Made-up visits: user i comes in minute i % 50, and 20,000 users in all.
    visits = spark.range(20_000).select(F.col("id").alias("user_id"), F.timestamp_seconds(F.col("id") % 50 * 60 + 5).alias("arrived_at"))
    sketches = visitors.minute_sketches(visits.union(visits))
    periods = spark.createDataFrame([(0, 49), (3, 3), (10, 29), (48, 90), (60, 70)], "first long, last long")
    got = {(r.period_start.timestamp() // 60, r.period_end.timestamp() // 60): r.n_users
           for r in visitors.users_in_periods(sketches, periods).collect()}
    want = {(0, 50): 20_000, (3, 4): 400, (10, 30): 8000, (48, 91): 800}
    assert got.keys() == want.keys() and all(abs(got[k] - n) <= 0.03 * n for k, n in want.items())


def test_sessions_end_after_exactly_the_gap(spark):
    at = lambda *seconds: spark.createDataFrame([(1, s) for s in seconds], "user_id long, s long").select(
        "user_id", F.timestamp_seconds("s").alias("arrived_at"))
    ends = lambda parts: sorted((r.session_start.timestamp(), r.session_end.timestamp(), r.n_visits) for r in parts.collect())
    assert ends(visitors.session_parts(at(0, 1799, 3599, 3599), 1800)) == [(0, 1799, 2), (3599, 3599, 2)]
    # A late visit joins the two sessions of earlier batches.
    parts = visitors.session_parts(at(0, 1799, 3599), 1800).unionByName(visitors.session_parts(at(1800), 1800))
    assert ends(visitors.merge_sessions(parts, 1800)) == [(0, 3599, 4)]


def test_lines_that_are_no_posts(spark):
    good = '{"post_id": 1, "created_at": "2026-05-02T14:00:00.123456Z", "received_at": "2026-05-02T14:00:01Z", "user_id": 2, "text": "a\\n  b 😀"}'
    # Made-up broken lines: cut short, something behind the object, a list, a wrong type, a missing and a null field, no JSON.
    bad = [good[:-1], good + " x", good + good, f"[{good}]", good.replace("2,", '"two",'), good.replace('"text"', '"txt"'),
           good.replace('"a\\n  b 😀"', "null"), "", "null", "12", None]
    lines = spark.createDataFrame([(x,) for x in [good, f"  {good} ", *bad]], "value string")
    parsed = posts.parse_posts(lines).collect()
    assert [r.post is not None for r in parsed] == [True, True] + [False] * len(bad)
    assert parsed[0].post.text == "a\n  b 😀" and parsed[0].post.created_at.microsecond == 123456 and parsed[0].post.lang is None


def test_post_lines_survive_a_restart(spark, data_root, workdir):
    table = spark.read.parquet(f"{data_root}/sf0.001/posts.parquet")
    line = F.to_json(F.struct(*table.columns), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    lines = table.select(F.when(F.col("post_id") % 7 == 0, F.concat(line, F.lit("}"))).otherwise(line).alias("value"))
    for part in (0, 1):
        lines.where(F.pmod(F.xxhash64("value"), F.lit(2)) == part).write.mode("append").text(f"{workdir}/lines")
        good, bad = posts.parse_posts_job(spark.readStream.text(f"{workdir}/lines"), f"{workdir}/out")
    assert rows_of(good) == rows_of(table.where("post_id % 7 <> 0"))
    assert rows_of(bad) == rows_of(lines.where(F.col("value").endswith("}}")))
