"""Streaming jobs over the ``posts`` and ``user_id_lines`` tables of a data folder.

Each job consumes the table as a file stream until it is exhausted
(``availableNow``), keeping state and sink under ``out_dir``; calling it again
with the same ``out_dir`` resumes from the checkpoint.  The returned frame
is the job's result once every row has been consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vireo.plans.common import output_dir
from vireo.plans.video import valid_ratings
from vireo.streaming import ids as id_jobs
from vireo.streaming import posts as post_jobs
from vireo.streaming import visitors
from vireo.streaming.sources import read_id_stream, table_glob


def _posts(spark, data_dir):
    return table_glob(spark, data_dir, "posts")


def _lines(spark, data_dir):
    return table_glob(spark, data_dir, "user_id_lines")


def ingest_post_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append every delivered post exactly once to a restart-safe post table."""
    return post_jobs.ingest_posts_job(spark, _posts(spark, data_dir), output_dir(spark, out_dir, "ingest_post_stream"))


def hashtag_counts_by_arrival(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tag counts per sliding two-minute arrival-time window, Arabic-language posts excluded."""
    out = output_dir(spark, out_dir, "hashtag_counts_by_arrival")
    return post_jobs.hashtag_counts_job(spark, _posts(spark, data_dir), out, "received_at")


def hashtag_counts_by_event_time(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tag counts per sliding two-minute posting-time window, late posts included."""
    out = output_dir(spark, out_dir, "hashtag_counts_by_event_time")
    return post_jobs.hashtag_counts_job(spark, _posts(spark, data_dir), out, "created_at")


def trending_hashtags(spark: SparkSession, data_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Top tags and the number of distinct tags in every sliding arrival-time window."""
    out = output_dir(spark, out_dir, "trending_hashtags")
    counts = post_jobs.hashtag_counts_job(spark, _posts(spark, data_dir), out, "received_at")
    return post_jobs.trending(counts, k)


def trending_hashtags_by_event_time(spark: SparkSession, data_dir: str, k: int = 5,
                                    out_dir: str | None = None) -> DataFrame:
    """Top tags and the number of distinct tags in every sliding posting-time window."""
    out = output_dir(spark, out_dir, "trending_hashtags_by_event_time")
    counts = post_jobs.hashtag_counts_job(spark, _posts(spark, data_dir), out, "created_at")
    return post_jobs.trending(counts, k)


def running_avg_post_length(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running number of posts and mean text length since the stream began."""
    return post_jobs.running_avg_job(spark, _posts(spark, data_dir), output_dir(spark, out_dir, "running_avg_post_length"))


def deduplicated_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each post of the feed once, as first delivered."""
    return post_jobs.deduplicated_posts_job(spark, _posts(spark, data_dir), output_dir(spark, out_dir, "deduplicated_posts"))


def visits_by_user(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number of visits of each user, from the lines of the id stream alone."""
    return id_jobs.visits_job(read_id_stream(spark, _lines(spark, data_dir)), output_dir(spark, out_dir, "visits_by_user"))


def active_users_by_window(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number of distinct users in every sliding two-minute window of the id stream."""
    return id_jobs.active_users_job(spark, _lines(spark, data_dir), output_dir(spark, out_dir, "active_users_by_window"))


def visit_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800, out_dir: str | None = None) -> DataFrame:
    """Each user's visits in sessions that end after half an hour without a visit."""
    lines = read_id_stream(spark, _lines(spark, data_dir))
    return visitors.sessions_job(lines, output_dir(spark, out_dir, "visit_sessions"), gap_seconds)


def users_by_period(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct users, estimated, of the last minute, ten minutes and hour at the end of every minute with a visit."""
    lines = read_id_stream(spark, _lines(spark, data_dir))
    return visitors.users_by_period(visitors.minute_sketches_job(lines, output_dir(spark, out_dir, "users_by_period")))


def games_among_visitors(spark: SparkSession, data_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """The games that most visitors of each sliding two-minute window have rated."""
    known = valid_ratings(spark, data_dir).select("user_id", "item_id").distinct()
    lines = read_id_stream(spark, _lines(spark, data_dir))
    return visitors.known_games_job(lines, known, output_dir(spark, out_dir, "games_among_visitors"), k)


def parse_user_id_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Integer user ids of the valid lines of the id stream; bad lines are quarantined."""
    ids, _ = id_jobs.parse_ids_job(spark, _lines(spark, data_dir), output_dir(spark, out_dir, "parse_user_id_stream"))
    return ids


def distinct_users_exact(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Exact numbers of lines, valid ids and distinct valid ids in the id stream."""
    ids, bad = id_jobs.parse_ids_job(spark, _lines(spark, data_dir), output_dir(spark, out_dir, "distinct_users_exact"))
    return id_jobs.exact_counts(ids, bad)


def distinct_users_approx(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """HyperLogLog estimate of the distinct valid ids, within a few percent."""
    return id_jobs.approx_distinct_job(spark, _lines(spark, data_dir), output_dir(spark, out_dir, "distinct_users_approx"))


def distinct_user_estimate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flajolet-Martin estimate of the distinct valid ids in 64 bounded registers."""
    return id_jobs.fm_estimate_job(spark, _lines(spark, data_dir), output_dir(spark, out_dir, "distinct_user_estimate"))


def fm_sketch_estimate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 69-register fixed-coefficient Flajolet-Martin sketch estimate."""
    return id_jobs.fm_sketch_job(spark, _lines(spark, data_dir), output_dir(spark, out_dir, "fm_sketch_estimate"))


# ------------------------------------------------------ reference SQL ---
# What the streams hold once every row has been consumed, as plain SQL.

INGEST_POST_STREAM_SQL = "SELECT * FROM posts"

_TAGS = """
WITH t AS (SELECT {ts} AS ts, unnest(string_split(text, ' ')) AS tag FROM posts WHERE lang IS DISTINCT FROM 'ar'),
o AS (SELECT ts, tag FROM t WHERE starts_with(tag, '#')),
w AS (SELECT (epoch_us(ts) // 2000000) * 2000000 - k * 2000000 AS start_us, tag FROM o, range(60) r(k))
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 120000000) AS window_end,
       tag, count(*) AS n
FROM w GROUP BY start_us, tag
"""

HASHTAG_COUNTS_BY_ARRIVAL_SQL = _TAGS.format(ts="received_at")

HASHTAG_COUNTS_BY_EVENT_TIME_SQL = _TAGS.format(ts="created_at")

RUNNING_AVG_POST_LENGTH_SQL = r"""
SELECT count(*) AS n,
       avg(length(text) + length(regexp_replace(text, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) AS avg_length
FROM posts
"""

_PARSED = """
SELECT seq_no, CASE WHEN regexp_matches(s, '^[+-]?[0-9]+$') THEN TRY_CAST(s AS BIGINT) END AS user_id
FROM (SELECT seq_no, trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS s FROM user_id_lines) x
"""

PARSE_USER_ID_STREAM_SQL = f"SELECT seq_no, user_id FROM ({_PARSED}) p WHERE user_id IS NOT NULL"

VISITS_BY_USER_SQL = f"SELECT user_id, count(*) AS n_visits FROM ({_PARSED}) p WHERE user_id IS NOT NULL GROUP BY user_id"

ACTIVE_USERS_BY_WINDOW_SQL = f"""
WITH v AS (SELECT l.arrived_at, p.user_id FROM ({_PARSED}) p JOIN user_id_lines l USING (seq_no) WHERE p.user_id IS NOT NULL),
w AS (SELECT (epoch_us(arrived_at) // 2000000) * 2000000 - k * 2000000 AS start_us, user_id FROM v, range(60) r(k))
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 120000000) AS window_end,
       count(DISTINCT user_id) AS n_users
FROM w GROUP BY start_us
"""

_VISITS = f"SELECT p.user_id, l.arrived_at AS ts FROM ({_PARSED}) p JOIN user_id_lines l USING (seq_no) WHERE p.user_id IS NOT NULL"

VISIT_SESSIONS_SQL = f"""
WITH v AS ({_VISITS}),
o AS (SELECT *, CASE WHEN ts - lag(ts) OVER u < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM v WINDOW u AS (PARTITION BY user_id ORDER BY ts)),
n AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS nth FROM o)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_visits FROM n GROUP BY user_id, nth
"""

# Exact numbers; the job estimates them.
USERS_BY_PERIOD_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, epoch_us(ts) // 60000000 AS m FROM ({_VISITS}) x),
p AS (SELECT DISTINCT m AS last, m - n + 1 AS first FROM v, (VALUES (1), (10), (60)) l(n))
SELECT make_timestamp(first * 60000000) AS period_start, make_timestamp((last + 1) * 60000000) AS period_end, count(DISTINCT user_id) AS n_users
FROM p JOIN v ON v.m BETWEEN first AND last GROUP BY first, last
"""

GAMES_AMONG_VISITORS_SQL = f"""
WITH v AS ({_VISITS}),
w AS (SELECT DISTINCT (epoch_us(ts) // 2000000) * 2000000 - k * 2000000 AS start_us, user_id FROM v, range(60) r(k)),
g AS (SELECT DISTINCT user_id, item_id FROM video_ratings WHERE rating IS NOT NULL),
c AS (SELECT start_us, item_id, count(*) AS n_visitors FROM w JOIN g USING (user_id) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY start_us ORDER BY n_visitors DESC, item_id) AS rank FROM c)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 120000000) AS window_end, CAST(rank AS INTEGER) AS rank, item_id, n_visitors
FROM r WHERE rank <= 5
"""

DISTINCT_USERS_EXACT_SQL = f"""
SELECT count(*) AS n_lines, count(user_id) AS n_valid, count(DISTINCT user_id) AS n_distinct FROM ({_PARSED}) p
"""

FM_SKETCH_ESTIMATE_SQL = f"""
WITH ids AS (SELECT user_id AS x FROM ({_PARSED}) p WHERE user_id IS NOT NULL),
h AS (SELECT j, ((j + 1) * (((x % 8069) + 8069) % 8069) + 2 * j + 1) % 8069 AS h FROM ids, range(69) t(j)),
reg AS (SELECT j, max(CASE WHEN h = 0 THEN 1 ELSE h & (-h) END) AS r FROM h GROUP BY j),
grp AS (SELECT j // 3 AS g, sum(r) // 3 AS m FROM reg GROUP BY j // 3)
SELECT CAST(floor(CAST(0.7 AS DOUBLE) * median(m)) AS BIGINT) AS estimate FROM grp
"""
