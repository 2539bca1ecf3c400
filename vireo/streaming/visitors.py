"""Visitors of the id stream: sessions, distinct users over any period, and the games that present visitors know.

Each job stores what a micro-batch adds, under its batch id, in a form that can
be merged in any order.  Results are worked out from what is stored, so they are
the same for any split into batches, for late lines and after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vireo.functions.text import parse_strict_long
from vireo.session import claim_output, reliable
from vireo.streaming import sinks
from vireo.streaming.slots import SLOTS_PER_WINDOW, time_slot, window_bounds

MICROS = 1_000_000
LONG, TIME = T.LongType(), T.TimestampType()


def valid_visits(lines: DataFrame) -> DataFrame:
    """user_id and arrived_at of the lines that are 64-bit integers."""
    return lines.select(parse_strict_long(F.col("line")).alias("user_id"), "arrived_at").where("user_id is not null")


def _stored(lines: DataFrame, out_dir: str, name: str, summary, schema: T.StructType, trigger: dict | None) -> DataFrame:
    """Store ``summary`` of the valid visits of each batch, and return all that is stored."""
    spark = lines.sparkSession
    claim_output(spark, out_dir)
    path = f"{out_dir}/{name}"
    sinks.run(valid_visits(lines).writeStream.foreachBatch(lambda batch, i: sinks.write_batch(summary(batch), path, i)),
              f"{out_dir}/_checkpoints/{name}", trigger)
    return sinks.read_batches(spark, path, schema).drop("batch_id")


# ---------------------------------------------------------- sessions ---

SESSION_SCHEMA = T.StructType([T.StructField("user_id", LONG), T.StructField("session_start", TIME),
                               T.StructField("session_end", TIME), T.StructField("n_visits", LONG)])


def merge_sessions(parts: DataFrame, gap_seconds: int) -> DataFrame:
    """Join the parts of a session: those with less than ``gap_seconds`` between them, or that overlap.

    Takes and returns user_id, session_start, session_end and n_visits.
    """
    by_start = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    away = F.unix_micros("session_start") - F.unix_micros("reached") >= gap_seconds * MICROS
    numbered = (parts.withColumn("reached", reached).withColumn("opens", F.coalesce(away, F.lit(True)).cast("int"))
                .withColumn("nth", F.sum("opens").over(by_start.rowsBetween(Window.unboundedPreceding, 0))))
    return numbered.groupBy("user_id", "nth").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("n_visits").alias("n_visits")).drop("nth")


def session_parts(visits: DataFrame, gap_seconds: int) -> DataFrame:
    """Sessions within one batch of visits.

    Visits in the same third of a gap are first added up, before the shuffle, so
    a user with very many visits has few rows to put in order.
    """
    third = F.floor(F.unix_micros("arrived_at") / F.lit(gap_seconds * MICROS // 3))
    return merge_sessions(visits.groupBy("user_id", third.alias("third")).agg(
        F.min("arrived_at").alias("session_start"), F.max("arrived_at").alias("session_end"),
        F.count("*").alias("n_visits")).drop("third"), gap_seconds)


def sessions_job(lines: DataFrame, out_dir: str, gap_seconds: int = 1800, trigger: dict | None = None) -> DataFrame:
    """Group each user's visits into sessions that end with ``gap_seconds`` or more without a visit.

    A late line may join two sessions.  Returns user_id, session_start,
    session_end (its first and last visit) and n_visits.
    """
    return merge_sessions(_stored(lines, out_dir, "sessions", lambda batch: session_parts(batch, gap_seconds), SESSION_SCHEMA, trigger),
                          gap_seconds)


# ------------------------------------------- distinct users by period ---

SKETCH_SCHEMA = T.StructType([T.StructField("minute", LONG), T.StructField("sketch", T.BinaryType())])
# 2^15 registers: an error of about 0.6 %, in at most 32 KB a minute however many users come.
PRECISION = 15


def minute_sketches(visits: DataFrame) -> DataFrame:
    """One HyperLogLog sketch of the users of each whole minute, counted from the epoch."""
    minute = F.floor(F.unix_micros("arrived_at") / F.lit(60 * MICROS)).alias("minute")
    return visits.groupBy(minute).agg(F.hll_sketch_agg("user_id", PRECISION).alias("sketch"))


def users_in_periods(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimate the distinct users of any periods of whole minutes from the stored sketches.

    ``periods`` has the columns first and last, minutes from the epoch, both
    included.  Returns period_start, period_end and n_users; periods without a
    visit have no row.
    """
    spread = periods.distinct().withColumn("minute", F.explode(F.sequence("first", "last")))
    united = spread.join(sketches, "minute").groupBy("first", "last").agg(F.hll_union_agg("sketch").alias("sketch"))
    return united.select(F.timestamp_seconds(F.col("first") * 60).alias("period_start"),
                         F.timestamp_seconds((F.col("last") + 1) * 60).alias("period_end"), F.hll_sketch_estimate("sketch").alias("n_users"))


def minute_sketches_job(lines: DataFrame, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Keep one sketch per minute of the id stream: minute, sketch.  Later batches may add to any minute."""
    stored = _stored(lines, out_dir, "minutes", minute_sketches, SKETCH_SCHEMA, trigger)
    return stored.groupBy("minute").agg(F.hll_union_agg("sketch").alias("sketch"))


def users_by_period(sketches: DataFrame, lengths: tuple[int, ...] = (1, 10, 60)) -> DataFrame:
    """Distinct users of the periods of ``lengths`` minutes that end with each minute with a visit."""
    sketches = reliable(sketches)
    ends = sketches.select(F.col("minute").alias("last"), F.explode(F.array(*[F.lit(n) for n in lengths])).alias("length"))
    return users_in_periods(sketches, ends.select((F.col("last") - F.col("length") + 1).alias("first"), "last"))


# ---------------------------------------------- games of the visitors ---

SLOT_SCHEMA = T.StructType([T.StructField("slot", LONG), T.StructField("user_id", LONG)])


def known_games(slots: DataFrame, known: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` games that most of the distinct visitors of every sliding window know.

    ``slots`` has the time slots in which users came, ``known`` the distinct pairs
    user_id, item_id.  A user comes into a row of windows and leaves it again; per
    game only these changes are added up, and a running sum turns them into
    numbers of visitors.  Users and games never meet window by window.
    Returns window_start, window_end, rank, item_id, n_visitors.
    """
    last = F.lag("slot").over(Window.partitionBy("user_id").orderBy("slot"))
    enters = F.greatest(F.col("slot") - SLOTS_PER_WINDOW + 1, F.coalesce(last + 1, F.lit(-2**62)))
    changes = F.explode(F.array(F.struct(F.col("enters").alias("slot"), F.lit(1).alias("change")),
                                F.struct((F.col("slot") + 1).alias("slot"), F.lit(-1).alias("change"))))
    # A user who stays from one slot to the next leaves no change behind.
    moves = (slots.distinct().withColumn("enters", enters).select("user_id", changes.alias("c"))
             .groupBy("user_id", "c.slot").agg(F.sum("c.change").alias("change")).where("change <> 0"))
    by_game = moves.join(known, "user_id").groupBy("item_id", "slot").agg(F.sum("change").alias("change")).where("change <> 0")
    in_order = Window.partitionBy("item_id").orderBy("slot")
    there = by_game.select("item_id", "slot", F.lead("slot").over(in_order).alias("until"), F.sum("change").over(in_order).alias("n_visitors"))
    counts = there.where("n_visitors > 0").select("item_id", "n_visitors", F.explode(F.sequence("slot", F.col("until") - 1)).alias("slot"))
    ranked = F.row_number().over(Window.partitionBy("slot").orderBy(F.desc("n_visitors"), "item_id"))
    return counts.withColumn("rank", ranked).where(F.col("rank") <= k).select(*window_bounds(), "rank", "item_id", "n_visitors")


def known_games_job(lines: DataFrame, known: DataFrame, out_dir: str, k: int = 5, trigger: dict | None = None) -> DataFrame:
    """:func:`known_games` of all visits of an id stream."""
    seen = _stored(lines, out_dir, "visitors", lambda batch: batch.select(time_slot("arrived_at").alias("slot"), "user_id").distinct(),
                   SLOT_SCHEMA, trigger)
    return known_games(seen, known, k)
