"""Id-stream jobs: strict parsing with quarantine, exact and approximate distinct counts,
and Flajolet-Martin sketches held in bounded streaming state."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vireo.functions.hashing import lowest_set_bit, trailing_zeros_62
from vireo.functions.text import parse_strict_long
from vireo.session import claim_output
from vireo.streaming import sinks
from vireo.streaming.slots import SLOTS_PER_WINDOW, time_slot, window_bounds
from vireo.streaming.sources import read_id_stream


def parse_ids(lines: DataFrame) -> DataFrame:
    """seq_no, line and user_id (null when the line is not a signed 64-bit integer)."""
    return lines.select("seq_no", "line", parse_strict_long(F.col("line")).alias("user_id"))


PARSED_SCHEMA = T.StructType([T.StructField("seq_no", T.LongType()), T.StructField("user_id", T.LongType())])
QUARANTINE_SCHEMA = T.StructType([T.StructField("seq_no", T.LongType()), T.StructField("line", T.StringType()),
                                  T.StructField("reason", T.StringType())])


def parse_ids_job(spark: SparkSession, source: str, out_dir: str, trigger: dict | None = None,
                  max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse the id stream into ``out_dir/ids`` and quarantine bad lines in ``out_dir/quarantine``.

    Returns the parsed ids (seq_no, user_id) and the quarantine (seq_no, line, reason).
    """
    claim_output(spark, out_dir)
    ids_path, bad_path = f"{out_dir}/ids", f"{out_dir}/quarantine"
    parsed = parse_ids(read_id_stream(spark, source, max_files_per_trigger))

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            sinks.write_batch(batch.where(F.col("user_id").isNotNull()).select("seq_no", "user_id"),
                              ids_path, batch_id)
            sinks.write_batch(batch.where(F.col("user_id").isNull())
                              .select("seq_no", "line", F.lit("not a 64-bit integer").alias("reason")),
                              bad_path, batch_id)
        finally:
            batch.unpersist()

    sinks.run(parsed.writeStream.foreachBatch(emit), f"{out_dir}/_checkpoints/parse", trigger)
    ids = sinks.read_batches(spark, ids_path, PARSED_SCHEMA).drop("batch_id")
    bad = sinks.read_batches(spark, bad_path, QUARANTINE_SCHEMA).drop("batch_id")
    return ids, bad


def exact_counts(ids: DataFrame, quarantine: DataFrame) -> DataFrame:
    """n_lines, n_valid and n_distinct from the parsed ids and the quarantine."""
    lines = ids.select("seq_no", "user_id").unionByName(
        quarantine.select("seq_no", F.lit(None).cast("bigint").alias("user_id")))
    return lines.agg(F.count(F.lit(1)).alias("n_lines"), F.count("user_id").alias("n_valid"),
                     F.countDistinct("user_id").alias("n_distinct"))


def _global_stream_job(spark, source, out_dir, name, aggs: list[Column], finish, schema, trigger,
                       max_files_per_trigger):
    """Run a global streaming aggregate of the valid ids and keep the latest ``finish`` row."""
    claim_output(spark, out_dir)
    path = f"{out_dir}/{name}"
    ids = parse_ids(read_id_stream(spark, source, max_files_per_trigger)).where(F.col("user_id").isNotNull())
    agg = ids.agg(*aggs)

    def emit(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(finish(batch), path, batch_id)

    sinks.run(agg.writeStream.outputMode("update").foreachBatch(emit), f"{out_dir}/_checkpoints/{name}", trigger)
    return sinks.latest(spark, path, schema, [])


def approx_distinct_job(spark: SparkSession, source: str, out_dir: str, rsd: float = 0.01,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """HyperLogLog++ estimate of the distinct valid ids (relative standard deviation ``rsd``)."""
    schema = T.StructType([T.StructField("n_distinct", T.LongType())])
    return _global_stream_job(spark, source, out_dir, "approx",
                              [F.approx_count_distinct("user_id", rsd).alias("n_distinct")],
                              lambda b: b.select(F.col("n_distinct").cast("bigint")), schema, trigger,
                              max_files_per_trigger)


def visits(lines: DataFrame) -> DataFrame:
    """Number of valid lines per user id: user_id, n_visits.  Needs only the column ``line``."""
    return (lines.select(parse_strict_long(F.col("line")).alias("user_id")).where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("n_visits")))


VISITS_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("n_visits", T.LongType())])


def visits_job(lines: DataFrame, out_dir: str, trigger: dict | None = None) -> DataFrame:
    """Count visits over any stream with a ``line`` column.

    Each batch's counts are stored under its batch id, so a repeated batch
    replaces itself and the order of lines does not matter.
    """
    spark = lines.sparkSession
    claim_output(spark, out_dir)
    path = f"{out_dir}/visits"
    sinks.run(lines.select("line").writeStream.foreachBatch(lambda batch, i: sinks.write_batch(visits(batch), path, i)),
              f"{out_dir}/_checkpoints/visits", trigger)
    return sinks.read_batches(spark, path, VISITS_SCHEMA).groupBy("user_id").agg(F.sum("n_visits").alias("n_visits"))


ACTIVE_SCHEMA = T.StructType([T.StructField("slot", T.LongType()), T.StructField("user_id", T.LongType())])


def active_users(slots: DataFrame) -> DataFrame:
    """Distinct users per sliding window from (slot, user_id): window_start, window_end, n_users.

    A user's slot only counts in the windows that do not hold their slot before
    it, so every window counts a user once without comparing users.
    """
    before = F.lag("slot").over(Window.partitionBy("user_id").orderBy("slot"))
    first = F.greatest(F.col("slot") - SLOTS_PER_WINDOW + 1, F.coalesce(before + 1, F.lit(-2**62)))
    started = slots.distinct().withColumn("first", first).select(F.explode(F.sequence("first", "slot")).alias("slot"))
    return started.groupBy("slot").agg(F.count(F.lit(1)).alias("n_users")).select(*window_bounds(), "n_users")


def active_users_job(spark: SparkSession, source: str, out_dir: str, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Count the distinct users of every sliding window of the id stream, in whatever order lines come."""
    claim_output(spark, out_dir)
    path = f"{out_dir}/active"
    lines = read_id_stream(spark, source, max_files_per_trigger)
    seen = lines.select(time_slot("arrived_at").alias("slot"), parse_strict_long(F.col("line")).alias("user_id"))
    sinks.run(seen.where(F.col("user_id").isNotNull()).writeStream.foreachBatch(
        lambda batch, i: sinks.write_batch(batch.distinct(), path, i)), f"{out_dir}/_checkpoints/active", trigger)
    return active_users(sinks.read_batches(spark, path, ACTIVE_SCHEMA).drop("batch_id"))


# ---------------------------------------------------- Flajolet-Martin ---

# Fixed-coefficient sketch: 69 hashes h_j(x) = ((j+1) x + 2j + 1) mod 8069, combined
# as the median of 23 integer means of 3 registers, scaled by 0.7.
FM_MODULUS, FM_GROUPS, FM_PER_GROUP, FM_SCALE = 8069, 23, 3, 0.7


def _fm_register(x: Column, j: int) -> Column:
    """Largest 2^(trailing zeros) register input of hash j for value x (x reduced first, no overflow)."""
    h = F.pmod(F.lit(j + 1) * F.pmod(x, F.lit(FM_MODULUS)) + F.lit(2 * j + 1), F.lit(FM_MODULUS))
    return lowest_set_bit(h)


def _median_of_group_means(regs: list[Column], per_group: int, integer_means: bool) -> Column:
    groups = [regs[g * per_group:(g + 1) * per_group] for g in range(len(regs) // per_group)]
    if integer_means:
        means = [F.floor(sum(g[1:], g[0]) / F.lit(per_group)).cast("double") for g in groups]
    else:
        means = [(sum(g[1:], g[0]) / F.lit(float(per_group))).cast("double") for g in groups]
    ordered = F.array_sort(F.array(*means))
    n = len(groups)
    if n % 2:
        return F.element_at(ordered, n // 2 + 1)
    return (F.element_at(ordered, n // 2) + F.element_at(ordered, n // 2 + 1)) / F.lit(2.0)


def fm_sketch_job(spark: SparkSession, source: str, out_dir: str, trigger: dict | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The fixed-coefficient Flajolet-Martin sketch with 69 registers; one row ``estimate``.

    The registers are streaming ``max`` aggregates, so the state is 69 numbers
    and replays cannot change them.
    """
    n = FM_GROUPS * FM_PER_GROUP
    aggs = [F.max(_fm_register(F.col("user_id"), j)).alias(f"r{j}") for j in range(n)]

    def finish(batch: DataFrame) -> DataFrame:
        med = _median_of_group_means([F.col(f"r{j}") for j in range(n)], FM_PER_GROUP, True)
        return batch.select(F.floor(F.lit(FM_SCALE) * med).cast("bigint").alias("estimate"))

    schema = T.StructType([T.StructField("estimate", T.LongType())])
    return _global_stream_job(spark, source, out_dir, "fm_sketch", aggs, finish, schema, trigger,
                              max_files_per_trigger)


# Bounded-state estimator with 64-bit hashes: 64 seeded xxhash64 functions,
# register = most trailing zeros seen; 8 groups of 8 averaged in the log
# domain, median across groups, divided by the bias of 2^(mean of the maxima).
FM64_HASHES, FM64_PER_GROUP, FM64_BIAS = 64, 8, 1.26


def fm_estimate_job(spark: SparkSession, source: str, out_dir: str, trigger: dict | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct-id estimate in 64 small registers, with hash functions fixed for the state's life."""
    aggs = [F.max(trailing_zeros_62(F.xxhash64(F.col("user_id"), F.lit(j)))).alias(f"z{j}")
            for j in range(FM64_HASHES)]

    def finish(batch: DataFrame) -> DataFrame:
        med = _median_of_group_means([F.col(f"z{j}").cast("double") for j in range(FM64_HASHES)],
                                     FM64_PER_GROUP, False)
        return batch.select(F.round(F.pow(F.lit(2.0), med) / F.lit(FM64_BIAS)).cast("bigint").alias("estimate"))

    schema = T.StructType([T.StructField("estimate", T.LongType())])
    return _global_stream_job(spark, source, out_dir, "fm_estimate", aggs, finish, schema, trigger,
                              max_files_per_trigger)
