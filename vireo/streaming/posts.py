"""Post-feed jobs: ingestion, windowed hashtag counts, trending tags, running mean length.

The transforms work on streaming and batch DataFrames alike; the ``*_job``
functions wire them to a file source, the state store and an idempotent sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vireo.functions.text import hashtag_tokens, utf16_length
from vireo.session import claim_output
from vireo.sources import schemas
from vireo.streaming import sinks
from vireo.streaming.slots import SLOTS_PER_WINDOW, time_slot, window_bounds
from vireo.streaming.sources import read_post_stream

def tag_occurrences(posts: DataFrame, time_col: str, exclude_lang: str | None = "ar") -> DataFrame:
    """One row (ts, tag) per hashtag occurrence: tokens split on ' ' that start with '#'.

    Tags are kept exactly as written; a null language passes the filter.
    """
    if exclude_lang is not None:
        posts = posts.where(~F.col("lang").eqNullSafe(exclude_lang))
    return (posts.select(F.col(time_col).alias("ts"), F.explode(hashtag_tokens(F.col("text"))).alias("tag"))
            .where(F.col("tag").startswith("#")))


def tag_slots(posts: DataFrame, time_col: str, exclude_lang: str | None = "ar") -> DataFrame:
    """Occurrences of each tag per time slot: slot, tag, n."""
    return (tag_occurrences(posts, time_col, exclude_lang).groupBy(time_slot("ts").alias("slot"), "tag")
            .agg(F.count(F.lit(1)).alias("n")))


def window_counts(slots: DataFrame) -> DataFrame:
    """Occurrences of each tag per sliding window: window_start, window_end, tag, n."""
    per_slot = slots.groupBy("slot", "tag").agg(F.sum("n").alias("n"))
    starts = F.explode(F.sequence(F.col("slot") - SLOTS_PER_WINDOW + 1, F.col("slot"))).alias("slot")
    return (per_slot.select(starts, "tag", "n").groupBy("slot", "tag").agg(F.sum("n").alias("n"))
            .select(*window_bounds(), "tag", "n"))


def hashtag_window_counts(posts: DataFrame, time_col: str = "received_at", exclude_lang: str | None = "ar") -> DataFrame:
    """:func:`window_counts` of a table of posts."""
    return window_counts(tag_slots(posts, time_col, exclude_lang))


def trending(counts: DataFrame, k: int = 5) -> DataFrame:
    """Top-k tags per window by count (ties by tag) and the number of distinct tags.

    The tags are counted apart from the ranking, so each task can drop all but
    its own top k of a window before the windows are shuffled.
    """
    by_count = Window.partitionBy("window_start").orderBy(F.col("n").desc(), F.col("tag"))
    top = counts.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= k)
    sizes = counts.groupBy("window_start").agg(F.count(F.lit(1)).alias("n_tags"))
    return top.join(sizes, "window_start").select(
        "window_start", "window_end", F.col("rank").cast("int").alias("rank"), "tag", "n", "n_tags")


SLOT_SCHEMA = T.StructType([T.StructField("slot", T.LongType()), T.StructField("tag", T.StringType()),
                            T.StructField("n", T.LongType())])


def hashtag_counts_job(spark: SparkSession, source: str, out_dir: str, time_col: str = "received_at",
                       trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the windowed tag counts over a post stream; returns the current counts.

    Each trigger stores its own counts per (2-second slot, tag) under its batch
    id, and windows are sums over slots.  Counts only add up, so posts may come
    in any order and however late, and a repeated batch replaces itself.
    """
    claim_output(spark, out_dir)
    path = f"{out_dir}/slots"
    posts = read_post_stream(spark, source, max_files_per_trigger)
    sinks.run(posts.writeStream.foreachBatch(lambda batch, i: sinks.write_batch(tag_slots(batch, time_col), path, i)),
              f"{out_dir}/_checkpoints/slots", trigger)
    return window_counts(sinks.read_batches(spark, path, SLOT_SCHEMA))


def first_deliveries(posts: DataFrame) -> DataFrame:
    """Each post once, as the whole row that was received first."""
    row = F.struct(*[f.name for f in schemas.POSTS.fields])
    return posts.groupBy("post_id").agg(F.min_by(row, "received_at").alias("p")).select("p.*")


def deduplicated_posts_job(spark: SparkSession, source: str, out_dir: str, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each post once, as first delivered, however late and in whatever order deliveries come."""
    claim_output(spark, out_dir)
    path = f"{out_dir}/first"
    posts = read_post_stream(spark, source, max_files_per_trigger)
    sinks.run(posts.writeStream.foreachBatch(lambda batch, i: sinks.write_batch(first_deliveries(batch), path, i)),
              f"{out_dir}/_checkpoints/first", trigger)
    return first_deliveries(sinks.read_batches(spark, path, schemas.POSTS))


def running_avg_job(spark: SparkSession, source: str, out_dir: str, trigger: dict | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Cumulative number of posts and mean text length (UTF-16 units), emitted every trigger."""
    claim_output(spark, out_dir)
    path = f"{out_dir}/running"
    posts = read_post_stream(spark, source, max_files_per_trigger)
    agg = posts.agg(F.count(F.lit(1)).alias("n"), F.sum(utf16_length(F.col("text"))).alias("total"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch.select("n", "total", (F.col("total") / F.col("n")).alias("avg_length")),
                          path, batch_id)

    sinks.run(agg.writeStream.outputMode("update").foreachBatch(emit), f"{out_dir}/_checkpoints/running", trigger)
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("total", T.LongType()),
                           T.StructField("avg_length", T.DoubleType())])
    return sinks.latest(spark, path, schema, []).select("n", "avg_length")


def ingest_posts_job(spark: SparkSession, source: str, out_dir: str, trigger: dict | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every delivered post, unchanged, to a Parquet post table (exactly once).

    The file sink records committed batches in its own log, so a restarted
    job neither loses nor repeats a row.
    """
    claim_output(spark, out_dir)
    table = f"{out_dir}/posts"
    posts = read_post_stream(spark, source, max_files_per_trigger)
    sinks.run(posts.writeStream.format("parquet").option("path", table).outputMode("append"),
              f"{out_dir}/_checkpoints/posts", trigger)
    return spark.read.schema(schemas.POSTS).parquet(table)


# Fields without which a line is not a post.
REQUIRED = ("post_id", "created_at", "received_at", "user_id", "text")


def parse_posts(lines: DataFrame) -> DataFrame:
    """Parse JSON lines (column ``value``) under the schema of the posts: value, and post, null for an invalid line.

    A line is valid if it is one complete object whose fields fit their types and
    all of ``REQUIRED`` are there.
    """
    bad = "unparsed"
    schema = T.StructType([*schemas.POSTS.fields, T.StructField(bad, T.StringType())])
    post = F.from_json("value", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": bad})
    # As the only element of a list, an object may have nothing but white space around it.
    whole = F.coalesce(F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))), F.lit(0)) == 1
    fine = whole & F.ltrim("value").startswith("{") & F.col(f"post.{bad}").isNull()
    for name in REQUIRED:
        fine = fine & F.col(f"post.{name}").isNotNull()
    found = F.struct(*[F.col(f"post.{f.name}").alias(f.name) for f in schemas.POSTS.fields])
    return lines.select("value", post.alias("post")).select("value", F.when(fine, found).alias("post"))


def parse_posts_job(lines: DataFrame, out_dir: str, trigger: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Turn any stream of text lines with a column ``value`` into a table of posts.

    Lines that are no posts go to ``out_dir/quarantine``, unchanged.  Repeated
    lines are all kept.  Returns the posts and the quarantine (value).
    """
    spark = lines.sparkSession
    claim_output(spark, out_dir)
    posts_path, bad_path = f"{out_dir}/posts", f"{out_dir}/quarantine"

    def emit(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_posts(batch).persist()
        try:
            sinks.write_batch(parsed.where("post is not null").select("post.*"), posts_path, batch_id)
            sinks.write_batch(parsed.where("post is null").select("value"), bad_path, batch_id)
        finally:
            parsed.unpersist()

    text = lines.select(F.col("value").cast("string").alias("value"))
    sinks.run(text.writeStream.foreachBatch(emit), f"{out_dir}/_checkpoints/parse", trigger)
    bad_schema = T.StructType([T.StructField("value", T.StringType())])
    return tuple(sinks.read_batches(spark, path, schema).drop("batch_id") for path, schema in
                 ((posts_path, schemas.POSTS), (bad_path, bad_schema)))
