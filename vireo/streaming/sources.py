"""Streaming sources: posts and raw id lines from files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vireo.sources import schemas
from vireo.sources.readers import FORMATS, find_table


def table_glob(spark: SparkSession, data_dir: str, name: str) -> str:
    """A glob matching exactly the table ``name`` of a data folder, in whatever format it has there.

    File stream sources take folders or globs, not a single file; a one-
    character class around the last letter keeps the match to this table.
    """
    return f"{data_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].{find_table(spark, data_dir, name)[1]}"


def read_stream(spark: SparkSession, path: str, schema, fmt: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream under a declared schema; files are taken oldest first.

    Without ``fmt`` the ending of the path says whether it holds JSON lines or
    headed CSV; any other path holds Parquet.

    No file is too old to be read: by default the source would skip those a week
    older than the newest.
    """
    fmt = fmt or next((f for f in FORMATS if path.endswith(f".{f}")), FORMATS[0])
    reader = spark.readStream.format(fmt).option("header", True).schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def read_post_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     fmt: str | None = None) -> DataFrame:
    """The post feed: post_id, created_at, received_at, user_id, screen_name, lang, text.

    ``fmt`` may be any file format with the declared schema, e.g. 'json' for
    line-delimited JSON posts.
    """
    return read_stream(spark, path, schemas.POSTS, fmt, max_files_per_trigger)


def read_id_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                   fmt: str | None = None) -> DataFrame:
    """The raw id-line stream: seq_no, arrived_at, line."""
    return read_stream(spark, path, schemas.USER_ID_LINES, fmt, max_files_per_trigger)


def read_line_source(spark: SparkSession, fmt: str, **options) -> DataFrame:
    """Lines from any streaming source with a ``value`` column (socket, Kafka, text files).

    Returns ``line`` and ``arrived_at`` (processing time), ready for
    :func:`vireo.streaming.ids.parse_ids` once a ``seq_no`` is attached.
    """
    raw = spark.readStream.format(fmt).options(**options).load()
    return raw.select(F.col("value").cast("string").alias("line"), F.current_timestamp().alias("arrived_at"))
