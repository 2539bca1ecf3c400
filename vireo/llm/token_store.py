"""Token ids as Parquet list columns, in document order and with an index.

Documents are range-partitioned by id, encoded, and written as columns place,
doc_id, n_tokens and ids.  Ids are dictionary- or delta-encoded, and row groups and
pages have a set size.  Parquet keeps the smallest and largest doc_id of every
page, so a reader of a few documents, or of the counts alone, skips the rest of
the ids.
"""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vireo.llm.byte_bpe import encoder, unpacked

# Encodings of the id column; the second suits ids that rise slowly.
ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary": "true", "parquet.dictionary.page.size": str(1 << 20)},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "PARQUET_2_0"},
}


def write_tokens(documents: DataFrame, id_col: str, text_col: str, tokenizer_path: str, end_id: int, out_dir: str,
                 encoding: str = "dictionary", row_group_bytes: int = 32 << 20, page_rows: int = 1000) -> None:
    """Encode every text, append ``end_id`` and write the ids below the new folder ``out_dir`` in ascending order of id.

    Null and empty texts consist of ``end_id`` alone.  Null ids come first.
    Documents with equal ids follow each other in the order of a hash of their
    texts, which also deals very many of them to several files.  ``place`` rises
    along the whole sequence and is stored with each document.
    """
    # The tokenizer file has a fixed size of a few MB.
    definition = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text())
    ordered = (documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("order"))
               .repartitionByRange("doc_id", "order").sortWithinPartitions("doc_id", "order")
               .select(F.monotonically_increasing_id().alias("place"), "doc_id", "text"))
    encoded = ordered.select("place", "doc_id", unpacked(_with_end(F.col("text"), definition, end_id)).alias("ids"))
    (encoded.select("place", "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")
     .write.options(**ENCODINGS[encoding])
     .option("parquet.block.size", row_group_bytes).option("parquet.page.row.count.limit", page_rows).parquet(out_dir))


def _with_end(text: Column, definition: Broadcast, end_id: int) -> Column:
    end = np.uint32(end_id).tobytes()

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        one = encoder(definition.value)
        return pa.array([one(t or "") + end for t in texts.to_pylist()], pa.binary())
    return encoded(text)


def read_index(spark: SparkSession, path: str, **more: Column) -> DataFrame:
    """Where each document's ids begin in the whole sequence: doc_id, start, n_tokens, file.

    ``more`` adds named columns over the stored ones; without any that use
    ``ids``, no ids are read.
    """
    # The upper bits of a place are the number of its range.
    rows = spark.read.parquet(path).select(
        "place", "doc_id", "n_tokens", F.shiftright("place", 33).cast("int").alias("file"), *[column.alias(name) for name, column in more.items()])
    # One row per file.
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("held")).select(
        "file", F.coalesce(F.sum("held").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("before"))
    earlier = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(files, "file").select(
        "doc_id", (F.col("before") + F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).alias("start"), "n_tokens", "file", *more)


def ids_crc32(ids: Column) -> Column:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    @F.arrow_udf("long")
    def summed(lists: pa.Array) -> pa.Array:
        ends, values = lists.offsets.to_numpy(), lists.values.to_numpy().astype("<u4", copy=False)
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())
    return summed(ids)
