"""The operators applied to a data folder, one function per job.

Each takes ``(spark, data_dir)``, reads whole tables and returns one row per
document, page or match.  Folders that a job writes lie below the session's
checkpoint directory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vireo.llm import (
    byte_bpe, clustering, decontamination, language, licenses, mixing, quality, sharding, simhash, token_store, warc)
from vireo.session import scratch_dir

SHARDS = 40
# Bytes a stored record takes besides its text.
RECORD_OVERHEAD = 16
END_ID = 1


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    ``slot`` is the document's place in its shard; ``law`` says what the shards
    are equal in, and as that is bytes, there is no ``grown_shard`` to foresee.
    """
    text = F.coalesce("text", F.lit(""))
    records = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(records, ["doc_id", "text_crc32"], "size", shards, scratch_dir(spark, "slot-maps"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record and list the records read back from the archives."""
    pages = table(spark, data_dir, "pages")
    archives = warc.write_archives(pages, "page_id", "url", "html", scratch_dir(spark, "warc")).checkpoint()
    records = warc.read_archives(archives.repartition(archives.rdd.getNumPartitions()), with_payload=False)
    return records.select(F.col("record_id").try_cast("bigint").alias("page_id"), "payload_bytes", "payload_digest",
                          "record_type", F.col("refers_to").cast("bigint").alias("refers_to"), "intact", "error")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose SimHash fingerprints are linked."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), "doc_id", "text")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain a benchmark item, with the item and how much of it they hold."""
    return decontamination.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and decide whether it is kept."""
    documents = table(spark, data_dir, "documents")
    field = spark.sparkContext.broadcast(quality.train(documents, table(spark, data_dir, "labels")))
    return documents.select("doc_id", quality.quality(F.col("text"), field).alias("q")).select("doc_id", "q.*")


def stored_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents into a token store and list what it holds of each."""
    out = scratch_dir(spark, "tokens")
    token_store.write_tokens(table(spark, data_dir, "documents"), "doc_id", "text",
                             tokenizer or tokenizer_file("word_bpe_49k.json"), END_ID, out)
    return token_store.read_index(spark, out, ids_crc32=token_store.ids_crc32(F.col("ids"))).drop("file")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license notices and expressions in every document."""
    return (table(spark, data_dir, "documents").select("doc_id", licenses.licenses(F.col("text")).alias("found"))
            .select("doc_id", "found.*"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, ranks: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again and return digests of both."""
    definition, tokens = byte_bpe.shared_tokenizer(spark, ranks or tokenizer_file("byte_bpe_50k.tiktoken"))
    encoded = table(spark, data_dir, "documents").select("doc_id", byte_bpe.encode(F.col("text"), definition).alias("ids"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(byte_bpe.decode(F.col("ids"), tokens), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document by a model that never saw the held-out fifth of them."""
    documents = table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = spark.sparkContext.broadcast(language.train(documents.where(~held_out)))
    return (documents.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Say how many words of each document go into a training mix half as large again as the corpus.

    Sources weigh 5, 2 and 1 in turn, and none is read more than twice.
    """
    return mixing.mix(table(spark, data_dir, "documents"), "doc_id", "text", "source", weights=(5, 2, 1), share=1.5, passes=2)


def clustered_embeddings(spark: SparkSession, data_dir: str, k: int = 16) -> DataFrame:
    """Cluster all 64-dimensional embeddings, in steps of 1/64, around ``k`` centroids."""
    return clustering.with_inertia(*clustering.cluster(table(spark, data_dir, "embeddings"), "vec_id", "embedding", k, dims=64, scale=64.0))
