"""Turn crawled documents into token ids: identify, filter, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the
stage before kept, and is written before the next one starts, so a lost executor
costs at most one stage.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vireo.llm import byte_bpe, decontamination, language, quality, simhash
from vireo.llm.jobs import table, tokenizer_file
from vireo.session import scratch_dir

# Documents whose likeliest language is less likely than this are rejected.
LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or of no clear language.

    Where no language could be learned, as when no document has one, every
    document with a letter is kept.
    """
    learned = language.train(docs)
    if not learned.weights.any():
        return docs.where(language.has_letters(F.col("text")))
    model = spark.sparkContext.broadcast(learned)
    return docs.where(language.identify(F.col("text"), model)["score"] >= LANGUAGE_SCORE)


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly boilerplate."""
    field = spark.sparkContext.broadcast(quality.train(docs, table(spark, data_dir, "labels")))
    return docs.where(quality.quality(F.col("text"), field)["kept"])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id.

    Ids may be missing or repeated.  A document without an id is only kept where
    no other of its group has one, and of several with the smallest id one is kept.
    """
    # Row numbers can change when a plan runs again, so they are stored with the rows.
    path = f"{scratch_dir(spark, 'numbered')}/documents"
    docs.withColumn("row_number", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    place = F.struct(F.col("doc_id").isNull().alias("lost"), "doc_id", "row_number")
    groups = simhash.near_duplicates(numbered.select(place.alias("place"), "text"), "place", "text")
    copies = groups.where("place.row_number <> component_id.row_number").select("place.row_number")
    return numbered.join(copies, "row_number", "left_anti").select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.decontaminate(docs, table(spark, data_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, n_tokens, ids."""
    definition, _ = byte_bpe.shared_tokenizer(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    # Both steps in one expression run in the same Python worker; a second one per task would remember all words again.
    ids = byte_bpe.unpacked(byte_bpe.encode(F.col("text"), definition))
    return docs.select("doc_id", ids.alias("ids")).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_texts),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs, out = table(spark, data_dir, "documents"), scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
