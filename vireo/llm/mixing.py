"""Mixing sources to target weights.

Every source gets a budget of words in proportion to its weight, but never more
than a set number of passes over it.  Within a source, documents stand in the
order of a hash of their id and text.  A parallel scan over range-sorted rows
gives the words before each of them, and the document at which the budget runs
out is the source's cut.  What a document gives to the mix then follows from its
own hash and the cut of its source, so texts never move, and a rerun takes the
same words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vireo.operators.indexing import running_sum
from vireo.session import scratch_dir

SPACE = r"\x20\x09-\x0D"
# Sources as columns that are never null; sources without a name come last.
SOURCE = ["unnamed", "name"]


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """A text up to the end of its word number ``n``."""
    words = F.regexp_extract_all(text, F.lit(f"[{SPACE}]*[^{SPACE}]+"), F.lit(0))
    return F.array_join(F.slice(words, F.lit(1), n.cast("int")), "")


def drawn(documents: DataFrame, id_col: str, text_col: str, source_col: str, seed: int, *more: Column) -> DataFrame:
    """Each document's id, source and size in words, with the hash that gives its place in the source."""
    text = F.col(text_col)
    return documents.select(
        F.col(id_col).alias("id"), F.col(source_col).isNull().alias("unnamed"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("name"), word_count(text).alias("size"),
        F.xxhash64(F.lit(seed), id_col, text).alias("key"), *more)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, passes: int) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in code-point order take the ``weights`` in turn.  Together they get
    ``share`` times all words, by weight, but none more than ``passes`` times its
    own; the others share what that leaves over by weight.
    """
    ranked = running_sum(sizes.withColumn("rank", F.lit(1)), SOURCE, ["rank"])
    nth = F.pmod(F.col("rank_cum") - 1, F.lit(len(weights))) + 1
    limited = ranked.select(*SOURCE, "source_size", (F.col("source_size") * passes).alias("most"),
                            F.element_at(F.array(*[F.lit(float(w)) for w in weights]), nth.cast("int")).alias("weight"))
    # Sources reach their limit in the order of limit by weight.  Once those before a source have all
    # they can take, the rest gets so many words for each unit of weight; the highest such level holds.
    filled = running_sum(limited.withColumn("full_at", F.col("most") / F.col("weight")), ["full_at", *SOURCE], ["most", "weight"])
    words, all_weights = limited.agg(F.sum("source_size"), F.sum("weight")).first()
    left = F.lit((words or 0) * share) - (F.col("most_cum") - F.col("most"))
    level = filled.agg(F.max(left / (F.lit(all_weights) - (F.col("weight_cum") - F.col("weight"))))).first()[0]
    return limited.select(*SOURCE, "source_size", F.least(F.col("weight") * F.lit(level), F.col("most").cast("double")).alias("target"))


def source_cuts(records: DataFrame, weights: Sequence[float], share: float, passes: int) -> DataFrame:
    """One row per source: its size and target, the whole passes over it, and where the last, partial one ends.

    That pass takes all documents with a hash below ``cut``, and ``cut_words`` of
    the ``cut_size`` words with that hash.  The rows are stored below the
    checkpoint folder, so Spark knows their size when it joins them.
    """
    spark = records.sparkSession
    targets = source_targets(records.groupBy(*SOURCE).agg(F.sum("size").alias("source_size")), weights, share, passes)
    budget = F.round("target").cast("long")
    stored = scratch_dir(spark, "mix")
    (targets.withColumn("passes", F.coalesce(F.try_divide(budget, F.col("source_size")).cast("long"), F.lit(0).cast("long")))
     .withColumn("rest", budget - F.col("passes") * F.col("source_size")).write.parquet(f"{stored}/targets"))
    targets = spark.read.parquet(f"{stored}/targets")
    places = records.where("size > 0").groupBy(*SOURCE, "key").agg(F.sum("size").alias("words"))
    ends = running_sum(places, ["key"], ["words"], partition_cols=SOURCE)
    before = F.col("words_cum") - F.col("words")
    cuts = (ends.join(targets.select(*SOURCE, "rest"), SOURCE).where((before < F.col("rest")) & (F.col("rest") <= F.col("words_cum")))
            .select(*SOURCE, F.col("key").alias("cut"), (F.col("rest") - before).alias("cut_words"), F.col("words").alias("cut_size")))
    targets.join(cuts, SOURCE, "left").write.parquet(f"{stored}/cuts")
    return spark.read.parquet(f"{stored}/cuts")


def taken(records: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target``, ``passes`` and ``part``, the words taken once more after the whole passes."""
    part = (F.when(F.col("key") < F.col("cut"), F.col("size"))
            .when(F.col("key") == F.col("cut"), F.floor(F.col("cut_words") * F.col("size") / F.col("cut_size")))
            .otherwise(0))
    return records.join(cuts, SOURCE).withColumn("part", part.cast("long")).drop("rest", "cut", "cut_words", "cut_size")


def mix(documents: DataFrame, id_col: str, text_col: str, source_col: str, weights: Sequence[float] = (1.0,),
        share: float = 1.0, passes: int = 1, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes.

    Returns one row per document: ``id_col``, size, source_size, target (of its
    source, see :func:`source_targets`) and taken, where repeated passes count
    again.  The words taken from a source add up to its target, rounded; the
    document at the end of a budget is taken in part.  Null and empty texts have
    size 0 and give nothing; documents without a source form a source of their
    own.  Rows with equal ids and texts share what is taken of them.  An empty
    table gives no rows.
    """
    # Both steps read these few bytes per document; the words are counted once.
    stored = f"{scratch_dir(documents.sparkSession, 'mix')}/records"
    drawn(documents, id_col, text_col, source_col, seed).write.parquet(stored)
    records = documents.sparkSession.read.parquet(stored)
    return taken(records, source_cuts(records, weights, share, passes)).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("passes") * F.col("size") + F.col("part")).alias("taken"))


def mixed_texts(documents: DataFrame, id_col: str, text_col: str, source_col: str, weights: Sequence[float] = (1.0,),
                share: float = 1.0, passes: int = 1, seed: int = 0) -> DataFrame:
    """The mix itself: ``id_col``, epoch (from 1) and ``text_col``, one row for each time a document is taken.

    In the last epoch of a source the document at the end of its budget is cut
    after its last word.  Documents without words are left out.
    """
    cuts = source_cuts(drawn(documents, id_col, text_col, source_col, seed), weights, share, passes)
    rows = taken(drawn(documents, id_col, text_col, source_col, seed, F.col(text_col).alias("whole")), cuts).where("size > 0")
    times = F.col("passes") + (F.col("part") > 0).cast("long")
    in_part = (F.col("epoch") > F.col("passes")) & (F.col("part") < F.col("size"))
    return (rows.where(times > 0).withColumn("epoch", F.explode(F.sequence(F.lit(1).cast("long"), times)))
            .select(F.col("id").alias(id_col), "epoch",
                    F.when(in_part, first_words(F.col("whole"), F.col("part"))).otherwise(F.col("whole")).alias(text_col)))
