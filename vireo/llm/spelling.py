"""Grouping of spelling variants: words that a single edit turns into a far more frequent one.

Two words differ by one inserted, deleted or replaced character exactly if their
common prefix and common suffix together reach the longer length minus one.
Then one of the two covers half of the word, so only words that share their
first or last half are compared.  Each such group becomes a padded matrix of
code points, and blocks of its rows are compared pair by pair.  Crowded groups
are split into tiles of bounded size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vireo.session import reliable

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
# Words of one group that are compared in one piece, and rows of the matrix compared at a time.
TILE, ROWS = 2048, 128
# Different words that a task counts before it hands them on.
HELD = 150_000


def ascii_lower(text: bytes) -> str:
    """A UTF-8 text with only A-Z in lower case."""
    return text.lower().decode("utf-8", "replace")


def count_words(documents: DataFrame, text_col: str) -> DataFrame:
    """How often each run of Latin letters occurs in the texts, in lower case: word, n.  Null texts have none."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.update(LETTERS.findall(ascii_lower(text or b"")))
                if len(held) >= HELD:
                    yield packed(held)
                    held.clear()
        yield packed(held)

    def packed(held: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

    return (documents.select(F.col(text_col).cast("binary").alias("text")).mapInArrow(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def matrix(words: list[str]) -> np.ndarray:
    """One row of code points per word, padded with zeros."""
    table = np.array(words)
    return table.view(np.uint32).reshape(len(words), -1)


def near_pairs(words: list[str], length: int, by_suffix: bool, parts: np.ndarray | None = None) -> np.ndarray:
    """Pairs (places in ``words``) that are one edit apart and whose longer word has ``length`` characters.

    With ``parts``, only words of different parts are compared.  Pairs whose
    first halves agree are left to the group of that half when ``by_suffix``.
    """
    forward, backward = matrix(words), matrix([w[::-1] for w in words])
    if forward.max() < 256:
        forward, backward = forward.astype(np.uint8), backward.astype(np.uint8)
    sizes = np.array([*map(len, words)])
    found = []
    for start in range(0, len(words), ROWS):
        rows = slice(start, start + ROWS)
        # The first difference ends the common part; a word has none from itself.
        prefix, suffix = ((m[rows, None] == m[None, start:]).argmin(2) for m in (forward, backward))
        near = (prefix + suffix >= length - 1) & (np.maximum(sizes[rows, None], sizes[None, start:]) == length)
        if by_suffix:
            near &= prefix < length // 2
        if parts is not None:
            near &= parts[rows, None] != parts[None, start:]
        a, b = np.nonzero(near)
        found.append(np.stack([a, b])[:, a < b] + start)
    return np.concatenate(found, 1)


def near_words(words: DataFrame, tile: int = TILE) -> DataFrame:
    """For each word with near ones: word, n_near, and the most frequent near word, the first of equals, with its count.

    ``words`` has one row per word and its count n.
    """
    length = F.char_length("word")
    longer = F.explode(F.array(length, length + 1)).alias("length")
    half = F.floor(F.col("length") / 2).cast("int")
    halves = F.explode(F.array(F.struct(F.lit(False).alias("last"), F.substring("word", F.lit(1), half).alias("half")),
                               F.struct(F.lit(True).alias("last"), F.right("word", half).alias("half")))).alias("at")
    sent = words.select("word", "n", longer).select("word", "n", "length", halves).select("word", "n", "length", "at.*")
    key = ["length", "last", "half"]
    busy = (sent.groupBy(*key).agg(F.count("*").alias("held"), F.max(length).alias("longest")).where("held > 1 and longest = length")
            .select(*key, F.ceil(F.col("held") / tile).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda i: F.struct(F.least(i, F.col("part")).alias("i"), F.greatest(i, F.col("part")).alias("j")))
    grouped = (sent.join(busy, key).withColumn("part", part).select(*key, "word", "n", "part", F.explode(tiles).alias("tile"))
               .groupBy(*key, "tile").agg(F.collect_list(F.struct("word", "n", "part")).alias("members")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, members = batch.column("members").offsets.to_pylist(), batch.column("members").values
            all_words, counts, parts = (members.field(i) for i in range(3))
            all_words, counts, parts = all_words.to_pylist(), counts.to_numpy(), parts.to_numpy()
            out = [], [], [], []
            for size, last, crossed, a, b in zip(*(batch.column(i).to_pylist() for i in range(3)), ends, ends[1:]):
                names, n = all_words[a:b], counts[a:b]
                x, y = near_pairs(names, size, last, parts[a:b] if crossed else None)
                if x.size:
                    one, other = np.r_[x, y], np.r_[y, x]
                    for mine, near, times in zip(one.tolist(), other.tolist(), n[other].tolist()):
                        for column, value in zip(out, (names[mine], names[near], times)):
                            column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, (pa.string(), pa.string(), pa.int64()))],
                                             ["word", "near", "near_n"])

    pairs = grouped.select("length", "last", (F.col("tile.i") < F.col("tile.j")).alias("crossed"), "members").mapInArrow(compare, "word string, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return (pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n")))


def variants(counted: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Lead every word to the form that it is a variant of.

    ``counted`` has the columns word and n, as :func:`count_words` returns them;
    rows with equal words add up.  Words are those of at least ``min_length``
    characters and ``min_count`` occurrences.  A word's form is the most frequent
    word one edit away, the first in code-point order of equals, if it is at
    least ``ratio`` times as frequent.  Forms are followed to the last one, the
    root, which is the word itself where it has no form.  Returns word, form,
    root, n, n_near and form_n.  Null words are dropped, and an empty table gives
    no rows.
    """
    if min_length < 1 or ratio < 2:
        raise ValueError("words need a character at least, and forms must be more frequent than their variants")
    words = reliable(counted.where(F.char_length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n"))
                     .where(F.col("n") >= min_count))
    leads = F.col("near_n") >= F.col("n") * ratio
    formed = reliable(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, F.col("near")).alias("form"),
        F.when(leads, F.col("near_n")).alias("form_n")))
    # Counts rise along the forms, so there are no circles, and every round doubles the steps taken.
    steps = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = reliable(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        if ahead.where("next is not null").isEmpty():
            break
        steps = ahead.select("word", "root")
    return formed.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
