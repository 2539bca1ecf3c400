"""Language identification by sparse multinomial logistic regression.

Features are hashed runs of one to three letters, weighted by TF-IDF.  Document
frequencies come from all labelled documents.  The regression is trained on a
bounded sample of them with the follow-the-regularised-leader rule and
elastic-net penalties, and a temperature fitted on a part of the sample that the
training leaves out makes its scores honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vireo.functions.text import each_value

BUCKETS = 1 << 16
# Documents per language in the training sample, and the most languages that are learned.
SAMPLE, MOST_LANGUAGES = 800, 200
PASSES = 3
UNKNOWN = "und"
# Term frequencies are shares of a text's runs; this brings them near 1.
SCALE = 100.0


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_runs(text: str) -> np.ndarray:
    """Feature numbers of all runs of one to three characters of the lower-cased text; empty without letters.

    Anything between two letters that is no letter counts as one space.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    letters = letter_table()[points]
    if not letters.any():
        return np.zeros(0, np.uint16)
    points = np.where(letters, points, np.uint32(32))[letters | np.r_[True, letters[:-1]]]
    one = points * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ points[1:]) * np.uint32(0x85EBCA6B)
    three = (two[:-1] ^ points[2:]) * np.uint32(0xC2B2AE35)
    return np.concatenate([(hashed >> np.uint32(16)).astype(np.uint16) for hashed in (one, two, three)])


@dataclass
class LanguageModel:
    """Languages, the weights of each feature times its IDF, and the temperature."""

    languages: list[str]
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its chance; the first in order on ties."""
        runs = letter_runs(text or "")
        if not runs.size or not self.languages:
            return UNKNOWN, 0.0
        total = np.zeros(len(self.languages))
        for at in range(0, runs.size, 1 << 16):
            total += self.weights[runs[at:at + (1 << 16)]].sum(0, dtype=np.float64)
        chance = softmax(total * SCALE / runs.size / self.temperature)
        best = int(chance.argmax())
        return self.languages[best], float(chance[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def fit_weights(examples: list[tuple[np.ndarray, np.ndarray, int]], classes: int, passes: int = PASSES,
                alpha: float = 0.5, beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-3) -> np.ndarray:
    """Follow the regularised leader: weights [feature, class] from (features, values, class) examples."""
    lead, squares = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def solved(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)

    for _ in range(passes):
        for features, values, label in examples:
            z, n = lead[features], squares[features]
            weights = solved(z, n)
            error = softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            more = n + gradient ** 2
            lead[features] = z + gradient - (np.sqrt(more) - np.sqrt(n)) / alpha * weights
            squares[features] = more
    return solved(lead, squares)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the labels are likeliest, from 0.05 to 20."""
    if not len(labels):
        return 1.0
    loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.05, 20, 200), key=loss))


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many of the texts each feature occurs, and at the end the number of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(BUCKETS + 1, np.int64), np.empty(BUCKETS, bool)
        for batch in batches:
            for text in each_value(batch.column(0)):
                seen[:] = False
                seen[letter_runs(text or "")] = True
                total[:-1] += seen
                total[-1] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["feature", "n"])

    out = np.zeros(BUCKETS + 1)
    # At most one row per feature.
    for feature, n in texts.mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n")).collect():
        out[feature] = n
    return out


def train(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          sample: int = SAMPLE, most_languages: int = MOST_LANGUAGES) -> LanguageModel:
    """Learn from the documents with a language.

    The ``most_languages`` most frequent languages are learned.  Document
    frequencies cover all documents with a language.  About ``sample`` per
    language, and never more, train the regression, chosen by a hash of id and
    text; a fifth of these only set the temperature.  Ids may be missing or
    repeated.  Without labelled documents every text is ``und``.
    """
    known = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null")
    held = {row["lang"]: row["count"] for row in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages).collect()}
    languages = sorted(held)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    seen = document_frequencies(known.select("text"))
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1

    @F.arrow_udf("binary")
    def runs(texts: pa.Array) -> pa.Array:
        counted = (np.unique(letter_runs(t or ""), return_counts=True) for t in each_value(texts))
        return pa.array([f.astype("<u2").tobytes() + (n / n.sum()).astype("<f4").tobytes() if f.size else b"" for f, n in counted],
                        pa.binary())

    limit = F.create_map(*[x for lang in languages for x in (F.lit(lang), F.lit(1e6 * sample / held[lang]))])
    # Equal rows have equal hashes, so the share alone is no limit.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    chosen = (known.withColumn("order", F.xxhash64("id", "text"))
              .where(F.pmod("order", F.lit(1_000_000)) < F.try_element_at(limit, F.col("lang"))).withColumn("place", place).where(F.col("place") <= sample))
    # A row has six bytes per different feature.
    rows = chosen.select("order", "lang", runs("text").alias("runs")).collect()
    examples = []
    for row in sorted(rows, key=lambda r: r["order"]):
        if size := len(row["runs"]) // 6:
            features = np.frombuffer(row["runs"], "<u2", size)
            examples.append((features, np.frombuffer(row["runs"], "<f4", size, 2 * size) * SCALE * idf[features], languages.index(row["lang"])))
    kept, trained = examples[::5], [e for i, e in enumerate(examples) if i % 5]
    weights = fit_weights(trained, len(languages))
    scores = np.array([values @ weights[features] for features, values, _ in kept])
    temperature = fit_temperature(scores, np.array([label for *_, label in kept], int))
    return LanguageModel(languages, (weights * idf[:, None]).astype(np.float32), temperature)


def identify(text: Column, model: Broadcast) -> Column:
    """Language and chance of a text as a struct (lang, score); ``und`` and 0 for null and for texts without letters."""
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        return pa.array([dict(zip(("lang", "score"), model.value.predict(t))) for t in each_value(texts)], kind)
    return predicted(text)


def has_letters(text: Column) -> Column:
    """Whether a text holds a letter; false for null."""
    @F.arrow_udf("boolean")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([any(map(str.isalpha, t or "")) for t in each_value(texts)], pa.bool_())
    return found(text)
