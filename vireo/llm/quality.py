"""Quality rules by line labelling: a linear-chain conditional random field over the lines of a text.

Each line has a few discrete features.  The field is trained on a bounded
sample of documents with a known quality, whose lines take over that label, and
Viterbi decoding marks every line of a text as content or boilerplate.  The
share of its words that stand in content lines decides whether a document is
kept.  Simple base rules come first.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vireo.functions.text import each_value

# Documents of each quality that the field is trained on, about, and the lines that one of them may have.
SAMPLE, MOST_LINES = 1500, 2000
PASSES = 6
CONTENT_SHARE = 0.5
MIN_WORDS = 50
SPACES = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
# Buckets of every line feature; a feature's number is its place in the line plus the sizes before it.
BUCKETS = [6, 6, 6, 6, 6, 6, 2, 2]
FIRST = np.concatenate([[0], np.cumsum(BUCKETS)[:-1]]).tolist()
N_FEATURES = sum(BUCKETS)


def _share(part: int, whole: int) -> int:
    """0 for none, then 1 to 5 for up to 2, 10, 25, 50 and 100 percent."""
    return 0 if not part else 1 + sum(100 * part > limit * whole for limit in (2, 10, 25, 50))


def line_features(text: bytes) -> tuple[list[list[int]], list[int]]:
    """Feature numbers and word counts of the lines with words."""
    found, sizes, seen = [], [], set()
    for line in text.split(b"\n"):
        words = line.split()
        if not words:
            continue
        n, size = len(words), len(line)
        different = len({*words})
        values = (
            min(5, n.bit_length() - 1),
            _share(size - len(line.translate(None, SYMBOLS)), size),
            _share(size - len(line.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")), size),
            _share(size - len(line.translate(None, b"0123456789")), size),
            _share(n - different, n),
            min(5, size // (2 * n)),
            line.rstrip()[-1:] in b".!?:\"'",
            line in seen,
        )
        seen.add(line)
        found.append([first + value for first, value in zip(FIRST, values)])
        sizes.append(n)
    return found, sizes


@dataclass
class LineField:
    """Weights in favour of content: of each feature, and of a step between two lines by [from][to]."""

    features: np.ndarray
    steps: np.ndarray

    @classmethod
    def empty(cls) -> LineField:
        return cls(np.zeros((N_FEATURES, 2)), np.zeros((2, 2)))

    def decode(self, lines: list[list[int]]) -> list[int]:
        """The most likely labels, 1 for content; content wins ties."""
        if not lines:
            return []
        scores = self.features[np.array(lines)].sum(1).tolist()
        (bb, bc), (cb, cc) = self.steps.tolist()
        (b, c), back = scores[0], []
        for to_b, to_c in scores[1:]:
            back.append((c + cb >= b + bb, c + cc >= b + bc))
            b, c = max(b + bb, c + cb) + to_b, max(b + bc, c + cc) + to_c
        labels = [int(c >= b)]
        for choice in reversed(back):
            labels.append(int(choice[labels[-1]]))
        return labels[::-1]

    def expected(self, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of both labels in each line, and expected number of steps by [from][to]."""
        scores, step = self.features[lines].sum(1), np.exp(self.steps)
        weight = np.exp(scores - scores.max(1, keepdims=True))
        ahead, behind = np.empty_like(weight), np.ones_like(weight)
        ahead[0] = weight[0] / weight[0].sum()
        for i in range(1, len(weight)):
            now = ahead[i - 1] @ step * weight[i]
            ahead[i] = now / now.sum()
        for i in range(len(weight) - 2, -1, -1):
            now = step @ (weight[i + 1] * behind[i + 1])
            behind[i] = now / now.sum()
        chance = ahead * behind
        pairs = ahead[:-1, :, None] * step * (weight[1:] * behind[1:])[:, None, :]
        return chance / chance.sum(1, keepdims=True), (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)

    def fit(self, documents: list[tuple[np.ndarray, int]], passes: int = PASSES, rate: float = 0.3) -> LineField:
        """Gradient ascent on the likelihood of the labels, with steps that shrink per weight."""
        sums = [np.full(w.shape, 1e-2) for w in (self.features, self.steps)]
        for _ in range(passes):
            for lines, label in documents:
                chance, pairs = self.expected(lines)
                truth = np.zeros(2)
                truth[label] = 1
                gradients = np.zeros_like(self.features), -pairs
                np.add.at(gradients[0], lines, (truth - chance)[:, None, :])
                gradients[1][label, label] += len(lines) - 1
                for weights, total, gradient in zip((self.features, self.steps), sums, gradients):
                    gradient = gradient / len(lines) - 1e-4 * weights
                    total += gradient ** 2
                    weights += rate * gradient / np.sqrt(total)
        return self


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          quality_col: str = "quality", sample: int = SAMPLE) -> LineField:
    """Train on about ``sample`` documents of each quality (0 or 1), and never more, chosen by a hash of their id.

    Documents of over ``MOST_LINES`` lines are not trained on.  Ids may be
    missing, which leaves a row out, or repeated.  Without labelled documents of
    both kinds the field keeps everything.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(quality_col).alias("quality")).where("quality in (0, 1) and id is not null").distinct()
    held = {row["quality"]: row["count"] for row in known.groupBy("quality").count().collect()}
    if len(held) < 2:
        return LineField.empty()
    chance = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    chosen = known.where(chance < F.when(F.col("quality") == 0, 1e6 * sample / held[0]).otherwise(1e6 * sample / held[1]))

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([np.array(line_features(t or b"")[0], np.uint8).tobytes() for t in each_value(texts.cast(pa.binary()))],
                        pa.binary())

    # Documents with equal ids all come through the join, so the rows are counted again behind it.
    place = F.row_number().over(Window.partitionBy("quality").orderBy("order"))
    breaks = F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit("")))
    rows = (documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "id").where(breaks < MOST_LINES).withColumn("order", F.xxhash64("id", "text"))
            .withColumn("place", place).where(F.col("place") <= sample).select("quality", "order", features("text").alias("lines")).collect())
    rows.sort(key=lambda row: (row["order"], row["quality"]))
    examples = [(np.frombuffer(row["lines"], np.uint8).reshape(-1, len(BUCKETS)), row["quality"]) for row in rows if row["lines"]]
    return LineField.empty().fit(examples)


def repeated_words(words: list[bytes]) -> int:
    """Words that stand in a window of three words which the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total, covered = 0, 0
    for at, window in enumerate(windows):
        if counts[window] > 1:
            total += at + 3 - max(at, covered)
            covered = at + 3
    return total


def assess(text: bytes, field: LineField, content_share: float = CONTENT_SHARE, min_words: int = MIN_WORDS) -> dict:
    """Measurements and verdict of one UTF-8 text; see :func:`quality`."""
    words = text.split()
    lines = Counter(line for line in text.split(b"\n") if line.strip(SPACES))
    repeated = repeated_words(words)
    failed = len(words) < min_words or 100 * repeated > 50 * len(words)
    features, sizes = line_features(text)
    content = sum(n for n, label in zip(sizes, field.decode(features)) if label)
    share = content / len(words) if words else 0.0
    return {"n_words": len(words), "word_chars": len(text.translate(None, SPACES + bytes(range(0x80, 0xC0)))),
            "n_symbols": len(text) - len(text.translate(None, SYMBOLS)), "n_dup_lines": lines.total() - len(lines),
            "n_repeat_words": repeated, "base_failed": failed, "content_share": share,
            "kept": not failed and share >= content_share}


VERDICT = pa.struct([(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
                    + [("base_failed", pa.bool_()), ("content_share", pa.float64()), ("kept", pa.bool_())])


def quality(text: Column, field: Broadcast, content_share: float = CONTENT_SHARE, min_words: int = MIN_WORDS) -> Column:
    """Measurements and verdict of a text as a struct.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that repeat an earlier one), n_repeat_words (words in repeated
    windows of three); base_failed: fewer than ``min_words`` words, or over half
    of them repeated; content_share: share of the words in content lines; kept:
    passed the base rules, with a content share of at least ``content_share``.
    A null text counts as an empty one, which fails.
    """
    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                 "base_failed boolean, content_share double, kept boolean")
    def assessed(texts: pa.Array) -> pa.Array:
        return pa.array([assess(t or b"", field.value, content_share, min_words) for t in each_value(texts.cast(pa.binary()))], VERDICT)
    return assessed(text)
