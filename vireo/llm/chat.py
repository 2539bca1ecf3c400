"""Chat formatting that survives a grammar round trip.

A turn is rendered between two markers.  Control strings inside its text are
escaped, and so are escaped ones, so no text can pass for a marker; other texts
stay as they are.  The whole conversation is parsed back before it is returned.
The parser is a plain split at the end marker, so there is one reading of every
output.

All of it is DataFrame expressions.  One conversation is one row, so it has to
fit in one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
# Strings that chat models read as control tokens and that no text may show.
CONTROL = ["<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
# A control string with any number of backslashes after its first character.
_FIRST = "[" + "".join(sorted({re.escape(c[0]) for c in CONTROL})) + "]"
_REST = "(?=" + "|".join(re.escape(c[1:]) for c in CONTROL) + ")"


def escape(text: Column) -> Column:
    r"""Put one more backslash after the first character of every control string: ``<s>`` becomes ``<\s>``."""
    return F.regexp_replace(text, rf"({_FIRST})(\\*){_REST}", r"$1\\$2")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"({_FIRST})\\(\\*){_REST}", "$1$2")


def _turn(role: Column, body: Column) -> Column:
    # Roles are URL-encoded: plain names stay as they are, and none can hold a marker or a line break.
    return F.concat(F.lit(OPEN), F.url_encode(role), F.lit("\n"), body, F.lit(CLOSE))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    pieces = F.split(formatted, re.escape(CLOSE))
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), lambda piece: F.struct(
        F.url_decode(F.substring_index(F.substr(piece, F.lit(len(OPEN) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(piece, F.locate("\n", piece) + 1)).alias("text")))


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: its id, formatted text and loss spans.

    ``loss_spans`` holds the place (start from 0, length; in code points) of
    every text of ``trained_role`` within ``formatted``.  Null roles and texts
    are empty.  Turns go by number, then by role and text; null numbers come
    first.  Rows without a conversation id form one conversation.  If the
    formatted text did not parse back to its turns, the job would fail.
    """
    role, text = F.col("role"), F.col("text")
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    rows = rows.withColumn("body", escape(text))
    rows = rows.withColumn("length", F.char_length("body").cast("long")).withColumn("piece", _turn(role, F.col("body")))
    so_far = Window.partitionBy("conv").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    ends = F.sum(F.char_length("piece").cast("long")).over(so_far)
    # The window and the grouping need the same partitioning, so the turns are shuffled once.
    rows = rows.withColumn("start", ends - len(CLOSE) - F.col("length"))
    whole = rows.groupBy("conv").agg(F.array_sort(F.collect_list(
        F.struct("start", "length", "role", "text", "piece"))).alias("turns"))
    whole = whole.select(
        "conv", "turns", F.array_join(F.col("turns.piece"), "").alias("formatted"),
        F.transform(F.filter("turns", lambda t: t["role"] == trained_role),
                    lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"))
    same = parse_turns(F.col("formatted")) == F.transform(
        "turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    checked = F.when(same, F.col("formatted")).otherwise(F.raise_error(F.lit("a formatted conversation does not parse back")))
    return whole.select(F.col("conv").alias(conv_col), checked.alias("formatted"), "loss_spans")


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped texts under the loss mask, one after the other."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
