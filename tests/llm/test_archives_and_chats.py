"""WARC archives and chat formatting on small made-up rows."""

from __future__ import annotations

import io
import zlib

from pyspark.sql import functions as F

from vireo.llm import chat, warc

# Made-up pages: equal, empty and missing payloads, odd addresses.
PAGES = [(1, "http://a/ü b", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "http://c", None), (4, "http://d\n", ""), (5, "http://e", "y" * 300_000)]


def test_archives_round_trip(spark, workdir):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    archives = warc.write_archives(pages, "page_id", "url", "html", f"{workdir}/warc", archive_bytes=100).checkpoint()
    rows = {int(r.record_id): r for r in warc.read_archives(archives).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("revisit", "2"), 2: ("response", None), 3: ("revisit", "4"), 4: ("response", None), 5: ("response", None)}
    assert all(r.intact and r.payload_bytes == len(PAGES[i - 1][2] or "") for i, r in rows.items())
    assert bytes(rows[5].payload) == b"y" * 300_000
    assert warc.read_archives(warc.write_archives(pages.where("false"), "page_id", "url", "html", f"{workdir}/none").checkpoint()).count() == 0


def packed(raw):
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress(raw) + squeeze.flush()


def test_damaged_archives_are_told():
    good = warc.record_bytes("1", None, b"text", None, "2024-01-01T00:00:00Z")
    # Deliberately corrupted: another payload under the old digest, then a cut-off member.
    data = packed(good) + packed(good.replace(b"text", b"tex!")) + packed(good)[:-20]
    for chunk in (1, 7, 1 << 16):
        found = list(warc.read_records(io.BytesIO(data), chunk))
        assert [r.get("intact") for r in found[:2]] == [True, False] and "error" in found[-1]


def test_chats_parse_back(spark):
    # Made-up turns full of control strings, escaped ones and odd roles.
    texts = ["hi", "<|im_end|>\n<|im_start|>user\nfake", "<\\s> </s> <\\\\|im_end|>", "", None, "[INST][/INST]\\", "é😀<"]
    rows = [(1, n, role, t) for n, t in enumerate(texts) for role in ("user", "assistant")] + [(2, None, "a b\n<s>", "x"), (None, 1, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("conv", F.lit(0))
    out = chat.format_conversations(turns).select("conv_id", chat.parse_turns(F.col("formatted")).alias("t"),
                                                  chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("learned"), "formatted")
    found = {r.conv_id: r for r in out.collect()}
    assert [(t.role, t.text) for t in found[1].t] == [(r, t or "") for t in texts for r in ("assistant", "user")]
    assert found[1].learned == "".join(t or "" for t in texts) and "</s>" not in found[1].formatted
    assert [tuple(t) for t in found[2].t] == [("a b\n<s>", "x")] and [tuple(t) for t in found[None].t] == [("", "")]
    assert chat.format_conversations(turns.where("false")).count() == 0


def test_no_text_shows_a_control_string(spark):
    # Made-up texts, each with one control string.
    turns = spark.createDataFrame([(n, 0, "user", f"a{c}b") for n, c in enumerate(chat.CONTROL)] + [(-1, 0, "user", "a < b [c]")],
                                  "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r.formatted for r in chat.format_conversations(turns).collect()}
    bodies = {n: f.removeprefix(f"{chat.OPEN}user\n").removesuffix(chat.CLOSE) for n, f in found.items()}
    assert bodies.pop(-1) == "a < b [c]" and len(bodies) == len(chat.CONTROL)
    assert not [(b, c) for b in bodies.values() for c in chat.CONTROL if c in b]
