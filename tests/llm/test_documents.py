"""Text operators on small made-up documents: nulls, empty and long texts, ties, repeats, clashing columns."""

from __future__ import annotations

import itertools
import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from vireo.llm import byte_bpe, decontamination, language, licenses, quality, sharding, simhash, token_store
from vireo.llm.jobs import tokenizer_file

rng = random.Random(4)
WORDS = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(400)]
LONG = " ".join(rng.choices(WORDS, k=60_000))
STORY = " ".join(rng.choices(WORDS, k=120)) + "."
# Made-up rows; the extra columns clash with names the operators use.
ROWS = [(1, STORY), (2, STORY), (3, STORY.replace(" ", "\n", 1)), (4, None), (5, ""), (6, " \n\t "), (7, LONG), (8, "one"),
        (9, "é Ü 中文 😀 İ.  x"), (10, STORY), (10, STORY), (None, "lost id")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, 2, 3, "x") for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, fp long, id long, component long, lang string")


def empty(docs):
    return docs.where("false")


def test_shards_are_gapless_and_rebalance_moves_little(docs, workdir):
    sized = docs.withColumn("size", F.octet_length("text").cast("long"))
    rows = sharding.assign_shards(sized, ["doc_id", "text"], "size", 3, f"{workdir}/map").collect()
    assert len(rows) == len(ROWS)
    for shard in range(3):
        places = sorted(r.slot for r in rows if r.shard == shard)
        assert places == list(range(len(places)))
    grown = sharding.assign_shards(sized, ["doc_id", "text"], "size", 4, f"{workdir}/map", version=1).collect()
    assert len(grown) == len(ROWS)
    assert sharding.assign_shards(empty(sized), ["doc_id"], "size", 3, f"{workdir}/none").count() == 0


def test_shards_with_clashing_columns(spark, workdir):
    rows = spark.createDataFrame([(i, 5, "a", "b", "c", 9) for i in range(50)], "id long, size long, shard string, _first string, first string, slot int")
    out = sharding.assign_shards(rows, ["id", "slot"], "size", 4, f"{workdir}/map")
    assert out.columns == ["id", "size", "_first", "first", "virtual_slot", "shard", "slot"]
    assert sorted(r.id for r in out.collect()) == [*range(50)] and {r.shard for r in out.collect()} <= {0, 1, 2, 3}


def test_edited_map_only_moves_slots_to_the_new_shard():
    sizes = {s: rng.randint(1, 100) for s in range(1000)}
    before = sharding.place_slots(sizes, 10, 1000)
    after = sharding.place_slots(sizes, 11, 1000, before)
    load = [sum(sizes[s] for s in range(1000) if after[s] == k) for k in range(11)]
    assert max(load) - min(load) < 0.01 * sum(load) / 11
    assert sum(a != b for a, b in zip(before, after)) < 250


def groups(values, pairs):
    """Smallest member of every value's group."""
    label = {v: v for v in values}
    for a, b in pairs:
        low, high = sorted((label[a], label[b]))
        label = {v: low if x == high else x for v, x in label.items()}
    return label


def test_anchors_find_every_pair_within_three_bits(spark):
    base = [rng.getrandbits(64) for _ in range(40)]
    near = [b ^ sum(1 << i for i in rng.sample(range(64), rng.randint(1, 5))) for b in base for _ in range(3)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    values = sorted({signed(x) for x in base + near})
    # A tile of 2 splits every anchor.
    for tile in (2048, 2):
        found = {frozenset(r) for r in simhash.links(spark.createDataFrame([(v,) for v in values], "fp long"), tile=tile).collect()}
        truth = [p for p in itertools.combinations(values, 2) if ((p[0] ^ p[1]) & (1 << 64) - 1).bit_count() <= 3]
        assert groups(values, found) == groups(values, truth)


def test_near_duplicates_with_odd_rows(docs):
    rows = simhash.near_duplicates(docs, "doc_id", "text").collect()
    assert len(rows) == len(ROWS)
    group = {r.doc_id: r.component_id for r in rows}
    assert group[1] == group[2] == group[3] == group[10] == 1 and group[4] == group[5] == group[6] == 4 and group[7] == 7
    assert simhash.near_duplicates(empty(docs), "doc_id", "text").count() == 0


def naive_tiles(item, text, shortest):
    item, text, total = list(item), list(text), 0
    while True:
        best = (0, 0, 0)
        for a, b in itertools.product(range(len(item)), range(len(text))):
            n = 0
            while a + n < len(item) and b + n < len(text) and item[a + n] == text[b + n] and item[a + n] > 0:
                n += 1
            best = max(best, (n, -a, -b))
        n, a, b = best[0], -best[1], -best[2]
        if n < shortest:
            return total
        total += n
        item[a:a + n], text[b:b + n] = [-1] * n, [-2] * n


def test_tiles_equal_plain_greedy_tiling():
    for _ in range(60):
        item, text = ([rng.randint(1, 3) for _ in range(rng.randint(1, 14))] for _ in range(2))
        tiles = decontamination.tile(np.array(item), np.array(text), 3)
        assert all(item[a:a + n] == text[b:b + n] for a, b, n in tiles)
        # Ties may be cut differently; the longest tile never is.
        assert max((n for *_, n in tiles), default=0) == max((n for n in range(3, 15) if any(
            item[a:a + n] == text[b:b + n] for a in range(len(item) - n + 1) for b in range(len(text) - n + 1))), default=0)
        assert abs(sum(n for *_, n in tiles) - naive_tiles(item, text, 3)) <= 3


def test_reordered_passages_are_caught(spark, docs):
    words = STORY[:-1].split()
    shuffled = " ".join(words[60:] + ["between"] + words[:60]).upper()
    more = docs.select("doc_id", "text").union(spark.createDataFrame([(20, shuffled), (21, " ".join(words[:30]))], "doc_id long, text string"))
    bench = spark.createDataFrame([(1, STORY), (2, None), (3, "one"), (4, "")], "item_id long, text string")
    found = decontamination.contaminated(more, bench).collect()
    assert sorted({r.doc_id for r in found}) == [1, 2, 3, 10, 20] and {r.item_id for r in found} == {1}
    assert decontamination.contaminated(more, bench.where("false")).count() == 0
    # Equal names for both ids, ids of texts, and one block per item.
    named = bench.selectExpr("cast(item_id as string) doc_id", "text")
    blocks = decontamination.test_blocks(named, "doc_id", "text", block_bytes=500)
    assert len(blocks) > 1
    again = decontamination.contaminated(more, named, item_id="doc_id")
    assert again.columns[:2] == ["doc_id", "item_doc_id"] and sorted(r.doc_id for r in again.collect()) == sorted(r.doc_id for r in found)
    kept = decontamination.decontaminate(docs, bench)
    assert kept.columns == docs.columns and kept.count() == len(ROWS) - 5


def test_quality_separates_what_it_was_taught(spark):
    good = [(i, "\n".join(" ".join(rng.choices(WORDS, k=12)) + "." for _ in range(8)), 1) for i in range(60)]
    bad = [(100 + i, "\n".join(" | ".join(rng.choices(WORDS, k=12)) for _ in range(8)), 0) for i in range(60)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    field = quality.train(table, table)
    fresh = " ".join(rng.choices(WORDS, k=80)) + "."
    assert quality.assess(fresh.encode(), field)["kept"] and not quality.assess(" | ".join(rng.choices(WORDS, k=80)).encode(), field)["kept"]
    untaught = quality.train(table, table.where("false"))
    assert quality.assess(bad[0][1].encode(), untaught)["kept"] and not quality.assess(b"", untaught)["kept"]


def test_training_samples_are_limited(spark, monkeypatch):
    # 3000 rows without an id, and as many with the same one, all with the same few texts.
    rows = spark.range(6000).selectExpr("if(id < 3000, null, 7L) doc_id", "concat('abc def. ', id % 2) text", "if(id % 2 = 0, 'aa', 'bb') lang")
    taught = []
    monkeypatch.setattr(language, "fit_weights", lambda examples, classes, **_: taught.append(len(examples)) or np.zeros((language.BUCKETS, classes)))
    assert language.train(rows, sample=50).languages == ["aa", "bb"] and language.train(rows, sample=50, most_languages=1).languages == ["aa"]
    assert max(taught) <= 100
    monkeypatch.setattr(quality.LineField, "fit", lambda self, documents: taught.append(len(documents)) or self)
    quality.train(rows, spark.createDataFrame([(7, 1), (7, 0), (7, 0), (None, 1)], "doc_id long, quality int"), sample=50)
    assert 0 < taught[-1] <= 100


def test_quality_column_on_odd_rows(spark, docs):
    field = spark.sparkContext.broadcast(quality.LineField.empty())
    rows = docs.select("doc_id", quality.quality(F.col("text"), field).alias("q")).collect()
    assert len(rows) == len(ROWS) and {r.doc_id for r in rows if r.q.kept} >= {1, 2, 7} and not any(r.q.kept for r in rows if r.doc_id in (4, 5, 6, 8))


def test_viterbi_equals_trying_all_labels():
    field = quality.LineField(np.random.default_rng(1).normal(size=(quality.N_FEATURES, 2)), np.random.default_rng(2).normal(size=(2, 2)))
    lines = [[first + rng.randrange(size) for first, size in zip(quality.FIRST, quality.BUCKETS)] for _ in range(7)]
    score = lambda y: sum(field.features[f, k].sum() for f, k in zip(lines, y)) + sum(field.steps[a, b] for a, b in zip(y, y[1:]))
    assert tuple(field.decode(lines)) == max(itertools.product((0, 1), repeat=7), key=score)


def test_repeated_words_count_once():
    assert quality.repeated_words(b"a b c x a b c".split()) == 6 and quality.repeated_words(b"a a a a".split()) == 4


def test_license_expressions():
    assert licenses.evaluate("MIT OR GPL-2.0 AND CC-BY-NC-4.0")[0] == 1.0
    assert licenses.evaluate("(MIT OR GPL-2.0) AND CC-BY-NC-4.0")[0] == 0.2
    assert licenses.evaluate("GPL-2.0 WITH Classpath-exception-2.0") == (0.5, ["gpl-2.0"])
    assert licenses.evaluate("") == (0.0, []) and licenses.evaluate("MIT AND (")[0] == 1.0
    found = licenses.scan("x SPDX-License-Identifier: MIT OR Apache-2.0\nAll rights reserved, all rights reserved.")
    assert (found["n_base"], found["base_labels"], found["labels"]) == (2, "reserved", "apache-2.0,mit,reserved")


def test_license_texts_without_names():
    # The beginnings of the licenses' own texts.
    texts = {"mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and",
             "bsd": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided",
             "apache-2.0": "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION\n1. Definitions."}
    assert {name: licenses.scan(text)["labels"] for name, text in texts.items()} == {name: name for name in texts}


def test_licenses_and_languages_of_odd_rows(spark, docs):
    model = spark.sparkContext.broadcast(language.LanguageModel(["aa"], np.ones((language.BUCKETS, 1), np.float32)))
    rows = docs.select("doc_id", licenses.licenses(F.col("text")).alias("l"), language.identify(F.col("text"), model).alias("g"))
    assert {(r.l.n_words, r.l.labels, r.g.lang) for r in rows.where("doc_id in (4, 5, 6)").collect()} == {(0, "", "und")}
    assert rows.count() == len(ROWS) and empty(docs).select(licenses.licenses(F.col("text"))).count() == 0


def test_languages(spark, docs):
    # Made-up languages that use different letters.
    rows = [(i, " ".join("".join(rng.choices(s, k=5)) for _ in range(30)), lang) for i in range(200) for lang, s in [("aa", "abcde"), ("bb", "vwxyz")]]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.predict("Abba, cede!")[0] == "aa" and model.predict("zyx wv")[0] == "bb"
    assert model.predict(None) == model.predict("1 2 %") == ("und", 0.0)
    assert language.train(empty(docs)).predict("abc") == ("und", 0.0)


def test_bytes_round_trip_and_offsets(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    definition, tokens = byte_bpe.shared_tokenizer(spark, path)
    ids = docs.select("text", byte_bpe.encode(F.col("text"), definition).alias("ids"))
    out = ids.select("text", "ids", byte_bpe.decode(F.col("ids"), tokens).alias("back"), byte_bpe.unpacked(F.col("ids")).alias("list"),
                     byte_bpe.offsets(F.col("text"), F.col("ids"), tokens).alias("at")).collect()
    for row in out:
        assert bytes(row.back).decode() == (row.text or "") and len(row.list) * 4 == len(row.ids) and len(row.at) == len(row.list)
        assert row.at == sorted(row.at) and (not row.at or row.at[0] == 0)


def test_token_store_keeps_order(spark, docs, workdir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for encoding in token_store.ENCODINGS:
        token_store.write_tokens(docs, "doc_id", "text", path, 1, f"{workdir}/{encoding}", encoding)
        rows = sorted(token_store.read_index(spark, f"{workdir}/{encoding}").collect(), key=lambda r: r.start)
        assert [r.doc_id for r in rows] == [None, *sorted(i for i, _ in ROWS if i)]
        assert [r.start for r in rows] == list(itertools.accumulate([0, *(r.n_tokens for r in rows[:-1])]))


def test_starts_point_to_the_documents_own_ids(spark, workdir):
    import pyarrow.dataset as ds
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # One id on several texts, and missing ids.
    rows = [(7, "a b c d"), (7, "e"), (7, "f g"), (None, "h i j"), (None, "k"), (1, "l m")] * 3
    token_store.write_tokens(spark.createDataFrame(rows, "id long, text string"), "id", "text", path, 1, f"{workdir}/ids")
    table = ds.dataset(f"{workdir}/ids").to_table().sort_by("place")
    whole = [x for ids in table["ids"].to_pylist() for x in ids]
    out = token_store.read_index(spark, f"{workdir}/ids", ids=F.col("ids")).collect()
    assert len(out) == len(rows) and all(whole[r.start:r.start + r.n_tokens] == list(r.ids) for r in out)
    assert table["doc_id"].to_pylist() == [None] * 6 + [1] * 3 + [7] * 9


def test_ids_are_stored_as_set(spark, workdir):
    import pyarrow.parquet as pq
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(i, " ".join(rng.choices(WORDS, k=200))) for i in range(300)], "id long, text string").coalesce(1)
    for encoding, used in (("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")):
        token_store.write_tokens(docs, "id", "text", path, 1, f"{workdir}/{encoding}", encoding, row_group_bytes=1 << 17, page_rows=50)
        files = [pq.ParquetFile(f"{workdir}/{encoding}/{f}") for f in os.listdir(f"{workdir}/{encoding}") if f.endswith(".parquet")]
        groups = [f.metadata.row_group(i) for f in files for i in range(f.metadata.num_row_groups)]
        columns = [{g.column(c).path_in_schema: g.column(c) for c in range(g.num_columns)} for g in groups]
        assert all(used in str(c["ids.list.element"].encodings) or used == "RLE_DICTIONARY" and "PLAIN_DICTIONARY" in str(c["ids.list.element"].encodings)
                   for c in columns)
        assert all(c["doc_id"].has_offset_index and c["doc_id"].has_column_index for c in columns)


@pytest.mark.parametrize("definition", [
    lambda: Path(tokenizer_file("word_bpe_49k.json")).read_text(),
    lambda: byte_bpe.tokenizer_json(byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))])
def test_words_are_encoded_as_in_whole_texts_also_when_some_are_forgotten(definition, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 50)
    monkeypatch.setattr(byte_bpe, "KEPT", 10)
    one = byte_bpe.WordEncoder(definition())
    # Made-up texts of parts that meet in odd ways.
    parts = ["the", "Night", "\n", "\n\n", " ", "  ", "\t", "\r\n", ".", "'s", "'", "É", "naïve", "ß", "×", "İ", "ǅ", "\u0301", "\u00a0", "中", "7", "😀"]
    chosen = random.Random(5)
    for _ in range(5000):
        text = "".join(chosen.choices(parts, k=chosen.randint(0, 12)))
        assert one(text) == one.ids(text), ascii(text)
        assert len(one) <= 50
    assert one("a\n" * 100_000 + "a") == one.ids("a\n" * 100_000 + "a")
