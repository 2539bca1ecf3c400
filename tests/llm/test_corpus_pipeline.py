"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline
from vireo.functions.text import each_value
from vireo.llm import byte_bpe
from vireo.llm.jobs import tokenizer_file

rng = random.Random(7)
WORDS = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(400)]
# Made-up texts that share no passage.
FIRST, SECOND, THIRD, FOURTH = (" ".join(rng.choices(WORDS, k=120)) for _ in range(4))


def test_one_document_of_each_group_stays(spark):
    # Repeated rows, missing ids, and one id on two different texts.
    rows = [(3, FIRST), (2, FIRST), (2, FIRST), (None, FIRST), (None, SECOND), (None, SECOND), (3, THIRD), (5, FOURTH), (4, FOURTH)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(2, FIRST), (None, SECOND), (3, THIRD), (4, FOURTH)], key=repr)


def test_texts_stay_where_no_language_is_known(spark):
    rows = [(1, FIRST, None), (2, "中", None), (3, "1 + 1 = 2", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}
    # Languages on texts without letters teach nothing.
    numbers = spark.createDataFrame([(6, "1", "a"), (7, "2", "b"), (8, "3", "c")], docs.schema)
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs.union(numbers), "").collect()} == {1, 2}


def test_one_python_worker_encodes_the_texts_of_a_task(spark, capsys):
    texts = [FIRST, None, "", "中 a\n b", SECOND]
    encoded = corpus_pipeline.encode_texts(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "")
    encoded.explain()
    # Each one has workers of its own, and they all remember the words they met.
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    tokenizer = Tokenizer.from_str(byte_bpe.tokenizer_json(byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))))
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert sorted(map(tuple, encoded.collect())) == [(i, len(one), one) for i, one in enumerate(ids)]


def test_values_of_a_column_come_in_order():
    column = pa.array([None, *map(str, range(1000))])
    assert list(each_value(column.slice(3))) == [str(i) for i in range(2, 1000)]
    assert list(each_value(column.slice(0, 1))) == [None] and not list(each_value(column.slice(0, 0)))
