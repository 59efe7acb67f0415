"""Stages of the corpus pipeline on small made-up documents."""

import hashlib

import pytest

from corpus_pipeline import keep_known_languages, keep_one_of_each_group, remove_repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_different_texts_of_one_id_are_both_kept(spark):
    texts = ["the sea is calm and wide today", "nine old bakers sold warm bread", "nine old bakers sold warm bread"]
    docs = spark.createDataFrame([(1, text, "en", "s", len(text)) for text in texts], SCHEMA)
    assert sorted(r["text"] for r in keep_one_of_each_group(spark, docs, "").collect()) == sorted(set(texts))


def test_replacement_characters_of_a_text_stay(spark):
    # made up for the test: U+FFFD stands in the texts themselves, and the cuts divide an é and an è
    passage = "".join(hashlib.sha256(bytes([i])).hexdigest() for i in range(4))
    texts = ["clean \ufffd text", f"one \ufffd é{passage}é end", f"two è{passage}è stop"]
    docs = spark.createDataFrame([(i, text, "en", "s", len(text)) for i, text in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: (r["text"], r["n_chars"]) for r in remove_repeated_passages(spark, docs, "").collect()}
    left = ["clean \ufffd text", "one \ufffd é end", "two è stop"]
    assert found == {i: (text, len(text)) for i, text in enumerate(left)}


@pytest.mark.parametrize("apply", [keep_known_languages, remove_repeated_passages])
def test_each_text_goes_through_python_once(spark, apply):
    docs = spark.createDataFrame([(i, f"the sea is calm on day {i}", "en", "s", 24) for i in range(4)], SCHEMA)
    result = apply(spark, docs, "")
    assert result._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert result.count() == 4
