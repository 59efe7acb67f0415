"""Nulls, long ids and clashing column names in the corpus operators; all rows are made up for the test."""

from pyspark.sql import functions as F

from orderlake.llm.chat import format_conversations, read_back
from orderlake.llm.hosts import judge_urls
from orderlake.llm.mixing import mix_sources
from orderlake.llm.packing import pack_pieces
from orderlake.llm.repeats import cut_repeats


def test_long_conversation_ids_beside_a_null_stay_apart(spark):
    ids = [None, 2**53, 2**53 + 1]
    rows = spark.createDataFrame([(i, 0, "user", "hello") for i in ids], "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r["n_turns"] for r in read_back(format_conversations(rows.coalesce(1))).collect()}
    assert found == dict.fromkeys(ids, 1)
    assert read_back(format_conversations(rows.limit(0))).collect() == []


def test_documents_in_no_source_are_mixed(spark):
    rows = spark.createDataFrame([(1, ["a"]), (2, []), (3, None), (4, ["a", "b"])], "doc_id long, sources array<string>")
    found = {r["doc_id"]: r["source_size"] for r in mix_sources(rows, F.col("sources"), F.lit(10), ("doc_id",)).collect()}
    assert found[2] == found[3] == 20 and set(found) == {1, 2, 3, 4}


def test_further_columns_stay_whatever_their_names(spark):
    names = ["part", "rank", "before", "place", "row", "text_id", "bytes", "rules", "bad", "fit", "ruled"]
    more = {name: F.lit(f"own {name}") for name in names}
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string").withColumns(more)
    pieces = spark.createDataFrame([(1, 0, 5), (2, 0, 7)], "doc_id long, piece int, length long").withColumns(more)
    pages = spark.createDataFrame([(1, "http://a.net/x", "")], "page_id long, url string, html string").withColumns(more)
    for result in (pack_pieces(pieces, 12), cut_repeats(docs), judge_urls(pages, [("block", "net/")])):
        rows = result.collect()
        assert rows and all(r[name] == f"own {name}" for r in rows for name in names)
