"""The corpus operators applied to whole tables, with production settings.

Every function takes the session and the folder of ``<table>.parquet`` files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.hosts import judge_urls
from orderlake.llm.language import identify_languages, train_language_model
from orderlake.llm.licences import find_licences
from orderlake.llm.mixing import mix_sources
from orderlake.llm.neighbours import nearest_neighbours
from orderlake.llm.packing import pack_pieces
from orderlake.llm.quality import judge_quality, text_statistics
from orderlake.llm.repeats import cut_repeats
from orderlake.llm.resampling import resample_to_target
from orderlake.llm.simhash import near_duplicates
from orderlake.llm.tokens import cut_pieces
from orderlake.llm.word_repeats import cut_repeated_words
from orderlake.llm.words import count_words
from orderlake.sources.staging import stage
from orderlake.sources.tables import read_table

#: Verdicts for known hosts and parts of them.
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, by a model that has not seen the held-out third."""
    docs = read_table(spark, base, "documents")
    model = train_language_model(docs.where(~_held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", "score"
    )


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read_table(spark, base, "documents"), shingle=3, max_bits=3)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    cut = cut_repeats(read_table(spark, base, "documents").select("doc_id", "text"), length=200)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    docs = read_table(spark, base, "documents")
    mixed = mix_sources(docs, F.array("source"), count_words(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 1,024."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = stage(cut_pieces(read_table(spark, base, "documents"), tokenizer), "pieces")
    return pack_pieces(pieces, 1024)


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, base, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), 10)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to keep."""
    stats = text_statistics(read_table(spark, base, "documents").select("doc_id", "text")).drop("text")
    judged = judge_quality(stage(stats, "statistics"), read_table(spark, base, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "n_capitals", "n_shouts")


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices found in the documents."""
    return find_licences(read_table(spark, base, "documents"))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = read_table(spark, base, "pages")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def repeated_word_runs(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without runs of 35 words that occur elsewhere."""
    cut = cut_repeated_words(read_table(spark, base, "documents").select("doc_id", "text"), length=35)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_like_documents(spark: SparkSession, base: str) -> DataFrame:
    """A weighted draw of a tenth of the longer documents, those likelier that read like the benchmark."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    drawn = resample_to_target(docs, read_table(spark, base, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
