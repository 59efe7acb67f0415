"""From raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its result is written and
read back as the next one's ``docs``. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.language import UNKNOWN, identify_languages, train_language_model
from orderlake.llm.mixing import mix_sources
from orderlake.llm.packing import pack_pieces
from orderlake.llm.repeats import cut_repeats
from orderlake.llm.simhash import near_duplicates
from orderlake.llm.tokens import cut_pieces
from orderlake.llm.words import count_words
from orderlake.sources.staging import stage

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language and set ``lang`` to the one found."""
    found = identify_languages(docs, train_language_model(docs))
    return found.where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Different texts under one id are different documents; rows equal in both are
    one. A document without an id goes by a hash of its text instead.
    """
    hashed = F.xxhash64("text")
    keyed = docs.withColumn("key", F.struct(F.coalesce("doc_id", hashed).alias("id"), hashed.alias("text")))
    groups = near_duplicates(keyed, doc_id="key", shingle=3, max_bits=3)
    first = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("key")).distinct()
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select(COLUMNS)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 200 bytes that occur elsewhere; drop documents that nothing is left of.

    A character that a cut divides goes too; texts without a cut stay as they are.
    """
    cut = cut_repeats(docs, length=200, whole_characters=True)
    left = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept").cast("string"))
    cut = cut.withColumn("text", left).where(F.trim("text") != "")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document as often as the weighted mix of sources says."""
    mixed = mix_sources(docs, F.array("source"), count_words(F.col("text")))
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack: per piece its ids, sequence and offset."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_pieces(stage(cut_pieces(docs, tokenizer, with_ids=True), "pieces"), 1024)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", remove_repeated_passages),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name)
    return docs
