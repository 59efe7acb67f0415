"""Drawing documents that resemble a target corpus, by hashed n-gram importance weights.

Both corpora become histograms of hashed n-grams. A document's weight sums, over
its own n-grams, how much more often the target has their buckets; with random
noise on top, the highest scores are a weighted draw without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex, pre_tokenizers

from orderlake.llm.places import running_total
from orderlake.sources.staging import stage

#: A word: ASCII letters and digits, and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_REMEMBERED = 100_000  # features whose bucket a task keeps before it starts afresh


class _Buckets(dict):
    """The bucket of each feature seen."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[feature] = found = crc32(feature) % self.buckets
        return found


def hash_features(text: Column, longest: int, buckets: int) -> Column:
    """``n_words`` of a text and ``features``, the buckets (unsigned 32-bit) of all runs of up to ``longest`` words.

    Words are matches of ``WORD`` in the text with A to Z lower-cased; those of a
    run are joined by one space. A null text has none.
    """

    @F.pandas_udf("struct<n_words long, features binary>")
    def split(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        splitter = pre_tokenizers.Split(Regex(WORD), "removed", invert=True)
        bucket_of = _Buckets(buckets)
        for batch in batches:
            rows = []
            for value in batch:
                data = value.encode().lower() if value else b""
                parts = PreTokenizedString(data.decode())
                splitter.pre_tokenize(parts)
                words = [data[start:end] for _, (start, end), _ in parts.get_splits("original", "byte") if end > start]
                runs = [map(b" ".join, zip(*(words[i:] for i in range(size)))) for size in range(2, longest + 1)]
                found = [bucket_of[feature] for feature in chain(words, *runs)]
                rows.append((len(words), np.array(found, dtype=np.uint32).tobytes()))
            yield pd.DataFrame(rows, columns=["n_words", "features"])

    return split(text)


def _histogram(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["features"]), dtype=np.uint32), minlength=buckets)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": at, "n": total[at]})

    counted = hashed.select("features").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = np.zeros(buckets, dtype=np.int64)
    for row in counted.collect():  # a row a bucket at most
        found[row["bucket"]] = row["n"]
    return found


def _gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in target and source, with one feature added to every bucket."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    ratio = [(t + 1.0) * all_source / ((s + 1.0) * all_target) for s, t in zip(source.tolist(), target.tolist())]
    return np.array([floor(1000 * log(r)) for r in ratio], dtype=np.int64)


def resample_to_target(
    docs: DataFrame,
    target: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    longest: int = 1,
    buckets: int = 10_000,
    percent: int = 10,
    least_words: int = 20,
    seed: str = "2024",
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``least_words`` words, those likelier that resemble ``target``.

    Returns every row of ``docs`` without its text, with ``n_features``,
    ``weight``, ``score`` (weight and noise, which ``seed`` and the id fix) and
    ``rank``: 1 for the highest score, null for a document that is not drawn. Ties
    go to the smaller id, a null one first. Columns of these names are replaced.
    A null or empty text has no features and weight 0. If ``target`` has no
    features, its buckets count as equally full. No documents give no rows.
    """
    made = ["n_features", "weight", "score", "rank"]
    own = [c for c in docs.columns if c not in (text, *made)]
    keyed = docs.select(F.struct(F.col(doc_id).alias("id"), *own).alias("row"), hash_features(F.col(text), longest, buckets).alias("hashed"))
    hashed = stage(keyed.select("row", "hashed.*"), "features")
    aim = target.select(hash_features(F.col(text), longest, buckets).alias("hashed")).select("hashed.*")
    gains = docs.sparkSession.sparkContext.broadcast(_gains(_histogram(hashed, buckets), _histogram(aim, buckets)))

    @F.pandas_udf("long")
    def weigh(features: pd.Series) -> pd.Series:
        return features.map(lambda x: int(gains.value[np.frombuffer(x, dtype=np.uint32)].sum()))

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row.id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(chance)))
    scored = hashed.select(
        "row", "n_words", F.expr("octet_length(features) div 4").cast("long").alias("n_features"), weigh("features").alias("weight")
    )
    scored = stage(scored.withColumn("score", F.col("weight") + noise).withColumn("one", F.lit(1)), "scores")
    long_enough = scored.where(F.col("n_words") >= least_words)
    wanted = long_enough.count() * percent // 100
    placed = running_total(long_enough, [F.desc("score"), F.asc_nulls_first("row.id")], "one", "before")
    rank = F.when(F.col("before") < wanted, F.col("before") + 1)
    everyone = placed.withColumn("rank", rank).drop("before").unionByName(
        scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    )
    return everyone.select(*(F.col(f"row.{c}").alias(c) for c in own), *made)
