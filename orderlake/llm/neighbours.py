"""Approximate nearest neighbours by a forest of hash prefixes.

Rows are dealt into shards of equal size. Each shard keeps, per tree, a sorted
array of long hash strings. A query descends to its longest matching prefixes
and then ascends in all trees at once, one bit at a time, until enough rows
share a prefix with it. Those are measured exactly.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BITS = 32
_AT_ONCE = 256  # queries whose places in all trees are looked up together


class HashForest:
    """Sorted hash strings of one shard's vectors."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self.centre = vectors.mean(axis=0)
        self.planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1], _BITS))
        hashes = self.hashes(vectors)
        self.order = np.argsort(hashes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, axis=1)

    def hashes(self, vectors: np.ndarray) -> np.ndarray:
        bits = np.stack([np.packbits((vectors - self.centre) @ p > 0, axis=1) for p in self.planes])
        return bits.view(">u4")[..., 0].astype(np.int64)

    def candidates(self, hashes: np.ndarray, enough: int) -> Iterator[np.ndarray]:
        """Per query a mask of the rows that share the longest prefixes with it; all of the last level are in.

        Levels at which all trees together hold too few rows are passed over.
        """
        free = np.arange(_BITS + 1)
        low = hashes[..., None] >> free << free
        starts, ends = (np.stack([np.searchsorted(k, at) for k, at in zip(self.sorted, to)]) for to in (low, low + (1 << free)))
        sizes = (ends - starts).sum(axis=0)
        for query, first in enumerate((sizes >= enough).argmax(axis=1)):
            found = np.zeros(self.order.shape[1], dtype=bool)
            for level in range(first, _BITS + 1):
                for order, start, end in zip(self.order, starts[:, query, level], ends[:, query, level]):
                    found[order[start:end]] = True
                if np.count_nonzero(found) >= enough:
                    break
            yield found


def usable_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of rows with an id and finite components, not all zero."""
    values = F.col(vector).cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return df.select(F.col(vec_id).alias("vec_id"), values.alias("vector")).where(
        F.col("vec_id").isNotNull()
        & F.coalesce(~F.exists("vector", bad), F.lit(False))
        & F.exists("vector", lambda x: x != 0)
    )


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    trees: int = 160,
    share: float = 0.4,
    shard_rows: int = 8192,
    block: int = 20_000,
    seed: int = 3,
) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id. A query's own row is no candidate. At least ``share`` of each
    shard is measured, whatever its size, so that recall does not fall as rows are
    added. The defaults find nine of ten neighbours even among vectors without
    any clusters.
    Queries visit the shards in blocks of about ``block``, the only rows that
    reach the driver. Vectors that are null, zero or hold null or non-finite
    components take no part; vectors of another length are never near.
    """
    spark = rows.sparkSession
    rows, queries = usable_vectors(rows, vec_id, vector), usable_vectors(queries, vec_id, vector).dropDuplicates(["vec_id"])
    shards = max(1, math.ceil(rows.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / block))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))

    def search(asked: Broadcast) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def visit(shard: pd.DataFrame) -> pd.DataFrame:
            found = []
            lengths = shard["vector"].map(len)
            for length, part in shard.groupby(lengths):
                ids, vectors = part["vec_id"].to_numpy(), np.stack(part["vector"])
                mine = [(i, q) for i, q in asked.value if len(q) == length]
                if not mine:
                    continue
                # as many as are asked for and the query itself, however small the shard
                enough = min(len(ids), max(k + 1, math.ceil(share * len(ids))))
                forest = HashForest(vectors, trees, seed)
                for at in range(0, len(mine), _AT_ONCE):
                    asking = mine[at : at + _AT_ONCE]
                    masks = forest.candidates(forest.hashes(np.array([q for _, q in asking])), enough)
                    for (query_id, query), mask in zip(asking, masks):
                        near = np.flatnonzero(mask & (ids != query_id))
                        distance = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
                        best = np.lexsort((ids[near], distance))[:k]
                        found += zip([query_id] * len(best), ids[near][best].tolist(), distance[best].tolist())
            return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

        return visit

    schema = "query_id long, vec_id long, score double"
    found = None
    for at in range(blocks):
        mine = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == at).collect()
        asked = spark.sparkContext.broadcast([(r["vec_id"], np.array(r["vector"])) for r in mine])
        part = dealt.groupBy("shard").applyInPandas(search(asked), schema)
        found = part if found is None else found.unionByName(part)
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
