"""Packing of token pieces into as few fixed-length training sequences as possible."""

from __future__ import annotations

import pickle
import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.genetic import Bins, cost, evolve
from orderlake.sources.staging import stage

_PARTS = 512  # of one length's pieces, numbered apart from each other


def pack_sizes(
    spark: SparkSession, counts: dict[int, int], capacity: int, islands: int = 8, epochs: int = 4, generations: int = 30, seed: int = 1
) -> Bins:
    """Pack items, given as counts by size, by a genetic algorithm on ``islands`` of Spark tasks.

    After each epoch every island's best solution also joins the next island. It
    ends early once the number of bins is the least that the sizes allow.
    """
    if not counts:
        return {}
    bound = -(-sum(s * n for s, n in counts.items()) // capacity)
    populations: list[list[Bins]] = [[] for _ in range(islands)]
    for epoch in range(epochs):

        def live(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = []
                for island, state in zip(batch["island"], batch["state"]):
                    rng = random.Random(f"{seed}/{epoch}/{island}")
                    kept = evolve(pickle.loads(state), counts, capacity, generations, 6, rng)[:3]
                    rows.append((island, pickle.dumps(kept)))
                yield pd.DataFrame(rows, columns=["island", "state"])

        schema = "island int, state binary"
        states = pa.table({"island": list(range(islands)), "state": [pickle.dumps(p) for p in populations]})
        rows = spark.createDataFrame(states, schema)
        done = rows.repartition(islands, "island").mapInPandas(live, schema).collect()
        populations = [pickle.loads(r["state"]) for r in sorted(done)]
        best = min((p[0] for p in populations), key=lambda b: cost(b, capacity))
        if cost(best, capacity)[0] <= bound:
            break
        populations = [[*p, populations[i - 1][0]] for i, p in enumerate(populations)]
    return best


def _slots(bins: Bins) -> dict[int, tuple[np.ndarray, ...]]:
    """By size: first rank, first sequence, number of sequences and offset of each place for it."""
    slots: dict[int, list[list[int]]] = {}
    sequence = 0
    for content, times in bins.items():
        offset = 0
        for size in content:
            places = slots.setdefault(size, [])
            rank = places[-1][0] + places[-1][2] if places else 0
            places.append([rank, sequence, times, offset])
            offset += size
        sequence += times
    return {size: tuple(np.array(places).T) for size, places in slots.items()}


def pack_pieces(pieces: DataFrame, capacity: int = 1024, **search) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``doc_id``, ``piece`` and ``length``.

    Every piece (1 to ``capacity`` ids long) goes whole into one sequence; a
    sequence has no gaps. Only the counts by length reach the driver. Repeated
    rows each get a place. Further columns stay. ``search`` goes to ``pack_sizes``.
    """
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(_PARTS))
    by_part = pieces.groupBy("length", part.alias("part")).agg(F.count("*").alias("n"))
    by_part = stage(by_part, "lengths")
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = pieces.sparkSession.sparkContext.broadcast(_slots(pack_sizes(pieces.sparkSession, counts, capacity, **search)))

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = (
        pieces.select(F.struct("*").alias("row"), "doc_id", "piece", "length", part.alias("part"))
        .join(firsts, ["length", "part"])
        .withColumn("rank", F.col("before") + F.row_number().over(within) - 1)
    )

    @F.pandas_udf("struct<sequence_id long, offset long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), dtype=np.int64)
        lengths, ranks = length.to_numpy(), rank.to_numpy()
        for size in np.unique(lengths):
            mine = lengths == size
            first, sequence, _, offset = places.value[size]
            at = np.searchsorted(first, ranks[mine], side="right") - 1
            out[mine, 0] = sequence[at] + ranks[mine] - first[at]
            out[mine, 1] = offset[at]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return ranked.withColumn("place", place("length", "rank")).select(*(f"row.{c}" for c in pieces.columns if c not in ("sequence_id", "offset")), "place.*")
