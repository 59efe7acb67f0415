"""Mixing sources of documents to target weights by a minimum-cost flow.

Documents are summed by the set of sources that they belong to. Words flow from
these patterns to the sources' quotas; taking all of a pattern once is free,
every further repetition costs more than the one before. The flow says how
often each pattern's documents are taken; a seeded choice picks the documents
that are taken once more than the others.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.sources.staging import stage

_LEAST = 1e-6  # words that do not matter


def share_out(sizes: dict, weights: dict, most: float) -> dict:
    """Share the total of all sizes by weight, no share above ``most`` times its size.

    What a full share cannot take goes to the others by weight, until none is above.
    """
    total, free, targets = float(sum(sizes.values())), set(sizes), {}
    while free:
        left = total - sum(targets.values())
        unit = left / sum(weights[s] for s in free)
        full = {s for s in free if unit * weights[s] > most * sizes[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in free}
        targets |= {s: most * sizes[s] for s in full}
        free -= full
    return targets


def min_cost_flow(edges: list[tuple[object, object, float, float]], source: object, sink: object) -> list[float]:
    """The cheapest of the largest flows: for each edge (from, to, capacity, cost) what flows through it."""
    ends = [x for a, b, _, _ in edges for x in (b, a)]
    room = [x for _, _, capacity, _ in edges for x in (capacity, 0.0)]
    price = [x for _, _, _, p in edges for x in (p, -p)]
    leaving = defaultdict(list)
    for i, (a, b, _, _) in enumerate(edges):
        leaving[a].append(2 * i)
        leaving[b].append(2 * i + 1)
    while True:
        cheapest, came, queue = {source: 0.0}, {}, deque([source])
        while queue:
            node = queue.popleft()
            for e in leaving[node]:
                reached = cheapest[node] + price[e]
                if room[e] > _LEAST and reached < cheapest.get(ends[e], float("inf")) - 1e-12:
                    cheapest[ends[e]], came[ends[e]] = reached, e
                    queue.append(ends[e])
        if sink not in came:
            return [room[2 * i + 1] for i in range(len(edges))]
        path, node = [], sink
        while node != source:
            path.append(came[node])
            node = ends[came[node] ^ 1]
        amount = min(room[e] for e in path)
        for e in path:
            room[e] -= amount
            room[e ^ 1] += amount


def plan_mix(sums: dict[tuple, int], weights: tuple[float, ...], most: int) -> tuple[dict, dict, dict]:
    """Sizes and targets by source, and the words to take of each pattern (a tuple of sources)."""
    names = sorted({s for pattern in sums for s in pattern}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(n for pattern, n in sums.items() if s in pattern) for s in names}
    shares = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total = sum(sums.values())
    scale = total / max(1, sum(sizes.values()))  # words in several sources count once in the mix
    targets = {s: t * scale for s, t in share_out(sizes, shares, most).items()}
    edges = [("all", ("from", p), n, repetition) for p, n in sums.items() for repetition in range(most)]
    edges += [(("from", p), ("to", s), most * n, 0) for p, n in sums.items() for s in p]
    edges += [(("to", s), "mix", targets[s], 0) for s in names]
    flows = min_cost_flow(edges, "all", "mix")
    taken = dict.fromkeys(sums, 0.0)
    for (_, to, _, _), flow in zip(edges[: most * len(sums)], flows):
        taken[to[1]] += flow
    return sizes, targets, taken


def mix_sources(
    docs: DataFrame,
    sources: Column,
    size: Column,
    identity: tuple[str, ...] = ("doc_id", "text"),
    weights: tuple[float, ...] = (1, 2, 3),
    most: int = 3,
    seed: int = 11,
) -> DataFrame:
    """Add ``copies``: how often the mix takes each row, from 0 to ``most`` times.

    ``sources`` is the array of sources that a row belongs to (null counts as a
    source), ``size`` its number of words. In order of their names, null last,
    sources weigh ``weights``, repeating. Together their targets are the size of
    all rows; none exceeds ``most`` times its source's size.

    Also adds ``size``, and for the row's first source ``source_size`` and
    ``target``; columns of these names are replaced. Only sums by set of sources
    reach the driver: the sets must be few enough to list there. Whether a row
    is taken once more than others depends on ``seed`` and its ``identity``
    columns, never on the order of rows; equal rows are treated alike. A row
    whose list is empty or null belongs to the null source. No rows give none.
    """
    spark, own = docs.sparkSession, [c for c in docs.columns if c not in ("size", "copies", "source_size", "target")]
    listed_sources = F.when(F.size(sources) > 0, sources).otherwise(F.array(F.lit(None).cast("string")))
    rows = docs.select(
        *own,
        size.cast("long").alias("size"),
        F.to_json(listed_sources).alias("_pattern"),
        F.xxhash64(F.lit(seed), *identity).alias("_draw"),
    )
    drawn = stage(rows.select("_pattern", "size", "_draw", F.shiftright("_draw", 52).alias("_bucket")), "draws")
    sums = drawn.groupBy("_pattern", "_bucket").agg(F.sum("size").alias("n"))
    listed = {r["_pattern"]: r["n"] for r in sums.groupBy("_pattern").agg(F.sum("n").alias("n")).collect()}
    members = {pattern: tuple(json.loads(pattern)) for pattern in listed}
    merged: dict[tuple, int] = defaultdict(int)
    for pattern, n in listed.items():
        merged[members[pattern]] += n
    sizes, targets, taken = plan_mix(merged, weights, most)

    plan = []
    for pattern, n in listed.items():
        names = members[pattern]
        times = taken[names] / merged[names] if merged[names] else 1.0
        base = min(most, int(times + 1e-9))
        plan.append((pattern, base, (times - base) * n, sizes[names[0]], float(targets[names[0]])))
    schema = "_pattern string, _base int, _rest double, source_size long, target double"
    # Spark reads an Arrow table without Python workers, which would stay in the executors' memory
    columns = pd.DataFrame(plan, columns=["_pattern", "_base", "_rest", "source_size", "target"])
    plan = F.broadcast(spark.createDataFrame(pa.Table.from_pandas(columns), schema))

    # the draw up to which each pattern's rows are taken once more: first its bucket, then the row in it
    so_far = Window.partitionBy("_pattern").orderBy("_bucket")
    edge = (
        sums.withColumn("before", F.sum("n").over(so_far) - F.col("n"))
        .join(plan, "_pattern")
        .where((F.col("before") <= F.col("_rest")) & (F.col("_rest") < F.col("before") + F.col("n")))
        .select("_pattern", "_bucket", "before", "_rest")
    )
    in_order = Window.partitionBy("_pattern").orderBy("_draw")
    reached = F.when(F.col("through") <= F.col("_rest"), F.col("through"))
    last = (
        drawn.join(F.broadcast(edge), ["_pattern", "_bucket"])
        .withColumn("through", F.col("before") + F.sum("size").over(in_order))
        .groupBy("_pattern", "_bucket", "before", "_rest")
        .agg(F.max(F.when(reached.isNotNull(), F.col("_draw"))).alias("in_bucket"), F.max(reached).alias("reached"))
        .select(
            "_pattern",
            # nothing of this bucket: all draws before it
            F.coalesce("in_bucket", F.shiftleft(F.col("_bucket").cast("long"), 52) - 1).alias("_last"),
            (F.col("_rest") - F.coalesce("reached", "before")).alias("gap"),
        )
    )
    # of the rows after it, the one that fills the remaining gap best
    last = stage(last, "thresholds")
    left_over = F.abs(F.col("size") - F.col("gap"))
    filler = (
        drawn.join(F.broadcast(last), "_pattern")
        .where((F.col("_draw") > F.col("_last")) & (left_over < F.col("gap")))
        .groupBy("_pattern")
        .agg(F.min_by("_draw", F.struct(left_over, "_draw")).alias("_filler"))
    )
    last = last.join(filler, "_pattern", "left").drop("gap")
    more = F.when((F.col("_draw") <= F.col("_last")) | (F.col("_draw") == F.col("_filler")), 1).otherwise(0)
    return (
        rows.join(plan, "_pattern")
        .join(F.broadcast(last), "_pattern", "left")
        .select(*own, "size", "source_size", "target", (F.col("_base") + more).alias("copies"))
    )
