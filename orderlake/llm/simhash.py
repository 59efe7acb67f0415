"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints link when few of their 64 bits differ. Fingerprints that share
enough whole blocks of bits meet in one bucket. There, a table of distances to
fixed reference fingerprints (pivots) discards most pairs: the distances of two
fingerprints to a pivot never differ by more than the fingerprints themselves.
The survivors are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.components import connected_components
from orderlake.sources.staging import stage

#: Reference fingerprints: evenly mixed bits from a fixed generator.
PIVOTS = np.random.default_rng(64).integers(0, 2**64, size=12, dtype=np.uint64)
_DENSE = 512  # larger buckets are divided by further blocks before pairs are compared


def fingerprint(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """The majority of the bits of the hashes of all word shingles, repeats included.

    A-Z are lower-cased, words end at ASCII white space. A text with fewer words
    than a shingle counts as one shingle; one without words gives 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    if len(words) < shingle:
        grams, n = iter([b" ".join(words)]), 1
    else:
        grams, n = map(b" ".join, zip(*(words[i:] for i in range(shingle)))), len(words) - shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(seed)), dtype=np.uint64, count=n)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, 65_536):
        block = hashes[at : at + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def add_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, seed: int = 42) -> DataFrame:
    """Add ``fingerprint``, 16 lower-case hexadecimal digits, to every row."""

    @F.pandas_udf("string")
    def of(batch: pd.Series) -> pd.Series:
        return pd.Series([f"{fingerprint(t, shingle, seed):016x}" for t in batch], dtype=object)

    return docs.withColumn("fingerprint", of(F.col(text).cast("binary")))


def _block_masks(bits: list[int], max_bits: int) -> list[int]:
    """Masks of two blocks each, so that close fingerprints agree under one of them.

    ``max_bits`` differing bits spoil at most as many of ``max_bits + 2`` blocks.
    """
    blocks = [sum(1 << int(b) for b in part) for part in np.array_split(bits, max_bits + 2)]
    return [x | y for x, y in combinations(blocks, 2)]


def _links(prints: np.ndarray, bits: list[int], max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected among distinct ``prints``, which differ in ``bits`` only."""
    if len(prints) > _DENSE and len(bits) > 2 * (max_bits + 2):
        for mask in _block_masks(bits, max_bits):
            keys = prints & np.uint64(mask)
            order = np.argsort(keys, kind="stable")
            cuts = np.flatnonzero(np.diff(keys[order])) + 1
            rest = [b for b in bits if not mask >> b & 1]
            for part in np.split(order, cuts):
                if len(part) > 1:
                    yield from _links(prints[part], rest, max_bits)
        return
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    prints, table = prints[order], table[order]
    group = np.arange(len(prints))
    for lag in range(1, len(prints)):
        near = np.flatnonzero(table[lag:, 0] - table[:-lag, 0] <= max_bits)
        if not len(near):
            break  # sorted by this distance: larger lags are farther still
        near = near[group[near] != group[near + lag]]
        near = near[np.abs(table[near] - table[near + lag]).max(axis=1, initial=0) <= max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + lag]) <= max_bits]
        for i in near:
            if group[i] != group[i + lag]:
                group[group == group[i + lag]] = group[i]
                yield int(prints[i]), int(prints[i + lag])


def link_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints at most ``max_bits`` bits apart.

    ``prints`` has one column ``print`` (long), no value twice. Of links within
    a bucket only enough are returned to connect what is connected.
    """
    bits = list(range(64))
    masks = _block_masks(bits, max_bits)
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    keyed = prints.select(
        "print",
        F.posexplode(F.array(*(F.col("print").bitwiseAND(F.lit(m)) for m in signed))).alias("table", "key"),
    )

    def within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def solve(rows: np.ndarray) -> pd.DataFrame:
            cuts = np.flatnonzero((np.diff(rows["table"]) != 0) | (np.diff(rows["key"]) != 0)) + 1
            edges = np.concatenate(([0], cuts, [len(rows)]))
            found = []
            for at in np.flatnonzero(np.diff(edges) > 1):
                part = rows[edges[at] : edges[at + 1]]
                free = [b for b in bits if not masks[part["table"][0]] >> b & 1]
                found += _links(part["print"].view(np.uint64).copy(), free, max_bits)
            return pd.DataFrame(np.array(found, dtype=np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

        kept: list[np.ndarray] = []  # the bucket that may go on in the next batch
        for batch in batches:
            rows = batch[["table", "key", "print"]].to_records(index=False)
            if not len(rows):
                continue
            last = np.flatnonzero((rows["table"] != rows["table"][-1]) | (rows["key"] != rows["key"][-1]))
            cut = last[-1] + 1 if len(last) else 0
            if cut or (kept and (kept[0]["table"][0], kept[0]["key"][0]) != (rows["table"][0], rows["key"][0])):
                yield solve(np.concatenate([*kept, rows[:cut]]))
                kept = []
            kept.append(rows[cut:])
        if kept:
            yield solve(np.concatenate(kept))

    return keyed.repartition("table", "key").sortWithinPartitions("table", "key").mapInPandas(within, "a long, b long")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3, seed: int = 42
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    ``component_id`` is the smallest id that links of at most ``max_bits``
    differing bits reach, the row's own included. A null text counts as empty;
    all texts without words share fingerprint zero. Repeated rows are returned
    as often as they occur. A null id never names a component, unless no row
    of it has an id.
    """
    marked = stage(
        add_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle, seed).select(
            "doc_id", "fingerprint"
        ),
        "fingerprints",
    )
    number = F.conv("fingerprint", 16, -10).cast("long")
    prints = stage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).withColumn("print", number), "prints")
    groups = connected_components(link_fingerprints(prints.select("print"), max_bits), "a", "b")
    linked = prints.join(groups, prints["print"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "print").alias("component")
    )
    names = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(linked.join(names, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
