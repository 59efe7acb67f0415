"""Removal of long passages that occur more than once in a corpus.

Every byte covered by a string of ``length`` bytes that also starts elsewhere
goes. Where two windows of that length are equal, so is the place of their
lowest n-gram hash, their anchor. Windows are therefore dealt out by anchor:
equal ones always meet in one shard, and anchors that occur once are dropped
with their text. A shard's text is suffix-sorted (``suffixes``); neighbours
that agree in ``length`` bytes are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.suffixes import suffix_array
from orderlake.sources.staging import stage

_SYMBOLS = np.random.default_rng(16).integers(0, 2**64, size=256, dtype=np.uint64)
_SHARD = 1 << 19  # bytes of windows that are sorted together; one anchor's windows always are


def _anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows of a text: hash, first and last window start that share it.

    An n-gram is a power of two and at most half a window long: short ones would
    bring together many windows that have only a phrase in common.
    """
    mixed = _SYMBOLS[np.frombuffer(text, dtype=np.uint8)]
    size = 1
    while size * 4 <= length:
        mixed = mixed[:-size] * np.uint64(0x9E3779B97F4A7C15) + (mixed[size:] ^ (mixed[size:] >> np.uint64(29)))
        size *= 2
    mixed ^= mixed >> np.uint64(32)
    low = (mixed & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(mixed), dtype=np.uint64)  # ties: leftmost
    width, span = length - size + 1, 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < width:
        low = np.minimum(low[: len(low) - (width - span)], low[width - span :])
    first = np.append(0, np.flatnonzero(low[1:] != low[:-1]) + 1)
    last = np.append(first[1:], len(low)) - 1
    return mixed[(low[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)].view(np.int64), first, last


def _repeated_starts(windows: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, the starts at which a string of ``length`` bytes begins that is found elsewhere."""
    sizes = np.array([len(w) for w in windows])
    begins = np.cumsum(sizes + 1) - sizes - 1
    text = np.frombuffer(b"\0".join(windows) + b"\0" * 8, dtype=np.uint8)
    symbols = text[: begins[-1] + sizes[-1]].astype(np.int64) + 1
    symbols[begins[1:] - 1] = 0
    order = suffix_array(symbols)
    owner = np.repeat(np.arange(len(windows)), np.append(sizes[:-1] + 1, sizes[-1]))
    order = order[order - begins[owner[order]] + length <= sizes[owner[order]]]
    a, b = order[:-1], order[1:]
    open_ = np.arange(len(a))
    for at in [*range(0, length - 7, 8), length - 8]:  # eight bytes at a time
        words = np.lib.stride_tricks.sliding_window_view(text, 8)
        open_ = open_[(words[a[open_] + at] == words[b[open_] + at]).all(axis=1)]
    found = np.zeros(len(symbols), dtype=bool)
    found[a[open_]] = found[b[open_]] = True
    return [
        np.flatnonzero(found[begin : begin + size - length + 1]) for begin, size in zip(begins, sizes)
    ]


def _spans(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by strings of ``length`` at the sorted ``starts``."""
    breaks = np.flatnonzero(np.diff(starts) > length)
    return starts[np.append(0, breaks + 1)], starts[np.append(breaks, len(starts) - 1)] + length


def repeated_spans(texts: DataFrame, length: int = 200) -> DataFrame:
    """Spans (``text_id``, ``start``, ``end``) of repeated strings; they may overlap.

    ``texts`` has ``bytes`` and ``text_id``, equal for equal texts only. Equal
    texts are repeats of each other.
    """

    def find_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text_id, text in zip(batch["text_id"], batch["bytes"]):
                if len(text) < length:
                    continue
                keys, first, last = _anchors(text, length)
                hashes = [xxhash.xxh3_64_intdigest(text[a : b + length]) for a, b in zip(first.tolist(), last.tolist())]
                variants = np.array(hashes, dtype=np.uint64).view(np.int64)
                # a text that goes round in circles has one anchor many times in a row: one row stands for them all
                at = np.append(0, np.flatnonzero((keys[1:] != keys[:-1]) | (variants[1:] != variants[:-1])) + 1)
                ends = np.append(at[1:], len(keys))
                ids = np.array([text_id] * len(at), dtype=object)  # np.full would drop zero bytes at an id's end
                found.append((ids, keys[at], variants[at], first[at], last[at], last[ends - 1], ends - at))
            if found:
                names = ["text_id", "anchor", "variant", "first", "last", "until", "n"]
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found)))))

    def cut_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            windows = [
                data[a : b + length]
                for data, first, last in zip(batch["bytes"], batch["first"], batch["last"])
                for a, b in zip(first.tolist(), last.tolist())
            ]
            keys = {name: np.concatenate(batch[name].to_numpy()) for name in ("anchor", "variant")} if len(batch) else {}
            yield pd.DataFrame({**keys, "windows": windows}, columns=["anchor", "variant", "windows"])

    def find_repeats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def solve(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.drop_duplicates(["anchor", "variant"])
            found = []
            for anchor, variant, starts in zip(rows["anchor"], rows["variant"], _repeated_starts(list(rows["windows"]), length)):
                if len(starts):
                    found += [(anchor, variant, a, b) for a, b in zip(*_spans(starts, length))]
            return pd.DataFrame(found, columns=["anchor", "variant", "start", "end"])

        kept, size = [], 0
        for batch in batches:
            while len(batch):
                ends = np.flatnonzero(np.diff(batch["anchor"].to_numpy())) + 1
                total = size + batch["windows"].map(len).cumsum().to_numpy()
                fits = ends[total[ends - 1] >= _SHARD]
                if kept and size >= _SHARD and kept[-1]["anchor"].iloc[-1] != batch["anchor"].iloc[0]:
                    yield solve(pd.concat(kept))
                    kept, size = [], 0
                elif len(fits):
                    yield solve(pd.concat([*kept, batch[: fits[0]]]))
                    kept, size, batch = [], 0, batch[fits[0] :]
                else:
                    kept.append(batch)
                    size, batch = int(total[-1]), batch[:0]
        if kept:
            yield solve(pd.concat(kept))

    same, alike = Window.partitionBy("anchor"), Window.partitionBy("anchor", "variant")
    anchors = texts.select("text_id", "bytes").mapInPandas(
        find_anchors, "text_id binary, anchor long, variant long, first int, last int, until int, n long"
    )
    shared = stage(
        anchors.withColumn("all", F.sum("n").over(same))
        .where("all > 1")
        .withColumn("times", F.sum("n").over(alike))
        .withColumn("place", F.row_number().over(alike.orderBy("text_id", "first")))
        .withColumn("open", F.min("times").over(same) == 1)
        .drop("all", "n"),
        "anchors",
    )
    # equal windows repeat each other; only where some have no equal is there anything to sort
    whole = shared.where("times > 1").select("text_id", F.col("first").alias("start"), (F.col("until") + length).alias("end"))
    listed = (
        shared.where("open and place = 1")
        .groupBy("text_id")
        .agg(F.collect_list(F.struct("anchor", "variant", "first", "last")).alias("anchors"))
    )
    found = (
        texts.join(listed, "text_id")
        .select("bytes", *(F.col(f"anchors.{c}").alias(c) for c in ("anchor", "variant", "first", "last")))
        .mapInPandas(cut_windows, "anchor long, variant long, windows binary")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInPandas(find_repeats, "anchor long, variant long, start int, end int")
    )
    partly = (
        shared.where("times = 1")
        .join(found, ["anchor", "variant"])
        .select("text_id", (F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("end")).alias("end"))
    )
    return whole.unionByName(partly)


def cut_repeats(docs: DataFrame, text: str = "text", length: int = 200, whole_characters: bool = False) -> DataFrame:
    """Cut strings of ``length`` bytes that also start elsewhere out of every row's text.

    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``,
    the remaining bytes joined; columns of these names are replaced. What
    repeats is judged on the input, overlaps and the same text included; rows
    with equal texts repeat each other. A null text is empty, and one shorter
    than ``length`` stays whole. With ``whole_characters``, what a cut leaves of a
    divided UTF-8 character goes too.
    """

    def piece(text: bytes, start: int, end: int) -> bytes:
        if whole_characters:
            while start < end and text[start] & 0xC0 == 0x80:
                start += 1
            while start < end < len(text) and text[end] & 0xC0 == 0x80:
                end -= 1
        return text[start:end]

    @F.pandas_udf("struct<n_bytes long, n_removed long, n_spans long, kept binary>")
    def cut(data: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(data, spans):
            kept, at, runs = [], 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in found) if found is not None else []:
                if start > at or not runs:
                    kept.append(piece(text, at, start))
                    runs += 1
                at = max(at, end)
            kept = b"".join([*kept, piece(text, at, len(text))]) if runs else text
            rows.append((len(text), len(text) - len(kept), runs, kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    data = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    own = [c for c in docs.columns if c not in ("n_bytes", "n_removed", "n_spans", "kept")]
    texts = docs.select(F.struct(*own).alias("row"), data.alias("bytes"), F.unhex(F.md5(data)).alias("text_id"))
    spans = repeated_spans(texts, length).groupBy("text_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    # taken for nondeterministic, a text is cut once even where a filter and later columns both use the result
    once = cut.asNondeterministic()
    return texts.join(spans, "text_id", "left").select("row", once("bytes", "spans").alias("cut")).select("row.*", "cut.*")
