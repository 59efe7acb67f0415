"""Removal of long runs of words that occur more than once in a corpus.

Every text is cut into blocks of words, one after the other, about half as long
as the runs looked for, so that each such run holds exactly one whole block of
its own text. Where the run is repeated, the block is repeated too, at any place
of the other text. So the blocks are the index, and the block-sized run at every
word of every text is looked up in it. A block that is found elsewhere is
extended: the runs around it are compared in full length, and those that occur
elsewhere add up to the longest exact repeats.

Neither the texts of a group of copies nor pairs of them ever meet: hashes are
dealt out to buckets, and each task sends a hash once, however often it has it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.hashing import run_hashes, word_hashes
from orderlake.sources.staging import stage

_WORDS = 1 << 21  # words whose hashes a task compares before it sends them
_KEY = 16  # bytes of a document's key
_PACKET = "bucket int, lot long, asking binary, at binary, once binary, twice binary, keys binary, ends binary"

#: Hashes of a text's runs, which of them want an answer, and their places in ascending order.
Runs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _pack(keys: list[bytes], runs: list[Runs], buckets: int, kind: np.dtype) -> pd.DataFrame:
    """One lot of texts as packets of hashes by bucket, and one row of what is known already.

    A place counts from the first word of the lot's first text. A hash that the
    lot holds twice needs no answer; it is sent on as found twice.
    """
    spans = [int(places[-1]) + 1 for _, _, places in runs]
    starts = np.cumsum([0, *spans[:-1]])
    hashes, asking = (np.concatenate([r[i] for r in runs]) for i in (0, 1))
    places = np.concatenate([r[2] + start for r, start in zip(runs, starts)]).astype(np.uint32)
    order = np.argsort(hashes, kind="stable")
    hashes, asking, places = hashes[order], asking[order], places[order]
    first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
    times = np.diff(np.append(first, len(hashes)))
    again = np.repeat(times > 1, times)
    known = places[again & asking]
    hashes, asks, places = hashes[first], asking[first], places[first]
    # the upper bits choose the bucket, so the hashes of a bucket stand together
    to = (hashes >> np.uint64(40)).astype(np.int64) * buckets >> 24
    bounds = np.searchsorted(to, np.arange(buckets + 1))
    lot = xxhash.xxh3_64_intdigest(b"".join(keys)) >> 1
    rows = []
    for bucket in np.flatnonzero(np.diff(bounds)).tolist():
        part = slice(bounds[bucket], bounds[bucket + 1])
        own, single, ask = hashes[part].astype(kind), times[part] == 1, asks[part]
        rows.append((bucket, lot, own[single & ask].tobytes(), places[part][single & ask].tobytes(), own[single & ~ask].tobytes(), own[~single].tobytes(), None, None))
    ends = np.cumsum(spans, dtype=np.uint32)
    rows.append((lot % buckets, lot, b"", known.tobytes(), b"", b"", b"".join(keys), ends.tobytes()))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in _PACKET.split(", ")])


def _find_elsewhere(texts: DataFrame, runs_of: Callable[..., Runs], kind: type) -> DataFrame:
    """Places (``at``, unsigned 32-bit) of the asking runs whose hash another run has too, by text ``key``.

    ``runs_of`` takes a row of ``texts`` behind its ``key``. ``kind`` is how much of a hash is compared.
    """
    buckets = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, runs, size = [], [], 0
        for batch in batches:
            for key, *row in batch.itertuples(index=False, name=None):
                found = runs_of(*row)
                if len(found[0]):
                    keys.append(key)
                    runs.append(found)
                    size += int(found[2][-1]) + 1
                if size >= _WORDS:
                    yield _pack(keys, runs, buckets, kind)
                    keys, runs, size = [], [], 0
        if keys:
            yield _pack(keys, runs, buckets, kind)

    def answer(packets: pd.DataFrame) -> pd.DataFrame:
        asking, once, twice = ([np.frombuffer(x, dtype=kind) for x in packets[c]] for c in ("asking", "once", "twice"))
        every = np.sort(np.concatenate([*asking, *once, *twice, *twice]))
        found = []
        for hashes, at, keys in zip(asking, packets["at"], packets["keys"]):
            if keys is None:
                shared = np.searchsorted(every, hashes, "right") - np.searchsorted(every, hashes, "left") > 1
                at = np.frombuffer(at, dtype=np.uint32)[shared].tobytes()
            found.append(at)
        return packets.assign(at=found)[["lot", "at", "keys", "ends"]]

    def by_text(answers: pd.DataFrame) -> pd.DataFrame:
        texts_of = answers[answers["keys"].notna()].iloc[0]
        keys, ends = texts_of["keys"], np.frombuffer(texts_of["ends"], dtype=np.uint32)
        at = np.sort(np.frombuffer(b"".join(answers["at"]), dtype=np.uint32))
        bounds = np.searchsorted(at, np.append(0, ends))
        starts = np.append(0, ends[:-1]).astype(np.uint32)
        rows = [
            (keys[_KEY * i : _KEY * (i + 1)], (at[bounds[i] : bounds[i + 1]] - starts[i]).tobytes())
            for i in np.flatnonzero(np.diff(bounds)).tolist()
        ]
        return pd.DataFrame(rows, columns=["key", "at"])

    answers = texts.mapInPandas(send, _PACKET).groupBy("bucket").applyInPandas(answer, "lot long, at binary, keys binary, ends binary")
    found = answers.groupBy("lot").applyInPandas(by_text, "key binary, at binary")
    return stage(found.groupBy("key").agg(F.any_value("at").alias("at")), "found")  # equal rows have equal answers


def repeated_runs(texts: DataFrame, length: int) -> DataFrame:
    """First words (``at``) of the runs of ``length`` words that also start elsewhere, by text.

    ``texts`` has ``data`` and a ``key`` of 16 bytes.
    """
    block = (length + 1) // 2

    def blocks(data: bytes) -> Runs:
        words = word_hashes(data)
        hashes = run_hashes(words, block) if len(words) >= length else words[:0]
        places = np.arange(len(hashes))
        return hashes, places % block == 0, places

    def around_blocks(data: bytes, at: bytes) -> Runs:
        hashes = run_hashes(word_hashes(data), length)
        hit = np.zeros(len(hashes) // block + 2, dtype=bool)
        hit[np.frombuffer(at, dtype=np.uint32) // block] = True
        places = np.flatnonzero(hit[(np.arange(len(hashes)) + block - 1) // block])
        return hashes[places], np.ones(len(places), dtype=bool), places

    found = _find_elsewhere(texts.select("key", "data"), blocks, np.uint32)
    return _find_elsewhere(texts.join(found, "key").select("key", "data", "at"), around_blocks, np.uint64)


def cut_repeated_words(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 35) -> DataFrame:
    """Cut runs of ``length`` words that also start elsewhere out of every row's text.

    Words are what ASCII white space parts. What repeats is judged on the input,
    overlaps and the same text included; rows with equal texts repeat each other.
    Adds ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by
    one space; columns of these names are replaced, all others stay. A null text
    has no words, and one of fewer than ``length`` words keeps them all. An empty
    table gives no rows.

    ``docs`` is read twice and should be a stored table: a task that runs again must
    get the same rows in the same order. Runs are told apart by hashes of 64 bits.
    """

    @F.pandas_udf("struct<n_words long, n_removed long, kept string>")
    def cut(data: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        rows = []
        for text, at in zip(data, repeated):
            words = text.split()
            if at is None:
                rows.append((len(words), 0, b" ".join(words).decode()))
                continue
            starts = np.frombuffer(at, dtype=np.uint32).astype(np.int64)
            edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + length, minlength=len(words) + 1)
            left = np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()
            rows.append((len(words), len(words) - len(left), b" ".join([words[i] for i in left]).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    own = [c for c in docs.columns if c not in ("n_words", "n_removed", "kept")]
    data = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    key = F.unhex(F.md5(F.concat(F.coalesce(F.col(doc_id).cast("string"), F.lit("")), F.lit(":"), F.coalesce(text, F.lit("")))))
    keyed = docs.select(F.struct(*own).alias("row"), key.alias("key"), data.alias("data"))
    done = keyed.join(repeated_runs(keyed, length), "key", "left").select("row", cut("data", "at").alias("cut"))
    return done.select("row.*", "cut.*")
