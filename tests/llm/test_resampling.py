"""Importance weights and the draw against plain Python."""

import re
from collections import Counter
from hashlib import sha256
from math import floor, log
from zlib import crc32

import pytest

from orderlake.llm.resampling import WORD, resample_to_target

DOCS = [None, "", "Cats and dogs", "dogs DOGS cats", "ÉCOLE école \x00 42", "the tax law", "tax law tax law", "a_b-c"]


def _features(text: str | None, longest: int) -> list[int]:
    words = re.findall(WORD, (text or "").encode().lower().decode())
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return [crc32(run.encode()) % 50 for run in runs]


@pytest.mark.parametrize("longest", [1, 3])
def test_weights_scores_and_ranks(spark, longest):
    aims = ["dogs and cats", None]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(DOCS)], "doc_id long, text string, row string")
    target = spark.createDataFrame([(t,) for t in aims], "text string")
    found = resample_to_target(docs, target, longest=longest, buckets=50, percent=50, least_words=2).collect()

    s = Counter(x for t in DOCS for x in _features(t, longest))
    t = Counter(x for a in aims for x in _features(a, longest))
    gain = [floor(1000 * log((t[i] + 1.0) * (s.total() + 50) / ((s[i] + 1.0) * (t.total() + 50)))) for i in range(50)]
    expected = {}
    for i, text in enumerate(DOCS):
        own = _features(text, longest)
        noise = floor(-1000 * log(-log((int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32)))
        weight = sum(gain[x] for x in own)
        expected[i] = [len(own), weight, weight + noise, None]
    enough = [i for i, text in enumerate(DOCS) if len(_features(text, 1)) >= 2]
    for place, i in enumerate(sorted(enough, key=lambda i: (-expected[i][2], i))[: len(enough) // 2]):
        expected[i][3] = place + 1
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in found} == expected
    assert {r["row"] for r in found} == {"kept"}


def test_repeated_rows_and_missing_ids_get_ranks_of_their_own(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a b"), (3, "a b")], "doc_id long, text string")
    found = resample_to_target(docs, docs.select("text"), percent=100, least_words=1).collect()
    assert sorted(r["rank"] for r in found) == [1, 2, 3, 4]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert resample_to_target(none, some).collect() == []
    once = floor(1000 * log(1 * 10_003 / (2 * 10_000)))  # every word of the one document is in a bucket of its own
    assert [r["weight"] for r in resample_to_target(some, none, least_words=1).collect()] == [3 * once]
