"""Repeated runs of words against a brute-force count of all runs."""

import random
from collections import Counter

import numpy as np
import pytest

from orderlake.llm.hashing import run_hashes, word_hashes
from orderlake.llm.word_repeats import cut_repeated_words


def _expected(texts: list, length: int) -> list[tuple]:
    words = [(t or "").encode().split() for t in texts]
    runs = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    found = []
    for w in words:
        gone = set()
        for i in range(len(w) - length + 1):
            if runs[tuple(w[i : i + length])] > 1:
                gone.update(range(i, i + length))
        found.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return found


@pytest.mark.parametrize("length", [1, 6, 7, 35])
def test_cuts_match_a_count_of_all_runs(spark, length):
    rng = random.Random(length)
    common = [" ".join(rng.choices("abcdefgh", k=60)) for _ in range(4)]
    texts = [None, "", " \n\t ", "a " * 90, "b c b c", "one"]
    for _ in range(60):
        parts = [" ".join(str(rng.random()) for _ in range(rng.randint(0, 30))), rng.choice(common)[rng.randint(0, 50) :]]
        rng.shuffle(parts)
        texts.append(rng.choice([" ", "\n", "\x0b\x0c"]).join(parts))
    texts += texts[-3:]
    rows = [(i, text, i, "x", b"y") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, at long, key string, data binary").repartition(5)
    found = {r["doc_id"]: r for r in cut_repeated_words(docs, length=length).collect()}
    for i, expected in enumerate(_expected(texts, length)):
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept"]) == expected
        assert (found[i]["at"], found[i]["key"], bytes(found[i]["data"])) == (i, "x", b"y")


def test_equal_rows_repeat_each_other(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(None, text), (None, text), (1, "a b")], "doc_id long, text string")
    assert sorted(r["n_removed"] for r in cut_repeated_words(docs).collect()) == [0, 50, 50]


def test_an_empty_table_gives_no_rows(spark):
    assert cut_repeated_words(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_hashes_depend_on_words_alone():
    long = b"word " * 300_000 + b"x" * 2_000_000 + b" end"
    hashes = word_hashes(long)
    assert len(hashes) == 300_002 and len(set(hashes.tolist())) == 3
    assert hashes[-1] == word_hashes(b"\n end\t")[0]
    runs = run_hashes(word_hashes(b"a b c a b c b a"), 3)
    assert runs[0] == runs[3] and len(np.unique(runs)) == 5
