"""Operators on documents against brute force, on small made-up texts."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter
from pathlib import Path

import pytest
import xxhash
from pyspark.sql import functions as F

from orderlake.llm import licences, repeats
from orderlake.llm.language import identify_languages, train_language_model
from orderlake.llm.licences import NOTICES, find_licences
from orderlake.llm.quality import judge_quality, learn_rules, text_statistics
from orderlake.llm.repeats import cut_repeats
from orderlake.llm.simhash import near_duplicates

SPACE = " \t\n\r\x0b\x0c"
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: empty, blank, periodic, repeated, near copies and very long ones."""
    rnd = random.Random(5)
    words = ["é", "ab", "the", "Cat", "x", "lorem", "ipsum", "dolor\n", "#", "1"]
    base = [" ".join(rnd.choice(words) for _ in range(rnd.randint(0, 90))) for _ in range(40)]
    odd = [None, "", " ", "\n\t", "a" * 500, "ab" * 100, "ab" * 37, "one two", " one  two ", "123 456"]
    near = [base[i][:60] + base[j][20:] for i in range(12) for j in range(3)]
    return odd + base + [base[3]] * 3 + near + [" ".join(base) * 20]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i != 4 else None, t, None, "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def brute_fingerprint(text):
    words = [w for w in re.split(f"[{SPACE}]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs, texts):
    found = near_duplicates(docs).collect()
    prints = {i: brute_fingerprint(t) for i, t in enumerate(texts)}
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in prints:
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= 3:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    groups = {}
    for i in prints:
        if i != 4:  # the row without an id names no group
            groups[root(i)] = min(i, groups.get(root(i), i))
    assert len(found) == len(texts)
    for row in found:
        at = 4 if row["doc_id"] is None else row["doc_id"]
        assert int(row["fingerprint"], 16) == prints[at]
        assert row["component_id"] == groups.get(root(at))


def test_repeats_match_brute_force(docs, texts):
    length = 40
    data = [(t or "").encode() for t in texts]
    counts = Counter(b[i : i + length] for b in data for i in range(len(b) - length + 1))

    def expected(b):
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if counts[b[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = [r for r in bytes(gone).split(b"\0") if r]
        return len(b), sum(gone), len(runs), bytes(x for x, g in zip(b, gone) if not g)

    found = cut_repeats(docs.withColumn("kept", F.lit("clash")), length=length).collect()
    assert Counter((r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found) == Counter(map(expected, data))


def test_repeats_are_found_in_texts_whose_hash_ends_in_a_zero_byte(spark):
    shared = " ".join(f"word{i}" for i in range(50))
    texts = (f"made-up text {i} {shared}" for i in range(10_000))
    ends_in_zero = [t for t in texts if hashlib.md5(t.encode()).digest()[-1] == 0][:2]
    rows = [(i, t, None, "s") for i, t in enumerate(ends_in_zero)]
    found = cut_repeats(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert [bytes(r["kept"]).decode() for r in found] == [t.removesuffix(f" {shared}") for t in ends_in_zero]


def test_one_shard_of_windows_is_sorted_in_little_memory():
    rnd = random.Random(7)
    windows = [rnd.randbytes(300) for _ in range(repeats._SHARD // 300)]
    tracemalloc.start()
    repeats._repeated_starts(windows, 200)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20


def test_statistics_match_brute_force(docs, texts):
    def expected(text):
        text = text or ""
        words = [w for w in re.split(f"[{SPACE}]+", text) if w]
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        again = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if line.strip(SPACE)]
        return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = text_statistics(docs).select(*names).collect()
    assert Counter(map(tuple, found)) == Counter(map(expected, texts))


def test_quality_rules_single_out_marked_rows():
    rows = [({"a": i % 10, "b": i % 7}, i % 10 >= 8 and i % 7 >= 3) for i in range(700)]
    rules = learn_rules(rows, ["a", "b"])
    holds = lambda row: any(all(row[c] <= t if way == "<=" else row[c] >= t for c, way, t in r) for r in rules)
    assert sum(holds(row) == bad for row, bad in rows) >= 690


def test_quality_without_labels_uses_the_base(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for row in judge_quality(text_statistics(docs), labels).collect():
        failed = row["n_words"] < 20 or 100 * row["n_repeat_words"] > 30 * row["n_words"]
        assert (row["base_failed"], row["kept"]) == (failed, not failed)


def test_licences_are_found_inside_long_texts(spark):
    filler = " ".join(f"w{i}" for i in range(3000))
    rows = [(i, f"{filler}, {text.upper()}. {filler}", None, None) for i, text in enumerate(NOTICES.values())]
    rows += [(100, None, None, None), (101, "", None, None), (102, "Released under the sea License", None, None)]
    found = {(r["doc_id"], r["licence"]) for r in find_licences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == set(enumerate(NOTICES))


def test_licences_in_other_words(spark):
    notices = Path(licences.__file__).parent / "notices"
    full = {name: (notices / f"{name}.txt").read_text("utf-8") for name in ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0", "MIT", "MPL-2.0")}
    creative = (notices / "CC-4.0.txt").read_text("utf-8")
    header = """# This file is part of Sea. Sea is free software: you can redistribute it and/or modify
        # it under the terms of the GNU General Public License as published by
        # the Free Software Foundation, either version 3 of the License, or
        # (at your option) any later version."""
    cases = [
        *((f"Copyright 2020 A. Body\n{text}", {name}) for name, text in full.items()),
        (creative.replace("Creative Commons\nPublic", "Creative Commons Attribution-NonCommercial 4.0 International Public"), {"CC-BY-NC-4.0"}),
        (header, {"GPL-3.0"}),
        (header.replace("version 3", "version 2"), set()),
        (header.replace("GNU General", "GNU Affero General"), set()),
        ("Licensed under the MIT License", {"MIT"}),
        ("It is distributed under the terms of the 3-Clause BSD license.", {"BSD-3-Clause"}),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", {"CC-BY-SA-4.0"}),
        ("available under the GPLv3", {"GPL-3.0"}),
        ("Developed by MIT under the sea", set()),
        ("// SPDX-License-Identifier: MIT", {"MIT"}),
        ("/* SPDX-License-Identifier: (GPL-3.0-or-later WITH GCC-exception-3.1) OR ISC */", {"GPL-3.0", "ISC"}),
    ]
    found = find_licences(spark.createDataFrame([(i, text, None, None) for i, (text, _) in enumerate(cases)], SCHEMA)).collect()
    assert [{r["licence"] for r in found if r["doc_id"] == i} for i in range(len(cases))] == [wanted for _, wanted in cases]


def test_languages_of_unseen_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = identify_languages(docs.where(held_out), train_language_model(docs.where(~held_out)))
    right, least, most = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right > 0.97 and 0 <= least <= most <= 1


def test_language_of_odd_texts(spark, docs):
    known = spark.createDataFrame([(1, "the cat", "en", ""), (2, "le chat", "fr", ""), (3, None, "de", ""), (4, "x", None, "")], SCHEMA)
    model = train_language_model(known)
    odd = spark.createDataFrame([(1, None, "", ""), (2, "", "", ""), (3, "12 ½ !", "", ""), (4, "THE cats", "", "")], SCHEMA)
    assert [r["lang_pred"] for r in identify_languages(odd, model).orderBy("doc_id").collect()] == ["und", "und", "und", "en"]
    nothing = train_language_model(known.limit(0))
    assert {(r["lang_pred"], r["score"]) for r in identify_languages(odd, nothing).collect()} == {("und", 0.0)}


@pytest.mark.parametrize("operator", [near_duplicates, cut_repeats, text_statistics, find_licences])
def test_empty_tables(docs, operator):
    assert operator(docs.limit(0)).collect() == []


def test_kept_bytes_of_a_repeated_passage(spark):
    passage = hashlib.sha256(b"made up").hexdigest() * 4
    rows = [(1, f"first {passage} end", "", ""), (2, f"second! {passage} stop", "", "")]
    kept = [bytes(r["kept"]) for r in cut_repeats(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()]
    assert kept == [b"firstend", b"second!stop"]
