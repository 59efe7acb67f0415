"""The hash tree against one that is built level by level in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from orderlake.llm.manifest import build_manifest, fold, record_hash


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _root(nodes: list[str], fan_out: int) -> str:
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i : i + fan_out]) for i in range(0, len(nodes), fan_out)]
    return nodes[0]


@pytest.mark.parametrize("fan_out", [2, 3])
def test_roots_and_proofs_of_uneven_groups(spark, fan_out):
    # the largest group fills more than one block of either tree
    sizes = {None: 1, "": 2, "a": 3, "b": 4, "é": 10, "Z": 1600}
    ids = {g: [(-1) ** i * i * (7 if g == "Z" else 10**15) + i for i in range(n)] for g, n in sizes.items()}
    rows = [(i, g, f"text {i}") for g, own in ids.items() for i in own]
    records = spark.createDataFrame(rows, "doc_id long, source string, row string").repartition(3)
    found = build_manifest(records.withColumn("leaf", record_hash("doc_id", "row")), fan_out=fan_out)
    found = found.withColumn("folded", fold(F.col("leaf"), F.col("proof"))).collect()

    leaf = {i: _hash(*(f"{len(str(v).encode())}:{v}" for v in (i, text))) for i, _, text in rows}
    groups = sorted(ids, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: _root([leaf[i] for i in sorted(ids[g])], fan_out) for g in groups}
    root = _root([subroots[g] for g in groups], fan_out)
    assert len(found) == len(rows)
    for r in found:
        assert (r["leaf"], r["subroot"]) == (leaf[r["doc_id"]], subroots[r["source"]])
        assert r["root"] == r["folded"] == root
        assert r["row"] == f"text {r['doc_id']}"


def test_nulls_have_hashes_of_their_own(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "-")], "doc_id long, text string")
    found = {r["doc_id"]: r["h"] for r in rows.select("doc_id", record_hash("text").alias("h")).collect()}
    assert found == {1: _hash("-"), 2: _hash("0:"), 3: _hash("1:-")}


def test_records_without_ids_and_repeated_ids_are_all_proven(spark):
    rows = [(None, "a", "x"), (None, "a", "y"), (5, "a", "x"), (5, "a", "x"), (5, "a", "y"), (9, "a", "x"), (None, None, None)]
    records = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = build_manifest(records.withColumn("leaf", record_hash("doc_id", "source", "text")))
    found = found.withColumn("folded", fold(F.col("leaf"), F.col("proof"))).collect()
    assert len(found) == len(rows) and len({r["root"] for r in found}) == 1
    assert all(r["folded"] == r["root"] for r in found)

    def leaf(i, text):
        return next(r["leaf"] for r in found if (r["doc_id"], r["source"], r["text"]) == (i, "a", text))

    unnamed = sorted([leaf(None, "x"), leaf(None, "y")])
    first, second = sorted([leaf(5, "x"), leaf(5, "y")])
    expected = _root([*unnamed, first, leaf(9, "x"), second], 3)
    assert {r["subroot"] for r in found if r["source"] == "a"} == {expected}


def test_a_changed_record_no_longer_leads_to_the_root(spark):
    records = spark.range(40).selectExpr("id as doc_id", "'s' as source", "sha2(cast(id as string), 256) as leaf")
    broken = fold(F.when(F.col("doc_id") == 7, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf")), F.col("proof"))
    found = build_manifest(records).select("doc_id", (broken == F.col("root")).alias("ok")).collect()
    assert {r["doc_id"] for r in found if not r["ok"]} == {7}


def test_an_empty_table_has_no_tree(spark):
    assert build_manifest(spark.createDataFrame([], "doc_id long, source string, leaf string")).collect() == []
