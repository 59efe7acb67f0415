"""Merging a store's small files, its id table, and replacing it whole."""

import pytest
from pyspark.sql import functions as F

from orderlake.schema import STORED_ORDER
from orderlake.sources import OrderStore, read_table
from orderlake.sources import store as store_module


@pytest.fixture()
def orders(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.001", "stored_orders")


def _rows(df):
    return sorted(map(repr, df.select(*STORED_ORDER.fieldNames()).collect()))


def _scattered(spark, orders, path, labels=4):
    """A store of a few batches with several small files each."""
    store = OrderStore(spark, path)
    spread = orders.withColumn("batch_id", F.concat(F.lit("stream-"), F.crc32(F.col("id").cast("binary")) % labels))
    for i in range(labels):
        store.write_batch(spread.where(F.col("batch_id") == f"stream-{i}").repartition(3), f"stream-{i}")
    return store, spread


def test_merging_changes_nothing_but_the_files(spark, orders, tmp_dir):
    store, spread = _scattered(spark, orders, f"{tmp_dir}/store")
    report = {r["batch_id"]: (r["files_before"], r["files_after"], r["orders"]) for r in store.compact().collect()}
    assert {(before, after) for before, after, _ in report.values()} == {(3, 1)}
    assert sum(n for _, _, n in report.values()) == orders.count()
    assert _rows(store.read()) == _rows(spread)
    assert len(store.read().inputFiles()) == 4
    assert store.compact().count() == 0 and _rows(store.read()) == _rows(spread)


def test_batches_written_after_a_merge_count(spark, orders, tmp_dir):
    store, spread = _scattered(spark, orders, f"{tmp_dir}/store")
    store.compact()
    one = spread.where("batch_id = 'stream-1'").limit(2).withColumn("status", F.lit("again"))
    more = orders.limit(1).withColumn("id", F.lit("new"))
    store.write_batch(one, "stream-1")
    store.write_batches(more.withColumn("batch_id", F.lit("stream-9")))
    expected = _rows(spread.where("batch_id <> 'stream-1'").unionByName(one).unionByName(more.withColumn("batch_id", F.lit("stream-9"))))
    assert _rows(store.read()) == expected
    assert {r["batch_id"] for r in store.compact().collect()} == {"stream-1", "stream-9"}
    assert _rows(store.read()) == expected
    store.write_batch(more, "stream-10")
    assert store.compact(again=True).count() == 6
    assert len(store.read().inputFiles()) == 6


def test_a_run_that_breaks_off_leaves_the_store_as_it_was(spark, orders, tmp_dir, monkeypatch):
    store, spread = _scattered(spark, orders, f"{tmp_dir}/store")

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(store_module, "write_text", fail)
        store.compact()
    assert _rows(store.read()) == _rows(spread)
    assert store.compact().count() == 4 and _rows(store.read()) == _rows(spread)


def test_a_batch_written_during_a_merge_is_not_lost(spark, orders, tmp_dir, monkeypatch):
    store, spread = _scattered(spark, orders, f"{tmp_dir}/store")
    late = orders.limit(3).withColumn("status", F.lit("late"))
    write = store_module._write_by_label

    def meanwhile(*args):
        rows = write(*args)
        store.write_batch(late, "stream-0")
        store.write_batch(late.withColumn("id", F.concat(F.lit("x"), "id")), "stream-7")
        return rows

    with monkeypatch.context() as patched:
        patched.setattr(store_module, "_write_by_label", meanwhile)
        store.compact()
    found = store.read()
    assert found.where("batch_id in ('stream-0', 'stream-7') and status = 'late'").count() == 6
    assert found.where("batch_id = 'stream-0'").count() == 3
    assert found.where("batch_id in ('stream-1', 'stream-2', 'stream-3')").count() == spread.where("batch_id <> 'stream-0'").count()


def test_lookups_read_only_matching_partitions_of_the_id_table(spark, orders, tmp_dir, monkeypatch):
    monkeypatch.setattr(store_module, "IDS_PER_PARTITION", 10)
    store, spread = _scattered(spark, orders, f"{tmp_dir}/store")
    store.compact()
    some = spread.select(F.lower("id").alias("id"), "batch_id").orderBy("id").limit(1)
    wanted = spark.createDataFrame([(some.first()["id"],), ("none",), (None,)], "id string")
    known = store.known_ids(wanted)
    assert known.collect() == some.collect()
    assert "PartitionFilters: [part" in known._jdf.queryExecution().executedPlan().toString()
    found = store.find(some)
    assert [r["id"].lower() for r in found.collect()] == [some.first()["id"]]
    assert "PartitionFilters: [isnotnull(batch_id" in found._jdf.queryExecution().executedPlan().toString()
    assert store.known_ids(wanted, F.col("batch_id") != some.first()["batch_id"]).count() == 0


def test_replacing_a_store(spark, orders, tmp_dir):
    store, _ = _scattered(spark, orders, f"{tmp_dir}/store")
    new = orders.limit(5).withColumn("batch_id", F.lit("stream-1"))
    for _ in range(2):
        assert store.replace(new) == 5
        assert _rows(store.read()) == _rows(new)
    store.write_batch(orders.limit(1), "stream-2")
    assert store.read().count() == 6
    assert store.known_ids(orders.select(F.lower("id").alias("id"))).count() == 6
