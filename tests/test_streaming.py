"""Streaming ingest and dedupe: files landing over time, stop and restart."""

import re

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlake.plans import jobs
from orderlake.sources import OrderStore, read_table
from orderlake.streaming import ingest_stream


def _land(spark, data_dir, landing):
    """Split the odd request table into three landing files by arrival time,
    with copies of some requests redelivered in a later file."""
    reqs = read_table(spark, f"{data_dir}/odd", "order_requests")
    ordered = reqs.withColumn("_r", F.percent_rank().over(Window.orderBy("received_at", "request_id")))
    parts = [
        ordered.where(F.col("_r") < 0.4),
        ordered.where((F.col("_r") >= 0.4) & (F.col("_r") < 0.7)),
        ordered.where(F.col("_r") >= 0.7).unionByName(ordered.where(F.col("_r") < 0.1)),
    ]
    paths = []
    for i, part in enumerate(parts):
        path = f"{landing}/part{i}"
        part.drop("_r").coalesce(1).write.parquet(path)
        paths.append(path)
    return reqs, paths


def _move(spark, src, dst):
    """Make a staged file visible in the landing folder (a new file lands)."""
    spark.read.parquet(src).coalesce(1).write.parquet(dst)


def test_stream_matches_batch_across_restart(spark, data_dir, tmp_dir):
    reqs, staged = _land(spark, data_dir, f"{tmp_dir}/staged")
    landing = f"{tmp_dir}/landing"
    _move(spark, staged[0], f"{landing}/f0")
    _move(spark, staged[1], f"{landing}/f1")
    seed = read_table(spark, f"{data_dir}/odd", "stored_orders")
    store = OrderStore(spark, f"{tmp_dir}/store", seed=seed)
    kwargs = dict(out_dir=f"{tmp_dir}/out", checkpoint=f"{tmp_dir}/ckpt", max_files_per_trigger=1)
    q, outputs = ingest_stream.start_ingest_stream(spark, landing + "/*", store, **kwargs)
    q.awaitTermination()
    first_pass = outputs.accepted().count()
    _move(spark, staged[2], f"{landing}/f2")
    q, outputs = ingest_stream.start_ingest_stream(spark, landing + "/*", store, **kwargs)
    q.awaitTermination()
    streamed = {r["request_id"]: r for r in outputs.accepted().collect()}
    assert len(streamed) >= first_pass

    batch_store = OrderStore(spark, f"{tmp_dir}/batch_store", seed=seed)
    batch = jobs.ingest_requests(spark, reqs, batch_store, f"{tmp_dir}/batch", "batch-2026-12-31")
    expected = {r["request_id"]: r for r in batch.accepted.collect()}
    assert set(streamed) == set(expected)
    for rid, row in expected.items():
        got = streamed[rid]
        for c in ("id", "customer_name", "order_products", "total_price", "status"):
            assert got[c] == row[c], (rid, c)

    rejected = {r["request_id"]: r["reject_reason"] for r in outputs.rejects().collect()}
    want_rejected = {r["request_id"]: r["reject_reason"] for r in batch.rejects.collect()}
    assert rejected == want_rejected

    labels = [
        r["batch_id"]
        for r in store.read().select("batch_id").distinct().collect()
        if re.match(r"^stream-\d{4}-\d{2}-\d{2}-ingest-\d{8}$", r["batch_id"])
    ]
    assert len(labels) == 3

    monitor = {r["source_file"]: (r["received"], r["accepted"], r["rejected"]) for r in outputs.monitor().collect()}
    outcomes = batch.outcomes.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("received"), F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("accepted")
    )
    want = {r["source_file"]: (r["received"], r["accepted"], r["received"] - r["accepted"]) for r in outcomes.collect()}
    assert monitor == want


def test_dedupe_stream_across_restart(spark, data_dir, tmp_dir):
    reqs, staged = _land(spark, data_dir, f"{tmp_dir}/staged")
    landing = f"{tmp_dir}/landing"
    kwargs = dict(out_dir=f"{tmp_dir}/out", checkpoint=f"{tmp_dir}/ckpt")
    _move(spark, staged[0], f"{landing}/f0")
    ingest_stream.start_dedupe_stream(spark, landing + "/*", max_files_per_trigger=1, **kwargs).awaitTermination()
    _move(spark, staged[1], f"{landing}/f1")
    _move(spark, staged[2], f"{landing}/f2")
    ingest_stream.start_dedupe_stream(spark, landing + "/*", max_files_per_trigger=1, **kwargs).awaitTermination()
    out = spark.read.parquet(f"{tmp_dir}/out")
    ids = [r["request_id"] for r in out.select("request_id").collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r["request_id"] for r in reqs.select("request_id").collect()}
