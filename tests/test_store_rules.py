"""What counts as stored, where requests are streamed from, and which values bind."""

import datetime as dt
import json
import shutil

import pytest
from pyspark.sql import functions as F

from orderlake.operators.ingest import classify_requests
from orderlake.plans import catalog, jobs
from orderlake.sources.store import OrderStore
from orderlake.sources.tables import read_table


@pytest.fixture(scope="module")
def base(data_dir):
    return f"{data_dir}/sf0.001"


def test_requests_ingested_before_are_refused_under_another_label(spark, base, tmp_dir):
    store = OrderStore(spark, f"{tmp_dir}/store")
    requests = read_table(spark, base, "order_requests")
    first = jobs.ingest_requests(spark, requests, store, f"{tmp_dir}/a", "batch-a")
    again = jobs.ingest_requests(spark, requests, store, f"{tmp_dir}/b", "batch-b")
    assert first.rows_written > 0 and again.rows_written == 0
    assert store.read().count() == store.read().select("id").distinct().count()


def test_orders_in_the_seed_are_not_migrated_again(spark, base, tmp_dir):
    tables = [read_table(spark, base, t) for t in ("order_headers", "order_lines", "menu_products")]
    whole = jobs.migrate_flat_to_store(spark, *tables, OrderStore(spark, f"{tmp_dir}/one"))
    seed = whole.written.limit(5)
    store = OrderStore(spark, f"{tmp_dir}/two", seed=seed)
    for _ in range(2):  # a rerun replaces what it wrote
        assert jobs.migrate_flat_to_store(spark, *tables, store).rows_written == whole.rows_written - 5
    assert store.read().count() == whole.rows_written


def test_a_folder_of_request_files_is_streamed_whole(spark, base, tmp_dir):
    read_table(spark, base, "order_requests").repartition(3).write.parquet(f"{tmp_dir}/order_requests.parquet")
    shutil.copy(f"{base}/stored_orders.parquet", tmp_dir)
    ids = lambda df: {r[0] for r in df.select("request_id").collect()}
    assert ids(catalog.stream_dedupe_requests(spark, tmp_dir)) == ids(read_table(spark, base, "order_requests"))
    assert catalog.stream_ingest_orders(spark, tmp_dir).count() == catalog.ingest_order_requests(spark, tmp_dir).count()


def test_a_missing_store_lists_no_orders(spark, tmp_dir):
    listed = catalog.list_orders(spark, tmp_dir)
    assert listed.count() == 0 and "order_products" in listed.columns


@pytest.mark.parametrize(
    "field, value, expected",
    [
        ("totalPrice", "1.00000000001", None),
        ("totalPrice", "1.500", "1.50"),
        ("id", "0a0b0c0d-0000-4000-8000-00000000000f\n", None),
        ("orderDate", "2026", None),
        ("orderDate", "2026-03-14T18:19:14 Europe/Paris", None),
        ("orderDate", "2026-03-14T18:19:14+02", dt.datetime(2026, 3, 14, 16, 19, 14)),
        ("orderDate", "2026-03-14T18:19:14-0130", dt.datetime(2026, 3, 14, 19, 49, 14)),
    ],
)
def test_request_values(spark, field, value, expected):
    # a made-up request
    body = json.dumps({"customerName": "n", "orderProducts": [], field: value})
    row = classify_requests(spark.createDataFrame([(body,)], "body string")).first()
    name = {"totalPrice": "total_price", "orderDate": "order_date"}.get(field, field)
    assert row["reject_reason"] == ("bad_value" if expected is None else None)
    if expected is not None:
        assert str(row[name]) == str(expected)


def test_exported_times_do_not_depend_on_the_session_s_zone(spark, base):
    orders = read_table(spark, base, "stored_orders").limit(1)
    skipped = orders.withColumn("order_date", F.lit("2026-03-08 02:30:00").cast("timestamp_ntz"))
    from orderlake.operators.documents import export_json

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert "2026-03-08T02:30:00.000000" in export_json(skipped).first()["json_text"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
