"""The nested store and the jobs that write to it."""

import re

from pyspark.sql import functions as F

from orderlake.operators import nesting, quality
from orderlake.plans import catalog, jobs
from orderlake.schema import STORED_ORDER
from orderlake.sources import OrderStore, read_table
from tests.compare import duck_rows


def _request(body, rid=1, received="2026-01-05 10:00:00"):
    return (rid, received, "web", "landing/2026-01-05/orders-1000.jsonl", body)


def _requests_df(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, received_at string, channel string, source_file string, body string").withColumn(
        "received_at", F.col("received_at").cast("timestamp")
    )


# An order made up for these tests: PascalCase, all eight fields, one line without a product.
SAMPLE_ORDER = """{
  "Id": "5a7e4410-92cd-4be6-8d05-c2f1907be364", "Status": "Pending", "OrderDate": "2026-01-05T10:00:00",
  "CustomerName": "Ines Halvorsen", "CustomerAddress": "Harbour Lane 8, rear door", "CustomerPhoneNumber": "+47 000 00 017",
  "OrderProducts": [
    {"Id": "e19b7c02-6f38-4d21-a5c4-70d2be8391fa", "Price": 18.40, "Quantity": 2,
     "Product": {"Id": "47c8d5e3-0b9a-4f62-b713-95ea2c60d81f", "Name": "Leek soup", "Price": 9.20}},
    {"Id": "2d60fa95-c843-4e17-9b2e-d3517c08a6be", "Price": 3.75, "Quantity": 1,
     "Product": {"Id": "c05e2b9f-71d4-4a38-86fc-1be94d7a3052", "Name": "Rye bread", "Price": 3.75}},
    {"Id": "93f4172e-a5bd-4c80-b6d9-08e7c25b41fd", "Price": -2.00, "Quantity": 1, "Product": null}
  ],
  "TotalPrice": 20.15
}"""


def _validation_rows(store):
    orders = store.read()
    return quality.validate_lines(
        nesting.flatten_lines(orders), nesting.flatten_headers(orders), nesting.distinct_products(orders)
    ).count()


def test_post_then_list_and_validate(spark, tmp_dir):
    store = OrderStore(spark, f"{tmp_dir}/store")
    result = jobs.ingest_requests(spark, _requests_df(spark, [_request(SAMPLE_ORDER)]), store, f"{tmp_dir}/run", "batch-2026-01-05")
    assert result.rows_written == 1
    listed = store.read(include_batch=False).collect()
    assert len(listed) == 1
    assert listed[0]["customer_name"] == "Ines Halvorsen" and str(listed[0]["total_price"]) == "20.15"
    assert _validation_rows(store) == 0


def test_empty_store_lists_nothing(spark, tmp_dir):
    store = OrderStore(spark, f"{tmp_dir}/missing")
    df = store.read(include_batch=False)
    assert df.count() == 0
    assert [f.name for f in df.schema.fields] == [f.name for f in STORED_ORDER.fields][:-1]
    assert _validation_rows(store) == 0


def test_rerun_replaces_own_batch(spark, data_dir, tmp_dir):
    base = f"{data_dir}/odd"
    store = OrderStore(spark, f"{tmp_dir}/store", seed=read_table(spark, base, "stored_orders"))
    reqs = read_table(spark, base, "order_requests")
    first = jobs.ingest_requests(spark, reqs, store, f"{tmp_dir}/run1", "batch-2026-02-01")
    before = store.read().count()
    second = jobs.ingest_requests(spark, reqs, store, f"{tmp_dir}/run2", "batch-2026-02-01")
    assert store.read().count() == before
    assert first.rows_written == second.rows_written > 0
    ids1 = {r["id"] for r in first.accepted.collect()}
    ids2 = {r["id"] for r in second.accepted.collect()}
    assert ids1 == ids2
    # A second batch of the same requests finds every supplied id taken.
    third = jobs.ingest_requests(spark, reqs, store, f"{tmp_dir}/run3", "batch-2026-02-02")
    supplied = third.outcomes.where("reject_reason is null").count()
    assert supplied < first.rows_written


def test_write_receipt_without_acceptable_requests(spark, tmp_dir):
    # Made-up broken bodies only.
    reqs = _requests_df(spark, [_request("{", 1), _request("[]", 2), _request('{"orderProducts":null}', 3)])
    store = OrderStore(spark, f"{tmp_dir}/store")
    result = jobs.ingest_requests(spark, reqs, store, f"{tmp_dir}/run", "batch-2026-01-05")
    receipt = jobs.write_receipt(spark, result.rows_written).collect()[0]
    assert (receipt["rows_affected"], receipt["confirmed"]) == (0, False)
    assert result.rejects.count() == 3


def test_write_receipt_counts_written_rows(spark, data_dir):
    base = f"{data_dir}/odd"
    receipt = catalog.write_receipt(spark, base).collect()[0]
    assert receipt["rows_affected"] == catalog.ingest_order_requests(spark, base).count()
    assert receipt["confirmed"]


def test_ingest_reject_summary(spark, data_dir):
    base = f"{data_dir}/odd"
    summary = catalog.ingest_reject_summary(spark, base).collect()
    accepted = catalog.ingest_order_requests(spark, base).count()
    rejects = catalog.quarantine_rejects(spark, base).groupBy("reject_reason").count().collect()
    total = read_table(spark, base, "order_requests").select("request_id").distinct().count()
    assert sum(r["requests"] for r in summary) == total
    assert sum(r["requests"] for r in summary if r["outcome"] == "accepted") == accepted
    for r in rejects:
        assert sum(s["requests"] for s in summary if s["outcome"] == r["reject_reason"]) == r["count"]


def test_migrate_flat_to_store(spark, data_dir, tmp_dir):
    base = f"{data_dir}/odd"
    args = [read_table(spark, base, t) for t in ("order_headers", "order_lines", "menu_products")]
    store = OrderStore(spark, f"{tmp_dir}/store", seed=read_table(spark, base, "stored_orders"))
    first = jobs.migrate_flat_to_store(spark, *args, store)
    n = first.written.count()
    again = jobs.migrate_flat_to_store(spark, *args, store)
    assert again.written.count() == n == first.rows_written
    assert store.read().count() == n + read_table(spark, base, "stored_orders").count()
    _, unknown = duck_rows(base, "SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines) l "
                           "WHERE NOT EXISTS (SELECT 1 FROM order_headers h WHERE lower(h.id) = lower(l.order_id))")
    assert first.lines_dropped == list(unknown)[0][0]
    labels = {r["batch_id"] for r in again.written.select("batch_id").distinct().collect()}
    assert all(re.match(r"^load-\d{4}-\d{2}-\d{2}-\d{2}$", b) for b in labels)


def test_insert_orders(spark, data_dir, tmp_dir):
    base = f"{data_dir}/odd"
    decoded = catalog.decode_order_objects(spark, base).where("found and procedure_name = 'dbo.insert_order'").collect()
    stored = {r["id"].lower() for r in read_table(spark, base, "stored_orders").select("id").collect()}
    seen, want = set(), set()
    for r in sorted(decoded, key=lambda r: r["result_id"]):
        key = None if r["id"] is None else r["id"].lower()
        if key is not None and (key in stored or key in seen):
            continue
        if key is not None:
            seen.add(key)
        want.add(r["result_id"])
    got = catalog.insert_orders(spark, base)
    assert {r["result_id"] for r in got.collect()} == want


def test_export_flat_tables(spark, data_dir):
    base = f"{data_dir}/odd"
    counts = {r["table_name"]: r["row_count"] for r in catalog.export_flat_tables(spark, base).collect()}
    assert counts == {
        "headers": catalog.flatten_headers(spark, base).count(),
        "lines": catalog.flatten_lines(spark, base).count(),
        "products": catalog.distinct_products(spark, base).count(),
    }


def test_insert_orders_reports_refused_ids(spark, data_dir, tmp_dir):
    base = f"{data_dir}/odd"
    store = OrderStore(spark, f"{tmp_dir}/store", seed=read_table(spark, base, "stored_orders"))
    result = jobs.insert_orders(spark, read_table(spark, base, "result_fragments"), store, f"{tmp_dir}/run", "batch-2026-04-01")
    decoded = {
        r["result_id"]
        for r in catalog.decode_order_objects(spark, base).where("found and procedure_name = 'dbo.insert_order'").collect()
    }
    stored = {r["result_id"] for r in result.stored.collect()}
    refused = {r["result_id"]: r["reason"] for r in result.refused.collect()}
    assert stored | set(refused) == decoded and not stored & set(refused)
    assert set(refused.values()) <= {"already_stored", "repeated_id"}
    assert result.rows_written == len(stored)
