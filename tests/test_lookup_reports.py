"""Lookups, approximate reports, saved queries and plan shape."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.functions.ids import canonical_guid
from orderlake.operators import lookup, reports
from orderlake.plans import catalog
from orderlake.plans.saved_queries import SAVED_QUERIES, query_parameters, run_query
from orderlake.sources import read_table
from tests.compare import duck_rows


def test_get_order_by_id_any_case(spark, data_dir):
    base = f"{data_dir}/odd"
    stored = read_table(spark, base, "stored_orders")
    some = stored.select("id").first()["id"]
    for typed in (some, some.upper(), f"  {some.upper()} \t"):
        rows = catalog.get_order_by_id(spark, base, typed).collect()
        assert [r["id"] for r in rows] == [some]
    assert catalog.get_order_by_id(spark, base, "0a0a0a0a-1111-4222-8333-0b0b0b0b0b0b").count() == 0  # made up
    assert catalog.get_order_by_id(spark, base).count() == 1


@pytest.mark.parametrize("bad", ["x", "", "1234", "{0a0a0a0a-1111-4222-8333-0b0b0b0b0b0b}", "0a0a0a0a1111422283330b0b0b0b0b0b", None])
def test_get_order_by_id_rejects_malformed(spark, bad):
    empty = spark.createDataFrame([], "id string")
    with pytest.raises(ValueError):
        lookup.get_order_by_id(empty, bad)


def test_get_order_by_id_pushes_filter(spark, data_dir):
    df = catalog.get_order_by_id(spark, f"{data_dir}/odd", "0A0A0A0A-1111-4222-8333-0B0B0B0B0B0B")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(id" in plan and "LessThanOrEqual(id" in plan


def test_approx_distinct_phones_within_tolerance(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    got = {r["order_month"]: (r["orders"], r["phones"]) for r in catalog.approx_distinct_phones_monthly(spark, base).collect()}
    _, exact = duck_rows(
        base,
        "SELECT date_trunc('month', order_date)::DATE, count(*), count(DISTINCT customer_phone_number) "
        "FROM order_headers GROUP BY 1",
    )
    want = {k[0][1]: (k[1], k[2]) for k in exact}
    assert {m.isoformat() for m in got} == set(want)
    for month, (orders, phones) in got.items():
        w_orders, w_phones = want[month.isoformat()]
        assert orders == w_orders
        assert abs(phones - w_phones) <= 0.05 * w_phones


def test_approx_quantiles_rank_error(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    totals = {}
    for r in read_table(spark, base, "stored_orders").select("order_date", "total_price").collect():
        totals.setdefault(dt.date(r["order_date"].year, r["order_date"].month, 1), []).append(r["total_price"])
    for r in catalog.approx_order_total_quantiles(spark, base).collect():
        values = totals[r["order_month"]]
        n = len(values)
        assert r["orders"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            at_or_below = sum(1 for x in values if x <= v)
            assert abs(at_or_below - q * n) <= 0.01 * n + 1


def test_saved_queries_bind_parameters(spark, data_dir):
    base = f"{data_dir}/odd"
    tables = {t: read_table(spark, base, t) for t in ("stored_orders", "order_headers", "order_lines", "menu_products")}
    some = tables["stored_orders"].select("id").first()["id"]
    one = run_query(spark, "get_order_by_id", tables, {"order_id": f" {some.upper()} "}).collect()
    assert [r["id"] for r in one] == [some]
    lines = run_query(spark, "get_order_lines", tables, {"order_id": some}).collect()
    assert [r["line_no"] for r in lines] == list(range(len(lines)))
    # A quote in a parameter is data, never SQL.
    assert run_query(spark, "get_order_by_id", tables, {"order_id": "x' OR '1'='1"}).count() == 0
    all_days = run_query(spark, "revenue_by_day", tables).count()
    assert all_days == catalog.daily_order_summary(spark, base).count()
    with pytest.raises(ValueError):
        run_query(spark, "get_orders", tables, {"nope": 1})
    invalid = run_query(spark, "validate_order_products", tables).count()
    assert invalid == catalog.validate_lines(spark, base).count()
    assert query_parameters("get_order_by_id") == ["order_id"]
    assert set(SAVED_QUERIES) >= {"get_orders", "get_order_by_id", "validate_order_products"}


@pytest.mark.parametrize("name", ["nest_orders", "order_summary", "validate_lines", "product_daily_sales", "parse_order_requests", "get_orders_by_ids"])
def test_plans_stay_in_the_jvm(spark, data_dir, name):
    df = getattr(catalog, name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_catalog_is_broadcast_for_nesting(spark, data_dir):
    df = catalog.nest_orders(spark, f"{data_dir}/sf0.01")
    df._jdf.queryExecution().executedPlan()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    df = catalog.order_total_nested(spark, f"{data_dir}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "customer_address" not in plan


def test_lookup_in_a_written_store(spark, data_dir, tmp_dir):
    from orderlake.sources import OrderStore

    base = f"{data_dir}/odd"
    stored = read_table(spark, base, "stored_orders")
    store = OrderStore(spark, f"{tmp_dir}/store")
    assert store.write_batch(stored, "batch-2026-03-01") == stored.count()
    some = stored.orderBy("id").select("id").first()["id"]
    df = lookup.get_order_by_id(store.read(), some.upper())
    assert [r["id"] for r in df.collect()] == [some]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(id" in plan
    ids = [r["id"] for r in spark.read.parquet(store.batch_path("batch-2026-03-01")).select("id").collect()]
    assert len(ids) == stored.count()


@pytest.mark.parametrize("end", ["", " ", "\u0085", "\n", " 　"])
def test_white_space_behind_a_typed_id_is_no_part_of_it(spark, end):
    known = "0a0b0c0d-0000-4000-8000-00000000000f"
    typed = spark.createDataFrame([(known.upper() + end,)], "id string")
    assert typed.select(canonical_guid("id")).first()[0] == known


def test_batches_without_a_date_are_not_late(spark, data_dir):
    stored = read_table(spark, f"{data_dir}/sf0.001", "stored_orders").withColumn("batch_id", F.lit("batch-ingest"))
    headers = read_table(spark, f"{data_dir}/sf0.001", "order_headers").limit(0)
    assert reports.late_loaded_orders(headers, stored).count() == 0
