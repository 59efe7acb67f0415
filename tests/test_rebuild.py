"""A store built anew from all sources holds each id once, from the first source that has it."""

from collections import Counter

from pyspark.sql import functions as F

from orderlake.plans import catalog, rebuild
from orderlake.schema import ORDER_COLUMNS
from orderlake.sources import OrderStore, read_table

TABLES = ["stored_orders", "order_headers", "order_lines", "menu_products", "result_fragments", "order_requests"]


def _claims(spark, base):
    """(id, source, key) of all orders that could be stored, in the order in which they claim their ids."""
    for table in ("stored_orders", "order_headers"):
        for r in sorted(read_table(spark, base, table).select("id").collect()):
            yield r["id"].lower(), table, r["id"]
    unreadable = {r["result_id"] for r in catalog.undecodable_results(spark, base).select("result_id").collect()}
    results = catalog.decode_order_objects(spark, base).where("procedure_name = 'dbo.insert_order' and found")
    for r in results.orderBy("result_id").collect():
        if r["result_id"] not in unreadable and None not in (r["id"], r["total_price"], r["order_date"]):
            yield r["id"], "result_fragments", str(r["result_id"])
    received = {r["request_id"]: r["received_at"] for r in read_table(spark, base, "order_requests").collect()}
    requests = catalog.apply_order_defaults(spark, base).select("request_id", "id").collect()
    for r in sorted(requests, key=lambda r: (received[r["request_id"]], r["request_id"])):
        yield r["id"].lower(), "order_requests", str(r["request_id"])


def test_each_id_goes_to_its_first_claim(spark, data_dir, tmp_dir):
    base = f"{data_dir}/odd"
    tables = {t: read_table(spark, base, t) for t in TABLES}
    # an id of the flat export in capitals, so that two sources claim it
    shared = tables["order_headers"].agg(F.min("id")).first()[0]
    extra = tables["stored_orders"].limit(1).withColumns({"id": F.lit(shared.upper()), "batch_id": F.lit("batch-2026-01-01")})
    tables["stored_orders"] = tables["stored_orders"].unionByName(extra)
    claims = [(shared, "stored_orders", shared.upper()), *_claims(spark, base)]
    expected, taken = {}, set()
    for key, source, name in claims:
        if key not in taken:
            taken.add(key)
            expected[source, name] = key

    store = OrderStore(spark, f"{tmp_dir}/store")
    for _ in range(2):  # a rerun adds nothing twice
        result = rebuild.rebuild_store(store, **tables, out_dir=f"{tmp_dir}/out")
        assert {(r["source"], r["source_key"]): r["id"] for r in result.stored.collect()} == expected
        assert result.rows_written == len(expected) == store.read().count()
    kept = {r["id"]: r["batch_id"] for r in store.read().select("id", "batch_id").collect()}
    assert all(kept[r["id"].lower()] == r["batch_id"] for r in tables["stored_orders"].collect())

    refused = result.refused.collect()
    assert Counter((r["source"], r["source_key"]) for r in refused if r["reason"] == "duplicate_id") == Counter(
        (source, name) for _, source, name in claims if (source, name) not in expected
    )
    assert not {(r["source"], r["source_key"]) for r in refused} & set(expected)


def test_orders_are_stored_as_their_source_gives_them(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    stored = catalog.rebuild_order_store(spark, base)
    text = lambda df: {r["id"]: repr(r) for r in df.select(*ORDER_COLUMNS).collect()}
    nested = text(catalog.nest_orders(spark, base).withColumn("id", F.lower("id")))
    found = text(stored.where("source = 'order_headers'"))
    assert found and found == {i: nested[i] for i in found}
    before = text(catalog.list_orders(spark, base).withColumn("id", F.lower("id")))
    assert text(stored.where("source = 'stored_orders'")) == before
