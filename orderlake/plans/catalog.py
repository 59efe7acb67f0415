"""The named queries of the library, each a function of ``(spark, base)``.

``base`` is the folder holding the order tables as ``<name>.parquet``.
Queries that write (ingest, migrate, insert, export, streams) put their
output in a fresh folder under the session's work root
(``spark.checkpoint.dir``) and return DataFrames that read it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.ids import ZERO_GUID
from orderlake.operators import documents, ingest, lookup, nesting, prices, quality, reach, reports, totals, unreadable
from orderlake.plans import jobs, rebuild
from orderlake.plans.saved_queries import run_query
from orderlake.schema import ORDER_COLUMNS, ORDER_REQUEST, camel_case, pascal_case
from orderlake.session import is_folder, new_run_dir, path_exists
from orderlake.sources.store import OrderStore
from orderlake.sources.tables import read_table, table_path
from orderlake.streaming import ingest_stream, result_stream, session_stream

# Names of the stored queries recorded with each result: the order list,
# and the two calls that return a single order.
LIST_PROCEDURE = "dbo.get_orders"
OBJECT_PROCEDURES = ("dbo.get_order_by_id", "dbo.insert_order")


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _store(spark: SparkSession, base: str, run_dir: str) -> OrderStore:
    """A store seeded with the stored orders, if there are any, writing under ``run_dir``."""
    stored = path_exists(spark, table_path(base, "stored_orders"))
    return OrderStore(spark, f"{run_dir}/store", seed=_t(spark, base, "stored_orders") if stored else None)


def _landed(spark: SparkSession, base: str, table: str = "order_requests") -> tuple[str, str | None]:
    """Stream source of a table: its folder of files, or the folder and name of its one file."""
    path = table_path(base, table)
    return (path, None) if is_folder(spark, path) else (base, f"{table}.parquet")


def _tz(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def _ingest(spark: SparkSession, base: str, batch_id: str = "batch-ingest") -> jobs.IngestResult:
    run_dir = new_run_dir(spark, "ingest")
    return jobs.ingest_requests(
        spark, _t(spark, base, "order_requests"), _store(spark, base, run_dir), run_dir, batch_id
    )


# -- listing, lookup, nesting -------------------------------------------------


def list_orders(spark: SparkSession, base: str) -> DataFrame:
    """Every stored order as a nested row (the list route)."""
    return _store(spark, base, new_run_dir(spark, "list")).read(include_batch=False)


def get_order_by_id(spark: SparkSession, base: str, order_id: str | None = None) -> DataFrame:
    """The stored order with ``order_id`` (any case, padded) or no row; by default the one with the smallest id."""
    stored = _t(spark, base, "stored_orders")
    return lookup.get_order_by_id(stored, order_id or stored.agg(F.min("id")).first()[0] or ZERO_GUID)


def get_orders_by_ids(spark: SparkSession, base: str) -> DataFrame:
    """Every id lookup that hits, with the whole order."""
    return lookup.get_orders_by_ids(
        _t(spark, base, "id_lookups"),
        _t(spark, base, "stored_orders"),
        _t(spark, base, "order_headers"),
        _t(spark, base, "order_lines"),
        _t(spark, base, "menu_products"),
    )


def parse_lookup_ids(spark: SparkSession, base: str) -> DataFrame:
    """Typed lookup ids normalised to canonical GUIDs, flagging text that is no id."""
    return lookup.parse_lookup_ids(_t(spark, base, "id_lookups"))


def lookup_hit_rate(spark: SparkSession, base: str) -> DataFrame:
    """Daily health of id lookups: how many were invalid, found or missed."""
    return lookup.lookup_hit_rate(
        _t(spark, base, "id_lookups"), _t(spark, base, "stored_orders"), _t(spark, base, "order_headers"), _tz(spark)
    )


def nest_orders(spark: SparkSession, base: str) -> DataFrame:
    """Nested orders built from the flat header, line and product tables."""
    headers = _t(spark, base, "order_headers").drop("batch_id")
    return nesting.nest_orders(headers, _t(spark, base, "order_lines"), _t(spark, base, "menu_products"))


def build_lines(spark: SparkSession, base: str) -> DataFrame:
    """Distinct flat lines shaped as nested lines with their catalog product."""
    return nesting.build_lines(_t(spark, base, "order_lines"), _t(spark, base, "menu_products"))


def flatten_headers(spark: SparkSession, base: str) -> DataFrame:
    """The nested store's header table: one row per order without its lines."""
    return nesting.flatten_headers(_t(spark, base, "stored_orders"))


def flatten_lines(spark: SparkSession, base: str) -> DataFrame:
    """The nested store's line table: one row per line with its order id and position."""
    return nesting.flatten_lines(_t(spark, base, "stored_orders"))


def distinct_products(spark: SparkSession, base: str) -> DataFrame:
    """The distinct products embedded in the nested store's lines."""
    return nesting.distinct_products(_t(spark, base, "stored_orders"))


# -- totals and audits ---------------------------------------------------------


def order_summary(spark: SparkSession, base: str) -> DataFrame:
    """Flagship listing: every flat order with customer, line count, total."""
    return totals.order_summary(_t(spark, base, "order_headers"), _t(spark, base, "order_lines"))


def order_total_flat(spark: SparkSession, base: str) -> DataFrame:
    """Each flat order's total from its distinct lines, quantity ignored."""
    return totals.order_total_flat(_t(spark, base, "order_headers"), _t(spark, base, "order_lines"))


def order_total_nested(spark: SparkSession, base: str) -> DataFrame:
    """Each stored order's total from its nested lines, quantity ignored."""
    return totals.order_total_nested(_t(spark, base, "stored_orders"))


def total_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Flat orders whose stored total differs from the sum of their line prices."""
    return totals.total_mismatches(_t(spark, base, "order_headers"), _t(spark, base, "order_lines"))


def stored_total_mismatches(spark: SparkSession, base: str) -> DataFrame:
    """Stored orders whose total differs from the sum of their line prices."""
    return totals.stored_total_mismatches(_t(spark, base, "stored_orders"))


def validate_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines pointing to an unknown order or product; clean data gives no rows."""
    return quality.validate_lines(
        _t(spark, base, "order_lines"), _t(spark, base, "order_headers"), _t(spark, base, "menu_products")
    )


def check_counts(spark: SparkSession, base: str, expected_orders: int = 0, expected_invalid_lines: int = 0) -> DataFrame:
    """Stored orders and invalid lines against expected counts (by default
    the empty-store expectation: no orders, no invalid lines)."""
    return quality.check_counts(
        _t(spark, base, "stored_orders"), validate_lines(spark, base), expected_orders, expected_invalid_lines
    )


def orders_without_lines(spark: SparkSession, base: str) -> DataFrame:
    """Flat orders that no line points to."""
    return quality.orders_without_lines(_t(spark, base, "order_headers"), _t(spark, base, "order_lines"))


def dedupe_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Write the line table without double-loaded repeats; read it back."""
    return jobs.write_deduped_lines(spark, _t(spark, base, "order_lines"), new_run_dir(spark, "lines"))


def product_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Products whose embedded copies disagree in name or price, with the catalog's values."""
    return quality.product_conflicts(_t(spark, base, "stored_orders"), _t(spark, base, "menu_products"))


# -- reports -----------------------------------------------------------------


def daily_order_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per order day: orders, lines, items and stored revenue of the nested store."""
    return reports.daily_order_summary(_t(spark, base, "stored_orders"))


def product_daily_sales(spark: SparkSession, base: str) -> DataFrame:
    """Per product and order day: lines, quantity and line amount from the flat tables."""
    return reports.product_daily_sales(_t(spark, base, "order_lines"), _t(spark, base, "order_headers"))


def top_products(spark: SparkSession, base: str) -> DataFrame:
    """The ten products on the most distinct lines, with their catalog name."""
    return reports.top_products(_t(spark, base, "order_lines"), _t(spark, base, "menu_products"))


def approx_order_total_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate monthly median, p90 and p99 of stored order totals."""
    return reports.approx_order_total_quantiles(_t(spark, base, "stored_orders"))


def approx_distinct_phones_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct customer phone numbers per month (reach)."""
    return reports.approx_distinct_phones_monthly(_t(spark, base, "order_headers"))


def store_batches(spark: SparkSession, base: str) -> DataFrame:
    """The nested store's batches with order and line counts and date range."""
    return reports.store_batches(_t(spark, base, "stored_orders"))


def line_menu_prices(spark: SparkSession, base: str) -> DataFrame:
    """Each order line beside the menu price that was valid when it was ordered."""
    return prices.line_menu_prices(nest_orders(spark, base), _t(spark, base, "stored_orders"))


def late_loaded_orders(spark: SparkSession, base: str) -> DataFrame:
    """Orders stored in a batch dated after their order day, with days late."""
    return reports.late_loaded_orders(_t(spark, base, "order_headers"), _t(spark, base, "stored_orders"))


def order_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per order day and folded status: stored orders and status spellings."""
    return reports.order_status_counts(_t(spark, base, "stored_orders"))


def line_price_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per catalog product: lines priced unlike the catalog and the line price range."""
    return reports.line_price_drift(_t(spark, base, "order_lines"), _t(spark, base, "menu_products"))


def line_price_drift_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Per catalog product and order month: lines priced unlike the catalog and the price range."""
    return reports.line_price_drift_monthly(
        _t(spark, base, "order_lines"), _t(spark, base, "order_headers"), _t(spark, base, "menu_products")
    )


def customer_directory(spark: SparkSession, base: str) -> DataFrame:
    """One entry per phone number over all orders: latest name and address, orders, spending."""
    return reports.customer_directory(_t(spark, base, "order_headers"), _t(spark, base, "stored_orders"))


def trailing_customer_reach(spark: SparkSession, base: str) -> DataFrame:
    """Customers, orders and the middle total of the past weeks per day, from summaries stored by table."""
    folder = new_run_dir(spark, "reach")
    for table in ("order_headers", "stored_orders"):
        reach.add_batch(_t(spark, base, table), folder, table)
    return reach.trailing_reach(reach.read_summaries(spark, folder))


def dishes_ordered_together(spark: SparkSession, base: str) -> DataFrame:
    """How often each two dishes are in one order."""
    return reports.dishes_ordered_together(_t(spark, base, "order_lines"), _t(spark, base, "stored_orders"))


def resubmitted_orders(spark: SparkSession, base: str, window_minutes: int = 10) -> DataFrame:
    """Stored requests that repeat another one's order within some minutes, under a new request id."""
    ingested = _ingest(spark, base)
    stored = ingested.outcomes.where(F.col("reject_reason").isNull()).select("request_id", "received_at", "total_price")
    parsed = ingest.parse_orders(ingest.dedupe_requests(_t(spark, base, "order_requests")))
    exact = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    sent = F.to_json(F.struct(*[c for c in ORDER_COLUMNS if c != "id"]), exact)
    contents = parsed.select("request_id", F.sha2(sent, 256).alias("content"))
    return reports.resubmitted_orders(stored.join(contents, "request_id"), window_minutes)


# -- stored-query results ----------------------------------------------------------


def reassemble_results(spark: SparkSession, base: str) -> DataFrame:
    """Each stored-query result rebuilt from its fragments, flagged when incomplete."""
    return documents.reassemble(_t(spark, base, "result_fragments"))


def stream_reassemble_results(spark: SparkSession, base: str, quiet_minutes: int = 10) -> DataFrame:
    """Whole results rebuilt from a stream of their pieces, each passed on once."""
    run_dir = new_run_dir(spark, "stream_results")
    source, glob = _landed(spark, base, "result_fragments")
    query, outputs = result_stream.start_result_stream(
        spark,
        source,
        f"{run_dir}/out",
        f"{run_dir}/checkpoint",
        quiet_minutes,
        glob=glob,
        partitions=ingest_stream.default_stream_partitions(spark),
    )
    query.awaitTermination()
    return outputs.results()


def _complete_results(spark: SparkSession, base: str) -> DataFrame:
    return documents.reassemble(_t(spark, base, "result_fragments")).where(F.col("complete"))


def decode_order_lists(spark: SparkSession, base: str) -> DataFrame:
    """Complete list results decoded strictly into one order row per array element."""
    docs = _complete_results(spark, base).where(F.col("procedure_name") == LIST_PROCEDURE)
    return documents.decode_lists(docs.select("result_id", "document"))


def decode_order_objects(spark: SparkSession, base: str) -> DataFrame:
    """Complete single-order results decoded strictly; found is false when empty."""
    docs = _complete_results(spark, base).where(F.col("procedure_name").isin(*OBJECT_PROCEDURES))
    return documents.decode_objects(docs.select("result_id", "procedure_name", "document"))


def undecodable_results(spark: SparkSession, base: str) -> DataFrame:
    """Results that the strict reader fails on, written to a quarantine table with the reason."""
    out = new_run_dir(spark, "unreadable") + "/quarantine"
    return unreadable.quarantine_results(reassemble_results(spark, base), (LIST_PROCEDURE,), OBJECT_PROCEDURES, out)


def results_to_flat_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every line of every decoded result order, with its position."""
    lists = decode_order_lists(spark, base).select("result_id", "array_index", "id", "order_products")
    objects = (
        decode_order_objects(spark, base)
        .where(F.col("found"))
        .select("result_id", F.lit(0).alias("array_index"), "id", "order_products")
    )
    orders = lists.unionByName(objects)
    exploded = orders.select("result_id", "array_index", F.col("id").alias("order_id"), F.posexplode("order_products").alias("line_no", "l"))
    return exploded.select(
        "result_id",
        "array_index",
        "order_id",
        F.col("line_no").cast("int").alias("line_no"),
        F.col("l.id").alias("id"),
        F.col("l.price").alias("price"),
        F.col("l.quantity").alias("quantity"),
        F.col("l.product.id").alias("product_id"),
    )


def insert_orders(spark: SparkSession, base: str, batch_id: str = "batch-insert") -> DataFrame:
    """Store the orders returned by insert calls as a new batch."""
    run_dir = new_run_dir(spark, "insert")
    result = jobs.insert_orders(
        spark, _t(spark, base, "result_fragments"), _store(spark, base, run_dir), run_dir, batch_id
    )
    return result.stored


# -- export --------------------------------------------------------------------


def export_orders_json(spark: SparkSession, base: str) -> DataFrame:
    """Each stored order as one camelCase JSON document, written and read back."""
    out = new_run_dir(spark, "export_json")
    return jobs.export_orders_json(spark, _t(spark, base, "stored_orders"), out, camel_case)


def export_orders_json_pascal(spark: SparkSession, base: str) -> DataFrame:
    """Each stored order as one PascalCase JSON document, written and read back."""
    out = new_run_dir(spark, "export_json")
    return jobs.export_orders_json(spark, _t(spark, base, "stored_orders"), out, pascal_case)


def export_parse_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Stored orders that do not survive PascalCase export and strict decoding."""
    return documents.export_parse_roundtrip(_t(spark, base, "stored_orders"))


def rebuild_order_store(spark: SparkSession, base: str) -> DataFrame:
    """A fresh store from stored orders, the flat export, insert results and requests, each order id once."""
    run_dir = new_run_dir(spark, "rebuild")
    tables = {
        t: _t(spark, base, t)
        for t in ("stored_orders", "order_headers", "order_lines", "menu_products", "result_fragments", "order_requests")
    }
    return rebuild.rebuild_store(OrderStore(spark, f"{run_dir}/store"), **tables, out_dir=run_dir).stored


def export_flat_tables(spark: SparkSession, base: str) -> DataFrame:
    """The nested store written out as headers, lines and products tables."""
    out = new_run_dir(spark, "export_flat")
    return jobs.export_flat_tables(spark, _t(spark, base, "stored_orders"), out)


def migrate_flat_to_store(spark: SparkSession, base: str) -> DataFrame:
    """The flat export loaded into the nested store, one partition per load label."""
    run_dir = new_run_dir(spark, "migrate")
    result = jobs.migrate_flat_to_store(
        spark,
        _t(spark, base, "order_headers"),
        _t(spark, base, "order_lines"),
        _t(spark, base, "menu_products"),
        _store(spark, base, run_dir),
    )
    return result.written


# -- request ingest ---------------------------------------------------------------


def parse_order_requests(spark: SparkSession, base: str) -> DataFrame:
    """Submitted order JSON parsed into typed orders with presence flags, no defaults."""
    parsed = ingest.parse_orders(ingest.dedupe_requests(_t(spark, base, "order_requests")))
    return parsed.select("request_id", *ORDER_COLUMNS, "has_id", "has_total", "has_date", "has_status")


def apply_order_defaults(spark: SparkSession, base: str) -> DataFrame:
    """Parsed orders given their creation defaults where the sender supplied none."""
    parsed = ingest.parse_orders(ingest.dedupe_requests(_t(spark, base, "order_requests")))
    complete = parsed.where(
        F.col("order_products").isNotNull() & ~F.exists("order_products", lambda x: x.isNull())
    )
    return ingest.apply_defaults(complete).select("request_id", *ORDER_COLUMNS)


def duplicate_order_ids(spark: SparkSession, base: str) -> DataFrame:
    """Resubmitted or already stored order ids. The parsed requests are
    staged once so the supplied ids can be counted and broadcast against
    the store's ids instead of shuffling every stored id."""
    staging = new_run_dir(spark, "duplicates") + "/parsed"
    parsed = ingest.parse_orders(ingest.dedupe_requests(_t(spark, base, "order_requests")))
    parsed.select("request_id", "received_at", "id").write.mode("overwrite").parquet(staging)
    return ingest.duplicate_order_ids(
        spark.read.parquet(staging), _t(spark, base, "stored_orders"), broadcast_rows=jobs.CANDIDATE_BROADCAST_ROWS
    )


def ingest_order_requests(spark: SparkSession, base: str) -> DataFrame:
    """Batch ingest of the landed requests; the stored orders with their request ids."""
    return _ingest(spark, base).accepted


def quarantine_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Batch ingest of the landed requests; the refused requests with their reasons."""
    return _ingest(spark, base).rejects


def ingest_reject_summary(spark: SparkSession, base: str) -> DataFrame:
    """Accepted and rejected requests per arrival day and outcome."""
    return reports.ingest_reject_summary(_ingest(spark, base).outcomes, _tz(spark))


def write_receipt(spark: SparkSession, base: str) -> DataFrame:
    """Receipt of one batch ingest: rows written and whether any were."""
    return jobs.write_receipt(spark, _ingest(spark, base).rows_written)


def _run_ingest_stream(spark: SparkSession, base: str) -> ingest_stream.StreamOutputs:
    run_dir = new_run_dir(spark, "stream_ingest")
    source, glob = _landed(spark, base)
    query, outputs = ingest_stream.start_ingest_stream(
        spark,
        source,
        _store(spark, base, run_dir),
        f"{run_dir}/out",
        f"{run_dir}/checkpoint",
        glob=glob,
        partitions=ingest_stream.default_stream_partitions(spark),
    )
    query.awaitTermination()
    return outputs


def stream_ingest_orders(spark: SparkSession, base: str) -> DataFrame:
    """The ingest run as a stream over the landed requests; the stored orders."""
    return _run_ingest_stream(spark, base).accepted()


def stream_ingest_monitor(spark: SparkSession, base: str) -> DataFrame:
    """Running accepted and rejected counts per landing file from the ingest stream."""
    return _run_ingest_stream(spark, base).monitor()


def stream_dedupe_requests(spark: SparkSession, base: str) -> DataFrame:
    """The landed requests streamed with redeliveries dropped."""
    run_dir = new_run_dir(spark, "stream_dedupe")
    source, glob = _landed(spark, base)
    query = ingest_stream.start_dedupe_stream(
        spark,
        source,
        f"{run_dir}/out",
        f"{run_dir}/checkpoint",
        glob=glob,
        partitions=ingest_stream.default_stream_partitions(spark),
    )
    query.awaitTermination()
    if not path_exists(spark, f"{run_dir}/out"):  # nothing has landed
        return _t(spark, base, "order_requests").limit(0)
    return spark.read.schema(ORDER_REQUEST).parquet(f"{run_dir}/out")


def stream_order_sessions(spark: SparkSession, base: str, gap_minutes: int = 15) -> DataFrame:
    """Requests that one customer sends in quick succession, put together by a stream."""
    run_dir = new_run_dir(spark, "stream_sessions")
    source, glob = _landed(spark, base)
    out, state, partitions = f"{run_dir}/out", f"{run_dir}/checkpoint", ingest_stream.default_stream_partitions(spark)
    session_stream.start_request_times(spark, source, out, state, glob=glob, partitions=partitions).awaitTermination()
    query, outputs = session_stream.start_session_stream(spark, out, state, gap_minutes, partitions=partitions)
    query.awaitTermination()
    return outputs.sessions()


def run_saved_query(spark: SparkSession, base: str, name: str = "get_orders", params: dict | None = None) -> DataFrame:
    """A saved query over the order tables (by default the order list)."""
    tables = {t: _t(spark, base, t) for t in ("stored_orders", "order_headers", "order_lines", "menu_products")}
    return run_query(spark, name, tables, params)
