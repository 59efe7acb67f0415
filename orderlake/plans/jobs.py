"""Write-side jobs built from the operators.

Each job writes its outputs under a folder the caller names (on a cluster, a
shared folder such as one under ``spark.checkpoint.dir``) and returns
DataFrames that read the written files back, so generated values (new ids,
run times) are fixed once and lineage is cut at the write.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.ids import id_key
from orderlake.operators.documents import decode_objects, export_json, reassemble
from orderlake.operators.ingest import apply_defaults, classify_requests, dedupe_requests, resolve_duplicates
from orderlake.operators.joins import bounded_broadcast
from orderlake.operators.nesting import distinct_products, flatten_headers, flatten_lines, nest_orders
from orderlake.operators.quality import dedupe_order_lines
from orderlake.schema import ORDER_COLUMNS, STORED_ORDER, camel_case
from orderlake.sources.store import OrderStore

REQUEST_COLUMNS = ["request_id", "received_at", "channel", "source_file", "body"]
QUARANTINE_COLUMNS = ["request_id", "received_at", "source_file", "body", "reject_reason"]
# Largest set of supplied order ids broadcast against the store's ids.
CANDIDATE_BROADCAST_ROWS = 5_000_000


def _write_counted(df: DataFrame, name: str, writer) -> int:
    """Run ``writer`` on ``df`` and return the rows written, counted in flight."""
    obs = Observation(name)
    writer(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get.get("rows", 0))


@dataclass
class IngestResult:
    """Outcome of one ingest run."""

    batch_id: str
    rows_written: int
    accepted: DataFrame  # request_id + order columns, as stored
    rejects: DataFrame  # QUARANTINE_COLUMNS
    outcomes: DataFrame  # every distinct request with reject_reason (null = stored)


def classify_for_store(
    requests: DataFrame,
    store: OrderStore,
    outside: Column,
    staging: str,
    now: _dt.datetime | None = None,
    id_expr: Column | None = None,
) -> DataFrame:
    """Every distinct request with its reason and, if accepted, its order.

    Orders get their ids before the check against the store, so a request
    ingested before is refused even if its id was made here. Only batches for
    which ``outside`` holds count as stored. The parsed requests are written to
    the folder ``staging`` once and the rest of the work reads them back: the
    JSON is parsed a single time, new ids are fixed, and the store is asked for
    these ids alone.
    """
    parsed = classify_requests(dedupe_requests(requests.select(*REQUEST_COLUMNS)))
    classified = apply_defaults(parsed, id_expr=id_expr, now=now).select(*REQUEST_COLUMNS, *ORDER_COLUMNS, "reject_reason")
    classified.write.mode("overwrite").parquet(staging)
    classified = requests.sparkSession.read.parquet(staging)
    wanted = classified.where(F.col("reject_reason").isNull()).select(id_key("id").alias("id"))
    return resolve_duplicates(classified, store.known_ids(wanted, outside), broadcast_rows=CANDIDATE_BROADCAST_ROWS)


def ingest_requests(
    spark: SparkSession,
    requests: DataFrame,
    store: OrderStore,
    out_dir: str,
    batch_id: str,
    now: _dt.datetime | None = None,
    id_expr: Column | None = None,
) -> IngestResult:
    """Batch ingest: landed request JSON -> stored orders + quarantine.

    1. parse every distinct request once and stage the result;
    2. classify it (reject reasons, duplicate ids against the store outside
       this batch, creation defaults) and write the outcome table;
    3. write the rejected requests, bodies byte for byte, to the quarantine;
    4. write accepted orders as store batch ``batch_id``, replacing an
       earlier run of the same batch, counting rows as they are written.
    """
    out_dir = out_dir.rstrip("/")
    outcomes = classify_for_store(requests, store, F.col("batch_id") != F.lit(batch_id), f"{out_dir}/parsed", now=now, id_expr=id_expr)
    outcomes.write.mode("overwrite").parquet(f"{out_dir}/outcomes")
    staged = spark.read.parquet(f"{out_dir}/outcomes")

    rejects = staged.where(F.col("reject_reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    rejects.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    accepted = staged.where(F.col("reject_reason").isNull())
    rows = store.write_batch(accepted.select(*ORDER_COLUMNS), batch_id)
    return IngestResult(
        batch_id=batch_id,
        rows_written=rows,
        accepted=accepted.select("request_id", *ORDER_COLUMNS),
        rejects=spark.read.parquet(f"{out_dir}/quarantine"),
        outcomes=staged,
    )


def write_receipt(spark: SparkSession, rows_affected: int) -> DataFrame:
    """One row: rows_affected and confirmed (at least one row written)."""
    return spark.createDataFrame(
        [(int(rows_affected), int(rows_affected) > 0)], "rows_affected bigint, confirmed boolean"
    )


@dataclass
class MigrationResult:
    written: DataFrame  # nested orders with batch_id, as stored
    rows_written: int
    lines_dropped: int  # distinct lines whose order is not in the headers


def migrate_flat_to_store(
    spark: SparkSession,
    headers: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    store: OrderStore,
) -> MigrationResult:
    """Load the flat export into the nested store, one partition per load label.

    Orders already stored in other batches (ignoring case) are skipped; a
    rerun replaces its own partitions (dynamic overwrite), so it never
    duplicates rows. Stored orders are marked on the headers, so that whole
    orders are shuffled only once, for the write.
    """
    labels = bounded_broadcast(headers.select("batch_id").distinct())
    elsewhere = store.read_outside(labels).select(id_key("id").alias("_sk")).distinct().withColumn("_stored", F.lit(True))
    marked = headers.join(elsewhere, id_key("id") == F.col("_sk"), "left").drop("_sk")
    orphans = Observation("migrate_orphan_lines")
    nested = nest_orders(marked, lines, products, orphans=orphans)
    fresh = nested.where(F.col("_stored").isNull()).select(*STORED_ORDER.fieldNames())
    rows = store.write_batches(fresh, label_rows=headers.groupBy("batch_id").count())
    dropped = int(orphans.get.get("orphan_lines", 0))
    written = (
        OrderStore(spark, store.path).read().join(labels, "batch_id", "left_semi").select(*STORED_ORDER.fieldNames())
    )
    return MigrationResult(written=written, rows_written=rows, lines_dropped=dropped)


@dataclass
class InsertResult:
    stored: DataFrame  # result_id + order columns
    refused: DataFrame  # result_id, id, reason
    rows_written: int


def insert_orders(
    spark: SparkSession,
    fragments: DataFrame,
    store: OrderStore,
    out_dir: str,
    batch_id: str,
    procedure: str = "dbo.insert_order",
) -> InsertResult:
    """Store the orders returned by insert calls as a new batch.

    The results are rebuilt from their fragments and decoded strictly (no
    defaults). Refused are text that is no JSON object, an order without an id,
    and an id already stored (outside this batch) or repeating that of an earlier
    result (smaller result_id).
    """
    out_dir = out_dir.rstrip("/")
    docs = reassemble(fragments).where(
        (F.col("procedure_name") == F.lit(procedure)) & F.col("complete") & (F.col("document") != F.lit(""))
    )
    readable = F.coalesce(F.startswith(F.schema_of_variant(F.try_parse_json("document")), F.lit("OBJECT")), F.lit(False))
    decoded = decode_objects(docs.select("result_id", "document", readable.alias("_readable"))).where(F.col("found"))
    decoded.write.mode("overwrite").parquet(f"{out_dir}/decoded")
    decoded = spark.read.parquet(f"{out_dir}/decoded").withColumn("_k", id_key("id"))
    with_id = decoded.where(F.col("_k").isNotNull())
    first = with_id.groupBy("_k").agg(F.min("result_id").alias("_first"))
    taken = store.known_ids(with_id.select(F.col("_k").alias("id")), F.col("batch_id") != F.lit(batch_id))
    owners = first.join(taken.select(F.col("id").alias("_k"), F.lit(True).alias("_stored")).distinct(), "_k", "left")
    marked = decoded.join(owners, "_k", "left").select(
        "result_id",
        *ORDER_COLUMNS,
        F.when(~F.col("_readable"), F.lit("undecodable"))
        .when(F.col("_k").isNull(), F.lit("missing_id"))
        .when(F.col("_stored"), F.lit("already_stored"))
        .when(F.col("_first") != F.col("result_id"), F.lit("repeated_id"))
        .alias("refused_reason"),
    )
    marked.write.mode("overwrite").parquet(f"{out_dir}/insert_outcomes")
    staged = spark.read.parquet(f"{out_dir}/insert_outcomes")
    accepted = staged.where(F.col("refused_reason").isNull())
    rows = store.write_batch(accepted.select(*ORDER_COLUMNS), batch_id)
    return InsertResult(
        stored=accepted.select("result_id", *ORDER_COLUMNS),
        refused=staged.where(F.col("refused_reason").isNotNull()).select(
            "result_id", "id", F.col("refused_reason").alias("reason")
        ),
        rows_written=rows,
    )


def export_flat_tables(spark: SparkSession, orders: DataFrame, out_dir: str) -> DataFrame:
    """Write the store as headers, lines and products tables (overwrite).

    Returns one row per table with the number of rows written.
    """
    out_dir = out_dir.rstrip("/")
    counts = []
    for name, df in (
        ("headers", flatten_headers(orders)),
        ("lines", flatten_lines(orders)),
        ("products", distinct_products(orders)),
    ):
        rows = _write_counted(df, f"export_{name}", lambda d, n=name: d.write.mode("overwrite").parquet(f"{out_dir}/{n}"))
        counts.append((name, rows))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def export_orders_json(spark: SparkSession, orders: DataFrame, out_dir: str, naming=camel_case) -> DataFrame:
    """Write one JSON document per line of text files under
    ``<out_dir>/documents`` (replaced on rerun); return (id, json_text) read
    back from what was written."""
    path = f"{out_dir.rstrip('/')}/documents"
    docs = export_json(orders, naming)
    docs.select("json_text").write.mode("overwrite").text(path)
    id_key_name = naming("id")
    written = spark.read.text(path)
    return written.select(
        F.get_json_object("value", f"$.{id_key_name}").alias("id"), F.col("value").alias("json_text")
    )


def write_deduped_lines(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the flat line table without double-loaded repeats to
    ``<out_dir>/order_lines`` (replaced on rerun); read it back."""
    path = f"{out_dir.rstrip('/')}/order_lines"
    dedupe_order_lines(lines).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
