"""Building an order store anew from every source that holds orders."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.ids import id_key
from orderlake.operators.documents import decode_objects, reassemble
from orderlake.operators.ingest import apply_defaults, classify_requests, dedupe_requests, run_time
from orderlake.operators.joins import bounded_broadcast
from orderlake.operators.nesting import nest_orders
from orderlake.operators.unreadable import undecodable_results
from orderlake.schema import ORDER_COLUMNS, STORED_ORDER
from orderlake.sources.store import OrderStore

# Ids that several sources claim, up to which they are broadcast.
CONTESTED_IDS = 2_000_000
_CANDIDATE = ["source", "source_key", "place", "batch_id", *ORDER_COLUMNS, "reason"]


@dataclass
class RebuildResult:
    stored: DataFrame  # source, source_key and the order columns
    refused: DataFrame  # source, source_key, reason
    rows_written: int


def _place(rank: int, text: Column | None = None, number: Column | None = None, time: Column | None = None) -> Column:
    """Where an order stands in line for its id: by source, then by the source's own order."""
    fields = {"time": (time, "timestamp"), "number": (number, "long"), "text": (text, "string")}
    own = [(F.lit(None) if c is None else c).cast(kind).alias(name) for name, (c, kind) in fields.items()]
    return F.struct(F.lit(rank).alias("rank"), *own)


def _from_results(fragments: DataFrame, out_dir: str, procedure: str) -> DataFrame:
    """Orders that a stored procedure returned, with the reason where one cannot be stored."""
    spark = fragments.sparkSession
    reassemble(fragments).where(F.col("procedure_name") == procedure).write.mode("overwrite").parquet(f"{out_dir}/results")
    results = spark.read.parquet(f"{out_dir}/results")
    faults = undecodable_results(results, (), (procedure,)).select("result_id", F.col("reason").alias("fault"))
    # text that cannot be read is not decoded
    marked = results.join(faults, "result_id", "left").withColumn("document", F.when(F.col("fault").isNull(), F.col("document")))
    decoded = decode_objects(marked.select("result_id", "fault", "document")).where(F.col("found") | F.col("fault").isNotNull())
    lacking = F.col("id").isNull() | F.col("total_price").isNull() | F.col("order_date").isNull()
    return decoded.withColumn("reason", F.coalesce("fault", F.when(lacking, "missing_value")))


def rebuild_store(
    store: OrderStore,
    stored_orders: DataFrame,
    order_headers: DataFrame,
    order_lines: DataFrame,
    menu_products: DataFrame,
    result_fragments: DataFrame,
    order_requests: DataFrame,
    out_dir: str,
    procedure: str = "dbo.insert_order",
    now: _dt.datetime | None = None,
) -> RebuildResult:
    """Replace all that ``store`` holds by the orders of four sources, each id once.

    The sources go in this order: stored orders, the flat export (nested), orders
    that ``procedure`` returned, and submitted requests. An id belongs to the first
    source that has it, whatever its case; within tables the smallest id as
    written counts, else the smallest result id or the earliest request. Later orders are refused as
    ``duplicate_id``; results and requests that cannot be stored are refused with
    their own reason and claim no id.

    Orders keep their ``batch_id``; those without one get a label with the day of the run.
    Readers of the store get the old orders until the new ones are complete, and a
    rerun replaces them again. What was refused is also written to ``out_dir``.

    Only ids are compared across the sources: those that occur more than once are
    few and are joined to the orders, which are never shuffled by id.
    """
    spark, out_dir, now = store.spark, out_dir.rstrip("/"), now or run_time()
    results = _from_results(result_fragments, out_dir, procedure)
    parsed = apply_defaults(classify_requests(dedupe_requests(order_requests)), now=now)
    # the JSON is parsed once, and new ids are fixed
    parsed.select("request_id", "received_at", *ORDER_COLUMNS, F.col("reject_reason").alias("reason")).write.mode("overwrite").parquet(
        f"{out_dir}/requests"
    )
    requests = spark.read.parquet(f"{out_dir}/requests")

    none, day = F.lit(None).cast("string"), now.date().isoformat()

    def candidates(orders: DataFrame, source: str, key: Column, place: Column, batch: Column, reason: Column) -> DataFrame:
        named = {"source": F.lit(source), "source_key": key.cast("string"), "place": place, "batch_id": batch, "reason": reason}
        return orders.withColumns(named).select(*_CANDIDATE)

    own_batch, own_id = F.col("batch_id"), F.col("id")
    number, reason = F.col("result_id"), F.col("reason")
    flat = (order_headers, "order_headers", own_id, _place(1, text=own_id), own_batch, none)
    others = [
        candidates(stored_orders, "stored_orders", own_id, _place(0, text=own_id), own_batch, none),
        candidates(results, "result_fragments", number, _place(2, number=number), F.lit(f"rebuild-{day}-results"), reason),
        candidates(
            requests, "order_requests", F.col("request_id"), _place(3, time=F.col("received_at"), number=F.col("request_id")),
            F.lit(f"rebuild-{day}-requests"), reason,
        ),
    ]
    claims = [c.where(F.col("reason").isNull()).select(id_key("id").alias("key"), "place") for c in others]
    claims.append(order_headers.select(id_key("id").alias("key"), flat[3].alias("place")))  # nesting changes no id
    claimed = claims[0].unionByName(claims[1]).unionByName(claims[2]).unionByName(claims[3])
    contested = claimed.groupBy("key").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    contested.write.mode("overwrite").parquet(f"{out_dir}/contested")
    contested = bounded_broadcast(spark.read.parquet(f"{out_dir}/contested"), CONTESTED_IDS)

    nested = candidates(nest_orders(order_headers, order_lines, menu_products), *flat[1:])
    everything = nested.unionByName(others[0]).unionByName(others[1]).unionByName(others[2])
    late = F.col("first").isNotNull() & (F.col("place") != F.col("first"))
    judged = everything.join(contested, id_key("id") == F.col("key"), "left").withColumns(
        {"reason": F.coalesce("reason", F.when(late, "duplicate_id")), "id": id_key("id")}
    )
    judged.select(*[c for c in _CANDIDATE if c != "place"]).write.mode("overwrite").parquet(f"{out_dir}/outcomes")
    outcomes = spark.read.parquet(f"{out_dir}/outcomes")
    outcomes.where(F.col("reason").isNotNull()).select("source", "source_key", "reason").write.mode("overwrite").parquet(f"{out_dir}/refused")
    accepted = outcomes.where(F.col("reason").isNull())
    rows = store.replace(accepted.select(*STORED_ORDER.fieldNames()))
    return RebuildResult(accepted.select("source", "source_key", *ORDER_COLUMNS), spark.read.parquet(f"{out_dir}/refused"), rows)
