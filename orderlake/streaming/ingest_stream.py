"""Continuous ingest of order requests as their files land.

The request ingest (parse, reject, default, refuse duplicate ids, store) runs
on each micro-batch of a file stream. Redeliveries are dropped by the
stream's own deduplication state (kept in the checkpoint), so a request id
counts once even when its copies land in different micro-batches. Each micro-batch writes only paths
named by its epoch -- its store batch partition and its outcome, quarantine
and monitor partitions -- with overwrite, so replaying an epoch after a
failure rewrites the same files: stopping and restarting never loses or
repeats a request.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderlake.operators.ingest import run_time
from orderlake.plans.jobs import QUARANTINE_COLUMNS, REQUEST_COLUMNS, classify_for_store
from orderlake.schema import ORDER, ORDER_COLUMNS, ORDER_REQUEST
from orderlake.session import path_exists, setting
from orderlake.sources.store import OrderStore
from orderlake.time import utc_date


def request_stream(
    spark: SparkSession,
    source_path: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed request files (Parquet) as a stream, one row per request id.

    Files are read with the fixed request schema. Copies of a request are
    equal, so keeping the first copy of each request id loses nothing,
    however late another one lands: the checkpoint remembers every request id.
    """
    reader = spark.readStream.schema(ORDER_REQUEST)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_path).select(*REQUEST_COLUMNS).dropDuplicates(["request_id"])


@dataclass
class StreamOutputs:
    """Where a stream ingest writes, and readers for what it wrote."""

    spark: SparkSession
    out_dir: str
    store: OrderStore

    @property
    def outcomes_path(self) -> str:
        return f"{self.out_dir}/outcomes"

    def _read(self, name: str) -> DataFrame | None:
        path = f"{self.out_dir}/{name}"
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.parquet(path)

    def outcomes(self) -> DataFrame:
        """Every request so far with its reason; none before the first micro-batch."""
        df = self._read("outcomes")
        if df is None:
            fields = [ORDER_REQUEST[c] for c in REQUEST_COLUMNS] + [ORDER[c] for c in ORDER_COLUMNS]
            return self.spark.createDataFrame([], StructType(fields).add("reject_reason", "string"))
        return df

    def accepted(self) -> DataFrame:
        """One row per stored order: request_id and the order as stored."""
        return self.outcomes().where(F.col("reject_reason").isNull()).select("request_id", *ORDER_COLUMNS)

    def rejects(self) -> DataFrame:
        """Every refused request with its reason, bodies as received."""
        df = self._read("quarantine")
        if df is None:
            schema = self.outcomes().select(*QUARANTINE_COLUMNS).schema
            return self.spark.createDataFrame([], schema)
        return df.select(*QUARANTINE_COLUMNS)

    def monitor(self) -> DataFrame:
        """Running counts per landing file: received, accepted, rejected."""
        deltas = self._read("monitor")
        if deltas is None:
            return self.spark.createDataFrame([], "source_file string, received bigint, accepted bigint, rejected bigint")
        return deltas.groupBy("source_file").agg(
            F.sum("received").cast("bigint").alias("received"),
            F.sum("accepted").cast("bigint").alias("accepted"),
        ).withColumn("rejected", F.col("received") - F.col("accepted"))


@contextmanager
def stream_partitions(spark: SparkSession, partitions: int | None):
    """Start a stream with ``partitions`` shuffle partitions.

    A streaming query runs on a clone of the session taken at start, and a
    stateful query keeps its partition count in its checkpoint, so the
    setting is applied only while the query starts and then restored.
    """
    if not partitions:
        yield
        return
    with setting(spark, "spark.sql.shuffle.partitions", str(int(partitions))):
        yield


def default_stream_partitions(spark: SparkSession) -> int:
    """One state and shuffle partition per core of the cluster."""
    return max(1, spark.sparkContext.defaultParallelism)


def _batch_label(name: str, landing_day, epoch_id: int) -> str:
    """``stream-<latest landing day>-<stream>-<epoch>``: fixed by the epoch's
    data, so a replayed epoch rewrites the same partition."""
    return f"stream-{landing_day.isoformat()}-{name}-{epoch_id:08d}"


def _label_pattern(name: str, epoch_id: int) -> str:
    return rf"^stream-\d{{4}}-\d{{2}}-\d{{2}}-{name}-{epoch_id:08d}$"


def make_batch_writer(outputs: StreamOutputs, name: str):
    """The ``foreachBatch`` function of the ingest stream."""
    spark = outputs.spark
    session_tz = spark.conf.get("spark.sql.session.timeZone")

    def process(batch: DataFrame, epoch_id: int) -> None:
        store = outputs.store
        part = f"epoch={epoch_id:08d}"
        outside = ~F.col("batch_id").rlike(_label_pattern(name, epoch_id))
        outcomes = classify_for_store(batch, store, outside, f"{outputs.out_dir}/parsed/{part}", now=run_time())
        outcomes.write.mode("overwrite").parquet(f"{outputs.out_dir}/outcomes/{part}")
        staged = spark.read.parquet(f"{outputs.out_dir}/outcomes/{part}")
        staged.where(F.col("reject_reason").isNotNull()).select(*QUARANTINE_COLUMNS).write.mode(
            "overwrite"
        ).parquet(f"{outputs.out_dir}/quarantine/{part}")
        staged.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("received"),
            F.count(F.when(F.col("reject_reason").isNull(), F.lit(1))).alias("accepted"),
        ).write.mode("overwrite").parquet(f"{outputs.out_dir}/monitor/{part}")
        landing_day = staged.select(F.max(utc_date("received_at", session_tz))).first()[0]
        if landing_day is None:
            return
        accepted = staged.where(F.col("reject_reason").isNull()).select(*ORDER_COLUMNS)
        store.write_batch(accepted, _batch_label(name, landing_day, epoch_id))

    return process


def start_ingest_stream(
    spark: SparkSession,
    source_path: str,
    store: OrderStore,
    out_dir: str,
    checkpoint: str,
    name: str = "ingest",
    glob: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> tuple[StreamingQuery, StreamOutputs]:
    """Start the ingest stream; returns the query and its output readers.

    ``partitions`` sets the stream's shuffle and state partitions (default:
    the session's setting); a restarted stream keeps the count its
    checkpoint recorded.
    """
    if not name.isidentifier():
        raise ValueError(f"stream name must be a plain word: {name!r}")
    outputs = StreamOutputs(spark, out_dir.rstrip("/"), store)
    requests = request_stream(spark, source_path, glob, max_files_per_trigger)
    writer = requests.writeStream.foreachBatch(make_batch_writer(outputs, name)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with stream_partitions(spark, partitions):
        query = writer.start()
    return query, outputs


def start_dedupe_stream(
    spark: SparkSession,
    source_path: str,
    out_dir: str,
    checkpoint: str,
    glob: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Stream landed requests to a Parquet sink with redeliveries dropped.

    The file sink's own log makes the output exactly-once; its readers see
    only committed files. ``partitions`` is as for :func:`start_ingest_stream`.
    """
    requests = request_stream(spark, source_path, glob, max_files_per_trigger)
    writer = requests.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        writer = writer.trigger(availableNow=True)
    with stream_partitions(spark, partitions):
        return writer.start(out_dir)
