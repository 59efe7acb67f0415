"""Orders that one customer sends in quick succession, put together as they land.

Two streams work hand in hand. The first reads the submitted requests and keeps
those that can be cooked, with the customer's phone number. The second groups
them into session windows and passes each session on once it is over. What
lands after its session was passed on stays aside in the first one's output and
is merged in by :meth:`SessionOutputs.sessions`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.ingest import classify_requests
from orderlake.operators.reports import phone_key
from orderlake.session import path_exists
from orderlake.streaming.ingest_stream import request_stream, stream_partitions

_SENT = "request_id long, received_at timestamp, phone string"
_SESSION = "phone string, first_received_at timestamp, last_received_at timestamp, requests long, request_ids array<long>"


def _summed_up(grouped) -> DataFrame:
    return grouped.agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("requests"),
        F.array_sort(F.collect_list("request_id")).alias("request_ids"),
    )


def order_sessions(sent: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessions of ``sent`` (``request_id``, ``received_at``, ``phone``): each request follows
    the one before it within ``gap_minutes``.

    A customer's requests are ordered day by day, and only each day's first and
    last times are put in a row, so one who sends very many is spread over many tasks.
    """
    gap = F.expr(f"interval {int(gap_minutes)} minutes")
    day = Window.partitionBy("phone", "day").orderBy("received_at", "request_id")
    days = Window.partitionBy("phone").orderBy("day")
    rows = sent.withColumn("day", F.to_date("received_at")).withColumn("previous", F.lag("received_at").over(day))
    ends = rows.groupBy("phone", "day").agg(F.max("received_at").alias("last")).withColumn("last_before", F.lag("last").over(days))
    rows = rows.join(ends.select("phone", "day", "last_before"), ["phone", "day"])
    previous = F.coalesce("previous", "last_before")
    rows = rows.withColumn("start", F.when(previous.isNull() | (F.col("received_at") > previous + gap), F.col("received_at")))
    starts = rows.groupBy("phone", "day").agg(F.max("start").alias("start"))
    carried = starts.select("phone", "day", F.max("start").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    rows = rows.withColumn("start", F.max("start").over(day)).join(carried, ["phone", "day"])
    session = F.coalesce("start", "carried").alias("session")
    return _summed_up(rows.select("phone", session, "received_at", "request_id").groupBy("phone", "session")).drop("session")


@dataclass
class SessionOutputs:
    """What the session streams have written."""

    spark: SparkSession
    out_dir: str
    gap_minutes: int

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.out_dir}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def sent(self) -> DataFrame:
        """Every usable request with a phone number."""
        return self._read("sent", _SENT)

    def passed_on(self) -> DataFrame:
        """Sessions as they were passed on when they were over."""
        return self._read("sessions", _SESSION)

    def set_aside(self) -> DataFrame:
        """Requests in no session passed on: late ones, and those whose session is still open."""
        return self.sent().join(self.passed_on().select(F.explode("request_ids").alias("request_id")), "request_id", "left_anti")

    def sessions(self) -> DataFrame:
        """All sessions, as if every request had landed in time.

        Only customers with requests set aside are looked at again, and those of whom
        a late request opened a session close to one passed on before.
        """
        earlier = Window.partitionBy("phone").orderBy("first_received_at", "last_received_at").rowsBetween(Window.unboundedPreceding, -1)
        reach = F.max("last_received_at").over(earlier) + F.expr(f"interval {int(self.gap_minutes)} minutes")
        close = self.passed_on().withColumn("reach", reach).where("first_received_at <= reach")
        again = self.set_aside().select("phone").unionByName(close.select("phone")).distinct()
        redone = order_sessions(self.sent().join(again, "phone", "left_semi"), self.gap_minutes)
        return self.passed_on().join(again, "phone", "left_anti").unionByName(redone)


def _start(spark: SparkSession, rows: DataFrame, path: str, checkpoint: str, available_now: bool, partitions: int | None) -> StreamingQuery:
    writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with stream_partitions(spark, partitions):
        return writer.start(path)


def start_request_times(
    spark: SparkSession,
    source_path: str,
    out_dir: str,
    checkpoint: str,
    glob: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start the first stream: usable requests with their phone number and arrival, each once."""
    usable = classify_requests(request_stream(spark, source_path, glob, max_files_per_trigger)).where("reject_reason is null")
    sent = usable.select("request_id", "received_at", phone_key(F.col("customer_phone_number")).alias("phone"))
    path = f"{out_dir.rstrip('/')}/sent"
    return _start(spark, sent.where("phone is not null"), path, f"{checkpoint}/sent", available_now, partitions)


def start_session_stream(
    spark: SparkSession,
    out_dir: str,
    checkpoint: str,
    gap_minutes: int = 15,
    lateness_minutes: int = 0,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> tuple[StreamingQuery, SessionOutputs]:
    """Start the second stream on the first one's output in ``out_dir``.

    A session is passed on when requests arrive that are later than its end by
    ``gap_minutes`` and ``lateness_minutes``. Open sessions are kept in the checkpoint.
    """
    outputs = SessionOutputs(spark, out_dir.rstrip("/"), gap_minutes)
    reader = spark.readStream.schema(_SENT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    sent = reader.parquet(f"{outputs.out_dir}/sent").withWatermark("received_at", f"{int(lateness_minutes)} minutes")
    window = F.session_window("received_at", f"{int(gap_minutes)} minutes")
    sessions = _summed_up(sent.groupBy("phone", window)).drop("session_window")
    return _start(spark, sessions, f"{outputs.out_dir}/sessions", f"{checkpoint}/sessions", available_now, partitions), outputs
