"""Rebuilding stored-query results while their pieces land in any order.

Nothing marks a result's last piece. A result is therefore judged once none of
its pieces has landed for some minutes: the pieces that land close together form
a session window, whose state the checkpoint keeps. Landing times are those of
the files, so a micro-batch that runs again finds the same sessions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.documents import join_pieces, reassemble
from orderlake.schema import RESULT_FRAGMENT
from orderlake.session import path_exists
from orderlake.streaming.ingest_stream import stream_partitions

_RESULT = ["result_id", "procedure_name", "fragment_count", "document"]
_JUDGED = (
    "result_id long, procedure_name string, fragment_count int, document string, complete boolean,"
    " pieces array<struct<seq:int,fragment:string>>, outcome string, epoch long"
)


@dataclass
class ResultOutputs:
    """What a result stream has judged, and what is still open at the end of its input."""

    spark: SparkSession
    source_path: str
    glob: str | None
    out_dir: str

    def judged(self) -> DataFrame:
        """Results by ``outcome``: ``whole``, ``stale`` (a piece is missing or null) or ``late``
        (landed after its result was judged), with their pieces."""
        if not path_exists(self.spark, f"{self.out_dir}/judged"):
            return self.spark.createDataFrame([], _JUDGED)
        return self.spark.read.schema(_JUDGED).parquet(f"{self.out_dir}/judged")

    def open_results(self) -> DataFrame:
        """Results that were not judged yet, rebuilt from all that has landed."""
        reader = self.spark.read.schema(RESULT_FRAGMENT)
        landed = (reader.option("pathGlobFilter", self.glob) if self.glob else reader).parquet(self.source_path)
        return reassemble(landed.join(self.judged().select("result_id").distinct(), "result_id", "left_anti"))

    def results(self) -> DataFrame:
        """Every whole result once the input has ended."""
        passed_on = self.judged().where("outcome = 'whole'").select(*_RESULT)
        return passed_on.unionByName(self.open_results().where(F.col("complete")).select(*_RESULT))


def start_result_stream(
    spark: SparkSession,
    source_path: str,
    out_dir: str,
    checkpoint: str,
    quiet_minutes: int = 10,
    glob: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    partitions: int | None = None,
) -> tuple[StreamingQuery, ResultOutputs]:
    """Start rebuilding results from the files of pieces in ``source_path``.

    Each result is passed on once, when none of its pieces has landed for
    ``quiet_minutes``; pieces that come later are set aside. Repeated pieces count
    once. Micro-batches write only folders named by their epoch, so stopping and
    restarting loses and repeats nothing.
    """
    outputs = ResultOutputs(spark, source_path, glob, out_dir.rstrip("/"))
    reader = spark.readStream.schema(RESULT_FRAGMENT)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    pieces = reader.parquet(source_path).select("*", F.col("_metadata.file_modification_time").alias("landed_at"))
    sessions = (
        pieces.withWatermark("landed_at", "0 seconds")
        .groupBy("result_id", F.session_window("landed_at", f"{int(quiet_minutes)} minutes"))
        .agg(F.min("procedure_name").alias("procedure_name"), F.collect_set(F.struct("seq", "fragment")).alias("_pieces"))
    )

    def judge(batch: DataFrame, epoch_id: int) -> None:
        part = f"epoch={epoch_id:08d}"
        known = outputs.judged().where(F.col("epoch") < epoch_id).select("result_id").distinct()
        rebuilt = join_pieces(batch, F.col("_pieces").alias("pieces"))
        judged = rebuilt.join(known.withColumn("known", F.lit(True)), "result_id", "left").withColumn(
            "outcome", F.when(F.col("known"), "late").when(F.col("complete"), "whole").otherwise("stale")
        )
        judged.drop("known").write.mode("overwrite").parquet(f"{outputs.out_dir}/judged/{part}")

    writer = sessions.writeStream.outputMode("append").foreachBatch(judge).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with stream_partitions(spark, partitions):
        return writer.start(), outputs
