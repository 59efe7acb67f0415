"""The nested order store: one Parquet table laid out as ``batch_id=<label>/``.

An order and its lines are one row, so a write needs no multi-table
transaction. Every load writes its own batch partition; rerunning a load
replaces that partition only. Files are sorted by ``id`` inside each
partition so Parquet row-group statistics skip most of a batch for a lookup.
The store may be seeded with orders stored earlier elsewhere (for example a
database export with a ``batch_id`` column); reads return both.

Streaming leaves many small files. :meth:`OrderStore.compact` copies the batches
written since the last time into a folder of their own under ``_merged``, with an
id table beside them, and then writes one small record that names them. Readers
go by the records, so they see a batch as it was or merged, never both or half.
A batch that is written again afterwards leaves a note and is read from its own
folder until it is merged anew. No file is deleted; those that readers no longer
open are in the folders of merged batches.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.ids import id_key
from orderlake.operators.joins import bounded_broadcast
from orderlake.schema import ORDER_COLUMNS, STORED_ORDER
from orderlake.session import path_exists
from orderlake.sources.files import list_names, make_folder, read_text, write_text

_LABEL = re.compile(r"^[A-Za-z0-9][A-Za-z0-9_.:-]*$")
# Target rows per written file when a load spans many labels.
ROWS_PER_FILE = 500_000
# Ids per partition of an id table, and the most partitions it may have.
IDS_PER_PARTITION = 1_000_000
MAX_ID_PARTITIONS = 4_096
# Largest set of ids that is broadcast to the ids of the store.
WANTED_IDS = 5_000_000

_IDS = "id string, batch_id string, part int"


def check_batch_label(batch_id: str) -> str:
    if not isinstance(batch_id, str) or not _LABEL.match(batch_id):
        raise ValueError(f"invalid batch label: {batch_id!r}")
    return batch_id


@dataclass(frozen=True)
class Merge:
    """Batches that were merged together, as their record names them."""

    path: str
    labels: frozenset[str]  # the batches it stands for
    seen: frozenset[str]  # notes of changes that it has taken in
    parts: int  # partitions of its id table


def id_part(key: Column, parts: int) -> Column:
    """The partition of an id table that holds a lower-case id."""
    return (F.crc32(key.cast("binary")) % F.lit(parts)).cast("int")


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


class OrderStore:
    """A nested order store rooted at ``path``, optionally seeded."""

    def __init__(self, spark: SparkSession, path: str, seed: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.seed = seed

    def batch_path(self, batch_id: str) -> str:
        return f"{self.path}/batch_id={check_batch_label(batch_id)}"

    def _merges(self) -> list[Merge]:
        """What was merged so far, newest first."""
        records = sorted((n for n in list_names(self.spark, f"{self.path}/_merged") if n.endswith(".json")), reverse=True)
        found = []
        for name in records:
            r = json.loads(read_text(self.spark, f"{self.path}/_merged/{name}"))
            found.append(Merge(f"{self.path}/_merged/{r['folder']}", frozenset(r["labels"]), frozenset(r["seen"]), r["parts"]))
        return found

    def _labels(self) -> set[str]:
        """The batches that have a folder of their own."""
        names = list_names(self.spark, self.path)
        return {unquote(n.removeprefix("batch_id=")) for n in names if n.startswith("batch_id=")}

    def _notes(self) -> frozenset[str]:
        return frozenset(list_names(self.spark, f"{self.path}/_merged/changes"))

    def _current(self) -> tuple[set[str], list[tuple[Merge, frozenset[str]]]]:
        """Batches to read from their own folders, and those to read from each merge."""
        notes, taken, merged = self._notes(), set(), []
        for merge in self._merges():
            changed = {n.rsplit("~", 1)[0] for n in notes - merge.seen}
            valid = frozenset(merge.labels - changed - taken)
            taken |= valid
            if valid:
                merged.append((merge, valid))
        return self._labels() - taken, merged

    @contextmanager
    def _noting(self, labels: Iterable[str]):
        """Note before and after a write that these batches are no longer as they were merged."""

        def note() -> None:
            if path_exists(self.spark, f"{self.path}/_merged"):  # else nothing was ever merged
                for label in labels:
                    write_text(self.spark, f"{self.path}/_merged/changes/{label}~{uuid.uuid4().hex}", "")

        note()
        yield
        note()

    def _read_own(self, labels: Iterable[str] | None = None) -> DataFrame:
        """Batches from their own folders; all without ``labels``."""
        reader = self.spark.read.schema(STORED_ORDER).option("basePath", self.path)
        return reader.parquet(*([self.path] if labels is None else map(self.batch_path, sorted(labels)))).select(*STORED_ORDER.fieldNames())

    def _written(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], STORED_ORDER)
        if not path_exists(self.spark, f"{self.path}/_merged"):
            return self._read_own()
        own, merged = self._current()
        frames = [self._read_own(own)] if own else []
        for merge, valid in merged:
            orders = self.spark.read.schema(STORED_ORDER).parquet(f"{merge.path}/orders").select(*STORED_ORDER.fieldNames())
            frames.append(_only(orders, valid, merge.labels))
        return _union(frames) if frames else self.spark.createDataFrame([], STORED_ORDER)

    def known_ids(self, wanted: DataFrame, outside: Column | None = None) -> DataFrame:
        """``id`` (lower case) and ``batch_id`` of the stored orders whose id is in ``wanted``.

        ``wanted`` has lower-case ids in its column ``id`` and is read several
        times. ``outside``, a condition on ``batch_id``, leaves written batches
        out, so that a retried batch ignores itself. The seed counts whatever its
        labels are: no write here replaces it. Merged batches are looked up in the
        partitions of their id tables that the wanted ids fall into; of all others
        the id column is read.
        """
        keys = wanted.select("id").where(F.col("id").isNotNull()).distinct()
        own, merged = self._current() if path_exists(self.spark, self.path) else (set(), [])
        frames = [self._read_own(own if merged else None).select(id_key("id").alias("id"), "batch_id")] if own else []
        for merge, valid in merged:
            parts = [r[0] for r in keys.select(id_part(F.col("id"), merge.parts)).distinct().collect()]
            ids = self.spark.read.schema(_IDS).parquet(f"{merge.path}/ids").where(F.col("part").isin(parts))
            frames.append(_only(ids, valid, merge.labels).select("id", "batch_id"))
        if outside is not None:
            frames = [f.where(outside) for f in frames]
        if self.seed is not None:
            frames.append(self.seed.select(id_key("id").alias("id"), "batch_id"))
        if not frames:
            return self.spark.createDataFrame([], "id string, batch_id string")
        return _union(frames).join(bounded_broadcast(keys, WANTED_IDS), "id", "left_semi")

    def find(self, wanted: DataFrame) -> DataFrame:
        """The stored orders whose id is in ``wanted`` (see :meth:`known_ids`); only batches that hold one are read."""
        labels = [r[0] for r in self.known_ids(wanted).select("batch_id").distinct().collect()]
        keys = wanted.select(F.col("id").alias("_wanted")).distinct()
        orders = self.read().where(F.col("batch_id").isin(labels))
        return orders.join(bounded_broadcast(keys, WANTED_IDS), id_key("id") == F.col("_wanted"), "left_semi")

    def read(self, include_batch: bool = True) -> DataFrame:
        """All stored orders; a missing store folder reads as an empty store."""
        df = self._with_seed(self._written())
        return df if include_batch else df.select(*ORDER_COLUMNS)

    def _with_seed(self, written: DataFrame) -> DataFrame:
        if self.seed is None:
            return written
        return self.seed.select(*STORED_ORDER.fieldNames()).unionByName(written)

    def read_outside(self, labels: DataFrame) -> DataFrame:
        """As :meth:`read_excluding`, for all the ``batch_id`` in ``labels``."""
        return self._with_seed(self._written().join(labels, "batch_id", "left_anti").select(*STORED_ORDER.fieldNames()))

    def read_batch(self, batch_id: str) -> DataFrame:
        check_batch_label(batch_id)
        return self._written().where(F.col("batch_id") == F.lit(batch_id))

    def write_batch(self, orders: DataFrame, batch_id: str) -> int:
        """Write ``orders`` as batch ``batch_id``, replacing any earlier copy.

        Returns the number of rows written, counted as they are written.
        """
        obs = Observation(f"store_write_{check_batch_label(batch_id).replace('-', '_')}")
        counted = orders.select(*ORDER_COLUMNS).observe(obs, F.count(F.lit(1)).alias("rows"))
        with self._noting([batch_id]):
            counted.sortWithinPartitions("id").write.mode("overwrite").parquet(self.batch_path(batch_id))
        return int(obs.get.get("rows", 0))

    def write_batches(
        self,
        orders: DataFrame,
        label_rows: DataFrame | None = None,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> int:
        """Write rows carrying their own ``batch_id``, one partition per label.

        Only the labels present are replaced (dynamic partition overwrite).
        Rows are hash-partitioned on (batch_id, salt): a label gets one salt
        per ``rows_per_file`` of its expected rows, so each label is written
        as a few files of bounded size and a label holding a large share of
        the rows is spread over several tasks. ``label_rows`` (batch_id,
        count) gives the expected rows per label, typically counted from a
        cheaper source than ``orders``; without it every label gets one salt.
        Returns the rows written, counted as they are written.
        """
        labels = []
        if path_exists(self.spark, f"{self.path}/_merged"):
            labels = [r[0] for r in (orders if label_rows is None else label_rows).select("batch_id").distinct().collect()]
        with self._noting(labels):
            return _write_by_label(orders, self.path, label_rows, rows_per_file)

    def _next_merge(self) -> str:
        """A new folder under ``_merged``; from now on, writers leave notes."""
        numbers = [int(n[:8]) for n in list_names(self.spark, f"{self.path}/_merged") if n[:8].isdigit()]
        folder = f"{max(numbers, default=0) + 1:08d}-{uuid.uuid4().hex}"
        make_folder(self.spark, f"{self.path}/_merged/changes")
        make_folder(self.spark, f"{self.path}/_merged/{folder}")
        return folder

    def _merge(self, orders: DataFrame, folder: str, labels: set[str], seen: frozenset[str], counts: DataFrame, rows_per_file: int) -> int:
        """Write orders and their id table into ``folder``, then the record that readers go by."""
        path = f"{self.path}/_merged/{folder}"
        rows = _write_by_label(orders, f"{path}/orders", counts, rows_per_file)
        parts = min(MAX_ID_PARTITIONS, 1 + rows // IDS_PER_PARTITION)
        written = self.spark.read.schema(STORED_ORDER).parquet(f"{path}/orders")
        ids = written.select(id_key("id").alias("id"), "batch_id").withColumn("part", id_part(F.col("id"), parts))
        ids.repartition(parts, "part").sortWithinPartitions("part", "id").write.partitionBy("part").parquet(f"{path}/ids")
        record = {"folder": folder, "labels": sorted(labels), "seen": sorted(seen), "parts": parts}
        write_text(self.spark, f"{path}.json", json.dumps(record))
        return rows

    def compact(self, again: bool = False, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
        """Merge the small files of each batch written since the last time, and list their ids.

        With ``again``, what was merged before is merged too, so that readers open
        one folder in place of one for each run. Returns ``batch_id``, ``orders``,
        ``files_before`` and ``files_after`` of the batches it merged; none are left
        to merge after a run without new batches. A run that breaks off leaves the
        store as it was, and the next one starts afresh.
        """
        report = "batch_id string, orders long, files_before long, files_after long"
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], report)
        folder = self._next_merge()
        seen = self._notes()
        own, merged = self._current()
        labels = own.union(*(valid for _, valid in merged)) if again else own
        if not own:
            return self.spark.createDataFrame([], report)
        orders = self._written() if again else self._read_own(own)
        before = _files_by_label(orders)
        self._merge(orders, folder, labels, seen, before.select("batch_id", F.col("orders").alias("count")), rows_per_file)
        after = _files_by_label(self.spark.read.schema(STORED_ORDER).parquet(f"{self.path}/_merged/{folder}/orders"))
        return before.withColumnRenamed("files", "files_before").join(
            after.select("batch_id", F.col("files").alias("files_after")), "batch_id"
        )

    def replace(self, orders: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> int:
        """Put ``orders`` (with their ``batch_id``) in the place of all that the store holds.

        Readers get the old orders until all new ones are written. Returns the rows written.
        """
        folder = self._next_merge()
        seen = self._notes()
        counts = _files_by_label(orders).select("batch_id", F.col("orders").alias("count"))
        labels = self._labels().union(*(m.labels for m in self._merges()), (r["batch_id"] for r in counts.collect()))
        return self._merge(orders, folder, labels, seen, counts, rows_per_file)


def _only(rows: DataFrame, valid: frozenset[str], labels: frozenset[str]) -> DataFrame:
    """Rows of the valid batches, by whichever list is shorter."""
    gone = labels - valid
    if not gone:
        return rows
    return rows.where(F.col("batch_id").isin(*valid) if len(valid) < len(gone) else ~F.col("batch_id").isin(*gone))


def _files_by_label(orders: DataFrame) -> DataFrame:
    """Orders and files of each batch, counted now: what is written later does not change them."""
    per_file = orders.groupBy("batch_id", F.input_file_name().alias("file")).agg(F.count(F.lit(1)).alias("n"))
    counted = per_file.groupBy("batch_id").agg(F.sum("n").alias("orders"), F.count(F.lit(1)).alias("files"))
    return orders.sparkSession.createDataFrame(counted.collect(), counted.schema)


def _write_by_label(orders: DataFrame, path: str, label_rows: DataFrame | None, rows_per_file: int) -> int:
    """Write rows as one folder a batch, in files of about ``rows_per_file``."""
    rows = orders.select(*STORED_ORDER.fieldNames())
    if label_rows is not None:
        salts = label_rows.select(
            "batch_id",
            F.greatest(F.lit(1), F.ceil(F.col("count") / F.lit(rows_per_file))).cast("int").alias("_salts"),
        )
        rows = rows.join(bounded_broadcast(salts), "batch_id", "left").withColumn(
            "_salt", F.pmod(F.xxhash64("id"), F.coalesce(F.col("_salts"), F.lit(1)))
        )
    else:
        rows = rows.withColumn("_salt", F.lit(0))
    obs = Observation("store_write_batches")
    (
        rows.repartition("batch_id", "_salt")
        .drop("_salts", "_salt")
        .observe(obs, F.count(F.lit(1)).alias("rows"))
        .sortWithinPartitions("batch_id", "id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )
    return int(obs.get.get("rows", 0))
