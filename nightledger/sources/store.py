"""The stored report: ranges of orders, layers of changes, and the logs of versions and runs.

A full run writes the whole report, cut into ranges of order ids. A refresh writes
only a layer: the rows it adds, and the ids whose earlier rows no longer count. Readers
leave those rows out. When layers pile up, :meth:`ReportStore.merge_layers` writes the
ranges that have them anew.

Each run writes to a folder of its own, then appends one row to the commit log.
Readers take the newest committed version, so a run that fails at any point leaves the
previous report readable and unchanged. A version's folder holds

* ``rows``: report rows, one subfolder per range, sorted by order for lookups, with
  Parquet bloom filters;
* ``removed``: ids whose rows in earlier folders no longer count;
* ``customers``: how many rows each customer gained or lost in each range;
* ``ranges``: one row per range of the report, with what became of it and the folders
  that hold its rows.

A range's rows are found through its row in ``ranges``. Only that much reaches the
driver, about as much as Spark lists files to read them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from nightledger.functions.codes import YES, code_is
from nightledger.functions.ranges import NO_ORDER, in_slices, order_range
from nightledger.operators.differences import bag_difference
from nightledger.operators.lookups import MAX_BROADCAST_IDS
from nightledger.schemas import COMMIT_LOG_SCHEMA, REPORT_SCHEMA, RUN_LOG_SCHEMA
from nightledger.session import setting

LOOKUP_SORT = ("customerOrderId", "customerId")
BLOOM_COLUMNS = ("customerId", "customerOrderId")
# Order ids of one range.
ORDERS_PER_RANGE = 1 << 18
# Folders that the rows of one range may be spread over before they are merged.
MAX_LAYERS = 8

KEPT, REWRITTEN, EMPTIED = "kept", "rewritten", "emptied"
PARTS = "array<struct<folder:string,hasRows:boolean>>"
RANGES = f"rangeStart bigint, rowsBefore bigint, rowsAfter bigint, outcome string, parts {PARTS}"
REMOVED = "customerOrderId bigint, returnsOnly boolean, storedVersion bigint"
CUSTOMERS = "customerId bigint, rangeStart bigint, gained bigint, lost bigint"


class StaleVersionError(RuntimeError):
    """Another run has committed since this version was staged."""


@dataclass(frozen=True)
class Version:
    version: int
    folder: str
    run_id: str
    row_count: int
    indexed_from: int
    business_date: dt.date | None = None
    published: bool = False


def new_run_id() -> str:
    return uuid.uuid4().hex


class ReportStore:
    """A report kept as committed versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str, orders_per_range: int = ORDERS_PER_RANGE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = REPORT_SCHEMA
        self.orders_per_range = orders_per_range
        self.made: list[str] = []  # folders that this object has begun to write
        for path, schema in ((self.commits_path, COMMIT_LOG_SCHEMA), (self.run_log_path, RUN_LOG_SCHEMA)):
            try:
                spark.read.schema(schema).parquet(path)
            except AnalysisException:  # the log does not exist yet
                self._append([], schema, path)

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    @property
    def run_log_path(self) -> str:
        return f"{self.root}/run_log"

    def _append(self, rows: list[tuple], schema: StructType, path: str) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)

    def _table(self, folders: Iterable[str], name: str, schema: str | StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/versions/{folder}/{name}" for folder in folders])

    # Versions ------------------------------------------------------------------

    def commits(self) -> DataFrame:
        return self.spark.read.schema(COMMIT_LOG_SCHEMA).parquet(self.commits_path)

    def current(self) -> Version | None:
        """The newest committed version, or None before the first commit."""
        row = self.commits().orderBy(F.desc("version")).first()
        return self._version(row) if row else None

    def _version(self, row) -> Version:
        return Version(row.version, row.folder, row.runId, row.rowCount, row.indexedFrom, row.businessDate, row.published)

    def version(self, number: int) -> Version:
        return self._version(self.commits().where(F.col("version") == number).first())

    def ranges(self, version: Version | None = None) -> DataFrame:
        """``rangeStart, rowsBefore, rowsAfter, outcome`` and ``parts`` of a version's ranges.

        A range that lost its last row is shown by the version that emptied it only.
        """
        version = version or self.current()
        if version is None:
            return self.spark.createDataFrame([], RANGES)
        return self._table([version.folder], "ranges", RANGES)

    # Reading -------------------------------------------------------------------

    def read(self, ranges: set[int] | None = None, version: Version | None = None) -> DataFrame:
        """The live report (or another version), or its rows of some order ranges; empty before the first commit."""
        return self._stored(ranges, version).select(*self.schema.names)

    def _stored(self, ranges: set[int] | None = None, version: Version | None = None) -> DataFrame:
        """The report's rows with ``storedVersion``, the version that wrote them."""
        stored = StructType(list(self.schema.fields)).add("storedVersion", LongType())
        version = version or self.current()
        parts = self.ranges(version).where("rowsAfter > 0").select("rangeStart", "parts").collect() if version else []
        paths, layers = [], set()
        for row in parts:
            if ranges is None or row.rangeStart in ranges:
                paths += [f"{part.folder}/rows/rangeStart={row.rangeStart}" for part in row.parts if part.hasRows]
                layers.update(part.folder for part in row.parts[1:])
        if not paths:
            return self.spark.createDataFrame([], stored)
        if ranges is None and not layers and all(row.parts[0].folder == version.folder for row in parts):
            paths = [f"{version.folder}/rows"]  # all of one folder
        rows = self.spark.read.schema(stored).parquet(*[f"{self.root}/versions/{path}" for path in paths])
        return self._without(rows, self._table(sorted(layers), "removed", REMOVED)) if layers else rows

    def _without(self, rows: DataFrame, removed: DataFrame) -> DataFrame:
        """``rows`` less those that a later version has removed.

        Versions are taken together as long as their ids are few enough to be sent to every task. Only a
        version that removed more than that has the report's rows shuffled.
        """
        batches, size = [], 0
        for version, count in sorted(removed.groupBy("storedVersion").count().collect()):
            size += count
            if not batches or size > MAX_BROADCAST_IDS:
                batches.append([])
                size = count
            batches[-1].append(version)
        for versions in batches:
            some = removed.where(F.col("storedVersion").isin(versions))
            last = some.groupBy(F.col("customerOrderId").alias("removedId")).agg(
                F.max(F.when(~F.col("returnsOnly"), F.col("storedVersion"))).alias("removedIn"),
                F.max("storedVersion").alias("returnsRemovedIn"),
            )
            last = _to_all(last, some)
            gone = F.when(code_is("returnOrderInd", YES), F.col("returnsRemovedIn")).otherwise(F.col("removedIn")) > F.col("storedVersion")
            rows = rows.join(last, (F.col("customerOrderId") == F.col("removedId")) & gone, "left_anti")
        return rows

    def customer_index(self) -> DataFrame:
        """``customerId, rangeStart, reportRows``: where each customer's report rows are stored."""
        version = self.current()
        if version is None:
            return self.spark.createDataFrame([], "customerId bigint, rangeStart bigint, reportRows bigint")
        since = self.commits().where(F.col("version") >= version.indexed_from).select("folder").collect()
        changes = self._table([row.folder for row in since], "customers", CUSTOMERS)
        return changes.groupBy("customerId", "rangeStart").agg((F.sum("gained") - F.sum("lost")).alias("reportRows")).where("reportRows > 0")

    def ranges_of_customer(self, customer_id: int) -> set[int]:
        """The order ranges that hold rows of a customer. The index is sorted, so little of it is read."""
        found = self.customer_index().where(F.col("customerId") == F.lit(customer_id).cast("bigint"))
        return {row.rangeStart for row in found.select("rangeStart").collect()}

    # Writing -------------------------------------------------------------------

    def stage(self, rows: DataFrame | Iterable[DataFrame], run_id: str, after_each: Callable[[], None] = lambda: None) -> Version:
        """Write a whole new report as a version that is not yet visible.

        Given several frames, they are written one after the other, and ``after_each`` is
        called after each.
        """
        base, folder = self._begin(run_id)
        for piece in [rows] if isinstance(rows, DataFrame) else rows:
            self._write_rows(piece, folder, _next(base))
            after_each()
        return self._finish(base, folder, run_id, self._count(self._written(folder), "gained"))

    def stage_changes(self, added: DataFrame, removed: DataFrame, run_id: str, publish: bool = False) -> Version:
        """Write a layer as a version that is not yet visible: rows to add, and orders to remove before.

        ``removed`` has ``customerOrderId`` and ``returnsOnly``: whether only the order's
        rows that are stored as returns go. Only the new rows are written, and of the
        stored ones only the removed ids' ranges are read. With ``publish``, the version also
        lists the rows that changed, see :meth:`changes`.
        """
        base, folder = self._begin(run_id)
        path, number = f"{self.root}/versions/{folder}", _next(base)
        keyed = removed.select("customerOrderId", "returnsOnly", F.lit(number).cast("bigint").alias("storedVersion"))
        keyed.write.parquet(f"{path}/removed")
        self._write_rows(added, folder, number)

        removed, written = self._table([folder], "removed", REMOVED), self._written(folder)
        touched = removed.select(self._range().alias("start")).distinct()
        stored = self._stored({row.start for row in touched.collect()}, base)
        ids = removed.groupBy(F.col("customerOrderId").alias("removedId")).agg(F.min("returnsOnly").alias("returnsOnly"))
        ids = _to_all(ids, removed)
        gone = stored.join(ids, (F.col("customerOrderId") == F.col("removedId")) & (~F.col("returnsOnly") | code_is("returnOrderInd", YES)), "left_semi")
        if publish:
            bag_difference(gone.select(*self.schema.names), written.select(*self.schema.names)).write.parquet(f"{path}/changes")
        lost = self._count(gone.withColumn("rangeStart", self._range()), "lost")
        counts = self._count(written, "gained").unionByName(lost, allowMissingColumns=True)
        return self._finish(base, folder, run_id, counts, layer=True, published=publish)

    def merge_layers(self, committed_at: dt.datetime, most: int = MAX_LAYERS) -> Version | None:
        """Write the ranges whose rows are spread over more than ``most`` folders anew.

        The report's rows stay as they are. Returns the new version, or None if no range needs it.
        """
        base = self.current()
        deep = self.ranges(base).where(F.size("parts") > most).select("rangeStart").collect() if base else []
        if not deep:
            return None
        starts, run_id = {row.rangeStart for row in deep}, new_run_id()
        _, folder = self._begin(run_id)
        self._write_rows(self.read(starts, base), folder, _next(base))
        # The index is written whole, so that it needs no earlier folder.
        index = self.customer_index().select("customerId", "rangeStart", F.col("reportRows").alias("gained"), F.lit(0).cast("bigint").alias("lost"))
        self._write_customers(index, folder)
        here = F.array(F.struct(F.lit(folder).alias("folder"), F.lit(True).alias("hasRows")))
        merged = F.when(F.col("rangeStart").isin(starts), here).otherwise(F.col("parts"))
        kept = self.ranges(base).where("rowsAfter > 0")
        kept = kept.select("rangeStart", F.col("rowsAfter").alias("rowsBefore"), "rowsAfter", F.lit(KEPT).alias("outcome"), merged.alias("parts"))
        kept.coalesce(1).write.parquet(f"{self.root}/versions/{folder}/ranges")
        merged_version = Version(_next(base), folder, run_id, base.row_count, _next(base), base.business_date)
        return self.commit(merged_version, "merge", base.business_date, committed_at)

    def append_rows(self, rows: DataFrame, committed_at: dt.datetime) -> Version:
        """Commit a version with ``rows`` added, complete through the same date as before.

        Only the new rows are written. A failed append leaves the live report as it was."""
        cur = self.current()
        if cur is None:
            raise RuntimeError(f"no committed report under {self.root}")
        nothing = self.spark.createDataFrame([], "customerOrderId bigint, returnsOnly boolean")
        staged = self.stage_changes(rows, nothing, new_run_id())
        return self.commit(staged, "append", cur.business_date, committed_at)

    def commit(self, version: Version, mode: str, business_date: dt.date | None, committed_at: dt.datetime) -> Version:
        """Make a staged version the live report (one appended commit row).

        A version that was staged on an older report than the live one is refused: it
        would undo what was committed in between.
        """
        if version.version != _next(self.current()):
            raise StaleVersionError(f"version {version.version} was staged before the live version was committed")
        row = (
            version.version, version.run_id, version.folder, mode, business_date, committed_at,
            version.row_count, version.indexed_from, version.published,
        )
        self._append([row], COMMIT_LOG_SCHEMA, self.commits_path)
        return replace(version, business_date=business_date)

    def _range(self) -> Column:
        return order_range(F.col("customerOrderId"), self.orders_per_range)

    def _begin(self, run_id: str) -> tuple[Version | None, str]:
        """The version to build on, and a new folder. Each attempt has its own, so a stopped run can be repeated."""
        base = self.current()
        folder = f"v{_next(base):08d}-{run_id}-{uuid.uuid4().hex[:8]}"
        self.made.append(folder)
        return base, folder

    def _write_rows(self, rows: DataFrame, folder: str, number: int) -> None:
        """Write rows by range. Slices are fixed by the id, so no pass is needed to find their bounds.

        Rows that were built for the store lie in these slices already. The setting lets their joins, whose
        keys are the slice and the order, keep them there, and Spark then leaves out the shuffle before the write.
        """
        stored = rows.select(*self.schema.names, F.lit(number).cast("bigint").alias("storedVersion"), self._range().alias("rangeStart"))
        writer = in_slices(stored, "customerOrderId").sortWithinPartitions("rangeStart", *LOOKUP_SORT).write.mode("append").partitionBy("rangeStart").option("compression", "zstd")
        for col in BLOOM_COLUMNS:
            writer = writer.option(f"parquet.bloom.filter.enabled#{col}", "true")
        with setting(self.spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
            writer.parquet(f"{self.root}/versions/{folder}/rows")

    def _written(self, folder: str) -> DataFrame:
        return self._table([folder], "rows", StructType(list(self.schema.fields)).add("rangeStart", LongType()))

    def _count(self, rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("customerId", "rangeStart").agg(F.count("*").alias(name))

    def _write_customers(self, counts: DataFrame, folder: str) -> None:
        counts.repartitionByRange("customerId").sortWithinPartitions("customerId").write.parquet(f"{self.root}/versions/{folder}/customers")

    def _finish(self, base: Version | None, folder: str, run_id: str, counts: DataFrame, layer: bool = False, published: bool = False) -> Version:
        """Write the customer counts and what became of each range."""
        none = F.lit(0).cast("bigint")
        numbers = [F.coalesce(name, none).alias(name) if name in counts.columns else none.alias(name) for name in ("gained", "lost")]
        self._write_customers(counts.select("customerId", "rangeStart", *numbers), folder)
        changed = self._table([folder], "customers", CUSTOMERS).groupBy("rangeStart").agg(F.sum("gained").alias("gained"), F.sum("lost").alias("lost"))

        before = self.ranges(base).where("rowsAfter > 0").select("rangeStart", F.col("rowsAfter").alias("rowsBefore"), "parts")
        rows_before, gained = F.coalesce("rowsBefore", F.lit(0)), F.coalesce("gained", F.lit(0))
        here = F.array(F.struct(F.lit(folder).alias("folder"), (gained > 0).alias("hasRows")))
        if layer:
            rows_after, touched = rows_before + gained - F.coalesce("lost", F.lit(0)), F.col("gained").isNotNull()
            parts = F.when(touched, F.concat(F.coalesce("parts", F.array().cast(PARTS)), here)).otherwise(F.col("parts"))
        else:
            rows_after, touched, parts = gained, F.lit(True), here
        outcome = F.when(rows_after == 0, EMPTIED).when(touched, REWRITTEN).otherwise(KEPT)
        ranges = before.join(changed, "rangeStart", "full").select(
            "rangeStart", rows_before.alias("rowsBefore"), rows_after.alias("rowsAfter"), outcome.alias("outcome"),
            F.when(rows_after > 0, parts).otherwise(F.array().cast(PARTS)).alias("parts"),
        )
        ranges.write.parquet(f"{self.root}/versions/{folder}/ranges")
        total = self._table([folder], "ranges", RANGES).agg(F.sum("rowsAfter")).first()[0] or 0
        return Version(_next(base), folder, run_id, total, base.indexed_from if layer and base else _next(base), published=published)

    # Changes and clean-up --------------------------------------------------------

    def changes(self, business_date: dt.date) -> DataFrame:
        """Report rows that the refreshes of a date removed and added, for copies kept elsewhere.

        Each row has all report columns, ``change`` (``delete`` or ``insert``) and ``copies``.
        Rows that were replaced by equal ones do not appear. A refresh that is repeated
        publishes only what differs from its first run. The changes become visible with the
        report itself.
        """
        published = self.commits().where(F.col("published") & (F.col("businessDate") == F.lit(business_date))).orderBy("version").select("folder")
        folders = [row.folder for row in published.collect()]
        schema = StructType(list(self.schema.fields)).add("copies", LongType())
        rows = self._table(folders, "changes", schema) if folders else self.spark.createDataFrame([], schema)
        change = F.when(F.col("copies") > 0, "insert").otherwise("delete")
        return rows.select(*self.schema.names, change.alias("change"), F.abs("copies").alias("copies"))

    def rebuilt_orders(self, version: Version | None = None) -> DataFrame:
        """``customerOrderId`` of the orders that a refresh removed and built again."""
        version = version or self.current()
        return self._table([version.folder], "removed", REMOVED).select("customerOrderId").distinct()

    def readable(self, number: int) -> bool:
        """Whether a committed version can still be read."""
        try:
            self.ranges(self.version(number))
        except AnalysisException:
            return False
        return True

    def clean_up(self) -> list[str]:
        """Delete what the live report does not need, and return the version folders that lost data.

        Only folders that this object has begun to write are deleted, those of failed runs
        included. Data that the live report shares with older versions stays, and so do
        published changes. Everything deleted is of no use to the live report, so stopping
        midway does no harm, and a second call finds nothing. Readers of older versions must have finished.
        """
        cur = self.current()
        ranges = self.ranges(cur).where("rowsAfter > 0").collect()
        needed = {f"{part.folder}/rows/rangeStart={row.rangeStart}" for row in ranges for part in row.parts if part.hasRows}
        needed |= {f"{part.folder}/removed" for row in ranges for part in row.parts[1:]} | {f"{cur.folder}/{name}" for name in ("ranges", "rows")}
        commits = self.commits().select("version", "folder", "published").collect()
        needed |= {f"{row.folder}/customers" for row in commits if row.version >= cur.indexed_from}
        needed |= {f"{row.folder}/changes" for row in commits if row.published}

        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(f"{self.root}/versions")
        files = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        cleared = {}  # in the order of the sweep

        def sweep(path: str) -> None:
            if path in needed:
                return
            place = jvm.org.apache.hadoop.fs.Path(root, path)
            if any(need.startswith(f"{path}/") for need in needed):
                for child in files.listStatus(place):
                    if child.isDirectory():
                        sweep(f"{path}/{child.getPath().getName()}")
            elif files.delete(place, True):
                cleared[f"{self.root}/versions/{path.split('/')[0]}"] = True

        for folder in self.made:
            sweep(folder)
        return list(cleared)

    # Run log -------------------------------------------------------------------

    def run_log(self) -> DataFrame:
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(self.run_log_path)

    def append_run_log(self, rows: list[tuple]) -> None:
        if rows:
            self._append(rows, RUN_LOG_SCHEMA, self.run_log_path)


def _next(base: Version | None) -> int:
    return base.version + 1 if base else 1


def _to_all(ids: DataFrame, removed: DataFrame) -> DataFrame:
    """``ids``, sent to every task if ``removed``, from which they come, is small: the report's rows then stay in place."""
    return F.broadcast(ids) if removed.count() <= MAX_BROADCAST_IDS else ids
