"""Runnable report jobs: full rebuild, daily refresh, catch-up, migration, appends.

Every job writes all that it changes into a new report version before it
commits, so a failure leaves the previous report readable and unchanged, and
every report job appends its progress markers to the run log.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.codes import ELIGIBLE_ORDER_CODES
from nightledger.functions.dates import business_date as yesterday
from nightledger.operators.maintenance import WidthError, by_position, migrate_report
from nightledger.operators.orders import CHANNELS, KINDS
from nightledger.operators.reach import reached_orders, sources_of_orders
from nightledger.operators.refresh import removed_orders
from nightledger.operators.report import build_report
from nightledger.session import shared_dir
from nightledger.sources.store import ReportStore, Version, new_run_id
from nightledger.sources.tables import Sources

FULL = "full"
INCREMENTAL = "incremental"
MODES = (FULL, INCREMENTAL)

LOG_CODE = "EOD Event"
# Thirteen markers per run: 1 after old rows are dropped, 2-7 after the six
# branches, 8-12 after the inserts, and a final end marker.
STEP_LABELS = tuple(f"Step {n}" for n in range(1, 13)) + ("Step end",)


def utc_now() -> dt.datetime:
    """Current UTC time as a zone-free timestamp."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass
class StepLog:
    """Progress markers of one run, timed by ``clock`` and never decreasing."""

    run_id: str
    clock: Callable[[], dt.datetime] = utc_now
    rows: list[tuple] = field(default_factory=list)

    def mark(self, *steps: int) -> None:
        for step in steps:
            now = self.clock()
            if self.rows and now < self.rows[-1][2]:
                now = self.rows[-1][2]
            self.rows.append((self.run_id, step, now, LOG_CODE, STEP_LABELS[step - 1]))


@dataclass(frozen=True)
class RunResult:
    run_id: str
    mode: str
    version: Version
    rows: int
    business_date: dt.date | None
    log: list[tuple]


def _run(
    store: ReportStore,
    mode: str,
    stage: Callable[[str, StepLog], Version],
    business_date: dt.date | None,
    clock: Callable[[], dt.datetime],
    run_id: str | None = None,
) -> RunResult:
    """Commit the version that ``stage`` writes, and log the run's progress up to where it got."""
    run_id = run_id or new_run_id()
    log = StepLog(run_id, clock)
    try:
        log.mark(1)
        staged = stage(run_id, log)
        log.mark(*range(len(log.rows) + 1, 8))
        committed = store.commit(staged, mode, business_date, clock())
        log.mark(*range(8, 14))
        return RunResult(run_id, mode, committed, committed.row_count, business_date, list(log.rows))
    finally:
        store.append_run_log(log.rows)


def run_report(
    store: ReportStore,
    src: Sources,
    mode: str = FULL,
    business_date: dt.date | None = None,
    clock: Callable[[], dt.datetime] = utc_now,
    run_id: str | None = None,
    eligible: tuple[str, ...] = ELIGIBLE_ORDER_CODES,
    by_branch: bool = False,
    publish: bool = False,
) -> RunResult:
    """Refresh the stored report: ``full`` rebuilds every row, ``incremental``
    replaces the orders changed on ``business_date`` (default: yesterday, UTC).
    Both record that date as the one the report is complete through.

    A full run writes all branches in one pass, and their progress markers follow it.
    With ``by_branch`` it writes them one after the other, each followed by its own marker;
    this takes about three times as long. With ``publish``, an incremental run also lists
    the rows that it changed (see :meth:`ReportStore.changes`). Any other mode raises
    :class:`ValueError` before anything is read or written.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    day = business_date or yesterday()

    def whole(run: str, log: StepLog) -> Version:
        if not by_branch:
            return store.stage(build_report(src, eligible=eligible, for_store=True), run)
        branches = [build_report(src, (kind,), (channel,), eligible, for_store=True) for kind in KINDS for channel in CHANNELS]
        return store.stage(branches, run, lambda: log.mark(len(log.rows) + 1))

    def changed(run: str, log: StepLog) -> Version:
        shared_dir(store.spark)
        removed = removed_orders(src, day).checkpoint()
        rebuilt = build_report(sources_of_orders(src, removed), eligible=eligible, changed_day=day)
        return store.stage_changes(rebuilt, removed, run, publish)

    result = _run(store, mode, whole if mode == FULL else changed, day, clock, run_id)
    if mode == INCREMENTAL:
        store.merge_layers(clock())
    return result


def run_source_refresh(
    store: ReportStore,
    before: Sources,
    after: Sources,
    business_date: dt.date | None = None,
    clock: Callable[[], dt.datetime] = utc_now,
    publish: bool = False,
) -> RunResult:
    """Bring the report from the sources ``before`` to the sources ``after``, whatever changed in them.

    Only orders that an added or deleted row of any table can reach are rebuilt. Their
    ids are kept with the new version (:meth:`ReportStore.rebuilt_orders`). All other
    orders keep their stored rows.
    """

    def changed(run: str, log: StepLog) -> Version:
        reached = reached_orders(before, after).checkpoint()
        rebuilt = build_report(sources_of_orders(after, reached), order_ids=reached)
        return store.stage_changes(rebuilt, reached.withColumn("returnsOnly", F.lit(False)), run, publish)

    shared_dir(store.spark)
    result = _run(store, "sources", changed, business_date, clock)
    store.merge_layers(clock())
    return result


def run_catch_up(
    store: ReportStore,
    src: Sources,
    target: dt.date,
    last_completed: dt.date | None = None,
    clock: Callable[[], dt.datetime] = utc_now,
    stop_after: dt.date | None = None,
) -> list[RunResult]:
    """Apply the daily refresh for every date after the last completed one up to
    ``target``, in order; each day is committed before the next starts.

    ``last_completed`` defaults to the business date of the newest commit, so a
    stopped catch-up resumes where it left off. ``stop_after`` ends the run
    early after that date (for planned pauses).
    """
    if last_completed is None:
        cur = store.current()
        if cur is None or cur.business_date is None:
            raise ValueError("no recorded business date to resume from; pass last_completed")
        last_completed = cur.business_date
    results = []
    day = last_completed + dt.timedelta(days=1)
    while day <= target:
        results.append(run_report(store, src, INCREMENTAL, day, clock))
        if stop_after is not None and day >= stop_after:
            break
        day += dt.timedelta(days=1)
    return results


def record_baseline(
    store: ReportStore,
    report: DataFrame,
    business_date: dt.date | None,
    clock: Callable[[], dt.datetime] = utc_now,
) -> Version:
    """Store an existing report as the live version (e.g. when adopting a report
    built elsewhere), recording the business date it is complete through."""
    staged = store.stage(report, new_run_id())
    return store.commit(staged, "import", business_date, clock())


def run_migration(spark: SparkSession, old: DataFrame, target_root: str) -> ReportStore:
    """Migrate an old 23-column report into a new store at ``target_root``.

    The old report is read, never modified. The migrated rows are written with
    the lookup layout, beside an empty run-log table.
    """
    store = ReportStore(spark, target_root)
    record_baseline(store, migrate_report(old), None)
    return store


def append_to_report(store: ReportStore, frame: DataFrame, clock: Callable[[], dt.datetime] = utc_now) -> None:
    """Append ``frame``'s rows to the live report by column position.

    A frame of the wrong width raises :class:`WidthError` before anything is
    written, leaving the report unchanged.
    """
    rows = by_position(frame, store.schema)
    store.append_rows(rows, clock())


__all__ = [
    "FULL",
    "INCREMENTAL",
    "RunResult",
    "StepLog",
    "WidthError",
    "append_to_report",
    "record_baseline",
    "run_catch_up",
    "run_migration",
    "run_report",
    "run_source_refresh",
]
