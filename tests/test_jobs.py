import datetime as dt
import tempfile

import pytest

from fixture import make_sources
from nightledger.operators import report
from nightledger.operators.maintenance import WidthError, migrate_report, swap_columns
from nightledger.plans.jobs import append_to_report, record_baseline, run_catch_up, run_report
from nightledger.plans.lookup import customer_report_lookup
from nightledger.schemas import REPORT_COLUMNS
from nightledger.sources.store import ReportStore
from pyspark.sql import functions as F


def new_store(spark):
    return ReportStore(spark, tempfile.mkdtemp(prefix="store-"))


def fixed_clock():
    start = dt.datetime(2024, 1, 6, 1, 0, 0)
    ticks = iter(range(1000))
    return lambda: start + dt.timedelta(seconds=next(ticks))


def test_full_run_stores_report_and_thirteen_markers(spark):
    src = make_sources(spark)
    store = new_store(spark)
    result = run_report(store, src, "full", clock=fixed_clock())
    assert result.rows == 6 and store.read().count() == 6
    log = sorted(store.run_log().collect(), key=lambda r: r.step)
    assert [r.step for r in log] == list(range(1, 14))
    assert [r.description for r in log][-2:] == ["Step 12", "Step end"]
    assert {r.code for r in log} == {"EOD Event"} and len({r.runId for r in log}) == 1
    times = [r.modifiedDate for r in log]
    assert times == sorted(times)
    run_report(store, src, "full", clock=fixed_clock())
    assert store.run_log().count() == 26
    assert store.run_log().select("runId").distinct().count() == 2


def test_unknown_mode_is_rejected_before_anything_changes(spark):
    store = new_store(spark)
    run_report(store, make_sources(spark), "full")
    with pytest.raises(ValueError):
        run_report(store, make_sources(spark), "Y")
    assert store.read().count() == 6


def test_failed_run_leaves_previous_report(spark):
    src = make_sources(spark)
    store = new_store(spark)
    run_report(store, src, "full")
    broken = src.replace(customer_order=src.customer_order.withColumn(
        "totalPrice", F.raise_error(F.lit("source read failed")).cast("double")))
    with pytest.raises(Exception):
        run_report(store, broken, "full")
    assert store.read().count() == 6


def test_incremental_run_is_idempotent(spark):
    src = make_sources(spark)
    store = new_store(spark)
    previous = report.full_report(src).withColumn("SalePrice", F.lit(-1.0))
    record_baseline(store, previous, dt.date(2024, 1, 4))
    run_report(store, src, "incremental", dt.date(2024, 1, 5))
    once = store.read()
    run_report(store, src, "incremental", dt.date(2024, 1, 5))
    twice = store.read()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_catch_up_resumes_from_recorded_date(spark):
    src = make_sources(spark)
    previous = report.full_report(src).withColumn("SalePrice", F.lit(-1.0))
    straight = new_store(spark)
    record_baseline(straight, previous, dt.date(2024, 1, 3))
    run_catch_up(straight, src, dt.date(2024, 1, 6))
    stopped = new_store(spark)
    record_baseline(stopped, previous, dt.date(2024, 1, 3))
    run_catch_up(stopped, src, dt.date(2024, 1, 6), stop_after=dt.date(2024, 1, 4))
    assert stopped.current().business_date == dt.date(2024, 1, 4)
    run_catch_up(stopped, src, dt.date(2024, 1, 6))
    a, b = straight.read(), stopped.read()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert straight.current().business_date == dt.date(2024, 1, 6)


def test_migration_swaps_names_and_adds_columns(spark):
    full = report.full_report(make_sources(spark))
    names = list(REPORT_COLUMNS[:23])
    names[17], names[18] = names[18], names[17]
    old = full.select(*REPORT_COLUMNS[:23]).toDF(*names)
    migrated = migrate_report(old)
    assert tuple(migrated.columns) == REPORT_COLUMNS
    got = {(r.customerOrderId, r.customerId, r.customerLvl) for r in migrated.collect()}
    want = {(r.customerOrderId, r.customerId, None) for r in full.collect()}
    assert got == want
    assert swap_columns(swap_columns(old, "customerId", "customerOrderId"), "customerId", "customerOrderId").columns == old.columns


def test_append_by_position_and_width_check(spark):
    src = make_sources(spark)
    store = new_store(spark)
    run_report(store, src, "full")
    frame = report.stock_sales(src).toDF(*[f"c{i}" for i in range(1, 26)])
    append_to_report(store, frame)
    assert store.read().count() == 7
    with pytest.raises(WidthError):
        append_to_report(store, frame.drop("c25"))
    assert store.read().count() == 7


def test_lookup_by_customer_and_order(spark):
    store = new_store(spark)
    run_report(store, make_sources(spark), "full")
    assert {r.customerOrderId for r in customer_report_lookup(store, customer_id=501).collect()} == {1, 4}
    assert customer_report_lookup(store, order_id=5).count() == 1
    assert customer_report_lookup(store, customer_id=999).count() == 0
    plan = customer_report_lookup(store, customer_id=501)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "customerId" in plan


def test_catch_up_resumes_after_a_full_rebuild(spark):
    src, store = make_sources(spark), new_store(spark)
    run_report(store, src, "full", dt.date(2024, 1, 4))
    assert [r.business_date.day for r in run_catch_up(store, src, dt.date(2024, 1, 6))] == [5, 6]


def test_last_steps_follow_the_commit(spark):
    store, ticks = new_store(spark), iter(range(1000))
    clock = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(seconds=next(ticks))
    run_report(store, make_sources(spark), "full", clock=clock)
    committed = store.commits().first().committedAt
    marked = {r.step: r.modifiedDate for r in store.run_log().collect()}
    assert marked[7] < committed < marked[8] <= marked[13]


def test_a_stopped_run_can_be_staged_again(spark):
    store, rows = new_store(spark), report.full_report(make_sources(spark))
    store.stage(rows, "stopped")
    staged = store.stage(rows, "stopped")
    store.commit(staged, "full", None, dt.datetime(2024, 1, 1))
    assert store.read().count() == 6


def test_change_filter_reaches_the_scan(spark, data_root):
    from nightledger.functions.dates import changed_on, unchanged_on
    from nightledger.operators.refresh import changed_orders
    from nightledger.sources import read_sources

    day = dt.date(2025, 6, 2)
    src = read_sources(spark, f"{data_root}/odd")
    plan = changed_orders(src, day)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(modified" in plan and "LessThan(modified" in plan
    co = src.customer_order
    assert co.where(changed_on(co.modifiedDate, day)).count() + co.where(unchanged_on(co.modifiedDate, day)).count() == co.count()


def test_changed_source_columns_are_refused(spark, tmp_path):
    from nightledger.sources.tables import SourceError, read_table

    good = make_sources(spark).customer_order
    good.withColumnRenamed("totalPrice", "total").write.parquet(str(tmp_path / "a" / "customer_order.parquet"))
    good.withColumn("totalPrice", F.col("totalPrice").cast("string")).write.parquet(str(tmp_path / "b" / "customer_order.parquet"))
    for folder in ("a", "b"):
        with pytest.raises(SourceError, match="customer_order.*totalPrice"):
            read_table(spark, str(tmp_path / folder), "customer_order")
