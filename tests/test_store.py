"""Ranges, layers, index, changes and clean-up of the stored report. All orders are made up for the tests."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fixture import base_rows, make_sources
from nightledger.operators import report
from nightledger.operators.reach import reached_orders
from nightledger.operators.refresh import refresh_report
from nightledger.plans.jobs import record_baseline, run_report, run_source_refresh
from nightledger.plans.lookup import customer_report_lookup
from nightledger.schemas import REPORT_SCHEMA
from nightledger.sources import store as stores
from nightledger.sources.store import NO_ORDER, ReportStore, StaleVersionError

DAY = dt.date(2024, 1, 5)


def new_store(spark, orders_per_range=1):
    return ReportStore(spark, tempfile.mkdtemp(prefix="store-"), orders_per_range)


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def bag(df):
    return Counter(map(tuple, df.collect()))


def files_of(store):
    """Each range's data files."""
    found = {}
    for folder, _, names in os.walk(store.root):
        if "rangeStart=" in folder:
            found.setdefault(int(folder.rsplit("=", 1)[1]), set()).update(f"{folder}/{n}" for n in names if n.endswith(".parquet"))
    return found


@pytest.fixture(scope="module")
def reported(spark):
    """The fixture's report as plain rows, one per order 1 to 6."""
    return spark.createDataFrame(report.full_report(make_sources(spark)).collect(), REPORT_SCHEMA)


@pytest.fixture(scope="module")
def stale(spark, reported):
    """An old report: its rows are recognisable, and it has an order that is gone and one without an id."""
    extra = [reported.where("customerOrderId = 1").withColumn("customerOrderId", F.lit(i).cast("bigint")) for i in (77, None)]
    rows = reported.unionByName(extra[0]).unionByName(extra[1]).withColumn("SalePrice", F.lit(-1.0))
    return spark.createDataFrame(rows.collect(), REPORT_SCHEMA)


def store_of(spark, rows, orders_per_range=1):
    store = new_store(spark, orders_per_range)
    record_baseline(store, rows, dt.date(2024, 1, 4))
    return store


def change(store, added, removed, publish=False, day=DAY):
    """One refresh: ``removed`` has order ids, and whether only the order's return rows go."""
    ids = store.spark.createDataFrame(removed, "customerOrderId long, returnsOnly boolean")
    return store.commit(store.stage_changes(added, ids, "run", publish), "incremental", day, dt.datetime(2024, 1, 6))


SCOPE = [(2, False), (4, False), (5, True), (1, True)]  # order 1 is no return: its row stays


@pytest.fixture(scope="module")
def refreshed(spark, reported, stale):
    store = store_of(spark, stale)
    before = files_of(store)
    change(store, reported.where("customerOrderId IN (2, 4, 5)"), SCOPE, publish=True)
    return store, before, stale.where("customerOrderId IS NULL OR customerOrderId NOT IN (2, 4, 5)").unionByName(reported.where("customerOrderId IN (2, 4, 5)"))


def test_a_run_stores_the_refreshed_report(spark, stale):
    store = store_of(spark, stale, 1000)
    run_report(store, make_sources(spark), "incremental", DAY, publish=True)
    assert same(store.read(), refresh_report(stale, make_sources(spark), DAY))
    assert {r.customerOrderId for r in store.rebuilt_orders().collect()} == {2, 4, 5} and store.changes(DAY).count() == 6


def test_refresh_writes_only_changed_rows(refreshed):
    store, before, want = refreshed
    assert same(store.read(), want) and store.current().row_count == 8
    new = {start: files - before.get(start, set()) for start, files in files_of(store).items()}
    assert {start for start, files in new.items() if files} == {2, 4, 5}
    assert all(files <= files_of(store)[start] for start, files in before.items())
    outcomes = {r.rangeStart: (r.rowsBefore, r.rowsAfter, r.outcome) for r in store.ranges().collect()}
    assert outcomes == {i: (1, 1, "rewritten" if i in {2, 4, 5} else "kept") for i in (1, 2, 3, 4, 5, 6, 77, NO_ORDER)}


def test_changes_lead_from_the_old_report_to_the_new(refreshed, stale):
    store, _, want = refreshed
    rows = bag(stale)
    for row in store.changes(DAY).collect():
        rows[tuple(row)[:-2]] += row.copies if row.change == "insert" else -row.copies
    assert +rows == bag(want) and min(rows.values()) >= 0
    assert store.changes(DAY).count() == 6 and store.changes(dt.date(2024, 1, 4)).count() == 0


def test_a_repeated_refresh_publishes_nothing_twice(spark, stale, reported):
    store, added = store_of(spark, stale, 100), reported.where("customerOrderId IN (2, 4, 5)")
    for _ in range(2):
        change(store, added.unionByName(added), SCOPE, publish=True)
        assert {(r.change, r.copies) for r in store.changes(DAY).collect()} == {("insert", 2), ("delete", 1)}
        assert store.changes(DAY).count() == 6 and store.read().count() == 11


def test_an_emptied_range_is_shown_once(spark, reported):
    store = store_of(spark, reported)
    change(store, reported.where("false"), [(1, False), (99, False)])
    assert {r.rangeStart: r.outcome for r in store.ranges().collect()} == {1: "emptied"} | dict.fromkeys(range(2, 7), "kept")
    assert store.read().where("customerOrderId = 1").count() == 0 and store.read().count() == 5
    change(store, reported.where("customerOrderId = 99"), [(1, False)])
    assert {r.rangeStart for r in store.ranges().collect()} == set(range(2, 7))
    change(store, reported.where("customerOrderId = 1"), [])
    assert same(store.read(), reported)


def test_index_follows_the_report(spark, refreshed, reported):
    def check(store):
        start = F.coalesce("customerOrderId", F.lit(NO_ORDER)).alias("rangeStart")
        assert bag(store.customer_index()) == bag(store.read().groupBy("customerId", start).count())

    check(refreshed[0])
    moved = store_of(spark, reported)
    change(moved, reported.where("customerOrderId = 2").withColumn("customerId", F.lit(999).cast("bigint")), [(2, False)])
    check(moved)
    assert [moved.ranges_of_customer(c) for c in (999, 502, 12345)] == [{2}, {5}, set()]


def test_lookup_opens_only_the_ranges_of_the_customer(spark, reported):
    store = store_of(spark, reported)
    for found, orders in ((customer_report_lookup(store, customer_id=501), {1, 4}), (customer_report_lookup(store, order_id=5), {5})):
        assert {r.customerOrderId for r in found.collect()} == orders
        assert {int(f.split("rangeStart=")[1].split("/")[0]) for f in found.inputFiles()} == orders


def test_merging_layers_changes_no_row(spark, refreshed, stale, reported):
    store, clock = store_of(spark, stale), dt.datetime(2024, 1, 7)
    for day in (5, 6):
        change(store, reported.where("customerOrderId IN (2, 4)"), SCOPE, day=dt.date(2024, 1, day))
    rows, index = bag(store.read()), bag(store.customer_index())
    assert store.merge_layers(clock) is None
    merged = store.merge_layers(clock, most=1)
    assert merged.business_date == dt.date(2024, 1, 6) and store.ranges().where("size(parts) > 1").count() == 0
    assert (bag(store.read()), bag(store.customer_index())) == (rows, index)
    change(store, reported.where("customerOrderId IN (2, 4)"), SCOPE)
    assert (bag(store.read()), bag(store.customer_index())) == (rows, index)


def test_clean_up_leaves_the_live_report(spark, stale, reported):
    store = store_of(spark, reported)
    record_baseline(store, stale, dt.date(2024, 1, 4))
    change(store, reported.where("customerOrderId IN (2, 4, 5)"), SCOPE, publish=True)
    lost = F.when(F.col("customerOrderId") < 6, 1.0).otherwise(F.raise_error(F.lit("lost")).cast("double"))
    with pytest.raises(Exception, match="lost"):
        store.stage(reported.withColumn("totalPrice", lost), "failed")
    before = bag(store.read()), bag(store.customer_index()), bag(store.changes(DAY))
    assert [store.readable(v) for v in (1, 2, 3)] == [True] * 3
    assert store.clean_up()
    assert [store.readable(v) for v in (1, 2, 3)] == [False, False, True]
    assert (bag(store.read()), bag(store.customer_index()), bag(store.changes(DAY))) == before
    assert len(os.listdir(f"{store.root}/versions")) == 2  # the old report, whose rows still count, and the refresh
    assert store.clean_up() == []
    # What others have written is left alone.
    record_baseline(ReportStore(spark, store.root, 1), reported, DAY)
    assert len(store.clean_up()) == 2 and same(store.read(), reported)


def test_rows_stay_in_place_when_several_refreshes_removed_many_orders(spark, reported, monkeypatch):
    store = store_of(spark, reported)
    for number, order in enumerate((1, 2), 5):
        removed = spark.createDataFrame([(order, False)], "customerOrderId long, returnsOnly boolean")
        store.commit(store.stage_changes(reported.limit(0), removed, f"run{number}"), "incremental", DAY, dt.datetime(2024, 1, number))
    again = reported.where("customerOrderId = 1")
    store.append_rows(again, dt.datetime(2024, 1, 7))
    monkeypatch.setattr(stores, "MAX_BROADCAST_IDS", 1)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = store.read()
        assert same(rows, reported.where("customerOrderId <> 2"))
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_version_staged_on_an_older_report_is_refused(spark, reported):
    store = new_store(spark)
    late = store.stage(reported.limit(1), "late")
    store.commit(store.stage(reported, "first"), "full", None, dt.datetime(2024, 1, 1))
    with pytest.raises(StaleVersionError):
        store.commit(late, "full", None, dt.datetime(2024, 1, 1))
    assert store.read().count() == 6


def test_appended_rows_add_files_only(spark, reported):
    store = store_of(spark, reported)
    before = files_of(store)
    store.append_rows(reported, dt.datetime(2024, 1, 6))
    assert all(files < files_of(store)[start] for start, files in before.items())
    assert store.read().count() == store.current().row_count == 12 and store.current().business_date == dt.date(2024, 1, 4)


def changed_rows(table, index, column, value):
    """The fixture with one value changed, or one row gone if ``value`` is missing."""
    rows = base_rows()
    if column is None:
        del rows[table][index]
    else:
        rows[table][index] = (*rows[table][index][:column], value, *rows[table][index][column + 1 :])
    return rows


@pytest.mark.parametrize(
    "table, index, column, value, reached",
    [
        ("po_invoice_detail", 0, 5, 3.0, {2, 5}),  # a new invoice price reaches the sale and its return
        ("po_venpart", 0, 5, "Other", {2, 5}),
        ("cust_order_delivery", 0, None, None, {1, 4}),  # a deleted delivery
        ("customer_order", 0, None, None, {1, 4}),  # a deleted header
        ("customer_order", 3, 10, 41.0, {4}),  # a return alone does not reach its sale
        ("customer_order_details", 2, 3, 9, {3, 6}),
        ("so_special_order", 1, None, None, {3, 6}),
        ("interstore_transfer", 0, 2, 10, {3, 6}),
        ("ipo_part", 0, 2, 1.0, {3, 6}),
        ("location_part_stock", 1, 3, 1.0, {3, 6}),  # the sending store's cost
        ("part_catalog", 0, 1, "PT-2", {1, 2, 3, 4, 5, 6}),
        ("store_location", 1, 1, "L9", {4, 5, 6}),
        ("status_code", 2, 2, "XX", {3, 4, 6}),
    ],
)
def test_any_source_change_reaches_its_orders(spark, table, index, column, value, reached):
    after = make_sources(spark, changed_rows(table, index, column, value))
    assert {r.customerOrderId for r in reached_orders(make_sources(spark), after).collect()} == reached


def test_a_source_refresh_rebuilds_only_reached_orders(spark, reported):
    before, after = make_sources(spark), make_sources(spark, changed_rows("po_invoice_detail", 0, 5, 3.0))
    store = store_of(spark, reported.withColumn("orderNumber", F.lit("as stored")))
    run_source_refresh(store, before, after)
    assert {r.customerOrderId for r in store.rebuilt_orders().collect()} == {2, 5}
    number = F.when(F.col("customerOrderId").isin(2, 5), F.col("orderNumber")).otherwise("as stored")
    assert same(store.read(), report.full_report(after).withColumn("orderNumber", number))
    assert reached_orders(after, after).count() == 0
