"""Large tables are filtered or narrow when they are shuffled, and shuffled no more often than needed."""

import datetime as dt
import os

from pyspark.sql import functions as F

from bags import assert_same_bag, spark_rows
from fixture import base_rows, make_sources
from nightledger.functions.ranges import in_slices
from nightledger.operators import audits, baskets, report
from nightledger.operators.differences import changed_keys
from nightledger.operators.prefilter import key_bitmaps, likely_matches
from nightledger.operators.reach import sources_of_orders
from nightledger.operators.refresh import removed_orders
from nightledger.session import fresh_dir, setting, shared_dir
from nightledger.sources import read_sources
from nightledger.sources.store import ReportStore


def test_wide_sale_lines_are_not_shuffled_for_their_sourcing(spark, data_root):
    src = read_sources(spark, os.path.join(data_root, "sf0.001"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = report.build_report(src, kinds=("sale",))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not [line for line in shuffles if "originDetailId" in line]


def test_a_refresh_reads_only_the_orders_it_rebuilds(spark, data_root):
    src = read_sources(spark, os.path.join(data_root, "sf0.01"))
    day = dt.date(2025, 12, 26)
    few = sources_of_orders(src, removed_orders(src, day))
    for name in ("customer_order", "customer_order_details", "cust_order_delivery", "so_special_order"):
        assert 0 < few.table(name).count() < src.table(name).count() / 5
    want = spark_rows(report.build_report(src, changed_day=day))
    assert want
    assert_same_bag(spark_rows(report.build_report(few, changed_day=day)), want)


def test_keys_of_changed_rows_are_found_without_shuffling_rows(spark):
    schema = "id long, a long, b long, x double"
    before = [(1, 1, None, 0.0), (2, 1, 2, 1.0), (3, 1, 1, 1.0), (3, 1, 1, 1.0), (None, 1, 1, 1.0), (5, 1, 1, None), (6, 1, 1, 0.0)]
    after = [(1, None, 1, 0.0), (2, 1, 2, 1.0), (3, 1, 1, 1.0), (None, 1, 1, 2.0), (6, 1, 1, -0.0), (7, 1, 1, 1.0), (7, 1, 1, 1.0)]
    found = changed_keys(spark.createDataFrame(before, schema), spark.createDataFrame(after, schema), F.col("id"))
    assert sorted((r.key for r in found.collect()), key=str) == [1, 3, 5, 7, None]
    plan = found._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and all("hashpartitioning(key" in line for line in shuffles)


def test_lines_of_a_hot_missing_stock_record_are_checked_by_several_tasks(spark, monkeypatch):
    rows = base_rows()
    rows["customer_order_details"] += [(i, 1, 77, 1, 0.0, 1.0, None, 1.0, None, 1.0) for i in range(1000, 3000)]
    src = make_sources(spark, rows)
    monkeypatch.setattr(audits, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(audits, "task_count", lambda df: 64)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lost = audits.dangling_rows(src, next(r for r in audits.REFERENCES if r.column == "locationPartStockId"))
        assert lost.columns == src.customer_order_details.columns
        per_task = [r["count"] for r in lost.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum(per_task) == 2000 and max(per_task) < 500


def test_pairs_of_parts_are_made_by_more_tasks_for_more_items(spark, data_root, monkeypatch):
    shared_dir(spark)
    src = read_sources(spark, os.path.join(data_root, "sf0.001"))
    want = spark_rows(baskets.parts_bought_together(src, 2))
    monkeypatch.setattr(baskets, "ITEMS_PER_TASK", 50)
    pairs = baskets.parts_bought_together(src, 2)
    assert "REPARTITION_BY_NUM" in pairs._jdf.queryExecution().executedPlan().toString()
    assert want
    assert_same_bag(spark_rows(pairs), want)


def test_whole_report_rows_are_not_shuffled_to_find_drift(spark, data_root):
    src = read_sources(spark, os.path.join(data_root, "sf0.001"))
    fresh = spark.createDataFrame(report.full_report(src).collect(), report.REPORT_SCHEMA)
    stored = fresh.where("customerOrderId % 2 = 0")
    drift = audits.report_drift(stored.unionByName(stored.limit(1)), fresh)
    plan = drift._jdf.queryExecution().executedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1 and "vendorName" not in shuffles[0]
    assert drift.agg(F.sum("onlyFresh"), F.sum("onlyStored")).first() == (fresh.count() - stored.count(), 1)


def test_a_prefilter_keeps_every_wanted_row_and_few_others(spark):
    keys = spark.range(0, 60_000, 3).toDF("key")
    rows = spark.range(60_000).toDF("id").withColumn("rest", F.lit("x"))
    kept = likely_matches(rows.unionByName(rows), "id", key_bitmaps(keys))
    assert kept.columns == rows.columns
    assert kept.where("id % 3 = 0").count() == 40_000
    assert kept.where("id % 3 <> 0").count() < 8_000
    assert likely_matches(rows, "id", key_bitmaps(keys.limit(0))).isEmpty()


def test_the_report_shuffles_only_lines_of_orders_that_it_needs(spark, data_root, monkeypatch):
    src = read_sources(spark, os.path.join(data_root, "sf0.01"))
    want = spark_rows(report.build_report(src))
    returned = spark_rows(report.build_report(src, ("return",), ("purchase",)))
    monkeypatch.setattr(report, "FEW_LINES", 0)
    joined = []
    own_lines = report._own_lines
    monkeypatch.setattr(report, "_own_lines", lambda few: joined.append(own_lines(few)) or joined[-1])
    assert_same_bag(spark_rows(report.build_report(src)), want)
    assert_same_bag(spark_rows(report.build_report(src, ("return",), ("purchase",))), returned)
    every = src.customer_order_details.count()
    sales, returns, special_returns = [lines.count() for lines in joined]
    assert sales < every and returns < every / 2 and special_returns < returns


def test_finished_rows_are_stored_where_they_were_joined(spark, data_root, monkeypatch):
    src = read_sources(spark, os.path.join(data_root, "sf0.001"))
    want = spark_rows(report.build_report(src))
    monkeypatch.setattr(report, "FEW_LINES", 0)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        rows = report.build_report(src, for_store=True)
        with setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
            plan = in_slices(rows, "customerOrderId").sortWithinPartitions("customerId")._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan.split("Union")[0]
        store = ReportStore(spark, fresh_dir(spark, "report"))
        store.stage(rows, "run")
        folder = f"{store.root}/versions/{store.made[0]}/rows"
        assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"
    assert want
    assert_same_bag(spark_rows(spark.read.parquet(folder).select(*report.REPORT_COLUMNS)), want)
