import os
import tempfile

from bags import assert_same_bag, spark_rows
from pyspark.sql import functions as F

from nightledger.operators import report
from nightledger.plans import catalog
from nightledger.sources import read_sources
from nightledger.sources.store import ReportStore
from nightledger.streaming.headers import maintain_report, run_return_matching, run_store_day_totals


def split_headers(spark, src, parts=3):
    """Write the header table as several files, newest ids first, so that some
    returns arrive before their sales."""
    folder = tempfile.mkdtemp(prefix="headers-")
    co = src.customer_order.withColumn("_part", F.pmod(F.col("customerOrderId"), F.lit(parts)))
    for i in range(parts):
        co.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/p{i}")
    return folder


def test_stream_maintained_report_equals_full_rebuild(spark, data_root):
    src = read_sources(spark, os.path.join(data_root, "sf0.001"))
    folder = split_headers(spark, src)
    work = tempfile.mkdtemp(prefix="stream-")
    store = ReportStore(spark, f"{work}/report")
    maintain_report(spark, src, folder + "/*", store, f"{work}/seen", f"{work}/ckpt")
    assert store.current().version == 3
    got, want = store.read(), report.full_report(src)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # A new checkpoint starts over: its batches have the same numbers and still count.
    maintain_report(spark, src, folder + "/*", store, f"{work}/seen", f"{work}/ckpt2")
    got = store.read()
    assert store.current().version == 6
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_totals_and_matches(spark, data_root):
    src = read_sources(spark, os.path.join(data_root, "sf0.001"))
    folder = split_headers(spark, src)
    work = tempfile.mkdtemp(prefix="stream-")
    totals = run_store_day_totals(spark, folder + "/*", f"{work}/t", f"{work}/tc")
    co = src.customer_order.where("upper(rtrim(returnOrderInd)) = 'N' and invoiceDate is not null")
    distinct = co.distinct()
    want = distinct.groupBy("locationId", F.to_date("invoiceDate").alias("day")).agg(
        F.countDistinct("customerOrderId").alias("orders"), F.count(F.lit(1)).alias("headerRows")
    )
    got = totals.select("locationId", "day", "orders", "headerRows")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    pairs = run_return_matching(spark, folder + "/*", f"{work}/m", f"{work}/mc")
    r = src.customer_order.where("upper(rtrim(returnOrderInd)) = 'Y'").alias("r")
    p = src.customer_order.alias("p")
    want_pairs = r.join(p, F.col("r.parentCustomerOrderId") == F.col("p.customerOrderId")).select(
        F.col("r.customerOrderId"), F.col("p.customerOrderId"), F.col("p.orderStatusId"),
        F.col("p.invoiceDate"), F.col("r.invoiceDate")).distinct()
    assert pairs.count() == want_pairs.count()


def test_streams_read_a_header_table_of_one_or_many_files(spark, data_root):
    one = os.path.join(data_root, "sf0.001")
    many = tempfile.mkdtemp(prefix="tables-")
    for name, table in read_sources(spark, one).items():
        (table.repartition(3) if name == "customer_order" else table).write.parquet(f"{many}/{name}.parquet")
    for query in (catalog.streaming_return_matching, catalog.streaming_store_day_totals, catalog.streaming_report_maintenance):
        want = spark_rows(query(spark, one))
        assert want
        assert_same_bag(spark_rows(query(spark, many)), want)
