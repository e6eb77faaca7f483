"""Approximate and sampled answers for dashboards over long histories.

Sketches are Spark's own aggregate functions (HyperLogLog++ for distinct
counts, Greenwald-Khanna for quantiles): they merge partial sketches on the map
side, so no group is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.codes import NO, YES, code_is
from nightledger.functions.dates import calendar_day
from nightledger.sources.tables import Sources

# Two-sided normal quantile for the confidence bounds of sampled totals (99%).
Z_99 = 2.5758


def approx_distinct_customers(src: Sources, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per store and invoice day (HyperLogLog++)."""
    co = src.customer_order
    return (
        co.where(co.invoiceDate.isNotNull())
        .groupBy("locationId", calendar_day("invoiceDate").alias("day"))
        .agg(F.approx_count_distinct("customerId", rsd).cast("double").alias("customers"))
    )


def approx_line_amount_quantiles(report: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale-row amounts per part;
    the row count per part is exact. Rank error is at most ``n / accuracy``."""
    sales = report.where(code_is(report.returnOrderInd, NO) & report.SalePrice.isNotNull())
    q = F.percentile_approx("SalePrice", [0.5, 0.9, 0.99], accuracy)
    return (
        sales.groupBy("partId")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "partId",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def sold_units_by_part(src: Sources) -> DataFrame:
    """Units of positive-quantity lines of sale orders whose stock record exists, per part."""
    co = src.customer_order
    sale_ids = co.where(code_is(co.returnOrderInd, NO)).select("customerOrderId").distinct()
    d = src.customer_order_details
    lines = d.where(d.quantity > 0).join(sale_ids, "customerOrderId", "left_semi")
    stock = src.location_part_stock.select("locationPartStockId", "partId")
    return (
        lines.join(stock, "locationPartStockId", "inner")
        .groupBy("partId")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
    )


def heavy_hitter_parts(src: Sources, share: float = 0.01) -> DataFrame:
    """Parts holding at least ``share`` of all sold units.

    The per-part sum is combined on the map side before the shuffle, so a
    partial aggregate is as cheap as a frequency sketch here and the estimate
    is exact; only the total is brought to the driver.
    """
    per_part = sold_units_by_part(src)
    total = per_part.agg(F.sum("units").alias("t")).collect()[0].t or 0
    threshold = total * share
    return per_part.where(F.col("units") >= F.lit(threshold)).select(
        "partId", F.col("units").cast("double").alias("estimatedUnits")
    )


def sampled_store_margin(report: DataFrame, fraction: float = 0.2, seed: int = 17, z: float = Z_99) -> DataFrame:
    """Estimated total margin per store from a random sample of report rows.

    In every store, a row's chance ``pi`` of being taken is ``fraction`` times its
    absolute margin over the store's mean one, between a quarter of ``fraction``
    and 1. Bulk orders, which dominate the spread, are thus nearly always in. The
    Horvitz-Thompson total is ``sum(margin / pi)`` over the sample. Its variance is
    ``sum((1 - pi) / pi * margin^2)`` over all rows, so that a store of which no row
    was taken still has a row, with bounds. These are ``z`` standard errors either
    side, widened by the rounding allowance of a floating-point sum.
    """
    rows = report.where(report.SalePrice.isNotNull() & report.buyPrice.isNotNull()).select(
        "locationCode", (F.col("SalePrice") - F.col("buyPrice")).alias("margin")
    )
    means = rows.groupBy("locationCode").agg(F.avg(F.abs("margin")).alias("_mean"))
    keyed = rows.join(means, rows.locationCode.eqNullSafe(means.locationCode), "inner").drop(means.locationCode)
    relative = F.coalesce(F.try_divide(F.abs("margin"), F.col("_mean")), F.lit(0.0))
    keyed = keyed.withColumn("_pi", F.least(F.lit(1.0), F.lit(fraction) * F.greatest(F.lit(0.25), relative)))
    keyed = keyed.withColumn("_taken", F.rand(seed) < F.col("_pi"))
    pi = F.col("_pi")
    per_store = keyed.groupBy("locationCode").agg(
        F.count_if("_taken").alias("sampledRows"),
        F.sum(F.when(F.col("_taken"), F.col("margin") / pi).otherwise(0.0)).alias("estimate"),
        F.sum((F.lit(1.0) - pi) / pi * F.col("margin") * F.col("margin")).alias("_var"),
        F.sum(F.abs(F.col("margin")) / pi).alias("_abs"),
    )
    half = F.lit(z) * F.sqrt(F.col("_var")) + F.lit(1e-9) * F.col("_abs")
    return per_store.select(
        "locationCode",
        "estimate",
        (F.col("estimate") - half).alias("lowerBound"),
        (F.col("estimate") + half).alias("upperBound"),
        "sampledRows",
    )


__all__ = [
    "approx_distinct_customers",
    "approx_line_amount_quantiles",
    "heavy_hitter_parts",
    "sampled_store_margin",
    "sold_units_by_part",
]
