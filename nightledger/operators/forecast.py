"""Forecasts of each store's daily sale orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.codes import NO, code_is
from nightledger.sources.tables import Sources

DAYS = 28
# Days after which a past day counts half as much towards a store's level.
HALF_LIFE = 28
# Days of history that are used.
HISTORY = 182


def daily_orders(src: Sources) -> DataFrame:
    """``locationId, day, orders``: distinct sale orders of each store and calendar day with any."""
    headers = src.customer_order
    sales = headers.where(code_is(headers.returnOrderInd, NO) & headers.invoiceDate.isNotNull())
    keyed = sales.select("locationId", F.to_date("invoiceDate").alias("day"), "customerOrderId").distinct()
    return keyed.groupBy("locationId", "day").agg(F.count("*").alias("orders"))


def store_forecast(src: Sources, start: dt.date, days: int = DAYS) -> DataFrame:
    """``locationId, day, orders, forecast`` for every store and each of the ``days`` from ``start``.

    A store's level is the mean of its past days, of which recent ones count more. It is
    multiplied with the weekday's share in the week, which all stores have in common: one
    store's weekdays alone would be mostly noise. Only days before ``start`` are used, and days
    without orders count as such. A store without history is forecast at 0.
    """
    counts = daily_orders(src).checkpoint()
    stores, first = src.store_location.select("locationId"), start - dt.timedelta(days=HISTORY)
    opened = counts.agg(F.min("day")).first()[0]
    first = max(first, opened) if opened else first

    def calendar(begin: dt.date, end: dt.date) -> DataFrame:
        dates = F.explode(F.sequence(F.lit(begin), F.lit(end - dt.timedelta(days=1)), F.expr("INTERVAL 1 DAY"))).alias("day")
        return stores.select("locationId", dates).join(counts, ["locationId", "day"], "left").fillna(0, ["orders"])

    coming = calendar(start, start + dt.timedelta(days=days)).withColumn("weekday", F.dayofweek("day"))
    if first >= start:  # nothing to learn from
        return coming.select("locationId", "day", "orders", F.lit(0.0).alias("forecast"))
    past = calendar(first, start).withColumn("weight", F.pow(F.lit(0.5), F.datediff(F.lit(start), "day") / HALF_LIFE))
    weighted = F.sum(F.col("weight") * F.col("orders")) / F.sum("weight")
    levels = past.groupBy("locationId").agg(weighted.alias("level"))
    overall = past.agg(weighted).first()[0] or 1.0
    shares = past.groupBy(F.dayofweek("day").alias("weekday")).agg((weighted / overall).alias("share"))
    found = coming.join(levels, "locationId", "left").join(shares, "weekday", "left")
    forecast = F.coalesce("level", F.lit(0.0)) * F.coalesce("share", F.lit(1.0))
    return found.select("locationId", "day", "orders", forecast.alias("forecast"))
