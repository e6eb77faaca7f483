"""Sale lines priced far from what the same part usually costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.pricing import unit_sale_price
from nightledger.operators.baskets import sale_lines_with_part
from nightledger.sources.tables import Sources

MAX_DEVIATIONS = 5


def weighted_median(values: DataFrame, group: str, value: str, count: str) -> DataFrame:
    """``group`` and the exact ``median`` of a column whose values are given once each with their ``count``.

    For an even number, the mean of the two middle values. A group is as many rows as it
    has distinct values, however many rows these stand for.
    """
    rows = Window.partitionBy(group)
    placed = values.withColumns({"upTo": F.sum(count).over(rows.orderBy(value)), "total": F.sum(count).over(rows)})
    lower = F.min(F.when(F.col("upTo") * 2 >= F.col("total"), F.col(value)))
    upper = F.min(F.when(F.col("upTo") * 2 > F.col("total"), F.col(value)))
    return placed.groupBy(group).agg(((lower + upper) / 2).alias("median"))


def price_outliers(src: Sources, max_deviations: float = MAX_DEVIATIONS) -> DataFrame:
    """Sale lines whose unit price is more than ``max_deviations`` median deviations from their part's median price.

    Prices are counted before medians are taken, so that a part with a tenth of all lines
    is no larger than its price list. Lines without a price and parts whose prices mostly
    agree have no outliers.
    """
    price = unit_sale_price(F.col("updatedSalePrice"), F.col("salePrice")).alias("unitPrice")
    lines = sale_lines_with_part(src, "customerOrderDetailId", price).where("unitPrice IS NOT NULL AND partId IS NOT NULL").checkpoint()
    prices = lines.groupBy("partId", "unitPrice").agg(F.count("*").alias("lines"))
    prices = prices.join(weighted_median(prices, "partId", "unitPrice", "lines").withColumnRenamed("median", "medianPrice"), "partId")
    prices = prices.withColumn("deviation", F.abs(F.col("unitPrice") - F.col("medianPrice"))).checkpoint()
    mad = weighted_median(prices, "partId", "deviation", "lines").withColumnRenamed("median", "mad")
    far = prices.join(mad, "partId").where((F.col("mad") > 0) & (F.col("deviation") > max_deviations * F.col("mad")))
    found = lines.join(far.select("partId", "unitPrice", "medianPrice", "mad"), ["partId", "unitPrice"])
    return found.select("customerOrderDetailId", "partId", "unitPrice", "medianPrice", "mad")
