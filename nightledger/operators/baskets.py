"""Which parts customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.codes import NO, code_is
from nightledger.operators.skew import hot_keys, salted_join, task_count
from nightledger.sources.tables import Sources

MIN_BASKETS = 10
# Parts of a basket that one task pairs with the whole basket.
PARTS_PER_TASK = 256
# Items whose pairs one task makes and counts.
ITEMS_PER_TASK = 250_000


def sale_lines_with_part(src: Sources, *columns: str) -> DataFrame:
    """``partId`` and ``columns`` of the order lines of sales, each line once, spread over tasks however hot its stock record."""
    details, headers = src.customer_order_details, src.customer_order
    sales = headers.where(code_is(headers.returnOrderInd, NO)).select("customerOrderId")
    lines = details.join(sales, "customerOrderId", "left_semi").dropDuplicates(["customerOrderDetailId"])
    stock = src.location_part_stock.select("locationPartStockId", "partId")
    hot = hot_keys(details.select("locationPartStockId"), "locationPartStockId")
    return salted_join(lines, stock, "locationPartStockId", hot, ["customerOrderDetailId"]).select("partId", *columns)


def parts_bought_together(src: Sources, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Pairs of parts found together in at least ``min_baskets`` sale orders, and more often than chance.

    ``lift`` is how many times more often: the pair's orders over those expected if the
    parts were bought independently. Parts in fewer orders than that can be in no such
    pair, so they leave before pairs are made. A very large order is paired by several tasks.
    """
    items = sale_lines_with_part(src, "customerOrderId").where("partId IS NOT NULL").distinct().checkpoint()
    baskets, tasks = items.select("customerOrderId").distinct().count(), task_count(items, ITEMS_PER_TASK)
    frequent = items.groupBy("partId").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_baskets).checkpoint()
    items = items.join(frequent.select("partId"), "partId", "left_semi")
    sizes = items.groupBy("customerOrderId").agg(F.ceil(F.count("*") / PARTS_PER_TASK).cast("int").alias("tasks")).where("tasks > 1")
    items = items.join(sizes, "customerOrderId", "left").withColumn("tasks", F.coalesce("tasks", F.lit(1)))
    left = items.select("customerOrderId", F.col("partId").alias("partA"), F.pmod(F.xxhash64("partId"), "tasks").cast("int").alias("task"))
    right = items.select("customerOrderId", F.col("partId").alias("partB"), F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"))
    if tasks:
        left = left.repartition(tasks, "customerOrderId", "task")
    pairs = left.join(right, ["customerOrderId", "task"]).where("partA < partB")
    together = pairs.groupBy("partA", "partB").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_baskets)
    for part in ("A", "B"):
        together = together.join(frequent.toDF(f"part{part}", f"orders{part}"), f"part{part}")
    lift = F.col("orders") * F.lit(baskets) / (F.col("ordersA").cast("double") * F.col("ordersB"))
    return together.select("partA", "partB", "orders", "ordersA", "ordersB", lift.alias("lift")).where("lift > 1")
