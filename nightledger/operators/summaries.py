"""Business summaries over the report and its source lines.

Every summary is a grouped aggregation, so Spark combines partial results on
the map side before the shuffle: a hot store, part or customer costs no more
than any other group. Rankings use windows only over already aggregated rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.codes import (
    ACTION_PURCHASE,
    ELIGIBLE_ORDER_CODES,
    NO,
    YES,
    code_in,
    code_is,
)
from nightledger.functions.dates import calendar_day, month_start
from nightledger.functions.pricing import unit_sale_price
from nightledger.operators.lookups import eligible_statuses
from nightledger.operators.orders import PURCHASE, RETURN, SALE, STOCK, TRANSFER
from nightledger.sources.tables import Sources


def is_return(report: DataFrame) -> F.Column:
    return code_is(report.returnOrderInd, YES)


def daily_store_sales_margin(report: DataFrame) -> DataFrame:
    """Lines, quantity, sales, cost and margin per store, day and sale/return."""
    return (
        report.select(
            "locationCode",
            calendar_day("invoiceDate").alias("day"),
            is_return(report).alias("isReturn"),
            "quantity",
            "SalePrice",
            "buyPrice",
        )
        .groupBy("locationCode", "day", "isReturn")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("quantity"),
            F.sum("SalePrice").alias("sales"),
            F.sum("buyPrice").alias("cost"),
        )
        .withColumn("margin", F.col("sales") - F.col("cost"))
    )


def part_margin_summary(report: DataFrame) -> DataFrame:
    """Sold and returned quantity, sales, cost and margin per part."""
    ret = is_return(report)
    sale = ~ret
    return (
        report.groupBy("partId")
        .agg(
            F.min("bestValuePartNo").alias("bestValuePartNo"),
            F.sum(F.when(sale, F.col("quantity"))).cast("bigint").alias("soldQuantity"),
            F.sum(F.when(ret, F.abs(F.col("quantity")))).cast("bigint").alias("returnedQuantity"),
            F.sum(F.when(sale, F.col("SalePrice"))).alias("sales"),
            F.sum(F.when(sale, F.col("buyPrice"))).alias("cost"),
        )
        .withColumn("margin", F.col("sales") - F.col("cost"))
    )


def return_rate_by_part(report: DataFrame) -> DataFrame:
    """Share of sold units that come back, per part with at least one sale row."""
    ret = is_return(report)
    agg = report.groupBy("partId").agg(
        F.sum(F.when(~ret, F.lit(1))).alias("_saleRows"),
        F.sum(F.when(~ret, F.col("quantity"))).cast("bigint").alias("soldQuantity"),
        F.coalesce(F.sum(F.when(ret, F.abs(F.col("quantity")))), F.lit(0))
        .cast("bigint")
        .alias("returnedQuantity"),
    )
    return agg.where(F.col("_saleRows") > 0).select(
        "partId",
        "soldQuantity",
        "returnedQuantity",
        F.when(
            F.col("soldQuantity") > 0, F.col("returnedQuantity") / F.col("soldQuantity")
        ).alias("returnRate"),
    )


def customer_level_summary(report: DataFrame) -> DataFrame:
    """Orders, customers, sales and returns per loyalty level (trimmed, lower-cased)."""
    ret = is_return(report)
    return report.groupBy(F.lower(F.trim(F.col("customerLvl"))).alias("level")).agg(
        F.countDistinct("customerOrderId").alias("orders"),
        F.countDistinct("customerId").alias("customers"),
        F.sum(F.when(~ret, F.col("SalePrice"))).alias("saleAmount"),
        F.sum(F.when(ret, F.col("SalePrice"))).alias("returnAmount"),
    )


def top_parts_per_store(report: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` parts with the highest sale amount in each store."""
    per_part = (
        report.where(~is_return(report))
        .groupBy("locationCode", "partId")
        .agg(F.sum("SalePrice").alias("sales"))
        .where(F.col("sales").isNotNull())
    )
    w = Window.partitionBy("locationCode").orderBy(F.col("sales").desc(), F.col("partId").asc())
    return (
        per_part.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("locationCode", "rank", "partId", "sales")
    )


def running_store_sales(report: DataFrame) -> DataFrame:
    """Daily and cumulative sale amount per store."""
    daily = (
        report.where(~is_return(report) & report.invoiceDate.isNotNull())
        .groupBy("locationCode", calendar_day("invoiceDate").alias("day"))
        .agg(F.coalesce(F.sum("SalePrice"), F.lit(0.0)).alias("daySales"))
    )
    w = (
        Window.partitionBy("locationCode")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("cumulativeSales", F.sum("daySales").over(w))


def channel_mix_by_store(lines: DataFrame) -> DataFrame:
    """Share of each store's sale rows per sourcing channel."""
    counts = (
        lines.where(F.col("kind") == SALE)
        .groupBy("locationCode", "channel")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    w = Window.partitionBy("locationCode")
    return counts.withColumn("share", F.col("lines") / F.sum("lines").over(w))


def cost_tier_distribution(lines: DataFrame) -> DataFrame:
    """Rows and cost per channel, sale/return and the price that set the cost."""
    return lines.groupBy(
        "channel", (F.col("kind") == RETURN).alias("isReturn"), F.col("costTier").alias("tier")
    ).agg(F.count(F.lit(1)).alias("rows"), F.sum("buyPrice").alias("cost"))


def transfer_flow_between_stores(lines: DataFrame) -> DataFrame:
    """Lines, units and cost moved from each sending to each receiving store."""
    return (
        lines.where((F.col("kind") == SALE) & (F.col("channel") == TRANSFER))
        .groupBy(
            F.col("fromLocationId").alias("fromLocationId"),
            F.col("ownLocationId").alias("toLocationId"),
        )
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("quantity"),
            F.sum("buyPrice").alias("cost"),
        )
    )


def vendor_spend_by_month(lines: DataFrame) -> DataFrame:
    """Monthly vendor cost of purchase-sourced sales and returns, net of returns."""
    rows = lines.where((F.col("channel") == PURCHASE) & F.col("vendorId").isNotNull())
    ret = F.col("kind") == RETURN
    agg = rows.groupBy("vendorId", month_start("invoiceDate").alias("month")).agg(
        F.min("vendorName").alias("vendorName"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(~ret, F.col("buyPrice"))).alias("saleCost"),
        F.sum(F.when(ret, F.col("buyPrice"))).alias("returnCost"),
    )
    return agg.withColumn("netCost", F.coalesce("saleCost", F.lit(0.0)) + F.coalesce("returnCost", F.lit(0.0)))


def customer_history_summary(src: Sources, report: DataFrame) -> DataFrame:
    """Orders, returns, first and last invoice and reported sales per customer."""
    co = src.customer_order
    headers = co.groupBy("customerId").agg(
        F.countDistinct(F.when(code_is(co.returnOrderInd, NO), co.customerOrderId)).alias(
            "saleOrders"
        ),
        F.countDistinct(F.when(code_is(co.returnOrderInd, YES), co.customerOrderId)).alias(
            "returnOrders"
        ),
        F.min("invoiceDate").alias("firstInvoice"),
        F.max("invoiceDate").alias("lastInvoice"),
    )
    sales = (
        report.where(~is_return(report))
        .groupBy("customerId")
        .agg(F.sum("SalePrice").alias("reportedSales"))
    )
    return headers.join(sales, "customerId", "left")


def discount_by_store_month(src: Sources) -> DataFrame:
    """Header and line discounts per store and invoice month; a header sent twice
    counts once, and so does a line sent twice."""
    co = src.customer_order
    heads = co.where(code_is(co.returnOrderInd, NO) & co.invoiceDate.isNotNull()).select(
        "locationId", month_start("invoiceDate").alias("month"), "customerOrderId", "discountAmount"
    )
    orders = heads.groupBy("locationId", "month").agg(
        F.countDistinct("customerOrderId").alias("orders")
    )
    order_disc = (
        heads.select("locationId", "month", "customerOrderId", "discountAmount")
        .distinct()
        .groupBy("locationId", "month")
        .agg(F.coalesce(F.sum("discountAmount"), F.lit(0.0)).alias("orderDiscount"))
    )
    groups = heads.select("locationId", "month", "customerOrderId").distinct()
    lines = src.customer_order_details.select(
        "customerOrderDetailId", "customerOrderId", "discount"
    ).dropDuplicates(["customerOrderDetailId"])
    line_disc = (
        groups.join(lines, "customerOrderId", "inner")
        .groupBy("locationId", "month")
        .agg(F.sum("discount").alias("lineDiscount"))
    )
    return (
        orders.join(order_disc, ["locationId", "month"], "inner")
        .join(line_disc, ["locationId", "month"], "left")
        .withColumn("lineDiscount", F.coalesce("lineDiscount", F.lit(0.0)))
        .select("locationId", "month", "orders", "orderDiscount", "lineDiscount")
    )


def _distinct_lines(src: Sources) -> DataFrame:
    """One row per line id (rows of one id are copies)."""
    return src.customer_order_details.dropDuplicates(["customerOrderDetailId"])


def price_override_summary(src: Sources) -> DataFrame:
    """How often and how deeply each store overrides list prices on sale lines."""
    co = src.customer_order
    stores = (
        co.where(code_is(co.returnOrderInd, NO))
        .select("customerOrderId", "locationId")
        .distinct()
    )
    lines = _distinct_lines(src).select(
        "customerOrderDetailId", "customerOrderId", "salePrice", "updatedSalePrice"
    )
    per_store = lines.join(stores, "customerOrderId", "inner")
    over = F.col("updatedSalePrice") > 0
    cut = F.when(
        over & (F.col("salePrice") > 0),
        (F.col("salePrice") - F.col("updatedSalePrice")) / F.col("salePrice"),
    )
    return per_store.groupBy("locationId").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(over, F.lit(1))).alias("overridden"),
        F.avg(cut).alias("avgCut"),
    )


def header_line_total_reconciliation(src: Sources, tolerance: float = 0.005) -> DataFrame:
    """Sale headers whose total differs from the sum of their lines' sale amounts."""
    co = src.customer_order
    heads = (
        co.where(code_is(co.returnOrderInd, NO)).select("customerOrderId", "totalPrice").distinct()
    )
    lines = _distinct_lines(src)
    totals = lines.groupBy("customerOrderId").agg(
        F.sum(unit_sale_price(F.col("updatedSalePrice"), F.col("salePrice")) * F.col("quantity")).alias(
            "lineTotal"
        )
    )
    out = heads.join(totals, "customerOrderId", "left").withColumn(
        "lineTotal", F.coalesce("lineTotal", F.lit(0.0))
    )
    out = out.withColumn("difference", F.col("totalPrice") - F.col("lineTotal"))
    return out.where(F.abs(F.col("difference")) > tolerance).select(
        "customerOrderId", "totalPrice", "lineTotal", "difference"
    )


def stock_cost_drift(src: Sources, tolerance: float = 0.1) -> DataFrame:
    """Sale lines whose unit cost differs from the stock record's current cost by
    more than ``tolerance`` (relative)."""
    lines = _distinct_lines(src).where(F.col("buyPrice").isNotNull())
    stock = src.location_part_stock.where(F.col("buyPrice") > 0).select(
        "locationPartStockId", F.col("buyPrice").alias("stockCost")
    )
    out = lines.join(stock, "locationPartStockId", "inner").select(
        "customerOrderDetailId",
        "locationPartStockId",
        F.col("buyPrice").alias("lineCost"),
        "stockCost",
        (F.col("buyPrice") / F.col("stockCost")).alias("ratio"),
    )
    return out.where(F.abs(F.col("ratio") - 1) > tolerance)


def vendor_invoice_price_variance(src: Sources) -> DataFrame:
    """Invoiced unit price against the sale line's unit cost, per vendor."""
    inv = src.po_invoice_detail
    inv = inv.where(inv.partPrice.isNotNull() & (inv.shippedQty > 0)).select(
        "poId", "poVenPartId", "partPrice"
    )
    s = src.so_special_order.select("poId", "poVenPartId", "customerOrderDetailId")
    lines = _distinct_lines(src).where(F.col("buyPrice").isNotNull()).select(
        "customerOrderDetailId", F.col("buyPrice").alias("lineCost")
    )
    v = src.po_venpart.where(F.col("vendorId").isNotNull()).select("poId", "poVenPartId", "vendorId")
    pairs = (
        inv.join(s, ["poId", "poVenPartId"], "inner")
        .join(lines, "customerOrderDetailId", "inner")
        .join(v, ["poId", "poVenPartId"], "inner")
    )
    diff = F.col("partPrice") - F.col("lineCost")
    return pairs.groupBy("vendorId").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(diff).alias("avgVariance"),
        F.count(F.when(F.col("partPrice") > F.col("lineCost"), F.lit(1))).alias("overPriced"),
    )


def hot_stock_concentration(src: Sources, top: int = 10) -> DataFrame:
    """The ``top`` stock records by number of order lines, with their share."""
    d = src.customer_order_details.where(F.col("locationPartStockId").isNotNull())
    total = d.count()
    counts = d.groupBy("locationPartStockId").agg(F.count(F.lit(1)).alias("lines"))
    # A distributed top-k: each partition keeps its best ``top`` rows.
    ranked = counts.orderBy(F.col("lines").desc(), F.col("locationPartStockId").asc()).limit(top)
    w = Window.orderBy(F.col("lines").desc(), F.col("locationPartStockId").asc())
    stock = src.location_part_stock.select("locationPartStockId", "partId", "locationId")
    out = ranked.withColumn("rank", F.row_number().over(w)).join(
        stock, "locationPartStockId", "left"
    )
    return out.select(
        F.col("rank").cast("int").alias("rank"),
        "locationPartStockId",
        "partId",
        "locationId",
        "lines",
        (F.col("lines") / F.lit(float(max(total, 1)))).alias("share"),
    )


def open_purchase_lines(src: Sources, as_of: dt.date) -> DataFrame:
    """Special-order purchase lines of eligible sales with nothing shipped yet."""
    co = src.customer_order
    st = eligible_statuses(src, ELIGIBLE_ORDER_CODES)
    heads = co.where(
        code_is(co.returnOrderInd, NO)
        & code_is(co.isSpecialOrder, YES)
        & code_is(co.actionType, ACTION_PURCHASE)
    ).join(st, co.orderStatusId == st.statusId, "left_semi")
    head_ids = heads.select("customerOrderId").distinct()
    first_invoice = co.groupBy("customerOrderId").agg(
        F.min(F.to_date("invoiceDate")).alias("firstInvoiceDay")
    )
    line_ids = src.customer_order_details.select("customerOrderId", "customerOrderDetailId").distinct()
    s = src.so_special_order
    cand = s.join(head_ids, "customerOrderId", "left_semi").join(
        line_ids, ["customerOrderId", "customerOrderDetailId"], "left_semi"
    )
    inv = src.po_invoice_detail.groupBy("poId", "poVenPartId").agg(
        F.max(F.coalesce(F.col("shippedQty") > 0, F.lit(False))).alias("shipped")
    )
    out = cand.join(inv, ["poId", "poVenPartId"], "left")
    out = out.where(~F.coalesce(F.col("shipped"), F.lit(False)))
    out = out.join(first_invoice, "customerOrderId", "left")
    return out.select(
        "soSpecialOrderId",
        "customerOrderId",
        "customerOrderDetailId",
        "poId",
        "poVenPartId",
        F.col("shipped").isNotNull().alias("invoiced"),
        F.datediff(F.lit(as_of), F.col("firstInvoiceDay")).alias("daysOpen"),
    )


__all__ = [
    "STOCK",
    "channel_mix_by_store",
    "cost_tier_distribution",
    "customer_history_summary",
    "customer_level_summary",
    "daily_store_sales_margin",
    "discount_by_store_month",
    "header_line_total_reconciliation",
    "hot_stock_concentration",
    "open_purchase_lines",
    "part_margin_summary",
    "price_override_summary",
    "return_rate_by_part",
    "running_store_sales",
    "stock_cost_drift",
    "top_parts_per_store",
    "transfer_flow_between_stores",
    "vendor_invoice_price_variance",
    "vendor_spend_by_month",
]
