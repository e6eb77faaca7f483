"""Figures that the report's repeated rows would distort: the line ledger, closed months, vendor payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.codes import YES, code_is
from nightledger.functions.dates import month_start
from nightledger.sources.tables import Sources


def order_line_ledger(lines: DataFrame) -> DataFrame:
    """One row per reported order line and side (sale or return), from :func:`~nightledger.operators.report.report_lines`.

    The order's discount is shared out among its lines in proportion to the absolute
    value of their sales, or equally if all are 0, so that sums over the ledger are right.
    ``cost`` is the mean over the line's report rows, as each of them carries a full cost.
    """
    ledger = lines.groupBy(F.col("lineDetailId").alias("customerOrderDetailId"), code_is("returnOrderInd", YES).alias("isReturn")).agg(
        F.first("customerOrderId").alias("customerOrderId"),
        F.first("quantity").alias("quantity"),
        F.first("SalePrice").alias("sales"),
        F.avg("buyPrice").alias("cost"),
        F.first("discount").alias("lineDiscount"),
        F.max("discountAmount").alias("headerDiscount"),
        F.count("*").alias("reportRows"),
    )
    order = Window.partitionBy("customerOrderId", "isReturn")
    value = F.abs(F.coalesce("sales", F.lit(0.0)))
    total = F.sum(value).over(order)
    share = F.when(total > 0, value / total).otherwise(1 / F.count("*").over(order))
    discount = F.coalesce(F.max("headerDiscount").over(order), F.lit(0.0)) * share
    columns = ["customerOrderDetailId", "isReturn", "customerOrderId", "quantity", "sales", "cost", "lineDiscount"]
    return ledger.select(*columns, discount.alias("orderDiscount"), "reportRows")


def month_close_adjustments(lines: DataFrame) -> DataFrame:
    """Rows, sales and cost of each store and month: as the month closed, and what later returns added.

    A return is booked in its sale's month. It is late if it was invoiced in a later one.
    """
    month = month_start("invoiceDate")
    late = F.coalesce(month_start("ownInvoiceDate") > month, F.lit(False))

    def total(wanted: Column, column: str) -> Column:
        return F.coalesce(F.sum(F.when(wanted, F.col(column))), F.lit(0.0))

    figures = []
    for name, wanted in (("closed", ~late), ("late", late)):
        figures += [F.count_if(wanted).alias(f"{name}Rows"), total(wanted, "SalePrice").alias(f"{name}Sales"), total(wanted, "buyPrice").alias(f"{name}Cost")]
    return lines.groupBy("locationCode", month.alias("month")).agg(*figures)


def purchase_match(src: Sources) -> DataFrame:
    """Every vendor purchase line with what was ordered, shipped and billed, and whether they agree.

    Lines and invoice lines that were sent twice count once.
    """
    line = ["poId", "poVenPartId"]
    known = F.col("poId").isNotNull() & F.col("poVenPartId").isNotNull()
    orders = src.so_special_order.where(known).select(*line, "customerOrderDetailId").distinct()
    quantities = src.customer_order_details.select("customerOrderDetailId", "quantity").dropDuplicates(["customerOrderDetailId"])
    ordered = orders.join(quantities, "customerOrderDetailId", "left").groupBy(*line).agg(F.sum("quantity").alias("orderedQuantity"), F.lit(True).alias("ordered"))
    invoices = src.po_invoice_detail.where(known).distinct()
    billed = invoices.groupBy(*line).agg(
        F.sum("shippedQty").alias("shippedQuantity"),
        F.countDistinct("poInvoiceId").alias("invoices"),
        F.sum(F.col("shippedQty") * F.col("partPrice")).alias("billedAmount"),
        F.lit(True).alias("invoiced"),
    )
    numbers = {"orderedQuantity": 0, "shippedQuantity": 0, "invoices": 0, "billedAmount": 0.0}
    outcome = (
        F.when(F.col("ordered").isNull(), "not_ordered")
        .when(F.col("invoiced").isNull(), "not_invoiced")
        .when(F.col("shippedQuantity") < F.col("orderedQuantity"), "short")
        .when(F.col("shippedQuantity") > F.col("orderedQuantity"), "over")
        .otherwise("matched")
    )
    return ordered.join(billed, line, "full").fillna(numbers).select(*line, *numbers, outcome.alias("outcome"))
