"""The end-of-day report: order lines with their cost and sale amounts.

All six kinds of report rows (sales and returns, each sourced from stock, a
vendor purchase or a transfer between stores) come out of **one** plan:

1. header combinations (:mod:`nightledger.operators.orders`) joined to their
   store and to the deliveries of their origin order; both joins are on header
   keys, before any line is touched;
2. the reported order's lines; for a return, each line is matched to the parent
   order's lines on the stock record (the origin line);
3. the stock record and its part, through a join that spreads hot stock records
   over several tasks (:mod:`nightledger.operators.skew`); sale lines get them
   before they meet their header;
4. for special orders, the sourcing chain of the origin line;
5. one projection to the 25 report columns.

Nothing is deduplicated: a line repeats for every delivery, sourcing record,
shipped invoice line, transfer and transfer-order line it matches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.codes import ELIGIBLE_ORDER_CODES
from nightledger.functions.pricing import (
    purchase_cost,
    purchase_tier,
    return_discount,
    sale_amount,
    stock_cost,
    transfer_cost,
    transfer_tier,
)
from nightledger.functions.ranges import in_slices, order_slice
from nightledger.operators.lookups import deliveries, stock_parts, stores
from nightledger.operators.orders import (
    CHANNELS,
    KINDS,
    PURCHASE,
    RETURN,
    SALE,
    STOCK,
    TRANSFER,
    return_combos,
    return_order_ids,
    sale_combos,
    sale_order_ids,
)
from nightledger.operators.prefilter import key_bitmaps, likely_matches
from nightledger.operators.skew import hot_keys, salted_join
from nightledger.operators.sourcing import SOURCING_COLUMNS, sourcing
from nightledger.schemas import REPORT_COLUMNS, REPORT_SCHEMA
from nightledger.sources.tables import Sources

# Line columns carried from a reported order's own line.
_LINE_COLUMNS = (
    "lineDetailId",
    "locationPartStockId",
    "quantity",
    "lineDiscount",
    "lineBuyPrice",
    "lpoPrice",
    "salePrice",
    "updatedSalePrice",
)

# Tables whose rows belong to an order, and are shuffled by it.
ORDER_TABLES = ("customer_order", "customer_order_details", "cust_order_delivery")
# Up to so many order lines, it is not worth looking for those that the report needs.
FEW_LINES = 500_000


def _own_lines(src: Sources) -> DataFrame:
    d = src.customer_order_details
    return d.select(
        d.customerOrderId.alias("lineOrderId"),
        d.customerOrderDetailId.alias("lineDetailId"),
        d.locationPartStockId,
        d.quantity,
        d.discount.alias("lineDiscount"),
        d.buyPrice.alias("lineBuyPrice"),
        d.lpoPrice,
        d.salePrice,
        d.updatedSalePrice,
        d.baseSalePriceOfPart,
    )


def _join_orders(left: DataFrame, right: DataFrame, left_id: str, right_id: str, sliced: bool, also: Column | None = None, how: str = "inner") -> DataFrame:
    """Join rows of equal orders, and drop ``right_id`` from inner joins.

    With ``sliced``, rows are dealt to tasks by slices of order ids, in which the report is stored. ``left``
    must lie so already. The slice is then part of the join's condition, so that the store can have Spark
    join the rows where they are.
    """
    same = F.col(left_id) == F.col(right_id)
    if sliced:
        right = in_slices(right, right_id)
        same &= order_slice(F.col(left_id)) == order_slice(F.col(right_id))
    joined = left.join(right, same if also is None else same & also, how)
    return joined.drop(right_id) if how == "inner" else joined


def _with_header_dimensions(src: Sources, combos: DataFrame, origin: str = "originOrderId", sliced: bool = False) -> DataFrame:
    """Join a header combination to its own store and to the deliveries of its ``origin``."""
    st = stores(src)
    with_store = combos.join(st, "locationId", "inner")
    delivered = deliveries(src).withColumnRenamed("originOrderId", "deliveredOrderId")
    return _join_orders(with_store, delivered, origin, "deliveredOrderId", sliced)


def _sale_lines(combos: DataFrame, lines: DataFrame, sliced: bool) -> DataFrame:
    # A sale is its own origin, and its rows are already dealt by that id.
    joined = _join_orders(combos, lines, "customerOrderId", "lineOrderId", sliced)
    return joined.withColumn("originDetailId", F.col("lineDetailId"))


def _return_lines(src: Sources, combos: DataFrame) -> DataFrame:
    lines = _own_lines(src).drop("baseSalePriceOfPart")
    with_lines = combos.join(lines, combos.customerOrderId == lines.lineOrderId, "inner").drop(
        "lineOrderId"
    )
    d = src.customer_order_details
    parent_lines = d.select(
        d.customerOrderId.alias("parentLineOrderId"),
        d.locationPartStockId.alias("parentStockId"),
        d.customerOrderDetailId.alias("originDetailId"),
        d.baseSalePriceOfPart,
    )
    matched = with_lines.join(
        parent_lines,
        (with_lines.originOrderId == parent_lines.parentLineOrderId)
        & (with_lines.locationPartStockId == parent_lines.parentStockId),
        "inner",
    )
    return matched.drop("parentLineOrderId", "parentStockId")


def report_lines(
    src: Sources,
    kinds: tuple[str, ...] = KINDS,
    channels: tuple[str, ...] = CHANNELS,
    eligible: tuple[str, ...] = ELIGIBLE_ORDER_CODES,
    changed_day: dt.date | None = None,
    order_ids: DataFrame | None = None,
    for_store: bool = False,
) -> DataFrame:
    """The report rows of ``kinds`` and ``channels`` with working columns.

    Besides the 25 report columns the result carries ``kind``, ``channel``,
    ``costTier``, ``lineDetailId`` (the reported line), ``originOrderId``,
    ``originDetailId`` (the sold line), ``soSpecialOrderId``, ``ownInvoiceDate``, ``ownLocationId``
    and ``fromLocationId`` (sending store of a transfer). Chains that the
    requested channels do not need are left out of the plan.

    ``changed_day`` limits the rows to those a daily refresh rebuilds: sale
    header rows modified that day, and return combinations whose return row or
    parent row was modified that day. ``order_ids`` (a frame with a
    ``customerOrderId`` column) limits the rows to those reported under these ids.

    ``for_store`` deals the rows of a large report to tasks as the report store writes them,
    which saves the store a shuffle of the finished rows.
    """

    def scoped(combos: DataFrame) -> DataFrame:
        if order_ids is None:
            return combos
        return combos.join(order_ids.select("customerOrderId"), "customerOrderId", "left_semi")

    if changed_day is None and order_ids is None:
        details = src.customer_order_details.select("locationPartStockId")
        hot = hot_keys(details, "locationPartStockId")

    def with_part(lines: DataFrame, *salt_columns: str) -> DataFrame:
        if changed_day is None and order_ids is None:
            return salted_join(lines, stock_parts(src), "locationPartStockId", hot, list(salt_columns))
        # Few lines: not worth a count over all of them, adaptive execution splits what is skewed.
        return lines.join(stock_parts(src), "locationPartStockId")

    large = changed_day is None and order_ids is None and not src.bounded("customer_order_details", FEW_LINES)

    sliced = large and for_store

    def needed(order_ids_of: Callable[..., DataFrame]) -> Sources:
        """The sources, without most rows of orders that these rows of the report do not need."""
        if not large:
            return src
        wanted = key_bitmaps(order_ids_of(src, channels, eligible))
        return src.replace(**{name: likely_matches(src.table(name), "customerOrderId", wanted) for name in ORDER_TABLES})

    chains = sourcing(src, tuple(c for c in channels if c != STOCK))
    parts = []
    if SALE in kinds:
        few = needed(sale_order_ids)
        combos = scoped(sale_combos(src, channels, eligible, changed_day))
        combos = _with_header_dimensions(few, in_slices(combos, "customerOrderId") if sliced else combos, "customerOrderId", sliced)
        # Most rows are sales. Their lines get the part while they are narrow, and all later
        # joins are on the order, so that the wide rows are not shuffled.
        sold = _sale_lines(combos, with_part(_own_lines(few), "lineDetailId"), sliced)
        parts.append(_sourced(sold, chains, "customerOrderId", sliced))
    if RETURN in kinds:
        few = needed(return_order_ids)
        combos = _with_header_dimensions(
            few, scoped(return_combos(few, channels, eligible, changed_day))
        )
        lines = with_part(_return_lines(few, combos), "lineDetailId", "customerOrderId", "originDetailId")
        returned = _sourced(in_slices(lines, "originOrderId") if sliced else lines, chains, "originOrderId", sliced)
        parts.append(in_slices(returned, "customerOrderId") if sliced else returned)
    lines = parts[0]
    for part in parts[1:]:
        lines = lines.unionByName(part)
    return _amounts(lines)


def _sourced(lines: DataFrame, chains: DataFrame | None, origin: str, sliced: bool) -> DataFrame:
    """Special-order lines once per matching row of ``chains``, stock lines as they are."""
    if chains is None:
        return lines.select(
            "*",
            *[
                F.lit(None).cast(t).alias(c)
                for c, t in (
                    ("soSpecialOrderId", "bigint"),
                    ("invoicePrice", "double"),
                    ("invoiceNumber", "string"),
                    ("poNo", "string"),
                    ("vendorId", "bigint"),
                    ("vendorName", "string"),
                    ("transferPrice", "double"),
                    ("senderCost", "double"),
                    ("fromLocationId", "bigint"),
                )
            ],
        )
    # One left join keeps the plan a single pass over the lines: stock lines never match a
    # chain (chains carry only special channels). The order is the only join key, by which the
    # lines are dealt already; the line and channel are compared within an order.
    sourced = chains.select(
        F.col("originOrderId").alias("_order"),
        F.col("originDetailId").alias("_detail"),
        F.col("channel").alias("_channel"),
        *[c for c in SOURCING_COLUMNS if c not in ("originOrderId", "originDetailId", "channel")],
    )
    same_line = F.col("originDetailId").between(F.col("_detail"), F.col("_detail"))
    same_channel = F.col("channel").between(F.col("_channel"), F.col("_channel"))
    wide = _join_orders(lines, sourced, origin, "_order", sliced, same_line & same_channel, "left")
    return wide.where((F.col("channel") == STOCK) | F.col("_order").isNotNull()).drop("_order", "_detail", "_channel")


def _amounts(wide: DataFrame) -> DataFrame:
    channel = F.col("channel")
    qty = F.col("quantity")
    buy = (
        F.when(channel == PURCHASE, purchase_cost(F.col("invoicePrice"), F.col("lpoPrice"), F.col("lineBuyPrice"), qty))
        .when(channel == TRANSFER, transfer_cost(F.col("transferPrice"), F.col("senderCost"), qty))
        .otherwise(stock_cost(F.col("lineBuyPrice"), qty))
    )
    tier = (
        F.when(channel == PURCHASE, purchase_tier(F.col("invoicePrice"), F.col("lpoPrice")))
        .when(channel == TRANSFER, transfer_tier(F.col("transferPrice")))
        .otherwise(F.lit(STOCK))
    )
    discount = F.when(F.col("kind") == RETURN, return_discount(F.col("lineDiscount"))).otherwise(
        F.col("lineDiscount")
    )
    return wide.select(
        F.col("partId").cast("bigint").alias("partId"),
        "bestValuePartNo",
        "orderNumber",
        "totalPrice",
        discount.alias("discount"),
        buy.alias("buyPrice"),
        sale_amount(F.col("updatedSalePrice"), F.col("salePrice"), qty).alias("SalePrice"),
        "quantity",
        "discountAmount",
        "invoiceDate",
        "poNo",
        "invoiceNumber",
        "vendorName",
        "vendorId",
        "actionType",
        "isSpecialOrder",
        "locationCode",
        "customerOrderId",
        "customerId",
        "orderStatusCode",
        "deliveryStatusCode",
        "returnOrderInd",
        "returnOrderStatus",
        "customerLvl",
        "baseSalePriceOfPart",
        "kind",
        "channel",
        tier.alias("costTier"),
        "lineDetailId",
        "originOrderId",
        "originDetailId",
        "soSpecialOrderId",
        "ownInvoiceDate",
        F.col("locationId").alias("ownLocationId"),
        "fromLocationId",
    )


def project_report(lines: DataFrame) -> DataFrame:
    """The 25 report columns, in order and with the report's types."""
    return lines.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in REPORT_SCHEMA.fields]
    )


def build_report(
    src: Sources,
    kinds: tuple[str, ...] = KINDS,
    channels: tuple[str, ...] = CHANNELS,
    eligible: tuple[str, ...] = ELIGIBLE_ORDER_CODES,
    changed_day: dt.date | None = None,
    order_ids: DataFrame | None = None,
    for_store: bool = False,
) -> DataFrame:
    """The report rows of ``kinds`` and ``channels`` as the 25 report columns."""
    return project_report(report_lines(src, kinds, channels, eligible, changed_day, order_ids, for_store))


def full_report(src: Sources, eligible: tuple[str, ...] = ELIGIBLE_ORDER_CODES, for_store: bool = False) -> DataFrame:
    """Every eligible sale and return line of every order."""
    return build_report(src, eligible=eligible, for_store=for_store)


def stock_sales(src: Sources, for_store: bool = False) -> DataFrame:
    """Sales served from stock."""
    return build_report(src, (SALE,), (STOCK,), for_store=for_store)


def purchase_sales(src: Sources) -> DataFrame:
    """Special-order sales bought from a vendor."""
    return build_report(src, (SALE,), (PURCHASE,))


def transfer_sales(src: Sources) -> DataFrame:
    """Special-order sales sent from another store."""
    return build_report(src, (SALE,), (TRANSFER,))


def stock_returns(src: Sources) -> DataFrame:
    """Returns of sales served from stock."""
    return build_report(src, (RETURN,), (STOCK,))


def purchase_returns(src: Sources) -> DataFrame:
    """Returns of special-order sales bought from a vendor."""
    return build_report(src, (RETURN,), (PURCHASE,))


def transfer_returns(src: Sources) -> DataFrame:
    """Returns of special-order sales sent from another store."""
    return build_report(src, (RETURN,), (TRANSFER,))


__all__ = [
    "REPORT_COLUMNS",
    "SOURCING_COLUMNS",
    "build_report",
    "full_report",
    "project_report",
    "purchase_returns",
    "purchase_sales",
    "report_lines",
    "stock_returns",
    "stock_sales",
    "transfer_returns",
    "transfer_sales",
]
