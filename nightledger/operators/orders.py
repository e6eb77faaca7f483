"""Order headers: eligibility, routing to a channel, and the return-to-sale link.

A report row starts from a header *combination*:

* a sale header row H, which is its own origin;
* a return header row R with one header row P of its parent order, the origin.

Each combination carries the reported order's own columns, the origin's
columns, the row ``kind`` (``sale`` or ``return``) and the ``channel``
(``stock``, ``purchase`` or ``transfer``). Header rows that fit no channel are
dropped. Repeated header rows are kept: each one makes its own combinations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.codes import (
    ACTION_PURCHASE,
    ACTION_TRANSFER,
    ELIGIBLE_ORDER_CODES,
    NO,
    YES,
    code_is,
)
from nightledger.functions.dates import changed_on, unchanged_on
from nightledger.operators.lookups import eligible_statuses, order_statuses
from nightledger.sources.tables import Sources

SALE = "sale"
RETURN = "return"
STOCK = "stock"
PURCHASE = "purchase"
TRANSFER = "transfer"
KINDS = (SALE, RETURN)
CHANNELS = (PURCHASE, TRANSFER, STOCK)

# Columns of a header combination.
COMBO_COLUMNS = (
    "customerOrderId",
    "orderNumber",
    "totalPrice",
    "discountAmount",
    "customerId",
    "returnOrderInd",
    "locationId",
    "originOrderId",
    "invoiceDate",
    "ownInvoiceDate",
    "actionType",
    "isSpecialOrder",
    "customerLvl",
    "orderStatusCode",
    "returnOrderStatus",
    "kind",
    "channel",
)


def sale_channel(special, action) -> F.Column:
    return (
        F.when(code_is(special, NO), F.lit(STOCK))
        .when(code_is(special, YES) & code_is(action, ACTION_PURCHASE), F.lit(PURCHASE))
        .when(code_is(special, YES) & code_is(action, ACTION_TRANSFER), F.lit(TRANSFER))
    )


def return_channel(own_special, parent_special, parent_action) -> F.Column:
    both_special = code_is(own_special, YES) & code_is(parent_special, YES)
    return (
        F.when(code_is(own_special, NO) & code_is(parent_special, NO), F.lit(STOCK))
        .when(both_special & code_is(parent_action, ACTION_PURCHASE), F.lit(PURCHASE))
        .when(both_special & code_is(parent_action, ACTION_TRANSFER), F.lit(TRANSFER))
    )


def sale_combos(
    src: Sources,
    channels: tuple[str, ...] = CHANNELS,
    eligible: tuple[str, ...] = ELIGIBLE_ORDER_CODES,
    changed_day: dt.date | None = None,
) -> DataFrame:
    """Sale header rows with an eligible status, routed to ``channels``.

    With ``changed_day`` only header rows modified on that day are kept; the
    test is a range on ``modifiedDate`` and reaches the Parquet scan.
    """
    co = src.customer_order
    h = co.where(code_is(co.returnOrderInd, NO))
    if changed_day is not None:
        h = h.where(changed_on(co.modifiedDate, changed_day))
    st = eligible_statuses(src, eligible)
    h = h.join(st, h.orderStatusId == st.statusId, "inner")
    combos = h.select(
        h.customerOrderId,
        h.orderNumber,
        h.totalPrice,
        h.discountAmount,
        h.customerId,
        h.returnOrderInd,
        h.locationId,
        h.customerOrderId.alias("originOrderId"),
        h.invoiceDate,
        h.invoiceDate.alias("ownInvoiceDate"),
        h.actionType,
        h.isSpecialOrder,
        h.customerLvl,
        st.statusCode.alias("orderStatusCode"),
        F.lit(None).cast("string").alias("returnOrderStatus"),
        F.lit(SALE).alias("kind"),
        sale_channel(h.isSpecialOrder, h.actionType).alias("channel"),
    )
    return combos.where(F.col("channel").isin(list(channels)))


def _returns_and_parents(src: Sources, eligible: tuple[str, ...]):
    co = src.customer_order
    own = eligible_statuses(src, eligible)
    r = co.where(code_is(co.returnOrderInd, YES) & co.parentCustomerOrderId.isNotNull())
    r = r.join(own, r.orderStatusId == own.statusId, "inner").select(
        r.customerOrderId,
        r.parentCustomerOrderId,
        r.orderNumber,
        r.totalPrice,
        r.discountAmount,
        r.customerId,
        r.returnOrderInd,
        r.locationId,
        r.invoiceDate.alias("ownInvoiceDate"),
        r.isSpecialOrder.alias("ownSpecial"),
        r.modifiedDate.alias("ownModified"),
        F.col("statusCode").alias("returnOrderStatus"),
    )
    anyst = order_statuses(src)
    p = co.join(anyst, co.orderStatusId == anyst.statusId, "inner").select(
        co.customerOrderId.alias("originOrderId"),
        co.invoiceDate,
        co.actionType,
        co.isSpecialOrder,
        co.customerLvl,
        co.modifiedDate.alias("originModified"),
        F.col("statusCode").alias("orderStatusCode"),
    )
    return r, p


def return_combos(
    src: Sources,
    channels: tuple[str, ...] = CHANNELS,
    eligible: tuple[str, ...] = ELIGIBLE_ORDER_CODES,
    changed_day: dt.date | None = None,
) -> DataFrame:
    """Return header rows with an eligible status, each with every header row of
    its parent order that has an existing status, routed to ``channels``.

    With ``changed_day`` a combination is kept when the return row or the parent
    row was modified that day. That is built as two joins, each with a filter on
    one side that reaches its scan, instead of an OR across both sides.
    """
    r, p = _returns_and_parents(src, eligible)
    link = r.parentCustomerOrderId == p.originOrderId
    if changed_day is None:
        rp = r.join(p, link, "inner")
    else:
        r_changed = r.where(changed_on(r.ownModified, changed_day))
        r_unchanged = r.where(unchanged_on(r.ownModified, changed_day))
        p_changed = p.where(changed_on(p.originModified, changed_day))
        rp = r_changed.join(p, r_changed.parentCustomerOrderId == p.originOrderId, "inner").unionByName(
            r_unchanged.join(
                p_changed, r_unchanged.parentCustomerOrderId == p_changed.originOrderId, "inner"
            )
        )
    combos = rp.select(
        "customerOrderId",
        "orderNumber",
        "totalPrice",
        "discountAmount",
        "customerId",
        "returnOrderInd",
        "locationId",
        "originOrderId",
        "invoiceDate",
        "ownInvoiceDate",
        "actionType",
        "isSpecialOrder",
        "customerLvl",
        "orderStatusCode",
        "returnOrderStatus",
        F.lit(RETURN).alias("kind"),
        return_channel(F.col("ownSpecial"), F.col("isSpecialOrder"), F.col("actionType")).alias(
            "channel"
        ),
    )
    return combos.where(F.col("channel").isin(list(channels)))


def sale_order_ids(src: Sources, channels: tuple[str, ...], eligible: tuple[str, ...]) -> DataFrame:
    """Ids of the orders of :func:`sale_combos`."""
    return sale_combos(src, channels, eligible).select("customerOrderId")


def return_order_ids(src: Sources, channels: tuple[str, ...], eligible: tuple[str, ...]) -> DataFrame:
    """Ids of the returns that :func:`return_combos` may hold, and of the orders that they return.

    A return's channel also depends on the order that it returns, so here it is judged by half:
    only a stock return is not a special order.
    """
    returns, _ = _returns_and_parents(src, eligible)
    if STOCK not in channels:
        returns = returns.where(code_is("ownSpecial", YES))
    elif channels == (STOCK,):
        returns = returns.where(code_is("ownSpecial", NO))
    return returns.select("customerOrderId").unionByName(returns.select(F.col("parentCustomerOrderId").alias("customerOrderId")))


def routing(src: Sources, eligible: tuple[str, ...] = ELIGIBLE_ORDER_CODES) -> DataFrame:
    """Distinct ``(customerOrderId, kind, channel)`` each order enters, judged on
    header flags, statuses and the parent link alone."""
    sales = sale_combos(src, eligible=eligible).select("customerOrderId", "kind", "channel")
    rets = return_combos(src, eligible=eligible).select("customerOrderId", "kind", "channel")
    return sales.unionByName(rets).distinct()
