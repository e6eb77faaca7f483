"""Small lookups and the size check that guards every broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.codes import DELIVERY_KIND, ORDER_KIND, code_in, code_is
from nightledger.sources.tables import Sources

# Largest lookup the jobs broadcast by hint. Beyond it the join is left to the
# planner (sort-merge, or a runtime broadcast under its own size threshold).
MAX_BROADCAST_ROWS = 200_000
# The same for tables of order ids, whose rows are a few bytes.
MAX_BROADCAST_IDS = 2_000_000


def lookup(src: Sources, name: str, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Source table ``name``, hinted for broadcast when its size is checked small.

    The count is taken once per run (see :meth:`Sources.bounded`); a table over
    the bound is left to the planner's own size-based join choice.
    """
    df = src.table(name)
    return F.broadcast(df) if src.bounded(name, max_rows) else df


def order_statuses(src: Sources) -> DataFrame:
    """Order-kind status rows: ``statusId, statusCode`` (code as stored)."""
    st = lookup(src, "status_code")
    return st.where(code_is(st.statusKind, ORDER_KIND)).select("statusId", "statusCode")


def delivery_statuses(src: Sources) -> DataFrame:
    st = lookup(src, "status_code")
    return st.where(code_is(st.statusKind, DELIVERY_KIND)).select("statusId", "statusCode")


def eligible_statuses(src: Sources, codes: tuple[str, ...]) -> DataFrame:
    st = order_statuses(src)
    return st.where(code_in(st.statusCode, codes))


def stores(src: Sources) -> DataFrame:
    return lookup(src, "store_location").select("locationId", "locationCode")


def deliveries(src: Sources) -> DataFrame:
    """Deliveries whose status exists, one row per delivery row (repeats kept).

    Columns: ``originOrderId`` (the delivered order) and ``deliveryStatusCode``.
    """
    d = src.cust_order_delivery
    st = delivery_statuses(src)
    return d.join(st, d.deliveryStatusId == st.statusId, "inner").select(
        d.customerOrderId.alias("originOrderId"), F.col("statusCode").alias("deliveryStatusCode")
    )


def stock_parts(src: Sources) -> DataFrame:
    """Stock records with their part: ``locationPartStockId, partId, bestValuePartNo,
    stockLocationId``. Both keys are unique, so each stock record gives at most one row."""
    s = src.location_part_stock
    p = src.part_catalog
    return s.join(p, s.partId == p.partId, "inner").select(
        s.locationPartStockId,
        p.partId,
        p.bestValuePartNo,
        s.locationId.alias("stockLocationId"),
    )
