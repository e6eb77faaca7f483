"""Fetching one customer's or one order's rows from the stored report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.sources.store import ReportStore


def customer_report_lookup(
    store: ReportStore, customer_id: int | None = None, order_id: int | None = None
) -> DataFrame:
    """Every stored report row of ``customer_id`` (or of ``order_id``).

    Only the order ranges that hold such rows are opened: the customer index names
    those of a customer, and an order lies in one. Within them the equality filter reaches
    the scan, where row groups are skipped by their statistics and bloom filters.
    """
    if (customer_id is None) == (order_id is None):
        raise ValueError("give exactly one of customer_id or order_id")
    if customer_id is not None:
        return store.read(store.ranges_of_customer(customer_id)).where(F.col("customerId") == F.lit(customer_id).cast("bigint"))
    start = order_id // store.orders_per_range * store.orders_per_range
    return store.read({start}).where(F.col("customerOrderId") == F.lit(order_id).cast("bigint"))
