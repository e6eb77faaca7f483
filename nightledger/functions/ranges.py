"""Ranges of order ids: the stored report is cut into them, and large joins can be dealt by them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Order ids of the slices in which the report's rows are written.
ORDERS_PER_SLICE = 1 << 14
# Rows without an order id have a range of their own.
NO_ORDER = -1


def order_range(order_id: Column, size: int) -> Column:
    """The first id of the range that holds an order."""
    return F.coalesce(F.floor(order_id / size) * size, F.lit(NO_ORDER)).cast("bigint")


def order_slice(order_id: Column) -> Column:
    return order_range(order_id, ORDERS_PER_SLICE)


def in_slices(df: DataFrame, order_id: str) -> DataFrame:
    """``df`` with the rows of a slice of order ids in one task."""
    return df.repartition(order_slice(F.col(order_id)))
