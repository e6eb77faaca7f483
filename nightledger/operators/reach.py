"""Which reported orders a change in any source table can reach.

A row that was added or deleted is followed along the joins of the report, from its own
key to the order lines and headers that use it. Today's tables are enough for that: a link
that exists only in yesterday's was itself deleted, and is followed from there.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.codes import YES, code_is
from nightledger.operators.differences import changed_keys
from nightledger.operators.lookups import MAX_BROADCAST_IDS
from nightledger.sources.tables import Sources


@dataclass(frozen=True)
class Step:
    """Rows of ``table`` lead to the key ``to``. They are reached if they changed, or through the keys ``by``."""

    table: str
    to: str
    key: str
    by: dict[str, str] = field(default_factory=dict)


# In the order in which keys become known. Keys and columns are SQL expressions.
STEPS = (
    Step("status_code", "status", "statusId"),
    Step("store_location", "store", "locationId"),
    Step("part_catalog", "part", "partId"),
    Step("location_part_stock", "stock", "locationPartStockId", {"part": "partId"}),
    Step("ipo_part", "transfer", "partInterstoreTransferId"),
    Step("interstore_transfer", "special", "soSpecialOrderId", {"stock": "fromLocationPartStockId", "transfer": "partInterstoreTransferId"}),
    Step("po_venpart", "purchase", "struct(poId, poVenPartId)"),
    Step("po_invoice_detail", "purchase", "struct(poId, poVenPartId)"),
    Step("so_special_order", "order", "customerOrderId", {"special": "soSpecialOrderId", "purchase": "struct(poId, poVenPartId)"}),
    Step("customer_order_details", "order", "customerOrderId", {"stock": "locationPartStockId"}),
    Step("cust_order_delivery", "order", "customerOrderId", {"status": "deliveryStatusId"}),
    Step("customer_order", "order", "customerOrderId", {"status": "orderStatusId", "store": "locationId"}),
)


def reached_orders(before: Sources, after: Sources) -> DataFrame:
    """Distinct ``customerOrderId`` whose report rows may differ between the two states of the sources.

    Rows are compared in all their columns and counted, so one repeat more or less is a
    change. Returns of a reached sale are reached too. Each step's keys are written to the
    checkpoint folder, and steps from keys that nothing reached are left out.
    """
    reached: dict[str, DataFrame] = {}
    for step in STEPS:
        table, key = after.table(step.table), F.expr(step.key).alias("key")
        found = changed_keys(before.table(step.table), table, F.expr(step.key))
        for by, column in step.by.items():
            if by in reached:
                found = found.unionByName(table.join(reached[by].toDF("wanted"), F.expr(column) == F.col("wanted"), "left_semi").select(key))
        found = found.distinct().checkpoint()
        if not found.isEmpty():
            reached[step.to] = reached[step.to].unionByName(found) if step.to in reached else found
    returns = after.customer_order.where(code_is("returnOrderInd", YES))
    orders = reached.get("order", returns.select(F.col("customerOrderId").alias("key")).where("false"))
    returned = returns.join(orders, F.col("parentCustomerOrderId") == F.col("key"), "left_semi").select(F.col("customerOrderId").alias("key"))
    return orders.unionByName(returned).distinct().withColumnRenamed("key", "customerOrderId")


def sources_of_orders(src: Sources, orders: DataFrame) -> Sources:
    """``src`` with only those rows of the order tables that the report of ``orders`` needs.

    These are the rows of the orders (``customerOrderId``) and of the orders that they return.
    The ids are sent to every task, so that the large tables are filtered before any shuffle.
    Too many ids for that leave the sources as they are.
    """
    ids = orders.select("customerOrderId").distinct()
    if ids.count() > MAX_BROADCAST_IDS:
        return src
    own = src.customer_order.join(F.broadcast(ids), "customerOrderId", "left_semi")
    parents = own.select(F.col("parentCustomerOrderId").alias("customerOrderId"))
    needed = F.broadcast(ids.unionByName(parents).distinct())
    names = ("customer_order", "customer_order_details", "cust_order_delivery", "so_special_order")
    return src.replace(**{name: src.table(name).join(needed, "customerOrderId", "left_semi") for name in names})
