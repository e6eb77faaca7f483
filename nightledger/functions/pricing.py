"""Amount rules of the report: sale price override, cost fallbacks, return sign.

All are Column expressions, so they stay inside whole-stage code generation.
NULL operands give NULL, as in SQL arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_sale_price(updated: Column, listed: Column) -> Column:
    """The override price when it is positive, else the list price."""
    return F.when(updated > 0, updated).otherwise(listed)


def sale_amount(updated: Column, listed: Column, qty: Column) -> Column:
    """Unit sale price times quantity."""
    return unit_sale_price(updated, listed) * qty


def purchase_unit_cost(invoiced: Column, lpo: Column, buy: Column) -> Column:
    """Invoiced price if known (zero and negative count), else a positive local
    purchase price, else the line's unit cost."""
    return F.coalesce(invoiced, F.when(lpo > 0, lpo), buy)


def purchase_cost(invoiced: Column, lpo: Column, buy: Column, qty: Column) -> Column:
    return purchase_unit_cost(invoiced, lpo, buy) * qty


def transfer_cost(transfer: Column, sender: Column, qty: Column) -> Column:
    """Transfer-order price if known, else the sending store's unit cost."""
    return F.coalesce(transfer, sender) * qty


def stock_cost(buy: Column, qty: Column) -> Column:
    return buy * qty


def return_discount(discount: Column) -> Column:
    """Returns show the line discount with its sign flipped."""
    return F.lit(0.0) - discount


def transfer_label(number: Column, received: Column) -> Column:
    """Transfer-order number once fully received, else ``-``."""
    return F.when(received & number.isNotNull(), number).otherwise(F.lit("-"))


def purchase_tier(invoiced: Column, lpo: Column) -> Column:
    """Name of the price that set a purchase line's cost."""
    return (
        F.when(invoiced.isNotNull(), F.lit("invoice"))
        .when(lpo > 0, F.lit("lpo"))
        .otherwise(F.lit("line_buy"))
    )


def transfer_tier(transfer: Column) -> Column:
    """Name of the price that set a transfer line's cost."""
    return F.when(transfer.isNotNull(), F.lit("transfer_price")).otherwise(
        F.lit("sending_stock")
    )
