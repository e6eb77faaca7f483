"""Comparison of stored flags and codes.

Flags such as ``returnOrderInd`` and codes such as ``statusCode`` are stored as
free text: ``'Y'``, ``'y'``, ``'Y '`` and NULL all occur. The report compares
them ignoring case and trailing spaces, and always shows the value as stored.
NULL matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order status codes that make an order reportable.
ELIGIBLE_ORDER_CODES: tuple[str, ...] = ("PR", "RR", "CR")

# Values of the yes/no flags and of the special-order action.
YES = "Y"
NO = "N"
ACTION_PURCHASE = "P"
ACTION_TRANSFER = "I"

# Kinds of rows in the status lookup.
ORDER_KIND = "ORDER"
DELIVERY_KIND = "DELIVERY"


def normalized(col: Column | str) -> Column:
    """The value with trailing spaces removed and upper-cased; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.rtrim(c))


def code_is(col: Column | str, code: str) -> Column:
    """True when the stored value means ``code``; NULL counts as false, never NULL."""
    return F.coalesce(normalized(col) == F.lit(code.upper()), F.lit(False))


def code_in(col: Column | str, codes: tuple[str, ...] | list[str]) -> Column:
    """True when the stored value means one of ``codes``; NULL counts as false."""
    wanted = [c.upper() for c in codes]
    return F.coalesce(normalized(col).isin(wanted), F.lit(False))
