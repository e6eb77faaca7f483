"""Column-level rules shared by every job: code comparison, amounts and dates."""

from nightledger.functions.codes import (
    ELIGIBLE_ORDER_CODES,
    code_in,
    code_is,
    normalized,
)
from nightledger.functions.dates import business_date, calendar_day, changed_on, month_start
from nightledger.functions.pricing import (
    purchase_cost,
    return_discount,
    sale_amount,
    stock_cost,
    transfer_cost,
    transfer_label,
    unit_sale_price,
)

__all__ = [
    "ELIGIBLE_ORDER_CODES",
    "business_date",
    "calendar_day",
    "changed_on",
    "code_in",
    "code_is",
    "month_start",
    "normalized",
    "purchase_cost",
    "return_discount",
    "sale_amount",
    "stock_cost",
    "transfer_cost",
    "transfer_label",
    "unit_sale_price",
]
