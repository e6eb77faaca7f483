"""Daily refresh of the report: replace the rows of orders changed on a day.

For business date D, ``C`` is the set of ids with a header row modified on D,
and ``K`` the ids of return header rows whose parent id has such a row. The
refreshed report keeps the previous rows except those of ids in ``C`` and the
return rows of ids in ``K``, and adds the rows the full report builds from a
changed sale header row, or from a return whose own or parent header row
changed. Orders that changed but are no longer eligible simply disappear.
Running it twice for the same day gives the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.codes import ELIGIBLE_ORDER_CODES, YES, code_is
from nightledger.functions.dates import changed_on
from nightledger.operators.report import build_report
from nightledger.sources.tables import Sources

CHANGED = "changed"
PARENT_CHANGED = "parent_changed"


def changed_orders(src: Sources, day: dt.date) -> DataFrame:
    """Distinct ids with a header row modified on ``day`` (the set ``C``)."""
    co = src.customer_order
    return co.where(changed_on(co.modifiedDate, day)).select("customerOrderId").distinct()


def returns_of_changed(src: Sources, day: dt.date) -> DataFrame:
    """Distinct ids of return rows whose parent id has a changed row (the set ``K``)."""
    co = src.customer_order
    returns = co.where(code_is(co.returnOrderInd, YES) & co.parentCustomerOrderId.isNotNull()).select(
        "customerOrderId", "parentCustomerOrderId"
    )
    changed = changed_orders(src, day).withColumnRenamed("customerOrderId", "changedId")
    return (
        returns.join(changed, returns.parentCustomerOrderId == changed.changedId, "left_semi")
        .select("customerOrderId")
        .distinct()
    )


def refresh_scope(src: Sources, day: dt.date) -> DataFrame:
    """``customerOrderId, reason``: ids to rebuild for ``day`` and why. An id may
    appear under both reasons; a changed return does not bring in its parent."""
    return (
        changed_orders(src, day)
        .withColumn("reason", F.lit(CHANGED))
        .unionByName(returns_of_changed(src, day).withColumn("reason", F.lit(PARENT_CHANGED)))
    )


def removed_orders(src: Sources, day: dt.date) -> DataFrame:
    """``customerOrderId, returnsOnly``: whose stored rows a refresh removes, and whether only those of returns."""
    scope = refresh_scope(src, day)
    return scope.select("customerOrderId", (F.col("reason") == PARENT_CHANGED).alias("returnsOnly"))


def remove_changed(previous: DataFrame, src: Sources, day: dt.date) -> DataFrame:
    """Previous report rows that survive the refresh of ``day``.

    Anti joins, never ``NOT IN``: a row with a NULL id is kept.
    """
    c = changed_orders(src, day).withColumnRenamed("customerOrderId", "changedId")
    kept = previous.join(c, previous.customerOrderId == c.changedId, "left_anti")
    k = returns_of_changed(src, day).withColumnRenamed("customerOrderId", "returnId")
    return kept.join(
        k,
        (kept.customerOrderId == k.returnId) & code_is(kept.returnOrderInd, YES),
        "left_anti",
    ).select(*previous.columns)


def refresh_report(
    previous: DataFrame,
    src: Sources,
    day: dt.date,
    eligible: tuple[str, ...] = ELIGIBLE_ORDER_CODES,
) -> DataFrame:
    """The report after the daily refresh of ``day``."""
    kept = remove_changed(previous, src, day)
    rebuilt = build_report(src, eligible=eligible, changed_day=day)
    return kept.unionByName(rebuilt).select(*previous.columns)
