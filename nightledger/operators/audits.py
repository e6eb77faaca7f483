"""Data-quality audits of the sources and of the report.

They explain the report's silent drops (dangling references, missing
deliveries or sourcing), its repeats (duplicate source rows, fan-out) and the
dirty values it has to tolerate (flag spellings, header versions).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.codes import (
    DELIVERY_KIND,
    ELIGIBLE_ORDER_CODES,
    NO,
    ORDER_KIND,
    YES,
    code_in,
    code_is,
    normalized,
)
from nightledger.functions.dates import calendar_day
from nightledger.operators.lookups import (
    MAX_BROADCAST_ROWS,
    delivery_statuses,
    lookup,
    eligible_statuses,
    order_statuses,
)
from nightledger.operators.orders import routing
from nightledger.operators.skew import hot_keys, salted_join, task_count
from nightledger.schemas import REPORT_SCHEMA, SOURCE_TABLES
from nightledger.sources.tables import Sources

MISSING = "<missing>"


@dataclass(frozen=True)
class Reference:
    """A column whose non-NULL values should exist in a target table's column."""

    table: str
    column: str
    target: str
    target_column: str
    status_kind: str | None = None


# References between source tables that the report's joins rely on.
REFERENCES: tuple[Reference, ...] = (
    Reference("customer_order", "parentCustomerOrderId", "customer_order", "customerOrderId"),
    Reference("customer_order", "locationId", "store_location", "locationId"),
    Reference("customer_order", "orderStatusId", "status_code", "statusId", ORDER_KIND),
    Reference("customer_order_details", "customerOrderId", "customer_order", "customerOrderId"),
    Reference(
        "customer_order_details", "locationPartStockId", "location_part_stock", "locationPartStockId"
    ),
    Reference("cust_order_delivery", "customerOrderId", "customer_order", "customerOrderId"),
    Reference("cust_order_delivery", "deliveryStatusId", "status_code", "statusId", DELIVERY_KIND),
    Reference("location_part_stock", "locationId", "store_location", "locationId"),
    Reference("location_part_stock", "partId", "part_catalog", "partId"),
    Reference(
        "so_special_order", "customerOrderDetailId", "customer_order_details", "customerOrderDetailId"
    ),
    Reference(
        "interstore_transfer",
        "fromLocationPartStockId",
        "location_part_stock",
        "locationPartStockId",
    ),
    Reference("interstore_transfer", "soSpecialOrderId", "so_special_order", "soSpecialOrderId"),
    Reference(
        "ipo_part", "partInterstoreTransferId", "interstore_transfer", "partInterstoreTransferId"
    ),
)


def _target_keys(src: Sources, ref: Reference) -> DataFrame:
    target = src.table(ref.target)
    if ref.status_kind is not None:
        target = target.where(code_is(target.statusKind, ref.status_kind))
    return target.select(F.col(ref.target_column).alias("_key")).where(F.col("_key").isNotNull())


def dangling_rows(src: Sources, ref: Reference) -> DataFrame:
    """Rows of ``ref.table`` whose non-NULL ``ref.column`` has no target row.

    Small targets are sent to every task. For large ones the rows are dealt over as many
    tasks as their number needs, and those of a hot stock record over several.
    """
    df = src.table(ref.table)
    keys = _target_keys(src, ref)
    rows = df.where(F.col(ref.column).isNotNull())
    if src.bounded(ref.target, MAX_BROADCAST_ROWS):
        return rows.join(F.broadcast(keys), F.col(ref.column) == keys._key, "left_anti")
    tasks = task_count(df)
    if ref.target == "location_part_stock":
        hot = hot_keys(df.select(ref.column), ref.column)
        keys = keys.withColumnRenamed("_key", ref.column)
        return salted_join(rows, keys, ref.column, hot, [df.columns[0]], "left_anti", tasks=tasks).select(*df.columns)
    if tasks:  # set on the keys, because an anti join is moved ahead of what is done to its rows
        keys = keys.repartition(tasks, "_key")
    return rows.join(keys, F.col(ref.column) == keys._key, "left_anti")


def orphan_references(src: Sources) -> DataFrame:
    """One row per source row and dangling reference: ``tableName, columnName,
    rowId`` (the row's first-column value) and ``danglingValue``."""
    parts = []
    for ref in REFERENCES:
        df = src.table(ref.table)
        first = df.columns[0]
        parts.append(
            dangling_rows(src, ref).select(
                F.lit(ref.table).alias("tableName"),
                F.lit(ref.column).alias("columnName"),
                F.col(first).cast("bigint").alias("rowId"),
                F.col(ref.column).cast("bigint").alias("danglingValue"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validation_counts(src: Sources) -> DataFrame:
    """Per table and check, the number of failing rows: ``rows`` (all rows),
    ``repeated_rows``, ``null_first_column`` and ``dangling_<column>``."""
    parts = []
    for name in SOURCE_TABLES:
        df = src.table(name)
        first = df.columns[0]
        basic = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col(first).isNull(), F.lit(1))).alias("null_first_column"),
        )
        parts.append(
            basic.select(
                F.lit(name).alias("tableName"),
                F.lit("rows").alias("checkName"),
                F.col("rows").alias("failedRows"),
            )
        )
        parts.append(
            basic.select(
                F.lit(name).alias("tableName"),
                F.lit("null_first_column").alias("checkName"),
                F.col("null_first_column").alias("failedRows"),
            )
        )
        parts.append(_repeated_rows(df, name))
    for ref in REFERENCES:
        parts.append(
            dangling_rows(src, ref).agg(F.count(F.lit(1)).alias("failedRows")).select(
                F.lit(ref.table).alias("tableName"),
                F.lit(f"dangling_{ref.column}").alias("checkName"),
                "failedRows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _repeated_rows(df: DataFrame, name: str) -> DataFrame:
    """Rows beyond the first copy of each distinct row, in one grouped pass."""
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.agg(F.sum(F.col("_n") - 1).alias("failedRows")).select(
        F.lit(name).alias("tableName"),
        F.lit("repeated_rows").alias("checkName"),
        F.coalesce(F.col("failedRows"), F.lit(0)).cast("bigint").alias("failedRows"),
    )


def quarantine(src: Sources, location: str) -> None:
    """Write, per table, the rows with at least one dangling reference to
    ``<location>/<table>``, tagged with the column that dangles."""
    by_table: dict[str, list[Reference]] = {}
    for ref in REFERENCES:
        by_table.setdefault(ref.table, []).append(ref)
    for table, refs in by_table.items():
        parts = [dangling_rows(src, r).withColumn("danglingColumn", F.lit(r.column)) for r in refs]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        out.write.mode("errorifexists").parquet(f"{location.rstrip('/')}/{table}")


def duplicate_source_rows(src: Sources) -> DataFrame:
    """Per table: rows, distinct rows, repeated rows, ids held by several rows and
    ids held by rows that differ (NULLs compare equal)."""
    parts = []
    for name in SOURCE_TABLES:
        df = src.table(name)
        first = df.columns[0]
        rows_per_value = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_id = rows_per_value.groupBy(first).agg(
            F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions")
        )
        known = F.col(first).isNotNull()
        parts.append(
            per_id.agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("distinctRows"),
                F.count(F.when(known & (F.col("_rows") > 1), F.lit(1))).alias("idsWithSeveralRows"),
                F.count(F.when(known & (F.col("_versions") > 1), F.lit(1))).alias(
                    "idsWithDifferentRows"
                ),
            ).select(
                F.lit(name).alias("tableName"),
                "rows",
                "distinctRows",
                (F.col("rows") - F.col("distinctRows")).alias("repeatedRows"),
                "idsWithSeveralRows",
                "idsWithDifferentRows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flag_value_profile(src: Sources) -> DataFrame:
    """Stored spellings of flag and code columns, with the value each one means."""
    columns = (
        ("customer_order", "returnOrderInd"),
        ("customer_order", "isSpecialOrder"),
        ("customer_order", "actionType"),
        ("ipo_part", "receiveCompleteInd"),
        ("status_code", "statusCode"),
    )
    parts = []
    for table, column in columns:
        df = src.table(table)
        parts.append(
            df.groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(table).alias("tableName"),
                F.lit(column).alias("columnName"),
                "value",
                normalized(F.col("value")).alias("normalized"),
                "rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def header_version_conflicts(src: Sources) -> DataFrame:
    """Order ids delivered with differing header rows, with their version count,
    modification span and the statuses they went through."""
    co = src.customer_order
    versions = co.distinct()
    return (
        versions.groupBy("customerOrderId")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("modifiedDate").alias("firstModified"),
            F.max("modifiedDate").alias("lastModified"),
            F.sort_array(F.collect_set("orderStatusId")).alias("statuses"),
        )
        .where(F.col("versions") >= 2)
    )


def latest_order_headers(src: Sources) -> DataFrame:
    """One header row per order id: the latest ``modifiedDate`` (NULL lowest),
    ties broken by the greatest row comparing columns in table order.

    A single grouped ``max`` over a struct, so it aggregates partially on the
    map side instead of sorting every id's rows.
    """
    co = src.customer_order
    cols = co.columns
    best = co.groupBy("customerOrderId").agg(
        F.max(F.struct(F.col("modifiedDate").alias("_m"), *[F.col(c) for c in cols])).alias("_row")
    )
    return best.select([F.col(f"_row.{c}").alias(c) for c in cols])


def return_lag_days(src: Sources) -> DataFrame:
    """Days from each sale to its return, per return and parent order."""
    co = src.customer_order
    r = co.where(code_is(co.returnOrderInd, YES) & co.invoiceDate.isNotNull()).select(
        F.col("customerOrderId").alias("returnOrderId"),
        F.col("parentCustomerOrderId").alias("parentOrderId"),
        calendar_day("invoiceDate").alias("returnDay"),
    )
    p = co.where(co.invoiceDate.isNotNull()).select(
        F.col("customerOrderId").alias("pId"), calendar_day("invoiceDate").alias("saleDay")
    )
    return (
        r.join(p, r.parentOrderId == p.pId, "inner")
        .select(
            "returnOrderId",
            "parentOrderId",
            F.datediff("returnDay", "saleDay").alias("lagDays"),
        )
        .distinct()
    )


def order_status_funnel(src: Sources) -> DataFrame:
    """Header rows and orders per status code, sales and returns apart; headers
    without a known order status are grouped as ``<missing>``."""
    co = src.customer_order
    st = order_statuses(src).withColumn("_found", F.lit(True))
    joined = co.join(st, co.orderStatusId == st.statusId, "left")
    code = F.when(F.col("_found").isNull(), F.lit(MISSING)).otherwise(F.col("statusCode"))
    return joined.groupBy(
        code.alias("statusCode"), code_is(co.returnOrderInd, YES).alias("isReturn")
    ).agg(
        F.count(F.lit(1)).alias("headerRows"),
        F.countDistinct("customerOrderId").alias("orders"),
    )


def delivery_status_mix(src: Sources) -> DataFrame:
    """Deliveries and orders per store and delivery status."""
    d = src.cust_order_delivery
    co = src.customer_order.select("customerOrderId", "locationId")
    st = delivery_statuses(src).withColumn("_found", F.lit(True))
    stores = lookup(src, "store_location").select("locationId", "locationCode")
    joined = (
        d.join(co, "customerOrderId", "inner")
        .join(stores, "locationId", "left")
        .join(st, d.deliveryStatusId == st.statusId, "left")
    )
    code = F.when(F.col("_found").isNull(), F.lit(MISSING)).otherwise(F.col("statusCode"))
    return joined.groupBy("locationCode", code.alias("deliveryStatusCode")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct("customerOrderId").alias("orders"),
    )


def daily_change_volume(src: Sources) -> DataFrame:
    """Per calendar day of a modification: changed rows, changed orders, returns
    pulled in by a changed parent, and the whole refresh scope of that day."""
    co = src.customer_order
    changed = co.where(co.modifiedDate.isNotNull()).select(
        "customerOrderId", calendar_day("modifiedDate").alias("day")
    )
    rows = changed.groupBy("day").agg(F.count(F.lit(1)).alias("changedRows"))
    changed_ids = changed.distinct()
    returns = co.where(
        code_is(co.returnOrderInd, YES) & co.parentCustomerOrderId.isNotNull()
    ).select("customerOrderId", "parentCustomerOrderId").distinct()
    parent_changed = (
        returns.join(
            changed_ids.withColumnRenamed("customerOrderId", "parentCustomerOrderId"),
            "parentCustomerOrderId",
            "inner",
        )
        .select("day", "customerOrderId")
        .distinct()
    )
    scope = (
        changed_ids.select("day", "customerOrderId")
        .unionByName(parent_changed)
        .distinct()
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("scopeOrders"))
    )
    return (
        rows.join(
            changed_ids.groupBy("day").agg(F.count(F.lit(1)).alias("changedOrders")), "day"
        )
        .join(parent_changed.groupBy("day").agg(F.count(F.lit(1)).alias("parentChanged")), "day", "left")
        .join(scope, "day")
        .select(
            "day",
            "changedRows",
            "changedOrders",
            F.coalesce("parentChanged", F.lit(0)).cast("bigint").alias("parentChanged"),
            "scopeOrders",
        )
    )


def unreceived_transfer_lines(src: Sources) -> DataFrame:
    """Transfers whose transfer order is missing or not fully received."""
    t = src.interstore_transfer
    o = src.ipo_part.groupBy("partInterstoreTransferId").agg(
        F.max(code_is(F.col("receiveCompleteInd"), YES)).alias("_received"),
        F.min("ipoId").alias("ipoId"),
    )
    joined = t.join(o, "partInterstoreTransferId", "left")
    return joined.where(~F.coalesce(F.col("_received"), F.lit(False))).select(
        "partInterstoreTransferId",
        "soSpecialOrderId",
        "ipoId",
        F.when(F.col("_received").isNull(), F.lit("no_transfer_order"))
        .otherwise(F.lit("not_received"))
        .alias("state"),
    )


def return_links(src: Sources) -> DataFrame:
    """Distinct ``(returnOrderId, parentOrderId)`` of return header rows whose
    parent id has at least one header row."""
    co = src.customer_order
    links = (
        co.where(code_is(co.returnOrderInd, YES) & co.parentCustomerOrderId.isNotNull())
        .select(
            F.col("customerOrderId").alias("returnOrderId"),
            F.col("parentCustomerOrderId").alias("parentOrderId"),
        )
        .distinct()
    )
    ids = co.select(F.col("customerOrderId").alias("_id"))
    return links.join(ids, links.parentOrderId == ids._id, "left_semi")


def return_parent_line_match(src: Sources) -> DataFrame:
    """Each return line with each sale line it returns (same parent order and a
    shared, non-NULL stock record). Repeated line rows multiply."""
    d = src.customer_order_details
    links = return_links(src)
    l_lines = d.where(d.locationPartStockId.isNotNull()).select(
        F.col("customerOrderId").alias("returnOrderId"),
        F.col("customerOrderDetailId").alias("returnDetailId"),
        "locationPartStockId",
    )
    q_lines = d.where(d.locationPartStockId.isNotNull()).select(
        F.col("customerOrderId").alias("parentOrderId"),
        F.col("customerOrderDetailId").alias("parentDetailId"),
        "locationPartStockId",
    )
    return (
        l_lines.join(links, "returnOrderId", "inner")
        .join(q_lines, ["parentOrderId", "locationPartStockId"], "inner")
        .select("returnOrderId", "returnDetailId", "parentOrderId", "parentDetailId", "locationPartStockId")
    )


def report_fanout(lines: DataFrame, src: Sources) -> DataFrame:
    """Order lines that yield more than one report row, with the number of rows
    they yield and the number of source rows of the line."""
    per_line = (
        lines.groupBy("customerOrderId", F.col("lineDetailId").alias("customerOrderDetailId"))
        .agg(F.count(F.lit(1)).alias("reportRows"))
        .where(F.col("reportRows") > 1)
    )
    source = src.customer_order_details.groupBy("customerOrderId", "customerOrderDetailId").agg(
        F.count(F.lit(1)).alias("lineRows")
    )
    return per_line.join(source, ["customerOrderId", "customerOrderDetailId"], "left")


def returns_of_ineligible_sales(report: DataFrame) -> DataFrame:
    """Return rows in the report whose original sale's status is not eligible."""
    rets = report.where(code_is(report.returnOrderInd, YES))
    bad = rets.where(~code_in(rets.orderStatusCode, ELIGIBLE_ORDER_CODES))
    return bad.groupBy("customerOrderId", "orderStatusCode").agg(
        F.count(F.lit(1)).alias("reportRows")
    )


def unreported_orders(src: Sources, report: DataFrame) -> DataFrame:
    """Orders with an eligible status that produce no report row, with the first
    reason found: no_channel, no_lines, no_delivery, no_stock_part, no_store,
    otherwise no_sourcing."""
    co = src.customer_order
    st = eligible_statuses(src, ELIGIBLE_ORDER_CODES)
    eligible = co.join(st, co.orderStatusId == st.statusId, "left_semi").select("customerOrderId").distinct()
    reported = report.select("customerOrderId").distinct()
    missing = eligible.join(reported, "customerOrderId", "left_anti")

    flags = co.groupBy("customerOrderId").agg(
        F.max(code_is(co.returnOrderInd, YES)).alias("isReturn")
    )
    routed = routing(src).select("customerOrderId").distinct().withColumn("_routed", F.lit(True))
    d = src.customer_order_details
    has_lines = d.select("customerOrderId").distinct().withColumn("_lines", F.lit(True))

    dl = src.cust_order_delivery
    dst = delivery_statuses(src)
    delivered = (
        dl.join(dst, dl.deliveryStatusId == dst.statusId, "left_semi")
        .select(F.col("customerOrderId").alias("_deliveredId"))
        .distinct()
    )
    parents = co.where(co.parentCustomerOrderId.isNotNull()).select(
        "customerOrderId", F.col("parentCustomerOrderId").alias("_parentId")
    ).distinct()
    own_delivered = delivered.select(
        F.col("_deliveredId").alias("customerOrderId")
    ).withColumn("_ownDelivered", F.lit(True))
    parent_delivered = (
        parents.join(delivered, parents._parentId == delivered._deliveredId, "inner")
        .select("customerOrderId")
        .distinct()
        .withColumn("_parentDelivered", F.lit(True))
    )

    s = src.location_part_stock
    p = src.part_catalog
    stock_ok = s.join(p, s.partId == p.partId, "left_semi").select("locationPartStockId")
    good_lines = d.join(stock_ok, "locationPartStockId", "left_semi").select(
        "customerOrderId", "locationPartStockId"
    )
    own_stock = good_lines.select("customerOrderId").distinct().withColumn("_ownStock", F.lit(True))
    parent_lines = d.where(d.locationPartStockId.isNotNull()).select(
        F.col("customerOrderId").alias("_parentId"), "locationPartStockId"
    )
    ret_stock = (
        good_lines.join(parents, "customerOrderId", "inner")
        .join(parent_lines, ["_parentId", "locationPartStockId"], "left_semi")
        .select("customerOrderId")
        .distinct()
        .withColumn("_retStock", F.lit(True))
    )
    stores = src.store_location.select("locationId")
    has_store = (
        co.join(stores, "locationId", "left_semi")
        .select("customerOrderId")
        .distinct()
        .withColumn("_store", F.lit(True))
    )
    out = (
        missing.join(flags, "customerOrderId", "left")
        .join(routed, "customerOrderId", "left")
        .join(has_lines, "customerOrderId", "left")
        .join(own_delivered, "customerOrderId", "left")
        .join(parent_delivered, "customerOrderId", "left")
        .join(own_stock, "customerOrderId", "left")
        .join(ret_stock, "customerOrderId", "left")
        .join(has_store, "customerOrderId", "left")
    )
    ret = F.coalesce(F.col("isReturn"), F.lit(False))

    def no(c):
        return F.col(c).isNull()

    reason = (
        F.when(no("_routed"), F.lit("no_channel"))
        .when(no("_lines"), F.lit("no_lines"))
        .when(F.when(ret, no("_parentDelivered")).otherwise(no("_ownDelivered")), F.lit("no_delivery"))
        .when(F.when(ret, no("_retStock")).otherwise(no("_ownStock")), F.lit("no_stock_part"))
        .when(no("_store"), F.lit("no_store"))
        .otherwise(F.lit("no_sourcing"))
    )
    return out.select("customerOrderId", ret.alias("isReturn"), reason.alias("reason"))


def report_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per order id, rows of the stored report and of a fresh rebuild that have
    no counterpart on the other side, compared as bags of whole rows.

    A row is shuffled as its order id and a 64-bit hash of all its columns, once. Two different
    rows of one order would count as equal if their hashes were, a chance of about 1 in 2^64."""
    # A hash skips NULLs, so that it needs to be told which columns are NULL.
    row = F.xxhash64(*[part for f in REPORT_SCHEMA.fields for part in (F.col(f.name), F.col(f.name).isNull())])

    def hashed(df: DataFrame, is_stored: bool) -> DataFrame:
        return df.select("customerOrderId", row.alias("_row"), F.lit(is_stored).alias("_stored"))

    both = hashed(stored, True).unionByName(hashed(fresh, False)).repartition("customerOrderId")
    per_row = both.groupBy("customerOrderId", "_row").agg(
        F.count_if("_stored").alias("_s"),
        F.count_if(~F.col("_stored")).alias("_f"),
    )
    per_order = per_row.groupBy("customerOrderId").agg(
        F.sum("_s").cast("bigint").alias("storedRows"),
        F.sum("_f").cast("bigint").alias("freshRows"),
        F.sum(F.greatest(F.col("_s") - F.col("_f"), F.lit(0))).cast("bigint").alias("onlyStored"),
        F.sum(F.greatest(F.col("_f") - F.col("_s"), F.lit(0))).cast("bigint").alias("onlyFresh"),
    )
    return per_order.where((F.col("onlyStored") + F.col("onlyFresh")) > 0)


__all__ = [
    "MISSING",
    "NO",
    "REFERENCES",
    "daily_change_volume",
    "delivery_status_mix",
    "duplicate_source_rows",
    "flag_value_profile",
    "header_version_conflicts",
    "latest_order_headers",
    "order_status_funnel",
    "orphan_references",
    "quarantine",
    "report_drift",
    "report_fanout",
    "return_lag_days",
    "return_links",
    "return_parent_line_match",
    "returns_of_ineligible_sales",
    "unreceived_transfer_lines",
    "unreported_orders",
    "validation_counts",
]
