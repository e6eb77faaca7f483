"""The named queries against the same figures worked out in plain Python, over tables with NULLs and repeats."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from bags import assert_same_bag, spark_rows
from nightledger.operators.audits import report_drift
from nightledger.operators.summaries import open_purchase_lines
from nightledger.plans import catalog
from nightledger.schemas import REPORT_COLUMNS, REPORT_SCHEMA, SOURCE_TABLES
from nightledger.sources import read_sources
from plain_report import ELIGIBLE, code, plain_lines, read_tables

QUERIES = {}
# Decimals to compare. A mean that ends in a 5 after the last one could be rounded either way.
DIGITS = {"vendor_invoice_price_variance": 6}


def query(function):
    QUERIES[function.__name__] = function
    return function


class Data:
    def __init__(self, folder):
        self.__dict__.update({name: rows for name, rows in read_tables(folder).items()})
        self.branches = {key: [dict.fromkeys(REPORT_COLUMNS) | row for row in rows] for key, rows in plain_lines(read_tables(folder)).items()}
        self.report = [row for rows in self.branches.values() for row in rows]
        self.sold = [r for r in self.report if code(r["returnOrderInd"]) != "Y"]
        self.returned = [r for r in self.report if code(r["returnOrderInd"]) == "Y"]
        self.statuses = {(code(s["statusKind"]), s["statusId"]): s["statusCode"] for s in self.status_code}
        self.orders = group(self.customer_order, "customerOrderId")
        self.sale_headers = [h for h in self.customer_order if code(h["returnOrderInd"]) == "N"]
        self.return_headers = [h for h in self.customer_order if code(h["returnOrderInd"]) == "Y"]
        self.lines = {d["customerOrderDetailId"]: d for d in self.customer_order_details}
        self.lines_of = group(self.lines.values(), "customerOrderId")
        self.stock = {s["locationPartStockId"]: s for s in self.location_part_stock}


def group(rows, *keys):
    found = defaultdict(list)
    for row in rows:
        key = tuple(k(row) if callable(k) else row[k] for k in keys)
        found[key if len(keys) > 1 else key[0]].append(row)
    return found


def total(rows, column, empty=None):
    values = [r[column] for r in rows if r[column] is not None]
    return sum(values) if values else empty


def minus(a, b):
    return None if a is None or b is None else a - b


def day(row):
    return row["invoiceDate"] and row["invoiceDate"].date()


def month(row):
    return day(row) and day(row).replace(day=1)


def distinct(rows, column):
    return len({r[column] for r in rows})


@query
def flag_value_profile(d):
    columns = [("customer_order", "returnOrderInd"), ("customer_order", "isSpecialOrder"), ("customer_order", "actionType")]
    columns += [("ipo_part", "receiveCompleteInd"), ("status_code", "statusCode")]
    return [(t, c, v, code(v), n) for t, c in columns for v, n in Counter(r[c] for r in getattr(d, t)).items()]


@query
def header_version_conflicts(d):
    for order, rows in d.orders.items():
        if (versions := len({tuple(r.values()) for r in rows})) > 1:
            changed = [r["modifiedDate"] for r in rows if r["modifiedDate"]]
            statuses = tuple(sorted({r["orderStatusId"] for r in rows} - {None}))
            yield order, versions, min(changed, default=None), max(changed, default=None), statuses


@query
def order_status_funnel(d):
    status = lambda r: d.statuses.get(("ORDER", r["orderStatusId"]), "<missing>")
    return [(*k, len(rows), distinct(rows, "customerOrderId")) for k, rows in group(d.customer_order, status, lambda r: code(r["returnOrderInd"]) == "Y").items()]


@query
def delivery_status_mix(d):
    stores = {s["locationId"]: s["locationCode"] for s in d.store_location}
    found = defaultdict(list)
    for delivery in d.cust_order_delivery:
        for h in d.orders.get(delivery["customerOrderId"], ()):
            found[stores.get(h["locationId"]), d.statuses.get(("DELIVERY", delivery["deliveryStatusId"]), "<missing>")].append(h)
    return [(*k, len(rows), distinct(rows, "customerOrderId")) for k, rows in found.items()]


@query
def daily_change_volume(d):
    changed = group([h for h in d.customer_order if h["modifiedDate"]], lambda h: h["modifiedDate"].date())
    children = group(d.return_headers, "parentCustomerOrderId")
    for date, rows in changed.items():
        ids = {h["customerOrderId"] for h in rows}
        returns = {r["customerOrderId"] for i in ids for r in children.get(i, ())}
        yield date, len(rows), len(ids), len(returns), len(ids | returns)


@query
def return_lag_days(d):
    pairs = [(r, p) for r in d.return_headers for p in d.orders.get(r["parentCustomerOrderId"], ()) if day(r) and day(p)]
    return {(r["customerOrderId"], p["customerOrderId"], (day(r) - day(p)).days) for r, p in pairs}


@query
def return_parent_line_match(d):
    links = {(r["customerOrderId"], r["parentCustomerOrderId"]) for r in d.return_headers if r["parentCustomerOrderId"] in d.orders}
    rows = group(d.customer_order_details, "customerOrderId")
    for child, parent in links:
        for line in rows.get(child, ()):
            for sold in rows.get(parent, ()):
                if line["locationPartStockId"] is not None and line["locationPartStockId"] == sold["locationPartStockId"]:
                    yield child, line["customerOrderDetailId"], parent, sold["customerOrderDetailId"], line["locationPartStockId"]


@query
def eligible_order_routing(d):
    def channel(special, action):
        return "stock" if special == "N" else {"P": "purchase", "I": "transfer"}.get(action) if special == "Y" else None

    found = set()
    for h in d.customer_order:
        kind = {"N": "sale", "Y": "return"}.get(code(h["returnOrderInd"]))
        if kind and code(d.statuses.get(("ORDER", h["orderStatusId"]))) in ELIGIBLE:
            origins = [h] if kind == "sale" else [p for p in d.orders.get(h["parentCustomerOrderId"], ()) if ("ORDER", p["orderStatusId"]) in d.statuses]
            same = [p for p in origins if code(p["isSpecialOrder"]) == code(h["isSpecialOrder"])]
            found |= {(h["customerOrderId"], kind, channel(code(p["isSpecialOrder"]), code(p["actionType"]))) for p in same}
    return {row for row in found if row[-1]}


@query
def returns_of_ineligible_sales(d):
    rows = [r for r in d.returned if code(r["orderStatusCode"]) not in ELIGIBLE]
    return [(*k, len(v)) for k, v in group(rows, "customerOrderId", "orderStatusCode").items()]


def unit_price(line):
    return line["updatedSalePrice"] if (line["updatedSalePrice"] or 0) > 0 else line["salePrice"]


@query
def header_line_total_reconciliation(d):
    for order, header_total in {(h["customerOrderId"], h["totalPrice"]) for h in d.sale_headers}:
        lines = [r for r in d.lines_of.get(order, ()) if None not in (unit_price(r), r["quantity"])]
        amount = sum(unit_price(r) * r["quantity"] for r in lines)
        if header_total is not None and abs(header_total - amount) > 0.005:
            yield order, header_total, float(amount), header_total - amount


@query
def unreceived_transfer_lines(d):
    orders = group(d.ipo_part, "partInterstoreTransferId")
    for t in d.interstore_transfer:
        found = orders.get(t["partInterstoreTransferId"], [])
        if not any(code(o["receiveCompleteInd"]) == "Y" for o in found):
            least = min((o["ipoId"] for o in found), default=None)
            yield t["partInterstoreTransferId"], t["soSpecialOrderId"], least, "not_received" if found else "no_transfer_order"


@query
def channel_mix_by_store(d):
    per_store = Counter(r["locationCode"] for r in d.sold)
    counts = Counter((r["locationCode"], channel) for (kind, channel), rows in d.branches.items() if kind == "sale" for r in rows)
    return [(store, channel, n, n / per_store[store]) for (store, channel), n in counts.items()]


@query
def customer_history_summary(d):
    sales = group(d.sold, "customerId")
    for customer, rows in group(d.customer_order, "customerId").items():
        days = [r["invoiceDate"] for r in rows if r["invoiceDate"]]
        orders = [distinct([r for r in rows if code(r["returnOrderInd"]) == flag], "customerOrderId") for flag in "NY"]
        yield customer, *orders, min(days, default=None), max(days, default=None), total(sales.get(customer, ()), "SalePrice")


@query
def customer_level_summary(d):
    level = lambda r: r["customerLvl"] and r["customerLvl"].strip(" ").lower()
    sold, returned = group(d.sold, level), group(d.returned, level)
    for key, rows in group(d.report, level).items():
        amounts = [total(side.get(key, ()), "SalePrice") for side in (sold, returned)]
        yield key, distinct(rows, "customerOrderId"), distinct([r for r in rows if r["customerId"] is not None], "customerId"), *amounts


@query
def daily_store_sales_margin(d):
    for key, rows in group(d.report, "locationCode", day, lambda r: code(r["returnOrderInd"]) == "Y").items():
        sales, cost = total(rows, "SalePrice"), total(rows, "buyPrice")
        yield *key, len(rows), total(rows, "quantity"), sales, cost, minus(sales, cost)


@query
def running_store_sales(d):
    sums = {key: total(rows, "SalePrice", 0.0) for key, rows in group([r for r in d.sold if day(r)], "locationCode", day).items()}
    return [(store, date, n, sum(v for (s, other), v in sums.items() if s == store and other <= date)) for (store, date), n in sums.items()]


def returned_units(rows):
    return total([{"n": r["quantity"] and abs(r["quantity"])} for r in rows], "n")


@query
def part_margin_summary(d):
    sold, returned = group(d.sold, "partId"), group(d.returned, "partId")
    for part, rows in group(d.report, "partId").items():
        own = sold.get(part, [])
        sales, cost = total(own, "SalePrice"), total(own, "buyPrice")
        yield part, rows[0]["bestValuePartNo"], total(own, "quantity"), returned_units(returned.get(part, ())), sales, cost, minus(sales, cost)


@query
def return_rate_by_part(d):
    returned = group(d.returned, "partId")
    for part, rows in group(d.sold, "partId").items():
        units, back = total(rows, "quantity"), returned_units(returned.get(part, ())) or 0
        yield part, units, back, back / units if units and units > 0 else None


@query
def top_parts_per_store(d):
    sales = {key: total(rows, "SalePrice") for key, rows in group(d.sold, "locationCode", "partId").items()}
    for store, rows in group([(s, p, n) for (s, p), n in sales.items() if n is not None], 0).items():
        best = sorted(rows, key=lambda r: (-round(r[2], 6), r[1]))[:5]
        yield from ((store, rank, part, amount) for rank, (_, part, amount) in enumerate(best, 1))


@query
def price_override_summary(d):
    pairs = {(h["locationId"], r["customerOrderDetailId"]) for h in d.sale_headers for r in d.lines_of.get(h["customerOrderId"], ())}
    for store, rows in group(pairs, 0).items():
        lines = [d.lines[line] for _, line in rows]
        over = [r for r in lines if (r["updatedSalePrice"] or 0) > 0]
        cuts = [(r["salePrice"] - r["updatedSalePrice"]) / r["salePrice"] for r in over if (r["salePrice"] or 0) > 0]
        yield store, len(lines), len(over), sum(cuts) / len(cuts) if cuts else None


@query
def discount_by_store_month(d):
    for key, rows in group([h for h in d.sale_headers if day(h)], "locationId", month).items():
        orders = {h["customerOrderId"] for h in rows}
        given = {(h["customerOrderId"], h["discountAmount"]) for h in rows}
        lines = [r for order in orders for r in d.lines_of.get(order, ())]
        yield *key, len(orders), float(sum(n or 0 for _, n in given)), total(lines, "discount", 0.0)


@query
def stock_cost_drift(d):
    for key, line in d.lines.items():
        stock = d.stock.get(line["locationPartStockId"])
        if stock and line["buyPrice"] is not None and (stock["buyPrice"] or 0) > 0:
            ratio = line["buyPrice"] / stock["buyPrice"]
            if abs(ratio - 1) > 0.1:
                yield key, line["locationPartStockId"], line["buyPrice"], stock["buyPrice"], ratio


@query
def hot_stock_concentration(d):
    counts = Counter(r["locationPartStockId"] for r in d.customer_order_details if r["locationPartStockId"] is not None)
    for rank, (key, n) in enumerate(sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:10], 1):
        stock = d.stock.get(key, {})
        yield rank, key, stock.get("partId"), stock.get("locationId"), n, n / counts.total()


@query
def vendor_spend_by_month(d):
    sides = [group([r for r in d.branches[kind, "purchase"] if r["vendorId"] is not None], "vendorId", month) for kind in ("sale", "return")]
    for key in {*sides[0], *sides[1]}:
        sold, returned = (side.get(key, []) for side in sides)
        names = {r["vendorName"] for r in sold + returned} - {None}
        costs = total(sold, "buyPrice"), total(returned, "buyPrice")
        yield *key, min(names, default=None), len(sold + returned), *costs, (costs[0] or 0) + (costs[1] or 0)


# Table, column, and the table and column it refers to.
REFERENCES = [
    ("customer_order", "parentCustomerOrderId", "customer_order", "customerOrderId"),
    ("customer_order_details", "customerOrderId", "customer_order", "customerOrderId"),
    ("cust_order_delivery", "customerOrderId", "customer_order", "customerOrderId"),
    ("customer_order", "locationId", "store_location", "locationId"),
    ("location_part_stock", "locationId", "store_location", "locationId"),
    ("customer_order", "orderStatusId", "status_code", "statusId"),
    ("cust_order_delivery", "deliveryStatusId", "status_code", "statusId"),
    ("customer_order_details", "locationPartStockId", "location_part_stock", "locationPartStockId"),
    ("interstore_transfer", "fromLocationPartStockId", "location_part_stock", "locationPartStockId"),
    ("location_part_stock", "partId", "part_catalog", "partId"),
    ("so_special_order", "customerOrderDetailId", "customer_order_details", "customerOrderDetailId"),
    ("interstore_transfer", "soSpecialOrderId", "so_special_order", "soSpecialOrderId"),
    ("ipo_part", "partInterstoreTransferId", "interstore_transfer", "partInterstoreTransferId"),
]


@query
def orphan_reference_audit(d):
    for table, column, target, key in REFERENCES:
        kind = {"orderStatusId": "ORDER", "deliveryStatusId": "DELIVERY"}.get(column)
        known = {r[key] for r in getattr(d, target) if kind is None or code(r["statusKind"]) == kind}
        for row in getattr(d, table):
            if row[column] is not None and row[column] not in known:
                yield table, column, next(iter(row.values())), row[column]


@query
def source_load_and_validate(d):
    dangling = Counter((table, column) for table, column, *_ in orphan_reference_audit(d))
    for table, column, *_ in REFERENCES:
        yield table, f"dangling_{column}", dangling[table, column]
    for table in SOURCE_TABLES:
        rows = [tuple(r.values()) for r in getattr(d, table)]
        yield table, "rows", len(rows)
        yield table, "repeated_rows", len(rows) - len(set(rows))
        yield table, "null_first_column", sum(r[0] is None for r in rows)


@query
def unreported_order_audit(d):
    reported, routed = distinct_values(d.report, "customerOrderId"), {order for order, *_ in eligible_order_routing(d)}
    delivered = {r["customerOrderId"] for r in d.cust_order_delivery if ("DELIVERY", r["deliveryStatusId"]) in d.statuses}
    parts, stores = distinct_values(d.part_catalog, "partId"), distinct_values(d.store_location, "locationId")
    usable = {key for key, s in d.stock.items() if s["partId"] in parts}
    lines = group(d.customer_order_details, "customerOrderId")
    for order, rows in d.orders.items():
        if order in reported or not any(code(d.statuses.get(("ORDER", h["orderStatusId"]))) in ELIGIBLE for h in rows):
            continue
        returned = any(code(h["returnOrderInd"]) == "Y" for h in rows)
        parents = distinct_values(rows, "parentCustomerOrderId")
        stock = distinct_values(lines.get(order, ()), "locationPartStockId") & usable
        if returned:
            stock &= {r["locationPartStockId"] for p in parents for r in lines.get(p, ())}
        holds = {
            "no_channel": order in routed,
            "no_lines": order in lines,
            "no_delivery": delivered & (parents if returned else {order}),
            "no_stock_part": stock,
            "no_store": distinct_values(rows, "locationId") & stores,
        }
        yield order, returned, next((reason for reason, there in holds.items() if not there), "no_sourcing")


def distinct_values(rows, column):
    return {r[column] for r in rows} - {None}


@query
def report_fanout_audit(d):
    lines = Counter((r["customerOrderId"], r["customerOrderDetailId"]) for r in d.customer_order_details)
    built = Counter((r["customerOrderId"], r["customerOrderDetailId"]) for r in d.report)
    return [(*line, n, lines[line]) for line, n in built.items() if n > 1]


@query
def cost_tier_distribution(d):
    for (kind, channel), rows in d.branches.items():
        for tier, priced in group(rows, "tier").items():
            yield channel, kind == "return", tier, len(priced), total(priced, "buyPrice")


@query
def transfer_flow_between_stores(d):
    for key, rows in group(d.branches["sale", "transfer"], "fromLocationId", "toLocationId").items():
        yield *key, len(rows), total(rows, "quantity"), total(rows, "buyPrice")


@query
def vendor_invoice_price_variance(d):
    special, ordered = group(d.so_special_order, "poId", "poVenPartId"), group(d.po_venpart, "poId", "poVenPartId")
    found = defaultdict(list)
    for i in d.po_invoice_detail:
        key = i["poId"], i["poVenPartId"]
        if None in key or i["partPrice"] is None or (i["shippedQty"] or 0) <= 0:
            continue
        costs = [d.lines.get(s["customerOrderDetailId"], {}).get("buyPrice") for s in special.get(key, ())]
        for v in ordered.get(key, ()):
            if v["vendorId"] is not None:
                found[v["vendorId"]] += [i["partPrice"] - cost for cost in costs if cost is not None]
    return [(vendor, len(v), sum(v) / len(v), sum(x > 0 for x in v)) for vendor, v in found.items() if v]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def data(folder):
    return Data(folder)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_plain_figures(spark, folder, data, name):
    want = list(QUERIES[name](data))
    assert want
    assert_same_bag(spark_rows(getattr(catalog, name)(spark, folder)), want, digits=DIGITS.get(name, 4))


def test_open_purchase_lines(spark, folder, data):
    today, lines = dt.date(2025, 7, 1), group(data.customer_order_details, "customerOrderId")
    invoices = group(data.po_invoice_detail, "poId", "poVenPartId")
    want = []
    for s in data.so_special_order:
        headers = data.orders.get(s["customerOrderId"], [])
        bought = [
            h for h in headers
            if (code(h["returnOrderInd"]), code(h["isSpecialOrder"]), code(h["actionType"])) == ("N", "Y", "P")
            and code(data.statuses.get(("ORDER", h["orderStatusId"]))) in ELIGIBLE
        ]
        known = {d["customerOrderDetailId"] for d in lines.get(s["customerOrderId"], ())}
        found = [] if None in (s["poId"], s["poVenPartId"]) else invoices.get((s["poId"], s["poVenPartId"]), [])
        if bought and s["customerOrderDetailId"] in known and not any((i["shippedQty"] or 0) > 0 for i in found):
            first = min((day(h) for h in headers if day(h)), default=None)
            want.append((*s.values(), bool(found), first and (today - first).days))
    assert want
    assert_same_bag(spark_rows(open_purchase_lines(read_sources(spark, folder), today)), want)


def test_drift_lists_the_orders_whose_rows_differ(spark, data):
    rows = [tuple(r[c] for c in REPORT_COLUMNS) for r in data.report[:50]]
    stored, fresh = (spark.createDataFrame(part, REPORT_SCHEMA) for part in (rows[:40] + rows[:1], rows[5:]))
    drift = {r.customerOrderId: r for r in report_drift(stored, fresh).collect()}
    at = REPORT_COLUMNS.index("customerOrderId")
    before, after = Counter(rows[:40] + rows[:1]), Counter(rows[5:])
    assert set(drift) == {row[at] for row in [*(before - after), *(after - before)]}
