"""Baskets, price outliers, forecasts, the line ledger and vendor payments, against plain Python over the same tables."""

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import combinations
from statistics import median

import pytest

from nightledger.operators import baskets, forecast, ledger, outliers, report
from nightledger.session import shared_dir
from nightledger.sources import read_sources
from plain_report import code, read_tables


@pytest.fixture(scope="module")
def src(spark, data_root):
    shared_dir(spark)
    return read_sources(spark, os.path.join(data_root, "odd"))


@pytest.fixture(scope="module")
def tables(data_root):
    return read_tables(os.path.join(data_root, "odd"))


@pytest.fixture(scope="module")
def sold(tables):
    """Sale lines by id, with their part."""
    sales = {o["customerOrderId"] for o in tables["customer_order"] if code(o["returnOrderInd"]) == "N"}
    parts = {s["locationPartStockId"]: s["partId"] for s in tables["location_part_stock"]}
    lines = {d["customerOrderDetailId"]: d for d in tables["customer_order_details"] if d["customerOrderId"] in sales}
    return {key: d | {"partId": parts[d["locationPartStockId"]]} for key, d in lines.items() if d["locationPartStockId"] in parts}


@pytest.mark.parametrize("parts_per_task", [256, 1])
def test_pairs_match_a_count_of_all_baskets(src, sold, parts_per_task, monkeypatch):
    monkeypatch.setattr(baskets, "PARTS_PER_TASK", parts_per_task)
    found = defaultdict(set)
    for line in sold.values():
        found[line["customerOrderId"]].add(line["partId"])
    single = Counter(part for parts in found.values() for part in parts)
    pairs = Counter(pair for parts in found.values() for pair in combinations(sorted(parts), 2))
    want = {(a, b): (n, single[a], single[b]) for (a, b), n in pairs.items() if n >= 2 and n * len(found) > single[a] * single[b]}
    got = {(r.partA, r.partB): (r.orders, r.ordersA, r.ordersB) for r in baskets.parts_bought_together(src, 2).collect()}
    assert got == want and want


def test_price_outliers_match_plain_medians(src, sold):
    prices = defaultdict(dict)
    for key, d in sold.items():
        price = d["updatedSalePrice"] if (d["updatedSalePrice"] or 0) > 0 else d["salePrice"]
        if price is not None:
            prices[d["partId"]][key] = price
    want = {}
    for part, lines in prices.items():
        middle = median(lines.values())
        mad = median(abs(p - middle) for p in lines.values())
        want |= {key: (part, p, middle, mad) for key, p in lines.items() if mad > 0 and abs(p - middle) > 5 * mad}
    got = {r.customerOrderDetailId: tuple(r)[1:] for r in outliers.price_outliers(src).collect()}
    assert got == want and want


def test_forecast_beats_last_week(spark, data_root):
    src, start = read_sources(spark, os.path.join(data_root, "sf0.01")), dt.date(2025, 12, 4)
    rows = forecast.store_forecast(src, start).collect()
    counts = {(r.locationId, r.day): r.orders for r in forecast.daily_orders(src).collect()}
    stores = {r.locationId for r in src.store_location.collect()}
    assert len(rows) == 28 * len(stores) and all(r.orders == counts.get((r.locationId, r.day), 0) and r.forecast >= 0 for r in rows)
    error = sum((r.forecast - r.orders) ** 2 for r in rows)
    last = {r: counts.get((r.locationId, start - dt.timedelta(days=7 - (r.day - start).days % 7)), 0) for r in rows}
    assert error <= 0.8 * sum((last[r] - r.orders) ** 2 for r in rows)


def test_forecast_uses_nothing_from_the_period(spark, src):
    start = dt.date(2025, 6, 1)
    known = {(r.locationId, r.day): r.forecast for r in forecast.store_forecast(src, start, 3).collect()}
    past = src.replace(customer_order=src.customer_order.where(f"invoiceDate < '{start}'"))
    assert {(r.locationId, r.day): r.forecast for r in forecast.store_forecast(past, start, 3).collect()} == pytest.approx(known)
    nothing = forecast.store_forecast(src.replace(customer_order=src.customer_order.where("false")), start, 3).collect()
    assert nothing and {r.forecast for r in nothing} == {0.0}


def test_ledger_adds_up(src):
    lines = report.report_lines(src).checkpoint()
    rows, groups = ledger.order_line_ledger(lines).collect(), defaultdict(list)
    for r in lines.collect():
        groups[r.lineDetailId, code(r.returnOrderInd) == "Y"].append(r)
    assert len(rows) == len(groups)
    orders, shares = defaultdict(list), defaultdict(list)
    for r in rows:
        reported = groups[r.customerOrderDetailId, r.isReturn]
        costs = [x.buyPrice for x in reported if x.buyPrice is not None]
        assert (r.reportRows, r.sales, r.lineDiscount, r.quantity) == (len(reported), reported[0].SalePrice, reported[0].discount, reported[0].quantity)
        assert r.cost == (pytest.approx(sum(costs) / len(costs)) if costs else None)
        orders[r.customerOrderId, r.isReturn] += [x.discountAmount for x in reported if x.discountAmount is not None]
        shares[r.customerOrderId, r.isReturn].append((abs(r.sales or 0), r.orderDiscount))
    for order, parts in shares.items():
        discount, total = max(orders[order], default=0), sum(value for value, _ in parts)
        assert sum(share for _, share in parts) == pytest.approx(discount)
        assert all(share == pytest.approx(discount * (value / total if total else 1 / len(parts))) for value, share in parts)

    months = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    own = {r.customerOrderId: r.invoiceDate for r in src.customer_order.collect()}
    single = {k for k, n in Counter(r.customerOrderId for r in src.customer_order.collect()).items() if n == 1}
    first = lambda day: day and day.date().replace(day=1)
    for r in lines.collect():
        if r.customerOrderId in single:
            assert r.ownInvoiceDate == own[r.customerOrderId]
        late = bool(r.invoiceDate and r.ownInvoiceDate and first(r.ownInvoiceDate) > first(r.invoiceDate))
        figures = months[r.locationCode, first(r.invoiceDate)]
        for i, value in enumerate((1, r.SalePrice or 0, r.buyPrice or 0)):
            figures[3 * late + i] += value
    got = {(r.locationCode, r.month): list(r)[2:] for r in ledger.month_close_adjustments(lines).collect()}
    assert got.keys() == months.keys() and all(got[k] == pytest.approx(months[k]) for k in got)


def test_purchases_match(src, tables):
    quantities = {d["customerOrderDetailId"]: d["quantity"] or 0 for d in tables["customer_order_details"]}
    ordered, billed = defaultdict(set), defaultdict(set)
    for s in tables["so_special_order"]:
        ordered[s["poId"], s["poVenPartId"]].add(s["customerOrderDetailId"])
    for i in tables["po_invoice_detail"]:
        billed[i["poId"], i["poVenPartId"]].add(tuple(i.values()))
    want = {}
    for key in {*ordered, *billed}:
        if None not in key:
            units, invoices = sum(quantities.get(d, 0) for d in ordered.get(key, ())), billed.get(key, ())
            shipped = sum(i[4] or 0 for i in invoices)
            amount = sum(i[4] * i[5] for i in invoices if None not in (i[4], i[5]))
            outcome = "short" if shipped < units else "over" if shipped > units else "matched"
            outcome = "not_ordered" if key not in ordered else "not_invoiced" if key not in billed else outcome
            want[key] = (units, shipped, len({i[2] for i in invoices}), round(amount, 4), outcome)
    got = {(r.poId, r.poVenPartId): (*tuple(r)[2:5], round(r.billedAmount, 4), r.outcome) for r in ledger.purchase_match(src).collect()}
    assert got == want and {w[-1] for w in want.values()} == {"short", "over", "matched", "not_ordered", "not_invoiced"}
