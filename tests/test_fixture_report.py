import datetime as dt

import pytest

from fixture import base_rows, make_sources
from nightledger.operators import report
from nightledger.operators.refresh import refresh_report, refresh_scope
from pyspark.sql import functions as F

# Expected per order: discount, buyPrice, SalePrice, quantity, poNo, invoiceNumber,
# vendorName, vendorId, actionType, isSpecialOrder, locationCode, orderStatusCode,
# deliveryStatusCode, returnOrderStatus, customerLvl, baseSalePriceOfPart, invoice day.
EXPECTED = {
    1: (1.0, 20.0, 40.0, 2, None, None, None, None, None, "N", "L1", "PR", "DL", None, "GOLD", 25.0, 1),
    2: (2.0, 27.0, 54.0, 3, "PO-1", "INV-1", "Acme", 7, "P", "Y", "L1", "RR", "DL", None, "GOLD", 26.0, 2),
    3: (0.0, 32.0, 80.0, 4, "-", None, None, None, "I", "Y", "L1", "CR", "PN", None, "BASE", 27.0, 3),
    4: (-0.5, 11.0, 20.0, 1, None, None, None, None, None, "N", "L2", "PR", "DL", "CR", "GOLD", 25.0, 1),
    5: (-2.0, 9.0, 18.0, 1, "PO-1", "INV-1", "Acme", 7, "P", "Y", "L2", "RR", "DL", "PR", "GOLD", 26.0, 2),
    6: (0.0, 16.0, 40.0, 2, "-", None, None, None, "I", "Y", "L2", "CR", "PN", "PR", "BASE", 27.0, 3),
}

COLS = [
    "discount", "buyPrice", "SalePrice", "quantity", "poNo", "invoiceNumber", "vendorName",
    "vendorId", "actionType", "isSpecialOrder", "locationCode", "orderStatusCode",
    "deliveryStatusCode", "returnOrderStatus", "customerLvl", "baseSalePriceOfPart",
]


def rows_by_order(df):
    out = {}
    for r in df.collect():
        values = tuple(r[c] for c in COLS) + (r["invoiceDate"].day,)
        out.setdefault(r["customerOrderId"], []).append(tuple(0.0 if v == 0 else v for v in values))
    return out


def test_golden_rows(spark):
    got = rows_by_order(report.full_report(make_sources(spark)))
    assert {k: v for k, v in got.items()} == {k: [v] for k, v in EXPECTED.items()}


@pytest.mark.parametrize(
    "fn, orders",
    [
        (report.stock_sales, {1}),
        (report.purchase_sales, {2}),
        (report.transfer_sales, {3}),
        (report.stock_returns, {4}),
        (report.purchase_returns, {5}),
        (report.transfer_returns, {6}),
    ],
)
def test_branches_are_disjoint_parts(spark, fn, orders):
    got = {r.customerOrderId for r in fn(make_sources(spark)).collect()}
    assert got == orders


def test_report_has_the_25_columns_in_order(spark):
    df = report.full_report(make_sources(spark))
    assert tuple(df.columns) == report.REPORT_COLUMNS
    assert dict(df.dtypes)["invoiceDate"] == "timestamp_ntz"


def _with(change):
    rows = base_rows()
    change(rows)
    return rows


def test_second_delivery_repeats_rows(spark):
    rows = _with(lambda r: r["cust_order_delivery"].append((1, 11)))
    got = rows_by_order(report.full_report(make_sources(spark, rows)))
    assert len(got[1]) == 2 and len(got[4]) == 2 and got[1][0] == got[1][1]


def test_second_invoice_line_repeats_with_its_price(spark):
    rows = _with(lambda r: r["po_invoice_detail"].append((1, 1, 1, "INV-1", 1, 10.0)))
    got = rows_by_order(report.full_report(make_sources(spark, rows)))
    assert sorted(x[1] for x in got[2]) == [27.0, 30.0]
    assert sorted(x[1] for x in got[5]) == [9.0, 10.0]


def test_unshipped_invoice_blanks_purchase_columns(spark):
    def change(r):
        r["po_invoice_detail"][0] = (1, 1, 1, "INV-1", 0, 9.0)

    got = rows_by_order(report.full_report(make_sources(spark, _with(change))))
    assert got[2][0][1] == 36.0 and got[2][0][4:8] == (None, None, None, None)
    assert got[5][0][1] == 13.0


def test_received_transfer_shows_its_number(spark):
    def change(r):
        r["ipo_part"][0] = (1, 1, 8.0, "IPO-1", "y ")

    got = rows_by_order(report.full_report(make_sources(spark, _with(change))))
    assert got[3][0][4] == "IPO-1" and got[3][0][1] == 32.0


def test_missing_transfer_order_falls_back_to_sender_cost(spark):
    rows = _with(lambda r: r["ipo_part"].clear())
    got = rows_by_order(report.full_report(make_sources(spark, rows)))
    assert got[3][0][1] == 28.0 and got[6][0][1] == 14.0


def test_flags_compare_ignoring_case_and_padding(spark):
    def change(r):
        row = list(r["customer_order"][1])
        row[8] = "y "
        r["customer_order"][1] = tuple(row)

    df = report.full_report(make_sources(spark, _with(change)))
    flags = {r.customerOrderId: r.isSpecialOrder for r in df.collect()}
    assert flags[2] == "y " and 5 in flags


def test_return_of_ineligible_sale_is_kept(spark):
    def change(r):
        row = list(r["customer_order"][0])
        row[6] = 4
        r["customer_order"][0] = tuple(row)

    got = rows_by_order(report.full_report(make_sources(spark, _with(change))))
    assert 1 not in got and got[4][0][11] == "XX"


def test_return_line_on_other_stock_record_disappears(spark):
    def change(r):
        row = list(r["customer_order_details"][3])
        row[2] = 11
        r["customer_order_details"][3] = tuple(row)

    got = rows_by_order(report.full_report(make_sources(spark, _with(change))))
    assert 4 not in got


def test_refresh_scope_and_incremental_refresh(spark):
    src = make_sources(spark)
    day = dt.date(2024, 1, 5)
    scope = {(r.customerOrderId, r.reason) for r in refresh_scope(src, day).collect()}
    assert scope == {(2, "changed"), (4, "changed"), (5, "parent_changed")}
    previous = report.full_report(src, eligible=("PR", "RR", "CR", "XX")).withColumn(
        "SalePrice", F.lit(-1.0)
    )
    after = rows_by_order(refresh_report(previous, src, day))
    assert {k for k, v in after.items() if v[0][2] == -1.0} == {1, 3, 6}
    assert after[2][0][2] == 54.0 and after[4][0][2] == 20.0 and after[5][0][2] == 18.0


def test_refresh_removes_orders_no_longer_eligible(spark):
    def change(r):
        row = list(r["customer_order"][1])
        row[6] = 4
        r["customer_order"][1] = tuple(row)

    src = make_sources(spark, _with(change))
    previous = report.full_report(make_sources(spark))
    after = rows_by_order(refresh_report(previous, src, dt.date(2024, 1, 5)))
    assert 2 not in after and after[5][0][11] == "XX"


def test_refresh_keeps_rows_with_null_order_id(spark):
    src = make_sources(spark)
    previous = report.full_report(src)
    orphan = previous.limit(1).withColumn("customerOrderId", F.lit(None).cast("bigint"))
    after = refresh_report(previous.unionByName(orphan), src, dt.date(2024, 1, 5))
    assert after.where(F.col("customerOrderId").isNull()).count() == 1
