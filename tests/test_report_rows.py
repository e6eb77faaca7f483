"""The report's branches against the same rows worked out one by one."""

import os

import pytest

from bags import assert_same_bag, spark_rows
from nightledger.operators import report
from nightledger.operators.orders import CHANNELS, KINDS
from nightledger.sources import read_sources
from plain_report import plain_report, read_tables

BRANCHES = {
    ("sale", "stock"): report.stock_sales,
    ("sale", "purchase"): report.purchase_sales,
    ("sale", "transfer"): report.transfer_sales,
    ("return", "stock"): report.stock_returns,
    ("return", "purchase"): report.purchase_returns,
    ("return", "transfer"): report.transfer_returns,
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_branches_match_plain_rows(spark, data_root, folder):
    location = os.path.join(data_root, folder)
    want = plain_report(read_tables(location))
    assert set(want) == {(kind, channel) for kind in KINDS for channel in CHANNELS}
    src = read_sources(spark, location)
    for branch, rows in BRANCHES.items():
        assert_same_bag(spark_rows(rows(src)), want[branch])
    assert_same_bag(spark_rows(report.full_report(src)), [row for rows in want.values() for row in rows])
