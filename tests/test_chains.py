"""Return-of-return chains. All orders are made up for the tests."""

import datetime as dt

from fixture import base_rows, make_sources
from nightledger.operators.chains import return_chain_roots
from nightledger.session import shared_dir


def header(order, parent, flag="Y"):
    day = dt.datetime(2024, 1, 1)
    return (order, parent, None, 1, None, 1, 1, flag, "N", None, 1.0, 0.0, day, day)


def test_each_path_ends_at_its_root(spark):
    shared_dir(spark)
    rows = base_rows()
    rows["customer_order"] = [
        header(1, None, "N"), header(2, 1), header(3, 2), header(3, 2),
        header(10, None), header(13, 10),  # a later NULL parent
        header(20, None), header(20, 1), header(21, 20),  # a NULL and a real parent
        header(30, 99), header(40, 41), header(41, 40, "y "), header(50, 50),
    ]
    got = sorted(map(tuple, return_chain_roots(make_sources(spark, rows)).collect()), key=str)
    want = [
        (2, 1, 1, "sale"), (3, 1, 2, "sale"),
        (10, None, 0, "no_parent"), (13, None, 1, "no_parent"),
        (20, None, 0, "no_parent"), (20, 1, 1, "sale"), (21, None, 1, "no_parent"), (21, 1, 2, "sale"),
        (30, 99, 1, "missing_parent"), (40, None, None, "cycle"), (41, None, None, "cycle"), (50, None, None, "cycle"),
    ]
    assert got == sorted(want, key=str)
