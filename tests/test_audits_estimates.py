import os
import random

import pandas as pd
import pytest

from fixture import base_rows, make_sources
from nightledger.operators import audits, estimates, report
from nightledger.operators.chains import return_chain_roots
from nightledger.sources import read_sources


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return read_sources(spark, os.path.join(data_root, "odd"))


def test_chain_roots_match_brute_force(spark):
    rows = base_rows()
    order = rows["customer_order"]

    def header(i, parent, ret="Y"):
        return (i, parent, f"RO-{i}", 1, None, 1, 1, ret, "N", None, 1.0, 0.0, None, None)

    # Invented chains: 7 returns 4 (which returns sale 1), 8 and 9 form a cycle,
    # 10 has no parent, 11 points at a missing order, 12 has two parents.
    order += [header(7, 4), header(8, 9), header(9, 8), header(10, None), header(11, 77),
              header(12, 1), header(12, 2)]
    got = {tuple(r) for r in return_chain_roots(make_sources(spark, rows)).collect()}
    links = {}
    for r in order:
        if r[7] == "Y":
            links.setdefault(r[0], set()).add(r[1])
    ids = {r[0] for r in order}
    want = set()

    def walk(start, cur, depth, seen):
        nxt = [p for p in links.get(cur, set()) if p is not None]
        if not nxt:
            want.add((start, cur, depth, "sale" if cur in ids else "missing_parent"))
        for p in nxt:
            if p in seen or p == cur:
                want.add((start, None, None, "cycle"))
            else:
                walk(start, p, depth + 1, seen | {cur})

    for start, parents in links.items():
        for p in parents:
            if p is None:
                want.add((start, None, 0, "no_parent"))
            elif p == start:
                want.add((start, None, None, "cycle"))
            else:
                walk(start, p, 1, {start})
    assert got == want


def test_duplicate_source_rows_against_pandas(spark, odd):
    got = {r.tableName: r for r in audits.duplicate_source_rows(odd).collect()}
    pdf = odd.customer_order_details.toPandas()
    assert got["customer_order_details"].rows == len(pdf)
    distinct = len(pdf.astype(str).drop_duplicates())
    assert got["customer_order_details"].distinctRows == distinct


def test_latest_header_is_one_per_id(spark, odd):
    latest = audits.latest_order_headers(odd)
    assert latest.count() == odd.customer_order.select("customerOrderId").distinct().count()
    pdf = odd.customer_order.toPandas()
    best = pdf.sort_values("modifiedDate", na_position="first").groupby("customerOrderId").tail(1)
    got = latest.toPandas().set_index("customerOrderId")["modifiedDate"]
    want = best.set_index("customerOrderId")["modifiedDate"]
    pd.testing.assert_series_equal(got.sort_index(), want.sort_index(), check_names=False)


def test_approx_distinct_within_error(spark, odd):
    approx = {(r.locationId, r.day): r.customers for r in estimates.approx_distinct_customers(odd).collect()}
    pdf = odd.customer_order.toPandas().dropna(subset=["invoiceDate"])
    pdf["day"] = pdf["invoiceDate"].dt.date
    exact = pdf.groupby(["locationId", "day"])["customerId"].nunique().to_dict()
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= max(0.05 * n, 2)


def test_quantiles_have_allowed_rank(spark, odd):
    rep = report.build_report(odd, kinds=("sale",))
    q = {r.partId: r for r in estimates.approx_line_amount_quantiles(rep).collect()}
    pdf = rep.where("SalePrice is not null").select("partId", "SalePrice").toPandas()
    for part, grp in list(pdf.groupby("partId"))[:50]:
        values = sorted(grp["SalePrice"])
        n = len(values)
        assert q[part].n == n
        for qq, v in ((0.5, q[part].p50), (0.9, q[part].p90), (0.99, q[part].p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - qq * n) for r in ranks) <= max(1, 0.01 * n)


def test_heavy_hitters_exact_share(spark, odd):
    exact = {r.partId: r.units for r in estimates.sold_units_by_part(odd).collect()}
    total = sum(exact.values())
    got = {r.partId: r.estimatedUnits for r in estimates.heavy_hitter_parts(odd).collect()}
    assert set(got) == {p for p, u in exact.items() if u >= 0.01 * total}


def test_sampled_margin_bounds_cover_truth(spark, odd):
    rep = report.full_report(odd)
    truth = {
        r.locationCode: r.m
        for r in rep.where("SalePrice is not null and buyPrice is not null")
        .groupBy("locationCode").agg({"SalePrice": "sum", "buyPrice": "sum"})
        .selectExpr("locationCode", "`sum(SalePrice)` - `sum(buyPrice)` as m").collect()
    }
    est = estimates.sampled_store_margin(rep, seed=random.Random(5).randint(1, 1000)).collect()
    covered = sum(1 for r in est if r.lowerBound <= truth[r.locationCode] <= r.upperBound)
    assert covered >= 0.9 * len(est)


def test_sampled_margin_keeps_the_smallest_stores(spark):
    rows = [(f"S{i}", 10.0 + i, 4.0) for i in range(40)] + [(None, 3.0, 5.0)]
    est = estimates.sampled_store_margin(spark.createDataFrame(rows, "locationCode string, SalePrice double, buyPrice double")).collect()
    truth = {code: sale - buy for code, sale, buy in rows}
    assert len(est) == len(rows) and {r.locationCode for r in est} == set(truth)
    assert all(r.lowerBound <= truth[r.locationCode] <= r.upperBound for r in est)
    assert 0 < sum(r.sampledRows for r in est) < len(rows)
