"""Bag comparison of query results: duplicates matter, row order does not."""

from __future__ import annotations

import math
from collections import Counter


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        value = round(value, digits)
        return 0.0 if value == 0 else value
    if hasattr(value, "tolist"):
        return tuple(value.tolist())
    if isinstance(value, list):
        return tuple(value)
    return value


def bag(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_bag(actual_rows, expected_rows, digits: int = 6):
    a, e = bag(actual_rows, digits), bag(expected_rows, digits)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )
