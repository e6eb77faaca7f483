"""A small hand-made set of source tables: one order per report branch.

All values are invented for the tests. Order 1 is a stock sale, 2 a purchase
sale, 3 a transfer sale; orders 4, 5 and 6 return them in that order.
"""

from __future__ import annotations

import datetime as dt

from nightledger.schemas import SOURCE_DDL
from nightledger.sources.tables import sources_from_frames


def ts(month_day: str, clock: str = "00:00:00") -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-{month_day}T{clock}")


def base_rows() -> dict[str, list[tuple]]:
    return {
        "status_code": [
            (1, "order", "PR"),
            (2, "order", "RR"),
            (3, "order", "CR"),
            (4, "order", "XX"),
            (11, "delivery", "DL"),
            (12, "delivery", "PN"),
        ],
        "store_location": [(1, "L1"), (2, "L2")],
        "part_catalog": [(1, "PT-1")],
        "location_part_stock": [(10, 1, 1, 5.0), (11, 2, 1, 7.0)],
        "customer_order": [
            (1, None, "SO-1", 501, "GOLD", 1, 1, "N", "N", None, 100.0, 5.0, ts("01-01"), ts("01-01", "10:00:00")),
            (2, None, "SO-2", 502, "GOLD", 1, 2, "N", "Y", "P", 200.0, 0.0, ts("01-02"), ts("01-05", "23:59:59")),
            (3, None, "SO-3", 503, "BASE", 1, 3, "N", "Y", "I", 300.0, 0.0, ts("01-03"), ts("01-06")),
            (4, 1, "RO-4", 501, "RET", 2, 3, "Y", "N", None, 40.0, 1.0, ts("01-04"), ts("01-05")),
            (5, 2, "RO-5", 502, "RET", 2, 1, "Y", "Y", None, 50.0, 0.0, ts("01-04"), ts("01-04", "12:00:00")),
            (6, 3, "RO-6", 503, "RET", 2, 1, "Y", "Y", None, 60.0, 0.0, ts("01-04"), ts("01-04", "12:00:00")),
        ],
        "customer_order_details": [
            (101, 1, 10, 2, 1.0, 10.0, None, 20.0, 0.0, 25.0),
            (102, 2, 10, 3, 2.0, 10.0, 12.0, 20.0, 18.0, 26.0),
            (103, 3, 10, 4, 0.0, 10.0, None, 20.0, None, 27.0),
            (104, 4, 10, 1, 0.5, 11.0, None, 20.0, -1.0, 99.0),
            (105, 5, 10, 1, 2.0, 11.0, 13.0, 20.0, 18.0, 99.0),
            (106, 6, 10, 2, 0.0, 11.0, None, 20.0, None, 99.0),
        ],
        "cust_order_delivery": [(1, 11), (2, 11), (3, 12)],
        "so_special_order": [(1, 2, 102, 1, 1), (2, 3, 103, None, None)],
        "po_venpart": [(1, 1, "PO-1", 1, 7, "Acme")],
        "po_invoice_detail": [(1, 1, 1, "INV-1", 3, 9.0)],
        "interstore_transfer": [(1, 2, 11)],
        "ipo_part": [(1, 1, 8.0, "IPO-1", "N")],
    }


def make_sources(spark, rows: dict[str, list[tuple]] | None = None):
    rows = rows or base_rows()
    frames = {name: spark.createDataFrame(rows[name], SOURCE_DDL[name]) for name in SOURCE_DDL}
    return sources_from_frames(frames)
