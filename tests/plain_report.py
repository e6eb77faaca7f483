"""The report worked out row by row in plain Python, to compare the Spark plan with."""

from __future__ import annotations

from collections import defaultdict

import pyarrow.parquet as pq

from nightledger.schemas import REPORT_COLUMNS, SOURCE_TABLES

ELIGIBLE = {"PR", "RR", "CR"}


def read_tables(folder):
    return {name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in SOURCE_TABLES}


def by(rows, *columns):
    """Rows by the values of ``columns``; NULL matches nothing."""
    found = defaultdict(list)
    for row in rows:
        key = tuple(row[c] for c in columns)
        if None not in key:
            found[key].append(row)
    return lambda *values: found.get(values, [])


def code(value):
    return None if value is None else value.rstrip(" ").upper()


def times(price, quantity):
    return None if price is None or quantity is None else price * quantity


def purchases(tables):
    special = by(tables["so_special_order"], "customerOrderId", "customerOrderDetailId")
    invoices = by([i for i in tables["po_invoice_detail"] if (i["shippedQty"] or 0) > 0], "poId", "poVenPartId")
    ordered = by(tables["po_venpart"], "poVenPartId", "poId")

    def sourced(order, detail, line):
        own = line["lpoPrice"] if (line["lpoPrice"] or 0) > 0 else line["buyPrice"]
        for s in special(order, detail):
            for i in invoices(s["poId"], s["poVenPartId"]) or [None]:
                local = "lpo" if (line["lpoPrice"] or 0) > 0 else "line_buy"
                if i is None:
                    yield own, {"tier": local}
                    continue
                for v in ordered(s["poVenPartId"], i["poId"]) or [{}]:
                    named = {c: v.get(c) for c in ("poNo", "vendorId", "vendorName")}
                    yield (own if i["partPrice"] is None else i["partPrice"]), named | {"invoiceNumber": i["invoiceNumber"], "tier": local if i["partPrice"] is None else "invoice"}

    return sourced


def transfers(tables):
    special = by(tables["so_special_order"], "customerOrderId", "customerOrderDetailId")
    sent = by(tables["interstore_transfer"], "soSpecialOrderId")
    stock, orders = by(tables["location_part_stock"], "locationPartStockId"), by(tables["ipo_part"], "partInterstoreTransferId")

    def sourced(order, detail, line):
        for s in special(order, detail):
            for t in sent(s["soSpecialOrderId"]):
                for sender in stock(t["fromLocationPartStockId"]):
                    for o in orders(t["partInterstoreTransferId"]) or [{}]:
                        number = o.get("ipoNumber") if code(o.get("receiveCompleteInd")) == "Y" else None
                        named = {"poNo": "-" if number is None else number, "fromLocationId": sender["locationId"]}
                        if o.get("partPrice") is None:
                            yield sender["buyPrice"], named | {"tier": "sending_stock"}
                        else:
                            yield o["partPrice"], named | {"tier": "transfer_price"}

    return sourced


def plain_report(tables):
    """Report rows as tuples, by kind and channel."""
    return {branch: [tuple(row.get(c) for c in REPORT_COLUMNS) for row in rows] for branch, rows in plain_lines(tables).items()}


def plain_lines(tables):
    """Report rows by kind and channel, with the line, the stores and the price tier that they come from."""
    headers, lines = by(tables["customer_order"], "customerOrderId"), by(tables["customer_order_details"], "customerOrderId")
    status, deliveries = by(tables["status_code"], "statusId"), by(tables["cust_order_delivery"], "customerOrderId")
    stock, parts = by(tables["location_part_stock"], "locationPartStockId"), by(tables["part_catalog"], "partId")
    stores = by(tables["store_location"], "locationId")
    sourcing = {"purchase": purchases(tables), "transfer": transfers(tables), "stock": lambda order, detail, line: [(line["buyPrice"], {"tier": "stock"})]}
    report = defaultdict(list)

    def codes(status_id, kind):
        return [s["statusCode"] for s in status(status_id) if code(s["statusKind"]) == kind]

    def channel(special, action):
        return "stock" if special == "N" else {"P": "purchase", "I": "transfer"}.get(action) if special == "Y" else None

    for own in tables["customer_order"]:
        returned, special = code(own["returnOrderInd"]) == "Y", code(own["isSpecialOrder"])
        if not returned and code(own["returnOrderInd"]) != "N":
            continue
        for own_status in codes(own["orderStatusId"], "ORDER"):
            if code(own_status) not in ELIGIBLE:
                continue
            for origin in headers(own["parentCustomerOrderId"]) if returned else [own]:
                route = channel(code(origin["isSpecialOrder"]), code(origin["actionType"]))
                if route is None or special != code(origin["isSpecialOrder"]):
                    continue
                origin_codes = codes(origin["orderStatusId"], "ORDER") if returned else [own_status]
                delivered = [c for d in deliveries(origin["customerOrderId"]) for c in codes(d["deliveryStatusId"], "DELIVERY")]
                for line in lines(own["customerOrderId"]):
                    sold = [q for q in lines(origin["customerOrderId"]) if line["locationPartStockId"] == q["locationPartStockId"]] if returned else [line]
                    for record in stock(line["locationPartStockId"]):
                        for part in parts(record["partId"]):
                            for store in stores(own["locationId"]):
                                for q in sold:
                                    for cost, named in sourcing[route](origin["customerOrderId"], q["customerOrderDetailId"], line):
                                        price = line["updatedSalePrice"] if (line["updatedSalePrice"] or 0) > 0 else line["salePrice"]
                                        discount = line["discount"]
                                        row = {c: own[c] for c in ("orderNumber", "totalPrice", "discountAmount", "customerOrderId", "customerId", "returnOrderInd")}
                                        row |= {c: origin[c] for c in ("invoiceDate", "actionType", "isSpecialOrder", "customerLvl")}
                                        row |= named | {
                                            "customerOrderDetailId": line["customerOrderDetailId"], "toLocationId": own["locationId"],
                                            "partId": part["partId"], "bestValuePartNo": part["bestValuePartNo"], "locationCode": store["locationCode"],
                                            "quantity": line["quantity"], "buyPrice": times(cost, line["quantity"]), "SalePrice": times(price, line["quantity"]),
                                            "discount": -discount if returned and discount is not None else discount,
                                            "baseSalePriceOfPart": q["baseSalePriceOfPart"], "returnOrderStatus": own_status if returned else None,
                                        }
                                        for origin_code in origin_codes:
                                            for delivery in delivered:
                                                report["return" if returned else "sale", route].append(row | {"orderStatusCode": origin_code, "deliveryStatusCode": delivery})
    return report
