"""How a special-order line was sourced: bought from a vendor or sent from another store.

Both chains start from ``so_special_order`` and are keyed by the sourced sale
line, ``(originOrderId, originDetailId)``, plus the ``channel`` they serve. A
sourcing record may be followed by several invoice lines or transfers; each
gives its own row, so a line repeats once per match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.codes import YES, code_is
from nightledger.functions.pricing import transfer_label
from nightledger.operators.orders import PURCHASE, TRANSFER
from nightledger.sources.tables import Sources

SOURCING_COLUMNS = (
    "originOrderId",
    "originDetailId",
    "channel",
    "soSpecialOrderId",
    "invoicePrice",
    "invoiceNumber",
    "poNo",
    "vendorId",
    "vendorName",
    "transferPrice",
    "senderCost",
    "fromLocationId",
)


def purchase_chain(src: Sources) -> DataFrame:
    """Special-order records with their shipped invoice lines and purchase-order line.

    Invoice lines join only when ``shippedQty > 0`` (left join: none gives one
    row without). The purchase-order line joins on the record's ``poVenPartId``
    and the *invoice line's* ``poId``, so it is absent whenever the invoice is.
    """
    s = src.so_special_order
    inv = src.po_invoice_detail
    inv = inv.where(inv.shippedQty > 0).select(
        inv.poId.alias("invPoId"),
        inv.poVenPartId.alias("invPoVenPartId"),
        inv.invoiceNumber,
        inv.partPrice.alias("invoicePrice"),
    )
    v = src.po_venpart.select(
        F.col("poVenPartId").alias("vPoVenPartId"),
        F.col("poId").alias("vPoId"),
        "poNo",
        "vendorId",
        "vendorName",
    )
    # Records without a purchase order match nothing. Kept out of the joins, their
    # NULL keys do not meet in one task.
    ordered = s.poId.isNotNull() & s.poVenPartId.isNotNull()
    unordered, s = s.where(~ordered), s.where(ordered)
    si = s.join(
        inv, (s.poId == inv.invPoId) & (s.poVenPartId == inv.invPoVenPartId), "left"
    )
    siv = si.join(
        v, (si.poVenPartId == v.vPoVenPartId) & (si.invPoId == v.vPoId), "left"
    )
    return siv.unionByName(unordered, allowMissingColumns=True).select(
        F.col("customerOrderId").alias("originOrderId"),
        F.col("customerOrderDetailId").alias("originDetailId"),
        F.lit(PURCHASE).alias("channel"),
        "soSpecialOrderId",
        "invoicePrice",
        "invoiceNumber",
        "poNo",
        "vendorId",
        "vendorName",
        F.lit(None).cast("double").alias("transferPrice"),
        F.lit(None).cast("double").alias("senderCost"),
        F.lit(None).cast("bigint").alias("fromLocationId"),
    )


def transfer_chain(src: Sources) -> DataFrame:
    """Special-order records with their transfer, the sending store's stock
    record, and the transfer-order line if any (left join)."""
    s = src.so_special_order.select("soSpecialOrderId", "customerOrderId", "customerOrderDetailId")
    t = src.interstore_transfer
    f = src.location_part_stock.select(
        F.col("locationPartStockId").alias("fromStockId"),
        F.col("buyPrice").alias("senderCost"),
        F.col("locationId").alias("fromLocationId"),
    )
    o = src.ipo_part.select(
        F.col("partInterstoreTransferId").alias("oTransferId"),
        F.col("partPrice").alias("transferPrice"),
        "ipoNumber",
        "receiveCompleteInd",
    )
    st = s.join(t, s.soSpecialOrderId == t.soSpecialOrderId, "inner").select(
        s.soSpecialOrderId,
        s.customerOrderId,
        s.customerOrderDetailId,
        t.partInterstoreTransferId,
        t.fromLocationPartStockId,
    )
    stf = st.join(f, st.fromLocationPartStockId == f.fromStockId, "inner")
    stfo = stf.join(o, stf.partInterstoreTransferId == o.oTransferId, "left")
    return stfo.select(
        F.col("customerOrderId").alias("originOrderId"),
        F.col("customerOrderDetailId").alias("originDetailId"),
        F.lit(TRANSFER).alias("channel"),
        "soSpecialOrderId",
        F.lit(None).cast("double").alias("invoicePrice"),
        F.lit(None).cast("string").alias("invoiceNumber"),
        transfer_label(F.col("ipoNumber"), code_is(F.col("receiveCompleteInd"), YES)).alias("poNo"),
        F.lit(None).cast("bigint").alias("vendorId"),
        F.lit(None).cast("string").alias("vendorName"),
        "transferPrice",
        "senderCost",
        "fromLocationId",
    )


def sourcing(src: Sources, channels: tuple[str, ...]) -> DataFrame | None:
    """The union of the chains the requested channels need, or None."""
    parts = []
    if PURCHASE in channels:
        parts.append(purchase_chain(src))
    if TRANSFER in channels:
        parts.append(transfer_chain(src))
    if not parts:
        return None
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
