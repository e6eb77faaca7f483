"""Declared schemas of the source tables, the report and the run log.

Sources are read with these schemas instead of inferring them, so a file whose
columns drift fails at read time instead of silently changing report types.
Every column is nullable: the sources promise very little.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Spark DDL of the twelve source tables, keyed by table (and file) name.
SOURCE_DDL: dict[str, str] = {
    "status_code": "statusId bigint, statusKind string, statusCode string",
    "store_location": "locationId bigint, locationCode string",
    "part_catalog": "partId bigint, bestValuePartNo string",
    "location_part_stock": (
        "locationPartStockId bigint, locationId bigint, partId bigint, buyPrice double"
    ),
    "customer_order": (
        "customerOrderId bigint, parentCustomerOrderId bigint, orderNumber string, "
        "customerId bigint, customerLvl string, locationId bigint, orderStatusId bigint, "
        "returnOrderInd string, isSpecialOrder string, actionType string, totalPrice double, "
        "discountAmount double, invoiceDate timestamp_ntz, modifiedDate timestamp_ntz"
    ),
    "customer_order_details": (
        "customerOrderDetailId bigint, customerOrderId bigint, locationPartStockId bigint, "
        "quantity int, discount double, buyPrice double, lpoPrice double, salePrice double, "
        "updatedSalePrice double, baseSalePriceOfPart double"
    ),
    "cust_order_delivery": "customerOrderId bigint, deliveryStatusId bigint",
    "so_special_order": (
        "soSpecialOrderId bigint, customerOrderId bigint, customerOrderDetailId bigint, "
        "poId bigint, poVenPartId bigint"
    ),
    "po_venpart": (
        "poVenPartId bigint, poId bigint, poNo string, vendorPartId bigint, vendorId bigint, "
        "vendorName string"
    ),
    "po_invoice_detail": (
        "poId bigint, poVenPartId bigint, poInvoiceId bigint, invoiceNumber string, "
        "shippedQty int, partPrice double"
    ),
    "interstore_transfer": (
        "partInterstoreTransferId bigint, soSpecialOrderId bigint, fromLocationPartStockId bigint"
    ),
    "ipo_part": (
        "partInterstoreTransferId bigint, ipoId bigint, partPrice double, ipoNumber string, "
        "receiveCompleteInd string"
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_DDL)

# The 25 report columns; inserts are positional, so this order is fixed.
REPORT_DDL = (
    "partId bigint, bestValuePartNo string, orderNumber string, totalPrice double, "
    "discount double, buyPrice double, SalePrice double, quantity int, discountAmount double, "
    "invoiceDate timestamp_ntz, poNo string, invoiceNumber string, vendorName string, "
    "vendorId bigint, actionType string, isSpecialOrder string, locationCode string, "
    "customerOrderId bigint, customerId bigint, orderStatusCode string, "
    "deliveryStatusCode string, returnOrderInd string, returnOrderStatus string, "
    "customerLvl string, baseSalePriceOfPart double"
)

# One row per progress marker of a report run.
RUN_LOG_DDL = (
    "runId string, step int, modifiedDate timestamp_ntz, code string, description string"
)

# One row per committed report version: the folder that describes it, and the version from
# which on the customer index is kept.
COMMIT_LOG_DDL = (
    "version bigint, runId string, folder string, mode string, businessDate date, "
    "committedAt timestamp_ntz, rowCount bigint, indexedFrom bigint, published boolean"
)


def schema_of(ddl: str) -> StructType:
    """Parse a DDL column list into a StructType without a Spark session."""
    fields = []
    from pyspark.sql.types import (
        BooleanType,
        DateType,
        DoubleType,
        IntegerType,
        LongType,
        StringType,
        StructField,
        TimestampNTZType,
    )

    types = {
        "bigint": LongType(),
        "int": IntegerType(),
        "double": DoubleType(),
        "string": StringType(),
        "date": DateType(),
        "timestamp_ntz": TimestampNTZType(),
        "boolean": BooleanType(),
    }
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(StructField(name, types[typ], True))
    return StructType(fields)


SOURCE_SCHEMAS: dict[str, StructType] = {t: schema_of(d) for t, d in SOURCE_DDL.items()}
REPORT_SCHEMA: StructType = schema_of(REPORT_DDL)
REPORT_COLUMNS: tuple[str, ...] = tuple(f.name for f in REPORT_SCHEMA.fields)
RUN_LOG_SCHEMA: StructType = schema_of(RUN_LOG_DDL)
COMMIT_LOG_SCHEMA: StructType = schema_of(COMMIT_LOG_DDL)
