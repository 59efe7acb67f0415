"""Schemas of the order model and of the flat and raw tables around it."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

LINE_MONEY = DecimalType(18, 2)
ORDER_MONEY = DecimalType(28, 2)

PRODUCT = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("price", LINE_MONEY),
    ]
)

LINE = StructType(
    [
        StructField("id", StringType()),
        StructField("price", LINE_MONEY),
        StructField("quantity", IntegerType()),
        StructField("product", PRODUCT),
    ]
)

LINES = ArrayType(LINE)

# The nested order document: one row per order, lines in list order.
ORDER = StructType(
    [
        StructField("id", StringType()),
        StructField("customer_name", StringType()),
        StructField("customer_address", StringType()),
        StructField("customer_phone_number", StringType()),
        StructField("order_products", LINES),
        StructField("total_price", ORDER_MONEY),
        StructField("order_date", TimestampNTZType()),
        StructField("status", StringType()),
    ]
)
ORDER_COLUMNS = [f.name for f in ORDER.fields]

# The nested store: the order plus the load label it arrived in.
STORED_ORDER = StructType(ORDER.fields + [StructField("batch_id", StringType())])

HEADER = StructType([f for f in ORDER.fields if f.name != "order_products"])
HEADER_COLUMNS = [f.name for f in HEADER.fields]

FLAT_LINE = StructType(
    [
        StructField("order_id", StringType()),
        StructField("line_no", IntegerType()),
        StructField("id", StringType()),
        StructField("price", LINE_MONEY),
        StructField("quantity", IntegerType()),
        StructField("product_id", StringType()),
    ]
)
FLAT_LINE_COLUMNS = [f.name for f in FLAT_LINE.fields]

# Flat database export of headers, with the load label.
ORDER_HEADER_EXPORT = StructType(HEADER.fields + [StructField("batch_id", StringType())])

ORDER_REQUEST = StructType(
    [
        StructField("request_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("channel", StringType()),
        StructField("source_file", StringType()),
        StructField("body", StringType()),
    ]
)

RESULT_FRAGMENT = StructType(
    [
        StructField("result_id", LongType()),
        StructField("seq", IntegerType()),
        StructField("fragment", StringType()),
        StructField("procedure_name", StringType()),
        StructField("called_at", TimestampType()),
    ]
)

ID_LOOKUP = StructType(
    [
        StructField("lookup_id", LongType()),
        StructField("requested_at", TimestampType()),
        StructField("order_id", StringType()),
    ]
)

# Table name -> declared schema, for reading without inference.
TABLES = {
    "menu_products": PRODUCT,
    "order_headers": ORDER_HEADER_EXPORT,
    "order_lines": FLAT_LINE,
    "stored_orders": STORED_ORDER,
    "order_requests": ORDER_REQUEST,
    "result_fragments": RESULT_FRAGMENT,
    "id_lookups": ID_LOOKUP,
}

# Parsed request: the order as supplied plus which optional keys were present.
PARSED_REQUEST = StructType(
    [StructField("request_id", LongType())]
    + ORDER.fields
    + [
        StructField("has_id", BooleanType()),
        StructField("has_total", BooleanType()),
        StructField("has_date", BooleanType()),
        StructField("has_status", BooleanType()),
    ]
)

REJECT_REASONS = ("malformed_json", "bad_value", "missing_lines", "null_line", "duplicate_id")


def pascal_case(name: str) -> str:
    """customer_name -> CustomerName (the stored-result naming)."""
    return "".join(part[:1].upper() + part[1:] for part in name.split("_"))


def camel_case(name: str) -> str:
    """customer_name -> customerName (the service-to-database naming)."""
    pascal = pascal_case(name)
    return pascal[:1].lower() + pascal[1:]


def renamed(schema: StructType, naming) -> StructType:
    """The same struct with every field name at every level renamed."""

    def convert(dtype):
        if isinstance(dtype, StructType):
            return StructType(
                [StructField(naming(f.name), convert(f.dataType), f.nullable) for f in dtype.fields]
            )
        if isinstance(dtype, ArrayType):
            return ArrayType(convert(dtype.elementType), dtype.containsNull)
        return dtype

    return convert(schema)
