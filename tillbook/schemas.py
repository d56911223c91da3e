"""Explicit schemas for the tables that the library reads and writes."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG = LongType()
INTEGER = IntegerType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
STRING = StringType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampType()
LIST_PRICE = DecimalType(10, 2)
MONEY = DecimalType(18, 2)
TOTAL = DecimalType(28, 2)


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable columns, appended to the fields of ``base`` if given."""
    new_fields = [StructField(name, data_type) for name, data_type in columns.items()]
    return StructType([*(base or []), *new_fields])


# Required columns for every delivered file.
DELIVERED_SALE_SCHEMA = build_schema(
    customer_id=LONG,
    store_id=LONG,
    product_name=STRING,
    sales_date=DATE,
    sales_person_id=LONG,
    price=MONEY,
    quantity=INTEGER,
    total_cost=MONEY,
)
SALE_SCHEMA = build_schema(DELIVERED_SALE_SCHEMA, additional_column=STRING)
INGESTED_SALE_SCHEMA = build_schema(SALE_SCHEMA, source_file=STRING)
STORED_SALE_SCHEMA = build_schema(INGESTED_SALE_SCHEMA, loaded_at=TIMESTAMP)

CUSTOMER_SCHEMA = build_schema(
    customer_id=LONG,
    first_name=STRING,
    last_name=STRING,
    address=STRING,
    pincode=STRING,
    phone_number=STRING,
    customer_joining_date=DATE,
)
STORE_SCHEMA = build_schema(
    id=LONG,
    address=STRING,
    store_pincode=STRING,
    store_manager_name=STRING,
    store_opening_date=DATE,
    reviews=STRING,
)
SALES_TEAM_SCHEMA = build_schema(
    id=LONG,
    first_name=STRING,
    last_name=STRING,
    manager_id=LONG,
    is_manager=STRING,
    address=STRING,
    pincode=STRING,
    joining_date=DATE,
)
PRODUCT_SCHEMA = build_schema(
    id=LONG,
    name=STRING,
    current_price=LIST_PRICE,
    old_price=LIST_PRICE,
    created_date=TIMESTAMP,
    updated_date=TIMESTAMP,
    expiry_date=DATE,
)

BUCKET_OBJECT_SCHEMA = build_schema(path=STRING, modified_at=TIMESTAMP, content=STRING)
LISTED_FILE_SCHEMA = build_schema(path=STRING, size_bytes=LONG, modified_at=TIMESTAMP)
REJECTED_FILE_SCHEMA = build_schema(
    LISTED_FILE_SCHEMA, reason=STRING, missing_columns=STRING
)
REJECTED_LINE_SCHEMA = build_schema(path=STRING, raw_line=STRING, reason=STRING)
LEDGER_SCHEMA = build_schema(
    id=LONG,
    file_name=STRING,
    file_location=STRING,
    created_date=TIMESTAMP,
    updated_date=TIMESTAMP,
    status=STRING,
)

CUSTOMER_MART_SCHEMA = build_schema(
    customer_id=LONG,
    full_name=STRING,
    address=STRING,
    phone_number=STRING,
    sales_date_month=STRING,
    total_sales=TOTAL,
)
SELLER_TOTALS = build_schema(
    store_id=LONG,
    sales_person_id=LONG,
    full_name=STRING,
    sales_month=STRING,
    total_sales=TOTAL,
)
SALES_TEAM_MART = build_schema(SELLER_TOTALS, incentive=TOTAL)
