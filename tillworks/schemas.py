"""Schemas for the batch transaction and streaming purchase pipelines."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Merge ``base_schemas`` and ``columns``; a repeated name overrides the type in place."""
    field_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# Schema of a transaction export, in CSV column order.
RAW_TRANSACTION = build_schema(
    transaction_id=StringType(),
    customer_id=StringType(),
    product=StringType(),
    category=StringType(),
    price=DoubleType(),
    quantity=IntegerType(),
    transaction_date=StringType(),
)
CLEAN_TRANSACTION = build_schema(
    RAW_TRANSACTION, transaction_date=DateType(), total_amount=DoubleType()
)
DELIVERED_TRANSACTION = build_schema(RAW_TRANSACTION, delivery_no=IntegerType())

# Schema of a streamed JSON purchase. The price is the purchase total, not a unit price.
PURCHASE = build_schema(
    user_id=LongType(),
    product=StringType(),
    price=DoubleType(),
    city=StringType(),
    timestamp=StringType(),
)
LANDED_PURCHASE = build_schema(PURCHASE, landed_at=TimestampNTZType())
LEGACY_PURCHASE = build_schema(
    user_id=LongType(), city=StringType(), product=StringType(), price=DoubleType()
)

# Files from either pipeline, archived as one row per line.
FILE_LINE = build_schema(file_name=StringType(), line_no=LongType(), line=StringType())
ARRIVED_FILE_LINE = build_schema(FILE_LINE, arrived_at=TimestampNTZType())
