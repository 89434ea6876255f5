"""Declared schemas of the raw feeds and of the warehouse tables.

Feeds are read as text with integer natural keys, so nothing is lost to type
inference (zip codes keep their leading zeros, ``79`` and ``79.0`` stay as sent).
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw CSV columns of each feed, in file order.
USERS_CSV = _schema(
    ("id", LongType()), ("name", StringType()), ("email", StringType()), ("address", StringType()),
    ("city", StringType()), ("state", StringType()), ("zip", StringType()), ("birth_date", StringType()),
    ("created_at", StringType()),
)
PRODUCTS_CSV = _schema(
    ("id", LongType()), ("created_at", StringType()), ("category", StringType()), ("price", StringType()),
    ("title", StringType()), ("vendor", StringType()),
)
ORDERS_CSV = _schema(
    ("id", LongType()), ("created_at", StringType()), ("user_id", LongType()), ("product_id", LongType()),
    ("discount", StringType()), ("quantity", StringType()),
)

# Feed tables: the CSV columns plus the drop's label (and, for orders, the source file).
USER_FEED = _schema(*[(f.name, f.dataType) for f in USERS_CSV.fields], ("batch_id", StringType()))
PRODUCT_FEED = _schema(*[(f.name, f.dataType) for f in PRODUCTS_CSV.fields], ("batch_id", StringType()))
ORDER_FEED = _schema(
    *[(f.name, f.dataType) for f in ORDERS_CSV.fields], ("batch_id", StringType()), ("file_path", StringType())
)

# Listing of the landing folder and the load-mark log.
FEED_FILES = _schema(("path", StringType()), ("modified_at", TimestampType()), ("size_bytes", LongType()))
LOAD_MARKS = _schema(("etl_name", StringType()), ("loaded_until", StringType()), ("committed_at", TimestampType()))

# Warehouse tables, in column order.
DIM_USERS = _schema(
    ("user_sk", StringType()), ("user_id", LongType()), ("name", StringType()), ("email", StringType()),
    ("address", StringType()), ("city", StringType()), ("state", StringType()), ("zip", StringType()),
    ("birth_date", DateType()), ("created_at", TimestampType()),
)
# The user dimension as each batch left it, and which of these states are being replaced.
USER_STATES = _schema(*[(f.name, f.dataType) for f in DIM_USERS.fields], ("batch_id", StringType()))
ERASURES = _schema(("batches", ArrayType(StringType())), ("finished", BooleanType()), ("logged_at", TimestampType()))
PRICE_TYPE = DecimalType(10, 0)


def product_schema(price_type: DecimalType = PRICE_TYPE) -> StructType:
    """The product dimension with prices kept to ``price_type``."""
    return _schema(
        ("product_sk", StringType()), ("product_id", LongType()), ("price", price_type), ("title", StringType()),
        ("category", StringType()), ("vendor", StringType()), ("created_at", TimestampType()),
        ("is_current", IntegerType()),
    )


DIM_PRODUCTS = product_schema()
DISCOUNT_TYPE = DecimalType(4, 2)
FACT_ORDERS = _schema(
    ("order_sk", StringType()), ("date_sk", IntegerType()), ("user_sk", StringType()), ("product_sk", StringType()),
    ("order_id", LongType()), ("discount", DISCOUNT_TYPE), ("quantity", IntegerType()),
)
CALENDAR = _schema(
    ("date_sk", IntegerType()), ("date_", DateType()), ("year", IntegerType()), ("quarter", IntegerType()),
    ("month", IntegerType()), ("month_name", StringType()), ("day_of_week", IntegerType()),
    ("day_name_of_week", StringType()), ("day", IntegerType()),
)
# Order lines as loaded, before their dimension keys are looked up.
ORDER_LINES = _schema(
    ("order_sk", StringType()), ("order_id", LongType()), ("user_id", LongType()), ("product_id", LongType()),
    ("date_sk", IntegerType()), ("discount", DISCOUNT_TYPE), ("quantity", IntegerType()), ("batch_id", StringType()),
    ("file_path", StringType()),
)
RETRY_QUEUE = _schema(*[("order_batch" if f.name == "batch_id" else f.name, f.dataType) for f in ORDER_LINES.fields])
# Facts of lines that were retried after later batches; ``order_batch`` delivered the line.
RECOVERED_FACTS = _schema(*[(f.name, f.dataType) for f in FACT_ORDERS.fields], ("order_batch", StringType()))
# Facts of order files that came after their batch was committed.
LATE_FACTS = _schema(
    *[(f.name, f.dataType) for f in FACT_ORDERS.fields], ("user_id", LongType()), ("product_id", LongType()),
    ("batch_id", StringType()), ("file_path", StringType()), ("resolved_at_mark", StringType()),
)
LATE_ORDER_FEED = _schema(*[(f.name, f.dataType) for f in ORDER_FEED.fields], ("arrived_at", TimestampType()))
LATE_REVISIONS = _schema(("batch_id", StringType()), ("revision", IntegerType()), ("has_facts", BooleanType()))
# Per-batch report written by the loader.
LOAD_LOG = _schema(
    ("batch_id", StringType()), ("fact_rows", LongType()), ("dropped_orders", LongType()),
    ("user_rows", LongType()), ("product_rows", LongType()), ("current_products", LongType()),
    ("calendar_days", LongType()), ("min_dt", IntegerType()), ("max_dt", IntegerType()),
)


def columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
