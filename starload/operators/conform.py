"""Type and key raw feed rows the way the warehouse stores them.

Each function is one projection over the raw rows: no row is added or removed, and
extra input columns are dropped. ``batch_id`` is kept when ``keep_batch`` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starload.functions import (
    date_key,
    parse_date,
    parse_decimal,
    parse_double,
    parse_integer,
    parse_timestamp,
    surrogate_key,
    utc_date,
    version_key,
)
from starload.sources.schemas import DISCOUNT_TYPE, PRICE_TYPE

# Attributes of a product version, in the order they are hashed after id and price.
PRODUCT_HASHED = ("title", "category", "vendor")


def conform_users(raw: DataFrame, keep_batch: bool = True) -> DataFrame:
    """User snapshot rows as user dimension rows: ``user_sk`` is the hash of the id,
    both dates are typed, and every text attribute is copied unchanged."""
    cols = [
        surrogate_key("id").alias("user_sk"),
        F.col("id").alias("user_id"),
        "name", "email", "address", "city", "state", "zip",
        parse_date("birth_date").alias("birth_date"),
        parse_timestamp("created_at").alias("created_at"),
    ]
    return raw.select(*cols, *(["batch_id"] if keep_batch else []))


def conform_products(
    raw: DataFrame, keep_batch: bool = True, keep_price_value: bool = False, price_type: DecimalType = PRICE_TYPE
) -> DataFrame:
    """Product snapshot rows as product dimension rows: ``product_sk`` is the hash of
    the version's content, price is rounded half up to ``price_type`` (by default whole units)
    and ``is_current`` is 1. The key hashes the price as sent, so it is the same for any type.

    ``keep_price_value`` adds the exact parsed price as ``price_value`` (double)."""
    cols = [
        version_key("id", "price", *PRODUCT_HASHED).alias("product_sk"),
        F.col("id").alias("product_id"),
        parse_decimal("price", price_type.precision, price_type.scale).alias("price"),
        "title", "category", "vendor",
        parse_timestamp("created_at").alias("created_at"),
        F.lit(1).alias("is_current"),
    ]
    extra = ["batch_id"] if keep_batch else []
    if keep_price_value:
        extra.append(parse_double("price").alias("price_value"))
    return raw.select(*cols, *extra)


def conform_orders(raw: DataFrame, keep_file: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Order lines typed and keyed before any dimension lookup, with any ``keep`` columns.

    ``date_sk`` is the UTC day of the order time; unreadable discounts, quantities
    and times become NULL."""
    cols = [
        surrogate_key("id").alias("order_sk"),
        F.col("id").alias("order_id"),
        "user_id", "product_id",
        date_key(utc_date(parse_timestamp("created_at"))).alias("date_sk"),
        parse_decimal("discount", DISCOUNT_TYPE.precision, DISCOUNT_TYPE.scale).alias("discount"),
        parse_integer("quantity").alias("quantity"),
        "batch_id",
    ]
    return raw.select(*cols, *(["file_path"] if keep_file else []), *keep)


def order_problems(raw: DataFrame) -> DataFrame:
    """Order lines with a field that is present but unreadable, naming the fields.

    A field counts when it is neither NULL nor empty and its conformed value is NULL:
    ``created_at`` not ISO-8601, ``discount`` not a number or 100 or more in size,
    ``quantity`` not a whole number."""

    def problem(name: str, parsed) -> F.Column:
        text = F.col(name)
        present = text.isNotNull() & (text != "")
        return F.when(present & parsed.isNull(), F.lit(name))

    problems = F.filter(
        F.array(
            problem("created_at", parse_timestamp("created_at")),
            problem("discount", parse_decimal("discount", DISCOUNT_TYPE.precision, DISCOUNT_TYPE.scale)),
            problem("quantity", parse_integer("quantity")),
        ),
        lambda x: x.isNotNull(),
    )
    return (
        raw.select(F.col("id").alias("order_id"), "batch_id", "file_path", problems.alias("problems"))
        .where(F.size("problems") > 0)
    )
