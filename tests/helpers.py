"""Small feeds built in the tests. All names, addresses and prices are made up."""

from __future__ import annotations

from pyspark.sql import SparkSession

from starload.sources import schemas
from starload.sources.feeds import Feeds


def user(uid, batch, name="Ann Lee", email=None, city="Springfield", zip_code="01234", birth="1980-05-06"):
    return (uid, name, email or f"u{uid}@mail.example", f"{uid} Main St", city, "S1", zip_code, birth,
            "2020-01-01T00:00:00.000Z", batch)


def product(pid, batch, price="10.0", title="Widget", category="Tool", vendor="Acme, Inc"):
    return (pid, "2020-01-01T00:00:00.000Z", category, price, title, vendor, batch)


def order(oid, batch, user_id, product_id, created="2024-02-01T10:00:00.000Z", discount=None, quantity="1",
          file_path=None):
    return (oid, created, user_id, product_id, discount, quantity, batch,
            file_path or f"raw/sales/{batch}/orders/part-000.csv")


def feeds(spark: SparkSession, users=(), products=(), orders=()) -> Feeds:
    return Feeds(
        users=spark.createDataFrame(list(users), schemas.USER_FEED),
        products=spark.createDataFrame(list(products), schemas.PRODUCT_FEED),
        orders=spark.createDataFrame(list(orders), schemas.ORDER_FEED),
    )


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
