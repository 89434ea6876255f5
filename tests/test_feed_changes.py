"""Inferred column types, snapshots with faulty ids, and restated days, on small made-up drops."""

from collections import Counter

import pytest

from helpers import feeds, order, product, rows, user
from starload.jobs import loading
from starload.plans import daily_sales, feed_types
from starload.plans.backfill import backfill_star
from starload.sources.feeds import feed_tables

B0, B1, B2 = "2024-01-01", "2024-04-01", "2024-07-01"


@pytest.mark.parametrize("values, expected, texts", [
    (["1", "-20", None], "int", 0), (["1", "2147483648"], "bigint", 0), (["0", "9223372036854775808"], "double", 0),
    (["1", "2.50"], "double", 0), (["0.5", "007"], "string", 1), (["1", " 2"], "string", 1), (["1", "2\n"], "string", 1),
    (["1.", ".5", "1e3", "+1"], "string", 4), (["2024-02-29"], "date", 0), (["2023-02-29"], "string", 1),
    (["2024-02-29", "2024-03-01T10:00:00.000Z"], "timestamp", 0), (["2024-02-29", "7"], "string", 0),
    (["2024-03-01T10:00Z "], "string", 1), (["", "x"], "string", 2), ([None], "string", 0),
])
def test_narrowest_common_type(spark, values, expected, texts):
    f = feeds(spark, products=[product(i, B0, price=v) for i, v in enumerate(values)])
    row = feed_types.infer_types(f).where("column_name = 'price'").first()
    assert (row.inferred_type, row.filled, row.texts, row.changed) == (expected, len(values) - values.count(None), texts, False)


def test_changed_types_are_flagged_and_read_as_the_common_one(spark):
    f = feeds(
        spark, [user(1, b, zip_code=z) for b, z in ((B0, "12345"), (B1, "01234"), (B2, "01234"))],
        [product(10, b, price=p) for b, p in ((B0, "5"), (B1, "7.5"), (B2, "7.5"))], [order(2**40, B0, 1, 10), order(1, B1, 1, 10)],
    )
    types = feed_types.infer_types(f)
    assert {(r.feed, r.column_name, r.batch_id) for r in types.where("changed").collect()} == {
        ("users", "zip", B1), ("products", "price", B1), ("orders", "id", B1),
    }
    typed = feed_types.with_inferred_types(f, types)
    assert dict(typed.products.dtypes)["price"] == "double" and dict(typed.users.dtypes)["zip"] == "string"
    assert dict(typed.orders.dtypes)["created_at"] == "timestamp" and dict(typed.orders.dtypes)["id"] == "bigint"
    # A load gives the same star from either.
    for part in ("facts", "products", "users"):
        declared, inferred = (getattr(backfill_star(x)[1], part) for x in (f, typed))
        assert Counter(map(str, declared.collect())) == Counter(map(str, inferred.collect()))


def test_faulty_ids_are_set_aside_and_later_drops_load(spark):
    f = feeds(
        spark,
        [user(1, B0), user(2, B0), user(1, B1, name="A"), user(1, B1, name="B"), user(None, B1), user(3, B1), user(3, B1), user(1, B2)],
        [product(10, B0), product(10, B1, price="1"), product(10, B1, price="2"), product(10, B2, price="3")],
        [order(1, B0, 1, 10), order(2, B1, 1, 10), order(3, B1, 3, 10), order(4, B1, 4, 10), order(5, B2, 3, 10), order(5, B2, 3, 10)],
    )
    facts, aside = loading.load_setting_aside(spark, f)
    assert rows(facts, "order_id", "batch_id") == [(1, B0), (2, B1), (3, B1), (5, B2), (5, B2)]
    versions = {r.order_id: r.product_sk for r in facts.collect()}
    assert versions[1] == versions[2] == versions[3] != versions[5]  # the second snapshot's version is ambiguous
    assert Counter((r.feed, r.batch_id, r.id, r.reason) for r in aside.collect()) == {
        ("users", B1, 1, "repeated_id"): 2, ("users", B1, None, "null_id"): 1, ("products", B1, 10, "repeated_id"): 2,
    }
    assert loading.load_setting_aside(spark, feeds(spark, users=[user(1, B0)]))[0].count() == 0


def test_sound_snapshots_load_as_ever(spark, test_data_dir):
    """Up to the first faulty snapshot, nothing changes."""
    path = f"{test_data_dir}/sf0.001"
    history, star = backfill_star(feed_tables(spark, path))
    facts = loading.load_past_bad_snapshots(spark, path).where(f"batch_id <= '{history.labels[-1]}'")
    assert Counter(facts.collect()) == Counter(star.facts.select(*facts.columns).collect())


def test_a_repeated_batch_restates_nothing_twice(spark, scratch):
    day = lambda *values: spark.createDataFrame(values, "date_sk int, orders long, units long, amount long")
    daily_sales.publish(day((1, 2, 3, 40), (2, 1, 1, 5)), scratch, B0, [])
    for _ in range(2):
        daily_sales.publish(day((2, 1, 0, 0), (3, 1, 1, 1)), scratch, B1, [B0])
    assert rows(daily_sales.daily_sales(spark, scratch, [B0, B1]), "date_sk", "orders", "units", "amount") == [
        (1, 2, 3, 40), (2, 2, 1, 5), (3, 1, 1, 1),
    ]
    changed = daily_sales.restatements(spark, scratch, [B0, B1]).where("orders_before IS NOT NULL")
    assert rows(changed, "batch_id", "date_sk", "orders_before", "orders_after") == [(B1, 2, 1, 2)]
