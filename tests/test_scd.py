from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import feeds, product, rows, user
from starload.operators.conform import conform_products, conform_users
from starload.operators.scd import (
    absent_members,
    expired_versions,
    reactivated_versions,
    scd1_merge,
    scd2_merge,
)
from starload.plans.batches import loadable_batches, validate_snapshots
from starload.plans.history import build_history


def users_of(spark, *rs):
    return conform_users(feeds(spark, users=rs).users, keep_batch=False)


def products_of(spark, *rs):
    return conform_products(feeds(spark, products=rs).products, keep_batch=False)


def fold_products(spark, snapshots):
    dim = None
    for snap in snapshots:
        merged = scd2_merge(dim, products_of(spark, *snap), "product_id", "product_sk")
        # Small test states are rebuilt from their rows, which keeps each fold step's plan short.
        dim = spark.createDataFrame(merged.collect(), merged.schema)
    return dim


def test_scd1_snapshot_rows_win_and_missing_users_stay(spark):
    stored = users_of(spark, user(1, "b0"), user(2, "b0", city="Old Town"))
    snap = users_of(spark, user(2, "b1", city="New Town", email=None), user(3, "b1"))
    merged = scd1_merge(stored, snap, "user_id")
    assert rows(merged, "user_id", "city") == [(1, "Springfield"), (2, "New Town"), (3, "Springfield")]


def test_scd1_copies_text_unchanged(spark):
    # Made-up user with a padded upper-case email, a doubled space and a zip with a leading zero.
    snap = users_of(spark, user(7, "b0", name="Zoë  Ng", email="  ZOE@MAIL.EXAMPLE ", zip_code="01234-5678"))
    row = scd1_merge(None, snap, "user_id").first()
    assert (row.name, row.email, row.zip) == ("Zoë  Ng", "  ZOE@MAIL.EXAMPLE ", "01234-5678")


def test_scd2_same_snapshot_twice_changes_nothing(spark):
    snap = [product(1, "b0", "10.0"), product(2, "b0", "20.0")]
    once = fold_products(spark, [snap])
    twice = fold_products(spark, [snap, snap])
    assert sorted(once.collect()) == sorted(twice.collect())


def test_scd2_absent_product_stays_current(spark):
    dim = fold_products(spark, [[product(1, "b0"), product(2, "b0")], [product(1, "b1")]])
    assert rows(dim, "product_id", "is_current") == [(1, 1), (2, 1)]
    assert dict(dim.dtypes)["product_id"] == "bigint"


def test_scd2_revert_reactivates_the_stored_version(spark):
    dim = fold_products(spark, [[product(1, "b0", "10")], [product(1, "b1", "12")], [product(1, "b2", "10")]])
    assert rows(dim, "price", "is_current") == [(Decimal("10"), 1), (Decimal("12"), 0)]


def test_scd2_versions_that_round_alike_stay_apart(spark):
    dim = fold_products(spark, [[product(26, "b0", "45.416")], [product(26, "b1", "45.32")]])
    assert rows(dim, "price", "is_current") == [(Decimal("45"), 0), (Decimal("45"), 1)]


def test_scd2_null_vendor_still_has_a_key(spark):
    dim = fold_products(spark, [[product(5, "b0", vendor=None)]])
    assert dim.first().product_sk is not None


def test_change_helpers(spark):
    stored = fold_products(spark, [[product(1, "b0", "10")], [product(1, "b1", "12"), product(2, "b1")]])
    snap = products_of(spark, product(1, "b2", "10"))
    assert rows(expired_versions(stored, snap, "product_id", "product_sk"), "price") == [(Decimal("12"),)]
    assert rows(reactivated_versions(stored, snap, "product_id", "product_sk"), "price") == [(Decimal("10"),)]
    assert rows(absent_members(stored, snap, "product_id"), "product_id") == [(2,)]


def test_snapshot_with_null_or_repeated_id_is_rejected(spark):
    f = feeds(
        spark,
        users=[user(1, "b0"), user(1, "b1"), user(1, "b1"), user(None, "b2"), user(2, "b2")],
        products=[product(1, "b0"), product(1, "b1"), product(1, "b2")],
        orders=[],
    )
    checks = {(r.batch_id, r.feed): r for r in validate_snapshots(f).collect()}
    assert checks[("b0", "users")].accepted
    assert (checks[("b1", "users")].repeated_ids, checks[("b1", "users")].accepted) == (1, False)
    assert (checks[("b2", "users")].null_ids, checks[("b2", "users")].accepted) == (1, False)


# ---- properties --------------------------------------------------------------

prices = st.sampled_from(["10", "10.0", "12.5", "n/a", "7", "99.999"])
titles = st.sampled_from(["Widget", "widget", "Widget ", "A:B", None])
snapshot = st.dictionaries(st.integers(1, 6), st.tuples(prices, titles), min_size=1, max_size=6)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(snapshot, min_size=1, max_size=4))
def test_product_history_properties(spark, snapshots):
    labels = [f"2024-0{i + 1}-01" for i in range(len(snapshots))]
    snap_rows = [
        [product(pid, label, price, title) for pid, (price, title) in snap.items()]
        for label, snap in zip(labels, snapshots)
    ]
    dim = fold_products(spark, snap_rows) if any(snap_rows) else None
    # The closed-form history equals the batch-by-batch fold.
    all_rows = [r for rs in snap_rows for r in rs]
    orders = [(1, "2024-01-01T00:00:00Z", 1, 1, None, "1", label, "f") for label in labels]
    users = [user(1, label) for label in labels]
    f = feeds(spark, users=users, products=all_rows, orders=orders)
    assert loadable_batches(f) == labels
    closed = build_history(f, labels).product_dimension()
    if dim is None:
        assert closed.count() == 0
        return
    assert sorted(closed.collect()) == sorted(dim.collect())
    # Keys are unique, each product has exactly one current row, and no version is lost.
    assert closed.select("product_sk").distinct().count() == closed.count()
    per_product = closed.groupBy("product_id").agg(F.sum("is_current").alias("c")).collect()
    assert all(r.c == 1 for r in per_product)
    seen = conform_products(f.products).select("product_sk").distinct().count()
    assert closed.count() == seen
