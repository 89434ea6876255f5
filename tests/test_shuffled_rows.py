"""What large tables send between tasks and read again: kept small, with the same results.

All rows are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from helpers import feeds, order, product, rows, user
from starload.functions import key_text, packed_key, surrogate_key
from starload.jobs.loading import stored_feeds
from starload.operators.facts import classify_orders
from starload.plans import audits, feed_audit, order_lines, reports
from starload.plans.backfill import Star, backfill_star
from starload.sources.warehouse import Warehouse, _clustered

B0, B1 = "2024-01-01", "2024-04-01"


@pytest.fixture(scope="module")
def drops(spark):
    users = [user(1, B0), user(2, B0), user(1, B1), user(2, B1)]
    products = [product(10, B0, "10"), product(10, B1, "12")]
    lines = [order(1, B0, 1, 10), order(2, B0, 2, 10), order(2, B0, 2, 10), order(3, B0, 1, 10), order(3, B1, 1, 10, quantity="4")]
    return feeds(spark, users, products, lines)


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def below_joins(df) -> str:
    text = plan(df)
    return text[text.index("Join "):]


def test_lines_of_repeated_ids(drops):
    assert rows(feed_audit.repeated_lines(drops.orders), "id", "batch_id") == [(2, B0), (2, B0), (3, B0), (3, B1)]


def test_repeated_ids_and_copies_group_only_lines_that_come_again(drops):
    for report in (feed_audit.repeated_order_ids(drops.orders), feed_audit.duplicate_feed_lines(drops.orders)):
        assert "Join LeftSemi" in plan(report)
    assert rows(feed_audit.repeated_order_ids(drops.orders), "order_id", "lines", "batches", "variants") == [(2, 2, 1, 1), (3, 2, 2, 2)]
    assert rows(feed_audit.duplicate_feed_lines(drops.orders), "lines", "extra_copies") == [(4, 1)]


def test_orders_on_one_line_are_not_compared(drops):
    history, _ = backfill_star(drops, [B0, B1])
    facts, conflicting = order_lines.collapsed_orders(history, drops.orders)
    assert "Join LeftAnti" in plan(facts)
    assert rows(facts, "order_id", "quantity", "batch_id", "lines") == [(1, 1, B0, 1), (2, 1, B0, 2), (3, 4, B1, 2)]
    assert conflicting.count() == 0


def test_order_keys_are_made_after_the_lookups(drops):
    _, star = backfill_star(drops, [B0, B1])
    assert "md5(cast(id" not in below_joins(star.facts)


def test_loader_lookup_makes_order_keys_last(spark):
    lines = spark.range(3).select(F.col("id").alias("order_id"), F.lit(1).alias("user_id"), F.lit(2).alias("product_id"), surrogate_key("id").alias("order_sk"))
    users, products = spark.createDataFrame([(1, "u")], "user_id int, user_sk string"), spark.createDataFrame([(2, "p")], "product_id int, product_sk string")
    found = classify_orders(lines, users, products)
    assert "md5" not in below_joins(found)
    assert found.where(F.col("order_sk") == surrogate_key("order_id")).count() == 3


def test_loader_lookup_makes_user_keys_last(spark):
    lines = spark.createDataFrame([(1, 1, 2), (2, 9, 2), (3, None, 2), (4, 1, 8)], "order_id long, user_id long, product_id long")
    users = spark.createDataFrame([(1,)], "user_id long").withColumn("user_sk", surrogate_key("user_id"))
    products = spark.createDataFrame([(2, "p")], "product_id long, product_sk string")
    found = classify_orders(lines, users, products)
    assert "user_sk" not in below_joins(found)
    key = users.first().user_sk
    assert rows(found.na.fill("-"), "order_id", "user_sk", "product_sk", "reason") == [
        (1, key, "p", "-"), (2, "-", "p", "unknown_user"), (3, "-", "p", "null_user"), (4, key, "-", "unknown_product")
    ]


def test_packed_keys_keep_their_text(spark):
    keys = spark.range(5).select(surrogate_key("id").alias("k"))
    assert keys.where((key_text(packed_key("k")) == F.col("k")) & (F.length(packed_key("k")) == 16)).count() == 5


def test_stored_facts_keep_their_keys_and_compress_them(spark, drops, scratch):
    _, star = backfill_star(drops, [B0, B1])
    wh = Warehouse(spark, scratch)
    wh.write_fact_history(star.facts)
    assert sorted(map(str, wh.facts_upto(B1).collect())) == sorted(map(str, star.facts.collect()))
    assert all(".zstd." in path for path in wh.facts_upto(B1).inputFiles())


def test_facts_with_user_ids_are_stored_without_shuffling_user_keys(drops):
    _, star = backfill_star(drops, [B0, B1], keep=("batch_id", "user_id"))
    stored = _clustered(star.facts, "batch_id")
    text = plan(stored)
    assert "md5(cast(user_id" not in text[text.index("RebalancePartitions"):]
    assert sorted(map(str, stored.select(star.facts.columns).collect())) == sorted(map(str, star.facts.collect()))


def test_wide_view_joins_packed_keys(drops):
    _, star = backfill_star(drops, [B0, B1])
    wide = reports.wide_order_view(star)
    assert "unhex" in plan(wide)
    assert rows(wide, "order_id", "user_id", "price") == [(1, 1, 10), (2, 2, 10), (2, 2, 10), (3, 1, 10), (3, 1, 12)]


def test_orphans_are_found_by_their_distinct_keys(spark, drops):
    _, star = backfill_star(drops, [B0, B1])
    broken = Star(star.users.where("user_id <> 2"), star.products, star.facts, star.calendar.where("false"))
    found = audits.orphan_fact_check(broken)
    assert "missing-keys" in " ".join(found.inputFiles())
    assert [r["count"] for r in found.groupBy("missing").count().orderBy("missing").collect()] == [5, 2]


def test_landed_rows_are_parsed_once(spark, drops):
    stored = stored_feeds(spark, drops)
    assert all(path.endswith(".parquet") for path in stored.orders.inputFiles())
    assert sorted(map(str, stored.orders.collect())) == sorted(map(str, drops.orders.collect()))
