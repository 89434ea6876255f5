"""Late files, retried lines, repeated orders and user history, on small made-up drops."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from helpers import feeds, order, product, rows, user
from starload.jobs import repairs
from starload.operators.periods import latest_before
from starload.plans import erasure, late_orders, order_lines
from starload.plans.backfill import Star, backfill_star, resolved_facts, store_star
from starload.plans.history import build_history
from starload.plans.loader import Loader, StoppedRun
from starload.plans.restore import restore_product_versions
from starload.session import new_work_dir
from starload.sources import schemas
from starload.sources.warehouse import Warehouse
from starload.streaming.pickup import read_pickups, start_order_pickup

B0, B1, B2 = "2024-01-01", "2024-04-01", "2024-07-01"
LABELS = [B0, B1, B2]
FACT = schemas.columns(schemas.FACT_ORDERS)


def at(month, day, hour=0):
    return dt.datetime(2024, month, day, hour)


def fact_files(wh):
    root = wh.path("fact_orders").removeprefix("file:")
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names}


@pytest.fixture(scope="module")
def drops(spark):
    users = [user(1, B0), user(1, B1), user(1, B2), user(2, B1, city="Old"), user(2, B2, city="New")]
    products = [product(10, B0, "10"), product(10, B1, "12"), product(10, B2, "10"), product(11, B2, "5")]
    orders = [order(1, B0, 1, 10), order(2, B0, 2, 10), order(3, B0, 2, 11), order(4, B0, None, 10), order(5, B0, 9, 10),
              order(6, B1, 1, 11, created="2021-03-04T00:00:00Z"), order(7, B1, 1, 10), order(8, B2, 1, 10)]
    return feeds(spark, users, products, orders)


def late_feed(spark):
    line = lambda oid, batch, uid, pid, when, **more: (*order(oid, batch, uid, pid, file_path=f"late/{oid}", **more), when)
    return spark.createDataFrame([
        line(20, B0, 1, 10, at(1, 1)),  # before the first commit: not late
        line(21, B0, 1, 10, at(1, 3)),  # between two commits: resolved at the earlier mark
        line(22, B0, 1, 10, at(4, 2, 5)),  # at the very moment of the second commit
        line(23, B0, 2, 10, at(5, 1), created="2019-01-01T00:00:00Z"),  # its user is newer than its batch
        line(24, B2, 1, 10, at(5, 1)),  # its batch isn't committed yet
        line(25, B1, 1, 10, at(12, 1)), line(26, "2023-01-01", 1, 10, at(12, 1)),
    ], schemas.LATE_ORDER_FEED)


def commit_log(spark):
    return spark.createDataFrame([
        ("sales", B0, at(1, 2)), ("sales", B1, at(4, 2, 5)), ("sales", B0, at(6, 1)), ("other", B2, at(1, 1)),
        ("sales", None, at(6, 2)), ("sales", B2, at(7, 2)),
    ], schemas.LOAD_MARKS)


def test_late_files_resolve_at_the_mark_and_are_repaired(spark, drops):
    history = build_history(drops, LABELS)
    listing = spark.createDataFrame([], schemas.FEED_FILES)
    arrivals = late_orders.order_arrivals(drops.orders, listing, late_feed(spark))
    late = late_orders.late_lines(arrivals, late_orders.mark_changes(commit_log(spark), "sales", LABELS), LABELS)
    facts = late_orders.late_facts(history, late)
    assert rows(facts, "order_id", "batch_id", "resolved_at_mark") == [(21, B0, B0), (22, B0, B1), (23, B0, B1), (25, B1, B2)]

    wh = Warehouse(spark, new_work_dir(spark, "test-late"))
    Loader(wh, drops).load_all()
    on_time, files = sorted(wh.facts_upto(B2).collect()), fact_files(wh)
    for _ in range(2):  # picking the same files up again adds nothing
        late_orders.add_late_facts(wh, facts)
        assert wh.facts_upto(B2).count() == len(on_time) + 4
    assert wh.calendar_at(B2).agg(F.min("date_sk")).first()[0] == 20190101

    report = late_orders.repair_late_facts(wh, history)
    assert rows(report, "order_id", "action") == [(21, "kept"), (22, "rekeyed"), (23, "removed"), (25, "rekeyed")]
    version = dict(rows(history.products.select("batch_id", "product_id", "product_sk").where("product_id = 10"), "batch_id", "product_sk"))
    after = wh.facts_upto(B2).where("order_id >= 20")
    assert rows(after, "order_id", "product_sk") == [(21, version[B0]), (22, version[B0]), (25, version[B1])]
    assert wh.facts_upto(B0).where("order_id >= 20").count() == 2
    assert sorted(wh.facts_upto(B2).where("order_id < 20").collect()) == on_time and fact_files(wh) == files
    revisions = wh._late_revisions()
    assert {r.action for r in late_orders.repair_late_facts(wh, history).collect()} == {"kept"}
    assert wh._late_revisions() == revisions


def test_removing_every_late_fact_of_a_batch(spark, drops):
    wh = Warehouse(spark, new_work_dir(spark, "test-late"))
    history, star = backfill_star(drops)
    store_star(wh, history, star)
    lines = drops.orders.where("id = 7").withColumn("arrived_at", F.lit(at(5, 1)))
    facts = late_orders.late_facts(history, late_orders.late_lines(lines, late_orders.mark_changes(commit_log(spark), "sales", LABELS), LABELS))
    late_orders.add_late_facts(wh, facts)
    assert wh.facts_upto(B2).where("order_id = 7").count() == 2
    wh.write_late_facts(facts.where("false"), [B1])
    assert wh.facts_upto(B2).where("order_id = 7").count() == 1 and wh.late_facts(B2).count() == 0


def test_a_repaired_warehouse_equals_one_with_all_files_on_time(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.001"
    wh, history = repairs.late_warehouse(spark, folder)
    assert late_orders.repair_late_facts(wh, history).where("action = 'rekeyed'").count() > 0
    f = repairs.feeds(spark, folder)
    late = repairs._late_lines(spark, folder, f, history.labels)
    picked_up = late_orders.late_facts(history, late).select("file_path", "order_id").distinct()
    on_time = repairs.loadable_orders(f, history.labels, keep_file=True).join(late.select("file_path").distinct(), "file_path", "left_anti")
    every = on_time.unionByName(late.join(picked_up, ["file_path", "order_id"], "left_semi").drop("mark", "state_batch"))
    assert sorted(map(str, wh.facts_upto(wh.mark()).collect())) == sorted(map(str, resolved_facts(history, every).collect()))


def test_lookup_of_what_held_at_a_moment(spark):
    changes = spark.createDataFrame([(at(1, 2, 3), "a"), (at(1, 2, 9), "b"), (at(3, 1), "c")], "since timestamp, value string")
    events = [(at(1, 2, 2), None), (at(1, 2, 3), "a"), (at(1, 2, 8), "a"), (at(1, 2, 9), "b"), (at(2, 9), "b"), (at(3, 1), "c"), (at(9, 9), "c"), (None, None)]
    asked = spark.createDataFrame(events, "at timestamp, expected string")
    found = latest_before(asked, "at", changes, "since").collect()
    assert len(found) == len(events) and all(r.value == r.expected for r in found)
    assert latest_before(asked, "at", changes.where("false"), "since").where("value IS NULL").count() == len(events)


def test_dropped_lines_are_recovered_once(spark, drops):
    wh = Warehouse(spark, new_work_dir(spark, "test-retry"))
    loader = Loader(wh, drops, retry_dropped=True)
    loader.apply(B0)
    assert rows(wh.retry_queue_at(B0), "order_id") == [(2,), (3,), (5,)]
    with pytest.raises(StoppedRun):
        loader.apply(B1, stop_after="facts")
    Loader(wh, drops, retry_dropped=True).load_all()  # repeats the batch that stopped
    assert rows(wh.recovered_upto(B2), "order_id", "order_batch", "batch_id") == [(2, B0, B1), (3, B0, B2), (6, B1, B2)]
    assert rows(wh.retry_queue_at(B2), "order_id") == [(5,)]
    assert rows(wh.facts_upto(B2), "order_id") == [(1,), (2,), (3,), (6,), (7,), (8,)]
    assert wh.calendar_at(B2).agg(F.min("date_sk")).first()[0] == 20210304
    version = wh.products_at(B1).where("product_id = 10 AND is_current = 1").first().product_sk
    assert wh.recovered_upto(B1).first().product_sk == version


def test_user_history_ends_with_the_dimension(spark, test_data_dir):
    users = [user(1, B0), user(1, B1, city="Elsewhere"), user(1, B2), user(2, B0), user(2, B2), user(3, B2, name=None)]
    history = build_history(feeds(spark, users, [product(1, b) for b in LABELS]), LABELS)
    assert rows(history.user_periods().na.fill("-"), "user_id", "valid_from", "valid_to") == [
        (1, B0, B1), (1, B1, B2), (1, B2, "-"), (2, B0, "-"), (3, B2, "-")
    ]
    _, star = backfill_star(repairs.feeds(spark, f"{test_data_dir}/sf0.001"))
    stands = repairs.build_user_history(spark, f"{test_data_dir}/sf0.001").where("valid_to IS NULL")
    assert sorted(map(str, stands.select(*star.users.columns).collect())) == sorted(map(str, star.users.collect()))


def test_orders_collapse_to_their_latest_clear_form(spark, drops):
    orders = [
        order(1, B0, 1, 10), order(1, B1, 1, 10), order(1, B1, 1, 10),  # delivered again: keeps its first version
        order(2, B0, 1, 10, quantity="1"), order(2, B1, 1, 10, quantity="3"),  # corrected
        order(3, B0, 1, 10), order(3, B2, 1, 10, quantity="2"), order(3, B2, 1, 10, quantity=None),  # contradicts itself
        order(4, B0, 2, 10), order(4, B1, 2, 10), order(5, B0, 9, 10),  # resolves from the second delivery on; never
    ]
    history = build_history(drops, LABELS)
    facts, aside = order_lines.collapsed_orders(history, spark.createDataFrame(orders, schemas.ORDER_FEED))
    assert rows(facts, "order_id", "batch_id", "quantity", "lines") == [(1, B0, 1, 3), (2, B1, 3, 2), (4, B1, 1, 2)]
    assert facts.columns == [*FACT, "batch_id", "lines"]
    assert sorted(r.batch_id for r in aside.collect()) == [B0, B2, B2] and aside.columns == schemas.columns(schemas.ORDER_FEED)


def personal(df):
    return sorted((r.user_id, r.name, r.email) for r in df.collect())


def test_erasure_reaches_every_state_and_survives_a_stop(spark):
    users = [user(1, b) for b in LABELS] + [user(2, B0), user(2, B1), user(3, B0), user(3, B2)]
    products = [product(10, b) for b in LABELS]
    drops = feeds(spark, users, products, [order(i, b, 2, 10) for i, b in enumerate(LABELS)])
    wh = Warehouse(spark, new_work_dir(spark, "test-erasure"))
    Loader(wh, drops).load_all()
    before, facts = {b: personal(wh.users_at(b)) for b in LABELS}, sorted(wh.facts_upto(B2).collect())
    deleted = erasure.deleted_users(wh.users_at(B2), drops.for_batch(B2).users)
    assert rows(deleted, "user_id") == [(2,)]  # the third was absent only for a while

    with pytest.raises(StoppedRun):
        erasure.erase_users(wh, deleted, stop_after=1)
    assert wh.open_erasure()  # a copy is whole, and the next run goes on from it
    erasure.finish_erasure(wh)
    for _ in range(2):
        for b in LABELS:
            assert personal(wh.users_at(b)) == [(i, None, None) if i == 2 else (i, n, e) for i, n, e in before[b]]
        assert not wh.open_erasure() and spark.read.schema(schemas.USER_STATES).parquet(wh.path("erased_users")).count() == 0
        erasure.erase_users(wh, erasure.deleted_users(wh.users_at(B2), drops.for_batch(B2).users))
    assert sorted(wh.facts_upto(B2).collect()) == facts
    assert wh.facts_upto(B2).join(wh.users_at(B2), "user_sk", "left_anti").count() == 0


def test_lost_product_versions_are_stored_again_once(spark, drops):
    history, star = backfill_star(drops)
    wh = Warehouse(spark, new_work_dir(spark, "test-restore"))
    whole = star.products.collect()
    lost = [r.product_sk for r in whole if r.product_id == 10]
    store_star(wh, history, Star(star.users, star.products.where(~F.col("product_sk").isin(lost)), star.facts, star.calendar))
    report = restore_product_versions(wh, star.products)
    assert sorted(r.product_sk for r in report.collect()) == sorted(lost)
    assert report.agg(F.sum("facts")).first()[0] == star.facts.where(F.col("product_sk").isin(lost)).count() > 0
    assert sorted(wh.products_at(B2).collect()) == sorted(whole)
    assert restore_product_versions(wh, star.products).count() == 0


def test_prices_keep_the_chosen_precision(spark):
    drops = feeds(spark, [user(1, B0)], [product(10, B0, "29.4635"), product(11, B0, "n/a")], [order(1, B0, 1, 10)])
    exact = Warehouse(spark, new_work_dir(spark, "test-price"), price_type=DecimalType(12, 3))
    whole = Warehouse(spark, new_work_dir(spark, "test-price"))
    prices = []
    for wh in (exact, whole):
        Loader(wh, drops).load_all()
        prices.append({r.product_sk: str(r.price) for r in wh.products_at(B0).collect()})
    assert prices[0].keys() == prices[1].keys()
    assert sorted(zip(*(p.values() for p in (prices[0], {k: prices[1][k] for k in prices[0]})))) == [("29.464", "29"), ("None", "None")]


def test_one_stream_uses_each_commit_and_holds_early_lines(spark, drops):
    root = new_work_dir(spark, "test-pickup")
    wh = Warehouse(spark, f"{root}/warehouse")
    loader = Loader(wh, drops)
    loader.apply(B0, with_facts=False)

    def arrive(*lines):
        # Made-up order files with the columns in another order each time.
        names = schemas.columns(schemas.ORDERS_CSV)[:: 1 if lines[0][0] % 2 else -1]
        for line in lines:
            table = spark.createDataFrame([line], schemas.ORDER_FEED).select(*names)
            table.coalesce(1).write.mode("append").option("header", True).csv(f"{root}/raw/{line[6]}/orders")

    def start():
        return start_order_pickup(wh, f"{root}/raw/*/orders/*.csv", f"{root}/sink", f"{root}/checkpoint", interval="0 seconds")

    arrive(order(1, B0, 1, 10), order(3, B1, 2, 10))  # the second is early
    stream = start()
    stream.processAllAvailable()
    assert rows(read_pickups(spark, f"{root}/sink"), "order_id", "resolved_at_mark") == [(1, B0)]
    waiting = spark.read.parquet(f"{root}/sink/waiting")
    assert rows(waiting, "order_id") == [(3,)] and "order_sk" not in waiting.columns
    loader.apply(B1, with_facts=False)  # while the stream runs, without any new file
    stream.processAllAvailable()
    assert rows(read_pickups(spark, f"{root}/sink"), "order_id", "resolved_at_mark") == [(1, B0), (3, B1)]
    stream.stop()
    stream = start()
    arrive(order(4, B0, 1, 10))
    stream.processAllAvailable()
    stream.stop()
    found = read_pickups(spark, f"{root}/sink")
    assert rows(found, "order_id", "batch_id", "resolved_at_mark") == [(1, B0, B0), (3, B1, B1), (4, B0, B1)]
    versions = dict(rows(history_versions(spark, drops), "batch_id", "product_sk"))
    assert dict(rows(found, "order_id", "product_sk")) == {1: versions[B0], 3: versions[B1], 4: versions[B1]}


def history_versions(spark, drops):
    return build_history(drops, LABELS).products.where("product_id = 10")
