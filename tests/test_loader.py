import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import feeds, order, product, rows, user
from starload.functions import surrogate_key
from starload.operators.marks import current_marks, mark_status
from starload.plans.backfill import backfill_star, classified_orders, loadable_orders
from starload.plans.batches import loadable_batches
from starload.plans.history import build_history
from starload.plans.landing import pending_batches, pick_next_batch
from starload.plans.loader import Loader, StoppedRun
from starload.session import new_work_dir
from starload.sources import schemas
from starload.sources.warehouse import Warehouse

B0, B1, B2, B3 = "2024-01-01", "2024-04-01", "2024-07-01", "2024-10-01"


@pytest.fixture(scope="module")
def small_feeds(spark):
    users = [user(1, B0), user(2, B0), user(1, B1, city="Elsewhere"), user(3, B1), user(1, B2), user(3, B2),
             user(4, B3), user(4, B3)]  # the last drop repeats an id and must be rejected
    products = [product(10, B0, "10.0"), product(11, B0, "5"),
                product(10, B1, "12.5"), product(11, B1, "5.0"),
                product(10, B2, "10"),  # reverts to its first price; product 11 is absent
                product(10, B3, "10")]
    orders = [
        order(100, B0, 1, 10), order(101, B0, 2, 11, quantity="x"), order(102, B0, 9, 10),  # unknown user
        order(103, B0, None, 10), order(104, B0, 1, None), order(105, B0, 1, 99),  # NULL user, NULL and unknown product
        order(200, B1, 3, 10, created="2023-06-01T00:00:00Z"),  # dated long before the drop, after a reprice
        order(201, B1, 1, 11, discount="ten"), order(201, B1, 1, 11, discount="ten"),  # a repeated line
        order(300, B2, 2, 11, created="not a date"), order(301, B2, 3, 10, created="2024-07-02T01:00:00+02:00"),
        order(400, B3, 4, 10),
    ]
    return feeds(spark, users, products, orders)


@pytest.fixture(scope="module")
def loaded(spark, small_feeds):
    wh = Warehouse(spark, new_work_dir(spark, "test-wh"))
    results = Loader(wh, small_feeds).load_all()
    return wh, results


def test_loading_stops_at_the_rejected_batch(small_feeds, loaded):
    wh, results = loaded
    assert loadable_batches(small_feeds) == [B0, B1, B2]
    assert [(r.batch_id, r.loaded) for r in results] == [(B0, True), (B1, True), (B2, True), (B3, False)]
    assert wh.mark() == B2


def test_fold_equals_backfill(small_feeds, loaded):
    wh, _ = loaded
    _, star = backfill_star(small_feeds)
    mark = wh.mark()
    assert sorted(wh.users_at(mark).collect()) == sorted(star.users.collect())
    assert sorted(wh.products_at(mark).collect()) == sorted(star.products.collect())
    assert sorted(wh.facts_upto(mark).collect()) == sorted(star.facts.collect())
    assert sorted(wh.calendar_at(mark).collect()) == sorted(star.calendar.collect())


def test_dropped_orders_are_counted_by_reason(spark, small_feeds, loaded):
    wh, results = loaded
    assert results[0].report["dropped_orders"] == 4
    dropped = wh.dropped_upto(wh.mark())
    assert rows(dropped, "order_id", "reason") == [
        (102, "unknown_user"), (103, "null_user"), (104, "null_product"), (105, "unknown_product")
    ]
    labels = loadable_batches(small_feeds)
    classified = classified_orders(build_history(small_feeds, labels), loadable_orders(small_feeds, labels))
    assert classified.where(F.col("reason").isNotNull()).count() == 4


def test_old_order_gets_the_version_current_at_load(spark, small_feeds, loaded):
    wh, _ = loaded
    fact = wh.facts_of(B1).where(F.col("order_id") == 200).first()
    current_after_b1 = wh.products_at(B1).where("product_id = 10 AND is_current = 1").first()
    assert fact.product_sk == current_after_b1.product_sk
    assert fact.date_sk == 20230601


def test_repeated_lines_are_kept_and_bad_fields_are_null(loaded):
    wh, _ = loaded
    repeated = wh.facts_of(B1).where(F.col("order_id") == 201).collect()
    assert len(repeated) == 2 and all(r.discount is None for r in repeated)
    assert wh.facts_of(B0).where(F.col("order_id") == 101).first().quantity is None
    assert wh.facts_of(B2).where(F.col("order_id") == 300).first().date_sk is None
    assert wh.facts_of(B2).where(F.col("order_id") == 301).first().date_sk == 20240701


def test_revert_and_absence(loaded):
    wh, _ = loaded
    dim = wh.products_at(B2)
    assert rows(dim.where("product_id = 10"), "price", "is_current") == [(10, 1), (13, 0)]  # 12.5 rounds half up
    assert rows(dim.where("product_id = 11"), "is_current") == [(1,)]


def test_calendar_covers_every_fact_date(loaded):
    wh, _ = loaded
    cal = wh.calendar_at(wh.mark())
    first, last = cal.agg(F.min("date_sk"), F.max("date_sk")).first()
    assert (first, last) == (20230601, 20240701)
    assert cal.count() == (dt.date(2024, 7, 1) - dt.date(2023, 6, 1)).days + 1


def test_dimension_layout(spark, loaded):
    import os

    wh, _ = loaded
    folder = wh.batch_path("dim_users", B0).split(":", 1)[-1]
    files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    assert 0 < len(files) <= 20 and all("_000" in f for f in files)
    assert wh.users_at(B0).columns == schemas.columns(schemas.DIM_USERS)
    fact_dirs = os.listdir(wh.batch_path("fact_orders", B0).split(":", 1)[-1])
    assert any(d.startswith("date_sk=") for d in fact_dirs)
    cal_dirs = os.listdir(wh.batch_path("cdim_calendar", B2).split(":", 1)[-1])
    assert sorted(d for d in cal_dirs if d.startswith("year=")) == ["year=2023", "year=2024"]


def test_rerun_after_stopped_run_matches_clean_run(spark, small_feeds):
    clean = Warehouse(spark, new_work_dir(spark, "test-clean"))
    Loader(clean, small_feeds).load_all(until=B1)

    failed = Warehouse(spark, new_work_dir(spark, "test-failed"))
    loader = Loader(failed, small_feeds)
    loader.apply(B0)
    with pytest.raises(StoppedRun):
        loader.apply(B1, stop_after="facts")
    assert failed.mark() == B0
    # Readers at the mark see nothing of the stopped run.
    assert failed.facts_upto(failed.mark()).where(F.col("batch_id") == B1).count() == 0
    Loader(failed, small_feeds).apply(B1)
    assert failed.mark() == B1
    assert sorted(failed.facts_upto(B1).collect()) == sorted(clean.facts_upto(B1).collect())
    assert sorted(failed.products_at(B1).collect()) == sorted(clean.products_at(B1).collect())


def test_marks_never_move_back(spark):
    log = spark.createDataFrame(
        [("sales", "2024-01-01", dt.datetime(2024, 1, 1)), ("sales", "2024-04-01", dt.datetime(2024, 4, 1)),
         ("sales", "2024-01-01", dt.datetime(2024, 5, 1)), ("Sales", "2025-01-01", dt.datetime(2024, 5, 2)),
         ("returns", None, dt.datetime(2024, 5, 3))],
        schemas.LOAD_MARKS,
    )
    marks = {r.etl_name: r.loaded_until for r in current_marks(log).collect()}
    assert marks == {"sales": "2024-04-01", "Sales": "2025-01-01", "returns": None}
    status = {r.etl_name: r for r in mark_status(log).collect()}
    assert (status["sales"].commits, status["sales"].backward_commits) == (3, 1)


def listing(spark, paths):
    return spark.createDataFrame(
        [(p, dt.datetime(2024, 1, 1, i), 10) for i, p in enumerate(paths)], schemas.FEED_FILES
    )


def test_next_batch_waits_for_an_incomplete_drop(spark):
    files = listing(spark, [
        "raw/sales/2024-01-01/users/a.csv", "raw/sales/2024-01-01/products/a.csv", "raw/sales/2024-01-01/orders/a.csv",
        "raw/sales/2024-04-01/products/a.csv", "raw/sales/2024-04-01/orders/a.csv", "raw/sales/2024-04-01/users/_SUCCESS",
        "raw/sales/2024-07-01/users/a.csv", "raw/sales/2024-07-01/products/a.csv", "raw/sales/2024-07-01/orders/a.csv",
        "raw/sales/2025-13-01/orders/a.csv", "raw/sales/tmp/orders/a.csv", "raw/sales/README.txt",
    ])
    no_marks = spark.createDataFrame([], schemas.LOAD_MARKS)
    assert [r.batch_id for r in pick_next_batch(files, no_marks).collect()] == ["2024-01-01"]
    marks = spark.createDataFrame([("sales", "2024-01-01", dt.datetime(2024, 1, 2))], schemas.LOAD_MARKS)
    assert pick_next_batch(files, marks).collect() == []
    pending = {r.batch_id: (r.complete, r.is_next, r.waiting_on) for r in pending_batches(files, marks).collect()}
    assert pending == {"2024-04-01": (False, False, ["users"]), "2024-07-01": (True, False, [])}
    at_end = spark.createDataFrame([("sales", "2024-07-01", dt.datetime(2024, 8, 1))], schemas.LOAD_MARKS)
    assert pick_next_batch(files, at_end).collect() == []


def test_user_key_in_facts_is_the_hash_of_the_id(spark, loaded):
    wh, _ = loaded
    facts = wh.facts_upto(wh.mark())
    users = wh.users_at(wh.mark()).select("user_sk", "user_id")
    joined = facts.join(users, "user_sk")
    assert joined.where(surrogate_key("user_id") != F.col("user_sk")).count() == 0
    assert joined.count() == facts.count()


def test_bucketed_read_avoids_shuffling_the_dimension(spark, loaded):
    wh, _ = loaded
    users = wh.bucketed_users(B2)
    assert sorted(users.collect()) == sorted(wh.users_at(B2).collect())
    plan = users.groupBy("user_sk").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan


def test_bucket_files_are_sorted_by_key(spark, loaded):
    import os

    import pyarrow.parquet as pq

    wh, _ = loaded
    for table, key in (("dim_users", "user_sk"), ("dim_products", "product_sk")):
        folder = wh.batch_path(table, B2).split(":", 1)[-1]
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                keys = pq.read_table(os.path.join(folder, name), columns=[key]).column(key).to_pylist()
                assert keys == sorted(keys)


def test_scheduled_runs_carry_on_from_the_stored_state(spark, small_feeds, loaded):
    files = listing(spark, [f"raw/sales/{b}/{feed}/a.csv" for b in (B0, B1, B2, B3) for feed in ("users", "products", "orders")])
    wh = Warehouse(spark, new_work_dir(spark, "test-runs"))
    runs = [Loader(wh, small_feeds).run_next(files) for _ in range(4)]  # each starts afresh, as a scheduler's runs do
    assert [(r.batch_id, r.loaded) for r in runs] == [(B0, True), (B1, True), (B2, True), (B3, False)]
    assert wh.mark() == B2
    full, _ = loaded
    assert sorted(wh.facts_upto(B2).collect()) == sorted(full.facts_upto(B2).collect())


def test_a_drop_cannot_be_passed_over(spark, small_feeds):
    wh = Warehouse(spark, new_work_dir(spark, "test-jump"))
    result = Loader(wh, small_feeds).apply(B1)
    assert not result.loaded and B0 in result.reason
    assert wh.mark() is None


def test_mark_between_drops_and_dimension_commits(spark, small_feeds, loaded):
    full, _ = loaded
    wh = Warehouse(spark, new_work_dir(spark, "test-between"))
    Loader(wh, small_feeds).apply(B0)
    wh.commit("2024-02-15")  # a mark that names no drop
    assert wh.star().users.count() == 2
    assert Loader(wh, small_feeds).apply(B1, with_facts=False).loaded
    before = sorted(wh.calendar_at(B0).collect())
    assert sorted(wh.star().calendar.collect()) == before  # the earlier facts stay covered
    assert Loader(wh, small_feeds).apply(B2).loaded
    first, last = wh.star().calendar.agg(F.min("date_sk"), F.max("date_sk")).first()
    assert (first, last) == (20240201, 20240701)
    assert sorted(wh.users_at(B2).collect()) == sorted(full.users_at(B2).collect())


def test_ready_times_do_not_depend_on_listing_order(spark, scratch):
    from starload.sources.listing import DEFAULT_PREFIX
    from starload.streaming.ready import read_ready_times, start_ready_times

    arrived = [("orders", 5), ("users", 1), ("products", 4), ("orders", 1), ("products", 1), ("users", 5)]
    for number, part in enumerate((arrived[:3], arrived[3:])):
        rows_ = [(f"{DEFAULT_PREFIX}/{B0}/{feed}/{number}{hour}.csv", dt.datetime(2024, 1, 1, hour), 1) for feed, hour in part]
        spark.createDataFrame(rows_, schemas.FEED_FILES).write.parquet(f"{scratch}/in/{number}")
        stream = spark.readStream.schema(schemas.FEED_FILES).parquet(f"{scratch}/in/*")
        start_ready_times(stream, f"{scratch}/out", f"{scratch}/state").awaitTermination()
    found = read_ready_times(spark, f"{scratch}/out").first()
    assert (found.ready_at, found.files_at_ready) == (dt.datetime(2024, 1, 1, 1), 3)
