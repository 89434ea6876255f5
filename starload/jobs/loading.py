"""Loading jobs: fold the drops into a fresh warehouse, run the next scheduled
batch, recover a failed run, and rebuild dimensions in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.jobs.common import feed_files, feeds, load_marks
from starload.operators.calendar import calendar_dimension
from starload.operators.conform import conform_orders
from starload.operators.facts import current_versions, fact_rows, key_map, lookup_keys
from starload.operators.marks import current_marks
from starload.plans.backfill import backfill_star, store_star
from starload.plans.batches import loadable_batches
from starload.plans.history import build_history
from starload.plans.loader import Loader, StoppedRun
from starload.plans.set_aside import complete_batches, split_snapshot
from starload.session import new_work_dir
from starload.sources import schemas
from starload.sources.feeds import FEED_NAMES, Feeds, landing_feeds, read_table
from starload.sources.warehouse import Warehouse


def load_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """A fresh warehouse with every loadable batch applied in order."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    Loader(wh, feeds(spark, data_dir)).load_all()
    return wh


def load_all_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole star from empty and report what each batch did."""
    wh = load_warehouse(spark, data_dir)
    cols = [c for c in schemas.columns(schemas.LOAD_LOG) if c not in ("min_dt", "max_dt")]
    return wh.load_log(wh.mark()).select(*cols)


def stored_feeds(spark: SparkSession, f: Feeds) -> Feeds:
    """The same rows in Parquet. A load looks at them several times for each drop, and would
    parse every CSV file each time."""
    root, stored = new_work_dir(spark, "landed"), {}
    for name in FEED_NAMES:
        rows = getattr(f, name)
        rows.write.parquet(f"{root}/{name}")
        stored[name] = read_table(spark, f"{root}/{name}", rows.schema)
    return Feeds(**stored)


def load_landing(spark: SparkSession, root: str) -> DataFrame:
    """Load every drop of a landing folder of CSV files into a fresh warehouse, and return its
    facts with attributes of their user and product version."""
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    Loader(wh, stored_feeds(spark, landing_feeds(spark, root, multi_line=True))).load_all()
    star = wh.star()
    users = star.users.select("user_sk", "user_id", "name", "email", "zip", "birth_date")
    products = star.products.select("product_sk", "title", "vendor", "price")
    return star.facts.join(users, "user_sk").join(products, "product_sk").select(
        "order_id", "batch_id", "date_sk", "discount", "quantity", *users.columns[1:], *products.columns
    )


def load_user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type 1 user dimension after folding every loadable batch."""
    wh = load_warehouse(spark, data_dir)
    return wh.users_at(wh.mark())


def load_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type 2 product dimension after folding every loadable batch."""
    wh = load_warehouse(spark, data_dir)
    return wh.products_at(wh.mark())


def load_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact rows appended by every loadable batch."""
    wh = load_warehouse(spark, data_dir)
    return wh.facts_upto(wh.mark()).drop("batch_id")


def build_calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar rebuilt after the last loadable batch; the single day 9999-01-01
    when no batch loaded and there is no fact table."""
    wh = load_warehouse(spark, data_dir)
    mark = wh.mark()
    if mark is None:
        return calendar_dimension(spark.createDataFrame([], schemas.FACT_ORDERS))
    return wh.calendar_at(mark)


def resolve_order_keys(spark: SparkSession, data_dir: str, batch_id: str = "2025-01-01") -> DataFrame:
    """One batch's orders with surrogate keys from the dimensions as they stood after
    that batch; orders that do not resolve are left out."""
    f = feeds(spark, data_dir)
    labels = [b for b in loadable_batches(f) if b <= batch_id]
    history = build_history(f, labels)
    users = key_map(history.user_dimension(), "user_sk", "user_id")
    products = key_map(current_versions(history.product_dimension()), "product_sk", "product_id")
    orders = conform_orders(f.for_batch(batch_id).orders if batch_id in labels else f.orders.where(F.lit(False)))
    return fact_rows(lookup_keys(orders, users, products))


def _warehouse_at_mark(spark: SparkSession, data_dir: str) -> tuple[Warehouse, Loader]:
    """A warehouse loaded up to the sales mark of the given log, with that log imported."""
    f = feeds(spark, data_dir)
    log = load_marks(spark, data_dir)
    marks = {r.etl_name: r.loaded_until for r in current_marks(log).collect()}
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    mark = marks.get("sales")
    if mark is not None:
        Loader(wh, f).load_all(until=mark)
    wh.import_marks(log)
    return wh, Loader(wh, f)


def _empty_facts(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.FACT_ORDERS)


def run_next_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scheduled run: apply the batch after the mark and return the facts it added."""
    wh, loader = _warehouse_at_mark(spark, data_dir)
    result = loader.run_next(feed_files(spark, data_dir))
    return wh.facts_of(result.batch_id) if result and result.loaded else _empty_facts(spark)


def rerun_failed_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run that stops after its fact write, then a clean rerun of the same batch;
    returns the batch's facts, written once."""
    wh, loader = _warehouse_at_mark(spark, data_dir)
    mark_before = wh.mark()
    try:
        loader.run_next(feed_files(spark, data_dir), stop_after="facts")
    except StoppedRun:
        pass
    if wh.mark() != mark_before:
        raise RuntimeError("the mark moved although the run stopped before its commit")
    result = Loader(wh, loader.feeds).run_next(feed_files(spark, data_dir))
    return wh.facts_of(result.batch_id) if result and result.loaded else _empty_facts(spark)


def catch_up_from_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled runs one after another until one loads nothing; one row per run with the
    drop it was offered, the outcome, the lines loaded and dropped, and the mark after it.

    Each run starts anew from the stored warehouse, as runs hours apart would."""
    wh, loader = _warehouse_at_mark(spark, data_dir)
    reports, loaded = [], True
    while loaded:
        result = Loader(wh, loader.feeds).run_next(feed_files(spark, data_dir))
        loaded = result is not None and result.loaded
        outcome = "loaded" if loaded else "no_data" if result is None else "rejected"
        counts = (result.report["fact_rows"], result.report["dropped_orders"]) if loaded else (0, 0)
        reports.append((len(reports) + 1, result.batch_id if result else None, outcome, *counts, wh.mark()))
    return spark.createDataFrame(
        reports, "run int, batch_id string, outcome string, fact_rows bigint, dropped_orders bigint, loaded_until string"
    )


def backfill_user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user dimension rebuilt from the whole snapshot history in one write."""
    history, star = backfill_star(feeds(spark, data_dir))
    if not history.labels:
        return spark.createDataFrame([], schemas.DIM_USERS)
    wh = Warehouse(spark, new_work_dir(spark, "backfill"))
    wh.write_users(star.users, history.labels[-1])
    return wh.users_at(history.labels[-1])


def backfill_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension rebuilt from the whole snapshot history in one write."""
    history, star = backfill_star(feeds(spark, data_dir))
    if not history.labels:
        return spark.createDataFrame([], schemas.DIM_PRODUCTS)
    wh = Warehouse(spark, new_work_dir(spark, "backfill"))
    wh.write_products(star.products, history.labels[-1])
    return wh.products_at(history.labels[-1])


def load_past_bad_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facts of a warehouse that loads on when snapshots have missing or repeated ids. Such
    rows go to a side table with their batch and the reason."""
    return load_setting_aside(spark, feeds(spark, data_dir))[0]


def load_setting_aside(spark: SparkSession, f: Feeds) -> tuple[DataFrame, DataFrame]:
    """Facts with the batch that loaded them, and the rows set aside: feed, batch_id, id, reason."""
    root, clean, aside = new_work_dir(spark, "set-aside"), {}, []
    for name in ("users", "products"):
        rows, faulty = split_snapshot(getattr(f, name))
        faulty.write.parquet(f"{root}/rejected_{name}")
        rows.write.parquet(f"{root}/{name}")
        clean[name] = read_table(spark, f"{root}/{name}", getattr(f, name).schema)
        rejected = read_table(spark, f"{root}/rejected_{name}", faulty.schema)
        aside.append(rejected.select(F.lit(name).alias("feed"), "batch_id", "id", "reason"))
    wh = Warehouse(spark, new_work_dir(spark, "warehouse"))
    history, star = backfill_star(Feeds(**clean, orders=f.orders), complete_batches(f), keep=("batch_id", "user_id"))
    if history.labels:
        store_star(wh, history, star)
    return wh.facts_upto(wh.mark()), aside[0].unionByName(aside[1])
