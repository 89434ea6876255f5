"""Integrity checks of a loaded star. Each returns the problems it finds; a correct
load returns no rows (or zero counts)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions import date_from_key
from starload.operators.scd import scd1_merge, scd2_merge
from starload.plans.backfill import Star
from starload.session import new_work_dir
from starload.sources.schemas import DIM_PRODUCTS, DIM_USERS, columns


def _orphans(facts: DataFrame, dimension: DataFrame, key: str, name: str) -> DataFrame:
    """Facts whose ``key`` isn't in the dimension.

    Distinct keys are looked up first, and those not found are stored. As there are none or few
    as a rule, Spark then sends them to the facts instead of shuffling all facts."""
    path = new_work_dir(facts.sparkSession, "missing-keys")
    facts.select(F.col(key).alias("_key")).distinct().join(dimension, F.col("_key") == F.col(key), "left_anti").write.parquet(path)
    missing = facts.sparkSession.read.schema(facts.select(F.col(key).alias("_key")).schema).parquet(path)
    return facts.join(missing, F.col(key).eqNullSafe(F.col("_key")), "left_semi").select("order_sk", F.lit(name).alias("missing"))


def orphan_fact_check(star: Star) -> DataFrame:
    """Fact rows whose user, product version or (non-NULL) date has no dimension row."""
    user = _orphans(star.facts, star.users.select("user_sk"), "user_sk", "user")
    product = _orphans(star.facts, star.products.select("product_sk"), "product_sk", "product")
    date = _orphans(star.facts.where(F.col("date_sk").isNotNull()), star.calendar.select("date_sk"), "date_sk", "date")
    return user.unionByName(product).unionByName(date)


def _repeated(df: DataFrame, key: str, name: str) -> DataFrame:
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.count(F.when(F.col("n") > 1, 1)).cast("long").alias("violations")).select(
        F.lit(name).alias("check_name"), "violations"
    )


def dimension_key_check(star: Star) -> DataFrame:
    """Counts of repeated surrogate keys, repeated user ids and products without
    exactly one current version."""
    per_product = star.products.groupBy("product_id").agg(
        F.count(F.when(F.col("is_current") == 1, 1)).alias("current")
    )
    not_one = per_product.agg(F.count(F.when(F.col("current") != 1, 1)).cast("long").alias("violations")).select(
        F.lit("products_not_one_current").alias("check_name"), "violations"
    )
    checks = [
        _repeated(star.users, "user_sk", "users_sk_repeated"),
        _repeated(star.products, "product_sk", "products_sk_repeated"),
        not_one,
        _repeated(star.users, "user_id", "users_id_repeated"),
    ]
    return reduce(DataFrame.unionByName, checks)


def calendar_gap_check(star: Star) -> DataFrame:
    """Missing days inside the calendar's range and fact dates it does not cover.

    The expected days are generated from the calendar's bounds and anti-joined to
    it, so no step orders the whole calendar in one task."""
    cal = star.calendar.select("date_")
    bounds = cal.agg(F.min("date_").alias("start_date"), F.max("date_").alias("end_date"))
    expected = bounds.where(F.col("start_date").isNotNull()).select(
        F.explode(F.sequence("start_date", "end_date", F.expr("INTERVAL 1 DAY"))).alias("date_")
    )
    gaps = expected.join(cal, "date_", "left_anti").select("date_", F.lit("gap").alias("kind"))
    fact_days = star.facts.where(F.col("date_sk").isNotNull()).select("date_sk").distinct()
    uncovered = fact_days.join(star.calendar.select("date_sk"), "date_sk", "left_anti").select(
        date_from_key("date_sk").alias("date_"), F.lit("uncovered").alias("kind")
    )
    return gaps.unionByName(uncovered)


def dimension_diff(before: DataFrame, after: DataFrame, key: str, name: str) -> DataFrame:
    """Rows added, removed or changed between two states of a dimension keyed by ``key``."""
    cols = [c for c in before.columns if c != key]
    b = before.select(key, F.struct(*cols).alias("_before"))
    a = after.select(key, F.struct(*cols).alias("_after"))
    joined = b.join(a, key, "full")
    change = (
        F.when(F.col("_before").isNull(), F.lit("added"))
        .when(F.col("_after").isNull(), F.lit("removed"))
        .when(~F.col("_before").eqNullSafe(F.col("_after")), F.lit("changed"))
    )
    return joined.select(F.lit(name).alias("dimension"), F.col(key).alias("key"), change.alias("change")).where(
        F.col("change").isNotNull()
    )


def remerge_same_snapshot(star: Star, users_snapshot: DataFrame, products_snapshot: DataFrame) -> DataFrame:
    """Differences after merging already-merged conformed snapshots again (none when
    the merges are idempotent)."""
    users_after = scd1_merge(star.users, users_snapshot.select(*columns(DIM_USERS)), "user_id")
    products_after = scd2_merge(
        star.products, products_snapshot.select(*columns(DIM_PRODUCTS)), "product_id", "product_sk"
    )
    return dimension_diff(star.users, users_after, "user_sk", "users").unionByName(
        dimension_diff(star.products, products_after, "product_sk", "products")
    )
