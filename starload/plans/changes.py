"""What each batch changed in the dimensions, from the snapshot history.

All functions take a :class:`~starload.plans.history.History` of the loadable
batches and compare each batch's snapshot with the dimension as it stood before that
batch. Per-batch counts are joined to the list of batches, so a batch with nothing
to report still has its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.plans.history import USER_ATTRIBUTES, History


def _batches(spark: SparkSession, history: History, skip_first: bool = False) -> DataFrame:
    rows = [(label, i + 1) for i, label in enumerate(history.labels) if not (skip_first and i == 0)]
    return spark.createDataFrame(rows, "batch_id string, idx int")


def _running_counts(spark: SparkSession, history: History, per_idx: DataFrame, value: str) -> DataFrame:
    """``value`` summed over batches 1..idx for every batch (0 where no rows)."""
    batches = _batches(spark, history)
    counts = batches.join(per_idx, "idx", "left").fillna(0, [value])
    # One row per batch: ordering the whole list in one window is bounded by the number of drops.
    w = Window.orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select("idx", F.sum(value).over(w).alias(f"{value}_upto"))


# ---- users -----------------------------------------------------------------


def retained_users(history: History) -> DataFrame:
    """Per batch after the first: stored users missing from its snapshot (kept as they are)."""
    app = history.user_appearances()
    gaps = app.where(F.col("next_idx") > F.col("idx") + 1).select(
        "user_id", "user_sk", F.explode(F.sequence(F.col("idx") + 1, F.col("next_idx") - 1)).alias("gap_idx")
    )
    return gaps.select(history.label(F.col("gap_idx")).alias("batch_id"), "user_id", "user_sk")


def user_change_log(spark: SparkSession, history: History) -> DataFrame:
    """Per batch: new, changed, unchanged and absent users against the stored dimension."""
    app = history.user_appearances()
    stored = F.col("prev_idx").isNotNull()
    same = F.col("attrs").eqNullSafe(F.col("prev_attrs"))
    per_batch = app.groupBy("idx").agg(
        F.count(F.when(~stored, 1)).alias("new_users"),
        F.count(F.when(stored & ~same, 1)).alias("changed_users"),
        F.count(F.when(stored & same, 1)).alias("unchanged_users"),
        F.count(F.when(stored, 1)).alias("present_stored"),
    )
    firsts = app.where(~stored).groupBy("idx").agg(F.count(F.lit(1)).alias("first_seen"))
    cumulative = _running_counts(spark, history, firsts, "first_seen")
    batches = _batches(spark, history)
    joined = batches.join(per_batch, "idx", "left").join(cumulative, "idx", "left").fillna(
        0, ["new_users", "changed_users", "unchanged_users", "present_stored"]
    )
    stored_before = F.col("first_seen_upto") - F.col("new_users")
    return joined.select(
        "batch_id",
        F.col("new_users").cast("long"),
        F.col("changed_users").cast("long"),
        F.col("unchanged_users").cast("long"),
        (stored_before - F.col("present_stored")).cast("long").alias("absent_users"),
    )


def user_attribute_changes(history: History) -> DataFrame:
    """Per batch and user attribute: stored users whose snapshot value differs from
    the stored one (NULL against a value counts, NULL against NULL does not). These
    are the values a type 1 merge overwrites without keeping the old ones."""
    app = history.user_appearances().where(F.col("prev_idx").isNotNull())
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("attribute"),
                    (~F.col(f"attrs.{name}").eqNullSafe(F.col(f"prev_attrs.{name}"))).alias("changed"),
                )
                for name in USER_ATTRIBUTES
            ]
        )
    )
    per_attr = app.select("batch_id", pairs.alias("p")).where(F.col("p.changed"))
    return per_attr.groupBy("batch_id", F.col("p.attribute").alias("attribute")).agg(
        F.count(F.lit(1)).alias("changed_users")
    )


def user_cohorts(history: History) -> DataFrame:
    """Per user id, the first batch whose snapshot holds it, as ``cohort``."""
    return history.user_first_batch().select("user_id", history.label(F.col("first_idx")).alias("cohort"))


# ---- products --------------------------------------------------------------


def new_product_versions(history: History) -> DataFrame:
    """Per batch: snapshot rows whose version was never stored (``new`` product or ``changed``)."""
    app = history.product_appearances()
    return app.where(F.col("sk_first_idx") == F.col("idx")).select(
        "batch_id", "product_id", "product_sk",
        F.when(F.col("first_idx") == F.col("idx"), F.lit("new")).otherwise(F.lit("changed")).alias("change"),
    )


def expired_product_versions(history: History) -> DataFrame:
    """Per batch: current versions that stop being current because the snapshot holds
    their product with other content."""
    app = history.product_appearances()
    return app.where(F.col("prev_sk").isNotNull() & (F.col("prev_sk") != F.col("product_sk"))).select(
        "batch_id", "product_id", F.col("prev_sk").alias("product_sk")
    )


def reactivated_product_versions(history: History) -> DataFrame:
    """Per batch: stored, non-current versions that become current again (a revert)."""
    app = history.product_appearances()
    reverted = (
        F.col("prev_sk").isNotNull()
        & (F.col("prev_sk") != F.col("product_sk"))
        & (F.col("sk_first_idx") < F.col("idx"))
    )
    return app.where(reverted).select("batch_id", "product_id", "product_sk")


def absent_products(history: History) -> DataFrame:
    """Per batch after the first: stored products missing from its snapshot, with how
    many versions they hold and which one stays current."""
    app = history.product_appearances()
    gaps = app.where(F.col("next_idx") > F.col("idx") + 1).select(
        "product_id",
        F.col("versions_upto").cast("long").alias("versions"),
        F.col("product_sk").alias("current_sk"),
        F.explode(F.sequence(F.col("idx") + 1, F.col("next_idx") - 1)).alias("gap_idx"),
    )
    return gaps.select(history.label(F.col("gap_idx")).alias("batch_id"), "product_id", "versions", "current_sk")


def product_change_log(spark: SparkSession, history: History) -> DataFrame:
    """Per batch: new, changed, reverted, unchanged and absent products, and the
    dimension's size after the batch."""
    app = history.product_appearances()
    stored = F.col("prev_sk").isNotNull()
    differs = stored & (F.col("prev_sk") != F.col("product_sk"))
    per_batch = app.groupBy("idx").agg(
        F.count(F.when(~stored, 1)).alias("new_products"),
        F.count(F.when(differs & (F.col("sk_first_idx") == F.col("idx")), 1)).alias("changed_products"),
        F.count(F.when(differs & (F.col("sk_first_idx") < F.col("idx")), 1)).alias("reverted_products"),
        F.count(F.when(stored & (F.col("prev_sk") == F.col("product_sk")), 1)).alias("unchanged_products"),
        F.count(F.when(stored, 1)).alias("present_stored"),
        F.count(F.when(F.col("sk_first_idx") == F.col("idx"), 1)).alias("new_versions"),
    )
    products_upto = _running_counts(
        spark, history, app.where(~stored).groupBy("idx").agg(F.count(F.lit(1)).alias("first_seen")), "first_seen"
    )
    versions_upto = _running_counts(spark, history, per_batch.select("idx", "new_versions"), "new_versions")
    cols = ["new_products", "changed_products", "reverted_products", "unchanged_products", "present_stored"]
    joined = (
        _batches(spark, history)
        .join(per_batch, "idx", "left")
        .join(products_upto, "idx", "left")
        .join(versions_upto, "idx", "left")
        .fillna(0, cols)
    )
    stored_before = F.col("first_seen_upto") - F.col("new_products")
    return joined.select(
        "batch_id",
        *[F.col(c).cast("long") for c in cols[:4]],
        (stored_before - F.col("present_stored")).cast("long").alias("absent_products"),
        F.col("new_versions_upto").cast("long").alias("versions_after"),
    )


def product_price_history(history: History) -> DataFrame:
    """Each run of batches during which a version is current: ``valid_from`` is the
    batch that made it current, ``valid_to`` the batch that ended it (NULL if still
    current). Absence from a snapshot does not end a run."""
    app = history.product_appearances()
    starts = app.where(F.col("prev_sk").isNull() | (F.col("prev_sk") != F.col("product_sk")))
    w = Window.partitionBy("product_id").orderBy("idx")
    return starts.select(
        "product_sk",
        F.col("batch_id").alias("valid_from"),
        F.lead("batch_id").over(w).alias("valid_to"),
        "product_id",
        "price",
    )


def product_version_counts(history: History) -> DataFrame:
    """Per product: versions, periods as current, first and last batch holding it, and
    the batches in between that missed it."""
    app = history.product_appearances()
    start = F.col("prev_sk").isNull() | (F.col("prev_sk") != F.col("product_sk"))
    per = app.groupBy("product_id").agg(
        F.count(F.when(F.col("sk_first_idx") == F.col("idx"), 1)).alias("versions"),
        F.count(F.when(start, 1)).alias("current_runs"),
        F.min("idx").alias("_first"),
        F.max("idx").alias("_last"),
        F.count(F.lit(1)).alias("_seen"),
    )
    return per.select(
        "product_id",
        F.col("versions").cast("long"),
        F.col("current_runs").cast("long"),
        history.label(F.col("_first")).alias("first_batch"),
        history.label(F.col("_last")).alias("last_batch"),
        (F.col("_last") - F.col("_first") + 1 - F.col("_seen")).cast("long").alias("missing_batches"),
    )


def price_change_summary(spark: SparkSession, history: History) -> DataFrame:
    """Per batch after the first: products priced in both this and the previous
    snapshot, how many were repriced, and the mean and largest relative change."""
    app = history.product_appearances()
    compared = app.where(
        (F.col("prev_idx") == F.col("idx") - 1)
        & F.col("price_value").isNotNull()
        & F.col("prev_price_value").isNotNull()
    )
    repriced = F.col("price_value") != F.col("prev_price_value")
    change = F.when(repriced & (F.col("prev_price_value") > 0), (F.col("price_value") - F.col("prev_price_value")) / F.col("prev_price_value"))
    per_batch = compared.groupBy("idx").agg(
        F.count(F.lit(1)).alias("compared"),
        F.count(F.when(repriced, 1)).alias("repriced"),
        F.avg(change).alias("avg_change"),
        F.max(F.abs(change)).alias("max_abs_change"),
    )
    joined = _batches(spark, history, skip_first=True).join(per_batch, "idx", "left").fillna(0, ["compared", "repriced"])
    return joined.select(
        "batch_id",
        F.col("compared").cast("long"),
        F.col("repriced").cast("long"),
        F.col("avg_change").cast("double"),
        F.col("max_abs_change").cast("double"),
    )
