"""Load marks: which batch each loader finished last.

The mark log is append-only; a loader's mark is the greatest label it ever
committed, so a rerun of an older batch is recorded without moving the mark back.
Labels compare as dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _label_order(c: str) -> F.Column:
    return F.try_to_date(F.col(c), "yyyy-MM-dd")


def label_key(c: str = "loaded_until") -> F.Column:
    """Sort key of a label: its date, then its text; NULL for a NULL label."""
    return F.when(F.col(c).isNotNull(), F.struct(_label_order(c).alias("d"), F.col(c).alias("label")))


def current_marks(log: DataFrame) -> DataFrame:
    """One row per loader name: the greatest non-NULL label it committed, or NULL."""
    return log.groupBy("etl_name").agg(F.max(label_key()).getField("label").alias("loaded_until"))


def mark_status(log: DataFrame) -> DataFrame:
    """Per loader: its mark, how many commits it made, how many of them went back
    below a label it had committed earlier, and its last commit time."""
    micros = F.unix_micros(F.col("committed_at"))
    earlier = (
        Window.partitionBy("etl_name").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    )
    key = label_key()
    with_prior = log.select("*", key.alias("_key"), F.max(key).over(earlier).alias("_prior"))
    backward = F.col("_key").isNotNull() & F.col("_prior").isNotNull() & (F.col("_key") < F.col("_prior"))
    return with_prior.groupBy("etl_name").agg(
        F.max("_key").getField("label").alias("loaded_until"),
        F.count(F.lit(1)).alias("commits"),
        F.count(F.when(backward, F.lit(1))).alias("backward_commits"),
        F.max("committed_at").alias("last_commit"),
    )
