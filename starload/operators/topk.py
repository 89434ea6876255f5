"""Top-k and ranking helpers that stay balanced when one group is very large."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sub-groups a group is split into before its local top-k is taken.
DEFAULT_SALT = 16


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_name: str, salt_of: Column | None = None,
    salt_buckets: int = DEFAULT_SALT,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (a total order), numbered
    1..k in ``rank_name``.

    Each group is first split into ``salt_buckets`` sub-groups by ``salt_of`` and only
    each sub-group's own top ``k`` survive; the final ranking then sees at most
    ``k * salt_buckets`` rows per group. The global top ``k`` of a group are always
    among its sub-groups' top ``k``, so the result is exact."""
    salt = F.pmod(F.hash(salt_of if salt_of is not None else F.monotonically_increasing_id()), F.lit(salt_buckets))
    local_w = Window.partitionBy(*group, "_salt").orderBy(*order)
    local = df.withColumn("_salt", salt).withColumn("_local", F.row_number().over(local_w)).where(F.col("_local") <= k)
    final_w = Window.partitionBy(*group).orderBy(*order)
    ranked = local.withColumn(rank_name, F.row_number().over(final_w).cast("int")).where(F.col(rank_name) <= k)
    return ranked.drop("_salt", "_local")


def top_k(df: DataFrame, order: list[Column], k: int, rank_name: str) -> DataFrame:
    """The first ``k`` rows under ``order``, numbered 1..k.

    The limit runs as a distributed take-ordered (each partition keeps its own top
    ``k``), so only ``k`` rows reach the final numbering."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
