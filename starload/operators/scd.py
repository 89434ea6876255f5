"""Slowly changing dimension merges.

Type 1 (users): a snapshot row replaces the stored row whole, NULLs included;
stored members missing from the snapshot stay as they were.

Type 2 (products): one row per distinct version key. For a stored row whose natural
key is in the snapshot, ``is_current`` is 1 exactly when its version key equals the
snapshot's; other stored rows are untouched; snapshot versions never stored are added
as current. This one rule covers new, changed, unchanged, absent and reverted
members, and never loses a version.

Merges are name-based (``unionByName``) and end with an explicit column order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def retained_rows(dim: DataFrame, snapshot: DataFrame, key: str) -> DataFrame:
    """Stored rows whose natural key is missing from the snapshot."""
    return dim.join(snapshot.select(key), key, "left_anti")


def scd1_merge(dim: DataFrame | None, snapshot: DataFrame, key: str) -> DataFrame:
    """Type 1 merge: snapshot rows win whole; stored rows missing from it stay."""
    cols = snapshot.columns
    if dim is None:
        return snapshot
    return snapshot.unionByName(retained_rows(dim, snapshot, key).select(*cols))


def new_versions(snapshot: DataFrame, dim: DataFrame, version_key: str) -> DataFrame:
    """Snapshot rows whose version key was never stored: new or changed members."""
    return snapshot.join(dim.select(version_key), version_key, "left_anti")


def expired_versions(dim: DataFrame, snapshot: DataFrame, key: str, version_key: str) -> DataFrame:
    """Current stored rows that stop being current: the snapshot holds their member
    with another version key."""
    snap = snapshot.select(key, F.col(version_key).alias("_snap_version"))
    return (
        dim.where(F.col("is_current") == 1)
        .join(snap, key, "inner")
        .where(F.col(version_key) != F.col("_snap_version"))
        .drop("_snap_version")
    )


def reactivated_versions(dim: DataFrame, snapshot: DataFrame, key: str, version_key: str) -> DataFrame:
    """Stored rows that are not current but whose exact version the snapshot holds
    again: the member reverted to earlier content."""
    snap = snapshot.select(key, version_key)
    return dim.where(F.col("is_current") == 0).join(snap, [key, version_key], "left_semi")


def absent_members(dim: DataFrame, snapshot: DataFrame, key: str) -> DataFrame:
    """Stored rows of members missing from the snapshot; their flags stay as they are."""
    return dim.join(snapshot.select(key), key, "left_anti")


def scd2_merge(dim: DataFrame | None, snapshot: DataFrame, key: str, version_key: str) -> DataFrame:
    """Type 2 merge of a snapshot into a stored dimension with an ``is_current`` flag."""
    cols = snapshot.columns
    if dim is None:
        return snapshot.withColumn("is_current", F.lit(1).cast("int")).select(*cols)
    snap_keys = snapshot.select(key, F.col(version_key).alias("_snap_version"))
    flagged = dim.join(snap_keys, key, "left").withColumn(
        "is_current",
        F.when(F.col("_snap_version").isNull(), F.col("is_current"))
        .when(F.col(version_key) == F.col("_snap_version"), F.lit(1))
        .otherwise(F.lit(0))
        .cast("int"),
    )
    added = new_versions(snapshot, dim, version_key).withColumn("is_current", F.lit(1).cast("int"))
    return flagged.select(*cols).unionByName(added.select(*cols))
