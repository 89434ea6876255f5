"""Landing-folder listings.

A listing has one row per file: ``path`` (relative to the landing root),
``modified_at`` and ``size_bytes``. A path counts toward a drop when it is
``<prefix>/<label>/<feed>/<name>`` or ``<prefix>/<label>/<feed>.csv`` with a valid ``yyyy-MM-dd`` label, a feed of
users, products or orders, and a name that does not start with an underscore or a
dot (markers such as ``_SUCCESS`` and checksum files). Everything else (READMEs,
``tmp`` folders, impossible dates) is ignored.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.sources.feeds import FEED_NAMES

DEFAULT_PREFIX = "raw/sales"


def counted_files(listing: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Listing rows that count, with ``batch_id``, ``feed`` and ``name``."""
    pattern = "^" + re.escape(prefix.strip("/")) + r"/(\d{4}-\d{2}-\d{2})/(" + "|".join(FEED_NAMES) + r")(?:/([^/]+)|\.csv)$"
    path = F.col("path")
    label = F.regexp_extract(path, pattern, 1)
    parsed = listing.select(
        "*",
        label.alias("batch_id"),
        F.regexp_extract(path, pattern, 2).alias("feed"),
        F.regexp_extract(path, pattern, 3).alias("name"),
    )
    valid_label = F.try_to_date(F.col("batch_id"), "yyyy-MM-dd").isNotNull()
    return parsed.where(
        (F.col("batch_id") != "") & valid_label & ~F.col("name").startswith("_") & ~F.col("name").startswith(".")
    )


def feed_path(prefix: str, label: F.Column, feed: str) -> F.Column:
    """``<prefix>/<label>/<feed>/`` for a label column."""
    return F.concat(F.lit(prefix.strip("/") + "/"), label, F.lit(f"/{feed}/"))


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """List the files under a landing root as a listing (paths relative to ``root``).

    Only file metadata is read (``binaryFile`` with the content column pruned)."""
    base = root.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("ignoreMissingFiles", "true")
        .load(base)
        .select("path", "modificationTime", "length")
    )
    relative = F.regexp_replace(F.col("path"), r"^.*?" + re.escape(base.split("://")[-1]) + "/", "")
    return files.select(
        relative.alias("path"), F.col("modificationTime").alias("modified_at"), F.col("length").alias("size_bytes")
    )
