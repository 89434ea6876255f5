"""Exact deduplication against a persistent index of text digests.

The index is a table with one row per distinct text seen so far, bucketed and sorted by
digest. New documents are first reduced to their distinct digests. A sort-merge
anti-join finds those the index lacks, reading the index without a shuffle, and they are
appended to it.

The index knows which delivery brought a text. A delivery that is repeated under its name,
for example after its job failed, ignores its own texts and so gives the same result again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.tables import stored
from starload.session import new_work_dir

SPACES = r"[\x20\x09-\x0D]+"


def text_digest(text: str | Column) -> Column:
    """SHA-256 of a text with each run of white space made one space; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " "), 256)


class DigestIndex:
    """Digests of the texts seen so far, with the smallest doc_id that brought each first.

    ``path`` names the index's folder; without one, a fresh index starts under the
    session's checkpoint folder. The folder outlives the session, and a later session
    that names it carries on with the same index (and must give the same ``buckets``).

    Used in a ``with`` statement, it takes its table out of the session's catalog at the
    end. The folder stays."""

    def __init__(self, spark: SparkSession, path: str | None = None, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.path = path or new_work_dir(spark, "digest-index")
        self.table = f"digest_index_{uuid.uuid4().hex[:12]}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest STRING, keep_id BIGINT, delivery STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{self.path}'"
        )

    def __enter__(self) -> DigestIndex:
        return self

    def __exit__(self, *_) -> None:
        self.spark.sql(f"DROP TABLE {self.table}")  # the table is external, so its files stay

    def rows(self, without: str | None = None) -> DataFrame:
        """The index, except for what the delivery ``without`` brought."""
        rows = self.spark.table(self.table)
        return rows if without is None else rows.where(~F.col("delivery").eqNullSafe(without))

    def append(self, digests: DataFrame, delivery: str | None = None) -> None:
        """Add digests that the index lacks; the anti-join reads its buckets as they lie."""
        new = digests.select("digest", "keep_id").join(self.rows().select("digest").hint("merge"), "digest", "left_anti")
        # The new rows are stored first: a table can't be read and written at once.
        new = stored(new, "new-digests").repartition(self.buckets, "digest")
        new = new.select("digest", "keep_id", F.lit(delivery).cast("string").alias("delivery"))
        new.write.bucketBy(self.buckets, "digest").sortBy("digest").format("parquet").option("path", self.path).mode("append").saveAsTable(self.table)


def mark_copies(docs: DataFrame, index: DigestIndex, delivery: str | None = None) -> DataFrame:
    """Every document with its group of equal texts, after adding the new texts to the index.

    Returns doc_id, keep_id (the document that stays for this text), group_size (rows of
    ``docs`` with the text), kept and text_sha256. A text that the index knew keeps its
    earlier document, so no row of ``docs`` stays for it. Of several rows that repeat a
    doc_id and its text, one is kept. A null doc_id counts as larger than any other.
    Name the ``delivery`` to be able to repeat it.
    """
    # Rows that repeat a doc_id and its text travel as one with their number.
    rows = stored(
        docs.select("doc_id", text_digest("text").alias("digest")).groupBy("digest", "doc_id").agg(F.count("*").alias("copies")),
        "digests",
    )
    groups = stored(
        rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.sum("copies").alias("group_size"))
        .join(index.rows(without=delivery).select("digest", F.col("keep_id").alias("known_id")).withColumn("known", F.lit(True)).hint("merge"), "digest", "left"),
        "digest-groups",
    ).withColumn("known", F.coalesce("known", F.lit(False)))
    index.append(groups.select("digest", F.col("first_id").alias("keep_id")), delivery)
    # Both sides are plain scans, so a text with very many copies is split between tasks.
    marked = rows.join(groups, "digest").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    keep_id = F.when(F.col("known"), F.col("known_id")).otherwise(F.col("first_id"))
    return marked.select(
        "doc_id",
        keep_id.alias("keep_id"),
        "group_size",
        (~F.col("known") & F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("copy") == 1)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, index: DigestIndex, delivery: str | None = None) -> DataFrame:
    """One whole row, that of the smallest doc_id, for each text that the index lacked; adds
    those texts to the index. Columns are those of ``docs``. Name the ``delivery`` to be able
    to repeat it.

    Rows of one text meet in a single aggregate that combines on the way, so a text with
    very many copies sends one row per task."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    first = docs.groupBy(text_digest("text").alias("digest")).agg(
        F.min_by(F.struct(*columns), F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.xxhash64(*columns))).alias("row")
    )
    new = stored(first.join(index.rows(without=delivery).select("digest").hint("merge"), "digest", "left_anti"), "new-texts")
    index.append(new.select("digest", F.col("row.doc_id").alias("keep_id")), delivery)
    return new.select("row.*")
