"""Prepares a corpus for training: drops toxic documents, exact copies and near copies,
removes credentials and packs what is left into sequences.

Each stage takes the session, the documents its predecessor kept and the folder with the
other tables. All but the last return the columns of the documents. ``run`` writes each
stage's result under the session's checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import exact_dedup, ngram_join, packing, secrets
from starload.llm.jobs import TOXIC, byte_vocabulary, toxicity_model
from starload.llm.tables import documents, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold. All stay if the labels don't suffice
    to train a model, as every document would then have the same score."""
    model = toxicity_model(spark, docs, sf_dir)
    if model.trees is None:
        return docs
    scored = model.score(docs, docs.columns)
    return scored.where(F.col("toxicity_score") < TOXIC).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id for each text."""
    with exact_dedup.DigestIndex(spark) as index:
        return exact_dedup.drop_copies(docs, index)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates. Rows that share
    a doc_id stay together if one of them stays, and rows without a doc_id all stay."""
    groups = ngram_join.near_duplicates(docs)
    dropped = groups.groupBy("doc_id").agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("copy")).where("copy")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    return secrets.redact_secrets(docs, secrets.find_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences, with their token ids."""
    return packing.pack_documents(docs, byte_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
