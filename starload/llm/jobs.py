"""Ready-made corpus jobs. Each takes a session and a folder that holds the Parquet table
``documents`` (and ``labels`` where a job learns from it), and returns one row per
document or per piece of one. Tokenizer files are read from the folder that the
environment variable TOKENIZER_DIR names."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm import (
    byte_bpe, exact_dedup, host_quality, language_id, license_notices, ngram_join, packing, piece_encoding, ranked_search, secrets,
    sharding, token_store, toxicity, vector_codes,
)
from starload.llm.tables import documents, fold, stored
from starload.session import new_work_dir


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_vocabulary() -> str:
    return byte_bpe.read_vocabulary(tokenizer_file("byte_bpe_50k.json"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 16 shards by doc_id, and where a 17th shard would put them."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law")
    )
    return sharding.assign_shards(rows, "doc_id", 16)


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of documents packed into sequences of 1024 ids."""
    pieces = packing.pack_documents(documents(spark, data_dir), byte_vocabulary())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, found with a fresh digest index."""
    with exact_dedup.DigestIndex(spark) as index:
        return exact_dedup.mark_copies(documents(spark, data_dir), index)


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of documents and the verdict on their sources."""
    judged = host_quality.judge_documents(documents(spark, data_dir), "source")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_failure_rate"
    )


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's sentencepiece ids and of the text decoded from them."""
    model = piece_encoding.read_model(tokenizer_file("piece_bpe_32k.model"))
    encoded = piece_encoding.encode_documents(documents(spark, data_dir), model)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents' places and digests, read back from compressed files of their ids."""
    path = new_work_dir(spark, "token-ids")
    token_store.write_ids(documents(spark, data_dir), byte_vocabulary(), path)
    return token_store.read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word shingles."""
    return ngram_join.near_duplicates(documents(spark, data_dir)).select("doc_id", "n_shingles", "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, data_dir)
    samples = language_id.labelled_samples(docs.where(fold("doc_id", 5) != 0))
    found = language_id.identify_languages(docs, samples)
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """A model learned from the labels of two thirds of the documents."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic").where(fold("doc_id", 3) != 1)
    return toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"))


TOXIC = 0.7  # the score from which a document counts as toxic


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = documents(spark, data_dir)
    scored = toxicity_model(spark, docs, data_dir).score(docs, ["doc_id"])
    predicted = F.when(F.col("toxicity_score") >= TOXIC, 1).otherwise(0)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("toxicity_score").alias("score"), predicted.alias("predicted"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every credential-like string of the documents with the forest's verdict."""
    found = secrets.find_secrets(documents(spark, data_dir))
    return found.select(
        "doc_id", F.col("start").cast("long").alias("start"), F.col("length").cast("long").alias("length"),
        F.sha2("value", 256).alias("value_sha256"), F.col("secret_score").alias("score"), (F.col("secret_score") >= 0.5).alias("secret"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each text of the table ``benchmark`` best, for example to
    find where a test's passages come from."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return ranked_search.rank_documents(documents(spark, data_dir), items, 10)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that documents name. The three shortest phrases also count by themselves."""
    plain = F.filter("notices", lambda x: x["notice"].isin("mit license", "apache license", "general public license") & (x["edits"] == 0))

    def labels(notices) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda x: x["label"]))), ",")

    words = F.transform("plain", lambda x: x["first_word"])
    return license_notices.find_notices(documents(spark, data_dir)).withColumn("plain", plain).select(
        "doc_id", "n_words", F.size("plain").cast("long").alias("n_base"), F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"), labels("plain").alias("base_labels"), labels("notices").alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda x: x["similarity"])), F.lit(0.0)).alias("score"),
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen-byte codes of the table ``embeddings`` with their errors, also by label."""
    codes, codebooks = vector_codes.compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), keep=("label",))
    codes = stored(codes, "vector-codes")
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
