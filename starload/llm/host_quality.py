"""Quality rules whose failures count against the host that serves a document.

Each document's own measures come from column expressions over its whole text. A host's
failure rate is shrunk towards the rate of all hosts by a beta prior fitted to them, so
that a host with three documents isn't judged like one with a million.

The host's rate decides borderline documents: one with many symbols or repeated lines stays
if its host is good, and goes otherwise. All documents of a host with a very high rate go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.tables import stored

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8  # words in a window whose repetition counts


def _chained(hashes: str, distance: int) -> Column:
    """Hash each entry with the one ``distance`` further on; the last ``distance`` entries
    have none and go."""
    ahead = F.slice(hashes, F.lit(distance + 1), F.greatest(F.size(hashes) - distance, F.lit(0)))
    return F.zip_with(F.slice(hashes, F.lit(1), F.size(ahead)), ahead, lambda a, b: F.xxhash64(a, b))


def _next(array: Column | str) -> Column:
    return F.slice(array, F.lit(2), F.greatest(F.size(array) - 1, F.lit(0)))


def _but_last(array: Column | str) -> Column:
    return F.slice(array, F.lit(1), F.greatest(F.size(array) - 1, F.lit(0)))


def document_measures(docs: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, host, n_words, word_chars, n_symbols, n_lines, n_dup_lines,
    n_repeat_words and base_failed of each document.

    Words are runs without ASCII white space; a null text has none. n_lines counts
    lines with a word, and n_dup_lines those of them that equal an earlier line. n_repeat_words counts words within any
    window of eight words that occurs twice or more in the text.

    Each step is a column of its own, so that no lambda evaluates an outer array again
    for every entry."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.col(host).alias("host"), text.alias("text"))
    rows = rows.select("*", F.array_remove(F.split("text", SPACES), "").alias("words"))
    rows = rows.select(
        "doc_id", "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("w1"),
    )
    kept = ["doc_id", "host", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    rows = rows.withColumn("n_lines", F.size("lines").cast("long")).withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
    for width in (1, 2, 4):
        rows = rows.select(*kept, _chained(f"w{width}", width).alias(f"w{2 * width}"))
    # Most texts repeat no window; only the others are sorted. Sorting (hash, position)
    # pairs brings equal windows together.
    pairs = F.sort_array(F.transform("w8", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.select(*kept, F.when(F.size(F.array_distinct("w8")) < F.size("w8"), pairs).alias("sorted"))
    rows = rows.select("*", F.zip_with(_but_last("sorted"), _next("sorted"), lambda a, b: a["h"] == b["h"]).alias("same"))
    repeated = F.zip_with(F.array_append("same", F.lit(False)), F.array_prepend("same", F.lit(False)), lambda a, b: a | b)
    at = F.zip_with("sorted", repeated, lambda x, r: F.when(r, x["i"]))
    rows = rows.select(*kept, F.sort_array(F.array_compact(at)).alias("at"))
    # Each repeated window adds the words up to the next one's start, eight at most.
    steps = F.zip_with(_but_last("at"), _next("at"), lambda a, b: F.least(b - a, F.lit(WINDOW)))
    covered = F.aggregate(steps, F.lit(WINDOW), lambda total, step: total + step)
    rows = rows.select(*kept, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return rows.withColumn("base_failed", failed)


def borderline(max_symbols: float = 0.1, max_dup_lines: float = 0.3) -> Column:
    """Whether symbols exceed ``max_symbols`` of the word characters or repeated lines exceed
    ``max_dup_lines`` of the lines."""
    return (F.col("n_symbols") > max_symbols * F.col("word_chars")) | (F.col("n_dup_lines") > max_dup_lines * F.col("n_lines"))


def host_verdicts(measures: DataFrame) -> DataFrame:
    """host, documents, failures and host_failure_rate for each host.

    A document counts as a failure when its base rules fail or it is borderline. The
    rate is the posterior mean under a beta prior. The prior's mean is the failure rate of all
    documents. Its variance is that of the hosts' rates, each weighted by its documents,
    without the part that chance adds to the rates of small hosts."""
    hosts = stored(
        measures.where(F.col("host").isNotNull()).groupBy("host")
        .agg(F.count("*").alias("documents"), F.count_if(F.col("base_failed") | borderline()).alias("failures")),
        "hosts",
    )
    n, rate = F.sum("documents"), F.col("failures") / F.col("documents")
    row = hosts.agg(
        F.try_divide(F.sum("failures"), n).alias("mean"),
        F.try_divide(F.sum(F.col("documents") * rate * rate), n).alias("square"),
        F.try_divide(F.count("*"), n).alias("noise"),
    ).first()
    mean, square, noise = (value or 0.0 for value in row)
    chance = mean * (1 - mean)  # the variance of one document's verdict
    variance = max((square - mean * mean - noise * chance) / max(1 - noise, 1e-9), 1e-9)
    strength = min(max(chance / variance - 1, 1.0), 1e6)
    shrunk = (F.col("failures") + mean * strength) / (F.col("documents") + strength)
    return hosts.select("*", shrunk.alias("host_failure_rate"))


def judge_documents(docs: DataFrame, host: str = "source", max_rate: float = 0.5, good_rate: float = 0.1) -> DataFrame:
    """The measures of every document with ``kept``: false when its base rules fail, or when
    its host's shrunk failure rate exceeds ``max_rate`` (``good_rate`` if the document is
    borderline). Documents without a host are judged by their base rules alone. Rows that
    repeat a document are judged and counted one by one."""
    measures = stored(document_measures(docs, host), "measures")
    judged = measures.join(host_verdicts(measures).select("host", "host_failure_rate"), "host", "left")
    judged = judged.withColumn("borderline", borderline())
    allowed = F.when(F.col("borderline"), good_rate).otherwise(max_rate)
    return judged.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("host_failure_rate") <= allowed, F.lit(True)))
