"""Finds credentials in texts and removes them.

Long runs of letters and digits are candidates, and so is whatever is assigned to a
credential's name, stands as the password in a URL or follows an authorization header, at any length. Most are harmless: identifiers, paths, numbers, words,
code. A random forest tells them apart by length, changes between kinds of characters, how
much of the candidate common words cover, and what stands next to it.

The forest learns from labelled findings. Without labels from people, ``rule_labels``
gives them to those findings that a rule decides with confidence, and the forest judges
the rest. All steps are column expressions and Spark's own models.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.tables import stored

CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"
# Formats that issuers document for their keys and tokens.
ISSUED = r"^(?:AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}$|^[sr]k_(?:live|test)_[A-Za-z0-9]{16,}$|^xox[abprs]-|^AIza[A-Za-z0-9_-]{35}$|^eyJ[A-Za-z0-9_-]+$"
MIXED = r"[0-9]|^[A-Z]+$|[a-z][A-Z]+[a-z]"  # what a bare candidate has, unlike words
# A credential's name and an assignment right before the value.
ASSIGNMENT = r"(?i:password|passwd|pwd|secret|token|credential|api[_-]?key|access[_-]?key|private[_-]?key)[\"'`*]{0,2}\s*[:=]+>?(?:\*\*)?\s*"
NAME_PARTS = ["passw", "pwd", "secret", "token", "credential", "key"]  # each of these names has one
ASSIGNED = ASSIGNMENT + r"[\"'`]?$"
# The whole quoted value, or else all up to white space or the next entry of a list, without
# the punctuation that ends a clause.
QUOTED = "|".join(rf"{q}(?!{q})[^{q}\\\n]*+(?:\\.[^{q}\\\n]*+)*+(?={q})" for q in "\"'`")
ASSIGNED_VALUE = rf"{ASSIGNMENT}(?:{QUOTED}|[\"'`]?[^\s\"'`](?:(?:(?!,[\"'])\S)*[^\s\"'`,;.)\]}}>])?)"
# The password in a URL, as in scheme://name:password@host, and what a header authorizes with.
URL_NAME = r"://[^\s:/@\"'<>]*:"
HEADER = r"(?i:authorization[\"']?\s*[:=]\s*[\"']?(?:[a-z]+\s+)?|\bbearer\s+)"
GIVEN_VALUE = rf"{URL_NAME}[^\s/@\"'<>]+(?=@)|{HEADER}(?=[A-Za-z._~+/=-]*[0-9])[A-Za-z0-9._~+/=-]*[A-Za-z0-9_~+/=-]"
# What code assigns besides literals, and words too short for the common ones.
CODE = r"^[A-Za-z_][A-Za-z0-9_.]*[(\[]|^(?i:none|null|true|false|undefined|string|text|bytes|number|bool|boolean|object)$|^[A-Za-z]{1,3}$"
NAMED = r"(?i)password|passwd|pwd|secret|token|credential|key|auth|bearer"
FEATURES = ["length", "digits", "capitals", "changes", "variety", "covered", "slashes", "named", "assigned", "quoted", "code", "in_path", "in_address"]
AROUND = 64  # characters looked at before a candidate
BLOCK = 256  # matches gathered before they are set aside
MATCH = "struct<value:string,start:int,before:string,after:string>"


def common_words(docs: DataFrame, words: int = 1500) -> list[str]:
    """The most frequent words of four letters to twelve, counted over all documents."""
    found = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(?<!\p{L})[a-z]{4,12}(?!\p{L})"), F.lit(0))).alias("word"))
    counts = found.groupBy("word").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "word").limit(words)
    return sorted(r["word"] for r in counts.collect())


def _occurrences(text: Column, pattern: str, lead: str = "") -> Column:
    """An array with a struct for every match of ``pattern``: value, start (from 1), and the
    text before (up to AROUND characters) and after it (up to two). What ``lead`` matches at
    the beginning of a match belongs to the text before the value.

    The matches and the gaps between them are walked once, in order. Full blocks of results
    are set aside, so that appending stays cheap in texts with very many matches."""
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    rest = lambda values: F.slice(values, F.lit(2), F.greatest(F.size(values) - 1, F.lit(0)))
    pieces = F.arrays_zip(gaps.alias("gap"), found.alias("value"), rest(gaps).alias("next_gap"), rest(found).alias("next_value"))
    last = lambda value: F.substring(value, -AROUND, AROUND)
    start = F.struct(
        F.lit(0).alias("at"), F.lit("").alias("seen"),
        F.array().cast(f"array<{MATCH}>").alias("open"), F.array().cast(f"array<array<{MATCH}>>").alias("full"),
    )

    def step(state: Column, piece: Column) -> Column:
        value = F.regexp_replace(piece["value"], f"^{lead}", "") if lead else piece["value"]
        skipped = F.length(piece["value"]) - F.length(value)
        at = state["at"] + F.length(piece["gap"]) + skipped
        before = last(F.concat(state["seen"], piece["gap"], F.substring(piece["value"], F.lit(1), skipped)))
        after = F.substring(F.concat(piece["next_gap"], F.coalesce(piece["next_value"], F.lit(""))), 1, 2)
        match = F.array(F.struct(value.alias("value"), (at + 1).alias("start"), before.alias("before"), after.alias("after")))
        block = F.size(state["open"]) >= BLOCK
        return F.struct(
            (at + F.length(value)).alias("at"), last(F.concat(before, value)).alias("seen"),
            F.when(block, match).otherwise(F.concat(state["open"], match)).alias("open"),
            F.when(block, F.concat(state["full"], F.array(state["open"]))).otherwise(state["full"]).alias("full"),
        )

    matched = F.filter(pieces, lambda piece: piece["value"].isNotNull())  # the last gap has no match after it
    return F.aggregate(matched, start, step, lambda state: F.flatten(F.concat(state["full"], F.array(state["open"]))))


def candidates(docs: DataFrame, dictionary: list[str]) -> DataFrame:
    """One row for each occurrence of a candidate in a document: doc_id, value, start (from
    1), and the columns named in FEATURES. A null text has none. An assigned value may hold
    a shorter candidate, which has its own row."""
    bare = F.filter(_occurrences(F.col("text"), CANDIDATE), lambda x: x["value"].rlike(MIXED))
    listed = lambda value: value.rlike(r"^[A-Za-z0-9+/_-]{16,}$") & value.rlike(MIXED)  # is in ``bare`` too
    lead = rf"(?:{ASSIGNMENT}[\"'`]?|{URL_NAME}|{HEADER})"
    assigned = _occurrences(F.col("text"), f"{ASSIGNED_VALUE}|{GIVEN_VALUE}", lead)
    assigned = F.filter(assigned, lambda x: x["value"].rlike(r"[\p{L}\p{N}]") & ~listed(x["value"]))
    # Most texts have no such name, and a plain search tells so sooner than the pattern.
    low = F.lower("text")
    may_assign = reduce(or_, (F.contains(low, F.lit(part)) for part in [*NAME_PARTS, "authorization", "bearer"]))
    may_assign |= F.contains("text", F.lit("://")) & F.contains("text", F.lit("@"))
    assigned = F.when(may_assign, assigned).otherwise(F.array().cast(f"array<{MATCH}>"))
    rows = docs.select("doc_id", F.explode(F.concat(bare, assigned)).alias("x")).select("doc_id", "x.*")
    value, size = F.col("value"), F.length("value").cast("double")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    flag = lambda condition: condition.cast("double")
    in_url = F.col("before").rlike(f"{URL_NAME}$") & F.col("after").startswith("@")
    given = in_url | F.col("before").rlike(f"{HEADER}$")
    words = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "(?!)"
    return rows.select(
        "doc_id", "value", "start",
        size.alias("length"),
        share("[0-9]").alias("digits"),
        share("[A-Z]").alias("capitals"),
        share(r"(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]").alias("changes"),
        (F.size(F.array_distinct(F.split("value", ""))) / size).alias("variety"),
        (1 - F.length(F.regexp_replace(F.lower(value), words, "")) / size).alias("covered"),
        share("/").alias("slashes"),
        flag(F.col("before").rlike(NAMED)).alias("named"),
        flag(F.col("before").rlike(ASSIGNED) | given).alias("assigned"),
        flag(F.col("before").rlike("[\"'`]$") | in_url).alias("quoted"),  # a URL marks both ends, too
        flag(~F.col("before").rlike("[\"'`]$") & value.rlike(CODE)).alias("code"),
        flag(F.col("before").rlike(r"(?:[/\\.]|://\S*)$") & ~in_url).alias("in_path"),
        flag((F.col("before").rlike(r"@\S*$") | F.col("after").rlike(r"^@|^\.[a-z]")) & ~in_url).alias("in_address"),
    )


def rule_labels(found: DataFrame) -> Column:
    """1 for an issuer's format or a mixed value assigned to a credential's name. 0 for
    numbers, hyphenated identifiers, words, code, paths and addresses. Null where neither
    holds. A quoted string without spaces, assigned to such a name, may be a number or hold
    common words and still be a password."""
    value = F.col("value")
    literal = (F.col("assigned") == 1) & (F.col("quoted") == 1) & ~value.rlike(r"\s")
    mixed = (F.col("digits") > 0) & (F.col("digits") < 1) & ((F.col("covered") < 0.5) | literal) & (F.col("code") == 0)
    harmless = (
        (value.rlike(r"^[0-9_-]+$") & ~literal) | value.rlike(r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$")
        | (F.col("covered") >= F.when(literal, 1.0).otherwise(0.5))
        | (F.col("code") == 1) | (F.col("in_path") == 1) | (F.col("in_address") == 1)
    )
    return F.when(value.rlike(ISSUED) | ((F.col("assigned") == 1) & mixed), 1).when(harmless, 0)


def score_findings(found: DataFrame, label: Column, sample: int = 20_000, trees: int = 20, seed: int = 7) -> DataFrame:
    """The candidates with ``secret_score``, from 0 to 1, by a forest that learns from those
    with a label (0 or 1), about ``sample`` of them at most, chosen by a hash. If all labels
    are equal, that label is every candidate's score; without any, the score is 0."""
    labelled = found.withColumn("label", label.cast("double")).where("label IS NOT NULL")
    counts = dict(labelled.groupBy("label").count().collect())
    if len(counts) < 2:
        return found.withColumn("secret_score", F.lit(max(counts, default=0.0)))
    place = F.pmod(F.xxhash64("doc_id", "value", "start", F.lit(seed)), F.lit(1_000_000))
    # Both classes get half of the sample, so that the rare one counts.
    share = F.when(F.col("label") == 1, min(1.0, sample / 2 / counts[1.0])).otherwise(min(1.0, sample / 2 / counts[0.0]))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    chosen = stored(labelled.where(place < share * 1_000_000).select("label", *FEATURES), "labelled-findings")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=seed).fit(assembler.transform(chosen))
    scored = forest.transform(assembler.transform(found))
    return scored.select(*found.columns, vector_to_array("probability")[1].alias("secret_score"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id, value, start, features and secret_score of every occurrence of a candidate in the
    documents. Rows that repeat a document have findings each."""
    found = stored(candidates(docs, common_words(docs)), "candidates")
    return score_findings(found, rule_labels(found))


def redact_secrets(docs: DataFrame, findings: DataFrame, threshold: float = 0.5, mark: str = "[secret]") -> DataFrame:
    """The documents with each value replaced by ``mark`` wherever it occurs, if one of its
    occurrences scores ``threshold`` or more. Values of fewer than 16 characters are left
    where they are part of a longer word or number. Rows that share a doc_id lose the
    findings of each of them. Other columns stay, and so do null texts."""
    secrets = findings.where(F.col("secret_score") >= threshold).groupBy(F.col("doc_id").alias("_of"))
    # The longest first, as one value may be part of another.
    longest = lambda a, b: F.when(F.length(a) > F.length(b), -1).when(F.length(a) < F.length(b), 1).otherwise(0)
    secrets = secrets.agg(F.array_sort(F.collect_set("value"), longest).alias("_secrets"))
    literal = lambda value: F.concat(F.lit(r"\Q"), F.replace(value, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    alone = lambda value: F.concat(F.lit(r"(?<![\p{L}\p{N}])"), literal(value), F.lit(r"(?![\p{L}\p{N}])"))
    either = F.array_join(F.transform("_secrets", lambda v: F.when(F.length(v) < 16, alone(v)).otherwise(literal(v))), "|")
    clean = F.regexp_replace("text", either, F.lit(mark.replace("\\", r"\\").replace("$", r"\$")))
    joined = docs.join(secrets, F.col("doc_id").eqNullSafe(F.col("_of")), "left")
    return joined.withColumn("text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(clean)).select(*docs.columns)
