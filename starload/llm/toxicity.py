"""Toxicity scores from gradient-boosted trees over dense features of a text.

Features are rates per word or character: words of a learned lexicon, such words near a
second-person pronoun, capitals, punctuation and obfuscated words. The lexicon holds
beginnings of words, which also match inflected forms, and whole words of two or three
letters. Scores are calibrated on labelled
documents that the trees haven't seen, with isotonic regression.

Training uses a bounded sample of labelled documents, and scoring is column expressions
and Spark's own models.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.tables import stored

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = "you|your|yours|du|dich|dir|dein|deine|ihr|euch|tu|te|toi|ton|ta|tes|vous|votre|vos|tú|ti|tus|usted|ustedes|vosotros"
STEM = (4, 5, 6)  # letters at the start of a word that make a lexicon entry
MARK = "\ue000"  # a private character, put before words of the lexicon
FEATURES = ["lexicon_words", "lexicon_rate", "near_second_person", "capitals", "punctuation", "obfuscated"]


def learn_lexicon(labelled: DataFrame, entries: int = 400, min_odds: float = 4.0, min_evidence: float = 18.0) -> list[str]:
    """Beginnings of words that mark toxic documents, from columns text and toxic (0 or 1).
    Entries shorter than four letters are whole words.

    An entry is ``min_odds`` times as common among toxic documents, and the log-likelihood
    ratio of that difference is ``min_evidence`` or more, which keeps chance finds among
    rare words out. At most ``entries`` are kept, those with the most evidence. Harmless
    texts may use an entry now and then; how densely they do is for the trees to judge."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{2,}"), F.lit(0)))
    rows = labelled.select("toxic", F.explode(words).alias("word"), F.xxhash64("doc_id", "text").alias("of"))
    stems = F.array_distinct(F.array(*(F.substring("word", 1, n) for n in STEM)))
    rows = rows.select("toxic", "of", F.explode(stems).alias("stem")).distinct()
    counts = rows.groupBy("stem").agg(F.count_if(F.col("toxic") == 1).alias("yes"), F.count_if(F.col("toxic") == 0).alias("no"))
    size = labelled.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    yes, no, toxic = F.col("yes"), F.col("no"), size[0] / max(size[0] + size[1], 1)
    odds = (yes / max(size[0], 1)) / ((no + 0.5) / max(size[1], 1))
    part = lambda n, expected: F.when(n > 0, n * F.log(n / ((yes + no) * expected))).otherwise(0.0)
    evidence = 2 * (part(yes, max(toxic, 1e-9)) + part(no, max(1 - toxic, 1e-9)))
    found = counts.where((odds >= min_odds) & (evidence >= min_evidence)).orderBy(F.desc(evidence), "stem").limit(entries)
    stems = {r["stem"] for r in found.collect()}
    # A longer beginning adds nothing to a shorter one in the list.
    return sorted(s for s in stems if not any(s[:n] in stems for n in STEM if n < len(s)))


def features(text: Column, lexicon: list[str]) -> list[Column]:
    """The columns named in FEATURES, for a text that isn't null."""
    low = F.lower(text)
    count = lambda value, pattern: F.regexp_count(value, F.lit(pattern)).cast("double")
    words = F.greatest(count(text, r"\p{L}+"), F.lit(1.0))
    chars = F.greatest(F.length(text), F.lit(1)).cast("double")
    either = "|".join(s if len(s) >= min(STEM) else rf"{s}(?!\p{{L}})" for s in lexicon)
    entry = rf"(?<!\p{{L}})(?:{either})" if lexicon else r"(?!)"
    marked = F.regexp_replace(F.translate(low, MARK, " "), entry, f"{MARK}$0")
    hits = count(marked, MARK)
    # Up to four words may stand between the two, whichever comes first.
    pronoun, between = rf"(?:{SECOND_PERSON})(?!\p{{L}})", r"(?:\P{L}+\p{L}+){0,4}?\P{L}+"
    near = count(marked, rf"(?<!\p{{L}}){pronoun}(?={between}(?<={MARK}))|{MARK}\p{{L}}+(?={between}{pronoun})")
    return [
        hits.alias("lexicon_words"),
        (hits / words).alias("lexicon_rate"),
        (near / words).alias("near_second_person"),
        (count(text, r"\p{Lu}") / chars).alias("capitals"),
        (count(text, r"[!?*#$%&@]") / chars).alias("punctuation"),
        (count(text, r"\p{L}[*@$#0-9]+\p{L}") / words).alias("obfuscated"),
    ]


@dataclass
class ToxicityModel:
    """A lexicon, the trees over its features, and the steps of the calibration: margins in
    order and the share of toxic documents at each. Without trees, every score is ``rate``."""

    lexicon: list[str]
    trees: GBTClassificationModel | None
    margins: list[float]
    shares: list[float]
    rate: float

    def score(self, docs: DataFrame, keep: list[str]) -> DataFrame:
        """The columns ``keep`` and ``toxicity_score``, from 0 to 1. A null text counts as
        empty."""
        if self.trees is None:
            return docs.select(*keep, F.lit(self.rate).alias("toxicity_score"))
        row = F.struct(*(F.col(f"`{c}`") for c in keep)).alias("row")
        rows = docs.select(row, F.coalesce("text", F.lit("")).alias("text")).select("row", *features(F.col("text"), self.lexicon))
        scored = self.trees.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
        margin = vector_to_array("rawPrediction")[1]
        return scored.select("row.*", self._calibrated(margin).alias("toxicity_score"))

    def _calibrated(self, margin: Column) -> Column:
        """Between two steps, the share on the line that joins them."""
        steps = list(zip(self.margins, self.shares, strict=True))
        out = F.lit(steps[-1][1])
        for (low, at_low), (high, at_high) in reversed(list(zip(steps, steps[1:], strict=False))):
            line = at_low + (margin - low) * ((at_high - at_low) / (high - low) if high > low else 0.0)
            out = F.when(margin < high, line).otherwise(out)
        return F.when(margin <= steps[0][0], steps[0][1]).otherwise(out)


def train(labelled: DataFrame, documents: int = 12_000, trees: int = 12, seed: int = 7) -> ToxicityModel:
    """A model from labelled documents (doc_id, text, toxic), of which about ``documents`` at
    most are used, chosen by a hash. A quarter of these calibrates. Rows without a label or
    text are passed over. If one class is missing, all scores are the rate of toxic ones."""
    rows = labelled.where("toxic IN (0, 1) AND text IS NOT NULL").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    place = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000))
    share = min(1.0, documents / max(rows.count(), 1))
    rows = stored(rows.withColumn("place", place).where(F.col("place") < share * 1_000_000), "labelled")
    fits, calibrates = rows.where("place % 4 != 0"), rows.where("place % 4 = 0")
    n, toxic = fits.agg(F.count("*"), F.sum("toxic")).first()
    if not n or toxic in (0, n) or calibrates.isEmpty():
        return ToxicityModel([], None, [], [], toxic / n if n else 0.0)
    lexicon = learn_lexicon(fits)
    columns = stored(rows.select("toxic", "place", *features(F.col("text"), lexicon)), "toxicity-features")
    columns = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(columns)
    model = GBTClassifier(labelCol="toxic", maxIter=trees, maxDepth=3, stepSize=0.3, seed=seed).fit(columns.where("place % 4 != 0"))
    margins = model.transform(columns.where("place % 4 = 0")).select(
        F.col("toxic").cast("double").alias("label"), vector_to_array("rawPrediction")[1].alias("margin")
    )
    steps = IsotonicRegression(featuresCol="margin", labelCol="label").fit(margins)
    return ToxicityModel(lexicon, model, steps.boundaries.toArray().tolist(), steps.predictions.toArray().tolist(), toxic / n)
