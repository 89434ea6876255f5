"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is cut into phrases, each the longest match that still occurs in a language's
labelled text. Text of the same language needs few, long phrases. A suffix automaton of
each language's text gives the longest matches in one pass over the letters.

More labelled text has longer matches to offer, but it also takes more bits to say where a
match lies. So each phrase costs the logarithm of the labelled text's length, and the
language that describes a text in the fewest bits wins.

Texts are parsed word by word, each with a space before and after. So phrases measure how
words are built and not which words follow each other, and each worker parses a word only
once.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
_LETTERS = re.compile(r"[^\W\d_]+")


def letter_words(text: str) -> list[str]:
    """The lower-cased text's runs of letters. The pattern also takes signs such as one half."""
    runs = _LETTERS.findall(text.lower())
    if all(map(str.isalpha, runs)):
        return runs
    return "".join(c if c.isalpha() else " " for c in " ".join(runs)).split()


class SuffixAutomaton:
    """Recognises every substring of a text. States are dicts of transitions."""

    def __init__(self, text: str):
        self.next: list[dict[str, int]] = [{}]
        link, length, last = [-1], [0], 0
        for char in text:
            new = len(self.next)
            self.next.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and char not in self.next[at]:
                self.next[at][char] = new
                at = link[at]
            if at >= 0:
                target = self.next[at][char]
                if length[target] == length[at] + 1:
                    link[new] = target
                else:
                    copy = len(self.next)
                    self.next.append(dict(self.next[target]))
                    length.append(length[at] + 1)
                    link.append(link[target])
                    while at >= 0 and self.next[at].get(char) == target:
                        self.next[at][char] = copy
                        at = link[at]
                    link[target] = link[new] = copy
            last = new

    def phrases(self, text: str) -> int:
        """Number of phrases that cover the text, each the longest match from where the last
        one ended. A character that never occurs is a phrase of its own."""
        count, state = 0, None
        for char in text:
            following = None if state is None else self.next[state].get(char)
            if following is None:
                count += 1
                following = self.next[0].get(char)
            state = following
        return count


class Parser:
    """Phrases per language of texts, given a labelled text per language."""

    def __init__(self, samples: tuple[tuple[str, str], ...], remembered: int = 300_000):
        self.languages = [lang for lang, _ in samples]
        self.automata = [SuffixAutomaton(text) for _, text in samples]
        self.bits = [math.log2(len(text) + 2) for _, text in samples]  # of one phrase
        self.words: dict[str, tuple[int, ...]] = {}
        self.remembered = remembered

    def word(self, word: str) -> tuple[int, ...]:
        if (known := self.words.get(word)) is None:
            if len(self.words) >= self.remembered:
                self.words.clear()
            known = self.words[word] = tuple(a.phrases(f" {word} ") for a in self.automata)
        return known

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language that needs fewest bits, the first by name of equals, and by how
        much the next one needs more, from 0 (as few) to 1."""
        words = Counter(letter_words(text)) if text else None
        if not words or not self.languages:
            return UNKNOWN, 0.0
        totals = [0] * len(self.languages)
        for word, times in words.items():
            for i, n in enumerate(self.word(word)):
                totals[i] += n * times
        totals = [n * bits for n, bits in zip(totals, self.bits, strict=True)]
        best = min(range(len(totals)), key=totals.__getitem__)
        others = [n for i, n in enumerate(totals) if i != best]
        return self.languages[best], 1.0 if not others else 1 - totals[best] / min(others)


@lru_cache(maxsize=2)
def _parser(samples: tuple[tuple[str, str], ...]) -> Parser:
    """One parser for each worker process and set of samples."""
    return Parser(samples)


def labelled_samples(labelled: DataFrame, documents: int = 100, words: int = 10_000) -> tuple[tuple[str, str], ...]:
    """A text of known language for each label, the labels in order.

    It holds each word of about ``documents`` documents per language once. They are chosen by
    a hash and read whole. Of more than ``words`` words, those in most documents are taken, so
    that one very long document can't fill the automaton by itself."""
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "doc_id", "text")
    share = F.lit(0.0)
    for lang, n in rows.groupBy("lang").count().collect():
        share = F.when(F.col("lang") == lang, min(1.0, documents / n)).otherwise(share)
    chosen = rows.where(F.xxhash64("doc_id", "text") / 2.0**64 + 0.5 <= share)
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    counts = chosen.select("lang", F.explode(found).alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))
    # A window holds the words of one language's chosen documents.
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    texts: dict[str, list[str]] = {}
    for lang, word in sorted(counts.withColumn("place", place).where(F.col("place") <= words).select("lang", "word").collect()):
        texts.setdefault(lang, []).append(word)
    return tuple((lang, f" {' '.join(texts[lang])} ") for lang in sorted(texts))


def identify_languages(docs: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """doc_id, lang_pred and score of every document; a text without letters, or a null one,
    is "und" with score 0. Rows that repeat a document are each answered."""

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _parser(samples)
        for batch in batches:
            found = [parser.predict(text.as_py()) for text in batch.column(1)]
            columns = [batch.column(0).cast(pa.int64()), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")
