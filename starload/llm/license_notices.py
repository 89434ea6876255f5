"""Search for short license notices that may be misspelt or slightly reworded.

A notice with ``e`` permitted edits is cut into ``e + 1`` pieces. Wherever it occurs with at
most ``e`` edits, one piece is intact (the pigeonhole principle), so an Aho-Corasick search
for all pieces finds every place worth a look. There the regex library matches the whole
notice with bounded errors, which confirms the edits and gives the span.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from starload.llm.words import word_runs

# Labels and the words of their notices, lower-cased and without punctuation.
NOTICES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
    ("mit", "mit licence"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "licensed under the gnu general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license"),
    ("mpl", "mozilla public license"),
    ("bsd", "bsd 2 clause license"),
    ("bsd", "bsd 3 clause license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose"),
    ("unlicense", "free and unencumbered software released into the public domain"),
    ("cc0", "cc0 1 0 universal"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by", "creative commons attribution 4 0 international"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0 international"),
]
LETTERS_PER_EDIT = 12  # a notice may have one edit for so many characters

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOUND = "array<struct<label: string, notice: string, first_word: bigint, start: bigint, length: bigint, edits: int, similarity: double>>"
_FOUND = pa.list_(pa.struct([
    ("label", pa.string()), ("notice", pa.string()), ("first_word", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
    ("edits", pa.int32()), ("similarity", pa.float64()),
]))


class Place(NamedTuple):
    start: int
    end: int
    edits: int
    notice: int


class NoticeSearch:
    def __init__(self, notices: list[tuple[str, str]], letters_per_edit: int = LETTERS_PER_EDIT):
        self.notices = notices
        self.edits = [len(words) // letters_per_edit for _, words in notices]
        self.patterns = [
            regex.compile(rf"(?b)(?<= )(?:{regex.escape(words, literal_spaces=True)}){{e<={edits}}}(?= )")
            for (_, words), edits in zip(notices, self.edits, strict=True)
        ]
        pieces = defaultdict(list)
        for i, ((_, words), edits) in enumerate(zip(notices, self.edits, strict=True)):
            cuts = [len(words) * j // (edits + 1) for j in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[words[start:end]].append((i, start))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()

    def places(self, words: str) -> list[Place]:
        """Where notices stand in a text's words, which are parted and surrounded by single
        spaces. All exact places are given; of overlapping inexact ones only the closest
        match, and none that overlaps an exact one."""
        found = set()
        for last, (length, notices) in self.pieces.iter(words):
            for notice, offset in notices:
                start, edits = last + 1 - length - offset, self.edits[notice]
                low = max(0, start - edits - 1)
                match = self.patterns[notice].search(words[low : start + len(self.notices[notice][1]) + edits + 1])
                if match:
                    found.add(Place(low + match.start(), low + match.end(), sum(match.fuzzy_counts), notice))
        return _closest(sorted(found))


def _closest(places: list[Place]) -> list[Place]:
    """All exact places, and the inexact ones that overlap neither those nor a closer one."""
    kept: list[Place] = []
    at = 0
    while at < len(places):
        end, stop = places[at].end, at + 1
        while stop < len(places) and places[stop].start < end:  # a stretch of places that overlap
            end, stop = max(end, places[stop].end), stop + 1
        chosen: list[Place] = []
        for p in sorted(places[at:stop], key=lambda p: (p.edits / (p.end - p.start), p.start - p.end, p)):
            if not p.edits or not any(p.start < c.end and c.start < p.end for c in chosen):
                chosen.append(p)
        kept += sorted(chosen)
        at = stop
    return kept


def _spans(text: str, wanted: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Start and length in the text of runs of words, given by their first and last word
    with rising first words."""
    edges = dict.fromkeys(w for run in wanted for w in run)
    last = max(edges, default=-1)
    for i, match in enumerate(_WORD.finditer(text)):
        if i in edges:
            edges[i] = match.span()
        if i == last:
            break
    for first, final in wanted:
        yield edges[first][0], edges[final][1] - edges[first][0]


def _scan(notices: list[tuple[str, str]], letters_per_edit: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = NoticeSearch(notices, letters_per_edit)
        for batch in batches:
            sizes, results = [], []
            for value in batch.column(1):
                text = value.as_py() or b""
                runs = [(len(words), b" ".join(words)) for words in word_runs(text)]
                sizes.append(sum(n for n, _ in runs))
                words = f" {b' '.join(run for n, run in runs if n).decode(errors='replace')} "
                places = search.places(words)
                wanted, at, word = [], 0, -1
                for p in places:
                    word += words.count(" ", at, p.start)
                    at = p.start
                    wanted.append((word, word + words.count(" ", p.start, p.end)))
                spans = _spans(text.decode(errors="replace"), wanted) if places else ()
                results.append([
                    {"label": notices[p.notice][0], "notice": notices[p.notice][1], "first_word": first, "start": start, "length": length,
                     "edits": p.edits, "similarity": 1 - p.edits / len(notices[p.notice][1])}
                    for p, (first, _), (start, length) in zip(places, wanted, spans, strict=True)
                ])
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(results, _FOUND)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "notices"])

    return scan


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, letters_per_edit: int = LETTERS_PER_EDIT) -> DataFrame:
    """One row per document: doc_id, n_words and the license ``notices`` in its whole text.

    Each notice has its label and wording, the number of its first word, its start and length
    in characters of the text (from 0), its edits and its similarity, 1 if exact. Words are
    runs of ASCII letters, digits and other than ASCII characters; case and what lies between
    words don't matter. Null and empty texts have no notices, and repeated rows give a row each.
    """
    texts = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "CAST(text AS binary) AS text")
    return texts.mapInArrow(_scan(notices, letters_per_edit), f"doc_id long, n_words long, notices {FOUND}")
