"""Ranked lexical search without random access (Fagin's NRA).

Documents are tokenised once and keep only the terms that a block of queries asks for.
Each task then builds impact-sorted lists of its own documents, a bounded number at a
time, and reads the lists of a query in step from the top. A document's score lies between
what it has gathered and that plus the next unread impact of every list that hasn't shown
it yet. Reading goes on until the best documents, their order and their scores are certain.
The best of all tasks are ranked together, so the result is exact at any partitioning.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.tables import stored
from starload.llm.words import word_runs

DEPTH = 256  # postings read from each list before the bounds are first compared
POSTINGS = 4_000_000  # postings that a task holds at a time


def _count_terms(places: dict[bytes, int]):
    """Documents as their length in terms and the counts of the terms in ``places``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column(1):
                length, found = 0, Counter()
                for words in word_runs(text.as_py() or b""):
                    length += len(words)
                    found.update(map(places.get, words))
                found.pop(None, None)
                lengths.append(length)
                terms.append(list(found))
                counts.append(list(found.values()))
            columns = [batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "length", "terms", "counts"])

    return count


class ImpactLists:
    """Postings of some documents: for each term its documents by falling impact."""

    def __init__(self, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray, n_terms: int, n_documents: int):
        order = np.lexsort((-impacts, terms))
        self.documents, self.impacts = documents[order], impacts[order]
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.size = n_documents

    def best(self, weights: dict[int, int], k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Documents and exact scores of every document that is among the ``k`` best or ties
        with the last of them, and scores ``least`` or more. A score is the sum of a term's
        weight times its impact in the document."""
        lists = [(self.starts[t], self.starts[t + 1], w) for t, w in weights.items() if w > 0 and self.starts[t] < self.starts[t + 1]]
        lower = np.zeros(self.size, np.int64)
        seen = np.zeros((len(lists), self.size), bool)
        open_documents: np.ndarray | None = None  # those that may still be among the best
        done, depth = 0, DEPTH
        while True:
            unread = []
            for row, (start, end, weight) in zip(seen, lists, strict=True):
                part = slice(min(start + done, end), min(start + depth, end))
                lower[self.documents[part]] += weight * self.impacts[part]
                row[self.documents[part]] = True
                unread.append(weight * int(self.impacts[start + depth]) if start + depth < end else 0)
            known = lower if open_documents is None else lower[open_documents]
            bar = max(least, int(np.partition(known, -k)[-k]) if known.size >= k else 0)
            if open_documents is not None or sum(unread) < bar:  # no document unseen so far can enter
                candidates = np.flatnonzero(lower) if open_documents is None else open_documents
                missing = np.zeros(candidates.size, np.int64)
                for row, most in zip(seen, unread, strict=True):
                    if most:
                        missing += most * ~row[candidates]
                stay = lower[candidates] + missing >= bar
                open_documents = candidates[stay]
                if not missing[stay].any():
                    return open_documents, lower[open_documents]
            done, depth = depth, 2 * depth


def _search(queries: list[tuple[int, dict[int, int]]], n_terms: int, n_documents: int, total_length: int, k: int):
    """The ``k`` best documents of a task's partition for each query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, int]]] = {number: [] for number, _ in queries}

        def add(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            ids, lengths = table.column("doc_id").to_numpy(), table.column("length").to_numpy()
            terms, counts = (pa.concat_arrays(table.column(c).chunks) for c in ("terms", "counts"))
            documents = np.repeat(np.arange(ids.size), np.diff(terms.offsets.to_numpy()))
            terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy()
            damping = 25 + 75 * lengths * n_documents // total_length
            impacts = 1_000_000_000 * counts // (1000 * counts + 8 * damping[documents])
            lists = ImpactLists(terms, documents, impacts, n_terms, ids.size)
            for number, weights in queries:
                before = best[number]
                found, scores = lists.best(weights, k, before[-1][0] if len(before) == k else 1)
                ranked = sorted(before + list(zip(scores.tolist(), ids[found].tolist(), strict=True)), key=lambda x: (-x[0], x[1]))
                best[number] = ranked[:k]

        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= POSTINGS:
                add(held)
                held, size = [], 0
        if held:
            add(held)
        rows = [(number, doc_id, score) for number, found in best.items() for score, doc_id in found]
        columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
        yield pa.RecordBatch.from_arrays(columns, names=["query", "doc_id", "score"])

    return search


def _rank_block(docs: DataFrame, block: list[tuple[int, bytes]], k: int) -> DataFrame | None:
    asked = [(number, Counter(w for words in word_runs(text or b"") for w in words)) for number, text in block]
    places = {word: i for i, word in enumerate(dict.fromkeys(w for _, words in asked for w in words))}
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    counted = stored(
        texts.mapInArrow(_count_terms(places), "doc_id long, length long, terms array<int>, counts array<long>"), "term-counts"
    )
    n_documents, total_length = counted.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    if not n_documents:
        return None
    # One row per distinct term of the block's queries.
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    rarity = {term: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for term, n in holding.items()}
    queries = [(number, {places[w]: n * rarity.get(places[w], 0) for w, n in words.items()}) for number, words in asked]
    search = _search(queries, len(places), n_documents, total_length, k)
    return counted.where("doc_id IS NOT NULL").mapInArrow(search, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, block: int = 1000) -> DataFrame:
    """The ``k`` best documents for each row of ``queries`` (``item_id``, ``text``): item_id,
    rank from 1, doc_id and score.

    A term counts by its rarity and, with falling gain, by its occurrences in proportion to
    the document's length (BM25 with k1 = 0.8 and b = 0.75, in integers). Only documents
    with a score above 0 are ranked, equal scores by doc_id. Null and empty texts match
    nothing. A document without doc_id counts in the statistics but can't be ranked. Rows
    that repeat a doc_id or an item_id each count by themselves. Queries are answered
    ``block`` at a time, each block with one pass over the documents.
    """
    spark = docs.sparkSession
    items = queries.select("item_id", F.col("text").cast("binary").alias("text"))
    results = []
    for rows in batched(items.toLocalIterator(), block):
        found = _rank_block(docs, [(i, r.text) for i, r in enumerate(rows)], k)
        if found is None:
            break
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"query long, item_id {items.schema[0].dataType.simpleString()}")
        best = found.withColumn("rank", rank).where(F.col("rank") <= k)
        results.append(best.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return items.where("false").selectExpr("item_id", "0 AS rank", "0L AS doc_id", "0L AS score")
    return reduce(DataFrame.unionByName, results)
