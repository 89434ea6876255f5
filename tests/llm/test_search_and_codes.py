"""Ranked search, license notices and vector codes against brute-force versions, through the
jobs and on small tables built here. All texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm import cover_tree, jobs, license_notices, ranked_search, vector_codes

WORDS = "river stone market garden letter window silver morning quiet answer bridge forest winter candle harbor paper é 中文 7".split()
ODD = [None, "", " ", "?!", "a", "River,STONE river", "stone\x00stone", "ß 中文 🙂 é", "x" * 5000, "the cat " * 40000]


def terms(text):
    return [re.sub("[A-Z]", lambda m: m.group().lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def ranked(docs, items, k=10):
    """Every document scored for every item."""
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    sizes = [sum(c.values()) for _, c in held]
    n_docs, length = sum(n > 0 for n in sizes), sum(sizes)
    df = Counter(w for _, c in held for w in c)
    rows = []
    for item_id, text in items:
        scores = []
        for (doc_id, counts), n in zip(held, sizes, strict=True):
            m = 100 - 75 + (75 * n * n_docs) // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * ((10**9 * counts[w]) // (1000 * counts[w] + 8 * m))
                for w in terms(text) if counts[w]
            )
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


def tables(spark, path, texts, items):
    docs = [(None if i == 3 else i // 2 if i < 8 else i, t, "q") for i, t in enumerate(texts)]  # repeated and missing ids
    spark.createDataFrame(docs, "doc_id long, text string, query string").repartition(5).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return [d[:2] for d in docs]


@pytest.mark.parametrize("block, postings", [(1000, 4_000_000), (3, 50)])
def test_search_finds_what_scoring_everything_finds(spark, scratch, block, postings, monkeypatch):
    monkeypatch.setattr(ranked_search, "DEPTH", 2)
    rng = random.Random(block)
    texts = ODD + [" ".join(rng.choices(WORDS, [1 / i for i in range(1, len(WORDS) + 1)], k=rng.randint(1, 60))) for _ in range(300)]
    texts += texts[-40:]  # ties
    items = [(i, " ".join(rng.choices(WORDS, k=rng.randint(1, 12)))) for i in range(6)] + [(6, None), (7, "absent words"), (1, "stone"), (None, "river")]
    docs = tables(spark, scratch, texts, items)
    found = ranked_search.rank_documents(spark.read.parquet(f"{scratch}/documents.parquet"), spark.createDataFrame(items, "item_id long, text string"), 10, block)
    assert sorted(map(tuple, found.collect()), key=str) == ranked(docs, items)
    assert sorted(map(tuple, jobs.benchmark_matches(spark, scratch).collect()), key=str) == ranked(docs, items)


@pytest.mark.parametrize("seed", range(30))
def test_bounds_leave_out_no_document(seed, monkeypatch):
    monkeypatch.setattr(ranked_search, "DEPTH", 1)
    rng = np.random.default_rng(seed)
    scores = rng.integers(0, 5, (6, 80)) * (rng.random((6, 80)) < 0.6)
    scores[:, 7] = 4  # one document that every list begins with
    t, d = np.nonzero(scores)
    lists = ranked_search.ImpactLists(t, d, scores[t, d], 6, 80)
    weights = {0: 3, 2: 1, 3: 0, 5: 2}
    exact = sum(w * scores[i] for i, w in weights.items())
    for k in (1, 3, 90):
        found, total = lists.best(weights, k)
        bar = max(1, sorted(exact)[-min(k, 80)])
        assert sorted(found) == list(np.flatnonzero(exact >= bar)) and (exact[found] == total).all()


def test_notices_are_found_at_every_place(spark, scratch):
    base = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    rng = random.Random(4)
    pool = ["MIT license", "mit License,", "(Apache)\nLicense", "general public license", "licence", "permit license", "General PUBLIC", "license", *WORDS]
    texts = ODD + [" ".join(rng.choices(pool, k=rng.randint(1, 80))) for _ in range(200)] + ["mit license " * 3000]
    tables(spark, scratch, texts, [])
    rows = jobs.document_licenses(spark, scratch).collect()
    expected = []
    for text in texts:
        words = terms(text)
        places = [(i, label) for phrase, label in base.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in places]
        expected.append((len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))))
    assert Counter((r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows) == Counter(expected)
    assert all(set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in rows)


def test_notices_with_errors_give_their_spans(spark):
    rng = random.Random(5)
    cases, texts = [], []
    for label, notice in license_notices.NOTICES:
        for edits in range(len(notice) // license_notices.LETTERS_PER_EDIT + 1):
            for _ in range(4):
                letters = list(notice)
                for at in rng.sample(range(1, len(notice) - 1), edits):
                    letters[at] = rng.choice(["", "q", letters[at] + "q"])
                changed = "".join(letters)
                if "  " not in changed:
                    cases.append((label, changed, edits))
                    texts.append(f"Stone é, {changed.upper()}! river")
    found = license_notices.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in found:
        label, changed, edits = cases[r.doc_id]
        places = [(x.label, texts[r.doc_id][x.start : x.start + x.length].lower()) for x in r.notices if x.edits <= edits]
        assert any(changed in text or text in changed for _, text in places), (changed, r.notices)
    plain = ["omit the license fees", "a public library", "the general public", "apache helicopter license", "summit license office"]
    clean = license_notices.find_notices(spark.createDataFrame(list(enumerate(plain)), "doc_id long, text string"))
    assert clean.where(F.size("notices") > 0).count() == 0


def codes(rows, parts=16, entries=64, rounds=2):
    """Every part compared with every entry, in Python integers."""
    kept = [(v, [math.floor(256 * float(np.float32(x))) for x in e], label) for v, e, label in rows
            if e is not None and all(x is not None and math.isfinite(x) for x in e)]
    kept.sort(key=lambda r: r[0])
    size = len(kept[0][1]) // parts
    cut = [[v[p * size : (p + 1) * size] for _, v, _ in kept] for p in range(parts)]
    books = [[list(v) for v in column[:entries]] for column in cut]

    def near(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, e, strict=True)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for column, book in zip(cut, books, strict=True):
            groups = defaultdict(list)
            for x in column:
                groups[near(x, book)[1]].append(x)
            for i, members in groups.items():
                book[i] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    best = [[near(x, book) for x in column] for column, book in zip(cut, books, strict=True)]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    out = [(v, "".join(f"{b[i][1]:02x}" for b in best), sum(b[i][0] for b in best), label) for i, (v, _, label) in enumerate(kept)]
    by_label = Counter()
    for *_, error, label in out:
        by_label[label] += error
    return sorted((v, code, error, by_label[label], digest) for v, code, error, label in out)


def test_codes_equal_those_of_comparing_everything(spark, scratch, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK", 64)
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 0.5, (9, 32))
    rows = [(i * 3, [float(x) for x in centres[i % 9] + rng.normal(0, 0.02 * (i % 4), 32)], None if i % 5 == 0 else i % 3) for i in range(500)]
    rows += [(5000 + i, rows[7][1], 1) for i in range(200)]
    rows += [(1, None, 1), (2, [None] + [0.5] * 31, 1), (4, [float("nan")] * 32, 1), (5, [float("-inf")] * 32, None), (7000, [3000.0] * 32, 2)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3).write.parquet(f"{scratch}/embeddings.parquet")
    assert sorted(map(tuple, jobs.compressed_vectors(spark, scratch).collect())) == codes(rows)


def test_whole_subtrees_join_and_trees_keep_their_rules():
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.integers(-9, 9, (400, 3)) + c for c in ([0, 0, 0], [900, 0, 0], [0, 900, 9])])
    nodes, order = cover_tree.build(points)
    held = points[order]
    for node in nodes:
        first, end, below, beyond, reach = node[: cover_tree.CENTRE]
        centre = node[cover_tree.CENTRE : cover_tree.CENTRE + 3]
        assert (held[first:end].sum(axis=0) == node[-3:]).all() and (held[first] == centre).all()
        assert (((held[first:end] - centre) ** 2).sum(axis=1) <= reach**2).all()
        children = nodes[below:beyond, cover_tree.CENTRE : cover_tree.CENTRE + 3]
        gaps = cover_tree.squared_distances(children, children) + np.eye(len(children)) * reach**2
        assert not len(children) or (4 * gaps > reach**2 - 4).all() and (children[0] == centre).all()
    entries = np.array([[0, 0, 0], [900, 0, 0], [0, 900, 0], [0, 0, 0]])
    whole, shared, others, own = cover_tree.nearest(nodes, held, entries)
    found = np.empty(len(points), int)
    found[cover_tree.ranges(nodes[whole, 0], nodes[whole, 1])] = np.repeat(shared, nodes[whole, 1] - nodes[whole, 0])
    found[others] = own
    assert (found == cover_tree.squared_distances(held, entries).argmin(axis=1)).all() and len(others) <= 400


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    vectors = spark.createDataFrame([(1, None), (2, [])], "vec_id long, embedding array<float>")
    codes_, books = vector_codes.compress_vectors(vectors)
    results = [ranked_search.rank_documents(docs, items), ranked_search.rank_documents(items.withColumnRenamed("item_id", "doc_id"), items.where("false")),
               license_notices.find_notices(docs), codes_]
    assert [r.count() for r in results] == [0] * 4 and books.size == 0
