"""Each operator against a brute-force version, an exact round trip or held-out labels, on
small tables built here. All texts, names and credentials are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starload.llm import (
    byte_bpe, exact_dedup, host_quality, language_id, ngram_join, packing, piece_encoding, secrets, sharding, token_store,
    toxicity,
)
from starload.llm.components import connected_components
from starload.session import new_work_dir

WORDS = "river stone market garden letter window silver morning quiet answer bridge forest winter candle harbor paper".split()
ODD = [None, "", " ", "\n\t ", "a", "one  two", "  lead and trail  ", "line\nline\n\nline", "▁ under", "ß 中文 🙂 é", "x" * 5000, "<|endoftext|> </s>", "the cat " * 900]
DOCS = "doc_id long, text string, source string, digest string, shard string"  # the last two clash with inner names


def table(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, source, "d", "e") for i, t in enumerate(texts)], DOCS).repartition(3)


def prose(rng, words=60):
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def jump(key, shards):
    last, at = -1, 0
    while at < shards:
        last, key = at, (key * 2862933555777941757 + 1) % 2**64
        at = int((last + 1) * (float(1 << 31) / float((key >> 33) + 1)))
    return last


@pytest.mark.parametrize("shards", [1, 2, 16, 1000])
def test_jump_matches_the_published_loop(spark, shards):
    keys = [0, 1, -1, 2**63 - 1, -(2**63), *range(50, 250)]
    rows = spark.createDataFrame([(k,) for k in keys], "k long").select("k", sharding.jump(F.col("k"), shards)["shard"].alias("s"))
    assert {r.k: r.s for r in rows.collect()} == {k: jump(k % 2**64, shards) for k in keys}


def test_shards_grow_only_into_the_new_one_and_slots_have_no_gaps(spark):
    rows = [(i,) for i in range(500)] + [(None,), (None,), (7,), (7,)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long"), "doc_id", 16).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    assert all(r.grown_shard in (r.shard, 16) for r in got) and any(r.grown_shard == 16 for r in got)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_copies_keep_the_smallest_id_also_against_earlier_texts(spark):
    index = exact_dedup.DigestIndex(spark, buckets=4)
    texts = ["a  b", "a b", "c", None, "", "c", *ODD]
    docs = table(spark, texts).unionByName(table(spark, ["a  b"]))  # doc_id 0 comes twice
    got = exact_dedup.mark_copies(docs, index).collect()
    groups = defaultdict(list)
    for i, text in [*enumerate(texts), (0, "a  b")]:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    expected = Counter((i, min(ids), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert sorted(r.doc_id for r in got if r.kept) == sorted(min(ids) for ids in groups.values())
    later = exact_dedup.drop_copies(table(spark, ["new", "c", "new"]), index)
    assert [(r.doc_id, r.text) for r in later.collect()] == [(0, "new")] and later.columns == docs.columns


def test_a_repeated_delivery_keeps_the_same_documents(spark):
    path = new_work_dir(spark, "test-index")
    with exact_dedup.DigestIndex(spark, path, buckets=4) as index:
        exact_dedup.drop_copies(table(spark, ["old"]), index, "monday")
    for _ in range(2):  # the second session repeats the delivery of the first
        with exact_dedup.DigestIndex(spark, path, buckets=4) as index:
            kept = exact_dedup.drop_copies(table(spark, ["old", "new", None, "new"]), index, "tuesday")
            marked = exact_dedup.mark_copies(table(spark, ["old", "new", None, "new"]), index, "tuesday")
            assert index.rows().count() == 3
        assert sorted(r.doc_id for r in kept.collect()) == [1, 2]
        assert sorted(r.doc_id for r in marked.collect() if r.kept) == [1, 2]
    with exact_dedup.DigestIndex(spark, path, buckets=4) as index:
        assert exact_dedup.drop_copies(table(spark, ["new", "newer"]), index, "wednesday").first().text == "newer"


def test_packed_pieces_hold_every_id_once(spark, vocabulary, library_ids):
    rng = random.Random(1)
    texts = [*ODD, *(prose(rng, rng.randint(1, 90)) for _ in range(60))]
    rows = packing.pack_documents(table(spark, texts), vocabulary, length=64, windows=3).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        found[r.doc_id].append((r.start, np.frombuffer(bytes(r.ids), "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {i: [x for _, ids in sorted(parts) for x in ids] for i, parts in found.items()} == {i: library_ids(t) for i, t in enumerate(texts)}
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert sum(r.length for r in rows) > 0.9 * 64 * len(sequences)


def test_stored_ids_come_back_in_order(spark, vocabulary, library_ids):
    path = new_work_dir(spark, "test-ids")
    token_store.write_ids(table(spark, ODD), vocabulary, path, block_ids=500)
    rows = sorted(token_store.read_ids(spark, path).collect(), key=lambda r: r.doc_id)
    start = 0
    for r, text in zip(rows, ODD, strict=True):
        ids = library_ids(text)
        assert (r.start, r.n_tokens, zlib.crc32(bytes(r.ids))) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert token_store.read_document(spark, path, 12) == library_ids(ODD[12])


def test_compression_is_exact_and_shortens_repeats():
    rng = np.random.default_rng(1)
    for ids in (np.zeros(5000, "<u4"), rng.integers(0, 9, 20000).astype("<u4"), np.arange(40, dtype="<u4"), np.empty(0, "<u4")):
        packed = token_store.compress(ids)
        assert (token_store.decompress(*packed) == ids).all()
        assert (token_store.decompress(*packed, 7, 20) == ids[7:27]).all()
    assert token_store.compress(np.zeros(5000, "<u4"))[2].size < 1000


def test_pieces_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    model = piece_encoding.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library, own = SentencePieceProcessor(model_proto=model), piece_encoding.PieceModel(model, remembered=50)
    rng = random.Random(2)
    texts = [t or "" for t in ODD] + ["".join(rng.choice("abeht ing \n▁éß,.12中🙂") for _ in range(rng.randint(0, 50))) for _ in range(800)]
    for text in texts:
        ids = library.encode(text, add_eos=True)
        assert own.encode(text) == array("I", ids) and own.decode(ids) == library.decode(ids)
    rows = piece_encoding.encode_documents(table(spark, ODD), model).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: library.encode(t or "", add_eos=True) for i, t in enumerate(ODD)}


def test_host_rules_match_brute_force_and_drop_bad_hosts(spark):
    rng = random.Random(3)
    phrase = prose(rng, 12)
    good = [*ODD, *(prose(rng) + f"\n{phrase}\nx # {phrase}" for _ in range(30))]
    docs = table(spark, good, "good").unionByName(table(spark, ["short"] * 40 + [prose(rng) for _ in range(3)], "bad"))
    rows = host_quality.judge_documents(docs).collect()
    for r in (r for r in rows if r.host == "good"):
        text = good[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.kept == (not r.base_failed)
    assert not any(r.kept for r in rows if r.host == "bad")


def test_hosts_decide_borderline_documents(spark):
    rng = random.Random(13)
    fine, symbols, lines = (lambda: prose(rng)), (lambda: prose(rng, 40) + " ####" * 12), (lambda: "\n".join([prose(rng, 30), *["same line"] * 3]))
    good = [fine() for _ in range(200)] + [symbols(), lines()]
    poor = [fine() for _ in range(60)] + [symbols() for _ in range(20)] + [lines() for _ in range(20)]
    docs = table(spark, good, "good").unionByName(table(spark, poor, "poor")).unionByName(table(spark, [symbols()], None))
    rows = host_quality.judge_documents(docs).collect()
    assert not any(r.base_failed for r in rows)
    assert all(r.kept for r in rows if r.host != "poor")
    assert sorted(r.doc_id for r in rows if r.host == "poor" and r.kept) == list(range(60))


@pytest.mark.parametrize("few", [1, 0])
def test_near_duplicates_match_all_pairs(spark, few, monkeypatch):
    monkeypatch.setattr(ngram_join, "_FEW", few)  # 0 compares one member of each column at a time first
    rng = random.Random(4)
    texts = list(ODD)
    shared = prose(rng, 55)
    for _ in range(12):
        base = prose(rng, rng.randint(20, 120)).split()
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS) + str(rng.randint(0, 9))
            texts.append("  ".join(copy).title())
        texts.append(shared + " " + prose(rng, rng.randint(1, 20)))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = ngram_join.near_duplicates(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_sketches_drop_only_pairs_below_the_threshold(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 200, dtype=np.uint64)
    rows = []
    for changed in range(0, 101, 2):
        other = np.concatenate((base[changed:], rng.integers(0, 1 << 63, changed, dtype=np.uint64)))
        rows.append((changed, 200, ngram_join._sketch(base).tolist(), 200, ngram_join._sketch(other).tolist()))
    pairs = spark.createDataFrame(rows, "changed int, a_size long, a_sketch array<long>, b_size long, b_sketch array<long>")
    kept = {r.changed for r in pairs.where(ngram_join._alike("a_", "b_", 80)).collect()}
    assert kept >= {c for c in range(0, 101, 2) if 100 * (200 - c) >= 80 * (200 + c)}
    assert max(kept) < 40  # a similarity of two thirds


def test_columns_of_one_component_are_not_compared_again(spark):
    members = spark.createDataFrame([(7, 1, True), (7, 2, False), (8, 1, True), (8, 3, False)], "shingle long, set_id long, is_anchor boolean")
    parts = spark.createDataFrame([(1, 1), (2, 1)], "node long, component long")
    rows = ngram_join._mixed(members, parts).select("shingle", "set_id", "part", "main").collect()
    assert sorted(map(tuple, rows)) == [(8, 1, 1, 1), (8, 3, 3, 1)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 130)] + [(200, 200), (5, 3)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 130), 100), 200: 200}


def test_languages_of_unseen_words(spark):
    kinds = {"aa": "ka lo mi tu re".split(), "bb": "str eng oft ich unz".split()}
    rng = random.Random(5)
    text = lambda lang: " ".join("".join(rng.choices(kinds[lang], k=3)) for _ in range(40))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    samples = language_id.labelled_samples(spark.createDataFrame(rows[:40], "doc_id long, text string, lang string"))
    found = language_id.identify_languages(table(spark, [r[1] for r in rows[40:]] + [None, "", "12 !"]), samples).collect()
    assert [r.lang_pred for r in sorted(found, key=lambda r: r.doc_id)] == [r[2] for r in rows[40:]] + ["und"] * 3
    assert language_id.SuffixAutomaton("abcbc").phrases("bcbcxab") == 3


def test_more_labelled_text_gives_no_advantage(spark):
    """Both made-up languages share half of their syllables; one has thirty times the text."""
    kinds = {"aa": "ka lo mi tu re".split(), "bb": "ka lo ung est oft".split()}
    rng = random.Random(12)
    text = lambda lang, words: " ".join("".join(rng.choices(kinds[lang], k=3)) for _ in range(words))
    rows = [(i, text("aa", 60), "aa") for i in range(30)] + [(30, text("bb", 60), "bb")]
    samples = language_id.labelled_samples(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    parser = language_id.Parser(samples)
    found = [(lang, parser.predict(text(lang, 40))[0]) for lang in ["aa", "bb"] * 50]
    assert all(lang == predicted for lang, predicted in found)
    assert parser.predict("½ ² 12")[0] == "und" and parser.predict("kalomi½")[0] == "aa"
    end = spark.createDataFrame([(1, "1 " * 5000 + "last word", "aa")], "doc_id long, text string, lang string")
    assert language_id.labelled_samples(end) == (("aa", " last word "),)


def test_toxic_documents_score_high(spark):
    rng = random.Random(6)
    text = lambda bad: prose(rng) + (" you grumblor, such a snarkel" * 2 if bad else " you too") + prose(rng, 9)
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.train(spark.createDataFrame(rows[:300], "doc_id long, text string, toxic int"), trees=3)
    docs = spark.createDataFrame([*rows[300:], (900, None, 0), (901, "", 0)], "doc_id long, text string, toxicity int")
    scores = {r.doc_id: r.toxicity_score for r in model.score(docs, docs.columns).collect()}
    assert all((scores[i] >= 0.7) == bool(bad) for i, _, bad in rows[300:]) and scores[900] == scores[901] < 0.7
    assert toxicity.train(docs.select("doc_id", "text", F.lit(0).alias("toxic"))).score(docs, ["doc_id"]).first().toxicity_score == 0


def test_short_words_count_on_both_sides_of_a_pronoun(spark):
    """The insult is made up for the test."""
    rng = random.Random(10)
    rows = [(i, f"{prose(rng, 20)} {'zug' if i % 4 == 0 else 'ox'} {prose(rng, 9)}", int(i % 4 == 0)) for i in range(200)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert lexicon == ["zug"]
    texts = ["a zug are you", "you are a zug", "zugs are you", "zug one two three four five you", "you too"]
    found = table(spark, texts).select("doc_id", *toxicity.features(F.col("text"), lexicon)).orderBy("doc_id").collect()
    assert [(r.lexicon_words, r.near_second_person > 0) for r in found] == [(1, True), (1, True), (0, False), (1, False), (0, False)]


def test_secrets_go_and_other_strings_stay(spark):
    rng = random.Random(7)
    token = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(24))
    values = [token() for _ in range(40)]
    texts = [f"{prose(rng, 5)} password={v} {prose(rng, 5)}" for v in values]
    plain = [f"card {rng.randint(10**15, 10**16 - 1)} at https://example.com/{token()} {prose(rng, 4)}" for _ in range(40)]
    docs = table(spark, [*texts, *plain, None, ""])
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs, secrets.find_secrets(docs)).collect()}
    assert all(clean[i] == t.replace(v, "[secret]") for i, (t, v) in enumerate(zip(texts, values, strict=True)))
    assert [clean[40 + i] for i in range(42)] == [*plain, None, ""]


def test_passwords_in_urls_and_headers_go(spark):
    """All credentials are made up for the test."""
    rng = random.Random(11)
    token = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(32))
    forms = ["postgres://app:{}@db.example.com/main", "curl -H 'Authorization: Bearer {}' x", "sent bearer {} with it", "Authorization: Basic {}."]
    values = [v for _ in range(10) for v in (token(), token(), token(), token()[:13] + "7==")] + ["hunter22x", "zebra7"]
    texts = [f"{prose(rng, 5)} {forms[i % 4].format(v)} {prose(rng, 5)}" for i, v in enumerate(values[:40])]
    texts += [f"{prose(rng, 5)} mysql://root:{v}@10.0.0.1:3306/x {prose(rng, 5)}" for v in values[40:]]
    plain = ["see http://example.com:8080/a@b now", "Authorization: the board decides in 2024", "the bearer of letters", "ftp://example.com/" + token()] * 10
    docs = table(spark, [*texts, *plain])
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs, secrets.find_secrets(docs)).collect()}
    assert [clean[i] for i in range(len(texts))] == [t.replace(v, "[secret]") for t, v in zip(texts, values, strict=True)]
    assert [clean[len(texts) + i] for i in range(len(plain))] == plain


def test_every_occurrence_of_a_candidate_is_judged(spark):
    """The credentials are made up for the test. Each stands in an address before it is assigned."""
    rng = random.Random(8)
    token = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(40))
    values = [token() for _ in range(40)]
    texts = [f"ß https://ci.example.com/?of={v}&at=/build/{v} {prose(rng, 9)} token = \"{v}\" {prose(rng, 5)}" for v in values]
    many = " ".join(token() for _ in range(600))
    docs = table(spark, [*texts, many, *(f"see https://example.com/{token()} {prose(rng, 4)}" for _ in range(40))])
    found = secrets.find_secrets(docs).collect()
    places = lambda i: sorted((r.start, r.value, r.assigned) for r in found if r.doc_id == i)
    for i, (text, value) in enumerate(zip(texts, values, strict=True)):
        path = f"/build/{value}"
        assert places(i) == [(text.index(value) + 1, value, 0), (text.index(path) + 1, path, 0), (text.rindex(value) + 1, value, 1)]
    assert [p[:2] for p in places(40)] == [(m.start() + 1, m[0]) for m in re.finditer(r"\w+", many)]
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs, secrets.find_secrets(docs)).collect()}
    assert all(clean[i] == t.replace(v, "[secret]") for i, (t, v) in enumerate(zip(texts, values, strict=True)))


def test_assigned_values_of_any_length_go(spark):
    """All passwords are made up for the test."""
    rng = random.Random(9)
    token = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(24))
    cases = [
        ('password = "Tr0ub4dor3x" and', "Tr0ub4dor3x"), ("pwd: k7!mQ#x.9@Lw2,", "k7!mQ#x.9@Lw2"), ('{"passwd":"a1\\\\E b\\"2$","n":5}', 'a1\\\\E b\\"2$'),
        ("**Password:** zx81q9 then", "zx81q9"), ("secret='river77' in xriver77x", "river77"), ("token=q8w7e6&page=2 next", "q8w7e6&page=2"),
    ]
    plain = ["def login(password: str) -> str", "token = tokens[0] or None", "the password: river stone", 'password = ""', "password: ********", "pwd = None"]
    texts = [f"{prose(rng, 5)} {text} {prose(rng, 5)}" for text, _ in cases * 8]
    others = [f"{prose(rng, 5)} {text} {prose(rng, 5)}" for text in plain * 8] + [f"see https://example.com/{token()} {prose(rng, 4)}" for _ in range(40)]
    docs = table(spark, [*texts, *others])
    found = secrets.find_secrets(docs)
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs, found).collect()}
    for i, (text, (_, value)) in enumerate(zip(texts, cases * 8, strict=True)):
        assert clean[i] == text.replace(value, "[secret]", 1)
    assert [clean[len(texts) + i] for i in range(len(others))] == others
    starts = {(r.doc_id, r.value): r.start for r in found.collect()}
    assert all(starts[i, v] == t.index(v) + 1 for i, (t, (_, v)) in enumerate(zip(texts, cases * 8, strict=True)))


def test_empty_tables(spark, vocabulary):
    docs = table(spark, ["x"]).where("false")
    path = new_work_dir(spark, "test-ids")
    token_store.write_ids(docs, vocabulary, path)
    results = [
        sharding.assign_shards(docs, "doc_id", 4), exact_dedup.mark_copies(docs, exact_dedup.DigestIndex(spark)),
        host_quality.judge_documents(docs), ngram_join.near_duplicates(docs), packing.pack_documents(docs, vocabulary),
        secrets.find_secrets(docs), language_id.identify_languages(docs, language_id.labelled_samples(docs.withColumn("lang", F.lit("a")))),
        toxicity.train(docs.withColumn("toxic", F.lit(1))).score(docs, ["doc_id"]), token_store.read_ids(spark, path),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_words_encoded_apart_give_the_ids_of_whole_texts(vocabulary, library_ids):
    """Texts made up at random from white space, marks and letters of many kinds."""
    pick = random.Random(3)
    pieces = [" ", " ", "a", "the", "é", "ß", "漢", "😀", "1", "22", "'s", "'", "\n", "\r\n", "\t", ".", ",", "!!", "%%", "　", "\x1c", "́", "<|endoftext|>"]
    texts = ["".join(pick.choices(pieces, k=pick.randint(0, 20))) for _ in range(5000)] + [None, "", " ", "\n"]
    encoder = byte_bpe.ByteBpe(vocabulary, remembered=200)
    for text, ids in zip(texts, encoder.encode_all(pa.array(texts)), strict=True):
        assert ids == encoder.encode(text) == array("I", library_ids(text)[:-1]).tobytes()
