"""Corpus operators against brute-force versions on small tables with odd rows.

All texts, credentials and labels are made up for these tests.
"""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from txnrisk.llm import byte_pairs, contamination, language, near_duplicates, quality, repeated_lines
from txnrisk.llm import repeated_passages, secrets, sharding, toxicity
from txnrisk.llm.components import component_labels
from txnrisk.llm.tables import bounded_sample

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lines int, `row` string, n_words string"
rng = random.Random(5)
VOCABULARY = [f"{a}{b}" for a in ("ka", "lo", "mé", "ñu", "ti", "so") for b in ("", "ra", "nü", "x7", "pen")]


def _prose(n):
    return " ".join(rng.choice(VOCABULARY) + rng.choice(["", "", "", ",", "\n"]) for _ in range(n))


def _texts():
    base = _prose(200)
    words = base.split(" ")
    near = [" ".join([*words[:i], "changed", *words[i + 1:]]) for i in (20, 90, 150)]
    shared = "this very line of text stands in several documents"
    return [None, "", " \n\t ", "one", "İstanbul ſharp Ünicode", base, base, base.upper(), *near,
            _prose(40) + "\n" + base[:900], _prose(3000), _prose(60) + f"\n{shared}\n", f"{shared.upper()} \n{_prose(30)}",
            f"  {shared}\n" + _prose(70), "a\n\n\nb\n", "word " * 120, "x" * 5000, _prose(90)]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts(), start=10))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns carry names that the operators use themselves."""
    return spark.createDataFrame([(i, t, f"s{i % 3}", 1, "r", "w") for i, t in texts.items()], SCHEMA).cache()


def _by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _near_duplicate_groups(texts):
    """Shingle count and smallest reachable id of each text, by comparing all pairs."""
    sets = {}
    for i, t in texts.items():
        w = SPACE.findall(_lower(t))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in texts for b in texts
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    group, before = {i: i for i in texts}, None
    while group != before:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def _found_groups(frame):
    return {i: (r.n_shingles, r.component_id, r.kept) for i, r in _by_id(near_duplicates.near_duplicates(frame)).items()}


def test_near_duplicates(docs, texts):
    assert _found_groups(docs) == _near_duplicate_groups(texts)


def test_near_duplicates_in_a_crowd(spark, monkeypatch):
    """Versions of one text, many of them too far from its middle but close to each other."""
    def edited(words, edits):
        words = list(words)
        for k in rng.sample(range(len(words)), edits):
            words[k] = f"edit{rng.random()}"
        return words

    base = _prose(300).split(" ")
    branches = [edited(base, n) for n in (6, 7, 8, 9, 10, 12)]
    crowd = [" ".join(edited(start, rng.randint(0, 5))) for start in [base] * 40 + branches * 6]
    texts = dict(enumerate(crowd))
    expected = _near_duplicate_groups(texts)
    assert 1 < len({g for _, g, _ in expected.values()}) < len(texts)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert _found_groups(frame) == expected
    # With every shared band taken as crowded, and one central text in each, nothing else finds the other links.
    monkeypatch.setattr(near_duplicates, "SMALL_GROUP", 1)
    monkeypatch.setattr(near_duplicates, "CENTRES", 1)
    assert _found_groups(frame) == expected


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(90, 91)], "a long, b long")
    got = {r.node: r.component for r in component_labels(spark, links).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 90: 90, 91: 90}


@pytest.mark.parametrize("chunk, overlap", [(64, 16), (32_768, 512)])
def test_byte_pairs(docs, texts, chunk, overlap):
    content = open(byte_pairs.default_rank_file(), "rb").read()
    whole = tiktoken.Encoding("t", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs._ranks(content),
                              special_tokens={})
    got = _by_id(byte_pairs.decode(byte_pairs.encode(docs, chunk_size=chunk, overlap=overlap)))
    for i, t in texts.items():
        assert np.frombuffer(got[i].ids, "<u4").tolist() == whole.encode_ordinary(t or ""), i
        assert bytes(got[i].decoded) == (t or "").encode()


def test_quality(docs, texts):
    got = _by_id(quality.judge_quality(docs))
    for i, t in texts.items():
        w, seen = SPACE.findall(t or ""), defaultdict(list)
        for k in range(len(w) - 2):
            seen[tuple(w[k:k + 3])].append(k)
        repeated = {p for at in seen.values() if len(at) > 1 for k in at for p in (k, k + 1, k + 2)}
        q = got[i].quality
        assert (q.n_words, q.word_chars, q.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated)), i
        assert q.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
    alone = [r for r in quality.RULES if r.name == "symbols"]
    assert all(r.quality.failed_rule in (None, "symbols") for r in quality.judge_quality(docs, alone).collect())


def test_contamination(spark, docs, texts):
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = {"7": texts[22][500:700], "10": texts[29], "2": None, "3": "", "5": "one"}
    bench = spark.createDataFrame(list(items.items()), "item_id string, text string")
    windows = defaultdict(set)
    for item, t in items.items():
        w = split.findall(_lower(t))
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k:k + 13])].add(item)
    for limit in (1 << 20, 300):  # in one pass, and in several
        got = _by_id(contamination.find_contamination(docs, bench, query_bytes=limit))
        for i, t in texts.items():
            w, hit, found = split.findall(_lower(t)), set(), set()
            for phrase, owners in windows.items():
                for k in range(len(w) - len(phrase) + 1):
                    if tuple(w[k:k + len(phrase)]) == phrase:
                        hit |= set(range(k, k + len(phrase)))
                        found |= owners
            assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(w), len(hit), sorted(found)), i


def test_contamination_in_several_passes(spark):
    """Rows that share an id stay apart, also where the benchmark needs more than one pass."""
    items = spark.createDataFrame([(f"b{k}", _prose(30)) for k in range(4)], "item_id string, text string").persist()
    passages = [r.text for r in items.orderBy("item_id").collect()]
    docs = spark.createDataFrame([(1, passages[0]), (1, passages[3] + " more"), (1, passages[3] + " more"), (2, "clean"), (None, None)],
                                 "doc_id long, text string")
    one, several = (sorted((r.doc_id or 0, r.n_words, r.n_hit, tuple(r["items"])) for r in contamination.find_contamination(
        docs, items, query_bytes=size).collect()) for size in (1 << 20, 100))
    assert one == several and len(several) == 5


def test_close_matches_are_no_hits(spark):
    phrase = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu"
    docs = spark.createDataFrame([(1, phrase.replace("kappa", "other kappa"))], "doc_id long, text string")
    row = contamination.find_contamination(docs, spark.createDataFrame([("1", phrase)], "item_id string, text string")).first()
    assert row.n_hit == 0 and [s.exact for s in row.spans] == [False]


def test_close_matches_with_a_replaced_word(spark):
    """Any word may be replaced, and the texts that share a partition make no difference."""
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu".split()
    rows = [(k, " ".join([*words[:k], "other", *words[k + 1:]])) for k in range(13)] + [(13, "kappa " * 30), (14, None)]
    bench = spark.createDataFrame([("1", " ".join(words))], "item_id string, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for frame in (docs.coalesce(1), docs.repartition(15, "doc_id")):
        got = _by_id(contamination.find_contamination(frame, bench))
        spans = [[(s.start, s.end, s.exact) for s in got[i].spans] for i in range(15)]
        assert spans == [[(0, 13, False)]] * 13 + [[], []]


def test_repeated_lines(docs, texts):
    key = lambda line: _lower(line.strip(" \t\n\x0b\f\r"))
    owners = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            owners[key(line)].add(i)
    frame = repeated_lines.remove_repeated_lines(docs, batches=5)
    assert frame.columns == [*docs.columns, "n_lines", "n_dropped"]
    got = _by_id(frame)
    for i, t in texts.items():
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(owners[key(x)]) < 3 or max(owners[key(x)]) == i]
        assert (got[i].text, got[i].n_lines, got[i].lines) == ("\n".join(kept), len(lines), 1), i
    assert sum(r.n_dropped for r in got.values()) > 0


def test_repeated_passages(docs, texts):
    words = {i: SPACE.findall(t or "") for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k:k + 50]), i)
    got = _by_id(repeated_passages.remove_repeated_passages(docs))
    for i, w in words.items():
        gone = {p for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for p in range(k, k + 50)}
        assert (got[i].n_removed, got[i].text) == (len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)), i
    assert sum(r.n_removed for r in got.values()) > 0


def test_shards(docs, texts):
    copies = docs.union(docs).union(docs.where("doc_id = 10"))
    rows = sharding.shuffle_into_shards(copies, shards=4, bucket_bytes=4000).collect()
    assert sorted((r.doc_id, r.text or "") for r in rows) == sorted((r.doc_id, r.text or "") for r in copies.collect())
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_secrets(spark):
    own, copied = "q8Zr1LmX0vT5cN2kWb7P", "f3A9dK2mQ7xV1nB6tR4z"
    rows = [(1, f"é token = '{own}'", "a"), (2, f"password: {copied}", "a"), (3, f"api_key={copied}", "b"),
            (4, "secret: short", "b"), (5, None, None), (6, "AKIA" + "B" * 14 + " deadbeefdeadbeef", "c")]
    got = _by_id(secrets.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert [(f.kind, f.start, f.end) for f in got[1].found] == [("assign", 2, 31)]
    assert [len(got[i].live) for i in range(1, 7)] == [1, 0, 0, 0, 0, 0]
    assert [f.kind for f in got[6].found] == ["access", "hex"] and got[4].found == [] and got[5].found == []


def test_owners_decide_which_secrets_are_live(spark):
    """The credentials are made up for this test."""
    own, opaque, shared = "q8Zr1LmX0vT5cN2kWb7P", "h7Gk2PwZ9sLx4RtB6nYc1VdQ8m", "u3Jf8TqN5bXz1MhD7rKe4WaC9p"
    rows = [(i, f"token = '{own}' and {opaque}", "a") for i in range(6)] \
        + [(i, f"and {shared}", f"s{i}") for i in range(6, 9)]
    got = _by_id(secrets.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert all((len(got[i].live), len(got[i].copied)) == (2, 0) for i in range(6))
    assert all(got[i].live == [] and [tuple(s) for s in got[i].copied] == [(4, 30)] for i in range(6, 9))


def test_language(spark):
    letters = {"aa": "abcde", "zz": "vwxyz"}
    text = lambda lang: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(60))
    known = spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate(["aa", "zz"] * 40)],
                                  "doc_id long, text string, lang string")
    new = spark.createDataFrame([(1, text("aa")), (2, text("zz")), (3, None), (4, "12 !"), (5, "")],
                                "doc_id long, text string")
    got = _by_id(language.identify_language(new, known))
    assert [got[i].lang_pred for i in range(1, 6)] == ["aa", "zz", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_rare_languages_are_learned(spark):
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(60))
    rows = [(i, text("abcde"), "aa") for i in range(3000)] + [(i, text("vwxyz"), "zz") for i in range(3000, 3004)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    new = spark.createDataFrame([(1, text("abcde")), (2, text("vwxyz"))], "doc_id long, text string")
    got = _by_id(language.identify_language(new, known, training_texts=60))
    assert [got[i].lang_pred for i in (1, 2)] == ["aa", "zz"]


def test_languages_with_short_texts_only():
    """Two made-up languages, one of them known from texts of a few letters."""
    texts = ["zu xa", "xa zu", "zu zu xa"] * 20 + ["the words of a much longer text in another language"] * 20
    model = language.fit(texts, ["short"] * 60 + ["long"] * 20)
    which, _ = model.predict(pa.array(["xa xa zu", "another text of longer words in the language"]))
    assert [model.languages[k] for k in which] == ["short", "long"]


def test_samples_of_huge_tables_are_not_empty(spark, monkeypatch):
    ids = spark.range(200_000)
    monkeypatch.setattr(type(ids), "count", lambda self: 4_000_000_000)  # as if there were so many rows
    got = bounded_sample(ids, "id", 2_000_000).collect()
    assert 50 < len(got) < 160


def test_toxicity(spark):
    rows = [(i, _prose(80) + (" vile grubby " if i % 2 else " ") + _prose(20), i % 2) for i in range(200)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 140], "doc_id long, toxic int")
    got = _by_id(toxicity.score_toxicity(docs, labels))
    assert got[900].score == got[901].score == 0
    assert np.mean([got[i].predicted == y for i, _, y in rows if i >= 140]) >= 0.9


def test_toxicity_of_changed_words():
    """Insults that were never seen as they stand here.  The words and texts are made up for this test."""
    insults = ["grubbler", "vilewort", "slimoaf"]
    texts = [f"{_prose(50)} {insults[i % 3] if i % 2 else ''} {_prose(20)}" for i in range(300)]
    net = toxicity.fit(texts, [i % 2 for i in range(300)])
    changed = ["6rubbler", "vilewor7", "superslimoaf", "这是slimoaf的文字"]
    score = lambda words: net.score(pa.array([f"{_prose(30)} {w} {_prose(30)}" for w in words]))
    assert (score(changed) >= toxicity.TOXIC_FROM).all()
    assert (score(["", "harmless", "这是的文字"]) < toxicity.TOXIC_FROM).all()


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    bench = docs.selectExpr("cast(doc_id as string) item_id", "text").limit(0)
    for frame in (near_duplicates.near_duplicates(none), byte_pairs.encode(none), quality.judge_quality(none),
                  contamination.find_contamination(none, bench), repeated_lines.remove_repeated_lines(none),
                  repeated_passages.remove_repeated_passages(none), sharding.shuffle_into_shards(none),
                  secrets.scan_secrets(none), language.identify_language(none, none.withColumn("lang", F.lit("aa"))),
                  toxicity.score_toxicity(none, none.selectExpr("doc_id", "1 toxic"))):
        assert frame.count() == 0
    assert contamination.find_contamination(docs, bench).where("n_hit > 0").count() == 0
