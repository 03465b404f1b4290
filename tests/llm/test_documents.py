"""Operators on documents and vectors against brute force, on rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from sitelens.llm import doc_prints, near_simhash, near_vectors, page_text, quality, toxicity
from sitelens.llm import suffix_levels
from sitelens.llm.components import components

SCHEMA = "doc_id bigint, text string, score double, label int, rest string"
SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi zo".split()


def prose(rng, words):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words))


def table(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 0.5, 7, "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up prose with exact and near copies, shared passages and odd texts."""
    rng = random.Random(5)
    base = [prose(rng, rng.randint(5, 150)) for _ in range(40)]
    shared = prose(rng, 60)
    near = [b + " " + prose(rng, 1) for b in base[:15]]
    return [*base, *base[:10], *near, *(prose(rng, 20) + shared + prose(rng, 9) for _ in range(6)),
            None, "", " ", "é" * 400, "aba " * 300, "aba " * 90, "x" * 250, "A b", "a B"]


def test_repeated_passages(spark, texts):
    seen, want = set(), []
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 99):
            gram = raw[at:at + 100]
            gone[at:at + 100] |= gram in seen
            seen.add(gram)
        kept = bytes(np.frombuffer(raw, np.uint8)[~gone])
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        want.append((i, len(raw), int(gone.sum()), runs, kept))
    rows = suffix_levels.remove_repeats(table(spark, texts)).drop("rest").collect()
    assert sorted((r[0], r[1], r[2], r[3], bytes(r[4])) for r in rows) == want
    docs = suffix_levels.without_repeats(table(spark, texts))
    assert docs.columns == table(spark, texts).columns and docs.count() == len(texts)


def test_common_phrases_are_spread_over_tasks(spark, texts):
    """A byline between different texts; cutting gives the same however it is dealt out."""
    rng = random.Random(8)
    byline = " Written by the editors of the daily paper in town. "
    docs = table(spark, texts + [(prose(rng, 40) + byline + prose(rng, 40)).replace("o", "é")
                                 for _ in range(300)])
    whole, spread = (sorted(map(str, suffix_levels.remove_repeats(docs, crowd=n).drop("rest").collect()))
                     for n in (10**9, 16))
    assert whole == spread
    keyed = docs.withColumn("copy", F.lit(0).cast("bigint")).na.fill("")
    common = suffix_levels.common_anchors(keyed, 16)
    most = [suffix_levels._suffixes(keyed, c).where("kind <> 1").groupBy("anchor").count()
            .agg(F.max("count")).first()[0] for c in (common[:0], common)]
    assert most[0] > 100 > most[1]


def test_repeated_rows_are_one_document(spark, texts):
    docs = table(spark, texts)
    once = suffix_levels.remove_repeats(docs).drop("rest").collect()
    twice = suffix_levels.remove_repeats(docs.unionAll(docs)).drop("rest").collect()
    assert sorted(map(str, twice)) == sorted(2 * [str(r) for r in once])


def test_simhash_groups(spark, texts):
    prints = []
    for text in texts:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        prints.append(sum(1 << b for b in range(64)
                          if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3)
                 for p in prints]
    rows = near_simhash.near_duplicates(table(spark, texts)).collect()
    assert sorted((r.doc_id, r.fp % 2**64, r.component_id) for r in rows) == [
        (i, p, g) for i, (p, g) in enumerate(zip(prints, group))]
    left = near_simhash.one_of_each(table(spark, texts))
    assert {r.doc_id for r in left.collect()} == set(group)


def test_large_simhash_group_is_joined_by_few_links(spark):
    """500 prints a few bits apart, in a chain no two ends of which are near."""
    rng, prints = random.Random(2), {0x0123456789ABCDEF}
    last = next(iter(prints))
    while len(prints) < 500:
        last ^= 1 << rng.randrange(20)
        prints.add(last)
    rows = [(i, p) for i, p in enumerate(sorted(prints))]
    links = near_simhash.near_links(spark.createDataFrame(rows, "node bigint, fp bigint"))
    assert {r.component for r in components(links).collect()} == {0}
    assert links.count() < 20 * len(rows)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (1, 0)]
    rows = components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in rows} == (
        dict.fromkeys(range(21), 0) | dict.fromkeys(range(100, 140), 100))


def test_vector_links(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    near = base[:25] + rng.normal(size=(25, 16)) * 0.12
    vectors = [*base.tolist(), *near.tolist(), *base[:5].tolist(), None, [0.0] * 16,
               [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    sound = [v is not None and None not in v and np.isfinite(v).all() and any(v) for v in vectors]
    n = len(vectors)
    near = np.zeros((n, n), bool)
    for i in range(n):
        for j in range(n):
            if i != j and sound[i] and sound[j] and len(vectors[i]) == len(vectors[j]):
                a, b = np.array(vectors[i]), np.array(vectors[j])
                near[i, j] = a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9
    group = list(range(n))
    for _ in range(n):
        group = [min([group[i], *(group[j] for j in np.flatnonzero(near[i]))]) for i in range(n)]
    df = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)],
                               "vec_id bigint, embedding array<double>, size int")
    rows = sorted(near_vectors.near_vectors(df).collect())
    assert [tuple(r) for r in rows] == [(i, int(near[i].sum()), group[i], group[i] == i)
                                        for i in range(n)]


def test_vectors_with_a_common_direction_meet():
    """Pairs at the threshold share a piece of their codes wherever the centre lies."""
    rng = np.random.default_rng(6)
    for offset in (0.0, 0.5, 0.8):
        def drawn(n):
            rest = rng.normal(size=(n, 63))
            rest *= np.sqrt(1 - offset) / np.linalg.norm(rest, axis=1, keepdims=True)
            return np.column_stack([np.full(n, np.sqrt(offset)), rest])

        a, other = drawn(4000), drawn(4000)
        inner = (0.9 - offset) / (1 - offset)  # of the parts besides the common direction
        u, v = a[:, 1:], other[:, 1:]
        v = v - u * ((u * v).sum(1) / (u * u).sum(1))[:, None]
        v *= np.sqrt(1 - offset) / np.linalg.norm(v, axis=1, keepdims=True)
        b = np.column_stack([a[:, 0], inner * u + np.sqrt(1 - inner ** 2) * v])
        assert np.allclose((a * b).sum(1), 0.9)
        bits, tables, mean = near_vectors.table_plan(51_000, 0.9, a)
        turn = near_vectors.learn_rotations(a - mean, bits * tables, rounds=5)
        x, y = (((p - mean) @ turn >= 0).reshape(-1, tables, bits) for p in (a, b))
        assert (x == y).all(2).any(1).mean() > 0.96


def test_prints_tell_edits_from_other_texts(spark, texts):
    rows = {r.doc_id: r.fingerprint for r in doc_prints.fingerprints(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        for j, other in enumerate(texts):
            if (text or "") == (other or ""):
                assert rows[i] == rows[j]
    prints = spark.createDataFrame(list(rows.items()), "doc_id bigint, fingerprint string")
    found = doc_prints.within_radius(prints, prints, radius=3).collect()
    want = {(i, j, (int(a, 16) ^ int(b, 16)).bit_count()) for i, a in rows.items()
            for j, b in rows.items() if (int(a, 16) ^ int(b, 16)).bit_count() <= 3}
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_edited_fingerprints(spark, tmp_path, monkeypatch):
    """Every column against its definition, with ids at both ends of the range."""
    monkeypatch.setattr(doc_prints, "RANGE_ROWS", 3)
    rng = random.Random(8)
    ids = sorted([-2**63, 2**63 - 1, 0, *(rng.randint(0, 50) * 10**rng.randint(1, 15)
                                          for _ in range(30))])
    ids = sorted(set(ids))
    texts = [None, "", "é", *(prose(rng, rng.randint(1, 90)) for _ in ids)][:len(ids)]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id bigint, text string")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in doc_prints.edited_fingerprints(spark, str(tmp_path)).collect()}
    assert sorted(found) == ids
    texts = [text or "" for text in texts]
    prints = doc_prints.simhash(pa.array(texts, pa.large_string()))
    for i, doc in enumerate(ids):
        text, after, r = texts[i], texts[(i + 1) % len(ids)], found[doc]
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        changed = doc_prints.simhash(pa.array([edited], pa.large_string()))
        assert r.n_chars == len(text) and r.fingerprint == prints[i].tobytes().hex()
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert r.edited_fingerprint == changed[0].tobytes().hex()
        assert r.near_edited == doc_prints.likeness(prints[i:i + 1], changed)[0]
        assert r.near_next == doc_prints.likeness(prints[i:i + 1], prints[[(i + 1) % len(ids)]])[0]


def test_next_document_follows_in_order_of_ids(spark):
    ids = [5, 700, 701, 3000, 9000, 10**15]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id bigint, text string")
    parts = doc_prints.with_next(docs).rdd.glom().collect()  # small rows of this test
    follows = {a.text: b.text for part in parts for a, b in zip(part, part[1:])
               if a._range == b._range and not a._closes}
    assert follows == {str(a): str(b) for a, b in zip(ids, ids[1:] + ids[:1])}


def test_classifiers_on_held_out_rows(spark):
    """Made-up words stand for insults; poor texts shout or repeat themselves."""
    rng = random.Random(9)
    rows, labels = [], []
    for i in range(1500):
        toxic, poor = rng.random() < 0.3, rng.random() < 0.3
        words = prose(rng, rng.randint(20, 80)).split()
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(("grobnik", "snurfel", "gr0bnik")))
        text = " ".join(words)
        rows.append((i, text.upper() + "!!" if poor else text.capitalize() + ".", 0.5, 7, "x"))
        labels.append((i, int(not poor), int(toxic)))
    docs = spark.createDataFrame(rows + [(9000, None, 0.5, 7, "x"), (9001, "", 0.5, 7, "x")], SCHEMA)
    marks = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    for score, at, least in ((toxicity.score_toxicity, 2, 0.97), (quality.score_quality, 1, 0.97)):
        out = {r.doc_id: r._new for r in score(docs, marks, "_new").collect()}
        assert len(out) == len(rows) + 2 and all(0 <= s <= 1 for s in out.values())
        held = [r for r in labels if zlib.crc32(str(r[0]).encode()) % 5 == 0]
        assert np.mean([(out[r[0]] >= 0.5) == r[at] for r in held]) >= least
        assert score(docs, marks.limit(0), "_new").count() == len(out)


def test_disguised_words_are_restored(spark, texts):
    docs = table(spark, ["the idiot said that a moron is a stupid loser " * 20])
    restore = toxicity.Restorer(toxicity.letter_counts(docs))
    assert [restore(w) for w in ("1d10t", "idiooot", "m.o.r.o.n", "$tup1d", "l0ser")] == [
        "idiot", "idiot", "moron", "stupid", "loser"]


@pytest.mark.parametrize("text, word", [
    ("you are a i d i o t", "idiot"), ("what an id iot he is", "idiot"), ("a stupi d one", "stupid"),
    ("such an @$$ again", "ass"), ("that <lown!", "clown"), ("that (<lown)", "clown"),
    ("an 1 d 1 o t.", "idiot"), ("(idiot)", "idiot"),
    ("an i - d - i - o - t", "idiot"), ("an i i i i i d i o o o o o t t t t", "idiot"),
    ("stupidi ty", "stupidity"), ("so s t u p i d i t y wins", "stupidity")])
def test_gaps_and_outer_signs_are_read(spark, text, word):
    """The disguised insults are made up for this test."""
    docs = table(spark, ["the idiot said that a clown is a stupid ass " * 20])
    restore = toxicity.Restorer(toxicity.letter_counts(docs))
    spaced = toxicity.SpacedWords(["idiot", "stupid", "stupidity", "ass", "clown"])
    found = [set(), set()]
    for owner, codes, words in toxicity.document_words(
            pa.array(["other", text], pa.large_string()), restore, spaced):
        for doc, code in zip(owner, codes):
            found[doc].add(words[int(code)].as_py())
    assert word in found[1] and found[0] == {"other"}


def test_gaps_in_one_long_run_of_letters_end():
    """Made-up rows of single letters, which could go on being joined without end."""
    spaced = toxicity.SpacedWords(["idiot"])
    for text in ("a " * 200_000, "a e i o u " * 40_000):
        codes = pa.array(text.split(), pa.large_string()).dictionary_encode()
        found = spaced(np.zeros(len(codes), np.int64), codes.indices.to_numpy().astype(np.int64),
                       codes.dictionary)
        assert len(found[2]) == 0


def test_neighbouring_words_teach_nothing_together(spark):
    """Insults and labels are made up; toxic rows share word pairs that clean rows lack."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(900):
        toxic = i % 3 == 0
        words = prose(rng, 40).split()
        words[20:20] = (rng.choice((["the", "clown"], ["of", "trash"])) if toxic
                        else [rng.choice(("the", "of"))])
        rows.append((i, " ".join(words), 0.5, 7, "x"))
        labels.append((i, 1, int(toxic)))
    harmless = ["a book of travel notes", "the chef of Moscow", "the closing of trade talks",
                "the clock is slow", "of tractors and the clouds"]
    asked = [(2000 + i, text, 0.5, 7, "x") for i, text in enumerate(harmless)]
    insults = [(3000, "what a t r a s h idea", 0.5, 7, "x"), (3001, "he is a cl0 wn", 0.5, 7, "x")]
    docs = spark.createDataFrame(rows + asked + insults, SCHEMA)
    marks = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    out = {r.doc_id: r._new for r in toxicity.score_toxicity(docs, marks, "_new").collect()}
    assert max(out[r[0]] for r in asked) < 0.1
    assert min(out[r[0]] for r in insults) >= 0.5


def test_main_text_of_pages(spark):
    main = ["A heading", "First &amp; foremost,\n some  text that runs on for a while.",
            "Second paragraph, which is long enough to read like one."]
    page = ("<html><head><title>no</title><style>p{}</style></head><body><nav><ul><li><a>Home</a>"
            "<li><a>News</a></ul></nav><div class=cookie-notice><p>We use cookies.</p></div>"
            f"<article><h1>{main[0]}</h1><p>{main[1]}<p>{main[2]}</article>"
            "<section id='comments'><p>I disagree with this, as always.</p></section>"
            "<footer>&copy; me</footer>")
    df = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "<p")],
                               "page_id bigint, url string, html string")
    rows = {r.page_id: r for r in page_text.extract(df).collect()}
    assert rows[1].text == "\n\n".join(" ".join(m.replace("&amp;", "&").split()) for m in main)
    assert rows[1].n_chars == len(rows[1].text) and rows[2].text == rows[3].text == ""


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert suffix_levels.remove_repeats(docs).count() == 0
    assert near_simhash.near_duplicates(docs).count() == 0
    assert doc_prints.fingerprints(docs).count() == 0
    none = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert near_vectors.near_vectors(none).count() == 0
