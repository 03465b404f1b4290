"""Encoding, decoding and packing against the tokenizers library itself."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sitelens.llm import lexicon, packing
from sitelens.llm.bpe import Bpe
from sitelens.llm.cutting_stock import plan

SCHEMA = "doc_id bigint, text string, sequence_id string"
# made up for the test: white space, marks, scripts and special tokens in odd places
TEXTS = ["", "a", " a", "a ", "a  b", "a\n\nb", "a\nb", "a \n b", "\n", "it's WE'LL don't",
         "<|endoftext|>", "x<|endoftext|> y <|ENDOFTEXT|>", "É è × ÷ ß Ÿ", "中文 字",
         "a b   c", "123 4567 a1b2", "é ΑΣ Σ", "🙂🙂 ok", "a" * 300,
         "...!!! ,,, a.b,c", "word\n", "1\n2", None, "ab " * 3000, "\r\n x", "x" * 9000]


def source(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")


@pytest.fixture(scope="module", params=FILES)
def pair(request):
    text = source(request.param)
    return Bpe(text), Tokenizer.from_str(text)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("abTHE é\n'!1 \t<|>ñÑ 中")), max_size=30),
                min_size=1, max_size=5))
def test_ids_equal_the_library(pair, texts):
    bpe, library = pair
    ids, ends = bpe.encode(pa.array(texts, pa.large_string()))
    got = [ids[a:b].tolist() for a, b in zip(ends, ends[1:])]
    assert got == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_round_trip_with_lexicon(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], SCHEMA)
    text = source("byte_bpe_50k.json")
    library = Tokenizer.from_str(text)
    rows = lexicon.encode_and_decode(docs, text, lexicon.share_lexicon(docs, text)).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_lexicon_knows_exactly_its_words():
    words = sorted({w.encode() for w in ("the", "then", "thin", "in", "inn", "thinly", "x")})
    automaton = lexicon.Automaton.build(words)
    asked = [*words, b"", b"t", b"thinl", b"thenx", b"y"]
    assert automaton.numbers(pa.array(asked, pa.large_binary())).tolist() == (
        [*range(len(words)), -1, -1, -1, -1, -1])


def test_partial_characters_decode_as_the_library_does():
    bpe = Bpe(source("byte_bpe_50k.json"))
    ids = np.array(bpe.library.encode("中🙂").ids[:1], np.int64)
    out = lexicon.decode(ids, np.array([0, 1]), lexicon.token_bytes(bpe))
    assert out.to_pylist() == [bpe.library.decode(ids.tolist(), skip_special_tokens=False)]


@pytest.mark.parametrize("repeat", [1, 3])
def test_pack_places_every_id_once(spark, repeat):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] * repeat, SCHEMA)
    text = source("word_bpe_49k.json")
    library = Tokenizer.from_str(text)
    rows = packing.pack(docs, text, with_ids=True).collect()
    found, places = {}, {}
    for r in rows:
        assert len(r.token_ids) == 4 * r.length and zlib.crc32(r.token_ids) == r.ids_crc32
        found.setdefault((r.doc_id, r.start), []).append(r)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, t in enumerate(TEXTS):
        ids = library.encode(t or "", add_special_tokens=False).ids + [1]
        for copy in range(repeat):
            mine = [found[key][copy] for key in sorted(found) if key[0] == i]
            assert b"".join(r.token_ids for r in mine) == np.array(ids, "<u4").tobytes()
            assert {r.doc_tokens for r in mine} == {len(ids)}
    for pieces in places.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS


def test_pack_of_nothing(spark):
    assert packing.pack(spark.createDataFrame([], SCHEMA), source(FILES[0])).count() == 0


def test_plan_meets_demand_with_little_waste():
    draw = np.random.default_rng(3).integers(1, 64, 40_000)
    sizes, demand = np.unique(draw, return_counts=True)
    bins = plan(sizes, demand, 64)
    used = dict.fromkeys(sizes.tolist(), 0)
    for pattern, times in bins:
        assert sum(s * n for s, n in pattern.items()) <= 64
        for s, n in pattern.items():
            used[s] += n * times
    assert list(used.values()) == demand.tolist()
    assert sum(t for _, t in bins) <= 1.005 * draw.sum() / 64 + 1


def test_lexicon_takes_whole_steps_of_frequency(spark):
    text = source("byte_bpe_50k.json")
    docs = spark.createDataFrame([(1, "often " * 9 + "one two three", "x")], SCHEMA)
    for size, known in ((1, 1), (3, 1), (4, 4), (0, 0)):
        words = lexicon.Lexicon(lexicon.mapped_array(lexicon.share_lexicon(docs, text, size)))
        _, _, found = words(pa.array([b" often", b" one", b" two", b" three"], pa.large_binary()))
        assert found.sum() == known
