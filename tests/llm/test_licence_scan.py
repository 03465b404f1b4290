"""Licence finds against a plain search; the documents are made up for the test."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from sitelens.llm.licence_scan import Scanner, WordAutomaton, document_licences, scan_licences
from sitelens.llm.licence_texts import PHRASES, TEMPLATES
from tests.conftest import data_root
from sitelens.sources.tables import read_table

SCHEMA = "doc_id bigint, text string, labels string, n_words string"


def plain_search(text: str | None) -> tuple:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_longest_runs_against_every_run():
    pick = random.Random(3)
    for _ in range(60):
        lists = [[pick.randrange(3) for _ in range(pick.randint(0, 9))] for _ in range(3)]
        text = [pick.randrange(4) for _ in range(30)]
        automaton = WordAutomaton(lists)
        for at, (state, length) in enumerate(automaton.runs(text), 1):
            def ends(size):
                return {n: {i for i in range(size, len(ws) + 1) if ws[i - size:i] == text[at - size:at]}
                        for n, ws in enumerate(lists)}
            known = [size for size in range(1, at + 1) if any(ends(size).values())]
            assert length == max(known, default=0)
            if length:
                assert automaton.ends[state] == {n: e for n, e in ends(length).items() if e}
                whole = {n for n in automaton.whole[state] if len(lists[n]) <= length}
                assert whole == {n for n, ws in enumerate(lists)
                                 if ws and len(ws) <= at and ws == text[at - len(ws):at]}


def test_phrases_in_made_up_texts(spark):
    pick = random.Random(4)
    parts = ["MIT", "License", "cc", "BY", "by-nc", "GNU General", "public license", "Apache",
             "license.", "é", "the", "_", "of this software", "\n", "İ", "0"]
    texts = [None, "", "...", "CC", "cc by", "x" * 70_000 + " MIT license",
             "word " * 1_200_000 + "Apache License"]
    texts += ["".join(pick.choice(parts) + pick.choice([" ", "-", ""]) for _ in range(40))
              for _ in range(200)]
    df = spark.createDataFrame([(i // 2, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    found = sorted(tuple(r)[:6] for r in scan_licences(df).fillna(-1).collect())
    want = [(i // 2, *(-1 if v is None else v for v in plain_search(t))) for i, t in enumerate(texts)]
    assert found == sorted(want)
    assert scan_licences(df.limit(0)).count() == 0


def test_documents_of_the_table(spark):
    folder = f"{data_root()}/sf0.01"
    texts = {r.doc_id: r.text for r in read_table(spark, folder, "documents").collect()}
    rows = document_licences(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == \
            plain_search(texts[r.doc_id])
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""}


def test_passages_cut_and_reworded():
    scanner = Scanner(PHRASES, TEMPLATES)

    def shares(text: str) -> dict:
        (_, _, chains), = scanner.scan(pa.array([text], pa.large_string()))
        out: dict = {}
        for number, _, _, _, covered in chains:
            label = scanner.labels[number]
            out[label] = max(out.get(label, 0), covered / scanner.sizes[number])
        return out

    for label, text in TEMPLATES.items():
        assert shares(f"Some code. {text} More code.")[label] == 1
        words = text.split()
        if len(words) > 40:
            words[20:22] = ["*", "changed", "*"]
            assert 0.6 < shares(" ".join(words).upper())[label] < 1
            assert shares(" ".join(text.split()[:15])).get(label, 0) < 0.6
    assert shares("This work is licensed under the GNU General Public License.")["cc-by"] < 0.6
    assert shares("The software is a list of pictures of the sea, free for all who use it.") == {}
