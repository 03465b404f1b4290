"""Licence texts within documents, whole or in part.

All licence passages go into one suffix automaton over words. Read through it,
each word of a document learns the longest run of words up to itself that some
passage holds. Long runs that follow one another both in the document and in a
passage are chained, and a chain that covers enough of the passage is a find,
so reworded, cut or interrupted notices are found as well.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.batches import WORDS_BYTES, binary_array, buffers, map_batches, slices
from sitelens.llm.licence_texts import PHRASES, TEMPLATES
from sitelens.sources.tables import read_table

LONG = 4      # words of a run that counts towards a passage
GAP = 40      # words between two runs of one chain
SHARE = 0.6   # of a passage's words that a chain must cover

WORD = re.compile(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
IN_WORD = np.array([bool(WORD.fullmatch(bytes([b]))) for b in LOWER.tolist()])


class WordAutomaton:
    """Suffix automaton of several word lists.

    ``ends[state]`` tells in which lists the state's runs occur and after how
    many words they end there; ``whole[state]`` names the lists that end each
    text that reaches the state, if its run is long enough.
    """

    def __init__(self, lists: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, set[int]]] = [{}]
        for number, words in enumerate(lists):
            last = 0
            for at, word in enumerate(words, 1):
                last = self._extend(last, word)
                self.ends[last].setdefault(number, set()).add(at)
        by_length = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(by_length):  # what ends a run also ends its shorter endings
            for number, places in self.ends[state].items():
                self.ends[self.link[state]].setdefault(number, set()).update(places)
        self.whole: list[list[int]] = [[] for _ in self.next]
        for number, words in enumerate(lists):
            state = 0
            for word in words:
                state = self.next[state][word]
            if words:
                self.whole[state].append(number)
        for state in by_length:
            self.whole[state] += self.whole[self.link[state]]

    def _state(self, length: int, like: int | None = None) -> int:
        self.next.append({} if like is None else dict(self.next[like]))
        self.link.append(0 if like is None else self.link[like])
        self.length.append(length)
        self.ends.append({})
        return len(self.next) - 1

    def _extend(self, last: int, word: int) -> int:
        """The state of all runs that end with ``word`` right after ``last``'s."""
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 \
                else self._split(last, word, known)
        new = self._state(self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            old = self.next[last][word]
            self.link[new] = old if self.length[old] == self.length[last] + 1 \
                else self._split(last, word, old)
        return new

    def _split(self, last: int, word: int, old: int) -> int:
        """Part the shorter runs of ``old``, which occur in more places, from it."""
        short = self._state(self.length[last] + 1, old)
        self.link[old] = short
        while last >= 0 and self.next[last].get(word) == old:
            self.next[last][word] = short
            last = self.link[last]
        return short

    def runs(self, words: list[int]):
        """After each word: its state and the length of the longest known run."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield state, length


class Scanner:
    """Finds phrases and passages in batches of texts; one is made per task."""

    def __init__(self, phrases: Mapping[str, str], templates: Mapping[str, str]):
        texts = [*phrases, *templates.values()]
        self.labels = [*phrases.values(), *templates]
        self.phrases = len(phrases)
        words = [WORD.findall(LOWER[np.frombuffer(t.encode(), np.uint8)].tobytes()) for t in texts]
        known = sorted({w for ws in words for w in ws})
        number = {w: i for i, w in enumerate(known)}
        lists = [[number[w] for w in ws] for ws in words]
        self.sizes = [len(ws) for ws in lists]
        self.known = pa.array(known, pa.large_binary())
        self.pairs = np.zeros((len(known) + 1, len(known) + 1), bool)
        for ws in lists:
            self.pairs[ws[:-1], ws[1:]] = True
        self.single = np.zeros(len(known) + 1, bool)
        self.single[[ws[0] for ws in lists if len(ws) == 1]] = True
        self.automaton = WordAutomaton(lists)

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Known words by number (others get the last one) and each text's first word."""
        flat, ends = buffers(texts)
        inside = IN_WORD[flat]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        heads = ends[:-1][ends[:-1] < ends[1:]]
        opens[heads] = inside[heads]
        first = np.concatenate([[0], np.cumsum(opens)])[ends]
        spots = np.append(np.flatnonzero(opens[inside]), inside.sum())
        found = pc.index_in(binary_array(LOWER[flat[inside]], spots), self.known)
        return pc.fill_null(found, len(self.known)).to_numpy(zero_copy_only=False), first

    def scan(self, texts: pa.Array) -> list[tuple]:
        """Word count, phrase places and chained passages of each text."""
        words, first = self.words(texts)
        joined = np.zeros(len(words) + 1, bool)  # with the word before it, part of some passage
        joined[1:-1] = self.pairs[words[:-1], words[1:]]
        joined[first] = False
        starts = np.flatnonzero(~joined[:-1] & (joined[1:] | self.single[words]))
        stops = np.flatnonzero(~joined)
        stops = stops[np.searchsorted(stops, starts, "right")]
        owner = np.searchsorted(first, starts, "right") - 1
        out = [(int(n), [], []) for n in np.diff(first)]
        open_chains: dict[int, list] = {}
        held = None
        for text, start, stop in zip(owner.tolist(), starts.tolist(), stops.tolist()):
            if text != held:
                open_chains, held = {}, text
            _, places, chains = out[text]
            self._follow(words[start:stop].tolist(), start - int(first[text]), places, chains,
                         open_chains)
        return out

    def _follow(self, words, start, places, chains, open_chains) -> None:
        automaton = self.automaton
        states = list(automaton.runs(words))
        for at, (state, length) in enumerate(states):
            for number in automaton.whole[state]:
                if number < self.phrases and length >= self.sizes[number]:
                    places.append((start + at + 1 - self.sizes[number], number))
            grows = at + 1 < len(states) and states[at + 1][1] == length + 1
            if length < LONG or grows:
                continue
            for number, ends in automaton.ends[state].items():
                if number >= self.phrases:
                    self._chain(number, start + at + 1, length, ends, chains, open_chains)

    def _chain(self, number, stop, length, ends, chains, open_chains) -> None:
        """Let a run carry on the passage's open chain, or begin another."""
        chain = open_chains.get(number)  # [passage, first word, end, end in the passage, covered]
        if chain and stop - length - chain[2] <= GAP:
            further = [end for end in ends if end > chain[3]]
            if further:
                end = min(further)
                chain[4] += min(length, end - chain[3])
                chain[2:4] = stop, end
                return
        open_chains[number] = chain = [number, stop - length, stop, min(ends), length]
        chains.append(chain)


def scan_licences(docs: DataFrame, phrases: Mapping[str, str] = PHRASES,
                  templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """Licences that whole texts (``doc_id``, ``text``) name or quote.

    ``phrases`` maps names of licences to labels, ``templates`` labels to
    passages. Words are runs of letters, digits and non-ASCII characters,
    regardless of the case of A to Z. Returns one row per document:
    ``n_words``; ``n_phrases``, the places where a phrase stands, and
    ``first_word`` and ``last_word``, the least and greatest of them (words
    count from 0); ``phrase_labels``; ``labels`` of phrases and of passages
    covered to at least ``SHARE``; ``spans``, those passages' places; and
    ``score``, the greatest share of a phrase or passage that is covered.

    NULL texts count as empty and have no finds; repeated rows give repeated
    results, other columns are ignored, and an empty table gives an empty one.
    """
    def make(batches):
        scanner = Scanner(phrases, templates)
        labels, sizes = scanner.labels, scanner.sizes
        for part in slices(batches, "text", WORDS_BYTES):
            columns = [[] for _ in range(8)]
            for n_words, places, chains in scanner.scan(part.column("text")):
                named = {labels[number] for _, number in places}
                shares = [(chain, chain[4] / sizes[chain[0]]) for chain in chains]
                found = [(chain, share) for chain, share in shares if share >= SHARE]
                starts = [at for at, _ in places]
                row = (n_words, len(places), min(starts, default=None), max(starts, default=None),
                       ",".join(sorted(named)),
                       ",".join(sorted(named | {labels[chain[0]] for chain, _ in found})),
                       1.0 if places else max((share for _, share in shares), default=0.0),
                       [{"label": labels[chain[0]], "start": chain[1], "stop": chain[2],
                         "share": share} for chain, share in found])
                for column, value in zip(columns, row):
                    column.append(value)
            yield [part.column("doc_id"), *columns]

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), make,
                       "doc_id bigint, n_words bigint, n_phrases bigint, first_word bigint, "
                       "last_word bigint, phrase_labels string, labels string, score double, "
                       "spans array<struct<label: string, start: bigint, stop: bigint, "
                       "share: double>>")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every row of ``documents``."""
    found = scan_licences(read_table(spark, data_dir, "documents"))
    return found.withColumnsRenamed({"n_phrases": "n_base", "phrase_labels": "base_labels"})
