"""BPE encoding and decoding with a word lexicon kept as a minimal automaton.

The most frequent words of the corpus are merged once. Their ids are the
outputs of an acyclic automaton in which words share prefixes and suffixes;
executors memory-map it from one file. Words it does not know are merged
exactly, so the result never depends on what the lexicon holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.batches import (WORDS_BYTES, binary_array, buffers, gather_runs,
                                     map_batches, slices)
from sitelens.llm.bpe import Bpe, PairTable, byte_letters, load
from sitelens.llm.storage import mapped_array, read_source, share_array, stored
from sitelens.sources.tables import read_table

LEXICON_WORDS = 65_536


class Automaton:
    """Minimal acyclic automaton over words in order; gives a word's number.

    An arc's output is the number of words that come before all words through
    it; along a path the outputs add up to the word's place in the list.
    """

    def __init__(self, arcs: PairTable, target, output, final):
        self.arcs, self.target, self.output, self.final = arcs, target, output, final

    @classmethod
    def build(cls, words: list[bytes]) -> "Automaton":
        """Words must be distinct and sorted; equal tails are shared as they close."""
        states: dict[tuple, int] = {}
        made: list[tuple] = []  # (final, ((byte, state), ...))
        open_: list[list] = [[False, []]]  # the path of the latest word

        def close(depth: int, last: bytes) -> None:
            while len(open_) > depth + 1:
                final, arcs = open_.pop()
                state = (final, tuple(arcs))
                if state not in states:
                    states[state] = len(made)
                    made.append(state)
                open_[-1][1].append((last[len(open_) - 1], states[state]))

        last = b""
        for word in words:
            same = 0
            while same < min(len(word), len(last)) and word[same] == last[same]:
                same += 1
            close(same, last)
            open_.extend([False, []] for _ in word[same:])
            open_[-1][0] = True
            last = word
        close(0, last)
        made.append((open_[0][0], tuple(open_[0][1])))

        below = np.zeros(len(made), np.int64)  # words that end at or under a state
        left, right, target, output = [], [], [], []
        for state, (final, arcs) in enumerate(made):
            count = int(final)
            for byte, to in arcs:
                left.append(state)
                right.append(byte)
                target.append(to)
                output.append(count)
                count += int(below[to])
            below[state] = count
        return cls(PairTable(left, right), np.array(target, np.int64),
                   np.array(output, np.int64), np.array([f for f, _ in made], np.int64))

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Each word's place in the list, -1 for words that are not in it."""
        flat, off = buffers(words)
        lengths = np.diff(off)
        out = np.full(len(lengths), -1, np.int64)
        rows = np.arange(len(lengths))
        state = np.full(len(lengths), len(self.final) - 1)
        total = np.zeros(len(lengths), np.int64)
        step = 0
        while len(rows):
            ended = lengths[rows] == step
            done = ended & (self.final[state] == 1)
            out[rows[done]] = total[done]
            rows, state, total = rows[~ended], state[~ended], total[~ended]
            arc = self.arcs.find(state, flat[off[rows] + step])
            live = arc >= 0
            rows, arc = rows[live], arc[live]
            state, total = self.target[arc], total[live] + self.output[arc]
            step += 1
        return out


class Lexicon:
    """Frequent words with their ids, stored as one flat array."""

    def __init__(self, blob: np.ndarray):
        lengths = blob[1:1 + blob[0]]
        parts = np.split(blob[1 + blob[0]:], np.cumsum(lengths)[:-1])
        table, target, output, final, self.ends, self.ids = parts
        self.automaton = Automaton(PairTable(None, None, table.reshape(2, -1)),
                                   target, output, final)

    @staticmethod
    def compile(words: list[str], bpe: Bpe) -> np.ndarray:
        """The flat array of a lexicon over these words."""
        ordered = sorted({w.encode() for w in words})
        ids, ends = bpe.merge(pa.array(ordered, pa.large_binary()))
        automaton = Automaton.build(ordered)
        parts = [automaton.arcs.table.ravel(), automaton.target, automaton.output,
                 automaton.final, ends, ids.astype(np.int64)]
        return np.concatenate([[len(parts)], [len(p) for p in parts], *parts]).astype(np.int64)

    def __call__(self, words: pa.Array):
        """Flat ids and offsets of the words it knows, and which those are."""
        number = self.automaton.numbers(words)
        known = number >= 0
        ends = np.concatenate([self.ends, self.ends[-1:]])  # an empty run for the rest
        ids, out = gather_runs(self.ids, ends, np.where(known, number, len(ends) - 2))
        return ids.astype(np.int32), out, known


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each run of letters between spaces occurs, over whole texts."""
    def make(batches):
        for part in slices(batches, "text", WORDS_BYTES):
            counts = pc.value_counts(pc.split_pattern(part.column("text"), " ").flatten())
            word = counts.field("values")
            plain = pc.match_substring_regex(word, r"^\p{L}+$")
            yield [word.filter(plain), counts.field("counts").filter(plain)]

    parts = map_batches(docs.select("text"), make, "word string, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def share_lexicon(docs: DataFrame, source: str, size: int = LEXICON_WORDS) -> str:
    """Compile the most frequent words, ``size`` at most, and send them to the executors.

    Words enter by how often they occur, in steps of a sixteenth of a power of
    two; the step that would pass ``size`` stays out whole. So the driver sees
    a short histogram and the chosen words, however many words there are.
    """
    step = F.floor(F.log2("n") * 16)
    counts = stored(word_counts(docs), "words")
    least, total = None, 0
    for row in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):
        total += row["count"]
        if total > size:
            break
        least = row["step"]
    chosen = [] if least is None else counts.where(step >= least).select("word").collect()
    words = [" " + r["word"] for r in chosen]
    return share_array(docs.sparkSession, Lexicon.compile(words, load(source)), "lexicon")


def token_bytes(bpe: Bpe) -> tuple[np.ndarray, np.ndarray]:
    """The bytes each token id stands for: flat bytes and offsets."""
    byte_of = {c: b for b, c in enumerate(byte_letters())}
    names = {i: t for t, i in bpe.library.get_vocab(with_added_tokens=True).items()}
    special = set(bpe.special.values())
    rows = [names.get(i, "") for i in range(max(names) + 1)]
    parts = [t.encode() if i in special else bytes(byte_of[c] for c in t)
             for i, t in enumerate(rows)]
    return (np.frombuffer(b"".join(parts), np.uint8),
            np.concatenate([[0], np.cumsum([len(p) for p in parts])]))


def decode(ids: np.ndarray, ends: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> pa.Array:
    """Texts of id runs; bytes that are no UTF-8 become replacement characters."""
    flat, byte_ends = gather_runs(*table, ids)
    out = binary_array(flat, byte_ends[ends])
    try:
        return out.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array([b.decode(errors="replace") for b in out.to_pylist()],
                        pa.large_string())


def encode_and_decode(docs: DataFrame, source: str, lexicon: str | None = None) -> DataFrame:
    """Token ids of whole texts and the text they decode to.

    One row per document: ``doc_id``, ``n_tokens``, ``token_ids`` (packed
    little-endian 32-bit) and ``decoded``. NULL texts count as empty; other
    columns are ignored. ``lexicon`` names a shared lexicon.
    """
    shared = docs.sparkSession.sparkContext.broadcast(source)  # one tokenizer file

    def make(batches):
        bpe = load(shared.value)
        table = token_bytes(bpe)
        known = Lexicon(mapped_array(lexicon)) if lexicon else None
        for part in slices(batches, "text", WORDS_BYTES):
            ids, ends = bpe.encode(part.column("text"), known)
            packed = binary_array(ids.astype("<u4").view(np.uint8), ends * 4)
            text = decode(ids, ends, table)
            yield [part.column("doc_id"), pa.array(np.diff(ends)), packed.cast(pa.binary()),
                   text.cast(pa.string())]

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), make,
                       "doc_id bigint, n_tokens bigint, token_ids binary, decoded string")


def encoded_documents(spark: SparkSession, data_dir: str,
                      tokenizer_path: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents")
    source = read_source(tokenizer_path, "byte_bpe_50k.json")
    coded = encode_and_decode(docs, source, share_lexicon(docs, source))
    return coded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
