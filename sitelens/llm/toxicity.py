"""Toxicity scores that see through disguised spelling.

A word written with digits, signs, gaps or drawn-out letters is treated as the
noisy form of a plain one. Each of its characters opens several readings; the
Viterbi path through this lattice under a character model of the whole corpus
is the restored word. Signs at the edges of a word may be marks or letters; each
such reading is one more word of the text. Words then count as evidence by how
much more often they (or their first letters, for inflected forms) occur in
toxic documents. Spaces are dropped only where that makes a word which is
already known as evidence, so neighbouring words teach nothing together.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.batches import binary_array, buffers, gather_runs, map_batches, slices, with_score
from sitelens.llm.labels import held_out, training_rows
from sitelens.llm.storage import stored
from sitelens.sources.tables import read_table

SAMPLE_PER_CLASS = 20_000  # labelled rows the word evidence is taken from
MODEL_WORDS = 50_000       # strongest pieces of evidence kept
MIN_EVIDENCE = 30.0        # likelihood ratio statistic, about one in ten million by chance
MIN_WEIGHT = math.log(30)  # how many times as often in toxic documents
REJECT = 0.5

# Letters that a character can stand for in disguised spelling, besides itself.
READINGS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t",
            "8": "b", "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c",
            "<": "c", "&": "a", "#": "h", "*": "aeiou"}
EDGES = " \t\r\n\v\f.,;:?\"'`~^*#%&-_=()[]{}<>/\\"
MARKS = "".join(c for c in EDGES if c not in READINGS)  # never a letter
LONGEST = 64  # characters of a word that can be evidence; longer strings are no words
KINDS = (0, 4, 5, 6)  # whole words, then their first letters
SYMBOLS = 27


def letter_counts(docs: DataFrame) -> np.ndarray:
    """How often each run of three letters occurs in all texts (0: no letter)."""
    codes = np.zeros(256, np.int64)
    codes[97:123] = codes[65:91] = np.arange(1, 27)

    def make(batches):
        total = np.zeros(SYMBOLS ** 3, np.int64)
        for part in slices(batches, "text"):
            c = codes[buffers(part.column("text"))[0]]
            runs = (c[:-2] * SYMBOLS + c[1:-1]) * SYMBOLS + c[2:]
            total += np.bincount(runs, minlength=len(total))
        seen = np.flatnonzero(total)
        yield [pa.array(seen), pa.array(total[seen])]

    out = np.zeros(SYMBOLS ** 3)
    parts = map_batches(docs.select("text"), make, "run bigint, n bigint")
    for row in parts.groupBy("run").agg(F.sum("n").alias("n")).collect():  # 27^3 at most
        out[row["run"]] = row["n"]
    return out


class Restorer:
    """Most likely plain spelling of a disguised word."""

    def __init__(self, counts: np.ndarray):
        table = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS) + 0.1
        pairs = table.sum(2, keepdims=True)
        self.cost = (-np.log(table / pairs)).tolist()
        self.known: dict[str, str] = {}

    def __call__(self, word: str, whole: bool = False) -> str:
        """The plain spelling; if ``whole``, each sign that can be a letter is one."""
        key = " " + word if whole else word
        if key not in self.known:
            if len(self.known) > 200_000:
                self.known.clear()
            self.known[key] = self._decode(word, whole)
        return self.known[key]

    @staticmethod
    def _lattice(word: str, whole: bool):
        """For each run of one character, its readings with their channel costs."""
        at = 0
        while at < len(word):
            end = at
            while end < len(word) and word[end] == word[at]:
                end += 1
            char, run = word[at], end - at
            letters = char if "a" <= char <= "z" else READINGS.get(char, "")
            options = []
            for letter in letters:
                swap = 0.0 if letter == char else 1.0
                if run <= 2:
                    options.append((letter * run, swap * run))
                if run > 1:  # a drawn-out letter stands for one or two
                    options += [(letter, swap + 1.0 + (run <= 2) * 7)]
                if run > 2:
                    options += [(letter * 2, 2 * swap + 2.0)]
            if not ("a" <= char <= "z" or whole and letters):
                options.append(("", 8.0 if char.isdigit() else 4.0 if letters else 0.5))
            yield options
            at = end

    def _decode(self, word: str, whole: bool) -> str:
        paths = {(0, 0): (0.0, "")}
        for options in self._lattice(word, whole):
            ahead: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, text) in paths.items():
                for letters, price in options:
                    x, y, total = a, b, cost + price
                    for letter in letters:
                        z = ord(letter) - 96
                        total += self.cost[x][y][z]
                        x, y = y, z
                    best = ahead.get((x, y))
                    if best is None or total < best[0]:
                        ahead[x, y] = (total, text + letters)
            paths = ahead
        return min((cost + self.cost[a][b][0], text) for (a, b), (cost, text) in paths.items())[1]


def _odd(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which words hold signs, digits or drawn-out letters, and which hold letters."""
    flat, off = buffers(words)
    odd = np.zeros(len(flat) + 1, bool)
    odd[:-1] = ((flat < 97) | (flat > 122)) & (flat < 128)
    drawn = np.flatnonzero((flat[2:] == flat[1:-1]) & (flat[1:-1] == flat[:-2]))
    inside = drawn + 2 < off[np.searchsorted(off, drawn, "right")] if len(drawn) else drawn
    odd[drawn[inside] if len(drawn) else drawn] = True
    letters = np.zeros(len(flat) + 1, bool)
    letters[:-1] = (flat >= 97) & (flat <= 122)
    some, any_letter = (np.diff(np.concatenate([[0], np.cumsum(m)])[off]) > 0
                        for m in (odd, letters))
    return some, any_letter


def plain_words(chunks: pa.Array, restore: Restorer, whole: bool = False) -> pa.Array:
    """Lower-case words without outer marks; disguised ones are restored."""
    words = chunks if whole else pc.utf8_trim(pc.utf8_lower(chunks), EDGES)
    odd, letters = _odd(words)
    rows = np.flatnonzero(odd)
    if not len(rows):
        return words
    fixed = [restore(w, whole or not some)
             for w, some in zip(words.take(pa.array(rows)).to_pylist(), letters[rows])]
    return pc.replace_with_mask(words, pa.array(odd), pa.array(fixed, words.type))


def _edge_readings(chunks: pa.Array, restore: Restorer) -> tuple[np.ndarray, list[str]]:
    """Words whose outer signs are letters ("<lown"), with the chunks they come from."""
    wide = pc.utf8_trim(pc.utf8_lower(chunks), MARKS)
    rows = np.flatnonzero(pc.not_equal(wide, pc.utf8_trim(wide, EDGES)).to_numpy(False))
    of, out = [], []
    for row, word in zip(rows, wide.take(pa.array(rows)).to_pylist()):
        inner = word.strip(EDGES)
        low = word.index(inner) if inner else 0
        high = low + len(inner) if inner else len(word)
        # the signs next to the word may be letters, those further out brackets
        for a in range(max(0, low - 2), low + 1):
            for b in range(high, min(len(word), high + 2) + 1):
                if b - a > len(inner):
                    of.append(row)
                    out.append(restore(word[a:b].rstrip("!"), True))
    return np.array(of, np.int64), out


def _look_alikes() -> np.ndarray:
    """A class for each byte; letters that one sign can stand for share theirs.

    0 is for signs that are never letters. Bytes of other alphabets stand for themselves.
    """
    kin = np.arange(256, dtype=np.uint8)
    kin[:97] = kin[123:128] = 0
    for letters in READINGS.values():
        group = kin[[ord(c) for c in letters]]
        kin[np.isin(kin, group)] = group.min()
    for sign, letters in READINGS.items():
        kin[ord(sign)] = kin[ord(letters[0])]
    return kin


KIN = _look_alikes()


def _outlines(words: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Classes of each word's characters without repeats, equal for all its disguises.

    Also the number of runs of one character, and the first character (0: none).
    """
    flat, off = buffers(words)
    owner = np.repeat(np.arange(len(words)), np.diff(off))
    letters = KIN[flat] > 0
    flat, owner = flat[letters], owner[letters]

    def changes(values: np.ndarray) -> np.ndarray:
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
        return new

    first = np.zeros(len(words), np.uint8)
    first[owner[::-1]] = flat[::-1]
    classes = KIN[flat]
    kept = changes(classes)
    sizes = np.bincount(owner[kept], minlength=len(words))
    return (binary_array(classes[kept], np.concatenate([[0], np.cumsum(sizes)])),
            np.bincount(owner[changes(flat)], minlength=len(words)), first)


class SpacedWords:
    """Finds known words that are written with gaps, however many and wide.

    Neighbouring pieces are joined for as long as they can still become one of
    the words, which the outline of their characters tells without decoding.
    """

    def __init__(self, words: list[str]):
        outlines, runs, _ = _outlines(pa.array(words, pa.large_string()))
        names = set(outlines.to_pylist()) - {b""}
        self.whole = pa.array(sorted(names), pa.large_binary())
        self.starts = pa.array(sorted({n[:i + 1] for n in names for i in range(len(n))}),
                               pa.large_binary())
        # a run of one letter spans at most five pieces once longer ones are cut
        self.most_runs = 5 * int(runs.max(initial=0))

    def __call__(self, owner: np.ndarray, codes: np.ndarray,
                 chunks: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Texts and numbers of the joined pieces, and the joined pieces as written.

        Pieces of digits alone are numbers and make no word with each other.
        """
        names = pc.utf8_trim(pc.utf8_lower(chunks), MARKS)
        bare = pc.utf8_rtrim(names, "!")
        pieces = names = pc.if_else(pc.equal(bare, ""), names, bare)
        outlines, runs, first = _outlines(pieces)
        digits = number = pc.utf8_is_digit(pieces).to_numpy(False)
        some = runs[codes] > 0
        owner, codes = self._cut_runs(owner[some], codes[some], np.where(runs == 1, first, 0))
        at = np.flatnonzero(pc.is_in(outlines, self.starts).to_numpy(False)[codes])
        word, length, step = codes[at], runs, 0
        owners, found, texts, total = [owner[:0]], [codes[:0]], [names[:0]], 0
        while len(at):
            step += 1
            inside = at + step < len(codes)
            at, word = at[inside], word[inside]
            inside = owner[at + step] == owner[at]
            at, word = at[inside], word[inside]
            pairs, word = np.unique(word * len(pieces) + codes[at + step], return_inverse=True)
            left, right = pairs // len(pieces), pairs % len(pieces)
            names = pc.binary_join_element_wise(
                names.take(pa.array(left)), pieces.take(pa.array(right)), pa.scalar("", names.type))
            length, digits = length[left] + runs[right], digits[left] & number[right]
            outlines = _outlines(names)[0]
            hits = np.flatnonzero(pc.is_in(outlines, self.whole).to_numpy(False) & ~digits)
            place = np.full(len(names), -1)
            place[hits] = total + np.arange(len(hits))
            done = place[word] >= 0
            owners.append(owner[at[done]])
            found.append(place[word[done]])
            texts.append(names.take(pa.array(hits)))
            total += len(hits)
            alive = pc.is_in(outlines, self.starts).to_numpy(False) & (length <= self.most_runs)
            at, word = at[alive[word]], word[alive[word]]
        return np.concatenate(owners), np.concatenate(found), pa.concat_arrays(texts)

    @staticmethod
    def _cut_runs(owner: np.ndarray, codes: np.ndarray,
                  lone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keep three pieces of each run of one letter: more of them read the same."""
        letter = lone[codes]
        same = (letter[1:] == letter[:-1]) & (letter[1:] > 0) & (owner[1:] == owner[:-1])
        keep = np.ones(len(codes), bool)
        keep[3:] = ~(same[2:] & same[1:-1] & same[:-2])
        return owner[keep], codes[keep]


Words = tuple[np.ndarray, np.ndarray, pa.Array]


def document_words(texts: pa.Array, restore: Restorer,
                   spaced: SpacedWords | None = None) -> tuple[Words, Words | None]:
    """Document and word number of each word, and the distinct restored words.

    First the words as they are spaced, also with signs for their outer
    letters; then those of ``spaced`` that pieces make together ("a b c", "ab c").
    """
    split = pc.ascii_split_whitespace(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(np.asarray(split.offsets)))
    coded = split.flatten().dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    chunks = coded.dictionary
    words = plain_words(chunks, restore)
    of, edged = _edge_readings(chunks, restore)
    order = np.argsort(codes, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=len(chunks)))])
    places, runs = gather_runs(order, ends, of)
    spread = np.repeat(np.arange(len(of)), np.diff(runs))
    written = (np.concatenate([owner, owner[places]]),
               np.concatenate([codes, len(words) + spread]),
               pa.concat_arrays([words, pa.array(edged, words.type)]))
    if spaced is None:
        return written, None
    with_gaps, joined, names = spaced(owner, codes, chunks)
    return written, (with_gaps, joined, plain_words(names, restore, True).cast(words.type))


def _piece(words: pa.Array, kind: int) -> pa.Array:
    """The words themselves, or their first letters where they have more than those."""
    if not kind:
        return words
    long = pc.greater(pc.utf8_length(words), kind - 1)
    return pc.if_else(long, pc.utf8_slice_codeunits(words, 0, kind), pa.scalar("", words.type))


@dataclass
class Evidence:
    """Weights of words and beginnings of words, and the odds they add up to."""

    counts: np.ndarray
    words: dict[int, tuple[list[str], list[float]]] = field(default_factory=dict)
    spaced: SpacedWords = field(default_factory=lambda: SpacedWords([]))
    slope: float = 1.0
    base: float = -2.0

    def sums(self, texts: pa.Array, restore: Restorer) -> np.ndarray:
        """Weight of all distinct evidence in each text."""
        written, joined = document_words(texts, restore, self.spaced)
        out = np.zeros(len(texts))
        for kind, (names, weights) in self.words.items():
            pairs = []
            for owner, codes, words in (written, joined) if kind == 0 else (written,):
                at = pc.index_in(_piece(words, kind), pa.array(names, words.type))
                at = pc.fill_null(at, -1).to_numpy()[codes]
                hit = np.flatnonzero(at >= 0)
                pairs.append(owner[hit] * len(names) + at[hit])
            pairs = np.unique(np.concatenate(pairs))
            out += np.bincount(pairs // len(names), np.array(weights)[pairs % len(names)],
                               len(texts))
        return out

    def score(self, sums: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.base + self.slope * np.log1p(sums), -30, 30)))


def _word_evidence(sample: DataFrame, counts: np.ndarray, sizes: dict[int, int]) -> Evidence:
    """Words and beginnings that occur in far more toxic documents than others."""
    def make(batches):
        restore = Restorer(counts)
        for part in slices(batches, "text"):
            label = part.column("label").to_numpy()
            owner, codes, words = document_words(part.column("text"), restore)[0]
            for kind in KINDS:
                coded = _piece(words, kind).dictionary_encode()
                piece = coded.indices.to_numpy().astype(np.int64)[codes]
                n = len(coded.dictionary)
                pairs = np.unique(owner * n + piece)
                toxic = np.bincount(pairs % n, label[pairs // n], n).astype(np.int64)
                every = np.bincount(pairs % n, minlength=n)
                yield [pa.array(np.full(n, kind)), coded.dictionary, pa.array(toxic),
                       pa.array(every - toxic)]

    seen = (map_batches(sample, make, "kind int, piece string, toxic bigint, clean bigint")
            .where(F.length("piece").between(1, LONGEST)).groupBy("kind", "piece")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    part = sizes[1] / (sizes[0] + sizes[1])
    total = F.col("toxic") + F.col("clean")
    ratio = 2 * (F.col("toxic") * F.log(F.col("toxic") / (total * part))
                 + F.when(F.col("clean") > 0, F.col("clean") * F.log(
                     F.col("clean") / (total * (1 - part)))).otherwise(0.0))
    weight = (F.log((F.col("toxic") + 0.5) / (sizes[1] + 1))
              - F.log((F.col("clean") + 0.5) / (sizes[0] + 1)))
    strong = (seen.where("toxic > 0").withColumn("ratio", ratio).withColumn("weight", weight)
              .where((F.col("ratio") >= MIN_EVIDENCE) & (F.col("weight") > MIN_WEIGHT))
              .orderBy(F.desc("ratio"), "kind", "piece").limit(MODEL_WORDS).collect())
    model = Evidence(counts)
    for row in strong:
        names, weights = model.words.setdefault(row["kind"], ([], []))
        names.append(row["piece"])
        weights.append(row["weight"])
    model.spaced = SpacedWords(model.words.get(0, ([], []))[0])
    return model


def _fit_odds(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Logistic regression of one variable by Newton's method, slightly regularised."""
    design = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (y - p) - 0.1 * beta
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        beta = beta + np.linalg.solve(curve, slope)
    return float(beta[0]), float(max(beta[1], 0))


def fit_toxicity(docs: DataFrame, labels: DataFrame,
                 per_class: int = SAMPLE_PER_CLASS) -> Evidence | None:
    """Learn from labelled documents; ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1).

    The character model is taken from all texts, the word evidence from at
    most ``per_class`` labelled rows of each class outside the held-out fold.
    None without rows of both classes.
    """
    chosen = training_rows(labels, "toxic", per_class)  # bounded by per_class
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = stored(sample.select("text", "label"), "sample")
    sizes = {0: 0, 1: 0} | {r["label"]: r["count"]
                            for r in sample.groupBy("label").count().collect()}
    if not (sizes[0] and sizes[1]):
        return None
    model = _word_evidence(sample, letter_counts(docs), sizes)

    def weigh(batches):
        restore = Restorer(model.counts)
        for part in slices(batches, "text"):
            yield [part.column("label"), pa.array(model.sums(part.column("text"), restore))]

    found = map_batches(sample, weigh, "label int, weight double").toPandas()
    model.base, model.slope = _fit_odds(np.log1p(found["weight"].to_numpy()),
                                        found["label"].to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, name: str = "score") -> DataFrame:
    """Add the toxicity score of whole texts as column ``name``.

    Every row and column stays, repeated rows included. NULL texts count as
    empty. Without labelled rows of both classes every score is 0.
    """
    model = fit_toxicity(docs, labels)
    if model is None:
        return docs.withColumn(name, F.lit(0.0))

    def make():
        restore = Restorer(model.counts)
        return lambda texts: model.score(model.sums(texts, restore))

    return with_score(docs, name, make)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every row of ``documents``."""
    scores = score_toxicity(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                            read_table(spark, data_dir, "labels"))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= REJECT).cast("int").alias("predicted"))
