"""Document quality by regularised quadratic discriminant analysis.

Each text is reduced to a few statistics of its characters, words and lines.
Both classes get a mean and a covariance matrix of these, the latter shrunk
towards the pooled one and towards its diagonal. A document's score is the
probability that follows from the difference of the two log densities, whose
Mahalanobis distances use Cholesky factors computed once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.batches import buffers, map_batches, slices, with_score
from sitelens.llm.labels import held_out, training_rows
from sitelens.sources.tables import read_table

SAMPLE_PER_CLASS = 20_000  # labelled rows the class moments are taken from
ACCEPT = 0.3

STATISTICS = ("letters", "capitals", "digits", "marks", "spaces", "accents", "log_bytes",
              "word_length", "word_spread", "marked_words", "distinct_words", "top_word",
              "distinct_pairs", "line_length", "distinct_lines", "sentence_ends")

# Shares usual in prose, in the order used below. A text is read as if so many
# units of usual prose came with it, so that a few odd characters or words of a
# very short text prove little.
USUAL_KINDS = (0.78, 0.02, 0.005, 0.02, 0.16, 0.02)
USUAL_MARKED, USUAL_DISTINCT, USUAL_TOP, USUAL_PAIRS = 0.02, 0.8, 0.06, 0.97
USUAL_LINES, USUAL_STOPS = 0.97, 0.08
ADDED_UNITS = 8


def _class_table() -> np.ndarray:
    """Character class of each byte: 0 letter, 1 capital, 2 digit, 3 mark, 4 space, 5 accent."""
    table = np.full(256, 3)
    table[97:123], table[65:91], table[48:58] = 0, 1, 2
    table[[9, 10, 11, 12, 13, 32]] = 4
    table[128:] = 5
    return table


def _distinct(owner: np.ndarray, codes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of distinct codes of each owner and how often the commonest occurs."""
    if not len(codes):
        return np.zeros(n), np.zeros(n)
    order = np.lexsort((codes, owner))
    owner, codes = owner[order], codes[order]
    new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (codes[1:] != codes[:-1])])
    starts = np.flatnonzero(new)
    runs = np.diff(np.append(starts, len(codes)))
    top = np.zeros(n)
    np.maximum.at(top, owner[starts], runs)
    return np.bincount(owner[starts], minlength=n), top


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of :data:`STATISTICS` per text; every value is finite.

    Shares are put on a log-odds scale and sizes on a log scale, which brings
    both classes nearer to normal distributions. Empty texts get the values
    of a text with nothing in it.
    """
    n = len(texts)
    flat, off = buffers(texts)
    sizes = np.diff(off)
    owner = np.repeat(np.arange(n), sizes)
    kinds = np.bincount(owner * 6 + _class_table()[flat], minlength=6 * n).reshape(n, 6)

    def share(part, whole, usual):
        rest = np.maximum(whole - part, 0)
        return np.log((part + ADDED_UNITS * usual) / (rest + ADDED_UNITS * (1 - usual)))

    words = pc.ascii_split_whitespace(texts)
    bounds = np.asarray(words.offsets).astype(np.int64)
    word = words.flatten()
    of_word = np.repeat(np.arange(n), np.diff(bounds))
    lengths = pc.binary_length(word).to_numpy(zero_copy_only=False)
    full = lengths > 0
    coded = word.dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)[full]
    marked = pc.match_substring_regex(coded.dictionary, r"[^\w\s.,]|\d")
    marked = marked.to_numpy(zero_copy_only=False)[codes]
    of_word, lengths = of_word[full], lengths[full]
    count = np.bincount(of_word, minlength=n)
    some = np.maximum(count, 1)
    mean = np.bincount(of_word, lengths, n) / some
    spread = np.sqrt(np.maximum(np.bincount(of_word, lengths.astype(float) ** 2, n) / some
                                - mean ** 2, 0))
    distinct, top = _distinct(of_word, codes, n)
    together = of_word[1:] == of_word[:-1]
    pairs, _ = _distinct(of_word[1:][together], (codes[1:] * (len(coded.dictionary) + 1)
                                                 + codes[:-1])[together], n)
    lines = pc.split_pattern(texts, "\n")
    of_line = np.repeat(np.arange(n), np.diff(np.asarray(lines.offsets)))
    line_codes = lines.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
    line_count = np.bincount(of_line, minlength=n)
    distinct_lines, _ = _distinct(of_line, line_codes, n)
    stops = np.bincount(owner[np.isin(flat, (33, 46, 63))], minlength=n)
    return np.column_stack([
        *(share(kinds[:, k], sizes, usual) for k, usual in enumerate(USUAL_KINDS)),
        np.log1p(sizes), np.log1p(mean), np.log1p(spread),
        share(np.bincount(of_word, marked, n), count, USUAL_MARKED),
        share(distinct, count, USUAL_DISTINCT), share(top, count, USUAL_TOP),
        share(pairs, np.maximum(count - 1, 0), USUAL_PAIRS),
        np.log1p(sizes / np.maximum(line_count, 1)),
        share(distinct_lines, line_count, USUAL_LINES), share(stops, count, USUAL_STOPS)])


@dataclass
class Discriminant:
    """Class means, inverse Cholesky factors, log determinants and prior odds."""

    means: np.ndarray
    factors: np.ndarray
    log_dets: np.ndarray
    log_odds: float

    @classmethod
    def fit(cls, rows: np.ndarray, label: np.ndarray, prior: float,
            pooled: float = 0.1, diagonal: float = 0.05) -> "Discriminant":
        """Fit on rows of statistics.

        ``pooled`` is the weight of the covariance over both classes and
        ``diagonal`` that of the class's own diagonal; a class with few rows
        leans on the pooled matrix more.
        """
        width = rows.shape[1]
        parts = [rows[label == value] for value in (0, 1)]
        means = np.stack([p.mean(0) if len(p) else rows.mean(0) for p in parts])
        centred = rows - means[label]
        both = centred.T @ centred / max(1, len(rows))
        factors, dets = [], []
        for value, part in enumerate(parts):
            off = part - means[value]
            own = off.T @ off / max(1, len(part))
            weight = max(pooled, width / (width + len(part)))
            cov = (1 - weight) * own + weight * both
            cov = (1 - diagonal) * cov + diagonal * np.diag(np.diag(cov))
            cov += 1e-3 * np.eye(width)
            lower = np.linalg.cholesky(cov)
            factors.append(np.linalg.inv(lower))
            dets.append(2 * np.log(np.diag(lower)).sum())
        return cls(means, np.stack(factors), np.array(dets), float(np.log(prior / (1 - prior))))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        density = [-0.5 * (((rows - m) @ f.T) ** 2).sum(1) - 0.5 * d
                   for m, f, d in zip(self.means, self.factors, self.log_dets)]
        odds = np.clip(density[1] - density[0] + self.log_odds, -500, 500)
        return 1 / (1 + np.exp(-odds))


def fit_quality(docs: DataFrame, labels: DataFrame,
                per_class: int = SAMPLE_PER_CLASS) -> Discriminant | None:
    """Learn from labelled documents; ``labels`` holds ``doc_id`` and ``quality`` (0 or 1).

    At most ``per_class`` labelled rows of each class outside the held-out
    fold are read. None without rows of both classes.
    """
    width = len(STATISTICS)

    def make(batches):
        for part in slices(batches, "text"):
            rows = statistics(part.column("text"))
            ends = pa.array(np.arange(len(rows) + 1) * width, pa.int32())
            yield [part.column("label"), pa.ListArray.from_arrays(ends, pa.array(rows.ravel()))]

    chosen = training_rows(labels, "quality", per_class)  # bounded by per_class
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = map_batches(sample.select("text", "label"), make,
                       "label int, stats array<double>").toPandas()
    label = rows["label"].to_numpy(int)
    if len(set(label)) < 2:
        return None
    counts = {r["quality"]: r["count"] for r in
              labels.where(~held_out()).groupBy("quality").count().collect()}
    return Discriminant.fit(np.stack(rows["stats"]), label,
                            counts[1] / (counts[0] + counts[1]))


def score_quality(docs: DataFrame, labels: DataFrame, name: str = "score") -> DataFrame:
    """Add the quality score of whole texts as column ``name``.

    Every row and column stays, repeated rows included. NULL texts count as
    empty. Without labelled rows of both classes every score is 0.5.
    """
    model = fit_quality(docs, labels)
    if model is None:
        return docs.withColumn(name, F.lit(0.5))
    return with_score(docs, name, lambda: lambda texts: model.score(statistics(texts)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and verdict of every row of ``documents``."""
    scores = score_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                           read_table(spark, data_dir, "labels"))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
