"""Removing repeated passages with a logarithmic family of suffix arrays.

Every start of a passage belongs to an anchor: the run of 32 bytes with the
least hash among those the passage holds. Equal passages have equal anchors,
so only the suffixes at anchors are indexed, one in about 35 bytes. Suffixes
are dealt out by anchor and arrive in corpus order. Each batch becomes a
sorted array that is scanned against the levels kept so far; levels of like
size are merged, so a suffix is moved a logarithmic number of times.

Where the text around an anchor equals that of an earlier one, all its
passages are repeats. Where only a part can be equal, the passages
themselves are fetched and compared start by start.

Anchors that very many texts share, such as a byline, are not kept together:
their suffixes are dealt out by the text around them as well, and their
passages by their own hashes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.batches import binary_array, buffers, map_batches, slices
from sitelens.llm.storage import stored
from sitelens.sources.tables import read_table

PASSAGE = 100
ANCHOR = 32
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
FULL, PART, COMMON = 1, 2, 3
CROWD = 20_000  # suffixes of one anchor that a task may hold; each takes about 5 KB
SHARE = 16      # one text in so many is looked at for common anchors


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x ^ np.uint64(salt)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        row = np.full(size, np.uint64(base))
        row[0] = 1
        out.append(np.multiply.accumulate(row))
    return out[0], out[1]


_LETTERS = mixed(np.arange(1, 257, dtype=np.uint64), 0x51ED270B)


class Rolling:
    """Hashes of any stretch of a byte array in constant time."""

    def __init__(self, flat: np.ndarray):
        size = 1 << max(20, int(len(flat) + 1).bit_length())
        up, self.down = _powers(size)
        self.sums = np.zeros(len(flat) + 1, np.uint64)
        np.cumsum(_LETTERS[flat] * up[:len(flat)], out=self.sums[1:])

    def __call__(self, start, end):
        return (self.sums[end] - self.sums[start]) * self.down[start]

    def all(self, length: int) -> np.ndarray:
        """Hash of the ``length`` bytes from each position."""
        n = len(self.sums) - length
        return (self.sums[length:] - self.sums[:n]) * self.down[:n]


def anchored(flat: np.ndarray, off: np.ndarray, passage: int = PASSAGE):
    """Runs of passage starts that share an anchor, within each text.

    Returns per run the anchor's hash, a hash of all text its passages cover,
    the text's number, the first start in that text and the number of starts.
    """
    none = np.zeros(0, np.int64)
    if len(flat) < passage:
        return none.view(np.uint64), none.view(np.uint64), none, none, none
    roll = Rolling(flat)
    grams = mixed(roll.all(ANCHOR))
    width = passage - ANCHOR + 1
    least, span = grams, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
    n = len(least)
    valid = np.zeros(n + 1, np.int8)
    long = np.flatnonzero(np.diff(off) >= passage)
    valid[off[long]] += 1
    stop = off[long + 1] - passage + 1
    valid[stop] -= 1
    valid = np.cumsum(valid[:n], dtype=np.int8) > 0
    new = np.ones(n, bool)
    # a new run starts where the least hash changes or the anchor is left behind
    new[1:] = (least[1:] != least[:-1]) | (grams[:n - 1] == least[:-1])
    new[off[long]] = True
    starts = np.flatnonzero(new & valid)
    ends = np.append(starts[1:], n)
    text = np.searchsorted(off, starts, "right") - 1
    ends = np.minimum(ends, off[text + 1] - passage + 1)
    around = mixed(roll(starts, ends + passage - 1), 0x2545F491) + (ends - starts).astype(np.uint64)
    return least[starts], around, text, starts - off[text], ends - starts


class Levels:
    """Sorted arrays of the suffixes seen so far, each about twice the next."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, rows: np.ndarray) -> np.ndarray:
        """Scan a batch against all levels, then keep what is new.

        Columns: anchor, surroundings, document, copy, start, count, asked.
        Rows are in corpus order. Returns those whose surroundings came before.
        """
        order = np.lexsort((np.arange(rows.shape[1]), rows[1], rows[0]))
        rows = rows[:, order]
        same = np.zeros(rows.shape[1], bool)
        same[1:] = (rows[:2, 1:] == rows[:2, :-1]).all(0)
        head = np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
        seen = same & (rows[2:5] != rows[2:5, head]).any(0)  # a repeated row is no repeat
        fresh = ~same
        for level in self.levels:
            at = np.searchsorted(level[0], rows[0])
            end = np.searchsorted(level[0], rows[0], "right")
            known = np.zeros(len(at), bool)
            step, open_ = at.copy(), np.flatnonzero(end > at)
            while len(open_):  # surroundings are sorted within an anchor: halve the range
                low, high = step[open_], end[open_]
                middle = (low + high) // 2
                here = level[1, middle]
                equal = here == rows[1, open_]
                hit = open_[equal]
                known[hit] = True
                seen[hit] |= (level[2:5, middle[equal]] != rows[2:5, hit]).any(0)
                less = here < rows[1, open_]
                step[open_] = np.where(less, middle + 1, low)
                end[open_] = np.where(less, high, middle)
                open_ = open_[~equal & (step[open_] < end[open_])]
            fresh &= ~known
            end = np.searchsorted(level[0], rows[0], "right")
            part = ~known & (end > at)
            rows[6, part] |= 1
            mark = np.zeros(level.shape[1] + 1, np.int64)
            np.add.at(mark, at[part], 1)
            np.add.at(mark, end[part], -1)
            level[6] |= np.cumsum(mark[:-1]) > 0
        out = rows[:, seen]
        rows = rows[:, fresh]
        if rows.shape[1]:
            self._push(rows)
        return out

    def _push(self, rows: np.ndarray) -> None:
        self._ask(rows)
        self.levels.append(rows)
        while len(self.levels) > 1 and self.levels[-2].shape[1] < 2 * self.levels[-1].shape[1]:
            both = np.concatenate([self.levels.pop(), self.levels.pop()], axis=1)
            self.levels.append(both[:, np.lexsort((both[1], both[0]))])

    @staticmethod
    def _ask(rows: np.ndarray) -> None:
        """Mark suffixes whose anchor also has other surroundings."""
        twin = rows[0, 1:] == rows[0, :-1]
        rows[6, 1:] |= twin
        rows[6, :-1] |= twin

    def asked(self) -> np.ndarray:
        """First suffixes of anchors that were seen with different surroundings."""
        return np.concatenate([np.zeros((7, 0), np.int64),
                               *(level[:, level[6] > 0] for level in self.levels)], axis=1)


def common_anchors(docs: DataFrame, crowd: int = CROWD) -> np.ndarray:
    """Anchors with more than about ``crowd`` suffixes, judged by a share of the texts.

    There is at most one per ``crowd`` suffixes. Results do not depend on the
    choice, only how the work is dealt out.
    """
    def make(batches):
        for part in slices(batches, "text"):
            anchor, count = np.unique(anchored(*buffers(part.column("text")))[0],
                                      return_counts=True)
            yield [pa.array(anchor.view(np.int64)), pa.array(count)]

    some = docs.where(F.pmod(F.xxhash64("doc_id", "copy"), F.lit(SHARE)) == 0).select("text")
    counts = map_batches(some, make, "anchor bigint, n bigint").groupBy("anchor")
    rows = counts.agg(F.sum("n").alias("n")).where(F.col("n") > crowd // SHARE).collect()
    return np.sort(np.array([r["anchor"] for r in rows], np.int64))


def _suffixes(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """Anchored suffixes of all texts; repeats within a batch are known at once."""
    def make(batches):
        for part in slices(batches, "text"):
            anchor, around, text, start, count = anchored(*buffers(part.column("text")))
            doc, copy = (part.column(c).to_numpy()[text] for c in ("doc_id", "copy"))
            order = np.lexsort((start, copy, doc, around, anchor))
            a, b = anchor[order], around[order]
            repeat = np.zeros(len(order), bool)
            repeat[order[1:]] = (a[1:] == a[:-1]) & (b[1:] == b[:-1])
            head = np.maximum.accumulate(np.where(repeat[order], 0, np.arange(len(order))))
            first = np.empty(len(order), np.int64)
            first[order] = order[head]
            own = (doc == doc[first]) & (copy == copy[first]) & (start == start[first])
            keep = ~repeat | ~own  # a repeated row is the same document
            # known repeats only pass through: they are spread evenly
            shared = np.isin(anchor.view(np.int64), common)
            key = np.where(shared, mixed(anchor ^ mixed(around)), anchor)
            key = np.where(repeat, mixed((doc * 1_000_003 + start).view(np.uint64)), key)
            yield [pa.array(x[keep]) for x in (key.view(np.int64), around.view(np.int64),
                                               doc, copy, start, count,
                                               np.where(repeat, FULL, shared * COMMON))]

    docs = docs.select("doc_id", "copy", "text")
    return map_batches(docs, make, "anchor bigint, around bigint, doc_id bigint, copy bigint, "
                                   "start bigint, count bigint, kind int")


def _matched(suffixes: DataFrame) -> DataFrame:
    """Repeated suffixes (FULL) and those whose passages are to be compared, within
    their anchor (PART) or, for common anchors, one by one (COMMON)."""
    names = ["anchor", "around", "doc_id", "copy", "start", "count"]

    def emit(rows, kind):
        return [pa.array(rows[i]) for i in (0, 2, 3, 4, 5)] + [pa.array(
            np.broadcast_to(kind, rows.shape[1]))]

    def make(batches):
        levels = Levels()
        for batch in batches:
            kind = batch.column("kind").to_numpy()
            rows = np.stack([batch.column(c).to_numpy() for c in names]
                            + [np.where(kind == COMMON, 2, 0)])
            known = kind == FULL
            yield emit(rows[:, known], FULL)
            yield emit(levels.add(rows[:, ~known]), FULL)
        asked = levels.asked()
        yield emit(asked, np.where(asked[6] >= 2, COMMON, PART))

    ordered = suffixes.repartition("anchor").sortWithinPartitions("doc_id", "copy", "start")
    return map_batches(ordered, make, "anchor bigint, doc_id bigint, copy bigint, start bigint, "
                                      "count bigint, kind int")


def _fetched(docs: DataFrame, asked: DataFrame, passage: int) -> DataFrame:
    """The text under suffixes that have to be compared."""
    lists = asked.groupBy("doc_id", "copy").agg(
        F.collect_list(F.struct("anchor", "start", "count")).alias("asked"))

    def make(batches):
        for part in slices(batches, "text"):
            flat, off = buffers(part.column("text"))
            asked = part.column("asked")
            text = np.repeat(np.arange(len(asked)), np.diff(np.asarray(asked.offsets)))
            anchor, start, count = (x.to_numpy() for x in asked.flatten().flatten())
            low = off[text] + start
            size = count + passage - 1
            ends = np.concatenate([[0], np.cumsum(size)])
            body = flat[np.repeat(low - ends[:-1], size) + np.arange(ends[-1])]
            doc, copy = (part.column(c).to_numpy()[text] for c in ("doc_id", "copy"))
            yield [pa.array(anchor), pa.array(doc), pa.array(copy), pa.array(start),
                   binary_array(body, ends).cast(pa.binary())]

    texts = docs.select("doc_id", "copy", "text")
    return map_batches(texts.join(lists, ["doc_id", "copy"]), make,
                       "anchor bigint, doc_id bigint, copy bigint, start bigint, body binary")


def _compared(fetched: DataFrame, passage: int) -> DataFrame:
    """Spans of passages that start with an equal one before them, by anchor."""
    def spans(part: pa.Table):
        flat, off = buffers(part.column("body").combine_chunks())
        if not len(flat):
            return
        row = np.repeat(np.arange(part.num_rows), np.diff(off) - passage + 1)
        first = np.concatenate([[0], np.cumsum(np.diff(off) - passage + 1)])
        at = np.arange(len(row)) - first[row]
        anchor, doc, copy, start = (part.column(c).to_numpy()
                                    for c in ("anchor", "doc_id", "copy", "start"))
        where = off[row] + at
        print_ = mixed(Rolling(flat)(where, where + passage)) ^ anchor[row].view(np.uint64)
        order = np.argsort(print_, kind="stable")  # rows are in corpus order
        later = np.zeros(len(row), bool)
        later[order[1:]] = print_[order[1:]] == print_[order[:-1]]
        twin = np.zeros(part.num_rows, bool)  # of a repeated row, which is no repeat
        twin[1:] = np.all([x[1:] == x[:-1] for x in (anchor, doc, copy, start)], axis=0)
        hits = np.flatnonzero(later & ~twin[row])
        if not len(hits):
            return
        cut = np.ones(len(hits), bool)
        cut[1:] = (np.diff(hits) > 1) | (row[hits[1:]] != row[hits[:-1]])
        begin, end = hits[cut], hits[np.append(np.flatnonzero(cut)[1:], len(hits)) - 1]
        low = start[row[begin]] + at[begin]
        yield [pa.array(doc[row[begin]]), pa.array(copy[row[begin]]), pa.array(low),
               pa.array(low + end - begin + passage)]

    def make(batches):
        held = None
        for batch in batches:
            part = pa.Table.from_batches([batch])
            part = part if held is None else pa.concat_tables([held, part])
            keys = part.column("anchor").to_numpy()
            if len(keys):
                cut = int(np.searchsorted(keys, keys[-1]))
                held = part.slice(cut)
                yield from spans(part.slice(0, cut))
        if held is not None:
            yield from spans(held)

    ordered = (fetched.repartition("anchor")
               .sortWithinPartitions("anchor", "doc_id", "copy", "start"))
    return map_batches(ordered, make, "doc_id bigint, copy bigint, low bigint, high bigint")


def _compared_singly(fetched: DataFrame, passage: int) -> DataFrame:
    """Passages that start earlier too, each dealt out by its own hashes."""
    def make(batches):
        for part in (b.slice(at, 4096) for b in batches for at in range(0, b.num_rows, 4096)):
            flat, off = buffers(part.column("body"))
            sizes = np.diff(off) - passage + 1
            row = np.repeat(np.arange(part.num_rows), sizes)
            at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            where, roll = off[row] + at, Rolling(flat)
            doc, copy, start = (part.column(c).to_numpy()[row] for c in ("doc_id", "copy", "start"))
            yield [pa.array(x) for x in (
                mixed(roll(where, where + passage)).view(np.int64),
                mixed(roll(where, where + passage // 2), 0x2545F491).view(np.int64),
                doc, copy, start + at)]

    each = map_batches(fetched, make, "whole bigint, half bigint, doc_id bigint, copy bigint, "
                                      "low bigint")
    place = F.struct("doc_id", "copy", "low")
    first = (each.groupBy("whole", "half").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where("first < last").select("whole", "half", "first"))
    return (each.join(first, ["whole", "half"]).where(place > F.col("first"))
            .select("doc_id", "copy", "low", (F.col("low") + passage).alias("high")))


def remove_repeats(docs: DataFrame, passage: int = PASSAGE, crowd: int = CROWD) -> DataFrame:
    """Cut every byte covered by a passage that also starts earlier in the corpus.

    Texts are read as UTF-8 bytes in ascending order of ``doc_id``; a passage
    is any ``passage`` bytes within one document. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept`` (the
    remaining bytes) for every row. NULL texts count as empty. Repeated rows
    are one document and get the same result; rows without an id come first.
    ``rest`` carries the other columns along as a struct. Anchors with more than
    about ``crowd`` suffixes are spread over tasks.
    """
    if passage < 2 * ANCHOR:
        raise ValueError(f"passages have at least {2 * ANCHOR} bytes")
    others = [docs[c] for c in docs.columns if c not in ("doc_id", "text")]
    docs = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-2**63)).alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"),
                       F.struct(*(others or [F.lit(0).alias("none")])).alias("rest"))
    repeated = docs.groupBy("doc_id").count().where("count > 1").limit(1).count()
    copy = F.xxhash64("text") if repeated else F.lit(0).cast("bigint")
    docs = docs.withColumn("copy", copy)
    common = common_anchors(docs, crowd)
    found = stored(_matched(_suffixes(docs, common)), "suffixes")
    whole = found.where(F.col("kind") == FULL).select(
        "doc_id", "copy", F.col("start").alias("low"),
        (F.col("start") + F.col("count") + passage - 1).alias("high"))
    partial = _compared(_fetched(docs, found.where(F.col("kind") == PART), passage), passage)
    if len(common):
        single = _fetched(docs, found.where(F.col("kind") == COMMON), passage)
        partial = partial.unionByName(_compared_singly(single, passage))
    spans = (whole.unionByName(partial).groupBy("doc_id", "copy")
             .agg(F.collect_list(F.struct("low", "high")).alias("spans")))

    def make(batches):
        for part in slices(batches, "text"):
            flat, off = buffers(part.column("text"))
            spans = part.column("spans").fill_null([])
            text = np.repeat(np.arange(len(spans)), np.diff(np.asarray(spans.offsets)))
            low, high = (x.to_numpy() for x in spans.flatten().flatten())
            depth = np.zeros(len(flat) + 1, np.int32)
            np.add.at(depth, off[text] + low, 1)
            np.add.at(depth, off[text] + high, -1)
            gone = np.cumsum(depth[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            begins[off[:-1][np.diff(off) > 0]] = gone[off[:-1][np.diff(off) > 0]]
            removed, runs = (np.diff(np.concatenate([[0], np.cumsum(m)])[off])
                             for m in (gone, begins))
            size = np.diff(off)
            kept = binary_array(flat[~gone], np.concatenate([[0], np.cumsum(size - removed)]))
            yield [part.column("doc_id"), size, removed, runs, kept.cast(pa.binary()),
                   part.column("rest")]

    rest = docs.schema["rest"].dataType.simpleString()
    cut = map_batches(docs.join(spans, ["doc_id", "copy"], "left"), make,
                      "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
                      f"kept binary, rest {rest}")
    return cut.withColumn("doc_id", F.when(F.col("doc_id") > -2**63, F.col("doc_id")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """The same documents with repeated passages cut from their texts.

    All columns stay; ``n_chars``, if there is one, counts what is left.
    Characters that lost some of their bytes go altogether.
    """
    cut = remove_repeats(docs)

    def make(batches):
        for batch in batches:
            kept = batch.column("kept")
            try:
                text = kept.cast(pa.string())
            except pa.ArrowInvalid:
                text = pa.array([b.decode(errors="ignore") for b in kept.to_pylist()], pa.string())
            yield [batch.column("doc_id"), text, batch.column("rest")]

    rest = cut.schema["rest"].dataType.simpleString()
    texts = map_batches(cut.select("doc_id", "kept", "rest"), make,
                        f"doc_id bigint, text string, rest {rest}")
    columns = {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return texts.select(*(columns.get(c, F.col("rest")[c]).alias(c) for c in docs.columns))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated passages take from each row of ``documents``."""
    cut = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))
