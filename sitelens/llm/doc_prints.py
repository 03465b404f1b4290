"""Document fingerprints by weighted SimHash, and a search within a Hamming radius.

Every pair of neighbouring words is a term. Its hash votes on each bit of the
fingerprint, with the letters of both words as its weight, so that little
words count for little. Texts that share most terms differ in few bits.
"""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.batches import map_batches, slices
from sitelens.sources.tables import read_table

BITS = 128
MAX_WEIGHT = 40
COMMON_LETTERS = 7  # two words with no more bytes than this weigh one
RANGE_ROWS = 500      # documents of a range of ids, more in very large tables:
MAX_RANGES = 100_000  # bounds what is broadcast


def simhash(texts: pa.Array) -> np.ndarray:
    """Fingerprints as rows of packed bytes; texts without words get zeros."""
    n = len(texts)
    words = pc.ascii_split_whitespace(texts)
    owner = np.repeat(np.arange(n), np.diff(np.asarray(words.offsets)))
    coded = words.flatten().dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    sizes = pc.binary_length(coded.dictionary).to_numpy().astype(np.int64)
    full = sizes[codes] > 0
    codes, owner = codes[full], owner[full]
    out = np.zeros((n, BITS // 8), np.uint8)
    if not len(codes):
        return out
    digest = xxhash.xxh3_64_intdigest
    names = np.fromiter((digest(w) for w in coded.dictionary.to_pylist()), np.uint64)
    word, size = names[codes], np.minimum(sizes[codes], MAX_WEIGHT // 2)
    first = np.concatenate([[True], owner[1:] != owner[:-1]])
    before = np.where(first, np.uint64(0), np.roll(word, 1))
    weight = size + np.where(first, 0, np.roll(size, 1))
    weight = np.maximum(weight - COMMON_LETTERS, 1).astype(np.uint8)
    starts = np.flatnonzero(first)
    total = np.add.reduceat(weight, starts, dtype=np.int64)
    for part in range(BITS // 64):
        term = (before * np.uint64(0x9E3779B97F4A7C15)) ^ (word + np.uint64(part))
        term = (term ^ (term >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        term = (term ^ (term >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        term ^= term >> np.uint64(31)
        bits = np.unpackbits(term.view(np.uint8).reshape(-1, 8), axis=1)
        bits *= weight[:, None]
        votes = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
        out[owner[starts], part * 8:part * 8 + 8] = np.packbits(2 * votes > total[:, None], axis=1)
    return out


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of common terms that two fingerprints speak for, 0 to 1.

    The share of differing bits gives the angle between both texts' terms;
    its cosine is 1 for equal prints and about 0 for unrelated texts.
    """
    differ = np.bitwise_count(left ^ right).sum(1)
    return np.maximum(np.cos(np.pi * differ / BITS), 0.0)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (hexadecimal) of whole texts; NULL counts as empty."""
    def make(batches):
        for part in slices(batches, "text"):
            prints = simhash(part.column("text"))
            yield [part.column("doc_id"), [p.tobytes().hex() for p in prints]]

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), make,
                       "doc_id bigint, fingerprint string")


def within_radius(prints: DataFrame, queries: DataFrame, radius: int = 3,
                  spare_blocks: int = 2) -> DataFrame:
    """All fingerprints at most ``radius`` bits from each query fingerprint.

    Prints are cut into ``radius + spare_blocks`` blocks. Whatever ``radius``
    bits differ, ``spare_blocks`` blocks are equal, so a table per choice of
    that many blocks, sorted by them, finds every match. Returns ``query_id``,
    ``doc_id`` and ``bits``, each match once; equal prints are compared once.
    """
    blocks = radius + spare_blocks
    digits = BITS // 4
    edges = [digits * i // blocks for i in range(blocks + 1)]

    def tables(df, name):
        pieces = [F.substring("fingerprint", a + 1, b - a) for a, b in zip(edges, edges[1:])]
        keys = [F.concat(F.lit(f"{i}:"), *(pieces[c] for c in chosen))
                for i, chosen in enumerate(combinations(range(blocks), spare_blocks))]
        return (df.select("fingerprint").distinct()
                .select(F.col("fingerprint").alias(name), F.explode(F.array(*keys)).alias("key")))

    def halves(name):
        return [F.conv(F.substring(name, at, 8), 16, 10).cast("bigint")
                for at in range(1, digits, 8)]

    apart = sum((F.bit_count(a.bitwiseXOR(b)) for a, b in zip(halves("q"), halves("p"))),
                F.lit(0))
    near = (tables(queries, "q").join(tables(prints, "p"), "key").select("q", "p").distinct()
            .withColumn("bits", apart).where(F.col("bits") <= radius))
    return (near.join(queries.select(F.col("fingerprint").alias("q"),
                                     F.col("doc_id").alias("query_id")), "q")
            .join(prints.select(F.col("fingerprint").alias("p"), "doc_id"), "p")
            .select("query_id", "doc_id", "bits"))


def with_next(docs: DataFrame) -> DataFrame:
    """Documents dealt out by ranges of ids, each range closed by the next one's first.

    Rows (``doc_id``, ``text``, ``_range``, ``_closes``) are sorted within
    partitions, so a document's successor is the row after it. The last range
    is closed by the first document of all. Ranges hold about as many documents
    each, however far apart their ids lie.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    low, count = docs.agg(F.min("doc_id"), F.count("doc_id")).first()
    low, ranges = low or 0, max(1, min(MAX_RANGES, count // RANGE_ROWS))
    cuts = F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges + 1)], 4 * ranges)
    heads = np.array(sorted({low, *(docs.agg(cuts).first()[0] or [])}), np.int64)

    @F.pandas_udf("bigint")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(heads, ids.to_numpy(), "right") - 1)

    place = range_of(F.coalesce("doc_id", F.lit(low)))
    closers = [(int(head), (i or len(heads)) - 1) for i, head in enumerate(heads)]
    table = spark.createDataFrame(closers, "head bigint, closed bigint")
    dealt = (docs.join(F.broadcast(table), F.coalesce("doc_id", F.lit(low)) == F.col("head"), "left")
             .withColumn("_place", place)
             .withColumn("_to", F.explode(F.array_compact(F.array(
                 F.struct(F.col("_place").alias("_range"), F.lit(0).alias("_closes")),
                 F.when(F.col("closed").isNotNull(),
                        F.struct(F.col("closed").alias("_range"), F.lit(1).alias("_closes")))))))
             .select("doc_id", "text", "_to.*"))
    return dealt.repartition("_range").sortWithinPartitions("_range", "_closes", "doc_id")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fingerprints of ``documents`` answer to edits.

    The second half of each text gives way to the beginning of the next
    document. Returned are both fingerprints and how alike the document's is
    to the edited text's and to the next document's.
    """
    def make(batches):
        held = None
        for part in slices(batches, "text"):
            part = part.select(["doc_id", "text", "_range", "_closes"])
            if held is not None:
                part = pa.Table.from_batches([held, part]).combine_chunks().to_batches()[0]
            held = part.slice(part.num_rows - 1)
            ranges, closes = (part.column(c).to_numpy() for c in ("_range", "_closes"))
            # a row that closes a range only lends its text to the row before it
            rows = np.flatnonzero((closes[:-1] == 0) & (ranges[:-1] == ranges[1:]))
            if not len(rows):
                continue
            texts = part.column("text").to_pylist()
            sizes = [len(texts[i]) for i in rows]
            edited = [texts[i][:n - n // 2] + texts[i + 1][:n // 2] for i, n in zip(rows, sizes)]
            prints = simhash(part.column("text"))
            changed = simhash(pa.array(edited, pa.large_string()))
            yield [part.column("doc_id").take(pa.array(rows)), sizes,
                   [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                   [prints[i].tobytes().hex() for i in rows],
                   [p.tobytes().hex() for p in changed],
                   likeness(prints[rows], changed), likeness(prints[rows], prints[rows + 1])]

    return map_batches(with_next(read_table(spark, data_dir, "documents")), make,
                       "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                       "edited_fingerprint string, near_edited double, near_next double")
