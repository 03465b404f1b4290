"""Packing tokenised documents into fixed-length training sequences.

Documents longer than a sequence give full sequences and one remainder. The
histogram of remainder lengths, whose size is fixed by the sequence length,
feeds a cutting-stock program (:mod:`sitelens.llm.cutting_stock`) on Spark's
driver. Its patterns are then handed out to the pieces by their rank within
their length class, so the assignment itself runs on the executors and no
piece list ever passes through one place.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitelens.llm.batches import WORDS_BYTES, map_batches, slices
from sitelens.llm.bpe import load
from sitelens.llm.cutting_stock import plan
from sitelens.llm.storage import read_source, stored
from sitelens.sources.tables import read_table

SEQUENCE_TOKENS = 2048
UNIT = 8      # tokens per length class of the cutting-stock program
BUNDLE = 512  # most tokens of short pieces that are packed as one
EXACT_LENGTHS = 64  # up to so many different lengths are packed without rounding
ROWS_PER_RANKING = 100_000

PIECE_SCHEMA = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, "
                "doc_tokens bigint")


def cut_documents(docs: DataFrame, source: str, capacity: int, end_id: int,
                  with_ids: bool) -> DataFrame:
    """Tokenise documents and cut them into pieces of at most ``capacity`` ids."""
    shared = docs.sparkSession.sparkContext.broadcast(source)  # one tokenizer file
    end = np.array([end_id], "<u4").tobytes()
    size = capacity * 4

    def make(batches):
        bpe = load(shared.value)
        for part in slices(batches, "text", WORDS_BYTES):
            ids, ends = bpe.encode(part.column("text"))
            raw = memoryview(ids.astype("<u4").tobytes())
            rows = []
            for doc, a, b in zip(part.column("doc_id").to_pylist(),
                                 ends[:-1].tolist(), ends[1:].tolist()):
                total = b - a + 1
                whole = raw[4 * a:4 * b]
                for at in range(0, 4 * total, size):
                    piece = whole[at:at + size]
                    length = min(capacity, total - at // 4)
                    if len(piece) < 4 * length:
                        piece = bytes(piece) + end
                    rows.append((doc, at // 4, length, zlib.crc32(piece), total,
                                 bytes(piece) if with_ids else None))
            columns = list(zip(*rows))
            yield columns if with_ids else columns[:5]

    schema = PIECE_SCHEMA + (", token_ids binary" if with_ids else "")
    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), make, schema)


def _slots(bins: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Rows (class, first rank, pieces a sequence, first sequence), by class and rank.

    The pattern list is bounded by the number of length classes, so is this.
    """
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, times in bins:
        for size, count in pattern.items():
            rows.append((size, used.get(size, 0), count, sequence))
            used[size] = used.get(size, 0) + count * times
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _items(lengths: np.ndarray, counts: np.ndarray, unit: int) -> np.ndarray:
    """What the program packs: pieces, or bundles of equally short ones.

    A bundle has as many pieces as lose least by rounding up to whole classes.
    Rows (length, first rank, pieces an item, class, first item of the class).
    """
    rows, used = [], np.zeros(lengths.max(initial=0) // unit + BUNDLE // unit + 2, np.int64)
    for length, count in zip(lengths.tolist(), counts.tolist()):
        sizes = range(1, max(1, BUNDLE // length) + 1)
        many = min(sizes, key=lambda k: (-k * length % unit / k, k))
        whole = count // many * many
        for first, pieces, each in ((0, whole, many), (whole, count - whole, 1)):
            if pieces:
                kind = -(-each * length // unit)
                rows.append((length, first, each, kind, used[kind]))
                used[kind] += pieces // each
    return np.array(rows, np.int64).reshape(-1, 5)


def assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces."""
    spark = pieces.sparkSession
    pieces = pieces.withColumn("_class", F.col("length").cast("int"))
    histogram = pieces.groupBy("_class").count().orderBy("_class").collect()
    sizes = np.array([r["_class"] for r in histogram], np.int64)
    counts = np.array([r["count"] for r in histogram], np.int64)
    # few different lengths leave nothing to fill the gaps that rounding makes
    unit = 1 if len(sizes) <= EXACT_LENGTHS else UNIT
    items = _items(sizes, counts, unit)
    ends = np.append(items[1:, 1], 0)  # of an item row: the next one's first rank, or all pieces
    ends = np.where(ends > 0, ends, counts[np.searchsorted(sizes, items[:, 0])])
    demand = np.bincount(items[:, 3], (ends - items[:, 1]) // items[:, 2]).astype(np.int64)
    kinds = np.flatnonzero(demand)
    slots = _slots(plan(kinds, demand[kinds], capacity // unit))

    # rank within a class: number small shares of it, then add the shares before
    shares = max(1, int(counts.sum()) // ROWS_PER_RANKING)
    pieces = pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "start"), F.lit(shares)))
    before = (pieces.groupBy("_class", "_share").count()
              .select("_class", "_share", F.coalesce(
                  F.sum("count").over(Window.partitionBy("_class").orderBy("_share")
                                      .rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0)).alias("_before")))
    inside = F.row_number().over(
        Window.partitionBy("_class", "_share").orderBy("doc_id", "start")) - 1
    ranked = (pieces.withColumn("_inside", inside).join(before, ["_class", "_share"])
              .withColumn("_rank", F.col("_before") + F.col("_inside")))
    if not len(slots):
        return ranked.select(*[c for c in pieces.columns if c[0] != "_"],
                             F.lit(0).cast("bigint").alias("sequence_id"),
                             F.lit(0).cast("bigint").alias("offset"))

    keys = (slots[:, 0] << 44) + slots[:, 1]
    item_keys = (items[:, 0] << 44) + items[:, 1]
    names = [c for c in ranked.columns if c[0] != "_"]

    def make(batches):
        for batch in batches:
            size, rank = (batch.column(c).to_numpy().astype(np.int64)
                          for c in ("_class", "_rank"))
            item = items[np.searchsorted(item_keys, (size << 44) + rank, "right") - 1]
            number = item[:, 4] + (rank - item[:, 1]) // item[:, 2]
            row = slots[np.searchsorted(keys, (item[:, 3] << 44) + number, "right") - 1]
            yield [*(batch.column(c) for c in names),
                   pa.array(row[:, 3] + (number - row[:, 1]) // row[:, 2])]

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                       for f in ranked.schema if f.name in names)
    placed = map_batches(ranked.select(*names, "_class", "_rank"), make,
                         schema + ", sequence_id bigint")
    ahead = (Window.partitionBy("sequence_id")
             .orderBy(F.desc("length"), "doc_id", "start")
             .rowsBetween(Window.unboundedPreceding, -1))
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(ahead), F.lit(0)))


def pack(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 1,
         with_ids: bool = False) -> DataFrame:
    """Pack documents (``doc_id``, ``text``) into sequences of ``capacity`` ids.

    Every document is its token ids followed by ``end_id``. One row per piece:
    its document, first id, length, the CRC-32 of its ids, the document's ids
    in all, and where it lies; ``with_ids`` adds the ids themselves (packed
    little-endian 32-bit). A NULL or empty text holds the end id alone,
    repeated rows are packed as often as they occur, other columns are
    ignored, and an empty table gives no rows. ``tokenizer`` is the text of a
    ``tokenizers`` JSON file.
    """
    pieces = cut_documents(docs, tokenizer, capacity, end_id, with_ids)
    if not with_ids:
        return assign_sequences(stored(pieces, "pieces"), capacity)
    # places are worked out without the ids, which then move once at most
    pieces = stored(pieces.withColumn("piece", F.monotonically_increasing_id()), "pieces")
    placed = assign_sequences(pieces.drop("token_ids"), capacity)
    return (pieces.select("piece", "token_ids").join(placed.hint("shuffle_hash"), "piece")  # no sort
            .select(*[c for c in placed.columns if c != "piece"], "token_ids"))


def packed_documents(spark: SparkSession, data_dir: str,
                     tokenizer_path: str | None = None) -> DataFrame:
    """The whole ``documents`` table packed into training sequences."""
    source = read_source(tokenizer_path, "word_bpe_49k.json")
    return pack(read_table(spark, data_dir, "documents"), source)
