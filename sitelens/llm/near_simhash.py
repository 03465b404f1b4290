"""Near-duplicate documents by SimHash and a byte-position index.

Two 64-bit fingerprints that differ in at most three bits share at least five
of their eight bytes at the same positions. Among any five positions, three
lie in the same half, so every such pair meets under one of eight keys made of
three positional bytes of one half. Pairs that meet are filtered by the number
of positional bytes they share, then verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.batches import buffers, map_batches, slices
from sitelens.llm.components import components
from sitelens.llm.storage import stored
from sitelens.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BLOCK = 4096  # fingerprints of one key that are compared at once
LOW_BITS = np.uint64(0x0101010101010101)


def _shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """XXH64 of each run of ``size`` words of a text joined by single spaces."""
    if not text:
        return np.zeros(0, np.uint64)
    gaps = np.flatnonzero(np.frombuffer(text, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(text)]
    digest = xxhash.xxh64_intdigest
    shingles = zip(starts, ends[size - 1:]) if len(ends) >= size else [(0, len(text))]
    return np.fromiter((digest(text[a:b], SEED) for a, b in shingles), np.uint64)


def _majorities(hashes: list[np.ndarray]) -> np.ndarray:
    """For each document's hashes the bits that more than half of them set."""
    out = np.zeros(len(hashes), np.uint64)
    sizes = np.array([len(h) for h in hashes])
    full = np.flatnonzero(sizes)
    if len(full):
        bits = np.unpackbits(np.concatenate(hashes).view(np.uint8).reshape(-1, 8), axis=1)
        first = np.cumsum(sizes[full]) - sizes[full]
        votes = np.add.reduceat(bits, first, axis=0, dtype=np.int32)
        out[full] = np.packbits(2 * votes > sizes[full, None], axis=1).view(np.uint64).ravel()
    return out


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the 64-bit fingerprint (as a signed ``bigint``) of whole texts."""
    def make(batches):
        for part in slices(batches, "text"):
            words = pc.ascii_split_whitespace(pc.ascii_lower(part.column("text")))
            joined = pc.binary_join(words, pa.scalar(" ", pa.large_string()))
            joined = pc.ascii_trim(joined, " ")
            flat, off = buffers(joined)
            raw = flat.tobytes()
            hashes = [_shingle_hashes(raw[a:b], shingle_words)
                      for a, b in zip(off[:-1].tolist(), off[1:].tolist())]
            yield [part.column("doc_id"), pa.array(_majorities(hashes).view(np.int64))]

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), "text"), make,
                       "doc_id bigint, fp bigint")


def _near(left: np.ndarray, right: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs share enough positional bytes and differ in few enough bits."""
    differ = left ^ right
    spread = differ | (differ >> np.uint64(4))
    spread |= spread >> np.uint64(2)
    spread |= spread >> np.uint64(1)
    shared = 8 - np.bitwise_count(spread & LOW_BITS)
    return (shared >= 8 - max_bits) & (np.bitwise_count(differ) <= max_bits)


def _spanning_links(prints: np.ndarray, nodes: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links that join what is near within one group, one fewer than its members at most."""
    left = np.arange(len(prints))
    out = []
    while len(left):
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            some, front = front[:64], front[64:]
            near = _near(prints[some][:, None], prints[left][None, :], max_bits)
            hit = near.any(0)
            if hit.any():
                by = some[near[:, hit].argmax(0)]
                out.append(np.stack([nodes[by], nodes[left[hit]]]))
                front = np.concatenate([front, left[hit]])
                left = left[~hit]
    return out


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits``.

    ``prints`` holds distinct fingerprints ``fp`` with their ``node``. Pairs
    that are joined through others are left out, so the links of a group grow
    with its size and not with its square.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the index is complete for up to {MAX_BITS} bits")
    keys = []
    for half in (range(4), range(4, 8)):
        for places in combinations(half, 3):
            mask = sum(0xFF << (8 * p) for p in places)
            signed = mask - (1 << 64) if mask >> 63 else mask
            keys.append(F.struct(F.lit(len(keys)).alias("position"),
                                 F.col("fp").bitwiseAND(F.lit(signed)).alias("bytes")))
    index = prints.select("node", "fp", F.explode(F.array(*keys)).alias("key"))
    index = index.select("node", "fp", F.xxhash64("key.position", "key.bytes").alias("key"))
    sizes = index.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    # a key with many fingerprints is compared block by block, in separate tasks
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    met = (index.join(sizes, "key").withColumn("blocks", blocks).withColumn("mine", mine)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("node", "fp", F.xxhash64("key", F.least("mine", "other"),
                                            F.greatest("mine", "other")).alias("key")))

    def make(batches):
        rest = None
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy() for c in ("key", "node", "fp")])
            rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
            cut = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
            rest = rows[:, cut:]
            yield from _grouped(rows[:, :cut], max_bits)
        if rest is not None:
            yield from _grouped(rest, max_bits)

    grouped = met.repartition("key").sortWithinPartitions("key").select("key", "node", "fp")
    return map_batches(grouped, make, "a bigint, b bigint")


def _grouped(rows: np.ndarray, max_bits: int):
    """Links within runs of equal keys; small runs are compared all at once."""
    if not rows.shape[1]:
        return
    key, node, prints = rows[0], rows[1], rows[2].view(np.uint64)
    starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    sizes = np.diff(np.append(starts, len(key)))
    small = np.repeat(sizes <= 8, sizes)
    out = []
    for lag in range(1, 8):
        left = np.flatnonzero(small[lag:] & (key[lag:] == key[:-lag]))
        near = left[_near(prints[left], prints[left + lag], max_bits)]
        out.append(np.stack([node[near], node[near + lag]]))
    for at in np.flatnonzero(sizes > 8):
        run = slice(starts[at], starts[at] + sizes[at])
        out += _spanning_links(prints[run], node[run], max_bits)
    links = np.concatenate(out, axis=1)
    if links.shape[1]:
        yield [pa.array(links[0]), pa.array(links[1])]


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits``.

    Returns ``doc_id``, ``fp`` and ``component_id``, the least ``doc_id``
    reachable by links. Texts without words (NULL ones too) share fingerprint
    zero. Repeated rows stay; rows without an id belong to no component and
    other columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(marked.where("doc_id is not null").groupBy("fp")
                      .agg(F.min("doc_id").alias("node")), "distinct")
    joined = components(near_links(distinct, max_bits))
    label = (distinct.join(joined, "node", "left")
             .select("fp", F.coalesce("component", "node").alias("component_id")))
    return (marked.join(label, "fp", "left")
            .select("doc_id", "fp",
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id"))
                    .alias("component_id")))


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                max_bits: int = MAX_BITS) -> DataFrame:
    """Keep the document with the least ``doc_id`` of each near-duplicate group.

    All columns stay. Of repeated rows with one id one stays; rows without an
    id belong to no group and all stay.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    firsts = groups.where("doc_id = component_id").select("doc_id").distinct()
    return (docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id is null")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                         "component_id")
