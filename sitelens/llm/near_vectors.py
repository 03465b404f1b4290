"""Near-duplicate embeddings by iterative quantisation and multi-index tables.

Rotations learnt from a sample turn vectors into balanced binary codes. The
codes are cut into short pieces; two vectors meet if any piece is equal. All
vectors that meet are compared by their exact cosine, so the codes decide only
who meets, never who is linked.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.batches import map_batches
from sitelens.llm.components import components
from sitelens.llm.storage import stored
from sitelens.sources.tables import read_table

COSINE = 0.9
SAMPLE = 20_000  # vectors the rotations are learnt from
MISSES = 0.02    # share of pairs right at the threshold that may never meet
BLOCK = 1024     # vectors of one piece that are compared at once
MOST_TABLES = 100  # beyond these, codes are taken without centring


def learn_rotations(centred: np.ndarray, bits: int, rounds: int = 30,
                    seed: int = 7) -> np.ndarray:
    """Projections whose signs are ``bits`` code bits.

    Each rotation starts at random and is then turned towards the corners its
    own codes name, which spreads the variance evenly over the bits.
    """
    rng = np.random.default_rng(seed)
    width = centred.shape[1]
    parts = []
    while sum(p.shape[1] for p in parts) < bits:
        turn, _ = np.linalg.qr(rng.normal(size=(width, width)))
        for _ in range(rounds):
            codes = np.where(centred @ turn >= 0, 1.0, -1.0)
            left, _, right = np.linalg.svd(centred.T @ codes)
            turn = left @ right
        parts.append(turn)
    return np.concatenate(parts, axis=1)[:, :bits]


def table_plan(vectors: int, cosine: float, sample: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Bits of a piece, number of pieces and the centre for so many vectors.

    Pieces grow with the logarithm of the table, so that the number of
    vectors that meet by chance stays level; enough pieces are taken for a
    pair right at the threshold to meet in one of them. Seen from the centre
    of vectors that share a direction, such a pair has a smaller cosine, which
    depends on how far along that direction it lies.
    """
    bits = min(30, max(6, math.ceil(math.log2(max(2, vectors))) - 5))
    mean = sample.mean(0)
    along = 2 * sample @ mean - mean @ mean
    seen = np.clip((cosine - along) / np.maximum(1 - along, 1e-9), -1, 1)
    same = (1 - np.arccos(seen) / math.pi) ** bits
    plain = (1 - math.acos(cosine) / math.pi) ** bits
    tables = math.ceil(math.log(MISSES) / math.log(1 - plain))
    most = max(MOST_TABLES, tables)
    while tables <= most and ((1 - same) ** tables).mean() > MISSES:
        tables += 1
    if tables > most:  # nearly all vectors point one way
        return bits, math.ceil(math.log(MISSES) / math.log(1 - plain)), np.zeros_like(mean)
    return bits, tables, mean


def _block_links(rows: dict[str, np.ndarray], table: int, cosine: float):
    """Counts and links within one group of vectors that share a piece.

    A pair counts only in the first table in which it meets.
    """
    unit, codes, node, size = (rows[c] for c in ("unit", "codes", "node", "size"))
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    half = rows["half"]
    if half.any():  # two blocks of a large group: pairs inside either are met elsewhere
        near &= half[:, None] != half[None, :]
    if not near.any():
        return None
    first = near.copy()
    a, b = np.nonzero(near)
    if table:
        met = (codes[a, :table] == codes[b, :table]).any(1)
        first[a[met], b[met]] = False
    links = first @ size
    label = np.arange(len(node))
    while True:  # least neighbour of the neighbours, until nothing changes
        low = np.minimum(label, np.where(near, label, len(node)).min(1))
        low = np.minimum(low, low[low])
        if (low == label).all():
            break
        label = low
    keep = near.any(1)
    return node[keep], links[keep], node[label[keep]]


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``) whose cosine is at least ``cosine``.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (least id reachable) and ``kept`` for every row.
    Vectors that are NULL, zero or hold NULL or non-finite values link with
    nothing, nor do vectors of different length with each other. Equal vectors
    are compared as one and counted as many; other columns are ignored.
    """
    table = vectors.select(F.col("vec_id").cast("bigint"),
                           F.col("embedding").cast("array<double>").alias("v"))
    sound = (F.col("vec_id").isNotNull() & F.col("v").isNotNull()
             & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x)
                        & (F.abs(x) < float("inf")))
             & F.exists("v", lambda x: x != 0))
    table = stored(table.withColumn("v", F.when(sound, F.col("v"))), "vectors")
    # equal vectors become one; + 0.0 makes both zeros equal
    alike = F.transform("v", lambda x: x + 0.0)
    distinct = stored(table.where("v is not null").groupBy(alike.alias("v"))
                      .agg(F.min("vec_id").alias("node"), F.count("*").alias("size")), "distinct")
    count, width = distinct.agg(F.count("*"), F.max(F.size("v"))).first()
    if not count:
        return table.select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                            F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    def unit_rows(column) -> np.ndarray:
        """Vectors of length one, padded with zeros to the widest."""
        ends = np.asarray(column.offsets).astype(np.int64)
        sizes = np.diff(ends)
        out = np.zeros((len(column), width))
        out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
        out /= np.abs(out).max(1, keepdims=True)
        return out / np.linalg.norm(out, axis=1, keepdims=True)

    sample = distinct.orderBy(F.xxhash64("node")).limit(SAMPLE).select("v").toArrow()
    sample = sample.column("v").combine_chunks()
    sample = unit_rows(sample)
    bits, tables, mean = table_plan(count, cosine, sample)
    turn = learn_rotations(sample - mean, bits * tables)
    places = 1 << np.arange(bits)

    def index(batches):
        for batch in batches:
            unit = unit_rows(batch.column("v"))
            signs = ((unit - mean) @ turn >= 0).reshape(len(unit), tables, bits)
            codes = (signs @ places).astype(np.int32)
            ends = pa.array(np.arange(len(unit) + 1) * tables, pa.int32())
            yield [batch.column("node"), batch.column("size"), batch.column("v"),
                   pa.ListArray.from_arrays(ends, pa.array(codes.ravel()))]

    coded = stored(map_batches(distinct, index, "node bigint, size bigint, v array<double>, "
                                                "codes array<int>"), "codes")
    spread = coded.select("*", F.posexplode("codes").alias("table", "piece"))
    spread = spread.withColumn("length", F.size("v"))
    group = ["table", "piece", "length"]
    sizes = (spread.groupBy(*group).agg(F.count("*").alias("n")).where("n > 1")
             .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")))
    # large groups are compared block against block, each pair of blocks by itself
    met = (spread.join(sizes, group)
           .withColumn("mine", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("node", "size", "v", "codes", "table",
                   F.when(F.col("mine") == F.col("other"), 0)
                   .when(F.col("mine") < F.col("other"), 1).otherwise(2).alias("half"),
                   F.xxhash64(*group, F.least("mine", "other"),
                              F.greatest("mine", "other")).alias("key")))

    def compare(batches):
        held = None
        for batch in batches:
            part = pa.Table.from_batches([batch])
            part = part if held is None else pa.concat_tables([held, part])
            keys = part.column("key").to_numpy()
            if not len(keys):
                continue
            cut = int(np.searchsorted(keys, keys[-1]))
            held = part.slice(cut)
            yield from _groups(part.slice(0, cut), unit_rows, tables, cosine)
        if held is not None:
            yield from _groups(held, unit_rows, tables, cosine)

    found = stored(map_batches(met.repartition("key").sortWithinPartitions("key"), compare,
                               "node bigint, links bigint, least bigint"), "found")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("node").alias("a"), F.col("least").alias("b")))
    label = (distinct.join(links, "node", "left").join(joined, "node", "left")
             .select("v", (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return (table.withColumn("v", alike).join(label, "v", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _groups(part: pa.Table, unit_rows, tables: int, cosine: float):
    if not part.num_rows:
        return
    part = part.combine_chunks()
    columns = {c: part.column(c).to_numpy() for c in ("key", "node", "size", "table", "half")}
    unit = unit_rows(part.column("v").chunk(0))
    codes = part.column("codes").chunk(0).flatten().to_numpy().reshape(-1, tables)
    keys = columns["key"]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    out = []
    for a, b in zip(starts, np.append(starts[1:], len(keys))):
        rows = {c: columns[c][a:b] for c in ("node", "size", "half")}
        links = _block_links(rows | {"unit": unit[a:b], "codes": codes[a:b]},
                             int(columns["table"][a]), cosine)
        if links is not None:
            out.append(links)
    if out:
        yield [pa.array(np.concatenate(c)) for c in zip(*out)]


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of every row of ``embeddings``."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
