"""Helpers for working on text columns as Arrow batches inside tasks.

Texts reach Python as Arrow arrays and stay there: splitting, hashing and
de-duplicating words run over flat buffers, so no Python object is made per
word. ``slices`` keeps the memory of a step bounded however long texts are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20   # for steps that keep several numbers per byte
WORDS_BYTES = 4 << 20   # for steps that gain from meeting each word once
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def slices(batches: Iterable[pa.RecordBatch], text_col: str,
           limit: int = SLICE_BYTES, fill: bool = True) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about ``limit`` bytes of text.

    A text longer than the limit makes a part of its own; NULL texts become
    empty ones unless ``fill`` is off.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(text_col)
        text = batch.column(at).cast(pa.large_string())
        text = pc.fill_null(text, "") if fill else text
        batch = batch.set_column(at, pa.field(text_col, pa.large_string()), text)
        sizes = pc.fill_null(pc.binary_length(text), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False))
        start, done = 0, 0
        while start < len(text):
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start, done = stop, int(ends[stop - 1])


def buffers(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flat bytes and offsets of a string or binary array, offsets from 0."""
    wide = pa.types.is_large_string(array.type) or pa.types.is_large_binary(array.type)
    _, offsets, data = array.buffers()
    off = np.frombuffer(offsets, np.int64 if wide else np.int32)
    off = off[array.offset:array.offset + len(array) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[off[0]:off[-1]], off - off[0]


def binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary array over flat bytes."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
         pa.py_buffer(np.ascontiguousarray(flat))])


def gather_runs(values: np.ndarray, offsets: np.ndarray,
                codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs ``values[offsets[c]:offsets[c + 1]]`` for every code."""
    first = offsets[codes]
    lengths = offsets[codes + 1] - first
    ends = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(lengths, out=ends[1:])
    index = np.repeat(first - ends[:-1], lengths)
    index += np.arange(ends[-1])
    return values[index], ends


def map_batches(df: DataFrame, make: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` for a step that yields column lists in schema order.

    Batches are limited by their bytes, as texts vary from one word to
    megabytes; a limit that the session sets itself is left alone.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    conf = df.sparkSession.conf
    if BATCH_LIMIT not in conf.getAll:
        conf.set(BATCH_LIMIT, str(WORDS_BYTES))
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        for columns in make(batches):
            arrays = [c if isinstance(c, pa.Array) and c.type == f.type
                      else c.cast(f.type) if isinstance(c, pa.Array)
                      else pa.array(c, f.type) for c, f in zip(columns, target)]
            yield pa.RecordBatch.from_arrays(arrays, schema=target)
        pa.default_memory_pool().release_unused()  # workers live on after a task

    return df.mapInArrow(run, schema)


def with_score(docs: DataFrame, name: str, make: Callable) -> DataFrame:
    """Add a ``double`` column computed from whole texts; all columns stay as they are.

    ``make()`` is called once per task and returns a function from an array of
    texts (none of them NULL) to one number each.
    """
    def run(batches):
        score = make()
        for part in slices(batches, "text", fill=False):
            texts = pc.fill_null(part.column("text"), "")
            yield [*part.columns, pa.array(score(texts), pa.float64())]

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_batches(docs, run, f"{fields}, `{name}` double")
