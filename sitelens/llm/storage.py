"""Intermediate tables and files in the folder the whole cluster shares."""

from __future__ import annotations

import io
import os
import uuid

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from sitelens.session import new_run_dir

ROW_GROUP_BYTES = 32 << 20  # a writing task holds one row group in memory


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and continue from the copy.

    Cuts the lineage: what follows survives lost executors without repeating
    the work above, and every later read sees the same rows.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, 'llm')}/{name}"
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def share_array(spark: SparkSession, array: np.ndarray, name: str) -> str:
    """Send a bounded array to every executor as a file that can be memory-mapped.

    Returns the name under which :func:`mapped_array` finds it.
    """
    buffer = io.BytesIO()
    np.save(buffer, array)
    file_name = f"{name}-{uuid.uuid4().hex}.npy"
    path = f"{new_run_dir(spark, 'llm')}/{file_name}"
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(jpath, True)
    out.write(bytearray(buffer.getvalue()))
    out.close()
    spark.sparkContext.addFile(path)
    return file_name


def mapped_array(name: str) -> np.ndarray:
    """The shared array, mapped from the executor's copy of the file."""
    return np.load(os.path.join(SparkFiles.getRootDirectory(), name), mmap_mode="r")


def read_source(path: str | None, default_name: str) -> str:
    """Text of a tokenizer file: ``path``, or ``default_name`` in TOKENIZER_DIR."""
    if path is None:
        path = os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    with open(path, encoding="utf-8") as file:
        return file.read()
