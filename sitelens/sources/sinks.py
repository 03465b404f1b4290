"""Writing tables: partitioned appends, full overwrites, day replacement and
write-audit-publish.

Tables are Parquet folders partitioned by a date column. Publishing swaps a
small pointer file rather than rewriting data, so readers never see a half
written version: each build writes a new version folder, and the table's
``_CURRENT`` file names the version readers should use.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: write aside, then rename over."""
    fs, target = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    how = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(how, 1)
    options[0] = how.OVERWRITE  # readers see the old text or the new one, never none
    files.rename(fs.makeQualified(tmp), fs.makeQualified(target), options)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, target = _fs(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def _clustered(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows grouped by the partition columns so each task writes few folders.

    A rebalance, not a plain repartition: adaptive execution splits a large
    day across several tasks and merges small ones by their measured size, so
    one busy day never lands in a single task and small tables stay few files.
    """
    return df.hint("rebalance", *cols)


def overwrite_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace the whole table at ``path``, partitioned by ``partition_col``."""
    (_clustered(df, [partition_col]).write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy(partition_col).parquet(path))


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str],
                       clustered: bool = False) -> None:
    """Overwrite only the partitions present in ``df``; others stay as they are.

    Rerunning with the same rows gives the same table. Rows that already lie
    together by partition (``clustered``) are written without another shuffle.
    """
    ((df if clustered else _clustered(df, partition_cols)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def append_partitioned(df: DataFrame, path: str, partition_col: str) -> int:
    """Append rows, partitioned by ``partition_col``; returns the rows written.

    The count comes from an :class:`Observation` of the write itself, so the
    rows are not computed twice. An empty batch writes nothing.
    """
    obs = Observation("appended")
    observed = _clustered(df, [partition_col]).observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("append").partitionBy(partition_col).parquet(path)
    return int(obs.get.get("rows", 0))


def read_partitioned(spark: SparkSession, path: str, schema, columns: list[str]) -> DataFrame:
    """Read a partitioned table with its declared schema, columns in order."""
    return spark.read.schema(schema).parquet(path).select(*columns)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created (never an input or a table)."""
    fs, target = _fs(spark, path)
    if fs.exists(target):
        fs.delete(target, True)
