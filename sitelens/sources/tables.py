"""Reading the input tables.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``, a
file or a folder of files). Reads always pass the declared schema so nothing is
inferred, and Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelens import schemas

KNOWN_SCHEMAS = {
    **schemas.RAW_SCHEMAS,
    "ga_engagement": schemas.GA_ENGAGEMENT_READ,
    "report_payloads": schemas.REPORT_PAYLOADS,
    "hits": schemas.HITS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table of a data folder."""
    reader = spark.read
    if name in KNOWN_SCHEMAS:
        reader = reader.schema(KNOWN_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_glob(data_dir: str, name: str) -> str:
    """A path pattern that a file stream can watch for one table.

    A file stream source needs a folder or a pattern; the bracket makes the
    pattern match the table's own file (or folder) and nothing else.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"
