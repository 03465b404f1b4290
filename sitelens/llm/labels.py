"""Labelled rows for the classifiers: folds and bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def held_out(doc_id="doc_id"):
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0


def training_rows(labels: DataFrame, target: str, per_class: int) -> DataFrame:
    """At most ``per_class`` labelled rows of each class outside the held-out fold.

    Rows are taken by the hash of their id, so the choice is the same in every
    run. Rows without an id or a label are left out, and so are ids whose
    repeated rows disagree.
    """
    rows = (labels.where(F.col("doc_id").isNotNull() & F.col(target).isin(0, 1))
            .where(~held_out()).groupBy("doc_id")
            .agg(F.min(target).cast("int").alias("label"), F.max(target).alias("_high"))
            .where("label = _high").select("doc_id", "label"))
    chosen = [rows.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(per_class) for value in (0, 1)]
    return chosen[0].unionByName(chosen[1])
