"""From raw documents to packed training sequences, stage by stage.

Toxic and poor documents go first, so that the stages that compare documents
work on what will be kept. Near duplicates then leave one document each,
passages that still repeat are cut out, and what is left is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm import near_simhash, packing, quality, suffix_levels, toxicity
from sitelens.llm.storage import read_source, stored
from sitelens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity score does not reject."""
    scored = toxicity.score_toxicity(docs, read_table(spark, sf_dir, "labels"), "_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.REJECT).drop("_toxicity")


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality score accepts."""
    scored = quality.score_quality(docs, read_table(spark, sf_dir, "labels"), "_quality")
    return scored.where(F.col("_quality") >= quality.ACCEPT).drop("_quality")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_simhash.one_of_each(docs, near_simhash.SHINGLE_WORDS, near_simhash.MAX_BITS)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occur earlier in the corpus."""
    return suffix_levels.without_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids and places in training sequences."""
    return packing.pack(docs, read_source(None, "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the ``documents`` table through all stages, each written and read again.

    Returns the packed pieces. Documents with a NULL or empty text are scored,
    compared and packed like any other; repeated rows are copies, of which one
    stays; an empty table gives no pieces.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
