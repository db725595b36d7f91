"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root), where ``root`` holds the side tables, and
works on all rows that the stage before it kept. Stages return the columns of
``documents``; the last one returns the packed pieces. Between stages the rows
are written as Parquet and read back, so a lost executor repeats one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from hirelens.llm.shared import read_table, written


def without_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity chain does not reject."""
    return toxicity.drop_toxic(docs, read_table(spark, root, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose texts are equal but for white space."""
    return exact_dedup.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group linked by SimHash fingerprints."""
    return near_dedup.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document, those of small sources up to twice, in blocks of the target weights."""
    return mixing.mix_rows(docs)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' tokens in sequences of at most 2048."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; the result is the last stage's."""
    rows = read_table(spark, root, "documents")
    for name, stage in STAGES:
        rows = written(stage(spark, rows, root), f"pipeline_{name.replace(' ', '_')}")
    return rows
