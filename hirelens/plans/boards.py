"""Postings from partner boards, whose card markup is learned from their pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators.discover import apply_patterns, learn_patterns
from hirelens.sources import tables
from hirelens.sources.warehouse import VersionedTable
from hirelens.workspace import run_folder

PATTERNS = "board_patterns"


def discover_cards(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Every job card of the stored partner pages.

    What was learned is kept in the lasting ``warehouse`` folder: boards known
    there are read by their stored pattern, and only new ones are learned.
    """
    pages = tables.loose_pages(spark, root)
    table = VersionedTable(spark, f"{warehouse or run_folder(spark, 'discover_cards')}/{PATTERNS}")
    known, learned = table.read(), learn_patterns(pages)
    if known is not None:
        learned = known.unionByName(learned.join(known, "board", "left_anti"))
    return apply_patterns(pages, table.read(table.commit(learned)))
