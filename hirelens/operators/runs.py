"""A warehouse as it stood after each of many runs, worked out for all runs at once.

Runs are numbered from 1; 0 is the state before the first. Every row of the
warehouse is kept once per time it changed, with the run ``since`` which it holds
and the run ``until`` which it does. Counts change only where rows begin or end,
so a report on every run costs as much as the changes, not a pass over the
warehouse per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.operators.merge import LOAD
from hirelens.schemas import STATE_COLUMNS

SPAN = ("since", "until")


def state_rows(before: DataFrame, changes: DataFrame, n_runs: int) -> DataFrame:
    """The state ``before`` the runs and all ``changes`` (with ``since`` and load_seq), each with its span.

    Adds ``first_run``, the run that first had the row's key.
    """
    start = before.select(*STATE_COLUMNS, F.lit(0).alias("since"), F.lit(None).cast("string").alias(LOAD))
    rows = start.unionByName(changes.select(*STATE_COLUMNS, "since", LOAD))
    same_row = Window.partitionBy("job_hash", "id").orderBy("since", LOAD)
    first = F.min("since").over(Window.partitionBy("job_hash"))
    return rows.withColumns({"until": F.lead("since", 1, n_runs + 1).over(same_row), "first_run": first})


def spells(rows: DataFrame, *keys: str) -> DataFrame:
    """How many ``rows`` with the same ``keys`` there are (``n``), with the span in which the number stays the same."""
    ends = F.array(
        F.struct(F.col("since").alias("run"), F.lit(1).alias("more")), F.struct(F.col("until").alias("run"), F.lit(-1).alias("more"))
    )
    steps = rows.select(*keys, F.inline(ends)).groupBy(*keys, "run").agg(F.sum("more").alias("more")).where("more <> 0")
    in_order = Window.partitionBy(*keys).orderBy("run")
    n, until = F.sum("more").over(in_order), F.lead("run").over(in_order)
    return steps.select(*keys, n.alias("n"), F.col("run").alias("since"), until.alias("until")).where("n > 0")


def in_each_run(rows: DataFrame) -> DataFrame:
    """One row per ``run`` of a row's span."""
    first = F.greatest("since", F.lit(1))
    return rows.where(F.col("until") > first).withColumn("run", F.explode(F.sequence(first, F.col("until") - 1))).drop(*SPAN)
