"""Data-quality checks. Each returns its failing rows; no rows means it passes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Warehouse column limits in characters (Unicode code points).
LENGTH_LIMITS = {"job_title": 255, "company": 255, "salary": 100}


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their number of rows."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_records"))
    return counts.where(F.col("n_records") > 1)


def check_not_null(df: DataFrame, col: str, name: str, id_col: str | None = "job_id", carry: tuple[str, ...] = ()) -> DataFrame:
    """(check, job_id, *carry) for every row whose ``col`` is NULL; empty text passes."""
    ident = F.col(id_col).cast("bigint") if id_col else F.lit(None).cast("bigint")
    return df.where(F.col(col).isNull()).select(F.lit(name).alias("check"), ident.alias("job_id"), *carry)


def long_values(state: DataFrame, limits: dict[str, int] = LENGTH_LIMITS) -> DataFrame:
    """(id, job_hash, column, length) for each value over its limit, measured untrimmed."""
    parts = [
        state.where(F.length(c) > n).select(
            "id", "job_hash", F.lit(c).alias("column"), F.length(c).cast("int").alias("length")
        )
        for c, n in limits.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _fits(limits: dict[str, int]) -> Column:
    return reduce(lambda a, b: a & b, [F.coalesce(F.length(c) <= n, F.lit(True)) for c, n in limits.items()])


def within_limits(state: DataFrame, limits: dict[str, int] = LENGTH_LIMITS) -> DataFrame:
    """The rows of ``state`` that fit every limit (NULL always fits)."""
    return state.where(_fits(limits))


def over_limits(state: DataFrame, limits: dict[str, int] = LENGTH_LIMITS) -> DataFrame:
    """The rows of ``state`` with a value over its limit."""
    return state.where(~_fits(limits))


def failing_counts(checks: dict[str, DataFrame]) -> DataFrame:
    """One (check, failing, passed) row per named check, in one union of counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("failing")).select(F.lit(n).alias("check"), "failing") for n, df in checks.items()]
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.col("failing") == 0)
