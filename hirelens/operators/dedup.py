"""Collapse sightings to one row per posting key.

Both variants are a single ``groupBy(job_hash)`` whose aggregate is the min
(or max) of a struct that starts with the ordering columns. Spark combines it
map-side, so a key seen in a third of all rows is reduced in every task before
the shuffle. Aggregating structs that hold text makes Spark sort each task's rows
by key, before and after the shuffle; no window over a key's rows is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAYLOAD = ["job_title", "company", "salary", "skills"]


def _struct(cols: list[Column | str]) -> Column:
    return F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])


def first_per_key(df: DataFrame, order: list[str], payload: list[str] = PAYLOAD, key: str = "job_hash") -> DataFrame:
    """The first row per key in ``order`` (ascending), with ``order`` and ``payload`` columns."""
    names = order + payload
    best = F.min(_struct(names)).alias("_r")
    return df.groupBy(key).agg(best).select(key, *[F.col("_r." + n).alias(n) for n in names])


def newest_per_key(
    df: DataFrame, newest: str, then_first: list[str], payload: list[str] = PAYLOAD, key: str = "job_hash"
) -> DataFrame:
    """Per key, the row with the greatest ``newest`` value, then the smallest ``then_first`` values.

    ``then_first`` columns must be numeric; they are negated inside the struct
    so a single max picks the newest group and its first row.
    """
    cols = [F.col(newest)] + [(-F.col(c)).alias(c) for c in then_first] + [F.col(c) for c in payload]
    best = F.max(F.struct(*cols)).alias("_r")
    out = [F.col("_r." + newest).alias(newest)]
    out += [(-F.col("_r." + c)).alias(c) for c in then_first]
    out += [F.col("_r." + c).alias(c) for c in payload]
    return df.groupBy(key).agg(best).select(key, *out)


def dedup(batch: DataFrame, order: list[str], keep: str = "first", key: str = "job_hash") -> DataFrame:
    """One row per key: the first row in ``order`` (``keep="first"``), or the
    row whose first ``order`` column is greatest, then first by the rest
    (``keep="last"``; the remaining columns must be numeric).

    Columns other than the key and ``order`` are carried whole from the kept row.
    """
    payload = [c for c in batch.columns if c != key and c not in order]
    if keep == "first":
        return first_per_key(batch, order, payload, key)
    if keep == "last":
        return newest_per_key(batch, order[0], order[1:], payload, key)
    raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")


def union_snapshots(*batches: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """UNION ALL of batches by column name; a column missing from a batch is NULL.

    The result keeps ``columns`` (the five posting columns by default), in that
    order, so extra columns of some files are dropped.
    """
    from hirelens.schemas import BATCH_COLUMNS

    cols = columns or BATCH_COLUMNS
    if not batches:
        raise ValueError("union_snapshots needs at least one batch")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    present = set(out.columns)
    return out.select(*[F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in cols])
