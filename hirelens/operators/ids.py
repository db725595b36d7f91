"""Surrogate ids for new posting keys, without a global window.

New keys get ``base + rank``, ranked by ``job_hash`` in binary order. When
several loads are applied in one pass, each load's new keys are numbered after
those of the loads before it, exactly as if the loads ran one at a time.

A global ``row_number()`` would pull every key into one task. Instead keys are
bucketed by (load, first characters of job_hash); bucket sizes are counted
(a small table), their running offsets are computed per load, and keys are
numbered inside their bucket only. Binary order of the prefix agrees with
binary order of the full key, so the result equals a global ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PREFIX_CHARS = 3


def assign_ids(
    new_keys: DataFrame,
    base_id: int,
    load: str | None = None,
    key: str = "job_hash",
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Add ``id`` to distinct new keys.

    ``base_id`` is the largest id already in use (0 for an empty table).
    ``load`` names a column giving the load that inserts each key (any
    orderable type: a sequence number, a file name, a crawl id); without it
    all keys belong to one load. The running offsets across loads come from a
    table of one row per load.
    """
    load_col = F.col(load) if load else F.lit(0)
    keyed = new_keys.withColumn("_load", load_col).withColumn("_bucket", F.substring(F.col(key), 1, prefix_chars))
    buckets = keyed.groupBy("_load", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    in_load = Window.partitionBy("_load").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_before_in_load", F.coalesce(F.sum("_n").over(in_load), F.lit(0)))
    loads = buckets.groupBy("_load").agg(F.sum("_n").alias("_load_n"))
    across = Window.orderBy("_load").rowsBetween(Window.unboundedPreceding, -1)
    loads = loads.withColumn("_before_load", F.coalesce(F.sum("_load_n").over(across), F.lit(0))).drop("_load_n")
    offsets = buckets.join(loads, "_load").select(
        "_load", "_bucket", (F.col("_before_load") + F.col("_before_in_load")).alias("_offset")
    )
    rank_in_bucket = F.row_number().over(Window.partitionBy("_load", "_bucket").orderBy(key))
    ranked = keyed.join(offsets, ["_load", "_bucket"]).withColumn(
        "id", (F.lit(base_id) + F.col("_offset") + rank_in_bucket).cast("bigint")
    )
    return ranked.drop("_load", "_bucket", "_offset")
