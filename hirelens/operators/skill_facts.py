"""The skills fact table kept up to date from the jobs that each load changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.skills import distinct_skill_pieces
from hirelens.functions.text import trim_spaces
from hirelens.operators.merge import LOAD


def _skill_set():
    return distinct_skill_pieces(trim_spaces("skills"))


def skill_deltas(before: DataFrame, changes: DataFrame) -> DataFrame:
    """(load_seq, skill_name, delta): by how much each load changed a skill's number of jobs; no zeros.

    ``changes`` has the job_hash and skills of every row a load wrote; ``before``
    is the state that the first of them started from.
    """
    had = before.select("job_hash", _skill_set().alias("had"))
    rows = changes.select("job_hash", LOAD, _skill_set().alias("has")).join(had, "job_hash", "left")
    earlier = F.lag("has").over(Window.partitionBy("job_hash").orderBy(LOAD))
    rows = rows.withColumn("had", F.coalesce(earlier, F.col("had"), F.array().cast("array<string>")))

    def signed(names, sign: int):
        return F.transform(names, lambda name: F.struct(name.alias("skill_name"), F.lit(sign).alias("delta")))

    moved = F.concat(signed(F.array_except("has", "had"), 1), signed(F.array_except("had", "has"), -1))
    return rows.select(LOAD, F.inline(moved)).groupBy(LOAD, "skill_name").agg(F.sum("delta").alias("delta")).where("delta <> 0")


def count_changes(facts: DataFrame, deltas: DataFrame) -> DataFrame:
    """(load_seq, skill_name, old_count, new_count) of each delta, starting from the counts in ``facts``."""
    so_far = F.sum("delta").over(Window.partitionBy("skill_name").orderBy(LOAD))
    counted = deltas.withColumn("so_far", so_far).join(facts, "skill_name", "left")
    new = F.coalesce("job_count", F.lit(0)) + F.col("so_far")
    return counted.select(LOAD, "skill_name", (new - F.col("delta")).alias("old_count"), new.alias("new_count"))


def apply_changes(facts: DataFrame, log: DataFrame) -> DataFrame:
    """``facts`` after the last of the logged changes; skills without jobs leave it."""
    newest = log.groupBy("skill_name").agg(F.max_by("new_count", LOAD).alias("now"))
    merged = facts.join(newest, "skill_name", "full_outer")
    return merged.select("skill_name", F.coalesce("now", "job_count").alias("job_count")).where("job_count > 0")
