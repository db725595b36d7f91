"""Upsert posting batches into the current-state warehouse table.

A *load* is one batch applied to the state: keep the first row per key, then
for keys already present set salary, skills and ``scraped_at = run_ts`` (even
to NULL) and keep id, title and company; insert new keys with fresh ids;
leave other rows alone.

``apply_loads`` applies an ordered sequence of loads in one pass, with the
same result as applying them one at a time:

* per key, the first row of its first load gives title and company for an
  insert, and the first row of its last load gives salary, skills and
  ``scraped_at``;
* a new key's id is numbered within the load that first sees it, after all
  ids handed out by earlier loads.

So a replay of thousands of snapshot files costs one aggregation, one join
and one write instead of one full state rewrite per file. The per-key
aggregation is combined map-side, which keeps hot keys cheap. Its result and
the set of new keys are checkpointed once; updates are a left join of the
state with the per-key summary on ``job_hash`` (the state, when read from a
bucketed version, needs no shuffle), and inserts number the new keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.operators.ids import assign_ids
from hirelens.schemas import STATE_COLUMNS
from hirelens.workspace import shared_root, written

LOAD = "load_seq"
# How many tasks share the rows of one key, when many loads are applied at once.
TASKS_PER_KEY = 8


def summarize_loads(batch: DataFrame, order: list[str], multi_load: bool = True) -> DataFrame:
    """Per key: inserting load, insert title/company, and latest salary/skills/run_ts.

    ``batch`` holds ``job_hash`` (already backfilled), ``job_title``,
    ``company``, ``salary``, ``skills``, ``run_ts``, ``load_seq`` (any
    orderable value; loads apply in its order) and the ``order`` columns that
    rank rows within a load (first wins). With several loads the ``order``
    columns must be numeric.
    """
    first_cols = [LOAD, *order, "job_title", "company", "salary", "skills", "run_ts"]
    first = F.min(F.struct(*first_cols)).alias("f")
    aggs = [first, F.count(F.lit(1)).alias("n_rows")]
    if multi_load:
        last_cols = [F.col(LOAD)] + [(-F.col(o)).alias(o) for o in order]
        last_cols += [F.col(c) for c in ("salary", "skills", "run_ts")]
        aggs.append(F.max(F.struct(*last_cols)).alias("l"))
    agg = batch.groupBy("job_hash").agg(*aggs)
    last = "l" if multi_load else "f"
    return agg.select(
        "job_hash",
        F.col(f"f.{LOAD}").alias("first_load"),
        F.col("f.job_title").alias("b_title"),
        F.col("f.company").alias("b_company"),
        F.col(f"{last}.salary").alias("b_salary"),
        F.col(f"{last}.skills").alias("b_skills"),
        F.col(f"{last}.run_ts").alias("b_run_ts"),
        "n_rows",
    )


def max_id(state: DataFrame) -> int:
    """Largest id in use (0 when the table is empty); a single scalar aggregate."""
    v = state.agg(F.max("id")).first()[0]
    return int(v) if v is not None else 0


def _joined(state: DataFrame, per_key: DataFrame) -> DataFrame:
    s = state.select(*STATE_COLUMNS).withColumn("_in_state", F.lit(True))
    b = per_key.withColumn("_in_batch", F.lit(True))
    return s.join(b, "job_hash", "full_outer")


def cut(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once in the shared checkpoint folder and drop its lineage.

    A reliable checkpoint survives lost executors, and later branches of the
    plan read it instead of recomputing the aggregation behind it.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def merge_summary(state: DataFrame, per_key: DataFrame, base_id: int | None = None) -> DataFrame:
    """New state from the state and a ``summarize_loads`` result.

    The per-key summary and the set of new keys are each computed once
    (checkpointed); updates are a left join of the state with the summary,
    inserts are the new keys numbered by ``assign_ids``.
    """
    per_key = cut(per_key)
    base = max_id(state) if base_id is None else base_id
    state = state.select(*STATE_COLUMNS)
    hits = per_key.select("job_hash", "b_salary", "b_skills", "b_run_ts", F.lit(True).alias("_hit"))
    hit = F.col("_hit").isNotNull()
    existing = state.join(hits, "job_hash", "left").select(
        "id",
        "job_hash",
        "job_title",
        "company",
        F.when(hit, F.col("b_salary")).otherwise(F.col("salary")).alias("salary"),
        F.when(hit, F.col("b_skills")).otherwise(F.col("skills")).alias("skills"),
        F.when(hit, F.col("b_run_ts")).otherwise(F.col("scraped_at")).alias("scraped_at"),
    )
    fresh = cut(
        per_key.join(state.select("job_hash"), "job_hash", "left_anti").select(
            "job_hash",
            "first_load",
            F.col("b_title").alias("job_title"),
            F.col("b_company").alias("company"),
            F.col("b_salary").alias("salary"),
            F.col("b_skills").alias("skills"),
            F.col("b_run_ts").alias("scraped_at"),
        )
    )
    inserted = assign_ids(fresh, base, load="first_load").select(*STATE_COLUMNS)
    return existing.unionByName(inserted)


def apply_loads(state: DataFrame, batch: DataFrame, order: list[str], multi_load: bool = True) -> DataFrame:
    """Apply the loads of ``batch`` (ordered by ``load_seq``) to ``state``."""
    return merge_summary(state, summarize_loads(batch, order, multi_load))


def first_rows(batch: DataFrame, order: list[str]) -> DataFrame:
    """Per key and load of ``batch``, the values of the key's first row in that load.

    Rows are dealt out before they are sorted by key, so a task's memory does not
    depend on how many rows it reads. A key's loads mostly stay together, which
    keeps the rows small when they are moved again, yet a key that fills every
    load is shared by ``TASKS_PER_KEY`` tasks.
    """
    columns = ["job_title", "company", "salary", "skills", "run_ts"]
    rows = batch.select("job_hash", LOAD, F.pmod(F.xxhash64(LOAD), F.lit(TASKS_PER_KEY)).alias("_share"), *order, *columns)
    rows = rows.repartition("job_hash", "_share").groupBy("job_hash", "_share", LOAD).agg(F.min(F.struct(*order, *columns)).alias("f"))
    return rows.select("job_hash", LOAD, *(f"f.{c}" for c in columns)).withColumnRenamed("run_ts", "scraped_at")


def load_changes(state: DataFrame, batch: DataFrame, order: list[str]) -> DataFrame:
    """The state rows that each load of ``batch`` inserts or updates, as they stand after it.

    Adds ``load_seq`` and ``superseded``, true where a later load of the batch
    changes the row again. The rows grow with the batch, not with the state;
    those not superseded, put in place of the state's rows with the same keys,
    give what ``apply_loads`` returns.
    """
    rows = written(first_rows(batch, order), "load_rows")
    seen = rows.groupBy("job_hash").agg(F.min(F.struct(LOAD))[LOAD].alias("first_load"))
    fresh = written(seen.join(state.select("job_hash"), "job_hash", "left_anti"), "new_keys")
    inserted = assign_ids(fresh, max_id(state), load="first_load").select("id", "job_hash", F.lit(True).alias("_new"))
    owners = state.select("id", "job_hash", F.col("job_title").alias("_title"), F.col("company").alias("_company"), F.lit(False).alias("_new"))
    owners = owners.unionByName(inserted, allowMissingColumns=True)

    loads = Window.partitionBy("job_hash").orderBy(LOAD)
    names = {c: F.when(F.col("_new"), F.col(c)).otherwise(F.col(kept)) for c, kept in (("job_title", "_title"), ("company", "_company"))}
    rows = rows.withColumns(
        {"job_title": F.first("job_title").over(loads), "company": F.first("company").over(loads), "superseded": F.lead(LOAD).over(loads).isNotNull()}
    )
    return written(rows.join(owners, "job_hash").withColumns(names).select(*STATE_COLUMNS, LOAD, "superseded"), "changes")


def upsert(state: DataFrame, batch: DataFrame, run_ts, order: list[str]) -> DataFrame:
    """One load: ``batch`` rows ranked by ``order`` (first wins), all stamped ``run_ts``."""
    b = batch.withColumn(LOAD, F.lit(0)).withColumn("run_ts", F.lit(run_ts).cast("timestamp_ntz"))
    return apply_loads(state, b, order, multi_load=False)


def merge_outcomes(state: DataFrame, per_key: DataFrame) -> DataFrame:
    """Per key of the new state: inserted, changed, touched or untouched."""
    j = _joined(state, per_key)
    in_state = F.col("_in_state").isNotNull()
    in_batch = F.col("_in_batch").isNotNull()
    same = F.col("salary").eqNullSafe(F.col("b_salary")) & F.col("skills").eqNullSafe(F.col("b_skills"))
    outcome = (
        F.when(~in_state, "inserted")
        .when(~in_batch, "untouched")
        .when(same, "touched")
        .otherwise("changed")
    )
    return j.select("job_hash", outcome.alias("outcome"))
