"""Replays of the snapshot archive into the warehouse, and what is built on them.

``sightings_replay`` is the manual recovery load: every archived row is one
batch, keys are backfilled, the first row per key in file order wins and the
batch is upserted into ``raw_jobs``. ``snapshot_fold`` instead loads each
snapshot file as its own daily run, oldest name first, in a single pass (see
``operators.merge.apply_loads``).
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.keys import backfilled_key
from hirelens.functions.times import snapshot_time
from hirelens.operators import quality as q
from hirelens.operators import reports as rep
from hirelens.operators.merge import LOAD, apply_loads, cut, load_changes, merge_outcomes, merge_summary, summarize_loads
from hirelens.operators.staging import categorize_jobs, stage_jobs
from hirelens.plans.models import rules
from hirelens.schemas import STATE_COLUMNS
from hirelens.sources import tables
from hirelens.sources.warehouse import StateTable, VersionedTable, state_table
from hirelens.workspace import run_folder

log = logging.getLogger(__name__)

# The time stamped on every row a manual replay touches.
REPLAY_RUN_TS = dt.datetime(2026, 7, 15, 0, 0, 0)
FILE_ORDER = ["snapshot_file", "row_pos"]


@dataclass
class LoadResult:
    state: DataFrame
    rows_before: int
    rows_after: int
    version: int | None = None


def sightings_batch(sightings: DataFrame) -> DataFrame:
    """Archived rows as a posting batch with backfilled keys."""
    return sightings.select(
        backfilled_key().alias("job_hash"), "job_title", "company", "salary", "skills", *FILE_ORDER
    )


def replay_summary(sightings: DataFrame, run_ts: dt.datetime = REPLAY_RUN_TS) -> DataFrame:
    """Per key of the whole archive: its first row in file order, stamped ``run_ts``."""
    b = sightings_batch(sightings).withColumns({LOAD: F.lit(0), "run_ts": F.lit(run_ts).cast("timestamp_ntz")})
    return summarize_loads(b, FILE_ORDER, multi_load=False)


def replayed_state(spark: SparkSession, root: str, run_ts: dt.datetime = REPLAY_RUN_TS) -> DataFrame:
    """The warehouse state after replaying the whole archive (lazy)."""
    state = tables.raw_jobs(spark, root)
    return merge_summary(state, replay_summary(tables.job_sightings(spark, root), run_ts))


def replay_into(
    spark: SparkSession, state: DataFrame, sightings: DataFrame, table: VersionedTable, run_ts=REPLAY_RUN_TS
) -> LoadResult:
    """Upsert the archive into ``state`` and commit the result as a new version of ``table``."""
    summary = replay_summary(sightings, run_ts).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        audit = summary.agg(F.count(F.lit(1)).alias("keys"), F.sum("n_rows").alias("rows")).first()
        before = int(audit["rows"] or 0)
        after = int(audit["keys"])
        log.info("replay batch: %d rows before dedup, %d after", before, after)
        if before == 0:
            return LoadResult(state, 0, 0, None)
        new_state = merge_summary(state, summary)
        v = table.commit(new_state, {"rows_before": before, "rows_after": after, "run_ts": run_ts.isoformat()})
    finally:
        summary.unpersist()
    return LoadResult(table.read(v), before, after, v)


def sightings_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replay all archived sightings into raw_jobs as one load; returns the new version."""
    table = state_table(spark, run_folder(spark, "sightings_replay"))
    res = replay_into(spark, tables.raw_jobs(spark, root), tables.job_sightings(spark, root), table)
    return res.state.select(*STATE_COLUMNS)


def file_loads(sightings: DataFrame) -> DataFrame:
    """Sightings as loads: one per snapshot file, stamped with its time.

    The file name itself orders the loads (binary order), so no global
    numbering of files is needed.
    """
    rows = sightings_batch(sightings)
    return rows.withColumns({LOAD: F.col("snapshot_file"), "run_ts": snapshot_time("snapshot_file")})


def snapshot_fold(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load each snapshot file as its own run, oldest name first; returns the final state.

    The files are applied in one pass that stores what each of them changed, so
    ``as_of("files", name)`` of the table ``raw_jobs`` gives the state after any
    file. Files that the ``warehouse`` folder has already loaded are skipped, so
    a rerun changes nothing; without it, the state goes to a fresh folder.
    """
    table = state_table(spark, f"{warehouse or run_folder(spark, 'snapshot_fold')}/raw_jobs")
    return fold_files(spark, table, tables.raw_jobs(spark, root), tables.job_sightings(spark, root)).select(
        *STATE_COLUMNS
    )


def fold_files(spark: SparkSession, table: StateTable, base: DataFrame, sightings: DataFrame) -> DataFrame:
    """Apply the snapshot files of ``sightings`` not yet applied to ``table`` (or ``base`` when empty)."""
    state = table.read() or base
    sightings = table.not_applied(sightings, "files", "snapshot_file")
    files = sightings.select("snapshot_file", F.col("snapshot_file").alias(LOAD)).distinct()
    if files.isEmpty():
        return state
    changes = load_changes(state, file_loads(sightings), ["row_pos"])
    return table.read(table.commit_changes(changes, state, "files", files))


def state_as_of(base: DataFrame, sightings: DataFrame, snapshot_file: str) -> DataFrame:
    """The state after loading every snapshot file up to ``snapshot_file`` (binary order).

    Recomputed from the base state and the archive, for archives that no
    warehouse table has loaded file by file.
    """
    upto = sightings.where(F.col("snapshot_file") <= F.lit(snapshot_file))
    return apply_loads(base, file_loads(upto), ["row_pos"], multi_load=True).select(*STATE_COLUMNS)


def merge_audit(spark: SparkSession, root: str) -> DataFrame:
    """How many keys a full archive replay inserts, changes, touches or leaves alone."""
    state = tables.raw_jobs(spark, root)
    outcomes = merge_outcomes(state, replay_summary(tables.job_sightings(spark, root)))
    counts = outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_keys"))
    names = spark.createDataFrame([(o,) for o in ("inserted", "changed", "touched", "untouched")], "outcome string")
    return names.join(counts, "outcome", "left").select("outcome", F.coalesce("n_keys", F.lit(0)).alias("n_keys"))


def archive_skill_demand(spark: SparkSession, root: str) -> DataFrame:
    return rep.skill_demand(stage_jobs(replayed_state(spark, root)))


def archive_salary_report(spark: SparkSession, root: str) -> DataFrame:
    cat = categorize_jobs(stage_jobs(replayed_state(spark, root)), rules(spark, root))
    return rep.salary_by_role_level(cat)


def check_unique_hash(spark: SparkSession, root: str) -> DataFrame:
    return q.check_unique(stage_jobs(replayed_state(spark, root)), "job_hash")


def not_null_failures(stg: DataFrame) -> DataFrame:
    """Failing rows of the three not-null checks."""
    fct = rep.skill_demand(stg)
    return (
        q.check_not_null(stg, "job_hash", "stg_jobs.job_hash")
        .unionByName(q.check_not_null(stg, "title", "stg_jobs.title"))
        .unionByName(q.check_not_null(fct, "skill_name", "fct_skills.skill_name", id_col=None))
    )


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return not_null_failures(stage_jobs(replayed_state(spark, root)))


def quarantine_long_values(spark: SparkSession, root: str) -> DataFrame:
    """Values over the warehouse limits; the state is published without those rows.

    The rows set aside are kept whole in the table ``quarantined_jobs`` beside it.
    """
    folder = run_folder(spark, "quarantine_long_values")
    state = cut(replayed_state(spark, root))
    long_rows = q.long_values(state)
    quarantine = VersionedTable(spark, f"{folder}/quarantine")
    v = quarantine.commit(long_rows)
    state_table(spark, f"{folder}/quarantined_jobs").commit(q.over_limits(state))
    state_table(spark, f"{folder}/raw_jobs").commit(q.within_limits(state))
    return quarantine.read(v)


def all_checks(state: DataFrame) -> dict[str, DataFrame]:
    """The seven named checks on a warehouse state, as failing-row frames.

    The state is materialized once, since every check reads it.
    """
    state = cut(state)
    stg = stage_jobs(state)
    fct = rep.skill_demand(stg)
    longs = q.long_values(state)
    return {
        "stg_jobs.job_hash unique": q.check_unique(stg, "job_hash"),
        "stg_jobs.job_hash not_null": q.check_not_null(stg, "job_hash", "stg_jobs.job_hash"),
        "stg_jobs.title not_null": q.check_not_null(stg, "title", "stg_jobs.title"),
        "fct_skills.skill_name not_null": q.check_not_null(fct, "skill_name", "fct_skills.skill_name", None),
        "raw_jobs.job_title length": longs.where(F.col("column") == "job_title"),
        "raw_jobs.company length": longs.where(F.col("column") == "company"),
        "raw_jobs.salary length": longs.where(F.col("column") == "salary"),
    }


def checks_summary(spark: SparkSession, root: str) -> DataFrame:
    return q.failing_counts(all_checks(replayed_state(spark, root)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables).
# ---------------------------------------------------------------------------

_KEY = "coalesce(job_hash, md5(coalesce(job_title, 'N/A') || '_' || coalesce(company, 'N/A')))"
_SNAP_TS = "strptime(regexp_extract(snapshot_file, 'jobs_([0-9]{8}_[0-9]{6})', 1), '%Y%m%d_%H%M%S')"
_RUN_TS = "TIMESTAMP '2026-07-15 00:00:00'"

_REPLAY_FIRST = f"""
SELECT k, job_title, company, salary, skills FROM (
    SELECT {_KEY} AS k, job_title, company, salary, skills,
           row_number() OVER (PARTITION BY {_KEY} ORDER BY snapshot_file, row_pos) AS rn
    FROM job_sightings
) WHERE rn = 1
"""

REPLAYED_STATE_SQL = f"""
WITH f AS ({_REPLAY_FIRST}),
n AS (SELECT f.*, row_number() OVER (ORDER BY k) AS r FROM f
      WHERE NOT EXISTS (SELECT 1 FROM raw_jobs j WHERE j.job_hash = f.k))
SELECT j.id, j.job_hash, j.job_title, j.company,
       CASE WHEN f.k IS NULL THEN j.salary ELSE f.salary END AS salary,
       CASE WHEN f.k IS NULL THEN j.skills ELSE f.skills END AS skills,
       CASE WHEN f.k IS NULL THEN j.scraped_at ELSE {_RUN_TS} END AS scraped_at
FROM raw_jobs j LEFT JOIN f ON f.k = j.job_hash
UNION ALL
SELECT ((SELECT coalesce(max(id), 0) FROM raw_jobs) + r)::BIGINT, k, job_title, company, salary, skills, {_RUN_TS}
FROM n
"""

MERGE_AUDIT_SQL = f"""
WITH f AS ({_REPLAY_FIRST})
SELECT 'inserted' AS outcome, count(*)::BIGINT AS n_keys FROM f WHERE NOT EXISTS (SELECT 1 FROM raw_jobs j WHERE j.job_hash = f.k)
UNION ALL
SELECT 'changed', count(*)::BIGINT FROM raw_jobs j JOIN f ON f.k = j.job_hash
 WHERE j.salary IS DISTINCT FROM f.salary OR j.skills IS DISTINCT FROM f.skills
UNION ALL
SELECT 'touched', count(*)::BIGINT FROM raw_jobs j JOIN f ON f.k = j.job_hash
 WHERE j.salary IS NOT DISTINCT FROM f.salary AND j.skills IS NOT DISTINCT FROM f.skills
UNION ALL
SELECT 'untouched', count(*)::BIGINT FROM raw_jobs j WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.k = j.job_hash)
"""


def over_replayed(model_sql: str) -> str:
    """A model's reference SQL evaluated on the replayed state instead of raw_jobs."""
    return f"WITH replayed AS ({REPLAYED_STATE_SQL}) " + model_sql.replace("FROM raw_jobs", "FROM replayed")


def _stg_sql() -> str:
    from hirelens.plans.models import STAGED_TEXT_SQL

    return STAGED_TEXT_SQL


def _archive_sql(name: str) -> str:
    from hirelens.plans import models

    return over_replayed(getattr(models, name))


ARCHIVE_SKILL_DEMAND_SQL = _archive_sql("SKILL_DEMAND_SQL")
ARCHIVE_SALARY_REPORT_SQL = _archive_sql("SALARY_BY_ROLE_LEVEL_SQL")
CHECK_UNIQUE_HASH_SQL = over_replayed(
    f"SELECT job_hash, count(*)::BIGINT AS n_records FROM ({_stg_sql()}) WHERE job_hash IS NOT NULL "
    "GROUP BY job_hash HAVING count(*) > 1"
)


def _not_null_sql() -> str:
    from hirelens.plans.models import SKILL_DEMAND_SQL

    stg = _stg_sql()
    return (
        f"SELECT 'stg_jobs.job_hash' AS \"check\", job_id FROM ({stg}) WHERE job_hash IS NULL "
        f"UNION ALL SELECT 'stg_jobs.title', job_id FROM ({stg}) WHERE title IS NULL "
        f"UNION ALL SELECT 'fct_skills.skill_name', NULL::BIGINT FROM ({SKILL_DEMAND_SQL}) WHERE skill_name IS NULL"
    )


CHECK_NOT_NULL_SQL = over_replayed(_not_null_sql())

LONG_VALUES_SQL = """
SELECT id, job_hash, 'job_title' AS "column", length(job_title)::INTEGER AS length FROM raw_jobs WHERE length(job_title) > 255
UNION ALL SELECT id, job_hash, 'company', length(company)::INTEGER FROM raw_jobs WHERE length(company) > 255
UNION ALL SELECT id, job_hash, 'salary', length(salary)::INTEGER FROM raw_jobs WHERE length(salary) > 100
"""
QUARANTINE_LONG_VALUES_SQL = over_replayed(LONG_VALUES_SQL)


def _summary_sql() -> str:
    from hirelens.plans.models import SKILL_DEMAND_SQL

    stg = _stg_sql()
    parts = [
        ("stg_jobs.job_hash unique",
         f"SELECT count(*) FROM (SELECT job_hash FROM ({stg}) WHERE job_hash IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"),
        ("stg_jobs.job_hash not_null", f"SELECT count(*) FROM ({stg}) WHERE job_hash IS NULL"),
        ("stg_jobs.title not_null", f"SELECT count(*) FROM ({stg}) WHERE title IS NULL"),
        ("fct_skills.skill_name not_null", f"SELECT count(*) FROM ({SKILL_DEMAND_SQL}) WHERE skill_name IS NULL"),
        ("raw_jobs.job_title length", "SELECT count(*) FROM raw_jobs WHERE length(job_title) > 255"),
        ("raw_jobs.company length", "SELECT count(*) FROM raw_jobs WHERE length(company) > 255"),
        ("raw_jobs.salary length", "SELECT count(*) FROM raw_jobs WHERE length(salary) > 100"),
    ]
    body = " UNION ALL ".join(f"SELECT '{n}' AS \"check\", ({q})::BIGINT AS failing" for n, q in parts)
    return f"SELECT \"check\", failing, failing = 0 AS passed FROM ({body})"


CHECKS_SUMMARY_SQL = over_replayed(_summary_sql())


def fold_state_sql(file_order: str) -> str:
    """The state after loading each snapshot file in ``file_order`` (an ORDER BY over files)."""
    return f"""
    WITH files AS (
        SELECT snapshot_file, row_number() OVER (ORDER BY {file_order}) AS seq
        FROM (SELECT snapshot_file, min(landed_at) AS landed_at FROM job_sightings GROUP BY snapshot_file)
    ),
    pf AS (
        SELECT * FROM (
            SELECT {_KEY} AS k, s.snapshot_file, f.seq, row_pos, job_title, company, salary, skills,
                   {_SNAP_TS.replace("snapshot_file", "s.snapshot_file")} AS ts,
                   row_number() OVER (PARTITION BY {_KEY}, s.snapshot_file ORDER BY row_pos) AS rn
            FROM job_sightings s JOIN files f ON f.snapshot_file = s.snapshot_file
        ) WHERE rn = 1
    ),
    ends AS (
        SELECT *, row_number() OVER (PARTITION BY k ORDER BY seq) AS a, row_number() OVER (PARTITION BY k ORDER BY seq DESC) AS z
        FROM pf
    ),
    first_ AS (SELECT * FROM ends WHERE a = 1),
    last_ AS (SELECT * FROM ends WHERE z = 1),
    new_ AS (
        SELECT f.k, f.job_title, f.company,
               (SELECT coalesce(max(id), 0) FROM raw_jobs) + row_number() OVER (ORDER BY f.seq, f.k) AS id
        FROM first_ f WHERE NOT EXISTS (SELECT 1 FROM raw_jobs j WHERE j.job_hash = f.k)
    )
    SELECT j.id, j.job_hash, j.job_title, j.company,
           CASE WHEN l.k IS NULL THEN j.salary ELSE l.salary END AS salary,
           CASE WHEN l.k IS NULL THEN j.skills ELSE l.skills END AS skills,
           CASE WHEN l.k IS NULL THEN j.scraped_at ELSE l.ts END AS scraped_at
    FROM raw_jobs j LEFT JOIN last_ l ON l.k = j.job_hash
    UNION ALL
    SELECT n.id::BIGINT, n.k, n.job_title, n.company, l.salary, l.skills, l.ts
    FROM new_ n JOIN last_ l ON l.k = n.k
    """


def _gated_salary_sql() -> str:
    from hirelens.plans.models import SALARY_BY_ROLE_LEVEL_SQL, SKILL_DEMAND_SQL

    stg = _stg_sql()
    failing = (
        f"(SELECT count(*) FROM (SELECT job_hash FROM ({stg}) WHERE job_hash IS NOT NULL GROUP BY 1 HAVING count(*) > 1))"
        f" + (SELECT count(*) FROM ({stg}) WHERE job_hash IS NULL OR title IS NULL)"
        f" + (SELECT count(*) FROM ({SKILL_DEMAND_SQL}) WHERE skill_name IS NULL)"
    )
    return f"SELECT * FROM ({SALARY_BY_ROLE_LEVEL_SQL}) WHERE {failing} = 0"


# The nightly transform returns the salary facts only when all four checks pass.
TRANSFORM_AND_CHECK_SQL = _gated_salary_sql()

SNAPSHOT_FOLD_SQL = fold_state_sql("snapshot_file")
STREAM_INGEST_STATE_SQL = fold_state_sql("landed_at, snapshot_file")
