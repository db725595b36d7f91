"""Manual replay of the lake's raw CSV files into the warehouse.

Parse every file, skip files that do not parse, bind columns by header name,
backfill missing keys, keep the first row per key by (file name, row
position), and upsert into the warehouse as one load. Rejected files and the
rows read per file are written next to the new state version as reports.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.keys import backfilled_key
from hirelens.operators.merge import LOAD, merge_summary, summarize_loads
from hirelens.plans.replay import REPLAY_RUN_TS
from hirelens.schemas import STATE_COLUMNS
from hirelens.sources.lake import LakeRead, read_lake
from hirelens.sources.warehouse import state_table

LAKE_ORDER = ["file_name", "row_pos"]


def lake_batch(read: LakeRead) -> DataFrame:
    return read.rows.select(backfilled_key().alias("job_hash"), "job_title", "company", "salary", "skills", *LAKE_ORDER)


def replay_lake(
    spark: SparkSession, state: DataFrame, lake_folder: str, out_folder: str, run_ts: dt.datetime = REPLAY_RUN_TS
) -> DataFrame:
    """Replay ``lake_folder`` into ``state``; returns the new state (or ``state`` when nothing loads)."""
    read = read_lake(spark, lake_folder)
    parsed_path = f"{out_folder}/parsed"
    read.parsed.write.mode("errorifexists").parquet(parsed_path)
    read = LakeRead(spark.read.parquet(parsed_path))
    read.rejected.write.mode("errorifexists").parquet(f"{out_folder}/rejected_files")
    read.audit().write.mode("errorifexists").parquet(f"{out_folder}/load_audit")
    batch = lake_batch(read).withColumns({LOAD: F.lit(0), "run_ts": F.lit(run_ts).cast("timestamp_ntz")})
    if batch.isEmpty():
        return state.select(*STATE_COLUMNS)
    table = state_table(spark, f"{out_folder}/raw_jobs")
    v = table.commit(merge_summary(state, summarize_loads(batch, LAKE_ORDER, multi_load=False)))
    return table.read(v).select(*STATE_COLUMNS)
