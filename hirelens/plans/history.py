"""Warehouses built from history: from everything that is stored, or from snapshot files alone.

``full_history_load`` merges the snapshot archive, the lake's files and the
stored crawls into one warehouse, in the order in which they were taken.
``warehouse_recovery`` rebuilds a lost warehouse from its snapshot files and
lists every value that comes back different.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.csv_records import NULL_TOKENS
from hirelens.functions.keys import backfilled_key
from hirelens.functions.times import crawl_time, snapshot_time
from hirelens.operators import extract as ex
from hirelens.operators.merge import LOAD, apply_loads, load_changes
from hirelens.plans.crawl import crawl_loads, written_batches
from hirelens.schemas import BATCH_COLUMNS, RAW_JOBS, STATE_COLUMNS
from hirelens.sources import snapshots, tables
from hirelens.sources.lake import LakeRead, parse_files, read_lake
from hirelens.sources.warehouse import state_table
from hirelens.workspace import run_folder, written

# Loads of the same time apply in this order.
SOURCES = ("job_sightings", "lake_files", "listing_pages")
COMPARED = ("job_title", "company", "salary", "skills")


def history_loads(sightings: DataFrame, lake_rows: DataFrame, crawl_rows: DataFrame) -> DataFrame:
    """The rows of all three sources as loads: one per file or crawl, ordered by time, source and name."""
    none = F.lit(0)
    parts = [
        (sightings, "snapshot_file", snapshot_time("snapshot_file"), none, "row_pos"),
        (lake_rows, "file_name", snapshot_time("file_name"), none, "row_pos"),
        (crawl_rows, "crawl_id", crawl_time("crawl_id"), "page_no", "card_pos"),
    ]

    def loads(rank: int, rows: DataFrame, name: str, time, page, pos) -> DataFrame:
        load = F.concat_ws("|", F.date_format(time, "yyyyMMddHHmmss"), F.lit(str(rank)), name)
        page = page if page is none else F.col(page)
        return rows.select(
            backfilled_key().alias("job_hash"), *BATCH_COLUMNS[1:], load.alias(LOAD), time.alias("run_ts"),
            F.lit(SOURCES[rank]).alias("source"), page.cast("int").alias("page"), F.col(pos).cast("int").alias("pos"),
        )

    return reduce(DataFrame.unionByName, [loads(rank, *part) for rank, part in enumerate(parts)])


def full_history_load(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse after every stored snapshot, lake file and crawl, with the source that last held each key.

    Rejected lake files and the rows and keys read per source are written as
    reports beside the new warehouse version.
    """
    folder = run_folder(spark, "full_history_load")
    lake = LakeRead(written(parse_files(tables.lake_files(spark, root)).parsed, "parsed_lake"))
    lake.rejected.write.parquet(f"{folder}/rejected_files")
    crawls = ex.crawl_batches(tables.listing_pages(spark, root))
    batch = written(history_loads(tables.job_sightings(spark, root), lake.rows, crawls), "history_loads")
    audit = batch.groupBy("source").agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("job_hash").alias("n_keys"))
    audit.write.parquet(f"{folder}/rows_per_source")

    base = tables.raw_jobs(spark, root)
    table = state_table(spark, f"{folder}/raw_jobs")
    names = batch.select(F.col(LOAD).alias("name"), LOAD).distinct()
    state = table.read(table.commit_changes(load_changes(base, batch, ["page", "pos"]), base, "loads", names))
    last = batch.groupBy("job_hash").agg(F.max(F.struct(LOAD, "source"))["source"].alias("last_source"))
    return state.join(last, "job_hash", "left").select(*STATE_COLUMNS, "last_source")


def rebuilt_state(rows: DataFrame) -> DataFrame:
    """Per key, its first row by file name and position."""
    first = F.min(F.struct("file_name", "row_pos", *COMPARED)).alias("f")
    return rows.groupBy(backfilled_key().alias("job_hash")).agg(first).select("job_hash", *(f"f.{c}" for c in COMPARED))


def warehouse_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Values that a warehouse rebuilt from its snapshot files gets wrong, with and without null tokens.

    The crawls are loaded into an empty warehouse and archived as snapshot
    files; both rebuilds read those files only, and are kept as tables.
    """
    folder = run_folder(spark, "warehouse_recovery")
    batch = written_batches(spark, tables.listing_pages(spark, root), folder)
    snapshots.write_snapshots(spark, batch, f"{folder}/lake", f"{folder}/staging")
    lost = written(apply_loads(spark.createDataFrame([], RAW_JOBS), crawl_loads(batch), ["page_no", "card_pos"]), "lost_state")
    lost = lost.select("job_hash", *(F.col(c).alias(f"lost_{c}") for c in COMPARED))

    def differences(null_tokens: bool) -> DataFrame:
        rows = read_lake(spark, f"{folder}/lake", NULL_TOKENS if null_tokens else frozenset()).rows
        table = state_table(spark, f"{folder}/rebuilt_{'with' if null_tokens else 'without'}_null_tokens")
        both = table.read(table.commit(rebuilt_state(rows))).join(lost, "job_hash")
        values = F.array(
            *(F.struct(F.lit(c).alias("column"), F.col(f"lost_{c}").alias("lost"), F.col(c).alias("rebuilt")) for c in COMPARED)
        )
        pairs = both.select("job_hash", F.explode(values).alias("v")).where(~F.col("v.lost").eqNullSafe(F.col("v.rebuilt")))
        return pairs.select(
            F.lit(null_tokens).alias("null_tokens"), "job_hash", "v.column",
            F.col("v.lost").alias("lost_value"), F.col("v.rebuilt").alias("rebuilt_value"),
        )

    return differences(True).unionByName(differences(False))
