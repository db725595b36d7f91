"""Jobs over stored listing pages: extraction, batches, snapshots and the scraper's load."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.times import crawl_time
from hirelens.operators import extract as ex
from hirelens.operators.merge import LOAD, load_changes
from hirelens.schemas import STATE_COLUMNS
from hirelens.sources import snapshots as snap
from hirelens.sources import tables
from hirelens.sources.warehouse import StateTable, state_table
from hirelens.workspace import run_folder


def extract_cards(spark: SparkSession, root: str) -> DataFrame:
    return ex.extract_cards(tables.listing_pages(spark, root))


def extract_cards_any_markup(spark: SparkSession, root: str) -> DataFrame:
    """Cards of every stored page, with browser-style recovery from malformed markup."""
    return ex.extract_cards(tables.listing_pages(spark, root), lenient=True)


def usable_pages(spark: SparkSession, root: str) -> DataFrame:
    return ex.usable_pages(tables.listing_pages(spark, root))


def crawl_batches(spark: SparkSession, root: str) -> DataFrame:
    return ex.crawl_batches(tables.listing_pages(spark, root))


def crawl_health(spark: SparkSession, root: str) -> DataFrame:
    return ex.crawl_health(tables.listing_pages(spark, root))


def written_batches(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Crawl batches, materialized once in the shared folder and read back.

    Parsing HTML is the costly step; writing its result cuts the lineage so
    the snapshot writer, the merge and the audit read the same rows and a lost
    executor does not re-parse pages.
    """
    path = f"{folder}/batches"
    ex.crawl_batches(pages).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def write_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Archive each crawl's batch as ``raw/jobs_YYYYMMDD_HHMMSS.csv``; one row per file."""
    folder = run_folder(spark, "write_snapshots")
    batch = written_batches(spark, tables.listing_pages(spark, root), folder)
    return snap.write_snapshots(spark, batch, f"{folder}/lake", f"{folder}/staging")


def crawl_loads(batch: DataFrame) -> DataFrame:
    """Crawl batches as loads: one per crawl, ordered by crawl_id, stamped with the crawl time."""
    return batch.withColumns({LOAD: F.col("crawl_id"), "run_ts": crawl_time("crawl_id")})


def load_crawls(
    spark: SparkSession,
    pages: DataFrame,
    base: DataFrame,
    folder: str,
    table: StateTable | None = None,
    meta: dict | None = None,
) -> DataFrame:
    """The scraper's load over stored crawls: archive each crawl, then upsert crawl by crawl.

    Continues the warehouse table under ``folder`` (or ``table``), which starts
    from ``base``. Crawls it has already loaded are skipped. Returns the state
    after the last crawl; the table's ``as_of("crawls", crawl_id)`` gives the
    state after each one.
    """
    table = table or state_table(spark, f"{folder}/raw_jobs")
    state = table.read()
    state = base if state is None else state
    pages = table.not_applied(pages, "crawls", "crawl_id")
    crawls = pages.where("crawl_id is not null").select("crawl_id", F.col("crawl_id").alias(LOAD)).distinct()
    if crawls.isEmpty():
        return state
    run = f"{folder}/runs/{uuid.uuid4().hex}"
    batch = written_batches(spark, pages, run)
    snap.write_snapshots(spark, batch, f"{folder}/lake", f"{run}/staging", keep_existing=True)
    changes = load_changes(state, crawl_loads(batch), ["page_no", "card_pos"])
    return table.read(table.commit_changes(changes, state, "crawls", crawls, meta))


def crawl_to_warehouse(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load the stored crawls into the lasting ``warehouse`` folder, or into a fresh one."""
    folder = warehouse or run_folder(spark, "crawl_to_warehouse")
    state = load_crawls(spark, tables.listing_pages(spark, root), tables.raw_jobs(spark, root), folder)
    return state.select(*STATE_COLUMNS)
