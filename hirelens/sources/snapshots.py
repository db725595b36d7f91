"""Archive posting batches as timestamped CSV snapshots in the lake.

Each crawl's batch, before dedup, becomes ``<root>/raw/jobs_YYYYMMDD_HHMMSS.csv``
(UTF-8, header ``job_hash,job_title,company,salary,skills``, rows in page and
card order). All crawls are written by one Spark job: rows are hash-partitioned
by crawl so each crawl lands whole in one task (a crawl is at most a few dozen
pages), sorted by page and card, and written with ``partitionBy``; each
crawl's single part file is then moved to its snapshot name. Writing never
replaces an existing snapshot.

The CSV dialect quotes fields holding commas, quotes or line breaks, doubles
embedded quotes, and keeps leading and trailing spaces (Spark trims them on
write by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.times import NAME_TIME_FORMAT, crawl_time
from hirelens.schemas import BATCH_COLUMNS
from hirelens.sources import fs

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
# Reading back: an unquoted empty field is NULL, a quoted empty field "" is the empty text.
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "\u0000",
    "emptyValue": "",
}


def snapshot_relative_name(stamp: str, folder: str = "raw") -> str:
    return f"{folder}/jobs_{stamp}.csv"


def write_snapshots(
    spark: SparkSession, batch: DataFrame, root: str, staging: str, keep_existing: bool = False
) -> DataFrame:
    """Write one snapshot per crawl of ``batch`` under ``root``; returns (crawl_id, snapshot_file, n_rows).

    ``batch`` holds ``crawl_id``, ``page_no``, ``card_pos`` and the batch
    columns. ``staging`` is an unused folder for the job's part files. A
    snapshot that exists is an error, or stays as it is with
    ``keep_existing``, which lets an interrupted load run again.
    """
    stamped = batch.withColumn("_stamp", F.date_format(crawl_time("crawl_id"), NAME_TIME_FORMAT))
    ordered = stamped.repartition("_stamp").sortWithinPartitions("_stamp", "page_no", "card_pos")
    ordered.select("_stamp", *BATCH_COLUMNS).write.partitionBy("_stamp").options(**CSV_WRITE_OPTIONS).mode(
        "errorifexists"
    ).csv(staging)
    counts = stamped.groupBy("crawl_id", "_stamp").agg(F.count(F.lit(1)).alias("n_rows")).collect()
    written = []
    for r in sorted(counts, key=lambda r: r.crawl_id):
        part_dir = f"{staging}/_stamp={r['_stamp']}"
        parts = [n for n in fs.list_names(spark, part_dir) if n.startswith("part-")]
        if len(parts) != 1:
            raise RuntimeError(f"expected one part file for crawl {r.crawl_id}, found {len(parts)}")
        name = snapshot_relative_name(r["_stamp"])
        if not (keep_existing and fs.exists(spark, f"{root}/{name}")):
            fs.rename(spark, f"{part_dir}/{parts[0]}", f"{root}/{name}")
        written.append((r.crawl_id, name, int(r.n_rows)))
    return spark.createDataFrame(written, "crawl_id string, snapshot_file string, n_rows bigint")


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read one snapshot file back with its header and the same dialect."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(
        "job_hash string, job_title string, company string, salary string, skills string"
    ).csv(path)
