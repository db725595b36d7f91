"""Schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
BATCH_COLUMNS = ["job_hash", "job_title", "company", "salary", "skills"]
STATE_COLUMNS = ["id", "job_hash", "job_title", "company", "salary", "skills", "scraped_at"]

RAW_JOBS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("job_hash", S),
        T.StructField("job_title", S),
        T.StructField("company", S),
        T.StructField("salary", S),
        T.StructField("skills", S),
        T.StructField("scraped_at", T.TimestampNTZType()),
    ]
)

JOB_SIGHTINGS = T.StructType(
    [
        T.StructField("snapshot_file", S),
        T.StructField("row_pos", T.IntegerType()),
        T.StructField("job_hash", S),
        T.StructField("job_title", S),
        T.StructField("company", S),
        T.StructField("salary", S),
        T.StructField("skills", S),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

LISTING_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("crawl_id", S),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("url", S),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html", S),
    ]
)

LAKE_FILES = T.StructType(
    [
        T.StructField("file_name", S),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("body", S),
    ]
)

TITLE_RULES = T.StructType(
    [
        T.StructField("rule_set", S),
        T.StructField("rule_rank", T.IntegerType()),
        T.StructField("label", S),
        T.StructField("pattern", S),
    ]
)

TABLES = {
    "raw_jobs": RAW_JOBS,
    "job_sightings": JOB_SIGHTINGS,
    "listing_pages": LISTING_PAGES,
    "lake_files": LAKE_FILES,
    "title_rules": TITLE_RULES,
}
