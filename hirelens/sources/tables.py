"""Parquet tables by name under a root folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.schemas import TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with its declared schema, so no inference runs and columns prune."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def raw_jobs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_jobs")


def job_sightings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_sightings")


def listing_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_pages")


def loose_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "loose_pages")


def lake_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lake_files")


def title_rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "title_rules")
