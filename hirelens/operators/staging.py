"""The staging and categorization models over the warehouse table.

``stage_jobs`` renames and trims the warehouse columns and parses salary text;
``categorize_jobs`` adds a job level and a job role from the title rules.
Both are narrow projections: no shuffle, no rows dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions import rules as R
from hirelens.functions.salary import is_usd, max_salary, min_salary
from hirelens.functions.text import trim_spaces

STG_COLUMNS = [
    "job_id",
    "job_hash",
    "title",
    "company_name",
    "raw_salary",
    "is_usd",
    "min_salary_estimate",
    "max_salary_estimate",
    "raw_skills",
    "scraped_at",
]
CATEGORIZED_COLUMNS = [
    "job_id",
    "job_hash",
    "title",
    "company_name",
    "min_salary_estimate",
    "max_salary_estimate",
    "job_level",
    "job_role",
]


def stage_jobs(raw_jobs: DataFrame, *carry: str) -> DataFrame:
    """One staged row per warehouse row (``stg_jobs``), with the columns ``carry`` as they are."""
    return raw_jobs.select(
        F.col("id").cast("bigint").alias("job_id"),
        "job_hash",
        trim_spaces("job_title").alias("title"),
        trim_spaces("company").alias("company_name"),
        F.col("salary").alias("raw_salary"),
        is_usd("salary").alias("is_usd"),
        min_salary("salary").alias("min_salary_estimate"),
        max_salary("salary").alias("max_salary_estimate"),
        trim_spaces("skills").alias("raw_skills"),
        "scraped_at",
        *carry,
    )


def with_labels(df: DataFrame, sets: dict[str, R.RuleSet], title: str = "title") -> DataFrame:
    """Add ``job_level`` and ``job_role`` for a trimmed title column."""
    return df.withColumns({"job_level": R.job_level(title, sets), "job_role": R.job_role(title, sets)})


def categorize_jobs(stg_jobs: DataFrame, sets: dict[str, R.RuleSet], keep_usd: bool = False) -> DataFrame:
    """``int_jobs_categorized``: staged salary estimates plus level and role.

    ``keep_usd`` also carries ``is_usd`` for reports that split by currency.
    """
    cols = CATEGORIZED_COLUMNS[:6] + (["is_usd"] if keep_usd else [])
    out = with_labels(stg_jobs.select(*cols), sets)
    return out.select(*CATEGORIZED_COLUMNS, *(["is_usd"] if keep_usd else []))
