"""Posting keys.

A posting is keyed by the lower-case hex MD5 of the UTF-8 text
``job_title + "_" + company``. The key is case-sensitive and untrimmed, so it
stays compatible with snapshots written by earlier runs. A missing title or
company is read as the text ``N/A``, the value the scraper stores for an absent
element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_TEXT = "N/A"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def job_key(title: Column | str, company: Column | str) -> Column:
    """MD5 key of ``title + "_" + company`` with NULL parts read as ``N/A``."""
    t = F.coalesce(_col(title), F.lit(MISSING_TEXT))
    c = F.coalesce(_col(company), F.lit(MISSING_TEXT))
    return F.md5(F.concat(t, F.lit("_"), c))


def backfilled_key(
    job_hash: Column | str = "job_hash",
    title: Column | str = "job_title",
    company: Column | str = "company",
) -> Column:
    """The stored key when present, otherwise the key computed from the text."""
    return F.coalesce(_col(job_hash), job_key(title, company))
