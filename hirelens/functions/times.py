"""Times carried in file and crawl names.

Snapshots are named ``.../jobs_YYYYMMDD_HHMMSS.csv`` and crawls
``crawl_YYYYMMDD_HHMMSS``; the name's time is when the snapshot or crawl was
taken. Times are wall-clock values without a time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens.functions.text import as_col

NAME_TIME_FORMAT = "yyyyMMdd_HHmmss"


def _name_time(name: Column, prefix: str) -> Column:
    stamp = F.regexp_extract(name, prefix + r"(\d{8}_\d{6})", 1)
    return F.to_timestamp_ntz(F.when(stamp != "", stamp), F.lit(NAME_TIME_FORMAT))


def snapshot_time(snapshot_file: Column | str) -> Column:
    """The time in ``jobs_YYYYMMDD_HHMMSS`` of a snapshot file name."""
    return _name_time(as_col(snapshot_file), "jobs_")


def crawl_time(crawl_id: Column | str) -> Column:
    """The time in ``crawl_YYYYMMDD_HHMMSS``."""
    return _name_time(as_col(crawl_id), "crawl_")


def month_of(ts: Column) -> Column:
    """``YYYY-MM`` of a timestamp."""
    return F.date_format(ts, "yyyy-MM")


def as_instant(ntz: Column) -> Column:
    """A zone-less time as the TIMESTAMP with the same wall-clock value in UTC.

    Event-time watermarks and windows need TIMESTAMP; counting microseconds
    from the epoch keeps the conversion independent of the session time zone,
    so day windows are calendar days of the original values.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ntz)
    return F.timestamp_micros(micros)


def as_wall_clock(instant: Column) -> Column:
    """Inverse of ``as_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
