"""Reports exported as CSV files, for readers without access to the warehouse.

An export is a numbered folder with one ``<report>.csv`` per report. All files
are written elsewhere first and the folder then appears at once, so the newest
folder always holds a complete export.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators.reports import REPORT_ORDER, report_order
from hirelens.sources import fs
from hirelens.workspace import written


def csv_field(name: str) -> Column:
    """A value as CSV text: quoted only where it holds a comma, a quote or a line break; NULL is empty."""
    text = F.coalesce(F.col(name).cast("string"), F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\\r\\n]'), quoted).otherwise(text)


def csv_records(fact: DataFrame, name: str) -> DataFrame:
    """(line_no, record) of a report in its reading order; the header is line 0.

    A report is one file, so one task sorts it, spilling as it must.
    """
    header = fact.sparkSession.range(1).select(F.lit(",".join(fact.columns)).alias("record"))
    rows = fact.withColumn("record", F.concat_ws(",", *map(csv_field, fact.columns)))
    both = rows.withColumn("below", F.lit(1)).unionByName(header.withColumn("below", F.lit(0)), allowMissingColumns=True)
    ordered = both.repartition(1).sortWithinPartitions("below", *report_order(name))
    return ordered.select(F.monotonically_increasing_id().alias("line_no"), "record")


def newest_export(spark: SparkSession, folder: str) -> str | None:
    names = [n for n in fs.list_names(spark, folder) if n.isdigit()]
    return f"{folder}/{max(names)}" if names else None


def export_reports(spark: SparkSession, facts: dict[str, DataFrame], folder: str) -> DataFrame:
    """Export ``facts`` (by their names in REPORT_ORDER) under ``folder``; returns (report, line_no, record)."""
    if unknown := set(facts) - set(REPORT_ORDER):
        raise ValueError(f"reports without a reading order: {sorted(unknown)}")
    staging = f"{folder}/_staging/{uuid.uuid4().hex}"
    out = None
    for name, fact in facts.items():
        records = written(csv_records(fact, name), "export_records")
        lines = records.repartition(1).sortWithinPartitions("line_no").select("record")
        lines.write.option("lineSep", "\n").text(f"{staging}/parts/{name}")
        (part,) = [n for n in fs.list_names(spark, f"{staging}/parts/{name}") if n.startswith("part-")]
        fs.rename(spark, f"{staging}/parts/{name}/{part}", f"{staging}/files/{name}.csv")
        rows = records.where("line_no > 0").select(F.lit(name).alias("report"), "line_no", "record")
        out = rows if out is None else out.unionByName(rows)
    last = newest_export(spark, folder)
    number = int(last.rsplit("/", 1)[1]) + 1 if last else 1
    fs.rename(spark, f"{staging}/files", f"{folder}/{number:06d}")
    return out
