"""Read the lake's raw CSV snapshot files.

Files are read whole by Spark's text source (``wholetext``), one row per file,
so a file is the unit of parallelism: a quoted field may span lines, which
makes a CSV file unsplittable anyway. Each file is parsed inside
``mapInArrow`` with the stdlib CSV reader, which binds columns by each
file's own header. Spark's CSV source binds by position and would silently
swap reordered columns; grouping files by header would need a pass per header
variant.

The parse emits, per file, its records plus one placeholder row for a file
with no data records or with bad records, so rejected and header-only files
stay visible to the audit. A lake file is usually one crawl's snapshot of a few
hundred KB. Files above ``LARGE_FILE_BYTES`` are cut into chunks that many tasks
parse (see ``sources.large_csv``), with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions.csv_records import NULL_TOKENS, POSTING_FIELDS, parse_csv
from hirelens.functions.keys import backfilled_key
from hirelens.operators.spread import ROWS_AT_ONCE, arrow_rows, spread
from hirelens.shipping import ship_package
from hirelens.sources.large_csv import parse_large

LARGE_FILE_BYTES = 64 << 20

PARSED = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_pos", T.IntegerType()),
        *[T.StructField(f, T.StringType()) for f in POSTING_FIELDS],
        T.StructField("bad_records", T.IntegerType()),
    ]
)


def parse_files(files: DataFrame, null_tokens: frozenset = NULL_TOKENS) -> LakeRead:
    """Parse CSV files given as (file_name, body) rows; fields equal to a null token become NULL."""
    ship_package(files.sparkSession)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for rows in batches:
            for name, body in zip(*rows.columns):
                name = name.as_py()
                records, bad = parse_csv(body.as_py() or "", null_tokens)
                if bad or not records:
                    out.append((name, None, None, None, None, None, None, bad))
                else:
                    out.extend((name, pos, *rec, 0) for pos, rec in enumerate(records))
                if len(out) >= ROWS_AT_ONCE:
                    yield arrow_rows(out, PARSED)
                    out = []
        if out:
            yield arrow_rows(out, PARSED)

    return LakeRead(spread(files.select("file_name", "body")).mapInArrow(parse, PARSED))


def qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(p).toString()).rstrip("/")


@dataclass
class LakeRead:
    parsed: DataFrame

    @property
    def rows(self) -> DataFrame:
        """Posting rows of accepted files: file_name, row_pos and the five fields."""
        ok = self.parsed.where((F.col("bad_records") == 0) & F.col("row_pos").isNotNull())
        return ok.select("file_name", "row_pos", *POSTING_FIELDS)

    @property
    def rejected(self) -> DataFrame:
        """(file_name, bad_records) of files skipped because a record had too many fields."""
        return self.parsed.where(F.col("bad_records") > 0).select("file_name", "bad_records")

    def audit(self) -> DataFrame:
        """Rows and distinct keys per accepted file, plus a file_name NULL row for the whole batch."""
        acc = self.parsed.where(F.col("bad_records") == 0)
        key = F.when(F.col("row_pos").isNotNull(), backfilled_key())
        acc = acc.withColumn("_key", key)
        return acc.rollup("file_name").agg(
            F.count("row_pos").alias("n_rows"), F.countDistinct("_key").alias("n_keys")
        )


def read_lake(spark: SparkSession, folder: str, null_tokens: frozenset = NULL_TOKENS) -> LakeRead:
    """Parse every ``*.csv`` file under ``folder`` (recursively).

    ``file_name`` is the path relative to ``folder``. Without ``null_tokens``
    (an empty set) every field stays text.
    """
    prefix = qualified(spark, folder) + "/"
    relative = F.when(F.startswith("path", F.lit(prefix)), F.expr(f"substring(path, {len(prefix) + 1})")).otherwise(F.col("path"))
    files = spark.read.format("text").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
    large = F.col("_metadata.file_size") > LARGE_FILE_BYTES
    whole = files.option("wholetext", "true").load(folder).where(~large)
    read = parse_files(whole.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")).select(relative.alias("file_name"), "body"), null_tokens)
    lines = files.option("wholetext", "false").option("lineSep", "\n").load(folder).where(large)
    if lines.isEmpty():
        return read
    lines = lines.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    return LakeRead(read.parsed.unionByName(parse_large(lines.select(relative.alias("file_name"), "block", "line"), null_tokens)))
