"""Spread Python-heavy work over the cluster's cores.

Parsing HTML or CSV in Python costs far more per byte than moving the bytes,
so when an input arrives in fewer partitions than the cluster has task slots
(a single large file, or many small files packed into one split), it is
redistributed round-robin first. Inputs already split at least that finely
are left alone, so at scale no extra shuffle is added.

A batch of rows that Spark hands to Python can hold thousands of pages or
files. Parsers therefore return their rows in small parts, so that a task's
memory does not grow with the number of pages or files it is given.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ROWS_AT_ONCE = 2000
ARROW_TYPES = {T.LongType(): pa.int64(), T.IntegerType(): pa.int32(), T.StringType(): pa.string(), T.BooleanType(): pa.bool_()}


def spread(df: DataFrame) -> DataFrame:
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def arrow_rows(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    """``rows`` as an Arrow batch with the columns of ``schema``."""
    columns = [pa.array(values, ARROW_TYPES[f.dataType]) for values, f in zip(zip(*rows), schema.fields)]
    return pa.RecordBatch.from_arrays(columns, names=schema.names)
