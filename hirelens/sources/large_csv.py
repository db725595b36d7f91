"""Parse CSV files that are too large for one task.

A quoted field may span lines, so whether a line begins a record depends on all
text before it. Spark splits a large file at line ends, and each task cuts its
lines into chunks. For a chunk it notes two facts: whether it would end inside a
quote if it began at a record, and if it began inside a quote. From these, a
window over a file's chunks, which are few, tells how each one really begins.

Every chunk is then parsed on its own. The text of a record that crosses chunks
is put together and parsed by itself, so its size alone must fit a task. Fields
are bound by each file's own header at the end, and rows are numbered by counts
per chunk. The result is that of ``functions.csv_records.parse_csv``, except that
a CR at the very end of a file counts as part of a line end.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.csv_records import BYTE_ORDER_MARK, POSTING_FIELDS, read_records
from hirelens.shipping import ship_package
from hirelens.workspace import written

CHUNK_CHARS = 8 << 20

CHUNK_SCHEMA = "file_name string, block long, chunk long, text string, open_from_record boolean, open_from_quote boolean"
PIECE_SCHEMA = "file_name string, block long, chunk long, n long, fields array<string>, text string, begins boolean"
PLACE = ["block", "chunk"]


def _chunks(batches: Iterator[pd.DataFrame], chunk_chars: int) -> Iterator[pd.DataFrame]:
    """Join the lines of each file block to chunks; chunks of a block are numbered in order."""
    names = [c.split()[0] for c in CHUNK_SCHEMA.split(", ")]
    lines: list[str] = []
    size, number, place = 0, 0, None

    def chunk() -> pd.DataFrame:
        text = "\n".join([*lines, ""])
        row = (*place, number, text, read_records(text.removeprefix(BYTE_ORDER_MARK))[1], read_records('"' + text)[1])
        return pd.DataFrame([row], columns=names)

    for rows in batches:
        for file_name, block, line in rows.itertuples(index=False, name=None):
            if lines and (size >= chunk_chars or place != (file_name, block)):
                yield chunk()
                lines, size, number = [], 0, number + 1
            place = file_name, block
            lines.append(line)
            size += len(line) + 1
    if lines:
        yield chunk()


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The whole records of each chunk as fields, and the parts of records that cross chunks as text."""
    names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
    for rows in batches:
        for file_name, block, chunk, text, inside, first in rows.itertuples(index=False, name=None):
            place, out = (file_name, block, chunk), []
            text = text.removeprefix(BYTE_ORDER_MARK) if first else text
            lines = text.split("\n")
            records, open_quote = read_records('"' + text if inside else text)
            begin = 0
            for n, (fields, end) in enumerate(records):
                last = n == len(records) - 1 and open_quote
                if last or (inside and n == 0):
                    part = "\n".join(lines[begin:] if last else [*lines[begin:end], ""])
                    out.append((*place, n, None, part, not (inside and n == 0)))
                elif fields:
                    out.append((*place, n, fields, None, True))
                begin = end
            yield pd.DataFrame(out, columns=names)


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        fields = [read_records("".join(p["text"] for p in parts))[0][0][0] for parts in rows["parts"]]
        yield rows.drop(columns="parts").assign(fields=fields)


def parse_large(lines: DataFrame, null_tokens: frozenset) -> DataFrame:
    """Parse files given as (file_name, block, line), in file order within a block; see ``sources.lake.PARSED``."""
    ship_package(lines.sparkSession)
    size = CHUNK_CHARS
    chunks = written(lines.mapInPandas(lambda batches: _chunks(batches, size), CHUNK_SCHEMA), "csv_chunks")

    # A chunk keeps the state it began with, turns it round, or ends in one state however it began.
    file = Window.partitionBy("file_name").orderBy(*PLACE)
    turns = F.sum(F.when(F.col("open_from_record") & ~F.col("open_from_quote"), 1).otherwise(0)).over(file) % 2
    fixed = F.when(F.col("open_from_record") == F.col("open_from_quote"), F.col("open_from_record").cast("int"))
    states = chunks.drop("text").select("*", turns.alias("turns"), fixed.alias("fixed"))
    last = F.last(F.when(F.col("fixed").isNotNull(), (F.col("fixed") + F.col("turns")) % 2), ignorenulls=True).over(file)
    states = states.withColumn("ends", ((F.coalesce(last, F.lit(0)) + F.col("turns")) % 2) == 1)
    states = states.select(
        "file_name", *PLACE, "ends", F.lag("ends", 1, False).over(file).alias("inside"), (F.row_number().over(file) == 1).alias("first")
    )
    states = written(states, "csv_states")
    open_files = states.groupBy("file_name").agg(F.max_by("ends", F.struct(*PLACE)).alias("open")).where("open")

    known = chunks.select("file_name", *PLACE, "text").join(states, ["file_name", *PLACE]).join(open_files, "file_name", "left_anti")
    pieces = written(known.select("file_name", *PLACE, "text", "inside", "first").mapInPandas(_pieces, PIECE_SCHEMA), "csv_pieces")
    parts = pieces.where("text IS NOT NULL")
    begun = F.last(F.when(F.col("begins"), F.struct(*PLACE, "n")), ignorenulls=True).over(Window.partitionBy("file_name").orderBy(*PLACE, "n"))
    crossing = parts.withColumn("at", begun).groupBy("file_name", "at").agg(F.array_sort(F.collect_list(F.struct(*PLACE, "n", "text"))).alias("parts"))
    crossing = crossing.select("file_name", "at.*", "parts").mapInPandas(_joined, "file_name string, block long, chunk long, n long, fields array<string>")
    records = written(pieces.where("fields IS NOT NULL").select("file_name", *PLACE, "n", "fields").unionByName(crossing), "csv_records")

    headers = records.groupBy("file_name").agg(F.min(F.struct(*PLACE, "n", "fields")).alias("header"), F.count(F.lit(1)).alias("n_records"))
    headers = headers.select("file_name", F.col("header.fields").alias("header"), F.struct(*(f"header.{c}" for c in (*PLACE, "n"))).alias("at"), "n_records")
    data = records.join(headers, "file_name").where(F.struct(*PLACE, "n") != F.col("at"))
    width = F.size("fields") > F.size("header")
    bad = data.groupBy("file_name").agg(F.count_if(width).cast("int").alias("bad_records"))
    no_rows = headers.where("n_records = 1").select("file_name", F.lit(0).alias("bad_records"))
    no_rows = no_rows.unionByName(bad.where("bad_records > 0")).unionByName(open_files.select("file_name", F.lit(1).alias("bad_records")))

    counts = data.groupBy("file_name", *PLACE).agg(F.count(F.lit(1)).alias("rows"))
    before = F.coalesce(F.sum("rows").over(file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("file_name", *PLACE, before.alias("before"))
    inside = F.row_number().over(Window.partitionBy("file_name", *PLACE).orderBy("n")) - 1

    def field(name: str):
        at = F.array_position("header", name)
        value = F.when(at > 0, F.get("fields", (at - 1).cast("int")))
        return F.when(~value.isin(*null_tokens), value).alias(name) if null_tokens else value.alias(name)

    good = data.join(bad.where("bad_records > 0"), "file_name", "left_anti").withColumn("in_chunk", inside).join(starts, ["file_name", *PLACE])
    rows = good.select("file_name", (F.col("before") + F.col("in_chunk")).cast("int").alias("row_pos"), *map(field, POSTING_FIELDS), F.lit(0).alias("bad_records"))
    return rows.unionByName(no_rows, allowMissingColumns=True)
