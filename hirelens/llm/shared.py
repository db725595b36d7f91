"""Helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.workspace import written

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def text_key(text: Column | str = "text") -> Column:
    """Tells rows that share a doc_id apart by their text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.xxhash64(F.coalesce(text, F.lit("")), text.isNull())


def unused_name(df: DataFrame) -> str:
    return "_" + max(df.columns, key=len)


def keep_rows(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``decided`` keeps, with all their columns.

    ``decided`` has one row (doc_id, text_key, kept) for each row of ``docs``.
    Only the rows to drop are joined, so the texts are not shuffled while those
    are few. Of rows that repeat both doc_id and text, one stays if any is
    marked kept and others are not.
    """
    marks = (
        decided.groupBy("doc_id", "text_key")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("kept").cast("int")).alias("n_kept"))
        .where("n_kept < n")
        .select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), (F.col("n_kept") > 0).alias("one"))
    )
    marks = written(marks, "dropped_rows")
    once = marks.where("one")

    def same(m: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(m["id"]) & (text_key(docs["text"]) == m["key"])

    repeated, rank = docs.join(once, same(once), "left_semi"), unused_name(docs)
    order = Window.partitionBy("doc_id", text_key()).orderBy(F.lit(0))
    first = repeated.withColumn(rank, F.row_number().over(order)).where(F.col(rank) == 1).drop(rank)
    return docs.join(marks, same(marks), "left_anti").unionByName(first)


def running_total(df: DataFrame, by: list[str], order: str, value: str, total: str, block: int = 1024) -> DataFrame:
    """``df`` with the sum of ``value`` over the earlier rows of the same ``by``, in ``order`` (a long).

    Sums are taken inside blocks of ``order`` and then over the blocks, so no
    task holds all rows of one key.
    """
    key = by or [F.lit(0)]
    cut = df.withColumn("cut", F.floor(F.col(order) / block))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum(value).over(earlier.partitionBy(*by, "cut").orderBy(order)), F.lit(0))
    cuts = cut.groupBy(*by, "cut").agg(F.sum(value).alias("in_cut"))
    before = F.coalesce(F.sum("in_cut").over(earlier.partitionBy(*key).orderBy("cut")), F.lit(0))
    cuts = cuts.select(*by, "cut", before.alias("before"))
    return cut.withColumn("inside", inside).join(cuts, [*by, "cut"]).withColumn(total, F.col("before") + F.col("inside")).drop(
        "cut", "before", "inside"
    )
