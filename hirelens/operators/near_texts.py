"""Texts that differ by a character or two, and postings misspelt that way.

Two texts within two edits become equal when at most two characters are deleted
from each, so they are found by an equi-join on the hashes of all such
remainders. Only texts that are close to each other share one, however many
begin or end alike. Remainders grow with the square of the length, so texts
longer than ``SHORT_TEXT`` are cut into three parts instead: two edits leave one
part whole, moved by at most two places.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.operators.archive import normal_texts
from hirelens.operators.spread import spread
from hirelens.shipping import ship_package
from hirelens.workspace import written

MAX_EDITS = 2
SHORT_TEXT = 100
TEXTS_AT_ONCE = 256

# The weight of a character's place in a remainder's hash: powers of a large odd number.
WEIGHTS = np.cumprod(np.full(SHORT_TEXT + MAX_EDITS, 0x9E3779B97F4A7C15, dtype=np.uint64))

# A part of a long text is named by the text's length, the part's number and its characters.
_PARTS = """
transform(sequence(0, 2), p -> xxhash64(length(text), p,
    substring(text, p * length(text) div 3 + 1, (p + 1) * length(text) div 3 - p * length(text) div 3)))
"""

# The parts that a text of the same length or up to two characters more could share with this one.
_SHARED_PARTS = """
flatten(transform(sequence(length(text), length(text) + 2), n -> flatten(transform(sequence(0, 2), p ->
    transform(sequence(-2, 2), moved -> xxhash64(n, p,
        substring(text, greatest(p * n div 3 + 1 + moved, 1), (p + 1) * n div 3 - p * n div 3)))))))
"""


def remainders(text: str) -> np.ndarray:
    """Hashes of what is left of ``text`` without none, one or two of its characters.

    A hash is a sum over characters, weighted by place, so that of a remainder is put together from the sums of the
    characters before, between and after the deleted ones, which have moved by no, one and two places.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4").astype(np.uint64) + np.uint64(1)
    n = len(codes)
    kept, moved, moved_twice = (
        np.concatenate(([np.uint64(0)], np.cumsum(codes * WEIGHTS[2 - places : n + 2 - places], dtype=np.uint64))) for places in range(3)
    )
    i, j = np.triu_indices(n, 1)
    two = kept[i] + (moved[j] - moved[i + 1]) + (moved_twice[n] - moved_twice[j + 1])
    one = kept[:n] + (moved[n] - moved[1:])
    return np.unique(np.concatenate((kept[n:], one, two))).view(np.int64)


def _remainder_keys(texts: DataFrame) -> DataFrame:
    """(id, key) for every remainder of the short texts."""
    ship_package(texts.sparkSession)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), TEXTS_AT_ONCE):
                some = rows.iloc[at : at + TEXTS_AT_ONCE]
                keys = [remainders(t) for t in some["text"]]
                yield pd.DataFrame({"id": np.repeat(some["id"].to_numpy(), [len(k) for k in keys]), "key": np.concatenate(keys)})

    return spread(texts).mapInPandas(run, "id long, key long")


def near_texts(texts: DataFrame) -> DataFrame:
    """(a, b, distance) for all pairs a < b of the distinct values of ``text`` that are one or two edits apart."""
    texts = written(texts.select(F.xxhash64("text").alias("id"), "text"), "texts")
    short = written(_remainder_keys(texts.where(F.length("text") <= SHORT_TEXT)), "remainders")
    long = texts.where(F.length("text") > SHORT_TEXT - MAX_EDITS)

    def parts(keys: str, name: str) -> DataFrame:
        return long.select(F.col("id").alias(name), F.explode(F.array_distinct(F.expr(keys))).alias("key"))

    met = short.withColumnRenamed("id", "x").join(short.withColumnRenamed("id", "y"), "key").where("x < y").select("x", "y")
    shared = parts(_SHARED_PARTS, "x").join(parts(_PARTS, "y"), "key").where("x <> y").select(F.least("x", "y"), F.greatest("x", "y"))
    pairs = met.union(shared).distinct()
    pairs = pairs.join(texts.select(F.col("id").alias("x"), F.col("text").alias("s")), "x")
    pairs = pairs.join(texts.select(F.col("id").alias("y"), F.col("text").alias("t")), "y")
    near = pairs.select(F.least("s", "t").alias("a"), F.greatest("s", "t").alias("b"), F.levenshtein("s", "t", MAX_EDITS).alias("distance"))
    return near.where("distance > 0")


def misspelt_postings(sightings: DataFrame) -> DataFrame:
    """Pairs of postings whose normal title and company are together one or two edits apart.

    Titles and companies are compared by themselves, once per distinct text.
    Whether a posting exists under a close title or company is then an equi-join,
    so the work does not grow with the openings that an employer or a title has.
    """
    forms = normal_texts(sightings).select(F.col("norm_title").alias("title"), F.col("norm_company").alias("company")).distinct()
    forms = written(forms.where("title <> 'n/a' AND company <> 'n/a'"), "posting_forms")
    titles = written(near_texts(forms.select(F.col("title").alias("text")).distinct()), "near_titles")
    companies = written(near_texts(forms.select(F.col("company").alias("text")).distinct()), "near_companies")

    first = forms.select(F.col("title").alias("title_a"), F.col("company").alias("company_a"))
    other_title = titles.select(F.col("a").alias("title_a"), F.col("b").alias("title_b"), F.col("distance").alias("in_title"))
    pair = F.col("a").alias("company_a"), F.col("b").alias("company_b"), F.col("distance").alias("in_company")
    other_company = companies.select(*pair)
    either_way = other_company.union(companies.select("b", "a", "distance"))

    retitled = first.join(other_title, "title_a")
    close = (
        first.join(other_company, "company_a").withColumns({"title_b": F.col("title_a"), "distance": F.col("in_company")}),
        retitled.withColumns({"company_b": F.col("company_a"), "distance": F.col("in_title")}),
        retitled.where("in_title = 1").join(either_way.where("in_company = 1"), "company_a").withColumn("distance", F.lit(MAX_EDITS)),
    )
    columns = ["title_a", "company_a", "title_b", "company_b", "distance"]
    found = close[0].select(columns).union(close[1].select(columns)).union(close[2].select(columns))
    second = forms.select(F.col("title").alias("title_b"), F.col("company").alias("company_b"))
    return found.join(second, ["title_b", "company_b"], "left_semi").select(columns)
