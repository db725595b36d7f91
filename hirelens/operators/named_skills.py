"""Skills that a job's title names but its skill list lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import folded_text
from hirelens.operators.reports import explode_skills
from hirelens.shipping import ship_package
from hirelens.workspace import written

# A text's units: words of letters and digits, and every other character by itself.
_UNITS = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]"
_WORD = r"^[\p{L}\p{Nd}]"

# All runs of up to ``most`` units that no letter or digit adjoins, with the places of their first and last unit.
_RUNS = """
flatten(transform(
    filter(sequence(0, size(units) - 1), i -> units[i] <> ' ' AND (i = 0 OR words[i] OR NOT words[i - 1])),
    i -> transform(
        filter(sequence(i, least(i + most, size(units)) - 1), j -> units[j] <> ' ' AND (j = size(units) - 1 OR words[j] OR NOT words[j + 1])),
        j -> struct(i AS first, j AS last, array_join(slice(units, i + 1, j - i + 1), '') AS skill_name))))
"""


def _units(text: str) -> Column:
    return F.regexp_extract_all(text, F.lit(_UNITS), F.lit(0))


def skills_named_in_titles(jobs: DataFrame) -> DataFrame:
    """(job_id, skill_name) for staged ``jobs`` whose title names a skill that other jobs list and this one doesn't.

    Names are compared in normal form and as whole words. A name inside a longer
    one, like "ruby" in "ruby on rails", is not named by it. Every distinct title
    is read once: its runs of words are joined to the known skills, so the work
    doesn't grow with the number of skills.
    """
    ship_package(jobs.sparkSession)
    names = explode_skills(jobs).distinct()
    forms = names.select("skill_name").distinct().select("skill_name", folded_text("skill_name").alias("form"))
    forms = written(forms.where("form NOT IN ('', 'n/a')"), "skill_forms")
    known = forms.select(F.col("form").alias("skill_name")).distinct()
    most = known.agg(F.max(F.size(_units("skill_name")))).first()[0] or 1

    titles = jobs.where("title IS NOT NULL").select("title").distinct()
    titles = written(titles.select("title", folded_text("title").alias("form")).where("form <> ''"), "title_forms")
    runs = titles.select("form").distinct().select("form", _units("form").alias("units"), F.lit(most).alias("most"))
    runs = runs.withColumn("words", F.transform("units", lambda u: u.rlike(_WORD))).select("form", F.inline(F.expr(_RUNS)))
    found = runs.join(known, "skill_name").groupBy("form").agg(F.collect_list(F.struct("first", "last", "skill_name")).alias("found"))
    longest = F.expr(
        "filter(found, x -> NOT exists(found, y -> y.first <= x.first AND y.last >= x.last AND y.last - y.first > x.last - x.first))"
    )
    named = found.select("form", F.explode(F.array_distinct(F.transform(longest, lambda x: x["skill_name"]))).alias("skill_name"))
    by_title = titles.join(named, "form").select("title", "skill_name")
    listed = names.join(forms, "skill_name").select("job_id", F.col("form").alias("skill_name"))
    return jobs.join(by_title, "title").select("job_id", "skill_name").distinct().join(listed, ["job_id", "skill_name"], "left_anti")
