"""Pay quantiles of any span of months from one small summary per month and role.

A summary is a quantile sketch, which can be merged with others. With
``ACCURACY`` a quantile's position is off by well under 1% of the values, and is
exact for few values; the quantile itself is always one of the values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.rules import RuleSet
from hirelens.functions.salary import min_salary
from hirelens.functions.text import trim_spaces
from hirelens.operators.archive import monthly_last_rows

ACCURACY = 2000


def pay_summaries(sightings: DataFrame, roles: RuleSet) -> DataFrame:
    """(month, job_role, n_values, summary) over the minimum USD pay of the postings seen in each month.

    A month without any such pay has one row without a role.
    """
    taken = monthly_last_rows(sightings, ["job_title", "salary"]).withColumn("_title", trim_spaces("job_title"))
    pay = F.when(F.col("salary").contains("USD"), min_salary("salary")).cast("long")
    rows = taken.select("month", F.when(pay.isNotNull(), roles.label_of("_title")).alias("job_role"), pay.alias("pay"))
    summaries = rows.groupBy("month", "job_role").agg(
        F.count("pay").alias("n_values"), F.kll_sketch_agg_bigint("pay", ACCURACY).alias("summary")
    )
    return summaries.where("month IS NOT NULL")


def pay_by_period(summaries: DataFrame) -> DataFrame:
    """n_values, p50 and p90 of every role over every span of the summarized months."""
    months = F.array(*(F.lit(r["month"]) for r in summaries.select("month").distinct().orderBy("month").collect()))
    firsts, lasts = F.filter(months, lambda m: m <= F.col("month")), F.filter(months, lambda m: m >= F.col("month"))
    spans = summaries.where("job_role IS NOT NULL").withColumn("first_month", F.explode(firsts)).withColumn("last_month", F.explode(lasts))
    merged = spans.groupBy("first_month", "last_month", "job_role").agg(
        F.sum("n_values").alias("n_values"), F.kll_merge_agg_bigint("summary", ACCURACY).alias("summary")
    )
    at = [F.kll_sketch_get_quantile_bigint("summary", F.lit(q)).cast("int").alias(name) for q, name in ((0.5, "p50"), (0.9, "p90"))]
    return merged.select("first_month", "last_month", "job_role", "n_values", *at)
