"""Minimum USD pay estimated from comparable jobs.

Most postings hide their salary. A job's estimate is the weighted median of what
jobs with the same title, company, skills, level and role state; a group counts
more the more jobs it has. A median withstands the salary texts that parse into
absurd amounts. Groups are kept as counts per pay band, so a job's own salary can
be taken out of every group it is in, and an estimate never depends on the salary
text of its own job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.skills import distinct_skill_pieces
from hirelens.workspace import written

UNIT = 1_000_000_000  # of a job's weight, which is counted in whole numbers so that sums are exact
BANDS = 20  # per unit of the logarithm: a band is 5% wide
BLOCK = 21  # bands; as many blocks hold the logarithm of any 32-bit number
HALF_WEIGHT = 20  # jobs at which a group counts half as much as a very large one


def _features() -> Column:
    def feature(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"))

    single = F.array(
        feature("any", F.lit("")),
        feature("level and role", F.concat_ws("|", "job_level", "job_role")),
        feature("company", F.col("company_name")),
        feature("title", F.lower("title")),
    )
    skills = F.transform(distinct_skill_pieces("raw_skills"), lambda s: feature("skill", F.lower(s)))
    listed = F.concat(single, F.coalesce(skills, F.array().cast("array<struct<kind:string,value:string>>")))
    return F.array_distinct(F.filter(listed, lambda f: f["value"].isNotNull()))


def described(jobs: DataFrame) -> DataFrame:
    """(job_id, stated_min, band, kind, value): staged, classified ``jobs`` with one row per feature."""
    stated = F.when(F.col("is_usd"), F.col("min_salary_estimate"))
    band = F.round(F.log1p(stated.cast("double")) * BANDS).cast("int")
    rows = jobs.select("job_id", stated.alias("stated_min"), band.alias("band"), F.explode(_features()).alias("f"))
    return rows.select("job_id", "stated_min", "band", "f.kind", "f.value")


def train(features: DataFrame) -> DataFrame:
    """The model: per feature, how many jobs state their pay, in all and per band (a few hundred at most)."""
    per_band = features.where("band IS NOT NULL").groupBy("kind", "value", "band").agg(F.count(F.lit(1)).alias("n"))
    return per_band.groupBy("kind", "value").agg(F.sum("n").alias("n"), F.collect_list(F.struct("band", "n")).alias("bands"))


def _weight(n: Column, others: Column) -> Column:
    """The weight of ``n`` jobs in a group where ``others`` state their pay."""
    return F.round(n * UNIT / (others + HALF_WEIGHT)).cast("long")


def _per_place(rows: DataFrame, keys: list[str], place: Column, *weights: str) -> DataFrame:
    """Per ``keys``, each of ``weights`` as an array of its sums by ``place``."""
    sums = [F.array(*(F.sum(F.when(place == i, F.col(w)).otherwise(0)) for i in range(BLOCK))).alias(w) for w in weights]
    return rows.groupBy(*keys).agg(*sums)


def _reached(sums: Column, below: Column, total: Column) -> Column:
    """(place, below): the place of ``sums`` at which half of ``total`` is reached, and what lies below it."""
    start = F.struct(below.cast("long").alias("below"), F.lit(0).alias("place"), F.lit(False).alias("found"))

    def step(at: Column, weight: Column) -> Column:
        found = at["found"] | (2 * (at["below"] + weight) >= total)
        return F.struct(
            F.when(found, at["below"]).otherwise(at["below"] + weight).alias("below"),
            F.when(found, at["place"]).otherwise(at["place"] + 1).alias("place"), found.alias("found"),
        )

    return F.aggregate(sums, start, step)


def _summed(known: DataFrame, own_place: Column, *carry: str) -> DataFrame:
    """Per job, the weights of its groups by place, without the job itself."""
    group = F.when(F.col("band").isNull(), F.col("all")).otherwise(F.col("others"))
    known = known.withColumns({"group": group, "own_place": own_place})
    own = [F.when(F.col("own_place") == i, F.col("own")).otherwise(0) for i in range(BLOCK)]
    sums = F.array(*(F.sum(F.get("group", F.lit(i)) - own[i]) for i in range(BLOCK)))
    return known.groupBy("job_id").agg(sums.alias("sums"), *(F.first(c).alias(c) for c in carry))


def _median_bands(features: DataFrame, model: DataFrame) -> DataFrame:
    """(job_id, stated_min, band): the band at which half of the weight of a job's groups is reached.

    Found in two steps, first among blocks of bands and then within one block,
    so that a group hands each of its jobs two short arrays instead of all its bands.
    """
    bands = model.select("kind", "value", F.col("n").alias("stated"), F.inline("bands")).withColumns(
        {"all": _weight(F.col("n"), F.col("stated")), "others": _weight(F.col("n"), F.col("stated") - 1)}
    )
    bands = written(bands.withColumn("block", F.floor(F.col("band") / BLOCK).cast("int")), "pay_bands")
    own = F.col("others") - _weight(F.col("n") - 1, F.col("stated") - 1)
    known = features.join(bands.select("kind", "value", "band", own.alias("own")), ["kind", "value", "band"], "left")
    known = written(known, "pay_features")

    group, own_block = ["kind", "value"], F.floor(F.col("band") / BLOCK).cast("int")
    in_blocks = _summed(known.join(_per_place(bands, group, F.col("block"), "all", "others"), group), own_block, "stated_min")
    total = F.aggregate("sums", F.lit(0).cast("long"), lambda a, b: a + b)
    found = in_blocks.withColumn("total", total).withColumn("at", _reached(F.col("sums"), F.lit(0), F.col("total")))
    found = written(found.select("job_id", "stated_min", "total", F.col("at.place").alias("block"), "at.below"), "pay_blocks")

    place = F.col("band") - F.col("block") * BLOCK
    near = known.drop("stated_min").join(found, "job_id").join(_per_place(bands, [*group, "block"], place, "all", "others"), [*group, "block"])
    in_bands = _summed(near, place, "stated_min", "block", "below", "total")
    band = F.col("block") * BLOCK + _reached(F.col("sums"), F.col("below"), F.col("total"))["place"]
    return in_bands.select("job_id", "stated_min", band.alias("band"))


def estimate(features: DataFrame, model: DataFrame) -> DataFrame:
    """(job_id, stated_min, estimated_min); jobs the model was trained on must be the same rows as then.

    NULL when fewer than two jobs state their pay.
    """
    pays = features.where("kind = 'any' AND stated_min IS NOT NULL").select("stated_min")
    low = [r[0] for r in pays.orderBy("stated_min").limit(2).collect()]
    high = [r[0] for r in pays.orderBy(F.desc("stated_min")).limit(2).collect()]
    if len(low) < 2:
        jobs = features.where("kind = 'any'")
        return jobs.select("job_id", "stated_min", F.lit(None).cast("double").alias("estimated_min"))
    raw = F.expm1(F.col("band") / BANDS)

    def bound(ends: list[int]) -> Column:  # of the other jobs
        return F.when(F.col("stated_min") == ends[0], F.lit(ends[1])).otherwise(F.lit(ends[0])).cast("double")

    estimated = F.least(F.greatest(raw, bound(low)), bound(high)).alias("estimated_min")
    return _median_bands(features, model).select("job_id", "stated_min", estimated)


def median_errors(estimates: DataFrame) -> DataFrame:
    """One row: jobs with a stated minimum, their median error, and that of the median as everyone's estimate."""
    stated = estimates.where("stated_min IS NOT NULL")
    middle = stated.agg(F.median("stated_min")).first()[0]
    return stated.agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.median(F.abs(F.col("estimated_min") - F.col("stated_min"))).alias("median_error"),
        F.median(F.abs(F.lit(middle) - F.col("stated_min"))).alias("median_error_of_median"),
    )
