"""Skill and salary reports over the staged and categorized warehouse jobs.

Every report is an aggregation with map-side partial aggregation, so a hot
group (one skill or one role holding a third of all jobs) is pre-combined in
each task before the shuffle. Skill counts per job rely on ``job_id`` being
the warehouse's unique id: the distinct names of each job's list are exploded
once, so counting rows equals counting distinct jobs and the plan needs one
shuffle instead of the two of a ``COUNT(DISTINCT)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from hirelens.functions.rules import like_literal, sql_literal
from hirelens.functions.skills import distinct_skill_pieces, skill_pieces
from hirelens.functions.text import trim_spaces


def rounded_mean(x: str, times: str | None = None) -> Column:
    """Exact mean of non-negative integers rounded half away from zero; NULL when empty.

    ``times`` names a column that says how often each value counts.

    ``round(avg(x), 0)`` on decimals rounds twice (to four places, then to an
    integer), which turns 10000/20001 into 1. Summing as decimal and taking
    ``(2 * sum + n) div (2 * n)`` rounds once and cannot overflow.
    """
    total, n = f"sum(cast(`{x}` as decimal(38,0)))", f"count(`{x}`)"
    if times:
        total, n = f"sum(cast(`{x}` as decimal(18,0)) * cast(`{times}` as decimal(18,0)))", f"sum(if(`{x}` is null, 0, `{times}`))"
    return F.expr(f"(2 * {total} + {n}) div (2 * nullif({n}, 0))").cast("bigint")


def explode_skills(stg_jobs: DataFrame) -> DataFrame:
    """One (job_id, skill_name) row per skill piece of each job, repeats kept."""
    return stg_jobs.select("job_id", F.explode(skill_pieces("raw_skills")).alias("skill_name"))


def job_skill_sets(stg_jobs: DataFrame, *carry: str) -> DataFrame:
    """One (job_id, skill_name, *carry) row per distinct skill of each job."""
    return stg_jobs.select("job_id", *carry, F.explode(distinct_skill_pieces("raw_skills")).alias("skill_name"))


def skill_demand(stg_jobs: DataFrame) -> DataFrame:
    """``fct_skills``: distinct jobs per skill name."""
    return job_skill_sets(stg_jobs).groupBy("skill_name").agg(F.count(F.lit(1)).alias("job_count"))


def ranked_top(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with their rank; the sort is a bounded top-k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_skills(fct_skills: DataFrame, k: int = 20) -> DataFrame:
    out = ranked_top(fct_skills, k, [F.desc("job_count"), F.asc("skill_name")])
    return out.select("rank", "skill_name", "job_count")


def salary_stats(categorized: DataFrame, keys: list[str], times: str | None = None) -> DataFrame:
    """Per group of jobs with a parsed minimum: count, rounded means, highest maximum.

    ``times`` names a column that says how many jobs a row stands for.
    """
    return (
        categorized.where(F.col("min_salary_estimate").isNotNull())
        .groupBy(*keys)
        .agg(
            (F.sum(times) if times else F.count("min_salary_estimate")).alias("total_jobs"),
            rounded_mean("min_salary_estimate", times).alias("avg_min"),
            rounded_mean("max_salary_estimate", times).alias("avg_max"),
            F.max("max_salary_estimate").alias("highest"),
        )
    )


def salary_by_role_level(categorized: DataFrame, *keys: str, times: str | None = None) -> DataFrame:
    """``fct_salary_by_role_level``, per value of ``keys``; currencies are mixed, as the source reports them."""
    return salary_stats(categorized, [*keys, "job_role", "job_level"], times).select(
        *keys,
        "job_role",
        "job_level",
        "total_jobs",
        F.col("avg_min").alias("avg_min_salary_usd"),
        F.col("avg_max").alias("avg_max_salary_usd"),
        F.col("highest").alias("highest_salary_offered_usd"),
    )


def salary_by_currency(categorized_usd: DataFrame) -> DataFrame:
    """The salary table split by whether the text is in USD."""
    return salary_stats(categorized_usd, ["job_role", "job_level", "is_usd"]).select(
        "job_role",
        "job_level",
        "is_usd",
        "total_jobs",
        F.col("avg_min").alias("avg_min_salary"),
        F.col("avg_max").alias("avg_max_salary"),
        F.col("highest").alias("highest_salary"),
    )


def job_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("job_count"))


def jobs_by_role(categorized: DataFrame) -> DataFrame:
    return job_counts(categorized, "job_role")


def jobs_by_level(categorized: DataFrame) -> DataFrame:
    return job_counts(categorized, "job_level")


def role_level_matrix(categorized: DataFrame) -> DataFrame:
    return job_counts(categorized, "job_role", "job_level")


def skill_demand_by(labeled_stg: DataFrame, label: str) -> DataFrame:
    """Distinct jobs per (label, skill); ``labeled_stg`` is stage_jobs with labels.

    Equal to joining the exploded skills to the categorized jobs on job_id,
    without the join: both come from the same staged row.
    """
    sets = job_skill_sets(labeled_stg, label)
    return sets.groupBy(label, "skill_name").agg(F.count(F.lit(1)).alias("job_count"))


def top_per_group(df: DataFrame, group: str, k: int, order: list[Column]) -> DataFrame:
    """Rows ranked 1..k within each group; Spark prunes per task before the shuffle."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def top_skills_per_role(by_role: DataFrame, k: int = 10) -> DataFrame:
    out = top_per_group(by_role, "job_role", k, [F.desc("job_count"), F.asc("skill_name")])
    return out.select("job_role", "rank", "skill_name", "job_count")


def salary_parse_coverage(categorized_usd: DataFrame) -> DataFrame:
    return categorized_usd.groupBy("job_role").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        F.count("min_salary_estimate").alias("with_min"),
        F.count("max_salary_estimate").alias("with_max"),
        F.count(F.when(F.col("is_usd"), 1)).alias("usd_jobs"),
    )


def top_hiring_companies(stg_jobs: DataFrame, k: int = 20) -> DataFrame:
    counts = job_counts(stg_jobs, "company_name")
    out = ranked_top(counts, k, [F.desc("job_count"), F.asc_nulls_last("company_name")])
    return out.select("rank", "company_name", "job_count")


def skills_per_job_histogram(stg_jobs: DataFrame) -> DataFrame:
    sizes = stg_jobs.select(F.size(skill_pieces("raw_skills")).cast("int").alias("n_skills"))
    return job_counts(sizes, "n_skills")


def skill_pairs(stg_jobs: DataFrame) -> DataFrame:
    """Jobs per unordered pair of distinct skills listed together.

    Jobs with the same skill set are first counted together (partial
    aggregation), so a set repeated by many postings is expanded into its
    pairs once per task, not once per job. A set of k names gives k(k-1)/2
    pairs, which are produced one by one and never held as one array.
    """
    sets = stg_jobs.select(F.array_sort(distinct_skill_pieces("raw_skills")).alias("s")).where(F.size("s") >= 2)
    per_set = sets.groupBy("s").agg(F.count(F.lit(1)).alias("n"))
    firsts = per_set.select("n", "s", F.posexplode("s").alias("i", "skill_a"))
    later = F.slice("s", F.col("i") + 2, F.size("s"))
    pairs = firsts.select("n", "skill_a", F.explode(later).alias("skill_b"))
    return pairs.groupBy("skill_a", "skill_b").agg(F.sum("n").cast("bigint").alias("job_count"))


def salary_histogram(stg_jobs: DataFrame, width: int = 500) -> DataFrame:
    usd = stg_jobs.where(F.col("is_usd") & F.col("min_salary_estimate").isNotNull())
    bucket = (F.floor(F.col("min_salary_estimate") / width) * width).cast("int").alias("bucket_start")
    return job_counts(usd.select(bucket), "bucket_start")


def _usd_minima(categorized_usd: DataFrame) -> DataFrame:
    return categorized_usd.where(F.col("is_usd") & F.col("min_salary_estimate").isNotNull())


def salary_quantiles_by_role(categorized_usd: DataFrame) -> DataFrame:
    """Exact p50 and p90 (the values at positions ceil(0.5 n) and ceil(0.9 n)).

    Minima are first counted per (role, value), which bounds the work by the
    number of distinct salaries; a running count per role then finds the first
    value whose cumulative count reaches each target position. Integer
    arithmetic keeps the positions exact.
    """
    counts = _usd_minima(categorized_usd).groupBy("job_role", "min_salary_estimate").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("job_role").orderBy("min_salary_estimate").rowsBetween(Window.unboundedPreceding, 0)
    totals = Window.partitionBy("job_role")
    cum = counts.withColumn("cum", F.sum("c").over(w)).withColumn("n", F.sum("c").over(totals))
    p50_pos = F.floor((F.col("n") + 1) / 2)
    p90_pos = F.floor((F.col("n") * 9 + 9) / 10)
    return cum.groupBy("job_role").agg(
        F.first("n").cast("bigint").alias("n_jobs"),
        F.min(F.when(F.col("cum") >= p50_pos, F.col("min_salary_estimate"))).alias("p50"),
        F.min(F.when(F.col("cum") >= p90_pos, F.col("min_salary_estimate"))).alias("p90"),
    )


def approx_salary_quantiles(categorized_usd: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p50 and p90 from a mergeable quantile summary; rank error at most n / accuracy."""
    q = F.percentile_approx("min_salary_estimate", [0.5, 0.9], accuracy)
    agg = _usd_minima(categorized_usd).groupBy("job_role").agg(F.count(F.lit(1)).alias("n_jobs"), q.alias("q"))
    return agg.select("job_role", "n_jobs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


# Reading order of each published report: skills by count, then name (binary);
# salaries by role, then level.
REPORT_ORDER = {
    "fct_skills": [("job_count", False), ("skill_name", True)],
    "fct_salary_by_role_level": [("job_role", True), ("job_level", True)],
}


def report_order(name: str) -> list[Column]:
    return [F.asc(c) if up else F.desc(c) for c, up in REPORT_ORDER[name]]


def ordered_report(fact: DataFrame, name: str) -> DataFrame:
    """A fact table in its reading order (stored order is not kept by Parquet)."""
    return fact.orderBy(*report_order(name))


def salary_by_company(stg_jobs: DataFrame) -> DataFrame:
    """USD pay per employer: jobs with a parsed USD minimum, rounded means, highest maximum."""
    usd = stg_jobs.where(F.col("is_usd") & F.col("min_salary_estimate").isNotNull())
    return usd.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("n_jobs"),
        rounded_mean("min_salary_estimate").alias("avg_min_salary"),
        rounded_mean("max_salary_estimate").alias("avg_max_salary"),
        F.max("max_salary_estimate").alias("highest_salary"),
    )


def skill_pair_lift(stg_jobs: DataFrame) -> DataFrame:
    """Skill pairs with their lift: jobs listing both, against what independent demand predicts.

    ``lift = job_count * n_jobs / (jobs_a * jobs_b)``, with ``n_jobs`` all
    warehouse jobs; above 1 the skills go together more often than chance.
    The per-skill counts are one row per skill, joined to the pairs twice.
    """
    n_jobs = stg_jobs.agg(F.count(F.lit(1))).first()[0]
    pairs = skill_pairs(stg_jobs)
    demand = skill_demand(stg_jobs)
    a = demand.select(F.col("skill_name").alias("skill_a"), F.col("job_count").alias("jobs_a"))
    b = demand.select(F.col("skill_name").alias("skill_b"), F.col("job_count").alias("jobs_b"))
    out = pairs.join(a, "skill_a").join(b, "skill_b")
    lift = F.col("job_count").cast("double") * F.lit(float(n_jobs)) / (F.col("jobs_a") * F.col("jobs_b"))
    return out.select("skill_a", "skill_b", "job_count", "jobs_a", "jobs_b", lift.alias("lift"))


def title_rule_audit(raw_jobs: DataFrame, rules: list[Row]) -> DataFrame:
    """What each title pattern contributes: jobs it matches, decides, and alone decides.

    ``rules`` come from ``functions.rules.rule_rows``. Each distinct title is
    matched once, in one expression over all patterns. A default rule (no
    pattern) counts the jobs that no pattern of its set matches.
    """
    titles = raw_jobs.groupBy(trim_spaces("job_title").alias("title")).agg(F.count(F.lit(1)).alias("n"))
    fields = "named_struct('rule', {k}, 'rule_set', {s}, 'rank', {r})"
    tests, defaults = [], []
    for k, rule in enumerate(rules):
        name = sql_literal(rule.rule_set)
        hit = fields.format(k=k, s=name, r=rule.rule_rank)
        if rule.pattern is None:
            defaults.append(f"IF(exists(hits, x -> x.rule_set = {name}), NULL, {hit})")
        else:
            tests.append(f"IF(lower(title) LIKE {sql_literal(like_literal(rule.pattern))}, {hit}, NULL)")
    none = "CAST(NULL AS STRUCT<rule: INT, rule_set: STRING, rank: INT>)"
    matched = titles.withColumn("hits", F.expr(f"array_compact(array({', '.join([none, *tests])}))"))
    peers = F.filter("hits", lambda x: (x["rule_set"] == F.col("hit.rule_set")) & (x["rank"] <= F.col("hit.rank")))
    by_pattern = matched.select("n", "hits", F.explode("hits").alias("hit")).select("n", "hit", peers.alias("peers"))
    decided = ~F.exists("peers", lambda x: x["rank"] < F.col("hit.rank"))
    by_pattern = by_pattern.select("hit.rule", "n", decided.alias("decided"), (decided & (F.size("peers") == 1)).alias("alone"))
    by_default = matched.select("n", F.explode(F.expr(f"array_compact(array({', '.join([none, *defaults])}))")).alias("hit"))
    by_default = by_default.select("hit.rule", "n", F.lit(True).alias("decided"), F.lit(True).alias("alone"))
    counts = by_pattern.unionByName(by_default).groupBy("rule").agg(
        F.sum("n").alias("n_matched"),
        F.sum(F.when(F.col("decided"), F.col("n"))).alias("n_decided"),
        F.sum(F.when(F.col("alone"), F.col("n"))).alias("n_alone"),
    )
    listed = raw_jobs.sparkSession.createDataFrame(
        [(k, *rule) for k, rule in enumerate(rules)], "rule int, rule_set string, rule_rank int, label string, pattern string"
    )
    zero = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_matched", "n_decided", "n_alone")]
    return listed.join(counts, "rule", "left").select("rule_set", "rule_rank", "label", "pattern", *zero)


def _counted(jobs: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per value of each group: ``upto``, how many are not above it, and ``n``, how many the group has."""
    group = Window.partitionBy(*keys)
    counts = jobs.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("c"))
    return counts.select(*keys, value, F.sum("c").over(group.orderBy(value)).alias("upto"), F.sum("c").over(group).alias("n"))


def _at(position: Column, value: str) -> Column:
    return F.min(F.when(F.col("upto") >= position, F.col(value)))


def skill_pay_premium(labeled_stg: DataFrame) -> DataFrame:
    """Which skills pay more or less than usual for the same role and level.

    A job's usual pay is the median minimum of the other jobs of its role and
    level. Groups are reduced to counts per value first, so none is sorted whole.
    """
    peers = ["job_role", "job_level"]
    jobs = _usd_minima(labeled_stg)
    pay = _counted(jobs, peers, "min_salary_estimate").where("n > 1")
    # Without the job itself, the middle is the value at n div 2, or the next one if the job is at or below it.
    half = F.floor(F.col("n") / 2)
    middle = pay.groupBy(*peers).agg(_at(half, "min_salary_estimate").alias("here"), _at(half + 1, "min_salary_estimate").alias("next"))
    usual = F.when(half <= F.col("upto") - 1, F.col("here")).otherwise(F.col("next"))
    beside = pay.join(middle, peers).select(*peers, "min_salary_estimate", (F.col("min_salary_estimate") - usual).cast("long").alias("difference"))
    skilled = jobs.select(*peers, "min_salary_estimate", F.explode(distinct_skill_pieces("raw_skills")).alias("skill_name"))
    skilled = skilled.join(beside, [*peers, "min_salary_estimate"])
    half_up = F.floor((F.col("n") + 1) / 2)
    pays = _counted(skilled, ["skill_name"], "min_salary_estimate").groupBy("skill_name").agg(
        F.max("n").alias("n_jobs"), _at(half_up, "min_salary_estimate").alias("median_min")
    )
    premiums = _counted(skilled, ["skill_name"], "difference").groupBy("skill_name").agg(_at(half_up, "difference").alias("premium"))
    return pays.join(premiums, "skill_name").select("skill_name", "n_jobs", "median_min", "premium")
