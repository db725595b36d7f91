"""Analytics over the snapshot archive (``job_sightings``).

Rows are sightings: one posting at one position of one snapshot file. A file
delivered twice repeats its rows exactly, so a sighting is identified by
``(snapshot_file, row_pos)``. Keys are backfilled for legacy rows that lack
one. Per-key histories first reduce to one row per (key, file) with a
map-side-combined aggregate, so a posting seen in every snapshot costs one row
per file, never one per sighting, in any window that follows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.keys import backfilled_key, job_key
from hirelens.functions.salary import max_salary, min_salary
from hirelens.functions.skills import distinct_skill_pieces
from hirelens.functions.text import folded_text, strip_unicode_space, trim_spaces
from hirelens.functions.times import month_of, snapshot_time
from hirelens.functions.rules import RuleSet
from hirelens.operators.components import components
from hirelens.operators.dedup import PAYLOAD, first_per_key, newest_per_key
from hirelens.operators.reports import rounded_mean
from hirelens.shipping import ship_package
from hirelens.workspace import written

SIGHTING = ["snapshot_file", "row_pos"]
SIGHTINGS_PER_TASK = 250_000


def with_keys(sightings: DataFrame) -> DataFrame:
    """Sightings with ``key`` (backfilled), ``computed`` and ``snap_ts``."""
    return sightings.withColumns(
        {
            "key": backfilled_key(),
            "computed": F.col("job_hash").isNull(),
            "snap_ts": snapshot_time("snapshot_file"),
        }
    )


def distinct_sightings(sightings: DataFrame, *cols: str) -> DataFrame:
    """``cols`` once per (snapshot_file, row_pos); redelivered copies are identical.

    Only these columns are shuffled. They may be columns of ``with_keys``. Almost
    all rows are distinct, so they are dealt out before copies are looked for.
    The rows are counted first: more rows make more tasks, not larger ones.
    """
    slots = sightings.sparkSession.sparkContext.defaultParallelism
    tasks = max(slots, math.ceil(sightings.count() / SIGHTINGS_PER_TASK))
    return with_keys(sightings).select(*SIGHTING, *cols).repartition(tasks, *SIGHTING).distinct()


def backfill_keys(sightings: DataFrame) -> DataFrame:
    k = distinct_sightings(sightings, "key", "computed")
    return k.select("snapshot_file", "row_pos", F.col("key").alias("job_hash"), "computed")


def verify_stored_keys(sightings: DataFrame) -> DataFrame:
    rows = sightings.withColumn("computed_hash", job_key("job_title", "company"))
    wrong = rows.where(F.col("job_hash") != F.col("computed_hash"))
    return wrong.select(*SIGHTING, "job_hash", "computed_hash").distinct()


def key_collisions(sightings: DataFrame) -> DataFrame:
    rows = distinct_sightings(sightings, "key", "job_title", "company")
    pair = F.struct(F.coalesce("job_title", F.lit("N/A")), F.coalesce("company", F.lit("N/A")))
    per_pair = rows.groupBy("key", pair.alias("pair")).agg(F.count(F.lit(1)).alias("n"))
    out = per_pair.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.sum("n").cast("bigint").alias("n_rows")
    )
    return out.where(F.col("n_pairs") >= 2).select(F.col("key").alias("job_hash"), "n_pairs", "n_rows")


def posting_lifespans(sightings: DataFrame) -> DataFrame:
    rows = distinct_sightings(sightings, "key", "snap_ts")
    per_file = rows.groupBy("key", "snapshot_file").agg(F.first("snap_ts").alias("snap_ts"), F.count(F.lit(1)).alias("n"))
    return per_file.groupBy(F.col("key").alias("job_hash")).agg(
        F.min("snap_ts").alias("first_seen"),
        F.max("snap_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("n_snapshots"),
        F.sum("n").cast("bigint").alias("n_rows"),
    )


def new_postings_per_day(sightings: DataFrame) -> DataFrame:
    rows = with_keys(sightings).withColumn("day", F.to_date("snap_ts"))
    per_key_day = rows.groupBy("key", "day").agg(F.lit(1).alias("one"))
    active = per_key_day.groupBy("day").agg(F.count(F.lit(1)).alias("active_keys"))
    first_day = per_key_day.groupBy("key").agg(F.min("day").alias("day"))
    new = first_day.groupBy("day").agg(F.count(F.lit(1)).alias("new_keys"))
    files = rows.groupBy("day").agg(F.countDistinct("snapshot_file").alias("n_snapshots"))
    out = files.join(active, "day").join(new, "day", "left")
    return out.select(
        F.col("day").alias("snapshot_date"),
        "n_snapshots",
        "active_keys",
        F.coalesce("new_keys", F.lit(0)).cast("bigint").alias("new_keys"),
    )


def key_file_values(sightings: DataFrame, cols: list[str]) -> DataFrame:
    """Per (key, snapshot_file): the ``cols`` of the key's smallest row_pos in that file.

    Few keys are in a file twice, so rows are dealt out before they are sorted by key and file.
    """
    rows = with_keys(sightings).select("key", *SIGHTING, *cols).repartition("key", "snapshot_file")
    agg = rows.groupBy("key", "snapshot_file").agg(F.min(F.struct("row_pos", *cols)).alias("r"))
    return agg.select("key", "snapshot_file", snapshot_time("snapshot_file").alias("snap_ts"), *[F.col("r." + c).alias(c) for c in cols])


def salary_change_log(sightings: DataFrame) -> DataFrame:
    per = key_file_values(sightings, ["salary"])
    w = Window.partitionBy("key").orderBy("snapshot_file")
    per = per.withColumn("previous_salary", F.lag("salary").over(w)).withColumn("n", F.row_number().over(w))
    changed = (F.col("n") > 1) & ~F.col("salary").eqNullSafe(F.col("previous_salary"))
    return per.where(changed).select(F.col("key").alias("job_hash"), "snapshot_file", "previous_salary", "salary")


def posting_versions(sightings: DataFrame) -> DataFrame:
    per = key_file_values(sightings, ["salary", "skills"])
    w = Window.partitionBy("key").orderBy("snapshot_file")
    prev_sal = F.lag("salary").over(w)
    prev_sk = F.lag("skills").over(w)
    first = F.row_number().over(w) == 1
    starts = per.withColumn(
        "start", first | ~F.col("salary").eqNullSafe(prev_sal) | ~F.col("skills").eqNullSafe(prev_sk)
    ).where("start")
    v = Window.partitionBy("key").orderBy("snapshot_file")
    return starts.select(
        F.col("key").alias("job_hash"),
        F.row_number().over(v).cast("int").alias("version"),
        F.col("snap_ts").alias("valid_from"),
        F.lead("snap_ts").over(v).alias("valid_to"),
        "salary",
        "skills",
    )


def snapshot_duplicates(sightings: DataFrame) -> DataFrame:
    rows = distinct_sightings(sightings, "key")
    per_key = rows.groupBy("snapshot_file", "key").agg(F.count(F.lit(1)).alias("n"))
    out = per_key.groupBy("snapshot_file").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_keys")
    )
    return out.withColumn("repeated", F.col("n_rows") - F.col("n_keys"))


def file_arrivals(sightings: DataFrame) -> DataFrame:
    """One row per snapshot file: its snapshot time and first landing time."""
    return sightings.groupBy("snapshot_file").agg(F.min("landed_at").alias("landed_at")).withColumn(
        "snapshot_time", snapshot_time("snapshot_file")
    )


def _seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down; exact for zone-less times."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def snapshot_arrival_lag(sightings: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    files = file_arrivals(sightings)
    lag = _seconds_between(F.col("snapshot_time"), F.col("landed_at"))
    return files.select(
        "snapshot_file", "snapshot_time", "landed_at", lag.alias("lag_seconds")
    ).withColumn("late", F.col("lag_seconds") > late_after_seconds)


def out_of_order_snapshots(sightings: DataFrame) -> DataFrame:
    """Files F with some file G taken later but landed strictly earlier.

    Such a pair always has overlapping [min(taken, landed), max(taken, landed)]
    intervals, so candidates are found with an equi-join on the days the
    intervals cover (each pair is kept on its first common day) instead of
    comparing every file with every other.
    """
    files = file_arrivals(sightings).select("snapshot_file", "snapshot_time", "landed_at")
    lo = F.to_date(F.least("snapshot_time", "landed_at"))
    hi = F.to_date(F.greatest("snapshot_time", "landed_at"))
    spans = files.withColumns({"lo": lo, "day": F.explode(F.sequence(lo, hi))})
    f = spans.select(*[F.col(c).alias("f_" + c) for c in ("snapshot_file", "snapshot_time", "landed_at", "lo", "day")])
    g = spans.select(*[F.col(c).alias("g_" + c) for c in ("snapshot_file", "snapshot_time", "landed_at", "lo", "day")])
    pairs = f.join(g, f.f_day == g.g_day).where(
        (F.col("g_snapshot_time") > F.col("f_snapshot_time"))
        & (F.col("g_landed_at") < F.col("f_landed_at"))
        & (F.col("f_day") == F.greatest("f_lo", "g_lo"))
    )
    counts = pairs.groupBy("f_snapshot_file").agg(F.count(F.lit(1)).alias("newer_landed_before"))
    return counts.join(files, counts.f_snapshot_file == files.snapshot_file).select(
        "snapshot_file", "landed_at", "newer_landed_before"
    )


def redelivered_files(sightings: DataFrame) -> DataFrame:
    per_pos = sightings.groupBy(*SIGHTING).agg(F.count(F.lit(1)).alias("c"))
    out = per_pos.groupBy("snapshot_file").agg(
        F.max("c").alias("copies"), (F.sum("c") - F.count(F.lit(1))).cast("bigint").alias("extra_rows")
    )
    return out.where(F.col("copies") > 1)


def period_last_rows(sightings: DataFrame, payload: list[str], period: str, label: Column) -> DataFrame:
    """Per (period, key): the row of the period's newest file holding the key, smallest row_pos."""
    rows = with_keys(sightings).withColumn(period, label)
    best = F.max(F.struct(F.col("snapshot_file"), (-F.col("row_pos")).alias("neg_pos"), *[F.col(c) for c in payload]))
    agg = rows.groupBy(period, "key").agg(best.alias("r"))
    return agg.select(period, "key", *[F.col("r." + c).alias(c) for c in payload])


def monthly_last_rows(sightings: DataFrame, payload: list[str]) -> DataFrame:
    return period_last_rows(sightings, payload, "month", month_of(F.col("snap_ts")))


def iso_week(ts: Column) -> Column:
    """``YYYY-Www`` of the ISO week (weeks start on Monday; the year is that of the week's Thursday)."""
    monday = F.to_date(F.date_trunc("week", ts))
    year = F.year(F.date_add(monday, 3))
    return F.format_string("%d-W%02d", year, F.weekofyear(monday))


def weekly_skill_trend(sightings: DataFrame) -> DataFrame:
    """Skill demand per ISO week, each posting counted once per week as last seen that week."""
    taken = period_last_rows(sightings, ["skills"], "week", iso_week(F.col("snap_ts")))
    sk = taken.select("week", F.explode(distinct_skill_pieces("skills")).alias("skill_name"))
    return sk.groupBy("week", "skill_name").agg(F.count(F.lit(1)).alias("job_count"))


def monthly_skill_trend(sightings: DataFrame) -> DataFrame:
    taken = monthly_last_rows(sightings, ["skills"])
    sk = taken.select("month", F.explode(distinct_skill_pieces("skills")).alias("skill_name"))
    return sk.groupBy("month", "skill_name").agg(F.count(F.lit(1)).alias("job_count"))


def monthly_salary_trend(sightings: DataFrame, roles: RuleSet) -> DataFrame:
    taken = monthly_last_rows(sightings, ["job_title", "salary"])
    usd = taken.withColumn("m", min_salary("salary")).where(F.col("salary").contains("USD") & F.col("m").isNotNull())
    labeled = usd.withColumn("_title", trim_spaces("job_title")).withColumn("job_role", roles.label_of("_title"))
    return labeled.groupBy("month", "job_role").agg(
        F.count(F.lit(1)).alias("n_jobs"), rounded_mean("m").alias("avg_min_salary")
    )


def company_activity(sightings: DataFrame) -> DataFrame:
    rows = distinct_sightings(sightings, "key", "company", "snap_ts")
    per_key = rows.groupBy("company", "key").agg(
        F.count(F.lit(1)).alias("n"), F.min("snap_ts").alias("a"), F.max("snap_ts").alias("b")
    )
    return per_key.groupBy("company").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.sum("n").cast("bigint").alias("n_rows"),
        F.min("a").alias("first_seen"),
        F.max("b").alias("last_seen"),
    )


def dedup_keep_first(sightings: DataFrame) -> DataFrame:
    """One row per key: its first sighting by (snapshot_file, row_pos)."""
    rows = with_keys(sightings).drop("job_hash").withColumnRenamed("key", "job_hash")
    return first_per_key(rows, SIGHTING)


def dedup_keep_last(sightings: DataFrame) -> DataFrame:
    """One row per key: its first row within the newest snapshot file holding it."""
    rows = with_keys(sightings).drop("job_hash").withColumnRenamed("key", "job_hash")
    out = newest_per_key(rows, "snapshot_file", ["row_pos"])
    return out.select("job_hash", "snapshot_file", F.col("row_pos").cast("int"), *PAYLOAD)


def salary_bounds(sightings: DataFrame) -> DataFrame:
    """Parse each distinct salary text once; counts come from a partial aggregate."""
    counts = sightings.groupBy("salary").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(
        "salary",
        F.coalesce(F.col("salary").contains("USD"), F.lit(False)).alias("is_usd"),
        min_salary("salary").alias("min_salary_estimate"),
        max_salary("salary").alias("max_salary_estimate"),
        "n_rows",
    )


def skill_name_variants(sightings: DataFrame) -> DataFrame:
    """Skill names that differ only in case or outer white space.

    ``n_rows`` counts sightings listing any variant. A sighting listing several
    counts once, at the first of them, so plain sums give the totals.
    """
    rows = distinct_sightings(sightings, "skills").select(distinct_skill_pieces("skills").alias("pieces"))
    rows = rows.withColumn("names", F.transform("pieces", lambda p: F.lower(strip_unicode_space(p))))
    listed = rows.select("names", F.posexplode("pieces").alias("pos", "piece"))
    name = F.element_at("names", F.col("pos") + 1)
    first = (F.array_position("names", name) == F.col("pos") + 1).cast("bigint")
    per_piece = listed.groupBy(name.alias("normalized_name"), "piece").agg(F.sum(first).alias("n"))
    variants = per_piece.where("normalized_name <> ''").groupBy("normalized_name").agg(
        F.count(F.lit(1)).alias("n_variants"), F.array_sort(F.collect_list("piece")).alias("variants"), F.sum("n").alias("n_rows")
    )
    return variants.where("n_variants >= 2")


def normal_texts(sightings: DataFrame) -> DataFrame:
    """(norm_title, norm_company, key, n): the normal forms under which each key was seen, with distinct sightings.

    Normal forms are computed once per distinct (title, company, key), in
    Arrow batches, after the rows are reduced.
    """
    ship_package(sightings.sparkSession)
    rows = distinct_sightings(sightings, "key", "job_title", "company")
    per_text = rows.groupBy("job_title", "company", "key").agg(F.count(F.lit(1)).alias("n"))
    normed = per_text.select(
        folded_text(F.coalesce("job_title", F.lit("N/A"))).alias("norm_title"),
        folded_text(F.coalesce("company", F.lit("N/A"))).alias("norm_company"),
        "key",
        "n",
    )
    return normed.groupBy("norm_title", "norm_company", "key").agg(F.sum("n").alias("n"))


def title_key_variants(sightings: DataFrame) -> DataFrame:
    """Postings split over several keys only by case, spacing or Unicode form."""
    out = normal_texts(sightings).groupBy("norm_title", "norm_company").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.array_sort(F.collect_list("key")).alias("keys"),
        F.sum("n").cast("bigint").alias("n_rows"),
    )
    return out.where(F.col("n_keys") >= 2)


def link_posting_keys(sightings: DataFrame) -> DataFrame:
    """Every key with the smallest key of its posting, and how many keys that posting has.

    Keys seen under the same normal title and company are one posting, and so
    are keys linked through others. A missing title or company links nothing.
    """
    texts = written(normal_texts(sightings).drop("n"), "normal_texts")
    known = texts.where("norm_title <> 'n/a' AND norm_company <> 'n/a'")
    text = ["norm_title", "norm_company"]
    shared = known.groupBy(*text).agg(F.min("key").alias("b"), F.max("key").alias("last")).where("b < last")
    roots = components(known.join(shared, text).select(F.col("key").alias("a"), "b"))
    sizes = roots.groupBy("root").agg((F.count(F.lit(1)) + 1).alias("n_keys"))
    keys = texts.select("key").distinct().join(roots, F.col("key") == F.col("node"), "left")
    keys = keys.select(F.col("key").alias("job_hash"), F.coalesce("root", "key").alias("posting_key"))
    return keys.join(sizes.withColumnRenamed("root", "posting_key"), "posting_key", "left").select(
        "job_hash", "posting_key", F.coalesce("n_keys", F.lit(1)).cast("bigint").alias("n_keys")
    )


def late_overwrites(sightings: DataFrame) -> DataFrame:
    """Keys whose last landed file is not their newest and left other salary or skills in the warehouse."""
    files = sightings.groupBy("snapshot_file").agg(F.min("landed_at").alias("landed"))
    seen = key_file_values(sightings, ["salary", "skills"]).join(files, "snapshot_file")
    per_key = seen.groupBy(F.col("key").alias("job_hash")).agg(
        F.max(F.struct("landed", "snapshot_file", "salary", "skills")).alias("held"),
        F.max(F.struct("snapshot_file", "salary", "skills")).alias("newest"),
    )
    same = [F.col(f"held.{c}").eqNullSafe(F.col(f"newest.{c}")) for c in ("salary", "skills")]
    return per_key.where(~(same[0] & same[1])).select(
        "job_hash",
        F.col("held.snapshot_file").alias("held_file"),
        F.col("newest.snapshot_file").alias("newest_file"),
        *(F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in ("salary", "skills") for side in ("held", "newest")),
    )


def classify_titles(sightings: DataFrame, sets: dict[str, RuleSet]) -> DataFrame:
    counts = sightings.groupBy(trim_spaces("job_title").alias("title")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(
        "title",
        sets["level"].label_of("title").alias("job_level"),
        sets["role"].label_of("title").alias("job_role"),
        "n_rows",
    )


def approx_skill_demand(sightings: DataFrame, rsd: float = 0.01) -> DataFrame:
    rows = with_keys(sightings)
    pieces = rows.select("key", F.explode(distinct_skill_pieces("skills")).alias("skill_name"))
    return pieces.groupBy("skill_name").agg(F.approx_count_distinct("key", rsd).cast("double").alias("approx_keys"))


def approx_distinct_postings_monthly(sightings: DataFrame, rsd: float = 0.005) -> DataFrame:
    rows = with_keys(sightings).withColumn("month", month_of(F.col("snap_ts")))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("key", rsd).cast("double").alias("approx_keys")
    )


def skill_sightings(sightings: DataFrame) -> DataFrame:
    """(snapshot_file, row_pos, snap_ts, skill_name) per distinct name of each row."""
    rows = with_keys(sightings)
    return rows.select(*SIGHTING, "snap_ts", F.explode(distinct_skill_pieces("skills")).alias("skill_name"))


def skill_counts_daily(sightings: DataFrame) -> DataFrame:
    """Batch form of the streaming daily skill count: distinct sightings per day and skill."""
    sk = skill_sightings(sightings).dropDuplicates([*SIGHTING, "skill_name"])
    day = F.to_timestamp_ntz(F.date_format(F.to_date("snap_ts"), "yyyy-MM-dd"))
    return sk.groupBy(day.alias("window_start"), "skill_name").agg(F.count(F.lit(1)).alias("n_sightings"))



def posting_reposts(sightings: DataFrame) -> DataFrame:
    """Postings that drop out of the snapshots and are listed again later.

    Snapshot files are ranked by name (their time order); a key's consecutive
    appearances more than one rank apart leave a gap of ``missed_snapshots``
    files. One row per gap, with the snapshot times around it.
    """
    rows = with_keys(sightings)
    files = rows.select("snapshot_file").distinct()
    files = files.withColumn("rank", F.row_number().over(Window.orderBy("snapshot_file")))
    per = rows.select("key", "snapshot_file", "snap_ts").distinct().join(files, "snapshot_file")
    w = Window.partitionBy("key").orderBy("rank")
    per = per.withColumns({"prev_rank": F.lag("rank").over(w), "prev_ts": F.lag("snap_ts").over(w)})
    gaps = per.where(F.col("rank") - F.col("prev_rank") > 1)
    return gaps.select(
        F.col("key").alias("job_hash"),
        F.col("prev_ts").alias("last_seen"),
        F.col("snap_ts").alias("seen_again"),
        (F.col("rank") - F.col("prev_rank") - 1).cast("bigint").alias("missed_snapshots"),
    )


def skill_demand_growth(sightings: DataFrame) -> DataFrame:
    """Each skill's monthly demand against the previous calendar month.

    ``previous_count`` is the skill's count in the calendar month before (NULL
    when it had none then); ``change`` treats a missing month as 0. The
    previous month is found by an equi-join on the shifted month label.
    """
    cur = monthly_skill_trend(sightings)
    month_start = F.to_date(F.concat(F.col("month"), F.lit("-01")))
    prev = cur.select(
        F.date_format(F.add_months(month_start, 1), "yyyy-MM").alias("month"),
        "skill_name",
        F.col("job_count").alias("previous_count"),
    )
    out = cur.join(prev, ["month", "skill_name"], "left")
    return out.select(
        "month",
        "skill_name",
        "job_count",
        "previous_count",
        (F.col("job_count") - F.coalesce("previous_count", F.lit(0))).alias("change"),
    )


def _first_and_last(sightings: DataFrame, payload: list[str]) -> DataFrame:
    """Per key: ``first_*`` from its first row in file order, ``last_*`` from the first row of its newest file."""
    rows = with_keys(sightings)
    first = F.min(F.struct("snapshot_file", "row_pos", "snap_ts", *payload)).alias("a")
    last = F.max(F.struct("snapshot_file", (-F.col("row_pos")).alias("neg_pos"), "snap_ts", *payload)).alias("z")
    agg = rows.groupBy("key").agg(first, last)
    cols = [F.col("key").alias("job_hash"), F.col("a.snap_ts").alias("first_ts"), F.col("z.snap_ts").alias("last_ts")]
    cols += [F.col(f"a.{c}").alias(f"first_{c}") for c in payload] + [F.col(f"z.{c}").alias(f"last_{c}") for c in payload]
    return agg.select(*cols)


def company_posting_churn(sightings: DataFrame) -> DataFrame:
    """Per company and month: postings first seen and postings last seen then.

    A posting belongs to the company of its first sighting; months are those
    of the snapshot times.
    """
    ends = _first_and_last(sightings, ["company"])
    opened = ends.groupBy(F.col("first_company").alias("company"), month_of(F.col("first_ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("first_seen")
    )
    closed = ends.groupBy(F.col("first_company").alias("company"), month_of(F.col("last_ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("last_seen")
    )
    both = opened.join(closed, [opened.company.eqNullSafe(closed.company), opened.month == closed.month], "full_outer")
    return both.select(
        F.coalesce(opened.company, closed.company).alias("company"),
        F.coalesce(opened.month, closed.month).alias("month"),
        F.coalesce("first_seen", F.lit(0)).alias("first_seen"),
        F.coalesce("last_seen", F.lit(0)).alias("last_seen"),
    )


def salary_drift(sightings: DataFrame) -> DataFrame:
    """Per posting: the USD minimum at its first and at its latest sighting, and the change.

    Only postings whose salary text at both ends is in USD and parses to a
    minimum are listed.
    """
    ends = _first_and_last(sightings, ["salary"])
    lo, hi = min_salary("first_salary"), min_salary("last_salary")
    usd = F.col("first_salary").contains("USD") & F.col("last_salary").contains("USD")
    out = ends.where(usd).select("job_hash", lo.alias("first_min"), hi.alias("last_min"))
    out = out.where(F.col("first_min").isNotNull() & F.col("last_min").isNotNull())
    return out.withColumn("change", (F.col("last_min") - F.col("first_min")).cast("bigint"))


def time_to_fill(sightings: DataFrame, roles: RuleSet, closed_after_days: int = 7) -> DataFrame:
    """How long postings of each role stay listed: the share still listed after each number of days.

    A posting not seen for ``closed_after_days`` before the newest snapshot is
    closed; the others count as listed at least as long as they were seen (the
    Kaplan-Meier estimate). After the first sum there is one row per role and
    number of days, so the running products are short.
    """
    ends = _first_and_last(sightings, ["job_title"]).withColumn("_title", trim_spaces("last_job_title"))
    newest = sightings.agg(F.max(snapshot_time("snapshot_file"))).first()[0]
    closed = F.col("last_ts") < F.lit(newest).cast("timestamp_ntz") - F.expr(f"INTERVAL {closed_after_days} DAYS")
    days = F.date_diff(F.to_date("last_ts"), F.to_date("first_ts")).alias("days_listed")
    lengths = ends.groupBy(roles.label_of("_title").alias("job_role"), days).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(closed).alias("n_closed")
    )
    role = Window.partitionBy("job_role")
    at_risk = F.sum("n").over(role.orderBy(F.desc("days_listed")))
    closings = lengths.withColumn("at_risk", at_risk).where("n_closed > 0")
    stay = F.collect_list(1 - F.col("n_closed") / F.col("at_risk")).over(role.orderBy("days_listed"))
    share = F.aggregate(stay, F.lit(1.0), lambda product, x: product * x)
    return closings.select("job_role", "days_listed", "at_risk", "n_closed", share.alias("share_listed"))
