"""Reports over the snapshot archive, read from a folder holding ``job_sightings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.rules import ROLE, rule_sets
from hirelens.operators import archive as ar
from hirelens.operators.ids import assign_ids
from hirelens.operators.merge import max_id
from hirelens.operators.near_texts import misspelt_postings as misspelt
from hirelens.plans.models import rounded_mean_sql, title_labels_sql
from hirelens.sources import tables


def _s(spark: SparkSession, root: str) -> DataFrame:
    return tables.job_sightings(spark, root)


def backfill_keys(spark, root):
    """Every distinct sighting with its posting key; ``computed`` marks keys derived from title and company."""
    return ar.backfill_keys(_s(spark, root))


def verify_stored_keys(spark, root):
    """Sightings whose stored key differs from the key of their own title and company."""
    return ar.verify_stored_keys(_s(spark, root))


def key_collisions(spark, root):
    """Keys shared by different (title, company) pairs, with how many pairs and rows."""
    return ar.key_collisions(_s(spark, root))


def posting_lifespans(spark, root):
    """Per key: first and last snapshot time, snapshots and distinct sightings holding it."""
    return ar.posting_lifespans(_s(spark, root))


def new_postings_per_day(spark, root):
    """Per snapshot day: snapshot files, active keys and keys seen for the first time."""
    return ar.new_postings_per_day(_s(spark, root))


def salary_change_log(spark, root):
    """Each change of a posting's salary text between consecutive snapshots holding it."""
    return ar.salary_change_log(_s(spark, root))


def posting_versions(spark, root):
    """Slowly changing versions of each posting's (salary, skills) with validity intervals."""
    return ar.posting_versions(_s(spark, root))


def snapshot_duplicates(spark, root):
    """Per snapshot file: distinct positions, distinct keys and rows a keep-first dedup drops."""
    return ar.snapshot_duplicates(_s(spark, root))


def snapshot_arrival_lag(spark, root):
    """Per snapshot file: snapshot time, first landing time, lag in seconds and a late flag."""
    return ar.snapshot_arrival_lag(_s(spark, root))


def out_of_order_snapshots(spark, root):
    """Files that landed after a newer snapshot had landed, with how many such newer files."""
    return ar.out_of_order_snapshots(_s(spark, root))


def redelivered_files(spark, root):
    """Files delivered more than once: copies at one position and extra rows."""
    return ar.redelivered_files(_s(spark, root))


def monthly_skill_trend(spark, root):
    """Skill demand per month, each posting counted once per month as last seen that month."""
    return ar.monthly_skill_trend(_s(spark, root))


def monthly_salary_trend(spark, root):
    """Mean advertised USD minimum per job role and month, each posting as last seen that month."""
    return ar.monthly_salary_trend(_s(spark, root), rule_sets(tables.title_rules(spark, root))[ROLE])


def company_activity(spark, root):
    """Per company as stored: postings, sightings, first and last snapshot time."""
    return ar.company_activity(_s(spark, root))


def dedup_keep_first(spark, root):
    """One row per key: its earliest sighting in file order."""
    return ar.dedup_keep_first(_s(spark, root))


def dedup_keep_last(spark, root):
    """One row per key: its first row within the newest snapshot file holding it."""
    return ar.dedup_keep_last(_s(spark, root))


def salary_bounds(spark, root):
    """Every distinct salary text with its parsed USD flag, minimum, maximum and frequency."""
    return ar.salary_bounds(_s(spark, root))


def skill_name_variants(spark, root):
    """Skill names counted apart only by case or surrounding whitespace."""
    return ar.skill_name_variants(_s(spark, root))


def title_key_variants(spark, root):
    """Postings split over several keys only by case, spacing or Unicode form."""
    return ar.title_key_variants(_s(spark, root))


def link_posting_keys(spark, root):
    """Every key with the smallest key of the posting it belongs to, however differently that was written."""
    return ar.link_posting_keys(_s(spark, root))


def misspelt_postings(spark, root):
    """Pairs of postings that differ by a character or two in title and company, to review as misspellings."""
    return misspelt(_s(spark, root))


def late_overwrites(spark, root):
    """Postings whose salary or skills are out of date because an older snapshot landed after a newer one."""
    return ar.late_overwrites(_s(spark, root))


def classify_titles(spark, root):
    """Every distinct trimmed title with its job level, job role and number of sightings."""
    return ar.classify_titles(_s(spark, root), rule_sets(tables.title_rules(spark, root)))


def approx_skill_demand(spark, root):
    """Approximate distinct postings per skill (HyperLogLog, within a few percent)."""
    return ar.approx_skill_demand(_s(spark, root))


def approx_distinct_postings_monthly(spark, root):
    """Per month: exact sightings and approximate distinct postings."""
    return ar.approx_distinct_postings_monthly(_s(spark, root))


def skill_counts_daily(spark, root):
    """Distinct sightings per calendar day of the snapshot time and skill."""
    return ar.skill_counts_daily(_s(spark, root))


def weekly_skill_trend(spark, root):
    """Skill demand per ISO week of the archive, each posting counted once per week."""
    return ar.weekly_skill_trend(_s(spark, root))


def skill_demand_growth(spark, root):
    """Month-over-month change of each skill's demand, for spotting rising skills."""
    return ar.skill_demand_growth(_s(spark, root))


def company_posting_churn(spark, root):
    """Per company and month, postings first and last seen: hiring waves."""
    return ar.company_posting_churn(_s(spark, root))


def salary_drift(spark, root):
    """Whether advertised USD pay moves while a posting stays listed."""
    return ar.salary_drift(_s(spark, root))


def posting_reposts(spark, root):
    """Gaps in which a posting was absent from the snapshots before being listed again."""
    return ar.posting_reposts(_s(spark, root))


def time_to_fill(spark, root):
    """Share of each role's postings still listed after each number of days, open ones treated fairly."""
    return ar.time_to_fill(_s(spark, root), rule_sets(tables.title_rules(spark, root))[ROLE])


def assign_new_ids(spark, root):
    """Ids for archive keys not yet in the warehouse, after its largest id."""
    state = tables.raw_jobs(spark, root)
    keys = ar.with_keys(_s(spark, root)).select(F.col("key").alias("job_hash")).distinct()
    new = keys.join(state.select("job_hash"), "job_hash", "left_anti")
    return assign_ids(new, max_id(state)).select("job_hash", "id")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named after the tables).
# ---------------------------------------------------------------------------

KEY_SQL = "coalesce(job_hash, md5(coalesce(job_title, 'N/A') || '_' || coalesce(company, 'N/A')))"
SNAP_TS_SQL = "strptime(regexp_extract(snapshot_file, 'jobs_([0-9]{8}_[0-9]{6})', 1), '%Y%m%d_%H%M%S')"
DISTINCT_ROWS_SQL = f"""
SELECT DISTINCT snapshot_file, row_pos, job_hash, job_title, company, salary, skills,
       {KEY_SQL} AS k, {SNAP_TS_SQL} AS ts
FROM job_sightings
"""
ALL_ROWS_SQL = f"SELECT *, {KEY_SQL} AS k, {SNAP_TS_SQL} AS ts FROM job_sightings"

BACKFILL_KEYS_SQL = f"""
SELECT snapshot_file, row_pos, k AS job_hash, job_hash IS NULL AS computed FROM ({DISTINCT_ROWS_SQL})
"""

VERIFY_STORED_KEYS_SQL = f"""
SELECT snapshot_file, row_pos, job_hash, md5(coalesce(job_title, 'N/A') || '_' || coalesce(company, 'N/A'))
       AS computed_hash
FROM ({DISTINCT_ROWS_SQL}) WHERE job_hash IS NOT NULL
  AND job_hash <> md5(coalesce(job_title, 'N/A') || '_' || coalesce(company, 'N/A'))
"""

KEY_COLLISIONS_SQL = f"""
SELECT k AS job_hash, count(DISTINCT (coalesce(job_title, 'N/A'), coalesce(company, 'N/A')))::BIGINT AS n_pairs,
       count(*)::BIGINT AS n_rows
FROM ({DISTINCT_ROWS_SQL}) GROUP BY k HAVING n_pairs >= 2
"""

POSTING_LIFESPANS_SQL = f"""
SELECT k AS job_hash, min(ts) AS first_seen, max(ts) AS last_seen,
       count(DISTINCT snapshot_file)::BIGINT AS n_snapshots, count(*)::BIGINT AS n_rows
FROM ({DISTINCT_ROWS_SQL}) GROUP BY k
"""

NEW_POSTINGS_PER_DAY_SQL = f"""
WITH r AS (SELECT snapshot_file, k, ts::DATE AS d FROM ({ALL_ROWS_SQL})),
firsts AS (SELECT k, min(d) AS d FROM r GROUP BY k)
SELECT d AS snapshot_date, count(DISTINCT snapshot_file)::BIGINT AS n_snapshots, count(DISTINCT k)::BIGINT AS active_keys,
       (SELECT count(*) FROM firsts f WHERE f.d = r.d)::BIGINT AS new_keys
FROM r GROUP BY d
"""

_FIRST_PER_KEY_FILE = f"""
SELECT k, snapshot_file, ts, arg_min_null(salary, row_pos) AS salary, arg_min_null(skills, row_pos) AS skills
FROM ({ALL_ROWS_SQL}) GROUP BY k, snapshot_file, ts
"""

SALARY_CHANGE_LOG_SQL = f"""
SELECT job_hash, snapshot_file, previous_salary, salary FROM (
    SELECT k AS job_hash, snapshot_file, salary,
           lag(salary) OVER (PARTITION BY k ORDER BY snapshot_file) AS previous_salary,
           row_number() OVER (PARTITION BY k ORDER BY snapshot_file) AS n
    FROM ({_FIRST_PER_KEY_FILE})
) WHERE n > 1 AND salary IS DISTINCT FROM previous_salary
"""

POSTING_VERSIONS_SQL = f"""
WITH f AS (
    SELECT *, lag(salary) OVER w AS ps, lag(skills) OVER w AS pk, row_number() OVER w AS n
    FROM ({_FIRST_PER_KEY_FILE}) WINDOW w AS (PARTITION BY k ORDER BY snapshot_file)
), s AS (
    SELECT * FROM f WHERE n = 1 OR salary IS DISTINCT FROM ps OR skills IS DISTINCT FROM pk
)
SELECT k AS job_hash, (row_number() OVER w)::INTEGER AS version, ts AS valid_from, lead(ts) OVER w AS valid_to,
       salary, skills
FROM s WINDOW w AS (PARTITION BY k ORDER BY snapshot_file)
"""

SNAPSHOT_DUPLICATES_SQL = f"""
SELECT snapshot_file, count(*)::BIGINT AS n_rows, count(DISTINCT k)::BIGINT AS n_keys,
       (count(*) - count(DISTINCT k))::BIGINT AS repeated
FROM ({DISTINCT_ROWS_SQL}) GROUP BY snapshot_file
"""

_FILES = f"SELECT snapshot_file, min(landed_at) AS landed_at, {SNAP_TS_SQL} AS snapshot_time FROM job_sightings GROUP BY snapshot_file"

SNAPSHOT_ARRIVAL_LAG_SQL = f"""
SELECT snapshot_file, snapshot_time, landed_at,
       floor((epoch_us(landed_at) - epoch_us(snapshot_time)) / 1000000.0)::BIGINT AS lag_seconds,
       floor((epoch_us(landed_at) - epoch_us(snapshot_time)) / 1000000.0) > 86400 AS late
FROM ({_FILES})
"""

OUT_OF_ORDER_SNAPSHOTS_SQL = f"""
WITH f AS ({_FILES})
SELECT a.snapshot_file, a.landed_at, count(*)::BIGINT AS newer_landed_before
FROM f a JOIN f b ON b.snapshot_time > a.snapshot_time AND b.landed_at < a.landed_at
GROUP BY a.snapshot_file, a.landed_at
"""

REDELIVERED_FILES_SQL = """
SELECT snapshot_file, max(c)::BIGINT AS copies, (sum(c) - count(*))::BIGINT AS extra_rows
FROM (SELECT snapshot_file, row_pos, count(*) AS c FROM job_sightings GROUP BY 1, 2)
GROUP BY snapshot_file HAVING max(c) > 1
"""

_MONTH_TAKEN = f"""
SELECT month, k, arg_min_null(skills, row_pos) AS skills, arg_min_null(salary, row_pos) AS salary,
       arg_min_null(job_title, row_pos) AS job_title
FROM (
    SELECT *, strftime(ts, '%Y-%m') AS month,
           max(snapshot_file) OVER (PARTITION BY strftime(ts, '%Y-%m'), k) AS newest
    FROM ({ALL_ROWS_SQL})
) WHERE snapshot_file = newest GROUP BY month, k
"""

_SKILL_PIECES = (
    "list_distinct(list_filter(list_transform(string_split({c}, ','), lambda x: trim(x, ' ')), lambda x: x <> ''))"
)

MONTHLY_SKILL_TREND_SQL = f"""
SELECT month, skill_name, count(*)::BIGINT AS job_count FROM (
    SELECT month, k, unnest({_SKILL_PIECES.format(c='skills')}) AS skill_name
    FROM ({_MONTH_TAKEN}) WHERE skills IS NOT NULL AND skills <> 'N/A'
) GROUP BY month, skill_name
"""

COMPANY_ACTIVITY_SQL = f"""
SELECT company, count(DISTINCT k)::BIGINT AS n_keys, count(*)::BIGINT AS n_rows, min(ts) AS first_seen,
       max(ts) AS last_seen
FROM ({DISTINCT_ROWS_SQL}) GROUP BY company
"""

DEDUP_KEEP_FIRST_SQL = f"""
SELECT job_hash, snapshot_file, row_pos, job_title, company, salary, skills FROM (
    SELECT k AS job_hash, snapshot_file, row_pos, job_title, company, salary, skills,
           row_number() OVER (PARTITION BY k ORDER BY snapshot_file, row_pos) AS rn
    FROM ({ALL_ROWS_SQL})
) WHERE rn = 1
"""

DEDUP_KEEP_LAST_SQL = f"""
SELECT job_hash, snapshot_file, row_pos, job_title, company, salary, skills FROM (
    SELECT k AS job_hash, snapshot_file, row_pos, job_title, company, salary, skills,
           row_number() OVER (PARTITION BY k ORDER BY snapshot_file DESC, row_pos) AS rn
    FROM ({ALL_ROWS_SQL})
) WHERE rn = 1
"""

SALARY_BOUNDS_SQL = f"""
SELECT salary, coalesce(strpos(salary, 'USD') > 0, false) AS is_usd,
       salary_number(salary, 1) AS min_salary_estimate,
       salary_number(salary, 2) AS max_salary_estimate,
       count(*)::BIGINT AS n_rows
FROM job_sightings GROUP BY salary
"""

ASSIGN_IDS_SQL = f"""
SELECT job_hash, ((SELECT max(id) FROM raw_jobs) + row_number() OVER (ORDER BY job_hash))::BIGINT AS id
FROM (SELECT DISTINCT k AS job_hash FROM ({ALL_ROWS_SQL})) n
WHERE NOT EXISTS (SELECT 1 FROM raw_jobs r WHERE r.job_hash = n.job_hash)
"""

SKILL_COUNTS_DAILY_SQL = f"""
SELECT date_trunc('day', ts) AS window_start, skill_name, count(DISTINCT (snapshot_file, row_pos))::BIGINT AS n_sightings
FROM (
    SELECT snapshot_file, row_pos, ts, unnest({_SKILL_PIECES.format(c='skills')}) AS skill_name
    FROM ({ALL_ROWS_SQL}) WHERE skills IS NOT NULL AND skills <> 'N/A'
) GROUP BY 1, 2
"""

DISTINCT_POSTINGS_DAILY_SQL = f"""
SELECT date_trunc('day', ts) AS window_start, count(DISTINCT k)::BIGINT AS n_keys FROM ({ALL_ROWS_SQL}) GROUP BY 1
"""

APPROX_DISTINCT_POSTINGS_MONTHLY_EXACT_SQL = f"""
SELECT strftime(ts, '%Y-%m') AS month, count(*)::BIGINT AS n_rows, count(DISTINCT k)::DOUBLE AS approx_keys
FROM ({ALL_ROWS_SQL}) GROUP BY 1
"""

CLASSIFY_TITLES_SQL = f"""
WITH t AS (SELECT trim(job_title, ' ') AS title FROM job_sightings),
lab AS ({title_labels_sql('t')})
SELECT l.title, l.job_level, l.job_role, (SELECT count(*) FROM t WHERE t.title IS NOT DISTINCT FROM l.title)::BIGINT AS n_rows
FROM lab l
"""

MONTHLY_PAY_SQL = f"""
WITH taken AS ({_MONTH_TAKEN}),
usd AS (
    SELECT month, trim(job_title, ' ') AS title, salary_number(salary, 1) AS pay
    FROM taken WHERE strpos(salary, 'USD') > 0
),
lab AS ({title_labels_sql('usd')})
SELECT u.month, l.job_role, u.pay FROM usd u JOIN lab l ON l.title IS NOT DISTINCT FROM u.title WHERE u.pay IS NOT NULL
"""

MONTHLY_SALARY_TREND_SQL = f"""
SELECT month, job_role, count(*)::BIGINT AS n_jobs, {rounded_mean_sql('pay')} AS avg_min_salary
FROM ({MONTHLY_PAY_SQL}) GROUP BY month, job_role
"""

# Unicode White_Space characters, as a regular-expression class.
_WS = "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

SKILL_NAME_VARIANTS_SQL = f"""
WITH p AS (
    SELECT snapshot_file, row_pos, unnest({_SKILL_PIECES.format(c='skills')}) AS piece
    FROM (SELECT DISTINCT snapshot_file, row_pos, skills FROM job_sightings)
    WHERE skills IS NOT NULL AND skills <> 'N/A'
),
n AS (SELECT *, lower(regexp_replace(piece, '^{_WS}+|{_WS}+$', '', 'g')) AS normalized_name FROM p)
SELECT normalized_name, count(DISTINCT piece)::BIGINT AS n_variants, list_sort(list_distinct(list(piece))) AS variants,
       count(DISTINCT (snapshot_file, row_pos))::BIGINT AS n_rows
FROM n WHERE normalized_name <> '' GROUP BY normalized_name HAVING count(DISTINCT piece) >= 2
"""

# Python's Unicode whitespace (White_Space plus the four separators U+001C..U+001F).
_PY_WS = _WS.replace("\\r ", "\\r\\x{1C}-\\x{1F} ")


def _fold_sql(c: str) -> str:
    return f"trim(regexp_replace(lower(nfc_normalize(coalesce({c}, 'N/A'))), '{_PY_WS}+', ' ', 'g'), ' ')"


TITLE_KEY_VARIANTS_SQL = f"""
SELECT {_fold_sql('job_title')} AS norm_title, {_fold_sql('company')} AS norm_company,
       count(DISTINCT k)::BIGINT AS n_keys, list_sort(list_distinct(list(k))) AS keys, count(*)::BIGINT AS n_rows
FROM ({DISTINCT_ROWS_SQL}) GROUP BY 1, 2 HAVING count(DISTINCT k) >= 2
"""

POSTING_REPOSTS_SQL = f"""
WITH files AS (SELECT snapshot_file, row_number() OVER (ORDER BY snapshot_file) AS rnk
               FROM (SELECT DISTINCT snapshot_file FROM job_sightings)),
per AS (SELECT DISTINCT r.k, r.ts, f.rnk FROM ({ALL_ROWS_SQL}) r JOIN files f ON f.snapshot_file = r.snapshot_file),
lagged AS (SELECT *, lag(rnk) OVER w AS prev_rnk, lag(ts) OVER w AS prev_ts FROM per WINDOW w AS (PARTITION BY k ORDER BY rnk))
SELECT k AS job_hash, prev_ts AS last_seen, ts AS seen_again, (rnk - prev_rnk - 1)::BIGINT AS missed_snapshots
FROM lagged WHERE rnk - prev_rnk > 1
"""

WEEKLY_SKILL_TREND_SQL = f"""
WITH taken AS (
    SELECT week, k, arg_min_null(skills, row_pos) AS skills FROM (
        SELECT *, strftime(ts, '%G-W%V') AS week,
               max(snapshot_file) OVER (PARTITION BY strftime(ts, '%G-W%V'), k) AS newest
        FROM ({ALL_ROWS_SQL})
    ) WHERE snapshot_file = newest GROUP BY week, k
)
SELECT week, skill_name, count(*)::BIGINT AS job_count FROM (
    SELECT week, k, unnest({_SKILL_PIECES.format(c='skills')}) AS skill_name
    FROM taken WHERE skills IS NOT NULL AND skills <> 'N/A'
) GROUP BY week, skill_name
"""

SKILL_DEMAND_GROWTH_SQL = f"""
WITH cur AS ({MONTHLY_SKILL_TREND_SQL})
SELECT c.month, c.skill_name, c.job_count, p.job_count AS previous_count,
       c.job_count - coalesce(p.job_count, 0) AS change
FROM cur c LEFT JOIN cur p ON p.skill_name = c.skill_name
 AND p.month = strftime(strptime(c.month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m')
"""

_ENDS = f"""
SELECT k,
       arg_min_null(company, (snapshot_file, row_pos)) AS first_company,
       arg_min_null(salary, (snapshot_file, row_pos)) AS first_salary,
       arg_min_null(ts, (snapshot_file, row_pos)) AS first_ts
FROM ({ALL_ROWS_SQL}) GROUP BY k
"""

_LAST = f"""
SELECT k, arg_min_null(salary, row_pos) AS last_salary, any_value(ts) AS last_ts FROM (
    SELECT *, max(snapshot_file) OVER (PARTITION BY k) AS newest FROM ({ALL_ROWS_SQL})
) WHERE snapshot_file = newest GROUP BY k
"""

COMPANY_POSTING_CHURN_SQL = f"""
WITH e AS (SELECT f.k, f.first_company, f.first_ts, l.last_ts FROM ({_ENDS}) f JOIN ({_LAST}) l ON l.k = f.k),
o AS (SELECT first_company AS company, strftime(first_ts, '%Y-%m') AS month, count(*)::BIGINT AS first_seen FROM e GROUP BY 1, 2),
c AS (SELECT first_company AS company, strftime(last_ts, '%Y-%m') AS month, count(*)::BIGINT AS last_seen FROM e GROUP BY 1, 2)
SELECT coalesce(o.company, c.company) AS company, coalesce(o.month, c.month) AS month,
       coalesce(first_seen, 0)::BIGINT AS first_seen, coalesce(last_seen, 0)::BIGINT AS last_seen
FROM o FULL OUTER JOIN c ON o.company IS NOT DISTINCT FROM c.company AND o.month = c.month
"""

SALARY_DRIFT_SQL = f"""
WITH e AS (SELECT f.k, f.first_salary, l.last_salary FROM ({_ENDS}) f JOIN ({_LAST}) l ON l.k = f.k),
m AS (SELECT k, salary_number(first_salary, 1) AS first_min, salary_number(last_salary, 1) AS last_min
      FROM e WHERE strpos(first_salary, 'USD') > 0 AND strpos(last_salary, 'USD') > 0)
SELECT k AS job_hash, first_min, last_min, (last_min - first_min)::BIGINT AS change
FROM m WHERE first_min IS NOT NULL AND last_min IS NOT NULL
"""

LATE_OVERWRITES_SQL = """
WITH files AS (SELECT snapshot_file, min(landed_at) AS landed FROM job_sightings GROUP BY 1),
seen AS (
    SELECT coalesce(job_hash, md5(coalesce(job_title, 'N/A') || '_' || coalesce(company, 'N/A'))) AS k, *
    FROM job_sightings JOIN files USING (snapshot_file)
), firsts AS (
    SELECT * FROM seen QUALIFY row_number() OVER (PARTITION BY k, snapshot_file ORDER BY row_pos) = 1
), held AS (
    SELECT * FROM firsts QUALIFY row_number() OVER (PARTITION BY k ORDER BY landed DESC, snapshot_file DESC) = 1
), newest AS (
    SELECT * FROM firsts QUALIFY row_number() OVER (PARTITION BY k ORDER BY snapshot_file DESC) = 1
)
SELECT k, h.snapshot_file, n.snapshot_file, h.salary, n.salary, h.skills, n.skills
FROM held h JOIN newest n USING (k)
WHERE h.salary IS DISTINCT FROM n.salary OR h.skills IS DISTINCT FROM n.skills
"""

TIME_TO_FILL_SQL = f"""
WITH ends AS (
    SELECT k, min(ts) AS a, max(ts) AS z, trim((arg_min({{'title': job_title}}, row_pos) FILTER (newest)).title, ' ') AS title
    FROM (SELECT *, snapshot_file = max(snapshot_file) OVER (PARTITION BY k) AS newest FROM ({ALL_ROWS_SQL})) GROUP BY k
),
lab AS ({title_labels_sql('ends')}),
kept AS (
    SELECT job_role, (z::DATE - a::DATE)::INTEGER AS days, z < (SELECT max(ts) FROM ({ALL_ROWS_SQL})) - INTERVAL 7 DAY AS closed
    FROM ends e JOIN lab l ON l.title IS NOT DISTINCT FROM e.title
),
closings AS (
    SELECT job_role, days AS days_listed, count(*) FILTER (closed)::BIGINT AS n_closed,
           (SELECT count(*) FROM kept o WHERE o.job_role = k.job_role AND o.days >= k.days)::BIGINT AS at_risk
    FROM kept k GROUP BY job_role, days HAVING n_closed > 0
)
SELECT job_role, days_listed, at_risk, n_closed,
       product(1 - n_closed / at_risk) OVER (PARTITION BY job_role ORDER BY days_listed) AS share_listed
FROM closings
"""

TOP_SKILLS_RECENT_SQL = f"""
WITH seen AS (
    SELECT DISTINCT ts::DATE AS day, k, unnest({_SKILL_PIECES.format(c='skills')}) AS skill_name
    FROM ({ALL_ROWS_SQL}) WHERE skills IS NOT NULL AND skills <> 'N/A'
),
dates AS (SELECT DISTINCT ts::DATE AS report_date FROM ({ALL_ROWS_SQL})),
counts AS (
    SELECT report_date, skill_name, count(DISTINCT k)::BIGINT AS job_count
    FROM dates JOIN seen ON day BETWEEN report_date - 29 AND report_date GROUP BY ALL
)
SELECT report_date, row_number() OVER (PARTITION BY report_date ORDER BY job_count DESC, skill_name)::INTEGER AS rank,
       skill_name, job_count
FROM counts QUALIFY rank <= 20
"""
