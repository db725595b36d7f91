"""Column functions: keys, salary parsing, title rules, skill pieces."""

from pyspark.sql import functions as F

from hirelens.functions.keys import backfilled_key, job_key
from hirelens.functions.rules import rule_sets
from hirelens.functions.salary import is_usd, max_salary, min_salary
from hirelens.functions.skills import skill_pieces
from hirelens.functions.times import snapshot_time

RULES = [
    ("level", 1, "Intern", "%intern%"),
    ("level", 1, "Intern", "%thực tập%"),
    ("level", 2, "Fresher", "%fresher%"),
    ("level", 2, "Fresher", "%trainee%"),
    ("level", 3, "Junior", "%junior%"),
    ("level", 3, "Junior", "% jr%"),
    ("level", 3, "Junior", "jr %"),
    ("level", 4, "Senior", "%senior%"),
    ("level", 4, "Senior", "% sr%"),
    ("level", 4, "Senior", "sr %"),
    ("level", 5, "Lead", "%lead%"),
    ("level", 5, "Lead", "%principal%"),
    ("level", 6, "Manager", "%manager%"),
    ("level", 6, "Manager", "%director%"),
    ("level", 6, "Manager", "%head%"),
    ("level", 7, "All Levels", None),
    ("role", 1, "Data Engineer", "%data engineer%"),
    ("role", 1, "Data Engineer", "% de %"),
    ("role", 1, "Data Engineer", "de %"),
    ("role", 1, "Data Engineer", "%big data%"),
    ("role", 2, "Data Analyst / BA", "%data analyst%"),
    ("role", 2, "Data Analyst / BA", "% da %"),
    ("role", 2, "Data Analyst / BA", "da %"),
    ("role", 2, "Data Analyst / BA", "%business analyst%"),
    ("role", 2, "Data Analyst / BA", "% ba %"),
    ("role", 2, "Data Analyst / BA", "ba %"),
    ("role", 3, "Data Scientist / AI", "%data scientist%"),
    ("role", 3, "Data Scientist / AI", "% ai %"),
    ("role", 3, "Data Scientist / AI", "ai %"),
    ("role", 3, "Data Scientist / AI", "% ml %"),
    ("role", 3, "Data Scientist / AI", "%machine learning%"),
    ("role", 4, "Backend Engineer", "%backend%"),
    ("role", 4, "Backend Engineer", "%back-end%"),
    ("role", 4, "Backend Engineer", "%java %"),
    ("role", 4, "Backend Engineer", "java %"),
    ("role", 4, "Backend Engineer", "%node%"),
    ("role", 4, "Backend Engineer", "%.net%"),
    ("role", 4, "Backend Engineer", "%php%"),
    ("role", 5, "Frontend Engineer", "%frontend%"),
    ("role", 5, "Frontend Engineer", "%front-end%"),
    ("role", 5, "Frontend Engineer", "%react%"),
    ("role", 5, "Frontend Engineer", "%vue%"),
    ("role", 5, "Frontend Engineer", "%angular%"),
    ("role", 6, "Fullstack Engineer", "%fullstack%"),
    ("role", 6, "Fullstack Engineer", "%full-stack%"),
    ("role", 7, "Mobile Developer", "%mobile%"),
    ("role", 7, "Mobile Developer", "%ios%"),
    ("role", 7, "Mobile Developer", "%android%"),
    ("role", 7, "Mobile Developer", "%flutter%"),
    ("role", 8, "DevOps / Cloud", "%devops%"),
    ("role", 8, "DevOps / Cloud", "%cloud%"),
    ("role", 8, "DevOps / Cloud", "%aws%"),
    ("role", 8, "DevOps / Cloud", "%sysadmin%"),
    ("role", 8, "DevOps / Cloud", "%system%"),
    ("role", 9, "QA / QC / Tester", "%qa %"),
    ("role", 9, "QA / QC / Tester", "qa %"),
    ("role", 9, "QA / QC / Tester", "% qc %"),
    ("role", 9, "QA / QC / Tester", "qc %"),
    ("role", 9, "QA / QC / Tester", "%tester%"),
    ("role", 9, "QA / QC / Tester", "%automation%"),
    ("role", 10, "Product Manager / PO", "%product manager%"),
    ("role", 10, "Product Manager / PO", "% po %"),
    ("role", 10, "Product Manager / PO", "po %"),
    ("role", 10, "Product Manager / PO", "%scrum master%"),
    ("role", 11, "UI/UX Designer", "%ui%"),
    ("role", 11, "UI/UX Designer", "%ux%"),
    ("role", 11, "UI/UX Designer", "%design%"),
    ("role", 12, "Software Engineer / Other", None),
]


def test_job_key_vectors(spark):
    rows = [
        ("Senior Data Engineer", "VNG", "2d558b3aab58ba78154c9e6e15a80bd9"),
        ("Thực tập sinh Backend", "Công ty A", "26dc3ce56be191dadcef43ff1191a482"),
        ("QA Engineer", "N/A", "3041ea877fd8a43b10d210c3dd8e8645"),
        ("QA Engineer", None, "3041ea877fd8a43b10d210c3dd8e8645"),
        ("a_b", "c", "8d28cddc274233853a82eae1c6c7f0b3"),
        ("a", "b_c", "8d28cddc274233853a82eae1c6c7f0b3"),
    ]
    df = spark.createDataFrame(rows, "t string, c string, want string")
    got = df.select(job_key("t", "c").alias("k"), "want").collect()
    assert all(r.k == r.want for r in got)


def test_stored_key_is_never_recomputed(spark):
    df = spark.createDataFrame([("mock1", "Data Engineer Intern", "Tech Corp")], "job_hash string, job_title string, company string")
    assert df.select(backfilled_key()).first()[0] == "mock1"


def test_salary_parse_table(spark):
    rows = [
        ("1,000 - 2,000 USD", True, 1000, 2000),
        ("Up to 2,500 USD", True, 2500, None),
        ("700$", False, 700, None),
        ("1.5 - 2.5k usd", False, 15, 25),
        ("20,000,000 - 30,000,000 VND", False, 20000000, 30000000),
        ("1,000 – 2,000 USD", True, 10002000, None),
        ("20,000,000 – 30,000,000 VND", False, None, None),
        ("- 900 USD", True, None, 900),
        ("100-200-300", False, 100, 200),
        ("Thoả thuận", False, None, None),
        ("N/A", False, None, None),
        (None, False, None, None),
        ("", False, None, None),
        ("2147483647 - 2147483648", False, 2147483647, None),
    ]
    df = spark.createDataFrame(rows, "s string, u boolean, lo int, hi int")
    got = df.select(is_usd("s").alias("u"), min_salary("s").alias("lo"), max_salary("s").alias("hi"), "s").collect()
    want = {r[0]: r[1:] for r in rows}
    for r in got:
        assert (r.u, r.lo, r.hi) == want[r.s], r.s


def test_title_rules_table(spark):
    sets = rule_sets(spark.createDataFrame(RULES, "rule_set string, rule_rank int, label string, pattern string"))
    rows = [
        ("Data Engineer Intern", "Intern", "Data Engineer"),
        ("THỰC TẬP SINH Backend", "Intern", "Backend Engineer"),
        ("Fresher Business Analyst", "Fresher", "Data Analyst / BA"),
        ("Jr React Developer", "Junior", "Frontend Engineer"),
        ("Jr. React Developer", "All Levels", "Frontend Engineer"),
        ("Senior Product Manager", "Senior", "Product Manager / PO"),
        ("Lead AI Engineer", "Lead", "Data Scientist / AI"),
        ("Head of Mobile", "Manager", "Mobile Developer"),
        ("Full-Stack Developer", "All Levels", "Fullstack Engineer"),
        ("Fullstack (ReactJS, NodeJS)", "All Levels", "Backend Engineer"),
        ("Principal Cloud Architect", "Lead", "DevOps / Cloud"),
        ("QA Engineer", "All Levels", "QA / QC / Tester"),
        ("Senior QA", "Senior", "Software Engineer / Other"),
        ("Senior Java", "Senior", "Software Engineer / Other"),
        ("JavaScript Developer", "All Levels", "Software Engineer / Other"),
        ("ML Engineer", "All Levels", "Software Engineer / Other"),
        ("Internal Auditor", "Intern", "Software Engineer / Other"),
        ("Recruiter", "All Levels", "UI/UX Designer"),
        ("Linux Admin", "All Levels", "UI/UX Designer"),
        (None, "All Levels", "Software Engineer / Other"),
    ]
    df = spark.createDataFrame(rows, "t string, lv string, ro string")
    got = df.select("t", sets["level"].label_of("t").alias("lv"), sets["role"].label_of("t").alias("ro")).collect()
    want = {r[0]: r[1:] for r in rows}
    for r in got:
        assert (r.lv, r.ro) == want[r.t], r.t


def test_underscore_in_a_pattern_is_literal(spark):
    rules = [("role", 1, "Snake", "%a_b%"), ("role", 2, "Other", None), ("level", 1, "Any", None)]
    sets = rule_sets(spark.createDataFrame(rules, "rule_set string, rule_rank int, label string, pattern string"))
    df = spark.createDataFrame([("xa_bx",), ("xacbx",)], "t string")
    got = {r.t: r.l for r in df.select("t", sets["role"].label_of("t").alias("l")).collect()}
    assert got == {"xa_bx": "Snake", "xacbx": "Other"}


def test_skill_pieces(spark):
    rows = [
        ("Python, SQL, Python", ["Python", "SQL", "Python"]),
        ("python,,SQL,", ["python", "SQL"]),
        ("N/A", []),
        (None, []),
        ("", []),
        ("SQL, N/A", ["SQL", "N/A"]),
        (" Go ,\tRust", [" Go", "\tRust"]),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = [r.p for r in df.select(skill_pieces("s").alias("p")).collect()]
    assert got == [r[1] for r in rows]


def test_snapshot_time(spark):
    df = spark.createDataFrame([("raw/jobs_20260101_044927.csv",), ("replay/jobs_20251231_235959.csv",), ("x.csv",)], "f string")
    got = [r[0] for r in df.select(snapshot_time("f")).collect()]
    assert [str(g) if g else None for g in got] == ["2026-01-01 04:49:27", "2025-12-31 23:59:59", None]
    assert df.select(F.lit(1)).count() == 3


def _py_part(s, n):
    if s is None:
        return None
    parts = s.split("-")
    part = parts[n - 1] if len(parts) >= n else ""
    digits = "".join(ch for ch in part if ch in "0123456789")
    if not digits or int(digits) > 2147483647:
        return None
    return int(digits)


def _py_pieces(s):
    if s is None or s == "N/A":
        return []
    return [p.strip(" ") for p in s.split(",") if p.strip(" ") != ""]


def test_salary_and_skills_match_their_rules(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("0123456789-–,. $USDuk ٣N/A"))
    texts = st.lists(st.one_of(st.none(), st.text(alphabet=alphabet, max_size=14)), min_size=1, max_size=40)

    @settings(max_examples=8, deadline=None)
    @given(texts)
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "s string")
        got = df.select(
            min_salary("s").alias("lo"), max_salary("s").alias("hi"), is_usd("s").alias("u"), skill_pieces("s").alias("p")
        ).collect()
        for v, r in zip(values, got):
            assert (r.lo, r.hi) == (_py_part(v, 1), _py_part(v, 2)), v
            assert r.u == (v is not None and "USD" in v), v
            assert r.p == _py_pieces(v), v

    check()


def _py_label(title, rules, rule_set):
    import re

    default = min((r[1], r[2]) for r in rules if r[0] == rule_set and r[3] is None)[1]
    if title is None:
        return default
    t = title.lower()
    for rank, label, pattern in sorted((r[1], r[2], r[3]) for r in rules if r[0] == rule_set and r[3] is not None):
        rx = "^" + ".*".join(re.escape(part) for part in pattern.lower().split("%")) + "$"
        if re.match(rx, t, re.S):
            return label
    return default


def test_title_labels_match_the_like_rules(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    sets = rule_sets(spark.createDataFrame(RULES, "rule_set string, rule_rank int, label string, pattern string"))
    words = st.sampled_from(
        ["Senior", "JR", "jr.", "Intern", "Thực Tập", "data", "Engineer", "DE", "qa", "QA ", "Lead", "head",
         "React", "java", "JavaScript", ".NET", "ui", "Designer", "po", "ml", "Big Data", "Sr", " "]
    )
    titles = st.lists(st.one_of(st.none(), st.lists(words, max_size=4).map(" ".join)), min_size=1, max_size=30)

    @settings(max_examples=8, deadline=None)
    @given(titles)
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "t string")
        got = df.select(sets["level"].label_of("t").alias("lv"), sets["role"].label_of("t").alias("ro")).collect()
        for v, r in zip(values, got):
            assert (r.lv, r.ro) == (_py_label(v, RULES, "level"), _py_label(v, RULES, "role")), v

    check()
