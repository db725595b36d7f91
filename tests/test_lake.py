"""Lake CSV parsing, snapshot archiving and lake reading."""

import os

from hirelens.functions.csv_records import parse_csv
from hirelens.sources.lake import read_lake
from hirelens.sources.snapshots import read_snapshot, write_snapshots


def test_header_binding_and_null_tokens():
    body = 'company,job_title,extra,job_hash\r\nA,"x, ""y""\nz",1,h1\r\nNaN,,2\r\n\r\nB,t\n'
    rows, bad = parse_csv(body)
    assert bad == 0
    assert rows == [("h1", 'x, "y"\nz', "A", None, None), (None, None, None, None, None), (None, "t", "B", None, None)]


def test_too_many_fields_rejects_file():
    rows, bad = parse_csv("job_title,company\na,b\na,b,c\nx,y,z,w\n")
    assert bad == 2


def test_header_only_and_empty():
    assert parse_csv("job_hash,job_title,company,salary,skills\n") == ([], 0)
    assert parse_csv("") == ([], 0)


def test_text_kept_byte_for_byte():
    rows, _ = parse_csv('job_title,salary\n" padded ","null-ish"\nn/a,NULL\n')
    assert rows == [(None, " padded ", None, "null-ish", None), (None, None, None, None, None)]


def test_read_lake_folder(spark, folder):
    # Made-up lake files for the test.
    files = {
        "replay/jobs_20260101_000000.csv": "job_hash,job_title,company,salary,skills\nk1,A,B,1 USD,Go\n",
        "replay/jobs_20260102_000000.csv": "job_title,company\nA,B\nC,D,E\n",
        "replay/jobs_20260103_000000.csv": "skills,job_title\n\"Go, SQL\",T\n",
        "replay/jobs_20260104_000000.csv": "job_hash,job_title\n",
    }
    for name, body in files.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(body)
    lake = read_lake(spark, folder)
    rows = sorted(tuple(r) for r in lake.rows.collect())
    assert rows == [
        ("replay/jobs_20260101_000000.csv", 0, "k1", "A", "B", "1 USD", "Go"),
        ("replay/jobs_20260103_000000.csv", 0, None, "T", None, None, "Go, SQL"),
    ]
    assert [tuple(r) for r in lake.rejected.collect()] == [("replay/jobs_20260102_000000.csv", 1)]
    audit = {r.file_name: (r.n_rows, r.n_keys) for r in lake.audit().collect()}
    assert audit == {
        "replay/jobs_20260101_000000.csv": (1, 1),
        "replay/jobs_20260103_000000.csv": (1, 1),
        "replay/jobs_20260104_000000.csv": (0, 0),
        None: (2, 2),
    }


def test_snapshot_round_trip(spark, folder):
    # Made-up postings for the test, with the characters CSV must protect.
    rows = [
        ("crawl_20260101_010203", 1, 0, "h1", " lead, dev ", 'say "hi"', "N/A", "a, b"),
        ("crawl_20260101_010203", 1, 1, "h2", "line\nbreak", "", "x", "N/A"),
        ("crawl_20260101_010203", 2, 0, "h1", " lead, dev ", 'say "hi"', "N/A", "a, b"),
        ("crawl_20260202_000000", 1, 0, "h3", "T", "C", "S", "K"),
    ]
    schema = "crawl_id string, page_no int, card_pos int, job_hash string, job_title string, company string, salary string, skills string"
    out = write_snapshots(spark, spark.createDataFrame(rows, schema), folder + "/lake", folder + "/staging")
    assert sorted(tuple(r) for r in out.collect()) == [
        ("crawl_20260101_010203", "raw/jobs_20260101_010203.csv", 3),
        ("crawl_20260202_000000", "raw/jobs_20260202_000000.csv", 1),
    ]
    back = [tuple(r) for r in read_snapshot(spark, folder + "/lake/raw/jobs_20260101_010203.csv").collect()]
    assert back == [r[3:] for r in rows[:3]]
    with open(folder + "/lake/raw/jobs_20260101_010203.csv", encoding="utf-8") as f:
        assert f.readline() == "job_hash,job_title,company,salary,skills\n"
    with open(folder + "/lake/raw/jobs_20260101_010203.csv", encoding="utf-8") as f:
        rows2, bad = parse_csv(f.read())
    assert bad == 0 and [r[1] for r in rows2] == [r[4] for r in rows[:3]]


def test_csv_round_trip_property():
    import csv
    import io

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from hirelens.functions.csv_records import NULL_TOKENS

    text = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\tỆ') + [" "]), min_size=1, max_size=8).filter(
        lambda s: s not in NULL_TOKENS
    )
    record = st.tuples(text, text, text, text, text)

    @settings(max_examples=200, deadline=None)
    @given(st.lists(record, max_size=6), st.sampled_from(["\n", "\r\n"]))
    def check(records, eol):
        buf = io.StringIO()
        w = csv.writer(buf, lineterminator=eol, quoting=csv.QUOTE_MINIMAL)
        w.writerow(["job_hash", "job_title", "company", "salary", "skills"])
        w.writerows(records)
        rows, bad = parse_csv(buf.getvalue())
        assert bad == 0 and rows == records

    check()


def test_snapshot_writer_round_trip_property(spark, folder):
    import random

    rng = random.Random(11)
    alphabet = list('ab ,"\n\tỆ') + [" ", "N/A", ""]
    rows = []
    for i in range(60):
        vals = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 6))) for _ in range(4)]
        rows.append(("crawl_20260303_000000", i // 10, i % 10, f"h{i}", *vals))
    schema = "crawl_id string, page_no int, card_pos int, job_hash string, job_title string, company string, salary string, skills string"
    write_snapshots(spark, spark.createDataFrame(rows, schema).repartition(5), folder + "/lake", folder + "/staging")
    back = [tuple(r) for r in read_snapshot(spark, folder + "/lake/raw/jobs_20260303_000000.csv").collect()]
    assert back == [r[3:] for r in rows]


def test_empty_lake_changes_nothing(spark, folder):
    import datetime as dt

    from hirelens.plans.lake import replay_lake
    from hirelens.schemas import RAW_JOBS

    os.makedirs(folder + "/lake/replay")
    # Made-up warehouse row for the test.
    state = spark.createDataFrame([(1, "a", "T", "C", "S", "K", dt.datetime(2026, 1, 1))], RAW_JOBS)
    got = replay_lake(spark, state, folder + "/lake", folder + "/out")
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in state.collect()]
    with open(folder + "/lake/replay/jobs_20260101_000000.csv", "w") as f:
        f.write("job_hash,job_title,company,salary,skills\n")
    got = replay_lake(spark, state, folder + "/lake", folder + "/out2")
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in state.collect()]


def test_long_fields_lone_cr_and_open_quotes():
    # Made-up files for the test.
    long = "x" * 200_000
    assert parse_csv(f"job_title,company\r\n{long},a\rb\r\n") == ([(None, long, "a\rb", None, None)], 0)
    assert parse_csv('job_title,company\na,"b\nc,d\n') == ([], 1)
    assert parse_csv('job_title,company\na,"b\nc"') == ([(None, "a", "b\nc", None, None)], 0)
