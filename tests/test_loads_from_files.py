"""Crawl and lake loads against one-at-a-time Python references.

HTML and CSV parsing have no SQL form, so each load is recomputed here by
walking the stored pages or files in order and applying loads one by one.
"""

import datetime as dt
import os

import duckdb

from hirelens.functions.cards import extract
from hirelens.functions.csv_records import parse_csv
from hirelens.plans.crawl import load_crawls
from hirelens.plans.lake import replay_lake
from hirelens.plans.replay import REPLAY_RUN_TS
from hirelens.schemas import STATE_COLUMNS
from hirelens.sources import tables
from hirelens.sources.snapshots import read_snapshot
from tests.compare import data_dir
from tests.sequential import apply_load, as_rows, key


def _state(root):
    rows = duckdb.connect().execute(f"SELECT {', '.join(STATE_COLUMNS)} FROM '{root}/raw_jobs.parquet'").fetchall()
    return {r[1]: dict(zip(STATE_COLUMNS, r)) for r in rows}


def _crawl_batches(root):
    pages = duckdb.connect().execute(
        f"SELECT crawl_id, page_no, http_status, html FROM '{root}/listing_pages.parquet' ORDER BY crawl_id, page_no"
    ).fetchall()
    crawls: dict = {}
    for crawl_id, page_no, status, html in pages:
        crawls.setdefault(crawl_id, []).append((page_no, status, html))
    out = {}
    for crawl_id, ps in sorted(crawls.items()):
        rows = []
        for page_no, status, html in ps:
            if html is None or status is None or not 200 <= status <= 299:
                continue
            cards = extract(html)
            if not cards:
                break
            for pos, (t, c, s, k) in enumerate(cards):
                rows.append(dict(job_hash=key(None, t, c), job_title=t, company=c, salary=s, skills=k,
                                 page_no=page_no, card_pos=pos))
        out[crawl_id] = rows
    return out


def _crawl_reference(root):
    state = _state(root)
    for crawl_id, rows in _crawl_batches(root).items():
        ts = dt.datetime.strptime(crawl_id[len("crawl_"):], "%Y%m%d_%H%M%S")
        state = apply_load(state, rows, ts)
    return as_rows(state)


def _rows(df):
    return sorted((tuple(r) for r in df.select(*STATE_COLUMNS).collect()), key=repr)


def test_crawl_load_and_snapshots(spark, folder):
    root = data_dir("sf0.01")
    state = load_crawls(spark, tables.listing_pages(spark, root), tables.raw_jobs(spark, root), folder)
    assert _rows(state) == _crawl_reference(root)
    batches = _crawl_batches(root)
    names = sorted(n for n in os.listdir(os.path.join(folder, "lake", "raw")) if not n.startswith("."))
    assert names == sorted(f"jobs_{c[len('crawl_'):]}.csv" for c, rows in batches.items() if rows)
    first = sorted(batches)[0]
    back = [tuple(r) for r in read_snapshot(spark, os.path.join(folder, "lake", "raw", names[0])).collect()]
    assert back == [(r["job_hash"], r["job_title"], r["company"], r["salary"], r["skills"]) for r in batches[first]]


def _write_lake(root, folder):
    files = duckdb.connect().execute(
        f"SELECT file_name, body, landed_at FROM '{root}/lake_files.parquet' ORDER BY landed_at, file_name"
    ).fetchall()
    for i, (name, body, _) in enumerate(files):
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(body.encode("utf-8"))
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return files


def _lake_rows(body):
    recs, bad = parse_csv(body)
    if bad:
        return None
    return [dict(job_hash=key(h, t, c), job_title=t, company=c, salary=s, skills=k, row_pos=i)
            for i, (h, t, c, s, k) in enumerate(recs)]


def test_lake_replay_equals_reference(spark, folder):
    root = data_dir("sf0.01")
    files = _write_lake(root, os.path.join(folder, "lake"))
    batch = []
    for name, body, _ in sorted(files):
        rows = _lake_rows(body)
        if rows:
            batch.extend(rows)
    want = as_rows(apply_load(_state(root), batch, REPLAY_RUN_TS))
    got = replay_lake(spark, tables.raw_jobs(spark, root), os.path.join(folder, "lake"), os.path.join(folder, "out"))
    assert _rows(got) == want
