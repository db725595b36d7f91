"""Page-level jobs against a page-by-page Python walk of the stored crawls."""

import os

import duckdb
import pytest

from hirelens.functions.cards import extract
from hirelens.operators import extract as ex
from hirelens.plans import replay
from hirelens.sources import tables
from hirelens.sources.snapshots import write_snapshots
from tests.compare import data_dir
from tests.sequential import key


def _walk(root):
    pages = duckdb.connect().execute(
        f"SELECT page_id, crawl_id, page_no, http_status, html FROM '{root}/listing_pages.parquet'"
    ).fetchall()
    cards, usable, health, batches = [], [], {}, []
    by_crawl: dict = {}
    for p in pages:
        by_crawl.setdefault(p[1], []).append(p)
        if p[4] is not None:
            for i, c in enumerate(extract(p[4])):
                cards.append((p[0], i, *c))
    for crawl_id, ps in by_crawl.items():
        ps.sort(key=lambda p: p[2])
        failed = [p for p in ps if p[4] is None or p[3] is None or not 200 <= p[3] <= 299]
        ok = [p for p in ps if p not in failed]
        counts = {p[0]: len(extract(p[4])) for p in ok}
        stops = [p[2] for p in ok if counts[p[0]] == 0]
        stop = min(stops) if stops else None
        use = [p for p in ok if counts[p[0]] > 0 and (stop is None or p[2] < stop)]
        keys = set()
        for p in use:
            usable.append((p[0], crawl_id, p[2], counts[p[0]]))
            for i, (t, c, s, k) in enumerate(extract(p[4])):
                batches.append((crawl_id, p[2], i, key(None, t, c), t, c, s, k))
                keys.add(key(None, t, c))
        health[crawl_id] = (len(ps), len(failed), stop, len(use), sum(counts[p[0]] for p in use), len(keys))
    return sorted(cards), sorted(usable), health, sorted(batches)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_page_jobs_match_a_page_walk(spark, sf):
    root = data_dir(sf)
    cards, usable, health, batches = _walk(root)
    pages = tables.listing_pages(spark, root)
    assert sorted(tuple(r) for r in ex.extract_cards(pages).collect()) == cards
    assert sorted(tuple(r) for r in ex.usable_pages(pages).collect()) == usable
    assert {r.crawl_id: tuple(r)[1:] for r in ex.crawl_health(pages).collect()} == health
    assert sorted(tuple(r) for r in ex.crawl_batches(pages).collect()) == batches


def test_snapshots_are_never_overwritten(spark, folder):
    # Made-up batch rows for the test.
    rows = [("crawl_20260101_000000", 1, 0, "h", "T", "C", "S", "K")]
    schema = "crawl_id string, page_no int, card_pos int, job_hash string, job_title string, company string, salary string, skills string"
    df = spark.createDataFrame(rows, schema)
    write_snapshots(spark, df, folder + "/lake", folder + "/staging1")
    with pytest.raises(Exception):
        write_snapshots(spark, df, folder + "/lake", folder + "/staging2")
    assert os.path.exists(folder + "/lake/raw/jobs_20260101_000000.csv")


def test_quarantine_publishes_state_without_long_rows(spark):
    root = data_dir("odd")
    flagged = replay.quarantine_long_values(spark, root)
    ids = {r.id for r in flagged.collect()}
    assert ids
    table_root = flagged.inputFiles()[0].split("/quarantine/")[0]
    published = spark.read.parquet(table_root.replace("file:", "") + "/raw_jobs/v=000001")
    assert not ids & {r.id for r in published.select("id").collect()}
    assert published.count() == replay.replayed_state(spark, root).count() - len(ids)
