"""Posting keys are linked through shared normal forms, against a union-find over the same rows."""

import re
import unicodedata

import pytest

from hirelens.operators.archive import link_posting_keys
from hirelens.schemas import JOB_SIGHTINGS
from hirelens.sources import tables
from tests.compare import data_dir


def _norm(text):
    text = unicodedata.normalize("NFC", "N/A" if text is None else text).lower()
    return re.sub(r"\s+", " ", text).strip(" ")


def _linked(rows):
    root = {k: k for k, _, _ in rows}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    seen = {}
    for key, title, company in rows:
        text = _norm(title), _norm(company)
        if "n/a" not in text:
            a, b = sorted((find(key), find(seen.setdefault(text, key))))
            root[b] = a
    groups = {k: find(k) for k in root}
    sizes = list(groups.values())
    return {(k, r, sizes.count(r)) for k, r in groups.items()}


def test_chains_link_and_missing_text_does_not(spark):
    # Made-up sightings: keys a, b and c form a chain; d and e share only a missing company.
    seen = [("a", "X", "One"), ("b", "x ", "one"), ("b", "Y", "One"), ("c", "y", "ONE"), ("d", "Z", None), ("e", "Z", "n/a")]
    rows = [("raw/jobs_20260101_000000.csv", k, *r, None, None, None) for k, r in enumerate(seen)]
    got = link_posting_keys(spark.createDataFrame(rows, JOB_SIGHTINGS))
    assert set(map(tuple, got.collect())) == {("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1), ("e", "e", 1)}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_archive_links_match_union_find(spark, sf):
    from hirelens.operators.archive import with_keys

    sightings = tables.job_sightings(spark, data_dir(sf))
    rows = [tuple(r) for r in with_keys(sightings).select("key", "job_title", "company").distinct().collect()]
    got = [tuple(r) for r in link_posting_keys(sightings).collect()]
    assert len(got) == len(set(got)) and set(got) == _linked(rows)


def test_late_overwrites_in_a_large_archive(spark):
    from hirelens.plans import archive
    from tests.compare import diff, duck, rows_of_duck, rows_of_spark

    root = data_dir("sf0.1")  # smaller archives hold none
    got, want = rows_of_spark(archive.late_overwrites(spark, root)), rows_of_duck(duck(root), archive.LATE_OVERWRITES_SQL)
    assert want and got == want, diff(got, want)
