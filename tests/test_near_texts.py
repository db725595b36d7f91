"""Misspelt postings and skills named in titles, against comparing everything with everything."""

import itertools
import random
import re
import unicodedata

import pytest

from hirelens.operators.near_texts import misspelt_postings, near_texts
from hirelens.operators.staging import stage_jobs
from hirelens.operators.named_skills import skills_named_in_titles
from hirelens.plans import archive, models
from hirelens.schemas import JOB_SIGHTINGS, RAW_JOBS
from tests.compare import data_dir, duck


def fold(text):
    text = unicodedata.normalize("NFC", "N/A" if text is None else text).lower()
    return re.sub(r"\s+", " ", text).strip(" ")


def edits(a, b, most=2):
    """Edit distance by dynamic programming, or most + 1 if it is larger."""
    if abs(len(a) - len(b)) > most:
        return most + 1
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        if min(row) > most:
            return most + 1
    return min(row[-1], most + 1)


def test_near_texts_of_all_lengths(spark):
    r = random.Random(3)
    texts = {"", "a", "b", "ab", "ba", "é", "\U0001f600x", "\U0001f600"}
    for n in (3, 8, 20, 97, 98, 99, 100, 101, 102, 103, 400):
        for _ in range(3):
            text = "".join(r.choices("abc é\U0001f600", k=n))
            texts.add(text)
            for _ in range(12):  # texts made up by editing one at random places
                t = list(text)
                for _ in range(r.choice([1, 2, 2, 3])):
                    at = r.randrange(len(t))
                    t[at : at + r.choice([0, 1])] = r.choice(["", "z", "a"])
                texts.add("".join(t))
    got = near_texts(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    want = {(a, b, d) for a, b in itertools.combinations(sorted(texts), 2) if (d := edits(a, b)) <= 2}
    assert len(got) == len(want) and set(map(tuple, got)) == want


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_misspelt_postings(spark, sf):
    root = data_dir(sf)
    rows = duck(root).execute("SELECT DISTINCT job_title, company FROM job_sightings").fetchall()
    forms = sorted(f for f in {(fold(t), fold(c)) for t, c in rows} if "n/a" not in f)
    near = {}
    for part in (0, 1):
        texts = sorted({f[part] for f in forms})
        near[part] = {(a, b): d for a, b in itertools.combinations(texts, 2) if (d := edits(a, b)) <= 2} | {(t, t): 0 for t in texts}
    want = set()
    for a, b in itertools.combinations(forms, 2):
        d = near[0].get((a[0], b[0]), 3) + near[1].get((min(a[1], b[1]), max(a[1], b[1])), 3)
        if d <= 2:
            want.add((*a, *b, d))
    got = archive.misspelt_postings(spark, root).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_edits_in_title_and_company(spark):
    # Made-up postings: edits in the title, in the company, in both, and too many.
    forms = [("engineer", "acme"), ("enginer", "acme"), ("engineer", "acmee"), ("enginer", "acne"), ("engineerss", "acme"), ("engineerss", "acne"), ("n/a", "acme")]
    rows = [("raw/jobs_20260101_000000.csv", k, None, t.upper(), c, None, None, None) for k, (t, c) in enumerate(forms)]
    got = misspelt_postings(spark.createDataFrame(rows, JOB_SIGHTINGS)).collect()
    pairs = itertools.combinations(sorted(forms[:-1]), 2)
    want = {(*a, *b, d) for a, b in pairs if (d := edits(a[0], b[0]) + edits(a[1], b[1])) <= 2}
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert {r.title_a == r.title_b for r in got} == {r.company_a == r.company_b for r in got} == {True, False}


def named(jobs):
    """jobs: (job_id, title, skills); every known skill is searched for in every title."""
    lists = {i: {fold(p) for p in (s or "").split(",") if p.strip(" ")} if s and s.strip(" ") != "N/A" else set() for i, _, s in jobs}
    known = set().union(*lists.values()) - {"", "n/a"}
    word = lambda c: c != "" and unicodedata.category(c)[0] == "L" or c != "" and unicodedata.category(c) == "Nd"
    out = set()
    for i, title, _ in jobs:
        text, found = fold(title) if title is not None else "", []
        for s in known:
            at = text.find(s)
            while at >= 0:
                if not word(text[at - 1 : at] if at else "") and not word(text[at + len(s) : at + len(s) + 1]):
                    found.append((at, at + len(s), s))
                at = text.find(s, at + 1)
        for a, b, s in found:
            if not any(x <= a and y >= b and y - x > b - a for x, y, _ in found) and s not in lists[i]:
                out.add((i, s))
    return out


def test_names_inside_longer_names(spark):
    # Made-up jobs.
    jobs = [
        ("Ruby on Rails dev", "C++"), ("Senior C++ / C developer", "Ruby"), ("ASP.NET and .NET", "Ruby on Rails, .net"), ("Node.js node", "node.js,C"),
        (None, "Node, N/A, a  b"), ("A\tB tester (go)", None), ("golang Go+", "GO"), ("ruby, Ruby on rails", "N/A"), ("", ""), ("C#", "c#,É"), ("é lead", None),
    ]
    rows = [(i, str(i), t, "x", None, s, None) for i, (t, s) in enumerate(jobs)]
    got = skills_named_in_titles(stage_jobs(spark.createDataFrame(rows, RAW_JOBS))).collect()
    want = named([(i, t, s) for i, (t, s) in enumerate(jobs)])
    assert len(got) == len(want) and set(map(tuple, got)) == want
    assert (0, "ruby on rails") in want and (0, "ruby") not in want and (7, "ruby") in want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_skills_named_in_titles(spark, sf):
    root = data_dir(sf)
    want = named(duck(root).execute("SELECT id, job_title, skills FROM raw_jobs").fetchall())
    got = models.skills_named_in_titles_report(spark, root).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
