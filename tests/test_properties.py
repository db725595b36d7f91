"""Property tests of the merge: one pass over many loads equals loading them one at a time."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hirelens.operators.merge import LOAD, apply_loads
from hirelens.schemas import RAW_JOBS
from tests.sequential import apply_load, as_rows, key

T0 = dt.datetime(2025, 1, 1)
TEXT = st.sampled_from(["a", "b", "a_b", "N/A", "", " x ", None])
ROW = st.tuples(TEXT, TEXT, st.sampled_from([None, "1", "2 USD"]), st.sampled_from([None, "Go", "Go, SQL"]),
                st.booleans())
LOADS = st.lists(st.lists(ROW, max_size=6), max_size=5)
STATE = st.lists(st.tuples(TEXT, TEXT), max_size=4, unique=True)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(state=STATE, loads=LOADS)
def test_fold_equals_one_at_a_time(spark, state, loads):
    # Made-up postings for the test: tiny alphabets so keys collide often.
    state_rows = []
    seen = set()
    for i, (t, c) in enumerate(state):
        k = key(None, t, c)
        if k not in seen:
            seen.add(k)
            state_rows.append((10 + 5 * i, k, t, c, "s", "k", T0))
    ref = {r[1]: dict(zip(["id", "job_hash", "job_title", "company", "salary", "skills", "scraped_at"], r)) for r in state_rows}
    flat = []
    for n, rows in enumerate(loads):
        ts = T0 + dt.timedelta(days=n + 1)
        batch = []
        for pos, (t, c, sal, sk, stored) in enumerate(rows):
            k = key("f" * 32 if stored else None, t, c)
            batch.append(dict(job_hash=k, job_title=t, company=c, salary=sal, skills=sk, row_pos=pos))
            flat.append((k, t, c, sal, sk, pos, n, ts))
        ref = apply_load(ref, batch, ts)
    schema = f"job_hash string, job_title string, company string, salary string, skills string, row_pos int, {LOAD} int, run_ts timestamp_ntz"
    got = apply_loads(spark.createDataFrame(state_rows, RAW_JOBS), spark.createDataFrame(flat, schema), ["row_pos"])
    assert sorted(map(tuple, got.collect()), key=repr) == as_rows(ref)
