"""A brute-force reference for warehouse loads: apply loads one at a time in Python."""

from __future__ import annotations

import hashlib


def key(job_hash, title, company):
    if job_hash is not None:
        return job_hash
    t = "N/A" if title is None else title
    c = "N/A" if company is None else company
    return hashlib.md5(f"{t}_{c}".encode("utf-8")).hexdigest()


def apply_load(state: dict, rows: list[dict], run_ts) -> dict:
    """``state``: job_hash -> row dict; ``rows``: the load's rows in keep-first order."""
    first: dict = {}
    for r in rows:
        first.setdefault(r["job_hash"], r)
    if not first:
        return state
    out = {k: dict(v) for k, v in state.items()}
    top = max((v["id"] for v in state.values()), default=0)
    new_keys = sorted(k for k in first if k not in state)
    for i, k in enumerate(new_keys, start=1):
        r = first[k]
        out[k] = dict(id=top + i, job_hash=k, job_title=r["job_title"], company=r["company"],
                      salary=r["salary"], skills=r["skills"], scraped_at=run_ts)
    for k, r in first.items():
        if k in state:
            out[k].update(salary=r["salary"], skills=r["skills"], scraped_at=run_ts)
    return out


def as_rows(state: dict) -> list[tuple]:
    cols = ["id", "job_hash", "job_title", "company", "salary", "skills", "scraped_at"]
    return sorted((tuple(v[c] for c in cols) for v in state.values()), key=repr)
