"""Files cut into chunks give the rows of the whole-file parser."""

import os
import random

import pytest

from hirelens.functions.csv_records import parse_csv
from hirelens.sources import lake, large_csv


def made_up_files():
    """Invented lake files with quotes and line breaks in every place."""
    r = random.Random(8)
    values = ["a", 'say ""hi""', "x, y", "line\nbreak", "\n\n", '""', "N/A", "", "Ệ", "lone\rcr", "end\r\n"]
    files = {}
    for k in range(12):
        header = r.sample(["job_hash", "job_title", "company", "salary", "skills", "page"], r.randint(2, 6))
        end = r.choice(["\n", "\r\n"])
        rows = []
        for _ in range(r.choice([0, 1, 60])):
            cells = r.choices(values, k=r.randint(1, len(header)))
            rows.append(",".join(f'"{v}"' if r.random() < 0.3 or set(v) & set('",\n\r') else v for v in cells))
        files[f"f{k}.csv"] = end.join([",".join(header), *rows]) + end * r.randint(0, 2)
    files["wide.csv"] = "job_title,company\na,b\na,b,c\n"
    files["open.csv"] = 'job_title,company\na,"b\n' + "c,d\n" * 50
    files["stray.csv"] = 'job_title,company\n5" disk,x"y\n"a"b",c\nlast,"one\ntwo"\n'
    files["mark.csv"] = "﻿\njob_title,company\nA,B\n"
    files["empty.csv"] = "\n\n"
    return files


@pytest.mark.parametrize("chunk", [1, 10_000])
def test_equals_the_whole_file_parser(spark, folder, monkeypatch, chunk):
    files = made_up_files()
    for name, body in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(body)
    monkeypatch.setattr(lake, "LARGE_FILE_BYTES", 30)
    monkeypatch.setattr(large_csv, "CHUNK_CHARS", chunk)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        read = lake.read_lake(spark, folder)
        rows, rejected, audit = read.rows.collect(), read.rejected.collect(), read.audit().collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want, bad = [], set()
    for name, body in files.items():
        records, n = parse_csv(body)
        want += [(name, k, *rec) for k, rec in enumerate(records)] if not n else []
        bad |= {(name, n)} if n else set()
    assert sorted(map(tuple, rows), key=repr) == sorted(want, key=repr)
    assert {tuple(r) for r in rejected} == bad
    assert {r.file_name for r in audit} == {None, *files} - {name for name, _ in bad}
