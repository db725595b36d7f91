"""Parse one lake CSV file into posting records.

Dialect: comma separator, double-quote quoting with doubled quotes inside,
quoted fields may hold commas and line breaks, records end in LF or CR LF.
The first record is the header and columns bind by header name: of
``job_hash, job_title, company, salary, skills`` a name missing from the
header gives NULL and other names are ignored. A record with fewer fields
than the header is padded with NULL; a record with more fields, or a quote that
is never closed, makes the whole file unreadable. Blank lines are skipped. A field that is exactly a
null token, the empty field included, becomes NULL; other text is kept byte for byte.
"""

from __future__ import annotations

import csv
import re

POSTING_FIELDS = ("job_hash", "job_title", "company", "salary", "skills")

# Field values read as missing, compared exactly.
NULL_TOKENS = frozenset(
    [
        "",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "-1.#IND",
        "-1.#QNAN",
        "-NaN",
        "-nan",
        "1.#IND",
        "1.#QNAN",
        "<NA>",
        "N/A",
        "NA",
        "NULL",
        "NaN",
        "None",
        "n/a",
        "nan",
        "null",
    ]
)


BYTE_ORDER_MARK = "\ufeff"
_LONE_CR = re.compile(r"\r(?!\n)")


def _value(v: str, null_tokens: frozenset) -> str | None:
    return None if v in null_tokens else v


def read_records(body: str) -> tuple[list[tuple[list[str], int]], bool]:
    """The records of CSV text, each with the number of lines read up to its end, and whether a quote stays open.

    With an open quote the last record is what that quote swallowed.
    """
    # The reader would end records at a lone CR, so a character the text does not hold stands in for it.
    cr = next(chr(c) for c in range(0xE000, 0x110000) if chr(c) not in body)
    body = _LONE_CR.sub(cr, body)
    # An open quote swallows the line added last.
    csv.field_size_limit(max(csv.field_size_limit(), len(body) + 1))
    reader = csv.reader([*(line + "\n" for line in body.split("\n")), cr + cr])
    records = [(rec, reader.line_num) for rec in reader]
    closed = records[-1][0] == [cr + cr]
    return [([v.replace(cr, "\r") for v in rec], line) for rec, line in records[: len(records) - closed]], not closed


def parse_csv(body: str, null_tokens: frozenset = NULL_TOKENS) -> tuple[list[tuple], int]:
    """(records, bad_records): records are tuples in POSTING_FIELDS order.

    When ``bad_records`` is positive the file must be skipped whole.
    """
    records, open_quote = read_records(body.removeprefix(BYTE_ORDER_MARK))
    if open_quote:
        return [], 1
    reader = (rec for rec, _ in records)
    header = None
    for rec in reader:
        if rec:
            header = rec
            break
    if header is None:
        return [], 0
    where: dict[str, int] = {}
    for i, name in enumerate(header):
        where.setdefault(name, i)
    idx = [where.get(f) for f in POSTING_FIELDS]
    width = len(header)
    out: list[tuple] = []
    bad = 0
    for rec in reader:
        if not rec:
            continue
        if len(rec) > width:
            bad += 1
            continue
        out.append(tuple(_value(rec[i], null_tokens) if i is not None and i < len(rec) else None for i in idx))
    return out, bad
