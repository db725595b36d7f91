"""Licence texts found by canonical digests.

A text is put into canonical form: lower case, copyright statements and punctuation
removed, equivalent spellings unified, white space collapsed. Its digest is then
looked up among the digests of known licence texts. The same lookup runs on each
line, which finds notices that stand alone in a longer document.

Null and empty texts hold no licence, repeated rows are reported each, an empty
table gives an empty result, and columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.shared import read_table

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS
BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

# Licence id and a notice that stands for it.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", "Licensed under the ISC License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]

# Titles that may stand above a licence whose own wording has none.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License"],
    "Zlib": ["zlib License", "The zlib License"],
}

# What follows a licence's last clause: how to apply it to one's own work.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Spellings that mean the same in a licence.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sub license": "sublicense", "non infringement": "noninfringement", "http": "https",
    "copyright (?:holders|owners?)|regents": "copyright holder",
    "neither the name of .{1,100}? nor the names of its contributors": "neither the name nor the names of its contributors",
}

# Copyright statements whose end is known, wherever lines break: the licences' own and those of their forms to fill in.
_OWN_STATEMENT = (
    r"(?i)copyright\s+(?:(?:\(c\)|©)\s*)?(?:[\d,\s-]+free\s+software\s+foundation,\s+inc\.?"
    r"|[\[<{]?(?:yyyy|year)[\]>}]?\s+[\[<{]?name\s+of\s+(?:copyright\s+owner|author)[\]>}]?)"
)

# Any other statement fills its line: a sign, a year, a blank to fill in or a holder's name follows the word. The
# wording of licences has "copyright" too, and a line may begin with it.
_STATEMENT = (
    r"(?m)^[ \t#*/;-]*(?:(?i:copyright)[ \t:]*(?:\([cC]\)|©|\d{4}|[\[<{])|©|\([cC]\)[ \t]*\d{4}"
    r"|Copyright[ \t]+(?!(?i:notice|holder|owner|licen[sc]e|law|interest|disclaimer|statement|treaty|permission|and|or)s?\b)\p{Lu})[^\n]*$"
)

# Words that nearly every licence text holds; lines without them are looked up only if a known text has none either.
_HINTS = r"(?i)licen[sc]e|permission|redistribut"


def canonical(text: Column) -> Column:
    out = F.regexp_replace(F.regexp_replace(text, _OWN_STATEMENT, " "), _STATEMENT, " ")
    out = F.regexp_replace(F.lower(out), r"\ball\s+rights\s+reserved\b", " ")
    out = F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))
    for spelling, same in SPELLINGS.items():
        out = F.regexp_replace(out, rf"\b(?:{spelling})\b", same)
    return out


def _digest(text: Column) -> Column:
    return F.sha2(canonical(text).cast("binary"), 256)


def whole_texts() -> list[tuple[str, str]]:
    """Licence id and full text of the common licences."""
    files = [f for f in (resources.files("hirelens.llm") / "license_texts").iterdir() if f.name.endswith(".txt")]
    return [("MIT", MIT), ("ISC", ISC)] + sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files)


def common_licenses(spark: SparkSession) -> DataFrame:
    """(license, text) of the common licences: whole, titled, without their appendix, and as notices."""
    rows = list(NOTICES)
    for name, text in whole_texts():
        terms, end, _ = text.partition(END_OF_TERMS)
        forms = [text, terms, terms + end]
        if name.startswith("BSD"):
            forms.append(re.sub(r"(?m)^\d\. ", "* ", text))
        rows += [(name, f"{title}\n\n{form}") for form in dict.fromkeys(forms) for title in ["", *TITLES.get(name, [])]]
    return spark.createDataFrame(rows, "license string, text string")


def find_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """doc_id, the licence that the whole text is, and the licences of its lines in order of name.

    ``known`` holds the texts to look for (license, text), by default those of
    ``common_licenses``. It must fit in memory. Of licences with the same text
    the first by name is reported.
    """
    known = common_licenses(docs.sparkSession) if known is None else known
    form = canonical(F.col("text"))
    known = known.where(form != "").groupBy(_digest(F.col("text")).alias("digest")).agg(
        F.min("license").alias("license"), F.min(form.rlike(_HINTS)).alias("hinted")
    )
    rows = known.collect()
    by_digest = F.create_map(*(F.lit(x) for r in rows for x in (r.digest, r.license))) if rows else F.create_map().cast("map<string,string>")
    text = F.coalesce("text", F.lit(""))
    lines = F.split(text, "\n")
    if all(r.hinted for r in rows):
        lines = F.filter(lines, lambda x: x.rlike(_HINTS))
    notices = F.array_sort(F.array_distinct(F.array_compact(F.transform(lines, lambda x: by_digest[_digest(x)]))))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), by_digest[_digest(text)].alias("license"), notices.alias("notices"))


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the licence it is and the licence notices it holds."""
    return find_licenses(read_table(spark, root, "documents"))
