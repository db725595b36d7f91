"""Quality rules kept as a ledger of failure bits.

Every text is measured once and every rule is evaluated once; the ledger stores
the measurements and one bit per failed rule. A policy is a set of rules under a
version, so changing what is kept, or counting what each rule alone removes,
reads the ledger and not the texts.

Null and empty texts have no words and fail as too short. Rows that repeat are
judged alike, an empty table gives an empty ledger, and columns other than
doc_id and text are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.shared import WORD, read_table, written
from hirelens.shipping import ship_package

WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
SPACE = " \t\n\x0b\x0c\r"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")

# Rule name -> the condition on the measurements under which a text fails; a rule's bit is its place here.
RULES = {
    "too_short": "n_words < 20",
    "repeats_itself": "100 * n_repeat_words > 30 * n_words",
    "mostly_symbols": "5 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}
POLICIES = {
    "base": ("too_short", "repeats_itself"),
    "v1": tuple(RULES),
}
CURRENT_POLICY = "v1"

_WORD = re.compile(WORD)


def _repeated_words(words: list[str]) -> int:
    """How many words lie in a window of eight that occurs twice or more."""
    if len(words) <= WINDOW_WORDS:
        return 0
    codes = pd.factorize(np.array(words, dtype=object))[0].astype(np.int64)
    width = 1
    while width < WINDOW_WORDS:  # number the pairs of equal-width runs: windows of 2, 4, then 8 words
        pairs = codes[:-width] * (codes.max() + 1) + codes[width:]
        codes, width = np.unique(pairs, return_inverse=True)[1].astype(np.int64), 2 * width
    twice = np.bincount(codes)[codes] > 1
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[: len(twice)] += twice
    edges[WINDOW_WORDS : WINDOW_WORDS + len(twice)] -= twice
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The MEASURES of one text."""
    text = text or ""
    words = _WORD.findall(text)
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    symbols = sum(text.count(c) for c in SYMBOLS)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), _repeated_words(words), len(lines)


def ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measurements, and ``failed``: the bits of the failed rules."""
    ship_package(docs.sparkSession)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = pd.DataFrame([measure(t) for t in rows["text"]], columns=MEASURES, dtype="int64")
            out.insert(0, "doc_id", rows["doc_id"])
            yield out

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    measured = texts.mapInPandas(run, "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed.cast("long"))


def mask(policy: str) -> int:
    return sum(1 << k for k, rule in enumerate(RULES) if rule in POLICIES[policy])


def fails(policy: str) -> Column:
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) != 0


def ablations(rows: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Per rule of ``policy``: texts that fail it, and texts that only it removes."""
    seen = rows.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("bits")).count()
    rules = F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(1 << k).alias("bit")) for k, r in enumerate(RULES) if r in POLICIES[policy]))
    hits = seen.select("bits", "count", F.explode(rules).alias("r")).where(F.col("bits").bitwiseAND(F.col("r.bit")) != 0)
    alone = F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0))
    return hits.groupBy("r.rule").agg(F.sum("count").alias("n_failed"), alone.alias("n_only_this"))


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measurements, failed rules, and whether the current policy keeps it."""
    rows = ledger(read_table(spark, root, "documents"))
    return rows.withColumns({"base_failed": fails("base"), "kept": ~(fails("base") | fails(CURRENT_POLICY))})


def rule_effects(spark: SparkSession, root: str) -> DataFrame:
    """Per policy and rule: documents that fail the rule, and those that the policy would keep without it.

    The ledger is written once, and every policy is counted from it.
    """
    rows = written(ledger(read_table(spark, root, "documents")), "quality_ledger")
    counts = [ablations(rows, policy).select(F.lit(policy).alias("policy"), "rule", "n_failed", "n_only_this") for policy in POLICIES]
    return reduce(DataFrame.unionByName, counts)
