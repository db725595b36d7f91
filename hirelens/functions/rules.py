"""Ordered title rules for job level and job role.

Rules are data (the ``title_rules`` table): ``rule_set`` is ``level`` or
``role``, ``rule_rank`` orders the rules (1 first), ``label`` is what a rule
assigns and ``pattern`` is a case-insensitive LIKE pattern on the trimmed
title. A rule with several patterns has one row per pattern, and the rule with
a NULL pattern is the default. A title gets the label of the first rule with a
matching pattern, else the default; a NULL title gets the default.

Matching lower-cases both sides and treats only ``%`` as a wildcard; every
other character (``_``, ``.``, spaces) stands for itself. Substrings count:
"Internal Auditor" matches ``%intern%``.

The rules become one ``CASE WHEN`` column. Catalyst rewrites each
``LIKE '%x%'`` into a substring test, so classification stays inside generated
code with no join and no Python per row. The rule table is configuration of a
few dozen rows, so it is read to the driver once, behind a size check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


LEVEL = "level"
ROLE = "role"
MAX_RULE_ROWS = 10_000


@dataclass(frozen=True)
class Rule:
    rank: int
    label: str
    patterns: tuple[str, ...]


@dataclass(frozen=True)
class RuleSet:
    rules: tuple[Rule, ...]
    default: str

    def label_of(self, title: str) -> Column:
        """Label column for the already trimmed title column named ``title``.

        The rules become one SQL ``CASE`` text, parsed once by the JVM, instead
        of a chain of Column objects built call by call.
        """
        ref = "`" + title.replace("`", "``") + "`"
        branches = []
        for rule in self.rules:
            if rule.patterns:
                cond = " OR ".join(f"lower({ref}) LIKE {sql_literal(like_literal(p))}" for p in rule.patterns)
                branches.append(f"WHEN {cond} THEN {sql_literal(rule.label)}")
        default = sql_literal(self.default)
        if not branches:
            return F.expr(default)
        return F.expr(f"CASE {' '.join(branches)} ELSE {default} END")


def sql_literal(text: str) -> str:
    """A Spark SQL string literal for ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def like_literal(pattern: str) -> str:
    """Lower-case a rule pattern and escape everything LIKE would treat specially but ``%``."""
    return pattern.lower().replace("\\", "\\\\").replace("_", "\\_")


def rule_rows(rules: DataFrame) -> list[Row]:
    """The distinct rows of the rule table, which must be of a size meant for configuration."""
    rows = rules.select("rule_set", "rule_rank", "label", "pattern").distinct().limit(MAX_RULE_ROWS + 1).collect()
    if len(rows) > MAX_RULE_ROWS:
        raise ValueError(f"title_rules holds more than {MAX_RULE_ROWS} rows; it is meant to be configuration")
    return rows


def rule_sets(rules: DataFrame) -> dict[str, RuleSet]:
    """Read the rule table into one RuleSet per rule_set."""
    rows = rule_rows(rules)
    out: dict[str, RuleSet] = {}
    for name in sorted({r.rule_set for r in rows}):
        mine = [r for r in rows if r.rule_set == name]
        defaults = sorted((r.rule_rank, r.label) for r in mine if r.pattern is None)
        if not defaults:
            raise ValueError(f"rule set {name!r} has no default rule (a NULL pattern)")
        by_rank: dict[tuple[int, str], list[str]] = {}
        for r in mine:
            if r.pattern is not None:
                by_rank.setdefault((r.rule_rank, r.label), []).append(r.pattern)
        ordered = tuple(
            Rule(rank, label, tuple(sorted(ps))) for (rank, label), ps in sorted(by_rank.items())
        )
        out[name] = RuleSet(ordered, defaults[0][1])
    return out


def job_level(title: str, sets: dict[str, RuleSet]) -> Column:
    return sets[LEVEL].label_of(title)


def job_role(title: str, sets: dict[str, RuleSet]) -> Column:
    return sets[ROLE].label_of(title)
