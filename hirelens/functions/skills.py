"""Skill lists.

Skills are stored as one text, names joined by commas. A list that is NULL or
exactly ``N/A`` has no skills. Otherwise the text is split on every comma, each
piece loses its leading and trailing U+0020 spaces, and empty pieces are
dropped. Names stay case-sensitive, and ``N/A`` inside a longer list is a name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens.functions.text import as_col

NO_SKILLS = "N/A"


def skill_pieces(skills: Column | str) -> Column:
    """Array of skill names, in list order, repeats kept; empty for no skills."""
    s = as_col(skills)
    pieces = F.transform(F.split(s, ",", -1), lambda p: F.trim(p))
    kept = F.filter(pieces, lambda p: p != "")
    return F.when(s.isNull() | (s == NO_SKILLS), F.array().cast("array<string>")).otherwise(kept)


def distinct_skill_pieces(skills: Column | str) -> Column:
    """The distinct names of a list (first-seen order)."""
    return F.array_distinct(skill_pieces(skills))
