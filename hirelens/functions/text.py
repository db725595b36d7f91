"""Text helpers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(as_col(c))


def strip_unicode_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (no-break spaces included)."""
    return F.regexp_replace(as_col(c), r"(?U)^\s+|\s+$", "")


@pandas_udf(T.StringType())
def _fold_text(s: pd.Series) -> pd.Series:
    # Spark has no Unicode normalization function, so NFC runs here, in Arrow
    # batches. Lower-casing and whitespace folding use Python's Unicode rules.
    return (
        s.str.normalize("NFC")
        .str.lower()
        .str.replace(r"\s+", " ", regex=True)
        .str.strip(" ")
    )


def folded_text(c: Column | str) -> Column:
    """NFC, Unicode lower case, whitespace runs collapsed to one space, trimmed."""
    return _fold_text(as_col(c))
