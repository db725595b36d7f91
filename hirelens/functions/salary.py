"""Salary text parsing.

The warehouse keeps salary as free text ("1,000 - 2,000 USD", "Up to 2,500 USD",
"700$", "Thoả thuận", ...). Staging derives three values from it:

* ``is_usd``: the text contains upper-case ``USD``; false for NULL.
* ``min_salary_estimate``: the digits of the text before the first ``-``.
* ``max_salary_estimate``: the digits of the text between the first and the
  second ``-``.

Only ASCII digits count and every other character is dropped, so
``1.5 - 2.5k`` gives 15 and 25 and ``Up to 2,500 USD`` gives a minimum of 2500.
Only the hyphen-minus separates: an en dash fuses both numbers into one. No
digits, NULL text, or a value above 2147483647 gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelens.functions.text import as_col

USD_MARK = "USD"
RANGE_SEPARATOR = "-"


def is_usd(salary: Column | str) -> Column:
    return F.coalesce(as_col(salary).contains(USD_MARK), F.lit(False))


def _digits_as_int(part: Column) -> Column:
    digits = F.regexp_replace(part, "[^0-9]", "")
    return F.when(digits != "", digits.try_cast("int"))


def salary_part(salary: Column | str, n: int) -> Column:
    """The n-th (from 1) ``-``-separated part of the text as an integer."""
    return _digits_as_int(F.split_part(as_col(salary), F.lit(RANGE_SEPARATOR), F.lit(n)))


def min_salary(salary: Column | str) -> Column:
    return salary_part(salary, 1)


def max_salary(salary: Column | str) -> Column:
    return salary_part(salary, 2)
