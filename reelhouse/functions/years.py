"""Release-year rules for catalogue titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four digits in parentheses closing the title; only spaces, tabs and line
# breaks may follow.  ``\z`` is the true end of input (``$`` would also match
# before other line terminators such as U+2028).
PARENTHESISED_YEAR_PATTERN = r"\(([0-9]{4})\)[ \t\r\n]*\z"
FIRST_DIGITS_PATTERN = r"([0-9]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_in_parentheses(title: Column | str) -> Column:
    """The documented rule: ``'Platform 9 (2004)'`` gives 2004; a range gives NULL."""
    year = F.regexp_extract(_col(title), PARENTHESISED_YEAR_PATTERN, 1)
    return F.nullif(year, F.lit("")).try_cast("int")


def year_first_digits(title: Column | str) -> Column:
    """The first run of ASCII digits anywhere in the title, NULL if none or overflowing.

    ``'Platform 9 (2004)'`` gives 9 and ``'2084: Afterglow (1971)'`` gives 2084.
    """
    digits = F.regexp_extract(_col(title), FIRST_DIGITS_PATTERN, 1)
    return F.nullif(digits, F.lit("")).try_cast("int")


def release_year(title: Column | str, rule: str = "parentheses") -> Column:
    """Release year by rule ``"parentheses"`` (default) or ``"first_digits"``."""
    if rule == "parentheses":
        return year_in_parentheses(title)
    if rule == "first_digits":
        return year_first_digits(title)
    raise ValueError(f"unknown year rule: {rule!r}")
