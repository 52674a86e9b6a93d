"""Text helpers for genres and tags."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(c: Column | str, sep: str = "|") -> Column:
    """Array of the tokens between separators; empty tokens are kept (limit -1)."""
    return F.split(_col(c), re.escape(sep), -1)


def split_genres(movies: DataFrame, column: str = "genres", sep: str = "|", out: str = "genre") -> DataFrame:
    """One row per separator-delimited token, replacing ``column`` with ``out``.

    Tokens keep case and white space, repeats stay and empty tokens give ``''``.
    A NULL list yields no row (``explode`` drops it).  Runs as a narrow
    ``Generate`` with no shuffle.
    """
    return movies.withColumn(out, F.explode(split_tokens(column, sep))).drop(column)


def normalise_tag(c: Column | str) -> Column:
    """Trim white space, collapse inner runs to one space, lower-case; empty gives NULL.

    ``lower`` uses locale-independent Unicode case mapping.  ``\\s`` is given
    Unicode meaning so that any white space, not only ASCII, counts.
    """
    collapsed = F.regexp_replace(_col(c), r"(?U)\s+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.nullif(F.lower(trimmed), F.lit(""))
