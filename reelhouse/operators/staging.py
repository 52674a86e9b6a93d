"""Typing of raw rows into staged rows, and quarantine of rows that cannot be typed.

Each cast is a single ``select`` of built-in expressions: one row out per row
in, nothing dropped or deduplicated, no shuffle.  The quarantine variants tag
each row with the first failing column and split on that tag, so the staged
and quarantined outputs come from one pass over the raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


from reelhouse.functions.casting import (
    decimal_text,
    empty_as_null,
    epoch_to_timestamp,
    int_from_text,
    int_text,
    is_missing_text,
    parse_int,
    parse_rating,
    timestamp_from_seconds,
)
from reelhouse.functions.years import release_year


def cast_movies(raw: DataFrame, year_rule: str = "parentheses", keep: Sequence[str] = ()) -> DataFrame:
    """Raw movie text to ``movieId INT, title, genres, yearOfRelease INT``.

    ``year_rule="first_digits"`` reproduces the coded rule (first digits of the
    title) instead of the documented trailing ``(yyyy)``.  Columns named in
    ``keep`` pass through after the typed ones.
    """
    title = empty_as_null("title")
    return raw.select(
        parse_int("movieId").alias("movieId"),
        title.alias("title"),
        empty_as_null("genres").alias("genres"),
        release_year(title, year_rule).alias("yearOfRelease"),
        *keep,
    )


def cast_ratings(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw rating text to ``userId INT, movieId INT, rating DOUBLE, timestamp``.

    The pattern matching runs in its own projection, so each field's regular
    expression is evaluated once per row even where the typed value is used
    twice (the timestamp's range check).
    """
    matched = raw.select(
        int_text("userId").alias("_u"),
        int_text("movieId").alias("_m"),
        decimal_text("rating").alias("_r"),
        int_from_text(int_text("timestamp"), "bigint").alias("_s"),
        *keep,
    )
    return matched.select(
        int_from_text("_u").alias("userId"),
        int_from_text("_m").alias("movieId"),
        F.nullif(F.col("_r"), F.lit("")).try_cast("double").alias("rating"),
        timestamp_from_seconds("_s").alias("timestamp"),
        *keep,
    )


def cast_tags(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw tag text to ``userId INT, movieId INT, tag, timestamp``; the tag is kept as given."""
    matched = raw.select(
        int_text("userId").alias("_u"),
        int_text("movieId").alias("_m"),
        F.col("tag"),
        int_from_text(int_text("timestamp"), "bigint").alias("_s"),
        *keep,
    )
    return matched.select(
        int_from_text("_u").alias("userId"),
        int_from_text("_m").alias("movieId"),
        empty_as_null("tag").alias("tag"),
        timestamp_from_seconds("_s").alias("timestamp"),
        *keep,
    )


_CASTS = {
    "movies": (cast_movies, ["movieId"]),
    "ratings": (cast_ratings, ["userId", "movieId", "rating", "timestamp"]),
    "tags": (cast_tags, ["userId", "movieId", "timestamp"]),
}

_TYPED = {
    "movieId": lambda c: parse_int(c),
    "userId": lambda c: parse_int(c),
    "rating": lambda c: parse_rating(c),
    "timestamp": lambda c: epoch_to_timestamp(c),
}


def failure_reason(required: Sequence[str]) -> Column:
    """First required raw column that types to NULL, as ``'<col> missing'`` or ``'<col> invalid'``.

    NULL when every required column types.  Evaluated on the raw text columns.
    """
    reason = F.lit(None).cast("string")
    for name in reversed(list(required)):
        raw = F.col(name)
        why = F.when(is_missing_text(raw), F.lit(f"{name} missing")).otherwise(F.lit(f"{name} invalid"))
        reason = F.when(_TYPED[name](raw).isNull(), why).otherwise(reason)
    return reason


def with_failure_reason(raw: DataFrame, dataset: str) -> DataFrame:
    """The raw rows with a ``reason`` column (NULL for rows that pass typing)."""
    _, required = _CASTS[dataset]
    return raw.withColumn("reason", failure_reason(required))


def split_quarantine(raw: DataFrame, dataset: str) -> tuple[DataFrame, DataFrame]:
    """(typed passing rows, raw failing rows with ``reason``) for ``movies``, ``ratings`` or ``tags``.

    Passing plus failing rows equal the input rows.  Both outputs derive from
    the same tagged frame, so a caller that writes both may persist it once.
    """
    cast, _ = _CASTS[dataset]
    tagged = with_failure_reason(raw, dataset)
    passing = cast(tagged.where(F.col("reason").isNull()).drop("reason"))
    failing = tagged.where(F.col("reason").isNotNull())
    return passing, failing
