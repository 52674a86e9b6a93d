"""Days on which a movie's mean rating changed for good.

Ratings are summed per movie and day first.  A movie's days are bounded by the
calendar, not by its popularity, so they fit one task, where the history is
split at its strongest change and each side searched again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SHIFT = "movieId int, shift_date date, strength double, num_before bigint, mean_before double, num_after bigint, mean_after double"
_COLUMNS = [field.split()[0] for field in _SHIFT.split(", ")]
#: Strengths closer than this count as equal.
_SAME = 1e-9


def strongest_split(days: dict[str, np.ndarray], least_rows: int) -> tuple[int, float] | None:
    """The first day after the best split of ``days`` and its strength; None if no split is possible.

    The strength is the number of ratings times the share of their squared
    deviations that vanishes when each side has a mean of its own.  Sums of
    deviations from the common mean keep it exact for long histories.
    """
    n, total = days["n"], days["total"]
    if len(n) < 2 or days["low"].min() == days["high"].max():
        return None
    rows = n.sum()
    off = total - n * (total.sum() / rows)
    deviations = (days["within"] + off**2 / n).sum()
    before = np.cumsum(n)[:-1]
    after = rows - before
    strength = rows * np.cumsum(off)[:-1] ** 2 * rows / (before * after) / deviations
    strength[(before < least_rows) | (after < least_rows)] = -1
    best = strength.max()
    return None if best < 0 else (int(np.argmax(strength > best - _SAME)) + 1, float(best))


def rating_shift_dates(ratings: DataFrame, min_strength: float = 12.0, least_rows: int = 5) -> DataFrame:
    """One row per lasting change of a movie's mean rating, with the rows and means of both sides.

    A history is split where the two sides' means explain most of the ratings'
    spread (ties: the earliest day), if that reaches ``min_strength`` and both
    sides have ``least_rows`` ratings; then each side is searched alike.  Rows
    without a movie, rating or time are left out.
    """

    def shifts(history: pa.Table) -> pa.Table:
        # Plain arrays: most movies have few days, so what counts is the cost of a call.
        history = history.sort_by("day")
        days = {name: history.column(name).to_numpy().astype(float) for name in ("n", "total", "within", "low", "high")}
        found, open_parts = [], [(0, len(history))]
        while open_parts:
            first, end = open_parts.pop()
            if days["n"][first:end].sum() < 2 * least_rows:
                continue
            split = strongest_split({name: values[first:end] for name, values in days.items()}, least_rows)
            if split is None or split[1] <= min_strength - _SAME:
                continue
            at = first + split[0]
            sides = []
            for side in (slice(first, at), slice(at, end)):
                rows = days["n"][side].sum()
                sides += [int(rows), float(days["total"][side].sum() / rows)]
            found.append((at, split[1], *sides))
            open_parts += [(first, at), (at, end)]
        at, *numbers = zip(*found, strict=True) if found else [()] * 6
        places = pa.array(at, pa.int64())
        kinds = (pa.float64(), pa.int64(), pa.float64(), pa.int64(), pa.float64())
        columns = [history.column("movieId").take(places), history.column("day").take(places)]
        return pa.table([*columns, *map(pa.array, numbers, kinds)], names=_COLUMNS)

    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))
    daily = (
        ratings.dropna(subset=["movieId", "rating", "timestamp"])
        .groupBy("movieId", day.alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("rating").alias("total"),
            (F.var_pop("rating") * F.count(F.lit(1))).alias("within"),
            F.min("rating").alias("low"),
            F.max("rating").alias("high"),
        )
    )
    return daily.groupBy("movieId").applyInArrow(shifts, _SHIFT)
