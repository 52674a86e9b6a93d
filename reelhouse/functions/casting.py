"""Lenient typing of text fields that does not depend on the session's ANSI mode.

Every rule validates the text with a regular expression first and then uses
``try_cast``, so a bad value becomes NULL instead of failing the job, and the
same input gives the same result whether ANSI mode is on or off.  All of them
are built-in Catalyst expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space that is stripped from both ends of a field.
_WS = r"[ \t\n\r\f\x0B]*"

# An integer: optional sign and ASCII digits, optionally '.' and more digits ('12.' is none).
INTEGER_PATTERN = rf"^{_WS}([+-]?[0-9]+)(?:\.[0-9]+)?{_WS}$"
# A decimal number: optional sign, digits, optional '.' and fraction ('4.' too).
DECIMAL_PATTERN = rf"^{_WS}([+-]?[0-9]+(?:\.[0-9]*)?){_WS}$"

# Seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_text(c: Column | str) -> Column:
    """The sign and digits of an integer field, ``''`` when the text is not one."""
    return F.regexp_extract(_col(c), INTEGER_PATTERN, 1)


def decimal_text(c: Column | str) -> Column:
    """The number of a decimal field, ``''`` when the text is not one."""
    return F.regexp_extract(_col(c), DECIMAL_PATTERN, 1)


def int_from_text(digits: Column | str, type_name: str = "int") -> Column:
    """Integer from :func:`int_text` output; NULL for ``''`` or overflow."""
    return F.nullif(_col(digits), F.lit("")).try_cast(type_name)


def timestamp_from_seconds(seconds: Column | str) -> Column:
    """Instant from whole epoch seconds, NULL outside years 1 to 9999."""
    s = _col(seconds)
    return F.timestamp_seconds(F.when(s.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND), s))


def parse_int(c: Column | str) -> Column:
    """Text to a 32-bit int: trimmed integer part, NULL if malformed or overflowing.

    ``' 12 '`` and ``'12.7'`` give 12; ``'#12'``, ``'12.'``, ``'.5'``, ``''`` and
    values beyond the int range give NULL.
    """
    digits = F.regexp_extract(_col(c), INTEGER_PATTERN, 1)
    return F.nullif(digits, F.lit("")).try_cast("int")


def parse_rating(c: Column | str) -> Column:
    """Text to a double for a plain decimal number, otherwise NULL.

    No range check: ``'10'`` and ``'-1'`` stay.  ``'NaN'``, ``'4,5'`` and
    ``'5.0 stars'`` give NULL.
    """
    number = F.regexp_extract(_col(c), DECIMAL_PATTERN, 1)
    return F.nullif(number, F.lit("")).try_cast("double")


def epoch_seconds(c: Column | str) -> Column:
    """Whole epoch seconds of the text (fraction dropped), NULL outside years 1-9999."""
    digits = F.regexp_extract(_col(c), INTEGER_PATTERN, 1)
    seconds = F.nullif(digits, F.lit("")).try_cast("bigint")
    return F.when(seconds.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND), seconds)


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch-second text to an instant.

    ``timestamp_seconds`` works on the instant itself, so no session time zone
    can shift a value in a repeated daylight-saving hour.
    """
    return F.timestamp_seconds(epoch_seconds(c))


def empty_as_null(c: Column | str) -> Column:
    """Keeps text byte for byte, except that empty text becomes NULL."""
    return F.nullif(_col(c), F.lit(""))


def is_missing_text(c: Column | str) -> Column:
    """True when a raw field is NULL or empty."""
    col = _col(c)
    return col.isNull() | (col == F.lit(""))
