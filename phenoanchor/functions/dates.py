"""Lenient reading of the date and time texts found in clinical extracts.

A text counts as a date only if it *starts* with a valid ``yyyy-MM-dd`` that is
followed by nothing, a space or ``T``; anything else (``dd/MM/yyyy``, ``N/A``,
``0000-00-00``, impossible days) reads as null.  Parsing never raises, so ANSI
mode is safe.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DATETIME_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(text: Column | str) -> Column:
    """True for an empty or all-space text, null for null."""
    return F.trim(_col(text)) == ""


def leading_date(text: Column | str) -> Column:
    """The date a text starts with, or null when it has none."""
    text = _col(text)
    head = F.substring(text, 1, 10)
    shaped = head.rlike(_DATE_SHAPE) & (
        (F.length(text) == 10) | F.substring(text, 11, 1).isin(" ", "T")
    )
    return F.when(shaped, F.try_to_date(head, "yyyy-MM-dd"))


def strict_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss``.

    A date alone means midnight.  Any other text, or impossible fields, give
    null.  Times are read in the session time zone.
    """
    text = _col(text)
    date_only = (F.length(text) == 10) & text.rlike(_DATE_SHAPE)
    with_time = (F.length(text) == 19) & text.rlike(_DATETIME_SHAPE)
    spaced = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8))
    return F.when(date_only, F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))).when(
        with_time, F.try_to_timestamp(spaced, F.lit("yyyy-MM-dd HH:mm:ss"))
    )


def duck_leading_date(column: str) -> str:
    """The same rule as :func:`leading_date`, as DuckDB SQL text for the expected-result queries."""
    return (
        f"(CASE WHEN regexp_full_match(substr({column}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND (length({column}) = 10 OR substr({column}, 11, 1) IN (' ', 'T')) "
        f"THEN CAST(try_strptime(substr({column}, 1, 10), '%Y-%m-%d') AS DATE) END)"
    )
