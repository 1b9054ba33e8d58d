"""Text forms of numbers used by the text sinks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def shortest_decimal(value: Column) -> Column:
    """Print a double as the shortest decimal that reads back to it.

    The digits come from Spark's own double-to-text cast; scientific forms such
    as ``1.0E-4`` are rewritten positionally (``0.0001``) and at least one digit
    follows the point (``6.0``).  ``NaN`` and ``Infinity`` stay as they are.
    """
    text = value.cast("string")
    mantissa = F.substring_index(text, "E", 1)
    exponent = F.substring_index(text, "E", -1).cast("int")
    sign = F.when(mantissa.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(mantissa, "[-.]", "")
    below_one = F.concat(
        sign,
        F.lit("0."),
        F.repeat(F.lit("0"), -exponent - 1),
        F.regexp_replace(digits, "0+$", ""),
    )
    fraction = F.regexp_replace(F.substring(digits, exponent + 2, F.lit(1_000)), "0+$", "")
    above_one = F.concat(
        sign,
        F.rpad(digits, exponent + 1, F.lit("0")),
        F.lit("."),
        F.coalesce(F.nullif(fraction, F.lit("")), F.lit("0")),
    )
    return F.when(~text.contains("E"), text).when(exponent < 0, below_one).otherwise(above_one)
