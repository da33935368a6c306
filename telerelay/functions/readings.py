"""Metric text to 32-bit float readings.

A reading is a plain decimal number (optional sign, digits with an optional
point and fraction, optional exponent) or the words ``NaN`` / ``Infinity``,
with surrounding white space ignored.  It becomes the nearest 32-bit float:
beyond float range an infinity of its sign, below the smallest magnitude a
zero of its sign.  Anything else is null.  Spark's string-to-float cast
alone is too lenient (it also takes ``1.5f``, hex floats and ``inf``), so the
text is checked against the grammar first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space is space, tab, line feed, vertical tab, form feed and carriage return.
_READING = r"^[ \t\n\x0B\f\r]*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity))[ \t\n\x0B\f\r]*$"


def float_reading(text: Column) -> Column:
    """Nearest 32-bit float of a reading text, widened exactly to double; null if it is not a number."""
    # A text that does not match gives an empty number, which casts to null.
    return F.regexp_extract(text, _READING, 1).try_cast("float").cast("double")


def relayed_text_reading(text: Column) -> Column:
    """Reading of text the relay itself rendered (six decimals, NaN or Infinity).

    Such text always fits the reading grammar, so the float cast alone gives
    the same value as :func:`float_reading` without the grammar check.
    """
    return text.try_cast("float").cast("double")


def is_nonzero(reading: Column) -> Column:
    """True for readings that are neither null nor zero (NaN and infinities count)."""
    return reading.isNotNull() & ((reading != 0) | F.isnan(reading))
