"""Parsing of text fields: numbers, ISO-8601 instants and list lines.

Spark's casts are more lenient than the formats the service promises
(``'1.5f'`` casts to a float, a bare ``'2024'`` to a timestamp), so each parse
is guarded by a regular expression and done with the ``try_`` functions, which
return null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode spaces plus the
# ASCII separators 0x1c-0x1f.
_WS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# A decimal or exponent number with optional sign, or NaN / infinity words.
_NUMBER = (
    r"^" + _WS + r"*[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|(?i:nan|inf|infinity))" + _WS + r"*$"
)

# Date, 'T' or a space, hours and minutes, optional seconds and fraction,
# then 'Z' or a +HH:MM / -HH:MM offset.
_INSTANT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})$"
)


def strip_ends(col: Column) -> Column:
    """Remove white space from both ends only (``trim`` removes spaces alone)."""
    return F.regexp_replace(col, r"^" + _WS + r"+|" + _WS + r"+$", "")


def is_blank(col: Column) -> Column:
    """True for an empty or white-space-only text."""
    return col.rlike(r"^" + _WS + r"*$")


def is_number_text(col: Column) -> Column:
    """True when the text is a floating-point number as the service writes it."""
    return F.coalesce(col.rlike(_NUMBER), F.lit(False))


def parse_number(col: Column) -> Column:
    """Text to float, through double like the service client; null if unparsable."""
    cleaned = strip_ends(col)
    return F.when(is_number_text(col), cleaned.try_cast("double").cast("float"))


def is_iso_instant(col: Column) -> Column:
    """True for an ISO-8601 date-time with 'Z' or a +HH:MM / -HH:MM offset."""
    return F.coalesce(col.rlike(_INSTANT), F.lit(False))


def parse_instant(col: Column) -> Column:
    """ISO-8601 date-time text with a zone designator to a UTC timestamp.

    Seconds are optional in ISO-8601; they are filled in before parsing so
    that ``'2024-01-01T00:30Z'`` reads like ``'2024-01-01T00:30:00Z'``.
    """
    normalized = F.concat(
        F.regexp_extract(col, _INSTANT, 1),
        F.lit("T"),
        F.regexp_extract(col, _INSTANT, 2),
        F.when(F.regexp_extract(col, _INSTANT, 3) == "", F.lit(":00")).otherwise(
            F.regexp_extract(col, _INSTANT, 3)
        ),
        F.regexp_extract(col, _INSTANT, 4),
    )
    return F.when(is_iso_instant(col), F.try_to_timestamp(normalized))
