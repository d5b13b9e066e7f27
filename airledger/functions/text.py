"""Formatting of times, dates and labels, and the guideline lookup."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.schemas import GUIDELINE_LEVELS


def cursor_text(ts: Column) -> Column:
    """A UTC instant as cursor text, whole seconds: ``yyyy-MM-ddTHH:mm:ssZ``.

    The session must be pinned to UTC (see ``session.use_utc``).
    """
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def day_text(day: Column) -> Column:
    """A date as ``yyyy-MM-dd``."""
    return F.date_format(day, "yyyy-MM-dd")


def day_start(day: Column) -> Column:
    """The midnight (UTC) timestamp that starts a date, for time axes."""
    return day.cast("timestamp")


def null_as_text(col: Column) -> Column:
    """The text of a value for display, with a null printed as ``null``."""
    return F.coalesce(col.cast("string"), F.lit("null"))


def guideline_level(parameter: Column, levels: Mapping[str, float] | None = None) -> Column:
    """Guideline level of a pollutant code, by exact, case-sensitive match.

    The levels form a literal map, so the lookup stays inside generated code
    with no join; an unknown or null code gives null.
    """
    levels = GUIDELINE_LEVELS if levels is None else levels
    if not levels:
        return F.lit(None).cast("double")
    pairs = []
    for code, level in levels.items():
        pairs += [F.lit(code), F.lit(float(level))]
    return F.when(parameter.isNotNull(), F.try_element_at(F.create_map(*pairs), parameter)).cast("double")
