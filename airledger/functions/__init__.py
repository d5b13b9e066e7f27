"""Column expressions used by the jobs; all are built-in Spark functions."""

from airledger.functions.parse import (
    is_iso_instant,
    is_number_text,
    parse_instant,
    parse_number,
    strip_ends,
    is_blank,
)
from airledger.functions.text import (
    cursor_text,
    day_start,
    day_text,
    null_as_text,
    guideline_level,
)

__all__ = [
    "cursor_text",
    "day_start",
    "day_text",
    "guideline_level",
    "is_blank",
    "is_iso_instant",
    "is_number_text",
    "null_as_text",
    "parse_instant",
    "parse_number",
    "strip_ends",
]
