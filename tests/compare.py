"""Row comparison between Spark results and SQL statements results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, repr(x) if isinstance(x, float) else x) for x in row)


def _sortable(row):
    out = []
    for x in row:
        if isinstance(x, float):
            out.append((x is None, "f", 0 if math.isnan(x) else round(x, 3)))
        else:
            out.append((x is None, type(x).__name__, repr(x)))
    return tuple(out)


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return a == b or abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return float(a) == float(b)
    return a == b


def assert_same_rows(actual, expected, ordered: bool = False, tol: float = 1e-5):
    """Compare two lists of rows as multisets (or sequences when ``ordered``)."""
    a = [tuple(_norm(x) for x in r) for r in actual]
    e = [tuple(_norm(x) for x in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    if not ordered:
        a.sort(key=_sortable)
        e.sort(key=_sortable)
    for i, (x, y) in enumerate(zip(a, e)):
        assert _close(x, y, tol), f"row {i} differs:\n  got      {x}\n  expected {y}"
