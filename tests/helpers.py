"""Row normalisation for comparing Spark results with DuckDB or hand-written rows."""

from __future__ import annotations

import datetime as dt
import math


def norm(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> list:
    """Rows as a sorted list of normalised tuples (a multiset)."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
