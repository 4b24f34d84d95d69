"""Comparison helpers for tests."""

from __future__ import annotations

import math


def norm_value(v, places: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x, places) for x in v)
    return v


def as_multiset(rows, places: int = 6):
    return sorted(repr(tuple(norm_value(x, places) for x in r)) for r in rows)
