"""Numeric column expressions: counts, target transforms, safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so comparisons and averages treat it as absent."""
    c = col_of(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def non_negative(c: Column | str) -> Column:
    """Negative values become 0; NULL stays NULL."""
    c = col_of(c)
    return F.when(c < 0, F.lit(0).cast("double")).otherwise(c.cast("double"))


def to_count(c: Column | str) -> Column:
    """A forecast as a registration count: floor at 0, round half to even, cast to BIGINT.

    ``when`` rather than ``greatest`` keeps a missing forecast missing.
    """
    return F.bround(non_negative(c), 0).cast("bigint")


def log_target(c: Column | str) -> Column:
    """ln(y); NULL for y <= 0, so such rows drop out of log-target training."""
    c = col_of(c)
    return F.when(c > 0, F.log(c.cast("double")))


def inverse_log_target(c: Column | str) -> Column:
    return F.exp(col_of(c))


def log1p_target(c: Column | str) -> Column:
    """ln(1 + y); NULL for y <= -1."""
    c = col_of(c)
    return F.when(c > -1, F.log1p(c.cast("double")))


def inverse_log1p_target(c: Column | str) -> Column:
    return F.expm1(col_of(c))


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when either is NULL or den is 0 (no error under ANSI mode)."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))
