"""Calendar and holiday features of a (year, month) period."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast import spec
from panelcast.functions.numeric import col_of


def period_index(year: Column | str = "regYear", month: Column | str = "regMonth",
                 base_year: int = spec.BASE_YEAR) -> Column:
    """mt = (year - base_year) * 12 + month; 1 is January of the base year."""
    return ((col_of(year) - base_year) * 12 + col_of(month)).cast("int")


def year_month_sum(year: Column | str = "regYear", month: Column | str = "regMonth") -> Column:
    """date_ = year + month, so 2016-02 and 2017-01 share a value (a feature, kept as is)."""
    return (col_of(year) + col_of(month)).cast("int")


def half_year(month: Column | str = "regMonth") -> Column:
    """0 for months 1-6, 1 for 7-12."""
    return (col_of(month) > 6).cast("int")


def quarter_of(month: Column | str = "regMonth") -> Column:
    """Quarter 1-4 of a month number."""
    return (F.floor((col_of(month) - 1) / 3) + 1).cast("int")


def month_distance(anchor: int, month: Column | str = "regMonth") -> Column:
    """|anchor - month|, not circular: December is 11 from January."""
    return F.abs(F.lit(anchor) - col_of(month)).cast("int")


def month_lookup(table: Mapping[int, int], month: Column | str = "regMonth") -> Column:
    """Value of ``month`` in a fixed month table, NULL for months outside it."""
    pairs = []
    for k, v in sorted(table.items()):
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col_of(month)).cast("int")


def month_weight(month: Column | str = "regMonth") -> Column:
    """weightMonth: 6 for months 1-4, else 4 (a feature, not a sample weight)."""
    return month_lookup(spec.MONTH_WEIGHTS, month)


def sale_month_weight(month: Column | str = "regMonth") -> Column:
    """sale_weightMonth for January to December."""
    return month_lookup(spec.SALE_MONTH_WEIGHTS, month)


def _holiday_position_map(dates: Iterable[tuple[int, int, int]]) -> Column:
    """year -> month + day / 30 of that year's holiday."""
    pairs = []
    for y, m, d in sorted(dates):
        pairs += [F.lit(y), F.lit(m + d / 30.0)]
    return F.create_map(*pairs)


def _holiday_month_map(dates: Iterable[tuple[int, int, int]]) -> Column:
    pairs = []
    for y, m, _ in sorted(dates):
        pairs += [F.lit(y), F.lit(m)]
    return F.create_map(*pairs)


def holiday_flag(year: Column | str = "regYear", month: Column | str = "regMonth",
                 dates: Iterable[tuple[int, int, int]] = spec.NEW_YEAR_DATES) -> Column:
    """happyNY: 1 in the month holding that year's holiday, else 0."""
    hm = F.try_element_at(_holiday_month_map(dates), col_of(year))
    return F.when(hm == col_of(month), 1).otherwise(0).cast("int")


def peak_flag(year: Column | str = "regYear", month: Column | str = "regMonth",
              months: Iterable[tuple[int, int]] = spec.PEAK_MONTHS) -> Column:
    """happyNY_high: 1 in an explicitly listed (year, month), else 0."""
    cond = F.lit(False)
    for y, m in months:
        cond = cond | ((col_of(year) == y) & (col_of(month) == m))
    return F.when(cond, 1).otherwise(0).cast("int")


def holiday_distance(year: Column | str = "regYear", month: Column | str = "regMonth",
                     dates: Iterable[tuple[int, int, int]] = spec.NEW_YEAR_DATES,
                     elapsed: bool = False) -> Column:
    """Struct(last, next): fractional months from the last and to the next holiday.

    With h(y) = month + day / 30 of year y's holiday and m the month: if
    m >= h(y), last = m - h(y) and next = 12 - m + h(y + 1); otherwise
    next = h(y) - m and last = 12 - m + h(y - 1). That last formula is the
    one the recipes were trained with; ``elapsed=True`` gives the months
    actually elapsed since the previous holiday, 12 + m - h(y - 1).
    """
    dates = tuple(dates)
    pos = _holiday_position_map(dates)
    y = col_of(year)
    m = col_of(month).cast("double")
    h = F.try_element_at(pos, y)
    h_prev = F.try_element_at(pos, y - 1)
    h_next = F.try_element_at(pos, y + 1)
    after = m >= h
    before_last = (F.lit(12.0) + m - h_prev) if elapsed else (F.lit(12.0) - m + h_prev)
    last = F.when(after, m - h).otherwise(before_last)
    nxt = F.when(after, F.lit(12.0) - m + h_next).otherwise(h - m)
    return F.struct(last.alias("last"), nxt.alias("next"))


def wall_clock_micros(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock (TIMESTAMP_NTZ) value.

    Computed from the date and time fields, so it never depends on the
    session time zone (a zone-bound difference shifts times that fall in a
    daylight-saving gap).
    """
    c = col_of(c)
    days = F.unix_date(F.to_date(c)).cast("bigint")
    return (days * F.lit(86_400_000_000) + F.hour(c).cast("bigint") * F.lit(3_600_000_000)
            + F.minute(c).cast("bigint") * F.lit(60_000_000)
            + (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("bigint"))


def month_end(year: Column | str = "regYear", month: Column | str = "regMonth") -> Column:
    """First instant of the month after (year, month), as a wall-clock timestamp."""
    y, m = col_of(year), col_of(month)
    return F.make_timestamp_ntz(y + (m == 12).cast("int"), m % 12 + 1, F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def days_after_month_end(c: Column | str = "loaded_at", year: Column | str = "regYear",
                         month: Column | str = "regMonth") -> Column:
    """Fractional days from the end of the row's month to the wall-clock time ``c``."""
    return (wall_clock_micros(c) - wall_clock_micros(month_end(year, month))) / F.lit(86_400_000_000.0)
