"""Fixed parameters of the monthly registration panel.

Everything here is configuration: the operators take these values as
arguments, so other panels (other years, keys or calendars) can pass
their own.
"""

from __future__ import annotations

# Period index: mt = (regYear - BASE_YEAR) * 12 + regMonth, so 2016-01 is 1.
BASE_YEAR = 2016

# History is mt 1-24 (2016-01 to 2017-12); the horizon is mt 25-28 (2018-01 to 2018-04).
HISTORY_FIRST_MT = 1
HISTORY_LAST_MT = 24
HORIZON_STEPS = 4
HORIZON_FIRST_MT = HISTORY_LAST_MT + 1
HORIZON_LAST_MT = HISTORY_LAST_MT + HORIZON_STEPS
HORIZON_MTS = tuple(range(HORIZON_FIRST_MT, HORIZON_LAST_MT + 1))

# Validation months of the backtest: 2017-09 to 2017-12.
VALID_FIRST_MT = 21
VALID_LAST_MT = 24

HISTORY_YEARS = (2016, 2017)
HORIZON_YEAR = 2018

SERIES_KEYS = ("adcode", "model")
PERIOD_KEYS = ("regYear", "regMonth")
SALES_KEY = ("adcode", "model", "regYear", "regMonth")
REPLY_KEY = ("model", "regYear", "regMonth")
FORECAST_KEY = ("recipe", "variant", "adcode", "model", "regYear", "regMonth")

# A model code is 16 lower-case hex digits once trimmed and lower-cased.
MODEL_CODE_PATTERN = "^[0-9a-f]{16}$"

RECIPES = ("a", "b")
VARIANTS = ("ad_ry_mean", "md_ry_mean", "bt_ry_mean")
SIGNALS = ("popularity", "carCommentVolum", "newsReplyVolum")


def forecast_column(recipe: str, variant: str) -> str:
    """Name of the wide column holding one recipe-variant forecast."""
    return f"forecastVolum_{recipe}_{variant}"


FORECAST_COLUMNS = tuple(forecast_column(r, v) for r in RECIPES for v in VARIANTS)

# Lunar New Year dates (year, month, day), used by the holiday features.
NEW_YEAR_DATES = (
    (2015, 2, 18),
    (2016, 2, 8),
    (2017, 1, 28),
    (2018, 2, 16),
    (2019, 2, 5),
)

# Months of the pre-holiday sales peak (year, month). 2017-12 is two months
# before its holiday, so the list is explicit rather than derived.
PEAK_MONTHS = ((2016, 1), (2016, 12), (2017, 12), (2018, 1))

# weightMonth feature: 6 for January to April, 4 for the other months.
MONTH_WEIGHTS = {1: 6, 2: 6, 3: 6, 4: 6, 5: 4, 6: 4, 7: 4, 8: 4, 9: 4, 10: 4, 11: 4, 12: 4}

# sale_weightMonth feature for January to December.
SALE_MONTH_WEIGHTS = {1: 5, 2: 1, 3: 2, 4: 2, 5: 2, 6: 2, 7: 2, 8: 3, 9: 3, 10: 4, 11: 4, 12: 6}

# Anchors of the month-distance features month_to_12, month_to_2 and month_to_1.
MONTH_ANCHORS = (12, 2, 1)

# Recipe B scales the rounded forecasts of steps 1 and 2 before feedback.
RECIPE_B_STEP_SCALE = {1: 0.98, 2: 1.02}

# Season-ratio surge flag thresholds.
SURGE_HIGH = 1.5
SURGE_LOW = 0.67

# Outlier fences at k times the interquartile range.
OUTLIER_K = 1.5

# Year-over-year extrapolation uplift for future covariates.
YOY_UPLIFT = 1.03
