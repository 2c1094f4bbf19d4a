"""Lag, rolling and trend features computed from the most recent values of a time series."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, sqrt, try_divide

from panelcast.columns import UNITS
from panelcast.functions.numeric import coalesce_zero, total
from panelcast.settings import Settings

ROLLING_FEATURES = [f"{UNITS}_{name}" for name in ("min", "max", "mean", "std")]


def lag_names(settings: Settings) -> list[str]:
    return [f"{UNITS}_shift{lag}" for lag in range(1, settings.lags + 1)]


def history_feature_names(settings: Settings) -> list[str]:
    return [*ROLLING_FEATURES, *lag_names(settings), "item_trend"]


def history_features(
    recent_units: Sequence[Column], settings: Settings
) -> dict[str, Column]:
    """Build the features for one month, where ``recent_units[k]`` holds the units ``k`` months earlier.

    A null marks a month before the start of history: rolling statistics ignore it and lags treat it
    as 0. The trend is the current units minus the *sum* of the lags, all divided by the number of lags.
    """
    lags = [coalesce_zero(units) for units in recent_units[1 : settings.lags + 1]]
    trend = (recent_units[0] - total(lags)) / settings.lags
    feature_cols = [*_rolling_statistics(recent_units[: settings.window]), *lags, trend]
    return dict(zip(history_feature_names(settings), feature_cols, strict=True))


def _rolling_statistics(window: Sequence[Column]) -> list[Column]:
    """Return the min, max, mean and sample standard deviation of the non-null values in ``window``."""
    if len(window) == 1:
        return [window[0], window[0], window[0], lit(0.0)]
    count = total(units.isNotNull().cast("int") for units in window)
    mean = try_divide(total(coalesce_zero(units) for units in window), count)
    # The pairwise form of the variance is exactly 0 for equal values.
    sum_squared_diffs = total(
        coalesce_zero((a - b) * (a - b)) for a, b in combinations(window, 2)
    )
    stddev = coalesce_zero(sqrt(try_divide(sum_squared_diffs, count * (count - 1))))
    return [least(*window), greatest(*window), mean, stddev]
