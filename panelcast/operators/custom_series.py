"""Apply user-defined pandas functions to every time series in the panel."""

from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    inline,
    sort_array,
    struct,
)

from panelcast.columns import BLOCK, ITEM, MONTH_KEY, SHOP, UNITS
from panelcast.execution import ship_package

SeriesFunction = Callable[[pd.Series], ArrayLike]


def rolling_functions(window: int) -> dict[str, SeriesFunction]:
    """Return rolling min, max, mean and sample standard deviation functions over up to ``window`` months.

    The results match ``Series.rolling``, whose setup overhead dominates on series this short.
    """

    def build_windows(series: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """Return each month's trailing window, padded with the first value, and a mask of non-padded entries."""
        indices = np.arange(len(series)) - np.arange(window)[:, None]
        return series.to_numpy().take(indices, mode="clip"), indices >= 0

    def rolling_mean(series: pd.Series) -> np.ndarray:
        values, is_valid = build_windows(series)
        return (values * is_valid).sum(axis=0) / is_valid.sum(axis=0)

    def rolling_std(series: pd.Series) -> np.ndarray:
        values, is_valid = build_windows(series)
        count = is_valid.sum(axis=0)
        offsets = (values - values[0]) * is_valid
        return np.sqrt(
            ((offsets**2).sum(axis=0) - offsets.sum(axis=0) ** 2 / count)
            / np.maximum(count - 1, 1)
        )

    return {
        "min": lambda series: build_windows(series)[0].min(axis=0),
        "max": lambda series: build_windows(series)[0].max(axis=0),
        "mean": rolling_mean,
        "std": rolling_std,
    }


def apply_to_series(
    panel: DataFrame, functions: Mapping[str, SeriesFunction], value: str = UNITS
) -> DataFrame:
    """Return the keys and ``value`` of every row, plus one ``<value>_<name>`` column per function.

    Each function receives one shop-item pair's values in block order and must return the same number
    of values. A series has only one value per block, so it is collected into a single array and each
    Arrow batch sends thousands of series to Python.
    """
    ship_package(panel.sparkSession)
    months = sort_array(
        collect_list(struct(BLOCK, col(value).cast("double").alias(value)))
    )
    series_df = panel.groupBy(ITEM, SHOP).agg(
        months[BLOCK].alias(BLOCK), months[value].alias(value)
    )
    results = {
        f"{value}_{name}": _as_udf(name, function)(value)
        for name, function in functions.items()
    }
    exploded_df = series_df.withColumns(results).select(
        ITEM, SHOP, inline(arrays_zip(BLOCK, value, *results))
    )
    return exploded_df.select(*MONTH_KEY, value, *results)


def _as_udf(name: str, function: SeriesFunction):
    @arrow_udf("array<double>")
    def apply(batch: pa.Array) -> pa.Array:
        results = []
        for values in batch.to_numpy(zero_copy_only=False):
            result = np.asarray(function(pd.Series(values, copy=True)), dtype=float)
            if result.shape != values.shape:
                raise ValueError(
                    f"series function {name!r} returned {result.size} values for {values.size} months"
                )
            results.append(result)
        return pa.array(results, pa.list_(pa.float64()), from_pandas=True)

    return apply
