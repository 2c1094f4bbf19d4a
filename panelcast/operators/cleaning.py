"""Outlier removal and imputation from whole-table statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, stddev_samp

from panelcast.functions.numeric import finite_or_null, is_finite


def filter_sigma_outliers(
    df: DataFrame, columns: Sequence[str], sigmas: float = 3.0
) -> DataFrame:
    """Keep rows whose values are finite and within ``sigmas`` sample standard deviations of the mean.

    Columns are filtered once each, in order, so each column's statistics are computed on the rows left
    by the previous filters. The result is empty if a column has fewer than two finite values.
    """
    for name in columns:
        df = df.filter(is_finite(name))
        mean, stddev, is_constant = df.agg(
            avg(name), stddev_samp(name), F.min(name) == F.max(name)
        ).first()
        if stddev is None:
            return df.filter(lit(False))
        # Skip constant columns: with zero stddev, any rounding error in the mean would drop every row.
        if not is_constant:
            df = df.filter(F.abs(col(name) - mean) <= sigmas * stddev)
    return df


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return the mean of each column's finite values as a literal, or a null literal if there are none."""
    means = df.agg(*[avg(finite_or_null(name)).alias(name) for name in columns]).first()
    return {name: lit(means[name]).cast("double") for name in columns}


def fill_nulls_with_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with the column mean, casting the columns to double. Infinite values are unchanged."""
    means = column_means(df, columns)
    return df.withColumns({name: coalesce(name, mean) for name, mean in means.items()})


def impute_means(df: DataFrame, flags: dict[str, str]) -> DataFrame:
    """Replace null, NaN and infinite values with the column mean.

    Args:
        flags: Maps each column to impute to the name of a new boolean column marking the imputed rows.
    """
    means = column_means(df, list(flags))
    flagged_df = df.withColumns(
        {flags[name]: ~is_finite(name) & means[name].isNotNull() for name in flags}
    )
    return flagged_df.withColumns(
        {name: coalesce(finite_or_null(name), means[name]) for name in flags}
    )
