"""Label and price, rolling, lag and trend features for monthly rows."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, struct, when

from panelcast.columns import BLOCK, ITEM, MONTH_KEY, NEXT_UNITS, PRICE, SHOP, UNITS
from panelcast.functions.numeric import finite_or_null, floor_divide, coalesce_zero
from panelcast.functions.series import history_feature_names, history_features
from panelcast.operators.joins import join_lookup
from panelcast.operators.panel import (
    repartition_by_item,
    is_in_history,
    is_plausible,
    monthly_totals,
)
from panelcast.settings import DEFAULTS, Settings

PRICE_RANGE_FEATURES = [
    "min_item_price",
    "max_item_price",
    "price_increase",
    "price_decrease",
]


def feature_names(settings: Settings = DEFAULTS) -> list[str]:
    """Return the names of the columns that :func:`with_features` adds, in order. All are doubles."""
    return [
        NEXT_UNITS,
        "item_price_unit",
        *PRICE_RANGE_FEATURES,
        *history_feature_names(settings),
    ]


def series_window() -> WindowSpec:
    """Return a window per shop-item pair, ordered by block. Each partition has at most one row per block."""
    return Window.partitionBy(ITEM, SHOP).orderBy(BLOCK)


def group_window(keys: list[str]) -> WindowSpec:
    """Return an unbounded window partitioned by ``keys``. Item and pair windows reuse the series sort order."""
    order_columns = [name for name in (ITEM, SHOP, BLOCK) if name not in keys]
    return (
        Window.partitionBy(keys)
        .orderBy(order_columns)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def with_history_features(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add next month's units and the rolling, lag and trend features to a dense panel."""
    return _history_from_shifts(_with_shifts(panel, settings), settings)


def _shift_column_names(settings: Settings) -> list[str]:
    return [f"_ago{k}" for k in range(1, settings.lookback + 1)]


def _with_shifts(panel: DataFrame, settings: Settings) -> DataFrame:
    window = series_window()
    lags = {
        name: lag(UNITS, k).over(window)
        for k, name in enumerate(_shift_column_names(settings), start=1)
    }
    return panel.withColumns({NEXT_UNITS: lead(UNITS).over(window), **lags})


def _history_from_shifts(df: DataFrame, settings: Settings) -> DataFrame:
    lag_names = _shift_column_names(settings)
    return df.withColumns(
        history_features([col(name) for name in (UNITS, *lag_names)], settings)
    ).drop(*lag_names)


def with_price_range(
    df: DataFrame, price: Column, min_price: Column, max_price: Column
) -> DataFrame:
    """Add the item's minimum and maximum price and the distance of ``price`` from each."""
    price_range_df = df.withColumns(
        {"min_item_price": min_price, "max_item_price": max_price}
    )
    return price_range_df.withColumns(
        {
            "price_increase": price - col("min_item_price"),
            "price_decrease": col("max_item_price") - price,
        }
    )


def with_features(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the label and all features to the monthly panel, using at most one shuffle and one sort.

    The minimum and maximum price cover all of an item's rows, including zeros and later months; see
    :func:`with_past_price_range` for a point-in-time version without look-ahead leakage.
    """
    return derive_features(with_feature_inputs(panel, settings), settings).select(
        *panel.columns, *feature_names(settings)
    )


def with_feature_inputs(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the label and the window columns (lags and price range) that :func:`derive_features` needs."""
    item_window = group_window([ITEM])
    price_range = {
        "min_item_price": F.min(PRICE).over(item_window),
        "max_item_price": F.max(PRICE).over(item_window),
    }
    return _with_shifts(repartition_by_item(panel), settings).withColumns(price_range)


def derive_features(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the row-level features from the output of :func:`with_feature_inputs`.

    Running this step last keeps rows narrow in window operations and stored files.
    """
    price, min_price, max_price = map(col, (PRICE, "min_item_price", "max_item_price"))
    df = with_price_range(
        _history_from_shifts(df, settings), price, min_price, max_price
    )
    return df.withColumn("item_price_unit", floor_divide(price, col(UNITS)))


def with_past_price_range(panel: DataFrame, price: str = PRICE) -> DataFrame:
    """Add price range features from the item's positive prices up to and including each row's block."""
    positive_price = when(col(price) > 0, col(price))
    expanding_window = (
        Window.partitionBy(ITEM)
        .orderBy(BLOCK)
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    min_price = F.min(positive_price).over(expanding_window)
    max_price = F.max(positive_price).over(expanding_window)
    return with_price_range(
        repartition_by_item(panel), positive_price, min_price, max_price
    )


def sparse_features(sales: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the label and history features for months with sales, without building the dense panel.

    Offsets are in calendar months and missing months count as 0 units, so the values match
    :func:`with_features` for rows present in both outputs.
    """
    months = monthly_totals(sales.where(is_in_history(settings))).where(
        is_plausible(settings)
    )
    window = series_window()
    block = col(BLOCK)
    month = struct(BLOCK, UNITS)
    previous_rows = {
        f"_row{k}": lag(month, k).over(window) for k in range(1, settings.lookback + 1)
    }
    df = months.select(*MONTH_KEY, UNITS).withColumns(
        {"_next": lead(month).over(window), **previous_rows}
    )

    def units_at(offset: int, candidate_columns: list[str]) -> Column:
        target_block = block + offset
        matches = [
            when(col(name)[BLOCK] == target_block, col(name)[UNITS])
            for name in candidate_columns
        ]
        return when(
            target_block.between(0, settings.last_block),
            coalesce_zero(coalesce(*matches)),
        )

    lags = {
        f"_ago{k}": units_at(-k, list(previous_rows)[:k])
        for k in range(1, settings.lookback + 1)
    }
    df = df.withColumns({NEXT_UNITS: units_at(1, ["_next"]), **lags})
    recent_units = [col(name) for name in (UNITS, *lags)]
    return df.withColumns(history_features(recent_units, settings)).drop(
        "_next", *previous_rows, *lags
    )


def with_group_statistics(
    df: DataFrame,
    key: str,
    value: str,
    aggregates: Mapping[str, Callable[[Column], Column]],
    derived: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Add user-defined aggregates of each key's finite values to every row with that key.

    Aggregates and joins back instead of using a window, so a hot key does not end up in one partition.

    Args:
        aggregates: Maps each new column name to an aggregate function of the value, such as ``F.min``.
            These columns are null for rows with a null key.
        derived: Maps each new column name to a function of the row's value, which is passed as null if
            not finite. The function may reference the aggregates by name, and may be a pandas UDF.
    """
    finite_value = finite_or_null(value)
    stats_df = (
        df.where(col(key).isNotNull())
        .groupBy(key)
        .agg(
            *[
                aggregate(finite_value).alias(name)
                for name, aggregate in aggregates.items()
            ]
        )
    )
    joined_df = join_lookup(df, stats_df, [key])
    return joined_df.withColumns(
        {name: derive(finite_value) for name, derive in (derived or {}).items()}
    )
