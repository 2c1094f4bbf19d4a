"""Aggregate daily sales records into dense monthly panels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
)

from panelcast.columns import (
    BLOCK,
    DAILY_UNITS,
    ITEM,
    MONTH_KEY,
    PAIR,
    PRICE,
    SHOP,
    UNITS,
)
from panelcast.functions.calendar import calendar_columns
from panelcast.functions.numeric import (
    all_not_null,
    clamp,
    finite_or_null,
    finite_sum,
    coalesce_zero,
)
from panelcast.operators.joins import fits_broadcast, join_lookup, with_reliable_size
from panelcast.session import get_shuffle_partitions
from panelcast.settings import DEFAULTS, Settings


class TargetScope:
    """Filter for the shops and items that appear anywhere in the target list.

    Shops and items are checked independently, so a row can be in scope even if its pair is not a target.
    Filtering is split into a broadcast step and a shuffle step, so callers can aggregate before the shuffle.
    """

    def __init__(self, targets: DataFrame):
        self._small: dict[str, DataFrame] = {}
        self._large: dict[str, DataFrame] = {}
        pairs_fit_broadcast = fits_broadcast(targets.select(PAIR))
        for key in (ITEM, SHOP):
            values = with_reliable_size(targets.select(key).distinct())
            (
                self._small
                if pairs_fit_broadcast or fits_broadcast(values)
                else self._large
            )[key] = values

    def filter_in_place(self, df: DataFrame) -> DataFrame:
        """Semi-join ``df`` to the key sets that are small enough to broadcast."""
        for key, values in self._small.items():
            df = df.join(broadcast(values), key, "left_semi").select(*df.columns)
        return df

    def filter_by_shuffle(self, df: DataFrame) -> DataFrame:
        """Semi-join ``df`` to the key sets that are too large to broadcast."""
        for key, values in self._large.items():
            df = join_lookup(df, values, [key], "left_semi")
        return df


def filter_to_target_scope(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Keep the records whose shop is a target shop and whose item is a target item."""
    scope = TargetScope(targets)
    return scope.filter_by_shuffle(scope.filter_in_place(sales))


def is_in_history(settings: Settings) -> Column:
    return col(BLOCK).between(0, settings.last_block)


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales to one row per block, shop and item. ``item_price`` is the *sum* of the records' prices."""
    return (
        sales.filter(all_not_null(MONTH_KEY))
        .groupBy(MONTH_KEY)
        .agg(
            finite_sum(PRICE).alias(PRICE),
            avg(finite_or_null(PRICE)).alias("item_price_mean"),
            finite_sum(DAILY_UNITS).alias(UNITS),
            avg(finite_or_null(DAILY_UNITS)).alias("item_cnt_day_mean"),
            count(finite_or_null(DAILY_UNITS)).alias("transaction"),
        )
    )


def target_monthly_totals(sales: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the monthly totals for the target shops and items."""
    scope = TargetScope(targets)
    return scope.filter_by_shuffle(monthly_totals(scope.filter_in_place(sales)))


def rejection_reason(units: Column, price: Column, settings: Settings) -> Column:
    """Return the reason a month's totals fail the range filter, or null if they pass. Bounds are inclusive."""
    return (
        when(units < 0, "negative_units")
        .when(units > settings.max_units, "too_many_units")
        .when(price > settings.max_price, "price_over_cap")
    )


def is_plausible(settings: Settings) -> Column:
    """Return the range filter predicate for rows of monthly totals."""
    return rejection_reason(col(UNITS), col(PRICE), settings).isNull()


def implausible_months(months: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the months rejected by the range filter, each with its ``reason``."""
    reason = rejection_reason(col(UNITS), col(PRICE), settings)
    return months.filter(~is_plausible(settings)).select(
        *MONTH_KEY, UNITS, PRICE, reason.alias("reason")
    )


def repartition_by_item(df: DataFrame) -> DataFrame:
    """Repartition monthly rows by item, so item-level and pair-level windows share one shuffle.

    An item has at most one row per shop and block regardless of sales volume, so there are no hot keys.
    The partition count is explicit because later steps widen the rows far beyond their shuffled size.
    Spark skips the shuffle if the data is already partitioned this way.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), ITEM)


def pair_grid(targets: DataFrame) -> DataFrame:
    """Return the Cartesian product of target shops and target items, which defines the panel's series.

    Items are hashed into tiles and the shop list is replicated for each tile, so neither list is
    collected to the driver or has to fit in memory.
    """
    n_tiles = get_shuffle_partitions(targets.sparkSession)
    items = (
        targets.select(ITEM)
        .distinct()
        .withColumn("tile", pmod(F.hash(ITEM), lit(n_tiles)))
    )
    all_tiles = explode(sequence(lit(0), lit(n_tiles - 1)))
    shops = targets.select(SHOP).distinct().withColumn("tile", all_tiles)
    return items.join(shops, "tile").select(PAIR)


def fill_gaps(
    pairs: DataFrame, months: DataFrame, first_block: int, last_block: int
) -> DataFrame:
    """Return one row per pair and block, with values from ``months`` or nulls for missing months.

    Only the sparse inputs are shuffled. Each pair's months are collected into a small map and then
    exploded into dense rows, which keep the partitioning of :func:`repartition_by_item`.
    """
    values = struct(*[name for name in months.columns if name not in MONTH_KEY])
    entries = months.filter(col(BLOCK).between(first_block, last_block)).select(
        *PAIR, struct(BLOCK, values).alias("entry")
    )
    requested_pairs = pairs.select(*PAIR, lit(True).alias("wanted"))
    series_df = (
        repartition_by_item(
            requested_pairs.unionByName(entries, allowMissingColumns=True)
        )
        .groupBy(ITEM, SHOP)
        .agg(
            F.max("wanted").alias("wanted"),
            map_from_entries(collect_list("entry")).alias("sold"),
        )
        .filter("wanted")
    )
    dense_df = series_df.withColumn(
        BLOCK, explode(sequence(lit(first_block), lit(last_block)))
    )
    filled_df = dense_df.select(
        *MONTH_KEY, try_element_at("sold", col(BLOCK)).alias("values")
    )
    return filled_df.select(*MONTH_KEY, "values.*")


def valid_months_with_calendar(months: DataFrame, settings: Settings) -> DataFrame:
    """Keep the months that pass the range filter and add the calendar columns."""
    return months.filter(is_plausible(settings)).withColumns(calendar_columns(settings))


def dense_panel(
    months: DataFrame,
    targets: DataFrame,
    settings: Settings = DEFAULTS,
    first_block: int = 0,
) -> DataFrame:
    """Expand monthly totals to every combination of block, target shop and target item.

    Months that have no records or fail the range filter are zero-filled in every value column, including
    year and month. Out-of-range values are not clamped: 21 units become 0, not 20.
    """
    valid_df = valid_months_with_calendar(months, settings)
    dense_df = fill_gaps(pair_grid(targets), valid_df, first_block, settings.last_block)
    return dense_df.withColumns(
        {
            name: coalesce_zero(name)
            for name in valid_df.columns
            if name not in MONTH_KEY
        }
    )


def monthly_panel(
    sales: DataFrame, targets: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the :func:`dense_panel` from daily sales records."""
    return dense_panel(
        target_monthly_totals(sales.filter(is_in_history(settings)), targets),
        targets,
        settings,
    )


def clamped_pair_panel(
    sales: DataFrame, targets: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a panel of target pairs only, with clamped units and calendar columns even for empty months."""
    months = target_monthly_totals(sales.filter(is_in_history(settings)), targets)
    months = months.select(*MONTH_KEY, UNITS, "transaction", "item_price_mean")
    dense_df = fill_gaps(
        targets.select(PAIR).distinct(), months, 0, settings.last_block
    )
    units = coalesce_zero(UNITS)
    clamped_units = clamp(units, 0.0, settings.max_units)
    return dense_df.select(
        *MONTH_KEY,
        clamped_units.alias(UNITS),
        (clamped_units != units).alias("clamped"),
        coalesce_zero("transaction").alias("transaction"),
        "item_price_mean",
    ).withColumns(calendar_columns(settings))
