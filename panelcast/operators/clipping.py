"""Iterative sigma clipping of each item's prices, run until convergence.

Records are first aggregated into counts per distinct price. Each pass keeps a contiguous price range,
so an item's state is just that range, its record count ``n``, and the ``sum`` and ``squares`` of the
offsets from a ``centre``. The centre is one of the kept prices, which avoids catastrophic cancellation.

Items with few distinct prices run all passes on an array in a single row. High-cardinality items are
clipped with iterative joins, so no task has to hold all of an item's prices in memory.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from panelcast.columns import ITEM, PRICE
from panelcast.functions.numeric import is_finite, named_struct
from panelcast.operators.joins import join_lookup
from panelcast.sources.scratch import materialize

MAX_PRICES_PER_ROW = 20_000


def sigma_clip_price_ranges(
    sales: DataFrame, sigmas: float = 3.0, max_prices_per_row: int = MAX_PRICES_PER_ROW
) -> DataFrame:
    """Return each item's kept and removed counts, number of passes that removed records, and kept price range."""
    if sigmas < 1:
        raise ValueError("below one deviation, a pass could remove every price")
    valid_sales = sales.filter(col(ITEM).isNotNull() & is_finite(PRICE))
    counts = materialize(
        valid_sales.groupBy(ITEM, PRICE).agg(count("*").alias("weight")), "price-counts"
    )
    large_items = (
        counts.groupBy(ITEM)
        .count()
        .filter(col("count") > max_prices_per_row)
        .select(ITEM)
    )
    if large_items.isEmpty():
        clipped_df = _clip_with_arrays(counts, sigmas)
    else:
        small_df, large_df = (
            join_lookup(counts, large_items, [ITEM], how)
            for how in ("left_anti", "left_semi")
        )
        clipped_df = _clip_with_arrays(small_df, sigmas).unionByName(
            _clip_with_joins(large_df, sigmas)
        )
    return clipped_df.select(
        ITEM,
        col("n").alias("n_kept"),
        (col("n_records") - col("n")).alias("n_removed"),
        col("removals").alias("rounds"),
        "price_min",
        "price_max",
        (col("centre") + col("sum") / col("n")).alias("price_mean"),
    )


def _is_within_sigma_limit(price: Column, stats: Column, sigmas: float) -> Column:
    """Check the sigma limit in cross-multiplied form, so rounding cannot drop a price exactly on the limit."""
    n, total = stats["n"].cast("double"), stats["sum"]
    distance = n * (price - stats["centre"]) - total
    is_outlier = distance * distance * (n - 1) > sigmas**2 * n * (
        n * stats["squares"] - total * total
    )
    return price.between(stats["price_min"], stats["price_max"]) & ~is_outlier


def _clip_with_arrays(counts: DataFrame, sigmas: float) -> DataFrame:
    zero_count = lit(0).cast("long")

    def update_stats(acc: Column, entry: Column) -> Column:
        price, weight = entry[PRICE], entry["weight"]
        centre = when(acc["n"] == 0, price).otherwise(acc["centre"])
        return named_struct(
            centre=centre,
            n=acc["n"] + weight,
            sum=acc["sum"] + weight * (price - centre),
            squares=acc["squares"] + weight * (price - centre) * (price - centre),
            price_min=least(acc["price_min"], price),
            price_max=greatest(acc["price_max"], price),
        )

    def compute_stats(prices: Column | str) -> Column:
        initial = named_struct(
            centre=0.0,
            n=zero_count,
            sum=0.0,
            squares=0.0,
            price_min=math.inf,
            price_max=-math.inf,
        )
        return aggregate(prices, initial, update_stats)

    def clip_once(state: Column, _: Column) -> Column:
        stats = state["kept"]
        inliers = F.filter(
            "prices", lambda entry: _is_within_sigma_limit(entry[PRICE], stats, sigmas)
        )
        next_state = named_struct(
            kept=compute_stats(inliers),
            n_before=stats["n"],
            removals=state["removals"] + 1,
        )
        return when(stats["n"] == state["n_before"], state).otherwise(next_state)

    items = counts.groupBy(ITEM).agg(
        collect_list(struct(PRICE, "weight")).alias("prices"),
        F.sum("weight").alias("n_records"),
    )
    # Every pass but the last removes a distinct price, so one iteration per price guarantees convergence.
    initial_state = named_struct(
        kept=compute_stats("prices"), n_before=zero_count, removals=-1
    )
    converged_df = items.select(
        ITEM, "n_records", inline(array(aggregate("prices", initial_state, clip_once)))
    )
    return converged_df.select(ITEM, "n_records", "removals", "kept.*")


def _clip_with_joins(counts: DataFrame, sigmas: float) -> DataFrame:
    """Clip by repeatedly joining unconverged item states to their price counts and aggregating the inliers."""
    counts = materialize(counts, "varied-prices")
    price, weight = col(PRICE), col("weight")

    def compute_stats(inliers: DataFrame) -> DataFrame:
        centres = inliers.groupBy(ITEM).agg(
            F.max(struct(weight, price))[PRICE].alias("centre")
        )
        distance = price - col("centre")
        return (
            join_lookup(inliers.drop("centre"), centres, [ITEM], "inner")
            .groupBy(ITEM, "centre", "n_before", "removals")
            .agg(
                F.sum(weight).alias("n"),
                F.sum(weight * distance).alias("sum"),
                F.sum(weight * distance * distance).alias("squares"),
                F.min(price).alias("price_min"),
                F.max(price).alias("price_max"),
            )
        )

    unclipped_df = counts.withColumns(
        {"n_before": lit(0).cast("long"), "removals": lit(-1)}
    )
    items = initial_stats = materialize(compute_stats(unclipped_df), "clipping")
    is_converged = col("n") == col("n_before")
    while not items.filter(~is_converged).isEmpty():
        states = items.filter(~is_converged).withColumns(
            {"n_before": col("n"), "removals": col("removals") + 1}
        )
        is_inlier = _is_within_sigma_limit(price, struct(*states.columns), sigmas)
        inliers = join_lookup(counts, states, [ITEM], "inner").filter(is_inlier)
        items = materialize(
            items.filter(is_converged).unionByName(compute_stats(inliers)), "clipping"
        )
    return items.drop("n_before").join(
        initial_stats.select(ITEM, col("n").alias("n_records")), ITEM
    )
