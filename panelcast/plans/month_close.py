"""Month-end close: incrementally update the stored feature table without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from panelcast.columns import BLOCK, ITEM, MONTH_KEY, NEXT_UNITS, PAIR, PRICE, UNITS
from panelcast.operators.features import with_features, with_price_range
from panelcast.operators.joins import join_lookup
from panelcast.operators.model_sets import feature_schema
from panelcast.operators.panel import dense_panel, target_monthly_totals
from panelcast.settings import DEFAULTS, Settings
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.schemas import PANEL
from panelcast.sources.scratch import materialize


def feature_table(
    spark: SparkSession, location: str, settings: Settings = DEFAULTS
) -> KeyedTable:
    return KeyedTable(
        spark, location, feature_schema(settings), MONTH_KEY, partition_by=BLOCK
    )


def close_month(
    table: KeyedTable,
    sales: DataFrame,
    targets: DataFrame,
    settings: Settings = DEFAULTS,
) -> None:
    """Add ``settings.last_block`` to a feature table that ends with the previous block.

    Only the new block's sales are read. Besides inserting its rows, this fills in the previous block's
    labels and updates the price features on all rows of any item with a new minimum or maximum price.
    Does nothing if the month is already stored.
    """
    block = col(BLOCK)
    new_block = settings.last_block
    stored = table.read()
    last_stored = stored.agg(F.max(BLOCK)).first()[0]
    if last_stored is not None and last_stored >= new_block:
        return
    if last_stored is not None and last_stored < new_block - 1:
        raise ValueError(
            f"cannot add block {new_block} to a feature table that ends with block {last_stored}"
        )

    monthly_totals = target_monthly_totals(sales.filter(block == new_block), targets)
    new_panel = materialize(
        dense_panel(monthly_totals, targets, settings, first_block=new_block),
        "new-month",
    )
    lookback_panel = stored.filter(block >= new_block - settings.lookback).select(
        *PANEL
    )
    new_rows = with_features(lookback_panel.unionByName(new_panel), settings).filter(
        block == new_block
    )
    previous_month = stored.filter(block == new_block - 1)
    labels = new_panel.select(*PAIR, col(UNITS).alias(NEXT_UNITS))
    labelled = previous_month.drop(NEXT_UNITS).join(labels, PAIR, "left")

    extremes = materialize(_price_extremes(previous_month, new_panel), "price-extremes")
    recent_rows = join_lookup(new_rows.unionByName(labelled), extremes, [ITEM], "inner")
    stale_rows = join_lookup(
        stored.filter(block < new_block - 1),
        extremes.filter("widened"),
        [ITEM],
        "inner",
    )
    table.upsert(
        with_price_range(
            recent_rows.unionByName(stale_rows),
            col(PRICE),
            col("lowest"),
            col("highest"),
        )
    )


def _price_extremes(previous_month: DataFrame, new_panel: DataFrame) -> DataFrame:
    """Return each item's updated min and max price, and whether the new month ``widened`` that range."""
    prices = previous_month.select(
        ITEM, "min_item_price", "max_item_price"
    ).unionByName(new_panel.select(ITEM, PRICE), allowMissingColumns=True)
    previous_min = F.min("min_item_price")
    previous_max = F.max("max_item_price")
    return prices.groupBy(ITEM).agg(
        least(previous_min, F.min(PRICE)).alias("lowest"),
        greatest(previous_max, F.max(PRICE)).alias("highest"),
        ((F.min(PRICE) < previous_min) | (F.max(PRICE) > previous_max)).alias(
            "widened"
        ),
    )
