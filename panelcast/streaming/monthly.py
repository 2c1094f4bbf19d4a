"""Incrementally compute monthly totals and scoring features from a stream of daily records.

Neither job uses a watermark, because late records must always be counted. Their state is one row of
sums per key, stored on disk. Each micro-batch emits the full sums for the keys it changed, so
writes are idempotent.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from panelcast.columns import (
    BLOCK,
    DAILY_UNITS,
    MONTH_KEY,
    PAIR,
    PRICE,
    SHOP,
    TARGET_ID,
    UNITS,
)
from panelcast.functions.numeric import all_not_null, finite_sum
from panelcast.functions.series import history_feature_names, history_features
from panelcast.operators.joins import join_lookup
from panelcast.operators.panel import TargetScope, monthly_totals, rejection_reason
from panelcast.settings import DEFAULTS, Settings
from panelcast.sources.buffered_table import BufferedTable
from panelcast.sources.schemas import PANEL, TARGETS
from panelcast.sources.scratch import cached
from panelcast.streaming.inbox import start_update_stream

SHOP_PARTITIONS = 16


def open_monthly_table(spark: SparkSession, path: str) -> BufferedTable:
    schema = {
        name: dtype for name, dtype in PANEL.items() if name not in ("year", "month")
    }
    return BufferedTable(spark, path, schema, MONTH_KEY, partition_by=BLOCK)


def start_monthly_totals(
    sales_df: DataFrame,
    targets_df: DataFrame,
    table: BufferedTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the monthly totals of the target shops and items into ``table``."""
    table.create_if_absent()
    scope = TargetScope(targets_df)

    def upsert_batch(batch_df: DataFrame) -> None:
        with cached(batch_df) as updates_df:
            table.upsert(scope.filter_by_shuffle(updates_df))

    totals_df = monthly_totals(scope.filter_in_place(sales_df))
    return start_update_stream(
        totals_df, upsert_batch, checkpoint_dir, trigger_interval
    )


def open_scoring_table(
    spark: SparkSession, path: str, settings: Settings = DEFAULTS
) -> BufferedTable:
    schema = {
        **TARGETS,
        **dict.fromkeys([UNITS, *history_feature_names(settings)], "double"),
    }
    return BufferedTable(
        spark,
        path,
        schema,
        [TARGET_ID, SHOP],
        partition_by=SHOP,
        n_partitions=SHOP_PARTITIONS,
    )


def start_scoring_features(
    sales_df: DataFrame,
    targets_df: DataFrame,
    table: BufferedTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Maintain one row per target in ``table`` with the history features as of ``settings.last_block``.

    The state holds unfiltered sums and the range filter is applied on output, so a late-arriving
    product return can make a previously rejected month valid again.
    """
    blocks = [settings.last_block - lag for lag in range(settings.lookback + 1)]

    def with_features(df: DataFrame, units: list[Column]) -> DataFrame:
        lagged_units = [
            when(lit(block >= 0), value) for block, value in zip(blocks, units)
        ]
        return df.withColumns(
            {UNITS: lagged_units[0], **history_features(lagged_units, settings)}
        )

    def valid_units_or_zero(block: int) -> Column:
        units = col(f"units_{block}")
        price = col(f"price_{block}")
        return (
            when(rejection_reason(units, price, settings).isNull(), units)
            .otherwise(0.0)
            .alias(f"units_{block}")
        )

    def upsert_batch(batch_df: DataFrame) -> None:
        with cached(
            batch_df.select(*PAIR, *map(valid_units_or_zero, blocks))
        ) as updates_df:
            updates_df.count()
            joined_df = join_lookup(targets_df, updates_df, PAIR, "inner")
            table.upsert(
                with_features(joined_df, [col(f"units_{block}") for block in blocks])
            )

    table.create_if_absent(with_features(targets_df, [lit(0.0)] * len(blocks)))
    agg_exprs = [
        finite_sum(when(col(BLOCK) == block, col(source_col))).alias(
            f"{prefix}_{block}"
        )
        for block in blocks
        for prefix, source_col in (("units", DAILY_UNITS), ("price", PRICE))
    ]
    in_scope_df = TargetScope(targets_df).filter_in_place(
        sales_df.filter(col(BLOCK).isin(blocks) & all_not_null(PAIR))
    )
    totals_df = in_scope_df.groupBy(PAIR).agg(*agg_exprs)
    return start_update_stream(
        totals_df, upsert_batch, checkpoint_dir, trigger_interval
    )
