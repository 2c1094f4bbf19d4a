"""Deduplicate delivered predictions, evaluate them and join them to targets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, try_add, when

from panelcast.columns import (
    BLOCK,
    FORECAST,
    LABEL,
    MODEL,
    MONTH_KEY,
    PAIR,
    PREDICTION,
    SPLIT,
    UNITS,
)
from panelcast.functions.losses import METRICS, metric_aggregates
from panelcast.functions.numeric import clamp, is_finite, coalesce_zero
from panelcast.operators.joins import join_lookup
from panelcast.operators.panel import is_plausible, monthly_totals
from panelcast.settings import DEFAULTS, Settings

PREDICTION_KEY = [MODEL, *MONTH_KEY]
PREDICTION_VERSION = ["scored_at", PREDICTION]


def prediction_column(model_name: str) -> str:
    return f"pred_{model_name}"


def validation_blocks(settings: Settings = DEFAULTS) -> range:
    return range(settings.first_validation_block, settings.last_block)


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest finite prediction per model, block and pair, breaking ties by the largest value."""
    latest = F.max(struct(*PREDICTION_VERSION))
    valid_df = predictions.filter(is_finite(PREDICTION))
    return valid_df.groupBy(PREDICTION_KEY).agg(
        *[latest[name].alias(name) for name in PREDICTION_VERSION]
    )


def pivot_predictions(predictions: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Pivot the latest predictions to one column per model, using a single shuffle."""

    def latest_prediction(model_name: str) -> Column:
        latest = F.max(when(col(MODEL) == model_name, struct(*PREDICTION_VERSION)))
        return latest[PREDICTION].alias(prediction_column(model_name))

    valid_df = predictions.filter(col(MODEL).isin(*model_names) & is_finite(PREDICTION))
    return valid_df.groupBy(MONTH_KEY).agg(*map(latest_prediction, model_names))


def with_actuals(
    df: DataFrame,
    sales: DataFrame,
    blocks: range | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add a ``label`` column with the units that the row's pair sold in the next block, cast to integer.

    As in the panel, an empty or implausible month counts as 0. The label is null if the next block is
    past the end of the history.

    Args:
        blocks: Keep only the rows in these blocks, and read only the sales needed to label them.
    """
    block = col(BLOCK)
    sales = sales.filter(block <= settings.last_block)
    if blocks is not None:
        df = df.filter(block.between(blocks.start, blocks.stop - 1))
        sales = sales.filter(block.between(blocks.start + 1, blocks.stop))
    actuals = (
        monthly_totals(sales).filter(is_plausible(settings)).select(*MONTH_KEY, UNITS)
    )
    shifted_df = df.withColumn("_from", block).withColumn(BLOCK, try_add(block, lit(1)))
    joined_df = shifted_df.join(actuals, MONTH_KEY, "left").withColumn(
        BLOCK, col("_from")
    )
    label = when(block < settings.last_block, coalesce_zero(UNITS).cast("int"))
    return joined_df.select(*df.columns, label.alias(LABEL))


def compute_metrics_by(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the row count and all error metrics of ``prediction`` against ``label`` per group."""
    return scored_df.groupBy(*keys).agg(*metric_aggregates())


def compute_model_scores(scored_df: DataFrame) -> DataFrame:
    """Compute error metrics per model and split, unpivoted to one row per metric for the score log."""
    return compute_metrics_by(scored_df, [MODEL, SPLIT]).unpivot(
        [MODEL, SPLIT, "n_rows"], list(METRICS), "metric", "value"
    )


def forecast_for_targets(
    targets: DataFrame, pairs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Left-join targets to per-pair predictions, with ``prediction`` clamped and renamed to ``item_cnt_month``.

    Targets are matched by join key, never by row position. Targets without a prediction get null.
    """
    clamped_df = pairs.withColumn(
        FORECAST, clamp(PREDICTION, 0.0, settings.max_units)
    ).drop(PREDICTION)
    return join_lookup(targets, clamped_df, PAIR)
