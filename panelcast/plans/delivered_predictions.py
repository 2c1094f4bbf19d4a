"""Jobs that export, evaluate and blend predictions delivered by externally trained models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from panelcast.columns import BLOCK, FORECAST, PAIR, PREDICTION, SPLIT
from panelcast.execution import run_concurrently
from panelcast.functions.calendar import VALIDATION
from panelcast.models.ensemble import MEMBERS, fit_stack
from panelcast.models.linear import RidgeFit
from panelcast.operators.predictions import (
    get_latest_predictions,
    forecast_for_targets,
    prediction_column,
    compute_model_scores,
    pivot_predictions,
    validation_blocks,
    with_actuals,
)
from panelcast.settings import DEFAULTS, Settings
from panelcast.sources.forecast_file import ForecastFile, write_forecast
from panelcast.sources.score_log import ScoreLog
from panelcast.sources.scratch import materialize

MODEL_NAMES = tuple(MEMBERS)


def export_forecasts(
    predictions: DataFrame,
    targets: DataFrame,
    output_dir: str,
    settings: Settings = DEFAULTS,
    model_names: Sequence[str] = MODEL_NAMES,
) -> dict[str, ForecastFile]:
    """Write each model's forecast to ``<output_dir>/<model name>.csv``."""
    latest_df = materialize(
        _get_scoring_rows(predictions, model_names, settings), "predictions"
    )

    def export_forecast(name: str) -> ForecastFile:
        pairs = latest_df.select(*PAIR, col(prediction_column(name)).alias(PREDICTION))
        return write_forecast(
            forecast_for_targets(targets, pairs, settings),
            targets,
            f"{output_dir}/{name}.csv",
        )

    return dict(
        zip(
            model_names,
            run_concurrently(targets.sparkSession, export_forecast, model_names),
        )
    )


def log_scores(
    predictions: DataFrame,
    sales: DataFrame,
    score_log: ScoreLog,
    settings: Settings = DEFAULTS,
    blocks: range | None = None,
    run_id: int | None = None,
) -> None:
    """Log each model's error metrics against actual sales in ``blocks``, by default the validation blocks."""
    blocks = validation_blocks(settings) if blocks is None else blocks
    scored_df = with_actuals(
        get_latest_predictions(predictions), sales, blocks, settings
    )
    score_log.append(
        compute_model_scores(scored_df.withColumn(SPLIT, lit(VALIDATION))), run_id
    )


def fit_blend(
    predictions: DataFrame,
    sales: DataFrame,
    settings: Settings = DEFAULTS,
    model_names: Sequence[str] = MODEL_NAMES,
) -> RidgeFit:
    """Fit the stacking model on the validation rows that have a prediction from every model."""
    pivoted_df = pivot_predictions(predictions, model_names)
    return fit_stack(
        with_actuals(pivoted_df, sales, validation_blocks(settings), settings),
        model_names,
    )


def blend_forecast(
    predictions: DataFrame,
    sales: DataFrame,
    targets: DataFrame,
    output_path: str,
    settings: Settings = DEFAULTS,
    model_names: Sequence[str] = MODEL_NAMES,
) -> DataFrame:
    """Write and return the blended forecast; it is null where any model lacks a prediction."""
    meta_model = fit_blend(predictions, sales, settings, model_names).model
    blended_df = meta_model.transform(
        _get_scoring_rows(predictions, model_names, settings)
    ).select(*PAIR, PREDICTION)
    forecast = forecast_for_targets(targets, blended_df, settings).select(
        *targets.columns, FORECAST
    )
    write_forecast(forecast, targets, output_path)
    return forecast


def _get_scoring_rows(
    predictions: DataFrame, model_names: Sequence[str], settings: Settings
) -> DataFrame:
    return pivot_predictions(
        predictions.filter(col(BLOCK) == settings.last_block), model_names
    )
