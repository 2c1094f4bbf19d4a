"""Queries on delivered predictions and on the logs of past training runs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelcast.columns import BLOCK, MODEL, SHOP, SPLIT
from panelcast.models.ensemble import MEMBERS
from panelcast.operators import curves, predictions
from panelcast.plans.delivered_predictions import (
    MODEL_NAMES,
    blend_forecast,
    export_forecasts,
    fit_blend,
    log_scores,
)
from panelcast.plans.layout import OutputPaths
from panelcast.queries import shared_sql as sql
from panelcast.sources.score_log import ScoreLog
from panelcast.sources.scratch import create_scratch_dir
from panelcast.sources.tables import Tables, create_small_table


def forecast_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one forecast file per model from its delivered predictions, and read them back."""
    tables = Tables(spark, data_dir)
    files = export_forecasts(
        tables.predictions(), tables.targets(), create_scratch_dir(spark, "forecasts")
    )
    model_forecasts = [
        file.rows.select(lit(name).alias(MODEL), "*") for name, file in files.items()
    ]
    return reduce(DataFrame.unionByName, model_forecasts)


FORECAST_FILE_EXPORT_SQL = f"""
WITH {sql.CURRENT_PREDICTIONS},
wanted AS (SELECT unnest(['categorical', 'subsampled', 'small_leaves']) AS model_name, * FROM forecast_targets)
SELECT model_name, target_id,
       CASE WHEN prediction < 0 THEN 0 WHEN prediction > 20 THEN 20 ELSE prediction END AS item_cnt_month
FROM wanted LEFT JOIN (SELECT * FROM latest WHERE date_block_num = 33) USING (model_name, shop_id, item_id)
"""


def score_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score log after a run without the latest actuals, a run with them, and a retry of that run."""
    tables = Tables(spark, data_dir)
    log = ScoreLog(spark, OutputPaths(create_scratch_dir(spark, "score-log")).scores)
    delivered = tables.predictions()
    sales = tables.sales()
    blocks = predictions.validation_blocks()
    for run_id, scored_blocks in ((1, blocks[:-1]), (2, blocks), (2, blocks)):
        log_scores(delivered, sales, log, blocks=scored_blocks, run_id=run_id)
    return log.read().drop(SPLIT)


SCORE_LOG_SQL = f"""
WITH {sql.SCORED_PREDICTIONS},
runs AS (
    SELECT 1 AS run_id, * FROM scored WHERE date_block_num BETWEEN 28 AND 31
    UNION ALL SELECT 2, * FROM scored WHERE date_block_num BETWEEN 28 AND 32
)
SELECT run_id, model_name, unnest(['rmse', 'root_mae']) AS metric,
       unnest([sqrt(avg((prediction - label) ** 2)), sqrt(avg(abs(prediction - label)))]) AS value,
       count(*) AS n_rows
FROM runs GROUP BY 1, 2
"""


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction error metrics by model, month and shop, to show where each model underperforms."""
    tables = Tables(spark, data_dir)
    latest = predictions.get_latest_predictions(tables.predictions())
    labelled = predictions.with_actuals(
        latest, tables.sales(), predictions.validation_blocks()
    )
    return predictions.compute_metrics_by(labelled, [MODEL, BLOCK, SHOP])


PREDICTION_ERRORS_SQL = f"""
WITH {sql.SCORED_PREDICTIONS}
SELECT model_name, date_block_num, shop_id, count(*) AS n_rows,
       sqrt(avg((prediction - label) ** 2)) AS rmse, sqrt(avg(abs(prediction - label))) AS root_mae
FROM scored WHERE date_block_num BETWEEN 28 AND 32 GROUP BY 1, 2, 3
"""


def stack_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the three models' predictions into columns and join the actuals, as input for stacking."""
    tables = Tables(spark, data_dir)
    return predictions.with_actuals(
        predictions.pivot_predictions(tables.predictions(), MODEL_NAMES), tables.sales()
    )


STACK_INPUTS_SQL = f"""
WITH {sql.SCORED_PREDICTIONS}
SELECT date_block_num, shop_id, item_id,
       any_value(prediction) FILTER (model_name = 'categorical') AS pred_categorical,
       any_value(prediction) FILTER (model_name = 'subsampled') AS pred_subsampled,
       any_value(prediction) FILTER (model_name = 'small_leaves') AS pred_small_leaves, label
FROM scored WHERE model_name IN ('categorical', 'subsampled', 'small_leaves') GROUP BY ALL
"""


def bayesian_ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three models' stacking weights by Bayesian ridge regression, which estimates its own regularization."""
    tables = Tables(spark, data_dir)
    fit = fit_blend(tables.predictions(), tables.sales())
    param_columns = [
        *(f"w_{name}" for name in MODEL_NAMES),
        "intercept",
        "final_alpha",
        "final_lambda",
    ]
    rows = []
    if fit.n_rows:
        intercept, weights = fit.model.coefficients()
        rows.append(
            (fit.n_rows, *weights, intercept, fit.noise_precision, fit.weight_precision)
        )
    return create_small_table(
        spark, rows, {"n_rows": "bigint", **dict.fromkeys(param_columns, "double")}
    )


def stored_stack_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the delivered predictions into one forecast per target, without retraining the base models."""
    tables = Tables(spark, data_dir)
    location = OutputPaths(create_scratch_dir(spark, "blend")).forecast
    return blend_forecast(
        tables.predictions(), tables.sales(), tables.targets(), location
    )


def early_stopping_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged run's best iteration and the iteration at which early stopping should have triggered."""
    patience_by_model = {
        name: member.params.patience for name, member in MEMBERS.items()
    }
    return curves.replay_early_stopping(
        Tables(spark, data_dir).training_logs(), patience_by_model, default_patience=20
    )


_LOG_ENTRIES = """
logged AS (
    SELECT run_id, model_name, unnest(iterations, recursive := true),
           generate_subscripts(iterations, 1) AS place
    FROM training_logs
),
entries AS (
    SELECT * FROM logged WHERE iteration IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, iteration ORDER BY place DESC) = 1
)"""

EARLY_STOPPING_REPLAY_SQL = f"""
WITH {_LOG_ENTRIES},
walked AS (
    SELECT run_id, iteration,
           min({{'test': test, 'iteration': iteration}}) OVER (PARTITION BY run_id ORDER BY iteration) AS best,
           CAST(iteration AS BIGINT) - best['iteration']
               >= CASE model_name WHEN 'categorical' THEN 25 ELSE 20 END AS fires
    FROM entries WHERE isfinite(test)
),
ends AS (
    SELECT * FROM walked
    QUALIFY iteration = coalesce(min(iteration) FILTER (fires) OVER (PARTITION BY run_id),
                                 max(iteration) OVER (PARTITION BY run_id))
)
SELECT run_id, model_name, best['iteration'] AS best_iteration, best['test'] AS best_rmse,
       iteration AS last_iteration, coalesce(fires, false) AS stopped
FROM (SELECT DISTINCT run_id, model_name FROM training_logs) LEFT JOIN ends USING (run_id)
"""


def learning_curve_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the logged learning curves by model and iteration, to show where validation error plateaus."""
    return curves.average_curves(Tables(spark, data_dir).training_logs())


LEARNING_CURVE_SUMMARY_SQL = f"""
WITH {_LOG_ENTRIES}
SELECT model_name, iteration, count(*) AS n_runs, avg(learn) FILTER (isfinite(learn)) AS train_rmse,
       avg(test) FILTER (isfinite(test)) AS validation_rmse,
       min(test) FILTER (isfinite(test)) AS best_validation_rmse
FROM entries GROUP BY 1, 2
"""
