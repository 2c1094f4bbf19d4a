"""Streaming jobs that upsert incoming predictions and score new records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from panelcast.columns import BLOCK, DAILY_UNITS, FORECAST, PREDICTION, ROW_ID, SHOP
from panelcast.functions.losses import rmse
from panelcast.functions.numeric import clamp, is_finite
from panelcast.models.linear import LinearModel
from panelcast.operators.predictions import (
    PREDICTION_KEY,
    PREDICTION_VERSION,
    get_latest_predictions,
)
from panelcast.settings import DEFAULTS, Settings
from panelcast.sources.keyed_table import KeyedTable
from panelcast.sources.schemas import MONTH_KEY_FIELDS, PREDICTIONS
from panelcast.sources.tables import read_or_empty
from panelcast.streaming.inbox import create_checkpointed_writer

SCORED_RECORDS_SCHEMA = {
    ROW_ID: "bigint",
    **MONTH_KEY_FIELDS,
    DAILY_UNITS: "double",
    PREDICTION: "double",
}


def open_prediction_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = {
        name: PREDICTIONS.get(name, "double")
        for name in (*PREDICTION_KEY, PREDICTION, FORECAST, "scored_at")
    }
    return KeyedTable(
        spark,
        path,
        schema,
        PREDICTION_KEY,
        partition_by=BLOCK,
        version_by=PREDICTION_VERSION,
    )


def start_prediction_upsert(
    predictions_df: DataFrame,
    table: KeyedTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Start a query that upserts each model's latest predictions into ``table``.

    The query is stateless: the upsert ignores rows that are older than the stored version.
    """
    table.create_if_absent()

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(
            get_latest_predictions(batch_df).withColumn(
                FORECAST, clamp(PREDICTION, 0.0, settings.max_units)
            )
        )

    return (
        create_checkpointed_writer(predictions_df, checkpoint_dir, trigger_interval)
        .foreachBatch(upsert_batch)
        .start()
    )


def start_record_scoring(
    sales_df: DataFrame,
    model: LinearModel,
    path: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Score every record that has all features and a finite unit count, and append the results to ``path``."""
    scored_df = model.transform(sales_df.filter(is_finite(DAILY_UNITS))).filter(
        col(PREDICTION).isNotNull()
    )
    return (
        create_checkpointed_writer(
            scored_df.select(*SCORED_RECORDS_SCHEMA), checkpoint_dir, trigger_interval
        )
        .format("parquet")
        .start(path)
    )


def compute_scoring_errors(spark: SparkSession, path: str) -> DataFrame:
    """Return the record count and RMSE per block and shop for the records scored so far."""
    scored_df = read_or_empty(spark, path, SCORED_RECORDS_SCHEMA)
    rmse_col = rmse(col(DAILY_UNITS), col(PREDICTION))
    return scored_df.groupBy(BLOCK, SHOP).agg(
        count("*").alias("n_records"), rmse_col.alias("rmse")
    )
