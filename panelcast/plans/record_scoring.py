"""Training and batch scoring of the record-level linear model of daily units, as separate steps."""

from pyspark.sql import DataFrame

from panelcast.columns import DAILY_UNITS, PREDICTION, ROW_ID, SPLIT
from panelcast.functions.calendar import TRAIN
from panelcast.models.linear import LinearModel, fit_least_squares
from panelcast.operators.splits import RECORD_FEATURES
from panelcast.sources.tables import read_committed_table, write_table

RECORD_PREDICTIONS_SCHEMA = {ROW_ID: "bigint", PREDICTION: "double"}


def fit_units_model(records: DataFrame) -> LinearModel:
    """Fit a least squares regression of daily units on item, shop, price and block, using the train split."""
    return fit_least_squares(
        records.filter(records[SPLIT] == TRAIN), RECORD_FEATURES, DAILY_UNITS
    )


def score_records(sales: DataFrame, model_location: str, output: str) -> DataFrame:
    """Load a saved model, write one prediction per record, and return the written table."""
    predictions = LinearModel.load(model_location).transform(sales)
    write_table(predictions.select(*RECORD_PREDICTIONS_SCHEMA), output)
    return read_committed_table(sales.sparkSession, output, RECORD_PREDICTIONS_SCHEMA)
