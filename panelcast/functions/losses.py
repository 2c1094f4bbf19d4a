"""Error metrics. A loss maps label and prediction columns to an aggregate expression; lower is better."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt

from panelcast.columns import LABEL, PREDICTION

Loss = Callable[[Column, Column], Column]


def rmse(label: Column, prediction: Column) -> Column:
    """Compute the root mean squared error."""
    error = prediction - label
    return sqrt(avg(error * error))


def root_mae(label: Column, prediction: Column) -> Column:
    """Compute the square root of the mean *absolute* error."""
    return sqrt(avg(F.abs(prediction - label)))


METRICS: dict[str, Loss] = {"rmse": rmse, "root_mae": root_mae}


def metric_aggregates() -> list[Column]:
    """Return aggregate expressions for the row count and every metric over ``label`` and ``prediction``."""
    label = col(LABEL)
    prediction = col(PREDICTION)
    metric_cols = [
        loss(label, prediction).alias(name) for name, loss in METRICS.items()
    ]
    return [count("*").alias("n_rows"), *metric_cols]
