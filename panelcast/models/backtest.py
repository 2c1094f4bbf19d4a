"""Walk-forward evaluation of a linear model on a series' recent months."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, when

from panelcast.columns import BLOCK, NEXT_UNITS, UNITS
from panelcast.functions.losses import rmse, root_mae
from panelcast.functions.numeric import clamp
from panelcast.functions.series import lag_names
from panelcast.models.linear import Moments, solve_pooled
from panelcast.operators.features import with_history_features
from panelcast.operators.predictions import validation_blocks
from panelcast.settings import DEFAULTS, Settings


def walk_forward_backtest(panel: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """For each validation block, fit on all earlier blocks and compare against a naive last-value forecast.

    Moments are aggregated once per block and merged for each forecast origin, so the panel is read twice
    regardless of the number of origins.
    """
    features = [UNITS, *lag_names(settings)]
    block, label = col(BLOCK), col(NEXT_UNITS)
    origins = validation_blocks(settings)
    features_df = with_history_features(panel, settings)
    train_df = features_df.filter(
        block.between(settings.first_train_block, origins[-1] - 1)
    )
    moments_by_block = Moments.per_group(train_df, BLOCK, [*features, NEXT_UNITS])

    predictions, train_sizes = [], []
    for origin in origins:
        train_moments = [
            moments
            for train_block, moments in moments_by_block.items()
            if train_block < origin
        ]
        model = solve_pooled(train_moments, features)
        predictions.append(when(block == origin, model.prediction()))
        train_sizes.append(
            when(block == origin, sum(moments.count for moments in train_moments))
        )

    scored_df = features_df.filter(block.isin(*origins)).withColumn(
        "_raw", coalesce(*predictions)
    )
    prediction = clamp("_raw", 0.0, settings.max_units)
    return scored_df.groupBy(
        block.alias("origin"), coalesce(*train_sizes).cast("long").alias("n_train")
    ).agg(
        count("*").alias("n_test"),
        rmse(label, prediction).alias("rmse"),
        root_mae(label, prediction).alias("root_mae"),
        rmse(label, col(UNITS)).alias("naive_rmse"),
    )
