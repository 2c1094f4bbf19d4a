"""Learning curves from the logs of past boosting runs.

Each run's log is a single array column, so it is sorted, deduplicated and scanned without a shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    get,
    inline,
    inline_outer,
    least,
    lit,
    sort_array,
    transform,
    when,
)

from panelcast.columns import MODEL
from panelcast.functions.numeric import finite_or_null, is_finite, named_struct


def replay_early_stopping(
    logs: DataFrame, patience: Mapping[str, int], default_patience: int
) -> DataFrame:
    """Return each run's best iteration and the iteration at which early stopping would have ended it.

    Args:
        patience: Iterations to wait for a strictly lower validation error, by model name.
    """
    limit = coalesce(
        *[when(col(MODEL) == name, n) for name, n in patience.items()],
        lit(default_patience)
    )

    def update_state(state: Column, entry: Column) -> Column:
        is_improvement = state["best_rmse"].isNull() | (
            entry["test"] < state["best_rmse"]
        )
        best_iteration = when(is_improvement, entry["iteration"]).otherwise(
            state["best_iteration"]
        )
        next_state = named_struct(
            best_iteration=best_iteration,
            best_rmse=least(entry["test"], state["best_rmse"]),
            last_iteration=entry["iteration"],
            stopped=entry["iteration"].cast("long") - best_iteration >= limit,
        )
        return when(state["stopped"], state).otherwise(next_state)

    null_int = lit(None).cast("int")
    null_double = lit(None).cast("double")
    initial_state = named_struct(
        best_iteration=null_int,
        best_rmse=null_double,
        last_iteration=null_int,
        stopped=False,
    )
    valid_entries = F.filter("curve", lambda entry: is_finite(entry["test"]))
    final_state = coalesce(
        aggregate(valid_entries, initial_state, update_state), initial_state
    )
    return (
        _with_learning_curve(logs)
        .select("run_id", MODEL, inline(array(final_state)))
        .distinct()
    )


def average_curves(logs: DataFrame) -> DataFrame:
    """Return the mean train and validation errors and the best validation error per model and iteration."""
    runs = _with_learning_curve(
        logs.select("run_id", MODEL, "iterations").dropDuplicates(["run_id", MODEL])
    )
    points = runs.select(MODEL, inline_outer("curve")).filter(
        col("iteration").isNotNull()
    )
    return points.groupBy(MODEL, "iteration").agg(
        count("*").alias("n_runs"),
        avg(finite_or_null("learn")).alias("train_rmse"),
        avg(finite_or_null("test")).alias("validation_rmse"),
        F.min(finite_or_null("test")).alias("best_validation_rmse"),
    )


def _with_learning_curve(logs: DataFrame) -> DataFrame:
    """Add a ``curve`` array sorted by iteration, keeping the last entry if a resumed run logged duplicates."""

    def with_index(entry: Column, index: Column) -> Column:
        return named_struct(
            iteration=entry["iteration"],
            place=index,
            learn=entry["learn"],
            test=entry["test"],
        )

    def is_last_of_iteration(entry: Column, index: Column) -> Column:
        next_iteration = get("_sorted", index + 1)["iteration"]
        return entry["iteration"].isNotNull() & ~entry["iteration"].eqNullSafe(
            next_iteration
        )

    sorted_df = logs.withColumn(
        "_sorted", sort_array(transform("iterations", with_index))
    )
    return sorted_df.withColumn(
        "curve", F.filter("_sorted", is_last_of_iteration)
    ).drop("_sorted")
