"""Exact distributed ranking that avoids sorting a whole table or a large group in a single task."""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, lit, sort_array

from panelcast.functions.numeric import integer_divide
from panelcast.operators.joins import with_reliable_size
from panelcast.session import get_shuffle_partitions
from panelcast.sources.scratch import materialize

POSITION = "position"
GROUP_SIZE = "group_size"

BucketFilter = Callable[[Column, Column], Column]


def bucket_bits(spark: SparkSession) -> int:
    """Return the number of leading hash bits needed for several buckets per shuffle partition."""
    return math.ceil(math.log2(8 * get_shuffle_partitions(spark)))


def with_position(
    df: DataFrame,
    bucket: Column,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    weight: str | None = None,
    bucket_filter: BucketFilter | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and the ``group_size``.

    Rows are counted per bucket, a running total of the counts gives each bucket's offset, and each bucket
    is then sorted independently. Only a group's bucket counts are ever processed in a single task.

    Args:
        bucket: Splits ``order_by`` into a bounded number of similarly sized ranges. Must preserve its order.
        order_by: Columns that order the rows of a group without ties.
        group_by: Grouping columns. They must not be null.
        weight: Column with the number of rows each row represents; the position is that of the last one.
        bucket_filter: Predicate on a bucket's first and last position. Buckets that fail it are dropped.
    """
    keys = [*group_by, "_bucket"]
    row_weight = col(weight) if weight else lit(1)
    bucketed_df = df.withColumn("_bucket", bucket)
    group_window = Window.partitionBy(*group_by)
    offsets = (
        bucketed_df.groupBy(keys)
        .agg(F.sum(row_weight).alias("_size"))
        .withColumn(
            "_before",
            F.sum("_size").over(group_window.orderBy("_bucket")) - col("_size"),
        )
        .withColumn(GROUP_SIZE, F.sum("_size").over(group_window))
    )
    if bucket_filter:
        offsets = with_reliable_size(
            offsets.filter(
                bucket_filter(col("_before") + 1, col("_before") + col("_size"))
            )
        )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = col("_before") + F.sum(row_weight).over(running_window)
    return bucketed_df.join(offsets, keys).select(
        *df.columns, position.alias(POSITION), GROUP_SIZE
    )


def rank_values(counts: DataFrame) -> DataFrame:
    """Rank the distinct ``value`` rows of each ``measure`` with :func:`with_position`, weighted by ``n``."""
    n_buckets = 4 * get_shuffle_partitions(counts.sparkSession)
    splits = counts.approxQuantile(
        "value", [index / n_buckets for index in range(1, n_buckets)], 0.25 / n_buckets
    )
    bucketizer = Bucketizer(
        splits=sorted({-math.inf, 0.0, *splits, math.inf}),
        inputCol="value",
        outputCol="range",
    )
    return with_position(
        bucketizer.transform(counts), col("range"), ["value"], ["measure"], weight="n"
    )


def exact_quantiles(
    values: DataFrame, n_bins: int, weight: str | None = None
) -> dict[int, list[float]]:
    """Return the distinct lower bounds of ``n_bins`` equal-frequency bins of ``value`` for each ``measure``.

    Unlike approximate quantiles, the result does not depend on how the input is partitioned. It is
    collected to the driver, so the number of measures should be small.

    Args:
        weight: Column with the number of rows each row represents.
    """
    row_count = F.sum(weight) if weight else count("*")
    counts = materialize(
        values.groupBy("measure", "value").agg(row_count.alias("n")), "value-counts"
    )

    def count_bins_started(n_rows: Column) -> Column:
        return integer_divide(n_rows * n_bins + col(GROUP_SIZE) - 1, col(GROUP_SIZE))

    is_bin_start = count_bins_started(col(POSITION)) > count_bins_started(
        col(POSITION) - col("n")
    )
    quantiles = (
        rank_values(counts)
        .filter(is_bin_start)
        .groupBy("measure")
        .agg(sort_array(collect_list("value")))
    )
    return dict(quantiles.collect())
