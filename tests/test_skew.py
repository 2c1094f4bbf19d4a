"""Test that skew handling distributes hot keys across partitions without changing results."""

import time

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    floor,
    row_number,
    spark_partition_id,
    when,
)

from panelcast.execution import run_concurrently
from panelcast.operators.joins import join_lookup
from panelcast.operators.ranking import exact_quantiles, with_position
from panelcast.sources.scratch import materialize_partitioned, open_parts
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    session_options,
    disable_broadcast_joins,
)

N_ROWS = 30_000
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame in which half of the rows share one key and a quarter have a null key."""
    key = when(col("id") % 2 == 0, 7).when(col("id") % 4 == 1, col("id"))
    return spark.range(N_ROWS).select("id", key.alias("key"))


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(N_ROWS // 2).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )


def max_partition_fraction(df) -> float:
    partition_sizes = (
        df.withColumn("task", spark_partition_id()).toPandas()["task"].value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_distributes_hot_keys(
    spark, rows, lookup, how
):
    with disable_broadcast_joins(spark), session_options(spark, NO_COALESCE_CONF):
        joined_df = join_lookup(rows, lookup, ["key"], how)
        assert_same_rows(joined_df, rows.join(lookup, "key", how))
        assert max_partition_fraction(joined_df) < 0.3


def test_small_lookup_derived_from_large_table_is_broadcast(spark, rows):
    small_lookup_df = (
        spark.range(3_000_000).select((col("id") % 10).alias("key")).distinct()
    )
    plan = get_executed_plan(join_lookup(rows, small_lookup_df, ["key"], "left_semi"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(
    ("n_rows", "value"),
    [
        (20_000, "array_repeat(1.0D, 100)"),
        (500, "repeat('x', 30000)"),
        (20_000, "struct(repeat('x', 600))"),
    ],
)
def test_highly_compressed_lookup_uses_sort_merge_join(
    spark, rows, tmp_path, n_rows, value
):
    spark.range(n_rows).selectExpr("id AS key", f"{value} AS value").write.parquet(
        str(tmp_path / "lookup")
    )
    assert sum(file.stat().st_size for file in (tmp_path / "lookup").iterdir()) < 2**20
    assert "SortMergeJoin" in get_executed_plan(
        join_lookup(rows, spark.read.parquet(str(tmp_path / "lookup")), ["key"])
    )


def test_lookup_with_many_narrow_rows_uses_sort_merge_join(spark, tmp_path):
    grid_df = spark.range(1_000_000).selectExpr(
        "id DIV 1000 AS shop", "id % 1000 AS item"
    )
    grid_df.write.parquet(str(tmp_path / "grid"))
    assert sum(file.stat().st_size for file in (tmp_path / "grid").iterdir()) < 2**20
    assert "SortMergeJoin" in get_executed_plan(
        join_lookup(
            grid_df, spark.read.parquet(str(tmp_path / "grid")), ["shop", "item"]
        )
    )


def test_positions_match_window_row_number(rows):
    df = rows.fillna(-1)
    ranked_df = with_position(df, floor(col("id") / 500), ["id"], ["key"])
    window = Window.partitionBy("key")
    expected = {
        "position": row_number().over(window.orderBy("id")),
        "group_size": count("*").over(window),
    }
    assert_same_rows(ranked_df, df.withColumns(expected))


def test_quantiles_are_exact(rows):
    df = rows.fillna(-1).select(
        (col("id") % 3).alias("measure"), col("key").cast("double").alias("value")
    )
    sorted_by_measure = (
        df.toPandas().sort_values("value").groupby("measure")["value"].agg(list)
    )
    expected = {
        measure: sorted({values[i * len(values) // 32] for i in range(32)})
        for measure, values in sorted_by_measure.items()
    }
    assert exact_quantiles(df, 32) == expected


def test_skewed_table_partition_is_read_by_multiple_tasks(spark):
    partition_col = when(col("id") < 100, "few").otherwise("most")
    skewed_df = spark.range(800_000, numPartitions=1).withColumn("part", partition_col)
    with session_options(spark, {"spark.sql.files.minPartitionNum": "8"}):
        assert (
            max_partition_fraction(
                materialize_partitioned(skewed_df, "parts", "part").select("id")
            )
            < 0.4
        )


def test_finished_write_does_not_reset_conf_of_concurrent_write(spark):
    def get_conf_before_exit(start_delay: float) -> str:
        time.sleep(start_delay)
        with open_parts(spark):
            time.sleep(0.4)
            return spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")

    assert run_concurrently(spark, get_conf_before_exit, [0, 0.2]) == ["5", "5"]
