"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from panelcast.session import session_options
from panelcast.sources import schemas

INPUT_TABLES = {
    "daily_sales": schemas.SALES,
    "forecast_targets": schemas.TARGETS,
    "item_catalog": schemas.CATALOG,
    "sales_file_lines": schemas.FILE_LINES,
    "sales_revisions": schemas.REVISIONS,
    "base_predictions": schemas.PREDICTIONS,
    "training_logs": schemas.TRAINING_LOGS,
}
LOG_ENTRY_FIELDS = {
    "iteration": pa.int32(),
    "learn": pa.float64(),
    "test": pa.float64(),
    "passed_time": pa.float64(),
}
ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    schemas.TRAINING_LOGS["iterations"]: pa.list_(pa.struct(LOG_ENTRY_FIELDS)),
}


def make_arrow_table(rows: Sequence[Sequence], schema: schemas.Schema) -> pa.Table:
    columns = zip(*rows, strict=True) if len(rows) else [[]] * len(schema)
    typed_columns = zip(schema.items(), columns, strict=True)
    return pa.table(
        {
            name: pa.array(values, ARROW_TYPES[dtype])
            for (name, dtype), values in typed_columns
        }
    )


def make_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: schemas.Schema
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(data_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def collect_column(df: DataFrame, name: str, *order_by: str) -> list:
    return [row[name] for row in df.orderBy(*order_by or [name]).collect()]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns and rows, ignoring order and floating-point rounding."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert len(actual) == len(expected)
    exact_cols = [
        field.name
        for field in actual.schema
        if field.type != pa.float64() and not pa.types.is_list(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_cols or actual.column_names]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        for index, (got, wanted) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(
                got, wanted
            ), f"{name} should be {wanted!r} in {actual.slice(index, 1).to_pylist()}"


def disable_broadcast_joins(spark: SparkSession):
    """Temporarily disable automatic broadcast joins to simulate lookup tables too large to broadcast."""
    return session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
