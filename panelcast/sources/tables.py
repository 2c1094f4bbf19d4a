"""Readers for the input tables."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.columns import ROW_ID
from panelcast.sources import schemas
from panelcast.sources.csv_files import read_csv, write_csv
from panelcast.sources.files import (
    exists,
    list_matching_names,
    require_safe_to_overwrite,
)
from panelcast.sources.scratch import materialize


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a CSV file or a directory of CSV files."""
    return _has_csv_extension(path) or bool(
        list_matching_names(spark, f"{path}/*.csv*")
    )


def _has_csv_extension(path: str) -> bool:
    return path.rstrip("/").lower().endswith((".csv", ".csv.gz"))


def read_table(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    """Read Parquet, or CSV with a header, using ``schema``. Raise an error if a column is missing."""
    if is_csv(spark, path):
        return read_csv(spark, path, schema)
    return schemas.conform_to_schema(spark.read.parquet(path), schema, path)


def write_table(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df``, as CSV with a header if the path ends in ``.csv``, otherwise as Parquet."""
    if _has_csv_extension(path):
        write_csv(df, path)
    else:
        require_safe_to_overwrite(df.sparkSession, path)
        writer = df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(path)


def read_committed_table(
    spark: SparkSession, path: str, schema: schemas.Schema
) -> DataFrame:
    """Read a table written by :func:`write_table`. Raise an error if the write was never committed."""
    if not is_csv(spark, path) and not exists(spark, f"{path}/_SUCCESS"):
        raise FileNotFoundError(f"no completely written table at {path}")
    return read_table(spark, path, schema)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: schemas.Schema
) -> DataFrame:
    """Create a DataFrame with known size statistics from a few local rows, such as coefficients or scores."""
    spark_schema = StructType.fromDDL(schemas.to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_empty_table(spark: SparkSession, schema: schemas.Schema) -> DataFrame:
    """Create a DataFrame that the planner knows is empty, so joins with it are optimized away."""
    null_cols = [lit(None).cast(dtype).alias(name) for name, dtype in schema.items()]
    return spark.range(0).select(*null_cols).where(lit(False))


def read_or_empty(spark: SparkSession, path: str, schema: schemas.Schema) -> DataFrame:
    """Read a Parquet table that this library appends to, or return an empty DataFrame if it does not exist yet."""
    if not exists(spark, path):
        return create_empty_table(spark, schema)
    return spark.read.schema(schemas.to_ddl(schema)).parquet(path).select(*schema)


def read_sales_with_row_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read sales records with their ``row_id``, generating IDs for a CSV export that has none.

    Generated IDs are materialized before use, so a task retry cannot change them.
    """
    if is_csv(spark, path) and ROW_ID not in spark.read.csv(path, header=True).columns:
        sales_df = read_csv(spark, path, schemas.SALE_FACTS)
        return materialize(
            sales_df.select(monotonically_increasing_id().alias(ROW_ID), "*"), "sales"
        )
    return read_table(spark, path, {ROW_ID: "bigint", **schemas.SALE_FACTS})


@dataclass(frozen=True)
class Tables:
    """A directory that contains each input table as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @property
    def sales_location(self) -> str:
        return self.location("daily_sales")

    @property
    def targets_location(self) -> str:
        return self.location("forecast_targets")

    def sales(self) -> DataFrame:
        return read_table(self.spark, self.sales_location, schemas.SALES)

    def targets(self) -> DataFrame:
        return read_table(self.spark, self.targets_location, schemas.TARGETS)

    def catalog(self) -> DataFrame:
        return read_table(self.spark, self.location("item_catalog"), schemas.CATALOG)

    def file_lines(self) -> DataFrame:
        return read_table(
            self.spark, self.location("sales_file_lines"), schemas.FILE_LINES
        )

    def revisions(self) -> DataFrame:
        return read_table(
            self.spark, self.location("sales_revisions"), schemas.REVISIONS
        )

    def predictions(self) -> DataFrame:
        return read_table(
            self.spark, self.location("base_predictions"), schemas.PREDICTIONS
        )

    def training_logs(self) -> DataFrame:
        return read_table(
            self.spark, self.location("training_logs"), schemas.TRAINING_LOGS
        )
