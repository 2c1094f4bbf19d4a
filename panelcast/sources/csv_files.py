"""Read and write RFC 4180 CSV files with UTF-8 encoding and a header row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    regexp_replace,
    trim,
    when,
)

from panelcast.sources.files import require_safe_to_overwrite
from panelcast.sources.schemas import Schema, require_columns

# Columns that have a different name in CSV headers.
COLUMN_TO_HEADER = {"sale_date": "date", "target_id": "ID"}
HEADER_TO_COLUMN = {header: column for column, header in COLUMN_TO_HEADER.items()}

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Setting lineSep explicitly stops Spark from normalizing carriage returns inside quoted fields.
MULTILINE_OPTIONS = {"multiLine": True, "lineSep": "\n"}
# Null markers that common tools write for missing numeric values.
MISSING_VALUES = ["", "NA", "N/A", "NaN", "nan", "NULL", "null"]


def write_csv(df: DataFrame, location: str) -> None:
    """Overwrite ``location`` with a directory of CSV files, one per task, each with a header row.

    If there are string columns, all fields are quoted so that readers preserve embedded line breaks.
    """
    require_safe_to_overwrite(df.sparkSession, location)
    has_string_columns = any(dtype == "string" for _, dtype in df.dtypes)
    writer = df.withColumnsRenamed(COLUMN_TO_HEADER).write.mode("overwrite")
    writer.options(**CSV_OPTIONS, lineSep="\n", quoteAll=has_string_columns).csv(
        location
    )


def read_csv(
    spark: SparkSession,
    location: str,
    schema: Schema | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file with a header row, or a directory of such files.

    Args:
        schema: Columns to read, matched by name. A missing column or a value that cannot be cast to its
            type is an error. Without a schema the types are inferred, at the cost of an extra pass.
        multiline: Preserve string values exactly, including embedded line breaks. Each file is then read
            by a single task, so leave this disabled for large numeric files.
    """
    reader = spark.read.options(
        **CSV_OPTIONS,
        **(MULTILINE_OPTIONS if multiline else {}),
        enforceSchema=False,
        mode="FAILFAST",
    )
    df = reader.csv(location, inferSchema=schema is None).withColumnsRenamed(
        HEADER_TO_COLUMN
    )
    if schema is None:
        return df
    require_columns(df.columns, schema, location)
    return df.select(
        *[
            name if dtype == "string" else _parse_column(name, dtype, location)
            for name, dtype in schema.items()
        ]
    )


def _parse_column(name: str, dtype: str, location: str) -> Column:
    trimmed = trim(name)
    # Tools without nullable integers write 12 as 12.0 in columns that contain nulls.
    without_zero_fraction = regexp_replace(trimmed, r"\.0*$", "")
    cast_error = raise_error(
        concat(lit(f"{name} in {location} must be {dtype}, but holds "), trimmed)
    )
    value = coalesce(
        trimmed.try_cast(dtype), without_zero_fraction.try_cast(dtype), cast_error
    )
    return when(~trimmed.isin(MISSING_VALUES), value).alias(name)
