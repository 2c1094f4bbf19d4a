"""Parse raw sales CSV lines, infer their schemas, and load them, quarantining invalid lines."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    left,
    length,
    lit,
    struct,
    when,
)

from panelcast.functions.csv_fields import unquote_field, parse_value, split_fields
from panelcast.functions.numeric import any_of
from panelcast.sources.schemas import FILE_LINES, SALE_FIELDS, Schema
from panelcast.sources.scratch import cached
from panelcast.sources.tables import read_or_empty

STATUS_OK = "ok"
RECORDS_SCHEMA: Schema = {"line_id": "bigint", "file_name": "string", **SALE_FIELDS}
QUARANTINE_SCHEMA: Schema = {**FILE_LINES, "status": "string"}


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data line into a ``status`` and, if the status is ``ok``, six typed columns.

    The status is ``malformed`` for invalid quoting or a wrong field count, and ``bad_value`` if a
    field cannot be parsed as its declared type. Headers (line 1) and blank lines are skipped.
    """
    raw_df = _with_raw_fields(lines_df.filter(_is_data_line()))
    typed_df = raw_df.withColumns(
        {
            name: parse_value(col(f"_{name}"), dtype)
            for name, dtype in SALE_FIELDS.items()
        }
    )
    has_bad_value = any_of(
        col(f"_{name}").isNotNull() & col(name).isNull() for name in SALE_FIELDS
    )
    status = (
        when(col("_fields").isNull(), "malformed")
        .when(has_bad_value, "bad_value")
        .otherwise(STATUS_OK)
    )
    value_cols = [
        when(col("status") == STATUS_OK, col(name)).alias(name) for name in SALE_FIELDS
    ]
    return typed_df.withColumn("status", status).select(*QUARANTINE_SCHEMA, *value_cols)


def infer_file_schemas(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each field per file, using only well-formed lines."""
    raw_df = _with_raw_fields(
        lines_df.withColumn("line_text", when(_is_data_line(), col("line_text")))
    )

    def profile_field(field_no: int, name: str) -> Column:
        raw_value = col(f"_{name}")
        n_values = count(raw_value)
        inferred_type = (
            when(
                (n_values > 0) & (count(parse_value(raw_value, "bigint")) == n_values),
                "bigint",
            )
            .when(count(parse_value(raw_value, "double")) == n_values, "double")
            .otherwise("string")
        )
        return struct(
            lit(field_no).alias("field_no"),
            inferred_type.alias("inferred_type"),
            n_values.alias("n_values"),
            (count("_fields") - n_values).alias("n_nulls"),
        )

    field_profiles = array(
        *[
            profile_field(field_no, name)
            for field_no, name in enumerate(SALE_FIELDS, start=1)
        ]
    )
    return (
        raw_df.groupBy("file_name")
        .agg(field_profiles.alias("fields"))
        .select("file_name", inline("fields"))
    )


@dataclass(frozen=True)
class SalesLandingZone:
    """A directory containing a typed table of valid records and a quarantine table of invalid lines."""

    spark: SparkSession
    folder: str

    def records(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.folder}/records", RECORDS_SCHEMA)

    def quarantine(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.folder}/quarantine", QUARANTINE_SCHEMA)

    def outcomes(self) -> DataFrame:
        """Return every loaded line with its status. Value columns are null for quarantined lines."""
        valid_df = self.records().withColumn("status", lit(STATUS_OK))
        combined_df = valid_df.unionByName(self.quarantine(), allowMissingColumns=True)
        return combined_df.select("line_id", "file_name", "status", *SALE_FIELDS)

    def load(self, lines_df: DataFrame) -> None:
        """Append only lines that are not already loaded, so reruns and retries create no duplicates."""
        with cached(parse_lines(lines_df)) as parsed_df:
            existing_tables = {
                "records": self.records(),
                "quarantine": self.quarantine(),
            }
            for table_name, df in _split_by_status(parsed_df).items():
                new_df = df.join(existing_tables[table_name], "line_id", "left_anti")
                new_df.write.mode("append").parquet(
                    f"{self.folder}/{table_name}/delivery=load"
                )

    def store_batch(self, lines_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch idempotently: a replayed batch overwrites its earlier output.

        Batch IDs are only unique within a checkpoint, so only one stream may write to a landing zone.
        """
        with cached(parse_lines(lines_df)) as parsed_df:
            for table_name, df in _split_by_status(parsed_df).items():
                df.write.mode("overwrite").parquet(
                    f"{self.folder}/{table_name}/delivery=batch-{batch_id}"
                )


def _is_data_line() -> Column:
    return (col("line_no") != 1) & ~col("line_text").rlike(r"\A *+\r?\z")


def _with_raw_fields(lines_df: DataFrame) -> DataFrame:
    line = col("line_text")
    lines_df = lines_df.withColumn(
        "_line", when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    )
    fields_df = lines_df.withColumn(
        "_fields", split_fields(col("_line"), len(SALE_FIELDS))
    )
    return fields_df.withColumns(
        {
            f"_{name}": unquote_field(col("_fields")[index])
            for index, name in enumerate(SALE_FIELDS)
        }
    )


def _split_by_status(parsed_df: DataFrame) -> dict[str, DataFrame]:
    is_valid = col("status") == STATUS_OK
    return {
        "records": parsed_df.filter(is_valid).select(*RECORDS_SCHEMA),
        "quarantine": parsed_df.filter(~is_valid).select(*QUARANTINE_SCHEMA),
    }
