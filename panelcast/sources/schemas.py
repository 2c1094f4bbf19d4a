"""Table schemas, defined as ordered mappings from column name to Spark SQL type."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

Schema = Mapping[str, str]

MONTH_KEY_FIELDS = {"date_block_num": "int", "shop_id": "bigint", "item_id": "bigint"}
SALE_FACTS = {**MONTH_KEY_FIELDS, "item_price": "double", "item_cnt_day": "double"}
SALE_FIELDS = {"sale_date": "string", **SALE_FACTS}

SALES = {"row_id": "bigint", **SALE_FIELDS}
TARGETS = {"target_id": "bigint", "shop_id": "bigint", "item_id": "bigint"}
CATALOG = {"item_id": "bigint", "item_name": "string", "item_category_id": "bigint"}
FILE_LINES = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "int",
    "line_text": "string",
}
REVISIONS = {
    "revision_id": "bigint",
    "row_id": "bigint",
    "revised_at": "timestamp",
    "withdrawn": "boolean",
    **SALE_FIELDS,
}
PREDICTIONS = {
    "model_name": "string",
    **MONTH_KEY_FIELDS,
    "prediction": "double",
    "scored_at": "timestamp",
}
TRAINING_LOGS = {
    "run_id": "bigint",
    "model_name": "string",
    "iteration_count": "int",
    "iterations": "array<struct<iteration:int,learn:double,test:double,passed_time:double>>",
}
PANEL = {
    **MONTH_KEY_FIELDS,
    "item_price": "double",
    "item_price_mean": "double",
    "item_cnt": "double",
    "item_cnt_day_mean": "double",
    "transaction": "bigint",
    "year": "int",
    "month": "int",
}
FORECASTS = {"target_id": "bigint", "item_cnt_month": "double"}


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], source: str
) -> None:
    actual_columns = list(actual_columns)
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise MissingColumnError(
            f"{source} lacks the column(s) {missing_columns}; it has {actual_columns}"
        )


def conform_to_schema(df: DataFrame, schema: Schema, source: str) -> DataFrame:
    """Select exactly the columns of ``schema``, in order, and cast them to the declared types."""
    require_columns(df.columns, schema, source)
    actual_types = dict(df.dtypes)
    return df.select(
        *[
            name if actual_types[name] == dtype else col(name).cast(dtype)
            for name, dtype in schema.items()
        ]
    )
