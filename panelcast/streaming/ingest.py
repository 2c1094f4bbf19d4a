"""Streaming ingestion of raw sales lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from panelcast.columns import DAILY_UNITS
from panelcast.functions.numeric import finite_sum
from panelcast.sources.sales_lines import STATUS_OK, SalesLandingZone
from panelcast.streaming.inbox import create_checkpointed_writer


def start_ingest(
    lines_df: DataFrame,
    landing_zone: SalesLandingZone,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Parse each micro-batch once and write its valid records and invalid lines to the landing zone."""
    return (
        create_checkpointed_writer(lines_df, checkpoint_dir, trigger_interval)
        .foreachBatch(landing_zone.store_batch)
        .start()
    )


def get_totals_per_file(landing_zone: SalesLandingZone) -> DataFrame:
    """Return the valid and invalid line counts for each file, and the total units of its valid lines."""
    is_valid = col("status") == STATUS_OK
    return (
        landing_zone.outcomes()
        .groupBy("file_name")
        .agg(
            count_if(is_valid).alias("good_lines"),
            count_if(~is_valid).alias("bad_lines"),
            finite_sum(DAILY_UNITS).alias("units"),
        )
    )
