"""Queries that backfill a streaming job from a full table, stopping and restarting it midway."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.plans.record_scoring import fit_units_model
from panelcast.queries import shared_sql as sql
from panelcast.queries.records import cleaned_records
from panelcast.sources.sales_lines import SalesLandingZone
from panelcast.sources.scratch import create_scratch_dir
from panelcast.sources.tables import Tables
from panelcast.streaming import ingest, monthly, scoring
from panelcast.streaming.inbox import backfill


def _create_stream_dirs(spark: SparkSession) -> list[str]:
    """Return inbox, output and checkpoint paths under a new scratch directory."""
    base_dir = create_scratch_dir(spark, "stream")
    return [f"{base_dir}/{name}" for name in ("inbox", "output", "checkpoint")]


def stream_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all lines as a stream and return valid and invalid line counts and total units per file."""
    inbox, output, checkpoint = _create_stream_dirs(spark)
    landing = SalesLandingZone(spark, output)
    backfill(
        Tables(spark, data_dir).file_lines(),
        inbox,
        lambda lines: ingest.start_ingest(lines, landing, checkpoint),
    )
    return ingest.get_totals_per_file(landing)


TOTALS_PER_FILE_SQL = f"""
WITH {sql.PARSED_LINES}
SELECT file_name, count(*) FILTER (status = 'ok') AS good_lines,
       count(*) FILTER (status <> 'ok') AS bad_lines, coalesce(sum(item_cnt_day), 0) AS units
FROM parsed GROUP BY 1
"""


def stream_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales of the target shops and items, aggregated incrementally from a stream of records."""
    inbox, output, checkpoint = _create_stream_dirs(spark)
    tables = Tables(spark, data_dir)
    table = monthly.open_monthly_table(spark, output)
    targets = tables.targets()
    backfill(
        tables.sales(),
        inbox,
        lambda sales: monthly.start_monthly_totals(sales, targets, table, checkpoint),
    )
    return table.read()


TARGET_MONTHS_SQL = (
    f'WITH {sql.TARGET_MONTHS} SELECT * EXCLUDE ("year", "month") FROM months'
)


def stream_scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's latest lag, rolling and trend features, updated incrementally from a stream of records."""
    inbox, output, checkpoint = _create_stream_dirs(spark)
    tables = Tables(spark, data_dir)
    table = monthly.open_scoring_table(spark, output)
    targets = tables.targets()
    backfill(
        tables.sales(),
        inbox,
        lambda sales: monthly.start_scoring_features(sales, targets, table, checkpoint),
    )
    return table.read()


SCORING_FEATURES_SQL = f"""
WITH {sql.FEATURES}
SELECT target_id, shop_id, item_id, item_cnt, item_cnt_min, item_cnt_max, item_cnt_mean, item_cnt_std,
       item_cnt_shift1, item_cnt_shift2, item_cnt_shift3, item_trend
FROM forecast_targets JOIN features USING (shop_id, item_id) WHERE date_block_num = 33
"""


def stream_prediction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest predictions after upserting a stream of new, duplicate and late-arriving rows."""
    inbox, output, checkpoint = _create_stream_dirs(spark)
    table = scoring.open_prediction_table(spark, output)
    delivered = Tables(spark, data_dir).predictions()
    backfill(
        delivered,
        inbox,
        lambda predictions: scoring.start_prediction_upsert(
            predictions, table, checkpoint
        ),
    )
    return table.read()


CURRENT_PREDICTIONS_SQL = f"""
WITH {sql.CURRENT_PREDICTIONS}
SELECT *, least(greatest(prediction, 0), 20) AS item_cnt_month FROM latest
"""


def stream_record_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all records as a stream and return the linear model's error by month and shop."""
    inbox, output, checkpoint = _create_stream_dirs(spark)
    model = fit_units_model(cleaned_records(spark, data_dir))
    history = Tables(spark, data_dir).sales()
    backfill(
        history,
        inbox,
        lambda sales: scoring.start_record_scoring(sales, model, output, checkpoint),
    )
    return scoring.compute_scoring_errors(spark, output)
