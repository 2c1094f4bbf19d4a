"""Data profiling and audit queries."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.columns import BLOCK, ROW_ID
from panelcast.operators import audits, profiles
from panelcast.operators.panel import target_monthly_totals
from panelcast.queries import shared_sql as sql
from panelcast.sources.tables import Tables


def _load_target_months(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return target_monthly_totals(tables.sales(), tables.targets())


def month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and total monthly units by month of the year, to show seasonality."""
    return profiles.units_by_month(_load_target_months(spark, data_dir))


MONTH_PROFILE_SQL = f"""
WITH {sql.TARGET_MONTHS}
SELECT "month", count(*) AS n_rows, sum(item_cnt) AS item_cnt_sum, avg(item_cnt) AS item_cnt_mean
FROM months GROUP BY 1
"""


def shop_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and total monthly units of the target items by shop."""
    return profiles.units_by_shop(_load_target_months(spark, data_dir))


SHOP_PROFILE_SQL = f"""
WITH {sql.TARGET_MONTHS}
SELECT shop_id, count(*) AS n_rows, sum(item_cnt) AS item_cnt_sum, avg(item_cnt) AS item_cnt_mean
FROM months GROUP BY 1
"""


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts of monthly units and prices."""
    return profiles.exact_boxes(_load_target_months(spark, data_dir))


BOX_SUMMARY_SQL = f"""
WITH {sql.TARGET_MONTHS},
measures AS (
    SELECT 'item_cnt' AS measure, item_cnt AS x FROM months
    UNION ALL SELECT 'item_price', item_price FROM months
),
quartiles AS (
    SELECT measure, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3
    FROM measures GROUP BY 1
),
placed AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM measures JOIN quartiles USING (measure)
)
SELECT measure, count(*) AS n_rows, q1, median, q3, min(x) FILTER (inside) AS whisker_low,
       max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM placed GROUP BY ALL
"""


def box_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the box plot statistics from approximate quartiles, for when exact ranking is too expensive."""
    return profiles.approximate_boxes(_load_target_months(spark, data_dir))


def sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, distinct key and complete record counts, plus the mean and stddev of prices and units."""
    return audits.audit_sales(Tables(spark, data_dir).sales())


SALES_AUDIT_SQL = f"""
WITH {sql.FINITE_SALES}
SELECT count(*) AS n_rows, count(DISTINCT date_block_num) AS n_blocks,
       count(DISTINCT shop_id) AS n_shops, count(DISTINCT item_id) AS n_items,
       count(DISTINCT (shop_id, item_id)) FILTER (shop_id IS NOT NULL AND item_id IS NOT NULL) AS n_pairs,
       count(*) FILTER (date_block_num IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL
                        AND price IS NOT NULL AND units IS NOT NULL) AS n_complete,
       avg(price) AS price_mean, stddev_samp(price) AS price_std,
       avg(units) AS units_mean, stddev_samp(units) AS units_std
FROM sales
"""


def distinct_keys_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct shops, items and series, to size a panel before building it."""
    return audits.estimate_keys(Tables(spark, data_dir).sales())


def sales_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five records, ordered by month and row ID."""
    return audits.head_and_tail(Tables(spark, data_dir).sales(), [BLOCK, ROW_ID])


SALES_PREVIEW_SQL = """
WITH ends AS (
    (SELECT 'head' AS side, * FROM daily_sales ORDER BY date_block_num NULLS LAST, row_id LIMIT 5)
    UNION ALL
    (SELECT 'tail', * FROM daily_sales ORDER BY date_block_num DESC NULLS FIRST, row_id DESC LIMIT 5)
)
SELECT *, CAST(row_number() OVER (PARTITION BY side ORDER BY date_block_num NULLS LAST, row_id) AS INTEGER)
       AS position
FROM ends
"""


def target_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each target's sales history coverage, flagging new items, new shops and missing catalog entries."""
    tables = Tables(spark, data_dir)
    return audits.coverage_of_targets(
        tables.sales(), tables.targets(), tables.catalog()
    )


TARGET_COVERAGE_SQL = """
WITH history AS (
    SELECT * FROM daily_sales
    WHERE date_block_num BETWEEN 0 AND 33 AND shop_id IS NOT NULL AND item_id IS NOT NULL
)
SELECT target_id, shop_id, item_id, CAST(count(DISTINCT date_block_num) AS INTEGER) AS active_months,
       min(date_block_num) AS first_block, max(date_block_num) AS last_block,
       item_id IN (SELECT item_id FROM history) AS item_seen,
       shop_id IN (SELECT shop_id FROM history) AS shop_seen,
       item_id IN (SELECT item_id FROM item_catalog) AS in_catalog
FROM forecast_targets LEFT JOIN history USING (shop_id, item_id)
GROUP BY 1, 2, 3
"""


def target_latest_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each target to its shop-item pair's latest sale, imputing missing price and units with column means."""
    tables = Tables(spark, data_dir)
    return audits.with_latest_sale(tables.targets(), tables.sales())


TARGET_LATEST_SALE_SQL = f"""
WITH {sql.FINITE_SALES},
latest AS (
    SELECT * FROM sales WHERE date_block_num BETWEEN 0 AND 33
    QUALIFY row_number() OVER (PARTITION BY shop_id, item_id ORDER BY date_block_num DESC, row_id DESC) = 1
)
SELECT target_id, shop_id, item_id, row_id AS last_row_id, date_block_num AS last_block,
       coalesce(price, avg(price) OVER ()) AS last_price, coalesce(units, avg(units) OVER ()) AS last_units
FROM forecast_targets LEFT JOIN latest USING (shop_id, item_id)
"""


def panel_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile sales with the panel, counting the records and units that were kept or dropped by each filter."""
    tables = Tables(spark, data_dir)
    return audits.reconcile_with_panel(tables.sales(), tables.targets())


PANEL_RECONCILIATION_SQL = f"""
WITH {sql.FINITE_SALES},
fates AS (
    SELECT units, CASE
        WHEN date_block_num IS NULL OR shop_id IS NULL OR item_id IS NULL THEN 'null_key'
        WHEN shop_id NOT IN (SELECT shop_id FROM forecast_targets) THEN 'other_shop'
        WHEN item_id NOT IN (SELECT item_id FROM forecast_targets) THEN 'other_item'
        WHEN date_block_num NOT BETWEEN 0 AND 33 THEN 'other_block'
        WHEN sum(units) OVER same_month NOT BETWEEN 0 AND 20 OR sum(price) OVER same_month > 400000
            THEN 'month_rejected'
        ELSE 'kept' END AS fate
    FROM sales WINDOW same_month AS (PARTITION BY date_block_num, shop_id, item_id)
)
SELECT fate, count(*) AS n_records, coalesce(sum(units), 0) AS units FROM fates GROUP BY 1
"""
