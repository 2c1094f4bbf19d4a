"""Common table expressions (CTEs) shared by the queries' reference SQL."""

FINITE_SALES = """
sales AS (
    SELECT *, CASE WHEN isfinite(item_price) THEN item_price END AS price,
           CASE WHEN isfinite(item_cnt_day) THEN item_cnt_day END AS units
    FROM daily_sales
)"""

IN_SCOPE = """shop_id IN (SELECT shop_id FROM forecast_targets)
      AND item_id IN (SELECT item_id FROM forecast_targets)"""

IS_IN_VALID_RANGE = "item_cnt BETWEEN 0 AND 20 AND item_price <= 400000"

SPLIT_BY_BLOCK = """CASE WHEN date_block_num = 33 THEN 'scoring'
            WHEN date_block_num >= 28 THEN 'validation' ELSE 'train' END"""

MONTHLY_SALES = f"""{FINITE_SALES},
all_months AS (
    SELECT date_block_num, shop_id, item_id,
           coalesce(sum(price), 0) AS item_price, avg(price) AS item_price_mean,
           coalesce(sum(units), 0) AS item_cnt, avg(units) AS item_cnt_day_mean,
           count(units) AS "transaction",
           CAST(2013 + floor(date_block_num / 12) AS INTEGER) AS "year",
           (date_block_num % 12 + 12) % 12 AS "month"
    FROM sales
    WHERE date_block_num IS NOT NULL AND shop_id IS NOT NULL AND item_id IS NOT NULL
    GROUP BY 1, 2, 3
)"""

TARGET_MONTHS = f"""{MONTHLY_SALES},
months AS (SELECT * FROM all_months WHERE {IN_SCOPE})"""

PANEL = f"""{MONTHLY_SALES},
grid AS (
    SELECT CAST(unnest(range(34)) AS INTEGER) AS date_block_num, shop_id, item_id
    FROM (
        SELECT item_id, unnest((SELECT list(DISTINCT shop_id) FROM forecast_targets)) AS shop_id
        FROM (SELECT DISTINCT item_id FROM forecast_targets)
    )
),
panel AS (
    SELECT date_block_num, shop_id, item_id, coalesce(item_price, 0) AS item_price,
           coalesce(item_price_mean, 0) AS item_price_mean, coalesce(item_cnt, 0) AS item_cnt,
           coalesce(item_cnt_day_mean, 0) AS item_cnt_day_mean,
           coalesce("transaction", 0) AS "transaction",
           coalesce("year", 0) AS "year", coalesce("month", 0) AS "month"
    FROM grid
    LEFT JOIN (SELECT * FROM all_months WHERE {IS_IN_VALID_RANGE}) USING (date_block_num, shop_id, item_id)
)"""

SERIES_COLUMNS = """lead(item_cnt) OVER series AS item_cnt_next_month,
           min(item_cnt) OVER recent AS item_cnt_min, max(item_cnt) OVER recent AS item_cnt_max,
           avg(item_cnt) OVER recent AS item_cnt_mean,
           coalesce(stddev_samp(item_cnt) OVER recent, 0) AS item_cnt_std,
           lag(item_cnt, 1, 0) OVER series AS item_cnt_shift1,
           lag(item_cnt, 2, 0) OVER series AS item_cnt_shift2,
           lag(item_cnt, 3, 0) OVER series AS item_cnt_shift3,
           (item_cnt - item_cnt_shift1 - item_cnt_shift2 - item_cnt_shift3) / 3 AS item_trend"""

SERIES_WINDOWS = """WINDOW series AS (PARTITION BY shop_id, item_id ORDER BY date_block_num),
           recent AS (PARTITION BY shop_id, item_id ORDER BY date_block_num ROWS 2 PRECEDING)"""

FEATURES = f"""{PANEL},
features AS (
    SELECT *, {SERIES_COLUMNS},
           CASE WHEN item_cnt <> 0 THEN floor(item_price / item_cnt) WHEN item_price = 0 THEN 0
                ELSE sign(item_price) * CAST('inf' AS DOUBLE) END AS item_price_unit,
           min(item_price) OVER (PARTITION BY item_id) AS min_item_price,
           max(item_price) OVER (PARTITION BY item_id) AS max_item_price,
           item_price - min_item_price AS price_increase, max_item_price - item_price AS price_decrease
    FROM panel
    {SERIES_WINDOWS}
)"""

MODEL_SETS = f"""{FEATURES},
labelled AS (
    SELECT *, avg(item_cnt_next_month) OVER (PARTITION BY split, shop_id) AS shop_mean,
           avg(item_cnt_next_month) OVER (PARTITION BY split, item_id) AS item_mean,
           avg(item_cnt_next_month) OVER (PARTITION BY split, shop_id, item_id) AS shop_item_mean,
           avg(item_cnt_next_month) OVER (PARTITION BY split, "year") AS year_mean,
           avg(item_cnt_next_month) OVER (PARTITION BY split, "month") AS month_mean
    FROM (SELECT {SPLIT_BY_BLOCK} AS split, * FROM features WHERE date_block_num BETWEEN 3 AND 32)
),
sets AS (
    SELECT * FROM labelled
    UNION ALL BY NAME
    SELECT 'scoring' AS split, f.* REPLACE (2015 AS "year", 9 AS "month"),
           l.shop_mean, l.item_mean, l.shop_item_mean, l.year_mean, l.month_mean
    FROM features f JOIN labelled l ON f.shop_id = l.shop_id AND f.item_id = l.item_id
    WHERE f.date_block_num = 33 AND l.date_block_num = 32
)"""

PRICE_FILTERED_SALES = """
priced AS (SELECT * EXCLUDE (sale_date) FROM daily_sales WHERE isfinite(item_price)),
typical_prices AS (
    SELECT * FROM priced
    QUALIFY abs(item_price - avg(item_price) OVER ()) <= 3 * stddev_samp(item_price) OVER ()
),
typical AS (
    SELECT * FROM typical_prices WHERE isfinite(item_cnt_day)
    QUALIFY abs(item_cnt_day - avg(item_cnt_day) OVER ()) <= 3 * stddev_samp(item_cnt_day) OVER ()
)"""

SPLIT_RECORDS = f"""{PRICE_FILTERED_SALES},
records AS MATERIALIZED (
    SELECT *, md5('2020:' || row_id) AS digest,
           CASE WHEN digest < '4ccccccd' THEN 'holdout' ELSE 'train' END AS split
    FROM typical
    WHERE date_block_num IS NOT NULL AND {IN_SCOPE}
)"""

FOLDS = f"""{SPLIT_RECORDS},
folds AS MATERIALIZED (
    SELECT *,
           CAST(CASE WHEN split = 'train'
                THEN ntile(5) OVER (PARTITION BY split ORDER BY digest, row_id) - 1 END AS INTEGER) AS fold,
           CAST(CASE WHEN split = 'train'
                THEN ntile(5) OVER (PARTITION BY split, item_cnt_day ORDER BY digest, row_id) - 1
                END AS INTEGER) AS stratified_fold
    FROM records
)"""

CURRENT_PREDICTIONS = """
latest AS (
    SELECT * FROM base_predictions WHERE isfinite(prediction)
    QUALIFY row_number() OVER (
        PARTITION BY model_name, date_block_num, shop_id, item_id ORDER BY scored_at DESC, prediction DESC
    ) = 1
)"""

SCORED_PREDICTIONS = f"""{MONTHLY_SALES}, {CURRENT_PREDICTIONS},
scored AS (
    SELECT p.*, CASE WHEN p.date_block_num < 33
                THEN CAST(trunc(coalesce(m.item_cnt, 0)) AS INTEGER) END AS label
    FROM latest p
    LEFT JOIN (SELECT * FROM all_months WHERE {IS_IN_VALID_RANGE}) m
      ON m.date_block_num = CAST(p.date_block_num AS BIGINT) + 1
     AND m.shop_id = p.shop_id AND m.item_id = p.item_id
)"""

PARSED_LINES = r"""
record_lines AS (
    SELECT line_id, file_name, regexp_replace(line_text, '\r$', '') AS line,
           regexp_full_match(line || ',', '(( *"([^"]|"")*" *|[^",]*),){6}') AS is_sound
    FROM sales_file_lines
    WHERE line_no <> 1 AND trim(line, ' ') <> ''
),
raw_fields AS (
    SELECT line_id, file_name, unnest(range(1, 7)) AS field_no,
           trim(unnest(regexp_extract_all(line || ',', '( *"([^"]|"")*" *|[^",]*),', 1)), ' ') AS raw
    FROM record_lines WHERE is_sound
),
fields AS (
    SELECT line_id, file_name, field_no,
           CASE WHEN raw LIKE '"%' THEN trim(replace(raw[2:-2], '""', '"'), ' ') ELSE raw END AS bare,
           CASE WHEN bare NOT IN ('', 'NA', 'NaN') THEN bare END AS text,
           CASE WHEN regexp_full_match(text, '[+-]?[0-9]+') THEN try_cast(text AS BIGINT) END AS whole,
           CASE WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number
    FROM raw_fields
),
typed_lines AS (
    SELECT line_id,
           bool_and(text IS NULL OR CASE field_no WHEN 1 THEN 0 WHEN 2 THEN try_cast(whole AS INTEGER)
                                    WHEN 3 THEN whole WHEN 4 THEN whole ELSE number END IS NOT NULL) AS fits,
           any_value(text) FILTER (field_no = 1) AS sale_date,
           any_value(try_cast(whole AS INTEGER)) FILTER (field_no = 2) AS date_block_num,
           any_value(whole) FILTER (field_no = 3) AS shop_id,
           any_value(whole) FILTER (field_no = 4) AS item_id,
           any_value(number) FILTER (field_no = 5) AS item_price,
           any_value(number) FILTER (field_no = 6) AS item_cnt_day
    FROM fields GROUP BY line_id
),
parsed AS (
    SELECT r.line_id, file_name,
           CASE WHEN NOT is_sound THEN 'malformed' WHEN fits THEN 'ok' ELSE 'bad_value' END AS status,
           t.* EXCLUDE (line_id, fits)
    FROM record_lines r LEFT JOIN (SELECT * FROM typed_lines WHERE fits) t ON r.line_id = t.line_id
)"""

REVISED_SALES = """
winners AS (
    SELECT * FROM sales_revisions
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY revised_at DESC, revision_id DESC) = 1
),
revised AS (
    SELECT *, CAST(NULL AS BIGINT) AS revision_id FROM daily_sales ANTI JOIN winners USING (row_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (revised_at, withdrawn) FROM winners WHERE NOT withdrawn
)"""
