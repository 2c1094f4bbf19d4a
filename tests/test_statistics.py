"""Test splits, outlier filters and approximate statistics against brute-force results and error bounds."""

from collections import defaultdict
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from panelcast.columns import MONTH_KEY
from panelcast.operators.cleaning import impute_means, filter_sigma_outliers
from panelcast.operators.clipping import sigma_clip_price_ranges
from panelcast.queries import profiles, shared_sql
from tests.support import make_arrow_table, assert_same_rows, make_df, run_sql

PRICE_RANGES_SCHEMA = {
    "item_id": "bigint",
    "n_kept": "bigint",
    "n_removed": "bigint",
    "rounds": "int",
    "price_min": "double",
    "price_max": "double",
    "price_mean": "double",
}


def values(spark, numbers):
    return make_df(spark, [(number,) for number in numbers], {"x": "double"})


@pytest.mark.parametrize(
    "numbers, n_kept",
    [([], 0), ([1.0, None], 0), ([0.1] * 30, 30), ([0.0] * 30 + [9.0], 30)],
)
def test_filter_sigma_outliers_edge_cases(spark, numbers, n_kept):
    assert filter_sigma_outliers(values(spark, numbers), ["x"]).count() == n_kept


def test_impute_means_skips_column_without_finite_values(spark):
    imputed_df = impute_means(
        values(spark, [None, np.nan, np.inf]), {"x": "was_filled"}
    )
    assert [tuple(row) for row in imputed_df.collect()] == [(None, False)] * 3


def test_approx_box_summary_is_within_rank_error(spark, medium_data):
    monthly_table = run_sql(
        f"WITH {shared_sql.TARGET_MONTHS} SELECT * FROM months", medium_data
    )
    summaries = profiles.box_summary_approx(spark, medium_data).collect()
    assert len(summaries) == 2
    for summary in summaries:
        exact_values = monthly_table[summary.measure].to_numpy()
        for quantile, estimate in zip(
            (0.25, 0.5, 0.75), (summary.q1, summary.median, summary.q3)
        ):
            assert (
                np.quantile(exact_values, quantile - 0.001)
                <= estimate
                <= np.quantile(exact_values, quantile + 0.001)
            )
        iqr_margin = 1.5 * (summary.q3 - summary.q1)
        inliers = exact_values[
            (exact_values >= summary.q1 - iqr_margin)
            & (exact_values <= summary.q3 + iqr_margin)
        ]
        assert (summary.whisker_low, summary.whisker_high) == (
            inliers.min(),
            inliers.max(),
        )
        assert (summary.n_rows, summary.n_outliers) == (
            len(exact_values),
            len(exact_values) - len(inliers),
        )


def test_approx_distinct_key_counts_are_within_five_percent(spark, medium_data):
    sales = pd.read_parquet(
        f"{medium_data}/daily_sales.parquet", columns=MONTH_KEY
    ).dropna()
    estimates = profiles.distinct_keys_approx(spark, medium_data).collect()
    assert {row.date_block_num for row in estimates} == set(sales.date_block_num)
    for row in estimates:
        month_sales = sales[sales.date_block_num == row.date_block_num]
        sales_to_date = sales[sales.date_block_num <= row.date_block_num]
        n_pairs = [
            len(subset[["shop_id", "item_id"]].drop_duplicates())
            for subset in (month_sales, sales_to_date)
        ]
        assert row.n_records == len(month_sales)
        assert list(row[2:]) == pytest.approx(
            [month_sales.shop_id.nunique(), month_sales.item_id.nunique(), *n_pairs],
            rel=0.05,
        )


def reference_clip_prices(sales_df) -> list[tuple]:
    """Compute the expected sigma-clipped price range for each item using exact rational arithmetic."""
    prices_by_item = defaultdict(list)
    for item_id, price in sales_df.select("item_id", "item_price").dropna().collect():
        if np.isfinite(price):
            prices_by_item[item_id].append(Fraction(price))
    price_ranges = []
    for item_id, prices in prices_by_item.items():
        retained, n_rounds = prices, 0
        while True:
            mean = sum(retained) / len(retained)
            threshold = 9 * sum((price - mean) ** 2 for price in retained)
            inliers = [
                price
                for price in retained
                if (price - mean) ** 2 * (len(retained) - 1) <= threshold
            ]
            if len(inliers) == len(retained):
                break
            retained, n_rounds = inliers, n_rounds + 1
        price_ranges.append(
            (
                item_id,
                len(retained),
                len(prices) - len(retained),
                n_rounds,
                *map(float, (min(retained), max(retained), mean)),
            )
        )
    return price_ranges


@pytest.mark.parametrize("max_prices_per_row", [1000, 2])
def test_in_row_and_multi_pass_sigma_clipping_match_exact_reference(
    spark, max_prices_per_row
):
    prices_by_item = {
        1: [5.0],
        2: [0.1] * 40,
        3: [10.0] * 17 + [7.0, 13.0],
        2**40: [10.0, 10.25] * 20 + [-30.0, 1e3, 1e12, np.nan, np.inf, None],
        None: [1.0],
    }
    rows = [
        (item_id, price)
        for item_id, prices in prices_by_item.items()
        for price in prices
    ]
    sales_df = make_df(spark, rows, {"item_id": "bigint", "item_price": "double"})
    expected = reference_clip_prices(sales_df)
    assert [row[3] for row in expected] == [0, 0, 0, 3]
    clipped_df = sigma_clip_price_ranges(
        sales_df, max_prices_per_row=max_prices_per_row
    )
    assert_same_rows(clipped_df, make_arrow_table(expected, PRICE_RANGES_SCHEMA))
