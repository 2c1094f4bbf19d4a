"""Test the monthly panel and its features on a sales history small enough to verify by hand."""

import math

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from panelcast import Settings
from panelcast.columns import BLOCK, ITEM, MONTH_KEY, PRICE, SHOP, UNITS
from panelcast.functions.numeric import clamp, floor_divide
from panelcast.operators.custom_series import apply_to_series
from panelcast.operators.features import (
    sparse_features,
    with_features,
    with_group_statistics,
    with_past_price_range,
)
from panelcast.operators.panel import (
    clamped_pair_panel,
    implausible_months,
    monthly_panel,
    target_monthly_totals,
)
from panelcast.sources.schemas import SALE_FACTS, TARGETS
from panelcast.sources.scratch import materialize
from tests.support import assert_same_rows, collect_column, make_df, get_executed_plan

SIX_MONTH_SETTINGS = Settings(last_block=5)
SALES = [
    (0, 1, 10, 100.0, 1.0),
    (0, 1, 10, 110.0, 1.0),
    (2, 1, 10, 101.0, 5.0),
    (3, 1, 10, 90.0, 1.0),
    (5, 1, 10, 120.0, 3.0),
    (0, 2, 10, 50.0, 1.0),
    (0, 2, 10, 50.0, -1.0),
    (1, 2, 10, 60.0, 21.0),
    (2, 2, 10, 60.0, -1.0),
    (3, 2, 10, 60.0, 20.0),
    (1, 1, 20, 400000.0, 1.0),
    (2, 1, 20, 400001.0, 1.0),
    (0, 3, 10, 70.0, 1.0),
    (0, 1, 30, 70.0, 1.0),
]
EXPECTED_FIRST_SERIES = {
    "item_cnt": [2, 0, 5, 1, 0, 3],
    "item_price": [210, 0, 101, 90, 0, 120],
    "transaction": [2, 0, 1, 1, 0, 1],
    "year": [2013, 0, 2013, 2013, 0, 2013],
    "month": [0, 0, 2, 3, 0, 5],
    "item_cnt_next_month": [0, 5, 1, 0, 3, None],
    "item_price_unit": [105, 0, 20, 90, 0, 40],
    "price_increase": [210, 0, 101, 90, 0, 120],
    "price_decrease": [0, 210, 109, 120, 210, 90],
    "item_cnt_min": [2, 0, 0, 0, 0, 0],
    "item_cnt_max": [2, 2, 5, 5, 5, 3],
    "item_cnt_mean": [2, 1, 2.333333, 2, 2, 1.333333],
    "item_cnt_std": [0, 1.414214, 2.516611, 2.645751, 2.645751, 1.527525],
    "item_cnt_shift1": [0, 2, 0, 5, 1, 0],
    "item_cnt_shift2": [0, 0, 2, 0, 5, 1],
    "item_cnt_shift3": [0, 0, 0, 2, 0, 5],
    "item_trend": [0.666667, -0.666667, 1, -2, -2, -1],
}


@pytest.fixture(scope="module")
def sales(spark):
    return make_df(spark, SALES, SALE_FACTS)


@pytest.fixture(scope="module")
def targets(spark):
    return make_df(spark, [(0, 2, 20), (1, 1, 10), (2, 2, 10)], TARGETS)


@pytest.fixture(scope="module")
def panel(sales, targets):
    return materialize(monthly_panel(sales, targets, SIX_MONTH_SETTINGS), "panel")


def collect_series(df, shop: int, item: int) -> dict[str, list]:
    return (
        df.filter((col(SHOP) == shop) & (col(ITEM) == item))
        .toArrow()
        .sort_by(BLOCK)
        .to_pydict()
    )


def test_panel_has_one_row_per_block_shop_and_item(panel):
    keys = sorted(map(tuple, panel.select(MONTH_KEY).collect()))
    assert keys == [
        (block, shop, item)
        for block in range(6)
        for shop in (1, 2)
        for item in (10, 20)
    ]


def test_zeroes_out_of_range_months_and_keeps_boundary_values(panel):
    assert collect_series(panel, 2, 10)[UNITS] == [0, 0, 0, 20, 0, 0]
    assert collect_series(panel, 1, 20)[PRICE] == [0, 400000, 0, 0, 0, 0]


def test_rejected_months_include_reason(sales, targets):
    rejected_df = implausible_months(target_monthly_totals(sales, targets))
    assert collect_column(rejected_df, "reason", *MONTH_KEY) == [
        "too_many_units",
        "price_over_cap",
        "negative_units",
    ]


def test_pair_panel_clamps_outliers_and_fills_dates_for_empty_months(sales, targets):
    panel_df = clamped_pair_panel(sales, targets, SIX_MONTH_SETTINGS)
    actual = collect_series(panel_df, 2, 10)
    assert actual[UNITS] == [0, 20, 0, 20, 0, 0]
    assert actual["clamped"] == [False, True, True, False, False, False]
    assert actual["month"] == [0, 1, 2, 3, 4, 5]
    assert collect_series(panel_df, 1, 20)[UNITS] == []


def test_series_features_match_expected_values(panel):
    features_df = with_features(panel, SIX_MONTH_SETTINGS)
    actual = collect_series(features_df, 1, 10)
    for name, expected in EXPECTED_FIRST_SERIES.items():
        assert actual[name] == pytest.approx(expected, abs=1e-6), name
    assert collect_series(features_df, 2, 10)["item_price_unit"][0] == math.inf


@pytest.mark.parametrize("lags, window", [(3, 3), (1, 5), (4, 1)])
def test_sparse_features_match_dense_features(sales, panel, lags, window):
    settings = Settings(last_block=5, lags=lags, window=window)
    sparse_df = sparse_features(sales, settings).filter(
        col(SHOP).isin(1, 2) & col(ITEM).isin(10, 20)
    )
    assert_same_rows(
        sparse_df,
        with_features(panel, settings)
        .filter(col("year") > 0)
        .select(sparse_df.columns),
    )


def test_past_price_range_does_not_leak_future_prices(panel):
    is_early = col(BLOCK) < 4
    modified_df = panel.withColumn(
        PRICE, when(is_early, col(PRICE)).otherwise(col(BLOCK) * 1e6 - 3999999)
    )
    assert_same_rows(
        with_past_price_range(modified_df).filter(is_early),
        with_past_price_range(panel).filter(is_early),
    )


def test_feature_plan_has_no_shuffle_after_explode(sales, targets):
    plan = get_executed_plan(with_features(monthly_panel(sales, targets)))
    post_explode_plan = plan[: plan.index("Generate")]
    assert "Exchange" not in post_explode_plan
    assert post_explode_plan.count("Sort [") == 1
    assert "Python" not in plan


def test_custom_functions_receive_each_series_in_block_order(panel):
    shuffled_df = panel.orderBy(desc(BLOCK)).repartition(3)
    result_df = apply_to_series(
        shuffled_df,
        {"so_far": lambda units: units.cumsum(), "before": lambda units: units.shift()},
    )
    actual = collect_series(result_df, 1, 10)
    assert actual["item_cnt_so_far"] == [2, 2, 7, 8, 8, 11]
    assert actual["item_cnt_before"] == [None, 2, 0, 5, 1, 0]


def test_length_mismatch_error_reports_custom_function_name(panel):
    with pytest.raises(PythonException, match="'short' returned 5 values for 6 months"):
        apply_to_series(panel, {"short": lambda units: units[1:]}).collect()


def test_group_statistics_accept_custom_functions(sales):
    result_df = with_group_statistics(
        sales, SHOP, PRICE, {"sum": F.sum}, {"share": lambda price: price / col("sum")}
    )
    assert collect_column(result_df.filter(col(SHOP) == 2), "share") == pytest.approx(
        [50 / 280] * 2 + [60 / 280] * 3
    )


def test_clamp_returns_null_for_null_and_nan(spark):
    df = make_df(
        spark,
        list(enumerate([-1.0, 7.5, 25.0, math.inf, math.nan, None])),
        {"id": "int", "x": "double"},
    )
    assert collect_column(df.withColumn("x", clamp("x", 0.0, 20.0)), "x", "id") == [
        0,
        7.5,
        20,
        20,
        None,
        None,
    ]


def test_floor_divide_handles_edge_cases(spark):
    cases = [
        (0, 7.0, 2.0),
        (1, -7.0, 2.0),
        (2, 0.0, 0.0),
        (3, -1.0, 0.0),
        (4, -1e30, 0.5),
    ]
    df = make_df(spark, cases, {"id": "int", "a": "double", "b": "double"})
    assert collect_column(df.withColumn("q", floor_divide(df.a, df.b)), "q", "id") == [
        3,
        -4,
        0,
        -math.inf,
        -2e30,
    ]
