"""Test upserts and the jobs that use them to maintain stored tables."""

from dataclasses import replace
from unittest import mock

import pytest

from panelcast import Settings
from panelcast.operators import joins
from panelcast.operators.features import with_features
from panelcast.operators.panel import monthly_panel
from panelcast.plans.month_close import close_month, feature_table
from panelcast.sources import schemas
from panelcast.sources.files import exists
from panelcast.sources.scratch import ensure_checkpoint_dir, materialize
from tests.made_up import make_timestamp
from tests.support import (
    assert_same_rows,
    collect_column,
    make_df,
    disable_broadcast_joins,
)

SCHEMA = {"id": "bigint", "month": "int", "value": "double"}
FOUR_MONTH_SETTINGS = Settings(last_block=3)


def make_revision(
    revision_id: int, row_id: int, minutes: int, record: tuple | None
) -> tuple:
    return (
        revision_id,
        row_id,
        make_timestamp(minutes),
        record is None,
        None,
        *(record or (None,) * 5),
    )


@pytest.mark.parametrize(("n_words", "most_candidates"), [(1, 5_001), (64, 150)])
def test_large_key_set_splits_rows_exactly_and_limits_shuffled_rows(
    spark, monkeypatch, n_words, most_candidates
):
    monkeypatch.setattr(joins, "FILTER_WORDS", n_words)
    ids = [None, *range(5_000)]
    matching_ids = list(range(0, 5_000, 50))
    df, keys_df = (
        make_df(spark, [(key,) for key in values], {"id": "bigint"})
        for values in (ids, [None, 0, *matching_ids])
    )
    with disable_broadcast_joins(spark):
        key_set = joins.KeySet(keys_df)
        assert collect_column(key_set.members(df), "id") == matching_ids
        assert collect_column(key_set.others(df), "id") == [
            key for key in ids if key not in matching_ids
        ]
        assert key_set.candidates(df).count() <= most_candidates


def test_close_month_matches_full_rebuild_and_is_idempotent(spark, tmp_path):
    targets_df = make_df(spark, [(1, 1, 1), (2, 1, 2), (3, 1, 3)], schemas.TARGETS)
    history_rows = [
        (block, 1, item_id, 5.0, block + 1.0)
        for block in range(3)
        for item_id in (1, 2, 3)
    ]
    new_max_and_same_price_rows = [(3, 1, 1, 9.0, 1.0), (3, 1, 2, 5.0, 2.0)]
    table = feature_table(spark, str(tmp_path))
    previous_settings = replace(FOUR_MONTH_SETTINGS, last_block=2)
    table.replace(
        with_features(
            monthly_panel(
                make_df(spark, history_rows, schemas.SALE_FACTS),
                targets_df,
                previous_settings,
            ),
            previous_settings,
        )
    )
    latest_sales_df = make_df(spark, new_max_and_same_price_rows, schemas.SALE_FACTS)

    with pytest.raises(ValueError, match="ends with block 2"):
        close_month(
            table,
            latest_sales_df,
            targets_df,
            replace(FOUR_MONTH_SETTINGS, last_block=4),
        )
    close_month(table, latest_sales_df, targets_df, FOUR_MONTH_SETTINGS)
    close_month(table, latest_sales_df, targets_df, FOUR_MONTH_SETTINGS)
    all_sales_df = make_df(
        spark, history_rows + new_max_and_same_price_rows, schemas.SALE_FACTS
    )
    assert_same_rows(
        table.read(),
        with_features(
            monthly_panel(all_sales_df, targets_df, FOUR_MONTH_SETTINGS),
            FOUR_MONTH_SETTINGS,
        ),
    )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    paths = materialize(spark.range(3), "numbers").inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_ensure_checkpoint_dir_raises_when_unset_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(mock_spark)
