"""Tests that compare bottom-k sketch estimates with exact values. All texts are synthetic."""

import pytest
from pyspark.sql.functions import col

from panelcast.llm import fingerprints
from panelcast.llm.fingerprints import (
    BottomKConfig,
    sketch_to_hex,
    merge_sketches,
    with_sketch,
)
from tests.llm.support import texts
from tests.support import make_df, get_executed_plan


def make_numbered_text(start: int, n_shingles: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + n_shingles + 4))


def collect_estimates(spark, pairs: list[tuple], config: BottomKConfig) -> list[tuple]:
    pairs_df = make_df(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        {"id": "int", "a": "string", "b": "string"},
    )
    a, b = col("a"), col("b")
    sketches_df = pairs_df.withColumns({name: config.sketch(name) for name in "ab"})
    estimates_df = sketches_df.select(
        "id",
        config.resemblance(a, b),
        config.containment(a, b),
        config.distinct_count(a),
    )
    return [row[1:] for row in sorted(estimates_df.collect())]


def test_estimates_are_exact_for_small_sets(spark):
    pairs = [
        (make_numbered_text(0, 40), make_numbered_text(10, 90)),
        ("A  b", "a\nB"),
        ("a b", "b a"),
        ("x " * 50, "x " * 9),
    ]
    pairs += [(None, " "), ("", "word"), ("word", None)]
    expected = [
        (0.3, 0.75, 40),
        (1, 1, 1),
        (0, 0, 1),
        (1, 1, 1),
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
    ]
    assert collect_estimates(spark, pairs, BottomKConfig()) == expected


def test_estimates_are_within_tolerance_for_large_sets(spark):
    pairs = [
        (make_numbered_text(0, 100_000), make_numbered_text(50_000, 100_000)),
        (make_numbered_text(0, 3000), make_numbered_text(0, 12_000)),
    ]
    overlapping, contained = collect_estimates(spark, pairs, BottomKConfig(k=1024))
    assert overlapping == pytest.approx((1 / 3, 0.5, 100_000), rel=0.12)
    assert contained == pytest.approx((0.25, 1, 3000), rel=0.15) and contained[1] == 1


def test_merged_partial_sketches_match_full_sketch(spark, monkeypatch):
    full_sketch = (
        with_sketch(texts(spark, [(1, make_numbered_text(0, 900))])).first().sketch
    )
    monkeypatch.setattr(fingerprints, "SHINGLES_PER_PART", 37)
    chunks = [
        (None, make_numbered_text(start, 400)) for start in (0, 300, 300, 500)
    ] + [(None, None), (2, "")]
    merged_df = merge_sketches(with_sketch(texts(spark, chunks)), ["doc_id"])
    assert "Partial" in get_executed_plan(merged_df)
    assert dict(merged_df.collect()) == {None: full_sketch, 2: []}
    assert dict(merged_df.select("doc_id", sketch_to_hex(col("sketch"))).collect()) == {
        None: "".join(f"{value % 2**64:016x}" for value in full_sketch),
        2: "",
    }


def test_empty_table(spark):
    assert merge_sketches(with_sketch(texts(spark, [])), ["doc_id"]).collect() == []
