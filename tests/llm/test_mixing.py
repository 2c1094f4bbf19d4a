"""Test source mixing against iterative budget reallocation and a single sort per source. All texts are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id, xxhash64

from panelcast.llm import queries
from panelcast.llm.mixing import MixConfig, apply_mix_plan, plan_mix
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, session_options

TEXT_WITH_SOURCE_SCHEMA = {"doc_id": "bigint", "text": "string", "source": "string"}


def compute_expected_allocation(sizes: Counter, config: MixConfig) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    has_named_weights = isinstance(config.weights, dict)
    weights = {
        name: (
            config.weights.get(name, 0) if has_named_weights else config.weights[n % 3]
        )
        for n, name in enumerate(names)
    }
    allocated = {name: 0 for name in names if not weights[name]}
    while True:
        remaining_budget = config.total_share * sizes.total() - sum(allocated.values())
        pending = [name for name in names if name not in allocated]
        shares = {
            name: remaining_budget * weights[name] / sum(map(weights.get, pending))
            for name in pending
        }
        capped = {
            name: config.max_epochs * sizes[name]
            for name in pending
            if shares[name] > config.max_epochs * sizes[name]
        }
        if not capped:
            return allocated | shares
        allocated |= capped


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(1)
    sources = rng.choices(
        ["big", "Z", "é", "\uffff", "😀", "", None], [40, 1, 9, 20, 4, 2, 8], k=600
    )
    rows = [
        (n, " ".join(["w"] * rng.randint(0, 40)), source)
        for n, source in enumerate(sources)
    ]
    edge_cases = [
        (None, "\tno\nid ", "big"),
        (-1, None, "blank"),
        (-2, "", None),
        (-3, "long " * 50_000, "big"),
        *rows[:50],
    ]
    return with_conflicting_columns(
        make_df(spark, rows + edge_cases, TEXT_WITH_SOURCE_SCHEMA)
    )


@pytest.mark.parametrize(
    "mix",
    [
        MixConfig(),
        MixConfig(total_share=0.2),
        MixConfig(total_share=3),
        MixConfig({"big": 1, None: 2.5}, 0.7, 3.5),
    ],
)
def test_plan_matches_brute_force(documents, mix):
    sort_key = xxhash64(lit(mix.seed), "doc_id", "text")
    rows = (
        plan_mix(documents.repartition(5), mix)
        .orderBy(sort_key, desc("taken"))
        .collect()
    )
    assert len(rows) == documents.count() and all(
        row.key == row.slot == "mine" for row in rows
    )
    sizes, running_totals = Counter(), Counter()
    for row in rows:
        sizes[row.source] += len((row.text or "").split())
    targets = compute_expected_allocation(sizes, mix)
    for row in rows:
        size = len((row.text or "").split())
        epochs, remainder = divmod(int(row.target + 0.5), sizes[row.source] or 1)
        assert (row["size"], row.source_size) == (size, sizes[row.source])
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == epochs * size + min(
            max(remainder - running_totals[row.source], 0), size
        )
        running_totals[row.source] += size


def test_mixed_word_counts_match_source_budgets(documents):
    word_counts, budgets = Counter(), {}
    for row in apply_mix_plan(
        plan_mix(documents, MixConfig(total_share=0.3))
    ).collect():
        assert len(row.text.split()) == row.taken and row.epoch in (0, 1)
        word_counts[row.source] += row.taken
        budgets[row.source] = int(row.target + 0.5)
    assert word_counts == budgets and "blank" not in budgets


def test_single_source_is_sorted_across_partitions(spark):
    df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "'s' AS source"
    )
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        plan_pdf = plan_mix(df).withColumn("task", spark_partition_id()).toPandas()
    assert (
        plan_pdf["task"].value_counts(normalize=True).max() < 0.3
        and plan_pdf["taken"].sum() == 60_000
    )


def test_query_meets_every_target(spark, medium_data):
    plan_pdf = queries.source_mix(spark, medium_data).toPandas()
    per_source = plan_pdf.groupby("source").agg({"taken": "sum", "target": "first"})
    assert (per_source["taken"] - per_source["target"]).abs().max() <= 0.5 and (
        plan_pdf["taken"] <= 2 * plan_pdf["size"]
    ).all()
    assert per_source["target"].sum() == pytest.approx(1.5 * plan_pdf["size"].sum())
