"""Tests that compare the Jaccard similarity join with a brute-force reference. All texts are synthetic."""

import random
import re
from fractions import Fraction

import pytest

from panelcast.llm import jaccard_join, postings, queries
from panelcast.llm.components import connected_components
from panelcast.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tests.llm.support import run_sql, texts, normalize_rows, random_words
from tests.support import assert_same_rows, make_df, session_options


def brute_force_jaccard_join(
    rows: list[tuple], width: int, threshold: Fraction
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
        shingle_sets[doc_id] = {
            tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
        } - {()}
    neighbors = {
        left_id: {
            right_id
            for right_id, right in shingle_sets.items()
            if left and len(left & right) >= threshold * len(left | right)
        }
        - {left_id}
        for left_id, left in shingle_sets.items()
    }
    results = []
    for doc_id, shingles in shingle_sets.items():
        visited, frontier = set(), {doc_id}
        while frontier:
            visited |= frontier
            frontier = set().union(*map(neighbors.get, frontier)) - visited
        results.append((doc_id, len(shingles), min(visited), len(neighbors[doc_id])))
    return results


def make_near_duplicate_clusters(seed: int) -> list[tuple]:
    """Generate clusters in which each text is a small edit of an earlier one. Half the clusters share a header."""
    rng = random.Random(seed)
    header, documents = random_words(rng, 25), []
    for cluster_id in range(8):
        members = [
            header * (cluster_id % 2) + random_words(rng, rng.choice([3, 8, 40, 120]))
        ]
        for _ in range(90 if cluster_id == 1 else 20):
            parent = rng.choice(members)
            position = rng.randint(0, len(parent))
            members.append(
                parent[:position]
                + random_words(rng, rng.randint(0, 3))
                + parent[position + rng.randint(0, 3) :]
            )
        documents += members
    rng.shuffle(documents)
    return [(doc_id, " ".join(tokens)) for doc_id, tokens in enumerate(documents)]


@pytest.mark.parametrize(
    ("width", "threshold", "crowded"),
    [(5, "3/4", False), (5, "3/4", True), (2, "9/10", False)],
)
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, width, threshold, crowded
):
    rows = make_near_duplicate_clusters(width + crowded)
    options = {}
    if crowded:
        monkeypatch.setattr(jaccard_join, "ROWS_PER_BLOCK", 7)
        monkeypatch.setattr(postings, "HOT_FROM", 30)
        options = {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "40",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    with session_options(spark, options):
        actual = jaccard_components(
            texts(spark, rows), width, float(Fraction(threshold))
        ).collect()
    assert normalize_rows(actual) == normalize_rows(
        brute_force_jaccard_join(rows, width, Fraction(threshold))
    )


def make_edited_copies(n_copies: int, edit_counts: list[int]) -> list[tuple]:
    """Generate a 160-word text and its copies, each with a number of word substitutions drawn from ``edit_counts``."""
    rng = random.Random(3)
    original, rows = random_words(rng, 160), []
    for doc_id in range(n_copies):
        edit_positions = rng.sample(range(len(original)), rng.choice(edit_counts))
        tokens = [
            f"new{doc_id}" if position in edit_positions else word
            for position, word in enumerate(original)
        ]
        rows.append((doc_id, " ".join(tokens)))
    return [*rows, (n_copies, " ".join(original))]


def test_preserves_links_for_core_and_non_core_near_duplicates(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "ROWS_PER_BLOCK", 16)
    rows = make_edited_copies(240, [0, 1, 1, 2, 2, 3, 4, 5, 6])
    rows += [(doc_id + 1000, text) for doc_id, text in rows[:30]]
    expected = brute_force_jaccard_join(rows, 5, Fraction(3, 4))
    assert normalize_rows(
        jaccard_components(texts(spark, rows)).collect()
    ) == normalize_rows(expected)
    retained_ids = [
        row.doc_id for row in drop_near_duplicates(texts(spark, rows)).collect()
    ]
    assert (
        sorted(retained_ids)
        == sorted({component_id for _, _, component_id, _ in expected})
        and len(retained_ids) > 1
    )


def test_skips_pairwise_comparison_of_highly_similar_documents(spark, monkeypatch):
    original_tiles = jaccard_join._tiles
    tile_row_counts = []

    def spy_tiles(*args):
        tiles_df = original_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(jaccard_join, "ROWS_PER_BLOCK", 16)
    monkeypatch.setattr(jaccard_join, "_tiles", spy_tiles)
    actual = jaccard_components(
        texts(spark, make_edited_copies(2_000, [1, 2]))
    ).collect()
    assert len(actual) == 2_001 and {
        (row.component_id, row.n_links) for row in actual
    } == {(0, 2_000)}
    # An all-pairs comparison of the 126 blocks would replicate every row to 126 tiles.
    assert tile_row_counts[0] < 5 * len(actual)


def test_edge_case_rows(spark):
    long_text = " ".join(map(str, range(200_000)))
    rows = [
        *[(1, None), (2, ""), (3, " \t\n"), (4, " \t\n")],
        *[
            (5, "Two words"),
            (6, "two\x0bWORDS"),
            (7, "two\xa0words"),
            (8, "É"),
            (9, "é"),
        ],
        # A Jaccard similarity of 3/4 exactly meets the threshold; 3/5 does not.
        *[(10, "a b c d e f g"), (11, "a b c d e f g h"), (12, "y z a b c d e f g")],
        *[
            (13, "same row"),
            (13, "same row"),
            (None, "two words"),
            (None, "without an id"),
        ],
        *[(14, long_text), (15, f"{long_text} more")],
    ]
    expected = [
        *[(1, 0, 1, 0), (2, 0, 2, 0), (3, 0, 3, 0), (4, 0, 4, 0)],
        *[(5, 1, 5, 2), (6, 1, 5, 2), (7, 1, 7, 0), (8, 1, 8, 0), (9, 1, 9, 0)],
        *[(10, 3, 10, 1), (11, 4, 10, 1), (12, 5, 12, 0)],
        *[(13, 1, 13, 1), (13, 1, 13, 1), (None, 1, 5, 2), (None, 1, None, 0)],
        *[(14, 199_996, 14, 1), (15, 199_997, 14, 1)],
    ]
    documents_df = texts(spark, rows)
    assert normalize_rows(jaccard_components(documents_df).collect()) == normalize_rows(
        expected
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(row.doc_id or 99 for row in deduplicated_df.collect()) == [
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        9,
        10,
        12,
        13,
        14,
        99,
    ]


def test_empty_table(spark):
    assert jaccard_components(texts(spark, [])).collect() == []


def test_connected_components_maps_long_chain_to_single_root(spark):
    nodes = random.Random(2).sample(range(200), 200)
    edges = [(max(edge), min(edge)) for edge in zip(nodes, nodes[1:])] + [(900, 800)]
    components_df = connected_components(
        make_df(spark, edges, {"node": "bigint", "root": "bigint"})
    )
    assert dict(components_df.collect()) == dict.fromkeys(range(1, 200), 0) | {900: 800}


def test_query_matches_reference_sql(spark, medium_data):
    expected = run_sql(queries.NEAR_DUPLICATE_GROUPS_SQL, medium_data)
    assert_same_rows(queries.near_duplicate_groups(spark, medium_data), expected)
