"""Test line deduplication against a brute-force all-pairs comparison. All texts are synthetic."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.llm import edit_distance, line_dedup, line_screen, postings
from panelcast.llm.edit_distance import bounded_distances
from panelcast.llm.line_dedup import EditDistanceRule, remove_duplicate_lines
from panelcast.llm.texts import Texts
from tests.llm.support import random_sentence, texts, normalize_rows
from tests.support import session_options, disable_broadcast_joins


def levenshtein(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, left in enumerate(first, start=1):
        prev_row, row = row, [i]
        for j, right in enumerate(second):
            row.append(
                min(prev_row[j] + (left != right), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


def mutate(rng: random.Random, text: str, edits: int, alphabet: str) -> str:
    for _ in range(edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


def brute_force_line_dedup(rows: list[tuple], rule: EditDistanceRule) -> list[tuple]:
    seen, results = {}, []
    for doc_id, text in sorted(rows):
        retained, removed = [], []
        for line_no, line in enumerate(text.split("\n")):
            for other, location in seen.items():
                max_edits = rule.allowed(min(len(line), len(other)))
                if (
                    abs(len(line) - len(other)) <= max_edits
                    and (edits := levenshtein(line, other)) <= max_edits
                ):
                    removed.append((line_no, *location, edits))
                    break
            else:
                retained.append(line)
            if line.strip():
                seen.setdefault(line, (doc_id, line_no))
        results.append((doc_id, "\n".join(retained), removed))
    return results


def collect_deduplicated(
    spark, rows: list[tuple], rule: EditDistanceRule = EditDistanceRule()
) -> list[tuple]:
    result = remove_duplicate_lines(texts(spark, rows), rule).collect()
    assert all(row["line"] == row["document"] == row["row"] == "mine" for row in result)
    return [(row.doc_id, row.text, list(map(tuple, row.removed))) for row in result]


@settings(max_examples=60, deadline=None)
@given(
    st.integers(),
    st.sampled_from([0, 1, 2, 3, 4, 8, 31]),
    st.sampled_from(["ab", "abc\0é😀"]),
)
def test_banded_distances_match_levenshtein(seed, limit, alphabet):
    rng = random.Random(seed)
    first = [
        "".join(rng.choices(alphabet, k=rng.choice([0, 1, 5, 31, 32, 33, 70])))
        for _ in range(20)
    ]
    second = [mutate(rng, text, rng.randint(0, limit + 3), alphabet) for text in first]
    actual = bounded_distances(
        Texts.of(first + second), np.arange(20), np.arange(20, 40), limit
    )
    assert actual.tolist() == [
        min(levenshtein(*pair), limit + 1) for pair in zip(first, second)
    ]


@pytest.mark.parametrize("crowded", [False, True])
def test_line_dedup_matches_brute_force(spark, monkeypatch, crowded):
    rng = random.Random(3)
    rule = EditDistanceRule(3, 6) if crowded else EditDistanceRule()
    bases = [
        "".join(rng.choices("abé😀", k=length))
        for length in (3, 7, 12, 16, 18, 32, 48, 55)
    ]
    lines = [
        mutate(rng, rng.choice(bases), rng.randint(0, 4), "abé😀") for _ in range(240)
    ]
    rows = [(doc_id, "\n".join(lines[doc_id::60])) for doc_id in range(60)]
    options = {}
    if crowded:
        monkeypatch.setattr(line_dedup, "LINES_PER_BLOCK", 3)
        monkeypatch.setattr(postings, "HOT_FROM", 8)
        options = {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    with session_options(spark, options):
        actual = collect_deduplicated(spark, rows, rule)
    assert normalize_rows(actual) == normalize_rows(brute_force_line_dedup(rows, rule))
    assert {removal[-1] for *_, removed in actual for removal in removed} == {
        0,
        1,
        2,
        3,
    }


@pytest.mark.parametrize("limit", [32, 45, 200])
@pytest.mark.parametrize("strips_from", [1, 1000])
def test_distances_beyond_band_width_match_levenshtein(monkeypatch, limit, strips_from):
    monkeypatch.setattr(edit_distance, "STRIPS_FROM", strips_from)
    rng = random.Random(limit)
    first = [
        "".join(rng.choices("abcé😀", k=rng.choice([0, 40, 70, 150])))
        for _ in range(40)
    ]
    second = [mutate(rng, text, rng.randint(20, 120), "abcé😀") for text in first[:30]]
    second += [
        "#" * shift + text[:-shift] for shift, text in zip(range(28, 38), first[30:])
    ]
    actual = bounded_distances(
        Texts.of(first + second), np.arange(40), np.arange(40, 80), limit
    )
    assert actual.tolist() == [
        min(levenshtein(*pair), limit + 1) for pair in zip(first, second)
    ]


def test_long_lines_with_replaced_words_match_brute_force(spark):
    rng = random.Random(6)
    bases = [random_sentence(rng, count).split() for count in (15, 30, 60, 95)]
    lines = [
        " ".join("changed" if rng.random() < replace_rate else word for word in base)
        for base in bases
        for replace_rate in (0.02, 0, 0.04, 0.07, 0.2)
    ]
    rows = list(enumerate(lines))
    actual = collect_deduplicated(spark, rows)
    assert normalize_rows(actual) == normalize_rows(
        brute_force_line_dedup(rows, EditDistanceRule())
    )
    assert sum(removal[-1] > 3 for *_, removed in actual for removal in removed) >= 5


def test_edit_threshold_scales_with_line_length(spark):
    rng, rows, expected = random.Random(7), [], []
    for length in (16, 31, 64, 200, 512, 640, 4000):
        for excess, substitute, step, swap in itertools.product(
            (0, 1), (0, 1), (1, 15), (False, True)
        ):
            line, edits = (
                "".join(rng.choices("abcdefghijklmnop", k=length)),
                length // 16 + excess,
            )
            # Each "#" costs exactly one edit because the original line contains none.
            positions = range(0, edits * step, step)
            edited = "".join(
                "#" + char[substitute:] if pos in positions else char
                for pos, char in enumerate(line)
            )
            expected += (
                [] if excess else [(len(rows) + 1, "", [(0, len(rows), 0, edits)])]
            )
            rows += enumerate(
                (edited, line) if swap else (line, edited), start=len(rows)
            )
    assert (
        sorted(row for row in collect_deduplicated(spark, rows) if row[2]) == expected
    )


def test_handles_edge_case_rows(spark):
    long_line = random_sentence(random.Random(1), 20_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "one\n\n \none\n\n"),
        (4, "twice the same row"),
        (4, "twice the same row"),
        (None, "one\nno id"),
        (5, long_line),
        (6, f"x{long_line[1:-1]}x\nend"),
    ]
    expected = [
        (1, None, []),
        (2, "", []),
        (3, "one\n\n \n\n", [(3, 3, 0, 0)]),
        *[(4, "twice the same row", [])] * 2,
        (None, "no id", [(0, 3, 0, 0)]),
        (5, long_line, []),
        (6, "end", [(0, 5, 0, 2)]),
    ]
    assert normalize_rows(collect_deduplicated(spark, rows)) == normalize_rows(expected)
    assert collect_deduplicated(spark, []) == []


def test_hot_segment_is_split_into_bounded_tiles(spark, monkeypatch):
    rng = random.Random(5)
    max_tile_sizes = []
    original_tiles = line_dedup._tiles
    lines = [
        "The same long start of every single line here: "
        + f"{rng.getrandbits(64):016x}"
        for _ in range(1500)
    ]
    rows = list(enumerate([*lines, lines[0][:-2] + "zz"]))

    def spy_tiles(candidates_df):
        max_tile_sizes.append(
            original_tiles(candidates_df)
            .groupBy("tile")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return original_tiles(candidates_df)

    monkeypatch.setattr(line_dedup, "LINES_PER_BLOCK", 200)
    monkeypatch.setattr(line_dedup, "_tiles", spy_tiles)
    with disable_broadcast_joins(spark):
        changed = [row for row in collect_deduplicated(spark, rows) if row[2]]
    assert changed == [(1500, "", [(0, 0, 0, 2)])]
    assert max_tile_sizes[0] < 500


def test_only_near_duplicate_candidates_are_tiled(spark, monkeypatch):
    rng = random.Random(8)
    tiled_lines = []
    original_tiles = line_dedup._tiles
    alphabet = "abcdefghijklmnop"
    lines = [
        "".join(rng.choices(alphabet, k=rng.randint(230, 260))) for _ in range(1000)
    ]
    lines += [mutate(rng, line, 13, alphabet) + "#" for line in lines[:50]]

    def spy_tiles(candidates_df):
        tiled_lines.extend(
            row.line for row in candidates_df.select("line").distinct().collect()
        )
        return original_tiles(candidates_df)

    monkeypatch.setattr(line_screen, "CHARS_PER_SHELF", 30_000)
    monkeypatch.setattr(line_dedup, "_tiles", spy_tiles)
    actual = {
        doc_id: removed[0][1]
        for doc_id, _, removed in collect_deduplicated(spark, list(enumerate(lines)))
        if removed
    }
    assert actual == {1000 + i: i for i in range(50)}
    assert sorted(tiled_lines) == sorted(lines[:50] + lines[1000:])


@pytest.mark.parametrize(
    "rule",
    [
        EditDistanceRule(),
        EditDistanceRule(3, 6),
        EditDistanceRule(None, 2),
        EditDistanceRule(None, 5),
        EditDistanceRule(1),
    ],
)
def test_prefilter_keeps_both_lines_of_every_similar_pair(rule):
    rng = random.Random(9)
    alphabet = "abcdefghijklmnopé😀"
    for _ in range(1500):
        line = "".join(
            rng.choices(
                alphabet, k=rng.randint(rule.chars_per_edit, 7 * rule.chars_per_edit)
            )
        )
        edits = rng.choice([rule.allowed(len(line)), rule.allowed(len(line) * 7 // 8)])
        pair = rng.sample([line, mutate(rng, line, edits, "#")], 2)
        min_length = min(map(len, pair))
        if min_length >= rule.chars_per_edit and edits <= rule.allowed(min_length):
            columns = {"line_id": [0, 1], "line": pair, "length": list(map(len, pair))}
            batch = pa.record_batch(
                {**columns, "is_visitor": [False, rng.random() < 0.5]}
            )
            assert (
                sum(
                    map(
                        len,
                        line_screen._find_candidates(
                            [batch], rule.chars_per_edit, rule.allowed
                        ),
                    )
                )
                == 2
            ), pair


@pytest.mark.parametrize("few_edits", [3, 256])
@pytest.mark.parametrize("limit", [0, 1, 7, 40])
def test_candidate_distances_match_levenshtein(monkeypatch, limit, few_edits):
    monkeypatch.setattr(edit_distance, "FEW_EDITS", few_edits)
    monkeypatch.setattr(edit_distance, "COLUMNS_PER_BAND", 5)
    rng, lines = random.Random(limit), []
    for alphabet in ["ab", "abcdefgh é😀"] * 40:
        line = "".join(rng.choices(alphabet, k=rng.choice([0, 3, 20, 130])))
        lines += [line, mutate(rng, line, rng.randint(0, 2 * limit + 3), alphabet)]
    expected = [
        min(levenshtein(*pair), limit + 1) for pair in zip(lines[::2], lines[1::2])
    ]
    left_indices = np.arange(0, len(lines), 2)
    assert (
        edit_distance.candidate_distances(
            Texts.of(lines), left_indices, left_indices + 1, limit
        ).tolist()
        == expected
    )
    for *pair, distance in zip(lines[::2], lines[1::2], expected):
        shorter, longer = (
            Texts.of([line]).codes[:-1] for line in sorted(pair, key=len)
        )
        if len(longer) - len(shorter) <= limit:
            assert (
                min(
                    edit_distance._bounded_edit_distance(longer, shorter, limit),
                    limit + 1,
                )
                == distance
            )


def test_tile_verifies_each_pair_once_without_dp_table(monkeypatch):
    rng = random.Random(3)
    original_verify = line_dedup._Tile._verify
    pairs = []
    base = "".join(rng.choices("abcdefgh ", k=600))
    lines = [base[: 40 * i] + "XY" * 20 + base[40 * i + 40 :] for i in range(14)]
    lines.append("!" + lines[9][1:])

    def spy_verify(tile, later, earlier):
        pairs.extend(zip(later.tolist(), earlier.tolist()))
        original_verify(tile, later, earlier)

    monkeypatch.setattr(line_dedup._Tile, "_verify", spy_verify)
    monkeypatch.setattr(edit_distance, "bounded_distances", None)
    tile = line_dedup._Tile(
        pa.table({"line": lines, "length": [600] * 15, "is_guest": [False] * 15}),
        EditDistanceRule(),
    )
    assert [values.tolist() for values in tile.earliest_matches()] == [[14], [9], [1]]
    assert len(pairs) == len(set(pairs)) > 14
