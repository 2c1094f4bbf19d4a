"""Synthetic input tables for tests. Corrupt values and malformed lines are intentional."""

import math
import random
from datetime import UTC, datetime, timedelta

import numpy as np

NAN, INF = math.nan, math.inf
SHOPS = [1, 2, 7, 5_000_000_000]
ITEMS = [-3, 10, 11, 2**32 + 10, 2**40]
MODELS = ["categorical", "subsampled", "small_leaves"]
HEADER = "date,date_block_num,shop_id,item_id,item_price,item_cnt_day"

# (line, expected parse status) pairs. A status of None means the line is skipped.
CSV_LINE_CASES = [
    ("01.01.2013,0,1,10,99.5,1.0", "ok"),
    ("01.01.2013,0,1,10,99.5,1.0\r", "ok"),
    ('"02.01.2013","0","1","10","-1","2"', "ok"),
    ('"a, ""b""",+3, 007 ," 10 ",.5e1,5.', "ok"),
    (",,,,,", "ok"),
    ('NA,NaN,"",NA,NaN," "', "ok"),
    ("x,-2147483648,9223372036854775807,-9223372036854775808,1E-400,-0", "ok"),
    ('"' + 'long ""text"", ' * 3000 + '",1,1,1,1,1', "ok"),
    ("x,2147483648,1,1,1,1", "bad_value"),
    ("x,1,9223372036854775808,1,1,1", "bad_value"),
    ("x,1.0,1,1,1,1", "bad_value"),
    ("x,1,１２３,1,1,1", "bad_value"),
    ("x,1,1,1,inf,1", "bad_value"),
    ("x,1,1,1,1e999,1", "bad_value"),
    ("x,1,1,1,nan,1", "bad_value"),
    ("x,1,1,1,1d,0x1", "bad_value"),
    ('x,1,1,1,"1,5",1', "bad_value"),
    ("x,1,1,1,1,\t1", "bad_value"),
    ("x,1,1,1,1,1\r\r", "bad_value"),
    ("x,1,1,1,1,1\n", "bad_value"),
    (HEADER, "bad_value"),
    ("x,1,1,1,1", "malformed"),
    ("x,1,1,1,1,1,", "malformed"),
    ("x;1;1;1;1;1", "malformed"),
    ('"x,1,1,1,1,1', "malformed"),
    ('"x"y,1,1,1,1,1', "malformed"),
    ('x,1,1,1,1,1"', "malformed"),
    ("\t", "malformed"),
    ("1," * 20000, "malformed"),
    ("", None),
    ("   \r", None),
    (None, None),
]

EDGE_CASE_ITEM_NAMES = [
    None,
    "",
    " ",
    "NA",
    "  padded\t",
    'say "hi", twice',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "one\ntwo",
    "one\r\ntwo\r",
    "\n",
    '\0"\0',
    "#not a comment",
    "\ufeffmarked",
    "e\u0301 Привет 🛒",
    "item_name",
    "long, " * 5000,
]


def make_timestamp(minutes: int) -> datetime:
    return datetime(2015, 11, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all input tables with 64-bit IDs, nulls, infinities, duplicates, ties and one hot (shop, item) key."""
    rng = random.Random(7)

    def maybe_edge_case(edge_cases: list, default):
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    def make_sale() -> tuple:
        shop, item = (
            (1, 10)
            if rng.random() < 0.35
            else (rng.choice([*SHOPS, 9]), rng.choice([*ITEMS, 12]))
        )
        return (
            maybe_edge_case([None, "", "2013-01-01"], "01.01.2013"),
            maybe_edge_case(
                [None, -1, 34, 153, 2**31 - 1, -(2**31)], rng.randrange(34)
            ),
            maybe_edge_case([None], shop),
            maybe_edge_case([None], item),
            maybe_edge_case(
                [None, NAN, INF, -INF, 0.0, -900.0, 400000.0, 400000.25],
                rng.randrange(1, 200) * 2.25,
            ),
            maybe_edge_case(
                [None, NAN, INF, -0.0, 0.5, 21.0],
                rng.choice([1.0, 1.0, 1.0, 2.0, 3.0, -1.0]),
            ),
        )

    sales = [(row_id * 3 - 50, *make_sale()) for row_id in range(1500)]
    sales += [(2**33 + index, *row[1:]) for index, row in enumerate(sales[:60])]
    rng.shuffle(sales)

    pairs = [
        (shop, item)
        for shop in [*SHOPS, 8]
        for item in [*ITEMS, 13]
        if rng.random() < 0.85
    ]
    targets = [
        (2**35 - 11 * index, *pair)
        for index, pair in enumerate([*pairs, (1, 10), (1, 10)])
    ]

    revisions = []
    for revision_id in rng.sample(range(1000), 200):
        is_deleted = rng.random() < 0.3
        record = (None,) * 6 if is_deleted else make_sale()
        revisions.append(
            (
                revision_id,
                rng.randrange(-20, 60) * 3 - 50,
                make_timestamp(rng.randrange(3)),
                is_deleted,
                *record,
            )
        )

    predictions = [
        (
            model,
            block,
            *pair,
            maybe_edge_case([None, NAN, INF, -2.0, 25.0], rng.uniform(0, 6)),
            make_timestamp(rng.randrange(2)),
        )
        for model in [*MODELS, "Categorical"]
        for block in (-2, 27, 28, 29, 30, 31, 32, 33, 34, 2**31 - 1)
        for pair in [*pairs, (9, 12)]
        for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2, 3]))
    ]

    def make_log_entry(iteration: int) -> tuple | None:
        test_loss = maybe_edge_case(
            [None, NAN, -INF], round(abs(iteration - 12) / 30 + rng.random() / 4, 1)
        )
        return maybe_edge_case(
            [None],
            (
                maybe_edge_case([None], iteration),
                maybe_edge_case([None, NAN], rng.random()),
                test_loss,
                1.0,
            ),
        )

    curves = [None, [], [None], [(0, 1.0, None, 0.0)]]
    for step in (1, 1, 1, 5, 5, 1, 1, 1, 1):
        curves.append(
            [
                make_log_entry(n)
                for n in [*range(0, rng.randrange(20, 70), step), *range(8, 16)]
            ]
        )
    logs = [
        (run_id, [*MODELS, "other"][run_id % 4], 500, curve)
        for run_id, curve in enumerate(curves)
    ]

    files = {
        "all.csv": [HEADER, *(text for text, _ in CSV_LINE_CASES)],
        "clean.csv": [f"\ufeff{HEADER}\r", *["01.01.2013,0,1,,2.5,3\r"] * 3],
        "header only.csv": [HEADER],
    }
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    return {
        "daily_sales": sales,
        "forecast_targets": targets,
        "item_catalog": [
            (10 + index, name, maybe_edge_case([None], index))
            for index, name in enumerate(EDGE_CASE_ITEM_NAMES)
        ],
        "sales_file_lines": [
            (2**34 + index, *line) for index, line in enumerate(lines)
        ],
        "sales_revisions": revisions + revisions[:30],
        "base_predictions": predictions + predictions[:50],
        "training_logs": logs + logs[3:6],
    }


def make_known_signal_tables() -> dict[str, list[tuple]]:
    """Build sales with a known signal: each (shop, item) pair sells :func:`base_monthly_units` plus 0 or 1 per month."""
    rng = np.random.default_rng(3)
    pairs = [(shop, item) for shop in range(1, 5) for item in range(20)]
    month_keys = [(block, *pair) for block in range(34) for pair in pairs]
    sales = [
        (
            row_id,
            "01.01.2013",
            block,
            shop,
            item,
            10.0 + item,
            float(base_monthly_units(shop, item) + rng.integers(2)),
        )
        for row_id, (block, shop, item) in enumerate(month_keys)
    ]
    targets = [
        (1000 - index, *pair) for index, pair in enumerate([*pairs, (1, 3), (2, 99)])
    ]
    return {"daily_sales": sales, "forecast_targets": targets}


def base_monthly_units(shop: int, item: int) -> int:
    return item % 7 + shop
