"""Test PII and secret detection against reference regexes. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re
import string

import pytest

from panelcast.llm import queries
from panelcast.llm.pii import BootstrapConfig, detect_pii
from panelcast.llm.secret_scan import with_secrets
from tests.llm.support import to_document_rows, texts, normalize_rows, write_corpus
from tests.support import disable_broadcast_joins


def extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match: re.Match) -> bool:
    luhn_terms = [
        digit * (1 + pos % 2)
        for pos, digit in enumerate(reversed(extract_digits(match)))
    ]
    return (
        14 <= len(luhn_terms) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
PII_FRAGMENTS = "a@b.c|_|@|.|x|😀| |-|+|1|25|256.|007.|1.0.0.1|4111 1111 1111 1111|+1 (555) |555-0100|\n".split(
    "|"
)
SECRET_FRAGMENTS = """token|API_KEY|ſecret|=|:| |"|'|AKIA|ABCDEFG|0123abcd|deadbeef|x.y|😀|\n|passwd=""".split(
    "|"
)


def build_expected_report(text: str | None, rules: dict) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    )
    counts = [
        sum(span[1] == rule_index for span in spans) for rule_index in range(len(rules))
    ]
    serialized_spans = ",".join(span[2] for span in spans)
    return (
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


@pytest.mark.parametrize(
    ("query", "rules", "pieces"),
    [
        (queries.personal_data, PII_RULES, PII_FRAGMENTS),
        (queries.secret_scan, SECRET_RULES, SECRET_FRAGMENTS),
    ],
)
def test_static_rules_match_reference_regexes(spark, tmp_path, query, rules, pieces):
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices(pieces, k=40))) for n in range(600)]
    rows += [(-1, None), (-2, ""), (None, rows[0][1]), rows[1]]
    actual = [
        (
            *row[:-1],
            ",".join(
                span for span in row.spans.split(",") if span.split(":")[0] in rules
            ),
        )
        for row in query(
            spark, write_corpus(tmp_path, documents=to_document_rows(rows))
        ).collect()
    ]
    assert normalize_rows(actual) == normalize_rows(
        (doc_id, *build_expected_report(text, rules)) for doc_id, text in rows
    )
    assert all(
        sum(row[1 + rule_index] for row in actual) > 5
        for rule_index in range(len(rules))
    )


def test_handles_long_runs_and_many_matches(spark):
    runs = [
        "7" * 300_000,
        "a" * 300_000,
        "1 " * 100_000,
        "a@b" + ".c" * 100_000,
        "ab_" * 100_000,
        "+1" + " " * 300_000,
    ]
    documents_df = texts(
        spark, [*enumerate(runs), (6, "😀 a@b.example token=abcdefghijklm " * 5000)]
    )
    pii_spans = {
        row.doc_id: row.spans
        for row in detect_pii(documents_df, BootstrapConfig(iterations=1)).collect()
    }
    secret_spans = {
        row.doc_id: row.secrets for row in with_secrets(documents_df).collect()
    }
    assert [len(pii_spans[doc_id]) for doc_id in range(7)] == [0, 0, 0, 1, 0, 0, 5000]
    assert [len(secret_spans[doc_id]) for doc_id in range(7)] == [
        1,
        1,
        0,
        0,
        0,
        0,
        5000,
    ]
    assert (pii_spans[6][-1].start, secret_spans[6][-1].end) == (
        34 * 4999 + 2,
        34 * 5000 - 1,
    )


@pytest.mark.parametrize(
    ("iterations", "wanted"), [(1, {"local"}), (3, {"local", "handle"})]
)
def test_bootstrapping_from_seeds_detects_unseen_identifiers(spark, iterations, wanted):
    identifiers = {
        "local": [f"555-01{n:02d}" for n in range(30)],
        "handle": ["ann_1987"],
    }
    lines = [f"Call me on +44 20 7946 0{n:03d}" for n in range(600)]
    lines += [
        f"{prefix} {number}"
        for number in identifiers["local"]
        for prefix in ("Call me on", "Her pager reads")
    ]
    lines += ["Her pager reads ann_1987", "It was ann_1987 who wrote"]
    # Neither a context word that also precedes dates nor duplicates of a single seed count as evidence of PII.
    lines += [f"Since 10.0.0.{n}" for n in range(5)] + [
        f"Since 2020-01-{n}" for n in range(10, 30)
    ]
    lines += ["Ticket a@b.example"] * 50 + ["Ticket AB-12345"]
    with disable_broadcast_joins(spark):
        result = detect_pii(
            texts(spark, list(enumerate(lines))), BootstrapConfig(iterations)
        ).collect()
    contextual_spans = [
        (row.doc_id, span)
        for row in result
        for span in row.spans
        if span.kind == "contextual"
    ]
    assert sorted(span.value for _, span in contextual_spans) == sorted(
        2 * [value for kind in wanted for value in identifiers[kind]]
    )
    assert all(
        lines[doc_id][span.start : span.end] == span.value and span.confidence < 1
        for doc_id, span in contextual_spans
    )


def test_flags_random_strings_but_not_digests_or_names(spark):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "_-")
    ] + [string.ascii_letters]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 60)))
        for _ in range(300)
    ]
    non_secrets = [
        hashlib.sha256(b"x").hexdigest().upper(),
        "123e4567-e89b-42d3-a456-426614174000",
        f"sha512-{keys[0].replace('_', '').replace('-', '')}",
        "getElementsByTagNameNS",
        "XMLHttpRequestUpload",
        "MAX_RX_BUF_SZ_V2_TMP",
        "/usr/lib/x86_64-linux-gnu/libxkb",
        "Donaudampfschifffahrtsgesellschaft",
        "-" * 40,
    ]
    rows = [
        (doc_id, f"😀 use {value}, thanks")
        for doc_id, value in enumerate(keys + non_secrets)
    ]
    result = with_secrets(texts(spark, rows)).collect()
    flagged = {
        row.text[span.start : span.end]
        for row in result
        for span in row.secrets
        if span.kind == "random"
    }
    assert flagged <= set(keys) and len(flagged) >= 0.97 * len(keys)


def test_flags_single_case_random_keys_but_not_long_words(spark):
    # These keys are synthetic test data.
    keys = [
        "qzkxvjwpfhgtbmnrdcls",
        "qzkxvjwpfhgt-4821-bmnrdcls",
        "4821_qzkxvjwpfhgtbmnr_77",
        "qzkxvjwp-fhgtbmnr-9",
    ]
    keys += [key.upper() for key in keys] + [keys[0].capitalize(), f"myQ{keys[0]}"]
    non_secrets = [
        "internationalization",
        "INTERNATIONALIZATION",
        "configuration-2024-backup",
        "MAX_CONNECTION_TIMEOUT_MS",
    ]
    result = with_secrets(
        texts(
            spark,
            [(n, f"use {value}, thanks") for n, value in enumerate(keys + non_secrets)],
        )
    ).collect()
    flagged = [
        (span.kind, row.text[span.start : span.end])
        for row in result
        for span in row.secrets
    ]
    assert sorted(flagged) == sorted(("random", key) for key in keys)
