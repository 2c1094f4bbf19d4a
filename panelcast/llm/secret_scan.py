"""Secret detection using regex rules and the compression ratio of a BPE tokenizer.

A vocabulary trained on text encodes words and identifiers as multi-character tokens. A random
string splits into tokens of one or two characters, regardless of its alphabet.
"""

import base64
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    col,
    concat,
    isnotnull,
    lit,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from panelcast.execution import ship_package
from panelcast.llm.arrays import to_list_array
from panelcast.llm.expressions import (
    matches_to_spans,
    bind_once,
    exclude_overlapping,
    find_all,
    sort_spans,
    text_or_empty,
)
from panelcast.sources.files import read_bytes

VOCABULARY_NAME = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 2**25
# Pre-tokenization pattern that byte-level BPE vocabularies apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging takes quadratic time, so longer strings are encoded in chunks of this length.
CHARS_PER_CHUNK = 512

_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
)
# Maps each kind of secret to its regex and a validator that every match must pass.
SECRET_RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "assign": (
        _ASSIGNMENT_PATTERN + "[A-Za-z0-9+/_.=-]+",
        lambda match: match.rlike(f"^(?>{_ASSIGNMENT_PATTERN}).{{12}}"),
    ),
    "access": ("AKIA[A-Z0-9]{14,}", isnotnull),
    "hex": ("[0-9a-f]{16,}", isnotnull),
}
RANDOM_KIND = "random"

# Abbreviations compress as poorly as keys. Tokenization only separates words from keys at eight or more same-case letters.
_IDENTIFIER_PART_PATTERN = "(?:[A-Z]{1,7}+(?![a-z])|[A-Z]{0,5}[a-z]{1,7}+(?:[A-Z]{1,5}[a-z]{2,7}+)*+[A-Z]{0,4}+)[0-9]{0,4}+|[0-9]++"
# Random-looking strings that are not secrets: hex digests, UUIDs, integrity hashes, and identifiers or paths of short words.
ALLOWLIST_PATTERNS = [
    "(?:0x)?(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})",
    "(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    "(?:md5|sha1|sha256|sha384|sha512)-[A-Za-z0-9+/]++",
    f"[+/_-]*+(?:(?:{_IDENTIFIER_PART_PATTERN})(?![A-Za-z0-9])[+/_-]*+)*+",
]
_KEY_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
CANDIDATE_PATTERN = f"(?<!{_KEY_CHAR_PATTERN})(?={_KEY_CHAR_PATTERN}{{16}})(?!(?:{'|'.join(ALLOWLIST_PATTERNS)})(?!{_KEY_CHAR_PATTERN})){_KEY_CHAR_PATTERN}++={{0,2}}"


def with_secrets(
    documents: DataFrame,
    vocabulary: str | None = None,
    max_chars_per_token: float = 2.0,
) -> DataFrame:
    """Add or replace the ``secrets`` column: spans of ``kind``, ``start`` and ``end``, with offsets in code points.

    Spans matched by ``SECRET_RULES`` may overlap each other. A ``random`` span is a string of 16 or more
    characters that overlaps no rule match, does not match ``ALLOWLIST_PATTERNS``, and has fewer characters
    per token than ``max_chars_per_token``. Spans are sorted by start, then in rule order with ``random`` last.
    Null or empty text yields no spans. Each row is scanned independently and without truncation.

    Args:
        vocabulary: Path to a tiktoken rank file. Defaults to ``VOCABULARY_NAME`` in the ``TOKENIZER_DIR`` directory.
    """
    text, ratios = text_or_empty(), col("secrets")
    chars_per_token_udf = _make_chars_per_token_udf(documents.sparkSession, vocabulary)
    ratios_df = documents.withColumn(
        "secrets",
        chars_per_token_udf(regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0)),
    )

    has_random = array_min(ratios) < max_chars_per_token
    candidates = find_all(when(has_random, text).otherwise(""), CANDIDATE_PATTERN)
    random_spans = matches_to_spans(
        F.filter(candidates, lambda _, i: ratios[i] < max_chars_per_token),
        RANDOM_KIND,
        isnotnull,
    )
    spans_by_rule = [
        matches_to_spans(find_all(text, pattern), kind, validator)
        for kind, (pattern, validator) in SECRET_RULES.items()
    ]
    spans = bind_once(
        concat(*spans_by_rule),
        lambda rule_spans: concat(
            rule_spans, exclude_overlapping(random_spans, rule_spans)
        ),
    )
    output_spans = transform(
        spans,
        lambda span: struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )
    return ratios_df.withColumn(
        "secrets", sort_spans(output_spans, [*SECRET_RULES, RANDOM_KIND])
    )


def chars_per_token(ranks: bytes, value: str) -> float:
    """Return the mean token length of ``value``, given the contents of a tiktoken rank file in ``ranks``."""
    chunks = (
        value[start : start + CHARS_PER_CHUNK]
        for start in range(0, len(value), CHARS_PER_CHUNK)
    )
    return len(value) / sum(
        len(_load_encoding(ranks).encode_ordinary(chunk)) for chunk in chunks
    )


def _make_chars_per_token_udf(
    spark: SparkSession, vocabulary: str | None
) -> Callable[[Column], Column]:
    """Build a UDF that computes the characters per token of each string in an array."""
    if vocabulary is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"name a tiktoken rank file, or set TOKENIZER_DIR to the folder of {VOCABULARY_NAME}"
        )
    content = read_bytes(
        spark,
        vocabulary
        or Path(os.environ["TOKENIZER_DIR"], VOCABULARY_NAME).absolute().as_uri(),
    )
    if len(content) > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"a vocabulary of more than {MAX_VOCABULARY_BYTES} bytes is too large to broadcast"
        )
    ship_package(spark)
    broadcast_ranks = spark.sparkContext.broadcast(content)

    @arrow_udf("array<double>")
    def chars_per_token_udf(strings: pa.Array) -> pa.Array:
        ratios = [
            chars_per_token(broadcast_ranks.value, value)
            for value in strings.flatten().to_pylist()
        ]
        return to_list_array(
            strings.value_lengths().to_numpy(), pa.array(ratios, pa.float64())
        )

    return chars_per_token_udf


@lru_cache(maxsize=1)
def _load_encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.splitlines())
    }
    return tiktoken.Encoding(
        "secret-scan", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}
    )
