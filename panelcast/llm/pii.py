"""PII detection using fixed rules, extended by context patterns bootstrapped from their matches.

Rule matches are the seeds. The words around each mention of an identifier are its patterns, which gives
a bipartite graph of patterns and distinct identifiers over the whole corpus. Confidence is propagated
through that graph (Pantel and Pennacchiotti, ACL 2006): a pattern scores the mean of its identifiers,
and an identifier the damped score of its best trusted pattern. For example, "call me on" is learned from
international numbers and then detects local ones, while "the", which also precedes dates, stays untrusted.

Uses only built-in Spark functions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    forall,
    get,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from panelcast.llm.expressions import (
    matches_to_spans,
    bind_once,
    exclude_overlapping,
    find_all,
    sort_spans,
    text_or_empty,
)
from panelcast.llm.tables import materialize_to_storage
from panelcast.operators.joins import join_lookup

CONTEXT_CHARS = 48
# A learned identifier contributes slightly less evidence to a pattern than a seed does, which limits semantic drift.
DAMPING = 0.9
CONTEXTUAL_KIND = "contextual"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_checksum(digits: Column) -> Column:
        terms = transform(
            split(reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
        )
        return aggregate(
            terms,
            lit(0),
            lambda acc, term: acc + when(term > 9, term - 9).otherwise(term),
        )

    return bind_once(
        _extract_digits(value),
        lambda digits: length(digits).between(14, 19)
        & (luhn_checksum(digits) % 10 == 0),
    )


# The regex and validator for each kind of seed. Possessive quantifiers, and matching only from the boundary of a
# character run or the end of the previous match, prevent quadratic time and deep recursion on long runs.
SEED_RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
    ),
}
# Candidate identifiers: groups of digits, or a token containing a digit, an at sign or an underscore.
CANDIDATE_PATTERN = (
    r"(?<![\p{L}\w@.+/-])(?:\+?\(?[0-9]++(?:[\x20().-]{1,2}+[0-9]++)++(?![\p{L}_@])"
    r"|(?=[\p{L}.+/-]*+[0-9@_])[\p{L}\w@]++(?:[.+/-][\p{L}\w@]++)*+)"
)
CANDIDATE_LENGTH_RANGE = (6, 64)


@dataclass(frozen=True)
class BootstrapConfig:
    """The number of confidence propagation iterations, and the minimum confidence for a pattern to be trusted."""

    iterations: int = 3
    min_confidence: float = 0.7

    def __post_init__(self) -> None:
        if self.iterations < 1 or not 0 < self.min_confidence <= 1:
            raise ValueError(
                "iterations must be at least 1, and min_confidence above 0 and at most 1"
            )


def detect_pii(
    documents: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return the ``doc_id`` and the detected PII ``spans`` for each row.

    A span has a ``kind``, ``start`` and ``end`` in code points, the ``value``, a ``confidence`` and the
    ``pattern`` that detected the value. Seeds have the kinds in ``SEED_RULES`` and may overlap each
    other. Learned identifiers are ``contextual`` and are tagged wherever they occur outside a seed.
    Spans are sorted by start, then by kind in that order.

    Null or empty text has no spans, and texts of any length are scanned in full. Duplicate rows and
    rows with a null id each get their own result, but duplicates add no evidence. Other columns are not read.
    """
    mentions = bind_once(text_or_empty(), _extract_mentions).alias("mentions")
    # Materialize the row ids before use, so a task retry cannot change them.
    rows = materialize_to_storage(
        documents.select(
            monotonically_increasing_id().alias("row"), "doc_id", mentions
        ),
        "mentions",
    )
    exploded = rows.select("row", inline("mentions"))
    identifiers = _learn_identifiers(exploded, config)

    matched = join_lookup(
        exploded.filter(col("kind") == CONTEXTUAL_KIND).drop("patterns"),
        identifiers,
        ["value"],
        "inner",
    )
    span = struct("kind", "start", "end", "value", "confidence", "pattern")
    contextual_spans = matched.groupBy("row").agg(collect_list(span).alias("added"))

    def to_seed_span(seed: Column) -> Column:
        with_confidence = seed.dropFields("patterns").withField("confidence", lit(1.0))
        return with_confidence.withField("pattern", lit(None).cast("string"))

    seeds = transform(
        F.filter("mentions", lambda mention: mention["kind"] != CONTEXTUAL_KIND),
        to_seed_span,
    )
    spans = sort_spans(
        concat(seeds, coalesce("added", array())), [*SEED_RULES, CONTEXTUAL_KIND]
    )
    return rows.join(contextual_spans.hint("merge"), "row", "left").select(
        "doc_id", spans.alias("spans")
    )


def _extract_mentions(text: Column) -> Column:
    """Extract the seeds and the candidates that overlap no seed, each with its context patterns."""
    seeds = [
        matches_to_spans(find_all(text, regex, CONTEXT_CHARS), kind, validator)
        for kind, (regex, validator) in SEED_RULES.items()
    ]
    tokens = find_all(text, CANDIDATE_PATTERN, CONTEXT_CHARS)
    candidates = matches_to_spans(
        tokens,
        CONTEXTUAL_KIND,
        lambda value: length(value).between(*CANDIDATE_LENGTH_RANGE),
    )

    def to_mention(span: Column) -> Column:
        fields = [span[name].alias(name) for name in ("kind", "start", "end", "value")]
        return struct(
            *fields, _context_patterns(span["before"], span["after"]).alias("patterns")
        )

    return transform(
        bind_once(
            concat(*seeds),
            lambda spans: concat(spans, exclude_overlapping(candidates, spans)),
        ),
        to_mention,
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """Build a mention's patterns: one word before, two before, one on each side and two after, where available."""

    def build_patterns(words: Column) -> Column:
        left = words[0]
        right = words[1]
        placeholder = lit("_")
        second_last, last = (try_element_at(left, lit(index)) for index in (-2, -1))
        first, second = get(right, 0), get(right, 1)
        ngrams = [
            (last, placeholder),
            (second_last, last, placeholder),
            (last, placeholder, first),
            (placeholder, first, second),
        ]
        complete = F.filter(
            array(*[array(*ngram) for ngram in ngrams]),
            lambda ngram: forall(ngram, isnotnull),
        )
        return transform(complete, lambda ngram: array_join(ngram, " "))

    context_words = [
        regexp_extract_all(lower(context), lit(r"\p{L}+"), 0)
        for context in (before, after)
    ]
    return bind_once(array(*context_words), build_patterns)


def _learn_identifiers(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the non-seed values matched by trusted patterns, each with its ``confidence`` and best ``pattern``."""
    edges = mentions.select(
        explode("patterns").alias("pattern"),
        "value",
        (col("kind") != CONTEXTUAL_KIND).alias("is_seed"),
    )
    edges = materialize_to_storage(edges.distinct(), "pattern-graph")
    # Smooth with one negative pseudocount, so a pattern seen with only one or two seeds is not trusted.
    totals = edges.groupBy("pattern").agg(
        count_if("is_seed").alias("evidence"), (count("*") + 1).alias("trials")
    )
    totals = materialize_to_storage(totals, "pattern-totals")
    candidate_edges = edges.filter(~col("is_seed")).drop("is_seed")

    def score_identifiers(pattern_stats: DataFrame) -> DataFrame:
        confidence = F.round(col("evidence") / col("trials"), 9).alias("confidence")
        trusted = pattern_stats.select("pattern", confidence).filter(
            col("confidence") >= config.min_confidence
        )
        best_pattern = F.max(
            struct((DAMPING * col("confidence")).alias("confidence"), "pattern")
        ).alias("best")
        matched = (
            join_lookup(candidate_edges, trusted, ["pattern"], "inner")
            .groupBy("value")
            .agg(best_pattern)
        )
        return materialize_to_storage(matched.select("value", "best.*"), "identifiers")

    identifiers = score_identifiers(totals)
    for _ in range(config.iterations - 1):
        votes = identifiers.select(
            "value", col("confidence").alias("evidence"), lit(0).alias("trials")
        )
        support = join_lookup(candidate_edges, votes, ["value"], "inner").drop("value")
        sums = [F.sum(name).alias(name) for name in ("evidence", "trials")]
        identifiers = score_identifiers(
            totals.unionByName(support).groupBy("pattern").agg(*sums)
        )
    return identifiers
