"""Mix sources to target weights, truncating each source at its exact word budget.

Each source's documents are ordered by a seeded hash. A budget consists of full epochs of the source
plus a remainder, which the documents fill in that order. The required prefix sums are pre-aggregated
by hash range, so sorting a source of any size is distributed across many tasks.

Uses only built-in Spark functions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from panelcast.llm.expressions import WORD_PATTERN, text_or_empty
from panelcast.llm.tables import materialize_to_storage
from panelcast.operators.ranking import bucket_bits
from panelcast.settings import SEED

_PLAN_COLUMNS = ("size", "source_size", "target", "taken")


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    Attributes:
        weights: A mapping from source name to weight, where unlisted sources get 0. Or a sequence of
            weights assigned round-robin to the sources in code point order, nulls last.
        total_share: The total word budget, as a multiple of the corpus size.
        max_epochs: The cap on a source's contribution, as a multiple of its size. Budget above the cap is
            redistributed to the other sources by weight, and goes unused once all of them are exhausted.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    total_share: float = 1.5
    max_epochs: float = 2
    seed: int = SEED

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or min(self.total_share, self.max_epochs) < 0:
            raise ValueError(
                "a mix needs weights, and neither they nor its shares may be negative"
            )

    def weight(self) -> Column:
        """Return the weight column for a DataFrame with one row per source."""
        if isinstance(self.weights, Mapping):
            cases = [
                when(col("source").eqNullSafe(name), float(value))
                for name, value in self.weights.items()
            ]
            return coalesce(*cases, lit(0.0))
        source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        return lit([float(value) for value in self.weights])[
            source_index % len(self.weights)
        ]


def plan_mix(documents: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Add each row's ``size`` in words, its ``source_size``, its source's ``target``, and the words ``taken`` from it.

    Existing columns with these names are replaced. A source's ``taken`` values, including repeats, sum to its
    rounded target, and at most one of its documents is truncated. Null or blank text has size 0, and null is
    treated as its own source. Duplicate rows count separately; their order is unspecified but does not affect
    the result. Texts of any length are counted in full. The result is deterministic regardless of partitioning.
    """
    sort_key = xxhash64(lit(config.seed), "doc_id", "text")
    bucket = struct(
        "source", shiftright(sort_key, 64 - bucket_bits(documents.sparkSession))
    )
    rows = documents.drop(*_PLAN_COLUMNS).select(
        struct("*").alias("row"),
        bucket.cast("struct<source:string,range:bigint>").alias("slot"),
        sort_key.alias("key"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
    )
    buckets = materialize_to_storage(
        rows.groupBy("slot")
        .agg(F.sum("size").alias("slot_size"))
        .select("*", "slot.*"),
        "mix-ranges",
    )
    bucket_offset = F.sum("slot_size").over(
        Window.partitionBy("source").orderBy("range")
    ) - col("slot_size")
    targets = _allocate_targets(
        buckets.groupBy("source").agg(F.sum("slot_size").alias("source_size")), config
    )
    buckets = buckets.select(
        "slot", array("source").alias("name"), bucket_offset.alias("before")
    ).join(targets, "name")

    bucket_window = (
        Window.partitionBy("slot")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    row_offset = col("before") + F.sum("size").over(bucket_window) - col("size")
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    remainder_words = least(
        greatest(budget % epoch_size - row_offset, lit(0)), col("size")
    )
    words_taken = (
        call_function("div", budget, epoch_size) * col("size") + remainder_words
    )
    return (
        rows.join(buckets.hint("merge"), "slot")
        .withColumn("taken", words_taken)
        .select("row.*", *_PLAN_COLUMNS)
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Expand the output of :func:`plan_mix` to one row per document and zero-based ``epoch`` in which it is sampled.

    ``taken`` becomes the row's word count, and ``text`` is truncated to it. Rows with no words taken are dropped.
    """
    epochs = sequence(lit(0), ceil(col("taken") / col("size")).cast("int") - 1)
    exploded = plan.filter(col("taken") > 0).withColumn("epoch", explode(epochs))
    exploded = exploded.withColumn(
        "taken", least("size", col("taken") - col("epoch") * col("size"))
    )
    words_with_whitespace = regexp_extract_all(
        "text", lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    truncated = array_join(
        F.slice(words_with_whitespace, 1, col("taken").cast("int")), ""
    )
    return exploded.withColumn(
        "text", when(col("taken") < col("size"), truncated).otherwise(col("text"))
    )


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the total budget by water-filling, given one row per source.

    Sources saturate in order of their cap-to-weight ratio. Assuming that the first k are saturated gives a
    water level (words per unit of weight) for the rest, and the true level is the maximum over all k.
    """
    weighted = sources.select(
        "*",
        config.weight().alias("weight"),
        (col("source_size") * config.max_epochs).alias("cap"),
    )
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        try_divide("cap", "weight").asc_nulls_last(), "source"
    )
    allocated = F.sum("cap").over(saturation_window) - col("cap")
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(saturation_window)
        + col("weight")
    )
    level = try_divide(
        F.sum("source_size").over(global_window) * float(config.total_share)
        - allocated,
        remaining_weight,
    )
    with_level = weighted.withColumn(
        "level", when(col("weight") > 0, level).otherwise(0.0)
    )
    target = least(col("cap"), col("weight") * F.max("level").over(global_window))
    return with_level.select(
        array("source").alias("name"), "source_size", target.alias("target")
    )
