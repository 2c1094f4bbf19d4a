"""Skew-tolerant joins between large tables and lookup tables of unknown size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from panelcast.session import get_shuffle_partitions
from panelcast.sources.scratch import materialize

FIELD_BYTES = 8
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
FILTER_WORDS = 2**20
BLOOM_BITS_PER_KEY = 3


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the in-memory size of ``df`` is within the session's broadcast threshold.

    The planner's estimate is based on compressed file sizes, so tables it considers small are also measured.
    """
    if not _is_estimated_broadcastable(df):
        return False
    row_bytes = sum(_bytes(df[field.name], field.dataType) for field in df.schema)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= _broadcast_threshold(df)


def with_reliable_size(lookup: DataFrame) -> DataFrame:
    """Materialize ``lookup`` for accurate size statistics, unless it is already estimated to be broadcastable.

    The planner estimates an aggregate's size from its input, so 64 distinct shops from a huge table look
    huge, and joining them would shuffle the other side unnecessarily. Materializing exposes the actual size.
    """
    return (
        lookup if _is_estimated_broadcastable(lookup) else materialize(lookup, "lookup")
    )


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` that has one row per join key; the columns of ``df`` come first.

    A small lookup is broadcast. A larger one uses a salted shuffle join, which spreads each hot key of
    ``df`` across tasks in proportion to its share of the rows.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    lookup = with_reliable_size(lookup)
    if fits_broadcast(lookup):
        joined_df = df.join(broadcast(lookup), keys, how)
    else:
        joined_df = salted_join(df, lookup, keys, how)
    return joined_df.select(
        *df.columns, *[name for name in joined_df.columns if name not in df.columns]
    )


class KeySet:
    """A stored table of keys for semi- and anti-joining a large table without hot keys. Null keys never match.

    If the keys are too large to broadcast, a bounded-size Bloom filter is broadcast instead, and only rows that
    pass it are shuffled for the exact join. The key columns must have the same types in both tables.
    """

    def __init__(self, keys: DataFrame):
        self._names = keys.columns
        is_broadcastable = fits_broadcast(keys)
        self._keys = broadcast(keys) if is_broadcastable else keys.hint("merge")
        self._filter = None
        if not is_broadcastable:
            bloom_words = (
                self._hashed(keys)
                .groupBy("_word")
                .agg(bit_or("_bits").alias("_set_bits"))
            )
            self._filter = broadcast(materialize(bloom_words, "key-filter"))

    def members(self, df: DataFrame) -> DataFrame:
        return self._join(
            df if self._filter is None else self._filtered(df, passes=True), "left_semi"
        )

    def others(self, df: DataFrame) -> DataFrame:
        if self._filter is None:
            return self._join(df, "left_anti")
        false_positives = self._join(self._filtered(df, passes=True), "left_anti")
        return self._filtered(df, passes=False).unionByName(false_positives)

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all matching rows plus possible false positives. Needs no shuffle, so hot keys are safe."""
        return (
            self.members(df)
            if self._filter is None
            else self._filtered(df, passes=True)
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        # shiftleft uses only the lowest six bits of the shift amount, so no mask is needed.
        bits = " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {58 - 6 * n})))"
            for n in range(BLOOM_BITS_PER_KEY)
        )
        hashed_df = df.withColumn("_hash", xxhash64(*self._names))
        return hashed_df.withColumns(
            {"_word": col("_hash").bitwiseAND(FILTER_WORDS - 1), "_bits": expr(bits)}
        )

    def _filtered(self, df: DataFrame, passes: bool) -> DataFrame:
        might_contain = (
            col("_set_bits").bitwiseAND(col("_bits")).eqNullSafe(col("_bits"))
        )
        return (
            self._hashed(df)
            .join(self._filter, "_word", "left")
            .filter(might_contain == passes)
            .select(*df.columns)
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(self._keys, self._names, how).select(*df.columns)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``df`` and replicates their lookup rows once per salt."""
    hot_keys = broadcast(_find_hot_keys(df, keys))

    def with_shard_count(input_df: DataFrame) -> DataFrame:
        joined_df = input_df.join(hot_keys, xxhash64(*keys) == col("_key_hash"), "left")
        return joined_df.withColumn("_shards", coalesce("_shards", lit(1))).drop(
            "_key_hash"
        )

    # Use a deterministic salt so that a retried task sends each row to the same partition.
    salted_df = with_shard_count(df).withColumn(
        "_salt", pmod(xxhash64(*df.columns), "_shards")
    )
    all_salts = explode(sequence(lit(0), col("_shards") - 1))
    replicated_lookup = (
        with_shard_count(lookup)
        .withColumn("_salt", all_salts)
        .drop("_shards")
        .hint("merge")
    )
    return (
        salted_df.drop("_shards")
        .join(replicated_lookup, [*keys, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the hashes of keys whose rows exceed one shard, with the number of shards each needs.

    A shard is a quarter of an average shuffle partition, so the number of hot keys is less than four
    times the number of shuffle partitions, regardless of the size of ``df``.
    """
    total_shards = 4 * get_shuffle_partitions(df.sparkSession)
    counts = df.groupBy(xxhash64(*keys).alias("_key_hash")).count()
    row_fraction = col("count") / counts.select(F.sum("count")).scalar()
    shard_counts = counts.select(
        "_key_hash", ceil(row_fraction * total_shards).alias("_shards")
    )
    return materialize(shard_counts.filter(col("_shards") > 1), "hot-keys")


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _is_estimated_broadcastable(df: DataFrame) -> bool:
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= _broadcast_threshold(df)


def _bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    if isinstance(kind, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(kind, StructType):
        payload_bytes = sum(_bytes(value[field.name], field.dataType) for field in kind)
    elif isinstance(kind, ArrayType):
        payload_bytes = aggregate(
            value, lit(0), lambda acc, element: acc + _bytes(element, kind.elementType)
        )
    else:
        return lit(FIELD_BYTES)
    return FIELD_BYTES + coalesce(payload_bytes, lit(0))
