"""Find the few hash keys shared by multiple owners, among the many that have only one.

A posting records that an owner, such as a line, has a key, such as one of its segments. A corpus has about
as many postings as words, so they are shuffled as arrays, one row per bucket and batch. A first pass counts
them to size the buckets and detect hot keys, whose postings are partitioned by owner instead to avoid skew.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull

from panelcast.execution import ship_package
from panelcast.llm.arrays import (
    HashSet,
    to_list_array,
    flatten_list_array,
    find_runs,
    run_start_mask,
)
from panelcast.session import get_shuffle_partitions

POSTINGS_PER_BUCKET = 2_000_000
POSTINGS_PER_BATCH = 500_000
# Keys rarer than this in a batch are not counted, so each adds fewer postings than this per batch to its bucket.
MIN_TRACKED_COUNT = 8
HOT_FROM = 1_000
MIN_HOT_KEYS = 2**16

Postings = tuple[np.ndarray, np.ndarray]
PostingsFn = Callable[[pa.RecordBatch], Iterable[Postings]]


class SharedPostings(NamedTuple):
    """Deduplicated postings sorted by key, with the owner count of each key.

    A hot key's postings span many buckets. Its owner count is an estimate, and is the same in every bucket.
    """

    keys: np.ndarray
    owners: np.ndarray
    n_owners: np.ndarray
    is_hot: np.ndarray


class PostingLists:
    """Posting lists built from the rows of a DataFrame.

    Args:
        postings_fn: Maps a batch of rows to arrays of uniformly hashed keys and owners, in chunks of bounded size.
    """

    def __init__(self, df: DataFrame, postings_fn: PostingsFn):
        spark = df.sparkSession
        ship_package(spark)
        self._rows, self._postings_of = df, postings_fn
        total, hot_keys, hot_counts = _count_postings(df, postings_fn)
        self.n_buckets = max(
            get_shuffle_partitions(spark), math.ceil(total / POSTINGS_PER_BUCKET)
        )
        self._hot = spark.sparkContext.broadcast((HashSet(hot_keys), hot_counts))

    def map_shared(
        self, func: Callable[[SharedPostings], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` per bucket to the postings whose key is hot or has multiple owners."""
        postings_fn = self._postings_of
        hot_broadcast = self._hot
        n_buckets = self.n_buckets

        def partition_postings(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for keys, owners in _batch_postings(batches, postings_fn):
                partition_keys = keys.copy()
                hot_indices = hot_broadcast.value[0].find(keys)[0]
                partition_keys[hot_indices] = owners[hot_indices]
                yield pack_by_bucket(
                    assign_buckets(partition_keys, n_buckets), keys=keys, owners=owners
                )

        def process_bucket(bucket: pa.Table) -> pa.Table:
            return func(
                _find_shared_postings(
                    flatten_list_array(bucket["keys"])[1],
                    flatten_list_array(bucket["owners"])[1],
                    *hot_broadcast.value,
                )
            )

        bucketed = self._rows.mapInArrow(
            partition_postings, "bucket int, keys array<bigint>, owners array<bigint>"
        )
        return (
            bucketed.repartitionById(n_buckets, "bucket")
            .groupBy("bucket")
            .applyInArrow(process_bucket, schema)
        )


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign each hash to a bucket by its upper 32 bits."""
    return (hashes >> 32).astype(np.uint32) % np.uint32(n_buckets)


def pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, with each column's values collected into an array."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets.take(order)
    starts, sizes = find_runs(buckets)
    list_columns = {
        name: to_list_array(sizes, values.take(order))
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": buckets[starts].astype(np.int32), **list_columns})


def _count_postings(
    df: DataFrame, postings_fn: PostingsFn
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the total number of postings, the sorted hot keys and their counts.

    Hot keys are capped at four per shuffle partition or ``MIN_HOT_KEYS``, whichever is larger. A key
    excluded by the cap therefore has less than a quarter of the average task's postings.
    """

    def count_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, _ in _batch_postings(batches, postings_fn):
            keys.sort()
            starts, sizes = find_runs(keys)
            is_tracked = sizes >= MIN_TRACKED_COUNT
            yield pa.record_batch(
                {"key": keys[starts[is_tracked]], "count": sizes[is_tracked]}
            )
            yield pa.record_batch(
                {"key": pa.nulls(1, pa.int64()), "count": [len(keys)]}
            )

    counts = (
        df.mapInArrow(count_keys, "key bigint, count bigint")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )
    limit = max(MIN_HOT_KEYS, 4 * get_shuffle_partitions(df.sparkSession))
    # The null-key row holds the total. No key's count exceeds it, so it sorts first.
    top_counts = counts.filter(isnull("key") | (col("count") >= HOT_FROM)).orderBy(
        desc("count"), "key"
    )
    count_by_key = dict(top_counts.limit(limit + 1).collect())
    total = count_by_key.pop(None, 0)
    keys = sorted(count_by_key)
    return (
        total,
        np.array(keys, dtype=np.int64),
        np.array([count_by_key[key] for key in keys], dtype=np.int64),
    )


def _batch_postings(
    batches: Iterable[pa.RecordBatch], postings_fn: PostingsFn
) -> Iterator[Postings]:
    buffer, n_buffered = [], 0
    for batch in batches:
        for postings in postings_fn(batch):
            buffer.append(postings)
            n_buffered += len(postings[0])
            if n_buffered >= POSTINGS_PER_BATCH:
                yield tuple(map(np.concatenate, zip(*buffer)))
                buffer, n_buffered = [], 0
    if n_buffered:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _find_shared_postings(
    keys: np.ndarray, owners: np.ndarray, hot_keys: HashSet, hot_counts: np.ndarray
) -> SharedPostings:
    sorted_keys = np.sort(keys)
    candidate_keys = np.sort(
        np.concatenate([sorted_keys[~run_start_mask(sorted_keys)], hot_keys.hashes])
    )
    indices, ranks = HashSet(candidate_keys[run_start_mask(candidate_keys)]).find(keys)
    indices = indices[np.lexsort((owners[indices], ranks))]
    indices = indices[run_start_mask(keys[indices], owners[indices])]
    keys, owners = keys[indices], owners[indices]

    sizes = find_runs(keys)[1]
    n_owners = np.repeat(sizes, sizes)
    is_hot = np.zeros(len(keys), dtype=bool)
    hot_indices, hot_ranks = hot_keys.find(keys)
    n_owners[hot_indices], is_hot[hot_indices] = hot_counts[hot_ranks], True
    return SharedPostings(
        *(column[n_owners > 1] for column in (keys, owners, n_owners, is_hot))
    )
