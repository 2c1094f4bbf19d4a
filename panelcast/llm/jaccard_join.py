"""Exact Jaccard similarity self-join of documents, using blocked multiplication of the shingle incidence matrix.

The matrix has one row per distinct shingle set and one column per shingle. Multiplying it by its
transpose gives every pairwise intersection size, but only a few tiles of that product are computed:

1. Columns that occur in a single row contribute to no intersection and are dropped.
2. Prefix filtering: with columns sorted by ascending frequency, similar rows share a column in their prefixes,
   whose lengths depend on the set sizes (Bayardo, Ma and Srikant, WWW 2007). Rows with no shared prefix
   column are dropped.
3. The remaining rows are partitioned into blocks of bounded size. A row is replicated only to the blocks
   that share one of its prefix columns and pass the size filter.
4. Near-duplicates that span several blocks are first compared with their most representative row, the centre.
   Rows close to it form a core, whose edges follow from the triangle inequality, so its blocks need not be
   compared with each other.
5. Each tile computes the intersection sizes for a pair of blocks, filters out the pairs below the similarity
   threshold, and returns only a spanning forest of the remaining pairs and each row's link count.

Shingles and sets are identified by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from panelcast.llm import arrays
from panelcast.llm.components import connected_components, find_local_roots
from panelcast.llm.expressions import document_key, text_or_empty
from panelcast.llm.postings import (
    PostingLists,
    Postings,
    SharedPostings,
    assign_buckets,
    pack_by_bucket,
)
from panelcast.llm.tables import materialize_to_storage
from panelcast.llm.texts import Texts, TokenizedTexts, ascii_alphabet, iter_text_chunks
from panelcast.operators.joins import join_lookup

ROWS_PER_BLOCK = 1024
ENTRIES_PER_BLOCK = 2**20
# Dense multiplication is cheaper for a column that contributes to more than this fraction of a tile's cells.
DENSE_COLUMN_FRACTION = 1 / 256
COLUMNS_PER_PANEL = 2048

_ENTRIES_SCHEMA = (
    "bucket int, set_ids array<bigint>, columns array<bigint>, n_rows array<bigint>"
)
_SET_SCHEMA = "set_id bigint, size bigint, copies bigint"
_MATRIX_ROW_SCHEMA = (
    f"{_SET_SCHEMA}, columns array<bigint>, head int, cluster bigint, commonness double"
)


def jaccard_components(
    documents: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Find the connected components of documents linked by a Jaccard similarity of at least ``threshold``.

    Similarity is computed over sets of ``width``-word shingles. Text is split on ASCII whitespace, and
    A to Z are lowercased. A text with fewer than ``width`` words yields one shingle. A null or blank text
    yields none and has no links. Long texts are not truncated. Duplicate rows count as separate copies.
    Only ``doc_id`` and ``text`` are read.

    Returns:
        One row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``. The
        component id is the smallest ``doc_id`` in the component, and is null only if all its ids are null.
    """
    components = _compute_components(documents, width, threshold, counts_links=True)
    return components.select(
        "document.doc_id",
        "n_shingles",
        col("root.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each of the :func:`jaccard_components`, with all its columns.

    Null ids sort last. Duplicate rows are reduced to one, and texts with no words are kept.
    """
    components = _compute_components(documents, width, threshold, counts_links=False)
    duplicates = (
        components.filter(col("document") != col("root")).select("document").distinct()
    )
    rows = documents.select(
        struct("*").alias("row"), document_key().alias("document")
    ).dropDuplicates(["document"])
    return rows.join(duplicates.hint("merge"), "document", "left_anti").select("row.*")


def _compute_components(
    documents: DataFrame, width: int, threshold: float, counts_links: bool
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    least = Fraction(threshold).limit_denominator(10**6)
    texts = documents.select(
        document_key().alias("document"), text_or_empty().alias("text")
    )
    postings = PostingLists(
        texts.select("text"), partial(_shingle_postings, width=width)
    )
    members = materialize_to_storage(_members(texts, width), "shingle-sets")
    sets = members.filter(col("size") > 0).groupBy("set_id", "size")
    sets = materialize_to_storage(
        sets.agg(count("*").alias("copies"), F.min("document").alias("node")),
        "distinct-sets",
    )
    matrix = materialize_to_storage(
        _build_shingle_matrix(postings, sets, least), "incidence"
    )
    # Rows within the distance threshold of a centre are connected; rows within half of it form a clique.
    cores = _find_cluster_cores(matrix, (1 + least) / 2 if counts_links else least)

    node_type = dict(sets.dtypes)["node"]
    tiles = (
        _tiles(matrix, cores, least)
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )
    forests = tiles.mapInArrow(
        partial(_multiply_tiles, least=least),
        f"node {node_type}, root {node_type}, n_links bigint",
    )
    forests = materialize_to_storage(
        forests.unionByName(_core_star_edges(cores)), "tile-forests"
    )
    roots = connected_components(
        forests.filter(col("node") != col("root")).drop("n_links")
    )

    set_components = (
        sets.filter(col("copies") > 1)
        .select("node", (col("copies") - 1).alias("n_links"))
        .unionByName(forests.drop("root"))
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.sum("n_links").alias("n_links"),
            coalesce(F.min("root"), "node").alias("root"),
        )
        .join(sets.select("node", "set_id").hint("merge"), "node")
    )
    components = join_lookup(members, set_components, ["set_id"]).select(
        "document",
        col("size").alias("n_shingles"),
        coalesce("root", "document").alias("root"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
    return components if counts_links else components.drop("n_links")


def _shingle_sets(
    texts: Texts, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the id and size of each text's shingle set, and the shingles of all sets concatenated."""
    tokens = TokenizedTexts(texts, ascii_alphabet())
    counts = np.where(
        tokens.per_text > 0, np.maximum(tokens.per_text - width + 1, 1), 0
    )
    text_indices, positions = arrays.expand_ranges(tokens.bounds[:-1], counts)
    shingles = tokens.shingles(width).take(positions)
    for start, stop in pairwise(arrays.offsets(counts).tolist()):
        shingles[start:stop].sort()
    is_distinct = arrays.run_start_mask(text_indices, shingles)
    shingles = shingles[is_distinct]
    sizes = counts - np.bincount(text_indices[~is_distinct], minlength=len(counts))
    return np.diff(arrays.offsets(shingles)[arrays.offsets(sizes)]), sizes, shingles


def _shingle_postings(batch: pa.RecordBatch, width: int) -> Iterator[Postings]:
    """Yield the (shingle, set id) postings of each distinct shingle set in a batch."""
    seen_ids = np.empty(0, dtype=np.int64)
    for _, texts in iter_text_chunks(batch["text"]):
        set_ids, sizes, shingles = _shingle_sets(texts, width)
        n_seen = len(seen_ids)
        is_new = np.zeros(len(set_ids), dtype=bool)
        seen_ids, first_indices = np.unique(
            np.append(seen_ids, set_ids), return_index=True
        )
        is_new[first_indices[first_indices >= n_seen] - n_seen] = True
        yield shingles[np.repeat(is_new, sizes)], np.repeat(
            set_ids[is_new], sizes[is_new]
        )


def _members(texts: DataFrame, width: int) -> DataFrame:
    def compute_set_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_chunks(batch["text"]):
                set_ids, sizes, _ = _shingle_sets(chunk, width)
                yield pa.record_batch(
                    {
                        "document": batch["document"][rows],
                        "set_id": set_ids,
                        "size": sizes,
                    }
                )

    return texts.mapInArrow(
        compute_set_ids,
        f"document {dict(texts.dtypes)['document']}, set_id bigint, size bigint",
    )


def _build_shingle_matrix(
    postings: PostingLists, sets: DataFrame, least: Fraction
) -> DataFrame:
    """Build the matrix rows that pass the prefix filter, with their shared ``columns`` in ascending frequency order.

    ``head`` is the row's prefix length, and ``commonness`` is the mean number of rows containing each of its shingles.
    """
    n_buckets = postings.n_buckets

    def bucket_by_set_id(shared: SharedPostings) -> pa.Table:
        buckets = assign_buckets(shared.owners, n_buckets)
        return pa.table(
            pack_by_bucket(
                buckets,
                set_ids=shared.owners,
                columns=shared.keys,
                n_rows=shared.n_owners,
            )
        )

    entries = postings.map_shared(bucket_by_set_id, _ENTRIES_SCHEMA)
    rows = sets.withColumn(
        "bucket", (shiftrightunsigned("set_id", 32) % n_buckets).cast("int")
    )
    entries, rows = (
        df.repartitionById(n_buckets, "bucket").groupBy("bucket")
        for df in (entries, rows)
    )
    schema = f"node {dict(sets.dtypes)['node']}, {_MATRIX_ROW_SCHEMA}"
    return entries.cogroup(rows).applyInArrow(
        lambda left, right: _assemble_rows(left, right, least), schema
    )


def _assemble_rows(entries: pa.Table, sets: pa.Table, least: Fraction) -> pa.Table:
    set_ids, columns, frequencies = (
        arrays.flatten_list_array(entries[name])[1]
        for name in ("set_ids", "columns", "n_rows")
    )
    sets = sets.select(["node", "set_id", "size", "copies"]).sort_by("set_id")
    set_indices = np.searchsorted(sets["set_id"].to_numpy(), set_ids)
    n_shared = np.bincount(set_indices, minlength=len(sets))
    min_overlap = -(-sets["size"].to_numpy() * least.numerator // least.denominator)
    prefix_lengths = n_shared - min_overlap + 1

    selected = np.flatnonzero(prefix_lengths[set_indices] > 0)
    selected = selected[
        np.lexsort((columns[selected], frequencies[selected], set_indices[selected]))
    ]
    columns = columns[selected]
    frequencies = frequencies[selected]
    sets, n_shared, prefix_lengths = (
        sets.filter(prefix_lengths > 0),
        n_shared[prefix_lengths > 0],
        prefix_lengths[prefix_lengths > 0],
    )

    # Near-duplicates differ in their rarest columns, but usually share the first column that is about as
    # frequent as their last prefix column. Clustering on that column keeps most links within a block.
    starts = arrays.offsets(n_shared)[:-1]
    is_rarer = 2 * frequencies < np.repeat(
        frequencies[starts + prefix_lengths - 1], n_shared
    )
    clusters = columns[starts + np.add.reduceat(is_rarer, starts, dtype=np.int64)]
    new_fields = {
        "columns": arrays.to_list_array(n_shared, columns),
        "head": prefix_lengths.astype(np.int32),
        "cluster": clusters,
    }
    new_fields["commonness"] = (
        1 + np.add.reduceat(frequencies - 1, starts) / sets["size"].to_numpy()
    )
    return pa.table({name: sets[name] for name in sets.column_names} | new_fields)


def _n_blocks() -> Column:
    """Return an aggregate expression for the number of blocks that a group of rows needs."""
    return ceil(
        greatest(count("*") / ROWS_PER_BLOCK, F.sum("size") / ENTRIES_PER_BLOCK)
    ).alias("n_blocks")


def _explode_prefix_columns() -> Column:
    return explode(F.slice("columns", 1, col("head"))).alias("column")


def _find_cluster_cores(matrix: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Return the rows with a similarity of at least ``min_similarity`` to a centre, which identifies their ``core``.

    Each cluster that spans several blocks uses its row with the highest ``commonness`` as its centre. A row is
    compared with only one centre: of those that share a prefix column with it, the one with the largest cluster.
    """
    centre_id = max_by("set_id", struct("commonness", "set_id")).alias("set_id")
    large_clusters = (
        matrix.groupBy("cluster")
        .agg(_n_blocks(), centre_id)
        .filter(col("n_blocks") > 1)
        .drop("cluster")
    )
    centres = join_lookup(matrix, large_clusters, ["set_id"], "inner").withColumn(
        "core", xxhash64("set_id")
    )
    centres = materialize_to_storage(centres, "centres")

    best_centre = F.max("offer").alias("offer")
    centre_index = (
        centres.select(
            _explode_prefix_columns(), struct("n_blocks", "core").alias("offer")
        )
        .groupBy("column")
        .agg(best_centre)
    )
    candidates = join_lookup(
        matrix.select("set_id", _explode_prefix_columns()),
        centre_index,
        ["column"],
        "inner",
    )
    assignments = materialize_to_storage(
        candidates.groupBy("set_id").agg(best_centre).select("set_id", "offer.core"),
        "chosen-centres",
    )

    rows = join_lookup(matrix, assignments, ["set_id"], "inner")
    rows = join_lookup(
        rows,
        centres.select("core", struct("size", "columns").alias("centre")),
        ["core"],
        "inner",
    )
    overlap, (numerator, denominator) = (
        F.size(array_intersect("columns", "centre.columns")),
        min_similarity.as_integer_ratio(),
    )
    core_rows = rows.filter(
        overlap.cast("long") * (numerator + denominator)
        >= (col("size") + col("centre.size")) * numerator
    )
    return materialize_to_storage(
        core_rows.select("set_id", "core", "node", "copies"), "cores"
    )


def _core_star_edges(cores: DataFrame) -> DataFrame:
    """Return an edge from each core row to the core's smallest node, with the document count of the core's other rows."""
    totals = cores.groupBy("core").agg(
        F.min("node").alias("root"), F.sum("copies").alias("n_documents")
    )
    n_links = (col("n_documents") - col("copies")).alias("n_links")
    return join_lookup(cores, totals, ["core"], "inner").select("node", "root", n_links)


def _tiles(matrix: DataFrame, cores: DataFrame, least: Fraction) -> DataFrame:
    """Replicate each row to every tile where it may have a link, with its ``side`` of the tile (0 on the diagonal).

    Each core becomes a separate cluster, whose rows are compared only with other clusters.
    """
    is_core = col("core").isNotNull()
    rows = join_lookup(matrix, cores.select("set_id", "core"), ["set_id"])
    rows = rows.withColumn("cluster", coalesce("core", "cluster"))
    clusters = materialize_to_storage(
        rows.groupBy("cluster").agg(_n_blocks()), "clusters"
    )
    rows = join_lookup(rows, clusters, ["cluster"], "inner").withColumn(
        "home", struct("cluster", "n_blocks")
    )

    prefixes = materialize_to_storage(
        rows.select("set_id", "size", "home", _explode_prefix_columns()), "row-heads"
    )
    clusters_by_column = (
        prefixes.groupBy("column", col("home").alias("away"))
        .agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))
        .groupBy("column")
        .agg(collect_list(struct("away", "smallest", "largest")).alias("holders"))
        .filter(F.size("holders") > 1)
    )
    size, (numerator, denominator) = col("size"), least.as_integer_ratio()
    size_filter = (col("smallest") * numerator <= size * denominator) & (
        size * numerator <= col("largest") * denominator
    )
    candidate_clusters = (
        join_lookup(prefixes, clusters_by_column, ["column"], "inner")
        .select("set_id", "size", "home", inline("holders"))
        .filter(size_filter & (col("away") != col("home")))
        .groupBy("set_id")
        .agg(collect_set("away").alias("visits"))
    )

    routed = rows.join(candidate_clusters.hint("merge"), "set_id", "left")
    routed = routed.withColumn(
        "away", explode(array_append(coalesce("visits", array()), col("home")))
    )
    routed = routed.filter(~is_core | (col("away") != col("home")))
    routed = routed.withColumn(
        "block", explode(sequence(lit(0), col("away.n_blocks") - 1))
    )
    source_block = xxhash64("cluster", pmod("set_id", "n_blocks"))
    target_block = xxhash64("away.cluster", "block")
    tile = xxhash64(
        F.least(source_block, target_block), greatest(source_block, target_block)
    )
    side = (
        when(source_block < target_block, -1)
        .when(source_block > target_block, 1)
        .otherwise(0)
    )
    return routed.select(
        tile.alias("tile"), side.alias("side"), "node", "size", "copies", "columns"
    )


def _multiply_tiles(
    batches: Iterable[pa.RecordBatch], least: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield each linked row of a tile with the smallest node in its local component and its count of linked documents."""
    for rows in arrays.rebatch_by_group(batches, "tile"):
        sides, sizes, copies = (
            rows[name].to_numpy() for name in ("side", "size", "copies")
        )
        n_columns, columns = arrays.flatten_list_array(rows["columns"])
        starts, roots, n_links = (
            arrays.offsets(n_columns),
            np.arange(len(rows)),
            np.zeros(len(rows), dtype=np.int64),
        )
        for tile_start, tile_size in zip(*arrays.find_runs(rows["tile"].to_numpy())):
            tile_rows = np.arange(tile_start, tile_start + tile_size)
            left, right = (
                tile_rows[sides[tile_rows] <= 0],
                tile_rows[sides[tile_rows] >= 0],
            )
            if tile_size == 1 or not len(left) or not len(right):
                continue
            overlaps = _overlap_matrix(
                *(
                    _Block.of(starts[block], n_columns[block], columns)
                    for block in (left, right)
                )
            )
            scaled_min_overlap = (sizes[left, None] + sizes[right]) * least.numerator
            is_linked = (
                overlaps * (least.numerator + least.denominator) >= scaled_min_overlap
            )
            src, dst = np.nonzero(
                is_linked if sides[tile_start] else np.triu(is_linked, 1)
            )
            src, dst = left[src], right[dst]
            roots[tile_rows] = tile_start + find_local_roots(
                tile_size, src - tile_start, dst - tile_start
            )
            np.add.at(n_links, src, copies[dst])
            np.add.at(n_links, dst, copies[src])
        forest = pa.table(
            {"node": rows["node"], "root": rows["node"].take(roots), "n_links": n_links}
        )
        yield from forest.filter(n_links > 0).to_batches()


class _Block(NamedTuple):
    """A block of matrix rows in compressed sparse column form: each of the sorted ``columns`` has a slice of ``rows``."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    starts: np.ndarray
    heights: np.ndarray

    @classmethod
    def of(
        cls, row_starts: np.ndarray, row_sizes: np.ndarray, all_columns: np.ndarray
    ) -> "_Block":
        rows, entries = arrays.expand_ranges(row_starts, row_sizes)
        order = np.argsort(all_columns[entries])
        columns = all_columns[entries[order]]
        starts, column_counts = arrays.find_runs(columns)
        return cls(len(row_sizes), rows[order], columns[starts], starts, column_counts)

    def entries(self, column_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row of each entry in the given columns, and its column's position in ``column_indices``."""
        positions, entries = arrays.expand_ranges(
            self.starts[column_indices], self.heights[column_indices]
        )
        return self.rows[entries], positions

    def panel(self, column_indices: np.ndarray) -> np.ndarray:
        dense = np.zeros((self.n_rows, len(column_indices)), dtype=np.float32)
        dense[self.entries(column_indices)] = 1
        return dense


def _overlap_matrix(left: _Block, right: _Block) -> np.ndarray:
    """Compute the intersection size of every left and right row pair, summed over the columns in both blocks."""
    _, left_indices, right_indices = np.intersect1d(
        left.columns, right.columns, assume_unique=True, return_indices=True
    )
    overlaps = np.zeros((left.n_rows, right.n_rows), dtype=np.int64)
    is_dense = (
        left.heights[left_indices] * right.heights[right_indices]
        > DENSE_COLUMN_FRACTION * overlaps.size
    )

    left_rows, positions = left.entries(left_indices[~is_dense])
    right_columns = right_indices[~is_dense][positions]
    for left_entries, right_entries in arrays.expand_ranges_chunked(
        right.starts[right_columns], right.heights[right_columns]
    ):
        np.add.at(
            overlaps.reshape(-1),
            left_rows[left_entries] * right.n_rows + right.rows[right_entries],
            1,
        )

    dense_columns = np.flatnonzero(is_dense)
    for start in range(0, len(dense_columns), COLUMNS_PER_PANEL):
        panel_columns = dense_columns[start : start + COLUMNS_PER_PANEL]
        overlaps += (
            left.panel(left_indices[panel_columns])
            @ right.panel(right_indices[panel_columns]).T
        ).astype(np.int64)
    return overlaps
