"""Exact Jaccard similarity self-join on word shingles, using a blocked sparse matrix product.

Given the text-by-shingle incidence matrix A, the product A @ A.T holds all intersection sizes.
Set size bounds determine which parts of it can reach the threshold, and only those are computed:

1. Identical texts share a row, and shingles that occur in only one text are dropped.
2. A row is pruned if it has fewer remaining shingles than the minimum overlap for a link.
3. A row is *tight* if enough shingles remain for it to link with an identical row. Identical tight
   rows, such as the same page with different dates, are merged. Two non-tight rows can never link.
4. Prefix filtering: linked rows must share a shingle in their prefixes, the few rarest shingles of
   each (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007). Common passages appear
   in few prefixes.
5. Rows are partitioned into bounded-size blocks, with similar rows usually in the same block. A row
   is sent to the tile pairing its block with another only if that block contains one of its prefix
   shingles.

Each pair belongs to exactly one tile, which emits link counts and a spanning forest, not pairs.
"""

import hashlib
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from transitlake.errors import UsageError
from transitlake.llm import arrays
from transitlake.llm.links import TILE_LINKS_SCHEMA, TileLinks, build_duplicate_clusters
from transitlake.llm.routing import resolve_duplicate_keys
from transitlake.llm.shards import Shard, count_shards, map_shards
from transitlake.llm.text import Words, text_key
from transitlake.operators.joins import look_up
from transitlake.storage.scratch import materialize, save
from transitlake.tuning import Limit

BLOCK_TEXTS = Limit("spark.transitlake.llm.blockTexts", 500)
# Most tiles have only two rows, so tiles are batched up to the weight of this many full blocks.
_BLOCKS_PER_BATCH = 4
# Minimum weight of a row, in entries, so that a block is bounded in both rows and entries.
_ENTRIES_PER_ROW = 512
# Dense multiplication is cheaper for columns that touch more than this fraction of a tile's cells.
_DENSE_THRESHOLD = 1 / 200
_PANEL_COLUMNS = 512
_PAIRS_PER_BATCH = 1_000_000
_MATRIX_SCHEMA = (
    "key binary, node binary, copies long, size long, anchor long, is_tight boolean,"
    " prefix array<long>, entries binary"
)


def jaccard_join(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row of `docs`.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    `threshold`. ASCII letters are lowercased, and shingles are compared by 64-bit hash.
    `component_id` is the minimum id in the connected component, and `n_links` is the number of
    other rows that are directly linked.

    A text with fewer than `shingle_words` words forms a single shingle. Null or blank texts have no
    shingles and no links. Texts are never truncated. Duplicate rows link to each other, and rows
    that share only an id are treated as separate documents. A null id is used as `component_id`
    only if the component has no non-null id. Other columns are ignored, and empty input returns an
    empty result.
    """
    members, clusters = _cluster_documents(docs, threshold, shingle_words)
    return look_up(members, clusters, "node", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one row with the minimum id per `jaccard_join` component, preserving all columns."""
    members, clusters = _cluster_documents(docs, threshold, shingle_words)
    duplicate_keys = materialize(
        look_up(members.select("key", "node"), clusters, "node").distinct()
    )
    is_representative = expr("key = component_key AND row.doc_id <=> component_id")
    return resolve_duplicate_keys(docs, text_key(), duplicate_keys, is_representative)


def _cluster_documents(
    docs: DataFrame, threshold: float, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `doc_id`, `key`, `node` and `size`, and the nodes' duplicate clusters."""
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise UsageError(
            "the threshold must be in (0, 1] and a shingle must have a word"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    keyed_docs = save(
        docs.select("doc_id", text_key(), octet_length("text").alias("bytes")),
        bytes=F.sum("bytes"),
    )
    matrix = save(
        map_shards(
            docs,
            count_shards(docs, keyed_docs.metrics["bytes"]),
            lambda words: _hash_shingles(words, shingle_words)[0],
            lambda shard: _build_matrix_rows(shard, shingle_words, min_similarity),
            _MATRIX_SCHEMA,
        )
    )
    members = materialize(
        look_up(
            keyed_docs.rows.drop("bytes"),
            matrix.rows.select("key", "node", "size"),
            "key",
            "left",
        )
    )
    tile_links = (
        _tiles(matrix.rows.filter("anchor IS NOT NULL"))
        .groupBy("batch")
        .applyInArrow(
            lambda tiles: _find_tile_links(tiles, min_similarity), TILE_LINKS_SCHEMA
        )
    )
    clusters = build_duplicate_clusters(
        members.filter("size > 0").withColumnRenamed("doc_id", "id"), tile_links
    )
    keyed_docs.discard()
    matrix.discard()
    return members, clusters


def _hash_shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes and the per-text offsets."""
    words = Words(pc.ascii_lower(words.vocabulary), words.codes, words.bounds)
    word_counts = np.diff(words.bounds)
    starts = np.flatnonzero(
        words.room >= np.repeat(np.minimum(word_counts, length), word_counts)
    )
    hashes = words.hashes(length)[starts]
    offsets = starts.searchsorted(words.bounds)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    unique_indices = arrays.runs(hashes, arrays.offsets_to_row_indices(offsets))[:-1]
    return hashes[unique_indices], unique_indices.searchsorted(offsets)


def _build_matrix_rows(
    shard: Shard, shingle_words: int, min_similarity: Fraction
) -> pa.Table:
    """Return each text's shingle count and, for link candidates, shared shingles, rarest first."""
    hashes, offsets = _hash_shingles(shard.words, shingle_words)
    frequency = shard.frequency(hashes)
    row_idx = arrays.offsets_to_row_indices(offsets)
    sizes = np.diff(offsets)
    min_overlap = -(-sizes * min_similarity.numerator // min_similarity.denominator)
    shared_counts = np.bincount(row_idx[frequency > 1], minlength=len(sizes))
    candidate_mask = (shared_counts >= min_overlap) & (sizes > 0)

    entry_indices = np.flatnonzero((frequency > 1) & candidate_mask[row_idx])
    entries = hashes[
        entry_indices[np.lexsort((frequency[entry_indices], row_idx[entry_indices]))]
    ].view(np.int64)
    offsets = arrays.lengths_to_offsets(shared_counts * candidate_mask)
    prefix_lengths = (shared_counts - min_overlap + 1) * candidate_mask
    prefixes = entries[arrays.concat_ranges(offsets[:-1], prefix_lengths)]
    # Use the maximum hash of a row's most frequent shingles as its blocking key, since similar
    # rows usually share it.
    anchors = [
        entries[end - count : end].max() if is_candidate else None
        for end, count, is_candidate in zip(offsets[1:], min_overlap, candidate_mask)
    ]
    is_tight = candidate_mask & (
        shared_counts * min_similarity.denominator
        >= (2 * sizes - shared_counts) * min_similarity.numerator
    )
    nodes = shard.keys.to_pylist()
    for row_idx in np.flatnonzero(is_tight):
        content = np.append(
            entries[offsets[row_idx] : offsets[row_idx + 1]], sizes[row_idx]
        )
        nodes[row_idx] = hashlib.blake2b(content, digest_size=16).digest()
    return pa.table(
        {
            "key": shard.keys,
            "node": pa.array(nodes, pa.binary()),
            "copies": shard.copies,
            "size": sizes,
            "anchor": pa.array(anchors, pa.int64()),
            "is_tight": is_tight,
            "prefix": arrays.to_lists(
                prefixes, arrays.lengths_to_offsets(prefix_lengths)
            ),
            "entries": arrays.to_binary(entries, offsets),
        }
    )


def _tiles(matrix: DataFrame) -> DataFrame:
    """Replicate each distinct row to every tile (block pair `low`, `high`) where it may link."""
    block_capacity = BLOCK_TEXTS.of(matrix) * _ENTRIES_PER_ROW
    weight = greatest("size", lit(_ENTRIES_PER_ROW))
    nodes = materialize(
        matrix.groupBy("node", "size", "anchor", "is_tight").agg(
            F.min("key").alias("key"), F.sum("copies").alias("copies")
        )
    )
    blocking_keys = ["anchor", "is_tight"]
    slice_counts = nodes.groupBy(blocking_keys).agg(
        ceil(F.sum(weight) / block_capacity).alias("slices")
    )
    # Blocks of tight rows have odd ids.
    block_expr = "shiftleft(xxhash64(anchor, pmod(xxhash64(key), slices)), 1) | int(is_tight) AS block"
    block_assignments = look_up(nodes, slice_counts, blocking_keys, "left").selectExpr(
        "key", block_expr
    )
    routed_nodes = save(
        nodes.join(
            _with_candidate_blocks(
                block_assignments.join(matrix.select("key", "prefix"), "key")
            ),
            "key",
        ),
        weight=F.sum(weight * size("others")),
    )
    num_batches = (routed_nodes.metrics["weight"] or 0) // (
        _BLOCKS_PER_BATCH * block_capacity
    ) + 1
    return (
        routed_nodes.rows.join(matrix.select("key", "entries"), "key")
        .withColumn("other", explode("others"))
        .select(
            least("block", "other").alias("low"),
            greatest("block", "other").alias("high"),
            (col("block") > col("other")).alias("is_high"),
            "node",
            "copies",
            "size",
            "entries",
        )
        .withColumn("batch", pmod(xxhash64("low", "high"), num_batches))
    )


def _with_candidate_blocks(rows: DataFrame) -> DataFrame:
    """Return each row's `block` and, in `others`, all blocks it may link to, including its own."""
    prefixes = rows.select("key", "block", explode("prefix").alias("shingle"))
    cross_block_shingles = (
        prefixes.groupBy("shingle")
        .agg(sort_array(collect_set("block")).alias("blocks"))
        .filter("size(blocks) > 1")
        .selectExpr("*", "filter(blocks, block -> block & 1 = 1) AS tight_blocks")
    )
    candidate_blocks = "if(block & 1 = 1, ifnull(blocks, array(block)), tight_blocks)"
    return (
        look_up(prefixes, cross_block_shingles, "shingle", "left")
        .groupBy("key", "block")
        .agg(
            expr(f"array_distinct(flatten(collect_set({candidate_blocks}))) AS others")
        )
    )


def _find_tile_links(tiles: pa.Table, min_similarity: Fraction) -> pa.Table:
    """Find the links in each tile, either within a single block or between two blocks."""
    tiles = tiles.sort_by([(name, "ascending") for name in ("low", "high", "is_high")])
    low, high, sizes = (tiles[name].to_numpy() for name in ("low", "high", "size"))
    is_high = tiles["is_high"].to_numpy()
    entries, offsets = arrays.from_binary(tiles["entries"], np.int64)
    links = TileLinks(tiles["node"], tiles["copies"].to_numpy())
    for start, end in pairwise(arrays.runs(low, high).tolist()):
        num_low_rows = np.count_nonzero(~is_high[start:end])
        high_start = 0 if low[start] == high[start] else num_low_rows
        tile_offsets = offsets[start : end + 1]
        overlaps = _count_overlaps(
            entries[tile_offsets[0] : tile_offsets[-1]],
            tile_offsets,
            num_low_rows,
            high_start,
        )
        left, right = np.nonzero(overlaps)
        intersection = overlaps[left, right]
        left = left + start
        right = right + start + high_start
        union = sizes[left] + sizes[right] - intersection
        is_link = (
            intersection * min_similarity.denominator
            >= union * min_similarity.numerator
        ) & (left < right)
        links.add(left[is_link], right[is_link])
    return links.table()


def _count_overlaps(
    entries: np.ndarray, offsets: np.ndarray, num_low_rows: int, high_start: int
) -> np.ndarray:
    """Count overlaps between the first `num_low_rows` rows and the rows from `high_start` on."""
    order = np.argsort(entries)
    height = len(offsets) - 1
    rows = arrays.offsets_to_row_indices(offsets)[order]
    columns = arrays.offsets_to_row_indices(arrays.runs(entries[order]))
    in_low = rows < num_low_rows
    in_high = rows >= high_start
    width = columns[-1] + 1
    return _multiply_blocks(
        _IncidenceBlock(rows[in_low], columns[in_low], num_low_rows, width),
        _IncidenceBlock(
            rows[in_high] - high_start, columns[in_high], height - high_start, width
        ),
    )


class _IncidenceBlock:
    """Compressed sparse column (CSC) incidence matrix block. Entries must be sorted by column."""

    def __init__(
        self, rows: np.ndarray, columns: np.ndarray, height: int, width: int
    ) -> None:
        self.height, self._rows = height, rows
        self.counts = np.bincount(columns, minlength=width)
        self._starts = arrays.lengths_to_offsets(self.counts)

    def rows_of(self, columns: np.ndarray) -> np.ndarray:
        return self._rows[
            arrays.concat_ranges(self._starts[columns], self.counts[columns])
        ]

    def dense(self, columns: np.ndarray) -> np.ndarray:
        panel = np.zeros((self.height, len(columns)), np.float32)
        panel[
            self.rows_of(columns),
            np.repeat(np.arange(len(columns)), self.counts[columns]),
        ] = 1
        return panel


def _multiply_blocks(left: _IncidenceBlock, right: _IncidenceBlock) -> np.ndarray:
    """Compute the overlap of each left row with each right row, in bounded-size batches."""
    overlaps = np.zeros((left.height, right.height), np.int64)
    pair_counts = left.counts * right.counts
    is_dense = pair_counts > overlaps.size * _DENSE_THRESHOLD
    dense_columns = np.flatnonzero(is_dense)
    sparse_columns = np.flatnonzero(~is_dense & (pair_counts > 0))
    for start in range(0, len(dense_columns), _PANEL_COLUMNS):
        panel = dense_columns[start : start + _PANEL_COLUMNS]
        overlaps += (left.dense(panel) @ right.dense(panel).T).astype(np.int64)
    for batch in arrays.batch_by_weight(pair_counts[sparse_columns], _PAIRS_PER_BATCH):
        columns = sparse_columns[batch]
        entry_columns = np.repeat(columns, left.counts[columns])
        left_rows = np.repeat(
            left.rows_of(columns).astype(np.int64), right.counts[entry_columns]
        )
        np.add.at(
            overlaps.ravel(), left_rows * right.height + right.rows_of(entry_columns), 1
        )
    return overlaps
