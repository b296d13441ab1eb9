"""Build near-duplicate clusters from per-tile links without materializing the matching pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from transitlake.operators.graphs import connected_components
from transitlake.operators.joins import look_up
from transitlake.storage.scratch import materialize, save

TILE_LINKS_SCHEMA = "node binary, root binary, links long"


class TileLinks:
    """A tile's links, stored as counts and a union-find forest with at most one row per node."""

    def __init__(self, nodes: pa.Array | pa.ChunkedArray, copies: np.ndarray) -> None:
        self._nodes = nodes.cast(pa.binary())
        self._copies = copies
        self._links = np.zeros(len(nodes), np.int64)
        self._roots = np.arange(len(nodes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link the nodes at these indices. Each pair must be added only once across all tiles."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        roots = self._roots
        while (needs_merge := roots[left] != roots[right]).any():
            left = roots[left[needs_merge]]
            right = roots[right[needs_merge]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != roots[roots]).any():
                roots[:] = roots[roots]

    def table(self) -> pa.Table:
        linked_idx = np.flatnonzero(self._links)
        nodes = self._nodes.take(linked_idx)
        roots = self._nodes.take(self._roots[linked_idx])
        return pa.table(
            {"node": nodes, "root": roots, "links": self._links[linked_idx]}
        )


def build_duplicate_clusters(
    members_df: DataFrame, tile_links_df: DataFrame
) -> DataFrame:
    """Return one row per `node` whose member rows have any links, including to each other.

    `members_df` holds the `id` and `key` of every linkable row, and the `node` that represents it in
    the tiles. The result has the link count per member row (`n_links`), the smallest id in the
    connected component (`component_id`), and the key of the row with that id (`component_key`).
    """
    edges = save(tile_links_df)
    components_df = connected_components(edges.rows.select("node", "root"))
    sort_key = struct(col("id").isNull().alias("is_null"), "id", "key").alias("least")
    combined_df = (
        members_df.select("node", sort_key, lit(1).cast("long").alias("links"))
        .unionByName(edges.rows.select("node", "links"), allowMissingColumns=True)
        .unionByName(components_df, allowMissingColumns=True)
    )
    linked_nodes = save(
        combined_df.groupBy("node")
        .agg(
            (F.sum("links") - 1).alias("n_links"),
            F.min("least").alias("least"),
            coalesce(F.min("component"), "node").alias("component"),
        )
        .filter("n_links > 0")
    )
    representatives_df = linked_nodes.rows.groupBy("component").agg(
        F.min("least").alias("leader")
    )
    clusters_df = materialize(
        look_up(linked_nodes.rows, representatives_df, "component", "left").selectExpr(
            "node",
            "n_links",
            "leader.id AS component_id",
            "leader.key AS component_key",
        )
    )
    edges.discard()
    linked_nodes.discard()
    return clusters_df
