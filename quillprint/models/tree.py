"""Inference with a decision tree that is stored as a node table."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillprint.functions.sparse import SparseRows
from quillprint.operators.lookup import join_lookup
from quillprint.operators.tree_rules import (
    MAX_DEPTH,
    INVALID_TREE_MESSAGE,
    is_split,
    with_paths,
)
from quillprint.runtime.sizing import is_broadcastable
from quillprint.runtime.workspace import materialize

LEAF = -1

# A tree too large to broadcast is cut at this depth, which limits each part to 65,535 nodes.
CUT_DEPTH = MAX_DEPTH // 2

# Rows that reach the same subtree are processed in chunks of about this many cells.
_MAX_CHUNK_CELLS = 4_000_000


class TreeModel:
    """A decision tree. A passage goes left if its value for the node's term is <= the threshold."""

    def __init__(self, table: DataFrame):
        self.table = table

    def predict(self, vectors: DataFrame) -> DataFrame:
        """Add the ``leaf_id`` reached, its ``depth``, and its author as ``prediction``.

        No shuffle is needed unless the tree is too large to broadcast.
        """
        if self._shared is None:
            return self._walk_in_parts(vectors)
        return self._walk_in_place(vectors, self._shared)

    def _walk_in_place(
        self, vectors: DataFrame, broadcast_tree: Broadcast
    ) -> DataFrame:
        author_type = self.table.schema["author"].dataType.simpleString()

        @F.arrow_udf(f"struct<leaf_id: long, depth: int, prediction: {author_type}>")
        def predict_leaf(batch: pa.Array) -> pa.Array:
            return _predict_leaves(batch, *broadcast_tree.value)

        return vectors.withColumn("leaf", predict_leaf("vector")).select(
            *vectors.columns, "leaf.*"
        )

    @cached_property
    def _nodes(self) -> DataFrame:
        """The nodes with nulls filled: a leaf has the ``LEAF`` sentinel and is its own child."""
        leaf_defaults = {
            "term_index": F.lit(LEAF),
            "threshold": F.lit(0.0),
            "left_id": F.col("node_id"),
            "right_id": F.col("node_id"),
        }
        split_cols = [
            F.when(is_split(), F.col(n)).otherwise(x).alias(n)
            for n, x in leaf_defaults.items()
        ]
        return self.table.select(
            "node_id", F.col("author").alias("prediction"), *split_cols
        )

    @cached_property
    def _shared(self) -> Broadcast | None:
        return _broadcast_tree(self._nodes) if is_broadcastable(self._nodes) else None

    @cached_property
    def _parts(self) -> tuple[Broadcast, DataFrame]:
        """The broadcast top of the tree, and the subtrees at its leaves, keyed by ``root``."""
        node_paths = with_paths(self.table, F.col("node_id"))
        root = F.coalesce(F.get("path", CUT_DEPTH), "node_id").alias("root")
        nodes = materialize(
            self._nodes.join(node_paths.select("node_id", "depth", root), "node_id")
        )
        depth = F.col("depth")
        is_cut = F.col("depth") == CUT_DEPTH
        leaf_values = {
            "term_index": F.lit(LEAF),
            "left_id": F.col("root"),
            "right_id": F.col("root"),
        }
        pruned_cols = {
            name: F.when(is_cut, x).otherwise(F.col(name))
            for name, x in leaf_values.items()
        }
        subtree_nodes = nodes.filter(
            (depth >= CUT_DEPTH) | (F.col("term_index") == LEAF)
        )
        return (
            _broadcast_tree(nodes.filter(depth <= CUT_DEPTH).withColumns(pruned_cols)),
            subtree_nodes,
        )

    def _walk_in_parts(self, vectors: DataFrame) -> DataFrame:
        """Traverse the broadcast top, then cogroup rows with their subtree in a single shuffle."""
        top_tree, subtree_nodes = self._parts
        routed = materialize(self._walk_in_place(vectors, top_tree))
        n_chunks = F.ceil(F.sum(F.size("vector.indices") + 1) / _MAX_CHUNK_CELLS).alias(
            "n_shares"
        )
        chunk_counts = materialize(routed.groupBy("leaf_id").agg(n_chunks))
        input_cols = vectors.columns

        def traverse_subtree(rows: pa.Table, nodes: pa.Table) -> pa.Table:
            leaves = _predict_leaves(
                rows["vector"].combine_chunks(),
                *_nodes_to_arrays(nodes.sort_by("depth")),
            )
            leaf_ids, depths, predictions = leaves.flatten()
            leaf_arrays = [leaf_ids, pc.add(rows["depth"], depths), predictions]
            return pa.table(
                rows.select(input_cols).columns + leaf_arrays,
                [*input_cols, *leaves.type.names],
            )

        salt = F.pmod(F.xxhash64(*input_cols), F.col("n_shares"))
        rows = join_lookup(routed, chunk_counts, ["leaf_id"]).withColumn("share", salt)
        all_salts = F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1))
        subtrees = join_lookup(
            subtree_nodes, chunk_counts.toDF("root", "n_shares"), ["root"]
        )
        subtrees = subtrees.withColumn("share", all_salts).groupBy("root", "share")
        cogrouped = rows.groupBy("leaf_id", "share").cogroup(subtrees)
        return cogrouped.applyInArrow(traverse_subtree, routed.schema)


def _broadcast_tree(nodes: DataFrame) -> Broadcast:
    return nodes.sparkSession.sparkContext.broadcast(
        _nodes_to_arrays(nodes.toArrow().sort_by("node_id"))
    )


def _nodes_to_arrays(nodes: pa.Table) -> tuple:
    """Convert nodes (root first) to ids, authors and the arrays that ``traverse_tree`` takes."""
    names = ("node_id", "prediction", "term_index", "threshold", "left_id", "right_id")
    ids, authors, terms, thresholds, *child_ids = (
        nodes[name].combine_chunks() for name in names
    )
    children = [pc.index_in(child, value_set=ids) for child in child_ids]
    if not len(ids) or any(child.null_count for child in children):
        raise ValueError(INVALID_TREE_MESSAGE)
    return (
        ids,
        authors,
        *(column.to_numpy() for column in (terms, thresholds, *children)),
    )


def _predict_leaves(
    vectors: pa.Array, ids: pa.Array, authors: pa.Array, *tree_arrays: np.ndarray
) -> pa.Array:
    leaf_indices, depths = traverse_tree(SparseRows.from_arrow(vectors), *tree_arrays)
    columns = [ids.take(leaf_indices), pa.array(depths), authors.take(leaf_indices)]
    return pa.StructArray.from_arrays(columns, ["leaf_id", "depth", "prediction"])


def traverse_tree(
    rows: SparseRows,
    terms: np.ndarray,
    thresholds: np.ndarray,
    left_children: np.ndarray,
    right_children: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node index and depth of each row's leaf. Index 0 is the root."""
    stride = 1 + max(rows.indices.max(initial=0), terms.max())
    cell_keys = np.append(
        rows.row_of_cell() * stride + rows.indices, len(rows) * stride
    )
    values = np.append(rows.values, 0)

    node_indices = np.zeros(len(rows), np.int64)
    depths = np.zeros(len(rows), np.int32)
    active_rows = np.arange(len(rows))
    for _ in range(MAX_DEPTH + 1):
        active_rows = active_rows[terms[node_indices[active_rows]] != LEAF]
        if not len(active_rows):
            return node_indices, depths
        nodes = node_indices[active_rows]
        lookup_keys = active_rows * stride + terms[nodes]
        positions = np.searchsorted(cell_keys, lookup_keys)
        term_values = np.where(
            cell_keys[positions] == lookup_keys, values[positions], 0
        )
        node_indices[active_rows] = np.where(
            term_values <= thresholds[nodes],
            left_children[nodes],
            right_children[nodes],
        )
        depths[active_rows] += 1
    raise ValueError(INVALID_TREE_MESSAGE)
