"""Decision tree rules and statistics derived from a node table.

A node table has ``node_id, left_id, right_id, term_index, threshold, author``. The root has the
lowest id, and a node with a null in any split column is a leaf. A deep tree trained on a large
corpus is itself a large table, so all operations here stay distributed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from quillprint.functions.numbers import plain_decimal
from quillprint.operators.ranking import number_rows, top_k
from quillprint.runtime.sizing import broadcast_if_small
from quillprint.runtime.workspace import truncate_lineage

MAX_DEPTH = 30
INVALID_TREE_MESSAGE = (
    f"The node table is not one whole tree of at most {MAX_DEPTH} levels."
)

_SPLIT_COLUMNS = ("left_id", "right_id", "term_index", "threshold")


def is_split() -> Column:
    """Return a predicate that is true for split (non-leaf) nodes."""
    left, right, term, threshold = (F.col(name).isNotNull() for name in _SPLIT_COLUMNS)
    return left & right & term & threshold


def find_root_id(nodes: DataFrame) -> int | None:
    """Return the id of the root, or ``None`` for an empty table."""
    return nodes.agg(F.min("node_id")).collect()[0][0]


def with_node_terms(nodes: DataFrame, terms: DataFrame) -> DataFrame:
    """Add the ``term`` that each node splits on."""
    return nodes.join(
        broadcast_if_small(terms.select("term_index", "term")), "term_index", "left"
    )


def feature_usage(nodes: DataFrame, terms: DataFrame) -> DataFrame:
    """Count each feature's ``splits``, and its occurrences in the formatted tree as ``count``."""
    splits = (
        nodes.filter(is_split()).groupBy("term_index").agg(F.count("*").alias("splits"))
    )
    return splits.join(terms, "term_index").select(
        F.col("term").alias("feature_name"),
        "splits",
        (2 * F.col("splits")).alias("count"),
    )


def most_used_features(usage: DataFrame, n: int = 20) -> DataFrame:
    """Rank the ``n`` terms that the tree splits on most often."""
    return top_k(
        usage.select("feature_name", "count"), n, [F.desc("count"), "feature_name"]
    )


def with_paths(nodes: DataFrame, edge_label: Column) -> DataFrame:
    """Return the nodes reachable from the root, with their ``depth`` and ``path``.

    ``path`` holds one ``edge_label`` per edge, root first. The label is evaluated on the parent's
    columns and the ``goes_right`` flag. Paths double in length with each self-join (pointer
    jumping), so five joins cover the maximum depth.
    """
    root_id = F.lit(find_root_id(nodes)).cast("long")
    goes_right = F.explode(F.lit([False, True])).alias("goes_right")
    edges = nodes.filter(is_split()).select("*", goes_right)
    partial_paths = edges.select(
        F.when(F.col("goes_right"), F.col("right_id"))
        .otherwise(F.col("left_id"))
        .alias("start"),
        F.col("node_id").alias("reached"),
        F.array(edge_label).alias("path"),
    )
    for _ in range(MAX_DEPTH.bit_length()):
        partial_paths = _pointer_jump(truncate_lineage(partial_paths), root_id)

    depth_error = F.raise_error(INVALID_TREE_MESSAGE)
    paths = partial_paths.select(
        F.col("start").alias("node_id"),
        F.when(F.col("reached") == root_id, F.col("path"))
        .otherwise(depth_error)
        .alias("path"),
    )
    return (
        nodes.join(paths, "node_id", "left")
        .filter(F.col("path").isNotNull() | (F.col("node_id") == root_id))
        .withColumn("path", F.coalesce("path", F.array()))
        .withColumn("depth", F.size("path"))
    )


def format_tree_rules(nodes: DataFrame, terms: DataFrame) -> DataFrame:
    """Format the tree as indented rules with term names: ``line_no, node_id, depth, line``."""
    paths = with_paths(
        with_node_terms(nodes, terms), F.when(F.col("goes_right"), "R").otherwise("L")
    )

    def format_branch(keyword: str, operator: str) -> Column:
        template = f"{keyword} (feature (%d) [%s] {operator} %s)"
        return F.format_string(
            template, "term_index", "term", plain_decimal(F.col("threshold"))
        )

    has_integer_labels = isinstance(nodes.schema["author"].dataType, IntegralType)
    prediction = F.format_string(
        "Predict: %s.0" if has_integer_labels else "Predict: %s", "author"
    )
    statements = F.when(
        is_split(),
        F.create_map(
            F.lit("L"),
            format_branch("If", "<="),
            F.lit("R"),
            format_branch("Else", ">"),
        ),
    ).otherwise(F.create_map(F.lit("L"), prediction))

    # The sort key is the node's L/R path plus the line's branch, so a line precedes its subtree.
    lines = paths.select("*", F.explode(statements).alias("turn", "statement")).select(
        F.concat(F.array_join("path", ""), "turn").alias("turns"),
        "node_id",
        "depth",
        F.concat(F.repeat(F.lit(" "), F.col("depth") + 2), "statement").alias("line"),
    )
    return number_rows(truncate_lineage(lines), ["turns"], "line_no").select(
        (F.col("line_no") + 1).cast("int").alias("line_no"), "node_id", "depth", "line"
    )


def format_leaf_rules(nodes: DataFrame, terms: DataFrame) -> DataFrame:
    """Format each leaf as one ``rule``: its root-to-leaf conditions joined by ``AND``."""
    operator = F.when(F.col("goes_right"), ">").otherwise("<=")
    condition = F.format_string(
        "[%s] %s %s", "term", operator, plain_decimal(F.col("threshold"))
    )
    leaves = with_paths(with_node_terms(nodes, terms), condition).filter(~is_split())
    return leaves.select(
        F.col("node_id").alias("leaf_id"),
        F.col("author").alias("prediction"),
        "depth",
        F.array_join("path", " AND ").alias("rule"),
    )


def compute_node_stats(nodes: DataFrame, leaf_assignments: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_correct`` and Gini ``impurity`` for every node.

    ``leaf_assignments`` has the ``author`` and ``leaf_id`` of each passage. Passages are
    pre-aggregated per leaf, and only those counts are rolled up to the ancestors.
    """
    leaf_counts = leaf_assignments.groupBy(
        "leaf_id", F.col("author").alias("writer")
    ).count()
    paths = with_paths(nodes, F.col("node_id")).select(
        F.col("node_id").alias("leaf_id"),
        F.array_append("path", F.col("node_id")).alias("path"),
    )
    node_counts = (
        leaf_counts.join(paths, "leaf_id")
        .select(F.explode("path").alias("node_id"), "writer", "count")
        .groupBy("node_id", "writer")
        .agg(F.sum("count").alias("n"))
    )
    n = F.coalesce("n", F.lit(0))
    return (
        nodes.join(node_counts, "node_id", "left")
        .groupBy("node_id")
        .agg(
            F.sum(n).alias("n_rows"),
            F.sum(F.when(F.col("writer") == F.col("author"), n).otherwise(0)).alias(
                "n_correct"
            ),
            (1 - F.sum(F.pow("n", 2)) / F.pow(F.sum("n"), 2)).alias("impurity"),
        )
    )


def _pointer_jump(paths: DataFrame, root_id: Column) -> DataFrame:
    # A complete path joins to itself rather than to the root, which would be a hot key. A path
    # that ends at an orphan node has no match and is dropped by the inner join.
    at_root = F.col("reached") == root_id
    ancestor_paths = paths.toDF("joint", "summit", "upper_path")
    join_key = F.when(at_root, F.col("start")).otherwise(F.col("reached"))
    return (
        paths.withColumn("joint", join_key)
        .join(ancestor_paths, "joint")
        .select(
            "start",
            F.col("summit").alias("reached"),
            F.when(at_root, F.col("path"))
            .otherwise(F.concat("upper_path", "path"))
            .alias("path"),
        )
    )
