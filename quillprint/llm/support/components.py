"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillprint.llm.support.frames import salted_join
from quillprint.llm.support.scratch import ScratchSpace


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the ``root`` of its component.

    The root is the smallest node in the component. Self-loops are ignored. Even a long chain
    converges in a logarithmic number of iterations, and the edge count never increases.
    """
    node = F.col("node")
    neighbor = F.col("other")
    root = F.col("root")
    stale_dfs: list[DataFrame] = []
    for is_large_star in itertools.cycle((True, False)):
        pairs = edges.toDF("node", "other").filter(node != neighbor)
        high = F.greatest(node, neighbor).alias("node")
        low = F.least(node, neighbor).alias("other")
        high_to_low = scratch.write(pairs.select(high, low).distinct())
        low_to_high = high_to_low.select(neighbor.alias("node"), node.alias("other"))
        scratch.drop(*stale_dfs)

        by_node = high_to_low.union(low_to_high).groupBy("node")
        nodes = scratch.write(
            by_node.agg(
                F.least(node, F.min(neighbor)).alias("root"),
                F.count("*").alias("degree"),
            )
        )
        if nodes.filter((root != node) & (F.col("degree") > 1)).isEmpty():
            return nodes.select("node", "root")

        joined = salted_join(
            low_to_high if is_large_star else high_to_low,
            nodes,
            "node",
            "degree",
            neighbor,
        )
        edges = joined.select(neighbor, root)
        if not is_large_star:
            edges = edges.union(nodes.select(node, root))
        stale_dfs = [high_to_low, nodes]
