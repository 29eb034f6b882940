"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue of its documents, reshuffled every epoch. A document's virtual finish time is
the cumulative size of its queue up to and including it, divided by the source's weight. Sorting all
documents by finish time interleaves the sources so that every prefix of the mix follows the
weights. The mix is the longest prefix within the budget. When a queue is exhausted, its share is
redistributed to the other sources in proportion to their weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillprint.llm.support.frames import (
    temp_column_name,
    with_running_totals,
    salted_join,
)
from quillprint.llm.support.scratch import ScratchSpace, keep
from quillprint.llm.support.texts import WORD_PATTERN


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    with ScratchSpace(docs.sparkSession) as scratch:
        order = [F.asc_nulls_last("source")]
        ranked = with_running_totals(
            docs.select("source").distinct(), order, {"n": F.lit(1)}, scratch
        )
        weight = F.lit(list(map(float, weights)))[(F.col("n") - 1) % len(weights)]
        return keep(ranked.select("source", weight.alias("weight")))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how often, and at which positions, each ``doc_id, source, size`` row is sampled.

    ``weights`` has ``source, weight``. The budget is ``budget_ratio`` times the total size. Adds:

    - ``source_size`` and ``target``: the source's total size and its share of the budget. A target
      is capped at ``max_epochs`` times the size, and the excess goes to the other sources.
    - ``positions``: the row's zero-based positions in the mix.
    - ``taken``: the row's size times the number of its positions.

    Documents are never split, so each source ends within about one document of its target. A null
    source is treated like any other, and duplicate rows are sampled independently. Rows without a
    positive size and sources without a positive weight are never sampled. Ties are broken by
    source. The result is deterministic.
    """
    if budget_ratio < 0 or max_epochs < 1:
        raise ValueError("budget_ratio must be at least 0, and max_epochs at least 1.")
    row_id_col = temp_column_name("row")
    result_col = temp_column_name("found")
    docs_with_id = keep(docs.withColumn(row_id_col, F.monotonically_increasing_id()))
    size = F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size")
    items = docs_with_id.select(
        F.col(row_id_col).alias("row"), "doc_id", _source_join_key(), size
    )

    with ScratchSpace(docs.sparkSession) as scratch:
        queues, budget = _compute_source_targets(
            items, weights, budget_ratio, max_epochs, scratch
        )
        items = scratch.write(
            salted_join(items, queues, "queue", "n_rows", F.col("row"))
        )
        samples = _schedule_samples(items, max_epochs, seed, scratch).filter(
            F.col("spent") <= budget
        )
        positions = samples.groupBy("row").agg(
            F.collect_list(F.col("n") - 1).alias("positions")
        )
        plan = items.join(positions.hint("merge"), "row", "left")
        result = F.struct("source_size", "target", "positions")
        plan = keep(plan.select("row", result).toDF(row_id_col, result_col))

    sorted_positions = F.sort_array(
        F.coalesce(F.col(result_col)["positions"], F.array().cast("array<long>"))
    )
    columns = {
        "source_size": F.col(result_col)["source_size"],
        "target": F.col(result_col)["target"],
        "positions": sorted_positions,
        "taken": F.size(sorted_positions) * size,
    }
    return (
        docs_with_id.join(plan.hint("merge"), row_id_col)
        .withColumns(columns)
        .drop(row_id_col, result_col)
    )


def explode_mix_plan(plan: DataFrame) -> DataFrame:
    """Explode the output of ``plan_mix`` into one row per ``position`` in the mix."""
    return plan.withColumn("position", F.explode("positions")).drop("positions")


def _source_join_key() -> Column:
    """Return a null-safe join key for the ``source`` column."""
    prefixed = F.concat(F.lit("="), F.col("source").cast("string"))
    return F.coalesce(prefixed, F.lit("")).alias("queue")


def _compute_source_targets(
    items: DataFrame,
    weights: DataFrame,
    budget_ratio: float,
    max_epochs: int,
    scratch: ScratchSpace,
) -> tuple[DataFrame, float]:
    """Return each source's ``weight``, ``target`` and size offset (``ahead``), and the budget."""
    weight, cap = F.col("weight"), F.col("cap")
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.max(weight.cast("double")).alias("weight")
    )
    source_sizes = items.groupBy("queue").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
    )
    queues = source_sizes.join(
        source_weights.filter((weight > 0) & ~F.isnan(weight)).hint("merge"),
        "queue",
        "left",
    )
    queues = queues.withColumn(
        "cap", F.when(weight > 0, max_epochs * F.col("source_size"))
    )
    queues = scratch.write(queues.withColumn("dry_at", cap / weight).fillna(0))
    total_size, total_weight = queues.agg(F.sum("source_size"), F.sum(weight)).first()
    budget = budget_ratio * (total_size or 0)

    # For each queue, compute the virtual time at which the budget would be spent if only the
    # preceding queues were exhausted. The actual end time is the maximum of these.
    totals = {"caps": cap, "weights": weight}
    queues = scratch.write(
        with_running_totals(queues, ["dry_at", "queue"], totals, scratch)
    )
    offset = F.col("caps") - cap
    active_weight = F.greatest(F.lit(total_weight) - F.col("weights") + weight, weight)
    [end_time] = (
        queues.filter(weight > 0).agg(F.max((budget - offset) / active_weight)).first()
    )
    target = F.least(cap.cast("double"), weight * (end_time or 0.0))
    return queues.withColumns({"target": target, "ahead": offset}), budget


def _schedule_samples(
    items: DataFrame, max_epochs: int, seed: int, scratch: ScratchSpace
) -> DataFrame:
    """Return one sample per ``row`` and epoch, with rank ``n`` and cumulative size ``spent``."""
    size = F.col("size")
    samples = items.filter((size > 0) & (F.col("weight") > 0)).select(
        *("row", "doc_id", "size", "queue", "dry_at", "weight", "ahead"),
        F.explode(F.sequence(F.lit(1), F.lit(max_epochs))).alias("epoch"),
    )
    shuffled = samples.withColumn(
        "draw", F.xxhash64(F.lit(seed), "epoch", "doc_id", "size")
    )
    order = ["dry_at", "queue", "epoch", "draw", "doc_id", "row"]
    queued = with_running_totals(shuffled, order, {"served": size}, scratch)
    finish_time = (F.col("served") - F.col("ahead")) / F.col("weight")
    scheduled = queued.select(
        "row", "size", "queue", "served", finish_time.alias("finish")
    )
    totals = {"spent": size, "n": F.lit(1)}
    return with_running_totals(
        scheduled, ["finish", "queue", "served"], totals, scratch
    )
