"""Resolve parent-child hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from snapsift.operators.skew import join_lookup
from snapsift.runtime.scratch import materialize


def resolve_chain_roots(nodes: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node``, given its ``parent`` (null or another node).

    Both are null if the chain leads to a cycle. If a boolean ``marked`` column is present, marks are
    propagated to all ancestors, including those in cycles. Other columns are passed through.

    Pointer jumping doubles the distance covered in each iteration, so a million-node chain takes twenty
    iterations, and the state never exceeds one row per node. If an iteration resolves and marks no new
    nodes, only cycles remain.
    """
    has_marks = "marked" in nodes.columns
    is_root = F.col("parent").isNull()
    state = nodes.withColumns(
        {
            "target": F.coalesce("parent", "node"),
            "depth": (~is_root).cast("bigint"),
            "settled": is_root,
        }
    ).drop("parent")
    metrics = [F.count_if(~F.col("settled")).alias("n_open")]
    if has_marks:
        metrics.append(F.count_if("marked").alias("n_marked"))
    progress = None
    while True:
        observation = Observation()
        state = materialize(state.observe(observation, *metrics), "chains")
        prev_progress = progress
        progress = observation.get
        if not progress.get("n_open") or progress == prev_progress:
            break
        state = _jump_pointers(_mark_targets(state) if has_marks else state, state)
    is_resolved = F.col("settled")
    return state.withColumns(
        {
            "root": F.when(is_resolved, F.col("target")),
            "depth": F.when(is_resolved, F.col("depth")),
        }
    ).drop("target", "settled")


def _jump_pointers(pointers: DataFrame, state: DataFrame) -> DataFrame:
    """Advance each unresolved pointer to its target's target. The join key may be heavily skewed."""
    next_hops = state.select(
        F.col("node").alias("target"),
        F.struct("target", "depth", "settled").alias("onward"),
    )
    advanced = join_lookup(
        pointers.where("NOT settled"), next_hops, ["target"]
    ).withColumns(
        {
            "target": F.col("onward.target"),
            "depth": F.col("depth") + F.col("onward.depth"),
            "settled": F.col("onward.settled"),
        }
    )
    return pointers.where("settled").unionByName(advanced.drop("onward"))


def _mark_targets(state: DataFrame) -> DataFrame:
    targets = (
        state.where("marked")
        .select(F.col("target").alias("node"), F.lit(True).alias("reached"))
        .distinct()
    )
    is_marked = F.col("marked") | F.col("reached").isNotNull()
    return (
        state.join(targets, "node", "left")
        .withColumn("marked", is_marked)
        .drop("reached")
    )
