"""Expand a set of seed entities using shared context patterns (based on Agichtein and Gravano, "Snowball").

Patterns and values form a bipartite graph. A pattern's confidence for an entity kind is the fraction of its distinct
values known to be of that kind. A value's confidence is the noisy-OR of its high-confidence patterns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsift.llm.workspace import Store

# Pseudocount of unknown values added to every pattern, so a few chance matches cannot produce high confidence.
_CONFIDENCE_SMOOTHING = 2


def _prune_edges(edges: DataFrame, min_confidence: float, store: Store) -> DataFrame:
    """Deduplicate edges, add each pattern's ``degree`` and drop patterns too rare to ever yield a new value."""
    edges = store(edges.distinct(), "pattern-edges")
    degrees = edges.groupBy("pattern").agg(F.count("*").alias("degree"))
    degrees = store(
        degrees.where(
            F.col("degree") - 1
            >= min_confidence * (F.col("degree") + _CONFIDENCE_SMOOTHING)
        ),
        "degrees",
    )
    return store(edges.join(degrees, "pattern"), "promising-edges")


def _select_confident_patterns(
    edges: DataFrame, known_values: DataFrame, min_confidence: float
) -> DataFrame:
    # Decimal sums are order-independent, so partitioning cannot change the result for patterns at the threshold.
    support = F.sum(F.col("confidence").cast("decimal(7,6)")).cast("double")
    confidence = (support / (F.col("degree") + _CONFIDENCE_SMOOTHING)).alias(
        "confidence"
    )
    scored_patterns = (
        edges.join(known_values, "value")
        .groupBy("pattern", "degree", "kind")
        .agg(confidence)
    )
    return scored_patterns.where(F.col("confidence") >= min_confidence).drop("degree")


def _score_candidate_values(edges: DataFrame, patterns: DataFrame) -> DataFrame:
    noisy_or = F.round(1 - F.product(1 - F.col("confidence")), 6).alias("confidence")
    scores = edges.join(patterns, "pattern").groupBy("value", "kind").agg(noisy_or)
    return (
        scores.groupBy("value")
        .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        .select("value", "best.*")
    )


def bootstrap(
    edges: DataFrame,
    seeds: DataFrame,
    max_iter: int,
    min_confidence: float,
    store: Store,
) -> DataFrame:
    """Return ``value``, ``kind`` and ``confidence`` for the non-seed values matched by high-confidence patterns.

    ``edges`` has columns ``pattern`` and ``value``; ``seeds`` has ``value`` and ``kind``. Both are deduplicated, so
    duplicate documents add no evidence. Each iteration's results feed into the next, stopping early when no new
    values are found.
    """
    edges = _prune_edges(edges, min_confidence, store)
    seeds = store(seeds.distinct().withColumn("confidence", F.lit(1.0)), "seeds")
    candidate_edges = store(edges.join(seeds, "value", "left_anti"), "open-edges")
    discovered = seeds.where(F.lit(False))
    for _ in range(max_iter):
        patterns = store(
            _select_confident_patterns(
                edges, seeds.unionByName(discovered), min_confidence
            ),
            "patterns",
        )
        discovered, prev_discovered = (
            store(_score_candidate_values(candidate_edges, patterns), "found"),
            discovered,
        )
        if discovered.count() == prev_discovered.count():
            break
    return discovered
