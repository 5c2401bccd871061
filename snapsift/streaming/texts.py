"""Helpers for keeping line text out of streaming state.

State is keyed by line identity, which is at most 64 bytes regardless of line length. Every state update refers to a
line in the same micro-batch, so the text bypasses the stateful operator and is reattached afterwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsift.functions.fingerprints import line_shuffle_key
from snapsift.keys import TABLE


def with_line_identity(lines_df: DataFrame) -> DataFrame:
    return lines_df.withColumn("identity", line_shuffle_key(F.col("line")))


def union_with_lines(updates_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Union state updates, which must have the table key and an ``identity`` column, with their source lines."""
    update_struct = F.struct(
        *(name for name in updates_df.columns if name not in ("identity", *TABLE))
    ).alias("update")
    keyed_lines_df = with_line_identity(lines_df.select(*TABLE, "line"))
    return updates_df.select("identity", *TABLE, update_struct).unionByName(
        keyed_lines_df, allowMissingColumns=True
    )


def resolve_line_text(batch_df: DataFrame) -> DataFrame:
    """Attach ``line`` to each update in a ``union_with_lines`` batch. Duplicate lines are combined map-side."""
    grouped_df = batch_df.groupBy("identity", *TABLE).agg(
        F.max("line").alias("line"), F.collect_list("update").alias("all")
    )
    return grouped_df.select(*TABLE, "line", F.inline("all"))
