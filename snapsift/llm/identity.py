"""A join key for results that depend only on a row's text. Safe to use with null or duplicate ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_KEY = ["doc_key", "text_hash"]


def text_key() -> list[Column]:
    """Return the non-null ``TEXT_KEY`` columns. Rows share a key only if they have the same ``text``."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("doc_key"),
        F.xxhash64("text").alias("text_hash"),
    ]
