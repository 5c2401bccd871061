"""Schemas and loading for the corpus Parquet tables, which the built-in queries and pipeline read from one folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsift.runtime.storage import literal_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        literal_path(f"{folder}/{name}.parquet")
    )


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set excluded from all training, or null if the id is null."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
