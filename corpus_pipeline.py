"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the directory of corpus tables. All but the last
preserve the input columns. See the underlying operators for how edge cases are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsift.llm.decontamination import drop_contaminated, find_leaks
from snapsift.llm.jaccard_join import drop_near_duplicates
from snapsift.llm.packing import pack
from snapsift.llm.personal_data import find_personal_data, redact
from snapsift.llm.tables import held_out, load_table
from snapsift.llm.tokenizing import tokenize_into_pieces, tokenizer_file
from snapsift.llm.toxicity import ToxicityModel
from snapsift.runtime.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model fit on the training split. Null text is treated as empty."""
    labels = load_table(spark, sf_dir, "labels").where(~held_out())
    return ToxicityModel.fit(docs, labels).drop_toxic(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Documents with no words are kept. Output ids are unique: rows with duplicate or null ids are dropped.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, find_leaks(docs, load_table(spark, sf_dir, "benchmark"))
    )


def without_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data with tags and recompute ``n_chars``. All rows are kept and null text stays null."""
    return redact(docs, find_personal_data(docs)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and position in a sequence. Null text is treated as empty."""
    return pack(tokenize_into_pieces(docs, tokenizer_file())).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
