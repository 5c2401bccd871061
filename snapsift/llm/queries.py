"""Predefined queries that run each operator over the full tables of a corpus with production settings.

Each query takes a SparkSession and the directory containing the tables. Queries that can be expressed in plain SQL
have a reference implementation of the same name in ``sql/``.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsift.llm.decontamination import contamination_report, find_leaks
from snapsift.llm.identity import TEXT_KEY, text_key
from snapsift.llm.jaccard_join import similarity_groups
from snapsift.llm.language_id import LanguageModel
from snapsift.llm.mentions import CANDIDATE, SEED_REGEXES
from snapsift.llm.packing import pack
from snapsift.llm.personal_data import find_personal_data
from snapsift.llm.repeated_passages import PASSAGE_WORDS, remove_repeats
from snapsift.llm.sharding import make_shard_names, write_shards
from snapsift.llm.tables import held_out, load_table
from snapsift.llm.tokenizing import tokenize_into_pieces, tokenizer_file
from snapsift.llm.top_k import quantize, top_inner_products
from snapsift.llm.toxicity import ToxicityModel
from snapsift.runtime.scratch import allocate_scratch_path


def reference_sql(name: str) -> str:
    """Load the DuckDB SQL that defines the named query's expected result. The SQL is not designed to scale."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def _count_spans(kind: str, spans: Column) -> Column:
    return (
        F.size(F.filter(spans, lambda span: span.kind == kind))
        .cast("bigint")
        .alias(f"n_{kind}")
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's seed entity counts and digest, and all its PII spans formatted as ``kind:start:end``."""
    documents = load_table(spark, sf_dir, "documents")
    kind_order = F.array_position(F.lit([*SEED_REGEXES, CANDIDATE]), F.col("kind"))
    sorted_spans = F.sort_array(
        F.collect_list(F.struct(kind_order.alias("order"), "start", "end", "kind"))
    )
    spans_by_text = (
        find_personal_data(documents)
        .groupBy(*TEXT_KEY)
        .agg(sorted_spans.alias("found"))
    )
    spans = F.coalesce("found", F.array())
    return (
        documents.select("doc_id", *text_key())
        .join(spans_by_text, TEXT_KEY, "left")
        .select(
            "doc_id",
            *(_count_spans(kind, spans) for kind in SEED_REGEXES),
            F.sha2(
                _format_spans(F.filter(spans, lambda span: span.kind != CANDIDATE)), 256
            ).alias("base_sha256"),
            _format_spans(spans).alias("spans"),
            _count_spans(CANDIDATE, spans),
        )
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents to 64 shards, then read back each document's shard, slot and size in bytes."""
    documents = load_table(spark, sf_dir, "documents")
    sharded = write_shards(
        documents, allocate_scratch_path(spark, "shards"), make_shard_names(64)
    )
    return sharded.select(
        "doc_id",
        "shard",
        "slot",
        F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item with at most 20% of the item's words edited."""
    documents = load_table(spark, sf_dir, "documents")
    return contamination_report(
        documents, find_leaks(documents, load_table(spark, sf_dir, "benchmark"))
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, excluding held-out documents from training."""
    documents = load_table(spark, sf_dir, "documents")
    model = LanguageModel.fit(documents.where(~held_out()))
    return model.identify(documents).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity, excluding the labels of held-out documents from training."""
    documents = load_table(spark, sf_dir, "documents")
    model = ToxicityModel.fit(
        documents, load_table(spark, sf_dir, "labels").where(~held_out())
    )
    return model.score(documents).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and match count at 90% Jaccard similarity of three-word shingles."""
    return similarity_groups(
        load_table(spark, sf_dir, "documents"), width=3, percent=90
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and a checksum of its token IDs."""
    pieces = tokenize_into_pieces(
        load_table(spark, sf_dir, "documents"), tokenizer_file()
    )
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def best_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, quantizing vectors to steps of 1/64."""
    vectors = load_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte passages, with a digest of the remaining text.

    ``n_repeated_words`` counts words in repeated passages of over 50 words, including passages too short to remove.
    """
    return remove_repeats(
        load_table(spark, sf_dir, "documents"), report_words=PASSAGE_WORDS
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "n_repeated_words",
    )
