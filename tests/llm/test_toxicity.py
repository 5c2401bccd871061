"""Tests for the toxicity classifier. The insults and the groups they target are fictional."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapsift.llm.arrays import Ragged
from snapsift.llm.factorization_machine import FactorizationMachine, TrainingConfig
from snapsift.llm.queries import toxicity_scores
from snapsift.llm.tables import held_out, load_table
from snapsift.llm.toxicity import ToxicityModel
from snapsift.runtime.manifests import create_manifest_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_executed_plan,
    generate_random_words,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset


def create_labels_df(spark, rows):
    return create_manifest_df(spark, rows, "doc_id bigint, toxic int")


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_tables
):
    labels = dict(read_table_rows(large_tables, "labels", "doc_id", "toxic"))
    rows = toxicity_scores(spark, large_tables).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    confusion_matrix = to_multiset(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_scores_are_independent_of_held_out_labels_and_partitioning(
    spark, sample_tables, tmp_path
):
    flipped_label = F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    load_table(spark, sample_tables, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    load_table(spark, sample_tables, "documents").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert to_multiset(toxicity_scores(spark, str(tmp_path))) == to_multiset(
        toxicity_scores(spark, sample_tables)
    )


def test_factorization_machine_sums_pairwise_feature_interactions():
    model = FactorizationMachine(
        np.array([-1.0]),
        np.array([0.5, 0.25, 2]),
        np.array([[1.0, 2], [3, -1], [0, 4]]),
    )
    features = Ragged(np.array([0, 1, 2, 1]), np.array([0, 3, 3, 4]))
    logits = np.array([-1 + 2.75 + (1 + 8 - 4) / 3, -1, -0.75])
    assert model.probabilities(features) == pytest.approx(1 / (1 + np.exp(-logits)))


def test_learns_term_interactions_where_linear_model_fails(spark):
    """Each adjective is toxic for only one of the two groups, so the classes are not linearly separable."""
    rng = random.Random(6)
    labeled_phrases = [
        ("slimy zorgs", 1),
        ("rusty blips", 1),
        ("slimy blips", 0),
        ("rusty zorgs", 0),
        *[("nice day", 0)] * 4,
    ]
    examples = [
        (" ".join([phrase, *generate_random_words(rng, 6)]), toxic)
        for phrase, toxic in labeled_phrases * 100
    ]
    documents_df = create_documents_df(spark, enumerate(text for text, _ in examples))
    labels_df = create_labels_df(spark, enumerate(toxic for _, toxic in examples[:640]))

    def count_errors(rank):
        scored_df = ToxicityModel.fit(
            documents_df, labels_df, 400, training=TrainingConfig(rank=rank)
        ).score(documents_df)
        return sum(
            row.predicted != examples[row.doc_id][1]
            for row in scored_df.where("doc_id >= 640").collect()
        )

    assert count_errors(rank=8) == 0
    assert count_errors(rank=0) >= 20


def test_handles_edge_cases_and_detects_toxicity_at_end_of_long_text(spark):
    rows = [
        (doc_id, "you slimy zorg" if doc_id % 3 == 0 else "you nice one")
        for doc_id in range(100, 190)
    ]
    labels = [(doc_id, int("slimy" in text)) for doc_id, text in rows] + [
        (102, 0),
        (None, 1),
        (0, 0),
        (1, None),
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        (20, "nothing " * 300_000 + "slimy zorg"),
        rows[0],
        rows[2],
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows), "toxic", "score", "terms"
    )
    model = ToxicityModel.fit(
        documents_df, with_conflicting_columns(create_labels_df(spark, labels), "text")
    )
    scored_df = model.score(documents_df)
    assert get_executed_plan(scored_df).count("toxicity(") == 1
    assert to_multiset(scored_df.select("doc_id", "predicted")) == to_multiset(
        (doc_id, int("slimy" in (text or ""))) for doc_id, text in rows
    )
    assert scored_df.where("doc_id IN (0, 1)").select("score").distinct().count() == 1
    non_toxic_rows = [
        (doc_id, text, *["theirs"] * 3)
        for doc_id, text in rows
        if "slimy" not in (text or "")
    ]
    assert to_multiset(model.drop_toxic(documents_df)) == to_multiset(non_toxic_rows)


def test_empty_training_set_produces_zero_scores(spark):
    model = ToxicityModel.fit(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert model.score(create_documents_df(spark, [])).isEmpty()
    assert model.score(create_documents_df(spark, [(1, "slimy")])).first().score == 0
