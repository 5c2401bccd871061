import math
import zlib
from collections import Counter

import pytest

from snapsift.llm.language_id import HASH_BITS, LanguageModel
from snapsift.llm.queries import document_languages
from snapsift.runtime.manifests import create_manifest_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_executed_plan,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset

EXAMPLES = [
    ("the other thing", "en"),
    ("the other thing", "en"),
    ("das andere ding", "de"),
    (None, "de"),
    ("x", None),
]


def fit(spark, examples, **settings):
    return LanguageModel.fit(
        create_manifest_df(spark, examples, "text string, lang string"), **settings
    )


def test_predicts_language_of_held_out_documents(spark, sample_tables):
    true_labels = dict(read_table_rows(sample_tables, "documents", "doc_id", "lang"))
    rows = document_languages(spark, sample_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_batched_scores_match_reference_naive_bayes(spark):
    def count_ngrams(text):
        padded = f" {text} " if text else " "
        return Counter(
            padded[start : start + n]
            for n in range(1, 5)
            for start in range(len(padded) - n + 1)
        )

    def compute_likelihood(text, language):
        ngram_counts = sum(
            (count_ngrams(example) for example, label in EXAMPLES if label == language),
            Counter(),
        )
        return math.prod(
            (0.99 * ngram_counts[ngram] / ngram_counts.total() + 0.01 / 2**HASH_BITS)
            ** n
            for ngram, n in count_ngrams(text).items()
        )

    texts = ["ing", "er", "e", "n d"]
    rows = (
        fit(spark, EXAMPLES)
        .identify(create_documents_df(spark, enumerate(texts)).coalesce(1))
        .collect()
    )
    for row in rows:
        likelihoods = {
            language: compute_likelihood(row.text, language)
            for language in ("de", "en")
        }
        assert row.lang_pred == max(likelihoods, key=likelihoods.get)
        assert row.score == pytest.approx(
            max(likelihoods.values()) / sum(likelihoods.values()), rel=1e-4
        )


def test_handles_edge_case_texts_and_does_not_truncate_long_text(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "12 34"),
        (20, "the thing " * 20_000 + "das andere ding " * 40_000),
    ] * 2
    predictions_df = fit(spark, EXAMPLES).identify(
        with_conflicting_columns(create_documents_df(spark, rows), "score", "lang")
    )
    assert predictions_df.columns == ["doc_id", "text", "score", "lang", "lang_pred"]
    assert get_executed_plan(predictions_df).count("likeliest_language") == 1
    predictions = predictions_df.collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert ((row.lang_pred, row.score) == ("und", 0)) == (
            not any(map(str.isalpha, row.text or ""))
        )
    assert {row.lang_pred for row in predictions if row.doc_id == 20} == {"de"}


def test_breaks_language_ties_alphabetically(spark):
    predictions_df = fit(spark, [("same", "fr"), ("same", "es")]).identify(
        create_documents_df(spark, [(1, "same")])
    )
    assert to_multiset(predictions_df.select("lang_pred", "score")) == to_multiset(
        [("es", 0.5)]
    )


def test_empty_tables(spark):
    assert (
        fit(spark, [])
        .identify(create_documents_df(spark, [(1, "words")]))
        .first()
        .lang_pred
        == "und"
    )
    assert fit(spark, EXAMPLES).identify(create_documents_df(spark, [])).isEmpty()


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="languages"):
        fit(spark, [("a", str(i)) for i in range(3)], bits=24)
