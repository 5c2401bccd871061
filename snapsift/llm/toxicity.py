"""Toxicity scoring with a factorization machine over hashed terms.

A text's terms are its words, their stems and its length bucket. The model includes pairwise interactions, so it can
learn that a word is offensive only when a group is also mentioned, or that it is a weaker signal in longer texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsift.llm.arrays import Ragged, find_sorted
from snapsift.llm.factorization_machine import FactorizationMachine, TrainingConfig
from snapsift.llm.text import hash_normalized_words, slice_batches, text_slices
from snapsift.llm.workspace import Store, workspace

THRESHOLD = 0.3
# The model is trained on the driver, on at most MAX_EXAMPLES rows of at most MAX_TERMS int16 term indices each.
MAX_EXAMPLES = 50_000
MAX_TERMS = 4096

_STEM_LENGTHS = (3, 5, 7)
_OVERSAMPLING_FACTOR = 1.1
# G-test critical value at p = 0.0001, under the null hypothesis that a term is independent of the label.
_G_TEST_THRESHOLD = 15.1


def extract_term_sets(texts: pa.Array) -> Ragged:
    """Return each text's distinct terms as 32-bit hashes, plus its length bucket (the bit length of its word count)."""
    words = hash_normalized_words(texts, _STEM_LENGTHS)
    length_buckets = np.frexp(words.lengths() // (1 + len(_STEM_LENGTHS)))[1]
    terms = np.insert(
        (words.values >> 32).astype(np.int32), words.offsets[1:], length_buckets
    )
    return Ragged(terms, words.offsets + np.arange(len(words.offsets))).as_sets()


def _encode_features(terms: Ragged, vocabulary: np.ndarray) -> Ragged:
    indices, in_vocabulary = find_sorted(vocabulary, terms.values)
    return Ragged(indices.astype(np.int16), terms.offsets).where(in_vocabulary)


def _sample_labels(
    documents: DataFrame, labels: DataFrame, max_examples: int, store: Store
) -> DataFrame:
    """Deterministically sample labels for at most ``max_examples`` documents, taking the lowest ``doc_id`` hashes."""
    doc_labels = (
        labels.where(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    doc_labels = store(doc_labels.join(documents, "doc_id", "left_semi"), "labels")
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / 2.0**63
    candidates = doc_labels.where(
        sample_key * doc_labels.count() <= _OVERSAMPLING_FACTOR * max_examples
    )
    return candidates.orderBy(sample_key, "doc_id").limit(max_examples)


def _build_examples(documents: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield batch.select(["doc_id", "toxic"]).append_column(
                "terms", extract_term_sets(batch["text"]).to_lists()
            )

    labelled = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    labelled = labelled.select(
        F.col("doc_id").cast("bigint"),
        F.col("toxic").cast("boolean").cast("int"),
        "text",
    )
    return labelled.mapInArrow(
        extract_terms, "doc_id bigint, toxic int, terms array<int>"
    )


def _select_vocabulary(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms most associated with the label by a G-test over all examples, plus all length buckets."""

    def sum_x_log_x(*counts: Column) -> Column:
        return sum(count * F.log(F.greatest(count, F.lit(1))) for count in counts)

    n, n_toxic = map(
        F.lit, examples.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    )
    doc_freq = F.count("*")
    toxic_freq = F.sum("toxic")
    cell_sum = sum_x_log_x(
        toxic_freq,
        doc_freq - toxic_freq,
        n_toxic - toxic_freq,
        n - n_toxic - doc_freq + toxic_freq,
    )
    g_statistic = 2 * (
        cell_sum
        - sum_x_log_x(doc_freq, n - doc_freq, n_toxic, n - n_toxic)
        + sum_x_log_x(n)
    )
    term_stats = (
        examples.select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(g_statistic.alias("g"))
    )
    top_terms = (
        term_stats.where(F.col("g") >= _G_TEST_THRESHOLD)
        .orderBy(F.desc("g"), "term")
        .take(max_terms)
    )
    return np.union1d([row.term for row in top_terms], np.arange(32)).astype(np.int32)


def _encode_examples(
    examples: DataFrame, vocabulary: np.ndarray, max_examples: int
) -> pa.Table:
    """Collect examples in deterministic order, with terms as indices. The limit only matters if ids are duplicated."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(
                2,
                "terms",
                _encode_features(
                    Ragged.from_arrow(batch["terms"]), vocabulary
                ).to_lists(),
            )

    sample = examples.mapInArrow(
        encode, "doc_id bigint, toxic int, terms array<smallint>"
    )
    return sample.orderBy(*sample.columns).limit(max_examples).toArrow()


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A sorted vocabulary of term hashes and a factorization machine with one feature per term."""

    vocabulary: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_terms: int = MAX_TERMS,
        training: TrainingConfig | None = None,
    ) -> "ToxicityModel":
        """Train on the full ``text`` of documents whose ``doc_id`` has a ``toxic`` label (0 or 1).

        At most ``max_examples`` documents are used. This bounds the size of the broadcast labels, so the corpus is
        never shuffled. Null labels and ids are ignored, an id is toxic if any of its labels is 1, and duplicate
        documents count as separate examples. With no examples, the model scores everything 0.
        """
        if max_terms > 32_000:
            raise ValueError("max_terms may be 32,000 at most")
        with workspace(documents.sparkSession) as store:
            examples = store(
                _build_examples(
                    documents, _sample_labels(documents, labels, max_examples, store)
                ),
                "examples",
            )
            vocabulary = _select_vocabulary(examples, max_terms)
            sample = _encode_examples(examples, vocabulary, max_examples)
        features = Ragged.from_arrow(sample["terms"])
        toxic = sample["toxic"].to_numpy()
        return cls(
            vocabulary,
            FactorizationMachine.fit(
                features, toxic, len(vocabulary), training or TrainingConfig()
            ),
        )

    def _probability(self, spark: SparkSession) -> Column:
        broadcast_model = spark.sparkContext.broadcast((self.vocabulary, *self.machine))

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            vocabulary, *parameters = broadcast_model.value
            scores = np.empty(len(texts))
            for rows in text_slices(texts):
                features = _encode_features(extract_term_sets(texts[rows]), vocabulary)
                scores[rows] = FactorizationMachine(*parameters).probabilities(features)
            return pa.array(scores)

        return toxicity("text")

    def score(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add a ``score`` column (0 to 1) and a ``predicted`` column (1 if ``score >= threshold``, otherwise 0).

        Existing columns with those names are overwritten. Scoring reads only ``text``, without truncation, and needs
        no shuffle. A null text is scored as an empty string.
        """
        score = self._probability(documents.sparkSession)
        return documents.withColumns(
            {"score": score, "predicted": (score >= threshold).cast("int")}
        )

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return documents.where(self._probability(documents.sparkSession) < threshold)
