"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsift.llm.arrays import Ragged
from snapsift.llm.text import (
    MARK,
    decode_texts,
    normalize_characters,
    slice_batches,
    text_slices,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
HASH_BITS = 18
# Cap the size of the model matrix because it is broadcast: 128 MB, or 128 languages at the default number of bits.
MAX_MODEL_CELLS = 1 << 25

_BLOCK_CHARACTERS = 1 << 17
_MULTIPLIER = np.uint32(0x9E3779B1)


def _extract_letters(texts: pa.Array) -> Ragged:
    """Return each text's letters and marks, space-padded, with runs of other characters collapsed to one space."""
    characters, categories = normalize_characters(texts)
    is_letter = categories >= MARK
    keep = is_letter | np.roll(is_letter, 1)
    keep[characters.offsets[:-1]] = True
    return Ragged(
        np.where(is_letter, characters.values, ord(" ")), characters.offsets
    ).where(keep)


def _iter_ngram_blocks(texts: pa.Array, bits: int) -> Iterator[Ragged]:
    """Yield blocks of n-gram hash buckets per text, as sparse matrices that sum to the texts' n-gram counts.

    An n-gram that crosses a text boundary goes to the sentinel bucket ``2 ** bits``, which has zero weight.
    """
    letters = _extract_letters(texts)
    for start in range(0, len(letters.values), _BLOCK_CHARACTERS):
        hashes = np.zeros(_BLOCK_CHARACTERS, np.uint32)
        for offset in range(MAX_NGRAM_LENGTH):
            next_chars = letters.values[
                start + offset : start + offset + _BLOCK_CHARACTERS
            ]
            hashes = (hashes[: len(next_chars)] + next_chars) * _MULTIPLIER
            buckets = (hashes >> (32 - bits)).astype(np.intp)
            invalid_starts = (
                letters.offsets[1:, None] - start - np.arange(1, offset + 1)
            ).ravel()
            buckets[
                invalid_starts[(invalid_starts >= 0) & (invalid_starts < len(buckets))]
            ] = (1 << bits)
            yield Ragged(buckets, np.clip(letters.offsets - start, 0, len(buckets)))


def _count_ngrams(examples: DataFrame, bits: int) -> DataFrame:
    """Count n-grams by ``language`` index and ``bucket``, pre-aggregating within each task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros((1 << bits) + 1, np.int64))
        for batch in slice_batches(batches):
            languages = batch["language"].to_numpy()
            for language in np.unique(languages):
                for ngrams in _iter_ngram_blocks(
                    batch["text"].filter(languages == language), bits
                ):
                    np.add.at(totals[language], ngrams.values, 1)
        for language, counts in totals.items():
            buckets = np.flatnonzero(counts[:-1])
            yield pa.record_batch(
                {
                    "language": np.full(len(buckets), language),
                    "bucket": buckets,
                    "n": counts[buckets],
                }
            )

    partial_counts = examples.mapInArrow(
        count_partition, "language bigint, bucket bigint, n bigint"
    )
    return partial_counts.groupBy("language", "bucket").agg(F.sum("n").alias("n"))


def _posteriors(
    texts: pa.Array, log_priors: np.ndarray, log_probabilities: np.ndarray, bits: int
) -> np.ndarray:
    """Return the posterior probability of each language (columns) for each text (rows)."""
    scores = np.tile(log_priors, (len(texts), 1))
    for rows in text_slices(texts):
        for ngrams in _iter_ngram_blocks(texts[rows], bits):
            for language, weights in enumerate(log_probabilities):
                scores[rows, language] += ngrams.sums(weights.take(ngrams.values))
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Naive Bayes model with a log prior and a row of n-gram bucket log probabilities for each language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    bits: int

    @classmethod
    def fit(
        cls, documents: DataFrame, bits: int = HASH_BITS, smoothing: float = 0.01
    ) -> "LanguageModel":
        """Train on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated.

        ``smoothing`` is the fraction of each language's probability mass spread uniformly over all buckets, so an
        unseen n-gram penalizes all languages equally. Raises ``ValueError`` if the model exceeds ``MAX_MODEL_CELLS``.
        """
        examples = documents.where(F.col("lang").isNotNull()).select("lang", "text")
        max_languages = MAX_MODEL_CELLS >> bits
        doc_counts = dict(
            sorted(examples.groupBy("lang").count().take(max_languages + 1))
        )
        if len(doc_counts) > max_languages:
            raise ValueError(f"over {max_languages} languages; use fewer bits")

        counts = np.zeros((len(doc_counts), 1 << bits))
        if doc_counts:
            language_index = (
                F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1
            )
            cells = _count_ngrams(
                examples.select(language_index.alias("language"), "text"), bits
            ).toArrow()
            counts[cells["language"].to_numpy(), cells["bucket"].to_numpy()] = cells[
                "n"
            ].to_numpy()
        frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        log_probabilities = np.log(
            (1 - smoothing) * frequencies + smoothing / (1 << bits)
        ).astype(np.float32)
        log_priors = np.log(
            [n_docs / sum(doc_counts.values()) for n_docs in doc_counts.values()]
        )
        return cls(
            tuple(doc_counts),
            log_priors,
            np.pad(log_probabilities, ((0, 0), (0, 1))),
            bits,
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its probability ``score`` to each row, replacing any columns with those names.

        Uses only the full ``text`` and requires no shuffle. Ties are broken alphabetically. Texts that are null or
        have no letters get ``und`` with a score of 0, as do all texts if the model had no training data.
        """
        if not self.languages:
            return documents.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )
        labels = np.array(self.languages)
        log_priors = self.log_priors
        bits = self.bits
        broadcast_matrix = documents.sparkSession.sparkContext.broadcast(
            self.log_probabilities
        )

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            posteriors = _posteriors(texts, log_priors, broadcast_matrix.value, bits)
            has_letters = [
                any(map(str.isalpha, text))
                for rows in text_slices(texts)
                for text in decode_texts(texts[rows])
            ]
            languages = np.where(
                has_letters, labels[posteriors.argmax(axis=1)], UNDETERMINED
            )
            scores = np.where(has_letters, posteriors.max(axis=1), 0.0)
            return pa.StructArray.from_arrays(
                [languages, scores], ["lang_pred", "score"]
            )

        prediction = predict_language("text")
        return documents.withColumns(
            {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
        )
