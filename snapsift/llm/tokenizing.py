"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import os
import string
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapsift.llm.arrays import Ragged, lengths_to_offsets, ranges
from snapsift.llm.text import (
    decode_texts,
    slice_batches,
    split_on_whitespace,
    text_slices,
)

SEQUENCE_LENGTH = 2048
TOKEN = np.dtype("<u4")
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_VOCABULARY_BYTES = 32 << 20
_PROBE_TEXT = " Two  words,\tit's\n12 camelCase. \r\n\v\f(End) ΟΔΟΣ Größe?! mixed漢字 "


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[slice, Ragged]]:
    for rows in text_slices(texts):
        encoded = [
            np.array(_ids(tokenizer, text), TOKEN) for text in decode_texts(texts[rows])
        ]
        yield rows, Ragged(
            np.concatenate(encoded), lengths_to_offsets([len(ids) for ids in encoded])
        )


class _LetterTranslationTable(dict):
    """Lazy ``str.translate`` table that maps letters to their normalized mid-word form and anything else to a space."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer

    def __missing__(self, code_point: int) -> str:
        normalized = self._tokenizer.normalizer.normalize_str(f"a{chr(code_point)}a")
        parts = self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        self[code_point] = (
            parts[0][0][1:-1] if chr(code_point).isalpha() and len(parts) == 1 else " "
        )
        return self[code_point]


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> Ragged:
    """Encode words, bypassing slow tokenizer preprocessing in the common case of letters followed by punctuation."""
    translation_table = _LetterTranslationTable(tokenizer)
    tokenize = tokenizer.model.tokenize
    encode_suffix = lru_cache(maxsize=4096)(partial(_ids, tokenizer))
    ids, offsets = array("I"), array("q", [0])
    for rows in text_slices(words):
        for word in decode_texts(words[rows]):
            letters = word.rstrip(string.punctuation)
            normalized = letters.translate(translation_table)
            if " " in normalized or not unicodedata.is_normalized("NFC", letters):
                ids.extend(_ids(tokenizer, word))
            else:
                ids.extend(
                    [token.id for token in tokenize(normalized)]
                    + encode_suffix(word[len(letters) :])
                )
            offsets.append(len(ids))
    return Ragged(np.asarray(ids, TOKEN), np.asarray(offsets))


def _encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[tuple[slice, Ragged]]:
    """Encode each distinct word once and reassemble the texts, for about a tenth of the cost of full encoding."""
    words, offsets = split_on_whitespace(texts)
    words = words.dictionary_encode()
    vocabulary = _encode_words(tokenizer, words.dictionary)
    word_indices = words.indices.to_numpy()
    for rows in text_slices(texts):
        bounds = offsets[rows.start : rows.stop + 1]
        ids_by_word = vocabulary.take(word_indices[bounds[0] : bounds[-1]])
        yield rows, Ragged(ids_by_word.values, ids_by_word.offsets[bounds - bounds[0]])


def _supports_word_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer drops whitespace and keeps letter runs intact, as ``_encode_by_word`` requires."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    probe = " ".join(
        [
            _PROBE_TEXT,
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
        ]
    )
    _, encoded_by_word = next(_encode_by_word(tokenizer, pa.array([probe])))
    return encoded_by_word.values.tolist() == _ids(tokenizer, probe)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: Ragged, max_length: int, end_id: int
) -> pa.RecordBatch:
    doc_lengths = token_ids.lengths() + 1
    piece_counts = -(-doc_lengths // max_length)
    rows = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = ranges(0, piece_counts)
    lengths = np.minimum(doc_lengths[rows] - piece_idx * max_length, max_length)
    pieces = Ragged(
        np.insert(token_ids.values, token_ids.offsets[1:], end_id),
        lengths_to_offsets(lengths),
    )
    columns = [
        doc_ids.take(rows),
        piece_idx.astype(np.int32),
        piece_idx * max_length,
        lengths,
        pieces.to_binary(),
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    max_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``max_length`` (the last may be shorter).

    The output columns are ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). The tokenizer file, in the ``tokenizers`` library format, is read on the driver and
    broadcast. A null or empty text produces only ``end_id``. Rows are tokenized independently, even if ``doc_id`` is
    null or duplicated. Other columns are ignored.
    """
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = (
            _encode_by_word
            if _supports_word_encoding(tokenizer)
            else _encode_full_texts
        )
        for batch in slice_batches(batches, _VOCABULARY_BYTES):
            for rows, token_ids in encode(tokenizer, batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"][rows], token_ids, max_length, end_id
                )

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize, PIECE_SCHEMA
    )
