"""Convert Arrow batches of text to arrays of code points and word hashes, within a task.

Null texts are treated as empty strings. Texts are never truncated.
"""

import unicodedata
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from snapsift.llm.arrays import Ragged, RollingHash, lengths_to_offsets, slice_by_size

SLICE_BYTES = 1 << 20
_HASHED_CHARACTERS = 1 << 16

# Character classes for word segmentation. In scripts written without spaces, each letter counts as a word.
SEPARATOR, DIGIT, MARK, LETTER, UNSPACED_LETTER = range(5)
_KIND_BY_CATEGORY = {"N": DIGIT, "M": MARK, "L": LETTER}
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA", "THAI", "LAO", "KHMER", "MYANMAR")


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` each, to keep a task's arrays small regardless of batch size."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about ``target_bytes`` in its ``text`` column."""
    for batch in batches:
        for rows in text_slices(batch["text"], target_bytes):
            yield batch[rows]


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, substituting replacement characters for invalid UTF-8."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each string's bytes, hashing each distinct value only once."""
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return a flat array of non-empty words with each text's offsets into it."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    is_non_empty = pc.greater(pc.binary_length(parts.flatten()), 0)
    empty_indices = np.flatnonzero(~is_non_empty.to_numpy(zero_copy_only=False))
    offsets = lengths_to_offsets(parts.value_lengths().to_numpy())
    return parts.flatten().filter(is_non_empty), offsets - np.searchsorted(
        empty_indices, offsets
    )


def _classify_character(character: str) -> int:
    kind = _KIND_BY_CATEGORY.get(unicodedata.category(character)[0], SEPARATOR)
    return (
        UNSPACED_LETTER
        if kind == LETTER
        and unicodedata.name(character, "").startswith(_UNSPACED_SCRIPTS)
        else kind
    )


def normalize_characters(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return code points and their classes after NFKC, case folding and padding each text with a space at both ends."""
    normalized = [
        f" {unicodedata.normalize('NFKC', text).casefold()} "
        for text in decode_texts(texts)
    ]
    code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), np.uint32)
    is_present = np.bincount(code_points) > 0
    kinds = np.zeros(len(is_present), np.uint8)
    kinds[is_present] = [
        _classify_character(chr(code_point))
        for code_point in np.flatnonzero(is_present)
    ]
    return Ragged(
        code_points, lengths_to_offsets([len(text) for text in normalized])
    ), kinds.take(code_points)


def hash_normalized_words(texts: pa.Array, stem_lengths: Sequence[int] = ()) -> Ragged:
    """Hash each text's words (runs of letters, marks and digits), ignoring case and Unicode normalization form.

    Each word's hash is followed by one prefix hash per length in ``stem_lengths``, covering up to that many characters.
    """
    characters, kinds = normalize_characters(texts)
    in_word = kinds != SEPARATOR
    is_joinable = in_word & (kinds != UNSPACED_LETTER)
    continues_word = is_joinable & np.roll(is_joinable, 1)
    starts = np.flatnonzero(in_word & ~continues_word)
    ends = np.flatnonzero(np.roll(in_word, 1) & ~continues_word)
    hashes = np.empty((len(starts), 1 + len(stem_lengths)), np.uint64)
    for chunk in slice_by_size(np.diff(starts, append=len(kinds)), _HASHED_CHARACTERS):
        chunk_offset = starts[chunk.start]
        lengths = ends[chunk] - starts[chunk]
        rolling_hash = RollingHash(
            characters.values[chunk_offset : ends[chunk.stop - 1]]
        )
        for column, max_length in enumerate((len(kinds), *stem_lengths)):
            hashes[chunk, column] = rolling_hash.of(
                starts[chunk] - chunk_offset, np.minimum(lengths, max_length)
            )
    return Ragged(
        hashes.ravel(), np.searchsorted(starts, characters.offsets) * hashes.shape[1]
    )
