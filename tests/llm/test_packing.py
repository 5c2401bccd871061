import math
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from snapsift.llm.packing import BestFitPacker, assemble_sequences, pack
from snapsift.llm.queries import packed_pieces
from snapsift.llm.tokenizing import (
    TOKEN,
    _encode_by_word,
    tokenize_into_pieces,
    tokenizer_file,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


def reference_chunks(tokenizer, rows, chunk_size):
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], TOKEN
        )
        for chunk_index, start in enumerate(range(0, len(ids), chunk_size)):
            yield doc_id, chunk_index, start, len(ids[start : start + chunk_size]), ids[
                start : start + chunk_size
            ].tobytes()


def get_sequence_lengths(rows):
    """Yield the length of each sequence, asserting that its chunks are contiguous."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks), strict=True)
        assert offsets == (0, *accumulate(lengths[:-1]))
        yield sum(lengths)


@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_packer_matches_reference_bounded_best_fit(lengths, open_bins):
    packer, open_fills, fill_by_bin = BestFitPacker(20, open_bins), [], defaultdict(int)
    for length in lengths:
        fill = max((fill for fill in open_fills if fill + length <= 20), default=0)
        if fill or (length < 20 and len(open_fills) == open_bins):
            open_fills.remove(fill or max(open_fills))
        open_fills += [fill + length] * (fill + length < 20)
        bin_id, offset = packer.place(length)
        assert offset == fill == fill_by_bin[bin_id]
        fill_by_bin[bin_id] += length


_EDGE_CASE_FRAGMENTS = [
    "'s",
    "'",
    "<|endoftext|>",
    " ",
    "\n",
    "\x1c",
    " ",
    "Σ",
    "İ",
    "é",
    "가",
    ".",
    "Word",
    "7",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_encode_by_word_matches_full_text_encoding(tokenizer, texts):
    ((_, ids),) = _encode_by_word(tokenizer, pa.array(texts))
    assert ids.to_lists().to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_packing_sample_documents_preserves_tokens_with_low_padding(
    spark, sample_tables, tokenizer
):
    rows = packed_pieces(spark, sample_tables).collect()
    chunks = reference_chunks(
        tokenizer, read_table_rows(sample_tables, "documents", "doc_id", "text"), 2048
    )
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks
    )
    lengths = list(get_sequence_lengths(rows))
    assert max(lengths) <= 2048
    assert len(lengths) <= 1.01 * math.ceil(sum(lengths) / 2048)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_assembled_sequences(spark, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "a " * 63),
        (20, "a " * 63),
        (21, "a " * 64),
    ]
    rows += [(22, "very long text " * 20_000)]
    chunks_df = tokenize_into_pieces(
        with_conflicting_columns(create_documents_df(spark, rows), "piece"),
        tokenizer_file(name),
        64,
    )
    packed_df = pack(
        with_conflicting_columns(chunks_df, "offset", "lane"),
        capacity=64,
        open_bins=2,
        lane_pieces=300,
    )
    placements = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in placements
    ]
    assert to_multiset(actual) == to_multiset(
        reference_chunks(Tokenizer.from_file(tokenizer_file(name)), rows, 64)
    )
    assert max(get_sequence_lengths(placements)) == 64


def test_packing_is_independent_of_partitioning(spark):
    chunks_df = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS piece", "id % 37 + 1 AS length"
    )
    assert to_multiset(pack(chunks_df, 64, lane_pieces=100)) == to_multiset(
        pack(chunks_df.repartition(3), 64, lane_pieces=100)
    )


def test_empty_input_produces_no_sequences(spark):
    assert assemble_sequences(
        pack(tokenize_into_pieces(create_documents_df(spark, []), tokenizer_file()))
    ).isEmpty()
