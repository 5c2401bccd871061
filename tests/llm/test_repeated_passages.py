import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapsift.llm import repeated_passages as removal
from snapsift.llm.queries import repeated_passages
from snapsift.llm.repeated_passages import remove_repeats
from snapsift.llm.suffix_sort import COVER, PERIOD, SuffixSorter
from snapsift.runtime import scratch
from tests import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_random_words,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset


def reference_passage_removal(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    windows = [
        [hash(text[start : start + length]) for start in range(len(text) - length + 1)]
        for _, text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, text), doc_windows in zip(texts, windows, strict=True):
        repeat_mask = bytearray(len(text))
        for start in (
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ):
            repeat_mask[start : start + length] = b"x" * length
        deduped = bytes(
            byte
            for byte, is_repeated in zip(text, repeat_mask, strict=True)
            if not is_repeated
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"x+", repeat_mask)
        ], deduped


def reference_repeated_word_counts(rows, length):
    tokenized_texts = [tuple((text or "").encode().split()) for _, text in rows]
    ngrams = [
        [words[start : start + length] for start in range(len(words) - length + 1)]
        for words in tokenized_texts
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for doc_ngrams in ngrams:
        yield len(
            {
                start + offset
                for start, ngram in enumerate(doc_ngrams)
                if counts[ngram] > 1
                for offset in range(length)
            }
        )


def append_column(rows, values):
    return [(*row, value) for row, value in zip(rows, values, strict=True)]


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


_PERIODIC_RUN_STRATEGY = st.tuples(
    st.sampled_from([b"a", b"ab", b"\xff", b"abaab"]), st.integers(1, 90)
)


@settings(deadline=None)
@given(st.lists(_PERIODIC_RUN_STRATEGY, min_size=1, max_size=6))
def test_concatenated_buckets_equal_suffix_array(runs):
    text = b"".join(pattern * count for pattern, count in runs) * 2
    sorter = SuffixSorter(np.frombuffer(text, np.uint8), depth=len(text))
    suffix_array = np.concatenate(list(sorter.buckets(np.arange(len(text)), size=100)))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_passage_removal_matches_reference_on_sample_documents(spark, sample_tables):
    rows = read_table_rows(sample_tables, "documents", "doc_id", "text")
    reference = reference_passage_removal(rows, 400)
    expected = [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for doc_id, size, spans, deduped in reference
    ]
    expected = append_column(expected, reference_repeated_word_counts(rows, 51))
    assert to_multiset(repeated_passages(spark, sample_tables)) == to_multiset(expected)


def test_reports_passages_over_fifty_words_below_removal_threshold(spark, tmp_path):
    rng = random.Random(11)
    passages = [" ".join(generate_random_words(rng, count)) for count in (50, 51, 55)]
    assert all(len(passage) < 398 for passage in passages)
    texts = [
        f"{delimiter} {passage} {delimiter}"
        for passage in passages
        for delimiter in "12"
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = repeated_passages(spark, str(tmp_path)).select(
        "doc_id", "n_removed", "n_repeated_words"
    )
    assert to_multiset(result_df) == to_multiset(
        [(0, 0, 0), (1, 0, 0), (2, 0, 51), (3, 0, 51), (4, 0, 55), (5, 0, 55)]
    )


@pytest.mark.parametrize("length", [51, 2])
def test_counts_repeated_words_in_frequent_passages_periodic_texts_and_edge_cases(
    spark, length
):
    rng = random.Random(12)

    def generate_text(word_count):
        return " ".join(generate_random_words(rng, word_count))

    passage, split_words, respaced_words, words = generate_text(60), *(
        generate_random_words(rng, count) for count in (60, 52, 300)
    )
    texts = [
        f"{generate_text(rng.randint(0, 30))} {passage} {generate_text(rng.randint(0, 30))}"
        for _ in range(80)
    ]
    texts += [
        " ".join(part) for part in (split_words, split_words[:30], split_words[30:])
    ] + [" ".join(respaced_words), "\t\n".join(respaced_words)]
    texts += [
        "q " * 51,
        "r " * 52,
        "s é " * 300,
        *(" ".join(apply_random_edits(rng, words, 4)) for _ in range(6)),
        *EDGE_CASE_TEXTS,
    ]
    duplicate_text = generate_text(70)
    rows = [
        *enumerate(texts),
        (500, duplicate_text),
        (500, duplicate_text),
        (500, generate_text(70)),
        (None, passage),
        (None, generate_text(70)),
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows), "n_repeated_words", "covered"
    )
    expected = append_column(
        reference_passage_removal(rows, 400),
        reference_repeated_word_counts(rows, length),
    )
    assert to_multiset(
        remove_repeats(documents_df, shard_bytes=20_000, report_words=length)
    ) == to_multiset(expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_reports_no_repeated_words_for_empty_input_or_null_text(spark, rows):
    expected = append_column(reference_passage_removal(rows, 400), [0] * len(rows))
    assert to_multiset(
        remove_repeats(create_documents_df(spark, rows), report_words=51)
    ) == to_multiset(expected)


@pytest.mark.parametrize("length", [400, 5])
def test_passage_removal_handles_frequent_passages_periodic_texts_and_edge_cases(
    spark, length
):
    rng = random.Random(10)

    def generate_text(char_count):
        return "".join(rng.choices("abcdefghé", k=char_count))

    passage = generate_text(450)
    at_threshold = "".join(rng.choices("klm", k=400))
    below_threshold = "".join(rng.choices("nop", k=399))
    words = generate_random_words(rng, 400)
    texts = [
        generate_text(rng.randint(0, 60)) + passage + generate_text(rng.randint(0, 60))
        for _ in range(80)
    ]
    texts += [
        f"1{at_threshold}2{below_threshold}3",
        f"4{at_threshold}5{below_threshold}6",
        at_threshold[:200],
        at_threshold[200:],
        "q" * 400,
        "r" * 401,
        "st" * 700,
    ]
    texts += [" ".join(apply_random_edits(rng, words, 4)) for _ in range(6)] + [
        generate_text(100_000) + passage[:420],
        *EDGE_CASE_TEXTS,
    ]
    duplicate_text = generate_text(500)
    rows = [
        *enumerate(texts),
        (500, duplicate_text),
        (500, duplicate_text),
        (500, generate_text(500)),
        (None, passage),
        (None, generate_text(500)),
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows), "start", "kept", "doc_key", "covered"
    )
    assert to_multiset(
        remove_repeats(documents_df, length, shard_bytes=20_000)
    ) == to_multiset(reference_passage_removal(rows, length))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_passage_removal_handles_empty_input_or_null_text(spark, rows):
    assert to_multiset(remove_repeats(create_documents_df(spark, rows))) == to_multiset(
        reference_passage_removal(rows, 400)
    )


@pytest.fixture
def step_plans(spark, monkeypatch, capsys):
    """Capture the physical plan of each materialized step with automatic broadcast joins disabled."""
    plans, through_table = [], scratch._through_table

    def capture_plan(df, path):
        df.explain()
        plans.append(capsys.readouterr().out)
        return through_table(df, path)

    monkeypatch.setattr(scratch, "_through_table", capture_plan)
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield plans


def test_searches_shuffle_digests_once_each_and_share_one_text_join(
    spark, tmp_path, step_plans
):
    rng = random.Random(13)
    words = generate_random_words(rng, 300)
    near_duplicates = [" ".join(apply_random_edits(rng, words, 3)) for _ in range(4)]
    rows = [
        *enumerate([*near_duplicates, "st " * 200, None, ""]),
        (0, near_duplicates[0]),
        (1, " ".join(words[:150])),
    ]
    rows.append((None, " ".join(words[100:])))
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents")
    result_df = remove_repeats(
        spark.read.parquet(f"{tmp_path}/documents"), report_words=51
    )

    assert to_multiset(result_df) == to_multiset(
        append_column(
            reference_passage_removal(rows, 400),
            reference_repeated_word_counts(rows, 51),
        )
    )
    assert sum(plan.count("Exchange") for plan in step_plans if "digest#" in plan) == 2
    assert sum("Join" in plan for plan in step_plans if "doc_id#" in plan) == 1


def test_frequent_passage_segments_do_not_cause_skew(spark, monkeypatch):
    rng = random.Random(14)
    max_group_sizes = []
    judge_by_core = removal._judge_by_core
    frequent_text, duplicate_text = (
        " ".join(generate_random_words(rng, 150)) for _ in range(2)
    )
    rows = list(enumerate([frequent_text] * 200 + [duplicate_text] * 2))

    def record_max_group_size(segments_df, search):
        max_group_sizes.append(
            max(count for _, count in segments_df.groupBy("core").count().collect())
        )
        return judge_by_core(segments_df, search)

    monkeypatch.setattr(removal, "_judge_by_core", record_max_group_size)
    assert to_multiset(
        remove_repeats(create_documents_df(spark, rows), shard_bytes=20_000)
    ) == to_multiset(reference_passage_removal(rows, 400))
    assert max_group_sizes == [2]
