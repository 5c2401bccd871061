import random
import re

from hypothesis import given
from hypothesis import strategies as st

from snapsift.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    substring_edit_distance,
    find_leaks,
)
from snapsift.llm.queries import benchmark_contamination
from snapsift.llm.tables import SCHEMAS
from snapsift.runtime.manifests import create_manifest_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_random_words,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset


def create_benchmark_df(spark, rows):
    return create_manifest_df(spark, rows, SCHEMAS["benchmark"])


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_token != pattern_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@given(st.text("abc", max_size=80), st.text("abc", max_size=100))
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


def test_find_leaks_matches_brute_force(spark):
    rng = random.Random(4)
    small_vocabulary = generate_random_words(rng, 3)
    items = [generate_random_words(rng, size) for size in (1, 4, 5, 9, 10, 17, 30, 70)]
    items += [rng.choices(small_vocabulary, k=size) for size in (6, 11, 15)]
    texts = [rng.choices(small_vocabulary, k=40) for _ in range(20)] + [
        items[6][:15],
        items[6][15:],
    ]
    for item in items[1:] * 12:
        prefix, suffix = (
            generate_random_words(rng, rng.choice([0, 9])) for _ in range(2)
        )
        texts.append(
            prefix
            + apply_random_edits(rng, item, rng.randint(0, len(item) // 3))
            + suffix
        )
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := reference_edit_distance(item, text)) <= len(item) // 5
    ]
    documents_df = create_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark_df = create_benchmark_df(spark, enumerate(map(" ".join, items)))
    assert to_multiset(
        find_leaks(documents_df, benchmark_df, block_bytes=400)
    ) == to_multiset(expected)


def test_handles_edge_case_rows_and_normalizes_text(spark):
    item = "What is the Größe of the café?"
    contaminated_rows = [
        (20, "so: WHAT  IS\nthe GRÖSSE, of the café"),
        (21, "pad " * 500_000 + item),
        (None, item),
    ]
    contaminated_rows += [
        (22, "问题是天空为什么是蓝色的呢"),
        (22, "问题是天空为什么是蓝色的呢"),
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS), *contaminated_rows]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows), "item_id", "leaking_id"
    )
    benchmark_df = create_benchmark_df(
        spark, [(1, item), (1, item), (2, None), (3, "?"), (None, "天空为什么是蓝色的")]
    )
    leaks_df = find_leaks(documents_df, benchmark_df)
    assert to_multiset(leaks_df) == to_multiset(
        [(20, 1, 0), (21, 1, 0), (None, 1, 0), (22, None, 0), (22, None, 0)]
    )
    assert to_multiset(drop_contaminated(documents_df, leaks_df)) == to_multiset(
        (*row, "theirs", "theirs") for row in enumerate(EDGE_CASE_TEXTS)
    )
    report_df = contamination_report(documents_df, leaks_df).select(
        "doc_id", "contaminated"
    )
    assert to_multiset(report_df) == to_multiset(
        (row[0], row in contaminated_rows) for row in rows
    )


def test_empty_tables_have_no_leaks(spark):
    assert find_leaks(
        create_documents_df(spark, []), create_benchmark_df(spark, [(1, "item")])
    ).isEmpty()
    assert find_leaks(
        create_documents_df(spark, [(1, "item")]), create_benchmark_df(spark, [])
    ).isEmpty()


def test_flags_exactly_the_sample_documents_containing_a_benchmark_item(
    spark, sample_tables
):
    def normalize_text(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = [
        normalize_text(text)
        for (text,) in read_table_rows(sample_tables, "benchmark", "text")
    ]
    texts = {
        doc_id: normalize_text(text)
        for doc_id, text in read_table_rows(
            sample_tables, "documents", "doc_id", "text"
        )
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert to_multiset(
        benchmark_contamination(spark, sample_tables).select("doc_id", "contaminated")
    ) == to_multiset(expected.items())
