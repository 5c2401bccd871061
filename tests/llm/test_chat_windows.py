"""Tests for chat windowing. All conversations defined here are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from snapsift.llm.chat_windows import build_chat_windows, compute_round_trip_digests
from snapsift.llm.tables import SCHEMAS
from snapsift.runtime.manifests import create_manifest_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_nodes,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset


def create_turns_df(spark, rows):
    return create_manifest_df(spark, rows, SCHEMAS["conversations"])


def reference_digests(rows):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append(
                (turn is None, turn or 0, role or "", text or "")
            )
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        targets = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        yield conv_id, len(turns), sha256_hex(transcript), len(targets), sha256_hex(
            targets
        )


def make_edge_case_turns():
    rng = random.Random(2)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "assistant",
        "🙂",
        " word",
        "$1",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "odd\nrole <|im_end|> +%",
    ]

    def generate_text():
        return (
            rng.choice(EDGE_CASE_TEXTS)
            if rng.random() < 0.2
            else "".join(rng.choices(fragments, k=8))
        )

    rows = [
        (conv_id, turn, rng.choice(roles), generate_text())
        for conv_id in range(40)
        for turn in range(-2, rng.randint(0, 30))
    ]
    rows += rng.sample(rows, 30) + [
        (conv_id, turn, "assistant", generate_text())
        for conv_id in range(9)
        for turn in (None, 1, 1 << 40)
    ]
    return [*rows, (None, 0, "user", "lost"), (50, 0, "assistant", "long " * 200_000)]


@pytest.mark.parametrize(
    "settings", [{}, {"budget": 80, "history_turns": 3, "section_bits": 3}]
)
def test_windows_round_trip_with_each_target_exactly_once(
    spark, sample_tables, settings
):
    sample_rows = read_table_rows(
        sample_tables, "conversations", "conv_id", "turn", "role", "text"
    )
    rows = make_edge_case_turns() + [
        (conv_id + 100, *rest) for conv_id, *rest in sample_rows
    ]
    turns_df = with_conflicting_columns(
        create_turns_df(spark, rows), "section", "tokens", "turns", "window"
    )
    digests_df = compute_round_trip_digests(build_chat_windows(turns_df, **settings))
    assert to_multiset(digests_df.drop("formatted_chars", "n_windows")) == to_multiset(
        reference_digests(rows)
    )
    assert_no_python_nodes(digests_df)


def test_later_windows_repeat_system_turn_and_history_outside_loss_spans(spark):
    roles = ["system", *["user", "assistant"] * 4]
    turns_df = create_turns_df(
        spark, [(1, turn, role, f"t{turn}") for turn, role in enumerate(roles)]
    )
    windows = (
        build_chat_windows(turns_df, budget=5, count_tokens=lambda text: F.lit(1))
        .orderBy("window")
        .collect()
    )

    def format_turns(*turn_numbers):
        return "".join(
            f"<|im_start|>{roles[n]}\nt{n}<|im_end|>\n" for n in turn_numbers
        )

    assert [w.text for w in windows] == [
        format_turns(0, 1, 2, 3, 4),
        format_turns(0, 3, 4, 5, 6),
        format_turns(0, 5, 6, 7, 8),
    ]
    assert [[w.text[start:end] for start, end in w.loss_spans] for w in windows] == [
        ["t2", "t4"],
        ["t6"],
        ["t8"],
    ]
    assert [(w.n_repeated, w.n_tokens) for w in windows] == [(0, 5), (3, 5), (3, 5)]


def test_long_conversation_is_split_into_sections_preserving_budget_and_context(spark):
    rows = [
        (1, turn, ["assistant", "user"][turn % 2], "word " * (turn % 7))
        for turn in range(1, 3000)
    ]
    rows += [(1, 0, "system", "be brief"), (1, 3000, "assistant", "word " * 500)]
    windows = (
        build_chat_windows(create_turns_df(spark, rows), budget=60)
        .orderBy("section", "window")
        .collect()
    )
    assert len({window.section for window in windows}) == 6
    assert all(
        window.text.startswith("<|im_start|>system\nbe brief") for window in windows
    )
    assert all(
        window.n_repeated == 3 and window.n_tokens <= 60 for window in windows[1:-1]
    )
    assert [window.over_budget for window in windows] == [False] * (
        len(windows) - 1
    ) + [True]


def test_skewed_turn_number_preserves_order_context_and_targets(spark):
    rows = [(1, None, "assistant", f"t{i % 700}") for i in range(30_000)] + [
        (1, 0, "system", "be brief")
    ]
    windows = build_chat_windows(create_turns_df(spark, rows), budget=10**9)
    assert to_multiset(
        compute_round_trip_digests(windows).drop("formatted_chars", "n_windows")
    ) == to_multiset(reference_digests(rows))
    windows = windows.orderBy("section", "window").collect()
    assert all(
        window.text.startswith("<|im_start|>system\nbe brief") for window in windows
    )
    assert all(window.n_repeated == 3 for window in windows[2:])
    assert max(len(window.loss_spans) for window in windows) < 1100


def test_empty_input_produces_no_windows(spark):
    assert compute_round_trip_digests(
        build_chat_windows(create_turns_df(spark, []))
    ).isEmpty()
