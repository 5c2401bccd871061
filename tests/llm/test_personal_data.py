"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import random
import re

import pytest

from snapsift.llm.mentions import find_mentions
from snapsift.llm.personal_data import find_personal_data, redact
from snapsift.llm.queries import personal_data_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_nodes,
    create_documents_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, write_parquet

CARD_NUMBER = "4000 0000 0000 0002"


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_valid_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]


def test_seed_spans_match_reference_regexes(spark, sample_tables, tmp_path):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        "1.2.3.4",
        "256",
        "007",
        "+1 (555) 010-0199",
        CARD_NUMBER,
        " ",
        "-",
        "+",
        "🙂",
        "é",
        "\n",
    ]
    texts = (
        [text for (text,) in read_table_rows(sample_tables, "documents", "text")]
        + EDGE_CASE_TEXTS
        + ["a@b.c_d@e.f"]
    )
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)
    ]
    write_parquet(
        tmp_path / "documents.parquet", enumerate(texts), "doc_id bigint, text string"
    )

    rows = personal_data_spans(spark, str(tmp_path)).collect()

    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        spans = reference_pii_spans(texts[row.doc_id])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert re.sub(",?identifier:.*", "", row.spans) == serialized_spans
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_PII_RULES
        )
    assert not any(row.n_identifier for row in rows if row.doc_id < 1000)


@pytest.fixture(scope="module")
def chained_corpus(spark):
    """Build a corpus where "ring me on" links seeds to local numbers, and only "my mobile" links those to the last one."""
    texts = [f"please ring me on +1 555 010 01{n:02d}" for n in range(30)]
    texts += [
        f"{context} 555-010-02{n:02d}"
        for n in range(8)
        for context in ("please ring me on", "that is my mobile")
    ]
    texts += [f"see order 555-010-03{n:02d}" for n in range(10)] + [
        "see order +1 555 010 0100"
    ] * 50
    texts += ["that is my mobile (555) 010-0400"]
    return texts, create_documents_df(spark, enumerate(texts))


@pytest.mark.parametrize(
    ("iterations", "second_hand"), [(1, set()), (4, {"(555) 010-0400"})]
)
def test_bootstrapping_from_seed_contexts_finds_new_identifiers(
    chained_corpus, iterations, second_hand
):
    texts, documents_df = chained_corpus
    spans = (
        find_personal_data(documents_df, iterations)
        .where("kind = 'identifier'")
        .collect()
    )
    identifiers = {texts[span.doc_key][span.start : span.end] for span in spans}
    assert identifiers == {f"555-010-02{n:02d}" for n in range(8)} | second_hand
    assert all(span.like == "phone" and 0.6 <= span.confidence < 1 for span in spans)


def test_redaction_handles_edge_cases_overlaps_and_long_texts(spark):
    cases = [
        (doc_id, text, text)
        for doc_id, text in enumerate(
            [*EDGE_CASE_TEXTS, "1 " * 200_000, "a." * 200_000 + "@"]
        )
    ]
    cases += [
        (20, "﻿🙂 a@b.cd﻿ und 10.0.0.1!", "﻿🙂 [EMAIL]﻿ und [IP]!"),
        (21, "+10.20.30.40 5 end", "[PHONE] end"),
        (22, "é a@b.c " * 20_000, "é [EMAIL] " * 20_000),
        (23, CARD_NUMBER, "[CARD]"),
        (23, CARD_NUMBER, "[CARD]"),
        (23, "to x@y.z", "to [EMAIL]"),
        (None, "or x@y.z", "or [EMAIL]"),
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, [case[:2] for case in cases]),
        "spans",
        "row",
        "doc_key",
    )
    redacted_df = redact(documents_df, find_personal_data(documents_df))
    assert redacted_df.columns == documents_df.columns
    assert to_multiset(redacted_df) == to_multiset(
        (doc_id, expected, *["theirs"] * 3) for doc_id, _, expected in cases
    )
    assert_no_python_nodes(redacted_df)
    assert_no_python_nodes(find_mentions(documents_df))


def test_redaction_handles_empty_input(spark):
    documents_df = create_documents_df(spark, [])
    assert redact(documents_df, find_personal_data(documents_df)).isEmpty()
