"""Formatting conversations as training windows that keep to a token budget, by SQL functions alone."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapsift.functions.evaluation import project_once
from snapsift.llm.chat_template import (
    TURN_END,
    parse_turns,
    render_turn,
    turn_header,
    unescape,
)

TOKEN_BUDGET = 1024
HISTORY_TURNS = 2
# Conversations are cut into sections of 2 ** SECTION_BITS turn numbers, so no task holds a very long one whole.
SECTION_BITS = 9

SYSTEM, TARGET = "system", "assistant"

_MAX_TURN = (1 << 63) - 1


def approximate_tokens(text: Column) -> Column:
    """One token for each control string, word and other visible character."""
    return F.regexp_count(text, F.lit(r"<\|\w++\|>|[\p{L}\p{M}\p{N}]++|\S"))


def _assign_sections(
    turns: DataFrame, history_turns: int, section_bits: int
) -> DataFrame:
    """Each turn in its ``section``, and ``carried`` into the later ones that need it as system turn or history."""
    own = F.shiftright("turn", section_bits)
    turns_left = (1 << section_bits) - F.col("turn").bitwiseAND((1 << section_bits) - 1)
    is_history = (turns_left <= history_turns) & (F.col("role") != SYSTEM)
    dealt = turns.withColumn(
        "section", F.explode(F.sequence(own, own + is_history.cast("bigint")))
    )

    first = F.min(F.struct("turn", "role", "text", "tokens")).alias("first")
    systems = (
        turns.where(F.col("role") == SYSTEM)
        .groupBy("conv_id")
        .agg(first)
        .select("conv_id", "first.*")
    )
    occupied = turns.select("conv_id", own.alias("section")).distinct()
    retained = systems.join(occupied, "conv_id").where(F.col("section") > own)
    return dealt.unionByName(retained).withColumn("carried", F.col("section") > own)


def _split_sections(
    sections: DataFrame, history_turns: int, part_turns: int
) -> DataFrame:
    """The ``turns`` of each ``part`` of a section in order, after those that are ``carried`` in from earlier.

    A section has several parts only where many rows share a turn number. Those stream through a sort, which can
    spill, and no list grows with them.
    """
    in_order = Window.partitionBy("conv_id", "section").orderBy("turn", "role", "text")
    said = F.struct("role", "text", "tokens")
    is_system = F.col("role") == SYSTEM
    system = F.first(F.when(is_system, said), True).over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = sections.withColumns(
        {"place": F.row_number().over(in_order) - 1, "system": system}
    )

    def entry(part: Column, place: Column, turn: Column, carried: Column) -> Column:
        return F.struct(
            part.alias("part"),
            place.alias("place"),
            turn.withField("carried", carried).alias("turn"),
        )

    place = F.col("place")
    part = F.floor(place / part_turns)
    turns_left = part_turns - place % part_turns
    is_history = (turns_left <= history_turns) & ~is_system
    brings_system = (turns_left == part_turns) & F.col("system").isNotNull()
    entries = F.array(
        entry(part, place, said, F.col("carried")),
        F.when(is_history, entry(part + 1, place, said, F.lit(True))),
        F.when(brings_system, entry(part, F.lit(-1), F.col("system"), F.lit(True))),
    )
    return (
        numbered.select("conv_id", "section", F.inline(F.array_compact(entries)))
        .groupBy("conv_id", "section", "part")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "turn"))).turn.alias("turns")
        )
        .where(~F.element_at("turns", -1).carried)
    )


def _prefix_sums(values: Column) -> Column:
    zero = F.array(F.lit(0)).cast("array<bigint>")
    return F.aggregate(
        values,
        zero,
        lambda sums, value: F.array_append(sums, F.element_at(sums, -1) + value),
    )


def _retains_system(first: Column) -> Column:
    return (F.col("system") >= 0) & (F.col("system") < first)


def _window_size(sums: str, first: Column, end: Column) -> Column:
    """By the named prefix sums, the size of the turns from ``first`` up to ``end`` with the retained system turn."""
    sums, system = F.col(sums), F.col("system")
    return (
        sums[end]
        - sums[first]
        + F.when(_retains_system(first), sums[system + 1] - sums[system]).otherwise(0)
    )


def _window_spans(budget: int, history_turns: int) -> Column:
    """A section's windows: history from ``first``, and new turns from ``start`` up to ``end``, as many as fit."""

    def opening(start: Column) -> Column:
        def fits(first: Column) -> Column:
            history = F.col("token_sums")[start] - F.col("token_sums")[first]
            return (first == start) | (
                (2 * history <= budget)
                & (_window_size("token_sums", first, start + 1) <= budget)
            )

        first = F.array_min(
            F.filter(
                F.sequence(F.greatest(start - history_turns, F.lit(0)), start), fits
            )
        )
        return F.struct(first.alias("first"), start.alias("start"))

    def add_turn(spans: Column, turn: Column) -> Column:
        fits = (
            _window_size(
                "token_sums", F.try_element_at(spans, F.lit(-1)).first, turn + 1
            )
            <= budget
        )
        return F.when(F.col("turns")[turn].carried | fits, spans).otherwise(
            F.array_append(spans, opening(turn))
        )

    def with_ends(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span, n: span.withField(
                "end", F.coalesce(F.get(spans, n + 1).start, F.size("turns"))
            ),
        )

    no_spans = F.array().cast("array<struct<first:int,start:int>>")
    return F.aggregate(
        F.sequence(F.lit(0), F.size("turns") - 1), no_spans, add_turn, with_ends
    )


def _render_window(span: Column, number: Column) -> Column:
    def loss_span(turn: Column) -> Column:
        start = _window_size("character_sums", span.first, turn) + F.length(
            turn_header(F.lit(TARGET))
        )
        end = _window_size("character_sums", span.first, turn + 1) - len(TURN_END)
        return F.struct(start.alias("start"), end.alias("end"))

    retains = _retains_system(span.first)
    system = F.when(retains, F.col("rendered")[F.col("system")])
    targets = F.filter(
        F.sequence(span.start, span.end - 1),
        lambda turn: F.col("turns")[turn].role == TARGET,
    )
    return F.struct(
        number.alias("window"),
        F.concat_ws(
            "", system, F.slice("rendered", span.first + 1, span.end - span.first)
        ).alias("text"),
        F.transform(targets, loss_span).alias("loss_spans"),
        (span.start - span.first + retains.cast("int")).alias("n_repeated"),
        _window_size("token_sums", span.first, span.end).alias("n_tokens"),
    )


def build_chat_windows(
    conversations: DataFrame,
    budget: int = TOKEN_BUDGET,
    history_turns: int = HISTORY_TURNS,
    count_tokens: Callable[[Column], Column] = approximate_tokens,
    section_bits: int = SECTION_BITS,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as windows of whole turns.

    A window, ordered by ``section`` and ``window``, has its formatted ``text`` and ``n_tokens``. Its first
    ``n_repeated`` turns were seen before: the conversation's first system turn, and up to ``history_turns`` that fit
    in half the budget. ``loss_spans`` (code points, ends excluded) cover the assistant texts among the rest, so each
    is a target exactly once. A turn too long for any window gets one of its own, marked ``over_budget``, uncut.

    Null roles and texts are empty. Null turn numbers come last. Rows that share a turn number are all kept, ordered
    by role and text, and lie in one section. Rows without ``conv_id`` are left out, other columns are ignored, and
    no rows give no windows.
    """
    if budget < 1 or history_turns < 0:
        raise ValueError("budget must be positive and history_turns not negative")
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("bigint"), F.lit(_MAX_TURN)).alias("turn"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    turns = turns.withColumn(
        "tokens", count_tokens(render_turn(F.col("role"), F.col("text")))
    )
    measures = project_once(
        rendered=F.transform("turns", lambda turn: render_turn(turn.role, turn.text)),
        token_sums=_prefix_sums(F.col("turns.tokens")),
        system=(F.array_position("turns.role", SYSTEM) - 1).cast("int"),
    )
    layout = project_once(
        character_sums=_prefix_sums(
            F.transform("rendered", lambda text: F.length(text))
        ),
        spans=_window_spans(budget, history_turns),
    )
    part_turns = (2 << section_bits) + history_turns
    return (
        _split_sections(
            _assign_sections(turns, history_turns, section_bits),
            history_turns,
            part_turns,
        )
        .select("*", measures)
        .select("*", layout)
        .select(
            "conv_id", "section", "part", F.inline(F.transform("spans", _render_window))
        )
        .withColumn("window", F.col("part") * part_turns + F.col("window"))
        .withColumn("over_budget", F.col("n_tokens") > budget)
        .drop("part")
    )


def compute_round_trip_digests(windows: DataFrame) -> DataFrame:
    """Digests of each conversation as its formatted windows tell it, to show that nothing was lost or doubled.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn, and ``loss_sha256`` the unescaped text
    under the loss mask. A digest needs its whole input, so this check holds one conversation in a row.
    """
    turns = F.filter(
        parse_turns(F.col("text")), lambda _, place: place >= F.col("n_repeated")
    )
    targets = F.transform(
        "loss_spans",
        lambda span: unescape(
            F.substring(
                "text",
                (span.start + 1).cast("int"),
                (span.end - span.start).cast("int"),
            )
        ),
    )
    told = F.struct(
        "section",
        "window",
        F.transform(
            turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
        ).alias("turns"),
        F.array_join(targets, "").alias("targets"),
    )
    whole = windows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(told)).alias("told"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    all_turns = F.flatten("told.turns")
    all_targets = F.array_join("told.targets", "")
    return whole.select(
        "conv_id",
        F.size(all_turns).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(all_turns, ""), 256).alias("turns_sha256"),
        F.length(all_targets).cast("bigint").alias("loss_chars"),
        F.sha2(all_targets, 256).alias("loss_sha256"),
        "formatted_chars",
        F.size("told").cast("bigint").alias("n_windows"),
    )
