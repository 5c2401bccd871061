"""Locating possible personal data in texts, with the words around it, by SQL functions alone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapsift.llm.identity import TEXT_KEY, text_key

# The shapes of the seed entities. Possessive quantifiers, and starting only where a run of characters does, change
# no match but keep the search linear and off the stack on very long runs.
SEED_REGEXES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# What might be an identifier, given the right context: grouped digits, an address with "at" spelled out in brackets,
# or any token with a digit or an at sign.
CANDIDATE = "identifier"
_GROUPED_DIGITS = r"\(?[0-9]++(?:(?:[ ./-]|\) ?)[0-9]++)++\w*+"
_OBFUSCATED_EMAIL = (
    r"\w++(?:[.+-]\w++)*+ ?[\[(]at[\])] ?\w++(?:(?:[.-]| ?[\[(]dot[\])] ?)\w++)++"
)
_MIXED_TOKEN = r"(?=[A-Za-z_.%+-]*+[0-9@])[@+]?\w++(?:[@.%+-]\w++)*+"
_CANDIDATE_REGEX = (
    rf"(?<![\w@.%+-])(?:{_GROUPED_DIGITS}|{_OBFUSCATED_EMAIL}|{_MIXED_TOKEN})"
)
_MIN_CANDIDATE_LENGTH = 6
_PREFILTER_REGEX = r"[0-9@\[(]"

_CONTEXT_CHARACTERS = 80


def _passes_luhn(digits: Column) -> Column:
    def contribution(digit: Column, place: Column) -> Column:
        return (
            F.when(place % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    contributions = F.transform(F.split(F.reverse(digits), ""), contribution)
    return (
        F.aggregate(contributions, F.lit(0), lambda total, more: total + more) % 10 == 0
    )


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return (
        F.when(
            kind == "ip",
            F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255),
        )
        .when(
            kind == "card",
            F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(
                False
            ),
        )
        .when(kind == "phone", F.length(digits).between(8, 15))
        .when(kind == CANDIDATE, F.length(value) >= _MIN_CANDIDATE_LENGTH)
        .otherwise(True)
    )


def _context_patterns(before: Column, after: Column) -> Column:
    """The lexical patterns around a slot: one word before, two before, one on each side, and two after."""
    left, right = (
        F.regexp_extract_all(F.lower(side), F.lit(r"\p{L}+"), 0)
        for side in (before, after)
    )
    far_left, near_left = (F.try_element_at(left, F.lit(place)) for place in (-2, -1))
    near_right, far_right = (F.try_element_at(right, F.lit(place)) for place in (1, 2))
    return F.array_compact(
        F.array(
            F.concat(near_left, F.lit(" _")),
            F.concat(far_left, F.lit(" "), near_left, F.lit(" _")),
            F.concat(near_left, F.lit(" _ "), near_right),
            F.concat(F.lit("_ "), near_right, F.lit(" "), far_right),
        )
    )


def _find_matches(text: Column, kind: str, shape: str) -> Column:
    """All matches of a shape, each between the gaps that part it from its neighbours, and a last null one."""
    gaps = F.split(text, shape)
    matches = F.arrays_zip(
        gaps.alias("gap_before"),
        F.regexp_extract_all(text, F.lit(shape), 0).alias("value"),
        F.slice(gaps, 2, F.size(gaps)).alias("gap_after"),
    )
    return F.struct(F.lit(kind).alias("kind"), matches.alias("matches"))


def find_mentions(documents: DataFrame) -> DataFrame:
    """The text key, ``kind``, ``value``, ``start``, ``end`` and ``patterns`` of all valid seeds and free candidates.

    Matches of one kind are leftmost and do not overlap, and one that fails its check is not tried again shorter.
    A candidate is free if it overlaps no seed. Only the matches are shuffled, never the texts.
    """
    shapes = SEED_REGEXES | {CANDIDATE: _CANDIDATE_REGEX}
    by_kind = F.array(
        *(_find_matches(F.col("text"), kind, shape) for kind, shape in shapes.items())
    )
    matches = (
        documents.where(F.col("text").rlike(_PREFILTER_REGEX))
        .select(*text_key(), by_kind.alias("by_kind"))
        .select(*TEXT_KEY, F.inline("by_kind"))
        .select(*TEXT_KEY, "kind", F.posexplode("matches").alias("number", "match"))
        .where(F.col("match.value").isNotNull())
        .select(
            *TEXT_KEY,
            "kind",
            "number",
            "match.value",
            (F.length("match.gap_before") + F.length("match.value")).alias("advance"),
            F.right("match.gap_before", F.lit(_CONTEXT_CHARACTERS)).alias("before"),
            F.left("match.gap_after", F.lit(_CONTEXT_CHARACTERS)).alias("after"),
        )
    )
    in_text = Window.partitionBy(*TEXT_KEY)
    located = (
        matches.distinct()
        .repartition(*TEXT_KEY)
        .withColumn(
            "end",
            F.sum("advance").over(
                Window.partitionBy(*TEXT_KEY, "kind").orderBy("number")
            ),
        )
        .withColumn("start", F.col("end") - F.length("value"))
        .where(_is_valid(F.col("kind"), F.col("value")))
    )
    is_seed = F.col("kind") != CANDIDATE
    last_seed_end = F.max(F.when(is_seed, F.col("end"))).over(in_text.orderBy("start"))
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        in_text.orderBy(F.desc("start"))
    )
    overlaps_seed = F.coalesce(
        (last_seed_end > F.col("start")) | (next_seed_start < F.col("end")),
        F.lit(False),
    )
    patterns = _context_patterns(F.col("before"), F.col("after"))
    return (
        located.withColumn("counts", is_seed | ~overlaps_seed)
        .where("counts")
        .select(*TEXT_KEY, "kind", "value", "start", "end", patterns.alias("patterns"))
    )
