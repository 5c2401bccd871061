"""Detect and redact personal data (PII), matching seed entities by format and other identifiers by context.

Uses only the DataFrame API, so no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapsift.functions.evaluation import evaluate_once
from snapsift.llm.bootstrapping import bootstrap
from snapsift.llm.identity import TEXT_KEY, text_key
from snapsift.llm.mentions import CANDIDATE, find_mentions
from snapsift.llm.workspace import workspace
from snapsift.runtime.scratch import materialize

ITERATIONS = 4
MIN_CONFIDENCE = 0.6

_FIXED_WIDTH_ENCODING = "UTF-32"
_BYTES_PER_CODE_POINT = 4


def find_personal_data(
    documents: DataFrame,
    iterations: int = ITERATIONS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return one row per PII span: the text key, ``kind``, ``start``, ``end``, ``like`` and ``confidence``.

    See ``identity`` for the text key. Offsets are in code points and end-exclusive. Email addresses, IP addresses,
    card numbers and phone numbers are always reported, even when different kinds overlap. They also seed
    ``bootstrap``: every occurrence of a discovered value is reported with kind ``identifier``, and ``like`` holds
    the seed kind that appears in similar contexts. ``iterations`` limits the expansion from the seeds. Null and empty
    texts produce no spans, spans of duplicate rows are reported once, and other columns are ignored.
    """
    with workspace(documents.sparkSession) as store:
        mentions = store(find_mentions(documents), "mentions")
        seeds = mentions.where(F.col("kind") != CANDIDATE)
        candidates = mentions.where(F.col("kind") == CANDIDATE)
        edges = mentions.select(F.explode("patterns").alias("pattern"), "value")
        identifiers = bootstrap(
            edges, seeds.select("value", "kind"), iterations, min_confidence, store
        )
        seed_spans = seeds.withColumns(
            {"like": F.col("kind"), "confidence": F.lit(1.0)}
        )
        spans = seed_spans.unionByName(
            candidates.join(identifiers.withColumnRenamed("kind", "like"), "value")
        )
        return materialize(spans.drop("value", "patterns"), "personal-data")


def _redact_text(text: Column, spans: Column) -> Column:
    """Replace spans with tags, using a fixed-width encoding so that each offset lookup takes constant time."""

    def slice_code_points(encoded: Column, start: Column, end: Column) -> Column:
        return F.substring(
            encoded,
            (start * _BYTES_PER_CODE_POINT + 1).cast("int"),
            ((end - start) * _BYTES_PER_CODE_POINT).cast("int"),
        )

    def decode(encoded: Column) -> Column:
        # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
        return F.decode(
            F.concat(F.lit("\ufeff".encode("utf-32-be")), encoded),
            _FIXED_WIDTH_ENCODING,
        )

    def replace_spans(encoded: Column) -> Column:
        def render_prefix_and_tag(span: Column) -> Column:
            return F.concat(
                decode(slice_code_points(encoded, span.covered, span.start)),
                F.lit("["),
                F.upper(span.kind),
                F.lit("]"),
            )

        fragments = F.transform(
            F.filter(spans, lambda span: span.start >= span.covered),
            render_prefix_and_tag,
        )
        return F.concat(
            F.array_join(fragments, ""),
            decode(
                slice_code_points(
                    encoded, F.array_max(spans.end), F.length(encoded) / 4
                )
            ),
        )

    return evaluate_once(
        F.encode(F.make_valid_utf8(text), _FIXED_WIDTH_ENCODING), replace_spans
    )


def redact(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span in ``text`` with a tag such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged under the first span's tag. Texts without spans, including nulls, are unchanged.
    """
    preceding_rows = (
        Window.partitionBy(*TEXT_KEY)
        .orderBy("start", "end", "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_by_text = (
        spans.withColumn(
            "covered", F.coalesce(F.max("end").over(preceding_rows), F.lit(0))
        )
        .groupBy(*TEXT_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", "end", "kind", "covered"))
            ).alias("spans")
        )
    )
    joined = documents.select(*text_key(), F.struct("*").alias("row")).join(
        spans_by_text, TEXT_KEY, "left"
    )
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(
        _redact_text(F.col("row.text"), F.col("spans"))
    )
    return joined.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
