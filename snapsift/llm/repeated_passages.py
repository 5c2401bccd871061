"""Remove repeated passages from a corpus (exact substring deduplication) using sharded suffix arrays.

A global suffix array would shuffle dozens of bytes per byte of text. Instead, windows are partitioned by content
(see ``segments``) so that identical windows land in the same shard, and ``suffix_sort`` sorts each shard. Segments
are first shuffled as digests: a core (minimizer) that occurs once needs no sorting, and duplicate segments are sorted
only once. A hot core, with too many distinct segments for one shard, is recursively split with a shorter span, down
to single windows.

Each search operates on symbols of ``width`` bytes, either raw text bytes or word hashes. Offsets and lengths are
measured in symbols. Searches over the same documents share one join to fetch the texts they need to sort.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapsift.functions.evaluation import evaluate_once
from snapsift.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    run_starts_and_lengths,
)
from snapsift.llm.identity import TEXT_KEY, text_key
from snapsift.llm.segments import split_into_segments, may_have_internal_repeats
from snapsift.llm.suffix_sort import find_repeated_windows
from snapsift.llm.text import hash_strings, slice_batches, split_on_whitespace
from snapsift.llm.workspace import Store, workspace
from snapsift.runtime.scratch import materialize

PASSAGE_BYTES = 400
PASSAGE_WORDS = 51
# Target text size per suffix array. A single core may take up to half of it.
SHARD_BYTES = 2 << 20

_SPAN_DIVISOR = 16
_WORD_WIDTH = 8
# Number of histogram buckets used to detect cores too frequent for one task, independent of corpus size.
_CORE_BUCKETS = 1 << 14
# A part is a whole document or, in recursive passes, a slice of one that starts at offset ``origin``.
_PART_KEY = [*TEXT_KEY, "origin"]
_RUN_COLUMNS = [*_PART_KEY, "start", "windows"]
_RUN_SCHEMA = ", ".join(f"{name} bigint" for name in _RUN_COLUMNS)
_SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"


class _SearchConfig(NamedTuple):
    """Settings for finding repeated windows of ``length`` symbols, using segments of at most ``span`` windows."""

    width: int
    length: int
    span: int
    shard_bytes: int

    def segment_bytes(self, windows: Column) -> Column:
        return (windows + self.length - 1) * self.width


def _encode_symbols(texts: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with word hashes for a word-level search, or leave it unchanged for a byte-level search."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words, offsets = split_on_whitespace(batch["text"])
            word_hashes = Ragged(hash_strings(words), offsets).to_binary()
            yield batch.set_column(
                batch.column_names.index("text"), "text", word_hashes
            )

    if width != _WORD_WIDTH:
        return texts
    return texts.withColumn("text", F.col("text").cast("string")).mapInArrow(
        hash_words, texts.schema
    )


def _to_symbol_arrays(texts: pa.Array, width: int) -> Ragged:
    data = Ragged.from_binary(texts)
    return Ragged(data.values.view(f"u{width}"), data.offsets // width)


def _segments(parts: DataFrame, width: int, length: int, span: int) -> DataFrame:
    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            texts = _to_symbol_arrays(batch["text"], width)
            rows, starts, windows, cores = split_into_segments(texts, length, span)
            data, ends = texts.values.tobytes(), (starts + windows + length - 1) * width
            contents = [
                data[start:end]
                for start, end in zip(
                    (starts * width).tolist(), ends.tolist(), strict=True
                )
            ]
            segment_columns = {
                "start": starts - texts.offsets[rows],
                "windows": windows,
                "core": cores,
                "digest": pa.array(map(xxhash.xxh3_128_digest, contents), pa.binary()),
                "periodic": pa.array(
                    [
                        may_have_internal_repeats(content, length * width)
                        for content in contents
                    ],
                    pa.bool_(),
                ),
            }
            yield pa.record_batch(
                {name: batch[name].take(rows) for name in _PART_KEY} | segment_columns
            )

    return parts.mapInArrow(
        segment_batches, f"{_RUN_SCHEMA}, core bigint, digest binary, periodic boolean"
    )


def _judge_by_core(segments: DataFrame, search: _SearchConfig) -> DataFrame:
    """Classify segments in a single shuffle, which sends all segments with the same core to one task."""
    digest_window = Window.partitionBy("core").orderBy("digest")
    core_window = digest_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    adjacent_digests = {
        "before": F.lag("digest").over(digest_window),
        "after": F.lead("digest").over(digest_window),
    }
    may_repeat = F.coalesce("before", "after").isNotNull() | F.col("periodic")
    is_first, is_last = (
        ~F.col("digest").eqNullSafe(F.col(name)) for name in adjacent_digests
    )
    is_unique = is_first & is_last
    return (
        segments.withColumns(adjacent_digests)
        .where(may_repeat)
        .select(
            *_RUN_COLUMNS,
            "core",
            (~is_unique).alias("copied"),
            (is_first & F.bool_or(is_unique).over(core_window)).alias("undecided"),
            F.sum(F.when(is_first, search.segment_bytes(F.col("windows"))))
            .over(core_window)
            .alias("core_bytes"),
        )
    )


def _classify_skewed_segments(
    segments: DataFrame, search: _SearchConfig, store: Store
) -> DataFrame:
    """Classify segments with aggregations and joins, which shuffle more but spread a skewed core across tasks."""
    variants = segments.groupBy("core", "digest", "periodic").agg(
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in _RUN_COLUMNS),
    )
    variants = store(variants, "variants")
    duplicates = segments.join(
        variants.where(F.col("copies") > 1), "digest", "left_semi"
    )
    core_stats = variants.groupBy("core").agg(
        F.sum(search.segment_bytes(F.col("windows"))).alias("core_bytes"),
        (((F.count("*") > 1) | F.bool_or("periodic")) & (F.min("copies") == 1)).alias(
            "undecided"
        ),
    )
    undecided = variants.join(store(core_stats.where("undecided"), "cores"), "core")
    return undecided.select(
        *_RUN_COLUMNS, "core", F.lit(False).alias("copied"), "undecided", "core_bytes"
    ).unionByName(
        duplicates.select(
            *_RUN_COLUMNS, F.lit(True).alias("copied"), F.lit(False).alias("undecided")
        ),
        allowMissingColumns=True,
    )


def _classify_segments(
    segments: DataFrame, search: _SearchConfig, store: Store
) -> DataFrame:
    """Classify segments by core, routing skewed buckets of cores to ``_classify_skewed_segments``."""
    bucket = F.pmod(F.xxhash64("core"), F.lit(_CORE_BUCKETS))
    counts = dict(segments.groupBy(bucket).count().collect())
    # Allow twice the mean bucket size, plus the number of segments a single core may have in a shard.
    skew_threshold = 2 * sum(
        counts.values()
    ) // _CORE_BUCKETS + search.shard_bytes // 2 // (search.length * search.width)
    skewed_buckets = [
        bucket_id for bucket_id, count in counts.items() if count > skew_threshold
    ]
    if not skewed_buckets:
        return _judge_by_core(segments, search)
    is_skewed = bucket.isin(skewed_buckets)
    non_skewed = _judge_by_core(segments.where(~is_skewed), search)
    return non_skewed.unionByName(
        _classify_skewed_segments(segments.where(is_skewed), search, store)
    )


def _find_candidate_segments(
    parts: DataFrame, search: _SearchConfig, store: Store, all_crowded: bool = False
) -> DataFrame:
    """Return the segments that may contain repeated windows.

    ``copied`` marks segments that have an exact duplicate. ``undecided`` marks segments, one per distinct content,
    that must be compared with the others sharing their core. ``hot`` marks cores with too many of those for one shard.
    """
    width, length, span, shard_bytes = search
    classify = _classify_skewed_segments if all_crowded else _classify_segments
    is_hot = (F.col("core_bytes") > shard_bytes // 2) & F.lit(span > 1)
    with workspace(parts.sparkSession) as temp_store:
        segments = temp_store(_segments(parts, width, length, span), "segments")
        candidates = classify(segments, search, temp_store).where(
            F.col("copied") | F.col("undecided")
        )
        candidates = store(
            candidates.select(
                *_RUN_COLUMNS, "core", "copied", "undecided", is_hot.alias("hot")
            ),
            "judged",
        )
    return candidates.withColumn("width", F.lit(width))


def _attach_undecided_segments(parts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the parts that have undecided segments, with those segments in a ``wanted`` array column."""
    segment = F.struct("width", "start", "windows", "core", "hot")
    segments_by_part = (
        candidates.where("undecided")
        .groupBy(*_PART_KEY)
        .agg(F.collect_list(segment).alias("wanted"))
    )
    # Deduplicate so that rows with the same ID and text emit each segment only once.
    return parts.join(segments_by_part, _PART_KEY).dropDuplicates(_PART_KEY)


def _extract_segment_text(parts: DataFrame, search: _SearchConfig) -> DataFrame:
    """Explode ``wanted`` into one row per segment, each with its slice of the text."""

    def attach_segment_text(text: Column) -> Column:
        def slice_text(segment: Column) -> Column:
            num_bytes = search.segment_bytes(segment.windows)
            return F.substring(
                text,
                (segment.start * search.width + 1).cast("int"),
                num_bytes.cast("int"),
            )

        return F.transform(
            "wanted", lambda segment: segment.withField("text", slice_text(segment))
        )

    return parts.select(
        *_PART_KEY, F.inline(evaluate_once(F.col("text"), attach_segment_text))
    ).drop("width")


def _suffix_array_runs(
    segments: DataFrame, width: int, length: int, num_shards: int
) -> DataFrame:
    """Find runs of repeated windows using one suffix array per shard."""

    def find_shard_runs(shard: pa.Table) -> pa.Table:
        texts = _to_symbol_arrays(shard["text"].combine_chunks(), width)
        windows = shard["windows"].to_numpy()
        starts = ranges(texts.offsets[:-1], windows)
        rows = np.repeat(np.arange(len(shard)), windows)
        is_repeated = find_repeated_windows(
            texts.values.view(np.uint8), starts * width, length * width
        )
        run_indices, run_lengths = run_starts_and_lengths(
            run_start_mask(rows, is_repeated)
        )
        rows = rows[run_indices]
        run_starts = (
            shard["start"].to_numpy()[rows] + starts[run_indices] - texts.offsets[rows]
        )
        return pa.table(
            [*shard.select(_PART_KEY).take(rows).columns, run_starts, run_lengths],
            _RUN_COLUMNS,
        ).filter(is_repeated[run_indices])

    return segments.groupBy(F.pmod(F.xxhash64("core"), F.lit(num_shards))).applyInArrow(
        find_shard_runs, _RUN_SCHEMA
    )


def _find_repeated_runs(
    candidates: DataFrame,
    undecided_parts: DataFrame,
    search: _SearchConfig,
    store: Store,
) -> Iterator[DataFrame]:
    """Yield DataFrames of runs that together cover every repeated window in the candidate segments."""
    width, length, span, shard_bytes = search
    yield candidates.where("copied").select(*_RUN_COLUMNS)

    undecided = store(_extract_segment_text(undecided_parts, search), "undecided")
    bytes_by_hot_flag = dict(
        undecided.groupBy("hot")
        .agg(F.sum(search.segment_bytes(F.col("windows"))))
        .collect()
    )
    if False in bytes_by_hot_flag:
        yield _suffix_array_runs(
            undecided.where(~F.col("hot")),
            width,
            length,
            math.ceil(bytes_by_hot_flag[False] / shard_bytes),
        )
    if True in bytes_by_hot_flag:
        hot_parts = undecided.where("hot").select(
            *TEXT_KEY, (F.col("origin") + F.col("start")).alias("origin"), "text"
        )
        refined_search = search._replace(span=math.ceil(span / _SPAN_DIVISOR))
        hot_candidates = _find_candidate_segments(
            hot_parts, refined_search, store, all_crowded=True
        )
        yield from _find_repeated_runs(
            hot_candidates,
            _attach_undecided_segments(hot_parts, hot_candidates),
            refined_search,
            store,
        )


def _find_repeated_spans(
    texts: DataFrame, searches: Sequence[_SearchConfig]
) -> list[DataFrame]:
    """Return one DataFrame per search, with a row for each text that has repeated windows and its ``covered`` spans.

    Spans are sorted by start and may overlap. Each search must have a different width.
    """

    def build_spans(search: _SearchConfig, candidates: DataFrame) -> DataFrame:
        search_segments = F.filter(
            "wanted", lambda segment: segment.width == search.width
        )
        undecided_parts = _encode_symbols(
            fetched_parts.withColumn("wanted", search_segments).where(
                F.size("wanted") > 0
            ),
            search.width,
        )
        runs = reduce(
            DataFrame.union,
            _find_repeated_runs(candidates, undecided_parts, search, store),
        )
        start = F.col("origin") + F.col("start")
        span = F.struct(
            start.alias("start"),
            (start + F.col("windows") + search.length - 1).alias("end"),
        )
        covered = runs.groupBy(*TEXT_KEY).agg(
            F.sort_array(F.collect_list(span)).alias("covered")
        )
        return materialize(covered, "repeated-passages")

    with workspace(texts.sparkSession) as store:
        parts = texts.select(*TEXT_KEY, F.lit(0).cast("bigint").alias("origin"), "text")
        segments = [
            _find_candidate_segments(
                _encode_symbols(parts, search.width), search, store
            )
            for search in searches
        ]
        fetched_parts = _attach_undecided_segments(
            parts, reduce(DataFrame.union, segments)
        )
        if len(searches) > 1:
            fetched_parts = store(fetched_parts, "wanted-texts")
        return list(map(build_spans, searches, segments))


def _count_repeated_words(covered: DataFrame) -> DataFrame:
    """Count the words in each text's ``covered`` spans, counting overlaps once."""

    def add_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc.end, span.end)
        return F.struct(
            end.alias("end"),
            (acc.total + end - F.greatest(acc.end, span.start)).alias("total"),
        )

    initial = F.struct(
        *(F.lit(0).cast("bigint").alias(name) for name in ("end", "total"))
    )
    return covered.select(
        *TEXT_KEY,
        F.aggregate("covered", initial, add_span).total.alias("n_repeated_words"),
    )


def _remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each text's ``covered`` spans and remove them from the text. Spans must be sorted by start."""
    texts = Ragged.from_binary(batch["text"])
    covered = batch["covered"].flatten()
    rows = np.repeat(
        np.arange(len(batch)), batch["covered"].value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        covered.field(name).to_numpy() + texts.offsets[rows]
        for name in ("start", "end")
    )
    ends = np.maximum.accumulate(ends)
    is_span_start = run_start_mask(rows) | (starts > np.roll(ends, 1))
    rows, starts, ends = (
        rows[is_span_start],
        starts[is_span_start],
        ends[np.roll(is_span_start, -1)],
    )

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.values)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
    deduplicated = Ragged(
        texts.values[keep_mask],
        texts.offsets - lengths_to_offsets(ends - starts)[span_offsets],
    )
    spans = pa.StructArray.from_arrays(
        [starts - texts.offsets[rows], ends - texts.offsets[rows]], ["start", "end"]
    )
    columns = [
        batch["doc_id"],
        texts.lengths(),
        Ragged(spans, span_offsets).to_lists(),
        deduplicated.to_binary(),
    ]
    passthrough = batch.drop_columns(["doc_id", "text", "covered"])
    return pa.record_batch(
        [*columns, *passthrough.columns],
        ["doc_id", "n_bytes", "removed", "kept", *passthrough.column_names],
    )


def remove_repeats(
    documents: DataFrame,
    length: int = PASSAGE_BYTES,
    shard_bytes: int = SHARD_BYTES,
    report_words: int | None = None,
) -> DataFrame:
    """Remove every ``length``-byte substring that occurs more than once, within or across documents.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (merged, end-exclusive byte spans) and ``kept``, which is binary
    because a removal may split a multibyte character. All occurrences are removed, including overlapping ones, and
    matches never cross document boundaries. Null text is treated as empty. Each row is a separate document regardless
    of its ID, so duplicate rows match each other. Other columns are ignored, and empty input produces empty output.

    A repeated run of many short words can be under ``length`` bytes. If ``report_words`` is set, a second search adds
    ``n_repeated_words``: the number of words covered by repeated runs of that many words, whether or not they were
    removed. Words are split on any run of ASCII whitespace and compared by 64-bit hashes of their bytes.
    """
    if length < 1:
        raise ValueError("length must be positive")
    if report_words is not None and report_words < 1:
        raise ValueError("report_words must be positive")
    keyed = documents.select(
        F.col("doc_id").cast("bigint"), *text_key(), F.col("text").cast("binary")
    )
    searches = [_SearchConfig(1, length, math.ceil(length / 2), shard_bytes)]
    if report_words:
        # Hashing a quarter of the window's words keeps cores selective, and the longer span produces fewer segments.
        searches.append(
            _SearchConfig(
                _WORD_WIDTH, report_words, math.ceil(report_words * 3 / 4), shard_bytes
            )
        )
    covered = _find_repeated_spans(keyed, searches)
    joined = keyed.join(covered[0], TEXT_KEY, "left")
    schema = f"doc_id bigint, n_bytes bigint, removed {_SPANS_TYPE}, kept binary"
    if report_words:
        joined = joined.join(
            _count_repeated_words(covered[1]), TEXT_KEY, "left"
        ).fillna(0, "n_repeated_words")
        schema += ", n_repeated_words bigint"

    def remove_spans_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_remove_spans, slice_batches(batches))

    return joined.drop(*TEXT_KEY).mapInArrow(remove_spans_from_batches, schema)
