"""Predict which lines will be changed or deleted by the next backup, to separate volatile from stable records.

The model is a lookup table of daily hazard rates. Lines are grouped into cells by table, time present (``tenure``) and
the version count of their key (``versions``), since records that changed before tend to change again. Each hazard is
the table's base rate times the effect of those features across all tables, with a smoothed adjustment for the cell's
own history. It is estimated directly from counts, so fitting is non-iterative and the scores are deterministic.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapsift.functions.lines import record_key
from snapsift.keys import ONE_DAY, RECORD, TABLE
from snapsift.operators.compare import compare
from snapsift.operators.skew import join_lookup
from snapsift.runtime.scratch import materialize

# Keys with this many versions or more share a cell.
MAX_VERSIONS = 4

# Days whose churn rate exceeds the table's median by more than this are excluded as incidents or layout changes.
HIGH_CHURN_SHARE = 0.25

# Prior strength: the number of removed lines at which a group's own estimate carries as much weight as the prior.
PRIOR_EVENTS = 10

_DAYS_PER_WORD = 64
_FEATURES = ("tenure", "versions")
_CELL_KEY = (*TABLE, *_FEATURES)


def _day_bitmap(days_ago: Column, n_words: int) -> Column:
    """Aggregate days into a bitmap of 64-bit words, where the lowest bit of the first word represents today."""
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), days_ago % _DAYS_PER_WORD
    )
    word_index = F.floor(days_ago / _DAYS_PER_WORD)
    return F.array(
        *(F.bit_or(F.when(word_index == i, bit).otherwise(0)) for i in range(n_words))
    )


def _has_day(bitmap_col: str, days_ago: Column) -> Column:
    return (
        F.getbit(
            F.get(bitmap_col, F.floor(days_ago / _DAYS_PER_WORD).cast("int")),
            days_ago % _DAYS_PER_WORD,
        )
        == 1
    )


def line_histories(lines: DataFrame, as_of: date) -> DataFrame:
    """Return each distinct line's ``age`` in days and two day bitmaps covering the full history up to ``as_of``.

    ``present`` marks the days the line appears, and ``renewed`` the days its key gained a previously unseen line.
    """
    days_ago = F.datediff(F.lit(as_of), "snap_date")
    lines_to_date = lines.where(F.col("snap_date") <= as_of)
    n_words = (lines_to_date.agg(F.max(days_ago)).first()[0] or 0) // _DAYS_PER_WORD + 1
    by_line = lines_to_date.groupBy("line", *TABLE).agg(
        _day_bitmap(days_ago, n_words).alias("present"), F.max(days_ago).alias("age")
    )
    histories = materialize(by_line, "line-histories").withColumn(
        "record_key", record_key("line")
    )
    key_histories = histories.groupBy(*RECORD).agg(
        _day_bitmap(F.col("age"), n_words).alias("renewed")
    )
    return join_lookup(histories, key_histories, RECORD).select(
        *TABLE, "line", "age", "present", "renewed"
    )


def _features(days_ago: Column) -> list[Column]:
    """Return a line's point-in-time features, using only data available ``days_ago`` days ago."""

    def count_days_in_word(word: Column, word_index: Column) -> Column:
        bits_to_skip = F.greatest(days_ago - word_index * _DAYS_PER_WORD, F.lit(0))
        remaining_bits = F.call_function("shiftrightunsigned", word, bits_to_skip)
        return F.when(
            bits_to_skip < _DAYS_PER_WORD, F.bit_count(remaining_bits)
        ).otherwise(0)

    def count_days(bitmap_col: str) -> Column:
        return F.aggregate(
            F.transform(bitmap_col, count_days_in_word),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    return [
        F.length(F.bin(count_days("present"))).alias("tenure"),
        F.least(count_days("renewed"), F.lit(MAX_VERSIONS)).alias("versions"),
    ]


def _count_outcomes(histories: DataFrame) -> DataFrame:
    """Count line-days at risk (``n_trials``) and next-day removals (``n_gone``) per cell.

    Cells that contain only today's lines are included with zero counts.
    """
    days_ago = F.col("days_ago")
    n_lines = F.col("n_lines")
    survives = F.when(days_ago > 0, _has_day("present", days_ago - 1)).otherwise(False)
    next_day_window = (
        Window.partitionBy(*TABLE).orderBy("days_ago").rangeBetween(-1, -1)
    )
    has_next_backup = F.count("*").over(next_day_window) > 0
    daily_counts = (
        histories.groupBy(*TABLE, "age", "present", "renewed")
        .agg(F.count("*").alias("n_lines"))
        .withColumn("days_ago", F.explode(F.sequence(F.lit(0), "age")))
        .where(_has_day("present", days_ago))
        .groupBy(*TABLE, "days_ago", *_features(days_ago))
        .agg(
            F.sum(n_lines).alias("n_trials"),
            F.sum(F.when(survives, 0).otherwise(n_lines)).alias("n_gone"),
        )
        .withColumns(
            {
                name: F.when(has_next_backup, F.col(name)).otherwise(0)
                for name in ("n_trials", "n_gone")
            }
        )
    )
    by_day = Window.partitionBy(*TABLE, "days_ago")
    median_share = F.percentile("share", 0.5).over(Window.partitionBy(*TABLE))
    return (
        daily_counts.withColumn(
            "share",
            F.try_divide(F.sum("n_gone").over(by_day), F.sum("n_trials").over(by_day)),
        )
        .withColumn("counts", F.col("share") <= median_share + HIGH_CHURN_SHARE)
        .groupBy(*_CELL_KEY)
        .agg(
            *(
                F.sum(F.when(F.col("counts"), F.col(c)).otherwise(0)).alias(c)
                for c in ("n_trials", "n_gone")
            )
        )
    )


def fit_hazards(histories: DataFrame) -> DataFrame:
    """Estimate each cell's ``score``: the probability that a line in it is changed or deleted by the next day."""
    cells = materialize(_count_outcomes(histories), "hazard-cells")
    n_gone, n_trials = cells.agg(F.sum("n_gone"), F.sum("n_trials")).first()
    overall_rate = ((n_gone or 0) + 1) / ((n_trials or 0) + 2)

    def smooth_ratio(observed: Column, expected: Column) -> Column:
        return (observed + PRIOR_EVENTS) / (expected.cast("double") + PRIOR_EVENTS)

    by_table = Window.partitionBy(*TABLE)
    by_features = Window.partitionBy(*_FEATURES)
    table_rate = (F.sum("n_gone").over(by_table) + 1) / (
        F.sum("n_trials").over(by_table) + 1 / overall_rate
    )
    # Use decimals for deterministic results: floating-point sums depend on the order of addition.
    expected = (F.col("rate") * F.col("n_trials")).cast("decimal(28,9)")
    return (
        cells.withColumn("rate", table_rate)
        .withColumn(
            "rate",
            F.col("rate")
            * smooth_ratio(
                F.sum("n_gone").over(by_features), F.sum(expected).over(by_features)
            ),
        )
        .select(
            *_CELL_KEY,
            F.least(
                F.col("rate") * smooth_ratio(F.col("n_gone"), expected), F.lit(1.0)
            ).alias("score")
        )
    )


def score_lines(lines: DataFrame, as_of: date) -> DataFrame:
    """Return a ``score`` for each distinct line present on ``as_of``, fitted on the backups up to that date."""
    histories = materialize(line_histories(lines, as_of), "keyed-histories")
    current = histories.where(_has_day("present", F.lit(0))).select(
        *TABLE, "line", *_features(F.lit(0))
    )
    return join_lookup(
        current, materialize(fit_hazards(histories), "hazards"), _CELL_KEY
    ).select(*TABLE, "line", "score")


def backtest_change_scores(lines: DataFrame, as_of: date) -> DataFrame:
    """Join the scores for ``as_of`` with the actual outcome (``gone``), for tables that have lines on the next day."""
    current, next_day = (
        lines.where(F.col("snap_date") == day).select("line", *TABLE)
        for day in (as_of, as_of + ONE_DAY)
    )
    removed = (
        compare(current, next_day)
        .where("curr_copies = 0")
        .select("line", *TABLE, F.lit(True).alias("gone"))
    )
    scores = join_lookup(
        score_lines(lines, as_of),
        next_day.select(*TABLE).distinct(),
        TABLE,
        "left_semi",
    )
    return (
        scores.join(removed, ["line", *TABLE], "left")
        .fillna(False)
        .select(*TABLE, "line", "gone", "score")
    )
