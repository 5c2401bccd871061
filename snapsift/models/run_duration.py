"""Predict each table's run duration from its backup files, for scheduling the nightly batch."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsift.functions.dates import seconds_between
from snapsift.keys import SNAPSHOT
from snapsift.layout import GZIP_SUFFIX
from snapsift.operators.objects import (
    BACKUP,
    DELTA,
    DUMP,
    sum_bytes_where,
    is_data,
    is_kind,
    is_marker,
    get_put_events,
)
from snapsift.runtime.scratch import materialize

# Gzip files are not splittable, so the largest one sets a lower bound on run time regardless of executor count.
FEATURES = (
    "plain_bytes",
    "gzip_bytes",
    "largest_gzip_bytes",
    "n_files",
    "n_unsized_files",
)

REWEIGHTINGS = 4
MIN_SECONDS = 1.0
_RIDGE = 1e-3


def observed_runs(events: DataFrame) -> DataFrame:
    """Return the duration in ``seconds`` and the input file ``FEATURES`` for each run with a positive duration.

    A run starts with the first object of its dump and ends with the first marker of its delta. Files with
    multiple put events are deduplicated, keeping the largest size.
    """
    files = (
        get_put_events(events, BACKUP, DUMP, DELTA)
        .groupBy(*SNAPSHOT, "kind", "name")
        .agg(
            F.min("event_at").alias("first_put_at"),
            F.max("size_bytes").alias("size_bytes"),
        )
    )
    is_input = is_kind(BACKUP) & is_data()
    is_gzip = F.col("name").endswith(GZIP_SUFFIX)
    started_at = F.min(F.when(is_kind(DUMP), F.col("first_put_at")))
    ended_at = F.min(F.when(is_kind(DELTA) & is_marker(), F.col("first_put_at")))
    largest_gzip = F.max(F.when(is_input & is_gzip, F.col("size_bytes")))
    return (
        files.groupBy(*SNAPSHOT)
        .agg(
            seconds_between(started_at, ended_at).alias("seconds"),
            sum_bytes_where(is_input & ~is_gzip).alias("plain_bytes"),
            sum_bytes_where(is_input & is_gzip).alias("gzip_bytes"),
            F.coalesce(largest_gzip, F.lit(0)).alias("largest_gzip_bytes"),
            F.count_if(is_input).alias("n_files"),
            F.count_if(is_input & F.col("size_bytes").isNull()).alias(
                "n_unsized_files"
            ),
        )
        .where(F.col("seconds") > 0)
    )


def fit_durations(training_runs: DataFrame) -> LinearRegressionModel:
    """Fit a least absolute deviations regression of ``seconds`` on ``features``.

    A few runs hang for hours and would skew an ordinary least-squares fit, so this uses iteratively reweighted least
    squares. Weighting each run by the inverse of its previous absolute error converges to the median regression.
    """
    regression = LinearRegression(
        labelCol="seconds", weightCol="weight", solver="normal", regParam=_RIDGE
    )

    def add_weights(runs: DataFrame) -> DataFrame:
        error = F.greatest(
            F.abs(F.col("seconds") - F.col("prediction")), F.lit(MIN_SECONDS)
        )
        return runs.withColumn("weight", 1 / error).drop("prediction")

    model = regression.fit(
        add_weights(training_runs.withColumn("prediction", F.lit(0.0)))
    )
    for _ in range(REWEIGHTINGS):
        model = regression.fit(add_weights(model.transform(training_runs)))
    return model


def predict_durations(events: DataFrame, train_before: date) -> DataFrame:
    """Train on runs dated before ``train_before`` and return ``predicted_seconds`` for the remaining runs.

    Predictions are null if there are no training runs.
    """
    runs = materialize(observed_runs(events), "observed-runs")
    runs = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        runs
    )
    is_training = F.col("snap_date") < train_before
    test_runs = runs.where(~is_training)
    prediction = F.lit(None).cast("double")
    if not runs.where(is_training).isEmpty():
        test_runs = fit_durations(runs.where(is_training)).transform(test_runs)
        prediction = F.greatest("prediction", F.lit(MIN_SECONDS))
    return test_runs.select(*SNAPSHOT, "seconds", prediction.alias("predicted_seconds"))
