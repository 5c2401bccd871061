"""Classify one table's backups in date order within a task, since each verdict determines the next baseline."""

import math
import sys
from collections import deque
from collections.abc import Sequence
from itertools import pairwise
from statistics import median, median_low

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUSPECT_VERDICTS = ("empty", "cut_short", "doubled", "reformatted")

# The baseline uses a short window of accepted backups to tolerate growth; the typical step size uses a longer one.
LEVEL_BACKUPS = 3
STEP_BACKUPS = 14
MAX_DEVIATIONS = 5
MIN_SPREAD = 0.05
_MAD_TO_SIGMA = 1.4826

_SCORES = ("size_score", "copies_score", "shape_score", "churn_score")
_COLUMNS = pa.schema(
    {
        "snap_date": pa.date32(),
        "schema_name": pa.string(),
        "table_name": pa.string(),
        "n_rows": pa.int64(),
    }
    | dict.fromkeys(("expected_rows", *_SCORES), pa.float64())
    | {"verdict": pa.string(), "hold": pa.bool_(), "base_date": pa.date32()}
)
VERDICT_SCHEMA = from_arrow_schema(_COLUMNS)


def _extract_metrics(profile: dict) -> dict[str, float | None]:
    log_sizes = (
        math.log(profile[name]) if profile[name] else None
        for name in ("n_rows", "copies_per_line")
    )
    return dict(
        zip(
            _SCORES,
            (*log_sizes, profile["misfit_share"], profile["new_share"]),
            strict=True,
        )
    )


def _robust_z_score(
    value: float | None, history: Sequence[float | None], noise_floor: float
) -> float | None:
    """Return the deviation from the baseline in typical steps. The step is wider with few backups or few lines."""
    samples = [past for past in history if past is not None]
    if value is None or not samples:
        return None
    step = (
        median([abs(curr - prev) for prev, curr in pairwise(samples)] or [0])
        * _MAD_TO_SIGMA
    )
    return (value - median_low(samples[-LEVEL_BACKUPS:])) / max(
        step, MIN_SPREAD * (1 + 1 / len(samples)), noise_floor
    )


def _assess_snapshot(
    profile: dict, accepted: Sequence[dict], follows_held: bool
) -> dict:
    expected_rows = median_low([past["n_rows"] for past in accepted][-LEVEL_BACKUPS:])
    history = [_extract_metrics(past) for past in accepted]
    # Upper bound on the standard error of a proportion at this sample size.
    noise_floor = 0.5 / math.sqrt(max(expected_rows, 1))
    scores = {
        name: _robust_z_score(value, [past[name] for past in history], noise_floor)
        for name, value in _extract_metrics(profile).items()
    }
    high = {name for name, score in scores.items() if (score or 0) > MAX_DEVIATIONS}
    low = {name for name, score in scores.items() if (score or 0) < -MAX_DEVIATIONS}
    lost_delimiter = (
        profile["undelimited"]
        and accepted[-1]["undelimited"] is False
        and expected_rows > MAX_DEVIATIONS
    )
    checks = {
        "empty": profile["n_rows"] == 0 < expected_rows,
        "cut_short": "size_score" in low,
        "doubled": {"size_score", "copies_score"} <= high,
        "reformatted": "shape_score" in high or lost_delimiter,
        "new_layout": profile["new_layout"],
        "grown": "size_score" in high,
        "high_churn": "churn_score" in high and not follows_held,
    }
    verdict = next((label for label, triggered in checks.items() if triggered), "ok")
    return scores | {"expected_rows": expected_rows, "verdict": verdict}


def judge_table(profiles: pa.Table) -> pa.Table:
    """Classify one table's profiles (one per day) and return rows matching ``VERDICT_SCHEMA``."""
    accepted, results = deque(maxlen=STEP_BACKUPS), []
    for profile in profiles.sort_by("snap_date").to_pylist():
        row = profile | {
            "verdict": "ok",
            "base_date": accepted[-1]["snap_date"] if accepted else None,
        }
        if profile["vouched"]:
            accepted.clear()
        if accepted:
            row |= _assess_snapshot(profile, accepted, follows_held=results[-1]["hold"])
        row["hold"] = row["verdict"] in SUSPECT_VERDICTS
        if not row["hold"]:
            accepted.append(profile)
        results.append(row)
    return pa.Table.from_pylist(results, _COLUMNS)
