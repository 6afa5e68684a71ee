"""Predict whether a reading's location will be missing from the phone's state and recent history."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from stratafill.functions.expressions import aggregate, with_sql_columns, literal
from stratafill.functions.missing import is_missing
from stratafill.models.design import collect_summary
from stratafill.models.logistic import fit_grouped_logistic, probability
from stratafill.operators.joins import prefilter
from stratafill.operators.missing import missing_to_null
from stratafill.operators.series import (
    POSITION,
    previous_position,
    scan_series,
    sum_before,
)
from stratafill.operators.skew import Split, find_split
from stratafill.sources.catalog import LOW_BATTERY_THRESHOLD

_GAP_RUN_LENGTH = f"({POSITION} - coalesce(_located_at, -1) - 1)"
_AFTER_GAP = f"int({_GAP_RUN_LENGTH} > 0)"

# Maps each factor to (number of levels, SQL for the zero-based level index). Most factors include an
# interaction with whether the previous reading was a gap.
_FACTORS = {
    "low_battery": (4, f"2 * int(_battery < 2) + {_AFTER_GAP}"),
    "battery": (10, f"2 * _battery + {_AFTER_GAP}"),
    "app_state": (6, f"2 * _app + {_AFTER_GAP}"),
    "gap_length": (
        20,
        f"2 * int(least(ceil(log2({_GAP_RUN_LENGTH} + 1)), 9)) + int(_located_at IS NULL)",
    ),
    "gap_history": (20, f"2 * int(10 * (_gaps + 1) / ({POSITION} + 5)) + {_AFTER_GAP}"),
}
# Regularize low_battery lightly and the finer factors more heavily, shrinking predictions towards that baseline.
_RIDGES = {"low_battery": 0.05}
_DEFAULT_RIDGE = 3.0
# Above this row count the penalty scales with the data, keeping the fit well conditioned despite collinear factors.
_ROWS_PER_RIDGE = 1e6


def forecast_gaps(readings: DataFrame, days: int) -> DataFrame:
    """Score readings from the last ``days`` days of uploads with a model trained only on earlier uploads."""
    (cutoff,) = readings.selectExpr(
        f"string(max(uploaded_at) - INTERVAL {days} DAY)"
    ).first()
    is_recent = f"uploaded_at > CAST({literal(cutoff)} AS TIMESTAMP_NTZ)"
    split = find_split(readings, "uuid", "eventid")
    model = fit_gap_model(readings.filter(f"NOT {is_recent}"), split)
    # Scoring needs each subject's full history, but only for subjects with recent uploads.
    active_df = prefilter(readings, readings.filter(is_recent).select("uuid"))
    return score_gaps(active_df, model, split).filter(is_recent).drop("uploaded_at")


def fit_gap_model(
    readings: DataFrame, split: Split | None = None
) -> dict[str, np.ndarray]:
    """Fit the gap model and return the log-odds coefficient for each level of each factor.

    The factors have at most 3,000 combinations, which bounds the size of the aggregate regardless of input size.
    """
    counts_df = aggregate(
        _with_factors(readings, split),
        list(_FACTORS),
        n="count(*)",
        gaps="count_if(is_gap)",
    )
    cells = np.array(
        sorted(collect_summary(counts_df, "factor combinations")), dtype=np.int64
    ).reshape(-1, len(_FACTORS) + 2)
    *levels, n, gaps = cells.T
    sizes = [size for size, _ in _FACTORS.values()]
    design = np.hstack([np.eye(size)[level] for size, level in zip(sizes, levels)])
    ridge = np.repeat(
        [_RIDGES.get(name, _DEFAULT_RIDGE) for name in _FACTORS], sizes
    ) * max(1.0, n.sum() / _ROWS_PER_RIDGE)
    return dict(
        zip(
            _FACTORS,
            np.split(
                fit_grouped_logistic(design, n, gaps, ridge), np.cumsum(sizes)[:-1]
            ),
        )
    )


def score_gaps(
    readings: DataFrame, model: dict[str, np.ndarray], split: Split | None = None
) -> DataFrame:
    """Return each reading's ``uuid``, ``eventid``, ``uploaded_at``, ``is_gap`` and predicted ``gap_probability``.

    A prediction uses the reading's battery and app state and the subject's earlier readings, never its own
    location or any later reading.
    """
    log_odds = " + ".join(
        f"{literal(effects)}[{name}]" for name, effects in model.items()
    )
    return _with_factors(readings, split).selectExpr(
        "uuid",
        "eventid",
        "uploaded_at",
        "is_gap",
        f"{probability(log_odds)} AS gap_probability",
    )


def _with_factors(readings: DataFrame, split: Split | None) -> DataFrame:
    states_df = missing_to_null(readings).selectExpr(
        "uuid",
        "eventid",
        "uploaded_at",
        f"{is_missing(readings, 'raw_latitude')} AS is_gap",
        f"""CASE WHEN battery_level < {LOW_BATTERY_THRESHOLD / 2}D THEN 0 WHEN battery_level < {LOW_BATTERY_THRESHOLD}D THEN 1
                 WHEN battery_level < 0.5D THEN 2 WHEN battery_level IS NOT NULL THEN 3 ELSE 4 END AS _battery""",
        "coalesce(int(app_is_active > 0), 2) AS _app",
    )
    window_exprs = {
        "_located_at": previous_position("NOT is_gap"),
        "_gaps": sum_before("int(is_gap)"),
    }
    scanned_df = scan_series(
        states_df, "uuid", "eventid", window_exprs, drop_copies=True, split=split
    )
    return with_sql_columns(
        scanned_df, **{name: expr for name, (_, expr) in _FACTORS.items()}
    )
