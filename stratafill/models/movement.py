"""Fill location gaps with a Brownian bridge movement model (Horne et al., 2007).

Between two GPS fixes, the expected position is interpolated linearly in time. Its variance peaks at the
midpoint and grows with the gap length and the subject's diffusion rate, which is estimated from that
subject's own steps. People alternate between rest and travel, so each gap's rate is then adjusted towards
the rate implied by the displacement across that gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stratafill.functions.clock import seconds_between
from stratafill.functions.expressions import aggregate, with_sql_columns, literal
from stratafill.operators.joins import lookup_join
from stratafill.operators.missing import missing_to_null
from stratafill.operators.series import (
    POSITION,
    next_value,
    next_position,
    max_before,
    previous_value,
    previous_position,
    scan_series,
    sum_before,
)
from stratafill.operators.skew import Split, find_split
from stratafill.session import materialize

METERS_PER_DEGREE = 111_195.0
_EULER_GAMMA = 0.5772156649
# Prior diffusion rate in square metres per second. One pseudo-observation at this rate stabilizes the
# estimates for subjects with few fixes.
_PRIOR_DIFFUSION = 10.0
_IS_VALID_POSITION = "((abs(here.lat) <= 90 AND abs(here.lon) <= 180 AND (here.lat <> 0 OR here.lon <> 0)) IS TRUE)"


def smooth_tracks(
    readings: DataFrame,
    fix_error_m: float = 5.0,
    max_speed: float = 80.0,
    default_interval: float = 60.0,
    max_outlier_run: int = 3,
) -> DataFrame:
    """Return ``latitude``, ``longitude``, ``error_m``, ``status`` and ``false_fix`` per ``uuid`` and ``eventid``.

    ``error_m`` is the standard deviation of the position along each axis, in metres. ``status`` is
    'observed', 'interpolated', 'extrapolated' (before the first fix or after the last) or 'unlocated'.

    A fix is flagged as ``false_fix`` and imputed like a gap if it is at (0, 0), out of range, or in an outlier
    segment: up to ``max_outlier_run`` consecutive fixes, possibly at either end of a series, separated from the
    stable track by jumps faster than ``max_speed`` metres per second. Where device timestamps are missing or do
    not increase, readings are assumed to be ``default_interval`` seconds apart.
    """
    points_df = missing_to_null(readings).selectExpr(
        "uuid",
        "eventid",
        "named_struct('lat', raw_latitude, 'lon', raw_longitude, 'at', recorded_at) AS here",
    )
    split = find_split(points_df, "uuid", "eventid")
    outliers_df = _find_outlier_segments(
        _segment_tracks(points_df, split, max_speed, default_interval), max_outlier_run
    )
    steps_df = materialize(
        _interpolate_between_valid_fixes(
            lookup_join(points_df, outliers_df, ["uuid", "eventid"]),
            split,
            default_interval,
        )
    )
    rates_df = aggregate(
        steps_df.filter("is_fix"),
        "uuid",
        # The geometric mean estimates the rate of a typical step; Euler's constant corrects its bias for a random walk.
        typical=f"""exp((coalesce(sum(ln(greatest(step2, 1) / (2 * since))), 0) + ln({_PRIOR_DIFFUSION}D))
                        / (count(since) + 1) + {_EULER_GAMMA}D)""",
        overall=f"""(coalesce(sum(step2), 0) / 2 + {_PRIOR_DIFFUSION * default_interval}D)
                    / (coalesce(sum(since), 0) + {literal(default_interval)})""",
    )
    positions_df = with_sql_columns(
        lookup_join(steps_df, rates_df, "uuid"),
        status="""CASE WHEN is_fix THEN 'observed' WHEN since + until IS NOT NULL THEN 'interpolated'
                       WHEN coalesce(since, until) IS NOT NULL THEN 'extrapolated' ELSE 'unlocated' END""",
    )
    diffusion_variance = """CASE status WHEN 'observed' THEN 0D
                    WHEN 'interpolated' THEN (typical + span2 / (since + until)) / 3 * since * until / (since + until)
                    WHEN 'extrapolated' THEN overall * coalesce(since, until) END"""
    return positions_df.selectExpr(
        "uuid",
        "eventid",
        "latitude",
        "longitude",
        f"sqrt({literal(fix_error_m**2)} + {diffusion_variance}) AS error_m",
        "status",
        "false_fix",
    )


def _longitude_delta(a: str, b: str) -> str:
    """Build SQL for the signed longitude difference from ``a`` to ``b``, wrapped to [-180, 180] degrees."""
    return f"({b}.lon - {a}.lon - 360 * rint(({b}.lon - {a}.lon) / 360))"


def _squared_distance_meters(a: str, b: str) -> str:
    east_offset = f"{_longitude_delta(a, b)} * cos(radians({a}.lat + {b}.lat) / 2)"
    return f"((pow({east_offset}, 2) + pow({b}.lat - {a}.lat, 2)) * {METERS_PER_DEGREE**2}D)"


def _elapsed_seconds(a: str, b: str, n_rows: str, default_interval: float) -> str:
    return f"if({b}.at > {a}.at, {seconds_between(f'{a}.at', f'{b}.at')}, ({n_rows}) * {literal(default_interval)})"


def _segment_tracks(
    points_df: DataFrame, split: Split, max_speed: float, default_interval: float
) -> DataFrame:
    """Split each track into segments wherever the speed between consecutive fixes exceeds ``max_speed``.

    Returns one row per segment with its first fix (``here``), the previous fix (``before``) and the number of
    earlier fixes (``n_before``), plus a sentinel row with a NULL ``here`` that marks the end of each series.
    """
    window_exprs = {
        "before": previous_value(f"if({_IS_VALID_POSITION}, here, NULL)"),
        "before_id": previous_value(f"if({_IS_VALID_POSITION}, eventid, NULL)"),
        "before_position": previous_position(_IS_VALID_POSITION),
        "after_position": next_position(_IS_VALID_POSITION),
        "n_before": sum_before(f"int({_IS_VALID_POSITION})"),
    }
    fixes_df = scan_series(
        points_df, "uuid", "eventid", window_exprs, drop_copies=True, split=split
    ).filter(_IS_VALID_POSITION)
    seconds = _elapsed_seconds(
        "before", "here", f"{POSITION} - before_position", default_interval
    )
    is_jump = f"{_squared_distance_meters('before', 'here')} > pow({literal(max_speed)} * greatest({seconds}, 1), 2)"
    boundaries_df = fixes_df.selectExpr(
        "uuid",
        "eventid",
        f"""stack(2, before IS NULL OR {is_jump}, n_before, here, before, before_id,
                     after_position IS NULL, n_before + 1, NULL, here, eventid)
            AS (is_edge, n_before, here, before, before_id)""",
    )
    return materialize(boundaries_df.filter("is_edge"))


def _find_outlier_segments(segments_df: DataFrame, max_outlier_run: int) -> DataFrame:
    """Return short segments far from the surrounding stable ones, as ranges from ``eventid`` to ``false_until``."""
    is_stable = f"next.n_before - n_before > {max_outlier_run}"
    stable_fix_exprs = {
        "steady_before": previous_value(f"if({is_stable}, next.before, NULL)"),
        "steady_after": next_value(f"if({is_stable}, here, NULL)"),
    }
    boundary_exprs = {"next": next_value("struct(n_before, here, before, before_id)")}
    scanned_df = scan_series(
        segments_df, "uuid", "n_before", boundary_exprs, stable_fix_exprs
    )
    # If a series has no stable segment, only interior segments can be checked, using the fixes on either side.
    use_neighbours = "steady_before IS NULL AND steady_after IS NULL AND before IS NOT NULL AND next.here IS NOT NULL"
    short_segments_df = with_sql_columns(
        scanned_df.filter(f"NOT {is_stable}"),
        origin=f"if({use_neighbours}, before, steady_before)",
        goal=f"if({use_neighbours}, next.here, steady_after)",
    )
    detour_sq = f"least({_squared_distance_meters('origin', 'here')}, {_squared_distance_meters('next.before', 'goal')})"
    jump_sq = f"least({_squared_distance_meters('before', 'here')}, {_squared_distance_meters('next.before', 'next.here')})"
    outliers_df = short_segments_df.filter(
        f"{detour_sq} > 4 * coalesce({_squared_distance_meters('origin', 'goal')}, 0) AND 4 * {detour_sq} > {jump_sq}"
    )
    return outliers_df.selectExpr("uuid", "eventid", "next.before_id AS false_until")


def _interpolate_between_valid_fixes(
    points_df: DataFrame, split: Split, default_interval: float
) -> DataFrame:
    """Compute each reading's expected position, with elapsed times and squared distances for adjacent valid fixes."""
    is_fix = f"({_IS_VALID_POSITION} AND (eventid <= greatest(false_until, earlier_false_until)) IS NOT TRUE)"
    adjacent_fix_exprs = {
        "origin": previous_value(f"if({is_fix}, here, NULL)"),
        "origin_position": previous_position(is_fix),
        "goal": next_value(f"if({is_fix}, here, NULL)"),
        "goal_position": next_position(is_fix),
    }
    outlier_end_exprs = {"earlier_false_until": max_before("false_until")}
    intervals_df = with_sql_columns(
        scan_series(
            points_df,
            "uuid",
            "eventid",
            outlier_end_exprs,
            adjacent_fix_exprs,
            drop_copies=True,
            split=split,
        ),
        is_fix=is_fix,
        since=_elapsed_seconds(
            "origin", "here", f"{POSITION} - origin_position", default_interval
        ),
        until=_elapsed_seconds(
            "here", "goal", f"goal_position - {POSITION}", default_interval
        ),
    )
    time_fraction = "since / (since + until)"
    latitude = f"origin.lat + (goal.lat - origin.lat) * {time_fraction}"
    longitude = f"pmod(origin.lon + {_longitude_delta('origin', 'goal')} * {time_fraction} + 180, 360) - 180"
    return intervals_df.selectExpr(
        "uuid",
        "eventid",
        "is_fix",
        "NOT is_fix AND here.lat + here.lon IS NOT NULL AS false_fix",
        f"if(is_fix, here.lat, coalesce({latitude}, origin.lat, goal.lat)) AS latitude",
        f"if(is_fix, here.lon, coalesce({longitude}, origin.lon, goal.lon)) AS longitude",
        "since",
        "until",
        f"if(is_fix, {_squared_distance_meters('origin', 'here')}, NULL) AS step2",
        f"if(is_fix, NULL, {_squared_distance_meters('origin', 'goal')}) AS span2",
    )
