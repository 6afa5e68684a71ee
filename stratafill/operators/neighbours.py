"""Exact nearest-neighbour imputation without comparing all pairs.

Rows are points with one continuous coordinate (``along``) and one coarse integer coordinate (``lane``),
such as a measurement and an age. Within a lane the nearest donors are adjacent in sort order, so the search
reduces to a ranking and an equi-join on rank. Rows with the same coordinates share a single search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stratafill.functions.expressions import (
    aggregate,
    with_sql_columns,
    literal,
    quote_identifier,
    quote_identifiers,
)
from stratafill.functions.missing import Sentinels, observed
from stratafill.operators.joins import lookup_join
from stratafill.operators.series import scan_series, sum_before
from stratafill.session import materialize

_POINT_COLS = ["_lane", "_x"]
_DECIMALS = 6
_TICK = f"floor(_x * 1e{_DECIMALS})"
# Distances that are equal to six decimal places differ by at most this many ticks (quantization steps).
_TIE_TICKS = 2
# The finest grid cells are slightly narrower than the lane spacing. Coarser levels merge 2, 4, 16 or 64 cells.
_CELL_WIDTH = 0.9
_CELL_DOUBLINGS = (0, 1, 2, 4, 6)
_MAX_BUCKET_LEVEL = 63


def impute_nearest(
    df: DataFrame,
    col: str,
    along: str,
    lane: str,
    lanes_per_unit: float,
    k: int = 5,
    sentinels: Sentinels = (),
) -> DataFrame:
    """Return the rows where ``col`` is missing, with the mean of their ``k`` nearest donors, including ties.

    The distance is |difference in ``along``| + |difference in ``lane``| / ``lanes_per_unit``, rounded to six
    decimal places. Rows missing either coordinate are excluded. ``sentinels`` apply to ``col`` and ``along``.

    Adds ``radius`` (the distance to the k-th donor, or to the farthest if there are fewer),
    ``n_neighbours`` and ``filled``.
    """
    points = with_sql_columns(
        df,
        _lane=f"bigint({quote_identifier(lane)})",
        _x=f"double({observed(df, along, sentinels)})",
        _y=f"double({observed(df, col, sentinels)})",
    ).filter("_lane IS NOT NULL AND _x IS NOT NULL")
    point_stats = materialize(
        aggregate(
            points, _POINT_COLS, _n="count(_y)", _sum="sum(_y)", _asks="any(_y IS NULL)"
        )
    )
    probes = _find_candidate_lanes(point_stats, lanes_per_unit, k)
    donors = point_stats.filter("_n > 0")

    distance = f"abs(_x - _donor_x) + abs(_lane - _searched) / {literal(float(lanes_per_unit))}"
    candidates = with_sql_columns(
        _join_nearest_donors(probes, donors, k),
        _distance=f"round({distance}, {_DECIMALS})",
    )
    cumulative_window = "OVER (PARTITION BY _lane, _x ORDER BY _distance)"
    ties_window = "OVER (PARTITION BY _lane, _x ORDER BY _distance RANGE CURRENT ROW)"
    nearest = with_sql_columns(
        candidates, _closer=f"sum(_n) {cumulative_window} - sum(_n) {ties_window}"
    ).filter(f"_closer < {k}")
    fill_values = aggregate(
        nearest,
        _POINT_COLS,
        radius="max(_distance)",
        n_neighbours="sum(_n)",
        filled="sum(_sum) / sum(_n)",
    )

    imputed = lookup_join(points.filter("_y IS NULL"), fill_values, _POINT_COLS)
    return imputed.selectExpr(
        *quote_identifiers(df.columns),
        "radius",
        "coalesce(n_neighbours, 0) AS n_neighbours",
        "filled",
    )


def _find_candidate_lanes(
    point_stats: DataFrame, lanes_per_unit: float, k: int
) -> DataFrame:
    """Pair each recipient with the lanes (``_searched``) that may contain one of its neighbours.

    The search radius is bounded by the width of the recipient's cell plus the distance to the nearest lane with
    k donors in that cell. Where donors are dense, this prunes every lane except the recipient's own.
    """
    point_stats = with_sql_columns(
        point_stats, _cell=f"floor(_x * {literal(lanes_per_unit / _CELL_WIDTH)})"
    )
    cells = aggregate(point_stats, ["_lane", "_cell"], _n="sum(_n)", _asks="any(_asks)")
    cell_levels = with_sql_columns(
        cells, _doublings=f"explode({literal(_CELL_DOUBLINGS)})"
    )
    partition_clause = "PARTITION BY _doublings, _coarse"
    with_dense_lanes = with_sql_columns(
        with_sql_columns(cell_levels, _coarse="shiftright(_cell, _doublings)"),
        _full=f"if(sum(_n) OVER ({partition_clause} ORDER BY _lane RANGE CURRENT ROW) >= {k}, _lane, NULL)",
    )
    prev_dense_lane = f"max(_full) OVER ({partition_clause} ORDER BY _lane)"
    next_dense_lane = f"min(_full) OVER ({partition_clause} ORDER BY _lane DESC)"
    bounds = with_sql_columns(
        with_dense_lanes,
        _bound=f"least(_lane - {prev_dense_lane}, {next_dense_lane} - _lane) + {_CELL_WIDTH}D * pow(2, _doublings)",
    )
    tolerance = literal(_TIE_TICKS * lanes_per_unit / 10**_DECIMALS)
    search_radii = aggregate(
        bounds.filter("_asks"), ["_lane", "_cell"], _reach=f"min(_bound) + {tolerance}"
    )
    candidate_lanes = _range_join_lanes(
        search_radii,
        point_stats.filter("_n > 0").selectExpr("_lane AS _searched").distinct(),
    )
    return lookup_join(
        point_stats.filter("_asks"), candidate_lanes, ["_lane", "_cell"], "inner"
    ).select(*_POINT_COLS, "_searched")


def _range_join_lanes(search_radii: DataFrame, lanes: DataFrame) -> DataFrame:
    """Range join cells to lanes using an equi-join on buckets. A NULL ``_reach`` matches every lane.

    Lanes are bucketed at every power-of-two size. Each cell uses the smallest size that covers its search
    radius, and probes the bucket containing its own lane and the two adjacent buckets.
    """
    lane_levels = with_sql_columns(
        lanes, _size=f"explode(sequence(0, {_MAX_BUCKET_LEVEL}))"
    )
    probe_levels = with_sql_columns(
        search_radii, _size=f"int(least(ceil(log2(_reach + 1)), {_MAX_BUCKET_LEVEL}))"
    )
    bucket_expr = "shiftright(_lane, _size)"
    probe_buckets = with_sql_columns(
        probe_levels, _bundle=f"explode(sequence({bucket_expr} - 1, {bucket_expr} + 1))"
    )
    candidates = probe_buckets.join(
        with_sql_columns(lane_levels, _bundle="shiftright(_searched, _size)"),
        ["_size", "_bundle"],
    )
    return candidates.filter(
        "_reach IS NULL OR abs(_searched - _lane) <= _reach"
    ).select("_lane", "_cell", "_searched")


def _join_nearest_donors(probes: DataFrame, donors: DataFrame, k: int) -> DataFrame:
    """Join each probe to the donors at the nearest non-empty ticks above and below it in the searched lane."""
    tick_keys = ["_searched", "_tick"]
    quantized_donors = donors.selectExpr(
        "_lane AS _searched", f"{_TICK} AS _tick", "_x AS _donor_x", "_n", "_sum"
    )
    donor_ticks = with_sql_columns(
        quantized_donors.select(*tick_keys).distinct(), _is_probe="false"
    )
    combined = donor_ticks.unionByName(
        with_sql_columns(probes, _tick=_TICK, _is_probe="true"),
        allowMissingColumns=True,
    )
    # Each probe gets the rank of the first donor tick above its own tick.
    scan_specs = {"_rank": sum_before("int(NOT _is_probe)")}
    ranked = materialize(
        scan_series(
            materialize(combined), "_searched", ["_tick", "_is_probe"], scan_specs
        )
    )

    ranks_per_side = k + _TIE_TICKS
    probe_ranks = ranked.filter("_is_probe").selectExpr(
        *_POINT_COLS,
        "_searched",
        f"explode(sequence(greatest(_rank - {ranks_per_side + 1}, 0), _rank + {ranks_per_side - 1})) AS _rank",
    )
    ranked_donors = quantized_donors.join(
        ranked.filter("NOT _is_probe").select(*tick_keys, "_rank"), tick_keys
    )
    # Many probes can fall between the same two donors, so a rank can be a hot key.
    return lookup_join(probe_ranks, ranked_donors, ["_searched", "_rank"], "inner")
