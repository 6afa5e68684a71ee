"""Spatial coverage of readings, aggregated to a grid that can be plotted at any data volume."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stratafill.functions.expressions import (
    aggregate,
    with_sql_columns,
    literal,
    quote_identifier,
)
from stratafill.functions.missing import is_missing
from stratafill.operators.series import next_value, scan_series


def coverage_map(
    readings: DataFrame,
    cells_per_degree: float = 100,
    key: str = "uuid",
    order: str = "eventid",
    latitude: str = "raw_latitude",
    longitude: str = "raw_longitude",
) -> DataFrame:
    """Return ``n_readings``, ``n_subjects``, ``n_gap_starts`` and ``gap_start_rate`` per ``lat_cell`` and ``lon_cell``.

    Readings are deduplicated, and only those with valid coordinates are counted. A reading starts a gap if the
    subject's next reading has a missing latitude.
    """
    points = readings.selectExpr(
        f"{quote_identifier(key)} AS subject",
        f"{quote_identifier(order)} AS place",
        f"double({quote_identifier(latitude)}) AS lat",
        f"double({quote_identifier(longitude)}) AS lon",
    )
    window_functions = {"starts_gap": next_value(is_missing(points, "lat"))}
    scanned = scan_series(
        points, "subject", "place", window_functions, drop_copies=True
    )
    cell_exprs = {
        f"{axis}_cell": f"int(floor({axis} * {literal(cells_per_degree)}))"
        for axis in ("lat", "lon")
    }
    counts = aggregate(
        with_sql_columns(
            scanned.filter("abs(lat) <= 90 AND abs(lon) <= 180"), **cell_exprs
        ),
        list(cell_exprs),
        n_readings="count(*)",
        n_subjects="count(DISTINCT subject)",
        n_gap_starts="count_if(starts_gap)",
    )
    return with_sql_columns(counts, gap_start_rate="n_gap_starts / n_readings")
