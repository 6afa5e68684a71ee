"""DuckDB SQL fragments shared by the reference queries.

They are written for clarity rather than scale and deliberately reuse none of the library's own formulas.
"""

from __future__ import annotations

_RACE_BY_ANSWER = """CASE WHEN mracbpi2 = 1 THEN 1 WHEN mracbpi2 = 2 THEN 2 WHEN mracbpi2 IN (6, 7, 12) THEN 3
                          WHEN mracbpi2 = 3 THEN 4 WHEN mracbpi2 IN (16, 17) THEN 6 END"""
ORIGINAL_RACE = f"""CASE WHEN hispan_i IS NULL OR mracbpi2 IS NULL THEN NULL
                         WHEN hispan_i BETWEEN 1 AND 8 OR hispan_i = 12 THEN coalesce({_RACE_BY_ANSWER}, 5)
                         ELSE 5 END"""
CORRECTED_RACE = f"""CASE WHEN mracbpi2 IS NULL THEN NULL WHEN hispan_i BETWEEN 0 AND 11 THEN 5
                          WHEN hispan_i = 12 THEN {_RACE_BY_ANSWER} END"""
CORRECTED_AGE_BAND = """CASE WHEN age_p >= 80 THEN 13 WHEN age_p >= 25 THEN 2 + (age_p - 25) // 5
                         WHEN age_p >= 18 THEN 1 END"""
ORIGINAL_AGE_BAND = f"CASE WHEN age_p BETWEEN 7 AND 9 THEN 14 WHEN age_p < 18 THEN -1 ELSE {CORRECTED_AGE_BAND} END"


def null_if_nan(column: str) -> str:
    """Build an expression that converts NaN to NULL in a double column."""
    return f"if(isnan({column}), NULL, {column})"


def null_if_missing(column: str) -> str:
    """Build an expression that converts NaN and the -1 sentinel to NULL in a double column."""
    return f"nullif({null_if_nan(column)}, -1)"


def with_nan_as_null(table: str, *columns: str) -> str:
    """Build a subquery over ``table`` that converts NaN to NULL in the given columns."""
    return f"(SELECT * REPLACE ({', '.join(f'{null_if_nan(column)} AS {column}' for column in columns)}) FROM {table})"


def recoded_interviews(table: str = "interview_survey", corrected: bool = False) -> str:
    """Build a subquery that adds ``imprace``, ``ageg5yr`` and ``is_diabetic`` to the interviews."""
    race, age_band = (
        (CORRECTED_RACE, CORRECTED_AGE_BAND)
        if corrected
        else (ORIGINAL_RACE, ORIGINAL_AGE_BAND)
    )
    return f"""(SELECT *, {race} AS imprace, {age_band} AS ageg5yr, coalesce(dibev1 = 1, false)::INT AS is_diabetic
                FROM {table})"""


def explode_dimensions(table: str) -> str:
    """Build a subquery that explodes each row into one row per dimension: race, sex and age band."""
    return f"""(SELECT *, unnest(['race', 'sex', 'age_band']) AS dimension,
                       unnest([imprace, sex, ageg5yr])::INT AS level FROM {table})"""


def pair_report(pairs_sql: str, by: str = "") -> str:
    """Build a query for diabetes prevalence by dimension and level over the linked pairs."""
    return f"""SELECT {by} dimension, level, count(*) AS n, sum(is_diabetic)::BIGINT AS cases,
                      avg(is_diabetic) AS prevalence
               FROM {explode_dimensions(pairs_sql)} GROUP BY ALL"""


def histograms(table: str) -> str:
    """Build a histogram query over a table with the columns ``panel``, ``bins`` and ``x``."""
    return f"""
        WITH vals AS (SELECT * FROM {table} WHERE x IS NOT NULL),
        spans AS (SELECT panel, bins, min(x) - 0.5 * (min(x) = max(x))::INT AS a,
                         max(x) + 0.5 * (min(x) = max(x))::INT AS b FROM vals GROUP BY ALL),
        edges AS (SELECT *, a + bin * ((b - a) / bins) AS lo,
                         if(bin = bins - 1, b, a + (bin + 1) * ((b - a) / bins)) AS hi
                  FROM (SELECT *, unnest(range(bins))::INT AS bin FROM spans))
        SELECT e.panel, bin, lo, hi, count(x) AS n
        FROM edges e LEFT JOIN vals v ON e.panel = v.panel AND x >= lo AND (x < hi OR bin = e.bins - 1)
        GROUP BY ALL"""


def contingency_cells_sql(observations: str) -> str:
    """Build a subquery for observed and expected counts of ``a`` by ``b`` per group ``g``, including zero cells."""
    return f"""(
        WITH seen AS (SELECT * FROM {observations} WHERE a IS NOT NULL AND b IS NOT NULL)
        SELECT g, a, b, coalesce(o, 0) AS observed, r::DOUBLE * c / total AS expected
        FROM (SELECT g, a, count(*) AS r FROM seen GROUP BY ALL)
        JOIN (SELECT g, b, count(*) AS c FROM seen GROUP BY ALL) USING (g)
        JOIN (SELECT g, count(*) AS total FROM seen GROUP BY ALL) USING (g)
        LEFT JOIN (SELECT g, a, b, count(*) AS o FROM seen GROUP BY ALL) USING (g, a, b))"""


def crosstab_sql(table: str, row: str, column: str) -> str:
    """Build a query for a contingency table with marginal totals."""
    return f"""
        SELECT ['cell', 'row_total', 'column_total', 'grand_total'][1 + grouping(a, b)] AS cell_kind,
               a AS {row}, b AS {column}, coalesce(sum(observed), 0)::BIGINT AS n
        FROM {contingency_cells_sql(f"(SELECT 0 AS g, {row} AS a, {column} AS b FROM {table})")} GROUP BY CUBE (a, b)"""


def adjacent_observations_sql(value_expr: str, readings: str | None = None) -> str:
    """Build a subquery that adds the previous and next non-null observations to each reading.

    The current reading has value ``y`` and position ``i``. The previous observation has value ``y0``,
    position ``i0`` and eventid ``e0``; the next has ``y1``, ``i1`` and ``e1``.
    """
    window_exprs = ", ".join(
        f"{window_fn}(if(y IS NULL, NULL, {column}) IGNORE NULLS) OVER {frame} AS {prefix}{suffix}"
        for suffix, window_fn, frame in (
            (0, "last_value", "earlier"),
            (1, "first_value", "later"),
        )
        for prefix, column in (("y", "y"), ("i", "i"), ("e", "eventid"))
    )
    return f"""(
        SELECT *, y0 + (y1 - y0) * (i - i0) / (i1 - i0) AS on_line FROM (
            SELECT *, {window_exprs}
            FROM (SELECT *, {value_expr} AS y, row_number() OVER (PARTITION BY uuid ORDER BY eventid) - 1 AS i
                  FROM {readings or DEDUPLICATED_READINGS})
            WINDOW earlier AS (PARTITION BY uuid ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                   later AS (PARTITION BY uuid ORDER BY i ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)))"""


_CHANNELS = ("raw_latitude", "raw_longitude", "battery_level", "app_is_active")

PHONE_SURVEY = with_nan_as_null("phone_survey", "sex", "ageg5yr", "imprace", "llcpwt")
INDIVIDUALS = with_nan_as_null(
    "individuals", "perceived_average_screen_time", "actual_average_screen_time"
)
SUBJECTS = f"""(SELECT *, {null_if_missing("perceived_average_screen_time")} AS perceived,
                       {null_if_missing("actual_average_screen_time")} AS actual FROM {INDIVIDUALS})"""
COMPLETE_INDIVIDUALS = f"(SELECT * FROM {INDIVIDUALS} WHERE COLUMNS(*) IS NOT NULL)"
STORED_READINGS = with_nan_as_null("sensor_readings", *_CHANNELS)
DEDUPLICATED_READINGS = f"(SELECT DISTINCT * FROM {STORED_READINGS})"
REVISIONS = with_nan_as_null("sensor_revisions", *_CHANNELS)
LATEST_READING_VERSIONS = f"""(
    SELECT *, bool_or(revision_id IS NULL) OVER (PARTITION BY uuid, eventid) AS was_stored
    FROM (FROM {DEDUPLICATED_READINGS} UNION ALL BY NAME FROM {REVISIONS})
    QUALIFY row_number() OVER (PARTITION BY uuid, eventid
                               ORDER BY uploaded_at DESC, revision_id DESC NULLS LAST) = 1)"""


def pairs(
    interviews: str = recoded_interviews(),
    phone: str = PHONE_SURVEY,
    keys: str = "sex, ageg5yr, imprace",
) -> str:
    """Build a subquery that joins each phone survey row to every interview with the same ``keys``."""
    return f"(SELECT p.*, i.dibev1, i.is_diabetic FROM {phone} p JOIN {interviews} i USING ({keys}))"
