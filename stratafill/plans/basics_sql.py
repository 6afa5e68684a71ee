"""DuckDB reference queries for ``basics``, where the results can be expressed in SQL."""

from stratafill.plans.linkage_sql import LINKED_PAIRS_EXPORT
from stratafill.plans.shared_sql import (
    COMPLETE_INDIVIDUALS,
    INDIVIDUALS,
    REVISIONS,
    STORED_READINGS,
    SUBJECTS,
    recoded_interviews,
    crosstab_sql,
    histograms,
    adjacent_observations_sql,
    pair_report,
)

_BIASED_MEAN = "sum(perceived_average_screen_time) / nullif(count(perceived), 0)"
_BATTERY_NEIGHBOURS = adjacent_observations_sql("nullif(battery_level, -1)")


def _imputation_query(statistic: str) -> str:
    return f"""SELECT uuid, coalesce(perceived, (SELECT {statistic} FROM {SUBJECTS})) AS perceived_average_screen_time
               FROM {SUBJECTS}"""


def _longitude_fills_query(backward_fill_expr: str) -> str:
    return f"""SELECT uuid, eventid, i AS position, y AS raw, coalesce(y, y0) AS forward, {backward_fill_expr} AS backward,
                      coalesce(y, on_line, y0) AS linear
               FROM {adjacent_observations_sql("raw_longitude")}"""


WRITE_CSV = (
    "SELECT record_id, sex, mracbpi2, hispan_i, age_p, dibev1 FROM interview_survey"
)

WRITE_JSON = f"SELECT * FROM {INDIVIDUALS}"

EXPORT_TABLE = f"SELECT * FROM {REVISIONS}"

LIMIT_ROWS = "SELECT * FROM interview_survey ORDER BY received_at, record_id LIMIT 5"

SELECT_COLUMNS = "SELECT uuid, age, gender FROM individuals"

DERIVE_COLUMNS = f"""
    SELECT uuid, perceived AS perceived_average_screen_time, actual AS actual_average_screen_time,
           actual - perceived AS underestimate
    FROM {SUBJECTS}"""

RENAME_COLUMNS = "SELECT * RENAME (sex AS sex_1) FROM interview_survey"

DROP_COLUMNS = (
    f"SELECT * EXCLUDE (mracbpi2, hispan_i, age_p) FROM {recoded_interviews()}"
)

UNION_KEYED = f"""
    SELECT 'reading' AS source, * FROM {STORED_READINGS}
    UNION ALL BY NAME SELECT 'revision' AS source, * FROM {REVISIONS}"""

DROP_INCOMPLETE = f"SELECT * FROM {COMPLETE_INDIVIDUALS}"

FILTER_SENTINEL = (
    f"SELECT * FROM {INDIVIDUALS} WHERE actual_average_screen_time IS DISTINCT FROM -1"
)

FILTER_MISSING_BELOW = f"""
    SELECT uuid, eventid, recorded_at, battery_level
    FROM {STORED_READINGS} WHERE raw_latitude IS NULL AND battery_level < 0.2"""

FLAG_MISSING = f"SELECT uuid, eventid, nullif(battery_level, -1) IS NULL AS is_missing FROM {STORED_READINGS}"

SELECT_SUBJECT = f"""
    SELECT * FROM {REVISIONS}
    WHERE uuid = (SELECT uuid FROM sensor_revisions GROUP BY uuid ORDER BY count(*) DESC, uuid LIMIT 1)"""

GROUP_COUNT = "SELECT uuid, count(*) AS n_rows FROM sensor_readings GROUP BY uuid"

DISTINCT_SUBJECTS = (
    "SELECT uuid, count(*) OVER () AS n_subjects FROM sensor_readings GROUP BY uuid"
)

CONDITIONAL_GAP_REPORT = f"""
    SELECT uuid, count(*) AS n_rows, count(*) OVER () AS n_subjects
    FROM {STORED_READINGS} WHERE app_is_active IS NULL AND battery_level < 0.2 GROUP BY uuid"""

RECODE_RACE = f"SELECT record_id, imprace FROM {recoded_interviews()}"

RECODE_RACE_CORRECTED = (
    f"SELECT record_id, imprace FROM {recoded_interviews(corrected=True)}"
)

RECODE_AGE_BAND = f"SELECT record_id, ageg5yr FROM {recoded_interviews()}"

RECODE_AGE_BAND_CORRECTED = (
    f"SELECT record_id, ageg5yr FROM {recoded_interviews(corrected=True)}"
)

INDICATOR = f"SELECT record_id, is_diabetic FROM {recoded_interviews()}"

LINK_SURVEYS = LINKED_PAIRS_EXPORT

PREVALENCE = pair_report(recoded_interviews())

COLUMN_SUMMARY = f"""
    SELECT count(*) AS n_rows, count(x) - count(v) AS n_sentinel, sum(x) AS raw_sum, min(x) AS raw_min,
           max(x) AS raw_max, count(v) AS n_valid, avg(v) AS mean, stddev_samp(v) AS stddev,
           sum(x) / nullif(count(v), 0) AS biased_mean
    FROM (SELECT battery_level AS x, nullif(battery_level, -1) AS v FROM {STORED_READINGS})"""

SENTINEL_MEAN = f"SELECT age, avg(perceived) AS mean FROM {SUBJECTS} GROUP BY age"

SENTINEL_MEAN_COMPAT = (
    f"SELECT age, {_BIASED_MEAN} AS mean FROM {SUBJECTS} GROUP BY age"
)

EXACT_MEDIAN = """
    SELECT survey_year, count(w) AS n, median(w) AS median
    FROM (SELECT survey_year, if(isnan(llcpwt) OR llcpwt = -1, NULL, llcpwt) AS w FROM phone_survey) GROUP BY ALL"""

SAMPLE_STDDEV = (
    f"SELECT age, stddev_samp(actual) AS stddev FROM {SUBJECTS} GROUP BY age"
)

FLAG_HIGH = f"""
    SELECT uuid, phone_system, avg(perceived) OVER () + stddev_samp(perceived) OVER () AS threshold,
           coalesce(perceived > threshold, false) AS is_high
    FROM {SUBJECTS}"""

COUNT_FLAGGED = f"SELECT phone_system, count(*) FILTER (is_high) AS n_flagged FROM ({FLAG_HIGH}) GROUP BY ALL"

_MEASURED_SCREEN_TIME = f"(SELECT 0 AS panel, 10 AS bins, actual_average_screen_time AS x FROM {INDIVIDUALS})"

HISTOGRAM = f"SELECT bin, lo, hi, n FROM ({histograms(_MEASURED_SCREEN_TIME)})"

CROSSTAB = crosstab_sql("interview_survey", "sex", "dibev1")

IMPUTE_MEAN = _imputation_query("avg(perceived)")

IMPUTE_MEAN_COMPAT = _imputation_query(_BIASED_MEAN)

IMPUTE_MEDIAN = _imputation_query("median(perceived)")

ROW_POSITION = f"SELECT uuid, eventid, i AS row_position FROM {_BATTERY_NEIGHBOURS}"

FILL_FORWARD = f"""
    SELECT uuid, eventid, coalesce(y, y0) AS app_is_active, if(y IS NULL, e0, eventid) AS app_is_active_source,
           if(y IS NULL, i - i0, 0) AS app_is_active_distance
    FROM {adjacent_observations_sql("app_is_active")}"""

FILL_FORWARD_BACKWARD = f"SELECT uuid, eventid, coalesce(y, y0, y1) AS battery_level FROM {_BATTERY_NEIGHBOURS}"

INTERPOLATE_LINEAR = f"SELECT uuid, eventid, coalesce(y, on_line, y0) AS battery_level FROM {_BATTERY_NEIGHBOURS}"

COMPARE_GAP_FILLS = _longitude_fills_query("coalesce(y, y0, y1)")

COMPARE_GAP_FILLS_CORRECTED = _longitude_fills_query("coalesce(y, y1)")
