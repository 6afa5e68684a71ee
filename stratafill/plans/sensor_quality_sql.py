"""DuckDB reference SQL for the ``sensor_quality`` queries that can be expressed in SQL."""

from stratafill.plans.shared_sql import (
    INDIVIDUALS,
    DEDUPLICATED_READINGS,
    STORED_READINGS,
    histograms,
)

_CHANNELS = "raw_latitude, raw_longitude, battery_level, app_is_active"
_IS_COMPLETE = (
    "raw_latitude + raw_longitude + battery_level + app_is_active IS NOT NULL"
)

CHANNEL_GAP_COUNTS = """
    count(*) AS n_readings, count(*) - count(raw_latitude) AS no_latitude,
    count(*) - count(raw_longitude) AS no_longitude, count(*) - count(battery_level) AS no_battery,
    count(*) - count(app_is_active) AS no_app_state"""

NULL_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, column_name, n_rows, n_rows - n_present AS n_missing, n_present,
               n_present < n_rows AS has_missing
        FROM (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM {table})
        UNPIVOT (n_present FOR column_name IN (COLUMNS(* EXCLUDE n_rows)))"""
    for name, table in (
        ("individuals", INDIVIDUALS),
        ("sensor_readings", STORED_READINGS),
    )
)

COMPLETE_CASES = f"SELECT * FROM {STORED_READINGS} WHERE {_IS_COMPLETE}"

LOCATION_COVERAGE_MAP = f"""
    SELECT floor(raw_latitude * 100)::INT AS lat_cell, floor(raw_longitude * 100)::INT AS lon_cell,
           count(*) AS n_readings, count(DISTINCT uuid) AS n_subjects, count(*) FILTER (starts) AS n_gap_starts,
           n_gap_starts / n_readings AS gap_start_rate
    FROM (SELECT *, lead(raw_latitude IS NULL) OVER (PARTITION BY uuid ORDER BY eventid) AS starts FROM {DEDUPLICATED_READINGS})
    WHERE raw_latitude BETWEEN -90 AND 90 AND raw_longitude BETWEEN -180 AND 180 GROUP BY lat_cell, lon_cell"""

LOW_BATTERY_GAP_REPORT = f"""
    SELECT uuid, count(*) AS n_rows, count(*) OVER () AS n_subjects
    FROM {STORED_READINGS} WHERE raw_latitude IS NULL AND battery_level < 0.2 GROUP BY uuid"""

SENSOR_EXACT_MEDIANS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count({name}) AS n, median({name}) AS median
        FROM (SELECT * REPLACE (nullif(battery_level, -1) AS battery_level) FROM {STORED_READINGS})"""
    for name in _CHANNELS.split(", ")
)

_CHANNEL_VALUES = f"(SELECT panel, 10 AS bins, x FROM {STORED_READINGS} UNPIVOT (x FOR panel IN ({_CHANNELS})))"

SENSOR_HISTOGRAMS = (
    f"SELECT panel AS column_name, bin, lo, hi, n FROM ({histograms(_CHANNEL_VALUES)})"
)

MISSING_PATTERNS = f"""
    SELECT pattern, count(*) AS n_readings, count(*) / sum(count(*)) OVER () AS share,
           count(DISTINCT uuid) AS n_subjects
    FROM (SELECT uuid, concat((raw_latitude IS NULL)::INT, (raw_longitude IS NULL)::INT,
                              (battery_level IS NULL)::INT, (app_is_active IS NULL)::INT) AS pattern
          FROM {DEDUPLICATED_READINGS})
    GROUP BY pattern"""

SUBJECT_DAILY_COMPLETENESS = f"""
    SELECT uuid, recorded_at::DATE AS reading_date, {CHANNEL_GAP_COUNTS},
           count(*) FILTER ({_IS_COMPLETE}) AS n_complete
    FROM {DEDUPLICATED_READINGS} GROUP BY ALL"""

SUBJECT_COVERAGE_REPORT = f"""
    SELECT *, if(hours_in_study > 0, located_hours / hours_in_study, NULL) AS coverage
    FROM (SELECT coalesce(i.uuid, r.uuid) AS uuid, i.uuid IS NOT NULL AS enrolled, hours_in_study,
                 count(eventid) AS n_readings, count(raw_latitude) AS n_located,
                 count(DISTINCT date_trunc('hour', recorded_at)) FILTER (raw_latitude IS NOT NULL) AS located_hours
          FROM individuals i FULL JOIN {DEDUPLICATED_READINGS} r ON i.uuid = r.uuid GROUP BY ALL)"""

GAP_RATE_BY_BATTERY_BAND = f"""
    SELECT CASE lower(trim(phone_system, ' ')) WHEN 'android' THEN 'android' WHEN 'ios' THEN 'ios'
                ELSE 'other' END AS platform,
           if(battery_level BETWEEN 0 AND 1,
              len([tenth FOR tenth IN range(1, 10) IF battery_level >= tenth / 10]), -1)::INT AS battery_band,
           count(*) AS n_readings, count(*) - count(raw_latitude) AS n_gaps, n_gaps / n_readings AS gap_rate,
           count(DISTINCT uuid) FILTER (raw_latitude IS NULL) AS n_gap_subjects
    FROM {DEDUPLICATED_READINGS} LEFT JOIN individuals USING (uuid) GROUP BY 1, 2"""
