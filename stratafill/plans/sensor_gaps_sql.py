"""DuckDB reference SQL for the ``sensor_gaps`` queries that can be expressed in SQL."""

from stratafill.plans.shared_sql import (
    DEDUPLICATED_READINGS,
    LATEST_READING_VERSIONS,
    adjacent_observations_sql,
)

GAP_FILL_COMPARISON = f"""
    SELECT uuid, eventid, i AS row_position, y AS raw_latitude, coalesce(y, y0) AS forward_fill,
           coalesce(y, y0, y1) AS forward_backward_fill, coalesce(y, on_line, y0) AS linear_fill
    FROM {adjacent_observations_sql("raw_latitude")}"""

SELECT_SUBJECT_SERIES = f"""
    SELECT *, row_number() OVER (ORDER BY eventid) - 1 AS row_position FROM {DEDUPLICATED_READINGS}
    WHERE uuid = (SELECT uuid FROM sensor_readings GROUP BY uuid ORDER BY count(*) DESC, uuid LIMIT 1)"""

FILL_FORWARD_ALL_CHANNELS = f"""
    SELECT uuid, eventid, coalesce(y, y0) AS raw_latitude,
           last_value(raw_longitude IGNORE NULLS) OVER series AS raw_longitude,
           last_value(nullif(battery_level, -1) IGNORE NULLS) OVER series AS battery_level,
           last_value(app_is_active IGNORE NULLS) OVER series AS app_is_active,
           if(y IS NULL, i - i0, 0) AS latitude_age
    FROM {adjacent_observations_sql("raw_latitude")} WINDOW series AS (PARTITION BY uuid ORDER BY eventid)"""

FILL_BACKWARD = f"""
    SELECT uuid, eventid, coalesce(y, y1) AS latitude,
           last_value(raw_longitude IGNORE NULLS) OVER (PARTITION BY uuid ORDER BY eventid DESC) AS longitude,
           if(y IS NULL, e1, eventid) AS latitude_source
    FROM {adjacent_observations_sql("raw_latitude")}"""

INTERPOLATE_BY_TIME = f"""
    WITH timed AS (SELECT uuid, eventid, raw_latitude AS y, epoch_us(recorded_at) AS t FROM {DEDUPLICATED_READINGS}),
    anchors AS (SELECT uuid, t, avg(y) AS y FROM timed WHERE t IS NOT NULL AND y IS NOT NULL GROUP BY ALL)
    SELECT r.uuid, eventid,
           coalesce(r.y, if(a.t = b.t, a.y, a.y + (b.y - a.y) * (r.t - a.t) / (b.t - a.t))) AS latitude,
           CASE WHEN r.y IS NOT NULL THEN 'observed' WHEN latitude IS NULL THEN 'unfilled' ELSE 'filled' END AS status
    FROM timed r ASOF LEFT JOIN anchors a ON r.uuid = a.uuid AND r.t >= a.t
                 ASOF LEFT JOIN anchors b ON r.uuid = b.uuid AND r.t <= b.t"""

INTERPOLATE_SHORT_GAPS = f"""
    SELECT uuid, eventid, coalesce(y, if(i1 - i0 - 1 <= 5, on_line, NULL)) AS battery_level,
           CASE WHEN y IS NOT NULL THEN 'observed' WHEN i1 - i0 - 1 <= 5 THEN 'filled' ELSE 'unfilled' END AS status
    FROM {adjacent_observations_sql("nullif(battery_level, -1)")}"""

RESAMPLE_MINUTE_GRID = f"""
    WITH occupied AS (
        SELECT uuid, date_trunc('minute', recorded_at) AS m, count(*) AS n, avg(raw_latitude) AS y
        FROM {DEDUPLICATED_READINGS} WHERE recorded_at IS NOT NULL GROUP BY ALL),
    grid AS (
        SELECT uuid, m FROM occupied
        UNION SELECT uuid, unnest(generate_series(m, next_m, INTERVAL 1 MINUTE))
        FROM (SELECT *, lead(m) OVER (PARTITION BY uuid ORDER BY m) AS next_m FROM occupied)
        WHERE next_m <= m + INTERVAL 30 MINUTE)
    SELECT uuid, m AS minute_start, coalesce(n, 0) AS n_readings, y AS mean_latitude,
           last_value(y IGNORE NULLS) OVER (PARTITION BY uuid ORDER BY m RANGE INTERVAL 30 MINUTE PRECEDING)
               AS filled_latitude
    FROM grid LEFT JOIN occupied USING (uuid, m)"""

IMPUTE_SUBJECT_MEDIAN = f"""
    SELECT uuid, eventid, coalesce(raw_latitude, middle_latitude) AS latitude,
           coalesce(raw_longitude, middle_longitude) AS longitude,
           raw_latitude IS NULL OR raw_longitude IS NULL AS was_missing
    FROM {DEDUPLICATED_READINGS}
    JOIN (SELECT uuid, median(raw_latitude) AS middle_latitude, median(raw_longitude) AS middle_longitude
          FROM {DEDUPLICATED_READINGS} GROUP BY uuid) USING (uuid)"""

LOCATION_GAP_RUNS = f"""
    SELECT uuid, min(eventid) AS first_eventid, max(eventid) AS last_eventid, count(*) AS n_readings,
           CASE WHEN in_all = 0 THEN 'whole' WHEN so_far = 0 THEN 'leading' WHEN so_far = in_all THEN 'trailing'
                ELSE 'inner' END AS gap_kind,
           first(battery_level ORDER BY eventid) AS first_battery,
           count(*) FILTER (battery_level < 0.2) AS n_low_battery
    FROM (SELECT *, count(raw_latitude) OVER (PARTITION BY uuid ORDER BY eventid) AS so_far,
                 count(raw_latitude) OVER (PARTITION BY uuid) AS in_all FROM {DEDUPLICATED_READINGS})
    WHERE raw_latitude IS NULL GROUP BY uuid, so_far, in_all"""

GAP_FILL_ERROR = f"""
    SELECT method, setting, count(*) AS n_trials, avg(miss) AS mean_abs_error,
           sqrt(avg(miss * miss)) AS root_mean_square_error, max(miss) AS max_abs_error
    FROM (SELECT unnest(['forward', 'backward', 'linear']) AS method, abs(unnest([y0, y1, on_line]) - y) AS miss,
                 if(i0 = i - 1 AND i1 = i + 1, 'adjacent', 'beside_gap') AS setting
          FROM {adjacent_observations_sql("raw_latitude")} WHERE y + y0 + y1 IS NOT NULL)
    GROUP BY ALL"""

MERGE_SENSOR_REVISIONS = f"""
    SELECT * EXCLUDE was_stored,
           CASE WHEN revision_id IS NULL THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS outcome
    FROM {LATEST_READING_VERSIONS}"""

REFILL_AFTER_REVISIONS = f"""
    SELECT uuid, eventid, NOT was_stored AS is_new, coalesce(a.y, a.on_line, a.y0) AS fill_before,
           coalesce(b.y, b.on_line, b.y0) AS fill_after
    FROM {adjacent_observations_sql("raw_latitude", LATEST_READING_VERSIONS)} b LEFT JOIN {adjacent_observations_sql("raw_latitude")} a USING (uuid, eventid)"""
