"""DuckDB SQL batch equivalents of the streaming jobs' final output tables."""

from stratafill.plans.linkage_sql import LINKED_PREVALENCE
from stratafill.plans.sensor_quality_sql import CHANNEL_GAP_COUNTS
from stratafill.plans.shared_sql import (
    DEDUPLICATED_READINGS,
    LATEST_READING_VERSIONS,
    adjacent_observations_sql,
)

STREAM_SENSOR_INGEST = f"SELECT * FROM {DEDUPLICATED_READINGS}"

STREAM_LOW_BATTERY_GAPS = f"""
    SELECT uuid, count(*) AS n_readings, min(eventid) AS first_eventid, max(eventid) AS last_eventid
    FROM {DEDUPLICATED_READINGS} WHERE raw_latitude IS NULL AND battery_level < 0.2 GROUP BY uuid"""

STREAM_HOURLY_MISSINGNESS = f"""
    SELECT date_trunc('hour', recorded_at) AS hour_start, {CHANNEL_GAP_COUNTS},
           count(*) FILTER (uploaded_at > recorded_at + INTERVAL 1 HOUR) AS n_late
    FROM {DEDUPLICATED_READINGS} WHERE recorded_at IS NOT NULL GROUP BY ALL"""

STREAM_FORWARD_FILL = f"""
    SELECT uuid, eventid, coalesce(y, y0) AS latitude, if(y IS NULL, e0, eventid) AS latitude_source
    FROM {adjacent_observations_sql("raw_latitude")}"""

STREAM_OUTAGE_SESSIONS = f"""
    SELECT uuid, min(recorded_at) AS started_at, max(recorded_at) AS ended_at, count(*) AS n_readings,
           count(*) FILTER (battery_level < 0.2) AS n_low_battery
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY uuid ORDER BY recorded_at) AS outage
          FROM (SELECT *, recorded_at > lag(recorded_at) OVER (PARTITION BY uuid ORDER BY recorded_at)
                                        + INTERVAL 5 MINUTE AS opens
                FROM {DEDUPLICATED_READINGS} WHERE raw_latitude IS NULL AND recorded_at IS NOT NULL))
    GROUP BY uuid, outage"""

STREAM_LINKED_PREVALENCE = LINKED_PREVALENCE

STREAM_LAST_KNOWN_LOCATION = f"""
    SELECT uuid, max(eventid) AS last_eventid, located_eventid, latitude, longitude,
           count(*) FILTER (located_eventid IS NULL OR eventid > located_eventid) AS n_since
    FROM {LATEST_READING_VERSIONS}
    LEFT JOIN (SELECT uuid, max(eventid) AS located_eventid, arg_max(raw_latitude, eventid) AS latitude,
                      arg_max(raw_longitude, eventid) AS longitude
               FROM {LATEST_READING_VERSIONS} WHERE raw_latitude + raw_longitude IS NOT NULL GROUP BY uuid) USING (uuid)
    GROUP BY ALL"""
