"""DuckDB SQL equivalents of the ``transfers`` queries whose results can be expressed in SQL."""

from stratafill.plans.shared_sql import INDIVIDUALS, PHONE_SURVEY, STORED_READINGS

INDIVIDUALS_CSV_EXPORT = f"""
    SELECT * REPLACE (nullif(gender, '') AS gender, nullif(phone_system, '') AS phone_system) FROM {INDIVIDUALS}"""

SENSOR_PANEL_EXPORT = f"SELECT * FROM {STORED_READINGS}"

PHONE_JSON_EXPORT = f"SELECT sex, ageg5yr, imprace, llcpwt FROM {PHONE_SURVEY}"

SCAN_SUBJECT_FOLDERS = f"""
    SELECT uuid, count(*) AS n_rows, count(DISTINCT eventid) AS n_readings, min(eventid) AS first_eventid,
           max(eventid) AS last_eventid, count(raw_latitude) AS n_located, count(*) OVER () AS n_subjects
    FROM {STORED_READINGS} GROUP BY uuid"""

DUPLICATE_SURVEY_FILES = """
    SELECT survey, file_name, len(content) AS n_lines, min(file_name) OVER alike AS first_file,
           count(*) OVER alike AS n_identical, file_name <> first_file AS is_copy
    FROM (SELECT survey, file_name, list(line_text ORDER BY line_no, line_id) AS content
          FROM (SELECT 'interview' AS survey, * FROM interview_csv_lines
                UNION ALL SELECT 'phone', * FROM phone_json_lines)
          GROUP BY ALL)
    WINDOW alike AS (PARTITION BY survey, content)"""
