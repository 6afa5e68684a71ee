"""Table catalog for two health surveys and a phone-sensor study. Each table is stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafill.functions.missing import require_columns

READING_KEY = ["uuid", "eventid"]
CHANNELS = ["raw_latitude", "raw_longitude", "battery_level", "app_is_active"]
PERCEIVED = "perceived_average_screen_time"
ACTUAL = "actual_average_screen_time"
SCREEN_TIME_COLUMNS = [PERCEIVED, ACTUAL]
LOW_BATTERY_THRESHOLD = 0.20

_ANSWER_FIELDS = "sex int, mracbpi2 int, hispan_i int, age_p int, dibev1 int"
_LINES_SCHEMA = "line_id bigint, file_name string, line_no int, line_text string"
_READINGS_SCHEMA = (
    "uuid string, eventid bigint, recorded_at timestamp_ntz, uploaded_at timestamp_ntz, "
    "raw_latitude double, raw_longitude double, battery_level double, app_is_active double"
)

SCHEMAS = {
    "interview_survey": f"record_id bigint, survey_year int, {_ANSWER_FIELDS}, received_at timestamp_ntz",
    "interview_pilot": f"record_id bigint, {_ANSWER_FIELDS}",
    "phone_survey": (
        "record_id bigint, survey_year int, sex double, ageg5yr double, imprace double, llcpwt double, "
        "received_at timestamp_ntz"
    ),
    "interview_csv_lines": _LINES_SCHEMA,
    "phone_json_lines": _LINES_SCHEMA,
    "survey_codes": "code_id bigint, survey string, field_name string, code_value int",
    "recode_rules": (
        "rule_id bigint, scheme string, priority int, hispan_i_lo int, hispan_i_hi int, "
        "mracbpi2_lo int, mracbpi2_hi int, age_p_lo int, age_p_hi int, target_code int"
    ),
    "individuals": (
        "uuid string, age int, gender string, phone_system string, hours_in_study int, "
        f"{PERCEIVED} double, {ACTUAL} double"
    ),
    "baseline_sample": "draw_id bigint, val double",
    "sensor_readings": _READINGS_SCHEMA,
    "sensor_revisions": f"revision_id bigint, {_READINGS_SCHEMA}",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_validated_parquet(
    spark: SparkSession, path: str, table_name: str
) -> DataFrame:
    """Read a catalog table's columns from any Parquet path, raising a clear error if one is missing."""
    columns = [field.split()[0] for field in SCHEMAS[table_name].split(",")]
    return require_columns(spark.read.parquet(path), columns, path).select(*columns)
