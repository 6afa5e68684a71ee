"""Export tables to file formats used by other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafill.sources import files
from stratafill.sources.layouts import (
    INDIVIDUALS_CSV,
    INTERVIEW_CSV,
    PHONE_JSON,
    SENSOR_CSV,
)

LAYOUTS = {
    "individuals": INDIVIDUALS_CSV,
    "sensors": SENSOR_CSV,
    "interview": INTERVIEW_CSV,
    "phone": PHONE_JSON,
}


def run_export(
    spark: SparkSession,
    source: str,
    format: str,
    target: str,
    layout: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Export a table to ``target``, overwriting any previous export, and return the written rows.

    ``layout`` is 'individuals', 'sensors', 'interview' or 'phone'. If omitted, all columns are written to CSV with
    their existing names. Use ``multiline`` for CSV with embedded line breaks; such files cannot be split across tasks.
    """
    if layout is None:
        return files.export_table(spark, source, format, target, multiline)
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {list(LAYOUTS)}.")
    file_layout = LAYOUTS[layout]
    df = files.scan(
        spark,
        source,
        format,
        file_layout.schema if format == file_layout.format else None,
        multiline,
    )
    return file_layout.export(file_layout.to_table_names(df), target)
