"""The linkage job: read both surveys, link them, optionally save the pairs, and report prevalence."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stratafill.functions.expressions import with_sql_columns
from stratafill.functions.recodes import indicator
from stratafill.operators.linkage import (
    STRATUM,
    harmonize_survey,
    linked_pairs,
    linked_records,
    sum_strata,
)
from stratafill.operators.prevalence import (
    DIMENSIONS,
    linked_prevalence,
    pair_prevalence,
    prevalence,
)
from stratafill.session import make_scratch_path
from stratafill.sources import files
from stratafill.sources.layouts import INTERVIEW_CSV, PAIRS_CSV, PHONE_JSON, FileLayout
from stratafill.sources.lines import (
    explode_line_counts,
    parse_csv,
    parse_json,
    scan_validated_csv,
    scan_validated_json,
)

_log = logging.getLogger(__name__)


def scan_interview_files(spark: SparkSession, path: str) -> DataFrame:
    """Read interview CSV files, returning ``file_name``, the five response columns and ``bad_line``."""
    return INTERVIEW_CSV.to_table_names(
        scan_validated_csv(spark, path, INTERVIEW_CSV.schema)
    )


def scan_phone_files(spark: SparkSession, path: str) -> DataFrame:
    """Read phone survey JSON Lines files, returning ``file_name``, the stratum columns, the weight and ``bad_line``."""
    return PHONE_JSON.to_table_names(
        scan_validated_json(spark, path, PHONE_JSON.schema)
    )


def run_linkage(
    spark: SparkSession,
    phone_path: str,
    interview_path: str,
    save: bool = False,
    output: str | None = None,
    quarantine: str | None = None,
    loaded: bool = False,
    compat: bool = True,
    keep: list[str] | None = None,
) -> DataFrame:
    """Report diabetes prevalence by race, sex and age band over all linked pairs.

    Args:
        save: Also write every pair as CSV to ``output``, overwriting any previous run. Does not affect
            the report.
        quarantine: Directory for malformed lines and their file names, split into ``phone`` and ``interview``.
            Defaults to a new directory under the session's shared scratch directory. The count and path are logged.
        loaded: Read the paths as Parquet tables instead of raw JSON Lines and CSV files.
        keep: Additional columns from either survey to save with the pairs.
    """
    if save and output is None:
        raise ValueError("Saving the pairs needs an output path.")
    if loaded:
        phone = files.scan(spark, phone_path, "parquet")
        interview = files.scan(spark, interview_path, "parquet")
    else:
        join_keys = [
            column.in_file
            for column in PHONE_JSON.columns
            if column.in_table in STRATUM
        ]
        phone_lines = parse_json(
            spark, phone_path, PHONE_JSON.schema, required=join_keys
        )
        interview_lines = parse_csv(spark, interview_path, INTERVIEW_CSV.schema)
        # Each file is read once. Report-only runs materialize just the per-stratum counts and malformed lines.
        phone = phone_lines.stored(PHONE_JSON.to_table_names, None if save else STRATUM)
        interview = interview_lines.stored(
            lambda df: harmonize_survey(INTERVIEW_CSV.to_table_names(df), compat),
            None if save else [*STRATUM, "is_diabetic"],
        )
        quarantine = quarantine or make_scratch_path(spark, "quarantine")
        interview = _quarantine_bad_lines(interview, quarantine, "interview")
        phone = _quarantine_bad_lines(phone, quarantine, "phone")
        if not save:
            return pair_prevalence(sum_strata(phone, interview, "n_lines"))
    if save:
        pairs = linked_pairs(phone, interview, compat, keep or ())
        files.write_csv(
            PAIRS_CSV.with_other_columns(pairs.schema).to_file_names(pairs), output
        )
    return linked_prevalence(phone, interview, compat)


def run_record_linkage(
    spark: SparkSession,
    phone_path: str,
    interview_path: str,
    output: str,
    compat: bool = True,
) -> DataFrame:
    """Link two Parquet surveys, write every pair to CSV with all other columns, and return the written rows.

    The extra columns make each pair traceable to its two respondents. Rerunning overwrites ``output``.
    """
    records = linked_records(
        spark.read.parquet(phone_path), spark.read.parquet(interview_path), compat
    )
    files.write_csv(records, output)
    return files.read_output(spark, output, "csv", records.schema)


def report_saved_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Report prevalence using only the pairs saved by the linkage job."""
    saved_schema = PAIRS_CSV.to_table_names(
        files.scan(spark, path, "csv", infer=False)
    ).schema
    pairs = PAIRS_CSV.to_table_names(
        files.scan_csv(spark, path, PAIRS_CSV.with_other_columns(saved_schema).schema)
    )
    flagged = pairs.withColumn("is_diabetic", indicator("dibev1"))
    return with_sql_columns(
        prevalence(flagged, "is_diabetic", DIMENSIONS), level="int(level)"
    )


def snapshot_inputs(
    phone: DataFrame, interview: DataFrame, folder: str, n: int = 5
) -> dict[str, DataFrame]:
    """Write ``n`` rows of each survey in its source file format, as sample inputs for ``run_linkage``.

    Writes to the ``phone`` and ``interview`` subdirectories and returns the written rows, keyed by survey.
    """

    def write_sample(survey: DataFrame, layout: FileLayout, name: str) -> DataFrame:
        layout = layout.with_record_id() if "record_id" in survey.columns else layout
        sample = files.snapshot_sample(
            layout.to_file_names(survey), f"{folder}/{name}", layout.format, n
        )
        return layout.to_table_names(sample)

    return {
        "interview": write_sample(interview, INTERVIEW_CSV, "interview"),
        "phone": write_sample(phone, PHONE_JSON, "phone"),
    }


def run_snapshot(
    spark: SparkSession, phone_path: str, interview_path: str, folder: str, n: int = 5
) -> dict[str, DataFrame]:
    """Save a few valid lines from each survey's files as sample inputs for the linkage job."""
    surveys = scan_phone_files(spark, phone_path), scan_interview_files(
        spark, interview_path
    )
    return snapshot_inputs(
        *(survey.filter("bad_line IS NULL") for survey in surveys), folder, n
    )


def _quarantine_bad_lines(
    line_counts: DataFrame, quarantine: str, survey: str
) -> DataFrame:
    path = f"{quarantine}/{survey}"
    bad_lines = line_counts.filter("bad_line IS NOT NULL").select(
        "file_name", "bad_line", "n_lines"
    )
    metrics = Observation()
    files.write_json(
        explode_line_counts(bad_lines).observe(metrics, F.count("*").alias("n")), path
    )
    if metrics.get["n"]:
        _log.warning("%d %s lines are bad; see %s", metrics.get["n"], survey, path)
    return line_counts.filter("bad_line IS NULL").drop("file_name", "bad_line")
