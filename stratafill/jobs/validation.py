"""Validate survey codes before linkage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stratafill.functions.expressions import with_sql_columns, literal
from stratafill.operators.linkage import INTERVIEW_ANSWERS, STRATUM
from stratafill.operators.validation import validation_report, with_invalid_fields
from stratafill.sources import files

CODED_FIELDS = {"interview": INTERVIEW_ANSWERS, "phone": STRATUM}


def validate_survey(
    survey: DataFrame, codes: DataFrame, fields: Sequence[str], folder: str
) -> DataFrame:
    """Sort a survey into ``verdict=accepted`` and ``verdict=rejected`` under ``folder``, in one pass.

    Rejected rows carry the names of their ``invalid_fields``. Returns the counts per field. Raises
    ValueError, before anything is written, if the survey lacks one of the fields.
    """
    validated = with_invalid_fields(survey, codes, fields)
    labeled = with_sql_columns(
        validated, verdict="if(size(invalid_fields) = 0, 'accepted', 'rejected')"
    )
    files.write(labeled, folder, "parquet", partition_by=["verdict"])
    return validation_report(
        files.read_output(survey.sparkSession, folder, "parquet", labeled.schema),
        fields,
    )


def run_validation(
    spark: SparkSession, survey: str, source: str, codes_path: str, folder: str
) -> DataFrame:
    """Validate the 'interview' or 'phone' survey's Parquet table against its code lists."""
    if survey not in CODED_FIELDS:
        raise ValueError(f"survey must be one of {list(CODED_FIELDS)}.")
    codes = spark.read.parquet(codes_path).filter(f"survey = {literal(survey)}")
    # Infer the schema from the files: with an explicit schema, a missing column would silently read as all NULL.
    return validate_survey(
        spark.read.parquet(source), codes, CODED_FIELDS[survey], folder
    )
