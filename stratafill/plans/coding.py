"""Queries that recode, validate and union the surveys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafill.jobs.validation import CODED_FIELDS, run_validation
from stratafill.operators import linkage
from stratafill.operators.linkage import INTERVIEW_ANSWERS
from stratafill.operators.missing import missing_to_null
from stratafill.operators.reshape import union_keyed
from stratafill.operators.rules import apply_rules
from stratafill.session import make_scratch_path
from stratafill.sources.catalog import load_table, get_table_path


def harmonize_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each interview to the phone survey's race and age codes and add a diabetes flag."""
    return _load_harmonized_interviews(spark, data_dir, compat=True)


def harmonize_survey_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonize the interviews using the corrected crosswalks."""
    return _load_harmonized_interviews(spark, data_dir, compat=False)


def recode_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the respondents and cases that change category when the crosswalks are corrected."""
    return linkage.recode_changes(load_table(spark, data_dir, "interview_survey"))


def recode_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode each interview using every crosswalk in the rule table."""
    interview_df = load_table(spark, data_dir, "interview_survey")
    rules_df = load_table(spark, data_dir, "recode_rules")
    recoded_df = apply_rules(interview_df, rules_df, ["hispan_i", "mracbpi2", "age_p"])
    return recoded_df.select("record_id", "scheme", "rule_id", "target_code")


def validate_survey_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split both surveys into accepted and rejected rows, and count invalid codes per field."""
    codes_path = get_table_path(data_dir, "survey_codes")
    output_dir = make_scratch_path(spark, "validation")
    reports = {
        survey: run_validation(
            spark,
            survey,
            get_table_path(data_dir, f"{survey}_survey"),
            codes_path,
            f"{output_dir}/{survey}",
        )
        for survey in CODED_FIELDS
    }
    return union_keyed(reports, "survey")


def stack_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all three survey tables by column name, tagging each row with its source table."""
    table_names = ["interview_survey", "interview_pilot", "phone_survey"]
    unioned_df = union_keyed(
        {
            name: missing_to_null(load_table(spark, data_dir, name))
            for name in table_names
        },
        "source_table",
    )
    return unioned_df.select(
        "source_table",
        "record_id",
        "survey_year",
        *INTERVIEW_ANSWERS,
        "ageg5yr",
        "imprace",
        "llcpwt",
        "received_at",
    )


def _load_harmonized_interviews(
    spark: SparkSession, data_dir: str, compat: bool
) -> DataFrame:
    interview_df = load_table(spark, data_dir, "interview_survey").select(
        "record_id", *INTERVIEW_ANSWERS
    )
    return linkage.harmonize_survey(interview_df, compat).withColumnRenamed(
        "sex", "sex_1"
    )
