"""Population estimates of diabetes, their uncertainty, and the underlying survey weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafill.functions.expressions import with_sql_columns
from stratafill.functions.recodes import indicator
from stratafill.models.diabetes import odds_ratios, score_risk
from stratafill.models.raking import rake_weights
from stratafill.operators import prevalence
from stratafill.operators.contingency import Contingency, crosstab
from stratafill.operators.impute import impute_approx_median
from stratafill.operators.joins import with_scalars
from stratafill.operators.linkage import STRATUM, USABLE_WEIGHT
from stratafill.operators.missing import flag_missing, missing_to_null
from stratafill.operators.sampling import stratified_sample
from stratafill.plans._inputs import SEED, load_strata, load_surveys
from stratafill.sources.catalog import load_table


def cases_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count interview respondents and diabetes cases by single year of age."""
    interview_df = load_table(spark, data_dir, "interview_survey").withColumn(
        "is_diabetic", indicator("dibev1")
    )
    return (
        prevalence.prevalence(interview_df, "is_diabetic", ["age_p"])
        .drop("dimension")
        .withColumnRenamed("level", "age_p")
    )


def weighted_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate population diabetes prevalence by applying interview rates to weighted phone respondents."""
    return prevalence.population_prevalence(load_strata(spark, data_dir))


def age_standardized_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute age-standardized diabetes prevalence by sex and race."""
    return prevalence.standardize_by_age(load_strata(spark, data_dir))


def prevalence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% Wilson intervals for linked prevalence, basing sample size on respondents rather than pairs."""
    return prevalence.wilson_intervals(load_strata(spark, data_dir))


def bootstrap_prevalence_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bootstrap standard errors of linked prevalence by resampling the interviews."""
    return prevalence.bootstrap_errors(load_strata(spark, data_dir), seed=SEED)


def diabetes_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate diabetes odds ratios for sex, race and age, each adjusted for the other two."""
    return odds_ratios(load_table(spark, data_dir, "interview_survey"))


def diabetes_risk_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score diabetes risk for every phone respondent with standard codes, with or without a matching interview."""
    return score_risk(*load_surveys(spark, data_dir)).select(
        "record_id", "scorable", "risk"
    )


def rake_survey_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rake phone survey weights to match the interview survey's sex, age and race marginals."""
    return rake_weights(*load_surveys(spark, data_dir)).select(
        "record_id", "raked_weight"
    )


def approx_median_weight_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid phone survey weights with the approximate median of their stratum."""
    phone_df = with_sql_columns(
        missing_to_null(load_table(spark, data_dir, "phone_survey")),
        weight=USABLE_WEIGHT,
    )
    imputed_df = impute_approx_median(
        flag_missing(phone_df, "weight", name="was_missing"),
        "weight",
        by=STRATUM,
        rank_error=0.002,
    )
    return imputed_df.select("record_id", "was_missing", "n_valid", "weight")


def stratified_survey_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 10% stratified sample of the phone survey that includes every stratum."""
    phone_df = missing_to_null(
        load_table(spark, data_dir, "phone_survey").select(
            "record_id", *STRATUM, "llcpwt"
        )
    )
    sample_df = stratified_sample(phone_df, STRATUM, "record_id", one_in=10, seed=SEED)
    return sample_df.select(
        *STRATUM, "slot", "stratum_rows", "expansion", "record_id", "llcpwt"
    )


def crosstab_with_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate phone respondents by age band and race, including zero-count cells and marginal totals."""
    return crosstab(load_table(spark, data_dir, "phone_survey"), "ageg5yr", "imprace")


def chi_square_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between diabetes response and race, with expected counts per cell."""
    contingency_table = Contingency(
        load_table(spark, data_dir, "interview_survey"), "mracbpi2", "dibev1"
    )
    return with_scalars(
        contingency_table.expected(),
        contingency_table.test().selectExpr("int(dof) AS dof", "chi2", "p_value"),
    )
