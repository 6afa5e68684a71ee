"""Missingness analysis and imputation of the subjects' screen time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafill.functions.expressions import aggregate, with_sql_columns
from stratafill.functions.missing import DEFAULT_SENTINELS, is_missing
from stratafill.functions.recodes import platform, normalize_label
from stratafill.jobs.studies import run_sentinel_split
from stratafill.models.chained import ChainedImputation
from stratafill.models.normal import IncompleteNormal
from stratafill.models.propensity import response_weights
from stratafill.models.regression import impute_by_regression
from stratafill.operators.contingency import Contingency
from stratafill.operators.impute import impute_mean, impute_random
from stratafill.operators.joins import null_safe_join, lookup_join
from stratafill.operators.missing import classify_missing, flag_missing, missing_to_null
from stratafill.operators.neighbours import impute_nearest
from stratafill.operators.quantiles import exact_median
from stratafill.operators.reshape import to_long, union_keyed, add_missing_labels
from stratafill.operators.significance import t_test_columns
from stratafill.operators.studies import ImputationStudy, missingness_test
from stratafill.operators.summary import column_summary, count_flagged, flag_high
from stratafill.plans._inputs import SEED, load_individuals
from stratafill.sources.catalog import (
    ACTUAL,
    PERCEIVED,
    SCREEN_TIME_COLUMNS,
    load_table,
    get_table_path,
)

NUMERIC_TRAITS = ["age", "hours_in_study", ACTUAL]
TEXT_TRAITS = ["gender", "phone_system"]


def imputation_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute self-reported screen time by mean, median and a random value; t-test each against the baseline."""
    baseline = load_table(spark, data_dir, "baseline_sample")
    study = ImputationStudy(
        load_individuals(spark, data_dir), PERCEIVED, DEFAULT_SENTINELS, baseline, SEED
    )
    return study.tests().drop("column_name")


def imputation_study_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the imputation study on both screen time columns without the sentinel bias."""
    baseline = load_table(spark, data_dir, "baseline_sample")
    return ImputationStudy(
        load_individuals(spark, data_dir),
        SCREEN_TIME_COLUMNS,
        DEFAULT_SENTINELS,
        baseline,
        SEED,
        compat=False,
    ).tests()


def imputation_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the study's five histograms, with the random imputation fixed at the midpoint of its range."""
    baseline = load_table(spark, data_dir, "baseline_sample")
    return ImputationStudy(
        load_individuals(spark, data_dir),
        PERCEIVED,
        DEFAULT_SENTINELS,
        baseline,
        draw=0.5,
    ).histograms(PERCEIVED)


def missingness_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the mean, count heavy users and test missingness against heavy use with the original formulas."""
    return missingness_test(
        load_individuals(spark, data_dir), PERCEIVED, DEFAULT_SENTINELS
    ).drop("n_missing")


def missingness_study_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the missingness study with an unbiased mean, pre-imputation flags and no marginal totals in the test."""
    return missingness_test(
        load_individuals(spark, data_dir), PERCEIVED, DEFAULT_SENTINELS, compat=False
    )


def split_sentinel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split subjects into sentinel and non-sentinel rows and classify each self-reported value."""
    labelled = union_keyed(
        run_sentinel_split(spark, get_table_path(data_dir, "individuals"), PERCEIVED),
        "side",
    )
    return classify_missing(labelled, PERCEIVED, DEFAULT_SENTINELS).select(
        "uuid", "value_kind", "is_missing", "clean_value", "side"
    )


def screen_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize both screen time columns by phone system, with and without sentinel values."""
    subjects = load_individuals(spark, data_dir)
    group_cols = ["phone_system", "column_name"]
    summaries = column_summary(
        to_long(subjects, SCREEN_TIME_COLUMNS, keep=["phone_system"]),
        "value",
        DEFAULT_SENTINELS,
        group_cols,
    )
    joined = null_safe_join(
        summaries,
        exact_median(
            subjects, SCREEN_TIME_COLUMNS, DEFAULT_SENTINELS, by="phone_system"
        ),
        group_cols,
    )
    return joined.select(
        *group_cols,
        "n_rows",
        "n_sentinel",
        "raw_sum",
        "raw_min",
        "raw_max",
        "n_valid",
        "mean",
        "median",
        "stddev",
        "biased_mean",
    )


def flag_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag subjects whose measured screen time is over one standard deviation above the mean for their age."""
    flagged = flag_high(
        load_individuals(spark, data_dir),
        ACTUAL,
        sentinels=DEFAULT_SENTINELS,
        by="age",
        tolerance=1e-9,
    )
    with_counts = lookup_join(
        flagged, count_flagged(flagged, "is_high", by="age"), "age"
    )
    return with_counts.selectExpr(
        "uuid", "age", "threshold", "is_high AS is_heavy", "n_flagged AS n_heavy"
    )


def t_test_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test of measured screen time between Android and iOS users for each age."""
    cleaned = missing_to_null(
        load_individuals(spark, data_dir), ACTUAL, DEFAULT_SENTINELS
    )
    subjects = cleaned.withColumn("platform", platform("phone_system"))
    samples = with_sql_columns(
        subjects.filter(
            f"platform <> 'other' AND age IS NOT NULL AND {ACTUAL} IS NOT NULL"
        ),
        android=f"if(platform = 'android', {ACTUAL}, NULL)",
        ios=f"if(platform = 'ios', {ACTUAL}, NULL)",
    )
    rename_map = {
        "n_a": "n_android",
        "n_b": "n_ios",
        "mean_a": "mean_android",
        "mean_b": "mean_ios",
    }
    return t_test_columns(samples, "android", "ios", by="age").withColumnsRenamed(
        rename_map
    )


def nonresponse_factor_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square tests of screen time nonresponse against gender, phone system, age and heavy use."""
    subjects = flag_missing(
        flag_high(_load_clean_subjects(spark, data_dir), ACTUAL), PERCEIVED
    )
    factors = {
        "gender": "gender",
        "phone_system": "phone_system",
        "age_decade": "string(floor(age / 10))",
        "heavy_use": f"nvl2({ACTUAL}, string(is_high), NULL)",
    }
    contingency = Contingency(
        to_long(subjects, factors, ["is_missing"], "factor", "level"),
        "is_missing",
        "level",
        by="factor",
    )
    missing_counts = aggregate(
        contingency.counts, "factor", n_missing="sum(if(is_missing, n, 0))"
    )
    tests = contingency.test().join(missing_counts, "factor")
    report = tests.selectExpr(
        "factor",
        "n",
        "n_missing",
        "n_column_levels AS n_levels",
        "chi2",
        "dof",
        "p_value",
    )
    return add_missing_labels(
        report,
        "factor",
        list(factors),
        n=0,
        n_missing=0,
        n_levels=0,
        chi2=0.0,
        dof=0,
        p_value=1.0,
    )


def impute_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute both screen time columns with the group mean by gender and phone system."""
    subjects = load_individuals(spark, data_dir)
    flags = {
        "perceived_was_missing": is_missing(subjects, PERCEIVED, DEFAULT_SENTINELS),
        "actual_was_missing": is_missing(subjects, ACTUAL, DEFAULT_SENTINELS),
    }
    imputed = impute_mean(
        with_sql_columns(subjects, **flags),
        SCREEN_TIME_COLUMNS,
        DEFAULT_SENTINELS,
        by=TEXT_TRAITS,
    )
    return imputed.selectExpr(
        "uuid", f"{PERCEIVED} AS perceived", f"{ACTUAL} AS actual", *flags
    )


def impute_group_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute self-reported screen time with one seeded random draw from the observed range for each age."""
    subjects = flag_missing(
        load_individuals(spark, data_dir),
        PERCEIVED,
        DEFAULT_SENTINELS,
        name="was_missing",
    )
    imputed = impute_random(subjects, PERCEIVED, DEFAULT_SENTINELS, SEED, by="age")
    return imputed.selectExpr(
        "uuid", "age", "was_missing", "range_lo", "range_hi", f"{PERCEIVED} AS filled"
    )


def impute_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute self-reported screen time by k-NN (k=5) on measured hours and age, scaling ten years to one hour."""
    subjects = load_individuals(spark, data_dir)
    imputed = impute_nearest(
        subjects,
        PERCEIVED,
        along=ACTUAL,
        lane="age",
        lanes_per_unit=10,
        sentinels=DEFAULT_SENTINELS,
    )
    return imputed.select("uuid", "radius", "n_neighbours", "filled")


def model_impute_screen_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute self-reported screen time by regression, also returning observed values and out-of-sample predictions."""
    imputed = impute_by_regression(
        _load_clean_subjects(spark, data_dir),
        PERCEIVED,
        "uuid",
        NUMERIC_TRAITS,
        TEXT_TRAITS,
        seed=SEED,
    )
    return imputed.selectExpr("uuid", f"{PERCEIVED} AS observed", "predicted", "filled")


def nonresponse_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute response propensity weights so that subjects who reported screen time represent the full sample."""
    weighted = response_weights(
        _load_clean_subjects(spark, data_dir), PERCEIVED, NUMERIC_TRAITS, TEXT_TRAITS
    )
    return weighted.select("uuid", "responded", "propensity", "weight")


def chained_multiple_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool the means and category proportions of all six subject columns over five chained imputations."""
    subjects = _load_clean_subjects(spark, data_dir)
    return ChainedImputation(
        subjects, "uuid", [*NUMERIC_TRAITS, PERCEIVED], TEXT_TRAITS, seed=SEED
    ).pooled()


def max_likelihood_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate maximum likelihood means and covariances of age and both screen times from incomplete data."""
    return _build_age_screen_time_model(spark, data_dir).moments()


def missing_completely_at_random_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Little's MCAR test to check the assumption behind mean and median imputation."""
    return _build_age_screen_time_model(spark, data_dir).little_test()


def _load_clean_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load subjects, converting missing screen times to NULL and normalizing categorical labels."""
    subjects = missing_to_null(
        load_individuals(spark, data_dir), SCREEN_TIME_COLUMNS, DEFAULT_SENTINELS
    )
    return subjects.withColumns({name: normalize_label(name) for name in TEXT_TRAITS})


def _build_age_screen_time_model(
    spark: SparkSession, data_dir: str
) -> IncompleteNormal:
    variables = _load_clean_subjects(spark, data_dir).selectExpr(
        "age", f"{PERCEIVED} AS perceived", f"{ACTUAL} AS actual"
    )
    return IncompleteNormal(variables, variables.columns)
