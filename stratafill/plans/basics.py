"""Basic queries that each apply a single operation from the analyses to a full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from stratafill.functions import recodes
from stratafill.functions.expressions import with_sql_columns
from stratafill.functions.missing import DEFAULT_SENTINELS
from stratafill.operators import (
    contingency,
    gaps,
    histograms,
    impute,
    linkage,
    missing,
    quantiles,
    reshape,
    series,
    significance,
    studies,
    subjects,
    summary,
)
from stratafill.operators import prevalence as reports
from stratafill.plans._inputs import SEED, load_individuals, load_readings
from stratafill.session import make_scratch_path
from stratafill.sources import files
from stratafill.sources.catalog import (
    ACTUAL,
    LOW_BATTERY_THRESHOLD,
    PERCEIVED,
    READING_KEY,
    SCREEN_TIME_COLUMNS,
    load_table,
    get_table_path,
)
from stratafill.sources.layouts import INTERVIEW_CSV


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the interview survey in the linkage job's CSV input format and read it back."""
    interview_df = load_table(spark, data_dir, "interview_survey")
    return INTERVIEW_CSV.with_record_id().export(
        interview_df, make_scratch_path(spark, "interview")
    )


def write_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the subject table as JSON Lines and read it back."""
    individuals_df = load_individuals(spark, data_dir)
    path = make_scratch_path(spark, "individuals")
    files.write_json(individuals_df, path)
    return files.scan_json(spark, path, individuals_df.schema)


def export_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the sensor revisions from Parquet to CSV and read them back."""
    return files.export_table(
        spark,
        get_table_path(data_dir, "sensor_revisions"),
        "parquet",
        make_scratch_path(spark, "revisions"),
    )


def snapshot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write five arbitrary subjects as CSV and read them back."""
    return files.snapshot_sample(
        load_individuals(spark, data_dir), make_scratch_path(spark, "snapshot"), "csv"
    )


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five interviews received."""
    return reshape.limit_rows(
        load_table(spark, data_dir, "interview_survey"), 5, ["received_at", "record_id"]
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each subject's age and gender."""
    return load_individuals(spark, data_dir).select("uuid", "age", "gender")


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much each subject underestimates their screen time, in hours per day."""
    cleaned_df = missing.missing_to_null(
        load_individuals(spark, data_dir), SCREEN_TIME_COLUMNS, DEFAULT_SENTINELS
    )
    return with_sql_columns(
        cleaned_df.select("uuid", *SCREEN_TIME_COLUMNS),
        underestimate=f"{ACTUAL} - {PERCEIVED}",
    )


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the interview survey's ``sex`` column to avoid a name collision with the phone survey."""
    return load_table(spark, data_dir, "interview_survey").withColumnsRenamed(
        {"sex": "sex_1"}
    )


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonize the interviews and drop the raw columns that were recoded."""
    return linkage.harmonize_survey(
        load_table(spark, data_dir, "interview_survey")
    ).drop("mracbpi2", "hispan_i", "age_p")


def union_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the original sensor readings and their revisions, tagging each row with its ``source``."""
    tables = {
        "reading": load_readings(spark, data_dir),
        "revision": load_table(spark, data_dir, "sensor_revisions"),
    }
    return missing.missing_to_null(reshape.union_keyed(tables, "source"))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop subjects with NULL or NaN in any column; sentinel values are kept."""
    return missing.drop_incomplete(load_individuals(spark, data_dir))


def filter_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out subjects whose measured screen time is the sentinel value."""
    return missing.filter_sentinel(
        missing.missing_to_null(load_individuals(spark, data_dir)),
        ACTUAL,
        DEFAULT_SENTINELS,
        keep=False,
    )


def filter_missing_below(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return low-battery sensor readings with a missing latitude."""
    filtered_df = missing.filter_missing_below(
        load_readings(spark, data_dir),
        "raw_latitude",
        "battery_level",
        LOW_BATTERY_THRESHOLD,
    )
    return filtered_df.select(*READING_KEY, "recorded_at", "battery_level")


def flag_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sensor readings whose battery level is NULL, NaN or the sentinel value."""
    return missing.flag_missing(
        load_readings(spark, data_dir), "battery_level", DEFAULT_SENTINELS
    ).select(*READING_KEY, "is_missing")


def select_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all revisions for the subject with the most revisions."""
    revisions_df = missing.missing_to_null(
        load_table(spark, data_dir, "sensor_revisions")
    )
    return subjects.select_subject(
        revisions_df, "uuid", subjects.busiest_subject(revisions_df, "uuid")
    )


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sensor rows per subject."""
    return subjects.group_count(load_readings(spark, data_dir), "uuid")


def distinct_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct subjects that sent readings, with the total subject count."""
    return subjects.distinct_subjects(load_readings(spark, data_dir), "uuid")


def conditional_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count low-battery rows with a missing app state per subject."""
    readings_df = load_readings(spark, data_dir)
    return subjects.conditional_gap_report(
        readings_df, "uuid", "app_is_active", "battery_level", LOW_BATTERY_THRESHOLD
    )


def recode_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode race for each interview using the original crosswalk."""
    return _load_recoded_interviews(
        spark, data_dir, "imprace", recodes.recode_race("hispan_i", "mracbpi2")
    )


def recode_race_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode race for each interview using the corrected crosswalk."""
    return _load_recoded_interviews(
        spark,
        data_dir,
        "imprace",
        recodes.recode_race("hispan_i", "mracbpi2", compat=False),
    )


def recode_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each interview an age band using the original crosswalk."""
    return _load_recoded_interviews(
        spark, data_dir, "ageg5yr", recodes.recode_age_band("age_p")
    )


def recode_age_band_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each interview an age band, leaving minors unassigned."""
    return _load_recoded_interviews(
        spark, data_dir, "ageg5yr", recodes.recode_age_band("age_p", compat=False)
    )


def indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each interview's diabetes response as 0 or 1."""
    return _load_recoded_interviews(
        spark, data_dir, "is_diabetic", recodes.indicator("dibev1")
    )


def link_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the phone survey to the pilot interviews and return every linked pair."""
    return linkage.linked_pairs(
        load_table(spark, data_dir, "phone_survey"),
        load_table(spark, data_dir, "interview_pilot"),
    )


def prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted diabetes prevalence in the interview survey by race, sex and age band."""
    interview_df = linkage.harmonize_survey(
        load_table(spark, data_dir, "interview_survey")
    )
    return reports.prevalence(interview_df, "is_diabetic", reports.DIMENSIONS)


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for battery level, with and without sentinel values."""
    return summary.column_summary(
        load_readings(spark, data_dir), "battery_level", DEFAULT_SENTINELS
    )


def sentinel_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean self-reported screen time by age, excluding sentinel values."""
    return summary.sentinel_mean(
        load_individuals(spark, data_dir), PERCEIVED, DEFAULT_SENTINELS, by="age"
    )


def sentinel_mean_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``sentinel_mean`` with the original formula, which includes sentinel values in the sum."""
    return summary.sentinel_mean(
        load_individuals(spark, data_dir),
        PERCEIVED,
        DEFAULT_SENTINELS,
        compat=True,
        by="age",
    )


def exact_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median phone survey weight per survey year."""
    return quantiles.exact_median(
        load_table(spark, data_dir, "phone_survey"),
        "llcpwt",
        DEFAULT_SENTINELS,
        by="survey_year",
    )


def sample_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of measured screen time by age."""
    return summary.sample_stddev(
        load_individuals(spark, data_dir), ACTUAL, DEFAULT_SENTINELS, by="age"
    )


def flag_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag subjects whose self-reported screen time is more than one standard deviation above the mean."""
    flagged_df = summary.flag_high(
        load_individuals(spark, data_dir), PERCEIVED, sentinels=DEFAULT_SENTINELS
    )
    return flagged_df.select("uuid", "phone_system", "threshold", "is_high")


def count_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the subjects flagged by ``flag_high`` per phone system."""
    return summary.count_flagged(
        flag_high(spark, data_dir), "is_high", by="phone_system"
    )


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin histogram of measured screen time, including sentinel values."""
    return histograms.histogram(load_individuals(spark, data_dir), ACTUAL)


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate interviews by sex and diabetes response, with marginal totals."""
    return contingency.crosstab(
        load_table(spark, data_dir, "interview_survey"), "sex", "dibev1"
    )


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence between diabetes response and sex for each survey year."""
    return contingency.chi_square(
        load_table(spark, data_dir, "interview_survey"),
        "sex",
        "dibev1",
        by="survey_year",
    )


def chi_square_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``chi_square`` in its original form, where marginal totals inflate the degrees of freedom."""
    interview_df = load_table(spark, data_dir, "interview_survey")
    return contingency.chi_square(
        interview_df, "sex", "dibev1", compat=True, by="survey_year"
    )


def t_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a t-test comparing the baseline sample with the subjects' measured screen time."""
    measured_df = missing.missing_to_null(
        load_individuals(spark, data_dir), ACTUAL, DEFAULT_SENTINELS
    )
    return significance.t_test(
        load_table(spark, data_dir, "baseline_sample"), "val", measured_df, ACTUAL
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute self-reported screen time with its mean."""
    return impute.impute_mean(
        _load_self_reports(spark, data_dir), PERCEIVED, DEFAULT_SENTINELS
    )


def impute_mean_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute self-reported screen time with the original, biased mean."""
    return impute.impute_mean(
        _load_self_reports(spark, data_dir), PERCEIVED, DEFAULT_SENTINELS, compat=True
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute self-reported screen time with its exact median."""
    return impute.impute_median(
        _load_self_reports(spark, data_dir), PERCEIVED, DEFAULT_SENTINELS
    )


def impute_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute self-reported screen time with one random draw from its valid range."""
    return impute.impute_random(
        _load_self_reports(spark, data_dir), PERCEIVED, DEFAULT_SENTINELS, SEED
    )


def impute_random_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute self-reported screen time with one random draw from the original range, which starts at the sentinel."""
    return impute.impute_random(
        _load_self_reports(spark, data_dir),
        PERCEIVED,
        DEFAULT_SENTINELS,
        SEED,
        compat=True,
    )


def compare_imputations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three imputations of measured screen time by t-testing each against a seeded normal sample."""
    return studies.compare_imputations(
        load_individuals(spark, data_dir), ACTUAL, DEFAULT_SENTINELS, seed=SEED
    )


def compare_imputations_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``compare_imputations`` without the sentinel bias."""
    return studies.compare_imputations(
        load_individuals(spark, data_dir),
        ACTUAL,
        DEFAULT_SENTINELS,
        seed=SEED,
        compat=False,
    )


def missingness_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the original missingness test on measured screen time."""
    return studies.missingness_test(
        load_individuals(spark, data_dir), ACTUAL, DEFAULT_SENTINELS
    )


def missingness_test_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the corrected missingness test on measured screen time."""
    return studies.missingness_test(
        load_individuals(spark, data_dir), ACTUAL, DEFAULT_SENTINELS, compat=False
    )


def row_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's row position within its subject's series."""
    return series.row_position(
        load_readings(spark, data_dir).select(*READING_KEY),
        "uuid",
        "eventid",
        drop_copies=True,
    )


def fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the app state, recording the source reading and its distance in rows."""
    app_states_df = load_readings(spark, data_dir).select(*READING_KEY, "app_is_active")
    return gaps.fill_forward(
        app_states_df, "app_is_active", "uuid", "eventid", drop_copies=True, trace=True
    )


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the battery level, then backward-fill any leading gap."""
    battery_df = load_readings(spark, data_dir).select(*READING_KEY, "battery_level")
    return gaps.fill_forward_backward(
        battery_df,
        "battery_level",
        "uuid",
        "eventid",
        DEFAULT_SENTINELS,
        drop_copies=True,
    )


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate the battery level by row position across gaps of any length."""
    battery_df = load_readings(spark, data_dir).select(*READING_KEY, "battery_level")
    return gaps.interpolate_linear(
        battery_df,
        "battery_level",
        "uuid",
        "eventid",
        DEFAULT_SENTINELS,
        drop_copies=True,
    )


def compare_gap_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw longitude with three fill methods, applying the backward fill after the forward fill."""
    return gaps.compare_gap_fills(
        load_readings(spark, data_dir),
        "raw_longitude",
        "uuid",
        "eventid",
        drop_copies=True,
    )


def compare_gap_fills_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw longitude with three independently applied fill methods."""
    readings_df = load_readings(spark, data_dir)
    return gaps.compare_gap_fills(
        readings_df, "raw_longitude", "uuid", "eventid", compat=False, drop_copies=True
    )


def _load_recoded_interviews(
    spark: SparkSession, data_dir: str, name: str, code: Column
) -> DataFrame:
    return (
        load_table(spark, data_dir, "interview_survey")
        .withColumn(name, code)
        .select("record_id", name)
    )


def _load_self_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_individuals(spark, data_dir).select("uuid", PERCEIVED)
