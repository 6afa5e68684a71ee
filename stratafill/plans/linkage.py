"""Record linkage between the two surveys and diabetes prevalence reports over the linked pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafill.jobs.linkage import report_saved_pairs, run_linkage, run_record_linkage
from stratafill.jobs.yearly import YearlyPrevalence
from stratafill.operators import linkage
from stratafill.operators.linkage import PHONE_ANSWERS, STRATUM, with_long_counts
from stratafill.operators.prevalence import pair_prevalence, pair_prevalence_cube
from stratafill.operators.sampling import hot_deck
from stratafill.plans._inputs import SEED, load_strata, load_surveys
from stratafill.session import make_scratch_path
from stratafill.sources.catalog import get_table_path
from stratafill.sources.layouts import PAIRS_CSV

KEY_SETS = {
    "sex": ["sex"],
    "sex_band": ["sex", "ageg5yr"],
    "sex_race": ["sex", "imprace"],
    "sex_band_race": STRATUM,
}


def linked_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute diabetes prevalence by race, sex and age band over all linked pairs."""
    return with_long_counts(pair_prevalence(load_strata(spark, data_dir)))


def linked_prevalence_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linked prevalence with all Hispanic origins coded as Hispanic and minors excluded."""
    return with_long_counts(pair_prevalence(load_strata(spark, data_dir, compat=False)))


def prevalence_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linked prevalence for every combination of sex, age band and race, with all subtotals."""
    return with_long_counts(pair_prevalence_cube(load_strata(spark, data_dir)))


def linkage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and pairs per stratum to show the join cardinality and unmatched respondents."""
    return with_long_counts(linkage.link_coverage(load_strata(spark, data_dir)))


def linkage_key_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare linked prevalence across subsets of the join keys."""
    return with_long_counts(
        linkage.key_sensitivity(load_strata(spark, data_dir), KEY_SETS)
    )


def linked_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the full surveys, aggregating identical pairs into counts."""
    return linkage.counted_pairs(*load_surveys(spark, data_dir)).select(
        "record_id", *PHONE_ANSWERS, "dibev1", "n_pairs"
    )


def hot_deck_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each phone respondent's diabetes answer from a random donor interview in the same stratum."""
    phone_df, interview_df = load_surveys(spark, data_dir)
    donors = linkage.harmonize_survey(interview_df).selectExpr(
        *STRATUM, "record_id AS donor_id", "dibev1"
    )
    linked = hot_deck(phone_df, donors, STRATUM, "record_id", "donor_id", SEED)
    return linked.select("record_id", "n_donors", "donor_id", "dibev1")


def linked_pairs_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all linked pairs of phone respondents and pilot interviews to CSV and read them back."""
    return PAIRS_CSV.read(spark, _save_pilot_pairs(spark, data_dir))


def linked_records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pilot pairs to CSV with both respondents' IDs and all other columns, and read them back."""
    phone_path = get_table_path(data_dir, "phone_survey")
    pilot_path = get_table_path(data_dir, "interview_pilot")
    return run_record_linkage(
        spark, phone_path, pilot_path, make_scratch_path(spark, "records")
    )


def prevalence_from_saved_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the pilot pairs, then compute prevalence using only the saved files."""
    return report_saved_pairs(spark, _save_pilot_pairs(spark, data_dir))


def yearly_prevalence_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store prevalence by survey year from on-time rows, then refresh it with late-arriving rows."""
    phone_df, interview_df = load_surveys(spark, data_dir)
    report = YearlyPrevalence(spark, make_scratch_path(spark, "yearly-prevalence"))
    batch_filters = {
        "in time": "year(received_at) <= survey_year",
        "late": "year(received_at) > survey_year",
    }
    for batch_id, predicate in batch_filters.items():
        report.take_in(
            phone_df.filter(predicate), interview_df.filter(predicate), batch_id
        )
    return with_long_counts(report.table.read())


def _save_pilot_pairs(spark: SparkSession, data_dir: str) -> str:
    output_path = make_scratch_path(spark, "pairs")
    phone_path = get_table_path(data_dir, "phone_survey")
    pilot_path = get_table_path(data_dir, "interview_pilot")
    run_linkage(
        spark, phone_path, pilot_path, save=True, output=output_path, loaded=True
    )
    return output_path
