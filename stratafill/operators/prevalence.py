"""Prevalence reports and uncertainty estimates. ``strata`` is always the output of ``linkage.stratum_counts``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratafill.functions.draws import poisson
from stratafill.functions.expressions import (
    ColumnNames,
    aggregate,
    as_list,
    with_sql_columns,
    quote_identifier,
)
from stratafill.functions.recodes import LAST_AGE_BAND
from stratafill.functions.statistics import wilson_interval
from stratafill.operators.linkage import (
    IS_LINKED,
    STRATUM,
    pair_total_exprs,
    stratum_counts,
)
from stratafill.operators.reshape import to_long

DIMENSIONS = {"race": "imprace", "sex": "sex", "age_band": "ageg5yr"}
LEVEL_COLS = ["dimension", "level"]


def prevalence(
    df: DataFrame, flag_col: str, dims: Sequence[str] | Mapping[str, str]
) -> DataFrame:
    """Compute the unweighted mean of a 0/1 flag separately for each dimension, in one pass.

    ``dims`` lists columns of the same type, or maps report names to them. Returns ``dimension``, ``level``, ``n``,
    ``cases`` and ``prevalence``.
    """
    dim_cols = dims if isinstance(dims, Mapping) else {name: name for name in dims}
    long_df = to_long(
        df,
        {name: quote_identifier(column) for name, column in dim_cols.items()},
        [flag_col],
        *LEVEL_COLS,
    )
    counts = aggregate(
        long_df,
        LEVEL_COLS,
        n="count(*)",
        cases=f"count_if(boolean({quote_identifier(flag_col)}))",
    )
    return with_sql_columns(counts, prevalence="cases / n")


def explode_dimensions(strata: DataFrame) -> DataFrame:
    """Explode each stratum into one row per dimension: race, sex and age band."""
    level_exprs = {name: f"int({column})" for name, column in DIMENSIONS.items()}
    return to_long(strata, level_exprs, strata.columns, *LEVEL_COLS)


def pair_prevalence(strata: DataFrame, by: ColumnNames = ()) -> DataFrame:
    """Compute diabetes ``prevalence`` over all linked pairs without materializing them."""
    return aggregate(
        explode_dimensions(strata.filter(IS_LINKED)),
        [*as_list(by), *LEVEL_COLS],
        **pair_total_exprs(),
    )


def linked_prevalence(
    phone: DataFrame, interview: DataFrame, compat: bool = True
) -> DataFrame:
    """Recode and link the two surveys, and return their ``pair_prevalence``."""
    return pair_prevalence(stratum_counts(phone, interview, compat))


def pair_prevalence_cube(strata: DataFrame) -> DataFrame:
    """Compute pair prevalence for every combination of sex, age band and race; NULL marks a subtotal."""
    linked = with_sql_columns(
        strata.filter(IS_LINKED), **{key: f"int({key})" for key in STRATUM}
    )
    agg_exprs = [
        F.expr(f"{expr} AS {name}") for name, expr in pair_total_exprs().items()
    ]
    return linked.cube(*STRATUM).agg(*agg_exprs)


def population_prevalence(strata: DataFrame) -> DataFrame:
    """Estimate population prevalence by weighting each stratum's interview rate by its total phone survey weight."""
    estimates = aggregate(
        explode_dimensions(strata.filter(f"{IS_LINKED} AND n_weighted > 0")),
        LEVEL_COLS,
        n_phone="sum(n_weighted)",
        population="sum(weight)",
        expected_cases="sum(weight * (n_cases / n_interview))",
    )
    return with_sql_columns(estimates, prevalence="expected_cases / population")


def standardize_by_age(strata: DataFrame) -> DataFrame:
    """Compute interview rates by sex and race, both ``crude`` and standardized to the phone survey's weighted age distribution."""
    adult_strata = strata.filter(f"ageg5yr BETWEEN 1 AND {LAST_AGE_BAND}")
    weighted_strata = with_sql_columns(
        adult_strata, standard="sum(weight) OVER (PARTITION BY ageg5yr)"
    ).filter(
        "standard > 0 AND n_interview > 0 AND sex IS NOT NULL AND imprace IS NOT NULL"
    )
    return aggregate(
        with_sql_columns(weighted_strata, sex="int(sex)", imprace="int(imprace)"),
        ["sex", "imprace"],
        n="sum(n_interview)",
        crude="sum(n_cases) / sum(n_interview)",
        standardized="sum(standard * (n_cases / n_interview)) / sum(standard)",
        n_bands="int(count(*))",
    )


def wilson_intervals(strata: DataFrame, z: float = 1.96) -> DataFrame:
    """Compute Wilson confidence intervals for pair prevalence.

    Pairs are not independent: each interview is counted once per matching phone row. The interval therefore uses
    Kish's effective sample size for the interviews under those weights.
    """
    n_pairs_expr = "sum(double(n_phone) * n_interview)"
    level_stats = aggregate(
        explode_dimensions(strata.filter(IS_LINKED)),
        LEVEL_COLS,
        n_respondents="sum(n_interview)",
        prevalence=pair_total_exprs()["prevalence"],
        n_effective=f"pow({n_pairs_expr}, 2) / sum(pow(n_phone, 2) * n_interview)",
    )
    low, high = wilson_interval("prevalence", "n_effective", z)
    return with_sql_columns(level_stats, ci_low=low, ci_high=high)


def bootstrap_errors(
    strata: DataFrame, n_resamples: int = 400, seed: int = 42
) -> DataFrame:
    """Compute pair ``prevalence`` and its ``standard_error`` by resampling the interviews with replacement.

    Uses the Poisson bootstrap, in which each interview is sampled a Poisson(1) number of times. Interviews
    with the same stratum and outcome are interchangeable, so n of them need only one Poisson(n) draw, and the
    cost of resampling is independent of survey size.
    """

    def resampled_count_expr(count_col: str, outcome: str) -> str:
        return f"if(resample = 0, {count_col}, {poisson(count_col, seed, 'resample', outcome, *STRATUM)})"

    linked = with_sql_columns(
        strata.filter(IS_LINKED), n_others="n_interview - n_cases"
    )
    repartitioned = linked.repartition(
        strata.sparkSession.sparkContext.defaultParallelism, *STRATUM
    )
    replicated = with_sql_columns(
        repartitioned, resample=f"explode(sequence(0, {n_resamples}))"
    )
    resampled = with_sql_columns(
        replicated,
        n_cases=resampled_count_expr("n_cases", "true"),
        n_others=resampled_count_expr("n_others", "false"),
    )
    estimates = aggregate(
        explode_dimensions(resampled),
        [*LEVEL_COLS, "resample"],
        share="try_divide(sum(double(n_phone) * n_cases), sum(double(n_phone) * (n_cases + n_others)))",
    )
    return aggregate(
        estimates,
        LEVEL_COLS,
        prevalence="max(share) FILTER (WHERE resample = 0)",
        standard_error="stddev_samp(share) FILTER (WHERE resample > 0)",
    )
