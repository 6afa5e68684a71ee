"""Tests for seeded sampling and for random, approximate-median and nearest-neighbour imputation."""

import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from stratafill.functions import draws
from stratafill.operators.impute import impute_random
from stratafill.operators.linkage import STRATUM
from stratafill.operators.neighbours import impute_nearest
from stratafill.operators.sampling import hot_deck, stratified_sample
from stratafill.plans import basics, estimates, linkage, screen_time
from stratafill.plans.shared_sql import (
    PHONE_SURVEY,
    SUBJECTS,
    explode_dimensions,
    recoded_interviews,
)
from stratafill.sources.catalog import PERCEIVED
from tests.support import (
    assert_same_rows,
    chi_square_tail,
    sql_to_pandas,
    collect_rows,
    run_sql,
)


@pytest.mark.parametrize("mean", [1, 31, 500])
def test_poisson_draws_match_exact_pmf(spark, mean):
    n = 40_000
    counts = dict(
        spark.range(n)
        .selectExpr(f"{draws.poisson(str(mean), 2, 'id')} AS k")
        .groupBy("k")
        .count()
        .collect()
    )
    expected = {
        k: n * math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        for k in range(2 * mean + 9)
    }
    chi2_terms = [
        (counts.get(k, 0) - e) ** 2 / e for k, e in expected.items() if e >= 5
    ]
    assert (
        None not in counts and chi_square_tail(sum(chi2_terms), len(chi2_terms)) > 0.001
    )


def test_poisson_draws_have_expected_moments_for_large_mean(spark):
    z_scores_df = spark.range(10_000).selectExpr(
        f"({draws.poisson('1e12', 2, 'id')} - 1e12) / 1e6 AS z"
    )
    assert z_scores_df.selectExpr(
        "avg(z)", "stddev(z)", "kurtosis(z)"
    ).first() == pytest.approx((0, 1, 0), abs=0.1)


def test_draws_have_expected_mean_and_variance(spark):
    exprs = [
        draws.uniform(1, "id"),
        draws.normal(1, "id"),
        *(draws.poisson(mean, 1, "id") for mean in ("0", "3", "400")),
    ]
    sample = np.array(spark.range(20_000).selectExpr(*exprs).collect())
    assert sample.mean(axis=0) == pytest.approx(
        [0.5, 0, 0, 3, 400], rel=0.015, abs=0.02
    )
    assert sample.var(axis=0) == pytest.approx([1 / 12, 1, 0, 3, 400], rel=0.04)


def test_draws_depend_on_seed_but_not_partitioning(spark):
    input_df = spark.range(300).selectExpr(
        "id", "id % 3 AS g", "if(id % 7 = 0, NULL, double(id)) AS x"
    )
    operators = [
        lambda df, seed: stratified_sample(df, "g", "id", 10, seed),
        lambda df, seed: hot_deck(
            df, df.selectExpr("g", "id AS donor"), "g", "id", "donor", seed
        ),
        lambda df, seed: impute_random(df, "x", (), seed, by="g"),
    ]
    for operator in operators:
        baseline_rows = set(collect_rows(operator(input_df, 1)))
        assert baseline_rows == set(
            collect_rows(operator(input_df.repartition(3, "x"), 1))
        )
        assert baseline_rows != set(collect_rows(operator(input_df, 2)))


def test_sampling_and_donor_selection_are_uniform(spark):
    df = spark.range(20_000).selectExpr("id", "0 AS g")
    matched_df = hot_deck(
        df,
        spark.range(20).selectExpr("0 AS g", "id * id * id AS donor"),
        "g",
        "id",
        "donor",
        1,
    )
    sample_df = stratified_sample(df, "g", "id", 10, 1)
    for buckets_df in (matched_df.select("donor"), sample_df.selectExpr("id DIV 1000")):
        counts = buckets_df.toPandas().value_counts().to_numpy()
        assert (
            len(counts) == 20
            and chi_square_tail(
                ((counts - counts.mean()) ** 2 / counts.mean()).sum(), 19
            )
            > 0.001
        )


@pytest.mark.usefixtures("either_plan")
def test_stratified_sample_includes_every_stratum(spark, awkward_dir):
    sample = estimates.stratified_survey_sample(spark, awkward_dir).toPandas()
    phone = sql_to_pandas(PHONE_SURVEY, awkward_dir)
    phone["stratum_rows"] = phone.groupby(STRATUM, dropna=False).record_id.transform(
        "size"
    )
    assert sample.record_id.is_unique and len(sample.merge(phone)) == len(sample)
    assert sample.expansion.sum() == pytest.approx(len(phone))
    for _, group in sample.sort_values("record_id").groupby(STRATUM, dropna=False):
        assert group.slot.tolist() == list(
            range(1, math.ceil(group.stratum_rows.iloc[0] / 10) + 1)
        )


@pytest.mark.usefixtures("either_plan")
def test_hot_deck_assigns_each_respondent_one_donor_from_same_stratum(
    spark, awkward_dir
):
    sql = f"""SELECT p.record_id, list([i.record_id, dibev1]) FILTER (i.record_id IS NOT NULL)
              FROM {PHONE_SURVEY} p LEFT JOIN {recoded_interviews()} i USING (sex, ageg5yr, imprace) GROUP BY ALL"""
    candidates = dict(collect_rows(run_sql(sql, awkward_dir)))
    linked_rows = collect_rows(linkage.hot_deck_linkage(spark, awkward_dir))
    assert sorted(row[0] for row in linked_rows) == sorted(candidates)
    for record_id, n_donors, *donor in linked_rows:
        assert n_donors == len(candidates[record_id] or []) and donor in (
            candidates[record_id] or [[None, None]]
        )


def test_bootstrap_standard_errors_approximate_linearized_estimates(spark, medium_dir):
    phone_counts_sql = f"(SELECT sex, ageg5yr, imprace, count(*) AS w FROM {PHONE_SURVEY} GROUP BY ALL)"
    weighted_sql = f"(FROM {recoded_interviews()} JOIN {phone_counts_sql} USING (sex, ageg5yr, imprace))"
    groups = sql_to_pandas(explode_dimensions(weighted_sql), medium_dir).groupby(
        ["dimension", "level"]
    )
    report = estimates.bootstrap_prevalence_error(spark, medium_dir).collect()
    assert len(report) == len(groups)
    for dimension, level, prevalence, std_error in report:
        group = groups.get_group((dimension, level))
        assert (
            prevalence == pytest.approx(np.average(group.is_diabetic, weights=group.w))
            and 0 <= std_error <= 1
        )
        if group.is_diabetic.sum() >= 10:
            assert std_error == pytest.approx(
                np.linalg.norm(group.w * (group.is_diabetic - prevalence))
                / group.w.sum(),
                rel=0.15,
            )


def test_random_imputation_draws_one_value_from_each_group_range(spark, awkward_dir):
    subjects = sql_to_pandas(SUBJECTS, awkward_dir)
    imputed = (
        screen_time.impute_group_random(spark, awkward_dir)
        .toPandas()
        .merge(subjects, validate="1:1")
    )
    assert len(imputed) == len(subjects) and imputed.was_missing.equals(
        imputed.perceived.isna()
    )
    assert imputed.filled[~imputed.was_missing].equals(imputed.perceived.dropna())
    fractions = []
    for _, group in imputed.groupby("age", dropna=False):
        low, high, fill_values = (
            group.perceived.min(),
            group.perceived.max(),
            group.filled[group.was_missing].unique(),
        )
        np.testing.assert_array_equal(
            group[["range_lo", "range_hi"]].drop_duplicates(), [[low, high]]
        )
        assert len(fill_values) <= 1 and all(
            low <= value <= high or np.isnan(low) for value in fill_values
        )
        fractions += [
            round((value - low) / (high - low), 9)
            for value in fill_values
            if high > low
        ]
    assert len(set(fractions)) == len(fractions) > 3


@pytest.mark.parametrize(
    ("query", "drawn_from"),
    [(basics.impute_random, "perceived"), (basics.impute_random_compat, PERCEIVED)],
)
def test_random_imputation_draws_one_value_from_column_range(
    spark, small_dir, query, drawn_from
):
    subjects = sql_to_pandas(SUBJECTS, small_dir).set_index("uuid")
    imputed = query(spark, small_dir).toPandas().set_index("uuid").loc[subjects.index]
    ((fill_value, low, high),) = (
        imputed[subjects.perceived.isna()].drop_duplicates().to_numpy()
    )
    assert (
        subjects[drawn_from].min()
        == low
        <= fill_value
        <= high
        == subjects[drawn_from].max()
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_approx_median_imputation_uses_observed_weight_near_median(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    phone = sql_to_pandas(PHONE_SURVEY, data_dir)
    imputed = (
        estimates.approx_median_weight_fill(spark, data_dir)
        .toPandas()
        .merge(phone, validate="1:1")
    )
    assert len(imputed) == len(phone) and imputed.was_missing.equals(
        ~(imputed.llcpwt > 0)
    )
    for _, group in imputed.groupby(STRATUM, dropna=False):
        valid = group.llcpwt[~group.was_missing]
        fill_values = group.weight[group.was_missing].unique()
        assert (
            (group.n_valid == len(valid)).all()
            and group.weight[valid.index].equals(valid)
            and len(fill_values) <= 1
        )
        for fill_value in fill_values:
            assert (valid == fill_value).any() if len(valid) else np.isnan(fill_value)
            assert max(
                (valid < fill_value).sum(), (valid > fill_value).sum()
            ) <= 0.51 * len(valid)


def nearest_by_brute_force(subjects):
    eligible = subjects.dropna(subset=["age", "actual"])
    donors = eligible.dropna(subset=["perceived"])
    for row in eligible[eligible.perceived.isna()].itertuples():
        unrounded = (donors.actual - row.actual).abs() + (
            donors.age - row.age
        ).abs() / 10
        distances = unrounded.map(
            lambda value: float(
                Decimal(repr(value)).quantize(Decimal("1e-6"), ROUND_HALF_UP)
            )
        )
        neighbours = donors.perceived[distances <= distances.nsmallest(5).max()]
        yield (
            (
                row.uuid,
                distances[neighbours.index].max(),
                len(neighbours),
                neighbours.mean(),
            )
            if len(neighbours)
            else (
                row.uuid,
                None,
                0,
                None,
            )
        )


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_nearest_neighbours_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = list(nearest_by_brute_force(sql_to_pandas(SUBJECTS, data_dir)))
    assert_same_rows(screen_time.impute_nearest_neighbours(spark, data_dir), expected)


@pytest.mark.parametrize(
    "donors",
    [
        [],
        [(2**31 - 1, 1e9), (-(2**31), 4.0)],
        [(30, 4 + step * 1.3e-7) for step in range(-60, 60)],
        [(30, 4.1 + step * 1.3e-7) for step in range(-8, 30)]
        + [(29, 4.0), (31, 4.0000004), (31, 4.000002)],
    ],
    ids=["none", "few and far", "closer than the precision", "ties across ages"],
)
def test_nearest_neighbours_edge_cases(spark, donors):
    rows = [
        ("asks", 30, 4.0, None),
        *((str(index), *donor, float(index)) for index, donor in enumerate(donors)),
    ]
    df = spark.createDataFrame(
        rows, "uuid string, age int, actual double, perceived double"
    )
    imputed_df = impute_nearest(df, "perceived", "actual", "age", 10).select(
        "uuid", "radius", "n_neighbours", "filled"
    )
    subjects = df.toPandas().astype({"age": float, "perceived": float})
    assert_same_rows(imputed_df, list(nearest_by_brute_force(subjects)))
