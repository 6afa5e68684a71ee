"""Check summaries, histograms, hypothesis tests and the missingness and imputation studies against reference results."""

import numpy as np
import pandas as pd
import pytest

from stratafill.functions.expressions import literal
from stratafill.functions.statistics import chi_square_p_value, t_p_value
from stratafill.operators.contingency import chi_square
from stratafill.operators.histograms import histogram
from stratafill.operators.missing import null_profile, split_sentinel
from stratafill.operators.quantiles import exact_median
from stratafill.operators.significance import adjust_p_values, t_test
from stratafill.operators.studies import (
    METHODS,
    ImputationStudy,
    MissingnessStudy,
    default_baseline,
)
from stratafill.operators.summary import flag_high
from stratafill.plans import basics, estimates, screen_time, sensor_quality
from stratafill.plans.shared_sql import (
    COMPLETE_INDIVIDUALS,
    DEDUPLICATED_READINGS,
    STORED_READINGS,
    SUBJECTS,
    contingency_cells_sql,
)
from stratafill.session import HOT_GROUP_ROWS, settings
from stratafill.sources.catalog import ACTUAL, PERCEIVED
from tests.support import (
    NAN,
    assert_same_rows,
    chi_square_tail,
    sql_to_pandas,
    pearson_chi_square,
    collect_rows,
    run_sql,
    student_t_test,
    t_tail,
)

# Frequency table (value: count) of 60 self-reported screen times. Expected results are calculated directly from it.
SCREEN_TIMES = {
    -1.0: 7,
    1.1: 1,
    2.0: 1,
    2.4: 1,
    2.5: 1,
    2.6: 2,
    2.7: 1,
    2.8: 3,
    3.0: 2,
    3.1: 2,
    3.2: 2,
    3.3: 1,
    3.4: 2,
    3.5: 2,
    3.6: 2,
    3.8: 4,
    3.9: 4,
    4.0: 2,
    4.1: 1,
    4.2: 7,
    4.3: 5,
    4.4: 1,
    4.5: 2,
    4.6: 1,
    5.1: 1,
    5.6: 1,
    6.0: 1,
}


def column(spark, values):
    return spark.createDataFrame([(value,) for value in values], "x double")


@pytest.fixture(scope="module")
def sixty(spark):
    return column(
        spark, [value for value, count in SCREEN_TIMES.items() for _ in range(count)]
    ).checkpoint()


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_p_values(spark):
    def evaluate(p_value_fn, cases):
        return (
            spark.range(1)
            .selectExpr(
                *(p_value_fn(literal(stat), literal(dof)) for stat, dof in cases)
            )
            .first()
        )

    assert evaluate(
        t_p_value, [(2.228138852, 10), (0.0, 5), (50.0, 10**6)]
    ) == pytest.approx([0.05, 1, 0], rel=1e-8, abs=0)
    assert evaluate(t_p_value, [(1.959963985, 10**12)]) == pytest.approx(
        [0.05], rel=1e-6
    )
    for t in (0.3, 2.0, 9.0):
        boundary_cases = [(t, 10**6), (t, 10**6 + 1)]
        assert evaluate(t_p_value, boundary_cases) == pytest.approx(
            [t_tail(t, 10**6)] * 2, rel=1e-8, abs=0
        )
    assert evaluate(t_p_value, [(None, 5), (1.0, 0)]) == (None, None)
    assert evaluate(
        chi_square_p_value, [(3.841458821, 1), (0.0, 0), (1390.0, 1)]
    ) == pytest.approx([0.05, 1, 0], rel=1e-8, abs=0)
    cases = [
        (statistic, dof)
        for statistic in (0.3, 4.0, 25.0)
        for dof in (1, 2, 7, 60, 3000)
    ]
    assert evaluate(t_p_value, cases) == pytest.approx(
        [t_tail(*case) for case in cases], rel=1e-9, abs=0
    )
    assert evaluate(chi_square_p_value, cases) == pytest.approx(
        [chi_square_tail(*case) for case in cases], rel=1e-9, abs=0
    )


@pytest.mark.parametrize(
    ("compat", "result", "cells"),
    [
        (True, (60, 7, 3.560377358, 0.812037016, 7, 0.0, 2, 1.0), [53, 7]),
        (False, (60, 7, 3.692452830, 0.810910569, 4, 0.0, 1, 1.0), [49, 4, 7, 0]),
    ],
)
def test_missingness_study_on_known_values(sixty, compat, result, cells):
    study = MissingnessStudy(sixty, "x", [-1.0], compat)
    assert_same_rows(study.result(), [result])
    expected = sorted(collect_rows(study.expected()))
    assert [cell[2] for cell in expected] == cells and sum(
        cell[3] for cell in expected
    ) == pytest.approx(60)
    assert set(study.table().toPandas().groupby("cell_kind").n.sum()) == {60}


@pytest.mark.parametrize(
    ("values", "compat", "result"),
    [
        ([0.1] * 7, True, (7, 0, 0.1, 0.0, 0, 0.0, 1, 1.0)),
        ([0.1] * 7 + [-1.0], False, (8, 1, 0.1, 0.0, 0, 0.0, 0, 1.0)),
        ([-1.0, -1.0, NAN], True, (2, 2, None, None, None, None, None, None)),
        ([4.0], False, (1, 0, 4.0, None, 0, 0.0, 0, 1.0)),
        ([0.0, -1.0], True, (2, 1, -1.0, 0.5**0.5, 1, 2.0, 4, chi_square_tail(2.0, 4))),
    ],
    ids=[
        "constant",
        "constant with a gap",
        "nothing known",
        "one row",
        "fill equals the sentinel",
    ],
)
def test_missingness_study_on_degenerate_columns(spark, values, compat, result):
    assert_same_rows(
        MissingnessStudy(column(spark, values), "x", [-1.0], compat).result(), [result]
    )


@pytest.mark.parametrize(
    ("compat", "mean", "least"), [(True, 3.560377358, -1.0), (False, 3.692452830, 1.1)]
)
def test_imputation_study_on_known_values(sixty, compat, mean, least):
    study = ImputationStudy(sixty, "x", [-1.0], compat=compat, draw=0.25)
    valid_rows = [
        (value,)
        for value, count in SCREEN_TIMES.items()
        for _ in range(count)
        if value != -1
    ]
    for method, fill_value in zip(METHODS, [mean, 3.8, least + (6 - least) / 4]):
        assert_same_rows(study.filled(method), valid_rows + [(fill_value,)] * 7)


def test_imputation_study_without_valid_values(spark):
    row = ImputationStudy(column(spark, [-1.0, -1.0]), "x", [-1.0]).tests().first()
    t, _, p = student_t_test(default_baseline(spark, 42).toPandas().val, [-1, -1])
    assert_same_rows([tuple(row)], [("x", 2, 2, 60, *[None] * 6, -1.0, t, p)])


def assert_imputation_results(values, baseline, compat, results):
    valid_values = values[values != -1]
    fill_values = {
        "mean": (values if compat else valid_values).sum() / len(valid_values),
        "median": valid_values.median(),
        "random": results["random"][0],
    }
    assert (
        (values if compat else valid_values).min()
        <= fill_values["random"]
        <= values.max()
    )
    for method, fill in fill_values.items():
        assert_same_rows(
            [results[method]],
            [(fill, *student_t_test(baseline, values.replace(-1, fill)))],
            tolerance=1e-8,
        )


def test_imputation_studies(spark, data_dir):
    subjects = sql_to_pandas(COMPLETE_INDIVIDUALS, data_dir)
    baseline = sql_to_pandas("baseline_sample", data_dir).val
    rows = screen_time.imputation_study(spark, data_dir).collect()
    rows += screen_time.imputation_study_corrected(spark, data_dir).collect()
    assert len(rows) == 3
    for row in rows:
        values = subjects[row.asDict().get("column_name", PERCEIVED)]
        assert (row.n, row.n_filled) == (len(values), (values == -1).sum())
        results = {
            method: (
                row[f"{method}_fill"],
                row[f"{method}_t"],
                row.dof,
                row[f"{method}_p"],
            )
            for method in METHODS
        }
        assert_imputation_results(values, baseline, "column_name" not in row, results)


@pytest.mark.parametrize(
    ("query", "compat"),
    [(basics.compare_imputations, True), (basics.compare_imputations_corrected, False)],
)
def test_imputations_against_default_baseline(spark, small_dir, query, compat):
    baseline = default_baseline(spark, 42).toPandas().val
    assert (
        len(baseline) == 60
        and abs(baseline.mean() - 3.75) < 0.5
        and abs(baseline.std() - 1.25) < 0.35
    )
    results = {row.method: row[1:] for row in query(spark, small_dir).collect()}
    assert_imputation_results(
        sql_to_pandas(COMPLETE_INDIVIDUALS, small_dir)[ACTUAL],
        baseline,
        compat,
        results,
    )


@pytest.mark.parametrize(
    ("query", "name", "compat"),
    [
        (screen_time.missingness_study, PERCEIVED, True),
        (screen_time.missingness_study_corrected, PERCEIVED, False),
        (basics.missingness_test, ACTUAL, True),
        (basics.missingness_test_corrected, ACTUAL, False),
    ],
)
def test_missingness_studies(spark, awkward_dir, query, name, compat):
    values = sql_to_pandas(COMPLETE_INDIVIDUALS, awkward_dir)[name]
    fill_value = (values if compat else values[values != -1]).sum() / (
        values != -1
    ).sum()
    imputed = values.replace(-1, fill_value)
    is_high = imputed > fill_value + imputed.std()
    chi2_result = (0.0, 2, 1.0) if compat else pearson_chi_square(values == -1, is_high)
    assert_same_rows(
        query(spark, awkward_dir).drop("n_missing"),
        [(len(values), fill_value, imputed.std(), is_high.sum(), *chi2_result)],
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, (0.157366, 1, 0.691593)),
        ({"correction": False}, (1.046636, 1, 0.306283)),
        ({"compat": True}, (1.046636, 4, chi_square_tail(1.046636, 4))),
    ],
)
def test_chi_square_on_known_table_with_empty_cell(spark, options, expected):
    rows = (
        [(False, 0.0)] * 46
        + [(False, 1.0)] * 7
        + [(True, 0.0)] * 7
        + [(True, NAN), (None, 1.0)]
    )
    result_df = chi_square(
        spark.createDataFrame(rows, "a boolean, b double"), "a", "b", **options
    )
    assert_same_rows(
        result_df.select("chi2", "dof", "p_value"), [expected], tolerance=1e-5
    )


def test_chi_square_queries(spark, data_dir):
    interviews = sql_to_pandas("interview_survey", data_dir)
    chi2, dof, p = pearson_chi_square(interviews.mracbpi2, interviews.dibev1)
    cells_sql = contingency_cells_sql(
        "(SELECT 0 AS g, mracbpi2 AS a, dibev1 AS b FROM interview_survey)"
    )
    expected = [
        (*cell[1:], dof, chi2, p)
        for cell in collect_rows(run_sql(f"FROM {cells_sql}", data_dir))
    ]
    assert_same_rows(estimates.chi_square_independence(spark, data_dir), expected)

    year_groups = interviews.dropna(subset=["sex", "dibev1"]).groupby("survey_year")
    expected = [
        (year, *pearson_chi_square(group.sex, group.dibev1))
        for year, group in year_groups
    ]
    assert_same_rows(
        basics.chi_square(spark, data_dir).select(
            "survey_year", "chi2", "dof", "p_value"
        ),
        expected,
    )
    expected = [
        (
            year,
            pearson_chi_square(group.sex, group.dibev1, False)[0],
            group.sex.nunique() * group.dibev1.nunique(),
        )
        for year, group in year_groups
    ]
    assert_same_rows(
        basics.chi_square_compat(spark, data_dir).select("survey_year", "chi2", "dof"),
        expected,
    )


def test_nonresponse_factor_tests(spark, data_dir):
    subjects = sql_to_pandas(SUBJECTS, data_dir)
    factors = {
        "gender": subjects.gender.str.strip(" ").str.lower().replace("", None),
        "phone_system": subjects.phone_system.str.strip(" ")
        .str.lower()
        .replace("", None),
        "age_decade": subjects.age // 10,
        "heavy_use": subjects.actual.dropna()
        > subjects.actual.mean() + subjects.actual.std(),
    }
    expected = []
    for name, levels in factors.items():
        levels = levels.dropna()
        is_missing = subjects.perceived.isna()[levels.index]
        expected.append(
            (
                name,
                len(levels),
                is_missing.sum(),
                levels.nunique(),
                *pearson_chi_square(is_missing, levels),
            )
        )
    assert_same_rows(screen_time.nonresponse_factor_tests(spark, data_dir), expected)


def test_t_test_queries(spark, data_dir):
    subjects = sql_to_pandas(SUBJECTS, data_dir).dropna(subset=["actual"])
    overall = student_t_test(
        sql_to_pandas("baseline_sample", data_dir).val, subjects.actual
    )
    assert_same_rows(
        basics.t_test(spark, data_dir).select("t", "dof", "p_value"), [overall]
    )
    expected = []
    for age, group in subjects.groupby("age"):
        a, b = (
            group.actual[group.phone_system.str.strip(" ").str.lower() == name]
            for name in ("android", "ios")
        )
        is_testable = len(a) and len(b) and max(a.nunique(), b.nunique()) > 1
        means = [sample.mean() if len(sample) else None for sample in (a, b)]
        if len(a) or len(b):
            expected.append(
                (
                    int(age),
                    len(a),
                    len(b),
                    *means,
                    *(student_t_test(a, b) if is_testable else [None] * 3),
                )
            )
    assert_same_rows(screen_time.t_test_by_age(spark, data_dir), expected)


def test_t_statistic_is_null_for_constant_samples_and_zero_for_equal_means(spark):
    a = spark.createDataFrame(
        [("flat", 0.1)] * 7 + [("equal", 0.1), ("equal", 0.2)], "g string, x double"
    )
    b = spark.createDataFrame(
        [("flat", 0.7)] * 9 + [("equal", 0.15)], "g string, y double"
    )
    result_df = t_test(a, "x", b, "y", by="g").select("g", "t", "dof", "p_value")
    assert_same_rows(
        result_df, [("flat", None, None, None), ("equal", 0.0, 1, 1.0)], tolerance=0
    )


def benjamini_hochberg(p_values):
    p = np.asarray(p_values)
    return [min(p_j * len(p) / (p <= p_j).sum() for p_j in p[p >= p_i]) for p_i in p]


@pytest.mark.usefixtures("either_plan")
def test_adjusted_p_values_with_ties(spark):
    p = [0.0, 1.0, *(np.random.default_rng(0).random(200) ** 3).round(2).tolist()]
    p_values_df = spark.createDataFrame(
        [*enumerate(p), (-1, None)], "id int, p_value double"
    )
    expected = [*zip(range(len(p)), p, benjamini_hochberg(p)), (-1, None, None)]
    assert_same_rows(adjust_p_values(p_values_df, "id"), expected)


def test_subject_battery_gap_tests(spark, data_dir):
    counts, results = {}, {}
    for uuid, group in (
        sql_to_pandas(DEDUPLICATED_READINGS, data_dir)
        .dropna(subset=["battery_level"])
        .groupby("uuid")
    ):
        is_low_battery = group.battery_level < 0.2
        is_gap = group.raw_latitude.isna()
        counts[uuid] = (
            len(group),
            is_low_battery.sum(),
            is_gap.sum(),
            (is_low_battery & is_gap).sum(),
        )
        if is_low_battery.nunique() == is_gap.nunique() == 2:
            results[uuid] = pearson_chi_square(is_low_battery, is_gap)[::2]
    results = {
        uuid: (*result, q)
        for (uuid, result), q in zip(
            results.items(), benjamini_hochberg([p for _, p in results.values()])
        )
    }
    expected = [
        (uuid, *subject_counts, *results.get(uuid, [None] * 3))
        for uuid, subject_counts in counts.items()
    ]
    assert_same_rows(
        sensor_quality.subject_battery_gap_tests(spark, data_dir), expected
    )


def test_histogram_of_known_values(sixty):
    assert [row.n for row in histogram(sixty, "x").orderBy("bin").collect()] == [
        7,
        0,
        0,
        1,
        2,
        11,
        13,
        22,
        2,
        2,
    ]


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        (np.arange(101) / 100, 10),
        (np.arange(101) / 100, 50),
        ([3.0, 3.0], 5),
        ([1.0, 2.0], 1),
    ],
)
def test_histogram_matches_numpy_at_bin_edges(spark, values, bins):
    counts, edges = np.histogram(values, bins)
    expected = list(
        zip(range(bins), edges.tolist(), edges[1:].tolist(), counts.tolist())
    )
    assert_same_rows(
        histogram(column(spark, [*map(float, values), NAN, None]), "x", bins),
        expected,
        tolerance=0,
    )


def test_exact_median_of_large_groups_with_pathological_distributions(spark):
    rng = np.random.default_rng(0)
    groups = {
        "odd": rng.normal(size=301),
        "even": rng.normal(size=300),
        "two clumps": np.concatenate([rng.random(150), 1e6 + rng.random(150)]),
        "mostly tied": np.concatenate([np.full(200, 0.2), rng.random(100)]),
        "wide": 10.0 ** rng.uniform(-12, 12, 200),
        "infinite": np.concatenate(
            [[np.inf, -np.inf, np.inf, 1e308, -1e308], rng.normal(size=100)]
        ),
        "constant": np.full(100, 3.3),
        None: np.array([1.0, 2.0, 3.0, 10.0]),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values.tolist(), NAN, -1.0]
    ]
    df = spark.createDataFrame(
        [*rows, ("unknown", None)], "g string, x double"
    ).checkpoint()
    expected = [
        (name, len(values), np.median(values)) for name, values in groups.items()
    ]
    with settings(spark, {HOT_GROUP_ROWS: 16}):
        assert_same_rows(
            exact_median(df, "x", [-1.0], by="g"),
            [*expected, ("unknown", 0, None)],
            tolerance=0,
        )
        assert_same_rows(
            exact_median(df.where("g = 'even'"), "x", [-1.0]),
            [expected[1][1:]],
            tolerance=0,
        )


def test_flag_high_with_explicit_center_and_on_constant_column(spark):
    flagged_df = flag_high(
        column(spark, [1.0, 2.0, 3.0, NAN, None]), "x", k=2, center=0.0
    )
    assert [row.is_high for row in flagged_df.collect()] == [
        False,
        False,
        True,
        False,
        False,
    ]
    assert flag_high(column(spark, [0.1] * 10), "x").where("is_high").isEmpty()


def test_split_sentinel_and_grouped_null_profile(spark):
    df = spark.createDataFrame(
        [("a", -1.0), ("a", NAN), (None, None), (None, 0.0)], "g string, x double"
    )
    splits = split_sentinel(df, "x", [-1.0])
    assert_same_rows(splits["sentinel"], [("a", -1.0)])
    assert_same_rows(splits["other"], [("a", NAN), (None, None), (None, 0.0)])
    assert_same_rows(
        null_profile(df, by="g"),
        [("a", "x", 2, 1, 1, True), (None, "x", 2, 1, 1, True)],
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_sketches_stay_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    readings = sql_to_pandas(STORED_READINGS, data_dir)
    quantiles = sensor_quality.approx_sensor_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 21
    for name, percentile, n, estimate in quantiles:
        values = readings[name].dropna()
        assert n == len(values) and (values == estimate).any()
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * n + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * n - 1

    gaps = readings[
        readings.raw_latitude.isna()
        & (readings.battery_level < 0.2)
        & readings.recorded_at.notna()
    ]
    dates = gaps.recorded_at.dt.normalize()
    daily_counts = sensor_quality.approx_affected_subjects(spark, data_dir).collect()
    assert len(daily_counts) == dates.nunique()
    for date, n_rows, subjects_day, subjects_week in daily_counts:
        age_days = (pd.Timestamp(date) - dates).dt.days
        assert n_rows == (age_days == 0).sum()
        assert subjects_day == pytest.approx(
            gaps.uuid[age_days == 0].nunique(), rel=0.05
        )
        assert subjects_week == pytest.approx(
            gaps.uuid[age_days.between(0, 6)].nunique(), rel=0.05
        )
