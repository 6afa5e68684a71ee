"""Validate fitted models against row-level computations, their defining equations and held-out accuracy.

The subjects and tracks simulated in this module are synthetic test data.
"""

from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from stratafill.functions.expressions import with_sql_columns
from stratafill.models.chained import ChainedImputation
from stratafill.models.diabetes import odds_ratios, score_risk
from stratafill.models.gap_forecast import fit_gap_model, score_gaps
from stratafill.models.kmeans import cluster
from stratafill.models.movement import METERS_PER_DEGREE, smooth_tracks
from stratafill.models.normal import IncompleteNormal
from stratafill.models.propensity import response_weights
from stratafill.models.regression import impute_by_regression
from stratafill.operators.linkage import STRATUM
from stratafill.operators.prevalence import DIMENSIONS
from stratafill.plans import estimates, screen_time, sensor_gaps, sensor_quality
from stratafill.plans.shared_sql import (
    PHONE_SURVEY,
    DEDUPLICATED_READINGS,
    SUBJECTS,
    recoded_interviews,
)
from stratafill.sources.catalog import load_table
from tests.support import assert_same_rows, chi_square_tail, sql_to_pandas, collect_rows

REGULAR_INTERVIEWS = f"{recoded_interviews()} WHERE sex IN (1, 2) AND imprace IS NOT NULL AND ageg5yr BETWEEN 1 AND 13"
TRACK_SCHEMA = "uuid string, eventid long, recorded_at timestamp_ntz, raw_latitude double, raw_longitude double"


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_spark(spark, pdf, schema=None):
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False), schema
    )


def log_loss(y_true, y_prob):
    return -np.log(np.where(y_true, y_prob, 1 - y_prob)).mean()


def root_mean_square(errors):
    return np.sqrt(np.mean(np.square(errors)))


def test_raked_weights_match_margins_with_one_factor_per_level(spark, data_dir):
    phone = sql_to_pandas(f"{PHONE_SURVEY} WHERE llcpwt > 0", data_dir)
    interviews = sql_to_pandas(recoded_interviews(), data_dir)
    shared_strata = (
        phone[STRATUM]
        .dropna()
        .drop_duplicates()
        .merge(interviews[STRATUM].drop_duplicates())
    )
    phone = phone.merge(shared_strata)
    interviews = interviews.merge(shared_strata)
    weights = estimates.rake_survey_weights(spark, data_dir).toPandas()
    raked = weights.merge(phone, validate="1:1")
    assert len(weights) == len(raked) == len(
        phone
    ) and raked.raked_weight.sum() == pytest.approx(phone.llcpwt.sum(), rel=1e-12)
    for key in STRATUM:
        shares = raked.groupby(key).raked_weight.sum() / raked.raked_weight.sum()
        assert (shares - interviews[key].value_counts(normalize=True)).abs().max(
            skipna=False
        ) < 1e-11
    design = pd.get_dummies(raked[STRATUM].astype(str)).to_numpy(float)
    log_factors = np.log(raked.raked_weight / raked.llcpwt)
    assert np.allclose(
        design @ np.linalg.lstsq(design, log_factors)[0], log_factors, atol=1e-10
    )


def test_odds_ratios_minimize_row_level_penalized_loss(spark, data_dir):
    rows = sql_to_pandas(REGULAR_INTERVIEWS, data_dir)
    terms = estimates.diabetes_odds_ratios(spark, data_dir).collect()
    observed_levels = {
        (name, level) for name, key in DIMENSIONS.items() for level in rows[key]
    }
    assert {term[:2] for term in terms} == observed_levels - {
        ("sex", 1),
        ("race", 1),
        ("age_band", 7),
    }
    design = np.column_stack(
        [rows[DIMENSIONS[term.dimension]] == term.level for term in terms]
    )
    outcome = rows.is_diabetic.to_numpy()
    beta = np.log([term.odds_ratio for term in terms])
    assert [term[2:4] for term in terms] == list(
        zip(design.sum(axis=0), outcome @ design)
    )
    intercept = -1.0
    for _ in range(30):
        probability = 1 / (1 + np.exp(-intercept - design @ beta))
        intercept += (outcome - probability).sum() / (
            probability * (1 - probability)
        ).sum()
    assert np.abs((probability - outcome) @ design + beta).max() < 1e-8


def test_risk_log_loss_is_comparable_to_age_band_baseline(spark, data_dir):
    phone = (
        estimates.diabetes_risk_transfer(spark, data_dir)
        .toPandas()
        .merge(sql_to_pandas(PHONE_SURVEY, data_dir), validate="1:1")
    )
    is_valid = (
        phone.sex.isin([1, 2])
        & phone.ageg5yr.isin(range(1, 14))
        & phone.imprace.isin(range(1, 7))
    )
    assert phone.scorable.equals(is_valid) and phone.risk.between(
        0, 1, "neither"
    ).equals(is_valid)
    rows = sql_to_pandas(REGULAR_INTERVIEWS, data_dir)
    rows["band_rate"] = rows.groupby("ageg5yr").is_diabetic.transform("mean")
    rows = rows.merge(
        phone.loc[is_valid, [*STRATUM, "risk"]].drop_duplicates(), validate="m:1"
    )
    assert log_loss(rows.is_diabetic, rows.risk) <= 1.02 * log_loss(
        rows.is_diabetic, rows.band_rate
    )


def test_diabetes_models_handle_no_positive_cases(spark, awkward_dir):
    non_diabetic_df = load_table(spark, awkward_dir, "interview_survey").where(
        "dibev1 = 2"
    )
    assert {row.odds_ratio for row in odds_ratios(non_diabetic_df).collect()} == {None}
    risks = (
        score_risk(load_table(spark, awkward_dir, "phone_survey"), non_diabetic_df)
        .toPandas()
        .risk.dropna()
    )
    assert risks.between(0, 0.1, "neither").all()


def test_moments_solve_likelihood_equations_and_reproduce_littles_statistic(
    spark, data_dir
):
    columns = ["age", "perceived", "actual"]
    rows = sql_to_pandas(SUBJECTS, data_dir)[columns].dropna(how="all")
    fitted = screen_time.max_likelihood_moments(spark, data_dir).toPandas()
    mean = fitted.groupby("variable_a").mean_a.first()[columns].to_numpy()
    covariance = (
        fitted.pivot(index="variable_a", columns="variable_b", values="covariance")
        .loc[columns, columns]
        .to_numpy()
    )
    mean_grad = np.zeros(3)
    cov_grad = np.zeros((3, 3))
    statistic = 0.0
    dof = -3
    patterns = rows.groupby([rows[column].notna() for column in columns])
    for mask, group in patterns:
        mask = np.array(mask)
        precision = np.linalg.inv(covariance[np.ix_(mask, mask)])
        deviations = group.to_numpy()[:, mask] - mean[mask]
        mean_grad[mask] += precision @ deviations.sum(axis=0)
        cov_grad[np.ix_(mask, mask)] += (
            precision @ deviations.T @ deviations @ precision - len(group) * precision
        )
        statistic += (
            len(group) * deviations.mean(axis=0) @ precision @ deviations.mean(axis=0)
        )
        dof += mask.sum()
    assert (
        set(fitted.n) == {len(rows)}
        and max(np.abs(mean_grad).max(), np.abs(cov_grad).max()) < 1e-7
    )
    expected = (
        len(rows),
        len(patterns),
        statistic,
        dof,
        chi_square_tail(statistic, dof),
    )
    assert_same_rows(
        screen_time.missing_completely_at_random_test(spark, data_dir), [expected]
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (None, 3.0)],
        [(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (9.0, None)],
        [(1.0, None), (2.0, None), (None, 1.0), (None, 5.0)],
        [(1.0, None), (2.0, None), (None, 1.0), (None, 5.0), (4.0, 4.0)],
    ],
    ids=["constant", "collinear", "never together", "together once"],
)
def test_moments_are_null_without_unique_mle(spark, rows):
    model = IncompleteNormal(
        spark.createDataFrame(rows, "a double, b double"), ["a", "b"]
    )
    assert {row[3:] for row in model.moments().collect()} == {(None, None)}
    assert model.little_test().select("statistic", "p_value").first() == (None, None)


def test_moments_of_complete_data_match_sample_moments(spark):
    rows = [(1.0, 2.0), (2.0, 1.0), (6.0, 9.0)]
    model = IncompleteNormal(
        spark.createDataFrame(rows, "a double, b double"), ["a", "b"]
    )
    assert np.allclose(model.mean, [3, 4]) and np.allclose(
        model.covariance, np.cov(rows, rowvar=False, bias=True)
    )
    assert_same_rows(model.little_test(), [(3, 1, 0.0, 0, 1.0)])


def test_regression_imputation_rmse_is_comparable_to_linear_baseline(spark, data_dir):
    subjects = sql_to_pandas(SUBJECTS, data_dir)
    rows = (
        screen_time.model_impute_screen_time(spark, data_dir)
        .toPandas()
        .merge(subjects, validate="1:1")
    )
    assert len(rows) == len(subjects) and np.isfinite(rows.predicted).all()
    assert rows.observed.equals(rows.perceived) and rows.filled.equals(
        rows.observed.fillna(rows.predicted)
    )
    paired = rows.dropna(subset=["perceived", "actual"])
    baseline = np.polyval(np.polyfit(paired.actual, paired.perceived, 1), paired.actual)
    assert root_mean_square(
        paired.predicted - paired.perceived
    ) <= 1.05 * root_mean_square(baseline - paired.perceived)


@pytest.mark.parametrize("perceived", ["NULL", "4D"], ids=["silent", "reporting"])
def test_regression_imputation_is_robust_to_predictor_outlier(
    spark, medium_dir, perceived
):
    subjects_df = to_spark(
        spark,
        sql_to_pandas(SUBJECTS, medium_dir)[["uuid", "age", "actual", "perceived"]],
    )
    with_outlier_df = subjects_df.union(
        spark.sql(f"SELECT 'WILD', 30, 99999D, {perceived}")
    )
    rows = impute_by_regression(
        with_outlier_df, "perceived", "uuid", ["age", "actual"]
    ).toPandas()
    paired = rows.dropna(subset=["perceived", "actual"])
    baseline = np.polyval(np.polyfit(paired.actual, paired.perceived, 1), paired.actual)
    assert root_mean_square(
        paired.predicted - paired.perceived
    ) <= 1.05 * root_mean_square(baseline - paired.perceived)
    assert rows.filled.max() == rows.perceived.max()


def test_prediction_does_not_leak_own_target(spark):
    def predict(target):
        df = spark.range(200).selectExpr(
            "id", "nullif(id % 17, 3) AS x", f"if(id = 5, {target}, sqrt(id % 17)) AS y"
        )
        return dict(
            collect_rows(
                impute_by_regression(df, "y", "id", ["x"]).select("id", "predicted")
            )
        )

    baseline, with_outlier = predict(2), predict(1000)
    assert baseline[5] == with_outlier[5] and baseline != with_outlier


def test_nonresponse_weights_make_respondents_representative(spark, data_dir):
    rows = (
        screen_time.nonresponse_weights(spark, data_dir)
        .toPandas()
        .merge(sql_to_pandas(SUBJECTS, data_dir), validate="1:1")
    )
    assert (
        rows.responded.equals(rows.perceived.notna())
        and rows.propensity.between(0, 1, "right").all()
    )
    assert np.allclose(
        rows.weight, rows.responded / rows.propensity
    ) and rows.weight.sum() == pytest.approx(len(rows), rel=1e-3)
    measured = rows.dropna(subset=["actual"])
    assert (
        abs(
            np.average(measured.actual, weights=measured.weight)
            - measured.actual.mean()
        )
        < 0.005 * measured.actual.std()
    )


@pytest.mark.parametrize(
    "answer",
    ["1D", "double(NULL)", "if(id < 90, 1D, NULL)"],
    ids=["all", "none", "separable"],
)
def test_propensities_are_valid_for_degenerate_inputs(spark, answer):
    weighted = response_weights(
        spark.range(100).selectExpr("id", f"{answer} AS y"), "y", ["id"]
    ).toPandas()
    assert (
        weighted.propensity.between(0, 1, "right").all()
        and np.isfinite(weighted.weight).all()
    )


def test_chained_imputation_corrects_missing_at_random_bias(spark):
    rng, n = np.random.default_rng(0), 4000
    x = rng.normal(size=n)
    truth = pd.DataFrame(
        {
            "id": range(n),
            "x": x,
            "y": 2 * x + rng.normal(size=n),
            "years": np.rint(30 + 5 * x + rng.normal(size=n)).astype(int),
            "kind": np.where(x + rng.normal(size=n) > 0, "high", "low"),
        }
    )
    incomplete = truth.astype({"years": "Int64"}).assign(unknown=np.nan)
    for column in ("y", "kind"):
        incomplete.loc[(x > 0) & (rng.random(n) < 0.6), column] = None
    for column in ("x", "years"):
        incomplete.loc[rng.random(n) < 0.1, column] = None
    model = ChainedImputation(
        to_spark(spark, incomplete), "id", ["x", "y", "years", "unknown"], ["kind"]
    )

    pooled = {(row.column_name, row.level): row for row in model.pooled().collect()}
    assert pooled["unknown", None].estimate is None
    for key, values in {
        ("y", None): truth.y,
        ("kind", "high"): truth.kind == "high",
    }.items():
        row = pooled[key]
        assert (
            abs(row.estimate - values.mean())
            < 2 * row.standard_error
            < abs(row.observed_mean - values.mean())
        )
        assert row.standard_error**2 == pytest.approx(
            row.within_variance + 1.2 * row.between_variance
        )
        assert (
            row.within_variance == pytest.approx(values.var() / n, rel=0.1)
            and 0 < row.missing_information < 1
        )

    completed = model.completed().drop("unknown").toPandas()
    assert (
        len(completed) == 5 * n
        and completed.notna().all(axis=None)
        and completed.years.dtype == np.int64
    )
    assert completed.y.mean() == pytest.approx(pooled["y", None].estimate)
    assert completed.y.corr(completed.x) == pytest.approx(
        truth.y.corr(truth.x), abs=0.02
    )
    # Each imputation must draw independent noise, or the standard errors would not reflect the missing data.
    assert completed.groupby("id").y.var()[incomplete.y.isna()].mean() == pytest.approx(
        1, rel=0.15
    )
    assert (
        completed.groupby("id").y.nunique().tolist()
        == np.where(incomplete.y.isna(), 5, 1).tolist()
    )


@pytest.mark.parametrize("level_terms", [3, 24])
def test_chained_imputation_reports_all_levels_and_imputes_only_observed_levels(
    spark, level_terms
):
    df = spark.range(600).selectExpr(
        "id", "id % 7 AS x", "if(id % 9 = 0, NULL, 'level ' || id % 20) AS kind"
    )
    model = ChainedImputation(
        df, "id", ["x"], ["kind"], imputations=2, sweeps=1, level_terms=level_terms
    )
    pooled = {
        row.level: row.estimate
        for row in model.pooled().where("column_name = 'kind'").collect()
    }
    shares = (
        model.completed().toPandas().kind.value_counts(normalize=True, dropna=False)
    )
    assert set(pooled) == {f"level {i}" for i in range(20)} and pooled == pytest.approx(
        shares.to_dict()
    )


def test_chained_imputation_handles_edge_case_subjects(spark, awkward_dir):
    pooled = screen_time.chained_multiple_imputation(spark, awkward_dir).toPandas()
    assert pooled.column_name.nunique() == 6 and pooled.drop(
        columns="level"
    ).notna().all(axis=None)
    assert np.allclose(pooled.dropna().groupby("column_name").estimate.sum(), 1)
    assert (
        (pooled.estimate - pooled.observed_mean).abs() < 3 * pooled.standard_error
    ).all()


def test_gap_forecast_outperforms_two_feature_baseline(spark, medium_dir):
    rows = sql_to_pandas(f"{DEDUPLICATED_READINGS} ORDER BY uuid, eventid", medium_dir)
    rows["is_gap"], rows["is_low"] = rows.raw_latitude.isna(), rows.battery_level < 0.2
    rows["after_gap"] = rows.groupby("uuid").is_gap.shift(fill_value=False)
    is_holdout = rows.uploaded_at > rows.uploaded_at.max() - pd.Timedelta(days=14)
    train_groups = rows[~is_holdout].groupby(["is_low", "after_gap"]).is_gap
    baseline = (
        ((train_groups.sum() + 1) / (train_groups.size() + 2))
        .rename("yardstick")
        .reset_index()
    )
    forecast = sensor_quality.predict_location_gaps(spark, medium_dir).toPandas()
    scored = forecast.merge(rows[is_holdout], validate="1:1").merge(baseline)
    assert (
        len(forecast) == len(scored) == is_holdout.sum()
        and scored.gap_probability.between(0, 1, "neither").all()
    )
    assert log_loss(scored.is_gap, scored.gap_probability) <= log_loss(
        scored.is_gap, scored.yardstick
    )


def test_gap_forecast_does_not_leak_current_location_or_future_readings(
    spark, awkward_dir
):
    readings_df = load_table(spark, awkward_dir, "sensor_readings").where(
        "uuid = 'BUSY'"
    )
    model = fit_gap_model(readings_df)
    original_scores = sorted(
        collect_rows(
            score_gaps(readings_df, model).select("eventid", "gap_probability")
        )
    )
    flip_nulls_sql = f"if(eventid < {original_scores[100][0]}, raw_latitude, nvl2(nanvl(raw_latitude, NULL), NULL, 1D))"
    altered_df = readings_df.selectExpr(
        "* EXCEPT (raw_latitude)", f"{flip_nulls_sql} AS raw_latitude"
    )
    altered_scores = sorted(
        collect_rows(score_gaps(altered_df, model).select("eventid", "gap_probability"))
    )
    assert (
        original_scores[:101] == altered_scores[:101]
        and original_scores[101] != altered_scores[101]
    )


def within_cluster_sum_of_squares(points, labels):
    return ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()


def test_kmeans_converges_and_outperforms_quartile_baseline(spark, data_dir):
    rows = (
        sensor_quality.cluster_subjects_by_missingness(spark, data_dir)
        .toPandas()
        .sort_values(["location_share", "uuid"])
    )
    points = rows.set_index("uuid").drop(columns="cluster_id")
    readings = sql_to_pandas(DEDUPLICATED_READINGS, data_dir)
    missing_rates = (
        readings[["raw_latitude", "battery_level", "app_is_active"]]
        .isna()
        .groupby(readings.uuid)
        .mean()
    )
    assert np.allclose(points.sort_index(), missing_rates) and set(rows.cluster_id) == {
        0,
        1,
        2,
        3,
    }
    labels = rows.cluster_id.to_numpy()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - points.groupby(labels).mean().to_numpy(), axis=2
    )
    assert (
        distances[np.arange(len(rows)), labels] - distances.min(axis=1)
    ).max() <= 0.002
    assert within_cluster_sum_of_squares(
        points, labels
    ) <= within_cluster_sum_of_squares(points, np.sort(np.arange(len(rows)) % 4))


@pytest.mark.parametrize(
    "values",
    [[0.5] * 3, [0.0, 0.0, 1.0], [0.0, 1e-9, 2e-9, 2e-9, 1.0]],
    ids=["one", "two", "in one cell"],
)
def test_kmeans_assigns_one_cluster_per_distinct_point_when_at_most_k(spark, values):
    rows = collect_rows(
        cluster(
            spark.createDataFrame(
                [(value, 0.0) for value in values], "x double, y double"
            ),
            ["x", "y"],
            4,
        )
    )
    assert len(set(rows)) == len({row[2] for row in rows}) == len(set(values))


def test_smoothed_tracks_are_accurate_with_calibrated_errors_per_subject(spark):
    rng, n = np.random.default_rng(0), 3000
    tracks = []
    for uuid, step_std in {"walker": 30, "cyclist": 300}.items():
        north, east = (
            np.cumsum(rng.normal(0, step_std, (2, n)), axis=1) / METERS_PER_DEGREE
        )
        times = pd.date_range("2024-03-09", periods=n, freq="min", unit="us")
        track = pd.DataFrame(
            {
                "uuid": uuid,
                "eventid": range(n),
                "recorded_at": times,
                "truth": 1 + north,
            }
        )
        track["raw_latitude"], track["raw_longitude"] = (
            track.truth.where(track.eventid % 20 < 12),
            (east + 360) % 360 - 180,
        )
        track.loc[105, "raw_latitude"] += 5
        track.loc[205, ["raw_latitude", "raw_longitude"]] = 0.0
        tracks.append(track)
    readings = pd.concat(tracks)
    smoothed = (
        smooth_tracks(to_spark(spark, readings.drop(columns="truth"), TRACK_SCHEMA))
        .toPandas()
        .merge(readings)
    )
    assert len(smoothed) == 2 * n and (smoothed.longitude.abs() > 179).all()
    for _, rows in smoothed.groupby("uuid"):
        assert sorted(rows.eventid[rows.false_fix]) == [105, 205]
        filled = rows[rows.status == "interpolated"]
        assert (
            0.8
            < root_mean_square(
                (filled.latitude - filled.truth) * METERS_PER_DEGREE / filled.error_m
            )
            < 1.3
        )
        assert (
            rows[rows.status == "extrapolated"]
            .sort_values("eventid")
            .error_m.is_monotonic_increasing
        )


@pytest.mark.usefixtures("either_plan")
def test_smoothing_flags_consecutive_and_endpoint_outliers_but_not_real_movement(spark):
    # Each digit is a GPS fix that many degrees north; each dash is a gap. Only the last two tracks have no outliers.
    tracks = {
        "two": "00000550-0000",
        "three": "0" * 60 + "55-5" + "0" * 60,
        "scattered": "00005790000",
        "ends": "5-00000055",
        "true between": "05550000505000000",
        "short": "050",
        "moved": "000000555555",
        "moved in hops": "00000024888888",
    }
    rows = [
        (
            uuid,
            i,
            datetime(2024, 1, 1, i // 60, i % 60),
            None if char == "-" else 40 + int(char) + i / 1e4,
            9.0,
        )
        for uuid, pattern in tracks.items()
        for i, char in enumerate(pattern)
    ]
    for row in smooth_tracks(
        spark.createDataFrame(rows, TRACK_SCHEMA).coalesce(2)
    ).collect():
        is_real_movement = row.uuid.startswith("moved")
        assert row.false_fix == (
            tracks[row.uuid][row.eventid] not in "0-" and not is_real_movement
        ), row
        assert is_real_movement or row.latitude < 40.1


def test_masked_track_segments_are_interpolated_within_error_bounds(spark, medium_dir):
    mask_sql = "pmod(hash(uuid, eventid DIV 8), 5) = 0"
    readings_df = with_sql_columns(
        load_table(spark, medium_dir, "sensor_readings"),
        raw_latitude=f"if({mask_sql}, NULL, raw_latitude)",
    )
    filled = (
        smooth_tracks(readings_df)
        .where(f"{mask_sql} AND status = 'interpolated'")
        .toPandas()
    )
    rows = filled.merge(
        sql_to_pandas(f"{DEDUPLICATED_READINGS} WHERE raw_latitude <> 0", medium_dir)
    )
    errors = (rows.latitude - rows.raw_latitude).abs() * METERS_PER_DEGREE
    assert (
        errors.median() < 10
        and rows.error_m.median() < 25
        and 0.93 < (errors < 1.96 * rows.error_m).mean() < 0.995
    )


def test_smoothing_falls_back_to_row_order_without_timestamps(spark):
    rows = [
        ("a", 1, None, 10.0, 20.0),
        ("a", 5, None, None, 20.0),
        ("a", 6, datetime(2024, 1, 1), 10.002, 20.0),
    ]
    middle = (
        smooth_tracks(spark.createDataFrame(rows, TRACK_SCHEMA))
        .where("eventid = 5")
        .first()
    )
    assert (
        middle.latitude == pytest.approx(10.001)
        and middle.status == "interpolated"
        and middle.error_m > 5
    )


@pytest.mark.usefixtures("either_plan")
def test_smoothing_handles_edge_case_readings(spark, awkward_dir):
    readings = sql_to_pandas(DEDUPLICATED_READINGS, awkward_dir)
    rows = (
        sensor_gaps.smooth_location_tracks(spark, awkward_dir)
        .toPandas()
        .merge(readings, validate="1:1")
    )
    is_observed = rows.status == "observed"
    is_located = rows.status != "unlocated"
    assert len(rows) == len(readings) and is_located.equals(
        is_observed.groupby(rows.uuid).transform("any")
    )
    assert rows.latitude[is_observed].equals(rows.raw_latitude[is_observed])
    assert (
        np.isfinite(rows[["latitude", "longitude", "error_m"]])
        .all(axis=1)
        .equals(is_located)
    )
