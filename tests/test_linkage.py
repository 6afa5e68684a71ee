"""Tests for code crosswalks, survey linkage and related jobs."""

import json
import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from stratafill.functions.recodes import indicator, recode_age_band, recode_race
from stratafill.jobs.linkage import (
    report_saved_pairs,
    run_linkage,
    run_snapshot,
    snapshot_inputs,
)
from stratafill.jobs.validation import validate_survey
from stratafill.jobs.yearly import YearlyPrevalence
from stratafill.operators.linkage import link_surveys, stratum_counts, with_long_counts
from stratafill.operators.prevalence import pair_prevalence, prevalence
from stratafill.operators.rules import apply_rules
from stratafill.plans import coding, coding_sql, linkage_sql
from stratafill.session import settings
from stratafill.sources.catalog import load_table, get_table_path
from stratafill.sources.layouts import INTERVIEW_CSV
from stratafill.sources.lines import parse_csv
from tests.awkward_tables import HEADER
from tests.support import NAN, assert_matches_sql, assert_same_rows, collect_rows

RACE_CODE_MAP = {1: 1, 2: 2, 6: 3, 7: 3, 12: 3, 3: 4, 16: 6, 17: 6}

# Synthetic respondents. Two interviews match the last valid phone row; each file ends with a malformed line.
INTERVIEW_FILE = [
    HEADER,
    "2,1,12,66,1",
    "1,2,12,21,2",
    "2,1,3,69,7",
    "1,1,0,52,2",
    "1,1,12,refused,2",
]
PHONE_FILE = [
    '{"SEX":1.0,"_AGEG5YR":10.0,"_IMPRACE":1.0,"_LLCPWT":80.25}',
    '{"SEX":2.0,"_AGEG5YR":10.0,"_IMPRACE":1.0,"_LLCPWT":171.0123456789}',
    '{"SEX":2.0,"_AGEG5YR":10.0,"_IMPR',
]
EXPECTED_REPORT = [
    ("race", 1, 2, 1, 0.5),
    ("sex", 2, 2, 1, 0.5),
    ("age_band", 10, 2, 1, 0.5),
]


@pytest.fixture
def survey_files(tmp_path):
    (tmp_path / "phone.json").write_text("\n".join(PHONE_FILE))
    (tmp_path / "interview.csv").write_text("\n".join(INTERVIEW_FILE))
    return str(tmp_path / "phone.json"), str(tmp_path / "interview.csv")


def read_part_file_lines(directory):
    return [
        line
        for part_file in sorted(directory.glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


def test_recode_race_maps_all_code_pairs(spark):
    codes = [None, *range(-1, 21)]
    pairs_df = spark.createDataFrame(
        [(origin, race) for origin in codes for race in codes], "origin int, race int"
    )
    recoded_df = pairs_df.select(
        "*", recode_race("origin", "race"), recode_race("origin", "race", compat=False)
    )
    for origin, race, compat_code, corrected_code in recoded_df.collect():
        if origin is None or race is None:
            assert compat_code is None and corrected_code is None
            continue
        assert compat_code == (
            RACE_CODE_MAP.get(race, 5) if 1 <= origin <= 8 or origin == 12 else 5
        )
        assert corrected_code == (
            5
            if 0 <= origin <= 11
            else RACE_CODE_MAP.get(race) if origin == 12 else None
        )


def test_recode_age_band_maps_all_ages(spark):
    lower_bounds = [18, *range(25, 85, 5)]
    recoded_df = spark.range(-1, 121).select(
        "id", recode_age_band("id"), recode_age_band("id", compat=False)
    )
    for age, compat_code, corrected_code in recoded_df.collect():
        band = sum(age >= bound for bound in lower_bounds)
        assert corrected_code == (band or None)
        assert compat_code == (band or (14 if 7 <= age <= 9 else -1))


def test_recodes_accept_string_and_double_columns(spark):
    df = spark.createDataFrame(
        [("07", 24.9), ("refused", NAN), (None, None)],
        "`as.text` string, as_double double",
    )
    recoded_df = df.select(
        recode_age_band("as.text"), recode_age_band("as_double"), indicator("as_double")
    )
    assert [tuple(row) for row in recoded_df.collect()] == [
        (14, 1, 0),
        (None, None, 0),
        (None, None, 0),
    ]


def test_prevalence_includes_all_answers_in_denominator(spark):
    answers_df = spark.createDataFrame(
        [(1, 1), (1, 2), (1, 3), (1, None), (2, 7)], "sex int, answer int"
    )
    report_df = prevalence(
        answers_df.withColumn("yes", indicator("answer")), "yes", ["sex"]
    )
    assert_same_rows(report_df, [("sex", 1, 4, 1, 0.25), ("sex", 2, 1, 0, 0.0)])


@pytest.mark.usefixtures("either_plan")
def test_linkage_is_many_to_many_and_missing_keys_never_match(spark):
    left_df = spark.createDataFrame(
        [(1.0,)] * 200 + [(1.5,), (NAN,), (None,)], "code double"
    )
    right_df = spark.createDataFrame(
        [(1.0, "a"), (1.0, "b"), (NAN, "c"), (None, "d")], "code double, tag string"
    )
    assert Counter(collect_rows(link_surveys(left_df, right_df, "code"))) == {
        (1.0, "a"): 200,
        (1.0, "b"): 200,
    }


def test_high_fanout_linkage_is_split_across_partitions(spark):
    df = spark.range(0, 6000, 1, 1).selectExpr("id DIV 5999 AS code")
    partition_sizes_df = (
        link_surveys(df, df, "code")
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert partition_sizes_df.selectExpr("sum(count)", "max(count) <= 1e7").first() == (
        5999**2 + 1,
        True,
    )


def test_large_unmatched_stratum_adds_no_partitions(spark):
    left_df = spark.range(0, 200_000, 1, 2).selectExpr("id % 2 AS code")
    right_df = spark.range(20_000).selectExpr("least(id, 2) AS code")
    partition_ids_df = link_surveys(left_df, right_df, "code").selectExpr(
        "spark_partition_id() AS task"
    )
    assert partition_ids_df.selectExpr("count(*)", "count(DISTINCT task)").first() == (
        200_000,
        2,
    )


def test_saved_pairs_include_requested_extra_columns(spark, awkward_dir, tmp_path):
    paths = [
        get_table_path(awkward_dir, name)
        for name in ("phone_survey", "interview_pilot")
    ]
    report_df = run_linkage(
        spark,
        *paths,
        save=True,
        output=str(tmp_path),
        loaded=True,
        keep=["record_id", "age_p"],
    )
    assert (
        read_part_file_lines(tmp_path)[0]
        == "SEX,_AGEG5YR,_IMPRACE,_LLCPWT,DIBEV1,phone_record_id,interview_record_id,age_p"
    )
    assert_same_rows(report_saved_pairs(spark, str(tmp_path)), report_df)
    with pytest.raises(ValueError, match="height"):
        run_linkage(
            spark, *paths, save=True, output=str(tmp_path), loaded=True, keep=["height"]
        )


def test_report_only_run_stores_only_counts_and_logs_quarantine_path(
    spark, survey_files, tmp_path, caplog
):
    (tmp_path / "interview.csv").write_text(
        "\n".join([*INTERVIEW_FILE, HEADER, *INTERVIEW_FILE[-2:] * 500])
    )
    assert_same_rows(run_linkage(spark, *survey_files), EXPECTED_REPORT)
    path = re.search(r"502 interview lines are bad; see (\S+)", caplog.text).group(1)
    assert Counter(row.bad_line for row in spark.read.json(path).collect()) == {
        HEADER: 1,
        INTERVIEW_FILE[-1]: 501,
    }
    assert (
        parse_csv(spark, survey_files[1], INTERVIEW_CSV.schema)
        .stored(lambda df: df, ["SEX"])
        .count()
        == 4
    )


def test_pair_counts_can_exceed_64_bits(spark):
    schema = "sex double, ageg5yr double, imprace double, n_phone long, n_interview long, n_cases long"
    strata_df = spark.createDataFrame(
        [(1.0, 1.0, 1.0, 10**12, 4 * 10**11, 10**11)], schema
    )
    assert pair_prevalence(strata_df).first()[2:] == (
        Decimal(4 * 10**23),
        Decimal(10**23),
        0.25,
    )
    with settings(spark, {"spark.sql.ansi.enabled": False}), pytest.raises(
        PySparkException, match="fit 64 bits"
    ):
        with_long_counts(pair_prevalence(strata_df)).collect()


def test_job_saves_pairs_quarantines_bad_lines_and_resumes(
    spark, survey_files, tmp_path
):
    output_dir = tmp_path / "pairs"
    quarantine_dir = tmp_path / "quarantine"
    for _ in range(2):
        report_df = run_linkage(
            spark,
            *survey_files,
            save=True,
            output=str(output_dir),
            quarantine=str(quarantine_dir),
        )
    assert_same_rows(report_df, EXPECTED_REPORT)
    assert sorted(read_part_file_lines(output_dir)) == [
        "2.0,10.0,1.0,171.0123456789,1",
        "2.0,10.0,1.0,171.0123456789,7",
        "SEX,_AGEG5YR,_IMPRACE,_LLCPWT,DIBEV1",
    ]
    assert_same_rows(report_saved_pairs(spark, str(output_dir)), EXPECTED_REPORT)
    for survey, name, line in [
        ("phone", "phone.json", PHONE_FILE[-1]),
        ("interview", "interview.csv", INTERVIEW_FILE[-1]),
    ]:
        assert [
            json.loads(text) for text in read_part_file_lines(quarantine_dir / survey)
        ] == [{"file_name": name, "bad_line": line}]


@pytest.mark.parametrize(
    ("name", "content", "column"),
    [
        ("interview.csv", "SEX,MRACBPI2,HISPAN_I,DIBEV1\n1,1,12,2", "AGE_P"),
        ("phone.json", '{"SEX":1,"_AGEG5YR":2}', "_IMPRACE"),
    ],
)
def test_job_error_names_missing_source_column(
    spark, survey_files, tmp_path, name, content, column
):
    (tmp_path / name).write_text(content)
    with pytest.raises(ValueError, match=column):
        run_linkage(spark, *survey_files)


def test_job_accepts_snapshots_as_input(spark, survey_files, awkward_dir, tmp_path):
    snapshot_dirs = str(tmp_path / "saved" / "phone"), str(
        tmp_path / "saved" / "interview"
    )
    survey_dfs = load_table(spark, awkward_dir, "phone_survey"), load_table(
        spark, awkward_dir, "interview_survey"
    )
    snapshots = snapshot_inputs(*survey_dfs, str(tmp_path / "saved"), n=30)
    assert_same_rows(
        run_linkage(spark, *snapshot_dirs),
        pair_prevalence(stratum_counts(snapshots["phone"], snapshots["interview"])),
    )
    run_snapshot(spark, *survey_files, str(tmp_path / "saved"))
    assert_same_rows(run_linkage(spark, *snapshot_dirs), EXPECTED_REPORT)


@pytest.mark.parametrize("name", ["recode_by_rules", "validate_survey_codes"])
def test_small_edge_case_rule_and_code_tables_are_inlined_correctly(
    spark, awkward_dir, name
):
    assert_matches_sql(
        getattr(coding, name)(spark, awkward_dir),
        getattr(coding_sql, name.upper()),
        awkward_dir,
    )


def test_rule_table_requires_bounds_for_every_field(spark, awkward_dir):
    with pytest.raises(ValueError, match="sex_lo"):
        apply_rules(
            load_table(spark, awkward_dir, "interview_survey"),
            load_table(spark, awkward_dir, "recode_rules"),
            ["sex"],
        )


def test_validation_writes_accepted_and_rejected_rows(spark, tmp_path):
    survey_df = spark.createDataFrame(
        [(1, 2.0, NAN), (2, 6.5, 9.0), (3, None, 1.0)], "id int, a double, b double"
    )
    codes_df = spark.createDataFrame(
        [("a", 2), ("a", 6), ("b", 1)], "field_name string, code_value int"
    )
    with pytest.raises(ValueError, match="'c'"):
        validate_survey(survey_df, codes_df, ["a", "c"], str(tmp_path / "out"))
    report_df = validate_survey(survey_df, codes_df, ["a", "b"], str(tmp_path / "out"))
    assert_same_rows(report_df, [("a", 1, 1, 1, 1), ("b", 1, 1, 1, 1)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "verdict=accepted")).select("id"),
        [(1,), (3,)],
    )
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "verdict=rejected"))
    assert_same_rows(rejected_df.select("id", "invalid_fields"), [(2, ["a", "b"])])


def test_yearly_refresh_rewrites_only_affected_years_and_recovers_from_interruption(
    spark, awkward_dir, tmp_path, monkeypatch
):
    survey_dfs = load_table(spark, awkward_dir, "phone_survey"), load_table(
        spark, awkward_dir, "interview_survey"
    )
    is_late = "survey_year = 2020 AND year(received_at) > 2020"
    late_dfs = [df.filter(is_late) for df in survey_dfs]
    report = YearlyPrevalence(spark, str(tmp_path))
    report.take_in(*(df.filter(f"NOT ({is_late})") for df in survey_dfs), "first")
    initial_rows = collect_rows(report.table.read())

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(report.table, "upsert", raise_interrupted)
        report.take_in(*late_dfs, "late")
    assert_same_rows(report.table.read(), initial_rows)
    for _ in range(2):
        report.take_in(*late_dfs, "late")
    assert_matches_sql(
        with_long_counts(report.table.read()),
        linkage_sql.YEARLY_PREVALENCE_REFRESH,
        awkward_dir,
    )
    rewritten_df = spark.read.parquet(
        str(tmp_path / "report" / "versions-*[12]-*[12]-*")
    )
    assert collect_rows(rewritten_df.select("survey_year").distinct()) == [(2020,)]
