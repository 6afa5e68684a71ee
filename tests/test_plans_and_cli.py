"""Tests for physical query plans, the shared directory, and the CLI."""

import re
from types import SimpleNamespace

import pytest

from stratafill import cli
from stratafill.functions.expressions import literal
from stratafill.operators.linkage import with_long_counts
from stratafill.plans import (
    linkage_sql,
    sensor_gaps_sql,
    sensor_quality_sql,
    transfers_sql,
)
from stratafill.plans.directory import all_queries
from stratafill.session import make_scratch_path, get_shared_dir
from stratafill.sources.catalog import SCHEMAS, load_table, get_table_path
from stratafill.sources.layouts import SENSOR_CSV
from tests.awkward_tables import FREE_TEXT, SUBJECTS
from tests.support import assert_matches_sql

QUERIES = all_queries()


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("linked_prevalence", 2),
        ("harmonize_survey", 0),
        ("recode_by_rules", 0),
        ("linked_pair_counts", 0),
        ("diabetes_risk_transfer", 0),
        ("impute_group_mean", 0),
        ("gap_fill_comparison", 1),
        ("fill_forward_all_channels", 1),
        ("location_gap_runs", 1),
    ],
)
def test_core_queries_run_in_jvm_with_expected_shuffle_count(
    spark, small_dir, capsys, name, shuffles
):
    plan = get_query_plan(QUERIES[name](spark, small_dir), capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir, capsys):
    plan = get_query_plan(QUERIES["linked_prevalence"](spark, small_dir), capsys)
    assert (
        "ReadSchema: struct<sex:double,ageg5yr:double,imprace:double>" in plan
        and "Join" not in plan
    )
    assert "LessThan(battery_level,0.2)" in get_query_plan(
        QUERIES["filter_missing_below"](spark, small_dir), capsys
    )


def test_sql_literals_round_trip(spark):
    values = [
        *FREE_TEXT,
        *SUBJECTS,
        "${spark.app.name}",
        -(2**63),
        0.1 + 0.2,
        float("inf"),
        True,
        None,
        [[1.5], []],
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def mock_cluster_session(conf):
    """Return a mock cluster session and a list that records the checkpoint directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_scratch_files_and_checkpoints_use_configured_dir():
    session, checkpoint_dirs = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    first = make_scratch_path(session, "a")
    second = make_scratch_path(session, "a")
    assert (
        first.startswith("hdfs:///shared/")
        and first != second
        and set(checkpoint_dirs) == {"hdfs:///shared"}
    )


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_cluster_session({})[0])


def test_cli_lists_every_query(capsys):
    cli.main(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


@pytest.fixture
def run(spark, monkeypatch, tmp_path):
    """Return a function that runs a CLI command in the test session and returns its result DataFrames by name."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main([*args, "--results", str(tmp_path / "results")])
        return {
            result_dir.name: spark.read.parquet(str(result_dir))
            for result_dir in (tmp_path / "results").iterdir()
        }

    return run_command


def test_cli_links_loaded_surveys(run, small_dir):
    results = run(
        "link",
        get_table_path(small_dir, "phone_survey"),
        get_table_path(small_dir, "interview_survey"),
        "--loaded",
        "--no-compat",
    )
    assert_matches_sql(
        with_long_counts(results["result"]),
        linkage_sql.LINKED_PREVALENCE_CORRECTED,
        small_dir,
    )


@pytest.mark.parametrize(
    ("command", "sql"),
    [
        ("query linked_prevalence {data}", linkage_sql.LINKED_PREVALENCE),
        (
            "stream linked_prevalence {out} {phone_survey} {interview_survey}",
            linkage_sql.LINKED_PREVALENCE,
        ),
        (
            "refresh-years {phone_survey} {interview_survey} first {out}",
            linkage_sql.YEARLY_PREVALENCE_REFRESH,
        ),
        (
            "merge {sensor_readings} {sensor_revisions} {out}",
            sensor_gaps_sql.MERGE_SENSOR_REVISIONS,
        ),
        (
            "export {phone_survey} parquet {out} --layout phone",
            transfers_sql.PHONE_JSON_EXPORT,
        ),
    ],
    ids=["query", "stream", "refresh-years", "merge", "export"],
)
def test_cli_commands_are_idempotent(run, small_dir, tmp_path, command, sql):
    paths = {name: get_table_path(small_dir, name) for name in SCHEMAS}
    args = [
        token.format(data=small_dir, out=tmp_path / "out", **paths)
        for token in command.split()
    ]
    run(*args)
    assert_matches_sql(with_long_counts(run(*args)["result"]), sql, small_dir)


def test_cli_reports_gaps_from_csv_with_source_channel_names(
    spark, run, small_dir, tmp_path
):
    SENSOR_CSV.export(
        load_table(spark, small_dir, "sensor_readings"), str(tmp_path / "csv")
    )
    column_args = [
        "--column",
        "location:raw_latitude",
        "--other",
        "lf_measurements:battery_level",
    ]
    results = run("gap-report", str(tmp_path / "csv"), "--format", "csv", *column_args)
    assert_matches_sql(
        results["result"], sensor_quality_sql.LOW_BATTERY_GAP_REPORT, small_dir
    )


@pytest.mark.parametrize(
    ("command", "names"),
    [
        (
            "imputation-study",
            {
                "profile",
                "tests",
                "histograms",
                "filled_by_mean",
                "filled_by_median",
                "filled_by_random",
            },
        ),
        ("missingness-study", {"result", "table", "expected"}),
    ],
)
def test_cli_writes_all_study_results(run, small_dir, command, names):
    results = run(command, get_table_path(small_dir, "individuals"))
    assert set(results) == names and not any(
        result_df.isEmpty() for result_df in results.values()
    )


def test_cli_reports_missing_column(run, small_dir, capsys):
    with pytest.raises(SystemExit, match="1"):
        run(
            "gap-fills",
            get_table_path(small_dir, "sensor_readings"),
            "--column",
            "altitude",
        )
    assert "lacks the required columns ['altitude']" in capsys.readouterr().err
