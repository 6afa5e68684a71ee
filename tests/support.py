"""Test helpers for comparing results, and independent reference implementations of the statistical tests."""

import importlib
import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from stratafill.session import BROADCAST_BYTES, HOT_GROUP_ROWS, INLINE_ROWS, settings
from stratafill.sources.catalog import CHANNELS, SCHEMAS, get_table_path

NAN = float("nan")
LARGE_DATA_CONF = {HOT_GROUP_ROWS: 64, BROADCAST_BYTES: 0, INLINE_ROWS: 0}


def get_reference_sql(query):
    """Return the reference SQL for a built-in query, or None if it has none."""
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def run_sql(sql, data_dir):
    """Run SQL in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(get_table_path(data_dir, name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def sql_to_pandas(sql, data_dir):
    return run_sql(f"FROM {sql}", data_dir).to_pandas()


def collect_rows(table):
    """Collect a Spark DataFrame or an Arrow table into a list of tuples."""
    arrow_table = table.toArrow() if hasattr(table, "toArrow") else table
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match, ignoring order. Floats use a relative ``tolerance``; NaN and NULL are distinct."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_rows(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        rows_match = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"


def assert_matches_sql(df, sql, data_dir):
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_same_rows(actual, expected)


def assert_same_under_every_plan(spark, build_df):
    """Assert that results match with the default config, with the large-data config, and with auto-broadcast off."""
    baseline_rows = collect_rows(build_df())
    for conf in (LARGE_DATA_CONF, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        with settings(spark, conf):
            assert_same_rows(build_df(), baseline_rows, tolerance=1e-7)


def make_readings_with_duplicates(spark):
    """Generate 20,000 synthetic readings plus 1,000 duplicates, with one upload time and half from one subject."""
    return spark.range(21_000).selectExpr(
        "if(id % 2 = 0, 'busy', string(id % 100)) AS uuid",
        "id % 20000 AS eventid",
        *(
            f"TIMESTAMP_NTZ '2024-02-05' AS {name}"
            for name in ("recorded_at", "uploaded_at")
        ),
        *(f"double(xxhash64(id % 20000, '{name}')) AS {name}" for name in CHANNELS),
    )


def capture_shuffled_rows(spark):
    """Return a context manager yielding a list that is populated on exit with each stage's shuffled row count."""
    return _capture_stage_counts(spark, lambda stage: stage.shuffleWriteRecords())


def capture_scanned_rows(spark):
    """Return a context manager yielding a list that is populated on exit with each stage's input row count."""
    return _capture_stage_counts(spark, lambda stage: stage.inputRecords())


def saved(df, path):
    """Write a DataFrame to Parquet and read it back."""
    df.write.parquet(str(path))
    return df.sparkSession.read.parquet(str(path))


@contextmanager
def _capture_stage_counts(spark, count):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    counts += [
        count(store.lastStageAttempt(stage_id))
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def _sort_key(row):
    def normalize(value):
        is_number = isinstance(value, (int, float)) and not isinstance(value, bool)
        if is_number and not float(value).is_integer():
            return f"{value:.8g}"
        return str(int(value) if is_number else value)

    return [normalize(value) for value in row]


def _is_close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance * 1e-3) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def chi_square_tail(chi2, dof):
    """Compute the chi-square upper-tail probability using the finite series for integer degrees of freedom."""
    if dof == 0 or chi2 <= 0:
        return 1.0
    half_chi2 = chi2 / 2
    powers = np.arange(dof % 2 / 2, dof / 2)
    series = sum(
        math.exp(power * math.log(half_chi2) - half_chi2 - math.lgamma(power + 1))
        for power in powers
    )
    return series + (math.erfc(math.sqrt(half_chi2)) if dof % 2 else 0.0)


def t_tail(t, dof):
    """Compute the two-sided p-value by integrating the t density after substituting t = sqrt(dof) * tan(angle)."""
    nodes, weights = np.polynomial.legendre.leggauss(40)
    edges = np.linspace(math.atan(abs(t) / math.sqrt(dof)), math.pi / 2, 400)
    half_width = (edges[1] - edges[0]) / 2
    angles = edges[:-1, None] + half_width * (nodes + 1)
    scale = (
        2
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
    )
    return float(scale * half_width * (np.cos(angles) ** (dof - 1) @ weights).sum())


def student_t_test(a, b):
    """Return the pooled-variance t statistic, degrees of freedom and p-value."""
    a = np.asarray(a, dtype=float)
    b = np.asarray(b, dtype=float)
    dof = len(a) + len(b) - 2
    variance = (a.var() * len(a) + b.var() * len(b)) / dof
    t = float((a.mean() - b.mean()) / math.sqrt(variance * (1 / len(a) + 1 / len(b))))
    return t, dof, t_tail(t, dof)


def pearson_chi_square(a, b, correction=True):
    """Return the chi-square statistic, degrees of freedom and p-value for the dense contingency table."""
    observed = pd.crosstab(a, b).to_numpy()
    if min(observed.shape) < 2:
        return 0.0, 0, 1.0
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
    dof = (observed.shape[0] - 1) * (observed.shape[1] - 1)
    deviation = np.maximum(
        np.abs(observed - expected) - (0.5 if correction and dof == 1 else 0), 0
    )
    chi2 = float((deviation**2 / expected).sum())
    return chi2, dof, chi_square_tail(chi2, dof)
