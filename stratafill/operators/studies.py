"""Two studies of a column with sentinels: the effect of imputation, and the association of missingness with heavy use.

Both drop incomplete rows first and then treat only the sentinels as missing. ``compat=True`` keeps the
original formulas, including their known flaws, so that earlier results can be reproduced.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession

from stratafill.functions.draws import normal, uniform
from stratafill.functions.expressions import (
    ColumnNames,
    aggregate,
    as_list,
    with_sql_columns,
    literal,
    sql_literals,
    quote_identifier,
    quote_identifiers,
)
from stratafill.functions.missing import Sentinels, is_sentinel, observed
from stratafill.functions.statistics import (
    SampleStats,
    pooled_t,
    clamped_mean,
    sum_of_squares,
    t_p_value,
)
from stratafill.operators.contingency import Contingency
from stratafill.operators.histograms import panel_histograms
from stratafill.operators.impute import point_in_range_expr
from stratafill.operators.joins import with_scalars
from stratafill.operators.missing import drop_incomplete
from stratafill.operators.quantiles import exact_median
from stratafill.operators.reshape import literal_rows, to_long, add_missing_labels
from stratafill.operators.summary import mean_expr

METHODS = ("mean", "median", "random")

# The default comparison sample: daily screen hours in the general population.
BASELINE_SIZE = 60
BASELINE_MEAN = 3.75
BASELINE_STDDEV = 1.25
ORIGINAL_BINS, COMPARED_BINS = 10, 5

_FILLS_SCHEMA = """column_name string, n bigint, n_filled bigint, valid_mean double, valid_squares double,
    mean_fill double, random_fill double, median_fill double"""
_MOMENTS_SCHEMA = "n bigint, n_missing bigint, fill_value double, stddev double"


def default_baseline(spark: SparkSession, seed: int) -> DataFrame:
    """Generate a seeded normal sample in column ``val``, used when no baseline is provided."""
    sample_expr = (
        f"{literal(BASELINE_MEAN)} + {literal(BASELINE_STDDEV)} * {normal(seed, 'id')}"
    )
    return spark.range(BASELINE_SIZE).selectExpr(f"{sample_expr} AS val")


def _valid_moments(df: DataFrame, col: str, sentinels: Sentinels) -> dict[str, str]:
    valid_expr = observed(df, col, sentinels)
    return {
        "n": "count(*)",
        "n_filled": f"count_if({is_sentinel(col, sentinels)})",
        "valid_mean": clamped_mean(valid_expr),
        "valid_squares": sum_of_squares(valid_expr),
    }


def _imputed_moments(fill_expr: str) -> SampleStats:
    """Derive the imputed column's moments from ``_valid_moments``, avoiding a second pass."""
    mean_diff = f"(coalesce(valid_mean, {fill_expr}) - {fill_expr})"
    valid_fraction = "try_divide(n - n_filled, n)"
    sum_squares = f"(coalesce(valid_squares, 0) + n_filled * {valid_fraction} * pow({mean_diff}, 2))"
    return SampleStats(
        "n", f"({fill_expr} + {valid_fraction} * {mean_diff})", sum_squares
    )


class ImputationStudy:
    """Compare imputing the sentinels in one or more columns with the mean, the median and a single random value.

    Args:
        baseline_df: The comparison sample, in column ``val``. Defaults to ``default_baseline``.
        compat: Include the sentinels in the mean's numerator and in the range of the random fill value.
        draw: Relative position of the random fill value in that range, from 0 to 1. Overrides the seeded draw.
    """

    def __init__(
        self,
        df: DataFrame,
        col: ColumnNames,
        sentinels: Sentinels,
        baseline_df: DataFrame | None = None,
        seed: int = 42,
        compat: bool = True,
        draw: float | None = None,
    ) -> None:
        self.df = df
        self.cols = as_list(col)
        self.sentinels = sentinels
        self.compat = compat
        self.complete = drop_incomplete(df)
        self.baseline = (
            default_baseline(df.sparkSession, seed)
            if baseline_df is None
            else baseline_df
        )
        self._draw = uniform(seed, "column_name") if draw is None else literal(draw)

    @property
    def fills(self) -> DataFrame:
        """The three fill values and the moments of the valid values, per ``column_name``."""
        return literal_rows(self.df.sparkSession, self._fill_rows, _FILLS_SCHEMA)

    @cached_property
    def _fill_rows(self) -> list[Row]:
        unpivoted_df = to_long(self.complete, self.cols)
        range_input = observed(
            unpivoted_df, "value", () if self.compat else self.sentinels
        )
        agg_exprs = {
            **_valid_moments(unpivoted_df, "value", self.sentinels),
            "mean_fill": mean_expr(unpivoted_df, "value", self.sentinels, self.compat),
            "random_fill": point_in_range_expr(range_input, self._draw),
        }
        stats_rows = aggregate(unpivoted_df, "column_name", **agg_exprs).collect()
        n_rows = max((row.n for row in stats_rows), default=0)
        median_rows = exact_median(
            self.complete, self.cols, self.sentinels, max_group_rows=n_rows
        ).collect()
        median_by_col = {row.column_name: row.median for row in median_rows}
        return [
            Row(**row.asDict(), median_fill=median_by_col[row.column_name])
            for row in stats_rows
        ]

    def filled(self, method: str) -> DataFrame:
        """Return the complete rows with the sentinels imputed using one of ``METHODS``."""
        if method not in METHODS:
            raise ValueError(f"method must be one of {METHODS}.")
        return with_sql_columns(
            self.complete, **{col: self._replaced(col, method) for col in self.cols}
        )

    def tests(self) -> DataFrame:
        """Return each method's fill value and t-test of the baseline against the imputed column, per ``column_name``."""
        baseline_expr = observed(self.baseline, "val")
        baseline_stats_df = aggregate(
            self.baseline,
            (),
            base_n=f"count({baseline_expr})",
            base_mean=clamped_mean(baseline_expr),
            base_squares=sum_of_squares(baseline_expr),
        )
        moments_df = with_scalars(
            add_missing_labels(self.fills, "column_name", self.cols, n=0, n_filled=0),
            baseline_stats_df,
        )
        t_stat_exprs = {
            f"{method}_t": pooled_t(
                SampleStats("base_n", "base_mean", "base_squares"),
                _imputed_moments(f"{method}_fill"),
            )
            for method in METHODS
        }
        result_exprs = [
            expr
            for method in METHODS
            for expr in (
                f"{method}_fill",
                f"{method}_t",
                f"{t_p_value(f'{method}_t', 'dof')} AS {method}_p",
            )
        ]
        stats_df = with_sql_columns(moments_df, dof="base_n + n - 2", **t_stat_exprs)
        return stats_df.selectExpr("column_name", "n", "n_filled", "dof", *result_exprs)

    def histograms(self, col: str) -> DataFrame:
        """Return five histograms by ``panel``: the unfiltered raw column, its three imputations and the baseline."""
        imputed_exprs = {method: self._replaced(col, method) for method in METHODS}
        panels_df = (
            to_long(self.complete, imputed_exprs, label="panel", value="val")
            .union(self.df.selectExpr("'original'", quote_identifier(col)))
            .union(self.baseline.selectExpr("'baseline'", "val"))
        )
        bins = {
            "original": ORIGINAL_BINS,
            **dict.fromkeys([*METHODS, "baseline"], COMPARED_BINS),
        }
        return panel_histograms(panels_df, "val", "panel", bins)

    def _replaced(self, col: str, method: str) -> str:
        fill_value = next(
            (
                row[f"{method}_fill"]
                for row in self._fill_rows
                if row.column_name == col
            ),
            None,
        )
        return f"if({is_sentinel(col, self.sentinels)}, double({literal(fill_value)}), {quote_identifier(col)})"


class MissingnessStudy:
    """Impute the mean, flag subjects over one standard deviation above it as heavy, and cross-tabulate with missingness.

    ``compat`` reproduces the original behavior: the sentinels bias the mean, "missing" is evaluated after imputation
    and so is normally false, and the test includes the marginal totals. Even without ``compat``, an imputed row
    cannot be heavy; to find correlates of nonresponse, test it against a different column.
    """

    def __init__(
        self, df: DataFrame, col: str, sentinels: Sentinels, compat: bool = True
    ) -> None:
        self.compat = compat
        complete_df = drop_incomplete(df)
        moments_df = aggregate(
            complete_df,
            (),
            **_valid_moments(complete_df, col, sentinels),
            fill_value=mean_expr(complete_df, col, sentinels, compat),
        )
        stddev = f"sqrt(try_divide({_imputed_moments('fill_value').squares}, n - 1))"
        self._moments = moments_df.selectExpr(
            "n", "n_filled AS n_missing", "fill_value", f"{stddev} AS stddev"
        ).first()

        fill_expr = f"double({literal(self._moments.fill_value)})"
        with_threshold_df = with_sql_columns(
            complete_df,
            _fill=fill_expr,
            _bar=f"{fill_expr} + {literal(self._moments.stddev)}",
        )
        imputed_df = with_sql_columns(
            with_threshold_df,
            _filled=f"if({is_sentinel(col, sentinels)}, _fill, {quote_identifier(col)})",
        )
        self.flagged = imputed_df.selectExpr(
            *quote_identifiers(df.columns),
            f"{is_sentinel('_filled' if compat else col, sentinels)} AS missing",
            "coalesce(_filled > _bar, false) AS heavy",
        )
        self._contingency = Contingency(self.flagged, "missing", "heavy")

    def table(self) -> DataFrame:
        """Return the ``missing`` by ``heavy`` contingency table with marginal totals."""
        return self._contingency.table()

    def expected(self) -> DataFrame:
        """Return the observed and expected count for each cell."""
        return self._contingency.expected()

    def result(self) -> DataFrame:
        """Return one row: ``n``, ``n_missing``, ``fill_value``, ``stddev``, ``n_high``, ``chi2``, ``dof``, ``p_value``."""
        test_df = self._contingency.test(compat=self.compat).selectExpr(
            "chi2", "int(dof) AS dof", "p_value"
        )
        heavy_count_df = self._contingency.counts.selectExpr(
            "sum(if(heavy, n, 0)) AS n_high"
        )
        result_exprs = [
            f"nvl2(fill_value, {name}, NULL) AS {name}"
            for name in ("n_high", "chi2", "dof", "p_value")
        ]
        moments_expr = f"inline(array(CAST(struct({sql_literals(self._moments)}) AS struct<{_MOMENTS_SCHEMA}>)))"
        return (
            with_scalars(test_df, heavy_count_df)
            .selectExpr("*", moments_expr)
            .selectExpr(*self._moments.asDict(), *result_exprs)
        )


def compare_imputations(
    df: DataFrame,
    col: str,
    sentinels: Sentinels,
    baseline_df: DataFrame | None = None,
    seed: int = 42,
    compat: bool = True,
) -> DataFrame:
    """Return ``ImputationStudy.tests`` as one row per ``method``: ``fill_value``, ``t``, ``dof`` and ``p_value``."""
    tests_df = ImputationStudy(df, col, sentinels, baseline_df, seed, compat).tests()
    result_exprs = {
        method: f"named_struct('fill_value', {method}_fill, 't', {method}_t, 'dof', dof, 'p_value', {method}_p)"
        for method in METHODS
    }
    return to_long(tests_df, result_exprs, label="method").select("method", "value.*")


def missingness_test(
    df: DataFrame, col: str, sentinels: Sentinels, compat: bool = True
) -> DataFrame:
    """Run a ``MissingnessStudy`` and return its result."""
    return MissingnessStudy(df, col, sentinels, compat).result()
