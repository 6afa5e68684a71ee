"""Contingency tables and Pearson's chi-square test of independence."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stratafill.functions.expressions import (
    ColumnNames,
    aggregate,
    as_list,
    with_sql_columns,
    quote_identifier,
    quote_identifiers,
)
from stratafill.functions.statistics import chi_square_p_value
from stratafill.operators.joins import null_safe_join, collect_if_small
from stratafill.operators.missing import drop_incomplete
from stratafill.operators.reshape import union_keyed
from stratafill.session import INLINE_ROWS, limit, materialize

_COLUMN_SALT_BUCKETS = 16
_EXPECTED = "double(row_total) * column_total / grand_total"


class Contingency:
    """Contingency tables of ``row`` against ``col``, one per ``by`` group, excluding rows where either is missing.

    The data is read once, on construction. Every view is computed from the materialized counts.
    """

    def __init__(self, df: DataFrame, row: str, col: str, by: ColumnNames = ()) -> None:
        self.row = row
        self.col = col
        self.by = as_list(by)
        self._cell = [*self.by, row, col]
        counts = materialize(
            aggregate(drop_incomplete(df, [row, col]), self._cell, n="count(*)")
        )
        # Coalesce a small table to one partition so that its totals need no joins or shuffles.
        is_two_by_two = [dtype for _, dtype in counts.dtypes] == [
            "boolean",
            "boolean",
            "bigint",
        ]
        self._is_short = (
            is_two_by_two
            or collect_if_small(counts.coalesce(1), limit(df, INLINE_ROWS)) is not None
        )
        self.counts = counts.coalesce(1) if self._is_short else counts

    def table(self, margins: bool = True) -> DataFrame:
        """Return the count ``n`` for every combination of observed levels, including zero counts.

        ``cell_kind`` is 'cell' or, for the margins, 'row_total', 'column_total' or 'grand_total'.
        """
        parts = {"cell": self._all_cells().select(*quote_identifiers(self._cell), "n")}
        if margins:
            parts["row_total"] = self._totals("n", self.row)
            parts["column_total"] = self._totals("n", self.col)
            parts["grand_total"] = self._totals("n")
        return union_keyed(parts, "cell_kind")

    def expected(self) -> DataFrame:
        """Return each cell's ``observed`` count, including zeros, and its ``expected`` count under independence."""
        cells = null_safe_join(self._all_cells(), self._totals("grand_total"), self.by)
        return cells.selectExpr(
            *quote_identifiers(self._cell), "n AS observed", f"{_EXPECTED} AS expected"
        )

    def test(self, correction: bool = True, compat: bool = False) -> DataFrame:
        """Return ``n``, ``n_row_levels``, ``n_column_levels``, ``chi2``, ``dof`` and ``p_value`` for each table.

        ``correction`` applies Yates' correction at one degree of freedom. ``compat`` reproduces the original
        test, which treated the margins as data: the statistic is uncorrected, and ``dof`` is r * c.
        """
        cells = self.counts
        for name, dimensions in {
            "row_total": [self.row],
            "column_total": [self.col],
            "grand_total": [],
        }.items():
            keys = [*self.by, *dimensions]
            if self._is_short:
                cells = with_sql_columns(
                    cells,
                    **{
                        name: f"sum(n) OVER (PARTITION BY {', '.join(['n > 0', *quote_identifiers(keys)])})"
                    },
                )
            else:
                cells = null_safe_join(cells, self._totals(name, *dimensions), keys)
        cells = with_sql_columns(cells, expected=_EXPECTED)
        # An empty cell contributes its expected count. Those counts sum to the total minus the expected counts of
        # the non-empty cells, so the table can stay sparse. Decimals keep the subtraction exact.
        total = "CAST(sum(n) AS DECIMAL(19, 0))"
        empty_cell_term = f"double({total} * {total} - sum(CAST(row_total AS DECIMAL(19, 0)) * column_total)) / sum(n)"
        sums = aggregate(
            cells,
            self.by,
            n="coalesce(sum(n), 0)",
            # Cell proportions sum to one within each level, so their total is the number of levels.
            n_row_levels="coalesce(bigint(rint(sum(n / row_total))), 0)",
            n_column_levels="coalesce(bigint(rint(sum(n / column_total))), 0)",
            _pearson=f"sum(pow(n - expected, 2) / expected) + {empty_cell_term}",
            _deviation="max(abs(n - expected))",
        )
        # All four cells of a 2x2 table have the same absolute deviation, so the correction is a single factor.
        is_corrected = (
            "n_row_levels = 2 AND n_column_levels = 2"
            if correction and not compat
            else "false"
        )
        statistics = with_sql_columns(
            sums,
            chi2=f"""CASE WHEN least(n_row_levels, n_column_levels) < 2 THEN 0D
                          WHEN {is_corrected} THEN _pearson * pow(1 - 0.5D / greatest(_deviation, 0.5D), 2)
                          ELSE _pearson END""",
            dof=(
                "n_row_levels * n_column_levels"
                if compat
                else "greatest(n_row_levels - 1, 0) * (n_column_levels - 1)"
            ),
        )
        return with_sql_columns(
            statistics, p_value=chi_square_p_value("chi2", "dof")
        ).drop("_pearson", "_deviation")

    def _totals(self, name: str, *dimensions: str) -> DataFrame:
        return aggregate(
            self.counts, [*self.by, *dimensions], **{name: "coalesce(sum(n), 0)"}
        )

    def _all_cells(self) -> DataFrame:
        """Build the dense table, salting the join by column level to spread a wide table across tasks."""
        row_totals = with_sql_columns(
            self._totals("row_total", self.row),
            _stripe=f"explode(sequence(0, {_COLUMN_SALT_BUCKETS - 1}))",
        )
        salt_expr = f"pmod(hash({quote_identifier(self.col)}), {_COLUMN_SALT_BUCKETS})"
        column_totals = with_sql_columns(
            self._totals("column_total", self.col), _stripe=salt_expr
        )
        grid = null_safe_join(row_totals, column_totals, [*self.by, "_stripe"])
        return with_sql_columns(
            null_safe_join(grid, self.counts, self._cell, "left"), n="coalesce(n, 0)"
        )


def crosstab(
    df: DataFrame, row: str, col: str, margins: bool = True, by: ColumnNames = ()
) -> DataFrame:
    """Return a contingency table in long format; see ``Contingency.table``."""
    return Contingency(df, row, col, by).table(margins)


def chi_square(
    df: DataFrame,
    row: str,
    col: str,
    correction: bool = True,
    compat: bool = False,
    by: ColumnNames = (),
) -> DataFrame:
    """Run Pearson's chi-square test of independence; see ``Contingency.test``."""
    return Contingency(df, row, col, by).test(correction, compat)
