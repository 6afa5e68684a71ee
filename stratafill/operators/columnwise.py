"""Unpivoting numeric columns so that they can be processed in a single pass."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stratafill.functions.expressions import (
    ColumnNames,
    aggregate,
    as_list,
    with_sql_columns,
    literal,
    quote_identifiers,
)
from stratafill.functions.missing import Sentinels, observed
from stratafill.operators.joins import lookup_join


class ColumnValues:
    """A long-format view of one or more columns, with ``by``, ``_column`` (the column index) and ``_value``.

    Missing values are NULL. ``keys`` identifies one column of one group.
    """

    def __init__(
        self, df: DataFrame, col: ColumnNames, sentinels: Sentinels, by: ColumnNames
    ) -> None:
        self._col, self._by = col, as_list(by)
        self.keys = [*self._by, "_column"]
        values = ", ".join(
            f"double({observed(df, name, sentinels)})" for name in as_list(col)
        )
        self._wide = df.selectExpr(
            *quote_identifiers(self._by), f"array({values}) AS _values"
        )

    def rows(self, statistics: DataFrame | None = None, how: str = "left") -> DataFrame:
        """Return the unpivoted values, optionally joined to ``statistics``, which has at most one row per ``keys``.

        The statistics are joined before the columns are unpivoted, so each input row is looked up once.
        An 'inner' join may drop groups that have no statistics for any column.
        """
        unpivot_exprs = [
            *quote_identifiers(self._by),
            "posexplode(_values) AS (_column, _value)",
        ]
        if statistics is None:
            return self._wide.selectExpr(*unpivot_exprs)
        fields = [name for name in statistics.columns if name not in self.keys]
        column_indices = range(len(as_list(self._col)))
        pivot_exprs = {
            field: f"array({', '.join(f'max({field}) FILTER (WHERE _column = {index})' for index in column_indices)})"
            for field in fields
        }
        joined = lookup_join(
            self._wide, aggregate(statistics, self._by, **pivot_exprs), self._by, how
        )
        return with_sql_columns(
            joined.selectExpr(*unpivot_exprs, *fields),
            **{field: f"{field}[_column]" for field in fields},
        )

    def labels(self) -> list[str]:
        """Return SQL for the leading output columns: ``by``, then ``column_name`` unless ``col`` was a string."""
        name_exprs = (
            []
            if isinstance(self._col, str)
            else [f"{literal(self._col)}[_column] AS column_name"]
        )
        return [*quote_identifiers(self._by), *name_exprs]
