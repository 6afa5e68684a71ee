"""Helpers to union, unpivot, limit and construct DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stratafill.functions.expressions import (
    ColumnNames,
    as_list,
    with_sql_columns,
    literal,
    sql_literals,
    quote_identifier,
    quote_identifiers,
)


def union_keyed(frames: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with NULL and tagging each row with its source.

    The query plan grows with every input, so use ``sources.subjects`` instead to read per-subject tables.
    """
    if not frames:
        raise ValueError("There is no table to stack.")
    tagged_dfs = [
        df.selectExpr(f"{literal(name)} AS {quote_identifier(key)}", "*")
        for name, df in frames.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def to_long(
    df: DataFrame,
    values: Sequence[str] | Mapping[str, str],
    keep: Sequence[str] = (),
    label: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and value, so that many columns can be processed in a single pass.

    ``values`` is a sequence of column names, or a mapping from labels to SQL expressions of the same type.
    """
    value_exprs = (
        values
        if isinstance(values, Mapping)
        else {name: f"double({quote_identifier(name)})" for name in values}
    )
    structs = [
        f"named_struct('label', {literal(name)}, 'value', {expr})"
        for name, expr in value_exprs.items()
    ]
    return df.selectExpr(
        *quote_identifiers(keep),
        f"inline(array({', '.join(structs)})) AS ({quote_identifier(label)}, {quote_identifier(value)})",
    )


def add_missing_labels(
    report_df: DataFrame, label: str, labels: Sequence[str], /, **defaults: float
) -> DataFrame:
    """Add a row for each label that is missing from a report because it had no data."""
    labels_df = report_df.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"explode({literal(labels)}) AS {quote_identifier(label)}"
    )
    fill_exprs = {
        name: f"coalesce({quote_identifier(name)}, {literal(default)})"
        for name, default in defaults.items()
    }
    return with_sql_columns(labels_df.join(report_df, label, "left"), **fill_exprs)


def limit_rows(
    df: DataFrame, n: int = 5, order: ColumnNames | None = None
) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order``, or ``n`` arbitrary rows if no order is given."""
    return (df.orderBy(*quote_identifiers(as_list(order))) if order else df).limit(n)


def literal_rows(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Build a small DataFrame, e.g. of model estimates, from SQL literals so reading it needs no Python worker."""
    structs = ", ".join(f"struct({sql_literals(row)})" for row in rows)
    return spark.sql(
        f"SELECT inline(CAST(array({structs}) AS array<struct<{schema}>>))"
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
