"""Validation of coded fields against their lists of allowed codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stratafill.functions.expressions import (
    aggregate,
    with_sql_columns,
    literal,
    sql_literals,
    quote_identifier,
    quote_identifiers,
)
from stratafill.functions.missing import is_missing, require_columns
from stratafill.operators.joins import lookup_join, collect_if_small
from stratafill.session import INLINE_ROWS, limit


def with_invalid_fields(
    df: DataFrame, codes_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Add ``invalid_fields``: the names of the fields whose value is neither missing nor an allowed code.

    ``codes_df`` has a ``field_name`` and a ``code_value`` per allowed code. A small code list is inlined as
    ``IN`` predicates; a large one is joined once per field.
    """
    require_columns(df, fields, "The survey")
    codes_df = require_columns(
        codes_df, ["field_name", "code_value"], "The code list"
    ).filter("code_value IS NOT NULL")
    collected_codes = collect_if_small(
        codes_df.select("field_name", "code_value"), limit(df, INLINE_ROWS)
    )
    result_df, invalid_field_exprs = df, []
    for index, field in enumerate(fields):
        if collected_codes is None:
            allowed_df = codes_df.filter(f"field_name = {literal(field)}").selectExpr(
                f"code_value AS {quote_identifier(field)}"
            )
            result_df = lookup_join(
                result_df,
                with_sql_columns(allowed_df.distinct(), **{f"_listed_{index}": "true"}),
                field,
            )
            is_allowed = f"_listed_{index} IS NOT NULL"
        else:
            allowed_values = [value for name, value in collected_codes if name == field]
            is_allowed = (
                f"{quote_identifier(field)} IN ({sql_literals(allowed_values)})"
                if allowed_values
                else "false"
            )
        invalid_field_exprs.append(
            f"if({is_missing(df, field)} OR {is_allowed}, NULL, {literal(field)})"
        )
    return result_df.selectExpr(
        *quote_identifiers(df.columns),
        f"array_compact(array({', '.join(invalid_field_exprs)})) AS invalid_fields",
    )


def validation_report(validated_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count missing, valid and invalid values per ``field_name``, with the table-wide ``n_rejected`` row count."""

    def build_counts_expr(field: str) -> str:
        return f"""named_struct('field_name', {literal(field)},
                                'n_missing', count_if({is_missing(validated_df, field)}),
                                'n_invalid', count_if(array_contains(invalid_fields, {literal(field)})))"""

    totals_df = aggregate(
        validated_df,
        (),
        n="count(*)",
        n_rejected="count_if(size(invalid_fields) > 0)",
        per_field=f"array({', '.join(build_counts_expr(field) for field in fields)})",
    )
    return totals_df.selectExpr("n", "n_rejected", "inline(per_field)").selectExpr(
        "field_name",
        "n_missing",
        "n - n_missing - n_invalid AS n_valid",
        "n_invalid",
        "n_rejected",
    )
