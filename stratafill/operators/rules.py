"""Recoding with crosswalks stored as rule tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import NumericType

from stratafill.functions.expressions import (
    aggregate,
    with_sql_columns,
    literal,
    quote_identifier,
    quote_identifiers,
)
from stratafill.functions.missing import require_columns
from stratafill.operators.joins import lookup_join, collect_if_small, with_scalars
from stratafill.operators.reshape import to_long
from stratafill.session import INLINE_ROWS, limit, materialize

_BOUNDS = {"lo": ">=", "hi": "<="}


def apply_rules(df: DataFrame, rules_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each row once per ``scheme``, with the ``rule_id`` and ``target_code`` of its first matching rule.

    A rule has inclusive bounds ``<field>_lo`` and ``<field>_hi`` for every field. A NULL bound matches any value,
    and a NULL value matches only NULL bounds. Rules are ordered by ascending ``priority``, then ``rule_id``.

    A small rule table is compiled to one CASE expression per scheme, which avoids a shuffle. A large one is
    matched against the distinct combinations of the fields, and the best matches are joined back.
    """
    bound_cols = [f"{field}_{bound}" for field in fields for bound in _BOUNDS]
    require_columns(
        rules_df,
        ["rule_id", "scheme", "priority", "target_code", *bound_cols],
        "The rule table",
    )
    collected_rules = collect_if_small(rules_df, limit(df, INLINE_ROWS))
    recoded_df = (
        _apply_rules_by_expression(df, collected_rules, fields)
        if collected_rules
        else _apply_rules_by_join(df, rules_df, fields)
    )
    outcome_exprs = [
        f"CAST(_winner.{name} AS {dict(rules_df.dtypes)[name]}) AS {name}"
        for name in ("rule_id", "target_code")
    ]
    return recoded_df.selectExpr(
        *quote_identifiers(df.columns), "scheme", *outcome_exprs
    )


def _outcome_struct(rule_id: str, target_code: str) -> str:
    return f"named_struct('rule_id', {rule_id}, 'target_code', {target_code})"


def _apply_rules_by_expression(
    df: DataFrame, rules: list[Row], fields: Sequence[str]
) -> DataFrame:
    branches_by_scheme = defaultdict(list)
    for rule in sorted(rules, key=lambda rule: (rule["priority"], rule["rule_id"])):
        predicates = [
            f"{quote_identifier(field)} {comparison} {literal(rule[f'{field}_{bound}'])}"
            for field in fields
            for bound, comparison in _BOUNDS.items()
            if rule[f"{field}_{bound}"] is not None
        ]
        outcome = _outcome_struct(
            literal(rule["rule_id"]), literal(rule["target_code"])
        )
        branches_by_scheme[rule["scheme"]].append(
            f"WHEN {' AND '.join(predicates) or 'true'} THEN {outcome}"
        )
    case_exprs = {
        scheme: f"CASE {' '.join(branches)} END"
        for scheme, branches in branches_by_scheme.items()
    }
    return to_long(df, case_exprs, df.columns, "scheme", "_winner")


def _apply_rules_by_join(
    df: DataFrame, rules_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Match rules with a binned range join, probing only the one or two bins that cover a rule's narrowest range."""
    numeric_fields = [
        field for field in fields if isinstance(df.schema[field].dataType, NumericType)
    ]

    def axis_value_expr(suffix: str) -> str:
        values = ", ".join(
            [
                "0D",
                *(
                    f"double({quote_identifier(field + suffix)})"
                    for field in numeric_fields
                ),
            ]
        )
        return f"array({values})[_grid.axis]"

    def bin_expr(value: str) -> str:
        return f"floor({value} / _grid.width)"

    def grid_expr(axis: int, field: str) -> str:
        length = f"double({quote_identifier(field + '_hi')}) - {quote_identifier(field + '_lo')}"
        bin_width = f"pow(2, ceil(log2(greatest({length}, 0) + 1)))"
        return f"if(abs({length}) < 1e15, named_struct('width', {bin_width}, 'axis', {axis}), NULL)"

    # Rules with no bounded range fall into the single bin on axis 0.
    grids = [
        "named_struct('width', 1e300D, 'axis', 0)",
        *(grid_expr(axis, field) for axis, field in enumerate(numeric_fields, 1)),
    ]
    rule_grids_df = with_sql_columns(
        rules_df, _grid=f"array_min(array({', '.join(grids)}))"
    )
    rule_bins = f"explode(array_distinct(array({bin_expr(axis_value_expr('_lo'))}, {bin_expr(axis_value_expr('_hi'))})))"
    rule_metadata_df = rule_grids_df.selectExpr(
        "collect_set(_grid) AS _grids", "collect_set(struct(scheme)) AS _schemes"
    )
    combinations_df = with_scalars(
        materialize(df.select(*quote_identifiers(fields)).distinct()), rule_metadata_df
    )
    binned_df = with_sql_columns(
        with_sql_columns(combinations_df, _grid="explode(_grids)"),
        _cell=bin_expr(axis_value_expr("")),
    )

    match_condition = " AND ".join(
        f"({quote_identifier(f'{field}_{bound}')} IS NULL OR {quote_identifier(field)} {comparison} {quote_identifier(f'{field}_{bound}')})"
        for field in fields
        for bound, comparison in _BOUNDS.items()
    )
    matched_df = binned_df.join(
        with_sql_columns(rule_grids_df, _cell=rule_bins), ["_grid", "_cell"]
    ).filter(match_condition)
    defaults_df = combinations_df.selectExpr(
        *quote_identifiers(fields), "inline(_schemes)", "true AS _is_default"
    )
    best_match_expr = f"min_by({_outcome_struct('rule_id', 'target_code')}, struct(_is_default, priority, rule_id))"
    best_matches_df = aggregate(
        matched_df.unionByName(defaults_df, allowMissingColumns=True),
        [*fields, "scheme"],
        _winner=best_match_expr,
    )
    return lookup_join(df, best_matches_df, fields, "inner")
