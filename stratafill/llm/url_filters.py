"""URL filtering using explicit allow/block rules and a learned tree of path templates for each host.

This module uses only built-in Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stratafill.functions.expressions import (
    aggregate,
    with_sql_columns,
    literal,
    quote_identifier,
)
from stratafill.operators.joins import lookup_join
from stratafill.session import materialize

# Patterns for variable path segments and their placeholders. Extensions are preserved: "17.html" becomes "{n}.html".
_VARIABLE_SEGMENTS = (
    (r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", "{uuid}"),
    (r"(?i)\b[0-9a-f]{16,}\b", "{hex}"),
    (r"[0-9]+", "{n}"),
)
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for building and scoring path templates.

    Attributes:
        max_depth: Maximum tree depth. Deeper segments collapse into a single trailing ``**`` wildcard.
        distinct_z: Z-score threshold. A branch keeps its name if its bad-label rate differs from its siblings' by more
            than this many standard errors. The remaining siblings merge into ``*``, and their subtrees merge too.
        prior_labels: Smoothing strength, as the number of pseudo-labels added at the global bad-label rate.
        max_bad_share: A template is blocked if its smoothed bad-label rate exceeds this threshold.
    """

    max_depth: int = 6
    distinct_z: float = 2.58
    prior_labels: float = 5.0
    max_bad_share: float = 0.5


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small list of (verdict, host, path) tuples."""
    rules_df = spark.range(0, 1, 1, 1).selectExpr(
        f"explode(CAST({literal(rules)} AS array<array<string>>)) AS rule"
    )
    return rules_df.selectExpr(
        "rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path"
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
    id_col: str = "page_id",
    url_col: str = "url",
    bad_col: str = "is_bad",
) -> DataFrame:
    """Allow or block each URL using the longest matching rule, falling back to its template's bad-label rate.

    The host runs from the first "://" to the next "/", "?" or "#", with ASCII letters lowercased; the path follows, up
    to "?" or "#". ``rules`` has ``verdict``, ``host`` and ``path`` columns. A rule matches URLs on its host or any
    subdomain by path prefix. Ties in length go to the rule with the longer host, then to the blocking rule.
    ``bad_col`` is true or false for labelled pages and NULL otherwise.

    Each input row produces one output row, and labels on duplicate rows are all counted. A URL that is NULL or has no
    "://" gets an empty host and path. Rules containing a NULL are ignored. With no labels, no template is blocked.
    Other columns are ignored, and empty input produces empty output.

    Returns:
        ``page_id``, ``host``, ``path``, ``rule`` (the matched rule's host and path, or NULL), ``verdict``,
        ``template`` and the template's smoothed ``bad_share``.
    """
    host_expr, path_expr = (
        f"regexp_extract(coalesce({quote_identifier(url_col)}, ''), '{_HOST_AND_PATH}', {group})"
        for group in (1, 2)
    )
    parsed_df = pages.selectExpr(
        f"{quote_identifier(id_col)} AS page_id",
        f"{_ascii_lower(host_expr)} AS host",
        f"{path_expr} AS path",
        f"boolean({quote_identifier(bad_col)}) AS is_bad",
    )
    urls_df = materialize(
        with_sql_columns(parsed_df, shape=_normalize_path("path", settings.max_depth))
    )
    label_counts_df = aggregate(
        urls_df, ["host", "shape"], n_labelled="count(is_bad)", n_bad="count_if(is_bad)"
    )
    scored_df = lookup_join(
        _with_best_rule(urls_df, rules),
        _score_templates(materialize(label_counts_df), settings),
        ["host", "shape"],
    )
    fallback_expr = (
        f"if(bad_share > {literal(settings.max_bad_share)}, 'block', 'allow')"
    )
    verdict_expr = f"coalesce(best.verdict, {fallback_expr}) AS verdict"
    return scored_df.selectExpr(
        "page_id", "host", "path", "best.rule", verdict_expr, "template", "bad_share"
    )


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}')"


def _normalize_path(path_expr: str, max_depth: int) -> str:
    """Build a SQL expression that replaces variable path segments with placeholders and drops empty segments."""
    for pattern, placeholder in _VARIABLE_SEGMENTS:
        path_expr = f"regexp_replace({path_expr}, {literal(pattern)}, '{placeholder}')"
    segments_expr = (
        f"slice(array_remove(split({path_expr}, '/'), ''), 1, {max_depth + 1})"
    )
    return f"array_join(transform({segments_expr}, (segment, level) -> if(level < {max_depth}, segment, '**')), '/')"


def _with_best_rule(urls_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``best`` matching rule. Joining on each distinct host's domain suffixes scales to large rule sets."""
    valid_rules_df = with_sql_columns(
        rules.select("verdict", "host", "path").dropna(), domain=_ascii_lower("host")
    ).drop("host")
    (depth,) = valid_rules_df.selectExpr(
        "coalesce(max(size(split(domain, '[.]'))), 1)"
    ).first()
    domains_expr = f"array_distinct(transform(sequence(1, {depth}), n -> substring_index(host, '.', -n)))"
    hosts_df = urls_df.select("host").distinct()
    matched_df = hosts_df.selectExpr("host", f"explode({domains_expr}) AS domain").join(
        valid_rules_df, "domain"
    )
    rule_expr = "struct(length(domain || path), length(domain), verdict, domain || path AS rule, path AS prefix)"
    urls_with_rules_df = lookup_join(
        urls_df,
        aggregate(matched_df, "host", rules=f"collect_set({rule_expr})"),
        "host",
    )
    return with_sql_columns(
        urls_with_rules_df,
        best="array_max(filter(rules, rule -> startswith(path, rule.prefix)))",
    ).drop("rules")


def _score_templates(
    label_counts_df: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Compute ``template`` and ``bad_share`` per host and normalized path by traversing all trees breadth-first."""
    paths_df = with_sql_columns(
        label_counts_df, segments="array_remove(split(shape, '/'), '')", template="''"
    )
    depth, global_bad_rate = paths_df.selectExpr(
        "max(size(segments))", "(sum(n_bad) + 0.5D) / (sum(n_labelled) + 1)"
    ).first()

    def smoothed_rate_expr(n_bad: str, n_labelled: str) -> str:
        prior = literal(settings.prior_labels)
        return f"try_divide({n_bad} + {prior} * {literal(global_bad_rate or 0.5)}, {n_labelled} + {prior})"

    sum_exprs = {"n_labelled": "sum(n_labelled)", "n_bad": "sum(n_bad)"}
    node_keys = ["host", "template"]
    for level in range(depth or 0):
        paths_df = with_sql_columns(paths_df, segment=f"get(segments, {level})")
        branches_df = aggregate(
            paths_df.filter("segment IS NOT NULL"), [*node_keys, "segment"], **sum_exprs
        )
        parent_totals_df = aggregate(
            branches_df,
            node_keys,
            n_branches="count(*)",
            all_labelled="sum(n_labelled)",
            all_bad="sum(n_bad)",
        )
        branch_stats_df = with_sql_columns(
            lookup_join(branches_df, parent_totals_df, node_keys),
            rest=smoothed_rate_expr("all_bad - n_bad", "all_labelled - n_labelled"),
        )
        threshold_expr = (
            f"{literal(settings.distinct_z)} * sqrt(n_labelled * rest * (1 - rest))"
        )
        unmerged_branches_df = branch_stats_df.filter(
            f"n_branches = 1 OR abs(n_bad - n_labelled * rest) - 0.5 > {threshold_expr}"
        )
        named_paths_df = lookup_join(
            paths_df,
            unmerged_branches_df.selectExpr(*node_keys, "segment", "segment AS name"),
            [*node_keys, "segment"],
        )
        template_expr = (
            "if(segment IS NULL, template, template || '/' || coalesce(name, '*'))"
        )
        paths_df = with_sql_columns(named_paths_df, template=template_expr).drop("name")

    bad_rates_df = aggregate(
        paths_df,
        node_keys,
        bad_share=smoothed_rate_expr(sum_exprs["n_bad"], sum_exprs["n_labelled"]),
    )
    scored_df = with_sql_columns(
        lookup_join(paths_df, bad_rates_df, node_keys),
        template="if(template = '', '/', template)",
    )
    return scored_df.select("host", "shape", "template", "bad_share")
