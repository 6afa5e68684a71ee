"""Check that each built-in query returns the same rows and types as its reference SQL, if it has any."""

import re

import pytest

from stratafill.plans.directory import all_queries
from tests.support import (
    assert_matches_sql,
    assert_same_under_every_plan,
    get_reference_sql,
)

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
# These queries use join keys whose type differs from that of the lookup table's keys.
LOOKUP_QUERIES = [
    "hot_deck_linkage",
    "link_surveys",
    "linked_pair_counts",
    "linked_pairs_export",
    "prevalence_from_saved_pairs",
    "validate_survey_codes",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, small_dir, capsys, name):
    result_df = QUERIES[name](spark, small_dir)
    assert_matches_sql(result_df, get_reference_sql(QUERIES[name]), small_dir)
    result_df.explain()
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|Pandas", capsys.readouterr().out
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_data_plans(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), get_reference_sql(QUERIES[name]), awkward_dir
    )


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    sql = get_reference_sql(QUERIES[name])
    if sql:
        assert_matches_sql(result_df, sql, empty_dir)
    else:
        assert all(row.asDict().get("n", 0) == 0 for row in result_df.collect())


@pytest.mark.parametrize("name", LOOKUP_QUERIES)
def test_results_match_across_plans(spark, awkward_dir, name):
    assert_same_under_every_plan(spark, lambda: QUERIES[name](spark, awkward_dir))
