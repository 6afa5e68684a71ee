"""Test URL parsing and rule matching against reference SQL, and the template tree on synthetic hosts."""

import re

import duckdb
import pyarrow as pa
import pytest

from stratafill.llm import queries, queries_sql
from stratafill.llm.url_filters import TemplateSettings, filter_urls, create_rule_table
from tests.support import assert_same_rows

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net",
    "http://NET/",
    "https://WWW.Example.NET/en/1?x=/de/#y",
    "https://example.net/EN/1",
    "https://notexample.net/en/",
    "https://internet/en/",
    "https://example.net:80/en/",
    "https://É.example.com/de/",
    "https://example.com/de",
    "https://a.org?next=http://b.org/fr/",
    "x://a..org/fr/\nline",
    "https://a.org/fr/" + "deep/" * 3000,
]


def pages(spark, rows):
    columns = {
        "page_id": pa.array([i // 2 or None for i in range(len(rows))], pa.int64()),
        "url": pa.array([url for url, _ in rows], pa.string()),
        "is_bad": pa.array([is_bad for _, is_bad in rows], pa.bool_()),
    }
    pages_df = spark.createDataFrame(pa.table(columns)).coalesce(2)
    return pages_df.selectExpr("*", "0 AS host", "0 AS rule", "0 AS template")


def assert_parts_and_rules(result, pages_df):
    with duckdb.connect() as connection:
        connection.register("pages", pages_df.select("page_id", "url").toArrow())
        expected = connection.sql(queries_sql.URL_PARTS_AND_RULES).to_arrow_table()
    rows = result.collect()
    verdict_by_rule = {
        host + path: verdict for verdict, host, path in queries.URL_RULES
    }
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(
        row.verdict
        == verdict_by_rule.get(row.rule, "block" if row.bad_share > 0.5 else "allow")
        for row in rows
    )


def test_handles_unlabelled_edge_case_and_duplicate_urls(spark):
    pages_df = pages(spark, [(url, None) for url in EDGE_CASE_URLS for _ in range(2)])
    result = filter_urls(
        pages_df,
        create_rule_table(spark, queries.URL_RULES),
        TemplateSettings(max_depth=2),
    )
    assert_parts_and_rules(result, pages_df)
    assert result.where("length(path) > 1000").first().template == "/fr/deep/**"


@pytest.mark.usefixtures("either_plan")
def test_bad_path_segment_stays_literal_and_similar_siblings_merge_into_wildcard(spark):
    sections = ["news", "sport", "arts", "ads"]
    labelled = [
        (f"http://a.test/{name}/{n}.html", name == "ads" or n == 0)
        for name in sections
        for n in range(12)
    ]
    unlabelled = {
        "http://a.test/ads/777.html": ("/ads/{n}.html", "block"),
        "http://a.test/ads/99.html": ("/ads/{n}.html", "allow"),
        "http://a.test/weather/777.html": ("/*/{n}.html", "allow"),
        "http://b.test/ads/0123456789abcdef0123": ("/ads/{hex}", "allow"),
        "http://b.test": ("/", "allow"),
    }
    rules = create_rule_table(
        spark, [("allow", "A.test", "/ads/99"), ("block", None, "/")]
    )
    results = filter_urls(
        pages(spark, labelled + [(url, None) for url in unlabelled]), rules
    ).collect()
    actual = {
        f"http://{row.host}{row.path}": (row.template, row.verdict) for row in results
    }
    assert unlabelled.items() <= actual.items()
    (bad_share,) = {row.bad_share for row in results if row.template == "/ads/{n}.html"}
    assert bad_share == pytest.approx((12 + 5 * 15.5 / 49) / 17)


def test_resolves_conflicting_rules_and_handles_empty_input(spark):
    rules = [
        ("block", "test", "/ab"),
        ("allow", "x.test", "/"),
        ("allow", "y.test", "/"),
        ("block", "y.test", "/"),
    ]
    result = filter_urls(
        pages(spark, [("a://x.test/ab", None), ("a://y.test/", None)]),
        create_rule_table(spark, rules),
    )
    assert {row.rule: row.verdict for row in result.collect()} == {
        "x.test/": "allow",
        "y.test/": "block",
    }
    assert filter_urls(pages(spark, []), create_rule_table(spark, [])).collect() == []


def test_query_matches_sql_on_sample_pages_without_python_udfs_or_cross_joins(
    spark, medium_dir, capsys
):
    result = queries.url_verdicts(spark, medium_dir)
    assert_parts_and_rules(result, queries.read_table(spark, medium_dir, "pages"))
    result.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
