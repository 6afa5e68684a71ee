"""Persistent table of linked prevalence by survey year, updated incrementally with late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafill.functions.expressions import aggregate, with_sql_columns, literal
from stratafill.operators.linkage import (
    HAS_KEYS,
    PAIR_COUNT_TYPE,
    STRATUM,
    stratum_counts,
)
from stratafill.operators.prevalence import LEVEL_COLS, pair_prevalence
from stratafill.sources.keyed_table import KeyedTable

_COUNT_COLUMNS = ["n_phone", "n_interview", "n_cases"]


class YearlyPrevalence:
    """Yearly prevalence report. Also stores each delivery's per-stratum counts to avoid rescanning historical rows."""

    def __init__(self, spark: SparkSession, folder: str, compat: bool = True) -> None:
        self.compat = compat
        self._counts = KeyedTable(
            spark,
            f"{folder}/counts",
            ["survey_year", "delivery", *STRATUM],
            "survey_year int, delivery string, sex double, ageg5yr double, imprace double, "
            "n_phone bigint, n_interview bigint, n_cases bigint",
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/report",
            ["survey_year", *LEVEL_COLS],
            f"survey_year int, dimension string, level int, n {PAIR_COUNT_TYPE}, cases {PAIR_COUNT_TYPE}, prevalence double",
        )

    def take_in(self, phone: DataFrame, interview: DataFrame, delivery: str) -> None:
        """Ingest new rows from either survey and recompute the report for the affected years.

        ``delivery`` identifies the batch. Ingestion is idempotent, so a delivery can be retried after an interruption.
        """
        strata = stratum_counts(phone, interview, self.compat, "survey_year").filter(
            HAS_KEYS
        )
        self._counts.upsert(with_sql_columns(strata, delivery=literal(delivery)))
        is_affected_year = (
            f"any(delivery = {literal(delivery)}) OVER (PARTITION BY survey_year)"
        )
        affected = with_sql_columns(
            self._counts.read(), is_touched=is_affected_year
        ).filter("is_touched")
        totals = aggregate(
            affected,
            ["survey_year", *STRATUM],
            **{name: f"sum({name})" for name in _COUNT_COLUMNS},
        )
        self.table.upsert(pair_prevalence(totals, "survey_year"))


def run_yearly_refresh(
    spark: SparkSession,
    phone_path: str,
    interview_path: str,
    delivery: str,
    folder: str,
    compat: bool = True,
) -> DataFrame:
    """Ingest one Parquet delivery of both surveys into the stored yearly report and return the updated report."""
    report = YearlyPrevalence(spark, folder, compat)
    report.take_in(
        spark.read.parquet(phone_path), spark.read.parquet(interview_path), delivery
    )
    return report.table.read()
