"""Linked prevalence computed from the phone and interview survey streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafill.operators.linkage import PAIR_COUNT_TYPE, stratum_counts
from stratafill.operators.prevalence import LEVEL_COLS, pair_prevalence
from stratafill.sources.keyed_table import KeyedTable
from stratafill.streaming.job import StreamJob


class LinkedPrevalence(StreamJob):
    """Refresh the stored prevalence report after every batch.

    A stream-stream join would keep every row in state indefinitely. This job keeps only one row of counts
    per stratum, and still links rows regardless of how far apart they arrive.
    """

    inputs = ("phone_survey", "interview_survey")
    output_mode = "complete"
    # Each shuffle partition gets its own state store, and there are only a few hundred strata.
    query_settings = {"spark.sql.shuffle.partitions": 4}

    def __init__(self, spark: SparkSession, folder: str, compat: bool = True) -> None:
        super().__init__(spark, folder)
        self.compat = compat
        schema = f"dimension string, level int, n {PAIR_COUNT_TYPE}, cases {PAIR_COUNT_TYPE}, prevalence double"
        self.table = KeyedTable(spark, f"{folder}/report", LEVEL_COLS, schema)

    def prepare(self, phone: DataFrame, interview: DataFrame) -> DataFrame:
        return stratum_counts(phone, interview, self.compat)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.version() < batch_id:
            self.table.replace(pair_prevalence(batch).coalesce(1), version=batch_id)
        else:
            # The report is already stored, but Spark only commits state once the batch is fully consumed.
            batch.write.format("noop").mode("overwrite").save()

    def result(self) -> DataFrame:
        return self.table.read()
