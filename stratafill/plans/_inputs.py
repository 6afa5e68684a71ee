"""Input loaders shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafill.operators.linkage import stratum_counts
from stratafill.sources.catalog import load_table

SEED = 42


def load_surveys(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the phone survey and the interview survey."""
    return load_table(spark, data_dir, "phone_survey"), load_table(
        spark, data_dir, "interview_survey"
    )


def load_strata(spark: SparkSession, data_dir: str, compat: bool = True) -> DataFrame:
    """Load both surveys and return their counts per stratum."""
    return stratum_counts(*load_surveys(spark, data_dir), compat)


def load_individuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the subjects enrolled in the sensor study."""
    return load_table(spark, data_dir, "individuals")


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw sensor readings, including duplicates."""
    return load_table(spark, data_dir, "sensor_readings")
