"""File layouts for each table: the file format and the column names that external tools expect."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stratafill.functions.expressions import quote_identifier
from stratafill.functions.missing import require_columns
from stratafill.sources import files
from stratafill.sources.catalog import ACTUAL, PERCEIVED


class FileColumn(NamedTuple):
    in_table: str
    in_file: str
    type: DataType


@dataclass(frozen=True)
class FileLayout:
    """A file format and the column mapping between a table and its files."""

    format: str
    columns: tuple[FileColumn, ...]

    @property
    def schema(self) -> StructType:
        """The schema with file column names."""
        return StructType(
            [StructField(column.in_file, column.type) for column in self.columns]
        )

    def with_record_id(self) -> FileLayout:
        """Return a copy of the layout with ``record_id`` as the first column."""
        return replace(
            self,
            columns=(FileColumn("record_id", "record_id", LongType()), *self.columns),
        )

    def with_other_columns(self, table_schema: StructType) -> FileLayout:
        """Return a copy of the layout with the unmapped columns of ``table_schema`` appended, names unchanged."""
        mapped_names = {column.in_table for column in self.columns}
        extra_columns = (
            FileColumn(field.name, field.name, field.dataType)
            for field in table_schema
            if field.name not in mapped_names
        )
        return replace(self, columns=(*self.columns, *extra_columns))

    def to_table_names(self, df: DataFrame) -> DataFrame:
        """Rename any file columns present in ``df`` to their table column names."""
        return df.withColumnsRenamed(
            {column.in_file: column.in_table for column in self.columns}
        )

    def to_file_names(self, df: DataFrame) -> DataFrame:
        """Select the layout's columns, cast to their declared types and renamed to their file column names."""
        require_columns(df, [column.in_table for column in self.columns])
        return df.selectExpr(
            *(
                f"CAST({quote_identifier(table_col)} AS {dtype.simpleString()}) AS {quote_identifier(file_col)}"
                for table_col, file_col, dtype in self.columns
            )
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read an exported directory with the layout's schema and restore the table column names."""
        return self.to_table_names(
            files.read_output(spark, path, self.format, self.schema)
        )

    def export(self, df: DataFrame, path: str) -> DataFrame:
        """Export ``df``, overwriting any previous export, and return the written rows."""
        files.write(self.to_file_names(df), path, self.format)
        return self.read(df.sparkSession, path)


INTERVIEW_CSV = FileLayout(
    "csv",
    (
        FileColumn("sex", "SEX", IntegerType()),
        FileColumn("mracbpi2", "MRACBPI2", IntegerType()),
        FileColumn("hispan_i", "HISPAN_I", IntegerType()),
        FileColumn("age_p", "AGE_P", IntegerType()),
        FileColumn("dibev1", "DIBEV1", IntegerType()),
    ),
)

PHONE_JSON = FileLayout(
    "json",
    (
        FileColumn("sex", "SEX", DoubleType()),
        FileColumn("ageg5yr", "_AGEG5YR", DoubleType()),
        FileColumn("imprace", "_IMPRACE", DoubleType()),
        FileColumn("llcpwt", "_LLCPWT", DoubleType()),
    ),
)

PAIRS_CSV = FileLayout(
    "csv", (*PHONE_JSON.columns, FileColumn("dibev1", "DIBEV1", IntegerType()))
)

INDIVIDUALS_CSV = FileLayout(
    "csv",
    (
        FileColumn("uuid", "uuid", StringType()),
        FileColumn("age", "age", IntegerType()),
        FileColumn("gender", "gender", StringType()),
        FileColumn("phone_system", "system", StringType()),
        FileColumn("hours_in_study", "hours_in_study", IntegerType()),
        FileColumn(PERCEIVED, PERCEIVED, DoubleType()),
        FileColumn(ACTUAL, ACTUAL, DoubleType()),
    ),
)

SENSOR_CSV = FileLayout(
    "csv",
    (
        FileColumn("uuid", "uuid", StringType()),
        FileColumn("eventid", "eventid", LongType()),
        FileColumn("recorded_at", "recorded_at", TimestampNTZType()),
        FileColumn("uploaded_at", "uploaded_at", TimestampNTZType()),
        FileColumn("raw_latitude", "location:raw_latitude", DoubleType()),
        FileColumn("raw_longitude", "location:raw_longitude", DoubleType()),
        FileColumn("battery_level", "lf_measurements:battery_level", DoubleType()),
        FileColumn("app_is_active", "discrete:app_state:is_active", DoubleType()),
    ),
)
