"""Readers and writers for any Spark-supported format, with lossless CSV and JSON options."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from stratafill.operators.missing import missing_to_null
from stratafill.operators.reshape import limit_rows
from stratafill.session import PARTITION_BYTES, limit, settings
from stratafill.sources import folders

Schema = StructType | str | None

# Estimated size of a CSV field: enough for a number, a timestamp or a short string.
_CSV_FIELD_BYTES = 32
_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# Quotes are escaped by doubling them. Without charToEscapeQuoteEscaping, the parser drops NUL characters.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_READ_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "enforceSchema": False,
        "inferSchema": True,
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
}
_WRITE_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        **_TIMESTAMP_FORMATS,
    },
    "json": {"ignoreNullFields": True, **_TIMESTAMP_FORMATS},
}


def create_reader(spark: SparkSession, format: str) -> DataFrameReader:
    """Create a reader with this module's default options for ``format``."""
    return spark.read.format(format).options(**_READ_OPTIONS.get(format, {}))


def infer_schema(
    spark: SparkSession, reader: DataFrameReader, paths: list[str]
) -> StructType:
    """Infer the schema. Timestamps without a time zone become TIMESTAMP_NTZ, regardless of the session time zone."""
    with settings(spark, {"spark.sql.timestampType": "TIMESTAMP_NTZ"}):
        return reader.load(paths).schema


def scan(
    spark: SparkSession,
    path: str,
    format: str,
    schema: Schema = None,
    multiline: bool = False,
    string_columns: Sequence[str] = (),
    infer: bool = True,
) -> DataFrame:
    """Read a file or directory. Without a schema, text formats need an extra pass to infer it.

    A malformed record fails the job; use ``sources.lines`` to quarantine such records instead.

    Args:
        multiline: Allow line breaks inside quoted CSV values. This limits parallelism to one task per file.
        string_columns: CSV columns to read as strings, such as IDs, where "007" must not become "7".
        infer: If false, skip type inference and read all CSV columns as strings.
    """
    reader = create_reader(spark, format)
    if format == "csv":
        reader = reader.options(multiLine=multiline, inferSchema=infer)
        if schema is None:
            inferred_schema = infer_schema(spark, reader, [path])
            schema = StructType(
                [
                    StructField(f.name, StringType()) if f.name in string_columns else f
                    for f in inferred_schema
                ]
            )
    return (reader if schema is None else reader.schema(schema)).load(path)


def scan_csv(
    spark: SparkSession, path: str, schema: Schema = None, multiline: bool = False
) -> DataFrame:
    """Read CSV with a header, which must match ``schema`` if one is given."""
    return scan(spark, path, "csv", schema, multiline)


def scan_json(spark: SparkSession, path: str, schema: Schema = None) -> DataFrame:
    """Read JSON Lines. Inferred columns are sorted by name."""
    return scan(spark, path, "json", schema)


def write(
    df: DataFrame,
    path: str,
    format: str,
    partition_by: Sequence[str] = (),
    append: bool = False,
    extra_options: Mapping[str, str] | None = None,
) -> None:
    """Write a folder of part files in place of an earlier run's, or beside them. CSV and JSON get NULL for NaN."""
    _validate_overwrite_target(df, path)
    options = _WRITE_OPTIONS.get(format)
    writer = missing_to_null(df).write.options(**options) if options else df.write
    writer = writer.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    )
    if format == "csv":
        # Multiline CSV is not splittable, so cap each file at roughly the target partition size.
        row_bytes = _CSV_FIELD_BYTES * max(1, len(df.columns))
        writer.option(
            "maxRecordsPerFile", max(1, limit(df, PARTITION_BYTES) // row_bytes)
        )
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.save(
        path, format, "append" if append else "overwrite", **(extra_options or {})
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV with a header. NULL, NaN and empty strings become empty fields."""
    write(df, path, "csv")


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines, omitting fields that are NULL or NaN."""
    write(df, path, "json")


def read_output(
    spark: SparkSession, path: str, format: str, schema: StructType
) -> DataFrame:
    """Read back the output of ``write``."""
    has_string_columns = any(isinstance(field.dataType, StringType) for field in schema)
    return scan(spark, path, format, schema, multiline=has_string_columns)


def snapshot_sample(df: DataFrame, path: str, format: str, n: int = 5) -> DataFrame:
    """Write up to ``n`` arbitrary rows and return exactly the rows written."""
    write(limit_rows(df, n), path, format)
    return read_output(df.sparkSession, path, format, df.schema)


def export_table(
    spark: SparkSession, src: str, format: str, dst: str, multiline: bool = False
) -> DataFrame:
    """Convert a table in any format to CSV and return the written rows. CSV input is copied without type inference."""
    df = scan(spark, src, format, multiline=multiline, infer=False)
    write_csv(df, dst)
    return read_output(spark, dst, "csv", df.schema)


def _validate_overwrite_target(df: DataFrame, path: str) -> None:
    """Raise if the target is a file, is non-empty without Spark output markers, or contains input files of ``df``."""
    spark = df.sparkSession
    if folders.is_file(spark, path):
        raise FileExistsError(f"{path} is a file; the target must be a folder.")
    if not folders.holds(spark, path, "*"):
        return
    if not folders.holds(spark, path, "{_SUCCESS,_temporary}"):
        raise FileExistsError(
            f"{path} holds files that are not the output of an earlier run."
        )
    target_uri = urlsplit(folders.qualify_path(spark, path) + "/")
    for source_uri in map(urlsplit, df.inputFiles()):
        if source_uri.netloc == target_uri.netloc and unquote(
            source_uri.path
        ).startswith(target_uri.path):
            raise FileExistsError(f"{path} holds the input of this job.")
