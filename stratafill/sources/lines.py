"""Line-based survey file readers that quarantine malformed lines instead of failing the job.

Both readers return ``file_name``, the declared columns and ``bad_line``. Valid lines have parsed values and a NULL
``bad_line``; malformed lines keep only their raw text. Lines that are empty or all spaces are skipped. Files
are split across tasks. A multipart file can be supplied as a partition directory named ``file_name=<name>``.
"""

from __future__ import annotations

import csv
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, NumericType, StructType

from stratafill.functions.expressions import (
    aggregate,
    with_sql_columns,
    literal,
    quote_identifier,
)
from stratafill.functions.parsing import (
    END_KEY,
    INTEGER,
    NUMBER,
    TEXT_MARKER,
    parse_json_object,
    regex_full_match,
)
from stratafill.session import materialize
from stratafill.sources import folders

_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_TRIVIAL_BYTES, _SPLIT_BYTES = 2**20, 2**27
_EXPLODE_CHUNK_SIZE = 100_000


@dataclass(frozen=True)
class ParsedLines:
    """Input lines as raw ``text`` and as ``typed`` rows, in which headers are still marked as bad lines."""

    text: DataFrame
    typed: DataFrame
    header: str | None = None

    def rows(self) -> DataFrame:
        """Return the rows as a lazy DataFrame. Counting headers takes a second scan, but lines are parsed once."""
        if self.header is None:
            return self.typed.drop("file_id")
        duplicate_headers = _find_duplicate_headers(
            self.text, f"count_if(line = {literal(self.header)})", self.header
        )
        data_rows = self.typed.filter(f"NOT bad_line <=> {literal(self.header)}").drop(
            "file_id"
        )
        return data_rows.unionByName(
            explode_line_counts(duplicate_headers), allowMissingColumns=True
        )

    def stored(
        self,
        prepare: Callable[[DataFrame], DataFrame],
        count_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Materialize the rows to shared storage in one scan, with each row's input line count in ``n_lines``.

        If ``count_by`` is set, only those data columns of the ``prepare`` output are kept, and identical rows
        within a file are aggregated into one.
        """
        df = prepare(self.typed)
        if count_by is None:
            df = materialize(with_sql_columns(df, n_lines="1L"))
        else:
            df = materialize(
                aggregate(
                    df,
                    ["file_name", "file_id", "bad_line", *count_by],
                    n_lines="count(*)",
                )
            )
        if self.header is not None:
            is_header = f"bad_line <=> {literal(self.header)}"
            duplicate_headers = _find_duplicate_headers(
                df, f"sum(if({is_header}, n_lines, 0))", self.header
            )
            df = df.filter(f"NOT {is_header}").unionByName(
                duplicate_headers, allowMissingColumns=True
            )
        return df.drop("file_id")


def explode_line_counts(df: DataFrame) -> DataFrame:
    """Repeat each row ``n_lines`` times, exploding in chunks to limit array size."""
    chunks = with_sql_columns(
        df, n_lines=f"explode(sequence(n_lines, 1, -{_EXPLODE_CHUNK_SIZE}))"
    )
    return with_sql_columns(
        chunks, n_lines=f"explode(sequence(1, least(n_lines, {_EXPLODE_CHUNK_SIZE})))"
    ).drop("n_lines")


def scan_validated_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Return the result of ``parse_csv`` as a lazy DataFrame."""
    return parse_csv(spark, path, schema).rows()


def scan_validated_json(
    spark: SparkSession, path: str, schema: StructType, required: Sequence[str] = ()
) -> DataFrame:
    """Return the result of ``parse_json`` as a lazy DataFrame."""
    return parse_json(spark, path, schema, required).rows()


def parse_csv(spark: SparkSession, path: str, schema: StructType) -> ParsedLines:
    """Parse numeric CSV files that share the same header.

    Columns are matched by name and undeclared ones are ignored. A valid line has as many fields as the header,
    and each declared field is empty or a number of its type, optionally double-quoted and without spaces.

    Raises ValueError if the header lacks a declared column. A file with a different header fails the read.
    """
    lines = _read_lines(spark, path, schema)
    first_row = lines.filter("in_first_block").select("line").first()
    header = first_row.line if first_row else ",".join(schema.names)
    header_cols = next(csv.reader([header]))
    _require_columns(path, schema.names, header_cols)

    def build_field_pattern(name: str) -> str:
        if name not in schema.names:
            return f"(?:{_CSV_FIELD_PATTERN})"
        number_pattern = (
            INTEGER if isinstance(schema[name].dataType, IntegralType) else NUMBER
        )
        return f'({number_pattern}|"{number_pattern}"|""|)'

    line_pattern = ",".join(build_field_pattern(name) for name in header_cols)
    projected_line = "line"
    if header_cols != schema.names:
        captured_cols = [name for name in header_cols if name in schema.names]
        replacement = ",".join(
            f"${captured_cols.index(name) + 1}" for name in schema.names
        )
        projected_line = (
            f"regexp_replace(line, {literal(f'^{line_pattern}$')}, '{replacement}')"
        )
    parse_expr = f"""if({regex_full_match("line", line_pattern)}, split(replace({projected_line}, '"'), ','), NULL)"""
    field_exprs = [f"nullif(parsed[{index}], '')" for index in range(len(schema))]
    return ParsedLines(
        lines,
        _typed(_repartition_small_input(lines, path), parse_expr, field_exprs, schema),
        header,
    )


def parse_json(
    spark: SparkSession, path: str, schema: StructType, required: Sequence[str] = ()
) -> ParsedLines:
    """Parse numeric JSON Lines files.

    A valid line is a single object in which each declared key is a number, null or absent. Keys are
    case-sensitive, undeclared keys are ignored, and duplicate keys resolve to the last value.

    Raises ValueError if the input is non-empty and a ``required`` key is missing from every line.
    """
    lines = _read_lines(spark, path, schema)
    key_checks = [f"contains(line, {literal(json.dumps(key))})" for key in required]
    # This check usually short-circuits on the first line.
    if key_checks and lines.filter(" AND ".join(key_checks)).isEmpty():
        keys_found = lines.selectExpr(
            *(f"coalesce(any({check}), true)" for check in key_checks)
        ).first()
        _require_columns(
            path, required, [key for key, found in zip(required, keys_found) if found]
        )

    keys = [quote_identifier(TEXT_MARKER + name) for name in schema.names]
    object_type = f"struct<{', '.join(f'{key}: string' for key in [*keys, quote_identifier(END_KEY)])}>"
    field_exprs = [f"parsed.{key}" for key in keys]
    return ParsedLines(
        lines,
        _typed(
            _repartition_small_input(lines, path),
            parse_json_object("line", object_type),
            field_exprs,
            schema,
        ),
    )


def _require_columns(
    path: str, required: Sequence[str], present: Sequence[str]
) -> None:
    missing = [name for name in required if name not in present]
    if missing:
        raise ValueError(f"{path} lacks the required columns {missing}.")


def _read_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if not all(isinstance(field.dataType, NumericType) for field in schema):
        raise TypeError("The checked readers take numeric columns only.")
    is_partitioned = folders.holds(spark, path, "file_name=*")
    text_df = spark.read.schema(
        "value string, file_name string" if is_partitioned else "value string"
    ).text(path)
    file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    return text_df.selectExpr(
        "file_name" if is_partitioned else f"{file_name_expr} AS file_name",
        "xxhash64(_metadata.file_path) AS file_id",
        "_metadata.file_block_start = 0 AS in_first_block",
        "value AS line",
    ).filter("trim(line) <> ''")


def _repartition_small_input(lines: DataFrame, path: str) -> DataFrame:
    """Repartition a small input across all cores, since Spark would pack its largest files into a single task."""
    spark = lines.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    should_repartition = (
        _TRIVIAL_BYTES < folders.size(spark, path) < _SPLIT_BYTES * parallelism
    )
    return lines.repartition(parallelism) if should_repartition else lines


def _typed(
    lines: DataFrame, parse_expr: str, field_exprs: Sequence[str], schema: StructType
) -> DataFrame:
    """Cast ``field_exprs`` to the schema's types. A line is valid if parsing and every cast succeed."""
    # Use a generator to parse each line once; a projection would be inlined into every downstream filter.
    parsed_df = lines.selectExpr(
        "file_name", "file_id", "line", f"explode(array({parse_expr})) AS parsed"
    )
    casts = [
        f"try_cast({expr} AS {field.dataType.simpleString()})"
        for expr, field in zip(field_exprs, schema)
    ]
    cast_checks = [
        f"({expr} IS NULL OR {cast} IS NOT NULL)"
        for expr, cast in zip(field_exprs, casts)
    ]
    is_valid = " AND ".join(["parsed IS NOT NULL", *cast_checks])
    columns = [
        f"if(is_good, {cast}, NULL) AS {quote_identifier(name)}"
        for cast, name in zip(casts, schema.names)
    ]
    flagged_df = parsed_df.selectExpr("*", f"{is_valid} AS is_good")
    return flagged_df.selectExpr(
        "file_name", "file_id", *columns, "if(is_good, NULL, line) AS bad_line"
    )


def _find_duplicate_headers(
    lines: DataFrame, count_expr: str, header: str
) -> DataFrame:
    """Report all but one header per file as bad lines. Uses counts because file splits have no line numbers."""
    counts = aggregate(lines, ["file_name", "file_id"], headers=count_expr)
    error_expr = (
        f"raise_error(concat(file_name, ' lacks the header ', {literal(header)}))"
    )
    duplicate_count_expr = f"if(headers = 0, {error_expr}, headers - 1) AS n_lines"
    return counts.selectExpr(
        "file_name", f"{literal(header)} AS bad_line", duplicate_count_expr
    ).filter("n_lines > 0")
