"""Tests for readers, writers, file audits and the keyed table."""

import json
import re
from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from stratafill.jobs.exports import run_export
from stratafill.jobs.linkage import scan_interview_files, scan_phone_files
from stratafill.jobs.revisions import InterpolatedLatitudes, RevisedReadings
from stratafill.operators import deliveries, joins
from stratafill.operators.deliveries import find_duplicate_files, infer_json_fields
from stratafill.session import BROADCAST_BYTES, PARTITION_BYTES, settings
from stratafill.sources import files, folders
from stratafill.sources.catalog import SCHEMAS, load_table, get_table_path
from stratafill.sources.key_layout import KeyLayout
from stratafill.sources.keyed_table import KeyedTable
from stratafill.sources.lines import scan_validated_csv
from tests.awkward_tables import CSV_LINES, FREE_TEXT, HEADER, JSON_LINES
from tests.support import (
    NAN,
    assert_same_rows,
    make_readings_with_duplicates,
    collect_rows,
    saved,
    capture_scanned_rows,
    capture_shuffled_rows,
)

JSON_KEYS = ["SEX", "_AGEG5YR", "_IMPRACE", "_LLCPWT"]

# Additional synthetic malformed lines.
DUPLICATE_KEY_LINES = [
    '{"SEX":1,"SEX":2}',
    '{"SEX":"x","SEX":2}',
    '{"SEX":1,"SEX":"x"}',
    '{"SEX":1,"SEX":null}',
    '{"SEX":NaN}',
]


def parse_csv(line):
    fields = line.split(",")
    if len(fields) != 5 or not all(
        re.fullmatch(r'("?)([+-]?[0-9]+)?\1', field) for field in fields
    ):
        return None
    values = [float(field.strip('"')) if field.strip('"') else None for field in fields]
    return values if all(-(2**31) <= (value or 0) < 2**31 for value in values) else None


def parse_json_object(line):
    try:
        document = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def parse_json(line):
    document = parse_json_object(line)
    values = None if document is None else [document.get(key) for key in JSON_KEYS]
    return (
        values
        if values and all(type(value) in (int, float, type(None)) for value in values)
        else None
    )


def expected_rows(file_name, lines, parse, num_columns):
    non_blank_lines = [line for line in lines if line.strip(" ")]
    return [
        (
            file_name,
            *(parse(line) or [None] * num_columns),
            None if parse(line) else line,
        )
        for line in non_blank_lines
    ]


def test_validated_csv_reader_handles_files_split_across_tasks(spark, tmp_path):
    contents = {
        "a b+%41.csv": CSV_LINES * 3,
        "header only.csv": [],
        "c.csv": CSV_LINES[:2],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_text("\n".join([HEADER, *lines]), encoding="utf-8")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        rows = collect_rows(scan_interview_files(spark, str(tmp_path)))
    assert_same_rows(
        rows,
        [
            row
            for name, lines in contents.items()
            for row in expected_rows(name, lines, parse_csv, 5)
        ],
    )


def test_validated_csv_reader_resolves_columns_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'note,"b",a\n"said ""no"", twice",1.5e1,7\nplain,x,7\n'
    )
    df = scan_validated_csv(spark, str(tmp_path), StructType.fromDDL("a int, b double"))
    assert_same_rows(df, [("a.csv", 7, 15.0, None), ("a.csv", None, None, "plain,x,7")])


def test_validated_csv_reader_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,2\n3,4")
    (tmp_path / "b.csv").write_text("b,a\n1,2")
    with pytest.raises(PySparkException, match="lacks the header"):
        scan_validated_csv(
            spark, str(tmp_path), StructType.fromDDL("a int, b int")
        ).collect()


def test_validated_json_reader_matches_reference_parser(spark, tmp_path):
    lines = JSON_LINES + DUPLICATE_KEY_LINES
    (tmp_path / "a.json").write_text("\n".join(lines), encoding="utf-8")
    assert_same_rows(
        scan_phone_files(spark, str(tmp_path)),
        expected_rows("a.json", lines, parse_json, 4),
        tolerance=0,
    )


def test_single_medium_file_is_parsed_on_all_cores(spark, tmp_path):
    (tmp_path / "a.json").write_text("\n".join([JSON_LINES[0]] * 20_000))
    df = scan_phone_files(spark, str(tmp_path / "*.json")).selectExpr(
        "spark_partition_id() AS task", "sex"
    )
    assert df.selectExpr("count(DISTINCT task)", "count(sex)").first() == (
        spark.sparkContext.defaultParallelism,
        20_000,
    )


def test_find_duplicate_files_compares_lines_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(deliveries, "_line_hash", lambda seed, place: "0L")
    contents = {
        "a": ["x", "y"],
        "b": ["y", "x"],
        "c": ["x", "y"],
        "d": ["y", "x"],
        "e": ["x", None],
        "f": ["x"],
    }
    rows = [
        (0, name, line_no, line)
        for name, lines in contents.items()
        for line_no, line in enumerate(lines, 1)
    ]
    report_df = find_duplicate_files(
        spark.createDataFrame(rows, SCHEMAS["phone_json_lines"]).coalesce(2)
    )
    expected = list(zip("abcdef", "ababef", [2, 2, 2, 2, 1, 1]))
    assert_same_rows(
        report_df.select("file_name", "first_file", "n_identical"), expected
    )


def test_json_schema_inference_uses_last_value_of_duplicate_key(spark):
    lines_df = spark.createDataFrame(
        [(1, "a", 1, '{"k":"x","j":1,"k":2.0}')], SCHEMAS["phone_json_lines"]
    )
    assert_same_rows(
        infer_json_fields(lines_df), [("a", "k", 1, "double"), ("a", "j", 1, "integer")]
    )


@pytest.mark.parametrize("format", ["csv", "json", "parquet", "orc"])
def test_snapshot_returns_written_rows_and_overwrites_on_rerun(spark, tmp_path, format):
    rows = [(index, text, index / 7) for index, text in enumerate(FREE_TEXT) if text]
    df = spark.createDataFrame(rows, "id int, `a:text` string, `b.number` double")
    assert_same_rows(
        files.snapshot_sample(df, str(tmp_path), format, n=100), rows, tolerance=0
    )
    sample = collect_rows(files.snapshot_sample(df, str(tmp_path), format))
    assert len(set(sample)) == 5 and set(sample) <= set(rows)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product('",\n\r \\\t#a\0\ufeff', repeat=length)
    ]
    df = spark.createDataFrame(
        [(text, text) for text in texts], "first string, last string"
    )
    files.write_csv(df, str(tmp_path))
    assert_same_rows(files.read_output(spark, str(tmp_path), "csv", df.schema), df)


def test_large_partition_written_as_csv_is_read_in_parallel(spark, tmp_path):
    df = spark.range(0, 5000, 1, 1).selectExpr(
        "id", "concat('two\\nlines ', id) AS note"
    )
    with settings(
        spark, {PARTITION_BYTES: 32_000, "spark.sql.files.maxPartitionBytes": 32_000}
    ):
        files.write_csv(df, str(tmp_path))
        reloaded_df = files.read_output(spark, str(tmp_path), "csv", df.schema)
        assert reloaded_df.selectExpr("spark_partition_id()").distinct().count() >= 4
    assert max(part.stat().st_size for part in tmp_path.glob("part-*")) <= 32_000
    assert_same_rows(reloaded_df, df)


def test_csv_and_json_readers_infer_schema(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, 2.5, "x"), (None, NAN, None)], "z int, y double, x string"
    )
    files.write_csv(df, str(tmp_path / "csv"))
    files.write_json(df, str(tmp_path / "json"))
    csv_df = files.scan_csv(spark, str(tmp_path / "csv"))
    json_df = files.scan_json(spark, str(tmp_path / "json"))
    assert csv_df.dtypes == df.dtypes
    assert json_df.dtypes == [("x", "string"), ("y", "double"), ("z", "bigint")]
    assert_same_rows(csv_df, [(1, 2.5, "x"), (None, None, None)])
    assert_same_rows(json_df, [("x", 2.5, 1), (None, None, None)])


@pytest.mark.parametrize(
    ("table", "layout", "header"),
    [
        (
            "individuals",
            "individuals",
            "uuid,age,gender,system,hours_in_study,perceived_average_screen_time,actual_",
        ),
        (
            "sensor_readings",
            "sensors",
            "uuid,eventid,recorded_at,uploaded_at,location:raw_latitude,location:raw_longitude,",
        ),
    ],
)
def test_export_uses_file_column_names_and_round_trips(
    spark, awkward_dir, tmp_path, table, layout, header
):
    first_df = run_export(
        spark,
        get_table_path(awkward_dir, table),
        "parquet",
        str(tmp_path / "first"),
        layout,
    )
    assert all(
        part.read_text(encoding="utf-8").startswith(header)
        for part in (tmp_path / "first").glob("part-*")
    )
    second_df = run_export(
        spark,
        str(tmp_path / "first"),
        "csv",
        str(tmp_path / "second"),
        layout,
        multiline=True,
    )
    assert_same_rows(second_df, first_df, tolerance=0)


def test_large_csv_export_runs_in_parallel_and_fails_on_malformed_line(spark, tmp_path):
    source = tmp_path / "large.csv"
    target = tmp_path / "copy"
    source.write_text("a,b\n" + "1,text\n" * 3000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 6000}):
        assert run_export(spark, str(source), "csv", str(target)).count() == 3000
    assert len(list(target.glob("part-*"))) == 4
    source.write_text('a,b\n1,"two\nlines"\n')
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        run_export(spark, str(source), "csv", str(target))


def test_export_never_overwrites_unrelated_files_or_its_input(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    source = str(tmp_path / "an earlier run")
    files.write(spark.range(3), source, "parquet")
    for target in (str(tmp_path), str(tmp_path / "notes.txt"), source):
        with pytest.raises(FileExistsError):
            files.export_table(spark, source, "parquet", target)
    assert (tmp_path / "notes.txt").read_text() == "keep" and spark.read.parquet(
        source
    ).count() == 3


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    schema = "a string, b int, value double"
    table = KeyedTable(spark, str(tmp_path), ["a", "b"], schema, max_folders=3)
    expected = {}
    steps = [
        ({("x", 1): 1.0, ("x", 2): 2.0, ("y", 1): 3.0}, []),
        ({("x", 1): None, ("z", 1): 4.0}, [("y", 1), ("z", 1)]),
        ({("y", 1): 5.0}, [("x", 2)]),
        ({("x", 1): 6.0}, [("z", 1)]),
    ]
    assert table.version() == -1 and table.read().isEmpty()
    for upserts, deleted_keys in steps:
        upserts_df = spark.createDataFrame(
            [(*key, value) for key, value in upserts.items()], schema
        )
        table.upsert(upserts_df, spark.createDataFrame(deleted_keys, "a string, b int"))
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        assert_same_rows(
            table.read(), [(*key, value) for key, value in expected.items()]
        )
    assert table.version() == 3 and len(table.obsolete()) == 3
    assert_same_rows(
        table.read(matching=spark.createDataFrame([("y",), ("y",)], "a string")),
        [("y", 1, 5.0)],
    )


def test_keyed_table_compacts_small_changes_without_rewriting_large_load(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), ["id"], "id bigint, value bigint", max_folders=3
    )
    table.replace(spark.range(50_000).selectExpr("id", "0 AS value"))
    for step in range(1, 6):
        table.upsert(
            spark.range(step, step + 1).selectExpr("id", "id AS value"),
            removed=spark.range(step - 1, step),
        )
    assert table.read().selectExpr("count(*)", "min(id)", "sum(value)").first() == (
        49_995,
        5,
        5,
    )
    assert len(table.obsolete()) == 4 and not any(
        "-00000000-" in path for path in table.obsolete()
    )


def test_lookup_of_many_subjects_prunes_partitions(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        ["subject", "at"],
        "subject string, at bigint, seen boolean",
    )
    df = spark.range(80_000).selectExpr(
        "if(id % 2 = 0, 'busy', string(id % 4000)) AS subject", "id AS at"
    )
    with settings(spark, {PARTITION_BYTES: 50_000}):
        table.replace(df.selectExpr("*", "at % 100 = 0 AS seen"))
    (folder,) = tmp_path.glob("*-partitioned")
    stored_df = spark.read.parquet(str(folder)).selectExpr(
        "*", "_metadata.file_path AS path"
    )
    hot_key_pdf = stored_df.where("subject = 'busy'").toPandas().sort_values("at")
    required_paths = {
        hot_key_pdf.path.iloc[-1],
        stored_df.where(f"_bucket <> {hot_key_pdf._bucket.iloc[0]}").first().path,
    }
    batch_df = (
        stored_df.where(stored_df.path.isin(required_paths))
        .where("at > 75000")
        .select("subject", "at")
        .checkpoint()
    )
    assert (
        hot_key_pdf.path.nunique() > 2
        and batch_df.select("subject").distinct().count() > 256
    )

    # Corrupt all other files so that the read fails unless they are pruned.
    for part in tmp_path.rglob("*.parquet"):
        if not any(path.endswith(str(part)) for path in required_paths):
            part.write_text("unreadable")
    assert_same_rows(table.read(matching=batch_df).drop("seen"), batch_df)
    range_df = table.read_around(
        spark.sql("SELECT 'busy' AS subject, 79050L AS _from, 79100L AS _to"), "seen"
    )
    assert sorted(row.at for row in range_df.collect()) == list(
        range(79_000, 79_201, 2)
    )


def test_large_latitudes_table_is_written_once(spark, awkward_dir, tmp_path):
    with settings(spark, {PARTITION_BYTES: 6000}):
        InterpolatedLatitudes(spark, str(tmp_path)).load(
            load_table(spark, awkward_dir, "sensor_readings")
        )
    assert [
        folder.name.endswith("-partitioned") for folder in tmp_path.glob("versions-*")
    ] == [True]


def test_large_readings_load_is_shuffled_and_written_once(spark, tmp_path):
    store = RevisedReadings(spark, str(tmp_path))
    readings_df = make_readings_with_duplicates(spark)
    with settings(spark, {PARTITION_BYTES: 100_000}), capture_shuffled_rows(
        spark
    ) as counts:
        store.load(readings_df)
    assert sum(counts) < 1.1 * readings_df.count()
    assert [
        folder.name.endswith("-partitioned") for folder in tmp_path.glob("versions-*")
    ] == [True]
    assert_same_rows(
        store.table.read().select(*readings_df.columns), readings_df.distinct()
    )


def test_large_readings_load_plans_partitions_in_one_scan(spark, tmp_path):
    readings_df = saved(make_readings_with_duplicates(spark), tmp_path / "arrived")
    with settings(spark, {PARTITION_BYTES: 100_000}), capture_scanned_rows(
        spark
    ) as counts:
        RevisedReadings(spark, str(tmp_path / "stored")).load(readings_df)
    # One scan each for partition planning, range boundary sampling and the shuffle.
    assert sum(counts) <= 3 * readings_df.count()


@pytest.mark.parametrize(("asked", "planned"), [(7, 7), (11, 12), (6000, 6000)])
def test_layout_from_slot_stats_matches_layout_from_bucket_stats(spark, asked, planned):
    df = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'busy' WHEN 1 THEN string(id) END AS subject",
        "if(id % 5 = 0, NULL, id) AS at",
    )
    layout = KeyLayout.plan(
        df, "subject", "at", asked, KeyLayout.measure(df, "subject", "at")
    )
    assert layout == KeyLayout.plan(df, "subject", "at", planned)
    assert layout.stretch_bits and layout.n_rows == 9000


@pytest.mark.parametrize("n_rows", [0, 3000])
def test_planned_load_preserves_null_keys_and_deduplicates(spark, tmp_path, n_rows):
    table = KeyedTable(
        spark, str(tmp_path), ["subject", "at"], "subject string, at bigint"
    )
    df = spark.range(n_rows).selectExpr(
        "if(id % 2 = 0, NULL, string(id % 50)) AS subject", "nullif(id % 700, 1) AS at"
    )
    with settings(spark, {PARTITION_BYTES: 9000}):
        table.replace(df, like=df, drop_copies=True)
    assert_same_rows(table.read(), df.distinct())
    assert_same_rows(table.read(matching=df), df.distinct())


def test_changes_too_large_to_broadcast_do_not_shuffle_unchanged_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], "id bigint, value bigint")
    changes_df = spark.range(0, 100_000, 100).selectExpr("id", "1 AS value")
    with settings(
        spark,
        {
            PARTITION_BYTES: 100_000,
            BROADCAST_BYTES: 9000,
            "spark.sql.autoBroadcastJoinThreshold": 1,
        },
    ):
        table.replace(spark.range(100_000).selectExpr("id", "0 AS value"))
        table.upsert(changes_df)
        with capture_shuffled_rows(spark) as counts:
            assert table.read().selectExpr("count(*)", "sum(value)").first() == (
                100_000,
                1000,
            )
            assert_same_rows(table.read(matching=changes_df), changes_df)
    assert sum(counts) < 30_000


def test_lookup_on_unchanged_table_builds_one_bloom_filter(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), ["id"], "id bigint")
    calls = []
    table.replace(spark.range(10_000))
    keys_df = spark.range(2000).selectExpr("nullif(id % 1000 * 20, 0) AS id")
    monkeypatch.setattr(
        joins,
        "_sift",
        lambda *args, original=joins._sift: calls.append(1) or original(*args),
    )
    with settings(spark, {BROADCAST_BYTES: 9000}):
        assert_same_rows(table.read(matching=keys_df), spark.range(20, 10_000, 20))
    assert len(calls) == 1


def test_active_folder_lookup_cost_is_independent_of_commit_count(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), ["id"], "id bigint")
    calls = []
    call_counts = []
    table.upsert(spark.range(2))
    monkeypatch.setattr(
        folders,
        "_resolve",
        lambda *args, original=folders._resolve: calls.append(1) or original(*args),
    )
    manifest = (tmp_path / "manifests" / "0000000001.json").read_text()
    for n_commits in (10, 1000):
        for version in range(2, n_commits + 1):
            new_manifest = manifest.replace('"version": 0', f'"version": {version}')
            (tmp_path / "manifests" / f"{version:010d}.json").write_text(new_manifest)
        assert table.version() == n_commits and len(calls) < 60
        calls.clear()
        assert table.read().count() == 2
        call_counts.append(len(calls))
    assert call_counts == [2, 2]


def test_keyed_table_ignores_replayed_and_incomplete_commits(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], "id bigint")
    table.upsert(spark.range(2), version=0)
    table.upsert(spark.range(9), version=0)
    uncommitted_writer = spark.range(9).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    uncommitted_writer.parquet(str(tmp_path / "versions-00000000-00000001-stopped"))
    assert_same_rows(table.read(), [(0,), (1,)])
    table.upsert(spark.range(3), version=1)
    assert_same_rows(table.read(), [(0,), (1,), (2,)])
