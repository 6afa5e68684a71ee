"""Generators for a small test dataset covering the edge cases the schemas allow. All data is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stratafill.sources.catalog import SCHEMAS, get_table_path
from tests.support import NAN

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

HEADER = "SEX,MRACBPI2,HISPAN_I,AGE_P,DIBEV1"

# Synthetic survey lines, many of them intentionally malformed.
CSV_LINES = [
    "2,1,12,65,1",
    '"2","1","12","67","2"',
    "02,01,012,+66,-0",
    ",,,,",
    '1,"",12,,2',
    "",
    "   ",
    "\t",
    HEADER,
    "1,1,12",
    "1,1,12,40,2,",
    "1, 1,12,40,2",
    "1,1,12,40.0,2",
    "1,1,12,4e1,2",
    "1;1;12;40;2",
    "1,1,12,2147483647,2",
    "1,1,12,2147483648,2",
    "1,1,12,٤٠,2",
    '1,1,12,"40,2',
    '1,1,"1,2",40',
    "1,1,12,40,2 ",
    "#1,1,12,40,2",
    "1,1,12," + "0" * 5000 + "40,2",
]
JSON_LINES = [
    '{"SEX":2.0,"_AGEG5YR":10.0,"_IMPRACE":1.0,"_LLCPWT":231.4567890123}',
    ' {"_LLCPWT": 1e3, "_IMPRACE": 1, "_AGEG5YR": 5, "SEX": 1, "CALLS": [1, {"SEX": "x"}]} ',
    '{"SEX":null,"NOTE":"said \\"no\\", twice \\\\","OK":true}',
    '{"sex":"two","end":"."}',
    '{"\\u0053EX":1,"_LLCPWT":0.30000000000000004}',
    '{"SEX":1,"NOTE":"' + 'long \\" ' * 1000 + '"}',
    "{}",
    "",
    "  ",
    "\t",
    '{"SEX":"2"}',
    '{"SEX":""}',
    '{"SEX":true}',
    '{"SEX":[2]}',
    '{"SEX":2,"_LLCPWT":{"raw":1.5}}',
    '{"SEX":2,"_AGEG5YR":1',
    '{"SEX":2} and more',
    '{"SEX":2}{"SEX":1}',
    '{"SEX":2},{"end":"."}] cut',
    '[{"SEX":2}]',
    "{'SEX':2}",
    '{"SEX":02}',
    "null",
    "7",
    "# transfer resumed",
]

SUBJECTS = [
    "BUSY",
    "007",
    "7",
    "1e3",
    "A/B C=%20",
    "É'${x}",
    "NULL",
    "NO-FIX",
    "SINGLE",
]
FREE_TEXT = [
    'other, "ñu"\nsecond line',
    " male",
    "MALE ",
    "",
    " ",
    "a\r\nb\rc",
    "back\\slash\\",
    '"',
    "#1",
    "NaN",
]


def write_table(folder, name, rows, n_files=4):
    """Write rows with the table's declared schema, split across files so that multiple tasks read them."""
    table_dir = Path(get_table_path(str(folder), name))
    table_dir.mkdir()
    for part in range(n_files):
        pq.write_table(
            arrow_table(name, rows[part::n_files]), table_dir / f"{part}.parquet"
        )


def arrow_table(name, rows):
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(","))
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_empty_tables(folder):
    for name in SCHEMAS:
        write_table(folder, name, [], n_files=1)
    return str(folder)


def write_edge_case_tables(folder, seed=1):
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    interviews = _generate_interviews(rng, 500)
    tables = {
        "interview_survey": interviews,
        "interview_pilot": [(row[0], *row[2:-1]) for row in interviews[:25]],
        "phone_survey": _generate_phone_rows(rng, 600),
        "interview_csv_lines": _generate_file_lines(rng, CSV_LINES, [HEADER]),
        "phone_json_lines": _generate_file_lines(rng, JSON_LINES, []),
        "survey_codes": _codes(),
        "recode_rules": _generate_rules(rng),
        "individuals": _generate_individuals(rng, 400),
        "baseline_sample": [(draw, rng.gauss(3.75, 1.25)) for draw in range(12)],
        "sensor_readings": readings,
        "sensor_revisions": _generate_revisions(rng, readings),
    }
    for name, rows in tables.items():
        write_table(folder, name, rng.sample(rows, len(rows)))
    return str(folder)


def _sample_with_edge_cases(rng, typical_value, *edge_cases, share=0.85):
    return typical_value if rng.random() < share else rng.choice(edge_cases)


def _random_arrival_time(rng, year):
    return datetime(year + rng.choice([-1, 0, 0, 0, 1]), 12, 31, 23, 59, 59, 999_999)


def _generate_interviews(rng, n):
    return [
        (
            (index - 200) * 10**16,
            year := rng.choice([2019, 2020, 2021]),
            _sample_with_edge_cases(rng, rng.choice([1, 2, 2]), None, 9, -1),
            _sample_with_edge_cases(
                rng, 1, None, 2, 3, 6, 7, 12, 16, 17, 99, share=0.75
            ),
            _sample_with_edge_cases(rng, 12, None, 0, 2, 9, -1, 99),
            _sample_with_edge_cases(
                rng, 66, None, -1, 8, 17, 18, 24, 25, 79, 80, 999, share=0.6
            ),
            _sample_with_edge_cases(rng, rng.choice([1, 2, 2]), None, 3, 9),
            _random_arrival_time(rng, year),
        )
        for index in range(n)
    ]


def _generate_phone_rows(rng, n):
    return [
        (
            index * 7 - 100,
            year := rng.choice([2020, 2021, 2022]),
            _sample_with_edge_cases(
                rng, rng.choice([1.0, 2.0, 2.0]), None, NAN, 9.0, 1.5, -1.0
            ),
            _sample_with_edge_cases(
                rng,
                10.0,
                None,
                NAN,
                -1.0,
                1.0,
                2.0,
                5.0,
                6.5,
                12.0,
                13.0,
                14.0,
                share=0.6,
            ),
            _sample_with_edge_cases(
                rng, 1.0, None, NAN, 0.0, 2.0, 3.0, 5.0, 6.0, share=0.75
            ),
            _sample_with_edge_cases(
                rng, rng.lognormvariate(4, 2), None, NAN, 0.0, -1.0, 1e-7
            ),
            _random_arrival_time(rng, year),
        )
        for index in range(n)
    ]


def _generate_file_lines(rng, lines, header):
    extended_lines = lines + rng.choices(lines, k=150)
    lines_by_file = {
        "b +%41.txt": extended_lines,
        "a.txt": extended_lines,
        "Z.txt": extended_lines,
        "reordered.txt": extended_lines[::-1],
        "shorter.txt": extended_lines[:-1],
        "007": lines[:3],
        "tiny.txt": [] if header else lines[:1],
    }
    # One file has gaps in its line numbers, but its content still counts as identical.
    numbered_lines = [
        (name, 1 + index * (3 if name == "Z.txt" else 1), text)
        for name, file_lines in lines_by_file.items()
        for index, text in enumerate(header + file_lines)
    ]
    return [(line_id, *line) for line_id, line in enumerate(numbered_lines)]


def _codes():
    codes_by_field = {
        ("interview", "sex"): [1, 2, 2],
        ("interview", "mracbpi2"): [1, 2, 3, 6, 7, 12, 16, 17],
        ("interview", "hispan_i"): range(13),
        ("interview", "age_p"): range(86),
        ("interview", "dibev1"): [1, 2, 3],
        ("Interview", "sex"): [9],
        ("phone", "sex"): [1, 2],
        ("phone", "ageg5yr"): range(1, 15),
        ("phone", "no_such_field"): [1],
    }
    codes = [
        (*field, value) for field, values in codes_by_field.items() for value in values
    ]
    return [(code_id, *code) for code_id, code in enumerate(codes)]


def _generate_rules(rng):
    def sample_bounds(*values):
        return rng.choice([None, None, *values]), rng.choice([None, None, *values])

    schemes = ["tier", "Tier", "it's"]
    return [
        (
            2**40 - index,
            rng.choice(schemes),
            rng.randrange(3),
            *sample_bounds(2, 12),
            *sample_bounds(1, 7),
            *sample_bounds(18, 66, 80),
            index,
        )
        for index in range(20)
    ]


def _generate_individuals(rng, n):
    rows = []
    for uuid in SUBJECTS[:-2] + [f"S{index}" for index in range(n)]:
        actual = round(rng.lognormvariate(1.4, 0.4), rng.choice([1, 2, 7]))
        rows.append(
            (
                uuid,
                _sample_with_edge_cases(
                    rng,
                    rng.choice([25, 25, 25, 26, 30, rng.randrange(18, 60)]),
                    None,
                    0,
                    -3,
                    118,
                    share=0.93,
                ),
                _sample_with_edge_cases(
                    rng, rng.choice(["male", "female"]), None, *FREE_TEXT
                ),
                _sample_with_edge_cases(
                    rng,
                    rng.choice(["Android", "iOS"]),
                    None,
                    "",
                    " ANDROID ",
                    "ios",
                    "KaiOS",
                ),
                _sample_with_edge_cases(
                    rng, rng.randrange(20, 200), None, 0, -5, share=0.93
                ),
                _sample_with_edge_cases(
                    rng,
                    round(1.5 + actual / 2 + rng.gauss(0, 0.6), 1),
                    None,
                    NAN,
                    -1.0,
                    -1.0,
                    0.0,
                    share=0.7,
                ),
                _sample_with_edge_cases(rng, actual, None, NAN, -1.0, -1.0, -2.0),
            )
        )
    return rows


def _generate_channel_values(rng, has_location):
    def sample_missing():
        return rng.choice([None, NAN])

    return (
        (
            _sample_with_edge_cases(
                rng, round(rng.gauss(40, 0.01), 6), 0.0, -1.0, 40.0, share=0.95
            )
            if has_location
            else sample_missing()
        ),
        _sample_with_edge_cases(
            rng,
            round(rng.gauss(-74, 0.01), 6) if has_location else sample_missing(),
            sample_missing(),
            -74.0,
        ),
        _sample_with_edge_cases(
            rng,
            rng.randrange(11) / 10,
            None,
            NAN,
            -1.0,
            0.19,
            1.5,
            share=0.3 if not has_location else 0.9,
        ),
        _sample_with_edge_cases(rng, rng.choice([0.0, 1.0]), None, NAN),
    )


def _generate_readings(rng):
    """Generate skewed readings: one subject has most rows, a multi-block gap, and 100 duplicates of one reading."""
    rows = []
    for uuid in SUBJECTS:
        # DST starts in New York on 2024-03-10, skipping from 02:00 to 03:00.
        recorded_at = (
            datetime(1969, 12, 31, 23, 50)
            if uuid == "7"
            else datetime(2024, 3, 10, 1, 40)
        )
        eventid = rng.choice([0, -(2**62)])
        has_location = False
        for index in range({"BUSY": 500, "007": 90, "SINGLE": 1}.get(uuid, 25)):
            eventid += rng.choice([1, 1, 1, 2, 2**53])
            recorded_at += timedelta(
                seconds=_sample_with_edge_cases(
                    rng,
                    60,
                    0,
                    0.000001,
                    7.5,
                    300,
                    1800,
                    1860,
                    -3600,
                    200_000,
                    share=0.6,
                )
            )
            has_location = (
                _sample_with_edge_cases(rng, has_location, not has_location, share=0.75)
                and uuid != "NO-FIX"
                and not 200 < index < 270
            )
            uploaded_at = recorded_at + timedelta(
                seconds=rng.choice([0, 3600, 3600.000001, 90_000])
            )
            rows.append(
                (
                    uuid,
                    eventid,
                    _sample_with_edge_cases(rng, recorded_at, None, share=0.95),
                    uploaded_at,
                    *_generate_channel_values(rng, has_location),
                )
            )
    return rows + rng.choices(rows, k=40) + [rows[30]] * 100


def _generate_revisions(rng, readings):
    rows = []
    for revision_id, (uuid, eventid, recorded_at, uploaded_at, *_) in enumerate(
        rng.choices(readings, k=150)
    ):
        uuid, eventid = _sample_with_edge_cases(
            rng,
            (uuid, eventid),
            (uuid, eventid + 1),
            (uuid, eventid - 1),
            ("NEW", revision_id % 3),
        )
        uploaded_at += timedelta(hours=rng.choice([-1, 0, 0, 1, 2]))
        rows.append(
            (
                revision_id - 20,
                uuid,
                eventid,
                recorded_at,
                uploaded_at,
                *_generate_channel_values(rng, rng.random() < 0.6),
            )
        )
    return rows + rows[:10]
