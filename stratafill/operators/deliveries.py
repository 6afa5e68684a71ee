"""Schema inference and duplicate detection for delivered files.

The input has one row per line, with ``line_id``, ``file_name``, ``line_no`` and ``line_text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stratafill.functions.bitsets import distinct_in_word, word
from stratafill.functions.expressions import (
    ColumnNames,
    aggregate,
    as_list,
    with_sql_columns,
    quote_identifiers,
)
from stratafill.functions.parsing import (
    INTEGER,
    NUMBER,
    TEXT_MARKER,
    parse_json_object,
    regex_full_match,
)
from stratafill.operators.joins import null_safe_join, lookup_join
from stratafill.operators.series import POSITION, row_position
from stratafill.session import materialize

# Types ranked from narrowest to widest. A field takes the widest type among its values.
_TYPES = "array('empty', 'integer', 'double', 'other')"
_FIELD_PROFILE = {
    "n_values": "count(text)",
    "_rank": f"""max(CASE WHEN text IS NULL THEN 0 WHEN {regex_full_match("text", INTEGER)} THEN 1
                          WHEN {regex_full_match("text", NUMBER)} THEN 2 ELSE 3 END)""",
}
_FIELD_REPORT = [
    "file_name",
    "field_name",
    "n_values",
    f"{_TYPES}[_rank] AS inferred_type",
]

# A file's fingerprint is two independent 64-bit hashes.
_FINGERPRINT = ["_hash_0", "_hash_1"]


def infer_csv_fields(lines: DataFrame) -> DataFrame:
    """Return ``n_values`` and the narrowest ``inferred_type`` that fits, per ``file_name`` and header ``field_name``.

    The type is 'empty', 'integer', 'double' or 'other'. Lines are split at every comma, and those whose field
    count differs from the header's are ignored.
    """
    tokenized = with_sql_columns(lines, pieces="split(line_text, ',')")
    tokens = tokenized.selectExpr(
        "file_name",
        "line_no",
        "size(pieces) AS width",
        "posexplode(pieces) AS (place, piece)",
    )
    unquoted = with_sql_columns(
        tokens,
        piece="""if(piece LIKE '"%"', substr(piece, 2, length(piece) - 2), piece)""",
    )
    partial_profiles = aggregate(
        with_sql_columns(
            unquoted,
            text="if(line_no > 1 AND piece <> '', piece, NULL)",
            name="if(line_no = 1, piece, NULL)",
        ),
        ["file_name", "width", "place", "name"],
        **_FIELD_PROFILE,
    )
    # Each field position now has at most two rows: one for its header and one for its values.
    profiles = aggregate(
        partial_profiles,
        ["file_name", "width", "place"],
        field_name="max(name)",
        n_values="sum(n_values)",
        _rank="max(_rank)",
    )
    return profiles.filter("field_name IS NOT NULL").selectExpr(*_FIELD_REPORT)


def infer_json_fields(lines: DataFrame) -> DataFrame:
    """Infer the types of the top-level keys in lines that hold a single JSON object.

    Returns the same columns as ``infer_csv_fields``. JSON nulls are not counted as values.
    """
    objects = lines.selectExpr(
        "file_name",
        f"explode(array({parse_json_object('line_text', 'map<string, string>')})) AS object",
    )
    entries = objects.selectExpr(
        "file_name",
        "reverse(map_keys(object)) AS keys",
        "posexplode(object) AS (place, key, text)",
    )
    last_per_key = entries.filter("array_position(keys, key) = size(keys) - place")
    fields = with_sql_columns(
        last_per_key, field_name=f"substr(key, {len(TEXT_MARKER) + 1})"
    )
    return aggregate(fields, ["file_name", "field_name"], **_FIELD_PROFILE).selectExpr(
        *_FIELD_REPORT
    )


def find_duplicate_files(lines: DataFrame, by: ColumnNames = ()) -> DataFrame:
    """Group identical files, returning ``n_lines``, ``first_file``, ``n_identical`` and ``is_copy`` for each file.

    Each line is hashed with its position in the file and the hashes are combined by XOR. The fingerprint depends
    on line order but can be aggregated in any order, so no file is ever reassembled. Files with equal fingerprints
    are then compared line by line. Lines are shuffled only for that comparison, and to renumber files whose
    line numbers have gaps or duplicates.
    """
    by = as_list(by)
    file_keys = [*by, "file_name"]
    content_keys = [*by, "n_lines", *_FINGERPRINT]
    indexed_lines = with_sql_columns(lines, **{POSITION: "line_no - 1L"})
    files = materialize(_compute_fingerprints(indexed_lines, file_keys, POSITION))
    misnumbered = files.filter("NOT _is_consecutive").selectExpr(
        *quote_identifiers(file_keys), "true AS _is_misnumbered"
    )
    if not misnumbered.isEmpty():
        flagged = lookup_join(indexed_lines, misnumbered, file_keys)
        renumbered = row_position(
            flagged.filter("_is_misnumbered"), file_keys, ["line_no", "line_id"]
        )
        files = materialize(
            files.filter("_is_consecutive").unionByName(
                _compute_fingerprints(renumbered, file_keys, POSITION)
            )
        )
        indexed_lines = flagged.filter("_is_misnumbered IS NULL").unionByName(
            renumbered
        )
    verified = _with_first_file(files, indexed_lines, by, content_keys)
    group_sizes = aggregate(verified, [*by, "first_file"], n_identical="count(*)")
    return lookup_join(verified, group_sizes, [*by, "first_file"]).selectExpr(
        *quote_identifiers(file_keys),
        "n_lines",
        "first_file",
        "n_identical",
        "file_name <> first_file AS is_copy",
    )


def _with_first_file(
    files: DataFrame, indexed_lines: DataFrame, by: list[str], content_keys: list[str]
) -> DataFrame:
    """Add ``first_file`` by comparing each file with the first one that shares its fingerprint.

    Files that differ (hash collisions) are recursively compared with each other.
    """
    file_keys = [*by, "file_name"]
    line_keys = [*by, "first_file", POSITION, "line_text"]
    fingerprint_groups = aggregate(
        files, content_keys, first_file="min(file_name)", _is_shared="count(*) > 1"
    )
    candidates = materialize(lookup_join(files, fingerprint_groups, content_keys))
    candidate_lines = lookup_join(
        indexed_lines,
        candidates.filter("_is_shared").select(
            *quote_identifiers(file_keys), "first_file"
        ),
        file_keys,
        "inner",
    )
    reference_lines = candidate_lines.filter("file_name = first_file").select(
        *quote_identifiers(line_keys)
    )
    unmatched_lines = null_safe_join(
        candidate_lines.filter("file_name <> first_file"),
        reference_lines,
        line_keys,
        "left_anti",
    )
    collisions = materialize(
        unmatched_lines.select(*quote_identifiers(file_keys)).distinct()
    )
    if collisions.isEmpty():
        return candidates
    regrouped = _with_first_file(
        null_safe_join(files, collisions, file_keys, "left_semi"),
        indexed_lines,
        by,
        content_keys,
    )
    return null_safe_join(candidates, collisions, file_keys, "left_anti").unionByName(
        regrouped
    )


def _line_hash(seed: int, place: str) -> str:
    return f"xxhash64({seed}, {place}, line_text)"


def _compute_fingerprints(
    lines: DataFrame, file_keys: list[str], place: str
) -> DataFrame:
    """Compute each file's line count and fingerprint, and whether its line positions are consecutive from 0."""
    word_summaries = aggregate(
        with_sql_columns(lines, _word=word(place)),
        [*file_keys, "_word"],
        n_lines="count(*)",
        _places=f"if(_word < 0, 0, {distinct_in_word(place)})",
        _last=f"max({place})",
        **{
            name: f"bit_xor({_line_hash(seed, place)})"
            for seed, name in enumerate(_FINGERPRINT)
        },
    )
    return aggregate(
        word_summaries,
        file_keys,
        n_lines="sum(n_lines)",
        _is_consecutive="sum(n_lines) = sum(_places) AND sum(n_lines) = max(_last) + 1",
        **{name: f"bit_xor({name})" for name in _FINGERPRINT},
    )
