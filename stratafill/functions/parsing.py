"""Strict parsing rules for numeric CSV fields and JSON Lines objects.

Spark's built-in readers are lenient: they accept text after a JSON object, quoted numbers and non-ASCII digits.
Survey files are validated strictly, so that malformed lines are quarantined instead of partially parsed.
"""

from __future__ import annotations

from stratafill.functions.expressions import literal

INTEGER = r"[+-]?[0-9]+"
NUMBER = INTEGER + r"(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

TEXT_MARKER = "t"
END_KEY = "end"

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def regex_full_match(text: str, pattern: str) -> str:
    """Return a SQL predicate that is true when ``pattern`` matches the entire string."""
    anchored = r"\A(?:" + pattern + r")\z"
    return f"({text} RLIKE {literal(anchored)})"


def parse_json_object(line: str, object_type: str) -> str:
    """Return SQL that parses a line containing exactly one JSON object, and yields NULL for any other line.

    ``object_type`` is a map of strings, or a struct of strings with an ``END_KEY`` field. Every JSON string,
    including keys, is prefixed with ``TEXT_MARKER`` to distinguish the string "2" from the number 2.

    The line is wrapped in an array and followed by a sentinel object, whose unprefixed key cannot collide with an
    input key. The sentinel is parsed as the second element only if the line is a single complete value.
    """
    prefixed = (
        f"""regexp_replace({line}, {literal(_JSON_STRING)}, '"{TEXT_MARKER}$1"')"""
    )
    wrapped = f"""concat('[', {prefixed}, ',{{"{END_KEY}":"."}}]')"""
    parsed_array = f"from_json({wrapped}, {literal(f'array<{object_type}>')}, {_STRICT_JSON_OPTIONS})"
    validated_object = (
        f"if(size(_pair) = 2 AND _pair[1]['{END_KEY}'] IS NOT NULL, _pair[0], NULL)"
    )
    return f"transform(array({parsed_array}), _pair -> {validated_object})[0]"
