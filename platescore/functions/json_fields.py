"""Strict parsing of JSON lines using Spark's built-in parsers.

Spark parses the first value on a line and ignores trailing content. To detect this, each line is wrapped in an array
that ends with a sentinel, which is the second element only if the line held exactly one value. The sentinel is
randomly generated so that input cannot forge it or collide with it.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    ltrim,
    regexp_extract,
    regexp_replace,
    size,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
)

from platescore.functions.binding import let

_END_KEY, _BEFORE_NUMBER, _AFTER_NUMBER = (f"m{secrets.token_hex(8)}" for _ in range(3))
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([-+.\deE]++)'
JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][-+]?\d+)?"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def is_blank(line: Column) -> Column:
    """Return true if the line is empty or contains only spaces and tabs."""
    return ltrim(line, lit(" \t")) == ""


def parse_json_object(line: Column, fields_ddl: str) -> Column:
    """Parse the top-level fields in ``fields_ddl``. Return null unless the line is one valid object with those types."""

    def extract_single_object(parsed: Column) -> Column:
        items = parsed["items"]
        is_single_object = (
            parsed["corrupt"].isNull() & (size(items) == 2) & get(items, 1)[_END_KEY]
        )
        return when(is_single_object, get(items, 0).dropFields(_END_KEY))

    wrapped_json = concat(lit('{"items":'), _wrap_with_sentinel(line), lit("}"))
    schema = f"items array<struct<{fields_ddl}, {_END_KEY} boolean>>, corrupt string"
    # A failed parse is several times slower than a successful one, so skip blank and truncated lines.
    ends_in_brace = line.endswith("}") | line.rlike(r"\}\s+\z")
    return when(
        ends_in_brace,
        let(from_json(wrapped_json, schema, _JSON_OPTIONS), extract_single_object),
    )


def extract_raw_field(line: Column, name: str, parsed: Column) -> Column:
    """Restore the original number formatting in ``parsed``, a field read as a string by :func:`parse_json_object`.

    Spark normalizes numbers in non-string values, so 1.50 becomes 1.5. The few lines that may be affected are
    reparsed with every number quoted as a string.
    """
    raw_value = regexp_replace(
        _parse_with_marked_numbers(line, name),
        f'"?{_BEFORE_NUMBER}|{_AFTER_NUMBER}"?',
        "",
    )
    return when(
        parsed.rlike(rf'^(?:[\[{{"]|{JSON_NUMBER_PATTERN}\z)'), raw_value
    ).otherwise(parsed)


def extract_raw_number(line: Column, name: str) -> Column:
    """Return the raw text of a key's last value in a valid object if it is a number; otherwise empty or null."""
    return regexp_extract(
        _parse_with_marked_numbers(line, name),
        f"^{_BEFORE_NUMBER}(.*){_AFTER_NUMBER}$",
        1,
    )


def _parse_with_marked_numbers(line: Column, name: str) -> Column:
    marked_line = regexp_replace(
        line, _NEXT_NUMBER_PATTERN, f'$1"{_BEFORE_NUMBER}$2{_AFTER_NUMBER}"'
    )
    return from_json(marked_line, f"`{name}` string", _JSON_OPTIONS)[name]


def parse_json_value(line: Column) -> Column:
    """Parse a line as a variant. Return null unless it is exactly one valid JSON value."""

    def extract_single_value(items: Column) -> Column:
        return when(
            try_variant_get(items, f"$[1].{_END_KEY}", "boolean"),
            variant_get(items, "$[0]", "variant"),
        )

    return let(try_parse_json(_wrap_with_sentinel(line)), extract_single_value)


def _wrap_with_sentinel(line: Column) -> Column:
    return concat(lit("["), line, lit(f',{{"{_END_KEY}":true}}]'))
