"""The text form of a summary, such as ``('Thai', (5, 1, 30, 6.0))``, and its inverse."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    format_string,
    greatest,
    java_method,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    rpad,
    split,
    substring_index,
    transform,
    when,
)

from platescore.functions.binding import let

# Characters escaped inside a quoted name, in addition to the backslash itself.
_ESCAPES = {"'": "\\'", "\n": "\\n", "\r": "\\r"}
_NULL_NAME = "None"
_LINE_FORMAT = "(%s, (%d, %d, %s, %s))"
_LINE_PATTERN = r"(?s)\A\((None|'(.*)'), \((\d+), (\d+), ([^,]+), ([^,]+)\)\)\z"


def plain_decimal(number: Column) -> Column:
    """Format a double as the shortest decimal string that round-trips, with a decimal point and no exponent."""
    # Before Java 19, casting to string emits extra digits for some doubles; Jackson's formatter does not.
    text = java_method(
        lit("com.fasterxml.jackson.core.io.NumberOutput"),
        lit("toString"),
        number,
        lit(True),
    )
    return let(text, _expand_scientific_notation)


def _expand_scientific_notation(text: Column) -> Column:
    sign = regexp_extract(text, "^-?", 0)
    digits = regexp_replace(text, r"^-|\.|0*E.*", "")
    point_position = substring_index(text, "E", -1).try_cast("int") + 1
    padded = rpad(digits, greatest(length(digits), point_position + 1), "0")
    return (
        when(~text.contains("E"), text)
        .when(
            point_position <= 0,
            concat(sign, lit("0."), repeat(lit("0"), -point_position), digits),
        )
        .otherwise(concat(sign, overlay(padded, lit("."), point_position + 1, 0)))
    )


def _quote_name(name: Column) -> Column:
    escaped = replace(name, lit("\\"), lit("\\\\"))
    for character, escape in _ESCAPES.items():
        escaped = replace(escaped, lit(character), lit(escape))
    return coalesce(concat(lit("'"), escaped, lit("'")), lit(_NULL_NAME))


def _unescape_name(name: Column) -> Column:
    def unescape_part(part: Column) -> Column:
        for character, escape in _ESCAPES.items():
            part = replace(part, lit(escape), lit(character))
        return part

    return array_join(transform(split(name, r"\\\\"), unescape_part), "\\")


def result_line(fractional: bool = False) -> Column:
    """Format a cuisine's summary as a single line. Set ``fractional`` if the score is a double."""
    score = plain_decimal(col("score")) if fractional else col("score")
    average = plain_decimal(col("avg_points"))
    return format_string(
        _LINE_FORMAT,
        _quote_name(col("cuisine")),
        "total_reviews",
        "negative_reviews",
        score,
        average,
    )


def parse_result_line(line: Column, fractional: bool = False) -> list[Column]:
    """Parse a line produced by :func:`result_line` back into summary columns."""

    def extract_group(index: int) -> Column:
        return regexp_extract(line, _LINE_PATTERN, index)

    return [
        when(extract_group(1) != _NULL_NAME, _unescape_name(extract_group(2))).alias(
            "cuisine"
        ),
        extract_group(3).cast("bigint").alias("total_reviews"),
        extract_group(4).cast("bigint").alias("negative_reviews"),
        extract_group(5).cast("double" if fractional else "bigint").alias("score"),
        extract_group(6).cast("double").alias("avg_points"),
    ]
