"""Parsing of raw JSON lines into typed reviews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    assert_true,
    coalesce,
    col,
    explode,
    format_string,
    from_json,
    json_object_keys,
    lit,
    regexp_substr,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from platescore.functions.binding import let
from platescore.functions.json_fields import (
    JSON_NUMBER_PATTERN,
    extract_raw_field,
    is_blank,
    parse_json_object,
    extract_raw_number,
)
from platescore.functions.scoring import is_unscorable

OK = "ok"
BLANK = "blank"
MALFORMED = "malformed"
UNSCORABLE = "unscorable"


def decode_lines(
    lines: DataFrame, fractional: bool = False, text_fields: Sequence[str] = ()
) -> DataFrame:
    """Parse ``raw_line`` and add ``cuisine``, ``evaluation``, ``points`` and ``status`` to a batch or stream.

    No line is dropped. The status is blank, malformed (not exactly one JSON object), unscorable (Positive
    or Negative without valid points) or ok. Points must be integers unless ``fractional`` is set.
    ``text_fields`` lists additional top-level fields to read as strings.
    """
    line = col("raw_line")
    string_fields = ("cuisine", "evaluation", *text_fields)
    string_ddl = ", ".join(f"`{name}` string" for name in string_fields)
    points_type = "double" if fractional else "bigint"
    # Only lines that fail to parse are retried without points, to check whether that field alone was invalid.
    # The points may still be valid if the key is duplicated and only an earlier value was invalid.
    last_points = extract_raw_number(line, "points").try_cast(points_type)
    review = coalesce(
        parse_json_object(line, f"{string_ddl}, points {points_type}"),
        let(
            parse_json_object(line, string_ddl),
            lambda parsed: parsed.withField("points", last_points),
        ),
    )
    # The generator blocks predicate pushdown. A filter pushed through a projection would repeat the parsing.
    decoded = lines.withColumn("decoded", explode(array(review)))
    raw_values = {
        name: extract_raw_field(line, name, col(name)) for name in string_fields
    }
    flattened = decoded.select("*", "decoded.*").withColumns(raw_values)
    return flattened.withColumn("status", _decode_status(col("decoded"))).drop(
        "decoded"
    )


def decode_by_schema(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines like :func:`decode_lines`, adding all fields of ``schema`` as the struct ``record``.

    Values that do not match their field's type become null. ``cuisine`` and ``evaluation`` are always read as
    strings. ``points`` is cast to double from a number or from a string containing exactly one JSON number.
    """
    line = col("raw_line")
    string_type = StringType()
    types = (
        {"points": string_type}
        | {field.name: field.dataType for field in schema}
        | {"cuisine": string_type, "evaluation": string_type}
    )
    schema_ddl = (
        StructType([StructField(*field) for field in types.items()])
        .toNullable()
        .toDDL()
    )
    is_object = parse_json_object(line, "cuisine string").isNotNull()
    record = coalesce(
        parse_json_object(line, schema_ddl),
        when(is_object, from_json(line, schema_ddl)),
    )
    # Access fields by position, since Spark treats names differing only by case ("points", "Points") as ambiguous.
    positional = col("record").cast(
        StructType(
            [StructField(f"f{i}", dtype) for i, dtype in enumerate(types.values())]
        )
    )
    field_values = {
        name: positional[f"f{list(types).index(name)}"]
        for name in ("cuisine", "evaluation", "points")
    }
    points = field_values["points"]
    if not isinstance(types["points"], NumericType):
        points = regexp_substr(points.cast("string"), lit(rf"^{JSON_NUMBER_PATTERN}\z"))
    points = points.cast("double")
    return (
        lines.withColumn("record", explode(array(record)))
        .withColumns(
            {
                name: extract_raw_field(line, name, field_values[name])
                for name in ("cuisine", "evaluation")
            }
        )
        .withColumn("points", when(F.abs(points) < float("inf"), points))
        .withColumn("status", _decode_status(col("record")))
    )


def _decode_status(parsed: Column) -> Column:
    return (
        when(
            parsed.isNull(), when(is_blank(col("raw_line")), BLANK).otherwise(MALFORMED)
        )
        .when(is_unscorable(), UNSCORABLE)
        .otherwise(OK)
    )


def strict_rejection_reason() -> Column:
    """Return the strict-mode rejection reason (blank, malformed, missing_field or bad_points), or null if valid."""
    status = col("status")

    def is_missing(field: str) -> Column:
        return col(field).isNull() & ~array_contains(
            json_object_keys("raw_line"), field
        )

    return (
        when(status.isin(BLANK, MALFORMED), status)
        .when(is_missing("cuisine") | is_missing("evaluation"), "missing_field")
        .when(status == UNSCORABLE, "bad_points")
    )


def fail_on_invalid(decoded: DataFrame, rejection_reason: Column) -> DataFrame:
    """Fail the job on any line with a non-null ``rejection_reason``, reporting the file path and the raw line."""
    message = format_string(
        "Refused line (%s) in %s: %s", rejection_reason, "file_path", "raw_line"
    )
    return decoded.where(assert_true(rejection_reason.isNull(), message).isNull())
