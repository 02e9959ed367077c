"""Schema inference for JSON lines."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    inline,
    lit,
    map_entries,
    schema_of_variant,
    size,
    substring_index,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from platescore.functions.json_fields import parse_json_value
from platescore.session import default_settings
from platescore.sources.scratch import materialize

MAX_SCHEMA_FIELDS = 10_000

_SPARK_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
    "array": ArrayType(StringType()),
}
_LEVELS_PER_PASS = 3
_ALLOW_DUPLICATE_KEYS_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def infer_fields(lines: DataFrame) -> DataFrame:
    """Return the inferred type and value counts for each field path, ignoring lines that are not JSON objects.

    Nested objects are flattened to any depth; arrays are not traversed. Each pass expands several nesting
    levels, so typical reviews need only one scan.
    """
    type_counts = []
    with default_settings(lines.sparkSession, _ALLOW_DUPLICATE_KEYS_SETTINGS):
        pending = lines.select(
            explode(_object_members(parse_json_value(col("raw_line")))).alias(
                "field_path", "value"
            )
        )
        while True:
            fields = _with_value_type(pending)
            for _ in range(_LEVELS_PER_PASS - 1):
                fields = _expand_objects(fields)
            needs_expansion = coalesce(size("members") > 0, lit(False)).alias("deeper")
            type_counts.append(
                materialize(
                    fields.groupBy("field_path", "kind", needs_expansion).count()
                )
            )
            if type_counts[-1].where("deeper").isEmpty():
                return _resolve_field_types(reduce(DataFrame.unionByName, type_counts))
            pending = materialize(
                fields.select("field_path", inline("members")).select(
                    _child_field_path(col("key")), "value"
                )
            )


def _object_members(value: Column) -> Column:
    """Return a JSON object's members as a map, or null for any other value."""
    return value.try_cast("map<string, variant>")


def _child_field_path(key: Column) -> Column:
    return concat_ws(".", "field_path", key).alias("field_path")


def _with_value_type(fields: DataFrame, known_type: Column | None = None) -> DataFrame:
    """Replace each ``value`` with its type (``kind``) and, for an object, its ``members``."""
    members = map_entries(_object_members(col("value")))
    value_type = when(col("members").isNotNull(), "OBJECT").otherwise(
        substring_index(substring_index(schema_of_variant("value"), "<", 1), "(", 1)
    )
    value_type = value_type if known_type is None else coalesce(value_type, known_type)
    return fields.withColumn("members", members).select(
        "field_path", value_type.alias("kind"), "members"
    )


def _expand_objects(fields: DataFrame) -> DataFrame:
    """Expand one nesting level, keeping existing fields and adding a row for each object member."""
    parent_and_members = explode_outer(concat(array(lit(None)), "members")).alias(
        "member"
    )
    expanded = fields.select("field_path", "kind", parent_and_members).select(
        _child_field_path(col("member.key")),
        col("kind").alias("own_kind"),
        "member.value",
    )
    return _with_value_type(expanded, col("own_kind"))


def _resolve_field_types(type_counts: DataFrame) -> DataFrame:
    def count_values(*types: str) -> Column:
        return F.sum(when(col("kind").isin(*types), col("count")).otherwise(0))

    def all_null_or_of_type(*types: str) -> Column:
        return count_values("VOID", *types) == F.sum("count")

    inferred_type = (
        when(all_null_or_of_type(), "string")
        .when(all_null_or_of_type("BIGINT"), "bigint")
        .when(all_null_or_of_type("BIGINT", "DECIMAL", "DOUBLE"), "double")
        .when(all_null_or_of_type("BOOLEAN"), "boolean")
        .when(all_null_or_of_type("OBJECT"), "struct")
        .when(all_null_or_of_type("ARRAY"), "array")
        .otherwise("string")
    )
    return type_counts.groupBy("field_path").agg(
        inferred_type.alias("inferred_type"),
        F.sum("count").alias("occurrences"),
        count_values("VOID").alias("null_values"),
        count_values("STRING").alias("string_values"),
    )


def infer_schema(lines: DataFrame) -> StructType:
    """Build a schema that fits every line using :func:`infer_fields`. Array elements are read as JSON strings."""
    fields = (
        infer_fields(lines)
        .select("field_path", "inferred_type")
        .take(MAX_SCHEMA_FIELDS + 1)
    )
    if len(fields) > MAX_SCHEMA_FIELDS:
        raise ValueError(
            f"The lines have more than {MAX_SCHEMA_FIELDS} different fields; give a schema instead."
        )
    schema, types = StructType(), {}
    for path, inferred_type in sorted(fields):
        types[path] = (
            StructType() if inferred_type == "struct" else _SPARK_TYPES[inferred_type]
        )
        parent, dot, name = path.rpartition(".")
        if not dot or parent not in types:
            schema.add(path, types[path])
        elif isinstance(types[parent], StructType):
            types[parent].add(name, types[path])
    return schema
