"""Helpers for building small test inputs and comparing results against DuckDB or other DataFrames."""

import json
import math
import os
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from platescore.sources.tables import SCHEMAS, table_path
from tests.odd_tables import make_arrow_table


def data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def make_table_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the named review table's schema, filling missing columns with null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def make_reviews_df(spark: SparkSession, columns: str, rows: list[tuple]) -> DataFrame:
    """Build a reviews DataFrame from the given columns, defaulting to IDs from 0 and a fixed arrival time."""
    defaults = (
        {"review_id": index, "arrived_at": datetime(2025, 1, 1)}
        for index in range(len(rows))
    )
    return make_table_df(
        spark,
        "reviews",
        [base | dict(zip(columns.split(), row)) for base, row in zip(defaults, rows)],
    )


def make_review_line(cuisine, evaluation, points) -> str:
    return json.dumps({"cuisine": cuisine, "evaluation": evaluation, "points": points})


def write_file_atomically(
    directory: str, file_name: str, lines: list[str], modified: float | None = None
) -> None:
    """Write a file atomically, optionally setting its modification time in epoch seconds."""
    temp_path = Path(directory) / f".{file_name}"
    temp_path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    if modified is not None:
        os.utime(temp_path, (modified, modified))
    temp_path.rename(Path(directory) / file_name)


def read_result_lines(directory: str | Path) -> list[str]:
    """Read the lines of an output directory's part files in file name order."""
    text = "".join(
        part_file.read_bytes().decode()
        for part_file in sorted(Path(directory).glob("part-*"))
    )
    return text.split("\n")[:-1]


def list_data_files(directory: str | Path) -> set[Path]:
    """List part files recursively. Spark generates unique file names per write, so a rewrite changes the set."""
    return set(Path(directory).rglob("part-*"))


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = table_path(input_dir, table_name)
        connection.read_parquet(
            f"{path}/*.parquet" if Path(path).is_dir() else path
        ).create_view(table_name)
    return connection


def _flatten_row(row: dict) -> tuple:
    values = []
    for value in row.values():
        values.extend(value.values() if isinstance(value, dict) else [value])
    return tuple(values)


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [value for value in row if not isinstance(value, float)]
        return repr(non_float_values), [
            value for value in row if isinstance(value, float)
        ]

    return sorted(map(_flatten_row, table.to_pylist()), key=sort_key)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.flatten().schema.types == expected.flatten().schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert all(map(_is_close, actual_row, expected_row)), (actual_row, expected_row)


def assert_matches_sql(
    actual: pa.Table, connection: duckdb.DuckDBPyConnection, query: str
) -> None:
    assert_same_table(actual, connection.sql(query).to_arrow_table())


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())
