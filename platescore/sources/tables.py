"""Review table schemas and general-purpose table readers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from platescore.session import default_settings
from platescore.sources.files import Folder

SCHEMAS = {
    "reviews": """review_id bigint, restaurant_id bigint, reviewer_id bigint, cuisine string, evaluation string,
        points bigint, review_text string, reviewed_at timestamp_ntz, arrived_at timestamp_ntz""",
    "review_lines": "line_id bigint, file_id bigint, line_no int, arrived_at timestamp_ntz, raw_line string",
    "review_files": "file_id bigint, file_name string, size_bytes bigint, arrived_at timestamp_ntz",
    "review_edits": """edit_id bigint, review_id bigint, edit_kind string, cuisine string, evaluation string,
        points bigint, reviewed_at timestamp_ntz, edited_at timestamp_ntz, arrived_at timestamp_ntz""",
    "restaurants": "restaurant_id bigint, restaurant_name string, cuisine string, city string, district string",
    "cuisine_links": "cuisine string, parent_cuisine string",
    "line_repairs": "repair_id bigint, line_id bigint, repaired_line string, repaired_at timestamp_ntz",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table, stored in ``data_dir`` as a Parquet file or directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty, unlike one created from an empty list."""
    return (
        spark.range(1)
        .limit(0)
        .select(inline(lit(None).cast(f"array<struct<{schema}>>")))
    )


def read_partitioned(
    spark: SparkSession, path: str, file_format: str, schema: str
) -> DataFrame:
    """Read a partitioned table in the column order of ``schema``. The result is empty if no partitions exist yet."""
    empty_df = empty_table(spark, schema)
    folder = Folder(spark, path)
    if not any("=" in name for name in folder.names()):
        return empty_df
    with default_settings(spark, folder.listing_settings()):
        return spark.read.load(path, file_format, schema).select(*empty_df.columns)
