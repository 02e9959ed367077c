"""A batch table that supports key lookups without a full table scan."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from platescore.sources.batch_table import BatchTable

_BUCKET_COLUMN = "key_bucket"
_NUM_BUCKETS = 1 << 16
_MAX_RANGES = 32
# Use small pages and disable dictionary encoding, which would make a lookup read a whole dictionary to decode one page.
_PARQUET_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "false",
}


class KeyedTable(BatchTable):
    """A table sorted by a hash of ``keys``, so lookups can skip data using Parquet page statistics."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self._keys = list(keys)
        self._bucket = (
            pmod(xxhash64(*keys), _NUM_BUCKETS).cast("int").alias(_BUCKET_COLUMN)
        )

    def look_up(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of :meth:`read` matching ``keys_df``, which is evaluated twice and should be materialized."""
        paths = [f"{self._root.path}/{part.name}" for part in self._in_use(before)]
        buckets = paths and sorted(
            keys_df.select(self._bucket)
            .distinct()
            .toArrow()[_BUCKET_COLUMN]
            .to_pylist()
        )
        if not buckets:
            return self._empty
        table_df = self._spark.read.schema(
            self._empty.select("*", self._bucket).schema
        ).parquet(*paths)
        return (
            table_df.where(_build_bucket_predicate(buckets))
            .drop(_BUCKET_COLUMN)
            .join(keys_df, self._keys, "left_semi")
        )

    def compact(
        self, merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact parts, range-partitioning by hash bucket so that lookups can skip most files."""
        super().compact(lambda df: merge_fn(df).repartitionByRange(self._bucket))

    def _store(self, df: DataFrame, path: str) -> None:
        sorted_df = df.select("*", self._bucket).sortWithinPartitions(_BUCKET_COLUMN)
        sorted_df.write.mode("append").options(**_PARQUET_PAGE_OPTIONS).parquet(path)


def _build_bucket_predicate(buckets: list[int]) -> str:
    """Build a predicate covering the sorted ``buckets`` in at most ``_MAX_RANGES`` ranges, skipping the widest gaps."""
    gaps = [(low, high) for low, high in pairwise(buckets) if high > low + 1]
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    )
    bounds = [buckets[0], *(bound for gap in widest_gaps for bound in gap), buckets[-1]]
    return " OR ".join(
        f"{_BUCKET_COLUMN} >= {low} AND {_BUCKET_COLUMN} <= {high}"
        for low, high in zip(bounds[::2], bounds[1::2])
    )
