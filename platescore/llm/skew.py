"""Mitigate data skew by salting keys that have too many rows for one task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

SALT = "salt"
SALTS = "salts"

ROWS_PER_SALT = 50_000
MAX_HOT_KEYS = 1 << 16
_SAMPLED_PER_SALT = 50


class HotKeys:
    """The most frequent values of ``key`` in ``df`` and the number of salt buckets for each.

    Frequencies are estimated from a sample, which affects only partitioning, never results. At most ``MAX_HOT_KEYS``
    keys are kept so they can be broadcast; a key cut off by this limit has at most ``1 / MAX_HOT_KEYS`` of the rows.
    ``row_cost`` is a row's processing cost relative to a typical row; buckets shrink by that factor.
    """

    def __init__(self, df: DataFrame, key: str, row_cost: int = 1):
        rows_per_salt = max(1, ROWS_PER_SALT // row_cost)
        sample_df = (
            df.select(key)
            .dropna()
            .sample(min(1.0, _SAMPLED_PER_SALT / rows_per_salt), seed=0)
        )
        num_salts = ceil(count("*") / min(_SAMPLED_PER_SALT, rows_per_salt)).cast("int")
        hot_keys_df = (
            sample_df.groupBy(key).agg(num_salts.alias(SALTS)).where(col(SALTS) > 1)
        )
        top_keys = hot_keys_df.orderBy(desc(SALTS)).limit(MAX_HOT_KEYS).toArrow()
        self._key = key
        self._table = df.sparkSession.createDataFrame(
            top_keys, hot_keys_df.schema
        ).limit(top_keys.num_rows)

    def split(self, df: DataFrame, *hash_cols: str) -> DataFrame:
        """Add ``SALTS``, the key's number of salt buckets, and ``SALT``, the row's bucket hashed from ``hash_cols``."""
        return self._with_salts(df).withColumn(
            SALT, pmod(xxhash64(*hash_cols), SALTS).cast("int")
        )

    def repeat(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per ``SALT`` value of its key."""
        return (
            self._with_salts(df)
            .withColumn(SALT, explode(sequence(lit(0), col(SALTS) - 1)))
            .drop(SALTS)
        )

    def _with_salts(self, df: DataFrame) -> DataFrame:
        return df.join(broadcast(self._table), self._key, "left").withColumn(
            SALTS, coalesce(SALTS, lit(1))
        )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, hash_col: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, salting hot keys. ``df`` is read twice, so persist it first."""
    hot_keys = HotKeys(df, key)
    return (
        hot_keys.split(df, hash_col)
        .join(hot_keys.repeat(lookup_df), [key, SALT], how)
        .drop(SALT, SALTS)
    )
