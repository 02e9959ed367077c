"""Run NumPy code inside Spark tasks on blocks of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from platescore.llm.arrays import chunk_bounds
from platescore.sources.files import ManagedFolder
from platescore.sources.scratch import get_scratch_root

Batches = Iterable[pa.RecordBatch]

# Small enough for a block's intermediate arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 18
_ROW_OVERHEAD_BYTES = 64


@lru_cache(maxsize=1)
def ship_library(context: SparkContext) -> None:
    """Make this package importable on the executors, unless it was already submitted as an archive."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    spark = SparkSession.active()
    folder = ManagedFolder(spark, get_scratch_root(spark), "platescore-")
    folder.remove_on_exit()
    folder.write_bytes(f"{folder.name}.zip", buffer.getvalue())
    context.addPyFile(f"{folder.path}/{folder.name}.zip")


def _block_bounds(texts: pa.Array, block_bytes: int) -> Iterator[tuple[int, int]]:
    return chunk_bounds(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        block_bytes,
    )


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of ``texts`` of about ``block_bytes`` each. An oversized text is never split."""
    return (texts[start:stop] for start, stop in _block_bounds(texts, block_bytes))


def iter_row_blocks(
    batches: Batches, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``block_bytes`` of ``text`` each. An oversized text is never split."""
    for batch in batches:
        yield from (
            batch[start:stop]
            for start, stop in _block_bounds(batch["text"], block_bytes)
        )


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Stream each partition's Arrow batches through ``func``."""
    ship_library(df.sparkSession.sparkContext)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Pass each group as one batch to ``func``, which returns a dict of columns. The caller must bound group size."""
    ship_library(df.sparkSession.sparkContext)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(func(pa.concat_batches(group.to_batches())))

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of texts as a scalar Arrow UDF. Nulls are passed to it as empty strings."""
    ship_library(SparkSession.active().sparkContext)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(block.fill_null(""))
                for block in iter_text_blocks(texts, block_bytes)
            ]
        )

    return arrow_udf(process_batch, return_type)(text)
