"""Small corpora for testing the corpus operators."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names used by the operators themselves, for testing name collisions.
CONFLICTING_COLUMN_NAMES = """salt salts key cell label leader prefix shard route parts ids spans sketch score found windows rate
    n_tokens documents n_shingles component_id kept lang_pred sequence_id start length word sample draw""".split()


def prose(seed: int, words: int) -> str:
    """Generate text of random words. Texts with different seeds share no shingles."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 11))) for _ in range(words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "One"),
    (5, "Größe, naïve café — 数学 🙂🙂 it's   spaced\n\n\nout \x00 <|endoftext|>"),
    (6, prose(6, 30)),
    (6, prose(6, 30)),
    (None, prose(7, 20)),
    (-(2**63), prose(8, 40_000)),
    (2**63 - 1, "x" * 50_000),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus a column for each of ``CONFLICTING_COLUMN_NAMES``."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )
