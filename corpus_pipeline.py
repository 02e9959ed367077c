"""Build training sequences from raw documents: language filtering, near-deduplication, secret redaction, packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output. All stages but the last
preserve their input columns, so extra columns pass through regardless of name. Every stage returns an empty DataFrame
for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from platescore.llm import language_id, secret_scan
from platescore.llm.corpus import read_corpus
from platescore.llm.near_duplicates import drop_near_duplicates
from platescore.llm.queries import VOCABULARY_FILE
from platescore.llm.retrieval_packing import pack_related_documents
from platescore.llm.secret_samples import build_labelled_samples
from platescore.llm.vocabulary import Tokenizer, get_vocabulary_path
from platescore.operators.partitioning import ensure_min_partitions
from platescore.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or score below 0.5 for every language learned from ``lang``.

    Rows with a null ``lang`` are excluded from training but still classified. Duplicate rows get the same result.
    """
    docs = ensure_min_partitions(docs)
    return language_id.filter_by_language(docs, language_id.train(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ``doc_id`` in each group.

    Rows with no words or a null id are kept. Rows that share an id are one document and are kept or dropped together.
    """
    return drop_near_duplicates(ensure_min_partitions(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in each text and recompute ``n_chars``. No rows are dropped; rows with null text are unchanged."""
    redacted = secret_scan.redact_documents(
        docs, secret_scan.MarkovModels.train(build_labelled_samples(docs))
    )
    return redacted.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences, placing related documents together.

    Returns one row per segment, with its token ids and a checksum. Null text is treated as empty.
    """
    segments = pack_related_documents(
        ensure_min_partitions(docs), Tokenizer(get_vocabulary_path(VOCABULARY_FILE))
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
