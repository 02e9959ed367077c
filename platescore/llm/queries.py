"""Queries that run each corpus operator with production settings, given a Spark session and a table directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from platescore.llm import html_extraction, language_id, merge_replay, secret_scan
from platescore.llm.binary_packing import pack_best_fit, read_sequences, write_sequences
from platescore.llm.corpus import read_corpus
from platescore.llm.hamming_search import find_nearest_codes, binary_quantize
from platescore.llm.near_duplicates import find_near_duplicate_groups
from platescore.llm.retrieval_packing import pack_related_documents
from platescore.llm.secret_samples import build_labelled_samples
from platescore.llm.token_counts import compute_length_histogram
from platescore.llm.vocabulary import Tokenizer, read_ranks, get_vocabulary_path
from platescore.sources.scratch import create_scratch_dir
from platescore.sources.tables import table_path

VOCABULARY_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count documents by token length, with the quantile and the truncated token total at each length."""
    return compute_length_histogram(
        read_corpus(spark, sf_dir, "documents"),
        Tokenizer(get_vocabulary_path(VOCABULARY_FILE)),
    )


def related_document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack related documents into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_related_documents(
        read_corpus(spark, sf_dir, "documents"),
        Tokenizer(get_vocabulary_path(VOCABULARY_FILE)),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    extracted = html_extraction.extract_pages(
        read_corpus(spark, sf_dir, "pages"), html_extraction.train_default_model(spark)
    )
    return extracted.select("page_id", "url", "text", "n_chars")


def hamming_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every 20th embedding, find the 10 nearest among all embeddings by Hamming distance on their sign bits."""
    embeddings = read_corpus(spark, sf_dir, "embeddings")
    codes = embeddings.select(
        col("vec_id").alias("id"), binary_quantize(col("embedding")).alias("code")
    )
    return find_nearest_codes(codes, codes.where(col("id") % 20 == 0), k=10)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is kept after deduplication."""
    return find_near_duplicate_groups(read_corpus(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding 20% of the documents out of training to measure accuracy."""
    documents = read_corpus(spark, sf_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = language_id.identify_languages(
        documents, language_id.train(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_token_matrices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token training sequences, write them to files and read them back."""
    path = f"{create_scratch_dir(spark)}/sequences"
    documents = read_corpus(spark, sf_dir, "documents")
    write_sequences(
        pack_best_fit(documents, Tokenizer(get_vocabulary_path(VOCABULARY_FILE))), path
    )
    return read_sequences(spark, path)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the full matches of the fixed patterns."""
    documents = spark.read.parquet(table_path(sf_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    models = secret_scan.MarkovModels.train(build_labelled_samples(documents))
    return secret_scan.scan_documents(documents, models, whole_matches=True).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.BASE_SECRET_KINDS
        ),
        sha2(format_spans(filter_spans(*secret_scan.BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def encoding_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded bytes."""
    merges = merge_replay.MergeTable(read_ranks(get_vocabulary_path(RANKS_FILE)))
    return merge_replay.encode(
        read_corpus(spark, sf_dir, "documents"), merges, with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
