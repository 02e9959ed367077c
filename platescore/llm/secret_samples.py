"""Generate labelled training samples for the secret scanner from an unlabelled corpus.

Non-secret samples are words from the corpus, used alone and in synthetic identifiers, so the corpus's languages
are not classified as random. Random samples are hash digests encoded in the character sets that keys use.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    length,
    lit,
    octet_length,
    overlay,
    pmod,
    regexp_extract_all,
    regexp_replace,
    repeat,
    sha2,
    split,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)

SAMPLE_DOCUMENTS = 500
SAMPLE_WORDS = 4_000

# Words commonly found in identifiers in source code, paths and configuration.
IDENTIFIER_WORDS = """
    abstract access account adapter add address admin amazon analytics api application archive array async auth
    backup base batch body buffer build byte cache callback change check class client cloud column com common config
    connection content context controller count create current customer data database debug default delete deploy
    development display document download element empty engine error event example exception export factory field
    file filter find first format function get global group handler header home http id image import index input
    install instance invalid item java job json key layout length library license limit line link list load local
    lock log main manager map max media memory message method min mobile model module name network new next node
    number object of offset open option order output package page param parse path policy pool process production
    project property provider proxy public python query queue read release remove report request resource response
    result review row run schema search security server service session set setting share size socket source sql
    src start state static status stream string switch system table task test text thread time to type update url
    user usr util value version view web widget window work write xml year zone
""".split()


def _ascii_upper(word: Column) -> Column:
    """Uppercase ASCII letters only. Spark's ``upper`` would first spend many seconds building its Unicode tables."""
    return translate(word, string.ascii_lowercase, string.ascii_uppercase)


def _capitalize(word: Column) -> Column:
    return overlay(word, _ascii_upper(substring(word, 1, 1)), 1)


def _non_secret_variants(word: Column) -> Column:
    """Return an array of the word, identifiers derived from it in common styles, and repeated-character strings."""

    def hash_mod(seed: int, modulus: int | Column) -> Column:
        return pmod(xxhash64(word, lit(seed)), modulus)

    def pick_char(chars: Column) -> Column:
        return substring(chars, hash_mod(10, length(chars)) + 1, 1)

    vocabulary = split(lit(" ".join(IDENTIFIER_WORDS)), " ")
    first, second, third, fourth = (
        vocabulary[hash_mod(seed, len(IDENTIFIER_WORDS)).cast("int")]
        for seed in range(4)
    )
    return array(
        word,
        _ascii_upper(word),
        concat_ws("_", first, word, second, hash_mod(4, 3000)),
        _ascii_upper(concat_ws("_", third, fourth)),
        concat(second, _capitalize(word), _capitalize(third), _capitalize(first)),
        concat_ws("-", fourth, word),
        when(
            hash_mod(5, 4) == 0,
            concat_ws(
                "/", first, concat(third, hash_mod(6, 20)), _capitalize(word), fourth
            ),
        ),
        when(
            hash_mod(5, 4) == 1,
            concat_ws(
                "-", second, hash_mod(7, 3000), hash_mod(8, 32), hash_mod(9, 10**12)
            ),
        ),
        when(
            hash_mod(5, 4) == 2,
            concat(_capitalize(first), _ascii_upper(fourth), _capitalize(second)),
        ),
        when(
            hash_mod(5, 4) == 3,
            repeat(pick_char(lit(string.ascii_letters + "0+/=")), 8),
        ),
        repeat(pick_char(concat(word, lit("_-"))), 16),
    )


def _random(seed: Column) -> Column:
    """Return samples of the seed's digest in hex, Base64, URL-safe Base64 and uppercase alphanumeric form."""
    digest = sha2(seed, 512)
    base64 = substring(F.base64(unhex(digest)), 1, 76)
    return array(
        substring(digest, 1, 24),
        _ascii_upper(substring(digest, 25, 24)),
        substring(base64, 1, 38),
        translate(substring(base64, 39, 38), "+/", "-_"),
        regexp_replace(base64, "[^A-Z0-9]", ""),
    )


def build_labelled_samples(
    documents_df: DataFrame,
    max_documents: int = SAMPLE_DOCUMENTS,
    max_words: int = SAMPLE_WORDS,
) -> DataFrame:
    """Build (``sample``, ``is_random``) rows from up to ``max_words`` distinct words in up to ``max_documents`` texts.

    Documents and words are sampled by hash, so the result is independent of row order. Letter sequences that adjoin
    a digit or change case are skipped, which excludes the corpus's own secrets. Null texts are ignored, and empty
    input produces samples from ``IDENTIFIER_WORDS`` only.
    """
    modulus = max(1, documents_df.count() // max_documents)
    sampled_df = documents_df.where(
        pmod(xxhash64("doc_id", octet_length("text")), modulus) == 0
    ).select("text")
    texts_df = sampled_df.orderBy(xxhash64("text")).limit(max_documents)
    plain_words = regexp_extract_all(
        "text", lit(r"(?<![\w+/-])[A-Za-z][a-z]{1,39}(?![\w+/=-])"), 0
    )
    corpus_words_df = texts_df.select(explode(plain_words).alias("word")).distinct()
    builtin_df = documents_df.sparkSession.range(1).select(
        explode(split(lit(" ".join(IDENTIFIER_WORDS)), " "))
    )
    words_df = (
        corpus_words_df.orderBy(xxhash64("word")).limit(max_words).union(builtin_df)
    )
    by_label = create_map(
        lit(False), _non_secret_variants(col("word")), lit(True), _random(col("word"))
    )
    labelled_df = words_df.select(explode(by_label).alias("is_random", "samples"))
    return labelled_df.select(explode("samples").alias("sample"), "is_random").dropna()
