"""Near-duplicate detection using an inverted-index join on MinHash signature keys.

1. Documents with identical shingle sets are deduplicated.
2. The rest are indexed by signature key, and the posting list lengths are counted. A match needs t collisions, so
   a document in fewer than t shared lists is pruned. For the others, the t - 1 longest lists are skipped; any match
   must also share one of the remaining keys, the document's *prefix*.
3. Each document is first compared with one *leader*, the most representative document in its longest prefix list.
   This connects most of a group, however large, with one comparison per document.
4. Each leader's cluster is hash-partitioned into size-bounded *cells*. A document queries a cell only if it shares
   a prefix key with a member it is not yet connected to, so no link is lost and pairs are never enumerated.
5. Within a cell, collisions are counted and candidates are verified on their full shingle sets. The links that
   span each group are passed to connected components.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from platescore.llm.components import connected_components
from platescore.llm.corpus import select_texts
from platescore.llm.minhash import (
    LINK_SCHEMA,
    SKETCH_SCHEMA,
    SimilarityConfig,
    link_visitors,
    sketch_texts,
)
from platescore.llm.skew import ROWS_PER_SALT, SALT, SALTS, HotKeys, salted_join
from platescore.llm.tasks import map_partitions
from platescore.session import default_settings
from platescore.sources.scratch import materialize

CELL_BYTES = 4 << 20
_BYTES_PER_MEMBER = 2048
# Query rows carry the full text, so they are salted more finely than other rows. A single leader is cheaper to
# replicate across salts than a full cell.
_COST_AT_LEADER, _COST_AT_CELL = 1000, 200

# Each step is materialized before the next begins, so its shuffle files can be deleted immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    cell_bytes: int = CELL_BYTES,
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``
    (whether the document has that id) for every input row.

    Text is split on ASCII whitespace, with A-Z lowercased. Null text and text without words are never linked. Rows
    with a null id are never linked either, and are kept. Rows that share an id form one node and are all returned.
    The similarity threshold is inclusive. Other columns are ignored, and empty input returns no rows.
    ``documents`` is read twice.
    """
    sketches, duplicates = _find_duplicates(
        select_texts(documents), similarity, cell_bytes
    )
    return sketches.join(duplicates, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        col("component_id").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` marks as ``kept``, with all their columns."""
    _, duplicates = _find_duplicates(select_texts(documents), similarity, CELL_BYTES)
    return documents.join(
        duplicates, documents["doc_id"] == duplicates["doc_id"], "left_anti"
    )


def _find_duplicates(
    texts: DataFrame, similarity: SimilarityConfig, cell_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the sketches, and the ``component_id`` of each ``doc_id`` that is not the smallest in its group."""
    with default_settings(texts.sparkSession, _SHUFFLE_CLEANUP_CONF):
        sketches = materialize(
            map_partitions(
                texts, partial(sketch_texts, similarity=similarity), SKETCH_SCHEMA
            )
        )
        valid_sketches = sketches.where(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        exact_links = materialize(_link_exact_duplicates(valid_sketches))
        prefixes = materialize(
            _compute_prefixes(valid_sketches, similarity.min_collisions)
        )
        candidates = materialize(
            _assign_leaders(prefixes).join(texts, "doc_id").distinct()
        )
        leader_links = materialize(_link_to_leaders(candidates, similarity))
        cell_assignments = materialize(
            _assign_cells(candidates, leader_links, cell_bytes)
        )
        cell_links = materialize(_link_across_cells(cell_assignments, similarity))
        components = connected_components(
            exact_links.union(leader_links).union(cell_links)
        )
    return sketches, components.withColumnRenamed("node", "doc_id")


def _link_exact_duplicates(sketches: DataFrame) -> DataFrame:
    id_ranges = sketches.groupBy("set_digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicate_digests = id_ranges.where(col("first") < col("last"))
    duplicates = salted_join(
        sketches.select("doc_id", "set_digest"),
        duplicate_digests,
        "set_digest",
        "doc_id",
    )
    return duplicates.select("doc_id", "first")


def _compute_prefixes(sketches: DataFrame, min_collisions: int) -> DataFrame:
    """Return ``doc_id``, ``prefix`` keys and ``typicality`` for each distinct shingle set that can match another.

    Prefix filtering only requires a consistent key order across documents, so a hot key is ordered by the estimated
    length of its posting list, which avoids shuffling that list into a single partition.
    """
    hot_keys = HotKeys(sketches.select(explode("signature").alias("key")), "key")
    distinct_sketches = sketches.groupBy("set_digest", "signature").agg(
        F.min("doc_id").alias("doc_id")
    )
    postings = hot_keys.split(
        distinct_sketches.select("doc_id", explode("signature").alias("key")), "doc_id"
    )
    exact_length = count("*").over(Window.partitionBy("key", SALT))
    length = when(col(SALTS) > 1, col(SALTS).cast("bigint") * ROWS_PER_SALT).otherwise(
        exact_length
    )
    shared_keys = postings.select("doc_id", length.alias("length"), "key").where(
        col("length") > 1
    )
    doc_keys = shared_keys.groupBy("doc_id").agg(
        sort_array(collect_list(struct("length", "key"))).alias("lists")
    )
    prefix_size = size("lists") - min_collisions + 1
    # Rank first by the longest posting list in the prefix, since boilerplate alone cannot inflate its length.
    typicality = struct(
        element_at("lists.length", prefix_size).alias("reach"),
        prefix_size.alias("shared"),
    )
    return doc_keys.where(prefix_size > 0).select(
        "doc_id",
        F.slice("lists.key", 1, prefix_size).alias("prefix"),
        typicality.alias("typicality"),
    )


def _assign_leaders(prefixes: DataFrame) -> DataFrame:
    postings = prefixes.select(
        explode("prefix").alias("key"), struct("typicality", "doc_id").alias("entry")
    )
    leaders = postings.groupBy("key").agg(F.max("entry")["doc_id"].alias("leader"))
    most_frequent_keys = prefixes.select(
        "doc_id", "prefix", element_at("prefix", -1).alias("key")
    )
    return salted_join(most_frequent_keys, leaders, "key", "doc_id").drop("key")


def _link_to_leaders(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    labelled = candidates.withColumn("label", col("doc_id"))
    queries = labelled.where(col("doc_id") != col("leader")).withColumnRenamed(
        "leader", "cell"
    )
    leaders = labelled.withColumnRenamed("doc_id", "cell").join(
        queries.select("cell").distinct(), "cell"
    )
    return _find_verified_links(
        leaders, queries, HotKeys(queries, "cell", _COST_AT_LEADER), similarity
    )


def _assign_cells(
    candidates: DataFrame, leader_links: DataFrame, cell_bytes: int
) -> DataFrame:
    """Add each document's ``label``, ``cell`` and ``standing``, the sort key deciding which of two cells is queried.

    Smaller clusters query larger ones. On a tie, documents not linked to their leader query those that are.
    """
    links = leader_links.toDF("doc_id", "linked_to").distinct()
    labelled = candidates.join(links, "doc_id", "left").withColumn(
        "label", coalesce("linked_to", "doc_id")
    )
    total_bytes = F.sum(octet_length("text") + _BYTES_PER_MEMBER)
    cluster_sizes = candidates.groupBy("leader").agg(total_bytes.alias("bytes"))
    hot_keys = HotKeys(candidates, "leader")
    with_sizes = hot_keys.split(labelled, "doc_id").join(
        hot_keys.repeat(cluster_sizes), ["leader", SALT]
    )
    is_linked = col("label") == col("leader")
    cell = xxhash64(
        "leader", is_linked, pmod(F.hash("doc_id"), ceil(col("bytes") / cell_bytes))
    )
    sort_key = struct("bytes", is_linked.alias("is_linked"), cell.alias("cell"))
    return with_sizes.select(
        "doc_id",
        "label",
        "prefix",
        "text",
        cell.alias("cell"),
        sort_key.alias("standing"),
    )


def _link_across_cells(
    cell_assignments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    postings = cell_assignments.select(
        "doc_id", "label", "standing", explode("prefix").alias("key")
    )
    index = postings.groupBy("key", col("standing").alias("host")).agg(
        when(F.min("label") == F.max("label"), F.min("label")).alias("only_label")
    )
    needs_comparison = (col("standing") <= col("host")) & ~col("label").eqNullSafe(
        col("only_label")
    )
    candidate_postings = salted_join(postings, index, "key", "doc_id").where(
        needs_comparison
    )
    query_cells = materialize(
        candidate_postings.select("doc_id", "host.cell").distinct()
    )
    members = cell_assignments.join(query_cells.select("cell").distinct(), "cell")
    queries = cell_assignments.drop("cell").join(query_cells, "doc_id")
    return _find_verified_links(
        members, queries, HotKeys(query_cells, "cell", _COST_AT_CELL), similarity
    )


def _find_verified_links(
    members: DataFrame,
    queries: DataFrame,
    hot_keys: HotKeys,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return verified links between queries and the members of their ``cell``. Hot cells are replicated per salt."""
    replicated_members = hot_keys.repeat(members).withColumn("prefix", lit(None))
    columns = ["cell", SALT, "label", "prefix", "text"]
    rows = (
        hot_keys.split(queries, "doc_id")
        .select(columns)
        .union(replicated_members.select(columns))
    )
    sorted_rows = rows.repartition("cell", SALT).sortWithinPartitions(
        "cell", SALT, col("prefix").isNotNull()
    )
    return map_partitions(
        sorted_rows, partial(link_visitors, similarity=similarity), LINK_SCHEMA
    )
