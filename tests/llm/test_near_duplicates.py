import random
from itertools import combinations

import pytest

from platescore.llm.components import connected_components
from platescore.llm.minhash import SimilarityConfig
from platescore.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from platescore.llm.skew import SALT, HotKeys, salted_join
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, prose
from tests.support import data_dir, collect_tuples


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(rows) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= 75 * (len(left) + len(right) - overlap)

    roots = find_connected_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_similar(*map(shingles.get, pair))
        ),
    )
    return sorted(
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    )


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def test_min_collisions_scales_with_similarity_threshold():
    assert [
        SimilarityConfig(threshold).min_collisions for threshold in (0.01, 0.75, 1.0)
    ] == [1, 72, 128]


def test_large_cluster_with_outliers_chains_and_boilerplate_matches_brute_force(
    spark, small_salts, many_partitions
):
    base_text = prose(0, 200)
    long_words = prose(1, 900).split()
    texts = [base_text] * 60 + [
        mutate_text(base_text, seed % 12, seed) for seed in range(200)
    ]
    texts += [
        mutate_text(mutate_text(base_text, 8, 1000 + seed // 3), 1, seed)
        for seed in range(30)
    ]
    texts += [" ".join(long_words[start : start + 104]) for start in range(0, 700, 14)]
    texts += [f"{prose(2, 100)} {prose(10 + seed, 10 + seed)}" for seed in range(60)]
    rows = list(zip(random.Random(0).sample(range(10**6), len(texts)), texts))
    assert sorted(
        collect_tuples(
            find_near_duplicate_groups(
                make_documents_df(spark, rows), cell_bytes=60_000
            )
        )
    ) == brute_force_clusters(rows)


def test_pairs_match_at_threshold_but_not_below(spark):
    rows = []
    for seed in range(150):
        words = prose(seed, 404).split()
        rows += [
            (2 * seed, " ".join(words)),
            (2 * seed + 1, " ".join(words[: 304 - seed % 2]).upper()),
        ]
    groups = sorted(
        collect_tuples(find_near_duplicate_groups(make_documents_df(spark, rows)))
    )
    assert [doc_id for doc_id, _, _, is_kept in groups if not is_kept] == list(
        range(1, 300, 4)
    )


def test_sample_dataset_matches_brute_force(spark):
    documents_df = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    assert sorted(
        collect_tuples(find_near_duplicate_groups(documents_df))
    ) == brute_force_clusters(collect_tuples(documents_df.select("doc_id", "text")))


def test_handles_edge_case_rows(spark):
    rows = EDGE_CASE_ROWS + [
        (20, "ONE\n"),
        (21, "É"),
        (22, "é"),
        (23, prose(8, 39_000)),
        (24, prose(7, 20)),
    ]
    documents_df = make_documents_df(spark, rows)
    expected = brute_force_clusters([row for row in rows if row[0] is not None]) + [
        (6, 26, 6, True),
        (None, 16, None, True),
    ]
    assert sorted(
        collect_tuples(find_near_duplicate_groups(documents_df)), key=repr
    ) == sorted(expected, key=repr)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert {
        row.doc_id for row in documents_df.exceptAll(deduplicated_df).collect()
    } == {20, 23}


def test_handles_empty_table(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, small_salts, links_per_task
):
    rng = random.Random(0)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((250, leaf) for leaf in range(200, 251))]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    components_df = connected_components(
        spark.createDataFrame(edges, "one bigint, other bigint"), links_per_task
    )
    expected = find_connected_components(range(400), edges)
    assert sorted(collect_tuples(components_df)) == [
        (node, root) for node, root in expected.items() if node != root
    ]


def test_only_hot_keys_are_salted_and_salted_join_matches_plain_join(
    spark, small_salts
):
    skewed_df = spark.createDataFrame(
        [(n, 0 if n < 40 else n) for n in range(60)] + [(60, None)], "id int, key int"
    )
    lookup_df = spark.createDataFrame(
        [(0, "hot"), (41, "cold")], "key int, name string"
    )
    salt_counts_df = (
        HotKeys(skewed_df, "key")
        .split(skewed_df, "id")
        .select("key", SALT)
        .distinct()
        .groupBy("key")
        .count()
    )
    assert collect_tuples(salt_counts_df.where("count > 1")) == [(0, 5)]
    joined_rows = collect_tuples(
        salted_join(skewed_df, lookup_df, "key", "id", "left").orderBy("id")
    )
    assert joined_rows == collect_tuples(
        skewed_df.join(lookup_df, "key", "left").orderBy("id")
    )
