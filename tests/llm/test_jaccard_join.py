"""Tests that the Jaccard similarity join exactly matches a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from riskloom.llm import neighbourhoods
from riskloom.llm.cliques import is_central
from riskloom.llm.components import connected_components
from riskloom.llm.count_tree import (
    build_tree,
    find_candidate_leaf_pairs,
    count_vectors,
    find_similar_pairs,
)
from riskloom.llm.jaccard_join import (
    _SimilarityJoin,
    drop_near_duplicates,
    cluster_similar_documents,
)
from riskloom.llm.neighbourhoods import (
    SimilarityConfig,
    _bucket_signatures,
    _generate_signatures,
    find_neighbourhoods,
)
from riskloom.operators.frames import create_small_dataframe
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    to_row_multiset,
    documents,
    generate_text,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def meets_jaccard_threshold(left, right, percent):
    return bool(left and right) and 100 * len(left & right) >= percent * len(
        left | right
    )


def find_connected_components(edges):
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_jaccard_clusters(rows, config):
    shingle_sets = {
        doc_id: shingles(text, config.words)
        for doc_id, text in rows
        if doc_id is not None
    }
    edges = [
        (a, b)
        for a, b in itertools.combinations(shingle_sets, 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], config.percent)
    ]
    component_ids = find_connected_components(edges)
    degrees = Counter(itertools.chain(*edges))
    return [
        (
            doc_id,
            len(shingles(text, config.words)),
            component_ids.get(doc_id, doc_id),
            degrees[doc_id],
        )
        for doc_id, text in rows
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [
            f"new{rng.randrange(9)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def generate_near_duplicates(sizes=(1, 2, 4, 7, 12, 18, 33, 66, 130, 260), members=12):
    """Generate texts that span size classes, with similarities above and below typical thresholds."""
    rng = random.Random(5)
    lengths = [size for size in sizes for _ in range(members)]
    return [
        apply_random_edits(
            generate_text(size, size), rng, rng.randint(0, 1 + size // 30)
        )
        for size in lengths
    ]


def corpus():
    rng = random.Random(6)
    chain_words = generate_text(7, 260).split()
    texts = [
        *generate_near_duplicates(),
        *(" ".join(chain_words[start : start + 150]) for start in range(0, 100, 5)),
        *(
            apply_random_edits(generate_text(8, 120), rng, rng.randint(0, 3))
            for _ in range(90)
        ),
        *(
            f"{generate_text(9, 60)} {generate_text(seed, 40)}"
            for seed in range(1000, 1020)
        ),
        generate_text(906).upper(),
        f"{LONG_TEXT} and more",
        "É",
        "é",
        None,
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def test_degrees_and_components_match_brute_force(spark):
    rows, config = corpus(), SimilarityConfig(3, 90)
    assert to_row_multiset(
        cluster_similar_documents(documents(spark, rows), config)
    ) == to_row_multiset(brute_force_jaccard_clusters(rows, config))


def test_matches_brute_force_with_small_blocks_and_shuffle_joins(spark, no_broadcasts):
    rows, config = corpus(), SimilarityConfig(5, 80)
    clusters_df = cluster_similar_documents(
        documents(spark, rows), config, block_shingles=4_000
    )
    assert to_row_multiset(clusters_df) == to_row_multiset(
        brute_force_jaccard_clusters(rows, config)
    )


def test_large_cluster_probes_only_non_central_documents(spark, monkeypatch):
    base_text = generate_text(3, 120)
    config = SimilarityConfig(3, 90)
    probe_ids = []
    original_links_of = _SimilarityJoin.links_of
    central_texts = [f"{base_text} visit{n % 300}" for n in range(400)]
    peripheral_texts = [
        f"{base_text} {generate_text(length, length)}" for length in range(9, 15)
    ]
    rows = [*enumerate(central_texts + peripheral_texts), (0, central_texts[0])]

    def spy_links_of(join, points_df):
        probe_ids.extend(row.point for row in points_df.filter("probe").collect())
        return original_links_of(join, points_df)

    monkeypatch.setattr(_SimilarityJoin, "links_of", spy_links_of)
    clusters_df = cluster_similar_documents(
        documents(spark, rows), config, block_shingles=10_000
    )
    assert to_row_multiset(clusters_df) == to_row_multiset(
        brute_force_jaccard_clusters(rows, config)
    )
    assert probe_ids and min(probe_ids) >= len(central_texts)


@pytest.mark.parametrize("percent", [30, 50, 80, 100])
def test_central_sets_form_clique_for_any_centre(percent):
    token_sets = [
        np.array(tokens, np.uint64)
        for size in range(9)
        for tokens in itertools.combinations(range(8), size)
    ]
    for centre in token_sets[::5]:
        central_sets = [
            set(tokens)
            for tokens in token_sets[1:]
            if is_central(tokens, centre, percent)
        ]
        assert bool(central_sets) == bool(len(centre))
        assert all(
            meets_jaccard_threshold(left, right, percent)
            for left, right in itertools.combinations(central_sets, 2)
        )


def test_deduplication_keeps_one_row_per_component_with_small_blocks(spark):
    rows = corpus()
    docs_df = documents(spark, corpus())
    deduplicated_df = drop_near_duplicates(docs_df, block_shingles=1_500)
    expected = {
        (doc_id,)
        for doc_id, _, component, _ in brute_force_jaccard_clusters(
            rows, SimilarityConfig()
        )
        if component == doc_id
    }
    assert deduplicated_df.columns == docs_df.columns
    assert to_row_multiset(deduplicated_df.select("doc_id")) == to_row_multiset(
        expected
    )


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_tree_search_and_signature_filter_have_no_false_negatives(percent):
    config = SimilarityConfig(2, percent)
    texts = [text for text in generate_near_duplicates(members=30) if text]
    hashed_sets = [config.shingles(text.encode()) for text in texts]
    reference_sets = [shingles(text, 2) for text in texts]
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(hashed_sets)), 2)
        if meets_jaccard_threshold(reference_sets[a], reference_sets[b], percent)
    ]
    for split in (None, 135):
        actual = [
            tuple(sorted(pair))
            for pairs in find_similar_pairs(hashed_sets, percent, split)
            for pair in zip(*pairs)
        ]
        assert sorted(actual) == [
            (a, b) for a, b in edges if split is None or a < split <= b
        ]

    selected_signatures = [
        {
            signature
            for signatures, _, num_spare in _generate_signatures(tokens, config)
            for signature in sorted(signatures)[num_spare:]
        }
        for tokens in hashed_sets
    ]
    assert edges and all(
        selected_signatures[a] & selected_signatures[b] for a, b in edges
    )


def test_similarity_threshold_is_inclusive():
    tokens = np.sort(np.random.default_rng(1).integers(0, 2**64, 10, np.uint64))
    actual = [
        tuple(pair)
        for pairs in find_similar_pairs([tokens, tokens[:9], tokens[:8]], 90)
        for pair in zip(*pairs)
    ]
    assert actual == [(0, 1)]


def test_tree_search_prunes_distant_bounding_boxes():
    shingle_sets = [
        SimilarityConfig().shingles(f"{generate_text(seed % 8, 200)} {seed}".encode())
        for seed in range(1024)
    ]
    tree = build_tree(count_vectors(shingle_sets), np.arange(len(shingle_sets)))
    assert (
        len(list(find_candidate_leaf_pairs(tree, tree, 90)))
        < len(list(find_candidate_leaf_pairs(tree, tree, 1))) / 2
    )


def test_shared_passage_does_not_create_neighbourhood(spark):
    rows = [
        (seed, f"{generate_text(0, 60)} {generate_text(seed, 140)}".encode())
        for seed in range(1, 300)
    ]
    assert find_neighbourhoods(
        create_small_dataframe(spark, rows, "doc_id long, text binary"),
        SimilarityConfig(),
    ).isEmpty()


def test_shared_quotations_do_not_merge_neighbourhoods(spark):
    pairs = [
        (
            generate_text(n, 2000),
            f"{generate_text(100 + n, 150)} {generate_text(n, 2000)} {generate_text(101 + n, 150)}",
        )
        for n in range(20)
    ]
    rows = enumerate(text.encode() for pair in pairs for text in pair)
    neighbourhoods_df = find_neighbourhoods(
        create_small_dataframe(spark, rows, "doc_id long, text binary"),
        SimilarityConfig(),
    )
    assert dict(neighbourhoods_df.collect()) == {
        doc_id: doc_id - doc_id % 2 for doc_id in range(40)
    }


def test_pruning_weak_edges_preserves_pairs_with_minimum_signature_overlap(spark):
    rng, edges = random.Random(3), []
    for num_spare in range(100):
        shared_edges = [
            (rng.randint(2, 9), -1 - hub, 1) for hub in range(num_spare + 1)
        ]
        for doc_id, doc_num_spare in (
            (2 * num_spare, num_spare),
            (2 * num_spare + 1, rng.randint(num_spare * 3 // 4, num_spare)),
        ):
            extra_edges = [
                (10 * rng.randint(0, 1), hub, 1)
                for _, hub, _ in rng.sample(shared_edges, num_spare // 2)
            ]
            edges += [
                (doc_id, 9, doc_num_spare, *edge) for edge in shared_edges + extra_edges
            ]
    schema = (
        "doc_id long, size_class int, spare int, holders long, hub long, count long"
    )
    strong_edges = set(
        neighbourhoods._select_strong_edges(
            create_small_dataframe(spark, edges, schema)
        ).collect()
    )
    assert {
        doc_id // 2 for doc_id, hub in strong_edges if (doc_id ^ 1, hub) in strong_edges
    } == set(range(100))


@pytest.mark.parametrize("width", [1, 3, 5])
def test_batch_shingling_matches_per_text_shingling(width):
    # Synthetic words that differ only in length, a single byte or a control character.
    words = [
        "x" * length + suffix
        for length in range(42)
        for suffix in ("a", "A", "b", "\0", "\x1c", "\x85", "é", "É")
    ]
    texts = [
        None,
        "",
        " \t",
        LONG_TEXT,
        *words[::5],
        LONG_TEXT,
        *(separator.join(words) for separator in " \t\n\v\f\r\b\x0e"),
    ]
    config = SimilarityConfig(width)
    encoded_texts = [text and text.encode() for text in texts]
    hashed_sets = [tokens.tolist() for tokens in config.shingle_sets(encoded_texts)]
    assert hashed_sets == [config.shingles(text).tolist() for text in encoded_texts]
    hashed_and_reference = [
        (set(tokens), shingles(text, width)) for tokens, text in zip(hashed_sets, texts)
    ]
    assert all(
        len(a & c) == len(b & d)
        for (a, b), (c, d) in itertools.combinations_with_replacement(
            hashed_and_reference, 2
        )
    )


def test_skewed_signature_is_distributed_across_all_buckets():
    duplicates = pa.record_batch(
        {"doc_id": list(range(1600)), "text": [b"same"] * 1600}
    )
    (bucketed,) = _bucket_signatures(SimilarityConfig(), 16, iter([duplicates]))
    assert max(bucketed["doc_id"].value_lengths().to_pylist()) <= 101


def test_counts_duplicates_across_batches_without_exploding_signatures(
    spark, monkeypatch
):
    captured_dfs = []
    original_apply_in_arrow = GroupedData.applyInArrow

    def spy_apply_in_arrow(grouped_data, func, schema):
        captured_dfs.append(original_apply_in_arrow(grouped_data, func, schema))
        return captured_dfs[-1]

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply_in_arrow)
    # The first text is frequent in both batches, the second in only one.
    seeds = [0] * 200 + [1] * 102 + [0] * 298
    text_col = F.lit([generate_text(0, 200), generate_text(1, 200)])[
        F.lit(seeds)[F.col("id")]
    ]
    texts_df = spark.range(0, 600, numPartitions=2).select(
        F.col("id").alias("doc_id"), text_col.cast("binary").alias("text")
    )
    neighbourhoods_df = find_neighbourhoods(texts_df, SimilarityConfig())
    assert dict(neighbourhoods_df.collect()) == {
        doc_id: seeds.index(seed) for doc_id, seed in enumerate(seeds)
    }
    assert captured_dfs and max(df.count() for df in captured_dfs) <= len(seeds)


def test_graph_contraction_handles_long_paths_and_large_stars(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(200)] + [(1000, n) for n in range(700, 1000)]
    edges += [
        (rng.randrange(2000, 2150), rng.randrange(2150, 2300)) for _ in range(150)
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long"), task_edges=60
    )
    assert dict(components_df.collect()) == find_connected_components(edges)
