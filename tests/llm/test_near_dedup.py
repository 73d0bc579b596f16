from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotemill.llm import near_dedup
from quotemill.llm.components import connected_components
from quotemill.llm.dart_minhash import WeightedSets, signatures, weighted_shingles
from quotemill.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    preserves_input_columns,
    tokenize_words,
)
from tests.support import collect_sorted_rows, table, collect_sorted_values


def shingles(text: str) -> Counter:
    words = tokenize_words(text)
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def jaccard(a: Counter, b: Counter) -> float:
    return (a & b).total() / (a | b).total()


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return components


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_similarity_matches_weighted_jaccard_of_shingles():
    texts = [
        generate_text(1, 300, 4),
        generate_text(2, 200, 4),
        "A b",
        "a  B",
        "a b c",
        "",
        "x " * 40,
        "x " * 9,
    ]
    shingle_sets = weighted_shingles(pa.array(texts))
    for text, actual in zip(texts, shingle_sets.similarities(range(len(texts)))):
        assert actual == pytest.approx(
            [jaccard(shingles(text), shingles(other)) for other in texts]
        )


@pytest.mark.parametrize(("elements", "scale"), [(2, 0.3), (40, 5.0), (3000, 1.0)])
def test_minhash_collision_rate_approximates_similarity(elements, scale):
    weights = scale * np.random.default_rng(elements).random(2 * elements)
    element_ids = np.tile(np.arange(elements, dtype=np.uint64) << np.uint64(20), 2)
    sets = WeightedSets(element_ids, weights, np.array([0, elements, 2 * elements]))
    a, b = signatures(sets, 4096)
    assert np.mean(a == b) == pytest.approx(next(sets.similarities([0]))[1], abs=0.03)
    assert np.array_equal(signatures(sets.part(1, 2), 4096)[0], b)


@pytest.mark.parametrize("chunk", [10**6, 40])
def test_connected_components_of_path_star_and_self_loop(spark, chunk):
    nodes = random.Random(0).sample(range(-500, 500), 200)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((nodes[70], n) for n in nodes[71:]),
        (900, 900),
    ]
    components_df = connected_components(
        table(spark, "a long, b long", edges).repartition(5), chunk
    )
    expected = {
        node: min(component)
        for node, component in find_connected_components([*nodes, 900], edges).items()
    }
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("small_steps", [False, True])
def test_clusters_match_brute_force_with_large_buckets(spark, monkeypatch, small_steps):
    if small_steps:
        monkeypatch.setattr(near_dedup, "SECOND_ROUND_PIVOTS", 9)
        monkeypatch.setattr(near_dedup, "TILE_SIDE_TEXTS", 5)
    rng = random.Random(0)
    base_text = generate_text(1, 120)
    passage = generate_text(2, 100)
    edit_chain = [generate_text(3, 120)]
    for _ in range(8):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    texts = [
        *edit_chain,
        *(apply_random_edits(base_text, 1 + n % 3, rng) for n in range(40)),
    ]
    texts += [f"{passage} {generate_text(n, n)}" for n in range(5, 30)]
    texts += [generate_text(n, 60) for n in range(40, 60)]
    rng.shuffle(texts)
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(range(len(shingle_sets)), 2)
    edges = [
        (a, b) for a, b in pairs if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    clusters = find_connected_components(range(len(shingle_sets)), edges)
    expected = [
        (n, max(cluster), len(cluster), n == max(cluster))
        for n, cluster in clusters.items()
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(band_size=3)
    )
    assert collect_sorted_rows(clusters_df.drop("digest")) == expected


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    comparison_counts = []
    original_compare = near_dedup._compare

    def compare_spy(tiles, *args):
        pair_counts_df = tiles.groupBy("team", "tile").agg(
            F.expr("count(*) * count_if(leads) AS pairs")
        )
        comparison_counts.extend(collect_sorted_values(pair_counts_df, "pairs"))
        return original_compare(tiles, *args)

    monkeypatch.setattr(near_dedup, "_compare", compare_spy)
    rng = random.Random(0)
    base_text = generate_text(1, 200)
    docs = documents(
        spark, [(n, apply_random_edits(base_text, n % 2, rng)) for n in range(2000)]
    )
    assert collect_sorted_values(drop_near_duplicates(docs), "doc_id") == [1999]
    assert sum(comparison_counts) < 10 * 1000


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    clusters_df = cluster_near_duplicates(docs).drop("digest")
    assert collect_sorted_rows(clusters_df.filter("NOT kept OR class_size > 1")) == [
        (None, 3, 4, False),
        (1, 3, 4, False),
        (2, 3, 4, False),
        (3, 3, 4, True),
        (5, 6, 3, False),
        (5, 6, 3, False),
        (6, 6, 3, True),
    ]
    deduped_df = drop_near_duplicates(docs)
    assert collect_sorted_values(deduped_df, "doc_id") == [
        None,
        3,
        4,
        6,
        7,
        7,
        8,
        9,
    ] and preserves_input_columns(deduped_df, docs)
    assert drop_near_duplicates(docs.limit(0)).isEmpty()
