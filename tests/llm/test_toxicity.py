from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from quotemill.llm.arrays import sizes_to_offsets
from quotemill.llm.block_max import BlockMaxIndex, SparseRows
from quotemill.llm.terms import STEM_BYTES, select_discriminative_terms
from quotemill.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_edge_case_documents,
    generate_text,
    records,
    preserves_input_columns,
    tokenize_words,
)
from tests.support import table, collect_sorted_values

# Synthetic toxic terms for the tests.
INSULTS = ["grobnik", "snarfle", "blorted", "vexwit", "mudlump"]


def make_document_text(doc_id: int) -> str:
    insults = (
        f" {INSULTS[doc_id % 5].title()}! {INSULTS[doc_id % 3]}"
        if doc_id % 4 == 0
        else ""
    )
    return generate_text(doc_id, 20 + doc_id % 90) + insults


def labels(spark, rows):
    return table(spark, "doc_id long, label int", rows)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    docs = documents(spark, [(n, make_document_text(n)) for n in range(400)])
    return ToxicityModel.fit(
        docs, labels(spark, [(n, int(n % 4 == 0)) for n in range(300)]), 240
    )


@pytest.mark.parametrize("block_rows", [1, 8, 1000])
def test_index_top_k_matches_brute_force_dot_product(block_rows):
    rng = np.random.default_rng(0)
    dense = rng.random((600, 30)).round(1) * (rng.random((600, 30)) < 0.15)
    dense[:, 0] += 0.1
    sparse_rows = SparseRows(
        dense.nonzero()[1], dense[dense > 0], sizes_to_offsets((dense > 0).sum(axis=1))
    )
    index = BlockMaxIndex(sparse_rows, 31, block_rows)
    for query in range(100):
        neighbours, scores = index.nearest(*sparse_rows.row(query), k=7)
        dot_products = dense @ dense[query]
        assert (
            scores
            == pytest.approx(np.sort(dot_products)[::-1][:7])
            == dot_products[neighbours]
        )
        assert len(set(neighbours)) == 7
    assert len(index.nearest(np.array([30]), np.ones(1), k=7)[0]) == 0


def test_detects_toxicity_in_unseen_documents_even_at_end_of_long_text(spark, model):
    unseen = [(n, make_document_text(n)) for n in range(300, 400)]
    unseen += [
        (400, generate_text(1, 30_000) + " grobniks, snarfle"),
        (401, generate_text(1, 30_000)),
    ]
    filtered_df = model.drop_toxic(documents(spark, unseen))
    assert collect_sorted_values(filtered_df, "doc_id") == [
        n for n, _ in unseen if n % 4
    ]
    assert len(model.labels) <= 240


def test_evidence_lists_nearest_neighbours_by_tf_idf_cosine(spark, model):
    vocabulary = {term.decode() for term in model.terms.to_pylist()}

    def count_terms(doc_id: int) -> Counter:
        counts = Counter(["other"])
        for word in tokenize_words(make_document_text(doc_id), r"\w+"):
            word_forms = {
                word,
                *(f"{word[:size]}*" for size in STEM_BYTES if len(word) >= size),
            }
            counts.update(word_forms & vocabulary or ["other"])
        return counts

    example_ids = model.example_ids.to_pylist()
    doc_freq = Counter(term for n in example_ids for term in count_terms(n))

    def compute_tf_idf(doc_id: int) -> np.ndarray:
        idf = {
            t: 1 + math.log((1 + len(example_ids)) / (1 + doc_freq[t]))
            for t in doc_freq
        }
        weights = [
            (1 + math.log(tf)) * idf[t] if (tf := count_terms(doc_id)[t]) else 0
            for t in doc_freq
        ]
        return weights / np.linalg.norm(weights)

    vectors = {n: compute_tf_idf(n) for n in example_ids}
    for row in records(
        model.score(
            documents(spark, [(n, make_document_text(n)) for n in range(300, 312)])
        )
    ):
        query_vector, evidence = (
            compute_tf_idf(row["doc_id"]),
            row["toxicity"]["evidence"],
        )
        similarities = {n: vector @ query_vector for n, vector in vectors.items()}
        top_k = sorted(similarities.values(), reverse=True)[: model.neighbours]
        assert [neighbour["similarity"] for neighbour in evidence] == pytest.approx(
            top_k
        )
        assert [
            similarities[neighbour["doc_id"]] for neighbour in evidence
        ] == pytest.approx(top_k)


def test_scores_are_calibrated_and_near_duplicates_count_once(spark):
    rows = [
        (n, generate_text(n, 20 + n % 200) + " edgy" * (n % 8 == 0))
        for n in range(1600)
    ]
    rows += [(n, f"{generate_text(0, 90)} harmless {n}") for n in range(2000, 2050)]
    label_rows = [(n, int(n % 16 == 0 or n >= 2000)) for n, _ in rows]
    model = ToxicityModel.fit(documents(spark, rows), labels(spark, label_rows))
    assert b"harmless" not in model.terms.to_pylist()
    unseen = [(n, generate_text(n, 20 + n % 200) + " edgy") for n in range(3000, 3200)]
    scores = [
        row["toxicity"]["score"]
        for row in records(model.score(documents(spark, unseen)))
    ]
    assert np.mean(scores) == pytest.approx(0.5, abs=0.1)


@pytest.mark.parametrize(("common", "rare"), [(80, {"zorp", "zorp*"}), (150, set())])
def test_selects_high_frequency_terms_and_rare_toxic_terms_above_noise(
    spark, common, rare
):
    toxic_phrases = (
        ["grobnik"] * common + ["zorp"] * 4 + ["pig pig pig"] * 8 + ["oneoff"]
    )
    rows = [
        (f"{generate_text(n, 60)} {phrase}", 1)
        for n, phrase in enumerate(toxic_phrases)
    ]
    rows += [(generate_text(n, 60) + " pig" * (n % 3 == 0), 0) for n in range(200, 600)]
    examples_df = table(spark, "text string, label int", rows)
    selected_terms = {
        term.decode()
        for term in select_discriminative_terms(examples_df, 100).to_pylist()
    }
    assert selected_terms == {"grobnik", "grob*", "grobni*", "pig"} | rare
    assert len(select_discriminative_terms(examples_df, 3)) == 3


def test_scores_edge_case_rows(spark, model):
    docs = make_edge_case_documents(spark)
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.count() == len(EDGE_CASE_DOCUMENTS) and preserves_input_columns(
        filtered_df, docs
    )
    assert model.score(docs.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("marks", "toxic"),
    [
        ([], []),
        ([(1, 0), (2, None), (None, 1), (99, 1)], []),
        ([(5, 1)], [None, None, 1, 2, 3, 4, 5, 5, 6, 7, 7, 8, 9]),
        ([(7, 1), (7, 0), *((n, 0) for n in (1, 4, 5, 8, 9))], None),
    ],
    ids=["no labels", "no toxic example", "no clean example", "conflict"],
)
def test_fits_on_edge_case_rows(spark, marks, toxic):
    docs = make_edge_case_documents(spark)
    scored_df = ToxicityModel.fit(docs, labels(spark, marks)).score(docs)
    assert scored_df.filter("toxicity.score BETWEEN 0 AND 1").count() == len(
        EDGE_CASE_DOCUMENTS
    )
    assert (
        toxic is None
        or collect_sorted_values(scored_df.filter("toxicity.score >= 0.3"), "doc_id")
        == toxic
    )
