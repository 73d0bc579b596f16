from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm.fitting import fit_logistic_regression, sigmoid
from quotemill.llm.quality import (
    PRIOR_RIDGE,
    FEATURE_NAMES,
    STEP_QUANTILES,
    QualityModel,
    _fit_prior_classifier,
    estimate_prior,
    minimise_risk,
    extract_text_features,
)
from quotemill.llm.totals import BitRows, StoredBitRows, read_bit_rows
from quotemill.session import materialize_as_parquet
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_edge_case_documents,
    generate_text,
    records,
)
from tests.support import collect_sorted_values


def make_document_text(doc_id: int) -> str:
    """Generate synthetic text that is low quality for three in ten document IDs."""
    text = generate_text(doc_id, 60 + doc_id * 7 % 193)
    low_quality_texts = [
        text.upper(),
        text.replace(" ", " | "),
        "buy now " * len(text.split()),
    ]
    return low_quality_texts[doc_id % 10] if doc_id % 10 < 3 else text


def test_text_features_match_hand_computed_values():
    features = extract_text_features(pa.array(["To be, to be,\n42 #", None, ""]))
    char_ratios = [7 / 18, 1 / 18, 2 / 18, 2 / 18, 1 / 18, 1 / 18]
    assert features[0] == pytest.approx(
        [*char_ratios, math.log(7), 13 / 6, 5 / 6, 2 / 6, 1 / 6, 1 / 6]
    )
    assert features[1:].tolist() == [[0] * len(FEATURE_NAMES)] * 2


@pytest.mark.parametrize("source", ["ids", "texts"])
def test_estimates_prior_and_detects_low_quality_without_negative_labels(spark, source):
    docs = documents(spark, [(n, make_document_text(n)) for n in range(3000)])
    external_docs = documents(
        spark, [(n, make_document_text(n)) for n in range(5000, 7000) if n % 10 >= 3]
    )
    trusted_ids = docs.filter("doc_id < 1500 AND doc_id % 10 >= 3").select("doc_id")
    model = QualityModel.fit(
        docs, trusted_ids if source == "ids" else external_docs, max_examples=2500
    )
    assert model.prior == pytest.approx(0.7, abs=0.04)
    scored = records(model.score(docs.filter("doc_id >= 1500")))
    assert (
        np.mean([(row["quality"] > 0.5) == (row["doc_id"] % 10 >= 3) for row in scored])
        > 0.97
    )


def test_fit_uses_all_unlabelled_documents_regardless_of_max_examples(spark):
    texts = [make_document_text(n) for n in range(600)]
    docs = documents(spark, enumerate(texts))
    trusted_ids = docs.filter("doc_id < 100 AND doc_id % 10 >= 3").select("doc_id")
    capped_model = QualityModel.fit(docs.repartition(3), trusted_ids, max_examples=70)
    quantiles = np.quantile(
        extract_text_features(pa.array(texts)), STEP_QUANTILES, axis=0
    )
    assert capped_model.steps == pytest.approx(quantiles, rel=1e-12)
    full_model = QualityModel.fit(docs, trusted_ids)
    assert capped_model.prior == full_model.prior and np.array_equal(
        capped_model.weights, full_model.weights
    )


def test_batched_fit_on_bit_rows_matches_dense_logistic_regression(monkeypatch):
    monkeypatch.setattr("quotemill.llm.totals.ROWS_AT_ONCE", 64)
    features = np.random.default_rng(0).integers(0, 2, (300, 11)).astype(float)
    expected = fit_logistic_regression(
        features, np.repeat([1.0, 0.0], [100, 200]), PRIOR_RIDGE
    )
    assert _fit_prior_classifier(
        BitRows.of(features[:100]), BitRows.of(features[100:])
    ) == pytest.approx(expected)


def test_distributed_fit_above_collect_limit_matches_in_memory_fit(spark, monkeypatch):
    monkeypatch.setattr("quotemill.llm.totals.FETCHED_ROWS", 10)
    monkeypatch.setattr("quotemill.llm.quality.DESCENT_STEPS", 5)
    positives, unlabelled = (
        np.random.default_rng(0).integers(0, 2, (2, 400, 11)).astype(float)
    )
    positives[:, 0] = 0
    in_memory = BitRows.of(unlabelled)
    bits_df = spark.createDataFrame(
        pa.table({"bits": in_memory.to_arrow()})
    ).repartition(2)
    stored = read_bit_rows(materialize_as_parquet(bits_df, "bits"), in_memory.width)
    assert isinstance(stored, StoredBitRows)
    assert (
        0.3
        < estimate_prior(positives, [stored, in_memory])
        == estimate_prior(positives, [in_memory, in_memory])
        < 0.7
    )
    assert minimise_risk(positives, stored, 0.5) == pytest.approx(
        minimise_risk(positives, in_memory, 0.5)
    )


def test_negative_class_risk_stays_non_negative_when_model_can_overfit():
    positives, unlabelled = np.split(np.eye(60), 2)
    weights = minimise_risk(positives, BitRows.of(unlabelled), prior=0.5)
    assert (
        sigmoid(unlabelled @ weights).mean() - 0.5 * sigmoid(positives @ weights).mean()
        > -0.1
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    model = QualityModel.fit(
        docs, docs.select("doc_id").filter("doc_id IS NULL OR doc_id > 3")
    )
    scored = records(model.score(docs))
    assert len(scored) == len(EDGE_CASE_DOCUMENTS)
    assert all(0 <= row["quality"] <= 1 and row["score"] == "mine" for row in scored)
    assert len({row["quality"] for row in scored if not row["text"]}) == 1
    assert model.score(docs.limit(0)).isEmpty()
    for corpus, trusted_docs in ((docs, docs.limit(0)), (docs.limit(0), docs)):
        assert set(
            collect_sorted_values(
                QualityModel.fit(corpus, trusted_docs).score(docs), "quality"
            )
        ) == {0.5}
