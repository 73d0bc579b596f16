from __future__ import annotations

import hashlib

import pytest

import corpus_pipeline
from quotemill.llm.queries import read_table
from quotemill.session import materialize_as_parquet
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    records,
    preserves_input_columns,
    with_conflicting_columns,
)
from tests.plan_checks import only_scalable_plans
from tests.support import table, collect_sorted_values

PASSAGE = generate_text(7, 40)
CLEAN_DOCUMENTS = [(n, generate_text(n, 150)) for n in range(100, 200)]
# The toxic terms are synthetic.
TOXIC_DOCUMENTS = [
    (n, f"{generate_text(n, 80)} grobnik snarfle") for n in range(200, 230)
]
INJECTED_DOCUMENTS = [
    (300, CLEAN_DOCUMENTS[0][1]),
    (301, CLEAN_DOCUMENTS[1][1] + " and more"),
    (302, f"{generate_text(302, 100)} {PASSAGE}"),
    (303, f"{generate_text(303, 2000)} {PASSAGE}"),
    (304, f"{CLEAN_DOCUMENTS[2][1]} grobnik snarfle"),
]
ROWS = CLEAN_DOCUMENTS + TOXIC_DOCUMENTS + INJECTED_DOCUMENTS + EDGE_CASE_DOCUMENTS


@pytest.fixture
def folder(spark, tmp_path) -> str:
    label_rows = [(n, int(n >= 200)) for n in range(110, 225)]
    table(spark, "doc_id long, toxic int", label_rows).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark_df = table(spark, "item_id long, text string", [(1, PASSAGE), (2, None)])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_removes_expected_documents_from_previous_output(spark, folder):
    with_conflicting_columns(documents(spark, ROWS)).write.parquet(
        f"{folder}/documents.parquet"
    )
    docs, removed_ids = read_table(spark, folder, "documents"), {}
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        with only_scalable_plans():
            filtered_df = materialize_as_parquet(stage(spark, docs, folder), name)
        assert preserves_input_columns(filtered_df, docs)
        docs, removed_ids[name] = filtered_df, collect_sorted_values(
            docs.exceptAll(filtered_df), "doc_id"
        )
    assert removed_ids == {
        "toxicity": [*range(200, 230), 304],
        "exact_dedup": [None, 1, 5, 5, 100],
        "near_dedup": [2, 101],
        "decontamination": [302],
    }
    text_hashes = {
        hashlib.sha256(text.encode()).hexdigest()
        for text in collect_sorted_values(docs, "text")
    }
    encoded = records(tokenize(spark, docs, folder))
    assert {row["decoded_sha256"] for row in encoded} == text_hashes and len(
        encoded
    ) == len(text_hashes)


def test_empty_input_returns_empty_result(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.isEmpty() and result.columns[0] == "doc_id"
