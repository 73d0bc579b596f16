"""Tests for the report queries, run against the sample tables."""

from __future__ import annotations

import html
import re
import zlib

import pytest

from quotemill.llm import queries
from tests.llm.corpora import records
from tests.plan_checks import only_scalable_plans
from tests.support import assert_same_table, get_data_folder, run_sql


@pytest.fixture(autouse=True)
def scalable_plans():
    with only_scalable_plans():
        yield


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "benchmark_overlap", "archived_pages"]
)
def test_report_matches_reference_sql(spark, sample_data, name):
    expected = run_sql(getattr(queries, f"{name.upper()}_SQL"), sample_data)
    assert_same_table(getattr(queries, name)(spark, sample_data), expected)


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds"),
    [
        (queries.toxicity_scores, "toxic", 2, 4),
        (queries.quality_scores, "quality", 0, 5),
    ],
)
def test_classifier_is_accurate_on_held_out_labels(spark, query, label, fold, folds):
    """Use the largest sample, as the others hold out only a dozen minority-class examples."""
    folder = get_data_folder("sf0.1")
    scored = query(spark, folder).toPandas()
    doc_ids = run_sql("FROM documents", folder)["doc_id"].to_pylist()
    held_out = scored[scored.held_out]
    assert len(scored) == len(doc_ids)
    assert set(held_out.doc_id) == {
        n for n in doc_ids if zlib.crc32(b"%d" % n) % folds == fold
    }
    labelled = held_out.merge(run_sql("FROM labels", folder).to_pandas(), on="doc_id")
    is_correct = labelled.predicted == labelled[label]
    assert (
        is_correct.mean() > 0.98
        and is_correct.groupby(labelled[label]).mean().min() > 0.9
    )


def test_language_model_beats_baseline_on_held_out_texts(spark, sample_data):
    scored = queries.language_model_scores(spark, sample_data).toPandas()
    held_out = scored[scored.held_out]
    assert held_out.base_score.sum() < held_out.score.sum() < 0
    assert set(scored.train_tokens) == {scored[~scored.held_out].n_known.sum()}


def test_extracted_page_text_matches_article_element(spark, sample_data):
    expected = {}
    for page in run_sql("FROM pages", sample_data).to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.S)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        expected[page["page_id"]] = "\n".join(filter(None, blocks))
    actual = records(queries.page_texts(spark, sample_data))
    assert {row["page_id"]: row["text"] for row in actual} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in actual)


def test_shards_contain_every_document(spark, sample_data):
    sharded_rows = records(queries.training_shards(spark, sample_data))
    source_rows = run_sql(
        "SELECT doc_id, encode(text) AS data FROM documents", sample_data
    ).to_pylist()
    expected = [
        (row["doc_id"], len(row["data"]) + 8, zlib.crc32(row["data"]))
        for row in source_rows
    ]
    assert sorted(tuple(row.values())[:3] for row in sharded_rows) == sorted(expected)
    assert {row["shard"] for row in sharded_rows} == set(range(queries.SHARDS))
