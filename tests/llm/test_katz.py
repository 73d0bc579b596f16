from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill.llm import katz
from quotemill.llm.cells import gather, pack, unpack
from quotemill.llm.katz import KatzModel
from quotemill.llm.katz_tables import good_turing_discounts, count_of_counts
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_edge_case_documents,
    generate_text,
    tokenize_words,
)
from tests.support import collect_sorted_rows

TRAINING_TEXTS = [generate_text(n, n % 40, vocabulary=900) for n in range(300)] + [
    "la " * 900,
    None,
    "La la",
]
HELD_OUT_TEXTS = [generate_text(n, 30, vocabulary=1500) for n in range(1000, 1040)] + [
    "la " * 50 + "w1 la",
    "",
]


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts: list[str | None], min_counts: tuple[int, ...]) -> None:
        self.least = (1, *min_counts)
        self.order = len(min_counts) + 1
        self.after = defaultdict(Counter)
        for *context, word in (ngram for text in texts for ngram in self.grams(text)):
            for start in range(self.order):
                self.after[tuple(context[start:])][word] += 1
        self.taken = [
            good_turing_discounts(
                count_of_counts(np.array(self.counts(context_size), int))
            )
            for context_size in range(self.order)
        ]
        self.probability = cache(self.probability)
        self.weights = cache(self.weights)

    def counts(self, context_size: int) -> list[int]:
        tables = (
            counts
            for context, counts in self.after.items()
            if len(context) == context_size
        )
        return [count for counts in tables for count in counts.values()]

    def grams(self, text: str | None) -> list[tuple]:
        tokens = [None] * (self.order - 1) + tokenize_words(text) + [""]
        return list(zip(*(tokens[start:] for start in range(self.order))))

    def weights(self, context: tuple) -> tuple[dict, float]:
        counts = self.after[context]
        discounts = self.taken[len(context)]
        discounted = {
            w: n - discounts[min(n, 6)]
            for w, n in counts.items()
            if n >= self.least[len(context)]
        }
        total = counts.total() + (sum(discounted.values()) == counts.total())
        if context:
            normalizer = 1 - sum(
                self.probability(context[1:], word) for word in discounted
            )
        else:
            n1, n2 = (list(counts.values()).count(n) for n in (1, 2))
            normalizer = self.unseen_words = max(1, n1 * (n1 - 1) / (2 * n2 + 2))
        return {w: n / total for w, n in discounted.items()}, (
            1 - sum(discounted.values()) / total
        ) / normalizer

    def probability(self, context: tuple, word: str) -> float:
        probs, backoff = self.weights(context)
        return probs.get(word) or backoff * (
            self.probability(context[1:], word) if context else 1
        )

    def row(self, doc_id: int | None, text: str | None) -> tuple:
        unigrams = self.after[()]
        ngrams = self.grams(text)
        counts = [unigrams[ngram[-1]] for ngram in ngrams]
        denominator = unigrams.total() + len(unigrams) + 1
        unigram_score = math.fsum(
            math.log10((count + 1) / denominator) for count in counts
        )
        score = math.fsum(
            math.log10(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
        )
        return doc_id, len(ngrams), sum(map(bool, counts)), unigram_score, score


def assert_same_scores(
    scored_df, reference: ReferenceKatzModel, rows: list[tuple]
) -> None:
    expected_rows = sorted(
        (reference.row(*row) for row in rows), key=lambda r: (r[0] or -1, *r[1:])
    )
    for actual, expected in zip(
        collect_sorted_rows(scored_df), expected_rows, strict=True
    ):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(
            expected[3:], rel=1e-9
        )


def test_pack_unpack_round_trip():
    columns = [
        np.arange(300, dtype=np.uint32)[::3],
        np.zeros(0),
        np.array([-1.5, np.inf]),
    ]
    for actual, expected in zip(unpack(pack(*columns)), columns, strict=True):
        assert actual.dtype == expected.dtype and np.array_equal(actual, expected)


def test_total_good_turing_discount_equals_singleton_count():
    count_histogram = np.array([0, 1000, 300, 150, 90, 60, 42])
    discounts = good_turing_discounts(count_histogram)
    assert discounts[1] == pytest.approx(1 - (0.6 - 0.252) / (1 - 0.252))
    assert discounts @ count_histogram == pytest.approx(1000) and discounts[-1] == 0
    assert good_turing_discounts(np.array([0, 3, 0, 9, 0, 0, 0])).tolist() == [0] + [
        0.5
    ] * 5 + [0]


@pytest.mark.parametrize("min_counts", [(1, 1), (1, 2)])
def test_reference_probabilities_sum_to_one_in_every_context(min_counts):
    reference = ReferenceKatzModel(TRAINING_TEXTS, min_counts)
    for context in [
        (None, None),
        ("la", "la"),
        ("w1", "w2"),
        ("w1", "never"),
        ("never", "w3"),
    ]:
        in_vocab_mass = sum(
            reference.probability(context, word) for word in reference.after[()]
        )
        assert in_vocab_mass + reference.unseen_words * reference.probability(
            context, "?"
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("min_counts", "shard_tokens"), [((), 10**6), ((1, 2), 1000), ((1, 1, 1), 2500)]
)
def test_saved_model_scores_match_reference(spark, tmp_path, min_counts, shard_tokens):
    path = str(tmp_path / "model")
    rows = list(enumerate(HELD_OUT_TEXTS + TRAINING_TEXTS[::10], start=1))
    KatzModel.fit(
        documents(spark, enumerate(TRAINING_TEXTS)), path, min_counts, shard_tokens
    )
    model = KatzModel(spark, path)
    assert_same_scores(
        model.score(documents(spark, rows)),
        ReferenceKatzModel(TRAINING_TEXTS, min_counts),
        rows,
    )
    for layer in model.layers:
        assert layer.lanes.max() > 1 and layer.frequent.table.counts.max() > 800


def test_singleton_trigram_keeps_discounted_probability(spark, tmp_path):
    rows = list(enumerate(["a b c", "d b e", "a b e"], start=1))
    docs_df = documents(spark, rows)
    train_filter = F.col("doc_id") < 3
    _, scored_df = KatzModel.fit_and_score(
        docs_df, train_filter, str(tmp_path / "model")
    )
    # Each of the four trigrams has a discounted count of 0.5; only the first shares its context.
    assert collect_sorted_rows(scored_df)[0][-1] == pytest.approx(
        math.log10(0.5 / 2 * 0.5**3)
    )
    assert_same_scores(scored_df, ReferenceKatzModel(["a b c", "d b e"], (1, 1)), rows)


def test_replicated_shards_score_larger_corpus(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("quotemill.llm.katz.SHARD_TOKENS", 1)
    model = KatzModel.fit(
        documents(spark, enumerate(HELD_OUT_TEXTS)), str(tmp_path / "m"), (1, 1), 700
    )
    rows = list(enumerate(TRAINING_TEXTS, start=1))
    scored_df = model.score(documents(spark, rows), waves=1)
    assert_same_scores(scored_df, ReferenceKatzModel(HELD_OUT_TEXTS, (1, 1)), rows)


def test_fits_on_subset_and_scores_all_edge_case_documents(spark, tmp_path):
    docs_df = make_edge_case_documents(spark)
    train_filter = F.col("doc_id") != 7
    _, scored_df = KatzModel.fit_and_score(
        docs_df, train_filter, str(tmp_path / "model")
    )
    train_texts = [
        text for doc_id, text in EDGE_CASE_DOCUMENTS if doc_id not in (7, None)
    ]
    assert_same_scores(
        scored_df, ReferenceKatzModel(train_texts, (1, 1)), EDGE_CASE_DOCUMENTS
    )


def test_fits_and_scores_empty_input(spark, tmp_path):
    docs_df = make_edge_case_documents(spark)
    model = KatzModel.fit(docs_df.limit(0), str(tmp_path / "model"))
    assert_same_scores(
        model.score(docs_df, waves=1),
        ReferenceKatzModel([], (1, 1)),
        EDGE_CASE_DOCUMENTS,
    )
    assert model.score(docs_df.limit(0), waves=1).isEmpty()


def test_trigram_table_is_shuffled_one_shard_at_a_time(spark, tmp_path, monkeypatch):
    shuffled_shards = []

    def gather_spy(cells_df, num_tasks):
        tables = cells_df.filter(F.col("kind") == katz.TABLE).collect()
        # A trigram table has seven columns: five base columns plus two for the context words.
        if shards := [cell.origin for cell in tables if len(unpack(cell.data)) == 7]:
            shuffled_shards.append(shards)
        return gather(cells_df, num_tasks)

    monkeypatch.setattr(katz, "gather", gather_spy)
    monkeypatch.setattr(katz, "SHARD_TOKENS", 2500)
    rows = list(enumerate(TRAINING_TEXTS + HELD_OUT_TEXTS, start=1))
    docs_df = documents(spark, rows)
    train_filter = F.col("doc_id") <= len(TRAINING_TEXTS)
    _, scored_df = KatzModel.fit_and_score(
        docs_df, train_filter, str(tmp_path / "model")
    )
    assert shuffled_shards == [[0], [1], [2]] * 2
    assert_same_scores(scored_df, ReferenceKatzModel(TRAINING_TEXTS, (1, 1)), rows)
