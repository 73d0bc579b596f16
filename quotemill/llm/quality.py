"""Document quality classifier trained with positive-unlabelled (PU) learning.

Training needs no negative examples, only trusted high-quality documents (positives) and an
unlabelled corpus. The class prior, the fraction of positives in the corpus, comes from best-bin
estimation (Garg et al., 2021). The negative risk is then the loss on the corpus minus the
prior-weighted loss on the positives. Noise can push this unbiased estimate below zero, which leads
to overfitting, so training minimises the non-negative risk of Kiryo et al. (2017).

The model is additive over language-agnostic text features, each discretised at quantile thresholds.
It is fitted on the whole corpus and a bounded sample of the trusted documents, and scores the
corpus without a shuffle.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    sizes_to_offsets,
    list_array,
    sizes_to_segment_ids,
    to_bytes_and_offsets,
    run_start_mask,
)
from quotemill.llm.cells import staged
from quotemill.llm.fitting import sample_rows, sigmoid
from quotemill.llm.frames import with_computed_columns
from quotemill.llm.totals import BitRows, StoredBitRows, exact_quantiles, read_bit_rows
from quotemill.llm.words import WHITE_SPACE, split_words

MAX_EXAMPLES = 20_000
STEP_QUANTILES = (0.02, 0.04, 0.07, 0.12, 0.25, 0.5, 0.75, 0.88, 0.93, 0.96, 0.98)
PRIOR_RIDGE = 1.0
RISK_RIDGE = 0.1
DESCENT_STEPS = 300
SLICE_BYTES = 1 << 20

# The fraction of a text's bytes in each of these classes is a feature.
PROSE_PUNCTUATION = ".,;:?'\"()-"
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "prose_marks": PROSE_PUNCTUATION,
    "symbols": "".join(
        char for char in string.punctuation if char not in PROSE_PUNCTUATION
    ),
    "line_breaks": "\n",
}
WORD_FEATURES = (
    "log_words",
    "word_bytes",
    "short",
    "repeated",
    "top_word",
    "repeated_pairs",
)
FEATURE_NAMES = (*BYTE_CLASSES, *WORD_FEATURES)


@dataclass(frozen=True)
class QualityModel:
    """Per-feature thresholds (``steps``), their weights, and the estimated class prior."""

    steps: np.ndarray
    weights: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls, docs: DataFrame, trusted_docs: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> QualityModel:
        """Fit the model on up to ``max_examples`` trusted documents and all of ``docs``.

        ``trusted_docs`` holds the ``doc_id`` of each known positive, plus its ``text`` if the
        positives are not in ``docs``. They must be representative of the corpus's high-quality
        documents, including formatting, and are sampled by a hash of the id. If either input has
        fewer than two documents, training is skipped and every score is 0.5.
        """
        source = trusted_docs if "text" in trusted_docs.columns else docs
        positive_ids = source.select("doc_id").join(
            trusted_docs.select("doc_id"), "doc_id", "left_semi"
        )
        positive_features = _sample_features(source, positive_ids, max_examples)
        shape = len(STEP_QUANTILES), len(FEATURE_NAMES)
        model = cls(np.zeros(shape), np.zeros(math.prod(shape) + 1), 0.5)
        if len(positive_features) < 2:
            return model
        with staged(_featurize(docs)) as features_df:
            if features_df.count() < 2:
                return model
            thresholds = exact_quantiles(
                features_df.select("statistics"), len(FEATURE_NAMES), STEP_QUANTILES
            )
            return replace(model, steps=thresholds)._weighed(
                positive_features, features_df
            )

    def score(self, docs: DataFrame, output: str = "quality") -> DataFrame:
        """Add an ``output`` column with a score from 0 (low quality) to 1 (high quality).

        Null or empty text is scored with all features set to 0. Identical texts get the same score.
        """

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            return [
                sigmoid(
                    (self._inputs(extract_text_features(texts)) * self.weights).sum(
                        axis=1
                    )
                )
            ]

        return with_computed_columns(
            docs, F.col("text"), f"{output} double", score_batch, SLICE_BYTES
        )

    def _weighed(
        self, positive_features: np.ndarray, features_df: DataFrame
    ) -> QualityModel:
        """Return a copy with the prior and weights fitted on positive and unlabelled features."""

        def pack_features(features: pa.Array) -> list[pa.Array]:
            return [BitRows.of(self._inputs(_to_feature_matrix(features))).to_arrow()]

        positives = self._inputs(positive_features)
        width = len(self.weights)
        fold_col = F.pmod(F.xxhash64("doc_id", "statistics"), F.lit(2)).alias("half")
        packed = with_computed_columns(
            features_df,
            F.col("statistics"),
            "bits binary",
            pack_features,
            SLICE_BYTES,
            [fold_col],
        )
        with staged(packed) as inputs:
            fold_dfs = (inputs.filter(F.col("half") == fold) for fold in (0, 1))
            unlabelled_folds = [
                read_bit_rows(fold_df.select("bits"), width) for fold_df in fold_dfs
            ]
            prior = estimate_prior(positives, unlabelled_folds)
            weights = minimise_risk(
                positives, read_bit_rows(inputs.select("bits"), width), prior
            )
        return replace(self, weights=weights, prior=prior)

    def _inputs(self, features: np.ndarray) -> np.ndarray:
        """Build the design matrix: one indicator per feature and threshold, plus an intercept.

        Indicators test ``feature < threshold`` for quantiles below the median, and
        ``feature > threshold`` otherwise.
        """
        signs = np.where(np.array(STEP_QUANTILES) < 0.5, -1, 1)[:, None]
        indicators = signs * features[:, None, :] > signs * self.steps
        return np.column_stack(
            [indicators.reshape(len(features), -1), np.ones(len(features))]
        )


def estimate_prior(
    positives: np.ndarray, unlabelled_folds: list[BitRows | StoredBitRows]
) -> float:
    """Estimate the fraction of positives in the two ``unlabelled_folds``.

    Each fold is scored by a positive-vs-unlabelled classifier fitted on the other fold. Above a
    high enough threshold all unlabelled rows are positive, so the ratio of the two tail
    probabilities is the prior. The chosen threshold minimises that ratio's upper confidence bound.
    """
    positive_folds = [BitRows.of(positives[fold::2]) for fold in (0, 1)]
    weights = [
        _fit_prior_classifier(positive_folds[1 - fold], unlabelled_folds[1 - fold])
        for fold in (0, 1)
    ]
    thresholds = np.unique(
        np.concatenate([rows.margins(w) for rows, w in zip(positive_folds, weights)])
    )
    positive_tail, unlabelled_tail = (
        sum(_tail_counts(rows, w, thresholds) for rows, w in zip(folds, weights))
        / sum(map(len, folds))
        for folds in (positive_folds, unlabelled_folds)
    )
    error_bound = sum(
        math.sqrt(math.log(4 / 0.1) / (2 * n))
        for n in (len(positives), sum(map(len, unlabelled_folds)))
    )
    best_index = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return float(
        np.clip(unlabelled_tail[best_index] / positive_tail[best_index], 0.01, 0.99)
    )


def minimise_risk(
    positives: np.ndarray, unlabelled: BitRows | StoredBitRows, prior: float
) -> np.ndarray:
    """Fit weights with Adam, minimising the non-negative risk with sigmoid loss and an L2 penalty.

    When the estimated negative-class risk is below zero, take a gradient ascent step on it instead.
    """
    weights, first_moment, second_moment = np.zeros((3, positives.shape[1]))
    best_weights = weights
    best_risk = math.inf
    ridge = RISK_RIDGE / min(len(positives), len(unlabelled))
    for step in range(1, DESCENT_STEPS + 1):
        positive_scores, (unlabelled_risk, unlabelled_grad) = sigmoid(
            positives @ weights
        ), _mean_score_and_gradient(unlabelled, weights)
        positive_risk = prior * (1 - positive_scores.mean())
        negative_risk = unlabelled_risk - prior * positive_scores.mean()
        risk = positive_risk + max(negative_risk, 0) + ridge / 2 * weights @ weights
        if risk < best_risk:
            best_weights, best_risk = weights, risk

        positive_grad = (
            -prior
            * (positive_scores * (1 - positive_scores))
            @ positives
            / len(positives)
        )
        negative_grad = unlabelled_grad + positive_grad
        grad = (
            -negative_grad
            if negative_risk < 0
            else positive_grad + negative_grad + ridge * weights
        )
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        learning_rate = (
            0.1
            * (1 - step / DESCENT_STEPS)
            * math.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        weights = weights - learning_rate * first_moment / (
            np.sqrt(second_moment) + 1e-8
        )
    return best_weights


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURE_NAMES`` order."""
    data, offsets = to_bytes_and_offsets(texts)
    sizes, n = np.diff(offsets), len(texts)
    byte_keys = np.repeat(np.arange(n) * 256, sizes) + np.frombuffer(data, np.uint8)
    byte_counts = np.bincount(byte_keys, minlength=n * 256).reshape(n, 256)
    class_counts = [
        byte_counts[:, list(chars.encode())].sum(axis=1)
        for chars in BYTE_CLASSES.values()
    ]

    words = split_words(texts, WHITE_SPACE)
    doc_indices = sizes_to_segment_ids(words.counts)
    width = len(words.vocabulary) + 1
    lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    word_keys, counts = np.unique(doc_indices * width + words.codes, return_counts=True)
    top_word_repeats = np.zeros(n, np.int64)
    np.maximum.at(top_word_repeats, word_keys // width, counts - 1)
    next_codes = np.roll(words.codes, -1)
    next_codes[sizes_to_offsets(words.counts)[1:][words.counts > 0] - 1] = width - 1
    bigram_keys = np.sort((doc_indices * width + words.codes) * width + next_codes)
    word_feature_totals = [
        np.bincount(doc_indices, lengths, n),
        np.bincount(doc_indices, (lengths > 1) & (lengths < 4), n),
        words.counts - np.bincount(word_keys // width, minlength=n),
        top_word_repeats,
        np.bincount(doc_indices, ~run_start_mask(bigram_keys), n),
    ]
    byte_fractions = np.array(class_counts) / np.maximum(sizes, 1)
    word_means = word_feature_totals / np.maximum(words.counts, 1)
    return np.vstack([byte_fractions, np.log1p(words.counts), word_means]).T


def _fit_prior_classifier(
    positives: BitRows, unlabelled: BitRows | StoredBitRows
) -> np.ndarray:
    """Fit an L2-regularised logistic regression of positive vs. unlabelled rows.

    Uses Newton's method on the loss, gradient and Hessian summed over all rows.
    """

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        sums = _log_loss(positives, 1, weights) + _log_loss(unlabelled, 0, weights)
        (loss,), grad, hessian = np.split(sums, [1, 1 + positives.width])
        return (
            loss + PRIOR_RIDGE / 2 * weights @ weights,
            grad + PRIOR_RIDGE * weights,
            hessian.reshape(positives.width, -1)
            + PRIOR_RIDGE * np.eye(positives.width),
        )

    weights = np.zeros(positives.width)
    loss, grad, hessian = objective(weights)
    for _ in range(50):
        step = np.linalg.solve(hessian, grad)
        # An improvement below the rounding error of a large sum is indistinguishable from noise.
        tolerance = max(1e-6, 1e-12 * loss)
        while (
            grad @ step >= tolerance
            and (candidate := objective(weights - step))[0] > loss
        ):
            step /= 2
        if grad @ step < tolerance:
            break
        weights, (loss, grad, hessian) = weights - step, candidate
    return weights


def _log_loss(
    rows: BitRows | StoredBitRows, target: int, weights: np.ndarray
) -> np.ndarray:
    """Concatenate the summed log loss, gradient and flattened Hessian for rows with one label."""

    def partial_sums(chunk: BitRows) -> np.ndarray:
        margins = chunk.margins(weights)
        predicted = sigmoid(margins)
        scaled = chunk.matrix() * np.sqrt(predicted * (1 - predicted))[:, None]
        loss = (np.logaddexp(0, margins) - target * margins).sum()
        return np.r_[
            loss, chunk.weighted_sum(predicted - target), (scaled.T @ scaled).ravel()
        ]

    return rows.total(partial_sums, 1 + len(weights) + len(weights) ** 2)


def _tail_counts(
    rows: BitRows | StoredBitRows, weights: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Count the rows with a margin at or above each of the sorted ``thresholds``."""

    def partial_histogram(chunk: BitRows) -> np.ndarray:
        bin_indices = np.searchsorted(thresholds, chunk.margins(weights), "right")
        return np.bincount(bin_indices, minlength=len(thresholds) + 1)

    return len(rows) - rows.total(partial_histogram, len(thresholds) + 1).cumsum()[:-1]


def _mean_score_and_gradient(
    rows: BitRows | StoredBitRows, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean score of the rows and its gradient with respect to the weights."""

    def partial_sums(chunk: BitRows) -> np.ndarray:
        scores = sigmoid(chunk.margins(weights))
        return np.append(scores.sum(), chunk.weighted_sum(scores * (1 - scores)))

    means = rows.total(partial_sums, 1 + len(weights)) / len(rows)
    return means[0], means[1:]


def _featurize(docs: DataFrame) -> DataFrame:
    def featurize_batch(texts: pa.Array) -> list[pa.Array]:
        return [
            list_array(
                extract_text_features(texts).ravel(),
                np.full(len(texts), len(FEATURE_NAMES)),
            )
        ]

    feature_schema = "statistics array<double>"
    return with_computed_columns(
        docs, F.col("text"), feature_schema, featurize_batch, SLICE_BYTES, ["doc_id"]
    )


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(features).to_numpy().reshape(-1, len(FEATURE_NAMES))


def _sample_features(docs: DataFrame, ids: DataFrame, max_rows: int) -> np.ndarray:
    ids = F.broadcast(sample_rows(ids, max_rows).toDF("chosen"))
    sampled_docs = docs.select("doc_id", "text").join(
        ids, F.expr("doc_id <=> chosen"), "left_semi"
    )
    return _to_feature_matrix(
        sample_rows(_featurize(sampled_docs), max_rows).toArrow()["statistics"]
    )
