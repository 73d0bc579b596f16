"""Toxicity scoring by k-nearest neighbours, with the nearest labelled examples as evidence.

Toxicity depends on a few words, which the rest of a text would outweigh in cosine similarity. The
vocabulary is therefore selected first: words and stems that are significantly more frequent in
toxic examples, plus one out-of-vocabulary term. Texts are encoded as TF-IDF vectors over that
vocabulary. A block-max inverted index finds each text's nearest examples by exact cosine
similarity, and their votes are weighted by inverse distance. Platt scaling, fitted on the examples'
leave-one-out votes, converts votes to probabilities.

The examples are a bounded sample, so their index is broadcast and the corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quotemill.llm.arrays import list_array, sizes_to_segment_ids, struct_array
from quotemill.llm.block_max import BlockMaxIndex, SparseRows
from quotemill.llm.dart_minhash import signatures, weighted_shingles
from quotemill.llm.fitting import sample_labelled_docs, fit_logistic_regression, sigmoid
from quotemill.llm.frames import with_computed_columns, broadcast, unused_column_name
from quotemill.llm.terms import select_discriminative_terms, count_terms
from quotemill.session import materialize

MAX_EXAMPLES = 50_000
MAX_TERMS = 10_000
NUM_NEIGHBOURS = 9
TOXICITY_THRESHOLD = 0.3

DEDUP_SIGNATURE_SIZE = 8
MIN_DISTANCE = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A k-nearest-neighbours classifier over labelled examples indexed by their TF-IDF vectors."""

    terms: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: pa.Array
    labels: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = -np.inf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_terms: int = MAX_TERMS,
        num_neighbours: int = NUM_NEIGHBOURS,
    ) -> ToxicityModel:
        """Fit on up to ``max_examples`` documents with a ``label``; see ``sample_labelled_docs``.

        Near-duplicates with the same label are deduplicated so that they vote only once.
        If there are no toxic examples, every text scores 0.
        """
        examples = _deduplicate_examples(
            materialize(sample_labelled_docs(docs, labels, max_examples))
        )
        terms = select_discriminative_terms(examples, max_terms)

        def compute_term_counts(texts: pa.Array) -> list[pa.Array]:
            batch_counts = count_terms(texts, terms)
            return [
                list_array(values, np.diff(batch_counts.bounds))
                for values in batch_counts[:2]
            ]

        schema = "terms array<long>, counts array<long>"
        passthrough_cols = ["doc_id", "label"]
        counts_df = with_computed_columns(
            examples,
            F.col("text"),
            schema,
            compute_term_counts,
            carried=passthrough_cols,
        )
        columns = counts_df.toArrow().sort_by("doc_id").columns
        doc_ids, doc_labels, term_ids, term_freqs = (
            column.combine_chunks() for column in columns
        )
        counts = SparseRows(
            *map(np.asarray, (term_ids.values, term_freqs.values, term_ids.offsets))
        )
        doc_freqs = np.bincount(counts.terms, minlength=len(terms) + 1)
        idf = 1 + np.log((1 + len(doc_ids)) / (1 + doc_freqs))
        vectors = to_normalised_tfidf(counts, idf)
        model = cls(
            terms,
            idf,
            BlockMaxIndex(vectors, len(idf)),
            doc_ids,
            doc_labels.to_numpy(),
            num_neighbours,
        )
        return model._calibrated(vectors) if model.labels.any() else model

    def score(self, docs: DataFrame, output: str = "toxicity") -> DataFrame:
        """Add the struct column ``output`` with a ``score`` from 0 to 1 and its ``evidence``.

        ``evidence`` lists the nearest examples, closest first, as ``doc_id, label, similarity``.
        Null and empty texts score like any text with no discriminative terms. Identical texts get
        identical scores.
        """
        id_type = from_arrow_type(self.example_ids.type).simpleString()
        evidence_type = (
            f"array<struct<doc_id: {id_type}, label: int, similarity: double>>"
        )
        schema = f"{output} struct<score: double, evidence: {evidence_type}>"
        model_bc = broadcast(docs.sparkSession, self)
        return with_computed_columns(
            docs, F.col("text"), schema, lambda texts: [model_bc.value._judge(texts)]
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all input columns."""
        temp_col = unused_column_name(docs, "toxicity")
        return (
            self.score(docs, temp_col)
            .where(F.col(temp_col).score < threshold)
            .drop(temp_col)
        )

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        vectors = to_normalised_tfidf(count_terms(texts, self.terms), self.idf)
        indices, similarities = zip(*self._nearest(vectors, self.neighbours))
        votes = np.array(list(map(self._vote, indices, similarities)))
        flat_indices = np.concatenate(indices)
        evidence = struct_array(
            doc_id=self.example_ids.take(flat_indices),
            label=self.labels[flat_indices],
            similarity=np.concatenate(similarities),
        )
        score = sigmoid(self.slope * votes + self.intercept)
        return struct_array(
            score=score, evidence=list_array(evidence, list(map(len, indices)))
        )

    def _nearest(self, vectors: SparseRows, k: int) -> Iterator[tuple[np.ndarray, ...]]:
        cache = {}
        for terms, weights in map(vectors.row, range(len(vectors.bounds) - 1)):
            cache_key = terms.tobytes() + weights.tobytes()
            if cache_key not in cache:
                cache[cache_key] = self.index.nearest(terms, weights, k)
            yield cache[cache_key]

    def _vote(self, indices: np.ndarray, similarities: np.ndarray) -> float:
        weights = 1 / np.maximum(1 - similarities, MIN_DISTANCE)
        return weights @ self.labels[indices] / weights.sum() if len(indices) else 0.0

    def _calibrated(self, vectors: SparseRows) -> ToxicityModel:
        votes = np.ones((len(self.labels), 2))
        for i, (indices, similarities) in enumerate(
            self._nearest(vectors, self.neighbours + 1)
        ):
            others = np.flatnonzero(indices != i)[: self.neighbours]
            votes[i, 0] = self._vote(indices[others], similarities[others])
        num_clean, num_toxic = np.bincount(self.labels)
        targets = np.where(
            self.labels, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2)
        )
        slope, intercept = fit_logistic_regression(votes, targets, ridge=1e-3)
        return replace(self, slope=slope, intercept=intercept)


def to_normalised_tfidf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Convert term counts to L2-normalised TF-IDF vectors with sublinear TF, ``1 + ln(count)``."""
    weights = (1 + np.log(counts.weights)) * idf[counts.terms]
    row_ids = sizes_to_segment_ids(np.diff(counts.bounds))
    return counts._replace(
        weights=weights / np.sqrt(np.bincount(row_ids, weights**2))[row_ids]
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    def compute_signatures(texts: pa.Array) -> list[pa.Array]:
        minhashes = signatures(weighted_shingles(texts), DEDUP_SIGNATURE_SIZE).view(
            np.int64
        )
        return [
            list_array(minhashes.ravel(), np.full(len(texts), DEDUP_SIGNATURE_SIZE))
        ]

    passthrough_cols = ["doc_id", "label"]
    signatures_df = with_computed_columns(
        examples,
        F.col("text"),
        "darts array<long>",
        compute_signatures,
        carried=passthrough_cols,
    )
    hashes_df = signatures_df.select(
        *passthrough_cols, F.explode("darts").alias("dart")
    )
    row_number = F.row_number().over(
        Window.partitionBy("label", "dart").orderBy("doc_id")
    )
    new_hash_counts = (
        hashes_df.withColumn("place", row_number)
        .where("place = 1")
        .groupBy("doc_id")
        .count()
    )
    retained_ids = materialize(
        new_hash_counts.where(F.col("count") > DEDUP_SIGNATURE_SIZE / 2).select(
            "doc_id"
        )
    )
    return examples.join(F.broadcast(retained_ids), "doc_id", "left_semi")
