"""Select the words and stems that discriminate toxic examples from clean ones.

A term can be discriminative by its presence (e.g. a slur) or by its density (e.g. an ordinary word
used as an insult). Both are scored with a G-test. Rare kinds of abuse, such as abuse in a
low-resource language, are diluted in the full set of toxic examples, so examples containing a
selected term are removed and the test is repeated on the remainder (sequential covering).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import sizes_to_offsets, sizes_to_segment_ids
from quotemill.llm.block_max import SparseRows
from quotemill.llm.frames import Batches, with_computed_columns, split_batches
from quotemill.llm.words import NOT_ALPHANUMERIC, split_words
from quotemill.session import materialize, materialize_as_parquet

STEM_BYTES = (4, 6)
# Critical value of the G statistic at p = 0.0001.
G_TEST_THRESHOLD = 15.1
MIN_LIFT = 4
# A term is dense in a text if it occurs more than once, and at least once per this many words.
DENSITY_THRESHOLD_DENOMINATOR = 200
COVERING_ROUNDS = 3
# Later rounds have few examples, and two of them often share a rare word by chance.
MIN_SUPPORT = 3
# Fraction of toxic examples that may remain uncovered by any term and are assumed mislabelled.
LABEL_NOISE = 0.05


def select_discriminative_terms(examples: DataFrame, max_terms: int) -> pa.Array:
    """Select up to ``max_terms`` terms significantly overrepresented in ``text`` with ``label`` 1.

    If there are too few examples to reach significance, fall back to the highest-scoring terms.
    """
    toxic, clean = (
        examples.filter(F.col("label") == label).select("text") for label in (1, 0)
    )
    clean_freqs = materialize_as_parquet(
        _compute_document_frequencies(clean, "clean"), "clean-terms"
    )
    n_clean = clean.count()
    terms = pa.array([], pa.binary())
    noise_floor = LABEL_NOISE * toxic.count()
    for _ in range(COVERING_ROUNDS):
        toxic = materialize(_drop_texts_with_terms(toxic, terms))
        if (n_toxic := toxic.count()) <= noise_floor:
            break
        candidates = (
            _find_overrepresented_terms(toxic, n_toxic, clean_freqs, n_clean)
            .limit(max_terms - len(terms))
            .toArrow()
        )
        g_scores = candidates["g"].to_numpy()
        if len(terms):
            is_selected = (g_scores >= G_TEST_THRESHOLD) & (
                candidates["toxic"].to_numpy() >= MIN_SUPPORT
            )
        else:
            is_selected = g_scores >= min(G_TEST_THRESHOLD, g_scores.max(initial=0) / 2)
        if not is_selected.any():
            break
        terms = pa.concat_arrays(
            [terms, candidates["term"].filter(is_selected).unique().cast(pa.binary())]
        )
    return terms


def count_terms(texts: pa.Array, terms: pa.Array) -> SparseRows:
    """Build a sparse document-term count matrix.

    An extra last column holds the number of words that match no term, plus one.
    """
    words = split_words(texts, NOT_ALPHANUMERIC)
    width = len(terms) + 1
    doc_indices = sizes_to_segment_ids(words.counts)
    is_unmatched = np.ones(len(words.codes), bool)
    doc_term_keys = [np.arange(len(texts)) * width + len(terms)]
    for word_forms in _iter_words_and_stems(words.vocabulary):
        term_ids = pc.index_in(word_forms, terms).fill_null(-1).to_numpy()[words.codes]
        matches = np.flatnonzero(term_ids >= 0)
        doc_term_keys.append(doc_indices[matches] * width + term_ids[matches])
        is_unmatched[matches] = False
    doc_term_keys, counts = np.unique(np.concatenate(doc_term_keys), return_counts=True)
    offsets = sizes_to_offsets(np.bincount(doc_term_keys // width))
    counts[offsets[1:] - 1] += words.counts - np.bincount(
        doc_indices[~is_unmatched], minlength=len(texts)
    )
    return SparseRows(doc_term_keys % width, counts, offsets)


def _iter_words_and_stems(vocabulary: pa.Array) -> Iterator[pa.Array]:
    """Yield the full words, then their stems of each length, suffixed with ``*``."""
    yield vocabulary
    for size in STEM_BYTES:
        stems = pc.binary_join_element_wise(
            pc.binary_slice(vocabulary, 0, size), b"*", b""
        )
        yield pc.if_else(
            pc.greater_equal(pc.binary_length(vocabulary), size), stems, None
        )


def _drop_texts_with_terms(texts: DataFrame, terms: pa.Array) -> DataFrame:
    """Filter out texts that contain any of the terms."""

    def has_no_terms(batch: pa.Array) -> list[np.ndarray]:
        return [np.diff(count_terms(batch, terms).bounds) == 1]

    return (
        with_computed_columns(texts, F.col("text"), "lacks boolean", has_no_terms)
        .filter("lacks")
        .drop("lacks")
    )


def _compute_document_frequencies(texts: DataFrame, output_col: str) -> DataFrame:
    """Count the texts containing each ``term``; ``dense`` rows count those where it is dense."""

    def count_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            words = split_words(batch["text"], NOT_ALPHANUMERIC)
            doc_indices = sizes_to_segment_ids(words.counts)
            for word_forms in _iter_words_and_stems(words.vocabulary):
                word_forms = word_forms.dictionary_encode("encode")
                codes = word_forms.indices.to_numpy().astype(np.int64)[words.codes]
                term_doc_keys, term_freqs = np.unique(
                    codes * len(batch) + doc_indices, return_counts=True
                )
                term_ids, term_doc_indices = np.divmod(term_doc_keys, len(batch))
                is_dense = (term_freqs > 1) & (
                    term_freqs * DENSITY_THRESHOLD_DENOMINATOR
                    >= words.counts[term_doc_indices]
                )
                for dense, ids in ((False, term_ids), (True, term_ids[is_dense])):
                    ids, doc_freqs = np.unique(ids, return_counts=True)
                    columns = [
                        word_forms.dictionary.take(ids),
                        np.full(len(doc_freqs), dense),
                        doc_freqs,
                    ]
                    yield pa.record_batch(columns, ["term", "dense", "n"]).drop_null()

    counts = texts.mapInArrow(count_partition, "term binary, dense boolean, n long")
    return counts.groupBy("term", "dense").agg(F.sum("n").alias(output_col))


def _find_overrepresented_terms(
    toxic_texts: DataFrame, n_toxic: int, clean_freqs: DataFrame, n_clean: int
) -> DataFrame:
    """Return terms overrepresented in toxic texts, with document frequency, by descending ``g``."""
    counts = (
        _compute_document_frequencies(toxic_texts, "toxic")
        .join(clean_freqs, ["term", "dense"], "left")
        .fillna(0)
    )
    toxic = F.col("toxic")
    clean = F.col("clean")
    n = F.lit(n_toxic + n_clean)
    observed = [toxic, clean, n_toxic - toxic, n_clean - clean, n]
    marginals = [toxic + clean, n - toxic - clean, F.lit(n_toxic), F.lit(n_clean)]
    observed_xlogx, marginal_xlogx = (
        sum(count * F.log(F.greatest(count, F.lit(1))) for count in count_columns)
        for count_columns in (observed, marginals)
    )
    return (
        counts.filter(toxic * n_clean >= MIN_LIFT * clean * n_toxic)
        .select(
            "term",
            "toxic",
            F.round(2 * (observed_xlogx - marginal_xlogx), 6).alias("g"),
        )
        .orderBy(F.desc("g"), "term", "toxic")
    )
