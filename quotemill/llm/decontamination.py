"""Detect and remove benchmark contamination in a training corpus, using an FM-index per shard.

Each task splits its documents into shards and builds a word-level index for each. Backward search
finds all benchmark n-grams in the index, their occurrences are located, and overlapping matches
are merged into spans. Words are compared exactly, not by hash, and the corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    sizes_to_offsets,
    list_array,
    sizes_to_segment_ids,
    concat_ranges,
    struct_array,
)
from quotemill.llm.fm_index import FMIndex
from quotemill.llm.frames import (
    with_computed_columns,
    broadcast,
    unused_column_name,
    text_or_empty,
)
from quotemill.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, split_words
from quotemill.session import materialize

NGRAM_WORDS = 13
CONTAMINATION_THRESHOLD_DENOMINATOR = 20
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 8 << 20

SPANS_SCHEMA = (
    "array<struct<first_word: long, end_word: long, first_byte: long, end_byte: long>>"
)


class BenchmarkNgrams(NamedTuple):
    """A block of benchmark items, with each n-gram's item index, word offset and length."""

    item_ids: pa.Array
    words: TokenizedTexts
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_WORDS,
    threshold_denominator: int = CONTAMINATION_THRESHOLD_DENOMINATOR,
    output: str = "overlap",
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the struct column ``output``: ``n_words, n_hit, contaminated, item_ids, spans``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. An n-gram is ``window`` consecutive words of an item,
    or the whole item if it is shorter. ``n_hit`` counts the words covered by any n-gram match, and
    a document is contaminated if at least ``1 / threshold_denominator`` of its words are covered.
    ``item_ids`` holds the distinct ids of the matched items as sorted strings, with null ids mapped
    to "". ``spans`` holds the runs of matched words as half-open word and UTF-8 byte ranges.

    Null and empty texts have no words: such items match nothing, and such documents are clean.
    If the benchmark is empty, all documents are clean. Duplicate rows get the same result. The
    benchmark is broadcast in blocks of about ``block_bytes``; each additional block costs one more
    pass over the corpus.
    """
    temp_col = unused_column_name(docs_df, f"new_{output}")
    schema = f"struct<n_words: long, item_ids: array<string>, spans: {SPANS_SCHEMA}>"

    def search_block(df: DataFrame, items: pa.Table, output_col: str) -> DataFrame:
        ngrams_bc = broadcast(df.sparkSession, _build_ngrams(items, window))
        return with_computed_columns(
            df,
            F.col("text"),
            f"{output_col} {schema}",
            lambda texts: [_search_shard(texts, ngrams_bc.value)],
            shard_bytes,
        )

    blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    matches = F.col(output)
    new_matches = F.col(temp_col)
    result_df = search_block(docs_df, next(blocks), output)
    for items in blocks:
        merged = matches.withField(
            "item_ids", F.concat(matches.item_ids, new_matches.item_ids)
        ).withField("spans", _merge_spans(F.concat(matches.spans, new_matches.spans)))
        result_df = (
            search_block(materialize(result_df), items, temp_col)
            .withColumn(output, merged)
            .drop(temp_col)
        )

    n_hit = F.aggregate(
        matches.spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    summary = F.struct(
        matches.n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        ((n_hit > 0) & (threshold_denominator * n_hit >= matches.n_words)).alias(
            "contaminated"
        ),
        F.sort_array(F.array_distinct(matches.item_ids)).alias("item_ids"),
        matches.spans.alias("spans"),
    )
    return result_df.withColumn(output, summary)


def drop_contaminated(
    docs_df: DataFrame, benchmark: DataFrame, cut_rest: bool = False
) -> DataFrame:
    """Drop contaminated documents; with ``cut_rest``, also remove matched spans from the rest."""
    overlap_col = unused_column_name(docs_df, "overlap")
    clean_df = find_contamination(docs_df, benchmark, output=overlap_col).filter(
        ~F.col(overlap_col).contaminated
    )
    if cut_rest:
        clean_df = clean_df.withColumn(
            "text", remove_spans(F.col("text"), F.col(overlap_col).spans)
        )
    return clean_df.drop(overlap_col)


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``text`` and concatenate the remainder. Nulls are preserved."""
    starts = F.concat(F.array(F.lit(0)), spans.end_byte)
    ends = F.concat(spans.first_byte, F.array(F.octet_length(text)))
    segments = F.zip_with(
        starts,
        ends,
        lambda a, b: F.substring(text.cast("binary"), a + 1, b - a).cast("string"),
    )
    return F.when(text.isNotNull(), F.array_join(segments, ""))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items_df = benchmark.select(item_id.alias("item_id"), text_or_empty().alias("text"))
    total_bytes = (
        items_df.agg(F.sum(F.octet_length(F.concat("item_id", "text")))).first()[0] or 0
    )
    n_blocks = max(1, math.ceil(total_bytes / block_bytes))
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return (
        items_df.filter(block_id == i).distinct().toArrow() for i in range(n_blocks)
    )


def _build_ngrams(items: pa.Table, window: int) -> BenchmarkNgrams:
    words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
    lengths = np.minimum(words.counts, window)
    ngram_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    starts = concat_ranges(sizes_to_offsets(words.counts)[:-1], ngram_counts)
    item_indices = sizes_to_segment_ids(ngram_counts)
    return BenchmarkNgrams(
        items["item_id"].combine_chunks(),
        words,
        item_indices,
        starts,
        lengths[item_indices],
    )


def _search_shard(texts: pa.Array, ngrams: BenchmarkNgrams) -> pa.StructArray:
    words = split_words(texts, NOT_ALPHANUMERIC)
    n_docs = len(texts)
    # End each document with a unique sentinel so matches cannot cross document boundaries.
    sentinels = np.arange(n_docs, dtype=np.int32)[::-1]
    symbols = np.insert(words.codes + n_docs, np.cumsum(words.counts), sentinels)
    doc_bounds = sizes_to_offsets(words.counts + 1)
    index = FMIndex(symbols)

    codes = pc.index_in(ngrams.words.vocabulary, words.vocabulary)
    query_symbols = pc.add(codes, n_docs).fill_null(-1).to_numpy()[ngrams.words.codes]
    first_rows, counts = index.search(query_symbols, ngrams.starts, ngrams.lengths)

    # Deduplicate n-grams so each pattern is located only once, even if many items share it.
    matched = np.flatnonzero(counts)
    dedup_keys = ngrams.lengths[matched] * len(symbols) + first_rows[matched]
    _, first_seen, pattern_ids = np.unique(
        dedup_keys, return_index=True, return_inverse=True
    )
    patterns = matched[first_seen]
    positions = index.locate(concat_ranges(first_rows[patterns], counts[patterns]))
    match_patterns = sizes_to_segment_ids(counts[patterns])
    stops = positions + ngrams.lengths[patterns][match_patterns]

    match_docs = np.searchsorted(doc_bounds, positions, "right") - 1
    docs, items = _join_pairs(
        (match_docs, match_patterns), (pattern_ids, ngrams.items[matched])
    )
    return struct_array(
        n_words=words.counts,
        item_ids=list_array(
            ngrams.item_ids.take(items), np.bincount(docs, minlength=n_docs)
        ),
        spans=_build_spans(words, doc_bounds, positions, stops),
    )


def _build_spans(
    words: TokenizedTexts, doc_bounds: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent matches into spans for each document."""
    starts, stops = np.sort(starts), np.sort(stops)
    gaps = np.flatnonzero(starts[1:] > stops[:-1])
    starts = np.append(starts[:1], starts[gaps + 1])
    stops = np.append(stops[gaps], stops[-1:])
    docs = np.searchsorted(doc_bounds, starts, "right") - 1
    first, last = starts - docs, stops - docs - 1
    last_word_bytes = pc.binary_length(
        words.vocabulary.take(words.codes[last])
    ).to_numpy()
    spans = struct_array(
        first_word=starts - doc_bounds[docs],
        end_word=stops - doc_bounds[docs],
        first_byte=words.starts[first],
        end_byte=words.starts[last] + last_word_bytes,
    )
    return list_array(spans, np.bincount(docs, minlength=len(words.counts)))


def _join_pairs(left: tuple, right: tuple) -> np.ndarray:
    """Join ``(a, b)`` pairs to ``(b, c)`` pairs on ``b`` and return sorted, distinct ``(a, c)``."""
    (left_values, left_keys), (right_keys, right_values) = (
        np.unique(side, axis=1) for side in (left, right)
    )
    starts = np.searchsorted(right_keys, left_keys)
    counts = np.searchsorted(right_keys, left_keys, "right") - starts
    return np.unique(
        [np.repeat(left_values, counts), right_values[concat_ranges(starts, counts)]],
        axis=1,
    )


def _merge_spans(spans: Column) -> Column:
    def merge_or_append(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField(
            "end_word", F.greatest(last.end_word, span.end_word)
        ).withField("end_byte", F.greatest(last.end_byte, span.end_byte))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        appended = F.array_append(acc, span)
        return F.when(span.first_word <= last.end_word, merged).otherwise(appended)

    return F.aggregate(
        F.sort_array(spans), F.array().cast(SPANS_SCHEMA), merge_or_append
    )
