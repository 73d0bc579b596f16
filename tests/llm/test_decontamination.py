from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.arrays import concat_ranges
from quotemill.llm.decontamination import drop_contaminated, find_contamination
from quotemill.llm.fm_index import FMIndex, WaveletTree, build_suffix_array
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    make_edge_case_documents,
    generate_text,
    records,
    preserves_input_columns,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import collect_sorted_rows, table

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
sequences = st.lists(st.integers(1, 4), max_size=150).map(lambda symbols: [*symbols, 0])


def benchmark(spark, items):
    return table(spark, "item_id long, text string", items)


def find_overlaps_brute_force(
    text: str | None, items: list[tuple], window: int
) -> tuple:
    """Compute the expected overlap by checking every benchmark n-gram at every word position."""
    words, matched_positions, matched_ids = (
        tokenize_words(text, WORD_PATTERN),
        set(),
        set(),
    )
    for item_id, item in (
        (item_id, tokenize_words(item, WORD_PATTERN)) for item_id, item in items
    ):
        size = min(window, len(item))
        ngrams = {
            tuple(item[i : i + size]) for i in range(len(item) - size + 1) if size
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions |= set(range(start, start + size))
                matched_ids.add("" if item_id is None else str(item_id))
    num_spans = sum(pos - 1 not in matched_positions for pos in matched_positions)
    is_contaminated = bool(matched_positions) and 20 * len(matched_positions) >= len(
        words
    )
    return (
        len(words),
        len(matched_positions),
        is_contaminated,
        tuple(sorted(matched_ids)),
        num_spans,
    )


def summarize_overlaps(df) -> Counter:
    overlaps = ((row["doc_id"], *row["overlap"].values()) for row in records(df))
    return Counter(
        (*fields, tuple(item_ids), len(spans)) for *fields, item_ids, spans in overlaps
    )


@settings(database=None, deadline=None)
@given(sequences)
def test_suffix_array_and_wavelet_tree_match_brute_force(symbols):
    values = np.array(symbols)
    positions = np.arange(len(symbols))
    assert build_suffix_array(values).tolist() == sorted(
        positions, key=lambda start: symbols[start:]
    )
    expected_ranks = [symbols[:pos].count(symbol) for pos, symbol in enumerate(symbols)]
    assert np.array_equal(
        WaveletTree(values).access(positions), [symbols, expected_ranks]
    )
    assert WaveletTree(values).rank(values, positions).tolist() == expected_ranks


@settings(database=None, deadline=None)
@given(
    sequences, st.lists(st.integers(1, 4), min_size=1, max_size=4), st.integers(1, 40)
)
def test_search_and_locate_find_every_occurrence(symbols, phrase, sample_interval):
    index = FMIndex(np.array(symbols), sample_interval)
    query = np.array([symbol if symbol in symbols else -1 for symbol in phrase])
    matches = index.locate(
        concat_ranges(*index.search(query, np.array([0]), np.array([len(phrase)])))
    )
    assert sorted(matches) == [
        n for n in range(len(symbols)) if symbols[n:][: len(phrase)] == phrase
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 100}])
def test_matches_brute_force_regardless_of_shard_and_block_size(spark, sizes):
    items = [(n, generate_text(n, 2 + n % 7, vocabulary=9)) for n in range(12)] + [
        (3, "W1, w1... w2 w5")
    ]
    docs = [(n, generate_text(100 + n, n, vocabulary=12)) for n in range(90)]
    result_df = find_contamination(
        documents(spark, docs), benchmark(spark, items), window=4, **sizes
    )
    assert summarize_overlaps(result_df) == Counter(
        (n, *find_overlaps_brute_force(text, items, 4)) for n, text in docs
    )


def test_drops_documents_at_five_percent_overlap_and_optionally_strips_smaller_overlaps(
    spark,
):
    passage = " ".join(f"é{n}" for n in range(13))
    benchmark_df = benchmark(spark, [(1, f"before {passage} after")])
    docs = [
        (n, f"ü {passage.replace(' ', ', ')}; " + "x " * (n - 14)) for n in (260, 261)
    ]
    docs += [(1, passage[:-4]), (2, "é12"), (3, passage.upper()), (4, None)]
    expected = sorted(docs)[:4] + docs[1:2]
    assert (
        collect_sorted_rows(drop_contaminated(documents(spark, docs, 1), benchmark_df))
        == expected
    )
    stripped_df = drop_contaminated(documents(spark, docs), benchmark_df, cut_rest=True)
    assert collect_sorted_rows(stripped_df) == [
        *expected[:4],
        (261, "ü ; " + "x " * 247),
    ]


def test_handles_edge_case_documents(spark):
    items = [
        (None, "very same"),
        (1, None),
        (2, "?!"),
        (10, LONG_TEXT[-90:]),
        *[(9, "ROW")] * 2,
    ]
    docs_df = make_edge_case_documents(spark)
    benchmark_df = with_conflicting_columns(benchmark(spark, items))
    expected = Counter(
        (doc_id, *find_overlaps_brute_force(text, items, 13))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert summarize_overlaps(find_contamination(docs_df, benchmark_df)) == expected
    assert preserves_input_columns(drop_contaminated(docs_df, benchmark_df), docs_df)
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(
        EDGE_CASE_DOCUMENTS
    )
    assert find_contamination(docs_df.limit(0), benchmark_df).isEmpty()
