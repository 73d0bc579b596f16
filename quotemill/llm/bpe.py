"""Byte-level BPE encoding and decoding using DuckDB queries within each partition.

Each task splits its texts into words and passes the distinct words to DuckDB, one row per token
position. A recursive query joins those rows to the merge table and merges each word's leftmost
lowest-rank pair until no mergeable pairs remain. Decoding is an ordered aggregation of the token
bytes. Token ids match the ``tiktoken`` library, and no shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    iter_balanced_slices,
    list_array,
    sizes_to_segment_ids,
    concat_ranges,
    to_bytes_and_offsets,
    stable_argsort,
)
from quotemill.llm.frames import (
    Batches,
    split_batches,
    broadcast,
    map_partitions_with_columns,
)

RANK_FILE = "byte_bpe_50k.tiktoken"
# The pre-tokenization pattern used with the rank files.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Possible first bytes of a UTF-8 encoded whitespace character.
WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"

SHARED_BYTES = 32 << 20
SLICE_BYTES = 1 << 20
ROWS_PER_QUERY = 1 << 18
MAX_SQL_WORD_BYTES = 256

MERGE_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, following, done) AS (
    SELECT word, start, start + 1, token, following, false FROM positions
    UNION ALL (
        WITH best AS (
            -- Rank and both positions of a pair in one number: the least is the leftmost best.
            SELECT word, min(merged::BIGINT << 40 | (start::BIGINT << 20) | stop) AS pair
            FROM tokens JOIN merges USING (token, following)
            GROUP BY word
        ), chosen AS (
            SELECT word, (pair >> 40)::INT AS merged,
                   (pair >> 20 & 1048575)::INT AS left_start, (pair & 1048575)::INT AS right_start
            FROM best
        )
        -- The pair's right token grows over the left one, and the token before them is told.
        SELECT word, if(start = right_start, left_start, start), stop,
               if(start = right_start, merged, token),
               if(stop = left_start, merged, following), merged IS NULL
        FROM tokens LEFT JOIN chosen USING (word)
        WHERE NOT done AND start IS DISTINCT FROM left_start
    )
)
SELECT word, token FROM tokens WHERE done ORDER BY start
"""

DECODE_SQL = """
SELECT text, list(bytes ORDER BY place) AS pieces
FROM ids LEFT JOIN vocabulary USING (token)
GROUP BY text
"""


class Tokenizer:
    """BPE tokenizer whose token ids are merge ranks. The full vocabulary is broadcast."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary must have a token for each of the 256 bytes"
            )
        self.ranks = ranks

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Load a ``.tiktoken`` rank file, defaulting to ``RANK_FILE`` in ``$TOKENIZER_DIR``."""
        rank_file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
        lines = map(bytes.split, rank_file.read_bytes().strip().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add a ``token_ids`` column, which is empty for null or empty text.

        There are no special tokens. Invalid UTF-8 is encoded as the replacement character.
        """

        def encode_batches(codec: _Codec, batches: Batches) -> Iterator[tuple]:
            return ((batch, [ids]) for batch, ids in codec.encode(batches))

        return self._run(
            docs, F.make_valid_utf8("text"), "token_ids array<int>", encode_batches
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Add ``decoded`` bytes from ``token_ids``: empty if null, null if any id is unknown."""

        def decode_batches(codec: _Codec, batches: Batches) -> Iterator[tuple]:
            for batch in split_batches(batches, ROWS_PER_QUERY):
                yield batch, [codec.decode(batch.column(0))]

        return self._run(
            df, F.col("token_ids").cast("array<int>"), "decoded binary", decode_batches
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Run ``decode(encode(docs))`` in one pass and add ``packed_ids`` (little-endian uint32)."""

        def round_trip_batches(codec: _Codec, batches: Batches) -> Iterator[tuple]:
            for batch, ids in codec.encode(batches):
                flat_ids = ids.values.to_numpy().astype("<u4")
                packed = binary_array(
                    flat_ids, 4 * ids.offsets.to_numpy().astype(np.int64)
                )
                yield batch, [ids, codec.decode(ids), packed]

        added_schema = "token_ids array<int>, decoded binary, packed_ids binary"
        return self._run(
            docs, F.make_valid_utf8("text"), added_schema, round_trip_batches
        )

    def merge_table(self) -> pa.Table:
        """Return every ``token, following`` pair whose bytes concatenate to a token, ``merged``."""
        candidates = (
            (self.ranks.get(token[:split]), self.ranks.get(token[split:]), rank)
            for token, rank in self.ranks.items()
            for split in range(1, len(token))
        )
        rows = np.array(
            [row for row in candidates if None not in row], np.int32
        ).reshape(-1, 3)
        return pa.table(list(rows.T), ["token", "following", "merged"])

    def _run(
        self, df: DataFrame, input_col: Column, added_schema: str, func: Callable
    ) -> DataFrame:
        ids = pa.array(self.ranks.values(), pa.int32())
        vocabulary = pa.table({"token": ids, "bytes": list(self.ranks)})
        broadcast_tables = broadcast(df.sparkSession, (vocabulary, self.merge_table()))

        def process_partition(
            batches: Batches,
        ) -> Iterator[tuple[pa.RecordBatch, Sequence]]:
            with duckdb.connect(
                config={"threads": 1, "temp_directory": ""}
            ) as connection:
                yield from func(_Codec(connection, *broadcast_tables.value), batches)

        return map_partitions_with_columns(
            df, input_col, added_schema, process_partition
        )


class _Codec:
    """Per-task codec backed by an in-memory DuckDB holding the vocabulary and merge table."""

    def __init__(
        self,
        connection: duckdb.DuckDBPyConnection,
        vocabulary: pa.Table,
        merges: pa.Table,
    ) -> None:
        self.connection = connection
        self.ids = vocabulary["token"].combine_chunks()
        self.bytes = vocabulary["bytes"].combine_chunks()
        self.byte_ids = self._lookup(
            pa.array(bytes([byte]) for byte in range(256))
        ).to_numpy()
        connection.from_arrow(vocabulary).create("vocabulary")
        connection.from_arrow(merges).create("merges")
        # DuckDB cannot estimate recursive CTE cardinality, so keep each build side on the right.
        connection.execute(
            "SET disabled_optimizers = 'join_order,build_side_probe_side'"
        )

    def encode(self, batches: Batches) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        """Yield batch slices with their token ids, deduplicating words per ``SHARED_BYTES``."""
        for chunk in split_batches(batches, SHARED_BYTES):
            slices = list(split_batches([chunk], SLICE_BYTES))
            segments, counts = zip(
                *(_split_at_spaces(batch.column(0)) for batch in slices)
            )
            segments = pa.concat_arrays(segments).dictionary_encode()
            words, word_counts = _words(segments.dictionary)
            segment_tokens = _concat_lists(
                self._merge(words.dictionary), words.indices, word_counts
            )
            offsets = sizes_to_offsets([batch_counts.sum() for batch_counts in counts])
            for batch, batch_counts, start, end in zip(
                slices, counts, offsets, offsets[1:]
            ):
                yield batch, _concat_lists(
                    segment_tokens, segments.indices[start:end], batch_counts
                )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        counts = ids.value_lengths().fill_null(0).to_numpy()
        text_ids, positions = (
            array.astype(np.int32)
            for array in (sizes_to_segment_ids(counts), concat_ranges(0, counts))
        )
        result = self._query(
            DECODE_SQL, "ids", text=text_ids, place=positions, token=ids.flatten()
        )
        token_bytes = result.sort_by("text")["pieces"].combine_chunks().flatten()
        data, offsets = to_bytes_and_offsets(token_bytes)
        has_unknown = (
            np.bincount(text_ids[np.asarray(token_bytes.is_null())], minlength=len(ids))
            > 0
        )
        return pc.if_else(
            has_unknown, None, binary_array(data, offsets[sizes_to_offsets(counts)])
        )

    def _merge(self, words: pa.Array) -> pa.ListArray:
        vocab_ids = self._lookup(words)
        sizes = pc.binary_length(words).to_numpy()
        # Batch words of similar length, since they need a similar number of merge steps.
        sizes = np.where(vocab_ids.is_valid(), 0, sizes)
        order = stable_argsort(sizes)
        in_vocab_idx, short_idx, long_idx = np.split(
            order, sizes[order].searchsorted([1, MAX_SQL_WORD_BYTES])
        )
        merged = [
            list_array(vocab_ids.take(in_vocab_idx), np.ones(len(in_vocab_idx), int))
        ]
        for chunk in iter_balanced_slices(sizes[short_idx], ROWS_PER_QUERY):
            merged.append(self._merge_recursively(words.take(short_idx[chunk])))
        if len(long_idx):
            ranks = dict(zip(self.bytes.to_pylist(), self.ids.to_pylist()))
            ids = [
                _merge_by_heap(word, ranks) for word in words.take(long_idx).to_pylist()
            ]
            merged.append(pa.array(ids, pa.list_(pa.int32())))
        return pa.concat_arrays(merged).take(stable_argsort(order))

    def _merge_recursively(self, words: pa.Array) -> pa.ListArray:
        data, offsets = to_bytes_and_offsets(words)
        tokens = self.byte_ids[np.frombuffer(data, np.uint8)]
        next_tokens = np.roll(tokens, -1)
        next_tokens[offsets[1:] - 1] = -1
        word_ids = sizes_to_segment_ids(np.diff(offsets)).astype(np.int32)
        starts = np.arange(len(data), dtype=np.int32)
        result = self._query(
            MERGE_SQL,
            "positions",
            word=word_ids,
            start=starts,
            token=tokens,
            following=next_tokens,
        )
        return list_array(
            result["token"].to_numpy(), np.bincount(result["word"].to_numpy())
        )

    def _lookup(self, words: pa.Array) -> pa.Array:
        return self.ids.take(pc.index_in(words, self.bytes))

    def _query(
        self, sql: str, view_name: str, **columns: np.ndarray | pa.Array
    ) -> pa.Table:
        self.connection.register(view_name, pa.table(columns))
        return self.connection.sql(sql).to_arrow_table()


def _split_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space followed by non-whitespace; return segments and counts per text.

    ``PATTERN`` always starts a word at these positions, so it only has to run on distinct segments.
    """
    data, offsets = to_bytes_and_offsets(texts)
    is_non_space = np.frombuffer(
        data.translate(bytes(b not in WHITESPACE_LEAD_BYTES for b in range(256))), bool
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(is_non_space[1:])] = (
        np.frombuffer(data, np.uint8)[:-1] == ord(" ")
    ) & is_non_space[1:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.diff(np.searchsorted(boundaries, offsets))


def _words(segments: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded ``PATTERN`` matches and the match count per segment."""
    findall = regex.compile(PATTERN).findall
    words = [pa.array([], pa.binary())]
    counts = []
    for chunk in iter_balanced_slices(pc.binary_length(segments).to_numpy(), 1 << 16):
        matches = list(
            map(
                findall,
                segments[chunk].cast(pa.string()).to_numpy(zero_copy_only=False),
            )
        )
        words.append(pa.array(list(chain.from_iterable(matches)), pa.binary()))
        counts += map(len, matches)
    return pa.concat_arrays(words).dictionary_encode(), np.array(counts, np.int64)


def _concat_lists(
    lists: pa.ListArray, indices: pa.Array, counts: np.ndarray
) -> pa.ListArray:
    """Select the lists at ``indices`` and concatenate them in groups sized by ``counts``."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(
        selected.offsets.take(sizes_to_offsets(counts)), selected.values
    )


def _merge_by_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply the ``MERGE_SQL`` rule with a heap; a pass per merge can take hours on long words."""
    stop_by_start = dict(enumerate(range(1, len(word) + 1)))
    start_by_stop = {}
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(start: int | None, middle: int, stop: int | None) -> None:
        if start is not None and stop is not None and word[start:stop] in ranks:
            heapq.heappush(heap, (ranks[word[start:stop]], start, middle, stop))

    for start, stop in stop_by_start.items():
        start_by_stop[stop] = start
        push_candidate(start, stop, stop_by_start.get(stop))
    while heap:
        _, start, middle, stop = heapq.heappop(heap)
        if stop_by_start.get(start) == middle and stop_by_start.get(middle) == stop:
            stop_by_start[start], start_by_stop[stop] = stop_by_start.pop(
                middle
            ), start_by_stop.pop(middle)
            push_candidate(start_by_stop.get(start), start, stop)
            push_candidate(start, stop, stop_by_start.get(stop))
    return [ranks[word[start:stop]] for start, stop in stop_by_start.items()]
