"""Encode a corpus as blocks of token ids, using a vocabulary table that is never broadcast.

Each block is dictionary-encoded, and only its distinct words are aggregated and joined to the
vocabulary. This limits skew: even the most frequent word has at most one row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import sizes_to_offsets, list_array
from quotemill.llm.cells import (
    CELL_SCHEMA,
    Cell,
    cells_to_batches,
    partition_into_cells,
    gather,
    pack,
    map_cell_groups,
    short_lived_shuffles,
    staged,
    unpack,
)
from quotemill.llm.frames import Batches, split_batches, coalesce_batches
from quotemill.llm.words import WHITE_SPACE, split_words
from quotemill.operators.ranking import with_rank
from quotemill.session import materialize_as_parquet

BLOCK_BYTES = 32 << 20
SLICE_BYTES = 2 << 20
TOKENS_PER_CHUNK = 1 << 19

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = b""
START, UNKNOWN, FIRST_ID = range(3)


class EncodedCorpus(NamedTuple):
    """Per-block metadata (``doc_ids`` and ``tokens`` count) and one cell of token ids per block."""

    texts: DataFrame
    cells: DataFrame


@contextmanager
def encoded_corpus(
    docs: DataFrame, learn: Column, vocabulary_of: Callable[[DataFrame], DataFrame]
) -> Iterator[EncodedCorpus]:
    """Yield the documents encoded with the vocabulary that ``vocabulary_of(blocks)`` returns.

    Each step's intermediate files are cleaned up once the next step is materialized. The cells are
    cleaned up when the context exits.
    """
    with short_lived_shuffles(docs.sparkSession), ExitStack() as stack:
        with staged(_split_blocks(docs, learn)) as blocks:
            texts = materialize_as_parquet(
                blocks.select("block", "doc_ids", "tokens"), "texts"
            )
            cells = stack.enter_context(
                staged(_encode_blocks(blocks, vocabulary_of(blocks)))
            )
        yield EncodedCorpus(texts, cells)


def build_vocabulary(blocks: DataFrame) -> DataFrame:
    """Return ``word, count, id`` per training word, numbered from ``FIRST_ID`` by descending count."""
    block_counts = blocks.select(F.inline(F.arrays_zip("words", "uses"))).filter(
        "uses > 0"
    )
    counts = block_counts.groupBy(F.col("words").alias("word")).agg(
        F.sum("uses").alias("count")
    )
    keyed_counts = counts.withColumns({"all": F.lit(0), "rarity": -F.col("count")})
    ranked = with_rank(keyed_counts, ["all"], "rarity", ties=["word"])
    return ranked.select(
        "word", "count", (F.col("rank.position") + FIRST_ID).alias("id")
    )


def block_ngrams(
    block: Cell, order: int, to_learn: bool = False, every: int = 1
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in chunks, each token's document index and the ``order``-gram ending at that token."""
    ids, lengths, is_training = unpack(block.data)
    if to_learn:
        ids, lengths = ids[np.repeat(is_training, lengths)], lengths[is_training]
    doc_offsets = sizes_to_offsets(lengths)
    doc_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    for start in range(0, len(ids), TOKENS_PER_CHUNK * every):
        positions = np.arange(
            start + every - 1, min(start + TOKENS_PER_CHUNK * every, len(ids)), every
        )
        positions_in_doc = positions - doc_offsets[doc_indices[positions]]
        lagged_ids = [
            np.where(
                positions_in_doc >= lag, ids.take(positions - lag, mode="clip"), START
            )
            for lag in reversed(range(order))
        ]
        yield doc_indices[positions], np.array(lagged_ids)


def _split_blocks(docs: DataFrame, learn: Column) -> DataFrame:
    """Tokenize into blocks of ``doc_ids``, distinct ``words``, ``tokens`` count and packed ``codes``.

    ``uses`` counts each word's occurrences in the documents where ``learn`` is true. The ``block``
    ids depend on the partitioning, so the result must be materialized before use.
    """

    def tokenize_block(block: pa.RecordBatch) -> pa.RecordBatch:
        vocabularies, codes, lengths = [pa.array([END_TOKEN])], [], []
        for chunk in split_batches([block], SLICE_BYTES):
            words = split_words(chunk["text"], WHITE_SPACE)
            code_offset = sum(map(len, vocabularies))
            codes.append(
                np.insert(words.codes + code_offset, np.cumsum(words.counts), 0)
            )
            vocabularies.append(words.vocabulary)
            lengths.append(words.counts + 1)
        merged = pa.concat_arrays(vocabularies).dictionary_encode()
        codes = np.concatenate([merged.indices.to_numpy()[chunk] for chunk in codes])
        lengths = np.concatenate(lengths)
        is_training = np.asarray(block["learn"])
        word_counts = np.zeros(len(merged.dictionary), np.int64)
        np.add.at(word_counts, codes[np.repeat(is_training, lengths)], 1)
        list_columns = {
            "doc_ids": block["doc_id"],
            "words": merged.dictionary,
            "uses": word_counts,
        }
        row = {
            name: list_array(values, [len(values)])
            for name, values in list_columns.items()
        }
        packed = pack(codes, lengths, is_training)
        return pa.record_batch(row | {"tokens": [len(codes)], "codes": [packed]})

    def tokenize_partition(batches: Batches) -> Batches:
        yield from map(tokenize_block, split_batches(batches, BLOCK_BYTES))
        # Release Arrow memory: the Python worker is reused, and later steps allocate through NumPy.
        pa.default_memory_pool().release_unused()

    doc_ids_field = f"doc_ids array<{docs.schema['doc_id'].dataType.simpleString()}>"
    schema = f"{doc_ids_field}, words array<binary>, uses array<long>, tokens long, codes binary"
    flagged_docs = docs.select("text", "doc_id", learn.eqNullSafe(True).alias("learn"))
    return flagged_docs.mapInArrow(tokenize_partition, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _encode_blocks(blocks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one cell per block, with its block-local ``codes`` mapped to vocabulary ids."""

    def build_lookup_cells(batches: Batches) -> Iterator[Cell]:
        for chunk in coalesce_batches(batches, TOKENS_PER_CHUNK):
            block_ids, local_codes, ids = (
                column.to_numpy() for column in chunk.columns
            )
            yield from partition_into_cells(
                block_ids, 1, 0, local_codes, ids.astype(np.uint32)
            )

    def encode_block(block: int, cells: Iterator[Cell]) -> Iterator[Cell]:
        codes, *doc_metadata = unpack(next(cells).data)
        code_to_id = np.full(codes.max() + 1, UNKNOWN, np.uint32)
        for local_codes, ids in (unpack(cell.data) for cell in cells):
            code_to_id[local_codes] = ids
        yield Cell(block, 0, 0, pack(code_to_id[codes], *doc_metadata))

    block_words = blocks.select("block", F.posexplode("words").alias("place", "word"))
    matched_words = block_words.join(vocabulary, "word").select("block", "place", "id")
    lookup_cells = matched_words.mapInArrow(
        lambda batches: cells_to_batches(build_lookup_cells(batches)), CELL_SCHEMA
    )
    code_cells = blocks.select("block", F.lit(0), F.lit(0), "codes")
    return map_cell_groups(
        gather(lookup_cells.union(code_cells), blocks.count()), encode_block
    )
