"""A distributed Katz backoff language model (Katz, 1987) with sharded n-gram tables.

    P(w | h) = discounted count(h w) / count(h)    if the n-gram h w is stored
             = weight(h) * P(w | h[1:])            otherwise

Small counts use Good-Turing discounting, and each backoff weight normalises its context's
probabilities to sum to exactly 1. Text is tokenized on ASCII whitespace, with A to Z lowercased and
one end token appended per document.

The full tables are never broadcast. Each order is sharded by context, and backoff runs as a chain
of shuffles: each query is routed to its n-gram's shard, which either returns the probability, or
returns the backoff weight and forwards the query to the next lower order. Results are
pre-aggregated per document before being shuffled back. Training uses the same chain to look up the
lower-order probabilities needed for the backoff weights. Both process the highest order's shards in
groups (``waves``), releasing each group's shuffle data before starting the next.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    list_array,
    sizes_to_segment_ids,
    run_start_mask,
    stable_argsort,
    struct_array,
)
from quotemill.llm.cells import (
    CELL_SCHEMA,
    Cell,
    group_indices_by_target,
    partition_into_cells,
    gather,
    pack,
    map_cell_groups,
    read_cells,
    staged,
    unpack,
    unpack_in_chunks,
)
from quotemill.llm.frames import Batches, broadcast
from quotemill.llm.katz_tables import (
    NgramLayer,
    NgramTable,
    Trie,
    Unigrams,
    good_turing_discounts,
    normalise,
    sum_by_ngram,
    count_of_counts,
)
from quotemill.llm.token_blocks import (
    TOKENS_PER_CHUNK,
    UNKNOWN,
    EncodedCorpus,
    block_ngrams,
    build_vocabulary,
    encoded_corpus,
)
from quotemill.session import materialize_as_parquet
from quotemill.sources.files import Folder

# Minimum counts for storing bigrams and trigrams. By default, no observed n-gram is pruned.
MIN_COUNTS = (1, 1)
SHARD_TOKENS = 2_000_000
LANES_PER_SHARD = 8
PROBES_PER_LANE = 32
WAVES = 3

# Cell kinds, in the order a target receives them.
TABLE, NGRAMS, QUESTIONS, ANSWERS, TALLY, SUMMARY = range(6)


class NgramQueries(NamedTuple):
    """A batch of n-gram lookups whose log probabilities are summed per source and item."""

    sources: np.ndarray
    items: np.ndarray
    grams: np.ndarray


class ShardGroup(NamedTuple):
    """The shards processed in one pass: those where ``shard % of == number``."""

    number: int
    of: int

    def holds(self, shards: np.ndarray | Column) -> np.ndarray | Column:
        """Return whether each shard belongs to this group."""
        return shards % self.of == self.number


ALL_SHARDS = ShardGroup(0, 1)


class KatzModel:
    """A Katz model stored under ``path`` as a ``vocabulary`` and sharded ``ngrams`` per order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.vocabulary = spark.read.parquet(f"{path}/vocabulary")
        histogram = (
            self.vocabulary.groupBy(F.col("count").alias("seen")).count().toArrow()
        )
        histogram = histogram.sort_by([("seen", "descending")])
        self.unigrams = Unigrams(*(column.to_numpy() for column in histogram.columns))
        self.layers: list[NgramLayer] = []
        while Folder(
            spark, layer_path := f"{path}/layers/order={len(self.layers) + 2}"
        ).exists():
            shards, arrays, frequent = spark.read.parquet(layer_path).first()
            self.layers.append(
                NgramLayer(shards, *unpack(arrays), Trie(NgramTable.unpack(frequent)))
            )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        path: str,
        min_counts: tuple[int, ...] = MIN_COUNTS,
        shard_tokens: int = SHARD_TOKENS,
    ) -> KatzModel:
        """Train on all documents and write the model to the new directory ``path``.

        ``min_counts`` has one entry per order, starting at 2. Null or empty text contributes only
        an end token, and duplicate rows are each counted. With no documents, every token is
        out of vocabulary.
        """
        with cls._fitted(docs, F.lit(True), path, min_counts, shard_tokens) as (
            model,
            _,
        ):
            return model

    @classmethod
    def fit_and_score(
        cls, docs: DataFrame, train_filter: Column, path: str
    ) -> tuple[KatzModel, DataFrame]:
        """Fit on the documents matching ``train_filter`` and score all, reading the input once."""
        with cls._fitted(docs, train_filter, path, MIN_COUNTS, SHARD_TOKENS) as (
            model,
            corpus,
        ):
            return model, model._score(corpus, WAVES)

    def score(self, docs: DataFrame, waves: int = WAVES) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score`` for each input row.

        ``score`` is the log10 probability of the text and is always finite. ``base_score`` is the
        baseline under a unigram model with add-one smoothing. Null and empty texts have one token.
        Ids may be null or duplicated, other columns are ignored, and empty input gives empty
        output. The corpus and the highest-order table are shuffled in ``waves`` passes to reduce
        peak scratch disk usage.
        """
        with encoded_corpus(
            docs, F.lit(False), lambda blocks: self.vocabulary
        ) as corpus:
            return self._score(corpus, waves)

    @classmethod
    @contextmanager
    def _fitted(
        cls,
        docs: DataFrame,
        train_filter: Column,
        path: str,
        min_counts: tuple,
        shard_tokens: int,
    ) -> Iterator[tuple[KatzModel, EncodedCorpus]]:
        def fit_vocabulary(blocks: DataFrame) -> DataFrame:
            build_vocabulary(blocks).write.parquet(
                f"{path}/vocabulary", compression="zstd"
            )
            return docs.sparkSession.read.parquet(f"{path}/vocabulary")

        with encoded_corpus(docs, train_filter, fit_vocabulary) as corpus:
            model = cls(docs.sparkSession, path)
            for min_count in min_counts:
                model._add_order(corpus.cells, min_count, shard_tokens)
            yield model, corpus

    def _score(self, corpus: EncodedCorpus, waves: int) -> DataFrame:
        n_blocks, n_tokens = corpus.texts.agg(F.count("*"), F.sum("tokens")).first()
        # Replicate each shard when scoring a corpus much larger than the training corpus.
        n_replicas = max(1, (n_tokens or 0) // max(self.unigrams.tokens, SHARD_TOKENS))
        partial_scores = [
            materialize_as_parquet(
                self._score_wave(corpus.cells, n_blocks, n_replicas, group), "terms"
            )
            for group in _plan_shard_groups(
                waves, self.layers[-1].shards if self.layers else 1
            )
        ]
        scored = self._score_blocks(
            corpus.cells, reduce(DataFrame.union, partial_scores), n_blocks
        )
        joined = corpus.texts.join(materialize_as_parquet(scored, "scores"), "block")
        doc_scores = joined.select(F.inline(F.arrays_zip("doc_ids", "scores")))
        return doc_scores.select(F.col("doc_ids").alias("doc_id"), "scores.*")

    def _stored(self, order: int, kind: int) -> DataFrame:
        cells = self.spark.read.schema(CELL_SCHEMA).parquet(
            f"{self.path}/ngrams/order={order}"
        )
        return cells.filter(F.col("kind") == kind)

    def _score_wave(
        self, encoded: DataFrame, n_tasks: int, n_replicas: int, group: ShardGroup
    ) -> DataFrame:
        """Return one cell per block with per-document partial scores for this shard group."""

        def sum_partial_scores(block: int, cells: Iterator[Cell]) -> Iterator[Cell]:
            totals = np.zeros(0)
            for index_deltas, sums in (unpack(cell.data) for cell in cells):
                previous = totals
                totals = np.bincount(np.cumsum(index_deltas), sums, len(totals))
                totals = totals + np.pad(previous, (0, len(totals) - len(previous)))
            yield _build_result_cell(block, group.number, totals)

        return map_cell_groups(
            gather(self._answers(encoded, block_ngrams, n_replicas, group), n_tasks),
            sum_partial_scores,
        )

    def _score_blocks(
        self, encoded: DataFrame, answers: DataFrame, n_tasks: int
    ) -> DataFrame:
        unigrams_bc = broadcast(self.spark, self.unigrams)

        def compute_unigram_stats(block: int, cells: Iterator[Cell]) -> Iterator[Cell]:
            unigrams, cell = unigrams_bc.value, next(cells)
            lengths = unpack(cell.data)[1]
            n_known = np.zeros(len(lengths), np.int64)
            base_scores = np.zeros(len(lengths))
            for doc_indices, (token_ids,) in block_ngrams(cell, 1):
                counts = unigrams.counts(token_ids)
                log_probs = np.log10(
                    (counts + 1) / (unigrams.tokens + unigrams.words + 1)
                )
                n_known += np.bincount(doc_indices[counts > 0], minlength=len(lengths))
                base_scores += np.bincount(doc_indices, log_probs, len(lengths))
            yield Cell(block, TABLE, block, pack(lengths, n_known, base_scores))

        def aggregate_scores(batches: Batches) -> Batches:
            for block, cells in groupby(read_cells(batches), lambda cell: cell.target):
                lengths, n_known, base_scores = unpack(next(cells).data)
                scores = _sum_results(cells, len(lengths))
                rows = struct_array(
                    n_tokens=lengths,
                    n_known=n_known,
                    base_score=base_scores,
                    score=scores,
                )
                yield pa.record_batch(
                    {"block": [block], "scores": list_array(rows, [len(rows)])}
                )

        shuffled = gather(
            map_cell_groups(encoded, compute_unigram_stats).union(answers), n_tasks
        )
        fields = "n_tokens: long, n_known: long, base_score: double, score: double"
        return shuffled.mapInArrow(
            aggregate_scores, f"block long, scores array<struct<{fields}>>"
        )

    def _answers(
        self,
        sources: DataFrame,
        extract_ngrams: Callable,
        n_replicas: int = 1,
        group: ShardGroup = ALL_SHARDS,
    ) -> DataFrame:
        """Return result cells per source that sum to each item's n-gram log10 probabilities."""
        layers_bc = broadcast(self.spark, (self.unigrams, *self.layers))
        max_order = len(self.layers) + 1

        def emit_queries(source: int, cells: Iterator[Cell]) -> Iterator[Cell]:
            for items, ngrams in extract_ngrams(next(cells), max_order):
                if group != ALL_SHARDS:
                    in_group = np.flatnonzero(
                        group.holds(layers_bc.value[-1].shard_of(ngrams))
                    )
                    items = items[in_group]
                    ngrams = ngrams.take(in_group, axis=1)
                queries = NgramQueries(np.full(len(items), source), items, ngrams)
                initial_state = np.zeros(len(items), bool), np.zeros(len(items))
                yield from _forward_unresolved_queries(
                    layers_bc.value, queries, *initial_state, source, n_replicas
                )

        def look_up(order: int, shard: int, cells: Iterator[Cell]) -> Iterator[Cell]:
            (*lower_layers, layer), trie = layers_bc.value[:order], None
            for kind, kind_cells in groupby(cells, lambda cell: cell.kind):
                if kind == TABLE:
                    trie = Trie(NgramTable.unpack(next(kind_cells).data))
                elif kind == QUESTIONS:
                    for source_ids, items, *ngrams in unpack_in_chunks(
                        kind_cells, TOKENS_PER_CHUNK
                    ):
                        queries = NgramQueries(source_ids, items, np.array(ngrams))
                        is_stored, log_terms = layer.step(queries.grams, trie)
                        yield from _forward_unresolved_queries(
                            lower_layers,
                            queries,
                            is_stored,
                            log_terms,
                            shard,
                            n_replicas,
                        )
                else:
                    yield from kind_cells

        def resolve_queries(cells: DataFrame, order: int) -> DataFrame:
            if order == 1:
                return cells
            first_replica = F.col("target") * n_replicas
            replica_id = F.explode(
                F.sequence(first_replica, first_replica + n_replicas - 1)
            )
            in_group = (group if order == max_order else ALL_SHARDS).holds(
                F.col("target")
            )
            tables = (
                self._stored(order, TABLE)
                .filter(in_group)
                .withColumn("target", replica_id)
            )
            shuffled = gather(
                tables.union(cells), self.layers[order - 2].shards * n_replicas
            )
            return resolve_queries(
                map_cell_groups(shuffled, partial(look_up, order)), order - 1
            )

        return resolve_queries(map_cell_groups(sources, emit_queries), max_order)

    def _add_order(self, encoded: DataFrame, min_count: int, shard_tokens: int) -> None:
        order = len(self.layers) + 2
        tokens_per_salt = max(1, shard_tokens // LANES_PER_SHARD)
        shards = max(1, math.ceil(self.unigrams.tokens / shard_tokens))
        layer = _plan_layer(encoded, order, shards, tokens_per_salt)
        with staged(_count_ngrams(encoded, order, layer, min_count)) as ngram_counts:
            histograms = [
                histogram
                for (histogram,) in _collect_summaries(
                    ngram_counts.filter(F.col("kind") == TALLY)
                )
            ]
            histogram = sum(histograms, count_of_counts(np.zeros(0, int)))
            layer = layer._replace(discounts=good_turing_discounts(histogram))
            # Bigram backoff weights need no shuffle, so a single pass is enough.
            for group in _plan_shard_groups(WAVES if self.layers else 1, shards):
                tables = ngram_counts.filter(
                    (F.col("kind") == TABLE) & group.holds(F.col("target"))
                )
                writer = self._weigh(tables, layer, tokens_per_salt // 4).write
                writer = writer.mode("append" if group.number else "error")
                writer.parquet(f"{self.path}/ngrams/order={order}", compression="none")

        frequent = _merge_salted_contexts(
            layer.frequent, _collect_summaries(self._stored(order, SUMMARY))
        )
        self.layers.append(layer._replace(frequent=Trie(frequent)))
        arrays = pack(layer.discounts, layer.lanes)
        row = {"shards": shards, "arrays": arrays, "frequent": frequent.pack()}
        layer_metadata = self.spark.createDataFrame(pa.Table.from_pylist([row]))
        layer_metadata.write.parquet(f"{self.path}/layers/order={order}")

    def _weigh(
        self, ngram_counts: DataFrame, layer: NgramLayer, min_frequent_count: int
    ) -> DataFrame:
        """Return each shard's table with backoff weights, and its summary of frequent contexts."""
        model_bc = broadcast(self.spark, (self.unigrams, layer))
        above_bigrams = bool(self.layers)

        def extract_suffixes(
            cell: Cell, order: int
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            ngrams = NgramTable.unpack(cell.data).grams()
            yield np.arange(ngrams.shape[1], dtype=np.int32), ngrams[-order:]

        def compute_backoffs(shard: int, cells: Iterator[Cell]) -> Iterator[Cell]:
            (unigrams, current_layer), table = model_bc.value, NgramTable.unpack(
                next(cells).data
            )
            n_contexts = len(table.sizes)
            context_ids = sizes_to_segment_ids(table.sizes)
            log_probs = (
                _sum_results(cells, len(context_ids))
                if above_bigrams
                else unigrams.log_probs(table.words)
            )
            lower_order_mass = np.bincount(context_ids, 10**log_probs, n_contexts)
            discounts = np.bincount(
                context_ids,
                current_layer.discounts.take(table.counts, mode="clip"),
                n_contexts,
            )
            leftover = (
                table.totals
                - np.bincount(context_ids, table.counts, n_contexts)
                + discounts
            )
            totals, backoffs = normalise(table.totals, leftover, lower_order_mass)
            yield Cell(
                shard,
                TABLE,
                shard,
                table._replace(totals=totals, backoffs=backoffs).pack(),
            )

            frequent_ids = current_layer.frequent.contexts(table.contexts)
            is_frequent = (frequent_ids[context_ids] >= 0) & (
                table.counts >= min_frequent_count
            )
            sums = (
                column[frequent_ids >= 0]
                for column in (frequent_ids, table.totals, leftover, lower_order_mass)
            )
            ngrams = (
                column[is_frequent]
                for column in (frequent_ids[context_ids], table.words, table.counts)
            )
            yield Cell(shard, SUMMARY, shard, pack(*sums, *ngrams))

        if above_bigrams:
            ngram_counts = gather(
                ngram_counts.union(self._answers(ngram_counts, extract_suffixes)),
                layer.shards,
            )
        return map_cell_groups(ngram_counts, compute_backoffs)


def _plan_shard_groups(max_groups: int, shards: int) -> list[ShardGroup]:
    n_groups = min(max_groups, shards)
    return [ShardGroup(index, n_groups) for index in range(n_groups)]


def _plan_layer(
    encoded: DataFrame, order: int, shards: int, tokens_per_salt: int
) -> NgramLayer:
    """Sample evenly spaced tokens to find skewed contexts to salt. Affects only the data layout."""
    stride = max(1, tokens_per_salt // PROBES_PER_LANE)
    context_cols = [f"word_{position}" for position in range(order - 1)]

    def sample_contexts(batches: Batches) -> Batches:
        for block in read_cells(batches):
            for _, ngrams in block_ngrams(block, order, to_learn=True, every=stride):
                yield pa.record_batch(list(ngrams[:-1].astype(np.int64)), context_cols)

    sampled = encoded.mapInArrow(
        sample_contexts, ", ".join(f"{name} long" for name in context_cols)
    )
    frequent = (
        sampled.groupBy(context_cols)
        .count()
        .filter(F.col("count") * stride > tokens_per_salt)
        .toArrow()
    )
    *contexts, sample_counts = (column.to_numpy() for column in frequent.columns)
    contexts, sample_counts = sum_by_ngram(np.array(contexts, np.uint32), sample_counts)
    empty = np.zeros(0, np.uint32)
    zeros = np.zeros(len(sample_counts), np.int64)
    frequent_table = NgramTable(
        empty, empty, zeros, zeros, zeros.astype(float), contexts
    )
    return NgramLayer(
        shards,
        empty,
        np.minimum(sample_counts * stride // tokens_per_salt + 1, shards),
        Trie(frequent_table),
    )


def _count_ngrams(
    encoded: DataFrame, order: int, layer: NgramLayer, min_count: int
) -> DataFrame:
    """Return each shard's table of n-gram counts and context totals, and its count of counts."""
    layer_bc = broadcast(encoded.sparkSession, layer)

    def count_block(block: int, cells: Iterator[Cell]) -> Iterator[Cell]:
        for doc_indices, ngrams in block_ngrams(next(cells), order, to_learn=True):
            ngrams, counts = sum_by_ngram(ngrams, np.ones(len(doc_indices), np.uint32))
            counts = counts.astype(np.uint32)
            yield from partition_into_cells(
                layer_bc.value.shard_of(ngrams), NGRAMS, block, *ngrams, counts
            )

    def count_shard(shard: int, cells: Iterator[Cell]) -> Iterator[Cell]:
        ngrams = np.hstack([unpack(cell.data) for cell in cells])
        ngrams, counts = sum_by_ngram(ngrams[:-1], ngrams[-1])
        context_starts = np.flatnonzero(run_start_mask(*ngrams[:-1]))
        is_stored = counts >= min_count
        contexts = ngrams[:-1, context_starts]
        sizes = np.add.reduceat(is_stored, context_starts)
        is_used = (sizes > 0) | (layer_bc.value.frequent.contexts(contexts) >= 0)
        totals = np.add.reduceat(counts, context_starts)[is_used]
        contexts = contexts[:, is_used]
        table = NgramTable(
            ngrams[-1, is_stored],
            counts[is_stored],
            sizes[is_used],
            totals,
            np.zeros(0),
            contexts,
        )
        yield Cell(shard, TABLE, shard, table.pack())
        yield Cell(shard, TALLY, shard, pack(count_of_counts(counts)))

    return map_cell_groups(
        gather(map_cell_groups(encoded, count_block), layer.shards), count_shard
    )


def _merge_salted_contexts(
    frequent: Trie, summaries: list[list[np.ndarray]]
) -> NgramTable:
    """Merge per-shard summaries into a single table of the frequent (salted) contexts."""
    if not summaries:
        return frequent.table
    context_ids, *sums, ngram_context_ids, words, counts = map(
        np.concatenate, zip(*summaries)
    )
    n_contexts = len(frequent.table.sizes)
    sort_order = stable_argsort(ngram_context_ids)
    weights = normalise(
        *(np.bincount(context_ids, column, n_contexts) for column in sums)
    )
    sizes = np.bincount(ngram_context_ids, minlength=n_contexts)
    return NgramTable(
        words[sort_order], counts[sort_order], sizes, *weights, frequent.table.contexts
    )


def _forward_unresolved_queries(
    layers: list,
    queries: NgramQueries,
    is_resolved: np.ndarray,
    log_terms: np.ndarray,
    origin: int,
    n_replicas: int,
) -> Iterator[Cell]:
    """Route unresolved queries to the highest order in ``layers`` and emit the partial results."""
    *lower_layers, top_layer = layers
    pending = np.flatnonzero(~is_resolved)
    ngrams = queries.grams[-len(layers) :].take(pending, axis=1)
    if lower_layers:
        is_frequent, log_probs = top_layer.step(ngrams)
        log_terms[pending[is_frequent]] += log_probs[is_frequent]
        ngrams = ngrams.compress(~is_frequent, axis=1)
        pending = pending[~is_frequent]
        sources = queries.sources[pending]
        items = queries.items[pending]
        # A context with an unknown word misses on every shard, so it is safe to salt these queries.
        salts = items * (ngrams[:-1] == UNKNOWN).any(axis=0)
        shards = (top_layer.shard_of(ngrams) + salts) % top_layer.shards
        targets = shards * n_replicas + (sources + (sources >> 33)) % n_replicas
        yield from partition_into_cells(
            targets, QUESTIONS, origin, sources, items, *ngrams
        )
    else:
        log_terms[pending] += top_layer.log_probs(ngrams[-1])
    for source, indices in group_indices_by_target(queries.sources):
        yield _build_result_cell(
            source, origin, np.bincount(queries.items[indices], log_terms[indices])
        )


def _build_result_cell(source: int, origin: int, sums: np.ndarray) -> Cell:
    items = np.flatnonzero(sums)
    return Cell(source, ANSWERS, origin, pack(np.diff(items, prepend=0), sums[items]))


def _sum_results(answers: Iterator[Cell], n_items: int) -> np.ndarray:
    totals = np.zeros(n_items)
    for index_deltas, sums in (unpack(cell.data) for cell in answers):
        totals[np.cumsum(index_deltas)] += sums
    return totals


def _collect_summaries(summaries: DataFrame) -> list[list[np.ndarray]]:
    """Collect one small summary cell per shard to the driver and unpack them in shard order."""
    return [
        unpack(data)
        for data in summaries.toArrow().sort_by("origin")["data"].to_pylist()
    ]
