"""Convert raw documents to token ids in five stages, materializing the output of each.

The pipeline removes toxic documents, exact duplicates, near duplicates and benchmark-contaminated
documents, in that order. The remaining documents are encoded, then decoded for round-trip
validation. ``sf_dir`` contains the Parquet tables ``documents``, ``labels`` and ``benchmark``.

Each filtering stage returns a subset of its input rows and preserves all columns, regardless of
name. Null text is treated as empty, so one empty document survives and produces no tokens.
Duplicate rows are reduced to one. Empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm.bpe import Tokenizer
from quotemill.llm.decontamination import drop_contaminated
from quotemill.llm.exact_dedup import drop_exact_duplicates
from quotemill.llm.near_dedup import drop_near_duplicates
from quotemill.llm.queries import read_table, token_digests, fit_toxicity_model
from quotemill.session import materialize_as_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the data in ``sf_dir``."""
    return fit_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the largest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and round-trip digests."""
    encoded_df = Tokenizer.load().round_trip(docs.select("doc_id", "text"))
    return encoded_df.select("doc_id", *token_digests(), "token_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, each reading the previous stage's Parquet output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
