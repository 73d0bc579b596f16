"""Queries that run each corpus operator with production parameters, given ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``.
Each query returns a report with one row per document or page, with digests in place of large
outputs. Where an equivalent DuckDB SQL query exists, it is defined next to the function.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import (
    decontamination,
    exact_dedup,
    near_dedup,
    page_archive,
    sharding,
    wrappers,
)
from quotemill.llm.bpe import Tokenizer
from quotemill.llm.frames import text_or_empty
from quotemill.llm.katz import KatzModel
from quotemill.llm.quality import QualityModel
from quotemill.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from quotemill.session import new_scratch_path

SHARDS = 24
GOOD_FROM = 0.3
ARCHIVED_AT = datetime(2023, 3, 31, tzinfo=UTC)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for membership in ``fold``, by the CRC-32 of ``doc_id`` as a string."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    dedup_df = exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))
    return dedup_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is retained."""
    docs = read_table(spark, data_dir, "documents")
    return near_dedup.cluster_near_duplicates(docs).drop("digest")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 6 of 7 folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model, scores = KatzModel.fit_and_score(
        docs, ~held_out, new_scratch_path(spark, "language-model")
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.unigrams.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the ``toxic`` labels, holding out a quarter of them."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(2, 4))
    labels = labels.select("doc_id", F.col("toxic").alias("label"))
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the training examples behind it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = (
        fit_toxicity_model(spark, data_dir).score(docs).select("doc_id", "toxicity.*")
    )
    return scored.select(
        *_prediction_columns(in_fold(2, 4), TOXICITY_THRESHOLD), "evidence"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, training on 80% of the positive labels and no negative labels."""
    held_out = in_fold(0, 5)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    positive_labels = read_table(spark, data_dir, "labels").filter(
        ~held_out & (F.col("quality") == 1)
    )
    scored = QualityModel.fit(docs, positive_labels).score(docs, output="score")
    return scored.select(*_prediction_columns(held_out, GOOD_FROM))


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = wrappers.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def token_digests() -> list[Column]:
    """Return the token count and digest columns that summarise ``Tokenizer.round_trip``."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document and decode it again."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return Tokenizer.load().round_trip(docs).select("doc_id", *token_digests())


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM split WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, size, unnest(range(len(words) - size + 1)) AS first,
           unnest([array_to_string(words[i + 1:i + size], ' ')
                   FOR i IN range(len(words) - size + 1)]) AS phrase
    FROM split JOIN sizes ON NOT is_item OR size = least(len(words), 13)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.first, d.first + d.size)) AS word
    FROM windows d JOIN windows i ON d.phrase = i.phrase AND i.is_item AND NOT d.is_item
), found AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN found USING (id) WHERE NOT is_item
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    overlap_df = decontamination.find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return overlap_df.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        "overlap.contaminated",
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shuffled shards balanced by row count, and return a manifest."""
    docs = read_table(spark, data_dir, "documents")
    return sharding.write_shards(
        docs, new_scratch_path(spark, "shards"), SHARDS
    ).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 1000 AND page_id < original, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', original, NULL) AS refers_to
FROM payloads
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives, then read them back and list their records."""
    archive_dir = new_scratch_path(spark, "archives")
    page_archive.archive_pages(
        read_table(spark, data_dir, "pages"), archive_dir, ARCHIVED_AT
    )
    return page_archive.archive_inventory(spark, archive_dir)
