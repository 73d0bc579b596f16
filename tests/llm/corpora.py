"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    "_source _0 before block bucket chosen class cohort count digest draw host identity keep_id"
    " label lane loser lot n node overlap part payload place quality score serial shard token_ids"
    " toxicity winner words"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 2000) -> str:
    """Generate text with a Zipf-like word distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


LONG_TEXT = generate_text(99, 150_000)
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "Ünï cödé 日本語 \U0001f600 a\xa0b \x00"),
    (5, "the very same row twice over"),
    (5, "the very same row twice over"),
    (6, "the very same row twice over"),
    (7, "one id"),
    (7, "with two texts"),
    (None, "no id at all"),
    (None, None),
    (8, LONG_TEXT),
    (9, "x" * 50_000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return table(spark, "doc_id long, text string", rows).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS``, an uppercase column, and a column whose name needs quoting."""
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "SLOT", "a.b c"], F.lit("mine"))
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of edge-case documents.

    Covers nulls, empty and very long texts, duplicate rows and IDs, and conflicting column names.
    """
    return with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))


def fail_tasks_once(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return df.mapInArrow(fail_first_attempt, df.schema)


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def preserves_input_columns(result_df: DataFrame, input_df: DataFrame) -> bool:
    """Return whether a filter preserved its input columns and the conflicting columns' values."""
    extra_values = {
        value for row in records(result_df) for value in list(row.values())[2:]
    }
    return result_df.columns == input_df.columns and extra_values == {"mine"}
