from __future__ import annotations

import random
import struct

import pytest
import tiktoken

from quotemill.llm.bpe import MAX_SQL_WORD_BYTES, PATTERN, Tokenizer
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_edge_case_documents,
    records,
)
from tests.support import table, collect_sorted_values

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
SPACES = " \t\n\r\v\f\x1c\x1f\x85\xa0" + "".join(
    map(chr, [0x1680, 0x200B, 0x2028, 0x3000, 0xFEFF])
)
TEXT_FRAGMENTS = [
    *SPACES,
    *"    aeé日²7.!-",
    "'s",
    "'LL",
    "the",
    "ing",
    "\U0001f600",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


def assert_matches_tiktoken(tokenizer: Tokenizer, docs_df) -> list[dict]:
    reference = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=tokenizer.ranks, special_tokens={}
    )
    rows = records(tokenizer.round_trip(docs_df))
    for row in rows:
        expected_ids = reference.encode_ordinary(row["text"] or "")
        assert (row["token_ids"], row["decoded"]) == (
            expected_ids,
            (row["text"] or "").encode(),
        )
        assert row["packed_ids"] == struct.pack(f"<{len(expected_ids)}I", *expected_ids)
    return rows


def test_matches_tiktoken_on_mixed_whitespace_scripts_and_punctuation(spark, tokenizer):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(3000)
    ]
    assert (
        len(assert_matches_tiktoken(tokenizer, documents(spark, enumerate(texts))))
        == 3000
    )


def test_matches_tiktoken_around_sql_word_length_limit(spark, tokenizer):
    rng = random.Random(0)
    lengths = range(MAX_SQL_WORD_BYTES - 1, MAX_SQL_WORD_BYTES + 2)
    texts = [
        "".join(rng.choices(chars, k=n))
        for chars in ("a", "=-", "etaoin")
        for n in lengths
    ]
    assert_matches_tiktoken(tokenizer, documents(spark, enumerate(texts), 1))


def test_merges_lowest_rank_first_and_leftmost_on_ties(spark):
    custom_tokenizer = Tokenizer(
        BYTE_RANKS | {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
    )
    encoded_df = custom_tokenizer.encode(
        documents(spark, enumerate(["abc", "aaa", "xyz", "xyzx"]))
    )
    expected = [(97, 256), (120, 121, 122, 120), (258, 97), (259,)]
    assert collect_sorted_values(encoded_df, "token_ids") == expected
    assert collect_sorted_values(custom_tokenizer.decode(encoded_df), "decoded") == [
        b"aaa",
        b"abc",
        b"xyz",
        b"xyzx",
    ]
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})


def test_decode_preserves_invalid_utf8_and_returns_null_for_unknown_ids(spark):
    rows = zip([None, [], [195], [97, 999], [None], [98]])
    decoded_df = Tokenizer(BYTE_RANKS).decode(
        table(spark, "token_ids array<long>", rows).coalesce(1)
    )
    assert [row["decoded"] for row in records(decoded_df)] == [
        b"",
        b"",
        b"\xc3",
        None,
        None,
        b"b",
    ]


def test_handles_edge_case_documents(spark, tokenizer):
    rows = assert_matches_tiktoken(tokenizer, make_edge_case_documents(spark))
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and {row["words"] for row in rows} == {
        "mine"
    }
    assert tokenizer.round_trip(make_edge_case_documents(spark).limit(0)).isEmpty()
    # Synthetic input that is deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT string(x'61ff') AS text")
    assert tokenizer.round_trip(invalid_utf8_df).first().decoded == "a�".encode()
