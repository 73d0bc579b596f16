"""Vectorised word tokenization on the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from quotemill.llm.arrays import binary_array, to_bytes_and_offsets

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order."""

    vocabulary: pa.Array
    """The distinct words, as bytes."""
    codes: np.ndarray
    """The vocabulary index of each word."""
    starts: np.ndarray
    """The byte offset of each word within its text."""
    counts: np.ndarray
    """The number of words in each text."""


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Split texts on ``separators`` and lower-case ASCII letters. Null texts yield no words."""
    data, offsets = to_bytes_and_offsets(texts)
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    is_start = in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    text_starts = offsets[offsets < len(data)]
    is_start[text_starts] = in_word[text_starts]

    starts = np.flatnonzero(is_start)
    counts = np.diff(np.searchsorted(starts, offsets))
    starts -= np.repeat(offsets[:-1], counts)
    word_bytes = data.translate(bytes(range(256)).lower(), separators)
    words = binary_array(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    )
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), starts, counts
    )


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is deterministic across tasks."""
    hashes = map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(vocabulary))
