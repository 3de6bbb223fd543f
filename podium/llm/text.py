"""Helpers for encoding, tokenizing and hashing document text."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.arrays import lengths_to_offsets
from podium.llm.tasks import binary_array, flatten_binary

_SPACE = ord(" ")


def _build_translation_table(separators: bytes) -> bytes:
    return bytes(
        _SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


# Byte translation tables that lowercase A-Z and map word separators to a space.
WHITE_SPACE_TABLE = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
NON_LETTER_TABLE = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalpha())
)


class TokenizedTexts(NamedTuple):
    """The words of several texts, dictionary-encoded as indices into a shared vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Lowercase and tokenize binary texts using one of the translation tables above."""
    data, offsets = flatten_binary(texts)
    data = data.translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = binary_array(
        data.translate(None, b" "), lengths_to_offsets(ends + 1 - starts)
    )
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that task functions expect."""
    return docs.select(doc_id().alias("doc_id"), text_bytes().alias("text"))


def digest(content: Column) -> Column:
    """Return the first 128 bits of a binary value's SHA-256 hash, for use as a join key."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def document_key() -> Column:
    """Return a non-null key that identifies a document even when ids are null or duplicated."""
    return F.struct(doc_id().alias("doc_id"), digest(text_bytes()).alias("digest"))


def to_keyed_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(key.alias("key"), F.struct("*").alias("row"))
