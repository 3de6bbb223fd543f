"""Read and write token ids as ORC files, with one row per document and stripes read in parallel.

ORC stores the ids and document lengths with its integer run-length encoding. Each stripe has a row
index with the ``doc_id`` range of every row group, plus a Bloom filter on that column. Lookups can
therefore skip most row groups, even when the documents in a file are shuffled.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Collection
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from podium.llm.arrays import lengths_to_offsets
from podium.llm.tasks import (
    Batches,
    OutputBatches,
    binary_array,
    flatten_binary,
    list_array,
    map_batches,
    chunk_text_batches,
)
from podium.llm.text import select_id_and_text
from podium.operators.ordered import with_running_totals
from podium.sources.scratch import workspace

SCHEMA = "doc_id bigint, ids array<int>"

_CHUNK_BYTES = 2**21
_MAX_CACHED_PIECES = 1_000_000
_MAX_CACHED_PIECE_LENGTH = 32
_PIECES_PER_CALL = 1_000

_IS_VISIBLE = np.array([0x21 <= byte <= 0x7E for byte in range(256)])
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


def default_tokenizer() -> str:
    """Return the path of the 50,000-token byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    by_id: bool = True,
    stripe_bytes: int = 2**24,
    index_stride: int = 1_000,
) -> None:
    """Tokenize each row's full text, append ``end_id`` and write the ids to a new directory.

    With ``by_id``, documents are sorted by ascending ``doc_id`` across files in file name order,
    with nulls first and ties broken by text. Otherwise there is no shuffle: each partition is
    written to one file in its existing row order. Null or empty text produces only the end id, and
    duplicate rows are preserved. A special token in the text is encoded as that token's id,
    matching the tokenizer's own behavior. Other columns are ignored, and empty input produces a
    directory that reads back as empty.
    """
    definition = Path(tokenizer_file or default_tokenizer()).read_text(encoding="utf-8")
    definition_broadcast = docs.sparkSession.sparkContext.broadcast(definition)

    def encode_batches(batches: Batches) -> OutputBatches:
        for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
            ids, offsets = _get_encoder(definition_broadcast.value).encode(
                chunk["text"]
            )
            with_end_ids = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )
            yield {"doc_id": chunk["doc_id"], "ids": list_array(*with_end_ids)}

    texts_df = select_id_and_text(docs)
    if by_id:
        texts_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
            "doc_id", "text"
        )
    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": index_stride,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    map_batches(texts_df, encode_batches, SCHEMA).write.options(**options).orc(path)


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read ``doc_id`` and ``ids`` for all documents, or look up ``doc_ids`` via the ORC indexes."""
    tokens_df = spark.read.schema(SCHEMA).orc(path)
    return (
        tokens_df
        if doc_ids is None
        else tokens_df.filter(F.col("doc_id").isin(list(doc_ids)))
    )


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read token files and return each document's ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` is the document's global token offset, with files ordered by name. The checksum is
    computed over its ids as little-endian 32-bit integers.
    """

    def compute_checksums(batches: Batches) -> OutputBatches:
        for batch in batches:
            offsets = batch["ids"].offsets.to_numpy()
            ids = batch["ids"].values.to_numpy().astype("<i4", copy=False)
            yield {
                **{name: batch[name] for name in ("doc_id", "file", "split", "row")},
                "n_tokens": np.diff(offsets),
                "ids_crc32": [
                    zlib.crc32(ids[start:end])
                    for start, end in zip(offsets, offsets[1:])
                ],
            }

    tokens_df = read_token_files(spark, path).selectExpr(
        "*",
        "_metadata.file_name AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS row",
    )
    schema = (
        "doc_id long, file string, split long, row long, n_tokens long, ids_crc32 long"
    )
    with workspace(spark, "token-index") as work:
        doc_stats_df = work.stage(map_batches(tokens_df, compute_checksums, schema))
        cumulative_df = with_running_totals(
            doc_stats_df, [], ["file", "split", "row"], sums={"end": "n_tokens"}
        )
    return cumulative_df.selectExpr(
        "doc_id", "end - n_tokens AS start", "n_tokens", "ids_crc32"
    )


class Encoder:
    """Tokenizer wrapper that produces identical ids but encodes each distinct word only once.

    A byte-level tokenizer never merges across the boundary from a visible character to a space, or
    from a letter or digit to punctuation. Texts are split at those boundaries, and the ids of the
    pieces are cached. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        byte_level_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        self._by_piece = (
            config["normalizer"] is None
            and byte_level_config.items() <= pre_tokenizer.items()
        )
        self._special = [token["content"].encode() for token in config["added_tokens"]]
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode binary texts, returning the concatenated token ids and per-text offsets."""
        data, text_offsets = flatten_binary(texts)
        if not self._by_piece or any(token in data for token in self._special):
            packed, offsets = flatten_binary(
                pa.array(self._packed_ids(texts.to_pylist()), pa.binary())
            )
            return np.frombuffer(packed, np.int32), offsets // 4

        split_points = _find_split_points(np.frombuffer(data, np.uint8), text_offsets)
        pieces = binary_array(data, split_points).dictionary_encode()
        distinct_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        encoded = np.array(list(map(self._known.get, distinct_pieces)), object)
        cache_misses = np.flatnonzero(np.equal(encoded, None))
        encoded[cache_misses] = self._packed_ids(distinct_pieces[cache_misses])
        if len(self._known) < _MAX_CACHED_PIECES:
            new_entries = zip(distinct_pieces[cache_misses], encoded[cache_misses])
            self._known.update(
                entry
                for entry in new_entries
                if len(entry[0]) <= _MAX_CACHED_PIECE_LENGTH
            )
        packed, offsets = flatten_binary(
            pa.array(encoded, pa.large_binary()).take(pieces.indices)
        )
        return (
            np.frombuffer(packed, np.int32),
            offsets[np.searchsorted(split_points, text_offsets)] // 4,
        )

    def _packed_ids(self, texts: Collection[bytes]) -> np.ndarray:
        ids = []
        for batch in batched(
            (text.decode(errors="replace") for text in texts), _PIECES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encodings]
        flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
        lengths = list(map(len, ids))
        return binary_array(flat_ids, 4 * lengths_to_offsets(lengths)).to_numpy(
            zero_copy_only=False
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(definition)


def _find_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_visible = _IS_VISIBLE.take(data)
    is_alphanumeric = _IS_ALPHANUMERIC.take(data)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_alphanumeric[:-1] & is_visible[1:] & ~is_alphanumeric[1:]
    # Two-byte UTF-8 characters from U+00C0 upward are never whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_split[1:-1] |= is_visible[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
