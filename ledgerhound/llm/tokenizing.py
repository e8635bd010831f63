"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ledgerhound.functions.shipping import register_pickle_by_value
from ledgerhound.llm.batches import (
    WordBatch,
    to_binary_array,
    split_batches,
    flatten_bytes,
    counts_to_offsets,
)
from ledgerhound.llm.expressions import text_or_empty
from ledgerhound.llm.tables import broadcast_tokenizer_file
from ledgerhound.llm.workers import map_batches

register_pickle_by_value(__name__)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 4 * 1024 * 1024
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_BYTES = 16 * 1024 * 1024
_WORDS_PER_CALL = 500
_BOUNDARY_CHARS = ".,!\n"


def tokenize_and_split(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length`` and ``ids`` (packed as little-endian uint32). Only a document's first
    piece can be shorter than ``capacity``. A null or empty text yields one piece containing just
    ``end_id``. Duplicate rows and rows with a null id are processed like any other.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    definition = broadcast_tokenizer_file(
        docs.sparkSession, tokenizer_path, DEFAULT_TOKENIZER
    )
    piece_fields = StructType.fromDDL("piece int, start long, length long, ids binary")
    schema = StructType([texts.schema["doc_id"], *piece_fields])
    return map_batches(
        texts, partial(_tokenize_batches, definition, capacity, end_id), schema
    )


class Encoder:
    """Batch text encoder that wraps a tokenizer and adds no special tokens."""

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        encoded = [self.ids_of(text.as_py()) for text in texts]
        return np.concatenate(encoded), counts_to_offsets([len(ids) for ids in encoded])

    def ids_of(self, text: str | list[str]) -> np.ndarray:
        """Return the token ids for a string or a pre-tokenized list of strings."""
        (encoding,) = self.tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


class WordCachingEncoder(Encoder):
    """Encoder that caches token ids per word, producing the same output several times faster.

    The standard byte-level pre-tokenizer always splits before a space adjacent to a visible ASCII
    character, and between an ASCII letter and punctuation such as a comma. This encoder splits
    texts at those boundaries.
    """

    def __init__(self, definition: bytes):
        super().__init__(definition)
        # Each character of a byte-level token represents one byte.
        token_sizes = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        token_sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._token_bytes = np.bincount(
            list(token_sizes), list(token_sizes.values())
        ).astype(np.int64)
        self._forget()

    @staticmethod
    def suits(definition: dict) -> bool:
        """Return whether the tokenizer is guaranteed to split at this encoder's word boundaries."""
        pre_tokenizer = definition["pre_tokenizer"] or {}
        return (
            definition["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not definition["model"].get("continuing_subword_prefix")
            and not definition["model"].get("end_of_word_suffix")
            and not any(
                token["lstrip"]
                or token["rstrip"]
                or set(f" {_BOUNDARY_CHARS}") & set(token["content"])
                for token in definition["added_tokens"]
            )
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordBatch.of(texts, _is_word_start)
        if (
            len(self._words) > _MAX_CACHED_WORDS
            or self._words.nbytes > _MAX_CACHED_BYTES
        ):
            self._forget()
        cache_indices = (
            pc.index_in(words.distinct, self._words).fill_null(-1).to_numpy().copy()
        )
        is_cache_miss = cache_indices < 0
        cache_indices[is_cache_miss] = len(self._words) + np.arange(is_cache_miss.sum())
        self._learn(words.distinct.filter(is_cache_miss))
        encoded = self._ids.take(cache_indices).take(words.indices)
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[words.first_of_text],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def _learn(self, words: pa.Array) -> None:
        id_arrays = [self._ids]
        for start in range(0, len(words), _WORDS_PER_CALL):
            word_chunk = words.slice(start, _WORDS_PER_CALL)
            ids = self.ids_of(
                [word.decode() for word in word_chunk.to_numpy(zero_copy_only=False)]
            )
            offsets = counts_to_offsets(self._token_bytes[ids]).searchsorted(
                flatten_bytes(word_chunk)[1]
            )
            id_arrays.append(pa.LargeListArray.from_arrays(offsets, ids))
        self._words, self._ids = pa.concat_arrays(
            [self._words, words]
        ), pa.concat_arrays(id_arrays)


def _is_word_start(letters: np.ndarray) -> np.ndarray:
    is_visible = (letters > 32) & (letters < 127)
    is_alpha = ((letters | 32) >= ord("a")) & ((letters | 32) <= ord("z"))
    is_boundary_char = np.logical_or.reduce(
        [letters == char for char in _BOUNDARY_CHARS.encode()]
    )
    is_boundary_space = (letters == 32) & (
        np.roll(is_visible, 1) | np.roll(is_visible, -1)
    )
    return is_boundary_space | (is_boundary_char & np.roll(is_alpha, 1))


def _tokenize_batches(
    definition: Broadcast, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    use_word_cache = WordCachingEncoder.suits(json.loads(definition.value))
    encoder = (WordCachingEncoder if use_word_cache else Encoder)(definition.value)
    for chunk in split_batches(batches, _CHUNK_BYTES):
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE, copy=False)
        full_piece_counts, remainders = np.divmod(np.diff(offsets), capacity)
        doc_indices = np.arange(len(chunk)).repeat(full_piece_counts + 1)
        piece_indices = (
            np.arange(len(doc_indices))
            - counts_to_offsets(full_piece_counts + 1)[doc_indices]
        )
        first_piece_lengths = remainders[doc_indices] + 1
        lengths = np.where(piece_indices == 0, first_piece_lengths, capacity)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": np.where(
                    piece_indices == 0,
                    0,
                    first_piece_lengths + (piece_indices - 1) * capacity,
                ),
                "length": lengths,
                "ids": to_binary_array(
                    ids, counts_to_offsets(lengths) * ID_TYPE.itemsize
                ).cast(pa.binary()),
            }
        )
