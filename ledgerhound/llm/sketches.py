"""Word shingles and their bottom-k sketches, computed on executors."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

from ledgerhound.functions.shipping import register_pickle_by_value
from ledgerhound.llm.batches import (
    CodePoints,
    HashedTokens,
    split_batches,
    is_whitespace,
    mix64,
)

register_pickle_by_value(__name__)

BITMAP_BITS = 512


def shingles(text: str, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ``width``-word shingles, lowercasing ASCII letters only.

    A non-blank text with fewer than ``width`` words produces a single shingle.
    """
    words = text.encode().lower().split()
    return set(zip(*(words[start:] for start in range(min(width, len(words))))))


def shingle_hashes(texts: Sequence[str], width: int) -> list[np.ndarray]:
    """Return the 64-bit hashes of each text's `shingles`, in ascending order."""
    code_points = CodePoints.of([text.encode().lower().decode() for text in texts])
    words = code_points.words(~is_whitespace(code_points.codes))
    ngrams = words.grams(range(1, width))
    text_indices = np.arange(len(texts) + 1)
    word_offsets, ngram_offsets = (
        tokens.owners.searchsorted(text_indices).tolist() for tokens in (words, ngrams)
    )
    ngram_hashes = mix64(ngrams.hashes).view(np.int64)

    hash_sets = []
    for i in range(len(texts)):
        hashes = np.sort(ngram_hashes[ngram_offsets[i] : ngram_offsets[i + 1]])
        word_slice = slice(word_offsets[i], word_offsets[i + 1])
        if not len(hashes):
            text_words = HashedTokens(
                words.hashes[word_slice], words.owners[word_slice]
            )
            hashes = mix64(
                text_words.grams(range(1, len(text_words.hashes))).hashes
            ).view(np.int64)
        hash_sets.append(
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        )
    return hash_sets


def sketch_batches(
    width: int, size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute ``n_shingles``, a text ``digest`` and a ``sketch`` for each ``doc_id``.

    The sketch contains the ``size`` smallest hashes, each truncated to its upper 32 bits.
    """
    for chunk in split_batches(batches):
        texts = chunk["text"].to_pylist()
        hash_sets = shingle_hashes(texts, width)
        sketches = [(hashes[:size] >> 32).astype(np.int32) for hashes in hash_sets]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": [len(hashes) for hashes in hash_sets],
                "digest": [
                    hashlib.sha256(text.encode().lower()).digest() for text in texts
                ],
                "sketch": pa.array(sketches, pa.list_(pa.int32())),
            }
        )


def parity_bitmap(hashes: np.ndarray) -> np.ndarray:
    """Build a bitmap of `BITMAP_BITS` bits, packed as int64, where each hash toggles one bit."""
    flip_counts = np.bincount(hashes % BITMAP_BITS, minlength=BITMAP_BITS)
    return np.packbits(flip_counts % 2).view(np.int64)


def hash_batches(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column with its shingle ``hashes`` and their parity ``bitmap``."""
    list_type = pa.list_(pa.int64())
    for chunk in split_batches(batches):
        hash_sets = shingle_hashes(chunk["text"].to_pylist(), width)
        hashed = chunk.drop_columns("text").append_column(
            "hashes", pa.array(hash_sets, list_type)
        )
        yield hashed.append_column(
            "bitmap", pa.array(map(parity_bitmap, hash_sets), list_type)
        )


def verify_batches(
    width: int, threshold: Fraction, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Keep rows whose two ``texts`` have an exact shingle Jaccard similarity >= ``threshold``."""

    def meets_threshold(texts: pa.ListScalar) -> bool:
        left, right = (shingles(text, width) for text in texts.as_py())
        intersection_size = len(left & right)
        return intersection_size >= threshold * (
            len(left) + len(right) - intersection_size
        )

    for batch in batches:
        mask = pa.array(map(meets_threshold, batch["texts"]), pa.bool_())
        yield batch.drop_columns("texts").filter(mask)
