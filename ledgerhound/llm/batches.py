"""NumPy helpers for vectorized processing of text batches within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerhound.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Small enough for the arrays derived from a chunk to fit in the CPU cache.
CHUNK_BYTES = 128 * 1024
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Split a sequence into index ranges with a total size of about ``limit`` each.

    A range may exceed ``limit``, but by less than the size of its last item.
    """
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return list(zip(starts, [*starts[1:], len(sizes)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches at row boundaries into chunks with about ``limit`` bytes of ``text``."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + 16
        for start, end in split_ranges_by_size(sizes, limit):
            yield batch.slice(start, end - start)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def is_whitespace(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the code points, or UTF-8 bytes, that are ASCII whitespace."""
    return (codes == 32) | ((codes >= 9) & (codes <= 13))


@dataclass(frozen=True)
class HashedTokens:
    """Ordered word or n-gram hashes for a batch of texts, each with its source text's index."""

    hashes: np.ndarray
    owners: np.ndarray

    def grams(self, offsets: Sequence[int]) -> HashedTokens:
        """Hash n-grams of each token and those at the ascending ``offsets`` in the same text."""
        count = max(len(self.hashes) - offsets[-1], 0) if offsets else len(self.hashes)
        hashes = self.hashes[:count]
        same_text = slice(None)
        for offset in offsets:
            hashes = mix64(
                hashes * ODD_MULTIPLIER
                + self.hashes[offset:][:count]
                + np.uint64(offset)
            )
            same_text = self.owners[:count] == self.owners[offset:][:count]
        return HashedTokens(hashes[same_text], self.owners[:count][same_text])

    def buckets(self, bits: int) -> np.ndarray:
        """Map the hashes to bucket indices in a table of ``2 ** bits`` entries."""
        return (self.hashes >> np.uint64(64 - bits)).view(np.int64)


@dataclass(frozen=True)
class CodePoints:
    """A batch of texts as one code point array, each text padded with a space on both sides."""

    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> CodePoints:
        """Pad and concatenate the texts."""
        joined = "".join(f" {text} " for text in texts).encode("utf-32-le")
        return cls(
            np.frombuffer(joined, "<u4"),
            counts_to_offsets([len(text) + 2 for text in texts]),
        )

    def words(
        self, word_mask: np.ndarray, prefix_length: int | None = None
    ) -> HashedTokens:
        """Hash each word, or only its first ``prefix_length`` characters.

        A word is a run of true values in ``word_mask``, which must be false for spaces.
        """
        boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]
        word_offsets = counts_to_offsets(lengths)[:-1]
        positions = np.arange(lengths.sum()) - np.repeat(word_offsets, lengths) + 1
        char_hashes = mix64((positions << 21 | self.codes[word_mask]).view(np.uint64))
        if prefix_length:
            char_hashes *= positions <= prefix_length
        text_indices = np.searchsorted(self.offsets, starts, side="right") - 1
        return HashedTokens(np.add.reduceat(char_hashes, word_offsets), text_indices)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of an Arrow string or binary array."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class WordBatch:
    """Texts split losslessly into dictionary-encoded words, to process each distinct word once."""

    distinct: pa.Array
    indices: np.ndarray
    """For each word in order, its index in ``distinct``."""
    places: np.ndarray
    """The byte offsets of the words in the concatenated texts."""
    first_of_text: np.ndarray
    """The offsets of the texts in the word sequence."""

    @classmethod
    def of(
        cls, texts: pa.Array, is_word_start: Callable[[np.ndarray], np.ndarray]
    ) -> WordBatch:
        """Split before each byte flagged by ``is_word_start``, except the last byte of a text.

        The predicate may therefore depend on both the previous and the next byte.
        """
        data, offsets = flatten_bytes(texts)
        is_boundary = np.append(is_word_start(data), True)
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        encoded = to_binary_array(data, word_offsets).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_offsets,
            word_offsets.searchsorted(offsets),
        )
