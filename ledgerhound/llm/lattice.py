"""The lattice of all segmentations of words into the pieces of a SentencePiece vocabulary.

Nodes are byte positions in the words and arcs are pieces. No piece crosses a word boundary, so a
text's lattice is the concatenation of its words' lattices, and each distinct word's lattice only
needs to be built once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from ledgerhound.functions.shipping import register_pickle_by_value
from ledgerhound.llm.batches import flatten_bytes, counts_to_offsets

register_pickle_by_value(__name__)

SPACE_MARKER = "▁"


class Vocabulary:
    """A model's pieces as UTF-8 with plain spaces, their log weights and a trie for lookups.

    A unigram model's scores are log probabilities. A BPE model has merge ranks instead, which are
    treated as frequency ranks and converted to probabilities using Zipf's law.
    """

    def __init__(self, model: bytes):
        self.processor = processor = SentencePieceProcessor(model_proto=model)
        self.fallback = np.full(256, -1)
        surfaces, normal_ids = [], []
        for piece_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self.fallback[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE_MARKER, " ").encode())
                normal_ids += [] if processor.is_unused(piece_id) else [piece_id]
        if self.fallback.min() < 0 or any(
            re.search(b"[^ ] ", surfaces[i]) for i in normal_ids
        ):
            raise ValueError(
                "The model must have byte fallback and no pieces that span words"
            )
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.lengths = np.array([len(surface) for surface in surfaces], np.int16)
        self.prefix = self.normalize("a").removesuffix(b"a")

        scores = np.array([processor.get_score(piece_id) for piece_id in normal_ids])
        if np.array_equal(scores, scores.round()):
            frequencies = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(frequencies / frequencies.sum())
        self.weights = np.full(len(surfaces), scores.min())
        self.weights[normal_ids] = scores
        self._build_trie({surfaces[piece_id]: piece_id for piece_id in normal_ids})

    def _build_trie(self, piece_to_id: dict[bytes, int]) -> None:
        prefixes = {
            piece[:end] for piece in piece_to_id for end in range(1, len(piece) + 1)
        }
        sorted_prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        states = {prefix: state for state, prefix in enumerate([b"", *sorted_prefixes])}
        # This order keeps the edge keys sorted and makes each edge's index its target state.
        self._edges = np.array(
            [-1, *(states[p[:-1]] << 8 | p[-1] for p in sorted_prefixes)], np.int32
        )
        self.piece_of_state = np.array(
            [piece_to_id.get(prefix, -1) for prefix in states], np.int32
        )

    def follow(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each trie state by one byte, returning -1 if there is no edge. The root is 0."""
        edge_keys = states << 8 | next_bytes
        next_states = np.searchsorted(self._edges, edge_keys).astype(np.int32)
        return np.where(
            self._edges.take(next_states, mode="clip") == edge_keys, next_states, -1
        )

    def normalize(self, text: str) -> bytes:
        """Apply the model's text normalization, which usually adds a leading space."""
        return self.processor.normalize(text).replace(SPACE_MARKER, " ").encode()

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode the id sequences delimited by ``offsets``, replacing invalid UTF-8 with U+FFFD."""
        data, piece_offsets = flatten_bytes(self.surfaces.take(ids))
        text_offsets = piece_offsets[offsets].tolist()
        return [
            data[start:end].tobytes().removeprefix(self.prefix).decode(errors="replace")
            for start, end in zip(text_offsets, text_offsets[1:])
        ]


@dataclass(frozen=True)
class Lattice:
    """Arcs grouped by source node, longest first, with their transition probabilities."""

    first_arc: np.ndarray
    arc_count: np.ndarray
    piece: np.ndarray
    length: np.ndarray
    target: np.ndarray
    """The node at which an arc ends; -1 at the end of its word."""
    log_chance: np.ndarray
    log_other: np.ndarray
    """The log probability of taking any other arc from the same node."""
    beyond: np.ndarray
    """The total probability of the subsequent arcs from the same node; 0 for the last arc."""

    @classmethod
    def of(cls, words: pa.Array, vocabulary: Vocabulary, alpha: float) -> Lattice:
        """Build the lattice for ``words``.

        A path's weight is the product of its pieces' probabilities, raised to the power ``alpha``.
        """
        data, word_offsets = flatten_bytes(words)
        remaining_bytes = (
            word_offsets[1:].repeat(np.diff(word_offsets)) - np.arange(len(data))
        ).astype(np.int32)
        nodes = np.argsort(remaining_bytes, kind="stable").astype(np.int32)
        counts, piece, target = _build_arcs(
            data, nodes, remaining_bytes[nodes], vocabulary
        )
        arc_offsets = counts_to_offsets(counts)

        # Backward pass: sum the weights of all paths from each node, starting at the word ends.
        backward_scores = np.zeros(len(data) + 1)
        log_prob = np.empty(len(piece))
        log_complement, tail_prob = np.empty((2, len(piece)), np.float32)
        level_offsets = counts_to_offsets(np.bincount(remaining_bytes)[1:]).tolist()
        for start, end in zip(level_offsets, level_offsets[1:]):
            arcs = slice(arc_offsets[start], arc_offsets[end])
            offsets = arc_offsets[start : end + 1] - arc_offsets[start]
            logits = (
                alpha * vocabulary.weights[piece[arcs]] + backward_scores[target[arcs]]
            )
            backward_scores[nodes[start:end]], log_prob[arcs], log_complement[arcs] = (
                _segmented_log_softmax(logits, offsets)
            )
            cumulative_prob = np.exp(log_prob[arcs]).cumsum()
            tail_prob[arcs] = (
                cumulative_prob[offsets[1:] - 1].repeat(counts[start:end])
                - cumulative_prob
            )

        first_arc = np.empty_like(nodes)
        arc_count = np.empty_like(counts)
        first_arc[nodes], arc_count[nodes] = arc_offsets[:-1], counts
        length = vocabulary.lengths.take(piece)
        return cls(
            first_arc,
            arc_count,
            piece,
            length,
            target,
            log_prob,
            log_complement,
            tail_prob,
        )

    def arcs_from(self, node: int) -> range:
        """Return the outgoing arcs of a node."""
        first = int(self.first_arc[node])
        return range(first, first + int(self.arc_count[node]))

    def walk(
        self, nodes: np.ndarray, offsets: np.ndarray, uniform_draws: np.ndarray
    ) -> np.ndarray:
        """Sample one path through each word, vectorized across words.

        The words start at ``nodes`` in the lattice and at ``offsets`` in the text.
        ``uniform_draws`` has one value per byte of the text. Returns the sampled arc that starts at
        each byte, or -1 if there is none.
        """
        sampled_arcs = np.full(len(uniform_draws), -1, np.int32)
        while len(nodes):
            arcs = self.first_arc.take(nodes)
            draws = uniform_draws.take(offsets)
            pending = np.flatnonzero(draws < self.beyond.take(arcs))
            while len(pending):
                arcs[pending] = next_arcs = arcs.take(pending) + 1
                pending = pending[draws.take(pending) < self.beyond.take(next_arcs)]
            sampled_arcs[offsets] = arcs
            targets = self.target.take(arcs)
            active = np.flatnonzero(targets >= 0)
            nodes, offsets = targets.take(active), (offsets + targets - nodes).take(
                active
            )
        return sampled_arcs


def _segmented_log_softmax(
    logits: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's log-sum-exp, and log(p) and log(1 - p) for its softmax values p.

    A segment's maximum is left out of the sum so that smaller terms are not lost to rounding.
    """
    starts, sizes = offsets[:-1], np.diff(offsets)
    maxima = np.maximum.reduceat(logits, starts)
    shifted = logits - maxima.repeat(sizes)
    exp_shifted = np.exp(shifted)
    is_max = shifted == 0
    residual_sums = np.add.reduceat(exp_shifted - is_max, starts) + (
        np.add.reduceat(is_max, starts) - 1
    )
    log_sums = np.log1p(residual_sums)
    with np.errstate(divide="ignore"):
        log_other_sums = np.log(residual_sums.repeat(sizes) + (1 - exp_shifted))
    return (
        maxima + log_sums,
        shifted - log_sums.repeat(sizes),
        log_other_sums - log_sums.repeat(sizes),
    )


def _build_arcs(
    data: np.ndarray,
    nodes: np.ndarray,
    remaining_bytes: np.ndarray,
    vocabulary: Vocabulary,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Traverse the trie from all nodes at once. Return per-node arc counts, pieces and targets."""
    node_indices = np.arange(len(nodes), dtype=np.int32)
    lead_bytes = data[nodes]
    char_lengths = (
        1
        + (lead_bytes >= 0xC0).astype(np.int8)
        + (lead_bytes >= 0xE0)
        + (lead_bytes >= 0xF0)
    )
    needs_fallback = np.ones(len(nodes), bool)

    matches = []
    active = node_indices
    states = np.zeros_like(node_indices)
    length = 0
    while len(active):
        states = vocabulary.follow(states, data.take(nodes.take(active) + length))
        length += 1
        active = active[states >= 0]
        states = states[states >= 0]
        piece_ids = vocabulary.piece_of_state.take(states)
        matched_indices = active[piece_ids >= 0]
        matches.append((matched_indices, piece_ids[piece_ids >= 0], length))
        needs_fallback[
            matched_indices[char_lengths.take(matched_indices) == length]
        ] = False
        has_more_bytes = remaining_bytes.take(active) > length
        active = active[has_more_bytes]
        states = states[has_more_bytes]
    # Use byte fallback for characters that have no piece of their own.
    matches.insert(
        0,
        (
            node_indices[needs_fallback],
            vocabulary.fallback[lead_bytes[needs_fallback]],
            1,
        ),
    )

    counts = np.zeros(len(nodes), np.int16)
    for sources, _, _ in matches:
        counts[sources] += 1
    write_offsets = counts_to_offsets(counts)
    piece = np.empty(write_offsets[-1], np.int32)
    target = np.empty(write_offsets[-1], np.int32)
    for sources, piece_ids, length in reversed(matches):
        slots = write_offsets.take(sources)
        write_offsets[sources] = slots + 1
        piece[slots] = piece_ids
        target[slots] = np.where(
            remaining_bytes.take(sources) > length, nodes.take(sources) + length, -1
        )
    return counts, piece, target
