"""Tests that token ids match the tokenizer's and that sequence packing is near-optimal."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerhound.llm.bin_packing import (
    best_fit_decreasing,
    find_best_patterns,
    plan_bins,
)
from ledgerhound.llm.packing import assemble_sequences, pack_pieces
from ledgerhound.llm.tokenizing import DEFAULT_TOKENIZER, ID_TYPE, tokenize_and_split
from tests.building import table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


@settings(max_examples=25, deadline=None, database=None)
@given(st.lists(st.integers(0, 10**12) | st.integers(0, 3), min_size=1, max_size=20))
def test_plan_allocates_one_slot_per_item(counts):
    plan = plan_bins(np.array([0, *counts]))
    slot_counts = Counter()
    for pattern, num_bins in plan.items():
        assert 0 < sum(pattern) <= len(counts)
        for length in pattern:
            slot_counts[length] += num_bins
    assert slot_counts == Counter(dict(enumerate(counts, start=1)))


def test_plan_is_near_optimal_where_best_fit_is_not():
    histogram = np.zeros(101, int)
    histogram[[51, 27, 26, 23]] = 600, 600, 600, 1_200
    assert best_fit_decreasing(histogram, Counter()).total() == 1_100
    assert plan_bins(histogram).total() <= 901


def test_knapsack_finds_best_pattern_for_each_length():
    prices = np.zeros(11)
    prices[[3, 4, 6]] = 0.2, 0.45, 0.5
    assert find_best_patterns(prices, [3, 4, 6]) == [(4, 3, 3), (6, 4), (6, 4)]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_piece_token_ids_match_tokenizer(spark, name):
    fragments = [
        " ",
        " ",
        "\n",
        "\t",
        " ",
        "'s",
        "'",
        "a",
        "Zé",
        "7",
        ",",
        ".",
        "!",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n % 40)) for n in range(1_500)),
    ]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    ids_by_doc = defaultdict(list)
    for row in (
        tokenize_and_split(make_documents(spark, texts), 8, 2, path)
        .orderBy("piece")
        .collect()
    ):
        assert (
            row.start == len(ids_by_doc[row.doc_id]) and len(row.ids) == 4 * row.length
        )
        assert row.length == 8 or (row.piece == 0 and 0 < row.length < 8)
        ids_by_doc[row.doc_id] += np.frombuffer(row.ids, ID_TYPE).tolist()
    for doc_id, text in enumerate(texts):
        assert ids_by_doc[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]


def assert_valid_packing(packed, capacity: int) -> int:
    """Assert that the sequences are well formed and return the sequence count."""
    seq_lengths = Counter()
    for row in packed.orderBy("offset").collect():
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= capacity
    )
    return len(seq_lengths)


@pytest.mark.usefixtures("tiny_slices")
def test_packing_is_near_optimal_with_skewed_lengths(spark):
    rng = random.Random(0)
    lengths = [
        n
        for split in rng.choices(range(25, 64), k=1_000)
        for n in (40, split, 88 - split)
    ]
    packed = pack_pieces(
        table(spark, [(i, 0, n) for i, n in enumerate(lengths)], PIECES_SCHEMA), 128
    )
    assert packed.count() == len(lengths)
    assert assert_valid_packing(packed, 128) <= 1_005


def test_sequences_contain_pieces_at_recorded_offsets(spark):
    pieces = tokenize_and_split(
        make_documents(spark, [generate_text(i, i) for i in range(40)]), 32, 2
    )
    expected = {(row.doc_id, row.piece): row.ids for row in pieces.collect()}
    actual = {
        (part.doc_id, part.piece): row.ids[4 * part.offset :][: 4 * part.length]
        for row in assemble_sequences(pack_pieces(pieces, 32)).collect()
        for part in row.pieces
    }
    assert actual == expected


def test_packs_all_edge_case_rows(spark):
    pieces = tokenize_and_split(make_edge_case_documents(spark), 1024, 2)
    packed = pack_pieces(with_conflicting_columns(pieces), 1024)
    assert_valid_packing(packed, 1024)
    assert Counter(packed.select(pieces.columns).collect()) == Counter(pieces.collect())
    assert (
        pack_pieces(tokenize_and_split(make_documents(spark, []), 8, 2), 8).count() == 0
    )


def test_rejects_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            table(
                spark, [(1, 0, 9), (2, 0, 0), (3, 0, None), (4, 0, 8)], PIECES_SCHEMA
            ),
            8,
        )
