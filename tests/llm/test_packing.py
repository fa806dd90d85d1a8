"""Tests that sequence packing places every token exactly once with little padding."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.llm.arrays import TOKEN_ID_DTYPE
from sensorlake.llm.packing import find_best_fill, pack_sequences, assemble_sequences
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import with_clashing_columns

TOKENISED = {"doc_id": "bigint", "ids": "binary"}


def ids_of(doc_id, length):
    return (np.arange(length) + 1_000 * doc_id).astype(TOKEN_ID_DTYPE).tobytes()


def make_tokenised_df(spark, lengths):
    rows = [(doc_id, ids_of(doc_id, length)) for doc_id, length in enumerate(lengths)]
    return make_df(spark, rows, TOKENISED).repartition(3)


def check_contiguous_and_sum_lengths(pieces, key_col, offset_col):
    """Assert that each key's pieces are contiguous from 0 and return the total length per key."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        assert piece[offset_col] == lengths[piece[key_col]] and piece.length > 0
        lengths[piece[key_col]] += piece.length
    return lengths


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 3), max_size=5),
    st.integers(0, 60),
)
def test_best_fill_matches_brute_force(counts, capacity):
    choices = product(*(range(count + 1) for count in counts.values()))
    totals = (
        sum(length * n_used for length, n_used in zip(counts, choice))
        for choice in choices
    )
    best_fill = find_best_fill(counts, capacity)
    assert best_fill <= Counter(counts)
    assert sum(best_fill.elements()) == max(
        total for total in totals if total <= capacity
    )


@pytest.mark.parametrize(
    "lengths",
    [
        [int(random.Random(n).lognormvariate(4, 1.2)) + 1 for n in range(2_000)],
        [75] * 500,
        [1, 127, 128, 129, 256, 300_000] + [32] * 900,
    ],
    ids=["varied", "unfit", "edges"],
)
def test_each_token_is_packed_once_with_little_padding(spark, lengths):
    pieces = pack_sequences(make_tokenised_df(spark, lengths), window=128).collect()
    assert check_contiguous_and_sum_lengths(pieces, "doc_id", "start") == dict(
        enumerate(lengths)
    )
    for piece in pieces:
        assert (
            piece.ids
            == ids_of(piece.doc_id, piece.start + piece.length)[4 * piece.start :]
        )
        assert piece.doc_tokens == lengths[piece.doc_id]
    seq_lengths = check_contiguous_and_sum_lengths(pieces, "sequence_id", "offset")
    assert (
        sorted(seq_lengths) == list(range(len(seq_lengths)))
        and max(seq_lengths.values()) <= 128
    )
    assert sum(length < 127 for length in seq_lengths.values()) <= 1


def test_uses_fewer_sequences_than_first_fit_without_splitting_tails(spark):
    pieces = pack_sequences(
        make_tokenised_df(spark, [5, 4, 3, 3, 3, 2]), window=10, max_slack=1
    )
    assert_same_rows(
        pieces.select("sequence_id", "offset", "length"),
        [(0, 0, 5), (0, 5, 2), (0, 7, 3), (1, 0, 4), (1, 4, 3), (1, 7, 3)],
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    pieces = pack_sequences(
        make_tokenised_df(spark, [7, 8, 9, 1]), window=10, max_slack=1
    )
    assert_same_rows(
        assemble_sequences(pieces, window=10, pad_id=0),
        [
            (0, ids_of(2, 9) + ids_of(3, 1), 10, [0, 9]),
            (1, ids_of(1, 8), 8, [0]),
            (2, ids_of(0, 7) + bytes(12), 7, [0]),
        ],
    )


def test_handles_nulls_duplicate_rows_and_extra_columns(spark):
    rows = [
        (1, ids_of(1, 3)),
        (1, ids_of(1, 3)),
        (None, ids_of(0, 2)),
        (2, None),
        (3, b""),
    ]
    pieces = pack_sequences(
        with_clashing_columns(make_df(spark, rows, TOKENISED)), window=8
    )
    assert_same_rows(
        pieces.select("doc_id", "sequence_id", "offset"),
        [(1, 0, 0), (1, 0, 3), (None, 0, 6)],
    )
