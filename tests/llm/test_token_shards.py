"""Tests for Simple-8b encoding and token shard files."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.llm.arrays import TOKEN_ID_DTYPE
from sensorlake.llm.simple8b import BLOCK, COUNTS, ESCAPE, PackedValues
from sensorlake.llm.token_shards import Shard, read_shards, write_shards
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT,
    EDGE_CASE_TEXTS,
    generate_text,
    with_clashing_columns,
)

RUNS = st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=8)


@settings(deadline=None, database=None)
@given(RUNS, st.data())
def test_arbitrary_slices_round_trip(runs, data):
    rng = np.random.default_rng(0)
    values = [
        value for bits, count in runs for value in rng.integers(1 << bits, size=count)
    ]
    packed = PackedValues.of(np.array(values, TOKEN_ID_DTYPE))
    start, end = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert packed.between(0, len(values)).tolist() == values
    assert packed.between(start, end).tolist() == values[start:end]


@pytest.mark.parametrize("selector, count", list(enumerate(COUNTS.tolist())))
def test_each_selector_fills_one_word(selector, count):
    max_value = min((1 << 60 // count) - 1, ESCAPE - 1)
    [word] = PackedValues.of(np.full(count, max_value, TOKEN_ID_DTYPE)).words.tolist()
    assert word == selector << 60 | sum(
        max_value << n * (60 // count) for n in range(count)
    )


def test_large_values_are_escaped_and_words_do_not_span_blocks():
    packed = PackedValues.of(
        np.array([0] * BLOCK + [5, 2**32 - 1, ESCAPE, 6], TOKEN_ID_DTYPE)
    )
    assert packed.words[-1] == 12 << 60 | 6 << 45 | ESCAPE << 30 | ESCAPE << 15 | 5
    assert packed.escapes.tolist() == [2**32 - 1, ESCAPE]
    assert (packed.block_words.tolist(), packed.block_escapes.tolist()) == (
        [0, 6, 7],
        [0, 0, 2],
    )


def test_shards_contain_all_documents_in_order(spark, tmp_path, tokenizer, library_ids):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 700_000), "last"], -3),
        (5, EDGE_CASE_TEXTS[8]),
    ]
    docs = with_clashing_columns(
        make_df(spark, [*reversed(rows), (None, "nameless")], DOCUMENT)
    )
    write_shards(docs, str(tmp_path), tokenizer, end_id=2)

    expected = sorted((doc_id, [*library_ids(text), 2]) for doc_id, text in set(rows))
    offsets = accumulate((len(ids) for _, ids in expected), initial=0)
    assert_same_rows(
        read_shards(spark, str(tmp_path)),
        [
            (doc_id, offset, len(ids), np.array(ids, TOKEN_ID_DTYPE).tobytes())
            for (doc_id, ids), offset in zip(expected, offsets)
        ],
    )

    shard_contents = [
        file.read_bytes() for file in sorted(tmp_path.glob("shards/part-*"))
    ]
    assert len(shard_contents) > 1
    assert expected == [
        (doc_id, shard.document(index).tolist())
        for shard in map(Shard.from_bytes, shard_contents)
        for index, doc_id in enumerate(shard.doc_ids)
    ]
    with pytest.raises(ValueError, match="not a complete"):
        Shard.from_bytes(shard_contents[0][:-1])
