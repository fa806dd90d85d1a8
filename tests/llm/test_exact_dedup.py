"""Tests for exact deduplication, including hash collisions."""

import pytest
from pyspark.sql.functions import length

from sensorlake.llm import exact_dedup
from sensorlake.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    md5_bytes,
)
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import DOCUMENT, documents, with_clashing_columns

LONG_TEXT = "long " * 400_000


@pytest.fixture(autouse=True, params=[exact_dedup.CROWD, 1])
def crowd(request, monkeypatch):
    monkeypatch.setattr(exact_dedup, "CROWD", request.param)


@pytest.mark.parametrize("content_hash", [md5_bytes, lambda text: length(text) % 2])
def test_groups_only_byte_identical_texts(spark, content_hash):
    texts = [
        "a",
        "A",
        "a ",
        "a",
        None,
        "",
        "\xe9",
        "é",
        LONG_TEXT + "x",
        LONG_TEXT + "y",
        LONG_TEXT + "x",
    ]
    marked = mark_exact_duplicates(documents(spark, texts), content_hash=content_hash)
    groups = {0: (0, 2), 3: (0, 2), 4: (4, 2), 5: (4, 2), 8: (8, 2), 10: (8, 2)}
    expected = [
        (n, *groups.get(n, (n, 1)), n not in (3, 5, 10)) for n in range(len(texts))
    ]
    assert_same_rows(marked.drop("text"), expected)


def test_can_keep_largest_id_and_counts_duplicate_rows_once(spark):
    docs = make_df(
        spark,
        [(1, "a"), (1, "a"), (-2, "a"), (None, "a"), (3, "b"), (3, "a")],
        DOCUMENT,
    )
    assert_same_rows(
        mark_exact_duplicates(with_clashing_columns(docs), keep="largest"),
        [(1, "a", 1, 2, True), (-2, "a", 1, 2, False), (3, "b", 3, 1, True)],
    )


def test_drop_duplicates_keeps_one_row_per_text_with_all_columns(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (None, "c"), (3, None), (4, "")]
    docs, expected = (
        make_df(spark, data, DOCUMENT) for data in (rows, [(1, "a"), (3, None)])
    )
    deduplicated = drop_exact_duplicates(with_clashing_columns(docs))
    assert deduplicated.dtypes == with_clashing_columns(docs).dtypes
    assert_same_rows(deduplicated, with_clashing_columns(expected).collect())


def test_skewed_hashes_are_isolated_with_broadcast_joins(unaided, capsys):
    mark_exact_duplicates(documents(unaided, ["copy"] * 300 + ["single"])).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if ", Left" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)
