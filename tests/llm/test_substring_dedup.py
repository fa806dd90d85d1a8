"""Tests for seed-and-extend substring deduplication against a brute-force window lookup."""

import pytest
from pyspark.sql.functions import expr

from sensorlake.llm.substring_dedup import SubstringDedup
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT,
    documents,
    generate_overlapping_texts,
    generate_text,
    with_clashing_columns,
)


def report_by_brute_force(texts, size):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        words, removed_positions = (text or "").encode().split(), set()
        for i in range(len(words) - size + 1):
            if (window := tuple(words[i : i + size])) in seen:
                removed_positions.update(range(i, i + size))
            seen.add(window)
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, remaining_words, len(words), len(removed_positions)


@pytest.mark.parametrize(
    "size, crowd", [(20, 2048), (20, 10), (7, 1), (2, 2048), (1, 40)]
)
def test_removed_words_match_brute_force(spark, size, crowd):
    texts = generate_overlapping_texts(size + crowd)
    report = SubstringDedup(size, crowd).report(documents(spark, texts)).collect()
    result = [
        (doc_id, text.encode().split(), *counts) for doc_id, text, *counts in report
    ]
    assert_same_rows(result, report_by_brute_force(texts, size))


@pytest.mark.parametrize("crowd", [1, 2048])
def test_repeated_spans_are_maximal_and_reference_earlier_occurrence(spark, crowd):
    texts = ["x y a b c d e f z", "q a b c d e f r", "a b c", "s t u v s t u v s"]
    repeats = SubstringDedup(4, crowd).repeats(documents(spark, texts))
    spans = repeats.selectExpr("doc_id", "inline(spans)")
    assert_same_rows(spans, [(1, 1, 7, 0, 2), (3, 4, 9, 3, 0)])


def test_remove_repeats_preserves_whitespace_schema_and_unaffected_rows(spark):
    passage = generate_text(0, 50)
    long_text = generate_text(1, 300_000)
    unchanged_rows = [(1, f" one\n\n{passage}"), (4, None), (5, " "), (6, long_text)]
    rows = [
        *unchanged_rows,
        (2, f"two\t {passage}\n end "),
        (3, passage),
        (None, "x"),
        (7, f"{long_text} tail"),
    ]
    rows += [unchanged_rows[0], (7, "another text under one id")]
    expected_rows = [*unchanged_rows, (2, "two\t end "), (7, "tail")]
    docs, expected = (
        with_clashing_columns(make_df(spark, data, DOCUMENT))
        for data in (rows, expected_rows)
    )
    result = SubstringDedup().remove_repeats(docs)
    assert result.dtypes == docs.dtypes
    expected_n_chars = expr("if(doc_id IN (2, 7), string(length(text)), n_chars)")
    assert_same_rows(result, expected.withColumn("n_chars", expected_n_chars).collect())
