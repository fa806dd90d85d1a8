"""Tests for prefix-doubling deduplication against brute-force window counts."""

import hashlib
from collections import Counter
from itertools import compress

import pytest

from sensorlake.llm import jobs, suffix_dedup
from sensorlake.llm.suffix_dedup import SuffixDedup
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
    def hash_windows(data):
        return (hash(data[i : i + size]) for i in range(len(data) - size + 1))

    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        window_hash for data in encoded.values() for window_hash in hash_windows(data)
    )
    for doc_id, data in encoded.items():
        keep_mask = bytearray(b"\1" * len(data))
        for i, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                keep_mask[i : i + size] = bytes(size)
        n_spans = (b"\1" + keep_mask).count(b"\1\0")
        yield doc_id, len(data), keep_mask.count(0), n_spans, bytes(
            compress(data, keep_mask)
        )


@pytest.mark.parametrize(
    "size, depth, crowd", [(200, 50, 4096), (100, 12, 20), (37, 1, 4096), (16, 16, 1)]
)
def test_removed_bytes_match_brute_force(spark, size, depth, crowd):
    texts = generate_overlapping_texts(size)
    report = SuffixDedup(size, depth, crowd).report(documents(spark, texts))
    assert_same_rows(report, report_by_brute_force(texts, size))


def test_job_matches_brute_force_on_generated_documents(spark, fleet_dir):
    texts = dict(jobs.table(spark, fleet_dir).select("doc_id", "text").collect())
    reference_rows = report_by_brute_force(texts, 200)
    expected = [
        (*counts, hashlib.sha256(remaining_bytes).hexdigest())
        for *counts, remaining_bytes in reference_rows
    ]
    assert_same_rows(jobs.repeated_bytes(spark, fleet_dir), expected)


def test_matches_may_overlap_but_never_cross_document_boundaries(spark):
    texts = ["ab", "cd", "xabcdy", "zzzzz", "qqqq", "1wxyz2wxyz", "wxy"]
    assert_same_rows(
        SuffixDedup(4, 1).report(documents(spark, texts)).where("n_removed > 0"),
        [(3, 5, 5, 1, b""), (5, 10, 8, 2, b"12")],
    )


def test_handles_long_texts_nulls_duplicate_rows_and_extra_columns(spark):
    long_text = generate_text(0, 200_000)
    unique_text = generate_text(1, 100)
    rows = [
        (1, f"<{long_text}"),
        (2, f"{long_text}>"),
        (3, unique_text),
        (3, unique_text),
        (None, unique_text),
        (4, None),
    ]
    rows += [(2, "another text under one id")]
    size = len(long_text)
    unchanged_row = (3, len(unique_text), 0, 0, unique_text.encode())
    assert_same_rows(
        SuffixDedup().report(with_clashing_columns(make_df(spark, rows, DOCUMENT))),
        [(1, size + 1, size, 1, b"<"), (2, size + 1, size, 1, b">"), (4, 0, 0, 0, b"")]
        + [unchanged_row],
    )


def test_ranking_avoids_skew_at_common_passage_boundaries(spark, monkeypatch):
    original_rank = suffix_dedup._ranks_within
    max_group_sizes = []

    def measure_and_rank(distinct_df, group_cols, *args):
        max_group_sizes.append(
            distinct_df.groupBy(*group_cols).count().agg({"count": "max"}).first()[0]
        )
        return original_rank(distinct_df, group_cols, *args)

    monkeypatch.setattr(suffix_dedup, "_ranks_within", measure_and_rank)
    texts = {
        n: f"{generate_text(2 * n, 20)} {generate_text(-1, 40)} {generate_text(2 * n + 1, 20)}"
        for n in range(1, 600)
    }
    report = SuffixDedup(crowd=100).report(documents(spark, texts))
    assert_same_rows(report, report_by_brute_force(texts, 200))
    assert max(max_group_sizes) <= 100
