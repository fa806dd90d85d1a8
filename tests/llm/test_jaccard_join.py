"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from sensorlake.llm.jaccard_join import JaccardJoin
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT,
    reference_connected_components,
    documents,
    generate_overlapping_texts,
    generate_text,
    with_clashing_columns,
)


def make_shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def reference_jaccard_pairs(shingle_sets, percent):
    for (left_id, x), (right_id, y) in combinations(sorted(shingle_sets.items()), 2):
        if x and 100 * len(x & y) >= percent * len(x | y):
            yield left_id, right_id, len(x & y) / len(x | y)


def generate_near_duplicates(seed, count):
    """Generate texts by replacing, inserting or deleting at most one word of an earlier text."""
    rng = random.Random(seed)
    texts = [generate_text(0, 30).split(), generate_text(1, 90).split()]
    while len(texts) < count:
        words = list(rng.choice(texts))
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_text(
            rng.random(), rng.randrange(2), 5
        ).split()
        texts.append(words)
    return dict(enumerate(map(" ".join, texts)))


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80), (1, 50), (2, 100)])
def test_components_match_brute_force(spark, words, percent):
    texts = generate_overlapping_texts(words) | generate_near_duplicates(percent, 200)
    shingle_sets = {
        doc_id: make_shingles(text, words) for doc_id, text in texts.items()
    }
    component_ids = reference_connected_components(
        shingle_sets,
        (pair[:2] for pair in reference_jaccard_pairs(shingle_sets, percent)),
    )
    result = JaccardJoin(words, percent, sets_per_slice=7).components(
        documents(spark, texts)
    )
    assert_same_rows(
        result,
        [
            (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
            for doc_id in shingle_sets
        ],
    )


def test_links_include_all_similar_pairs_of_distinct_shingle_sets(spark):
    texts = generate_near_duplicates(1, 150)
    shingle_sets = {
        doc_id: frozenset(make_shingles(text, 5)) for doc_id, text in texts.items()
    }
    set_ids = {shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())}
    links, members = JaccardJoin(hash_orders=3).links(documents(spark, texts))
    assert_same_rows(
        members,
        [
            (doc_id, set_ids[shingles], len(shingles))
            for doc_id, shingles in shingle_sets.items()
        ],
    )
    assert_same_rows(
        links,
        reference_jaccard_pairs(
            {set_id: shingles for shingles, set_id in set_ids.items()}, 80
        ),
    )


def test_threshold_is_inclusive_and_only_ascii_is_lowercased(spark):
    words = generate_text(0, 20).split()
    texts = [
        " ".join(words),
        "\n".join(words[:17]).upper(),
        " ".join(words[4:]),
        "\xc9",
        "\xe9",
    ]
    result = JaccardJoin(shingle_words=1, percent=85).components(
        documents(spark, texts)
    )
    assert_same_rows(result, [(0, 20, 0), (1, 17, 0), (2, 16, 2), (3, 1, 3), (4, 1, 4)])


def test_verified_pair_count_is_linear_for_large_near_duplicate_groups(
    spark, monkeypatch
):
    original_verify = JaccardJoin._verified
    pair_counts = []

    def count_and_verify(join, pairs, shingle_sets):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs, shingle_sets)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    docs = documents(
        spark, [f"{generate_text(0, 100)} visitor{n}" for n in range(1_000)]
    )
    assert_same_rows(
        JaccardJoin().components(docs).select("component_id").distinct(), [(0,)]
    )
    assert sum(pair_counts) < 2_000

    # The outlier is the centre for both groups' only token, but is too long to match any member.
    other_group = {n: f"{generate_text(1, 100)} guest{n}" for n in range(2_000, 3_500)}
    outlier = {-1: f"{generate_text(0, 100)} {generate_text(1, 100)}"}
    docs = docs.union(documents(spark, other_group | outlier))
    result = JaccardJoin(shingle_words=1, sets_per_slice=50).components(docs)
    assert_same_rows(
        result.groupBy("component_id").count(), [(-1, 1), (0, 1_000), (2_000, 1_500)]
    )
    assert sum(pair_counts[2:]) < 5 * docs.count()


def test_deduplication_keeps_one_full_row_per_group(spark):
    long_text = generate_text(0, 200_000)
    expected_rows = [(1, long_text), (3, None), (4, None), (5, " ")]
    rows = [*expected_rows, (1, long_text), (2, long_text + " more"), (None, long_text)]
    docs, expected = (
        with_clashing_columns(make_df(spark, data, DOCUMENT))
        for data in (rows, expected_rows)
    )
    result = JaccardJoin().drop_near_copies(docs)
    assert result.dtypes == docs.dtypes
    assert_same_rows(result, expected.collect())


def test_dissimilar_templated_texts_are_not_candidate_pairs(spark, monkeypatch):
    """Two texts from one 85-word template match if they add at most 21 words in total."""
    original_filter = JaccardJoin._plausible
    candidate_counts = []

    def count_and_filter(join, candidates):
        candidate_counts.append(candidates.count())
        return original_filter(join, candidates)

    def fill_template(prefix, doc_ids, n_added):
        template = [f"{prefix}{n}" for n in range(85)]
        return {
            doc_id: " ".join(template + [f"{doc_id}.{n}" for n in range(n_added)])
            for doc_id in doc_ids
        }

    monkeypatch.setattr(JaccardJoin, "_plausible", count_and_filter)
    dissimilar = fill_template("form", range(1_000), 11) | fill_template(
        "letter", range(1_000, 2_000), 20
    )
    similar = fill_template("letter", range(2_000, 3_000), 2) | fill_template(
        "letter", [3_000], 19
    )
    result = JaccardJoin(shingle_words=1).components(
        documents(spark, dissimilar | similar)
    )
    expected = [(n, n) for n in dissimilar] + [(n, 2_000) for n in similar]
    assert_same_rows(result.select("doc_id", "component_id"), expected)
    assert sum(candidate_counts) < 4 * len(expected)
