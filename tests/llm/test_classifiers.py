"""Tests for the language and quality models: held-out accuracy, label leakage and edge cases."""

import statistics

import pytest
from pyspark.sql.functions import col, crc32, when

from sensorlake.llm import jobs
from sensorlake.llm.language_id import LanguageModel
from sensorlake.llm.quality import QualityModel
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

LABELLED = {"text": "string", "lang": "string"}
LABEL = {"doc_id": "bigint", "quality": "bigint"}


def collect_column_in_order(spark, texts, column):
    rows = (
        with_clashing_columns(documents(spark, texts))
        .select("doc_id", column)
        .collect()
    )
    return [value for _, value in sorted(rows)]


def generate_plain_text(seed, num_words=None):
    return generate_text(seed, num_words or 40 + 5 * seed, vocabulary=300)


def generate_noisy_text(seed):
    return generate_plain_text(seed).upper().replace(" ", "!! ")


def test_language_model_is_accurate_on_held_out_data(spark, fleet_dir):
    predictions = jobs.predicted_languages(spark, fleet_dir)
    rows = predictions.join(jobs.table(spark, fleet_dir), "doc_id").collect()
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        statistics.mean(row.lang_pred == row.lang for row in rows if row.held_out)
        > 0.98
    )


def test_language_model_prefers_known_words_and_backs_off_to_characters(spark):
    rows = [("kala kalama lakama makala", "k")] * 2 + [
        ("zumu muzu kalaka", "z"),
        ("qqq", None),
    ]
    model = LanguageModel.fit(
        with_clashing_columns(make_df(spark, [*rows, (None, "n")], LABELLED))
    )
    texts = [
        "KALAKA!",
        "kalamaka",
        "zumuzu",
        "uuu",
        "qqq",
        "zumu " * 500_000,
        "12 ?",
        "",
        None,
    ]
    predictions = collect_column_in_order(spark, texts, model.predict("text"))
    assert [pred.lang for pred in predictions] == [*"zkzzkz", "und", "und", "und"]
    assert [pred.score for pred in predictions[4:]] == [0.5, 1.0, 0.0, 0.0, 0.0]
    assert all(
        0 <= pred.score <= 1
        for pred in collect_column_in_order(
            spark, EDGE_CASE_TEXTS, model.predict("text")
        )
    )


def test_language_is_undetermined_without_training_text(spark):
    model = LanguageModel.fit(make_df(spark, [("123", "digits")], LABELLED))
    assert collect_column_in_order(spark, ["words"], model.predict("text")) == [
        ("und", 0.0)
    ]


def test_quality_model_is_accurate_and_calibrated_on_held_out_data(spark, fleet_dir):
    scores = jobs.quality_scores(spark, fleet_dir).where("held_out")
    rows = scores.join(jobs.table(spark, fleet_dir, "labels"), "doc_id").collect()
    for quality in (0, 1):
        assert (
            statistics.mean(
                r.predicted == quality for r in rows if r.quality == quality
            )
            > 0.85
        )
    assert statistics.mean((row.score - row.quality) ** 2 for row in rows) < 0.03


def test_held_out_labels_do_not_leak_into_predictions(spark, fleet_dir, tmp_path):
    split_hash = crc32(col("doc_id").cast("string"))
    overrides_by_table = {
        "documents": {"lang": when(split_hash % 4 == 2, "xx").otherwise(col("lang"))},
        "labels": {"quality": when(split_hash % 3 == 1, 0).otherwise(col("quality"))},
    }
    for name, overrides in overrides_by_table.items():
        relabelled = jobs.table(spark, fleet_dir, name).withColumns(overrides)
        relabelled.write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.predicted_languages, jobs.quality_scores):
        assert_same_rows(job(spark, str(tmp_path)), job(spark, fleet_dir).collect())


def test_quality_model_preserves_good_rows_and_scores_edge_cases(spark):
    texts = [
        generate_plain_text(n) if n % 4 else generate_noisy_text(n) for n in range(80)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(80)] * 2 + [
        (None, 0),
        (1, None),
        (99, 0),
    ]
    model = QualityModel.fit(
        with_clashing_columns(documents(spark, texts)),
        make_df(spark, labels, LABEL),
        15,
    )
    good_rows = [(1, generate_plain_text(100))] * 2 + [
        (None, generate_plain_text(101, 300_000)),
        (3, None),
    ]
    docs, expected = (
        with_clashing_columns(make_df(spark, rows, DOCUMENT))
        for rows in ([*good_rows, (4, generate_noisy_text(102))], good_rows)
    )
    assert_same_rows(model.keep_good(docs), expected.collect())
    scores = collect_column_in_order(spark, EDGE_CASE_TEXTS, model.score("text"))
    assert scores[:2] == [0.75, 0.75] and all(0 <= score <= 1 for score in scores)


@pytest.mark.parametrize(
    "labels, score", [([], 1.0), ([(0, 1)], 1.0), ([(0, 0), (1, 0)], 0.0)]
)
def test_quality_score_falls_back_to_prior_when_a_class_is_missing(
    spark, labels, score
):
    model = QualityModel.fit(
        documents(spark, ["a", "b"]), make_df(spark, labels, LABEL)
    )
    assert collect_column_in_order(spark, ["a", None], model.score("text")) == [
        score,
        score,
    ]
