"""Score text quality by comparing compression with dictionaries trained on good and bad examples."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    substring,
    xxhash64,
)

from sensorlake.llm.arrays import RaggedArray, columns
from sensorlake.llm.frames import text_or_empty, scratch_tables, get_document_texts

# Texts are compressed in chunks. A long text would otherwise act as its own dictionary.
CHUNK_BYTES = 1024

# Fixed overhead of a zstandard frame, subtracted because it carries no signal about the text.
_FRAME_OVERHEAD_BYTES = 9

# Additive smoothing for the size ratios, so that very short texts give only a weak signal.
_NEUTRAL_BYTES = 256

_COMPRESSION_LEVEL = 3
_RIDGE_PENALTY = 0.05


@dataclass(frozen=True)
class CompressionDictionaries:
    """A pair of zstandard dictionaries, one trained on bad text and one on good text."""

    bad: bytes
    good: bytes

    @classmethod
    def of(cls, examples_df: DataFrame, size: int) -> Self:
        """Build both dictionaries from texts labelled with a `quality` column."""
        return cls(
            *(
                _build_dictionary(examples_df.where(col("quality") == label), size)
                for label in (0, 1)
            )
        )

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Compute two features per text: normalised size difference and log compression ratio.

        The first compares the compressed sizes under the two dictionaries. The second detects
        repetitive text, which neither dictionary helps to compress.
        """
        compressors = _create_compressor(self.bad), _create_compressor(self.good)
        data = RaggedArray.from_binary(texts)
        sizes = np.zeros((len(texts), 2))
        for row in range(len(data)):
            text = data[row].data
            chunks = [
                text[start : start + CHUNK_BYTES]
                for start in range(0, len(text), CHUNK_BYTES)
            ]
            sizes[row] = [
                sum(
                    len(compressor.compress(chunk)) - _FRAME_OVERHEAD_BYTES
                    for chunk in chunks
                )
                for compressor in compressors
            ]
        smoothed_total = sizes.sum(axis=1) + _NEUTRAL_BYTES
        ratio = smoothed_total / (data.lengths + _NEUTRAL_BYTES)
        return np.column_stack(
            [(sizes[:, 0] - sizes[:, 1]) / smoothed_total, np.log(ratio)]
        )


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on compression features, with a pair of dictionaries for each of two folds."""

    halves: list[CompressionDictionaries]
    weights: np.ndarray
    intercept: float
    share_good: float

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        rows_per_label: int = 5000,
        dictionary_bytes: int = 64 << 10,
    ) -> Self:
        """Fit the model to `labels_df`, which has a `doc_id` and a `quality` of 1 (good) or 0 (bad).

        At most `rows_per_label` documents per class are sampled by a hash of `doc_id` and split
        into two folds. Each fold's dictionaries are calibrated on the other fold. Null labels,
        labels without a text and duplicate rows are ignored. Unless both classes have examples,
        every text scores the fraction of good labels, or 1 if there are no labels.
        """
        texts_df = get_document_texts(docs_df)
        labelled_df = labels_df.select(
            col("doc_id").cast("bigint"), col("quality").cast("int")
        )
        labelled_df = labelled_df.where("quality IN (0, 1)").join(
            texts_df, "doc_id", "left_semi"
        )
        with scratch_tables(docs_df.sparkSession) as checkpoint:
            labelled_df = checkpoint(labelled_df.distinct())
            label_counts = {0: 0, 1: 0} | dict(
                labelled_df.groupBy("quality").count().collect()
            )
            sampled_df = texts_df.join(
                broadcast(_sample_per_label(labelled_df, rows_per_label)), "doc_id"
            )
            examples_df = checkpoint(sampled_df.where("text != ''").distinct())
            fold_dictionaries = [
                CompressionDictionaries.of(
                    examples_df.where(col("half") == fold), dictionary_bytes
                )
                for fold in (0, 1)
            ]
            features, labels = _compute_out_of_fold_features(
                examples_df, fold_dictionaries
            )
        prior = label_counts[1] / sum(label_counts.values()) if label_counts[0] else 1.0
        return cls(fold_dictionaries, *_calibrate(features, labels, prior), prior)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is good, or the prior `share_good` if null or empty."""

        @arrow_udf("double")
        def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                features = np.mean(
                    [fold.evidence(texts) for fold in self.halves], axis=0
                )
                log_odds = features @ self.weights + self.intercept
                has_signal = (
                    RaggedArray.from_binary(texts).lengths > 0
                ) & self.weights.any()
                yield pa.array(
                    np.where(has_signal, _sigmoid(log_odds), self.share_good)
                )

        return predict_probability(text_or_empty(text))

    def keep_good(self, docs_df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows whose text scores at least `threshold`, keeping all columns and duplicates."""
        return docs_df.where(self.score("text") >= threshold)


def _sample_per_label(labelled_df: DataFrame, rows_per_label: int) -> DataFrame:
    """Sample up to `rows_per_label` rows per class and assign them round-robin to `half` 0 and 1."""
    sort_keys = xxhash64("doc_id"), "doc_id"
    bad_df, good_df = (
        labelled_df.where(col("quality") == label)
        .orderBy(*sort_keys)
        .limit(rows_per_label)
        for label in (0, 1)
    )
    row_number = F.row_number().over(Window.partitionBy("quality").orderBy(*sort_keys))
    return bad_df.union(good_df).withColumn("half", row_number % 2)


def _build_dictionary(examples_df: DataFrame, size: int) -> bytes:
    """Build a dictionary from chunks sampled round-robin across examples, from anywhere in each."""
    starts = sequence(lit(1), octet_length("text"), lit(CHUNK_BYTES))
    chunks_df = examples_df.select(
        "doc_id", col("text").cast("binary"), explode(starts).alias("at")
    )
    chunks_df = chunks_df.withColumn("text", substring("text", col("at"), CHUNK_BYTES))
    chunk_rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(xxhash64("doc_id", "at"))
    )
    ordered_df = chunks_df.withColumn("turn", chunk_rank).orderBy("turn", "doc_id")
    samples = [
        bytes(row.text) for row in ordered_df.limit(64 * size // CHUNK_BYTES).collect()
    ]
    if sum(map(len, samples)) < 2 * size:
        return b"".join(samples)[:size]
    return zstandard.train_dictionary(
        size, samples, k=200, d=8, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )


def _compute_out_of_fold_features(
    examples_df: DataFrame, fold_dictionaries: list[CompressionDictionaries]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's features, computed with the other fold's dictionaries, and its label."""

    def compute_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, dictionaries in enumerate(fold_dictionaries):
                held_out = batch.filter(batch["half"].to_numpy() != fold)
                values = [
                    *dictionaries.evidence(held_out["text"]).T,
                    held_out["quality"],
                ]
                yield pa.record_batch(values, ["difference", "ratio", "quality"])

    features_df = examples_df.mapInArrow(
        compute_features, "difference double, ratio double, quality int"
    )
    table = features_df.toArrow().sort_by(
        [(name, "ascending") for name in features_df.columns]
    )
    *features, labels = columns(table, *features_df.columns)
    return np.column_stack(features), labels


def _calibrate(
    features: np.ndarray, labels: np.ndarray, prior: float
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression by Newton's method, reweighting the classes to match the prior."""
    if len(set(labels)) < 2:
        return np.zeros(features.shape[1]), 0.0
    positive_rate = labels.mean()
    sample_weights = np.where(
        labels, prior / positive_rate, (1 - prior) / (1 - positive_rate)
    )
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-9
    inputs = np.column_stack([(features - mean) / std, np.ones(len(features))])
    coefficients = np.zeros(inputs.shape[1])
    for _ in range(50):
        predicted = _sigmoid(inputs @ coefficients)
        gradient = (
            inputs.T @ (sample_weights * (predicted - labels))
            + _RIDGE_PENALTY * coefficients
        )
        hessian = (inputs.T * sample_weights * predicted * (1 - predicted)) @ inputs
        coefficients -= np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(coefficients)), gradient
        )
    weights = coefficients[:-1] / std
    return weights, float(coefficients[-1] - mean @ weights)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
