"""Identify languages from word frequencies, backing off to progressively shorter character n-grams.

A word is a lowercased sequence of letters. A word in any language's vocabulary is scored by its log
frequency in each language. An out-of-vocabulary word gets the mean score of its longest known n-grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, struct

from sensorlake.llm.arrays import (
    RaggedArray,
    hash_ngrams,
    find_marked_runs,
    slice_by_bytes,
    concat_ranges,
    split_batches_by_bytes,
)
from sensorlake.llm.frames import sanitize_utf8, scratch_tables, with_group_aggregates

UNDETERMINED = "und"

# Sentinel order for whole-word features. An n-gram's order is its length in characters.
_WORD_ORDER = 0

# Smoothing: a feature unseen in a language gets this fraction of the minimum retained frequency.
_UNSEEN_PSEUDOCOUNT = 0.1


@dataclass(frozen=True)
class FeatureFrequencies:
    """Gains per feature and language: the feature's log frequency minus that of an unseen feature."""

    features: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def mean_gains(self, features: RaggedArray, n_languages: int) -> np.ndarray:
        """Return the mean gain of each row's known features per language, or zeros if it has none."""
        unique_features, inverse = np.unique(features.values, return_inverse=True)
        starts = np.searchsorted(self.features, unique_features)[inverse]
        match_counts = (
            np.searchsorted(self.features, unique_features, "right")[inverse] - starts
        )
        match_indices = concat_ranges(starts, match_counts)
        row_indices = features.owners
        flat_indices = (
            np.repeat(row_indices, match_counts) * n_languages
            + self.languages[match_indices]
        )
        total_gains = np.bincount(
            flat_indices, self.gains[match_indices], len(features) * n_languages
        )
        known_counts = np.bincount(
            row_indices[match_counts > 0], minlength=len(features)
        )
        return (
            total_gains.reshape(-1, n_languages) / np.maximum(known_counts, 1)[:, None]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `languages` lists the most common first; `frequencies` is in backoff order."""

    languages: list[str]
    frequencies: dict[int, FeatureFrequencies]

    @classmethod
    def fit(cls, docs: DataFrame, max_order: int = 5, min_freq: float = 1e-5) -> Self:
        """Fit on the word and n-gram counts of every `text` with a non-null `lang`, including duplicates.

        The model keeps features with a relative frequency of at least `min_freq` within their language
        and order. This caps it at 1 / `min_freq` features per language and order for any corpus size.
        """
        orders = [_WORD_ORDER, *range(max_order, 0, -1)]
        labelled_docs = docs.select(
            col("lang").cast("string"), sanitize_utf8("text").alias("text")
        )
        word_counts = _count_words(labelled_docs.where(col("lang").isNotNull()))
        with scratch_tables(docs.sparkSession) as checkpoint:
            counts = checkpoint(_count_features(word_counts, orders))
            total = F.sum("count").alias("total")
            counts_with_totals = with_group_aggregates(
                counts, ["lang", "order"], [total], ["feature"]
            )
            features = (
                counts_with_totals.where(col("count") >= min_freq * col("total"))
                .toArrow()
                .to_pandas()
            )

        corpus_sizes = (
            features[features["order"] == orders[-1]].groupby("lang")["total"].max()
        )
        languages = sorted(
            corpus_sizes.index, key=lambda language: (-corpus_sizes[language], language)
        )
        features = features.assign(
            lang=features["lang"].map(languages.index).astype(np.int32),
            gain=np.log(
                features["count"] / features["total"] / (_UNSEEN_PSEUDOCOUNT * min_freq)
            ).astype(np.float32),
        ).sort_values(["feature", "lang"])
        columns = [features[name].to_numpy() for name in ("feature", "lang", "gain")]
        frequencies = {
            order: FeatureFrequencies(
                *(values[features["order"] == order] for values in columns)
            )
            for order in orders
        }
        return cls(languages, frequencies)

    def predict(self, text: Column | str) -> Column:
        """Return a struct with the most likely `lang` and a confidence `score` from 0 to 1.

        Returns `und` with score 0 if the text is null or has no letters, or if the model has no
        languages. Ties go to the language with more training text.
        """

        @arrow_udf("lang string, score double")
        def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from (
                    self._identify(texts[row_slice])
                    for row_slice in slice_by_bytes(texts)
                )

        fallback = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        return identify(sanitize_utf8(text)) if self.languages else fallback

    def _identify(self, texts: pa.Array) -> pa.Array:
        vocabulary, word_ids = _tokenize_words(texts)
        gains = self._word_gains(vocabulary)
        row_indices = word_ids.owners
        n_words = word_ids.lengths
        total_gains = [
            np.bincount(row_indices, lang_gains[word_ids.values], len(word_ids))
            for lang_gains in gains.T
        ]
        # Words in a text are strongly correlated, so normalize by the square root of the word count.
        logits = np.column_stack(total_gains) / np.sqrt(np.maximum(n_words, 1))[:, None]
        scores = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        lang_indices = np.where(n_words > 0, logits.argmax(axis=1), len(self.languages))
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays(
            [labels, scores * (n_words > 0)], ["lang", "score"]
        )

    def _word_gains(self, words: RaggedArray) -> np.ndarray:
        gains = np.zeros((len(words), len(self.languages)))
        unscored = np.arange(len(words))
        for order, frequencies in self.frequencies.items():
            features = _hash_features(words.take(unscored), order)
            gains[unscored] = frequencies.mean_gains(features, len(self.languages))
            unscored = unscored[~gains[unscored].any(axis=1)]
        return gains


def _count_words(labelled_docs: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for row_slice in slice_by_bytes(texts):
                    vocabulary, word_ids = _tokenize_words(texts[row_slice])
                    counts = np.bincount(word_ids.values)
                    columns = [
                        pa.repeat(lang, len(counts)),
                        _from_code_points(vocabulary),
                        counts,
                    ]
                    yield pa.record_batch(columns, ["lang", "word", "count"])

    partial_counts = labelled_docs.mapInArrow(
        count_partition, "lang string, word string, count bigint"
    )
    return partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))


def _count_features(word_counts: DataFrame, orders: list[int]) -> DataFrame:
    """Count features, extracting n-grams once per distinct word and weighting them by its count."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "word"):
            for lang in batch["lang"].unique():
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                words = _to_code_points(lang_batch["word"])
                weights = lang_batch["count"].to_numpy()
                for order in orders:
                    features = _hash_features(words, order)
                    encoded = pa.array(features.values).dictionary_encode()
                    counts = np.bincount(
                        encoded.indices, np.repeat(weights, features.lengths)
                    )
                    keys = [pa.repeat(lang, len(counts)), np.full(len(counts), order)]
                    columns = [*keys, encoded.dictionary, counts.astype(np.int64)]
                    yield pa.record_batch(
                        columns, ["lang", "order", "feature", "count"]
                    )

    schema = "lang string, order bigint, feature bigint, count bigint"
    partial_counts = word_counts.mapInArrow(count_partition, schema)
    return partial_counts.groupBy("lang", "order", "feature").agg(
        F.sum("count").alias("count")
    )


def _hash_features(words: RaggedArray, order: int) -> RaggedArray:
    """Hash each whole word or its character n-grams. For orders above 1, spaces mark word boundaries."""
    if order == _WORD_ORDER:
        return RaggedArray(words.hashes().view(np.int64), np.arange(len(words) + 1))
    padded = words.framed(ord(" "), ord(" ")) if order > 1 else words
    ngram_counts = np.maximum(padded.lengths - order + 1, 0)
    hashes = hash_ngrams(padded.values, order)[
        concat_ranges(padded.starts, ngram_counts)
    ]
    return RaggedArray.from_lengths(hashes.view(np.int64), ngram_counts)


def _tokenize_words(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return the vocabulary as code points, and each text as a sequence of word ids."""
    characters = _to_code_points(texts)
    lowercase_lookup = np.bincount(characters.values).astype(np.uint32)
    for code_point in np.flatnonzero(lowercase_lookup):
        lowercase_lookup[code_point] = (
            ord(chr(code_point).lower()[0]) if chr(code_point).isalpha() else 0
        )
    letters = lowercase_lookup[characters.values]
    starts, ends = find_marked_runs(letters > 0, characters.offsets)
    vocabulary, word_ids = RaggedArray.from_lengths(
        letters[letters > 0], ends - starts
    ).distinct()
    return vocabulary, RaggedArray(
        word_ids, np.searchsorted(starts, characters.offsets)
    )


def _to_code_points(texts: pa.Array) -> RaggedArray:
    utf32_bytes = (
        RaggedArray.from_binary(texts).values.tobytes().decode().encode("utf-32-le")
    )
    return RaggedArray.from_lengths(
        np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(texts).to_numpy()
    )


def _from_code_points(words: RaggedArray) -> pa.Array:
    joined = words.framed(last=ord(" ")).values.tobytes().decode("utf-32-le")
    return pc.split_pattern(pa.array([joined]), " ").flatten()[: len(words)]
