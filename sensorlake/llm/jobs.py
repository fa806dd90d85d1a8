"""Preconfigured corpus processing jobs. Each takes `(spark, data_dir)`.

The data directory contains `documents`, `labels` and `embeddings`, each as `<name>.parquet`. A job
applies one operator to a full table and replaces large text and token id columns with digests for
comparing runs. Vocabularies are read from the directory set by the `TOKENIZER_DIR` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, regexp_replace, sha2, trim

from sensorlake.llm import packing, token_shards
from sensorlake.llm.byte_bpe import ByteBpeTokenizer
from sensorlake.llm.embedding_dedup import EmbeddingDedup
from sensorlake.llm.exact_dedup import mark_exact_duplicates
from sensorlake.llm.jaccard_join import JaccardJoin
from sensorlake.llm.language_id import LanguageModel
from sensorlake.llm.piece_coding import SentencePieceCodec
from sensorlake.llm.quality import QualityModel
from sensorlake.llm.substring_dedup import SubstringDedup
from sensorlake.llm.suffix_dedup import SuffixDedup
from sensorlake.llm.words import WHITESPACE_PATTERN
from sensorlake.sources.scratch import new_shared_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by at least 85% Jaccard similarity on four-word shingles."""
    return JaccardJoin(shingle_words=4, percent=85).components(table(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences with EOS id 0, returning one row per document segment."""
    segments = pack_documents(table(spark, data_dir))
    return segments.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with the SentencePiece model and decode it again."""
    round_trip = (
        SentencePieceCodec(get_vocabulary_path(PIECE_MODEL_FILE))
        .round_trip("text")
        .alias("coded")
    )
    return (
        table(spark, data_dir)
        .select("doc_id", round_trip)
        .select(
            "doc_id",
            expr("octet_length(coded.ids) div 4").alias("n_tokens"),
            sha2("coded.ids", 256).alias("ids_sha256"),
            sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and mark the latest document (largest id) in each group as kept."""
    marked = mark_exact_duplicates(table(spark, data_dir), keep="largest")
    return marked.withColumn("text_sha256", sha2("text", 256)).drop("text")


def stored_token_ids(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write all documents to token shards with EOS id 2, then read them back and report checksums."""
    store = store or new_shared_path(spark, "tokens")
    tokenizer = ByteBpeTokenizer(spark, get_vocabulary_path(BYTE_BPE_FILE))
    token_shards.write_shards(table(spark, data_dir), store, tokenizer, end_id=2)
    stored_tokens = token_shards.read_shards(spark, store)
    return stored_tokens.withColumn("ids_crc32", crc32("ids")).drop("ids")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on three quarters of the documents and predict on all of them."""
    docs = table(spark, data_dir)
    held_out = _fold(of=4) == 2
    prediction = LanguageModel.fit(docs.where(~held_out)).predict("text")
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    )
    return scored.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every occurrence of each duplicated 200-byte substring."""
    report = SuffixDedup(min_bytes=200).report(table(spark, data_dir))
    return report.withColumn("kept_sha256", sha2("kept", 256)).drop("kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on two thirds of the labels and score every document."""
    docs = table(spark, data_dir)
    held_out = _fold(of=3) == 1
    model = QualityModel.fit(docs, table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all but the first occurrence of each 20-word sequence."""
    report = SubstringDedup(min_words=20).report(table(spark, data_dir))
    normalized_text = trim(regexp_replace("text", WHITESPACE_PATTERN, " "))
    return report.withColumn("kept_sha256", sha2(normalized_text, 256)).drop("text")


def near_copy_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings linked by a cosine similarity of at least 0.95."""
    return EmbeddingDedup(min_cosine=0.95).mark_near_copies(
        table(spark, data_dir, "embeddings")
    )


def pack_documents(docs: DataFrame, window: int = 1024, end_id: int = 0) -> DataFrame:
    """Tokenize documents with byte-level BPE and pack them with `pack_sequences`."""
    token_ids = ByteBpeTokenizer(
        docs.sparkSession, get_vocabulary_path(BYTE_BPE_FILE)
    ).ids("text", end_id)
    return packing.pack_sequences(docs.select("doc_id", token_ids.alias("ids")), window)


def table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)


def _fold(of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of
