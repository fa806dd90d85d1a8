"""Turn a directory of raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. Cheap
filters run first to reduce the input to the joins. All stages except the last preserve their input
columns. Null text is treated as empty. Exact deduplication keeps one row per `doc_id` and drops
rows with a null `doc_id`. Empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from sensorlake.llm import jobs, stages
from sensorlake.llm.exact_dedup import drop_exact_duplicates
from sensorlake.llm.frames import scratch_tables
from sensorlake.llm.jaccard_join import JaccardJoin
from sensorlake.llm.quality import QualityModel
from sensorlake.llm.substring_dedup import SubstringDedup


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on `labels`. Keep all rows if there are no labels."""
    return QualityModel.fit(docs, jobs.table(spark, sf_dir, "labels")).keep_good(docs)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (80% Jaccard similarity, 5-word shingles)."""
    return JaccardJoin(shingle_words=5, percent=80).drop_near_copies(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of earlier passages of 50 or more words, and drop documents left empty."""
    return SubstringDedup(min_words=50).remove_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and pack them into 1,024-token sequences, with one row per segment."""
    return jobs.pack_documents(docs, window=1024)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing intermediate results as Parquet.

    Each result is deleted as soon as the next is complete, so at most two are stored at a time.
    """
    *cleaning_stages, (_, final_stage) = STAGES
    docs = jobs.table(spark, sf_dir)
    with ExitStack() as scratch_stack:
        for _, stage in cleaning_stages:
            with scratch_stack.pop_all():
                materialize = scratch_stack.enter_context(scratch_tables(spark))
                docs = materialize(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)


def main(arguments: Sequence[str] | None = None) -> None:
    """Checkpoint each stage's output, resuming any earlier run, and print a funnel report."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "store", help="the folder that gets a Parquet dataset for each stage"
    )
    options = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    *cleaning_outputs, _ = stages.run_checkpointed_stages(
        spark, STAGES, options.data_dir, options.store
    ).items()
    stages.build_funnel_report(dict(cleaning_outputs)).show(truncate=False)


if __name__ == "__main__":
    main()
