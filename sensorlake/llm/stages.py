"""Run a resumable pipeline of checkpointed stages, and report how much data each stage retains."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, zeroifnull

from sensorlake.llm import jobs
from sensorlake.sources.files import Folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_checkpointed_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    checkpoint_dir: str,
) -> dict[str, DataFrame]:
    """Run each stage on the previous output, returning the input `documents` and all outputs by name.

    An output is committed as Parquet to `<checkpoint_dir>/<name>` only once it is complete, and is
    never recomputed. A checkpoint directory is therefore tied to one data directory and one stage
    order, and rejects any other. Use a new one if the documents or a stage's settings have changed.
    """
    folder = Folder(spark, checkpoint_dir)
    signature = " > ".join([Folder(spark, data_dir).uri, *(name for name, _ in stages)])
    if (
        stored_signature := folder.write_once("_recipe/stages", signature)
    ) != signature:
        raise ValueError(
            f"{folder.uri} holds the results of {stored_signature}, not of {signature}"
        )

    docs_df = jobs.table(spark, data_dir)
    results = {"documents": docs_df}
    for name, stage in stages:
        if not folder.exists(name):
            temp_path = f"_drafts/{uuid.uuid4().hex}"
            stage(spark, docs_df, data_dir).write.parquet(folder.child(temp_path))
            folder.rename_if_absent(temp_path, name)
        results[name] = docs_df = spark.read.parquet(folder.child(name))
    return results


def build_funnel_report(results: Mapping[str, DataFrame]) -> DataFrame:
    """Report the `documents` and `text_bytes` remaining after each `stage`, in the given order."""
    aggregates = count("*"), zeroifnull(F.sum(octet_length("text")))
    stage_stats = (
        docs_df.agg(lit(step), lit(name), *aggregates).toDF(
            "step", "stage", "documents", "text_bytes"
        )
        for step, (name, docs_df) in enumerate(results.items())
    )
    return reduce(DataFrame.union, stage_stats).orderBy("step").drop("step")
