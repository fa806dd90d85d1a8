"""Shared DataFrame helpers for input normalization, checkpointing and skew handling."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    getbit,
    isnotnull,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from sensorlake.sources.files import Folder
from sensorlake.sources.scratch import new_shared_path

CheckpointFn = Callable[[DataFrame], DataFrame]

# One salt per bit of a bigint. Adaptive query execution (AQE) splits partitions further if needed.
NUM_SALTS = 64

# Cap on the number of skewed keys, which limits their list to a few megabytes at any input size.
MAX_CROWDS = 1 << 18

# These tables hold hashes and positions and are fully scanned, so dictionaries and statistics don't help.
_FAST_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def bigint_schema(names: Sequence[str]) -> str:
    """Build a DDL schema string with a bigint column for each name."""
    return ", ".join(f"{name} bigint" for name in names)


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def array_or_empty(items: Column | str) -> Column:
    """Replace null with an empty array. Arrow takes quadratic time on consecutive null lists."""
    return coalesce(items, array())


def sanitize_utf8(text: Column | str) -> Column:
    """Replace null with an empty string and invalid bytes with U+FFFD so Python can decode the text."""
    return make_valid_utf8(text_or_empty(text))


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Keep the row with the greatest `order_by` value for each non-null key.

    Eagerly runs a job on the key column alone. Full rows are shuffled only if duplicates exist.
    """
    df = df.where(isnotnull(key))
    duplicate_keys = df.groupBy(key).count().where("count > 1")
    if duplicate_keys.count() == 0:
        return df
    keyed_rows = df.select(key, struct("*").alias("row"))
    max_row = max_by("row", struct(col("row")[order_by], col("row").cast("string")))
    deduplicated = (
        keyed_rows.join(duplicate_keys, key, "left_semi").groupBy(key).agg(max_row)
    )
    return checkpoint_to_storage(
        keyed_rows.join(duplicate_keys, key, "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document with only `doc_id` and `text`, both non-null."""
    return deduplicate_by_key(
        docs.select(col("doc_id").cast("bigint"), text_or_empty("text").alias("text"))
    )


def join_texts(texts: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Join each document to at most one small lookup row. A shuffle hash join avoids sorting the texts."""
    return texts.join(lookup.hint("shuffle_hash"), "doc_id", how)


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the cluster's shared storage until the application exits."""
    folder = Folder(df.sparkSession, new_shared_path(df.sparkSession, "corpus"))
    materialized = _materialize(df, folder.uri)
    folder.remove_at_exit()
    return materialized


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a function like `checkpoint_to_storage` whose tables are deleted when the context exits."""
    folder = Folder(spark, new_shared_path(spark, "corpus"))
    table_ids = count()
    try:
        yield lambda df: _materialize(df, folder.child(str(next(table_ids))))
    finally:
        folder.remove()


def compute_salt(*salt_cols: str) -> Column:
    """Hash the columns to a salt in [0, `NUM_SALTS`) that distributes a group's rows evenly."""
    return pmod(F.hash(*salt_cols), lit(NUM_SALTS))


def collect_salt_bitmask() -> Column:
    """Aggregate a group's `salt` values into a bitmask named `salts`."""
    return bit_or(expr("shiftleft(1L, salt)")).alias("salts")


def explode_salts(groups: DataFrame) -> DataFrame:
    """Replicate each row once per set bit in `salts`, with the bit position as `salt`."""
    exploded = groups.withColumn("salt", explode(sequence(lit(0), lit(NUM_SALTS - 1))))
    return exploded.where(getbit("salts", "salt") == 1).drop("salts")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    salt_cols: Sequence[str],
    having: Column | str = "true",
) -> DataFrame:
    """Add group-level aggregates to each row, keeping only groups that satisfy `having`.

    Unlike a window, this never forces a whole group into one task. Groups are partially aggregated
    before the shuffle, and the results are joined back with a salt derived from `salt_cols`. Keys
    must not be null, and `df` is read twice.
    """
    salted = df.withColumn("salt", compute_salt(*salt_cols))
    groups = (
        salted.groupBy(*keys).agg(*aggregates, collect_salt_bitmask()).where(having)
    )
    return salted.join(explode_salts(groups), [*keys, "salt"]).drop("salt")


def find_skewed_keys(
    df: DataFrame, key: str, crowd: int = 256, copies: str = "1"
) -> DataFrame:
    """Return the keys whose rows exceed one salt bucket, with the bucket count as `shares`.

    The bucket size is the larger of `crowd` and the total row count divided by `MAX_CROWDS`. Fewer
    than `MAX_CROWDS` keys can exceed it, so the result is always safe to broadcast. Each row is
    weighted by the SQL expression `copies`.
    """
    row_count = F.sum(expr(copies))
    bucket_size = max(crowd, (df.agg(row_count).first()[0] or 0) // MAX_CROWDS)
    return (
        df.groupBy(key)
        .agg(ceil(row_count / bucket_size).alias("shares"))
        .where("shares > 1")
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
    crowded: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner join or any left join, salting skewed keys by a hash of `salt_cols`.

    Lookup rows are replicated for each salt. AQE is no substitute: it detects skew by bytes read, so
    it misses narrow rows joined to wide lookup rows, and it cannot split chained joins. `df` should
    be materialized unless its `find_skewed_keys` result is passed as `crowded`.
    """
    crowded = broadcast(find_skewed_keys(df, key) if crowded is None else crowded)
    n_salts = coalesce("shares", lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.join(crowded, key, "left").withColumn("share", salt).drop("shares")

    salted = with_salt(df, pmod(xxhash64(*salt_cols), n_salts))
    replicated = with_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [key, "share"], how).drop("share")


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, immediately deleting its obsolete shuffle files."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.options(**_FAST_WRITE_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
