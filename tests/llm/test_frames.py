"""Tests for the shared helpers: skew handling, scratch tables and connected components."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import count, spark_partition_id

from sensorlake.llm import frames
from sensorlake.llm.components import connected_components
from sensorlake.llm.frames import (
    find_skewed_keys,
    salted_join,
    scratch_tables,
    with_group_aggregates,
)
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import reference_connected_components

EDGE = {"left": "bigint", "right": "bigint"}


@pytest.fixture
def skewed(unaided):
    return unaided.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")


def max_partition_size(df):
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


def test_group_aggregates_distribute_skewed_key_across_partitions(skewed):
    totals = with_group_aggregates(skewed, ["key"], [count("*").alias("size")], ["id"])
    assert_same_rows(totals.groupBy("size").count(), [(1, 20_000), (10_000, 10_000)])
    assert max_partition_size(totals) < 6_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_without_partition_skew(unaided, skewed, how):
    lookup = unaided.range(-1, 100).selectExpr("id AS key", "2 * id AS fact")
    joined = salted_join(skewed, lookup, "key", ["id"], how)
    assert_same_rows(joined, skewed.join(lookup, "key", how).collect())
    assert max_partition_size(joined) < 6_000


def test_number_of_skewed_keys_is_capped(skewed, monkeypatch):
    df = skewed.selectExpr("key % 50 AS key")
    assert find_skewed_keys(df, "key").count() == 51
    monkeypatch.setattr(frames, "MAX_CROWDS", 10)
    assert_same_rows(find_skewed_keys(df, "key"), [(-1, 4)])
    assert_same_rows(
        find_skewed_keys(df.groupBy("key").count(), "key", copies="count"), [(-1, 4)]
    )


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up_on_failure(spark):
    with pytest.raises(ConnectionError), scratch_tables(spark) as save:
        file = Path(urlparse(save(spark.range(3)).inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
        raise ConnectionError
    assert not file.exists()


@pytest.mark.parametrize("links_per_task", [100, 100_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(400)] + [(1_000, 1_000 - n) for n in range(300)]
    edges += [(rng.randrange(-600, 0), rng.randrange(-600, 0)) for _ in range(350)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(make_df(spark, edges, EDGE), links_per_task)
    assert_same_rows(actual, expected.items())
