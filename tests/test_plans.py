import random
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, spark_partition_id

from factweave.plans import lineage
from factweave.plans.joins import lookup, explode_range
from factweave.plans.ordering import (
    assign_ids,
    max_before,
    min_after,
    with_row_number,
    sum_before,
    top_n_per_group,
    with_running_aggregates,
)
from factweave.plans.parallelism import run_concurrently
from factweave.session import configure
from tests.support.compare import executed_plan, collect_rows
from tests.support.graphs import frame


@pytest.mark.parametrize(
    ("session", "listed"),
    [("spark", 1000), ("large_scale_spark", 1000), ("large_scale_spark", 1)],
)
def test_running_aggregates_with_skewed_group_sizes(
    request, session, listed, monkeypatch
):
    monkeypatch.setattr("factweave.plans.ordering.MAX_LISTED_GROUPS", listed)
    rng = random.Random(0)
    groups = {
        key: [rng.choice([None, *range(-5, 50)]) for _ in range(size)]
        for key, size in {"hot": 120, "warm": 9, "pair": 2, "single": 1}.items()
    }
    rows = [
        (key, position, value)
        for key in groups
        for position, value in enumerate(groups[key])
    ]
    rng.shuffle(rows)
    result = with_running_aggregates(
        frame(
            request.getfixturevalue(session),
            rows,
            "key string, place int, value bigint",
        ),
        ["key"],
        ["place"],
        total=sum_before("value"),
        highest=max_before("value"),
        lowest_ahead=min_after("value"),
    ).collect()
    assert len(result) == len(rows)
    for key, position, _, *aggregates in result:
        preceding = [value for value in groups[key][:position] if value is not None]
        following = [
            value for value in groups[key][position + 1 :] if value is not None
        ]
        assert aggregates == [
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        ]


def test_row_numbering_splits_hot_key_across_partitions(spark):
    single_key_df = spark.range(1_000_000).withColumn("key", lit(0))
    numbered_df = with_row_number(single_key_df, ["key"], ["id"], "n")
    assert numbered_df.filter("n <> id + 1").isEmpty()
    partition_sizes = (
        numbered_df.groupBy(spark_partition_id()).agg(count_if(col("n") > 0)).collect()
    )
    assert max(size for _, size in partition_sizes) < 500_000


def test_assigned_ids_are_consecutive_across_partitions(large_scale_spark):
    values = list(accumulate(range(1, 60), lambda acc, x: acc + x**9))
    df = frame(
        large_scale_spark, [(value,) for value in reversed(values)], "value bigint"
    )
    numbered_df = assign_ids(df, ["value"], start=10).select("id", "value")
    assert sorted(collect_rows(numbered_df)) == list(enumerate(values, 10))


@pytest.fixture
def skewed_join(spark):
    """Join skewed rows (90% share one key) to their per-key counts with auto-broadcast disabled."""
    session = configure(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = session.range(100_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 1) AS key", "id"
    )
    return lookup(df, df.groupBy("key").count(), "key")


def test_lookup_allows_aqe_skew_join_against_aggregated_table(skewed_join):
    totals_df = skewed_join.agg(F.sum("id"), F.max("count"))
    assert collect_rows(totals_df) == [(sum(range(100_000)), 90_000)]
    assert "skew=true" in executed_plan(totals_df)


def test_top_n_per_group_limits_hot_key_before_shuffle(skewed_join):
    top_df = top_n_per_group(skewed_join, ["key"], ["id"], 2)
    assert len(collect_rows(top_df)) == 10_002
    assert "skew=true" in executed_plan(top_df) and "2, Partial" in executed_plan(
        top_df
    )


def test_explode_range_emits_all_values_and_drops_empty_ranges(spark):
    ranges_df = frame(
        spark, [(5, 200_004), (3, 3), (2, 1)], "first bigint, last bigint"
    )
    counts_df = (
        explode_range(ranges_df, "n", "first", "last")
        .groupBy("first")
        .agg(count("*"), F.max("n"))
    )
    assert sorted(collect_rows(counts_df)) == [(3, 1, 3), (5, 200_000, 200_004)]


def test_materialize_writes_to_shared_folder(spark):
    [path] = lineage.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert lineage.shared_folder(spark) in path


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark):
    def materialize_file():
        [uri] = lineage.materialize(spark.range(1, numPartitions=1)).inputFiles()
        return Path(urlparse(uri).path)

    existing_path = materialize_file()
    with lineage.scratch_scope(spark):
        scoped_paths = run_concurrently(materialize_file, materialize_file)
        assert all(path.exists() for path in scoped_paths)
    assert existing_path.exists() and materialize_file().exists()
    assert not any(path.exists() for path in scoped_paths)


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        lineage.shared_folder(cluster_session)
