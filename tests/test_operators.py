"""Tests for the core operators: boundary precision and data skew handling."""

import math
import random
from types import SimpleNamespace

import pytest

from claimweave import limits
from claimweave.functions import measures, rules
from claimweave.operators.graph import Graph
from claimweave.operators.joins import skew_join, lookup_join
from claimweave.operators.ranking import with_global_row_number, top_per_group
from claimweave.operators.stages import stage
from claimweave.plans.investigation import claim_relationships_typed, suspicious_claims
from claimweave.sources import workspace
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def plan_of(capsys):
    def get_executed_plan(df) -> str:
        df.collect()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_executed_plan


def test_tolerance_bounds_are_bit_exact(spark):
    rng = random.Random(1)
    amounts = [round(rng.lognormvariate(7, 3), 2) + 0.01 for _ in range(3000)]
    amounts += [
        2.0**power * factor
        for power in range(-8, 30)
        for factor in (1, 0.7, 1.3, 1 / 0.7, 1 / 1.3)
    ]
    amounts_df = spark.createDataFrame(
        [(float(amount),) for amount in amounts], "a DOUBLE"
    )

    def is_within_tolerance(base: float, other: float) -> bool:
        return abs(base - other) < base * 0.3

    bounds_df = amounts_df.selectExpr(
        "a", *rules.tolerance_bounds("a"), *rules.inverse_tolerance_bounds("a")
    )
    for a, low, high, lowest_base, highest_base in bounds_df.collect():
        for bound, direction in ((low, 0), (high, math.inf)):
            assert is_within_tolerance(a, bound) and not is_within_tolerance(
                a, math.nextafter(bound, direction)
            )
        for bound, direction in ((lowest_base, 0), (highest_base, math.inf)):
            assert is_within_tolerance(bound, a) and not is_within_tolerance(
                math.nextafter(bound, direction), a
            )


def test_percentage_rounds_exact_quotient_half_up(spark):
    ratios_df = spark.createDataFrame(
        [(201, 20000), (1, 32), (1, 3), (0, 5)], "part BIGINT, whole BIGINT"
    )
    percentages_df = ratios_df.selectExpr(measures.rounded_percentage("part", "whole"))
    assert collect_rows(percentages_df) == [(1.01,), (3.13,), (33.33,), (0.0,)]


def test_stage_counts_rows_and_is_broadcast_only_below_threshold(
    spark, monkeypatch, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    small, large = (
        stage(session.range(100).selectExpr("id", f"repeat('x', {width}) AS text"))
        for width in (1, 1000)
    )
    monkeypatch.setattr(limits, "BROADCAST_BYTES", 50_000)
    assert small.rows == large.rows == 100
    assert "BroadcastHashJoin" in plan_of(lookup_join(session.range(10), small, "id"))
    assert "BroadcastHashJoin" not in plan_of(
        lookup_join(session.range(10), large, "id")
    )


def test_lookup_join_on_aggregate_splits_skewed_partition(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    skewed_df = session.range(60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 5000) AS key"
    )
    assert "skew=true" in plan_of(
        lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    )


def test_skew_join_distributes_hot_key_across_tasks(spark, tight_limits):
    skewed = stage(spark.range(900).selectExpr("id", "IF(id < 600, 0, id) AS key"))
    counts = (
        skew_join(skewed, skewed, ["key"])
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(row["count"] for row in counts) == 600 * 600 + 300
    assert max(row["count"] for row in counts) < 0.15 * 600 * 600


def test_top_per_group_applies_partial_limit_before_shuffle(spark, plan_of):
    top_df = top_per_group(
        spark.range(1000).selectExpr("id", "id % 2 AS key"), "key", "id DESC", 2
    )
    assert "Partial" in plan_of(top_df)
    assert_same_rows(top_df, [(999, 1), (997, 1), (998, 0), (996, 0)])


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered = with_global_row_number(
        session.range(500).selectExpr("id * 7 % 500 AS value"), ["value"], "place"
    )
    assert_same_rows(numbered.frame, [(value, value + 1) for value in range(500)])


def test_connected_components_of_long_chain_and_large_star(spark, monkeypatch):
    monkeypatch.setattr(limits, "TASK_EDGES", 300)
    chain_df = spark.range(3000).selectExpr(
        "format_string('c%04d', id) AS src", "format_string('c%04d', id + 1) AS dst"
    )
    star_df = spark.range(1500).selectExpr("'zhub'", "format_string('s%04d', id)")
    components_df = (
        Graph(chain_df.union(star_df)).components().groupBy("component", "size").count()
    )
    assert_same_rows(components_df, [("c0000", 3001, 3001), ("s0000", 1501, 1501)])


def test_single_claim_lookup_pushes_down_filters(spark, folders, plan_of):
    assert "GreaterThan(claim_amount,10000.0)" in plan_of(
        suspicious_claims(spark, folders["example"])
    )
    plan = plan_of(claim_relationships_typed(spark, folders["example"], "C1"))
    assert (
        "EqualTo(adjuster_id,J1)" in plan and "LessThan(claim_date,2024-03-31)" in plan
    )
    assert "description" not in plan and "NestedLoop" not in plan


def mock_session_without_checkpoints(master: str, conf: dict[str, str]):
    dirs = [None]
    sc = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    configured_session = mock_session_without_checkpoints(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert workspace.get_app_checkpoint_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_app_checkpoint_dir(mock_session_without_checkpoints("yarn", {}))
