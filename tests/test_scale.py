"""Tests that query plans avoid single-task bottlenecks on skewed keys and large tables."""

import pytest
from pyspark.sql import functions as F

from feedyard.operators.lookup import (
    anti_join,
    semi_join,
    enrich_with_dimension,
    with_match_flag,
)
from feedyard.operators.merge import upsert
from feedyard.operators.timeline import Timeline
from feedyard.operators.versions import latest_per_key
from feedyard.plans.duty.queries import driver_daily_duty_hours, exception_duty_status
from feedyard.plans.telematics.queries import exception_events_for_rules
from feedyard.session import new_scratch_path
from tests.support import final_plan, sample_dir

ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame with one row per second, where a third of the rows have the key ``hot``."""
    return spark.range(ROWS, numPartitions=8).selectExpr(
        "id",
        "IF(id % 3 = 0, 'hot', string(id)) AS key",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-11-03') AS time",
        "sha2(string(id), 256) AS payload",
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda df, lookup_df: enrich_with_dimension(
            df, lookup_df, "key", ["name"], ["name"]
        ),
        lambda df, lookup_df: semi_join(df, lookup_df, ["key"]),
        lambda df, lookup_df: anti_join(df, lookup_df, ["key"]),
        lambda df, lookup_df: with_match_flag(df, lookup_df, ["key"], "listed"),
    ],
    ids=["enrich", "keep", "drop", "mark"],
)
def test_non_broadcast_lookup_uses_skew_join(skewed, set_conf, join):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    lookup_df = skewed.select("key", F.col("id").alias("name"))
    assert "skew=true" in final_plan(join(skewed, lookup_df))


def test_latest_per_key_drops_old_versions_before_the_shuffle(skewed):
    pre_shuffle_plan = final_plan(latest_per_key(skewed, ["key"], ["time"])).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize(
    "time",
    ["time", "TIMESTAMP_NTZ '2024-03-31 02:30:00.000001'"],
    ids=["running", "stuck"],
)
def test_timeline_spreads_hot_key_across_partitions(skewed, set_conf, time):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = skewed.withColumn("time", F.expr(time))
    lagged_df = (
        Timeline("key", "time", ["id"])
        .balanced_for(df)
        .with_previous(df, "previous", F.col("id"))
    )
    partition_stats = (
        lagged_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("previous"))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_stats) < ROWS / 5


def test_small_upsert_does_not_shuffle_target(spark, skewed, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    source_df = spark.range(5).selectExpr("id", "'new' AS payload")
    assert "Exchange hashpartitioning" not in final_plan(
        upsert(skewed.select("id", "payload"), source_df, ["id"])
    )


@pytest.mark.parametrize("query", [driver_daily_duty_hours, exception_duty_status])
def test_hot_key_splitting_scans_duty_logs_once(spark, query):
    plan = final_plan(query(spark, sample_dir("sf0.01")))
    assert "_slice" in plan
    assert (
        len(
            [
                line
                for line in plan.splitlines()
                if "FileScan" in line and "log_version" in line
            ]
        )
        == 1
    )


def test_scan_uses_predicate_pushdown_and_nested_column_pruning(spark, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "2000"})
    plan = final_plan(exception_events_for_rules(spark, sample_dir("sf0.001")))
    for expected_fragment in (
        "In(rule_id",
        "GreaterThanOrEqual(date_time",
        "detail:struct<ended_at:timestamp_ntz>",
    ):
        assert expected_fragment in plan


def test_scratch_path_is_under_session_checkpoint_dir(spark, set_conf):
    set_conf({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    set_conf({"spark.checkpoint.dir": "hdfs://shared/space/"})
    assert new_scratch_path(spark, "step").startswith("hdfs://shared/space/step-")
