"""Tests for order-dependent operators, checked against plain Python reference implementations."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from feedyard.operators.components import connected_components
from feedyard.operators.ranking import (
    limit_rows_per_group,
    top_n_rows,
    assign_request_batches,
)
from feedyard.operators.timeline import SLICES_PER_PARTITION, Timeline
from tests.support import parse_timestamp, sort_records, create_df, rows

START = parse_timestamp("2024-11-03")


def make_range_boundaries(hot_keys):
    return [
        (key, START + timedelta(minutes=minute), n)
        for key in hot_keys
        for minute in (0, 7, 8, 300)
        for n in (9, 40)
    ]


def generate_timestamped_rows(num_rows, seed):
    """Generate (key, time, id, value) rows with tied timestamps, long gaps and many null values."""
    rng = random.Random(seed)
    minutes = [*range(30), 300, 301, 5000]
    return [
        (
            rng.choice("aaab"),
            START + timedelta(minutes=rng.choice(minutes)),
            n,
            rng.choice([None, None, n]),
        )
        for n in range(num_rows)
    ]


@pytest.mark.parametrize("hot", [(), ("a",), ("a", "b", "absent")])
def test_previous_and_next_values_are_independent_of_hot_key_splitting(spark, hot):
    records = sorted(generate_timestamped_rows(120, seed=1))
    expected = []
    for index, (key, _, row_id, _) in enumerate(records):
        preceding = [
            value
            for other_key, _, _, value in records[:index]
            if other_key == key and value is not None
        ]
        following = [
            value
            for other_key, _, _, value in records[index + 1 :]
            if other_key == key and value is not None
        ]
        expected.append(
            (
                row_id,
                preceding[-1] if preceding else None,
                following[0] if following else None,
            )
        )

    timeline = Timeline("key", "time", ["id"], make_range_boundaries(hot))
    df = create_df(spark, "key string, time timestamp_ntz, id int, value int", records)
    result_df = timeline.with_next(
        timeline.with_previous(df, "before", F.col("value")), "after", F.col("value")
    )
    assert rows(result_df, "id", "before", "after") == sort_records(expected)


@pytest.mark.parametrize("hot", [(), ("a",)])
def test_as_of_join_matches_latest_state_at_or_before_each_event(spark, hot):
    events = generate_timestamped_rows(60, seed=2) + [("c", START, 99, None)]
    states = generate_timestamped_rows(25, seed=3)
    expected = [
        (
            event_id,
            max(
                (
                    state[1:3]
                    for state in states
                    if state[0] == key and state[1] <= event_time
                ),
                default=(None, None),
            )[1],
        )
        for key, event_time, event_id, _ in events
    ]
    schema = "key string, time timestamp_ntz, id int, value int"
    timeline = Timeline("key", "time", ["id"], make_range_boundaries(hot))
    joined_df = timeline.as_of(
        create_df(spark, schema, events), create_df(spark, schema, states), "state"
    )
    assert rows(
        joined_df.select("id", F.col("state.id").alias("state_id"))
    ) == sort_records(expected)


@pytest.mark.parametrize("count", [10_000, 1_000_000])
def test_hot_keys_are_split_by_relative_frequency_not_row_count(spark, count):
    key_expr = "CASE id % 5 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 500) END AS key"
    timeline = Timeline("key", "id").balanced_for(
        spark.range(count).selectExpr(key_expr, "id")
    )
    assert {key for key, _ in timeline.cuts} == {"hot"}
    assert len(timeline.cuts) == pytest.approx(8 * SLICES_PER_PARTITION / 5, rel=0.2)


def test_top_n_rows_sorts_nulls_last_and_breaks_ties_ascending(spark):
    df = create_df(
        spark, "id int, time int", [(1, None), (2, 5), (3, 5), (4, 9), (5, None)]
    )
    assert rows(top_n_rows(df, "time", 4, ["id"], "rank"), "rank", "id") == [
        (1, 4),
        (2, 2),
        (3, 3),
        (4, 1),
    ]


@pytest.mark.parametrize("cap", [1, 20, 65, 500])
def test_limit_rows_per_group_keeps_earliest_rows(spark, cap):
    null_time_rows = [("a", None, n) for n in range(100, 120)]
    records = [
        *sorted(row[:3] for row in generate_timestamped_rows(80, seed=4)),
        *null_time_rows,
        ("c", START, 0),
    ]
    expected = []
    for group in "ab":
        group_rows = [row for row in records if row[0] == group]
        expected += [(*row, max(len(group_rows) - cap, 0)) for row in group_rows[:cap]]
    df = create_df(spark, "kind string, time timestamp_ntz, id int", reversed(records))
    assert rows(
        limit_rows_per_group(df, cap, "kind", ["a", "b"], "time", ["id"])
    ) == sort_records(expected)


@pytest.mark.parametrize("buckets", [1, 7, 4096])
def test_request_batches_are_filled_and_numbered_in_send_order(spark, buckets):
    changes = [("create", n) for n in range(3)] + [("update", n) for n in range(400)]
    batch_sizes = {"delete": 500, "update": 199, "create": 2}
    batched_rows = rows(
        assign_request_batches(
            create_df(spark, "action string, item int", changes),
            batch_sizes,
            ["item"],
            buckets,
        )
    )
    assert sort_records(row[:2] for row in batched_rows) == sort_records(changes)
    assert Counter(
        (batch_number, action) for action, _, batch_number in batched_rows
    ) == {
        (1, "update"): 199,
        (2, "update"): 199,
        (3, "update"): 2,
        (4, "create"): 2,
        (5, "create"): 1,
    }


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain_edges = [(f"c{n:03}", f"c{n + 1:03}") for n in range(120)]
    star_edges = [(f"s{n:03}", "s050") for n in range(100)]
    edges = [
        *chain_edges,
        *star_edges,
        ("x", "y"),
        ("y", "x"),
        ("alone", "alone"),
        ("x", None),
    ]
    components = {}
    for node, label in rows(
        connected_components(create_df(spark, "node string, neighbour string", edges))
    ):
        components.setdefault(label, []).append(node)
    expected = [
        [f"c{n:03}" for n in range(121)],
        [f"s{n:03}" for n in range(100)],
        ["x", "y"],
    ]
    assert sorted(components.values()) == expected
