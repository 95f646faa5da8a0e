"""Tests for k-d tree sharding."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from feedyard.llm.queries import kd_tree_shards
from feedyard.llm.sharding import ShardingSpec, assign_shards, write_shards
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
)
from tests.support import sort_records, create_df, rows, values, write_parquet

POINTS_SCHEMA = "id long, x double, y double, bytes long"


def make_2d_space():
    return ShardingSpec(F.col("bytes"), ["x", "y"], ["id"])


def group_by_shard(sharded_df, column):
    values_by_shard = defaultdict(list)
    for shard, value in rows(sharded_df, "shard", column):
        values_by_shard[shard].append(value)
    return values_by_shard


def test_shards_are_balanced_despite_skewed_source_and_duplicate_rows(spark, tmp_path):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS[:-1], *("é" * rng.randint(1, 100) for _ in range(4000))]
    languages = ["en", "de", None]
    sources = "aaaabcde"
    docs = [
        (n, text, rng.choice(languages), rng.choice(sources), None)
        for n, text in enumerate(texts)
    ]
    docs += [(None, "copy " * 20, "en", "a", None)] * 2000
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, docs)
    sharded_df = kd_tree_shards(spark, str(tmp_path))

    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, *_ in docs]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded_docs
    ]
    assert rows(sharded_df.drop("shard", "slot")) == sort_records(expected)
    shard_sizes = {
        shard: sum(sizes) for shard, sizes in group_by_shard(sharded_df, "size").items()
    }
    assert sorted(shard_sizes) == list(range(24)) and max(
        shard_sizes.values()
    ) < 1.02 * min(shard_sizes.values())
    assert all(
        sorted(slots) == list(range(len(slots)))
        for slots in group_by_shard(sharded_df, "slot").values()
    )


def test_splits_at_weighted_median_of_widest_dimension(spark):
    points = [
        (4 * x + y, x, 100.0 * y, 30 if x == 0 else 10)
        for x in range(4)
        for y in range(4)
    ]
    sharded_df = assign_shards(
        create_df(spark, POINTS_SCHEMA, points), make_2d_space(), target_bytes=60
    )
    assert rows(sharded_df, "id", "shard") == sort_records(
        (n, 2 * (x > 0) + (y > 100)) for n, x, y, _ in points
    )


def test_shards_match_leaves_of_reference_kd_tree(spark):
    rng = random.Random(1)
    points = [
        (n, rng.expovariate(1), rng.gauss(0, 1000), rng.randint(1, 99))
        for n in range(400)
    ]

    def get_extent(subset, axis):
        return max(point[axis] for point in subset) - min(
            point[axis] for point in subset
        )

    def build_leaves(subset, num_leaves):
        if num_leaves == 1:
            return [subset]
        axis = max(
            (1, 2), key=lambda axis: get_extent(subset, axis) / get_extent(points, axis)
        )
        sorted_points = sorted(subset, key=lambda point: point[axis])
        num_left = num_leaves // 2
        cumulative_bytes = [0, *accumulate(point[3] for point in sorted_points)]
        split_index = min(
            range(len(cumulative_bytes)),
            key=lambda i: (
                abs(cumulative_bytes[i] * num_leaves - cumulative_bytes[-1] * num_left),
                -i,
            ),
        )
        return build_leaves(sorted_points[:split_index], num_left) + build_leaves(
            sorted_points[split_index:], num_leaves - num_left
        )

    expected = [
        (point[0], shard)
        for shard, leaf in enumerate(build_leaves(points, 11))
        for point in leaf
    ]
    assert rows(
        assign_shards(
            create_df(spark, POINTS_SCHEMA, points), make_2d_space(), shards=11
        ),
        "id",
        "shard",
    ) == sort_records(expected)


def test_document_larger_than_shard_is_not_split(spark, tmp_path):
    texts = ["é" * 2_000_000, *EDGE_CASE_TEXTS]
    write_parquet(
        tmp_path / "documents.parquet",
        DOCUMENTS_SCHEMA,
        [(n, text, "en", "a", 0) for n, text in enumerate(texts)],
    )
    expected_sizes = [
        (n, len((text or "").encode()) + 8) for n, text in enumerate(texts)
    ]
    assert rows(kd_tree_shards(spark, str(tmp_path)), "doc_id", "size") == sort_records(
        expected_sizes
    )


def test_assigns_shard_to_every_edge_case_row(spark):
    points = [
        (None, None, None, None),
        (1, float("nan"), float("inf"), 0),
        (2, -1e308, 1e308, 10**12),
    ]
    df = with_conflicting_columns(create_df(spark, POINTS_SCHEMA, points))
    sharded_df = assign_shards(
        df.withColumn("SHARD", F.lit("stale")), make_2d_space(), shards=4
    )
    assert sharded_df.columns == [*df.columns, "shard", "slot"]
    assert rows(sharded_df, "id", "weight") == [
        (1, "weight"),
        (2, "weight"),
        (None, "weight"),
    ]
    assert set(values(sharded_df, "shard")) <= set(range(4))
    assert assign_shards(df.limit(0), make_2d_space(), shards=4).isEmpty()
    with pytest.raises(ValueError, match="either shards or target_bytes"):
        assign_shards(df, make_2d_space())


def test_writes_one_file_per_shard(spark, tmp_path):
    write_shards(
        create_df(spark, POINTS_SCHEMA, [(n, n, 0, 10) for n in range(30)]),
        make_2d_space(),
        str(tmp_path / "out"),
        100,
    )
    assert len(list((tmp_path / "out").glob("shard=*/*.parquet"))) == 3
    assert rows(
        spark.read.parquet(str(tmp_path / "out")), "id", "shard"
    ) == sort_records((n, n // 10) for n in range(30))
