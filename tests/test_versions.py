"""Tests for selecting the latest records from staging and applying retention."""

import pytest

from feedyard.operators.versions import (
    list_batch_numbers,
    filter_latest_batch,
    latest_per_key,
    filter_live_records,
    prune_old_batches,
)
from feedyard.plans.maintenance import prune_history
from tests.support import sort_records, create_df, rows, values


def test_latest_per_key_selects_latest_version_with_nulls_last(spark):
    versions = [
        ("a", 1, 9, "old"),
        ("a", 2, 1, "tied"),
        ("a", 2, 2, None),
        ("a", None, 9, "undated"),
    ]
    log_df = create_df(
        spark,
        "id string, time int, place int, value string",
        [*versions, ("b", None, 1, "only")],
    )
    assert rows(latest_per_key(log_df, ["id"], ["time", "place"]), "id", "value") == [
        ("a", None),
        ("b", "only"),
    ]


@pytest.mark.parametrize(
    ("deny", "expected"), [((), ["denied", "live"]), (("denied",), ["live"])]
)
def test_filter_live_records_excludes_deleted_null_and_denylisted_rows(
    spark, deny, expected
):
    records = [
        ("live", False),
        ("gone", True),
        ("unknown", None),
        (None, False),
        ("denied", False),
    ]
    assert (
        values(
            filter_live_records(
                create_df(spark, "id string, _deleted boolean", records), deny=deny
            ),
            "id",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("staged", "latest", "kept"),
    [
        ([1, 2, 2, None], [2, 2], [2, 2, None]),
        ([None, None], [], [None, None]),
        ([], [], []),
    ],
)
def test_null_batch_rows_are_excluded_from_latest_batch_and_never_pruned(
    spark, staged, latest, kept
):
    staging_df = create_df(spark, "_batch long", [(batch,) for batch in staged])
    assert values(filter_latest_batch(staging_df), "_batch") == latest
    assert values(prune_old_batches(staging_df), "_batch") == sort_records(kept)


def test_batch_numbers_are_distinct_and_ascending(spark):
    staging_df = create_df(spark, "_batch long", [(9,), (None,), (3,), (9,), (5,)])
    assert (list_batch_numbers(staging_df), list_batch_numbers(staging_df, last=2)) == (
        [3, 5, 9],
        [5, 9],
    )


def test_prune_history_uses_single_cutoff_for_all_keys(spark, store):
    versions = [("a", 1), ("a", 5), ("b", 2), ("b", 3), ("c", 4), ("c", 6), ("c", None)]
    log = store.table("log")
    log.create(create_df(spark, "id string, _synced int", versions).coalesce(2))
    latest_df = latest_per_key(log.read(), ["id"], ["_synced"])
    prune_history(log.snapshot(), latest_df.limit(0))
    assert log.read().count() == 7
    prune_history(log.snapshot(), latest_df)
    assert values(log.read(), "_synced") == [3, 4, 5, 6, None]
