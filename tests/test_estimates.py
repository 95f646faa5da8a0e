"""Tests for sketches and ML models, validated against exact results and held-out rows."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedyard.plans.board.grade_model import fit_grade_model
from feedyard.plans.board.grading import parse_grading_rows
from feedyard.plans.board.queries import PREDICT_FROM, grade_a_prediction
from feedyard.plans.fleet.sites import cluster_parking_sites
from feedyard.plans.telematics.queries import (
    approx_daily_active_drivers,
    approx_heavy_keys,
    approx_landing_delay,
)
from feedyard.sources.feeds import DEVICE_STATUS_SCHEMA, read_feed
from tests.support import (
    parse_timestamp,
    read_feed_records,
    create_df,
    rows,
    sample_dir,
    values,
    write_feeds,
)

LOADS_SCHEMA = (
    "farm_name string, bird_count int, transit_minutes int, grade_a_percent double"
)


@pytest.fixture(scope="module")
def busy_logs(spark, tmp_path_factory):
    """Write logs with a few heavy hitters and too many keys for exact sketches. Return the directory and raw rows."""
    rng = random.Random(0)

    def random_key(sentinel):
        long_tail_key = f"k{rng.randrange(30_000)}"
        return rng.choices(
            [long_tail_key, "shared", "rare", sentinel, None], [90, 1.1, 0.4, 4, 4]
        )[0]

    timestamps = [
        parse_timestamp("2024-11-01 23:59"),
        parse_timestamp("2024-11-02"),
        None,
    ]
    raw_rows = [
        (
            rng.choice(timestamps),
            f"log{n // 2}",
            random_key("UnknownDriverId"),
            random_key("NoDeviceId"),
        )
        for n in range(60_000)
    ]
    logs = [
        {
            "date_time": timestamp,
            "id": log_id,
            "driver": driver and f'{{"id":"{driver}"}}',
            "device": device and f'"{device}"',
        }
        for timestamp, log_id, driver, device in raw_rows
    ]
    return write_feeds(tmp_path_factory.mktemp("busy"), duty_logs=logs), raw_rows


def test_daily_distinct_counts_are_within_five_percent(spark, busy_logs):
    data_dir, raw_rows = busy_logs
    estimates = rows(approx_daily_active_drivers(spark, data_dir))
    assert len(estimates) == 2
    for day, row_count, *approx_counts in estimates:
        day_rows = [row[1:] for row in raw_rows if row[0] and row[0].date() == day]
        exact_counts = [
            len(set(column) - {None, "UnknownDriverId", "NoDeviceId"})
            for column in zip(*day_rows, strict=True)
        ]
        assert (row_count, approx_counts) == (
            len(day_rows),
            pytest.approx(exact_counts, rel=0.05),
        )


def test_heavy_hitters_are_detected_and_infrequent_keys_are_excluded(spark, busy_logs):
    data_dir, raw_rows = busy_logs
    exact_counts = Counter(("driver", row[2]) for row in raw_rows) + Counter(
        ("device", row[3]) for row in raw_rows
    )
    approx_counts = {
        (key_type, key): count
        for key_type, key, count in rows(approx_heavy_keys(spark, data_dir))
    }
    heavy_hitters = [
        ("driver", "shared"),
        ("driver", "UnknownDriverId"),
        ("device", "shared"),
        ("device", "NoDeviceId"),
    ]
    assert approx_counts == pytest.approx(
        {key: exact_counts[key] for key in heavy_hitters}, abs=0.005 * len(raw_rows)
    )


def test_delay_quantiles_are_within_rank_error(spark, awkward_feeds):
    delays = defaultdict(list)
    for row in read_feed_records(awkward_feeds, "fleet_events") + read_feed_records(
        awkward_feeds, "duty_logs"
    ):
        if row["date_time"]:
            delays[row.get("entity", "DutyStatusLog")].append(
                (row["_synced"] - row["date_time"]).total_seconds()
            )

    estimates = rows(approx_landing_delay(spark, awkward_feeds))
    assert {entity: count for entity, count, *_ in estimates} == {
        entity: len(samples) for entity, samples in delays.items()
    }
    for entity, count, *quantiles in estimates:
        sorted_delays = sorted(delays[entity])
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            min_rank = math.floor((probability - 0.002) * count)
            max_rank = min(math.ceil((probability + 0.002) * count) + 1, count)
            assert (
                sorted_delays[min_rank - 1] <= estimate <= sorted_delays[max_rank - 1]
            )


def assert_sites_fit(sites_df, points):
    site_numbers, latitudes, longitudes, counts = zip(
        *sorted(rows(sites_df)), strict=True
    )
    centroids, points = np.column_stack([latitudes, longitudes]), np.array(points)
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    labels = squared_distances.argmin(axis=1)
    assert (
        site_numbers == tuple(range(1, len(site_numbers) + 1))
        and len(site_numbers) <= 8
    )
    assert centroids.tolist() == sorted(centroids.tolist())
    assert np.bincount(labels).tolist() == list(counts)
    assert all(
        math.dist(centroid, points[labels == label].mean(axis=0)) <= 0.01
        for label, centroid in enumerate(centroids)
    )
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.1 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_site_clusters_fit_parked_positions(spark, awkward_feeds):
    status_rows = read_feed_records(awkward_feeds, "device_status")
    parked_positions = [
        (row["latitude"], row["longitude"]) for row in status_rows if row["speed"] == 0
    ]
    points = [
        point for point in parked_positions if None not in point and point != (0, 0)
    ]
    assert_sites_fit(
        cluster_parking_sites(read_feed(spark, awkward_feeds, "device_status")), points
    )


@pytest.mark.parametrize(
    "points", [[(43.25, -80.0625)], [(0.0, 5.0), (0.0, 5.0), (-90.0, 180.0)]]
)
def test_clustering_handles_fewer_positions_than_max_sites(spark, points):
    invalid_points = [(0.0, 0.0), (91.0, 0.0), (None, 1.0), (math.nan, 1.0)]
    status_rows = [
        {"latitude": latitude, "longitude": longitude, "speed": 0.0}
        for latitude, longitude in points + invalid_points
    ]
    assert_sites_fit(
        cluster_parking_sites(create_df(spark, DEVICE_STATUS_SCHEMA, status_rows)),
        points,
    )


def test_grade_predictions_beat_mean_baseline_on_held_out_loads(spark):
    data_dir = sample_dir("sf0.01")
    loads = rows(
        parse_grading_rows(read_feed(spark, data_dir, "board_lines")),
        "kill_date",
        "grade_a_percent",
    )
    training_mean = np.mean(
        [
            grade
            for day, grade in loads
            if day and day < PREDICT_FROM and grade is not None
        ]
    )
    held_out_rows = rows(
        grade_a_prediction(spark, data_dir), "grade_a_percent", "predicted_percent"
    )
    assert len(held_out_rows) == sum(
        1 for day, _ in loads if day and day >= PREDICT_FROM
    )
    grades, predicted = np.array([row for row in held_out_rows if row[0] is not None]).T
    assert np.linalg.norm(grades - predicted) <= 0.6 * np.linalg.norm(
        grades - training_mean
    )


def test_grade_model_is_robust_to_outliers_nulls_and_unseen_farms(spark):
    def make_load(farm_no, bird_count, transit_minutes):
        return (
            f"farm {farm_no}",
            bird_count,
            transit_minutes,
            90.0 + farm_no % 5 - bird_count / 2000 - transit_minutes / 50,
        )

    rng = random.Random(0)
    loads = [
        make_load(rng.randrange(10), rng.randrange(3000, 9000), rng.randrange(30, 300))
        for _ in range(2000)
    ]
    model = fit_grade_model(
        create_df(
            spark,
            LOADS_SCHEMA,
            [*loads, ("farm 1", 999_999_999, 100, 85.0), (None, None, None, 85.0)],
        )
    )

    predictions_df = model.predict(
        create_df(
            spark, LOADS_SCHEMA, [make_load(0, 3500, 250), make_load(4, 8000, 40)]
        )
    )
    for grade, predicted in rows(
        predictions_df, "grade_a_percent", "predicted_percent"
    ):
        assert predicted == pytest.approx(grade, abs=0.3)
    edge_cases_df = create_df(
        spark,
        LOADS_SCHEMA,
        [("new farm", None, None, None), (None, 999_999_999, 999_999_999, 0.0)],
    )
    assert all(
        0 <= predicted <= 100
        for predicted in values(model.predict(edge_cases_df), "predicted_percent")
    )
