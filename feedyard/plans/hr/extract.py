"""Extract landed HR API responses into a single batch of staging files."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.operators.ranking import top_n_rows
from feedyard.operators.reshape import explode_page_records
from feedyard.plans.timeoff.report import (
    RECENT_DAYS,
    REJECTED_REPORTS_TABLE,
    timeoff_feeds,
)
from feedyard.sources.landing import LandingBatch
from feedyard.sources.store import Store

HR_FEEDS = ("profiles", "groups", "timeoff_recent", "timeoff_full")
PROFILES_PER_EXTRACT = 400


def get_recent_profiles(
    profiles: DataFrame, n: int = PROFILES_PER_EXTRACT, rank: str | None = None
) -> DataFrame:
    """Return the ``n`` most recently updated profile records, breaking ties by earliest position in the feed."""
    return top_n_rows(profiles, "updated_at", n, ["page_id", "entry_no"], rank)


def extract_hr(
    pages: DataFrame,
    landing: Store,
    batch: int,
    as_of: datetime,
    feeds: Sequence[str] = HR_FEEDS,
    max_profiles: int | None = None,
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Write profiles, groups and both time-off feeds to the landing store as one batch and return its receipt.

    ``feeds`` selects a subset, so each feed can run on its own schedule. The recent feed looks back ``recent_days``
    days. Reports missing a required label are written to a separate rejects table. If ``max_profiles`` is set, only
    that many of the most recently updated profiles are written, and the receipt counts the rest as lost.
    """
    profiles = explode_page_records(pages, "profiles")
    lost_counts = {}
    if max_profiles is not None:
        profile_count = (
            explode_page_records(pages, "profiles", "updated_at")
            .select(F.count("*"))
            .scalar()
        )
        lost_counts["profiles"] = F.greatest(profile_count - max_profiles, F.lit(0))
        profiles = get_recent_profiles(profiles, max_profiles)
    with timeoff_feeds(pages, as_of, recent_days) as timeoff_tables:
        tables = {
            "profiles": profiles,
            "groups": explode_page_records(pages, "hr_groups"),
            **timeoff_tables,
        }
        selected_names = (
            [*feeds, REJECTED_REPORTS_TABLE] if timeoff_tables.keys() & feeds else feeds
        )
        return LandingBatch(landing, "hr", batch).land(
            {name: tables[name] for name in selected_names}, as_of, lost=lost_counts
        )
