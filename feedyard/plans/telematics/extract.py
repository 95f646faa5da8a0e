"""Land one batch of the telematics feeds, each filtered to its lookback window."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from feedyard.operators.filters import filter_lookback_window, filter_time_window
from feedyard.operators.reshape import build_iso_columns, temporals_to_iso
from feedyard.operators.versions import filter_latest_batch
from feedyard.plans.fleet.registry import DEVICE, USER, get_user_records
from feedyard.plans.telematics.events import (
    EXCEPTION,
    INSPECTION,
    TRIP,
    VIOLATION,
    filter_events_by_rules,
    filter_by_entity,
    filter_violations_by_users,
    filter_known_drivers,
)
from feedyard.session import persisted
from feedyard.settings import WATCHED_RULES
from feedyard.sources.landing import LandingBatch
from feedyard.sources.store import Store

STATUS_ENTITY = "DeviceStatusInfo"
STATUS_EXPORT = "status_export"
UTC_OFFSET = "+00:00"

EVENT_LOOKBACK = timedelta(hours=4)
REGISTRY_LOOKBACK = timedelta(hours=36)


def extract_telematics(
    events: DataFrame,
    registry: DataFrame,
    status: DataFrame,
    landing: Store,
    batch: int,
    as_of: datetime,
    rules: Sequence[str] = WATCHED_RULES,
    *,
    with_registry: bool = True,
) -> DataFrame:
    """Land recent events, the latest device status and, if ``with_registry``, changed users and devices.

    Each entity is written to its own table, with all temporal fields (including nested ones) as ISO strings. The status
    snapshot is also exported as JSON. No row limit is applied, and events are scanned once. Returns the batch receipt.
    """
    window_start = as_of - EVENT_LOOKBACK
    feeds = {STATUS_ENTITY: temporals_to_iso(filter_latest_batch(status), UTC_OFFSET)}
    if with_registry:
        changed_df = temporals_to_iso(
            filter_lookback_window(registry, "updated_at", as_of, REGISTRY_LOOKBACK),
            UTC_OFFSET,
        )
        feeds |= {
            entity: filter_by_entity(changed_df, entity) for entity in (USER, DEVICE)
        }

    with persisted(filter_time_window(events, "date_time", window_start)) as recent_df:
        windowed_df = filter_known_drivers(
            filter_time_window(recent_df, "date_time", window_start, as_of)
        )
        dfs_by_entity = {
            TRIP: filter_by_entity(windowed_df, TRIP),
            INSPECTION: filter_by_entity(windowed_df, INSPECTION),
            EXCEPTION: filter_events_by_rules(recent_df, rules),
            VIOLATION: filter_violations_by_users(
                recent_df, get_user_records(registry), window_start, as_of
            ).drop("user_id"),
        }
        iso_columns = build_iso_columns(events.schema, UTC_OFFSET)
        feeds |= {
            entity: df.withColumns(iso_columns) for entity, df in dfs_by_entity.items()
        }
        return LandingBatch(landing, "telematics", batch).land(
            feeds, as_of, json_copies={STATUS_ENTITY: STATUS_EXPORT}
        )
