"""Raw feed schemas, and helpers for reading a directory that contains one ``<feed>.parquet`` per feed.

Timestamps are UTC, stored as ``timestamp_ntz``. The loader adds ``_batch`` (extract number, higher is newer),
``_index`` (increases with row position within a load), ``_synced`` (load time) and ``_deleted`` (tombstone).
"""

from pyspark.sql import DataFrame, SparkSession

from feedyard.sources.store import Store, Table

FAMILY_SLOTS = 10

DUTY_LOGS_SCHEMA = """
    id string, driver string, device string, date_time timestamp_ntz, status string, origin string,
    log_state string, malfunction string, log_version string, log_sequence string, event_record_status int,
    event_code int, event_type int, deferral_status string, deferral_minutes int, is_ignored boolean,
    event_check_sum string, is_transitioning boolean, _synced timestamp_ntz
"""

FLEET_EVENTS_SCHEMA = """
    id string, entity string, driver string, device string, date_time timestamp_ntz, rule_id string,
    detail struct<
        ended_at timestamp_ntz, distance_km double, category string, due_date date,
        defects array<struct<component string, remark string, repaired_at timestamp_ntz>>
    >,
    _synced timestamp_ntz
"""

FLEET_REGISTRY_SCHEMA = """
    record_no bigint, entity string, id string, name string, first_name string, last_name string,
    employee_no string, license_number string, is_driver boolean, updated_at timestamp_ntz
"""

DEVICE_STATUS_SCHEMA = """
    _batch bigint, _index bigint, _synced timestamp_ntz, device struct<id string>, date_time timestamp_ntz,
    latitude double, longitude double, is_device_communicating boolean, speed double
"""

VEHICLES_SCHEMA = """
    id bigint, name string, vehicle_status_id bigint, type_name string, group_name string, model_year int,
    driver string, specs string, custom_fields string
"""

_FAMILY_FIELDS = ", ".join(
    f"name_{slot} string, family_relation_{slot} array<string>"
    for slot in range(1, FAMILY_SLOTS + 1)
)

API_PAGES_SCHEMA = f"""
    page_id bigint, endpoint string, fetched_at timestamp_ntz,
    profiles array<struct<
        id string, user_status string, preferred_name string, first_name string, last_name string,
        email string, personal_email string, mobile_phone string, office_direct_dial string,
        home_phone string, dob string, updated_at bigint, job_title struct<title string>,
        links struct<groups array<struct<id string, name string>>>,
        home struct<city string, address1 string, zip string, country_id string, state_id string>,
        {_FAMILY_FIELDS}
    >>,
    hr_groups array<struct<id string, title string, links struct<group_type string>>>,
    reports array<struct<columns array<struct<label string>>, content array<array<string>>>>,
    connections array<struct<
        resource_name string, etag string, display_name string,
        user_defined array<struct<key string, value string>>
    >>
"""

_REQUEST_FIELDS = """
    _batch bigint, _index bigint, _synced timestamp_ntz, guid string, legal_first_name string,
    last_name string, job_title string, leave_type string, approved boolean, days_off double, units string,
    date_submitted string, date_updated string, employee_notes string, manager_notes string,
    leave_start date, leave_end date
"""

# Schemas for a single time-off staging table and for the raw feed that combines the rows of all such tables.
TIMEOFF_REQUESTS_SCHEMA = f"record_id string, {_REQUEST_FIELDS}"
TIMEOFF_STAGING_SCHEMA = f"record_id string, feed string, {_REQUEST_FIELDS}"

PROFILE_LOG_SCHEMA = """
    id string, _synced timestamp_ntz, _index bigint, _deleted boolean, first_name string, last_name string,
    full_name string, email string, user_status string, job_id string, start_date date, departure_date date,
    salary_is_hourly boolean, salary_yearly_amount double, bio string
"""

GROUP_LOG_SCHEMA = """
    id string, _batch bigint, _index bigint, _synced timestamp_ntz, _deleted boolean, title string,
    group_type string, group_type_id string, is_team boolean, member_count bigint, address_address_1 string,
    address_address_2 string, address_city string, address_state string, address_state_id string,
    address_zip string, address_country string, address_country_id string
"""

PROFILE_GROUPS_SCHEMA = "profile_id string, group_id string, _synced timestamp_ntz"

STAFF_ROWS_SCHEMA = """
    row_no bigint, id string, active_employee boolean, first_name string, last_name string, full_name string,
    email string, personal_email string, job_title string, group_name string, mobile_phone string,
    office_direct_dial string, home_phone string, dob date, city string, streetaddress string,
    postalcode string, countrycode string, region string, family_info string
"""

BOARD_LINES_SCHEMA = (
    "file_path string, line_no bigint, line_text string, landed_at timestamp_ntz"
)

TYPED_CONTACTS_SCHEMA = """
    contact_no bigint, resource_name string, display_name string,
    user_defined array<struct<key string, value string>>, created_at timestamp_ntz
"""

SCHEMAS = {
    "duty_logs": DUTY_LOGS_SCHEMA,
    "fleet_events": FLEET_EVENTS_SCHEMA,
    "fleet_registry": FLEET_REGISTRY_SCHEMA,
    "device_status": DEVICE_STATUS_SCHEMA,
    "vehicles": VEHICLES_SCHEMA,
    "api_pages": API_PAGES_SCHEMA,
    "timeoff_staging": TIMEOFF_STAGING_SCHEMA,
    "profile_log": PROFILE_LOG_SCHEMA,
    "group_log": GROUP_LOG_SCHEMA,
    "profile_groups": PROFILE_GROUPS_SCHEMA,
    "staff_rows": STAFF_ROWS_SCHEMA,
    "board_lines": BOARD_LINES_SCHEMA,
    "typed_contacts": TYPED_CONTACTS_SCHEMA,
}


def feed_path(data_dir: str, feed: str) -> str:
    return f"{data_dir.rstrip('/')}/{feed}.parquet"


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read a raw feed with its declared schema."""
    return spark.read.schema(SCHEMAS[feed]).parquet(feed_path(data_dir, feed))


def stage_feed(store: Store, data_dir: str, feed: str) -> Table:
    """Register a raw feed as a staging table in ``store``. Pruning the table does not modify the feed's files."""
    table = store.table(feed)
    table.adopt(feed_path(data_dir, feed), SCHEMAS[feed])
    return table
