"""Predefined contact directory queries over a folder of raw feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.reshape import explode_page_records
from feedyard.plans.contacts.documents import (
    FAMILY_COLUMNS,
    PROFILE_ENTRY_KEY,
    build_contacts_from_profiles,
    build_contacts_from_rows,
    fan_out_by_status,
    get_group_ids_by_type,
    with_family,
    with_relations,
    with_work_locations,
    write_documents,
)
from feedyard.plans.contacts.identity import build_identity_clusters
from feedyard.plans.contacts.matching import match_untagged_contacts
from feedyard.plans.contacts.sync import (
    sync_contacts_from_profiles,
    sync_contacts_from_rows,
)
from feedyard.plans.contacts.tags import audit_directory, extract_tagged_ids
from feedyard.plans.fleet.registry import get_user_records
from feedyard.sources.feeds import FAMILY_SLOTS, read_feed
from feedyard.sources.store import Store

_CHANGE_COLUMNS = ("action", "guid", "resource_name", "etag", "display_name")
_TAG_FIELDS = ("resource_name", "etag", "user_defined")


def contact_sync_from_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts to delete, update and create based on the flat staff export."""
    staff = read_feed(spark, data_dir, "staff_rows")
    pages = read_feed(spark, data_dir, "api_pages")
    changes = sync_contacts_from_rows(staff, pages, Store.scratch(spark, "contacts"))
    return changes.select(
        *_CHANGE_COLUMNS, F.col("tags")[0]["value"].alias("work_location")
    )


def contact_sync_from_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contacts to delete, update and create based on the nested HR profiles."""
    pages = read_feed(spark, data_dir, "api_pages")
    return sync_contacts_from_profiles(
        pages, pages, pages, Store.scratch(spark, "contacts")
    ).select(*_CHANGE_COLUMNS)


def contact_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request batch of each contact change, with creates deduplicated by GUID."""
    staff = read_feed(spark, data_dir, "staff_rows")
    pages = read_feed(spark, data_dir, "api_pages")
    changes = sync_contacts_from_rows(
        staff, pages, Store.scratch(spark, "contacts"), create_once=True
    )
    return changes.select(
        "action", F.coalesce("resource_name", "guid").alias("item"), "request_no"
    )


def contact_documents_from_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard and executive contacts for the flat staff rows, and write them as JSON documents."""
    contacts = build_contacts_from_rows(read_feed(spark, data_dir, "staff_rows"))
    write_documents(contacts, Store.scratch(spark, "contacts"))
    return contacts.select("position.row_no", "*").drop("position")


def contact_documents_from_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard and executive contacts for the nested HR profiles, and write them as JSON documents."""
    contacts = build_contacts_from_profiles(
        _entries(spark, data_dir, "profiles"), _entries(spark, data_dir, "hr_groups")
    )
    write_documents(contacts, Store.scratch(spark, "contacts"))
    name_columns = ("guid", "given_name", "family_name", "display_name")
    detail_columns = (
        "organization.title",
        "organization.location",
        "emails",
        "phones",
        "birthday",
        "address",
        "relations",
    )
    return contacts.select(
        "position.page_id", "position.entry_no", *name_columns, *detail_columns
    )


def work_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's work locations, in order, and its main location."""
    location_ids = get_group_ids_by_type(_entries(spark, data_dir, "hr_groups"))
    profiles = with_work_locations(_entries(spark, data_dir, "profiles"), location_ids)
    return profiles.select(*PROFILE_ENTRY_KEY, "id", "locations", "location")


def family_slots_to_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each profile's numbered family slots into an array of relations."""
    slot_columns = [
        column.format(slot)
        for column in FAMILY_COLUMNS.values()
        for slot in range(1, FAMILY_SLOTS + 1)
    ]
    return with_relations(
        _entries(spark, data_dir, "profiles", "id", *slot_columns)
    ).select(*PROFILE_ENTRY_KEY, "id", "relations")


def parse_family_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staff row's parsed family, or the raw text if the JSON is malformed."""
    return with_family(read_feed(spark, data_dir, "staff_rows")).select(
        "row_no", "id", "family", "bad_text"
    )


def contact_guid_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GUID tags of the existing contacts, with their resource names and etags."""
    return extract_tagged_ids(_entries(spark, data_dir, "connections", *_TAG_FIELDS))


def contact_directory_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the sync can keep each existing contact up to date, and if not, why."""
    desired = fan_out_by_status(
        read_feed(spark, data_dir, "staff_rows"), F.col("active_employee")
    )
    return audit_directory(
        _entries(spark, data_dir, "connections", *_TAG_FIELDS), desired
    )


def person_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster staff records, telematics users and contacts by person to expose rehires and duplicates."""
    users = get_user_records(read_feed(spark, data_dir, "fleet_registry"))
    return build_identity_clusters(
        read_feed(spark, data_dir, "staff_rows"),
        users,
        _entries(spark, data_dir, "connections"),
    )


def untagged_contact_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely employee match for each untagged contact."""
    return match_untagged_contacts(
        _entries(spark, data_dir, "connections"),
        read_feed(spark, data_dir, "staff_rows"),
    )


def typed_contact_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely employee match for each manually entered, untagged contact."""
    contacts = read_feed(spark, data_dir, "typed_contacts")
    staff = read_feed(spark, data_dir, "staff_rows")
    return match_untagged_contacts(contacts, staff, order=["contact_no"])


def _entries(
    spark: SparkSession, data_dir: str, list_name: str, *fields: str
) -> DataFrame:
    return explode_page_records(
        read_feed(spark, data_dir, "api_pages"), list_name, *fields
    )
