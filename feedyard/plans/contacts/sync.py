"""Compute the changes that reconcile the directory with the staff data, and write them as request bodies.

No requests are sent. A run publishes two tables together, both partitioned by action:
``changes`` has one JSON line per contact, and ``requests`` has one per request with its ``body``. Both include
``request_no``, which a sender can use to trace a change and to resume.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.operators.lookup import semi_join, lookup_join
from feedyard.operators.ranking import assign_request_batches
from feedyard.operators.reshape import (
    explode_page_records,
    union_with_label,
    union_by_name,
)
from feedyard.operators.versions import latest_per_key
from feedyard.plans.contacts.documents import (
    DEFAULT_DIRECTORY_CONFIG,
    STANDARD_SUFFIX,
    DirectoryConfig,
    build_contacts_from_profiles,
    build_contacts_from_rows,
    document,
)
from feedyard.plans.contacts.tags import extract_tagged_ids, resolve_guid_owners
from feedyard.plans.hr.profiles import is_active
from feedyard.session import materialize, temporary_folder
from feedyard.sources.store import Store

# Maximum number of items per request. Actions are listed in the order in which they must be sent.
REQUEST_SIZE_LIMITS = {"delete": 500, "update": 199, "create": 200}

# The document fields that requests write and read back.
FIELD_MASK = "names,emailAddresses,organizations,phoneNumbers,memberships,userDefined,birthdays,addresses,relations"


def diff_contacts(
    desired: DataFrame, tags: DataFrame, *, create_once: bool = False
) -> DataFrame:
    """Classify each desired contact as an ``update`` of the contact that owns its GUID, or as a ``create``.

    Updates are deduplicated per contact, keeping the last by ``position``. A new GUID that appears more than once
    is created once per row, or only from its last row if ``create_once`` is set.
    """
    matched = lookup_join(desired, resolve_guid_owners(tags), ["guid"])
    is_new = F.col("resource_name").isNull()
    updates = latest_per_key(matched.where(~is_new), ["resource_name"], ["position"])
    creates = (
        latest_per_key(matched.where(is_new), ["guid"], ["position"])
        if create_once
        else matched.where(is_new)
    )
    return union_with_label({"update": updates, "create": creates}, "action")


def find_stale_contacts(
    tags: DataFrame, inactive_staff: DataFrame, protected_marker: str
) -> DataFrame:
    """Return a ``delete`` for each contact tagged with the standard GUID or bare id of an inactive employee."""
    tagged = tags.select(
        "resource_name",
        F.replace("guid", F.lit(STANDARD_SUFFIX), F.lit("")).alias("id"),
    )
    stale = semi_join(
        tagged, inactive_staff.where(~F.col("id").contains(protected_marker)), ["id"]
    )
    return (
        stale.select("resource_name").distinct().withColumn("action", F.lit("delete"))
    )


def with_request_no(
    changes: DataFrame, batch_sizes: Mapping[str, int] = REQUEST_SIZE_LIMITS
) -> DataFrame:
    """Assign each change to a request batch and add its ``request_no``. The numbering is deterministic."""
    return assign_request_batches(changes, batch_sizes, ["resource_name", "position"])


def build_request_bodies(changes: DataFrame) -> DataFrame:
    """Build the JSON ``body`` of each request from changes that already have a ``request_no``."""
    person = (
        document()
        .withField("etag", F.col("etag"))
        .withField("resourceName", F.col("resource_name"))
    )
    people = F.col("people")
    people_by_resource = F.map_from_arrays(people["resourceName"], people).alias(
        "contacts"
    )
    new_people = F.transform(
        people, lambda contact: F.struct(contact.alias("contactPerson"))
    ).alias("contacts")
    update_mask = F.lit(FIELD_MASK).alias("updateMask")
    read_mask = F.lit(FIELD_MASK).alias("readMask")
    body = (
        F.when(
            F.col("action") == "delete",
            F.to_json(F.struct(people["resourceName"].alias("resourceNames"))),
        )
        .when(
            F.col("action") == "update",
            F.to_json(F.struct(people_by_resource, update_mask, read_mask)),
        )
        .otherwise(F.to_json(F.struct(new_people, read_mask)))
    )
    requests = changes.groupBy("action", "request_no").agg(
        F.collect_list(person).alias("people")
    )
    return requests.select("action", "request_no", body.alias("body"))


def sync_contacts(
    desired: DataFrame,
    inactive_staff: DataFrame,
    contact_pages: DataFrame,
    output: Store,
    directory: DirectoryConfig = DEFAULT_DIRECTORY_CONFIG,
    batch_sizes: Mapping[str, int] = REQUEST_SIZE_LIMITS,
    *,
    create_once: bool = False,
) -> DataFrame:
    """Overwrite the ``changes`` and ``requests`` tables for the desired contacts, and return the changes."""
    tags = extract_tagged_ids(explode_page_records(contact_pages, "connections"))
    upserts = diff_contacts(desired, tags, create_once=create_once)
    deletes = find_stale_contacts(tags, inactive_staff, directory.protected_marker)
    with temporary_folder(output.spark, "contacts") as temp_dir:
        changes = materialize(
            with_request_no(
                materialize(union_by_name([upserts, deletes]), temp_dir), batch_sizes
            )
        )

    contact = F.when(F.col("action") != "delete", document()).alias("contact")
    change_records = changes.select(
        "action", "request_no", "guid", "resource_name", "etag", contact
    )
    output.publish(
        [
            output.table("changes", "json", "action").replacing(change_records),
            output.table("requests", "json", "action").replacing(
                build_request_bodies(changes)
            ),
        ]
    )
    return changes


def sync_contacts_from_rows(
    staff: DataFrame,
    contact_pages: DataFrame,
    output: Store,
    directory: DirectoryConfig = DEFAULT_DIRECTORY_CONFIG,
    *,
    create_once: bool = False,
) -> DataFrame:
    """Reconcile the directory with the flat staff export."""
    inactive_staff = staff.where(~F.col("active_employee"))
    desired = build_contacts_from_rows(staff, directory)
    return sync_contacts(
        desired,
        inactive_staff,
        contact_pages,
        output,
        directory,
        create_once=create_once,
    )


def sync_contacts_from_profiles(
    profile_pages: DataFrame,
    group_pages: DataFrame,
    contact_pages: DataFrame,
    output: Store,
    directory: DirectoryConfig = DEFAULT_DIRECTORY_CONFIG,
    *,
    create_once: bool = False,
) -> DataFrame:
    """Reconcile the directory with the paginated, nested HR profiles."""
    profiles = explode_page_records(profile_pages, "profiles")
    inactive_staff = profiles.where(~is_active(F.col("user_status")))
    desired = build_contacts_from_profiles(
        profiles, explode_page_records(group_pages, "hr_groups"), directory
    )
    return sync_contacts(
        desired,
        inactive_staff,
        contact_pages,
        output,
        directory,
        create_once=create_once,
    )
