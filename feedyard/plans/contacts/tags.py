"""Extract and audit the GUID tags that link existing directory contacts to employees."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.operators.lookup import semi_join, lookup_join
from feedyard.operators.versions import earliest_per_key
from feedyard.plans.contacts.documents import (
    EXECUTIVE_SUFFIX,
    GUID_TAG,
    STANDARD_SUFFIX,
)


def tag_values(key: str = GUID_TAG) -> Column:
    """Return the values of a contact's tags whose key is exactly ``key``."""
    return F.filter("user_defined", lambda tag: tag["key"] == key)["value"]


def profile_id(guid: Column) -> Column:
    """Extract the profile id from a GUID by stripping one trailing contact suffix."""
    return F.regexp_replace(guid, rf"(?:{STANDARD_SUFFIX}|{EXECUTIVE_SUFFIX})\z", "")


def extract_tagged_ids(contacts: DataFrame, key: str = GUID_TAG) -> DataFrame:
    """Return one row per GUID tag. Untagged contacts produce no rows, so a sync never modifies them."""
    tags = contacts.select(
        "*", F.posexplode("user_defined").alias("place", "tag")
    ).where(F.col("tag.key") == key)
    tag_no = (F.col("place") + 1).alias("tag_no")
    guid = F.col("tag.value").alias("guid")
    return tags.select("page_id", "entry_no", tag_no, guid, "resource_name", "etag")


def resolve_guid_owners(tags: DataFrame) -> DataFrame:
    """Resolve each GUID to the first contact in the feed that is tagged with it."""
    return earliest_per_key(tags, ["guid"], ["page_id", "entry_no"]).select(
        "guid", "resource_name", "etag"
    )


def audit_directory(contacts: DataFrame, desired: DataFrame) -> DataFrame:
    """Report whether a sync of the ``desired`` GUIDs keeps each contact up to date, and if not, why.

    ``finding`` is ``ok``, ``untagged``, ``unwanted`` (none of its GUIDs are desired), ``duplicate`` (earlier
    contacts own its desired GUIDs) or ``merged`` (it owns several desired GUIDs).
    """
    owners = semi_join(
        resolve_guid_owners(extract_tagged_ids(contacts)), desired, ["guid"]
    )
    contact_guids = contacts.select(
        "resource_name", F.explode_outer(tag_values()).alias("guid")
    ).distinct()
    owned_count = F.count_if(F.col("owner") == F.col("resource_name"))
    finding = (
        F.when(F.count("guid") == 0, "untagged")
        .when(F.count("owner") == 0, "unwanted")
        .when(owned_count == 0, "duplicate")
        .when(owned_count > 1, "merged")
        .otherwise("ok")
    )
    return (
        lookup_join(
            contact_guids,
            owners.select("guid", F.col("resource_name").alias("owner")),
            ["guid"],
        )
        .groupBy("resource_name")
        .agg(F.count("guid").cast("int").alias("guid_count"), finding.alias("finding"))
    )
