"""User and device records from the telematics service. Ids may be duplicated; the latest record takes precedence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.functions.text import full_name, match_key
from feedyard.operators.lookup import lookup_join, enrich_with_dimension
from feedyard.operators.validate import split_rejects, with_reject_reason
from feedyard.operators.versions import earliest_per_key, latest_per_key
from feedyard.session import materialize
from feedyard.sources.store import Table

USER, DEVICE = "User", "Device"

# Maximum length of a string column in the driver table.
MAX_TEXT_LENGTH = 255


def get_user_records(registry: DataFrame) -> DataFrame:
    """Return all raw user records."""
    return registry.where(F.col("entity") == USER)


def get_device_records(registry: DataFrame) -> DataFrame:
    """Return ``record_no``, ``device_id`` and ``device_name`` for all device records."""
    devices = registry.where(F.col("entity") == DEVICE)
    return devices.select(
        "record_no", F.col("id").alias("device_id"), F.col("name").alias("device_name")
    )


def flatten_users(registry: DataFrame) -> DataFrame:
    """Project all user records to ``record_no`` and the eight driver table columns."""
    return get_user_records(registry).select(
        "record_no",
        F.col("id").alias("driver_id"),
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "first_name",
        "last_name",
        F.col("employee_no").alias("guid"),
        "license_number",
        F.col("name").alias("email"),
        "is_driver",
    )


def get_current_users(registry: DataFrame) -> DataFrame:
    """Return the latest flattened record for each user."""
    return latest_per_key(flatten_users(registry), ["driver_id"], ["record_no"])


def with_device_name(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``device_name`` by looking up ``device_id``; null for devices missing from the registry."""
    return enrich_with_dimension(
        df, get_device_records(registry), "device_id", ["device_name"], ["record_no"]
    )


def refresh_driver_table(
    registry: DataFrame, table: Table, rejects: Table
) -> DataFrame:
    """Rebuild the driver table from the user records, writing invalid rows to ``rejects``.

    Returns every user record with its ``reject_reason``, which is null for loaded rows.
    """
    validated = materialize(
        with_reject_reason(
            flatten_users(registry), "driver_id", "record_no", MAX_TEXT_LENGTH
        )
    )
    valid, rejected = split_rejects(validated)
    rejects.replace(rejected)
    table.replace(valid.drop("record_no"))
    return validated


def reconcile_with_hr(registry: DataFrame, profiles: DataFrame) -> DataFrame:
    """Join users to current profiles on the manually entered employee number and flag discrepancies.

    ``finding`` is one of ``no_number``, ``no_profile``, ``not_active`` or ``ok``.
    """
    users = get_current_users(registry).select(
        "driver_id",
        F.col("guid").alias("employee_no"),
        "is_driver",
        match_key(F.col("guid")).alias("number"),
    )
    keyed_profiles = profiles.select(
        match_key(F.col("id")).alias("number"),
        F.col("id").alias("profile_id"),
        "user_status",
    )
    finding = (
        F.when(F.col("number").isNull(), "no_number")
        .when(F.col("profile_id").isNull(), "no_profile")
        .when(~F.col("user_status").eqNullSafe("active"), "not_active")
        .otherwise("ok")
    )
    joined = lookup_join(
        users, earliest_per_key(keyed_profiles, ["number"], ["profile_id"]), ["number"]
    )
    return joined.withColumn("finding", finding).drop("number")
