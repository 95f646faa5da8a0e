"""Identity resolution: link the records in different systems that refer to the same person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.functions.text import match_key
from feedyard.operators.components import connected_components
from feedyard.operators.lookup import lookup_join
from feedyard.operators.reshape import union_by_name
from feedyard.plans.contacts.tags import profile_id, tag_values
from feedyard.session import materialize


def build_identity_clusters(
    staff: DataFrame, users: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Cluster staff records, telematics users and directory contacts linked, even transitively, by an id or email.

    Returns each ``member_id`` with its ``cluster_id`` (the minimum member id in the cluster) and ``cluster_size``.
    Records that share an identifier are linked only to the minimum node among them, so a shared mailbox adds
    one edge per record rather than one per pair.
    """
    identifier_dfs = [
        _explode_identifiers(
            staff, "staff:", "id", F.array("id", "email", "personal_email")
        ),
        _explode_identifiers(users, "user:", "id", F.array("employee_no", "name")),
        _explode_identifiers(
            contacts, "contact:", "resource_name", F.transform(tag_values(), profile_id)
        ),
    ]
    node_identifiers = materialize(union_by_name(identifier_dfs))
    min_nodes = node_identifiers.groupBy("identifier").agg(
        F.min("node").alias("neighbour")
    )
    edges = lookup_join(node_identifiers, min_nodes, ["identifier"], "inner")

    members = (
        node_identifiers.select("node")
        .distinct()
        .join(connected_components(edges), "node", "left")
        .select(
            F.col("node").alias("member_id"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("member_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return lookup_join(members, clusters, ["component"]).drop("component")


def _explode_identifiers(
    records: DataFrame, prefix: str, key: str, identifiers: Column
) -> DataFrame:
    """Return one row per record and identifier. A record with no identifiers gets one row with a null identifier."""
    identifier = F.explode_outer(F.transform(identifiers, match_key)).alias(
        "identifier"
    )
    return records.dropna(subset=key).select(
        F.concat(F.lit(prefix), key).alias("node"), identifier
    )
