"""Merge overlapping telematics extracts into one flattened, current-state table per entity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.operators.reshape import normalize_refs, union_with_label
from feedyard.operators.versions import latest_per_key
from feedyard.plans.telematics.events import EXCEPTION, INSPECTION, TRIP, VIOLATION
from feedyard.session import run_in_parallel, materialize, temporary_folder
from feedyard.sources.store import PARTITION_BY_SYNC_DAY, TableChange, Store

ENTITIES = (TRIP, EXCEPTION, INSPECTION, VIOLATION)
DEFECTS_TABLE = "DVIRDefect"

RECORD_SCHEMA = """
    id string, driver_id string, device_id string, date_time timestamp_ntz, rule_id string, ended_at timestamp_ntz,
    distance_km double, category string, due_date date, _synced timestamp_ntz
"""
DEFECT_SCHEMA = "id string, _synced timestamp_ntz, defect_no int, component string, remark string, repaired_at timestamp_ntz"


def sync_fleet_events(events: DataFrame, warehouse: Store) -> None:
    """Upsert newly landed events into their entity tables, and inspection defects into a child table.

    A reading is applied only if it was synced after the stored one, and it then replaces all of that record's defects.
    All five tables are committed atomically, so a failed or repeated run neither loses nor duplicates rows. The tables
    are partitioned by sync day, and only partitions that contain a superseded reading are rewritten.
    """
    tables = {
        name: warehouse.table(name).partitioned(PARTITION_BY_SYNC_DAY)
        for name in (*ENTITIES, DEFECTS_TABLE)
    }
    snapshots = {
        name: table.snapshot(DEFECT_SCHEMA if name == DEFECTS_TABLE else RECORD_SCHEMA)
        for name, table in tables.items()
    }
    existing_df = union_with_label(
        {entity: snapshots[entity].rows.select("id", "_synced") for entity in ENTITIES},
        "entity",
    )
    flattened_df = normalize_refs(events.where(F.col("entity").isin(*ENTITIES))).select(
        "entity",
        "id",
        "driver_id",
        "device_id",
        "date_time",
        "rule_id",
        "detail.*",
        "_synced",
    )
    joined_df = latest_per_key(flattened_df, ["entity", "id"], ["_synced"]).join(
        existing_df.withColumnRenamed("_synced", "replaces"), ["entity", "id"], "left"
    )

    with temporary_folder(warehouse.spark, "events") as temp_dir:
        upserts_df = materialize(
            joined_df.where(
                F.isnull("replaces") | (F.col("_synced") > F.col("replaces"))
            ),
            temp_dir,
        )

        def plan_upsert(name: str) -> TableChange:
            readings_df = upserts_df.where(
                F.col("entity") == (INSPECTION if name == DEFECTS_TABLE else name)
            )
            superseded_df = readings_df.dropna(subset="replaces").withColumn(
                "_synced", F.col("replaces")
            )
            affected = snapshots[name].partitions(
                superseded_df.select(tables[name].partition())
            )
            unchanged_df = affected.rows.join(
                superseded_df.select("id"), "id", "left_anti"
            )
            incoming_df = (
                _explode_defects(readings_df) if name == DEFECTS_TABLE else readings_df
            )
            return affected.rewriting(
                tables[name].rebalanced(
                    unchanged_df.unionByName(incoming_df.select(*unchanged_df.columns))
                )
            )

        warehouse.publish(run_in_parallel(warehouse.spark, plan_upsert, tables))


def read_records_with_defects(warehouse: Store) -> DataFrame:
    """Return one row per stored record and defect. A record with no defects gets a single row with ``defect_no`` 0."""
    snapshots = warehouse.snapshots()
    records_df = union_with_label(
        {entity: snapshots[entity].rows for entity in ENTITIES}, "entity"
    )
    defects_df = union_with_label(
        {INSPECTION: snapshots[DEFECTS_TABLE].rows.drop("_synced")}, "entity"
    )
    joined_df = records_df.join(defects_df, ["entity", "id"], "left").fillna(
        0, ["defect_no"]
    )
    return joined_df.select(
        "entity", "id", "defect_no", *records_df.columns[2:], *defects_df.columns[3:]
    )


def _explode_defects(inspections: DataFrame) -> DataFrame:
    exploded_df = inspections.select(
        "id", "_synced", F.posexplode("defects").alias("place", "defect")
    )
    return exploded_df.where(F.isnotnull("defect")).select(
        "*", (F.col("place") + 1).alias("defect_no"), "defect.*"
    )
