"""Read and write landing-zone JSON: paginated API responses and telematics entity feeds.

Readers take an explicit schema and fail on malformed documents instead of returning rows of nulls.
"""

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from feedyard.functions.json_text import parse_json_variant
from feedyard.functions.times import TIME_FORMATS
from feedyard.operators.columns import to_struct_type, create_empty_df
from feedyard.operators.filters import TimeRange
from feedyard.sources.files import Files, escape_glob_paths
from feedyard.sources.inputs import InputFiles

REF_COLUMNS = ("driver", "device")
EVENT_TIME_COLUMN = "date_time"

_DAY_COLUMN = "_day"
_CORRUPT_RECORD_COLUMN = "_refused_line"
_PERMISSIVE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines to a new directory, omitting null fields and preserving microsecond precision."""
    df.write.options(**TIME_FORMATS).json(path)


def read_json_pages(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    array_columns: Sequence[str],
    *,
    multiline: bool = False,
) -> DataFrame:
    """Explode the ``array_columns`` of the JSON pages under ``path`` into one row per record, in a single scan.

    Each row has ``page_id``, ``list_name``, a 1-based ``entry_no``, and the record in a struct column named
    after its array. A missing array produces no rows. Files contain one document per line or, with
    ``multiline``, a single document or array of documents with any formatting.
    """
    pages_df = spark.read.json(path, schema, multiLine=multiline, mode="FAILFAST")
    per_array_df = pages_df.select(
        "page_id",
        *array_columns,
        F.explode(F.lit(list(array_columns))).alias("list_name"),
    )
    masked_arrays = [
        F.coalesce(F.when(F.col("list_name") == name, F.col(name)), F.array()).alias(
            name
        )
        for name in array_columns
    ]
    entries_df = per_array_df.select(
        "page_id",
        "list_name",
        F.posexplode(F.arrays_zip(*masked_arrays)).alias("position", "entry"),
    )
    return entries_df.select(
        "page_id", "list_name", (F.col("position") + 1).alias("entry_no"), "entry.*"
    )


def write_entity_feed(
    df: DataFrame,
    root: str,
    entity: str,
    ref_columns: Sequence[str] = REF_COLUMNS,
    *,
    by_day: bool = False,
) -> None:
    """Export an entity as JSON Lines with reference columns embedded as JSON values. Invalid references are omitted.

    With ``by_day``, rows are partitioned by the UTC date of ``date_time`` and appended to any existing partitions.
    """
    feed_df = df.withColumns(
        {
            name: parse_json_variant(F.col(name), ["id"])
            for name in ref_columns
            if name in df.columns
        }
    )
    if by_day:
        partitioned_df = feed_df.withColumn(
            _DAY_COLUMN, F.col(EVENT_TIME_COLUMN).cast("date")
        ).hint("rebalance", _DAY_COLUMN)
        partitioned_df.write.options(**TIME_FORMATS).partitionBy(_DAY_COLUMN).json(
            f"{root}/{entity}", mode="append"
        )
    else:
        write_json(feed_df, f"{root}/{entity}")


def read_entity_feed(
    spark: SparkSession,
    root: str,
    entity: str,
    schema: StructType | str,
    where: Column | str | None = None,
    ref_columns: Sequence[str] = REF_COLUMNS,
    period: TimeRange | None = None,
) -> DataFrame:
    """Read an entity's JSON Lines feed, filtered by ``period`` and the ``where`` predicate.

    Day partitions outside the period are pruned without being listed or opened.

    A reference may be an object in one record and a plain string in the next, so references are returned as JSON
    strings. They are read as variants, which reject duplicate keys. A rejected record is reparsed without variants,
    and the read fails if the record is malformed.
    """
    target_schema = to_struct_type(schema)
    corrupt_record = F.col(_CORRUPT_RECORD_COLUMN)
    read_fields = [
        StructField(field.name, VariantType()) if field.name in ref_columns else field
        for field in target_schema
    ]
    raw_df = _scan_day_partitions(
        spark,
        f"{root}/{entity}",
        StructType(read_fields).add(_CORRUPT_RECORD_COLUMN, "string"),
        period,
    )
    reparsed = F.from_json(corrupt_record, target_schema, {"mode": "FAILFAST"})

    def resolve_column(name: str) -> Column:
        if name not in ref_columns:
            return F.when(corrupt_record.isNull(), F.col(name)).otherwise(
                reparsed[name]
            )
        # Parsing as a string strips the quotes from a plain string value, so fall back only for the invalid reference.
        parsed_ref = F.from_json(
            corrupt_record,
            f"`{name}` variant, {_CORRUPT_RECORD_COLUMN} string",
            _PERMISSIVE_OPTIONS,
        )
        valid_json = F.when(corrupt_record.isNull(), F.to_json(name)).when(
            parsed_ref[_CORRUPT_RECORD_COLUMN].isNull(), F.to_json(parsed_ref[name])
        )
        return valid_json.otherwise(reparsed[name])

    df = raw_df.select(
        *[resolve_column(name).alias(name) for name in target_schema.names]
    )
    df = df if period is None else period.cut(df, EVENT_TIME_COLUMN)
    return df if where is None else df.where(where)


def _scan_day_partitions(
    spark: SparkSession, directory: str, schema: StructType, period: TimeRange | None
) -> DataFrame:
    """Union a period's day partitions with any unpartitioned data, which Spark would drop in a combined scan."""
    entries = Files(spark, directory).entries(directory)
    scans = []
    day_by_path = {
        entry.path: unquote(entry.name.partition("=")[2])
        for entry in entries
        if entry.name.startswith(f"{_DAY_COLUMN}=")
    }
    if unpartitioned_paths := [
        entry.path for entry in entries if entry.path not in day_by_path
    ]:
        scans.append(
            spark.read.json(
                InputFiles(spark, unpartitioned_paths).paths,
                schema,
                recursiveFileLookup=True,
                **_PERMISSIVE_OPTIONS,
            )
        )
    if partition_paths := [
        path
        for path, day in day_by_path.items()
        if period is None or period.touches(day)
    ]:
        reader = spark.read.options(basePath=directory, **_PERMISSIVE_OPTIONS)
        partitioned_df = reader.json(
            escape_glob_paths(partition_paths),
            StructType([*schema]).add(_DAY_COLUMN, "date"),
        )
        if period is not None:
            first_day, last_day = period.days
            partitioned_df = partitioned_df.where(
                F.col(_DAY_COLUMN) >= first_day
                if last_day is None
                else F.col(_DAY_COLUMN).between(first_day, last_day)
            )
        scans.append(partitioned_df.drop(_DAY_COLUMN))
    return reduce(DataFrame.union, scans, create_empty_df(spark, schema))
