"""Row-level transformations for nested and loosely typed feeds. None of them triggers a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from feedyard.functions.json_text import (
    is_object,
    get_typed_field,
    parse_json_variant,
    extract_ref_id,
)
from feedyard.functions.text import is_non_empty, named
from feedyard.functions.times import (
    from_epoch_micros,
    format_iso_timestamp,
    format_local_time,
)


def with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns behind a generator so that downstream filters do not recompute them.

    Predicate pushdown inlines a regular column's expression into every filter that references it.
    Generator output is evaluated only once per row.
    """
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select("*", F.inline(F.array(values)))


def explode_page_records(
    pages: DataFrame, array_column: str, *fields: str
) -> DataFrame:
    """Explode a paginated response into one row per record, with ``page_id`` and a 1-based ``entry_no``.

    Pass ``fields`` to prune the other fields from the scan; Spark only prunes an exploded array to a single field.
    """
    records = (
        F.arrays_zip(*[F.col(array_column)[field].alias(field) for field in fields])
        if fields
        else array_column
    )
    exploded = pages.select(
        "page_id", F.posexplode(records).alias("_position", "_entry")
    )
    return exploded.select(
        "page_id", (F.col("_position") + 1).alias("entry_no"), "_entry.*"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Columns with conflicting types are cast to string, unless all of the types are numeric.
    """
    dfs = list(dfs)
    types_by_column: dict[str, set[str]] = {}
    for field in (field for df in dfs for field in df.schema):
        type_name = (
            "number"
            if isinstance(field.dataType, NumericType)
            else field.dataType.typeName()
        )
        types_by_column.setdefault(field.name, set()).add(type_name)
    conflicting_columns = [
        name
        for name, type_names in types_by_column.items()
        if len(type_names - {"void"}) > 1
    ]
    if conflicting_columns:
        dfs = [
            df.withColumns(
                {
                    name: named(name).cast("string")
                    for name in conflicting_columns
                    if name in df.columns
                }
            )
            for df in dfs
        ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(
    dfs_by_name: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Union named DataFrames, prepending a ``label_column`` that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(label_column), "*")
        for name, df in dfs_by_name.items()
    )


def normalize_refs(
    df: DataFrame, columns: Sequence[str] = ("driver", "device")
) -> DataFrame:
    """Add ``<column>_id`` with the ID extracted from each reference column."""
    return df.withColumns(
        {f"{column}_id": extract_ref_id(F.col(column)) for column in columns}
    )


def with_local_time(
    df: DataFrame, time_column: str, time_zone: str, output_column: str
) -> DataFrame:
    """Add a UTC timestamp formatted as a 12-hour string in ``time_zone``, accounting for daylight saving time."""
    return df.withColumn(
        output_column, format_local_time(F.col(time_column), time_zone)
    )


def with_record_key(
    df: DataFrame, columns: Sequence[str], output_column: str = "record_id"
) -> DataFrame:
    """Add a merge key that concatenates ``columns`` with `` | ``, rendering nulls as ``None``."""
    parts = [
        F.coalesce(F.col(column).cast("string"), F.lit("None")) for column in columns
    ]
    return df.withColumn(output_column, F.concat_ws(" | ", *parts))


def temporals_to_iso(df: DataFrame, ntz_offset: str = "") -> DataFrame:
    """Convert all timestamps, including nested ones, to ISO 8601 strings, preserving the rest of the schema.

    Time-zone-aware timestamps are formatted in UTC with their offset. ``timestamp_ntz`` values get ``ntz_offset``.
    """
    return df.withColumns(build_iso_columns(df.schema, ntz_offset))


def build_iso_columns(schema: StructType, ntz_offset: str = "") -> dict[str, Column]:
    """Build the column expressions for ``temporals_to_iso``, reusable across DataFrames with the same schema."""

    def convert(value: Column, data_type: DataType) -> Column:
        if not _contains_timestamp(data_type):
            return value
        if isinstance(data_type, StructType):
            fields = [
                convert(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            ]
            return F.when(value.isNotNull(), F.struct(*fields))
        if isinstance(data_type, ArrayType):
            return F.transform(
                value, lambda element: convert(element, data_type.elementType)
            )
        if isinstance(data_type, MapType):
            with_converted_keys = F.transform_keys(
                value, lambda key, _: convert(key, data_type.keyType)
            )
            return F.transform_values(
                with_converted_keys, lambda _, item: convert(item, data_type.valueType)
            )
        if isinstance(data_type, TimestampType):
            return format_iso_timestamp(
                from_epoch_micros(F.unix_micros(value)), "+00:00"
            )
        return format_iso_timestamp(value, ntz_offset)

    timestamp_fields = [
        field for field in schema if _contains_timestamp(field.dataType)
    ]
    return {
        field.name: convert(named(field.name), field.dataType)
        for field in timestamp_fields
    }


def parse_json_column(
    df: DataFrame,
    column: str,
    fields: Sequence[str],
    output_column: str,
    corrupt_column: str = "bad_text",
) -> DataFrame:
    """Parse the JSON array of objects in ``column`` into an array of structs with the given string ``fields``.

    Rows with any other input are kept, with a null ``output_column`` and the raw text in ``corrupt_column``.
    """
    document = parse_json_variant(F.col(column), fields, listed=True)
    elements = F.col("_elements")
    records = F.transform(
        elements,
        lambda item: F.struct(
            *[get_typed_field(item, field).alias(field) for field in fields]
        ),
    )
    return (
        df.withColumn("_elements", F.try_variant_get(document, "$", "array<variant>"))
        .withColumn(output_column, F.when(F.forall(elements, is_object), records))
        .withColumn(
            corrupt_column, F.when(F.col(output_column).isNull(), F.col(column))
        )
        .drop("_elements")
    )


def collect_numbered_columns(
    df: DataFrame, num_slots: int, patterns: Mapping[str, str], output_column: str
) -> DataFrame:
    """Collect numbered columns into an array of structs, ordered by slot number.

    ``patterns`` maps each struct field to a column name pattern such as ``name_{}``. A slot is included only if its
    first field is non-empty. Array columns are converted to comma-separated strings.
    """
    array_columns = {
        field.name for field in df.schema if isinstance(field.dataType, ArrayType)
    }

    def join_if_array(column: str) -> Column:
        return (
            F.concat_ws(",", named(column))
            if column in array_columns
            else named(column)
        )

    entries = [
        F.struct(
            *[
                join_if_array(pattern.format(slot)).alias(field)
                for field, pattern in patterns.items()
            ]
        )
        for slot in range(1, num_slots + 1)
    ]
    first_field = next(iter(patterns))
    return df.withColumn(
        output_column,
        F.filter(F.array(*entries), lambda entry: is_non_empty(entry[first_field])),
    )


def _contains_timestamp(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(_contains_timestamp(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _contains_timestamp(data_type.elementType)
    if isinstance(data_type, MapType):
        return _contains_timestamp(data_type.keyType) or _contains_timestamp(
            data_type.valueType
        )
    return isinstance(data_type, (TimestampType, TimestampNTZType))
