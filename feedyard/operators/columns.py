"""Schema enforcement and schema evolution helpers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from feedyard.functions.text import named, parse_strict


def to_struct_type(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins and unions with it."""
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in to_struct_type(schema)
    ]
    return spark.range(1).select(*columns).limit(0)


def conform_to_schema(
    df: DataFrame, schema: StructType | str, *, strict: bool = True
) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``, resolving names case-insensitively.

    Missing columns are filled with null and extra columns are dropped. A value that cannot be cast fails
    the job if ``strict`` is set and becomes null otherwise.
    """
    source_fields = {field.name.lower(): field for field in reversed(df.schema.fields)}

    def conform_column(target_field: StructField) -> Column:
        field = source_fields.get(target_field.name.lower())
        if field is None:
            return F.lit(None).cast(target_field.dataType)
        return _cast_column(field, target_field.dataType.simpleString(), strict)

    return df.select(
        *[
            conform_column(target_field).alias(target_field.name)
            for target_field in to_struct_type(schema)
        ]
    )


def add_null_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Append all-null columns of the given types. Raise ``ValueError`` if a column already exists."""
    conflicts = {name.lower() for name in df.columns} & {name.lower() for name in types}
    if conflicts:
        raise ValueError(f"the table already has {sorted(conflicts)}")
    return df.select(
        "*",
        *[F.lit(None).cast(type_name).alias(name) for name, type_name in types.items()],
    )


def cast_columns(
    df: DataFrame, types: Mapping[str, str], *, strict: bool = True
) -> DataFrame:
    """Cast the given columns and move them to the end. See ``conform_to_schema`` for ``strict``."""
    unchanged = [named(name) for name in df.columns if name not in types]
    converted = [
        _cast_column(df.schema[name], type_name, strict).alias(name)
        for name, type_name in types.items()
    ]
    return df.select(*unchanged, *converted)


def find_cast_failures(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Return the values that ``cast_columns`` cannot convert, as ``column_name``, ``value`` and ``row_count``."""
    failures = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.when(
                _cast_column(df.schema[name], type_name, False).isNull(),
                named(name).cast("string"),
            ).alias("value"),
        )
        for name, type_name in types.items()
    ]
    unpivoted = df.select(
        F.inline(
            F.array(*failures).cast("array<struct<column_name:string,value:string>>")
        )
    )
    return (
        unpivoted.dropna()
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
    )


def _cast_column(field: StructField, type_name: str, strict: bool) -> Column:
    """Cast a column to ``type_name``. Strings are cast to dates only if they match ``yyyy-MM-dd`` exactly."""
    value = named(field.name)
    if field.dataType.simpleString() == type_name:
        return value
    is_string_to_date = (
        isinstance(field.dataType, StringType) and type_name.lower() == "date"
    )
    converted = (
        parse_strict(value, "date") if is_string_to_date else value.try_cast(type_name)
    )
    if not strict:
        return converted
    message = F.concat(
        F.lit(f"{field.name} holds a value that is no {type_name}: "),
        value.cast("string"),
    )
    return F.when(value.isNotNull(), F.coalesce(converted, F.raise_error(message)))
