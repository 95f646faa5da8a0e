"""Infer the types of string columns from a full scan, and profile the typed result.

Both operations unpivot to one row per value, so their query plans stay small even for very wide tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructField

from feedyard.functions.text import named

# Common placeholders for missing values in exported data.
NULL_STRINGS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

DEFAULT_CANDIDATE_TYPES = ("bigint", "double", "boolean")

# Column metadata key that stores the original name of a renamed column.
SOURCE_NAME = "source_name"

# Accepted format for each inferable type. Spark's casts alone are too lenient: they accept " 12 ", "1f" and "yes".
_TYPE_PATTERNS = {
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    "boolean": r"(?i:true|false)",
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)?",
}


def with_inferred_types(
    df: DataFrame,
    types: Sequence[str] = DEFAULT_CANDIDATE_TYPES,
    null_strings: Sequence[str] = NULL_STRINGS,
) -> DataFrame:
    """Cast each string column to the first of ``types`` that can parse all its values, inferred in one full scan.

    Values in ``null_strings`` become null. Columns that match no type or are entirely null remain strings. In addition
    to the default types, ``date`` and ``timestamp_ntz`` are supported.
    """
    if unsupported := set(types) - _TYPE_PATTERNS.keys():
        raise ValueError(
            f"cannot infer {sorted(unsupported)}; choose from {list(_TYPE_PATTERNS)}"
        )
    values = [
        F.when(~named(name).isin(*null_strings), named(name)) for name in df.columns
    ]
    unpivoted = df.select(
        F.posexplode(F.array(*values).cast("array<string>")).alias("place", "text")
    ).dropna()
    type_matches = [
        F.when(F.bool_and(_is_parsable_as(F.col("text"), name)), name) for name in types
    ]
    inferred_types = dict(
        unpivoted.groupBy("place")
        .agg(F.coalesce(*type_matches, F.lit("string")))
        .collect()
    )
    return df.select(
        *[
            value.cast(inferred_types.get(index, "string")).alias(
                field.name, metadata=field.metadata
            )
            for index, (value, field) in enumerate(zip(values, df.schema, strict=True))
        ]
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of summary statistics per column.

    The output has ``column_name``, ``column_type``, ``row_count``, ``null_count``, ``distinct_count`` and ``total``.
    Distinct counts are exact and exclude nulls. ``total`` is the sum for numeric columns and null otherwise.
    """

    def build_cell(field: StructField, value: Column, row_count: int) -> Column:
        is_integral, is_fractional = (
            isinstance(field.dataType, base) for base in (IntegralType, FractionalType)
        )
        return F.struct(
            F.lit(field.metadata.get(SOURCE_NAME, field.name)).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("column_type"),
            F.lit(row_count).alias("rows"),
            # Adding zero normalizes -0.0 to 0.0.
            (value + 0 if is_fractional else value).cast("string").alias("text"),
            (value if is_integral else F.lit(None))
            .cast("decimal(20,0)")
            .alias("whole"),
            (value if is_fractional else F.lit(None)).cast("double").alias("fraction"),
        )

    unpivoted = df.select(
        F.inline(
            F.array(*[build_cell(field, named(field.name), 1) for field in df.schema])
        )
    )
    null_cells = [
        build_cell(field, F.lit(None).cast(field.dataType), 0) for field in df.schema
    ]
    placeholder_rows = df.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*null_cells))
    )
    return (
        unpivoted.union(placeholder_rows)
        .groupBy("column_name", "column_type")
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum("rows") - F.count("text")).alias("null_count"),
            F.count_distinct("text").alias("distinct_count"),
            F.coalesce(F.sum("whole").cast("double"), F.sum("fraction")).alias("total"),
        )
    )


def _is_parsable_as(text: Column, type_name: str) -> Column:
    return F.when(
        text.rlike(rf"^{_TYPE_PATTERNS[type_name]}\z"),
        text.try_cast(type_name).isNotNull(),
    ).otherwise(False)
