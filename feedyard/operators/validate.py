"""Quarantine rows that violate a table's constraints so that valid rows can still be loaded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedyard.operators.lookup import lookup_join

REJECT_REASON_COLUMN = "reject_reason"


def with_reject_reason(
    df: DataFrame,
    key: str,
    order_by: str,
    max_length: int,
    required: Sequence[str] = (),
) -> DataFrame:
    """Validate rows for a keyed table and add a reject reason, which is null for valid rows.

    ``missing_value`` means the key or a ``required`` column is null, and ``too_long`` means a string exceeds
    ``max_length`` characters. Among the remaining rows for each key, the one with the lowest value in the
    unique ``order_by`` column is accepted and the rest are marked ``duplicate_id``.
    """
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    has_missing_value = F.array_contains(
        F.array(*[F.col(name).isNull() for name in (key, *required)]), True
    )
    longest_length = F.array_max(
        F.array(F.lit(0), *[F.length(name) for name in string_columns])
    )
    validated = df.withColumn(
        REJECT_REASON_COLUMN,
        F.when(has_missing_value, "missing_value").when(
            longest_length > max_length, "too_long"
        ),
    )

    first_valid_per_key = (
        validated.where(F.col(REJECT_REASON_COLUMN).isNull())
        .groupBy(key)
        .agg(F.min(order_by).alias("_taken"))
    )
    reason = F.coalesce(
        F.col(REJECT_REASON_COLUMN),
        F.when(F.col(order_by) > F.col("_taken"), "duplicate_id"),
    )
    return lookup_join(validated, first_valid_per_key, [key]).select(
        *df.columns, reason.alias(REJECT_REASON_COLUMN)
    )


def split_rejects(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated rows into valid and rejected DataFrames. Only the latter keeps the reject reason."""
    is_rejected = F.col(REJECT_REASON_COLUMN).isNotNull()
    return validated.where(~is_rejected).drop(REJECT_REASON_COLUMN), validated.where(
        is_rejected
    )
