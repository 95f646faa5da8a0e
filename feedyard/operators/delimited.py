"""Parse CSV files stored as a table of lines (``file_path``, ``line_no``, ``line_text``), where line 1 is the header.

Line-based parsing allows a different header per file, keeps large files splittable, and lets malformed
lines be reported with their file path and line number.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedyard.functions.text import (
    split_csv_fields,
    csv_value,
    has_unclosed_quote,
    parse_strict,
)
from feedyard.operators.columns import to_struct_type
from feedyard.operators.lookup import lookup_join
from feedyard.operators.reshape import with_pushdown_barrier
from feedyard.operators.validate import REJECT_REASON_COLUMN


def filter_files_in_folders(
    lines: DataFrame, *folders: str, suffix: str = ".csv"
) -> DataFrame:
    """Keep lines from files that end in ``suffix`` and are directly under one of ``folders`` (non-recursive)."""
    path = F.col("file_path")
    depth = F.length(path) - F.length(F.replace(path, F.lit("/")))
    in_folder = [
        path.startswith(f"{folder}/") & (depth == folder.count("/") + 1)
        for folder in folders
    ]
    return lines.where(path.endswith(suffix) & reduce(or_, in_folder))


def parse_by_header(
    lines: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each record into the string ``columns`` by header name, passing through the ``keep`` columns.

    Header names must match exactly, and the first occurrence of a duplicate wins. Missing columns, missing
    trailing fields and empty fields all become null. A file without a header line produces no rows.
    """
    tokens = split_csv_fields(F.col("line_text"))
    headers = lines.where(F.col("line_no") == 1).withColumn(
        "_names", F.transform(tokens, csv_value)
    )
    indices = F.array(*[F.array_position("_names", name) - 1 for name in columns]).cast(
        "array<int>"
    )
    indices_by_file = headers.select("file_path", indices.alias("_places"))

    records = lookup_join(
        lines.where(F.col("line_no") != 1), indices_by_file, ["file_path"], "inner"
    )
    values = [
        csv_value(F.get("_tokens", F.get("_places", index))).alias(name)
        for index, name in enumerate(columns)
    ]
    return with_pushdown_barrier(records, {"_tokens": tokens}).select(*keep, *values)


def parse_by_position(lines: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse each record by position into the typed columns of ``schema``, and add a ``reject_reason``.

    The reason is null for valid records. Otherwise it is ``open_quote``, ``field_count`` or ``bad_value``,
    and all parsed columns are null.
    """
    fields = to_struct_type(schema).fields
    raw_values = [csv_value(F.get("_tokens", index)) for index in range(len(fields))]
    parsed = {
        field.name: parse_strict(raw, field.dataType.simpleString())
        for field, raw in zip(fields, raw_values, strict=True)
    }
    records = with_pushdown_barrier(
        lines.where(F.col("line_no") > 1),
        {"_tokens": split_csv_fields(F.col("line_text"))},
    )

    parse_failures = [
        F.col(name).isNull() & raw.isNotNull()
        for name, raw in zip(parsed, raw_values, strict=True)
    ]
    reason = (
        F.when(has_unclosed_quote(F.col("line_text")), "open_quote")
        .when(F.array_size("_tokens") != len(fields), "field_count")
        .when(F.array_contains(F.array(*parse_failures), True), "bad_value")
    )
    validated = with_pushdown_barrier(
        records.withColumns(parsed), {REJECT_REASON_COLUMN: reason}
    )
    values = [
        F.when(F.col(REJECT_REASON_COLUMN).isNull(), F.col(name)).alias(name)
        for name in parsed
    ]
    return validated.select(*lines.columns, *values, REJECT_REASON_COLUMN)
