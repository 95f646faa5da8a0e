"""Flatten tabular reports delivered as a list of column labels plus rows of cells.

Each report defines its own labels, so columns may be reordered, duplicated, missing or unexpected.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.operators.reshape import explode_page_records

POSITION_COLUMNS = ("page_id", "report_no", "row_no")
MAX_LABELS = 1_000


def report_to_rows(
    pages: DataFrame,
    labels: Mapping[str, str] | None = None,
    required: Sequence[str] = (),
    others: str | None = None,
) -> DataFrame:
    """Flatten reports to one row per content row, with position columns and a string column for each of ``labels``.

    ``labels`` maps report labels to column names and is inferred from the data if omitted. ``others`` names a map
    column that collects the cells of unmapped labels. The last occurrence of a duplicate label wins, missing cells
    are null, and reports missing a ``required`` label are skipped.

    Label positions are resolved once per report. Rows are rebalanced across partitions before their cells are
    extracted, because a single report can contain a large share of the rows.
    """
    labels = infer_label_mapping(pages) if labels is None else labels
    mapped_labels = F.lit(list(labels)).cast("array<string>")
    reports = (
        _explode_reports(pages)
        .where(F.array_size(_missing_labels(required)) == 0)
        .withColumn("further", F.array_except(F.array_compact("labels"), mapped_labels))
        .withColumns(
            {
                "places": F.transform(mapped_labels, _last_label_index),
                "further_places": F.transform("further", _last_label_index),
            }
        )
    )
    rows = reports.select("*", F.posexplode("content").alias("position", "cells"))
    rows = rows.drop("content", "labels").hint("rebalance")
    cells = [
        F.get("cells", F.get("places", index)).alias(name)
        for index, name in enumerate(labels.values())
    ]
    if others:
        unmapped_cells = F.transform(
            "further_places", lambda index: F.get("cells", index)
        )
        cells.append(F.map_from_arrays("further", unmapped_cells).alias(others))
    return rows.select(
        "page_id", "report_no", (F.col("position") + 1).alias("row_no"), *cells
    )


def find_incomplete_reports(pages: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return the full reports that are missing a required label, adding ``missing_labels`` and ``row_count``."""
    reports = _explode_reports(pages).withColumns(
        {
            "missing_labels": _missing_labels(required),
            "row_count": F.zeroifnull(F.array_size("content")),
        }
    )
    return reports.where(F.array_size("missing_labels") > 0)


def infer_label_mapping(
    pages: DataFrame, max_labels: int = MAX_LABELS
) -> dict[str, str]:
    """Map each report label to a unique snake_case column name. Raise ``ValueError`` if ``max_labels`` is exceeded."""
    distinct_labels = (
        _explode_reports(pages)
        .select(F.explode("labels").alias("label"))
        .dropna()
        .distinct()
    )
    rows = distinct_labels.orderBy("label").take(max_labels + 1)
    if len(rows) > max_labels:
        raise ValueError(
            f"the reports use more than {max_labels} labels; name the ones that are to be columns"
        )

    label_mapping: dict[str, str] = {}
    for (label,) in rows:
        name = re.sub(r"[\W_]+", "_", label.lower()).strip("_") or "unnamed"
        while name in (*POSITION_COLUMNS, *label_mapping.values()):
            name += "_"
        label_mapping[label] = name
    return label_mapping


def _explode_reports(pages: DataFrame) -> DataFrame:
    labels = F.coalesce(F.col("columns.label"), F.array())
    return explode_page_records(pages, "reports").select(
        "page_id",
        F.col("entry_no").alias("report_no"),
        labels.alias("labels"),
        "content",
    )


def _last_label_index(label: Column) -> Column:
    """Return the 0-based index of the last occurrence of ``label`` in a report's labels, or null if it is absent."""
    return (
        F.array_size("labels")
        - F.nullifzero(F.array_position(F.reverse("labels"), label))
    ).cast("int")


def _missing_labels(required: Sequence[str]) -> Column:
    return F.array_except(F.lit(list(required)).cast("array<string>"), "labels")
