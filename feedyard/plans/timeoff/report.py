"""Parse the HR service's time-off report into keyed request rows."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame

from feedyard.operators.columns import to_struct_type, find_cast_failures
from feedyard.operators.filters import filter_recently_updated, with_report_time
from feedyard.operators.reports import (
    POSITION_COLUMNS,
    find_incomplete_reports,
    report_to_rows,
)
from feedyard.operators.reshape import with_record_key
from feedyard.session import persisted
from feedyard.sources.feeds import TIMEOFF_REQUESTS_SCHEMA

# Maps the report's standard labels to column names.
LABEL_TO_COLUMN = {
    "GUID": "guid",
    "Legal First Name": "legal_first_name",
    "Last Name": "last_name",
    "Job Title": "job_title",
    "Type": "leave_type",
    "Leave Start": "leave_start",
    "Leave End": "leave_end",
    "Days Off": "days_off",
    "Units": "units",
    "Approved": "approved",
    "Date Submitted": "date_submitted",
    "Date Updated": "date_updated",
    "Employee Notes": "employee_notes",
    "Manager Notes": "manager_notes",
}
REQUIRED_LABELS = ("GUID", "Date Submitted", "Date Updated", "Leave Start")

# The service provides no request ID, so these columns form a composite key.
RECORD_KEY_COLUMNS = ("guid", "date_submitted", "leave_start")

RECENT_DAYS = 10
REJECTED_REPORTS_TABLE = "timeoff_rejected_reports"


def parse_request_rows(pages: DataFrame) -> DataFrame:
    """Parse complete reports into one row of string values per request, with its position and ``record_id``.

    Cells with unmapped labels go into the ``other_cells`` map, so the schema is the same for every batch.
    """
    requests_df = with_record_key(
        report_to_rows(pages, LABEL_TO_COLUMN, REQUIRED_LABELS, others="other_cells"),
        RECORD_KEY_COLUMNS,
    )
    return requests_df.select(
        *POSITION_COLUMNS, "record_id", *LABEL_TO_COLUMN.values(), "other_cells"
    )


def find_rejected_reports(pages: DataFrame) -> DataFrame:
    """Return the reports that produce no requests because a required label is missing."""
    return find_incomplete_reports(pages, REQUIRED_LABELS)


def find_uncastable_cells(pages: DataFrame) -> DataFrame:
    """Return the cell values that cannot be cast to their staging column's type and are therefore staged as null.

    Rows without a valid update time are excluded because they are never staged.
    """
    column_types = {
        field.name: field.dataType.simpleString()
        for field in to_struct_type(TIMEOFF_REQUESTS_SCHEMA)
    }
    non_string_types = {
        name: column_types[name]
        for name in LABEL_TO_COLUMN.values()
        if column_types[name] != "string"
    }
    return find_cast_failures(
        with_report_time(parse_request_rows(pages), "date_updated", "updated_at"),
        non_string_types,
    )


@contextmanager
def timeoff_feeds(
    pages: DataFrame, as_of: datetime, recent_days: int = RECENT_DAYS
) -> Iterator[dict[str, DataFrame]]:
    """Yield the DataFrames to land for one report extract, caching the parsed rows for reuse.

    ``timeoff_full`` contains every request with a valid update time, and ``timeoff_recent`` those updated in
    the last ``recent_days`` days. Both preserve source order, so when two rows share a key, the later one
    lands with the higher ``_index``.
    """
    with persisted(
        filter_recently_updated(
            parse_request_rows(pages), "date_updated", as_of
        ).orderBy(*POSITION_COLUMNS)
    ) as full_df:
        yield {
            "timeoff_recent": filter_recently_updated(
                full_df, "date_updated", as_of, recent_days
            ),
            "timeoff_full": full_df,
            REJECTED_REPORTS_TABLE: find_rejected_reports(pages),
        }
