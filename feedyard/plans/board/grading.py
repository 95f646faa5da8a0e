"""Load, migrate and summarize grading results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.operators.columns import conform_to_schema
from feedyard.operators.delimited import parse_by_position
from feedyard.operators.lookup import anti_join
from feedyard.operators.validate import REJECT_REASON_COLUMN, split_rejects
from feedyard.plans.maintenance import migrate_table
from feedyard.session import persisted
from feedyard.sources.csv_records import read_records
from feedyard.sources.landing import get_loaded_files, iter_new_files
from feedyard.sources.store import TableChange, Table

# Positional schema for grading files. Headers are ignored because their spelling is inconsistent.
GRADING_FIELDS = """
    kill_date date, farm_name string, load_no string, actual_tractor string, bird_count int,
    transit_minutes int, grade_a_percent double
"""


def filter_grading_lines(lines: DataFrame) -> DataFrame:
    """Return the load board lines that come from grading files."""
    return lines.where(F.col("file_path").startswith("grading/"))


def split_valid_and_rejected(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed CSV lines into valid typed rows and rejected raw lines, both with source file and line number."""
    valid, rejected = split_rejects(parsed)
    return valid.drop("line_text", "landed_at"), rejected.select(
        "file_path", "line_no", "line_text", REJECT_REASON_COLUMN
    )


def parse_grading_rows(lines: DataFrame) -> DataFrame:
    """Parse grading records from the load board lines, dropping malformed ones."""
    return split_valid_and_rejected(
        parse_by_position(filter_grading_lines(lines), GRADING_FIELDS)
    )[0]


@contextmanager
def appending_lines(
    lines: DataFrame, table: Table, rejects: Table, schema: str = GRADING_FIELDS
) -> Iterator[list[TableChange]]:
    """Yield changes that append valid lines to ``table`` and invalid ones to ``rejects``, sharing one cached parse."""
    rejected_line_text = F.when(
        F.col(REJECT_REASON_COLUMN).isNotNull(), F.col("line_text")
    )
    with persisted(
        parse_by_position(lines, schema).withColumn("line_text", rejected_line_text)
    ) as parsed:
        valid, rejected = split_valid_and_rejected(parsed)
        yield [table.appending(valid), rejects.appending(rejected)]


def load_csv_positional(
    lines: DataFrame, table: Table, rejects: Table, schema: str = GRADING_FIELDS
) -> None:
    """Append CSV lines to a typed table by column position, quarantining malformed lines in ``rejects``.

    Loaded files are tracked in a ``<name>_files`` table and skipped on reruns. All three tables are updated
    atomically, so they must share a store.
    """
    loaded_files = get_loaded_files(table)
    new_files = anti_join(
        lines.select("file_path").distinct(), loaded_files.rows, ["file_path"]
    )
    with appending_lines(
        anti_join(lines, loaded_files.rows, ["file_path"]), table, rejects, schema
    ) as changes:
        table.store.publish([*changes, loaded_files.table.appending(new_files)])


def load_csv_files(
    path: str,
    table: Table,
    rejects: Table,
    schema: str = GRADING_FIELDS,
    encoding: str = "utf-8",
) -> None:
    """Load a CSV file, or all files under a directory, by column position. Previously loaded files are not reread.

    Multiline quoted fields are supported, and large files are still read in parallel. Records that do not match
    ``schema`` are written to ``rejects`` in full, with their record number and reject reason.
    """
    for file_batch in iter_new_files(path, table):
        with read_records(table.spark, *file_batch, encoding=encoding) as records:
            load_csv_positional(records, table, rejects, schema)


def promote_grading_table(test: Table, production: Table, waiting: DataFrame) -> None:
    """Migrate the test table's tractor column to string, then create production from it and the ``waiting`` rows.

    Fails without making changes if the production table already exists. The production table is created
    atomically, so an interrupted run can safely be retried.
    """
    production.refuse_existing()
    migrate_table(test, retype={"actual_tractor": "string"})
    migrated = test.read()
    production.create(migrated.unionByName(conform_to_schema(waiting, migrated.schema)))


def summarize_by_month(grading: DataFrame) -> DataFrame:
    """Deduplicate grading results, then aggregate load count, bird count and bird-weighted grade by farm and month."""
    results = (
        conform_to_schema(grading, GRADING_FIELDS)
        .distinct()
        .withColumns(
            {
                "farm_name": F.trim("farm_name"),
                "kill_month": F.trunc("kill_date", "month"),
            }
        )
        .where(F.col("kill_month").isNotNull() & (F.col("farm_name") != ""))
    )
    bird_count = F.col("bird_count")
    grade = F.col("grade_a_percent")
    return results.groupBy("farm_name", "kill_month").agg(
        F.count("*").alias("load_count"),
        F.zeroifnull(F.sum(bird_count)).alias("bird_total"),
        F.try_divide(
            F.sum(bird_count * grade), F.sum(F.when(grade.isNotNull(), bird_count))
        ).alias("grade_a_percent"),
        F.min(grade).alias("lowest_grade"),
    )
