"""Entry points that run load board queries on a directory of raw feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.filters import filter_by_date
from feedyard.operators.reshape import union_by_name
from feedyard.plans.board.grade_model import (
    TARGET_COLUMN,
    FEATURE_COLUMNS,
    fit_grade_model,
)
from feedyard.plans.board.grading import (
    filter_grading_lines,
    parse_grading_rows,
    load_csv_positional,
    summarize_by_month,
)
from feedyard.plans.board.loads import reconcile_with_grading, count_records_per_day
from feedyard.session import materialize
from feedyard.sources.feeds import read_feed
from feedyard.sources.store import Store

LOOKUP_DAY = date(2024, 4, 29)
PREDICT_FROM = date(2024, 6, 1)


def grading_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the grading files and return each line as a typed row or with its reject reason."""
    store = Store.scratch(spark, "grading")
    table = store.table("grading")
    rejects = store.table("grading_rejects")
    load_csv_positional(
        filter_grading_lines(read_feed(spark, data_dir, "board_lines")), table, rejects
    )
    return union_by_name([table.read(), rejects.read().drop("line_text")])


def grading_on_date(
    spark: SparkSession, data_dir: str, day: date = LOOKUP_DAY
) -> DataFrame:
    """Return the farm and grade of each load graded on ``day``. Only lines containing that date are parsed."""
    candidate_lines = read_feed(spark, data_dir, "board_lines").where(
        F.col("line_text").contains(day.isoformat())
    )
    return filter_by_date(
        parse_grading_rows(candidate_lines),
        "kill_date",
        day,
        ["kill_date", "farm_name", TARGET_COLUMN],
    )


def board_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count load and driver records per processing date, latest date first."""
    return count_records_per_day(read_feed(spark, data_dir, "board_lines"))


def load_grading_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hauled loads with grading results."""
    return reconcile_with_grading(read_feed(spark, data_dir, "board_lines"))


def farm_grading_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize grading results by farm and month."""
    return summarize_by_month(
        parse_grading_rows(read_feed(spark, data_dir, "board_lines"))
    )


def grade_a_prediction(
    spark: SparkSession, data_dir: str, predict_from: date = PREDICT_FROM
) -> DataFrame:
    """Train on loads before ``predict_from`` and return actual and predicted grades for loads on or after it."""
    grading = parse_grading_rows(read_feed(spark, data_dir, "board_lines"))
    loads = materialize(
        grading.select(
            "file_path",
            "line_no",
            "kill_date",
            "farm_name",
            *FEATURE_COLUMNS,
            TARGET_COLUMN
        )
    )
    model = fit_grade_model(loads.where(F.col("kill_date") < predict_from))
    predictions = model.predict(loads.where(F.col("kill_date") >= predict_from))
    return predictions.select(
        "file_path", "line_no", TARGET_COLUMN, "predicted_percent"
    )
