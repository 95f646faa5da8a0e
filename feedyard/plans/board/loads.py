"""Data quality checks for the load board's hauled loads. Each source file has its own header."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.functions.text import parse_strict
from feedyard.operators.delimited import filter_files_in_folders, parse_by_header
from feedyard.operators.reshape import union_with_label
from feedyard.operators.stats import count_rows_per_day
from feedyard.plans.board.grading import parse_grading_rows


def count_records_per_day(lines: DataFrame) -> DataFrame:
    """Count load and driver records per processing date, latest date first."""
    records = parse_by_header(
        filter_files_in_folders(lines, "load", "driver"),
        ["processing_date"],
        keep=["file_path"],
    )
    record_dates = records.select(
        F.substring_index("file_path", "/", 1).alias("source_table"),
        parse_strict(F.col("processing_date"), "date").alias("processing_date"),
    )
    return count_rows_per_day(record_dates, "processing_date", "source_table")


def reconcile_with_grading(lines: DataFrame) -> DataFrame:
    """Reconcile hauled loads with grading results by load number, reporting record counts and discrepancies.

    The ``finding`` column is one of ``ungraded``, ``no_load``, ``repeated``, ``birds_differ`` or ``ok``.
    """
    loads = parse_by_header(
        filter_files_in_folders(lines, "load"), ["load_no", "bird_count"]
    )
    loads = loads.withColumn("bird_count", parse_strict(F.col("bird_count"), "int"))
    is_load_record = F.col("side") == "load"
    finding = (
        F.when(F.col("grading_count") == 0, "ungraded")
        .when(F.col("load_count") == 0, "no_load")
        .when(F.greatest("load_count", "grading_count") > 1, "repeated")
        .when(F.col("loaded_birds") != F.col("graded_birds"), "birds_differ")
        .otherwise("ok")
    )
    return (
        union_with_label(
            {
                "load": loads,
                "grading": parse_grading_rows(lines).select(*loads.columns),
            },
            "side",
        )
        .dropna(subset="load_no")
        .groupBy("load_no")
        .agg(
            F.count_if(is_load_record).alias("load_count"),
            F.count_if(~is_load_record).alias("grading_count"),
            F.max(F.when(is_load_record, F.col("bird_count"))).alias("loaded_birds"),
            F.max(F.when(~is_load_record, F.col("bird_count"))).alias("graded_birds"),
        )
        .withColumn("finding", finding)
    )
