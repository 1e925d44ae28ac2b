"""The dated store of report datasets: one partition per run date.

A run for a date replaces that date's partition only (dynamic partition
overwrite); other dates stay as they were.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ordersight.plans.reports import report_dataset
from ordersight.session import fresh_folder
from ordersight.sources.tables import TableSet, job

REPORT_SCHEMA = (
    "section string, position int, label string, value decimal(38,4), display string, report_date date"
)


def write_report(df: DataFrame, store: str) -> None:
    """Store a report dataset under its report_date, replacing only that date's rows."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report_date")
        .parquet(store)
    )


def read_reports(spark: SparkSession, store: str) -> DataFrame:
    """Every stored report row, with report_date first."""
    stored = spark.read.schema(REPORT_SCHEMA).parquet(store)
    return stored.select("report_date", "section", "position", "label", "value", "display")


# The run dates of the standard sequence: a day, the next day, and a rerun of the first.
RUN_DATES = (dt.date(2025, 1, 31), dt.date(2025, 2, 1), dt.date(2025, 1, 31))


@job
def daily_sales_report(t: TableSet, report_dates: Sequence[dt.date] = RUN_DATES, store: str | None = None) -> DataFrame:
    """Run the report for each date in turn into `store`; returns the whole store read back."""
    store = store or fresh_folder(t.spark, "reports")
    for day in report_dates:
        write_report(report_dataset(t, day), store)
    return read_reports(t.spark, store)
