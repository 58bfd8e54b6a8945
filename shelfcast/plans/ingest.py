"""Jobs that ingest source files and report on the lines dropped during cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from shelfcast.functions.date_formats import DATE_FORMATS
from shelfcast.functions.dates import parse_date
from shelfcast.operators.cleaning import (
    clean_lines,
    drop_descriptive_columns,
    count_cleaning_outcomes,
    with_parsed_date,
)
from shelfcast.session import run_concurrently
from shelfcast.sources.calendar import calendar_days, read_calendar_csv, undated_records
from shelfcast.sources.deliveries import resolve_export_source
from shelfcast.sources.sales_exports import ENCODING, parse_exports
from shelfcast.sources.tables import read_table
from shelfcast.state.exports import ExportStore
from shelfcast.storage.outputs import Outputs


def load_sales_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sales_folder: str | None = None,
) -> DataFrame:
    """Load GB18030 sales exports into one typed table and return all its lines.

    ``sales_folder`` is a directory or a single file, of any size. Rejected files and records are quarantined with a
    rejection reason. Previously loaded files add no new rows.
    """
    store = ExportStore(spark, Outputs(spark, out_dir).path("sales_exports"))
    store.load(resolve_export_source(spark, data_dir, sales_folder))
    return store.lines()


def sales_file_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sales_folder: str | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Report whether each export file is readable, its failed record counts by reason, and its date range."""
    is_line = col("kind") == "line"
    reason = col("reason")
    sale_date = when(is_line, col("day"))
    parsed = parse_exports(
        resolve_export_source(spark, data_dir, sales_folder).parts(ENCODING)
    )
    grouped_by_file = with_parsed_date(parsed, "day", date_formats).groupBy("file_id")
    audit = grouped_by_file.agg(
        bool_or((col("kind") == "file") & reason.isNull()).alias("accepted"),
        count_if(is_line).alias("n_loaded"),
        count_if(reason == "bad_shape").alias("n_bad_shape"),
        count_if(reason == "bad_value").alias("n_bad_value"),
        count_if(is_line & sale_date.isNull()).alias("n_undated"),
        F.min(sale_date).alias("first_date"),
        F.max(sale_date).alias("last_date"),
    )
    return Outputs(spark, out_dir).write("sales_file_audit", audit)


def load_calendar(
    spark: SparkSession, calendar_file: str, out_dir: str | None = None
) -> DataFrame:
    """Load the company calendar from a GB18030 CSV file with a flexible schema, and store it as a typed table."""
    return store_calendar(
        Outputs(spark, out_dir), read_calendar_csv(spark, calendar_file)
    )


def store_calendar(outputs: Outputs, records: DataFrame) -> DataFrame:
    """Write the calendar records with valid dates to a table, and quarantine the rest."""
    calendar, _ = run_concurrently(
        outputs.spark,
        lambda: outputs.write("calendar", calendar_days(records)),
        lambda: outputs.write("calendar_quarantine", undated_records(records)),
    )
    return calendar


def dropped_lines_report(
    spark: SparkSession, data_dir: str, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Count the lines and units that each cleaning rule drops or keeps per shop, so nothing is dropped silently."""
    return count_cleaning_outcomes(
        read_table(spark, data_dir, "shop_sales"), formats=date_formats
    )


def cleaned_sales_lines(
    spark: SparkSession, data_dir: str, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return the date, material and quantity of each line that counts as demand, for line-level analysis."""
    return clean_lines(
        drop_descriptive_columns(read_table(spark, data_dir, "shop_sales")),
        formats=date_formats,
    )


def date_spellings(
    spark: SparkSession, data_dir: str, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """List each distinct raw date string with its parsed date, to detect new point-of-sale formats early."""
    raw_date = col("calendar_date").alias("typed_date")
    raw_date_counts = (
        read_table(spark, data_dir, "shop_sales")
        .groupBy(raw_date)
        .agg(count("*").alias("n_lines"))
    )
    parsed_date = parse_date(col("typed_date"), date_formats)
    return raw_date_counts.select(
        "typed_date", parsed_date.alias("calendar_date"), "n_lines"
    )
