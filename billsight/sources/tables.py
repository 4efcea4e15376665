"""Readers for the three raw tables, each with its declared schema.

Reading with a declared schema skips inference over the file footers and pins
every type, so a delivery that drifts cannot silently change a report.
Filters and column choices applied later reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from billsight.schema import ACTIVITIES, BILLS, ENTRIES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly billing rows (``gas_bills``) with the 35 declared columns."""
    return spark.read.schema(BILLS).parquet(table_path(data_dir, "gas_bills"))


def read_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-activity records (``field_activities``) with the 17 declared columns."""
    return spark.read.schema(ACTIVITIES).parquet(table_path(data_dir, "field_activities"))


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw data-entry form submissions (``activity_entries``)."""
    return spark.read.schema(ENTRIES).parquet(table_path(data_dir, "activity_entries"))


def read_report_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The two tables every report reads: field activities and bills."""
    return read_activities(spark, data_dir), read_bills(spark, data_dir)
