"""Chart-data jobs over a data folder: series, pie shares and value labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billsight.operators import charts as ops
from billsight.plans.summaries import DEFAULT_MONTH, chart_totals


def chart_series(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, level: str = "Region_Descr") -> DataFrame:
    """The four plotted metrics as series, one value per label in label order."""
    return ops.chart_series(chart_totals(spark, data_dir, month, level))


def chart_pie_shares(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, level: str = "Region_Descr") -> DataFrame:
    """Each label's share of each plotted metric's total."""
    return ops.chart_pie_shares(chart_series(spark, data_dir, month, level))


def chart_value_labels(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, level: str = "Region_Descr") -> DataFrame:
    """Labels printed on chart bars and points."""
    return ops.chart_value_labels(chart_series(spark, data_dir, month, level))
