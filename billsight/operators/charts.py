"""Chart data from chart totals: series, pie shares and value labels.

Chart totals hold one row per label, so these frames are small; windows
partition by metric.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billsight.functions.formats import percent_text, truncated_label
from billsight.schema import PLOTTED_METRICS

SERIES_TYPE = "decimal(38,3)"


def chart_series(totals: DataFrame, metrics: Sequence[str] = PLOTTED_METRICS) -> DataFrame:
    """Long series (metric, position, group_name, value), positions 0..n-1 by label.

    Metrics are cast to one decimal type before unpivoting so no digits are
    lost to a common narrower scale.
    """
    wide = totals.select("group_name", *[F.col(m).cast(SERIES_TYPE).alias(m) for m in metrics])
    long = wide.unpivot("group_name", list(metrics), "metric", "value")
    position = F.row_number().over(Window.partitionBy("metric").orderBy("group_name")) - F.lit(1)
    return long.select("metric", position.cast("int").alias("position"), "group_name", "value")


def chart_pie_shares(series: DataFrame) -> DataFrame:
    """Each label's percentage of its metric's total, and that share as text.

    A metric with a negative value or a zero total cannot be drawn as a pie;
    its shares are NULL.
    """
    per_metric = Window.partitionBy("metric")
    total = F.sum("value").over(per_metric)
    negative = F.max(F.when(F.col("value") < F.lit(0), 1).otherwise(0)).over(per_metric)
    share = F.when(
        (negative == F.lit(0)) & (total != F.lit(0)),
        F.lit(100.0) * F.col("value").cast("double") / total.cast("double"),
    )
    with_share = series.select("metric", "group_name", share.alias("share"))
    return with_share.select("metric", "group_name", "share", percent_text("share").alias("share_text"))


def chart_value_labels(series: DataFrame) -> DataFrame:
    """Value labels: truncated, separators, 'Rs. ' for money metrics."""
    is_money = F.col("metric").contains("Charges") | F.col("metric").contains("Bill")
    return series.select("metric", "group_name", truncated_label("value", is_money).alias("value_label"))
