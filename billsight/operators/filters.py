"""Report filters: month, customer class, geographic codes and activity fields.

A filter set splits into a bill-side predicate (month, class) and an
activity-side predicate (codes, type, status, dates). Each touches one table
only, so both reach their Parquet scans and aggregates can be taken before
the area join. Matching is exact: case and blanks count.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billsight.functions.expressions import is_present
from billsight.schema import CODE_PATH


def _given(value: str | None) -> bool:
    return value is not None and value != ""


@dataclass(frozen=True)
class ReportFilters:
    """The filter set shared by the detail, summary and chart reports.

    ``month`` is required by every report. A blank or missing class or code
    means "no filter". ``codes`` maps a code column (``Unit_Cd`` ...
    ``Area_Cd``) to the value it must equal.
    """

    month: str | None
    cust_class: str | None = None
    codes: dict[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown = set(self.codes) - set(CODE_PATH)
        if unknown:
            raise ValueError(f"unknown code columns {sorted(unknown)}")

    @classmethod
    def of(
        cls,
        month: str | None,
        cust_class: str | None = None,
        unit: str | None = None,
        region: str | None = None,
        zone: str | None = None,
        subzone: str | None = None,
        area: str | None = None,
    ) -> "ReportFilters":
        given = dict(zip(CODE_PATH, (unit, region, zone, subzone, area)))
        return cls(month, cust_class, {k: v for k, v in given.items() if _given(v)})

    def require_month(self) -> str:
        if not _given(self.month):
            raise ValueError("a billing month is required for this report")
        return str(self.month)

    def bill_predicate(self) -> Column:
        cond = F.col("Billing_Month") == F.lit(self.require_month())
        if _given(self.cust_class):
            cond = cond & (F.col("Cust_Cl_Cd") == F.lit(self.cust_class))
        return cond

    def activity_predicate(self) -> Column | None:
        cond = None
        for column, value in self.codes.items():
            term = F.col(column) == F.lit(value)
            cond = term if cond is None else cond & term
        return cond


def filter_bills(bills: DataFrame, month: str | None, cust_class: str | None = None) -> DataFrame:
    """Bill rows of one month and, when given, one customer class."""
    return bills.where(ReportFilters(month, cust_class).bill_predicate())


def apply_activity_filters(activities: DataFrame, filters: ReportFilters) -> DataFrame:
    cond = filters.activity_predicate()
    return activities if cond is None else activities.where(cond)


def filter_activities(
    activities: DataFrame,
    codes: dict[str, str] | None = None,
    activity_type: str | None = None,
    fa_status: str | None = None,
    date_from: dt.date | str | None = None,
    date_to: dt.date | str | None = None,
) -> DataFrame:
    """Activities by code, type, status and an inclusive, optional date range.

    Each given value must equal its column exactly; a blank value does not
    filter. With a date bound given, a NULL date fails.
    """
    conds: list[Column] = []
    for column, value in (codes or {}).items():
        if column not in CODE_PATH:
            raise ValueError(f"unknown code column {column!r}")
        if _given(value):
            conds.append(F.col(column) == F.lit(value))
    if _given(activity_type):
        conds.append(F.col("Activity_Type") == F.lit(activity_type))
    if _given(fa_status):
        conds.append(F.col("FA_Status") == F.lit(fa_status))
    if date_from not in (None, ""):
        conds.append(F.col("Activity_Date") >= F.lit(date_from).cast("date"))
    if date_to not in (None, ""):
        conds.append(F.col("Activity_Date") <= F.lit(date_to).cast("date"))
    for cond in conds:
        activities = activities.where(cond)
    return activities


def activities_for_account(activities: DataFrame, account_id: str) -> DataFrame:
    """Every activity recorded for one account, matched exactly as text."""
    return activities.where(F.col("Account_ID") == F.lit(account_id))


def non_blank(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any named column is NULL or ''."""
    for c in columns:
        df = df.where(is_present(c))
    return df
