"""Declared schemas, the geographic hierarchy, report metrics and display labels.

Everything here is data: the column lists and types every job reads with,
so no job relies on schema inference over a large folder of files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
VOLUME = T.DecimalType(18, 3)

# The 29 billing measures, in report order, with their stored types.
MEASURES: list[tuple[str, T.DataType]] = [
    ("Gas_Charges", MONEY),
    ("Meter_Rent", MONEY),
    ("GST", MONEY),
    ("Total_SCM", VOLUME),
    ("Total_MMBTU", VOLUME),
    ("Less_Prov_Bills", MONEY),
    ("Arrears", MONEY),
    ("Total_Cur_Bill", MONEY),
    ("Total_Net_Bill", MONEY),
    ("LPS_Charged", MONEY),
    ("LPS", MONEY),
    ("Debit_Dr", MONEY),
    ("Credit_Cr", MONEY),
    ("Last_Payment", MONEY),
    ("Misc_Adj", MONEY),
    ("Others_Adj", MONEY),
    ("Other_Amt", MONEY),
    ("Other_CM", VOLUME),
    ("Other_MMBTU", VOLUME),
    ("Op_Bal", MONEY),
    ("Cl_Bal", MONEY),
    ("WoglamtCM", VOLUME),
    ("WoglamtMMBTU", VOLUME),
    ("NP_Fixed_Charges", MONEY),
    ("P_Fixed_Charges", MONEY),
    ("Levy_Charges", MONEY),
    ("Levy_Adj", MONEY),
    ("NP_Fix_Adj", MONEY),
    ("P_Fix_Adj", MONEY),
]
MEASURE_NAMES = [name for name, _ in MEASURES]

BILLS = T.StructType(
    [
        T.StructField("bill_id", T.LongType()),
        T.StructField("Consumer_No", T.StringType()),
        T.StructField("AREA", T.StringType()),
        T.StructField("Billing_Month", T.StringType()),
        T.StructField("Cust_Cl_Cd", T.StringType()),
        *[T.StructField(name, dtype) for name, dtype in MEASURES],
        T.StructField("extracted_at", T.TimestampType()),
    ]
)
BILL_COLUMNS = BILLS.fieldNames()

ACTIVITIES = T.StructType(
    [
        T.StructField("activity_id", T.LongType()),
        T.StructField("Account_ID", T.StringType()),
        T.StructField("Unit_Cd", T.StringType()),
        T.StructField("Unit_Descr", T.StringType()),
        T.StructField("Region_Cd", T.StringType()),
        T.StructField("Region_Descr", T.StringType()),
        T.StructField("Zone_Cd", T.StringType()),
        T.StructField("Zone_Descr", T.StringType()),
        T.StructField("SubZone_Cd", T.StringType()),
        T.StructField("SubZone_Descr", T.StringType()),
        T.StructField("Area_Cd", T.StringType()),
        T.StructField("Area_Descr", T.StringType()),
        T.StructField("Activity_Type", T.StringType()),
        T.StructField("FA_Status", T.StringType()),
        T.StructField("Activity_Date", T.DateType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Entered_At", T.TimestampType()),
    ]
)
ACTIVITY_COLUMNS = ACTIVITIES.fieldNames()

# Text fields of a data-entry form submission, as typed by the field officer.
FORM_FIELDS = [
    "unit_cd",
    "unit_descr",
    "region_cd",
    "region_descr",
    "zone_cd",
    "zone_descr",
    "subzone_cd",
    "subzone_descr",
    "area_cd",
    "area_descr",
    "account_id",
    "activity_type",
    "fa_status",
    "activity_date",
    "description",
]

ENTRIES = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("client_token", T.StringType()),
        T.StructField("submitted_by", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("form", T.StructType([T.StructField(f, T.StringType()) for f in FORM_FIELDS])),
    ]
)


@dataclass(frozen=True)
class Level:
    """One level of the geographic hierarchy: its name, code and label columns."""

    name: str
    code: str
    label: str


# Unit > Region > Zone > SubZone > Area, top to bottom.
LEVELS = [
    Level("unit", "Unit_Cd", "Unit_Descr"),
    Level("region", "Region_Cd", "Region_Descr"),
    Level("zone", "Zone_Cd", "Zone_Descr"),
    Level("subzone", "SubZone_Cd", "SubZone_Descr"),
    Level("area", "Area_Cd", "Area_Descr"),
]
LEVEL_BY_NAME = {lv.name: lv for lv in LEVELS}
LABEL_PATH = [lv.label for lv in LEVELS]
CODE_PATH = [lv.code for lv in LEVELS]


def level_named(name: str) -> Level:
    """Resolve a level by its name ('region') or label column ('Region_Descr')."""
    for lv in LEVELS:
        if name in (lv.name, lv.label):
            return lv
    raise ValueError(f"unknown level {name!r}; expected one of {[lv.name for lv in LEVELS]}")


@dataclass(frozen=True)
class Metric:
    """A report metric: output name, source measure (None counts pairs), and kind."""

    name: str
    source: str | None
    kind: str  # "count", "sum" or "avg"
    fmt: str  # report text format: "number", "currency" or "decimal"


# The 13 summary metrics, in report order, with their display format.
SUMMARY_METRICS = [
    Metric("Total_Records", None, "count", "number"),
    Metric("Total_Gas_Charges", "Gas_Charges", "sum", "currency"),
    Metric("Avg_Gas_Charges", "Gas_Charges", "avg", "currency"),
    Metric("Total_Net_Bill", "Total_Net_Bill", "sum", "currency"),
    Metric("Avg_Net_Bill", "Total_Net_Bill", "avg", "currency"),
    Metric("Total_Meter_Rent", "Meter_Rent", "sum", "currency"),
    Metric("Total_GST", "GST", "sum", "currency"),
    Metric("Total_Arrears", "Arrears", "sum", "currency"),
    Metric("Total_Last_Payments", "Last_Payment", "sum", "currency"),
    Metric("Total_SCM_Consumed", "Total_SCM", "sum", "number"),
    Metric("Avg_SCM_Per_Account", "Total_SCM", "avg", "decimal"),
    Metric("Total_MMBTU_Consumed", "Total_MMBTU", "sum", "decimal"),
    Metric("Avg_MMBTU_Per_Account", "Total_MMBTU", "avg", "decimal"),
]

# The 9 chart metrics: the count and the eight sums of the summary.
CHART_METRICS = [m for m in SUMMARY_METRICS if m.kind != "avg"]

# The four metrics the chart view plots.
PLOTTED_METRICS = ["Total_Records", "Total_Gas_Charges", "Total_Net_Bill", "Total_SCM_Consumed"]

SUMMED_MEASURES = sorted({m.source for m in SUMMARY_METRICS if m.source})


def measure_type(name: str) -> T.DecimalType:
    for measure, dtype in MEASURES:
        if measure == name:
            return dtype
    raise KeyError(name)


# Detail-report display columns: (header label, source column), in report order.
DISPLAY_COLUMNS: list[tuple[str, str]] = [
    ("Account ID", "Account_ID"),
    ("Unit", "Unit_Descr"),
    ("Region", "Region_Descr"),
    ("Zone", "Zone_Descr"),
    ("Sub Zone", "SubZone_Descr"),
    ("Area", "Area_Descr"),
    ("Activity Type", "Activity_Type"),
    ("Status", "FA_Status"),
    ("Date", "Activity_Date"),
    ("Description", "Description"),
    ("Billing Month", "Billing_Month"),
    ("Customer Class", "Cust_Cl_Cd"),
    ("Gas Charges", "Gas_Charges"),
    ("Meter Rent", "Meter_Rent"),
    ("GST", "GST"),
    ("Total SCM", "Total_SCM"),
    ("Total MMBTU", "Total_MMBTU"),
    ("Less Prov Bills", "Less_Prov_Bills"),
    ("Arrears", "Arrears"),
    ("Total Current Bill", "Total_Cur_Bill"),
    ("Total Net Bill", "Total_Net_Bill"),
    ("LPS Charged", "LPS_Charged"),
    ("LPS", "LPS"),
    ("Debit Dr", "Debit_Dr"),
    ("Credit Cr", "Credit_Cr"),
    ("Last Payment", "Last_Payment"),
    ("Misc Adj", "Misc_Adj"),
    ("Others Adj", "Others_Adj"),
    ("Other Amt", "Other_Amt"),
    ("Other CM", "Other_CM"),
    ("Other MMBTU", "Other_MMBTU"),
    ("Opening Balance", "Op_Bal"),
    ("Closing Balance", "Cl_Bal"),
    ("Woglamt CM", "WoglamtCM"),
    ("Woglamt MMBTU", "WoglamtMMBTU"),
    ("NP Fixed Charges", "NP_Fixed_Charges"),
    ("P Fixed Charges", "P_Fixed_Charges"),
    ("Levy Charges", "Levy_Charges"),
    ("Levy Adj", "Levy_Adj"),
    ("NP Fix Adj", "NP_Fix_Adj"),
    ("P Fix Adj", "P_Fix_Adj"),
]


def display_name(label: str) -> str:
    """Column name of a display label: blanks become underscores."""
    return label.replace(" ", "_")


DISPLAY_NAMES = [display_name(label) for label, _ in DISPLAY_COLUMNS]

# Page sizes a detail report accepts; anything else falls back to the default.
PAGE_SIZES = (10, 25, 50, 100, 250, 500)
DEFAULT_PAGE_SIZE = 50

# Cap on every drop-down option list.
OPTION_LIMIT = 100
