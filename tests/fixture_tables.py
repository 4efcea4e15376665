"""Small hand-built activity and bill tables with known answers.

Columns not given are NULL. Six activities over four areas (one with no
area) and eight bills over five areas (one with no area, one area without
activities). All names and numbers are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from billsight.schema import ACTIVITIES, ACTIVITY_COLUMNS, BILL_COLUMNS, BILLS

T0 = dt.datetime(2025, 7, 5, 12, 0, 0)


def activities(spark: SparkSession, rows: list[dict] | None = None) -> DataFrame:
    base = rows if rows is not None else [
        dict(activity_id=1, Account_ID="acc1", Unit_Cd="u1", Unit_Descr="North", Region_Cd="r1", Region_Descr="Central", Area_Cd="a1"),
        dict(activity_id=2, Account_ID="acc1", Unit_Cd="u1", Unit_Descr="North", Region_Cd="r1", Region_Descr="Central", Area_Cd="a1"),
        dict(activity_id=3, Account_ID="acc2", Unit_Cd="u2", Unit_Descr="South", Region_Cd="r2", Region_Descr="Central", Area_Cd="a2"),
        dict(activity_id=4, Account_ID="acc3", Unit_Cd="u2", Unit_Descr="South", Region_Cd="r3", Region_Descr=None, Area_Cd="a3"),
        dict(activity_id=5, Account_ID="acc4", Unit_Cd="u2", Unit_Descr="South", Region_Cd="r4", Region_Descr="Coast", Area_Cd="a4"),
        dict(activity_id=6, Account_ID="acc5", Unit_Cd="u1", Unit_Descr="North", Region_Cd="r1", Region_Descr="Central", Area_Cd=None),
    ]
    full = []
    for r in base:
        row = {c: None for c in ACTIVITY_COLUMNS}
        row["Entered_At"] = T0
        row.update(r)
        full.append(tuple(row[c] for c in ACTIVITY_COLUMNS))
    return spark.createDataFrame(full, ACTIVITIES)


def bills(spark: SparkSession, rows: list[dict] | None = None) -> DataFrame:
    base = rows if rows is not None else [
        dict(bill_id=1, AREA="a1", Billing_Month="202506", Cust_Cl_Cd="DOM", Gas_Charges=Decimal("100.00")),
        dict(bill_id=2, AREA="a1", Billing_Month="202506", Cust_Cl_Cd="COM", Gas_Charges=Decimal("50.00")),
        dict(bill_id=3, AREA="a1", Billing_Month="202506", Cust_Cl_Cd="DOM", Gas_Charges=None),
        dict(bill_id=4, AREA="a2", Billing_Month="202506", Cust_Cl_Cd="DOM", Gas_Charges=Decimal("100.00")),
        dict(bill_id=5, AREA="a3", Billing_Month="202506", Cust_Cl_Cd="", Gas_Charges=None),
        dict(bill_id=6, AREA="a4", Billing_Month="202505", Cust_Cl_Cd="DOM", Gas_Charges=Decimal("70.00")),
        dict(bill_id=7, AREA="a9", Billing_Month="202506", Cust_Cl_Cd="IND", Gas_Charges=Decimal("999.00")),
        dict(bill_id=8, AREA=None, Billing_Month="202506", Cust_Cl_Cd=None, Gas_Charges=Decimal("1.00")),
    ]
    full = []
    for r in base:
        row = {c: None for c in BILL_COLUMNS}
        row["Consumer_No"] = f"C{r['bill_id']:09d}"
        row["extracted_at"] = T0
        row.update(r)
        full.append(tuple(row[c] for c in BILL_COLUMNS))
    return spark.createDataFrame(full, BILLS)
