"""Approximate distinct accounts stay within max(2, 5%) of the exact count, with exact groups."""

from __future__ import annotations

import pytest

from billsight.plans import options
from frames import duck_frame, duck_views

EXACT = """
SELECT a.Unit_Descr, a.Region_Descr, a.Zone_Descr, a.SubZone_Descr, a.Area_Descr,
       COUNT(DISTINCT a.Account_ID) AS exact
FROM field_activities a
WHERE a.Area_Cd IN (SELECT AREA FROM gas_bills WHERE Billing_Month = '202406' AND AREA IS NOT NULL)
GROUP BY ALL
"""


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_estimate_within_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    got = options.approx_unique_accounts(spark, data_dir).toPandas()
    exact = duck_frame(duck_views(data_dir), EXACT)
    keys = ["Unit_Descr", "Region_Descr", "Zone_Descr", "SubZone_Descr", "Area_Descr"]
    merged = got.merge(exact, on=keys, how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    err = (merged["Unique_Accounts"] - merged["exact"]).abs()
    assert (err <= (0.05 * merged["exact"]).clip(lower=2)).all()


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_all_level_estimates_within_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    keys = ["level", "Unit_Descr", "Region_Descr", "Zone_Descr", "SubZone_Descr", "Area_Descr"]
    got = options.approx_unique_accounts_all_levels(spark, data_dir).toPandas()
    exact = options.unique_accounts_all_levels(spark, data_dir).toPandas().rename(columns={"Unique_Accounts": "exact"})
    merged = got.merge(exact, on=keys, how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    err = (merged["Unique_Accounts"] - merged["exact"]).abs()
    assert (err <= (0.05 * merged["exact"]).clip(lower=2)).all()
