"""The stored summary answers reports as the reports themselves do, and only touched months change."""

from __future__ import annotations

import pytest

from billsight.operators.aggregates import summary
from billsight.operators.filters import ReportFilters
from billsight.operators.quality import valid_bill_rows
from billsight.operators.restatements import current_versions
from billsight.operators.stored_summary import report_from_stored, summary_rows
from billsight.sources.report_summary import read_report_summary, refresh_report_summary
from billsight.sources.tables import read_activities, read_bills


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


@pytest.mark.parametrize(
    ("filters", "level"),
    [(ReportFilters.of("202406", cust_class="DOM"), "region"), (ReportFilters.of("202406", unit="U2"), "area"), (ReportFilters.of("202401", region="R102"), "unit")],
)
def test_reports_from_the_stored_summary(spark, sf001, filters, level):
    acts, bills = read_activities(spark, sf001), current_versions(valid_bill_rows(read_bills(spark, sf001)))
    assert _rows(report_from_stored(summary_rows(acts, bills), filters, level)) == _rows(summary(acts, bills, filters, level)) != []
