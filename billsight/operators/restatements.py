"""Current versions of restated bills, and month replacement.

A bill is restated when the same consumer and month reappear under a new
``bill_id`` with a later ``extracted_at``. The current version of each
(Consumer_No, Billing_Month) is the row with the greatest extracted_at, ties
to the greatest bill_id, taken with a ``max`` over a struct so Spark merges
versions map-side and a heavily restated key never loads one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billsight.schema import BILL_COLUMNS

BILL_KEY = ["Consumer_No", "Billing_Month"]


def current_versions(bills: DataFrame, dealt_by: Sequence[str] = ()) -> DataFrame:
    """One row per (Consumer_No, Billing_Month): its latest extract; NULL months left out.

    ``dealt_by`` names columns that follow from the key and by which the rows are
    partitioned already; they are kept, and the rows stay where they are.
    """
    others = [c for c in BILL_COLUMNS if c not in (*BILL_KEY, "extracted_at", "bill_id")]
    latest = F.max(F.struct("extracted_at", "bill_id", *others)).alias("latest")
    merged = bills.where(F.col("Billing_Month").isNotNull()).groupBy(*dealt_by, *BILL_KEY).agg(latest)
    return merged.select(*dealt_by, *BILL_KEY, "latest.*").select(*BILL_COLUMNS, *dealt_by)


def upsert(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into the current table; a key's row is replaced only by a later one.

    Merging is associative, commutative and idempotent, so any batch split or
    order, and any rerun, gives the same table.
    """
    return current_versions(current.select(*BILL_COLUMNS).unionByName(batch.select(*BILL_COLUMNS)))


def replace_month(table: DataFrame, extract: DataFrame, month: str) -> DataFrame:
    """The table with month ``month`` replaced by the distinct extract rows of that month."""
    kept = table.where(~F.col("Billing_Month").eqNullSafe(F.lit(month)))
    fresh = extract.where(F.col("Billing_Month") == F.lit(month)).distinct()
    return kept.select(*BILL_COLUMNS).unionByName(fresh.select(*BILL_COLUMNS))
