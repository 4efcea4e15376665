"""The activity table: loads of field-activity deliveries and of accepted form entries.

Appends are keyed on ``activity_id``: rows whose id is already in the table
are skipped, so a rerun, or a restart after a failed run, writes nothing
twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billsight.operators.entries import as_activities, forms
from billsight.schema import ACTIVITIES, ACTIVITY_COLUMNS
from billsight.sources.bills_table import read_table
from billsight.sources.form_ledger import take_forms


def conform_delivery(delivery: DataFrame) -> DataFrame:
    """A delivery checked against the declared activity schema.

    Known columns come first, with their declared types; extra columns pass
    through unchanged after them. A missing known column fails at once; a
    value that does not fit its type fails the job instead of becoming NULL.
    """
    missing = [c for c in ACTIVITY_COLUMNS if c not in delivery.columns]
    if missing:
        raise ValueError(f"delivery lacks activity columns {missing}")
    known = []
    for field in ACTIVITIES.fields:
        c = F.col(field.name)
        if dict(delivery.dtypes)[field.name] == field.dataType.simpleString():
            known.append(c)
            continue
        converted = c.try_cast(field.dataType)
        bad = c.isNotNull() & converted.isNull()
        given = dict(delivery.dtypes)[field.name]
        if given != "string" and field.dataType.simpleString() != "string":
            bad = bad | (converted.try_cast(given) != c)  # 1.5 as a whole number, or a time as a day
        message = F.concat(F.lit(f"value does not fit {field.name} {field.dataType.simpleString()}: "), c.cast("string"))
        known.append(F.when(bad, F.raise_error(message)).otherwise(converted).alias(field.name))
    extras = [c for c in delivery.columns if c not in ACTIVITY_COLUMNS]
    return delivery.select(*known, *extras)


def append_new_ids(spark: SparkSession, rows: DataFrame, path: str, key: str) -> None:
    """Append the rows whose ``key`` is not yet in the table at ``path``."""
    existing = read_table(spark, path, rows.schema)
    if existing is not None:
        rows = rows.join(existing.select(key).distinct(), key, "left_anti")
    rows.write.mode("append").parquet(path)


def load_field_activities(spark: SparkSession, delivery: DataFrame, table_path: str) -> None:
    """Append a conformed delivery to the activity table; ids already present are skipped."""
    append_new_ids(spark, conform_delivery(delivery), table_path, "activity_id")


def append_activity_entries(
    spark: SparkSession,
    entries: DataFrame,
    table_path: str,
    quarantine_path: str,
    ledger_path: str | None = None,
    since: Column | None = None,
) -> None:
    """Append each accepted form once to the activity table and quarantine invalid forms.

    All deliveries share the ledger of forms, by default the folder
    ``<table_path>-forms``: a form that an earlier delivery brought is left out,
    whichever submission comes now. Where it is known that none is older, only
    forms first submitted from ``since`` on are looked up. After a stop, at
    whatever point, running the job again completes it and repeats nothing.
    """
    own = forms(entries).persist()
    try:
        taken = take_forms(spark, own, ledger_path or f"{table_path.rstrip('/')}-forms", since)
        append_new_ids(spark, as_activities(taken.where(F.col("reason").isNull())), table_path, "activity_id")
        append_new_ids(spark, taken.where(F.col("reason").isNotNull()), quarantine_path, "entry_id")
    finally:
        own.unpersist()


def read_activity_table(spark: SparkSession, path: str) -> DataFrame:
    """The activity table's known columns."""
    table = read_table(spark, path, ACTIVITIES)
    if table is None:
        return spark.createDataFrame([], ACTIVITIES)
    return table
