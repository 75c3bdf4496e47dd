"""The deletion ledger: deletions counted per id across all sources and batches.

Each deletion is an event ``recid, status, time``: ``REJECTED`` when a record is
missing from a snapshot, ``REMOVED`` when a delete list names it.  The ledger
keeps one row per id: the status and time of its first event and the number of
events so far.  It never blocks a later re-insert of the id.

Updating it is one aggregation of the old ledger and the new events; partial
aggregation keeps a frequently deleted id from piling up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEDGER_COLUMNS = ("recid", "status", "count", "first_deleted_at")


def ledger_events(changes: DataFrame, time: Column) -> DataFrame:
    """Events from a change feed: its ``delete`` and ``kill`` entries, in step order."""
    return changes.where(F.col("action").isin("delete", "kill")).select(
        F.col("key").alias("recid"),
        F.when(F.col("action") == "delete", "REJECTED").otherwise("REMOVED").alias("status"),
        time.alias("time"),
        F.col("step").cast("long").alias("step"),
        F.col("sub").cast("long").alias("sub"),
    )


def update_ledger(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``events`` (``recid, status, time, step, sub``) to ``ledger``.

    An id already in the ledger keeps its status and first time; a new id takes
    those of its earliest event (by time, then step).  Every event adds one.
    """
    zero = F.lit(0).cast("long")
    old = ledger.select(
        "recid", "status", F.col("count").cast("long").alias("n"),
        F.col("first_deleted_at").alias("time"), zero.alias("prio"),
        zero.alias("step"), zero.alias("sub"),
    )
    new = events.select(
        "recid", "status", F.lit(1).cast("long").alias("n"), "time",
        F.lit(1).cast("long").alias("prio"), "step", "sub",
    )
    first = F.min_by(F.struct("status", "time"), F.struct("prio", "time", "step", "sub"))
    return (
        old.unionByName(new)
        .groupBy("recid")
        .agg(F.sum("n").alias("count"), first.alias("f"))
        .select("recid", "f.status", "count", F.col("f.time").alias("first_deleted_at"))
    )
