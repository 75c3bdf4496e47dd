import datetime as dt

from snapdiff.operators.ledger import update_ledger


def test_first_status_and_time_kept_counts_add(spark):
    old = spark.createDataFrame(
        [("a", "REJECTED", 1, dt.datetime(2024, 2, 1))], "recid string, status string, count long, first_deleted_at timestamp"
    )
    ev = spark.createDataFrame(
        [("a", "REMOVED", dt.datetime(2024, 3, 1), 2, 0), ("b", "REMOVED", dt.datetime(2024, 3, 2), 3, 0),
         ("b", "REJECTED", dt.datetime(2024, 3, 1), 1, 0), ("b", "REMOVED", dt.datetime(2024, 3, 3), 4, 0)],
        "recid string, status string, time timestamp, step long, sub long",
    )
    got = {r["recid"]: (r["status"], r["count"], r["first_deleted_at"]) for r in update_ledger(old, ev).collect()}
    assert got == {"a": ("REJECTED", 2, dt.datetime(2024, 2, 1)), "b": ("REJECTED", 3, dt.datetime(2024, 3, 1))}
