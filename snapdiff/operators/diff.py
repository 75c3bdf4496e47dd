"""Diff a deduplicated batch against a state.

Both sides are keyed by ``key`` and compared by content hash.  The diff is one
equi-join on ``key``: a full outer join for snapshot sources (absence means
deletion) and a left join for incremental sources (absence means nothing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEW, UPDATE, DELETE = "new", "update", "delete"


def incoming_only(batch: DataFrame, state: DataFrame) -> DataFrame:
    """Batch rows whose content hash is not in the state: new or changed."""
    return batch.join(state.select("hash").distinct(), "hash", "left_anti")


def current_only(state: DataFrame, batch: DataFrame) -> DataFrame:
    """State rows whose content hash is not in the batch, flagged ``in_batch``."""
    gone = state.join(batch.select("hash").distinct(), "hash", "left_anti")
    keys = batch.select("key").distinct().withColumn("in_batch", F.lit(True))
    return gone.join(keys, "key", "left").select(
        "key", F.coalesce("in_batch", F.lit(False)).alias("in_batch"), "rec", "hash"
    )


def diff(batch: DataFrame, state: DataFrame, snapshot: bool) -> DataFrame:
    """Classify each changed key as ``new``, ``update`` or (snapshot only) ``delete``.

    Returns ``key, action, hash, file_name, line_no, old_hash``; unchanged keys give no
    row, and ``hash`` is null for deletes.  Hashes tell documents apart, so none is joined.
    """
    b = batch.select("key", "hash", "file_name", "line_no")
    s = state.select("key", F.col("hash").alias("old_hash"))
    joined = b.join(s, "key", "full_outer" if snapshot else "left")
    action = (
        F.when(F.col("old_hash").isNull(), F.lit(NEW))
        .when(F.col("hash").isNull(), F.lit(DELETE))
        .when(F.col("hash") != F.col("old_hash"), F.lit(UPDATE))
    )
    return (
        joined.withColumn("action", action)
        .where(F.col("action").isNotNull())
        .select("key", "action", "hash", "file_name", "line_no", "old_hash")
    )
