"""Record-level operators: keys, hashes, dedupe, lookups and tombstones.

A *batch* is the parsed, valid lines of one source's files in one job, with
``file_name, line_no, key, rec, hash``.  A *state* is a source's accepted
records: ``key, rec, hash, loaded_at``, one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions import json as J

STATE_COLUMNS = ("key", "rec", "hash", "loaded_at")


def dedupe_keep_last(batch: DataFrame) -> DataFrame:
    """Keep the last line per key, by file name then line number.

    The ``max`` over ``(file_name, line_no, ...)`` structs is aggregated in two steps:
    each task first reduces its own copies of a key, so a key re-sent in bulk (even a
    third of all lines) reaches the shuffle as one row per task, not as one group.
    Where the documents aren't needed, :func:`last_hashes` leaves them out.
    """
    last = F.max(F.struct("file_name", "line_no", "rec", "hash")).alias("last")
    return batch.groupBy("key").agg(last).select(
        "key", "last.file_name", "last.line_no", "last.rec", "last.hash"
    )


def last_hashes(batch: DataFrame) -> DataFrame:
    """``key, hash, file_name, line_no`` of each key's last line: no document is shuffled."""
    last = F.max(F.struct("file_name", "line_no", "hash")).alias("last")
    return batch.groupBy("key").agg(last).select("key", "last.hash", "last.file_name", "last.line_no")


def duplicate_keys(batch: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Keys occurring more than once in a batch, with their sorted arrival positions.

    ``batch`` must carry ``pos`` (see :func:`snapdiff.sources.lines.arrival_positions`).
    ``collect_list`` is aggregated map-side first, so only keys that do repeat end
    up with an array, and each array holds exactly the positions reported.
    """
    group_cols = list(group_cols or [])
    return (
        batch.groupBy(*group_cols, "key")
        .agg(F.count("*").alias("n"), F.sort_array(F.collect_list("pos")).alias("positions"))
        .where("n > 1")
    )


def load_state(current: DataFrame, source: str | None = None) -> DataFrame:
    """A source's state from a stored table, re-keyed on the canonical hash.

    The stored text is re-serialised canonically and hashed with the same hash as
    incoming batches, so states written by other tools compare correctly.  A
    stored state holds one row per source and key, so this is a projection:
    no shuffle of the (largest) state table.
    """
    if source is not None:
        current = current.where(F.col("source") == source)
    canon = J.canonical_text(F.col("rec"))
    return current.select("key", canon.alias("rec"), "loaded_at").select(
        "key", "rec", J.content_hash(F.col("rec")).alias("hash"), "loaded_at"
    )


def rehash(current: DataFrame) -> DataFrame:
    """``source, key, new_hash`` for every stored row, with the batch hash."""
    return current.select(
        "source", "key", J.content_hash(J.canonical_text(F.col("rec"))).alias("new_hash")
    )


def lookup_records(state: DataFrame, keys: DataFrame, key_col: str = "key") -> DataFrame:
    """Stored rows whose key equals one of ``keys`` exactly (a semi join)."""
    wanted = keys.select(F.col(key_col).alias("key")).distinct()
    return state.join(wanted, "key", "left_semi")


def tombstone_json(unit_id, system_code, status):
    """JSON text ``{"unitID", "sourceSystemCode", "status"}`` of a deleted record."""
    return F.to_json(
        F.struct(
            unit_id.alias("unitID"),
            F.coalesce(system_code, F.lit("")).alias("sourceSystemCode"),
            status.alias("status"),
        ),
        {"ignoreNullFields": "false"},
    )
