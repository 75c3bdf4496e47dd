"""Remove records that snapshots lack only once their ids have been missed often enough.

A supplier's dump sometimes lacks records by mistake.  Here a record that a snapshot lacks stays live
until its id's count in the deletion ledger reaches a threshold.  Each removal depends on a count that
all sources share, and each further count on whether the record is still there; so the events of an
id are folded in order.

That concerns only ids that some snapshot lacks.  The replay of all jobs names them, and nothing else
is folded: every other record is as the replay leaves it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.operators.ledger import update_ledger
from snapdiff.plans.replay import IMPORT, KILL, RELOAD, ReplayResult, write_table
from snapdiff.settings import SourceCatalog

# One event of an id.  `here`: the record is live in the event's source just before it.
FOLD = """aggregate(
    events,
    named_struct('count', coalesce(count, 0L), 'live', cast(array() as array<string>), 'missed',
                 cast(array() as array<struct<g:int,source:string,count:long,removed:boolean>>)),
    (id, e) -> CASE
        WHEN e.event = 'sent' THEN named_struct(
            'count', id.count, 'live', array_union(id.live, array(e.source)), 'missed', id.missed)
        WHEN e.event = 'killed' THEN named_struct(
            'count', id.count + e.n, 'live', array_remove(id.live, e.source), 'missed', id.missed)
        WHEN NOT array_contains(id.live, e.source) THEN id
        WHEN e.event = 'dropped' THEN named_struct(
            'count', id.count, 'live', array_remove(id.live, e.source), 'missed', id.missed)
        ELSE named_struct(
            'count', id.count + 1,
            'live', IF(id.count + 1 >= {threshold}, array_remove(id.live, e.source), id.live),
            'missed', array_append(id.missed, named_struct(
                'g', e.g, 'source', e.source, 'count', id.count + 1, 'removed', id.count + 1 >= {threshold})))
        END)"""


@dataclass
class Deferred:
    """``missed`` has each record that a snapshot lacks: ``g, source, key, count, removed``."""

    missed: DataFrame
    state: DataFrame  # source, key, rec, hash
    ledger: DataFrame


def defer_deletes(replay: ReplayResult, catalog: SourceCatalog, threshold: int, folder: str) -> Deferred:
    """Apply the steps of ``replay`` again, removing missed records only at a count of ``threshold``."""
    spark = replay.spark
    events = replay.all_events()
    ids = events.where(F.col("delete_at").isNotNull()).select("key").distinct()
    sent = write_table(
        events.where(F.col("kind") != KILL).join(ids, "key", "left_semi").select("key", "source", "g", "rec", "hash"),
        f"{folder}/sent",
    )
    lines = replay.table("kill_lines").select(F.col("id").alias("key"), "source", "g")
    killed = lines.join(ids, "key", "left_semi").groupBy("key", "source", "g").agg(F.count("*").alias("n"))

    # Steps that replace a whole source say something about each of its ids that they lack.
    whole = [
        (s.g, s.source, "dropped" if s.kind == RELOAD else "missed") for s in replay.steps
        if s.g not in replay.failed and (s.kind == RELOAD or s.kind == IMPORT and catalog[s.source].is_snapshot)
    ]
    known = sent.groupBy("key", "source").agg(F.min("g").alias("first"))
    lacking = (
        known.join(spark.createDataFrame(whole, "g int, source string, event string"), "source").where("g > first")
        .join(sent.select("key", "source", "g"), ["key", "source", "g"], "left_anti")
    )
    each = (
        sent.select("key", "g", "source", F.lit("sent").alias("event"), F.lit(0).cast("long").alias("n"))
        .unionByName(killed.withColumn("event", F.lit("killed")))
        .unionByName(lacking.select("key", "g", "source", "event", F.lit(0).cast("long").alias("n")))
    )
    ordered = F.sort_array(F.collect_list(F.struct("g", "source", "event", "n"))).alias("events")
    counts = replay.initial_ledger.select(F.col("recid").alias("key"), "count")
    folded = each.groupBy("key").agg(ordered).join(counts, "key", "left")
    folded = write_table(folded.select("key", F.expr(FOLD.format(threshold=int(threshold))).alias("id")), f"{folder}/folded")
    missed = folded.select("key", F.inline("id.missed")).select("g", "source", "key", "count", "removed")

    last = sent.groupBy("source", "key").agg(F.max(F.struct("g", "rec", "hash")).alias("last"))
    live = folded.select("key", F.explode("id.live").alias("source")).join(last, ["source", "key"])
    others = replay.state_at().join(ids, "key", "left_anti").select("source", "key", "rec", "hash")
    state = others.unionByName(live.select("source", "key", "last.rec", "last.hash"))

    times = spark.createDataFrame([(s.g, s.batch_time) for s in replay.steps], "g int, time timestamp")
    deletions = (
        missed.select("g", F.col("key").alias("recid"), F.lit("REJECTED").alias("status"))
        .unionByName(replay.table("kill_lines").select("g", F.col("id").alias("recid"), F.lit("REMOVED").alias("status")))
        .join(times, "g").select("recid", "status", "time", F.col("g").cast("long").alias("step"), F.lit(0).cast("long").alias("sub"))
    )
    return Deferred(
        missed,
        write_table(state, f"{folder}/state"),
        write_table(update_ledger(replay.initial_ledger, deletions), f"{folder}/ledger"),
    )
