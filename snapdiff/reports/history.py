"""Reports over applied jobs: states, deltas, ledger, metrics and audit events.

All of them read a written replay of every job (see :func:`snapdiff.reports.common.full_replay`
and :func:`~snapdiff.reports.common.full_states`), so they agree with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions import json as J
from snapdiff.operators import enrich as E
from snapdiff.operators.records import tombstone_json
from snapdiff.plans.replay import IMPORT, INIT, KILL, RELOAD
from snapdiff.reports.common import feed, full_replay, full_states, specs


def replay_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Every source's live records after all jobs, applied in job order."""
    return full_replay(spark, folder).state_at().select("source", "key", "rec")


def _last_per(df: DataFrame, keys: list[str]) -> DataFrame:
    """The last change per ``keys``, reduced in each task first, so a busy key never piles up."""
    order = ["g", "sub", "action"]
    rest = [c for c in df.columns if c not in keys + order]
    return df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_last")).select(*keys, "_last.*")


def audit_log(spark: SparkSession, folder: str) -> DataFrame:
    """One event per job and record id: the action of its last step in that job."""
    return full_replay(spark, folder).audit()


def replay_as_of(
    spark: SparkSession, folder: str, source: str = "hrb-specimen", manifest: str | None = None
) -> DataFrame:
    """The state of ``source`` right after job ``manifest`` (default the second one with its files)."""
    jobs = specs(spark, folder)
    if manifest is None:
        naming = [j for j in jobs if source in {b.source for b in j.imports} | {s for s, _ in j.deletes}]
        if len(naming) < 2:
            raise ValueError(f"fewer than two jobs name files of {source}")
        job = naming[1]
    else:
        job = next((j for j in jobs if j.manifest == manifest), None)
        if job is None:
            raise ValueError(f"no job manifest {manifest}")
    result = full_replay(spark, folder)
    last = max((s.g for s in result.steps if s.rank <= job.rank), default=0)
    return result.state_at(last).where(F.col("source") == source).select("key", "rec")


def field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each top-level field that an update added, removed or changed, with its old and new value.

    Values are JSON text; null means that the document lacks the field.
    """
    result = full_replay(spark, folder)
    jobs = spark.createDataFrame([(s.g, s.job_id) for s in result.steps], "g int, job_id string")
    updates = result.events().where(F.col("action") == "update").select(
        "g", "source", "key", _fields("prior_rec").alias("old"), _fields("rec").alias("new")
    )
    names = F.array_union(F.map_keys("old"), F.map_keys("new"))
    values = updates.select("g", "source", "key", "old", "new", F.explode(names).alias("field")).select(
        "g", "source", "key", "field",
        F.try_element_at("old", F.col("field")).alias("old_value"),
        F.try_element_at("new", F.col("field")).alias("new_value"),
    )
    change = F.when(F.col("old_value").isNull(), "added").when(F.col("new_value").isNull(), "removed")
    return values.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).join(jobs, "g").select(
        "job_id", "source", "key", "field", change.otherwise("changed").alias("change"), "old_value", "new_value"
    )


def _fields(text: str) -> Column:
    """The top-level fields of a JSON object, each as canonical JSON text."""
    fields = F.try_variant_get(F.try_parse_json(text), "$", "map<string, variant>")
    return F.transform_values(fields, lambda _, value: F.coalesce(J.canonical(value), F.lit("null")))


def reload_leftovers(spark: SparkSession, folder: str) -> DataFrame:
    """Records that a full reload dropped without a tombstone, so that an index still holds them.

    Their missing tombstones are written as JSON lines beside the deltas.
    """
    result = full_replay(spark, folder)
    reloads = spark.createDataFrame(
        [(s.source, s.g, s.job_id) for s in result.steps if s.kind == RELOAD and s.g not in result.failed],
        "source string, g int, job_id string",
    )
    events = result.all_events()
    # A version that ends at a reload was dropped by it, unless the reload sent the key again.
    ended = events.where((F.col("kind") != KILL) & (F.col("to_g") > F.col("g"))).select(
        "source", "key", F.col("to_g").alias("g")
    )
    dropped = ended.join(reloads, ["source", "g"]).join(
        events.select("source", "key", "g"), ["source", "key", "g"], "left_anti"
    )
    last = dropped.groupBy("source", "key").agg(F.max(F.struct("g", "job_id")).alias("drop"))
    sent = result.changes().groupBy("source", "key").agg(F.max("g").alias("sent"))
    left = last.join(sent, ["source", "key"], "left").where("sent is null or sent < drop.g")
    codes = F.create_map(
        *[F.lit(x) for n, s in feed(spark, folder).catalog.sources.items() for x in (n, s.system_code)]
    )
    left.select(tombstone_json(F.col("key"), codes[F.col("source")], F.lit("REJECTED"))).write.mode(
        "overwrite"
    ).text(f"{result.folder}/leftover_tombstones")
    return left.select("source", "key", "drop.job_id")


def record_change_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, key and job with a delta: the job's rank and its last action."""
    # Without the documents, which are nearly all of the feed.
    ch = full_replay(spark, folder).changes().select("source", "key", "job_id", "rank", "g", "sub", "action")
    last = _last_per(ch, ["source", "key", "job_id"])
    return last.select("source", "key", "job_id", F.col("rank").cast("long").alias("job_rank"), "action")


def run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per job, source and file: non-zero counts of duplicates, new, update, delete,
    kill and enrich per index."""
    m = full_replay(spark, folder).metrics()
    return m.where(F.col("count") > 0).select(
        "job_id", "source", "file", "metric", F.col("count").cast("long")
    )


def ledger_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The final deletion ledger summarised by status."""
    led = full_states(spark, folder).ledger()
    return led.groupBy("status").agg(
        F.count("*").alias("n_ids"), F.sum("count").alias("total_count"),
        F.max("count").alias("max_count"),
        F.sum((F.col("count") > 1).cast("long")).alias("repeated"),
    )


def reinserted_deleted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger ids that are live records of some source after the last job."""
    res = full_replay(spark, folder)
    live = res.state_at().select(F.col("key").alias("recid"), "source")
    return res.ledger().join(live, "recid").select("recid", "source", "status", "count")


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: live records after all jobs, and the last job that changed it."""
    res = full_replay(spark, folder)
    cat = feed(spark, folder).catalog
    ev = res.events()
    changed = ev.where(F.col("action").isin("new", "update", "removed")).select("source", "g").unionByName(
        ev.where(F.col("delete_at").isNotNull()).select("source", F.col("delete_at").alias("g"))
    ).distinct()
    jobs = spark.createDataFrame([(s.g, s.rank, s.job_id) for s in res.steps], "g int, rank int, job_id string")
    per = changed.join(jobs, "g").groupBy("source").agg(
        F.max_by("job_id", "rank").alias("last_job"), F.count_distinct("rank").alias("n_jobs_changed")
    )
    sizes = res.state_at().groupBy("source").agg(F.count("*").alias("n_records"))
    names = spark.createDataFrame([(n,) for n in cat.names()], "source string")
    return names.join(sizes, "source", "left").join(per, "source", "left").select(
        "source", F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"), "last_job",
        F.coalesce("n_jobs_changed", F.lit(0)).cast("long").alias("n_jobs_changed"),
    )


def unchanged_resends(spark: SparkSession, folder: str) -> DataFrame:
    """Per applied batch: keys re-sent with the stored content, and keys sent."""
    res = full_states(spark, folder)
    jobs = spark.createDataFrame([(s.g, s.job_id) for s in res.steps], "g int, job_id string")
    batch = res.events().where(F.col("kind").isin(IMPORT, RELOAD))
    # An unchanged record's prior document is its own; a reload calls all records new.
    resent = F.col("prior_rec").isNotNull() & (J.content_hash(F.col("prior_rec")) == F.col("hash"))
    same = (F.col("action") == "unchanged") | resent
    return batch.join(jobs, "g").groupBy("source", "job_id").agg(
        F.sum(same.cast("long")).alias("n_unchanged"), F.count("*").alias("n_sent")
    )


def materialize_index_from_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """A downstream index rebuilt from the initial export plus every job's deltas.

    Equals the export of the final state for every source without a full reload.
    """
    res = full_replay(spark, folder)
    cat = feed(spark, folder).catalog
    records = cat.record_sources()
    deltas = res.changes().where(F.col("source").isin(records)).select(
        "source", "key", "g", "sub", "action", "doc"
    )
    # Any delta takes the place of a record's first export, so only those without one are built.
    init = res.all_events().where((F.col("kind") == INIT) & F.col("source").isin(records)).select(
        "source", "key", "g", "rec"
    ).join(deltas.select("source", "key").distinct(), ["source", "key"], "left_anti")
    order = E.lookup_order(spark, {s: st.enrich_from for s, st in cat.sources.items()})
    export = E.enrich_at(init, res.lookup_versions(), order).select(
        "source", "key", "g", F.lit(-1).alias("sub"), F.lit("new").alias("action"),
        F.col("enriched").alias("doc"),
    )
    last = _last_per(export.unionByName(deltas), ["source", "key"])
    return last.where(~F.col("action").isin("delete", "kill")).select("source", "key", "doc")
