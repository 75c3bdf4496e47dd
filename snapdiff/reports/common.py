"""Shared plumbing for the reports: feed tables, work folders and cached replays.

Every report is a function ``(spark, folder) -> DataFrame`` over the tables of a
feed folder.  Reports that apply jobs write their outputs under the session's
checkpoint folder, in a sub-folder named after a fingerprint of the input
tables, so repeated reports over unchanged inputs reuse one written replay.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.plans import storage
from snapdiff.plans.jobs import JobSpec, job_specs, job_steps
from snapdiff.plans.replay import IMPORT, KILL, ReplayResult, Replayer, Step
from snapdiff.sources.lines import without_file_ends
from snapdiff.sources.tables import FeedTables

INPUT_TABLES = (
    "source_settings", "job_manifests", "record_lines", "taxon_lines", "delete_lines",
    "current_records", "deletion_ledger",
)


def fingerprint(spark: SparkSession, folder: str, *names: str) -> str:
    """Changes whenever one of the named input tables does."""
    return storage.fingerprint(spark, [f"{folder.rstrip('/')}/{n}.parquet" for n in names])


def feed(spark: SparkSession, folder: str) -> FeedTables:
    """The feed's tables; their settings are read once for each version of the settings table."""
    return _feed(spark, folder, fingerprint(spark, folder, "source_settings"))


@lru_cache(maxsize=8)
def _feed(spark: SparkSession, folder: str, version: str) -> FeedTables:
    return FeedTables(spark, folder)


def specs(spark: SparkSession, folder: str) -> list[JobSpec]:
    """The jobs of all manifests that have arrived by now, in job order."""
    return _specs(spark, folder, fingerprint(spark, folder, "job_manifests"))


@lru_cache(maxsize=8)
def _specs(spark: SparkSession, folder: str, version: str) -> list[JobSpec]:
    return job_specs(FeedTables(spark, folder).job_manifests())


def work_folder(spark: SparkSession, folder: str, name: str) -> str:
    """A folder for ``name`` under the checkpoint root, keyed by the inputs' fingerprint."""
    return f"{storage.checkpoint_root(spark)}/snapdiff/{fingerprint(spark, folder, *INPUT_TABLES)}/{name}"


def replay(
    spark: SparkSession, folder: str, steps: list[Step], name: str, triggers: str = "complete",
    **kwargs,
) -> ReplayResult:
    """Run (or reuse) a replay of ``steps`` over the feed, stored as ``name``."""
    out = work_folder(spark, folder, name)
    return Replayer(feed(spark, folder), triggers=triggers).run(steps, out, **kwargs)


def full_replay(spark: SparkSession, folder: str, triggers: str = "complete") -> ReplayResult:
    """Every job in order, from the stored state and ledger."""
    return replay(spark, folder, job_steps(specs(spark, folder)), f"replay-{triggers}", triggers)


def full_states(spark: SparkSession, folder: str) -> ReplayResult:
    """:func:`full_replay` for reports on states and ledger only: what jobs publish is not built for them."""
    if storage.exists(spark, work_folder(spark, folder, "replay-complete/_done")):
        return full_replay(spark, folder)
    return replay(spark, folder, job_steps(specs(spark, folder)), "states", publish=False)


def first_job_with(spark: SparkSession, folder: str, source: str) -> JobSpec:
    for j in specs(spark, folder):
        if any(b.source == source for b in j.imports):
            return j
    raise ValueError(f"no job imports {source}")


def batch_step(spark: SparkSession, folder: str, source: str, manifest: str | None = None) -> Step:
    """The import step of ``source`` in job ``manifest`` (default its first job), numbered 1."""
    if manifest is None:
        job = first_job_with(spark, folder, source)
    else:
        job = next((j for j in specs(spark, folder) if j.manifest == manifest), None)
        if job is None:
            raise ValueError(f"no job manifest {manifest}")
    for b in job.imports:
        if b.source == source:
            return Step(1, job.rank, job.job_id, job.manifest, source, IMPORT, b.files, job.arrived_at)
    raise ValueError(f"{job.manifest} does not import {source}")


def taxon_steps(spark: SparkSession, folder: str) -> list[Step]:
    """The import steps of every lookup source, in job order, numbered 1, 2, ..."""
    catalog = feed(spark, folder).catalog
    lookups = set(catalog.lookup_sources())
    out = []
    for s in job_steps(specs(spark, folder)):
        if s.source in lookups and s.kind != KILL:
            out.append(Step(len(out) + 1, s.rank, s.job_id, s.manifest, s.source, s.kind, s.files, s.batch_time))
    return out


def batch_lines(spark: SparkSession, folder: str, step: Step) -> DataFrame:
    """The lines of a batch's files.

    The range of names lets the scan skip other files; the join picks the batch's own.
    """
    t = feed(spark, folder)
    name = F.col("file_name")
    lines = t.record_lines().unionByName(t.taxon_lines()).where(name.between(min(step.files), max(step.files)))
    files = spark.createDataFrame([(f,) for f in set(step.files)], "file_name string")
    return without_file_ends(lines.join(files, "file_name", "left_semi"))
