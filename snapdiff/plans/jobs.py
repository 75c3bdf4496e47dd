"""Jobs: manifests resolved into ordered steps, and whole replays of a feed.

A job (one manifest) names, per record type, the dump files of one supplier and
optionally delete lists.  Each source's files form one batch: it is parsed,
deduplicated (last line per key wins), diffed against the source's state and
applied; new and updated records are published enriched, records missing from a
snapshot are published as ``REJECTED`` tombstones and counted in the deletion
ledger, and a taxonomy batch re-emits every dependent record whose name group it
touched.  Delete lists then remove records, with a ``REMOVED`` tombstone and a
ledger count for every listed line.  A job whose manifest sets ``tabula_rasa``
replaces each source's state by its files and publishes all of it instead.

Jobs apply in order of their manifest name after its first ``-``; within a job,
imports come first in manifest order, then delete lists.  Each job becomes a
list of :class:`~snapdiff.plans.replay.Step` objects, and a sequence of jobs is
evaluated as one set-based computation by :class:`~snapdiff.plans.replay.Replayer`.
Resolving manifests is control data (one small row per job and file), so the
job list is read onto the driver; all record work stays distributed.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from snapdiff.plans.replay import IMPORT, KILL, RELOAD, Step
from snapdiff.sources import manifests as M


@dataclass(frozen=True)
class ImportBatch:
    source: str
    files: tuple[str, ...]


@dataclass(frozen=True)
class JobSpec:
    manifest: str
    job_id: str
    rank: int
    supplier: str
    tabula_rasa: bool
    imports: tuple[ImportBatch, ...]
    deletes: tuple[tuple[str, str], ...]  # (source, delete file), in manifest order
    arrived_at: _dt.datetime | None = None

    def files(self) -> set[str]:
        """Every dump and delete list that the job names."""
        return {f for b in self.imports for f in b.files} | {f for _, f in self.deletes}


def job_specs(manifests: DataFrame) -> list[JobSpec]:
    """Jobs in application order (control data: one small row per manifest path)."""
    inputs = M.read_job_inputs(manifests)
    order = M.job_order(manifests)
    info = M.parse_manifests(manifests).select(
        "manifest", "job_id", "supplier", "tabula_rasa", "arrived_at"
    )
    rows = (
        order.join(info, "manifest", "left")
        .join(inputs.drop("job_id", "tabula_rasa"), "manifest", "left")
        .orderBy("rank", "kind", "type_pos", "position")
        .collect()
    )
    specs: dict[str, dict] = {}
    for r in rows:
        s = specs.setdefault(
            r["manifest"],
            dict(manifest=r["manifest"], job_id=r["job_id"] or r["manifest"], rank=r["rank"],
                 supplier=r["supplier"], tabula_rasa=bool(r["tabula_rasa"]),
                 arrived_at=r["arrived_at"], imports={}, deletes=[]),
        )
        if r["kind"] == "import":
            s["imports"].setdefault(r["source"], []).append(r["file"])
        elif r["kind"] == "delete":
            s["deletes"].append((r["source"], r["file"]))
    out = []
    for s in specs.values():
        imports = tuple(ImportBatch(src, tuple(sorted(fs))) for src, fs in s["imports"].items())
        out.append(JobSpec(s["manifest"], s["job_id"], s["rank"], s["supplier"],
                           s["tabula_rasa"], imports, tuple(s["deletes"]), s["arrived_at"]))
    return sorted(out, key=lambda j: j.rank)


def job_steps(specs: list[JobSpec], start: int = 1) -> list[Step]:
    """Number the steps of ``specs``: per job, its imports, then its delete lists.

    A job's batch time (the load time of what it changes) is its arrival time.
    """
    steps = []
    g = start
    for j in specs:
        for b in j.imports:
            kind = RELOAD if j.tabula_rasa else IMPORT
            steps.append(Step(g, j.rank, j.job_id, j.manifest, b.source, kind, b.files, j.arrived_at))
            g += 1
        for src, f in j.deletes:
            steps.append(Step(g, j.rank, j.job_id, j.manifest, src, KILL, (f,), j.arrived_at))
            g += 1
    return steps


