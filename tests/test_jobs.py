"""Single jobs and the stream report, against the model and the replay of all jobs."""

import os
import shutil
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from snapdiff.plans.jobs import job_specs, job_steps
from snapdiff.plans.replay import Replayer
from snapdiff.reports import history
from snapdiff.sources.tables import FeedTables
from tests.model import Model


def _jobs_to_try(folder):
    """The first job, the first with a taxonomy and the first with a delete list."""
    jobs = Model(folder).jobs()
    picked = [
        jobs[0],
        next(j for j in jobs if any(s.endswith("-taxa") for s, _ in j["imports"])),
        next(j for j in jobs if j["deletes"]),
    ]
    return {j["manifest"]: j for j in picked}


def test_a_job_reads_and_writes_only_the_sources_it_changes(spark, small, scratch):
    tables = FeedTables(spark, small)
    jobs = job_specs(tables.job_manifests())
    step = next(s for s in job_steps(jobs) if s.source == "hrb-specimen")
    result = Replayer(tables).run([step], f"{scratch}/one")
    assert [r[0] for r in result.events().select("source").distinct().collect()] == ["hrb-specimen"]
    others = "source <> 'hrb-specimen'"
    stored = Counter(map(tuple, tables.current_records().where(others).select("source", "key").collect()))
    assert Counter(map(tuple, result.state_at().where(others).select("source", "key").collect())) == stored


def test_audit_events_carry_source_type_and_time(spark, small):
    model = Model(small).run()
    arrived = {j["job_id"]: j["at"] for j in model.jobs()}
    last = {}
    for rank, job, source, action, key, _ in model.changes:
        last[job, key] = (source, action)
    events = history.audit_log(spark, small).collect()
    assert len(events) == len(last)
    for e in events:
        assert (e["source"], e["state"]) == last[e["job_id"], e["recid"]]
        assert e["type"] == model.settings[e["source"]]["record_type"]
        assert e["ts"].timestamp() == arrived[e["job_id"]].timestamp()
