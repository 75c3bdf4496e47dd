"""The set-based replay against the one-record-at-a-time model, on real tables."""

import json
from collections import Counter

import pytest

from snapdiff.plans.jobs import job_specs, job_steps
from snapdiff.plans.replay import Replayer
from snapdiff.sources.tables import FeedTables
from tests.model import Model


def run_both(spark, folder, scratch, triggers="complete"):
    tables = FeedTables(spark, folder)
    steps = job_steps(job_specs(tables.job_manifests()))
    res = Replayer(tables, triggers=triggers).run(steps, f"{scratch}/replay")
    model = Model(folder, triggers=triggers).run()
    return res, model


@pytest.mark.parametrize("which", ["small", "odd"])
def test_final_state_matches_model(spark, request, scratch, which):
    folder = request.getfixturevalue(which)
    res, model = run_both(spark, folder, scratch)
    got = {(r["source"], r["key"]): json.loads(r["rec"]) for r in res.state_at().collect()}
    want = {(s, k): d for s, recs in model.state.items() for k, (d, _) in recs.items()}
    assert got.keys() == want.keys()
    assert all(got[k] == want[k] for k in want)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_change_feed_matches_model(spark, request, scratch, which):
    folder = request.getfixturevalue(which)
    res, model = run_both(spark, folder, scratch)
    got = Counter(
        (r["rank"], r["source"], r["action"], r["key"], json.dumps(json.loads(r["doc"]), sort_keys=True))
        for r in res.changes().collect()
    )
    want = Counter(
        (rank, src, action, key, json.dumps(doc, sort_keys=True))
        for rank, _, src, action, key, doc in model.changes
    )
    assert got == want


def test_ledger_matches_model(spark, small, scratch):
    res, model = run_both(spark, small, scratch)
    got = {r["recid"]: [r["status"], r["count"]] for r in res.ledger().collect()}
    assert got == model.ledger


def test_failed_batches_match_model(spark, small, scratch):
    res, model = run_both(spark, small, scratch)
    by_g = {s.g: (s.rank, s.source) for s in res.steps}
    assert sorted(by_g[g] for g in res.failed) == sorted(model.failed)


def test_narrow_triggers_match_model(spark, small, scratch):
    res, model = run_both(spark, small, scratch, triggers="narrow")
    got = Counter((r["rank"], r["source"], r["key"]) for r in res.changes().collect() if r["action"] == "enrich")
    want = Counter((rank, src, key) for rank, _, src, a, key, _ in model.changes if a == "enrich")
    assert got == want


def test_replaying_a_job_again_changes_nothing(spark, small, scratch):
    tables = FeedTables(spark, small)
    specs = job_specs(tables.job_manifests())
    first = Replayer(tables).run(job_steps(specs), f"{scratch}/a")
    last = job_steps(specs[-1:], start=1)
    again = Replayer(tables).run(last, f"{scratch}/b", initial_states=first.state_at(),
                                 initial_ledger=first.ledger())
    # A key the job both imports and lists for deletion comes back and goes again.
    ch = again.changes()
    assert ch.where("action in ('update', 'delete', 'enrich')").count() == 0
    readded = {r["key"] for r in ch.where("action = 'new'").collect()}
    killed = {r["key"] for r in ch.where("action = 'kill'").collect()}
    assert readded <= killed
    a = {(r["source"], r["key"], r["hash"]) for r in first.state_at().collect()}
    b = {(r["source"], r["key"], r["hash"]) for r in again.state_at().collect()}
    assert a == b
