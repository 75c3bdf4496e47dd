"""Reports on states and changes over time, against the one-record-at-a-time model."""

import json
import os

import pytest

from snapdiff.reports import history
from tests.conftest import data_dir
from tests.model import Model, canon

FOLDERS = ["sf0.001", "odd"]


class Watched(Model):
    """A model that notes what each import changes."""

    def import_batch(self, job, source, files):
        before = dict(self.state[source])
        super().import_batch(job, source, files)
        after = self.state[source]
        if job["reload"]:
            for key in before.keys() - after.keys():
                self.dropped[source, key] = (job["job_id"], len(self.changes))
            return
        for key in before.keys() & after.keys():
            old, new = before[key][0], after[key][0]
            for field in old.keys() | new.keys():
                texts = [canon(d[field]) if field in d else None for d in (old, new)]
                if texts[0] != texts[1]:
                    kind = "added" if texts[0] is None else "removed" if texts[1] is None else "changed"
                    self.fields.append((job["job_id"], source, key, field, kind, *texts))

    def run(self, until=None):
        self.dropped, self.fields = {}, []
        return super().run(until)


@pytest.fixture(scope="module", params=FOLDERS)
def feed(request):
    folder = os.path.join(data_dir(), request.param)
    return folder, Watched(folder).run()


def test_field_changes(spark, feed):
    folder, model = feed

    def text(value):
        return None if value is None else canon(json.loads(value))

    got = [(*r[:5], text(r[5]), text(r[6])) for r in history.field_changes(spark, folder).collect()]
    assert model.fields
    assert sorted(got, key=repr) == sorted(model.fields, key=repr)


def test_reload_leftovers(spark, feed):
    folder, model = feed
    want = sorted(
        (source, key, job) for (source, key), (job, at) in model.dropped.items()
        if not any((c[2], c[4]) == (source, key) for c in model.changes[at:])
    )
    assert model.dropped
    assert sorted(map(tuple, history.reload_leftovers(spark, folder).collect())) == want


def test_state_after_a_job(spark, feed):
    folder, model = feed
    jobs = model.jobs()
    named = [j for j in jobs if "hrb-specimen" in {s for s, _ in j["imports"] + j["deletes"]}]
    for job, manifest in ((named[1], None), (jobs[0], jobs[0]["manifest"]), (jobs[-1], jobs[-1]["manifest"])):
        state = Model(folder).run(until=job["rank"]).state["hrb-specimen"]
        got = history.replay_as_of(spark, folder, manifest=manifest).collect()
        assert sorted((r["key"], canon(json.loads(r["rec"]))) for r in got) == sorted(
            (k, canon(d)) for k, (d, _) in state.items()
        )
    with pytest.raises(ValueError):
        history.replay_as_of(spark, folder, manifest="nobody-20240301000000-001.json")
