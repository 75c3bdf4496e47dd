"""Reports on states and ledgers work out no published documents."""

import os
import shutil

import pytest

from snapdiff.plans import storage
from snapdiff.reports import enrichment, history
from snapdiff.reports.common import work_folder


@pytest.mark.parametrize("report, replay", [
    (enrichment.changed_name_groups, "taxon-states"),
    (enrichment.impacted_records, "taxon-states-col-taxa"),
    (history.ledger_status_summary, "states"),
    (history.unchanged_resends, "states"),
])
def test_nothing_is_published(spark, small, scratch, report, replay):
    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    for name in os.listdir(small):
        shutil.copyfile(os.path.join(small, name), os.path.join(feed, name))
    assert report(spark, feed).count() > 0
    assert storage.exists(spark, work_folder(spark, feed, f"{replay}/events"))
    assert not storage.exists(spark, work_folder(spark, feed, f"{replay}/changes"))
    assert not storage.exists(spark, work_folder(spark, feed, "replay-complete"))


def test_unchanged_records_keep_no_second_copy(spark, small):
    events = history.full_replay(spark, small).events()
    assert events.where("action = 'unchanged'").count() > 0
    assert events.where("action = 'unchanged' and prior_rec is not null").count() == 0
    assert events.where("action = 'update' and prior_rec is null").count() == 0


def test_a_document_sent_again_counts_once(spark, small):
    replay = history.full_replay(spark, small)
    documents, versions = replay.documents(), replay.versions()
    resent = replay.events().where("action = 'unchanged'").count()
    assert resent > 0 and documents.count() == versions.count() - resent
    # Every version lies within the one document that it holds.
    inside = "d.from_g <= v.from_g and (d.to_g is null or v.to_g <= d.to_g) and d.rec = v.rec"
    joined = versions.alias("v").join(documents.alias("d"), ["source", "key"]).where(inside)
    assert joined.count() == versions.count()


def test_taxa_sent_again_start_no_new_lookup(spark, small):
    replay = history.full_replay(spark, small)
    events = replay.events().where("source like '%-taxa'")
    changed = events.where("action in ('new', 'update', 'removed')").select("g")
    changed = {r["g"] for r in changed.union(events.where("delete_at is not null").select("delete_at")).distinct().collect()}
    groups = replay.lookup_versions()
    assert {r["from_g"] for r in groups.select("from_g").distinct().collect()} <= changed | {0}
    assert groups.where("from_g > 0").count() < groups.where("from_g = 0").count()
