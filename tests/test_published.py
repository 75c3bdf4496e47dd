"""Net changes between two moments, and drift of published enrichments, against the model."""

import json

import pytest

from snapdiff.operators.enrich import lookup_order
from snapdiff.reports import history
from snapdiff.reports.common import full_replay
from tests.model import canon


def exports(model):
    """Every live record as it would be exported now; the taxa of a group are looked up once."""
    taxa, found = model.taxa, {}
    model.taxa = lambda lookup, group: found.setdefault((lookup, group), taxa(lookup, group))
    out = {(s, k): canon(model.enrich(s, doc)) for s, held in model.state.items() for k, (doc, _) in held.items()}
    model.taxa = taxa
    return out


def enriched(monkeypatch, module):
    """The records that a report's module has enriched, as they are handed over."""
    found, enrich_at = [], module.E.enrich_at
    monkeypatch.setattr(module.E, "enrich_at", lambda records, *rest: found.append(records) or enrich_at(records, *rest))
    return found


def test_index_exports_only_records_without_a_delta(spark, small, monkeypatch):
    replay = full_replay(spark, small)
    found = enriched(monkeypatch, history)
    history.materialize_index_from_deltas(spark, small)
    assert found[0].count() > 0
    assert found[0].join(replay.changes(), ["source", "key"], "left_semi").count() == 0
