"""Reports checked against brute-force Python over the same tables.

Each expectation is computed one line or record at a time with the plain
model helpers (no Spark), on the smallest tables and on the copy with nulls,
repeated rows and repeated keys.
"""

import json
import os
from collections import defaultdict

import pytest

from snapdiff.reports import batches, enrichment, history, inputs
from tests.conftest import data_dir
from tests.model import SYNONYM, VERNACULAR, Model, canon, parse_line, payload, rows, summary

FOLDERS = ["sf0.001", "odd"]


def folder_of(name):
    return os.path.join(data_dir(), name)


def first_batch(model: Model, source: str) -> dict:
    """Last valid line per key of ``source``'s first batch: key -> doc."""
    job = next(j for j in model.jobs() if any(s == source for s, _ in j["imports"]))
    files = next(f for s, f in job["imports"] if s == source)
    out = {}
    for f in sorted(files):
        for ln in sorted(model.lines.get(f, {})):
            problem, key, doc = parse_line(model.lines[f][ln])
            if problem is None:
                out[key] = doc
    return out


def expected_diff(model: Model, source: str, snapshot: bool) -> set:
    batch = first_batch(model, source)
    state = {k: d for k, (d, _) in model.state[source].items()}
    out = set()
    for k, d in batch.items():
        if k not in state:
            out.add((k, "new"))
        elif canon(state[k]) != canon(d):
            out.add((k, "update"))
    if snapshot:
        out |= {(k, "delete") for k in state if k not in batch}
    return out


@pytest.mark.parametrize("which", FOLDERS)
def test_diff_snapshot(spark, which):
    folder = folder_of(which)
    got = {tuple(r) for r in batches.diff_snapshot(spark, folder).collect()}
    assert got == expected_diff(Model(folder), "hrb-specimen", snapshot=True)


@pytest.mark.parametrize("which", FOLDERS)
def test_diff_incremental(spark, which):
    folder = folder_of(which)
    got = {tuple(r) for r in batches.diff_incremental(spark, folder).collect()}
    assert got == expected_diff(Model(folder), "ent-specimen", snapshot=False)


@pytest.mark.parametrize("which", FOLDERS)
def test_incoming_and_current_only(spark, which):
    folder = folder_of(which)
    model = Model(folder)
    batch = first_batch(model, "hrb-specimen")
    state = {k: d for k, (d, _) in model.state["hrb-specimen"].items()}
    stored = {canon(d) for d in state.values()}
    sent = {canon(d) for d in batch.values()}
    incoming = {k for k, d in batch.items() if canon(d) not in stored}
    current = {(k, k in batch) for k, d in state.items() if canon(d) not in sent}
    assert {r["key"] for r in batches.incoming_only(spark, folder).collect()} == incoming
    assert {tuple(r) for r in batches.current_only(spark, folder).collect()} == current


@pytest.mark.parametrize("which", FOLDERS)
def test_content_hash_identifies_json_values(spark, which):
    """Lines and stored rows with equal JSON values share a hash; others do not."""
    folder = folder_of(which)
    canon_of = {}
    for r in rows(folder, "record_lines"):
        problem, _, doc = parse_line(r["line"])
        if problem is None:
            canon_of[(r["file_name"], r["line_no"])] = canon(doc)
    hashes = {(r["file_name"], r["line_no"]): r["hash"] for r in inputs.with_content_hash(spark, folder).collect()}
    assert hashes.keys() == canon_of.keys()
    stored = {(r["source"], r["key"]): canon(json.loads(r["rec"])) for r in rows(folder, "current_records")}
    rehashed = {(r["source"], r["key"]): r["new_hash"] for r in inputs.rehash_state(spark, folder).collect()}
    assert rehashed.keys() == stored.keys()
    pairs = {(canon_of[k], hashes[k]) for k in hashes} | {(stored[k], rehashed[k]) for k in rehashed}
    by_value = defaultdict(set)
    by_hash = defaultdict(set)
    for value, h in pairs:
        by_value[value].add(h)
        by_hash[h].add(value)
    assert all(len(v) == 1 for v in by_value.values())
    assert all(len(v) == 1 for v in by_hash.values())


@pytest.mark.parametrize("which", FOLDERS)
@pytest.mark.parametrize("report,field,fields", [
    (enrichment.vernacular_summaries, "vernacularNames", VERNACULAR),
    (enrichment.synonym_summaries, "synonyms", SYNONYM),
])
def test_summaries(spark, which, report, field, fields):
    folder = folder_of(which)
    last = {}
    for r in sorted(rows(folder, "taxon_lines"), key=lambda r: (r["file_name"], r["line_no"])):
        problem, key, doc = parse_line(r["line"])
        if problem is None:
            last[(r["file_name"], key)] = doc
    want = set()
    for (f, key), doc in last.items():
        for pos, e in enumerate(doc.get(field) or []):
            want.add((f, key, pos, canon(summary(e, fields))))
    got = {
        (r["file_name"], r["taxon_id"], r["pos"], canon(json.loads(r["summary"])))
        for r in report(spark, folder).collect()
    }
    assert got == want


def test_replay_summaries(spark):
    """Ledger summary and live-record counts after all jobs, from the model."""
    folder = folder_of("sf0.001")
    model = Model(folder).run()
    per = defaultdict(list)
    for status, count in model.ledger.values():
        per[status].append(count)
    want = {
        (s, len(c), sum(c), max(c), sum(1 for x in c if x > 1)) for s, c in per.items()
    }
    assert {tuple(r) for r in history.ledger_status_summary(spark, folder).collect()} == want
    live = {r["source"]: r["n_records"] for r in history.source_freshness(spark, folder).collect()}
    assert live == {s: len(recs) for s, recs in model.state.items()}
    final = {(r["source"], r["key"]) for r in history.replay_jobs(spark, folder).collect()}
    assert final == {(s, k) for s, recs in model.state.items() for k in recs}


def _record_sources(model: Model) -> list:
    lookups = {lk for st in model.settings.values() for lk in st["enrich_from"]}
    return [s for s, st in model.settings.items() if s not in lookups and st["record_type"] != "taxa"]


@pytest.mark.parametrize("which", FOLDERS)
def test_enrich_and_export_records(spark, which):
    folder = folder_of(which)
    model = Model(folder)
    want = {
        (s, k): canon(model.enrich(s, d))
        for s in _record_sources(model) for k, (d, _) in model.state[s].items()
    }
    got = {(r["source"], r["key"]): canon(json.loads(r["enriched"]))
           for r in enrichment.enrich_records(spark, folder).collect()}
    assert got == want
    exported = {r["key"]: canon(json.loads(r["enriched"]))
                for r in enrichment.export_records(spark, folder).collect()}
    assert exported == {k: v for (s, k), v in want.items() if s == "hrb-specimen"}


@pytest.mark.parametrize("which", FOLDERS)
def test_enrichment_payloads(spark, which):
    folder = folder_of(which)
    model = Model(folder)
    lookups = {lk for st in model.settings.values() for lk in st["enrich_from"]}
    lookups |= {s for s, st in model.settings.items() if st["record_type"] == "taxa"}
    want = {
        (s, k, canon(payload(d))) for s in lookups for k, (d, _) in model.state[s].items()
    }
    got = {(r["source"], r["taxon_id"], canon(json.loads(r["payload"])))
           for r in enrichment.enrichment_payloads(spark, folder).collect()}
    assert got == want


def _valid_later_batch(model: Model, source: str):
    """A job after the first whose batch of ``source`` has only valid lines."""
    for job in model.jobs()[1:]:
        for s, files in job["imports"]:
            if s == source and not job["reload"] and all(
                parse_line(model.lines[f][ln])[0] is None
                for f in files for ln in model.lines.get(f, {})
            ):
                return job, files
    raise AssertionError(f"no valid later batch of {source}")


def test_index_from_deltas_equals_final_export(spark):
    """Initial export plus every delta equals an export of the final state."""
    folder = folder_of("sf0.001")
    model = Model(folder).run()
    reloaded = {s for j in model.jobs() if j["reload"] for s, _ in j["imports"]}
    sources = [s for s in _record_sources(model) if s not in reloaded]
    want = {(s, k): canon(model.enrich(s, d)) for s in sources for k, (d, _) in model.state[s].items()}
    got = {
        (r["source"], r["key"]): canon(json.loads(r["doc"]))
        for r in history.materialize_index_from_deltas(spark, folder).collect()
        if r["source"] in sources
    }
    assert got == want


@pytest.fixture(scope="module")
def replayed():
    return Model(folder_of("sf0.001")).run()


def test_record_change_history_and_audit_log(spark, replayed):
    folder = folder_of("sf0.001")
    last_per_source, last_per_id = {}, {}
    for rank, job_id, source, action, key, _ in replayed.changes:
        last_per_source[(source, key, job_id)] = (rank, action)
        last_per_id[(job_id, key)] = action
    want = {(s, k, j, rank, a) for (s, k, j), (rank, a) in last_per_source.items()}
    got = {tuple(r) for r in history.record_change_history(spark, folder).collect()}
    assert got == want
    audit = {(r["job_id"], r["recid"], r["state"]) for r in history.audit_log(spark, folder).collect()}
    assert audit == {(j, k, a) for (j, k), a in last_per_id.items()}


def test_record_change_history_reads_no_documents(spark):
    changes = history.record_change_history(spark, folder_of("sf0.001"))
    # The table has a column for them; nothing else may name it.
    assert changes._jdf.queryExecution().optimizedPlan().toString().count("doc#") == 1


def test_reinserted_deleted_ids(spark, replayed):
    folder = folder_of("sf0.001")
    want = {
        (k, s, replayed.ledger[k][0], replayed.ledger[k][1])
        for s, recs in replayed.state.items() for k in recs if k in replayed.ledger
    }
    got = {tuple(r) for r in history.reinserted_deleted_ids(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", FOLDERS)
def test_taxon_group_moves_and_touched_groups(spark, which):
    """Taxonomy batches applied in job order; groups compared before and after each."""
    from tests.model import group_of_taxon

    folder = folder_of(which)
    model = Model(folder)
    moves, touched = set(), set()
    for job in model.jobs():
        for source, files in job["imports"]:
            if model.settings[source]["record_type"] != "taxa":
                continue
            before = {k: d for k, (d, _) in model.state[source].items()}
            n_failed = len(model.failed)
            model.import_batch(job, source, files)
            if len(model.failed) > n_failed:
                continue
            after = {k: d for k, (d, _) in model.state[source].items()}
            first = files[0]
            for k in before.keys() & after.keys():
                old, new = group_of_taxon(before[k]), group_of_taxon(after[k])
                if old != new:
                    moves.add((first, k, old, new))
                if canon(before[k]) != canon(after[k]):
                    touched |= {(first, "complete", old), (first, "complete", new), (first, "narrow", new)}
            for k in after.keys() - before.keys():
                touched.add((first, "complete", group_of_taxon(after[k])))
            if not job["reload"]:
                for k in before.keys() - after.keys():
                    touched.add((first, "complete", group_of_taxon(before[k])))
    touched = {t for t in touched if isinstance(t[2], str) and t[2]}
    got_moves = {tuple(r) for r in enrichment.taxon_group_moves(spark, folder).collect()}
    assert got_moves == moves
    got_touched = {tuple(r) for r in enrichment.changed_name_groups(spark, folder).collect()}
    assert got_touched == touched


class CountingModel(Model):
    """The model, also counting keys re-sent unchanged in every applied batch."""

    def import_batch(self, job, source, files):
        if not hasattr(self, "resends"):
            self.resends = {}
        batch = {}
        for f in files:
            for ln in self.line_numbers(f):
                problem, key, doc = parse_line(self.lines[f][ln], self.settings[source]["id_field"])
                if problem:
                    return super().import_batch(job, source, files)
                batch[key] = doc
        old = self.state[source]
        same = sum(1 for k, d in batch.items() if k in old and canon(old[k][0]) == canon(d))
        if batch:
            self.resends[(source, job["job_id"])] = (same, len(batch))
        return super().import_batch(job, source, files)


def test_unchanged_resends_and_source_freshness(spark):
    folder = folder_of("sf0.001")
    model = CountingModel(folder)
    changed = defaultdict(list)
    for job in model.jobs():
        before = {s: dict(recs) for s, recs in model.state.items()}
        model.run_job(job)
        for s, recs in model.state.items():
            if recs != before[s]:
                changed[s].append(job["job_id"])
    got = {(r["source"], r["job_id"]): (r["n_unchanged"], r["n_sent"])
           for r in history.unchanged_resends(spark, folder).collect()}
    assert got == model.resends
    fresh = {r["source"]: (r["n_records"], r["last_job"], r["n_jobs_changed"])
             for r in history.source_freshness(spark, folder).collect()}
    assert fresh == {
        s: (len(recs), changed[s][-1] if changed[s] else None, len(changed[s]))
        for s, recs in model.state.items()
    }


def _taxonomy_batches(model: Model):
    for job in model.jobs():
        for source, files in job["imports"]:
            if model.settings[source]["record_type"] == "taxa":
                yield job, source, files


@pytest.mark.parametrize("which", FOLDERS)
def test_cascades(spark, which):
    """Taxonomy batches alone, in job order: the records each one re-emits."""
    folder = folder_of(which)
    model = Model(folder)
    index = {s: st["target_index"] or "noindex" for s, st in model.settings.items()}
    want = set()
    for job, source, files in _taxonomy_batches(model):
        start = len(model.changes)
        model.import_batch(job, source, files)
        emitted = [c for c in model.changes[start:] if c[3] == "enrich"]
        want |= {(files[0], s, k, index[s], "enrich", canon(d)) for _, _, s, _, k, d in emitted}
    got = {
        (r["file_name"], r["source"], r["key"], r["index"], r["action"], canon(json.loads(r["enriched"])))
        for r in enrichment.cascade_enrichment(spark, folder).collect()
    }
    assert got == want
    # The first col-taxa dump imported on its own against the stored state.
    alone = Model(folder)
    job, source, files = next(b for b in _taxonomy_batches(alone) if b[1] == "col-taxa")
    alone.import_batch(job, source, files)
    first_import = {(s, k, canon(d)) for _, _, s, a, k, d in alone.changes if a == "enrich"}
    one = {(r["source"], r["key"], canon(json.loads(r["enriched"])))
           for r in enrichment.taxon_import_cascade(spark, folder).collect()}
    assert one == first_import


@pytest.mark.parametrize("which", FOLDERS)
def test_refresh_lookup_equals_rebuild(spark, which):
    from tests.model import group_of_taxon

    folder = folder_of(which)
    model = Model(folder)
    for job, source, files in _taxonomy_batches(model):
        model.import_batch(job, source, files)
    groups = defaultdict(list)
    for s, st in model.settings.items():
        if st["record_type"] != "taxa":
            continue
        for k, (d, _) in model.state[s].items():
            g = group_of_taxon(d)
            if isinstance(g, str) and g:
                groups[(s, g)].append((k, canon(payload(d))))
    want = {sg: tuple(sorted(v)) for sg, v in groups.items()}
    got = {
        (r["source"], r["name_group"]): tuple(zip(r["taxon_ids"], [canon(json.loads(p)) for p in r["payloads"]]))
        for r in enrichment.refresh_lookup(spark, folder).collect()
    }
    assert got == want


@pytest.mark.parametrize("which", FOLDERS)
def test_stale_enrichments(spark, which):
    folder = folder_of(which)
    model = Model(folder)
    want = set()
    for s in _record_sources(model):
        for k, (doc, _) in model.state[s].items():
            for pos, e in enumerate(doc.get("identifications") or []):
                if not (isinstance(e, dict) and "taxonomicEnrichments" in e):
                    continue
                g = (e.get("scientificName") or {}).get("scientificNameGroup") \
                    if isinstance(e.get("scientificName"), dict) else None
                enr = []
                if isinstance(g, str) and g:
                    for lk in model.settings[s]["enrich_from"]:
                        enr += model.taxa(lk, g)
                if not enr or canon(enr) != canon(e["taxonomicEnrichments"]):
                    want.add((s, k, pos, bool(enr)))
    got = {tuple(r) for r in enrichment.stale_enrichments(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", FOLDERS)
def test_impacted_records(spark, which):
    from tests.model import group_of_taxon, ident_groups

    folder = folder_of(which)
    model = Model(folder)
    job, source, files = next(b for b in _taxonomy_batches(model) if b[1] == "col-taxa")
    before = {k: d for k, (d, _) in model.state[source].items()}
    model.import_batch(job, source, files)
    after = {k: d for k, (d, _) in model.state[source].items()}
    groups = set()
    for k in before.keys() | after.keys():
        if k not in after:
            groups.add(group_of_taxon(before[k]))
        elif k not in before:
            groups.add(group_of_taxon(after[k]))
        elif canon(before[k]) != canon(after[k]):
            groups |= {group_of_taxon(before[k]), group_of_taxon(after[k])}
    groups = {g for g in groups if isinstance(g, str) and g}
    stored = Model(folder)
    want = set()
    for s in stored.dependents(source):
        for k, (doc, _) in stored.state[s].items():
            n = sum(
                1 for e in doc.get("identifications") or []
                if isinstance(e, dict) and isinstance(e.get("scientificName"), dict)
                and e["scientificName"].get("scientificNameGroup") in groups
            )
            if n:
                assert ident_groups(doc) & groups
                want.add((s, k, n))
    assert {tuple(r) for r in enrichment.impacted_records(spark, folder).collect()} == want
    named = enrichment.impacted_records(spark, folder, groups=[*groups, "no such group"]).collect()
    assert {tuple(r) for r in named} == want


class MetricsModel(Model):
    """The model, also counting each step's entries against the file that caused them."""

    def _count(self, job, origin, start, file_of):
        if not hasattr(self, "metrics"):
            self.metrics = defaultdict(int)
        index = {s: st["target_index"] or "noindex" for s, st in self.settings.items()}
        for _, job_id, source, action, key, _ in self.changes[start:]:
            metric = f"enrich:{index[source]}" if action == "enrich" else action
            self.metrics[(job_id, origin, file_of(action, key), metric)] += 1

    def import_batch(self, job, source, files):
        last_file, seen = {}, defaultdict(int)
        for f in files:
            for ln in self.line_numbers(f):
                problem, key, _ = parse_line(self.lines[f][ln], self.settings[source]["id_field"])
                if problem:
                    return super().import_batch(job, source, files)
                last_file[key] = f
                seen[key] += 1
        start = len(self.changes)
        super().import_batch(job, source, files)
        self._count(job, source, start, lambda action, key: (
            files[0] if action == "enrich" else None if action == "delete" else last_file[key]))
        if not hasattr(self, "metrics"):
            self.metrics = defaultdict(int)
        for key, n in seen.items():
            if n > 1:
                self.metrics[(job["job_id"], source, last_file[key], "duplicates")] += 1

    def kill(self, job, source, f):
        start = len(self.changes)
        super().kill(job, source, f)
        self._count(job, source, start, lambda action, key: f)


def test_run_metrics(spark):
    folder = folder_of("sf0.001")
    model = MetricsModel(folder).run()
    want = {k + (n,) for k, n in model.metrics.items() if n}
    assert {m for *_, m, _ in want} >= {"new", "update", "delete", "kill", "duplicates"}
    got = {tuple(r) for r in history.run_metrics(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("which", FOLDERS)
def test_invalid_lines_are_quarantined_with_their_text(spark, which):
    from snapdiff.reports.common import work_folder

    folder = folder_of(which)
    want = {}
    for t in ("record_lines", "taxon_lines"):
        for r in rows(folder, t):
            problem = parse_line(r["line"])[0]
            if problem:
                want[(r["file_name"], r["line_no"])] = (problem, r["line"])
    got = {(r["file_name"], r["line_no"]): r["reason"] for r in inputs.validate_lines(spark, folder).collect()}
    assert got == {k: v[0] for k, v in want.items()}
    kept = spark.read.parquet(work_folder(spark, folder, "quarantine")).collect()
    assert {(r["file_name"], r["line_no"]): (r["reason"], r["line"]) for r in kept} == want


def test_export_is_written_as_json_lines(spark):
    from collections import Counter

    from snapdiff.reports.common import work_folder

    folder = folder_of("sf0.001")
    returned = Counter(canon(json.loads(r["enriched"])) for r in enrichment.export_records(spark, folder).collect())
    path = work_folder(spark, folder, "export/hrb-specimen")
    written = Counter(canon(json.loads(r["value"])) for r in spark.read.text(path).collect())
    assert written == returned and sum(written.values()) > 0
