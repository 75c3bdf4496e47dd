"""A plain-Python, one-record-at-a-time model of the job semantics.

It reads the same Parquet tables with pyarrow and applies every job in order,
exactly as the rules are stated (no Spark, no set-based tricks), so the
distributed replay can be checked against it on small inputs.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field

import pyarrow.parquet as pq

VERNACULAR = ("name", "language")
SYNONYM = (
    "fullScientificName", "taxonomicStatus", "genusOrMonomial", "subgenus",
    "specificEpithet", "infraspecificEpithet", "authorshipVerbatim",
)


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def parse_line(line: str, id_field: str = "id"):
    """(problem, key, doc) of a dump line."""
    if line.strip() == "":
        return "blank", None, None
    try:
        doc = json.loads(line)
    except ValueError:
        return "malformed", None, None
    if not isinstance(doc, dict):
        return "not_object", None, None
    v = doc.get(id_field)
    if v is None:
        return "no_key", None, None
    key = v if isinstance(v, str) else json.dumps(v)
    return None, key, doc


def canon(doc) -> str:
    return json.dumps(doc, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def summary(e, fields):
    return {f: e.get(f) for f in fields if isinstance(e, dict) and e.get(f)}


def payload(t: dict) -> dict:
    p = {"taxonId": t.get("id")}
    if t.get("vernacularNames"):
        p["vernacularNames"] = [summary(e, VERNACULAR) for e in t["vernacularNames"]]
    if t.get("synonyms"):
        p["synonyms"] = [summary(e, SYNONYM) for e in t["synonyms"]]
    ss = t.get("sourceSystem")
    if isinstance(ss, dict) and ss.get("code"):
        p["sourceSystem"] = {"code": ss["code"]}
        if ss["code"] == "COL" and t.get("defaultClassification"):
            p["defaultClassification"] = t["defaultClassification"]
    return p


def group_of_taxon(t):
    a = t.get("acceptedName") if isinstance(t, dict) else None
    return a.get("scientificNameGroup") if isinstance(a, dict) else None


def ident_groups(doc) -> set:
    out = set()
    for e in doc.get("identifications") or []:
        if isinstance(e, dict) and isinstance(e.get("scientificName"), dict):
            g = e["scientificName"].get("scientificNameGroup")
            if isinstance(g, str) and g:
                out.add(g)
    return out


@dataclass
class Model:
    folder: str
    triggers: str = "complete"
    threshold: int = 1  # deletions of an id until a record that a snapshot lacks is removed
    settings: dict = field(default_factory=dict)
    state: dict = field(default_factory=dict)  # source -> key -> (doc, loaded_at)
    ledger: dict = field(default_factory=dict)  # recid -> [status, count]
    changes: list = field(default_factory=list)  # (rank, job_id, source, action, key, doc)
    failed: list = field(default_factory=list)
    missed: list = field(default_factory=list)  # (job_id, source, key, count, removed)

    def __post_init__(self):
        for r in rows(self.folder, "source_settings"):
            self.settings[r["source"]] = r
        for r in rows(self.folder, "current_records"):
            self.state.setdefault(r["source"], {})[r["key"]] = (json.loads(r["rec"]), r["loaded_at"])
        for s in self.settings:
            self.state.setdefault(s, {})
        for r in rows(self.folder, "deletion_ledger"):
            self.ledger[r["recid"]] = [r["status"], r["count"]]
        self.lines = {}
        for t in ("record_lines", "taxon_lines", "delete_lines"):
            for r in rows(self.folder, t):
                self.lines.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]

    # --------------------------------------------------------------- lookups
    def taxa(self, lookup: str, group: str) -> list:
        out = [(k, d) for k, (d, _) in self.state[lookup].items() if group_of_taxon(d) == group]
        return [payload(d) for k, d in sorted(out, key=lambda x: x[0])]

    def enrich(self, source: str, doc: dict) -> dict:
        doc = json.loads(json.dumps(doc))
        for e in doc.get("identifications") or []:
            if not (isinstance(e, dict) and isinstance(e.get("scientificName"), dict)):
                continue
            g = e["scientificName"].get("scientificNameGroup")
            if not (isinstance(g, str) and g):
                continue
            enr = []
            for lk in self.settings[source]["enrich_from"]:
                enr += self.taxa(lk, g)
            if enr:
                e["taxonomicEnrichments"] = enr
        return doc

    def dependents(self, lookup: str) -> list:
        return sorted(s for s, st in self.settings.items() if lookup in (st["enrich_from"] or []))

    def cascade(self, job, lookup, groups):
        for dep in self.dependents(lookup):
            for key, (doc, _) in sorted(self.state[dep].items()):
                if ident_groups(doc) & groups:
                    self.emit(job, dep, "enrich", key, self.enrich(dep, doc))

    def emit(self, job, source, action, key, doc):
        self.changes.append((job["rank"], job["job_id"], source, action, key, doc))

    def tombstone(self, source, key, status):
        return {"unitID": key, "sourceSystemCode": self.settings[source]["system_code"] or "", "status": status}

    def count_deletion(self, recid, status):
        if recid in self.ledger:
            self.ledger[recid][1] += 1
        else:
            self.ledger[recid] = [status, 1]

    # --------------------------------------------------------------- jobs
    def jobs(self) -> list:
        seen = {}
        for r in rows(self.folder, "job_manifests"):
            seen.setdefault(r["file_name"], r)
        names = sorted(seen, key=lambda n: (n[n.index("-") + 1:], n))
        out = []
        for rank, n in enumerate(names, 1):
            b = json.loads(seen[n]["body"])
            sup = b["data_supplier"].lower()
            imports = [
                (f"{sup}-{t.lower()}", sorted(p.split("/")[-1] for p in v["results"]["outfiles"]["valid"]))
                for t, v in (b.get("validator") or {}).items()
            ]
            deletes = [
                (f"{sup}-{t.lower()}", p.split("/")[-1])
                for t, ps in (b.get("delete") or {}).items() for p in ps
            ]
            out.append(dict(rank=rank, manifest=n, job_id=b["id"], reload=b.get("tabula_rasa") is True,
                            imports=imports, deletes=deletes, at=seen[n]["arrived_at"]))
        return out

    def run(self, until: int | None = None):
        for job in self.jobs():
            if until is not None and job["rank"] > until:
                break
            self.run_job(job)
        return self

    def run_job(self, job):
        for source, files in job["imports"]:
            self.import_batch(job, source, files)
        for source, f in job["deletes"]:
            self.kill(job, source, f)

    def line_numbers(self, file) -> list:
        """The numbers of a dump's lines; an empty last line only ends its file."""
        numbers = sorted(self.lines.get(file, {}))
        if numbers and self.lines[file][numbers[-1]] == "":
            numbers.pop()
        return numbers

    def import_batch(self, job, source, files):
        st = self.settings[source]
        batch = {}
        if (job["reload"] or st["mode"] == "snapshot") and not any(f in self.lines for f in files):
            self.failed.append((job["rank"], source))
            return
        for f in files:
            for ln in self.line_numbers(f):
                problem, key, doc = parse_line(self.lines[f][ln], st["id_field"])
                if problem:
                    self.failed.append((job["rank"], source))
                    return
                batch[key] = doc
        old = self.state[source]
        is_lookup = st["record_type"] == "taxa"
        if job["reload"]:
            self.state[source] = {k: (d, job["at"]) for k, d in batch.items()}
            for k, d in batch.items():
                self.emit(job, source, "new", k, self.enrich(source, d) if st["enrich_from"] else d)
            return
        touched = set()
        new_state = dict(old)
        ups = []
        for k, d in batch.items():
            if k not in old:
                ups.append(("new", k, d))
                touched.add(group_of_taxon(d))
            elif canon(old[k][0]) != canon(d):
                ups.append(("update", k, d))
                touched |= {group_of_taxon(d), group_of_taxon(old[k][0])}
            else:
                continue
            new_state[k] = (d, job["at"])
        dels = []
        if st["mode"] == "snapshot":
            for k in old:
                if k not in batch:
                    self.count_deletion(k, "REJECTED")
                    count = self.ledger[k][1]
                    self.missed.append((job["job_id"], source, k, count, count >= self.threshold))
                    if count < self.threshold:
                        continue
                    dels.append(k)
                    touched.add(group_of_taxon(old[k][0]))
                    del new_state[k]
        self.state[source] = new_state
        for action, k, d in ups:
            self.emit(job, source, action, k, self.enrich(source, d))
        for k in dels:
            self.emit(job, source, "delete", k, self.tombstone(source, k, "REJECTED"))
        if is_lookup:
            if self.triggers == "narrow":
                touched = {group_of_taxon(d) for a, k, d in ups if a == "update"}
            self.cascade(job, source, {g for g in touched if isinstance(g, str) and g})

    def kill(self, job, source, f):
        touched = set()
        for ln in sorted(self.lines.get(f, {})):
            key = self.lines[f][ln]
            if key == "":
                continue
            self.emit(job, source, "kill", key, self.tombstone(source, key, "REMOVED"))
            self.count_deletion(key, "REMOVED")
            if key in self.state[source]:
                touched.add(group_of_taxon(self.state[source][key][0]))
                del self.state[source][key]
        if self.settings[source]["record_type"] == "taxa" and self.triggers == "complete":
            self.cascade(job, source, {g for g in touched if isinstance(g, str) and g})


def same_json(a: str | dict, b: str | dict) -> bool:
    a = json.loads(a) if isinstance(a, str) else a
    b = json.loads(b) if isinstance(b, str) else b
    return a == b


KEY_RE = re.compile(r"\s+$")
