"""Enrichment on records and taxa built here (all made up for the tests)."""

import json

from snapdiff.operators import enrich as E
from tests.model import payload

TAXA = [
    ("col", "T2", {"id": "T2", "acceptedName": {"scientificNameGroup": "g1"}, "sourceSystem": {"code": "COL"},
                   "defaultClassification": {"kingdom": "Plantae"},
                   "vernacularNames": [{"name": "", "language": "nl", "preferred": True}, {"name": "Oak"}],
                   "synonyms": []}),
    ("col", "T1", {"id": "T1", "acceptedName": {"scientificNameGroup": "g1"}, "sourceSystem": {"code": "COL"},
                   "defaultClassification": "", "synonyms": [{"fullScientificName": "A b", "subgenus": None,
                                                               "nameType": "x", "taxonomicStatus": 0}]}),
    ("col", "T3", {"id": "T3", "acceptedName": {"scientificNameGroup": "g2"}, "sourceSystem": {"code": ""}}),
    ("col", "T4", {"id": "T4", "acceptedName": {}}),
    ("nsr", "N1", {"id": "N1", "acceptedName": {"scientificNameGroup": "g1"}, "sourceSystem": {"code": "NSR"},
                   "defaultClassification": {"kingdom": "x"}}),
]
ORDER = {"s": ["col", "nsr"], "r": ["nsr", "col"]}
RECS = [
    ("s", "k1", {"id": "k1", "x": None, "identifications": [
        {"scientificName": {"scientificNameGroup": "g1"}, "taxonomicEnrichments": [{"old": 1}]},
        {"scientificName": {"scientificNameGroup": "g9"}, "taxonomicEnrichments": [{"old": 2}]},
        {"scientificName": {}}, {"scientificName": {"scientificNameGroup": ""}},
        {"scientificName": {"scientificNameGroup": "g1"}, "note": "again"},
        {"scientificName": {"scientificNameGroup": "G1"}}, "not an object"]}),
    ("s", "k2", {"id": "k2"}),
    ("s", "k3", {"id": "k3", "identifications": []}),
    ("s", "k4", {"id": "k4", "identifications": None}),
    ("r", "k5", {"id": "k5", "identifications": [{"scientificName": {"scientificNameGroup": "g1"}}]}),
]


def expected(source, doc):
    doc = json.loads(json.dumps(doc))
    for e in doc.get("identifications") or []:
        if isinstance(e, dict) and isinstance(e.get("scientificName"), dict):
            g = e["scientificName"].get("scientificNameGroup")
            if g:
                enr = []
                for lk in ORDER[source]:
                    enr += [payload(d) for s, k, d in sorted(TAXA, key=lambda t: t[1]) if s == lk
                            and (d.get("acceptedName") or {}).get("scientificNameGroup") == g]
                if enr:
                    e["taxonomicEnrichments"] = enr
    return doc


def test_enrich_matches_rules(spark):
    taxa = spark.createDataFrame([(s, k, json.dumps(d)) for s, k, d in TAXA], "source string, key string, rec string")
    recs = spark.createDataFrame([(s, k, json.dumps(d)) for s, k, d in RECS], "source string, key string, rec string")
    lookup = E.build_lookup(E.taxon_payloads(taxa))
    out = E.enrich(recs, lookup, E.lookup_order(spark, ORDER)).collect()
    assert len(out) == len(RECS)
    got = {r["key"]: json.loads(r["enriched"]) for r in out}
    for s, k, d in RECS:
        assert got[k] == expected(s, d), k


def test_payloads(spark):
    taxa = spark.createDataFrame([(s, k, json.dumps(d)) for s, k, d in TAXA], "source string, key string, rec string")
    got = {r["taxon_id"]: json.loads(r["payload"]) for r in E.taxon_payloads(taxa).collect()}
    for s, k, d in TAXA:
        assert got[k] == payload(d), k
    assert got["T2"]["vernacularNames"] == [{"language": "nl"}, {"name": "Oak"}]
    assert "defaultClassification" not in got["N1"]
    assert got["T4"] == {"taxonId": "T4"}


def test_lookup_versions_equal_rebuild(spark):
    tv = spark.createDataFrame(
        [("col", "A", "g", '{"taxonId":"A"}', 0, 3), ("col", "B", "g", '{"taxonId":"B"}', 2, None),
         ("col", "A", "h", '{"taxonId":"A2"}', 3, None)],
        "source string, taxon_id string, name_group string, payload string, from_g int, to_g int",
    )
    got = sorted((r["name_group"], r["from_g"], r["to_g"], tuple(r["taxon_ids"]))
                 for r in E.lookup_versions(tv).collect())
    assert got == [("g", 0, 2, ("A",)), ("g", 2, 3, ("A", "B")), ("g", 3, None, ("B",)), ("h", 3, None, ("A",))]
