"""Manifest parsing and job order, on manifests made up for the tests."""

import datetime as dt
import json

from snapdiff.sources import manifests as M


def manifests(spark, bodies):
    rows = [(name, json.dumps(b, indent=1 if i % 2 else None), dt.datetime(2024, 3, 1 + i))
            for i, (name, b) in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_name string, body string, arrived_at timestamp")


BODIES = [
    ("xc-20240302000000-002.json", {"id": "j2", "data_supplier": "XC", "date": "02-03-2024 10:30",
                                     "validator": {"specimen": {"results": {"outfiles": {"valid": ["/a/b/xc-specimen-2.jsonl"]}}}},
                                     "delete": {"specimen": ["/d/xc-specimen-20240302000000-delete.txt"]}}),
    ("ab-20240301000000-001.json", {"id": "j1", "data_supplier": "ab", "date": "2024-03-01T00:00:00Z",
                                     "tabula_rasa": True,
                                     "validator": {"taxa": {"results": {"outfiles": {"valid": ["/x/t1.jsonl", "/x/t0.jsonl"]}}}}}),
    ("xc-20240303000000-003.json", {"id": "j3", "data_supplier": "xc", "date": "2024-03-01 09:00:00",
                                     "validator": {}}),
]


def test_job_order_by_name_after_first_dash(spark):
    got = {r["manifest"]: r["rank"] for r in M.job_order(manifests(spark, BODIES)).collect()}
    assert got == {"ab-20240301000000-001.json": 1, "xc-20240302000000-002.json": 2,
                   "xc-20240303000000-003.json": 3}


def test_parse_manifests(spark):
    got = {r["manifest"]: r for r in M.parse_manifests(manifests(spark, BODIES)).collect()}
    a = got["ab-20240301000000-001.json"]
    assert (a["supplier"], a["tabula_rasa"], a["n_import_files"], a["n_delete_files"]) == ("ab", True, 2, 0)
    x = got["xc-20240302000000-002.json"]
    assert x["job_date"] == dt.datetime(2024, 3, 2, 10, 30)
    assert (x["supplier"], x["tabula_rasa"], x["n_delete_files"]) == ("xc", False, 1)


def test_read_job_inputs(spark):
    got = sorted(
        (r["manifest"][:2], r["source"], r["kind"], r["position"], r["file"])
        for r in M.read_job_inputs(manifests(spark, BODIES)).collect()
    )
    assert got == [
        ("ab", "ab-taxa", "import", 0, "t1.jsonl"),
        ("ab", "ab-taxa", "import", 1, "t0.jsonl"),
        ("xc", "xc-specimen", "delete", 0, "xc-specimen-20240302000000-delete.txt"),
        ("xc", "xc-specimen", "import", 0, "xc-specimen-2.jsonl"),
    ]


def test_late_jobs(spark):
    got = [r["manifest"] for r in M.late_jobs(manifests(spark, BODIES)).collect()]
    assert got == ["xc-20240303000000-003.json"]


def test_duplicate_manifests(spark):
    df = manifests(spark, BODIES + BODIES[:1])
    got = [(r["manifest"], r["n"], r["same_body"]) for r in M.duplicate_manifests(df).collect()]
    assert got == [("xc-20240302000000-002.json", 2, True)]
