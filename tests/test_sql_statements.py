"""Reports checked against their plain-SQL statements, run by DuckDB.

Each report is computed by Spark and, independently, by DuckDB from the SQL
stated next to it, over the smallest tables and over a copy with nulls,
repeated rows and repeated keys.  The two results must hold the same rows.
"""

import datetime as dt
import os

import duckdb
import pytest

from snapdiff.reports import batches, enrichment, inputs
from tests.conftest import data_dir

TABLES = (
    "source_settings", "job_manifests", "record_lines", "taxon_lines", "delete_lines",
    "current_records", "deletion_ledger",
)

CASES = {
    "job_order": (inputs.job_order, inputs.JOB_ORDER_SQL),
    "parse_manifests": (inputs.parse_manifests, inputs.PARSE_MANIFESTS_SQL),
    "read_job_inputs": (inputs.read_job_inputs, inputs.READ_JOB_INPUTS_SQL),
    "duplicate_manifests": (inputs.duplicate_manifests, inputs.DUPLICATE_MANIFESTS_SQL),
    "late_jobs": (inputs.late_jobs, inputs.LATE_JOBS_SQL),
    "orphan_files": (inputs.orphan_files, inputs.ORPHAN_FILES_SQL),
    "read_delete_ids": (inputs.read_delete_ids, inputs.READ_DELETE_IDS_SQL),
    "tombstones": (inputs.tombstones, inputs.TOMBSTONES_SQL),
    "deletion_ledger": (inputs.deletion_ledger, inputs.DELETION_LEDGER_SQL),
    "validate_lines": (inputs.validate_lines, inputs.VALIDATE_LINES_SQL),
    "with_key": (inputs.with_key, inputs.WITH_KEY_SQL),
    "shared_keys_across_sources": (
        inputs.shared_keys_across_sources, inputs.SHARED_KEYS_ACROSS_SOURCES_SQL,
    ),
    "records_without_identifications": (
        inputs.records_without_identifications, inputs.RECORDS_WITHOUT_IDENTIFICATIONS_SQL,
    ),
    "duplicate_keys": (batches.duplicate_keys, batches.DUPLICATE_KEYS_SQL),
    "dedupe_keep_last": (batches.dedupe_keep_last, batches.DEDUPE_KEEP_LAST_SQL),
    "lookup_records": (inputs.lookup_records, inputs.LOOKUP_RECORDS_SQL),
    "read_records": (inputs.read_records, inputs.READ_RECORDS_SQL),
    "group_reference_counts": (enrichment.group_reference_counts, enrichment.GROUP_REFERENCE_COUNTS_SQL),
    "lookup_taxa": (enrichment.lookup_taxa, enrichment.LOOKUP_TAXA_SQL),
    "identification_matches": (enrichment.identification_matches, enrichment.IDENTIFICATION_MATCHES_SQL),
    "unmatched_name_groups": (enrichment.unmatched_name_groups, enrichment.UNMATCHED_NAME_GROUPS_SQL),
}


def _value(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    return v


def _rows(rows):
    out = [tuple(_value(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_its_sql(spark, name, tables):
    folder = os.path.join(data_dir(), tables)
    report, sql = CASES[name]
    got = report(spark, folder)
    res = duck(folder).sql(sql)
    assert got.columns == list(res.columns)
    assert _rows(got.collect()) == _rows(res.fetchall())
