"""Reports over the raw inputs: lines, delete lists, manifests and stored state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions import json as J
from snapdiff.operators.ledger import update_ledger
from snapdiff.reports.common import batch_step, feed, work_folder
from snapdiff.sources import lines as L
from snapdiff.sources import manifests as M
from snapdiff.sources.tables import source_of_file, timestamp_of_file


def _id_fields(spark: SparkSession, folder: str) -> dict[str, str]:
    return {n: st.id_field for n, st in feed(spark, folder).catalog.sources.items()}


def parsed_record_lines(
    spark: SparkSession, folder: str, with_taxa: bool = False, exact: bool = True
) -> DataFrame:
    t = feed(spark, folder)
    lines = t.record_lines()
    if with_taxa:
        lines = lines.unionByName(t.taxon_lines())
    lines = lines.withColumn("source", source_of_file(F.col("file_name")))
    return L.parse_source_lines(lines, _id_fields(spark, folder), exact)


def validate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every invalid dump line (record and taxon dumps) with the first reason.

    The invalid lines, with their text, are also written to a quarantine table
    next to the other outputs, apart from anything that is imported.
    """
    bad = parsed_record_lines(spark, folder, with_taxa=True, exact=False).where(F.col("problem").isNotNull())
    path = work_folder(spark, folder, "quarantine")
    bad.select("source", "file_name", "line_no", F.col("problem").alias("reason"), "line").write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.parquet(path).select("file_name", "line_no", "reason")


def with_key(spark: SparkSession, folder: str) -> DataFrame:
    """Business key of every valid record line, as text."""
    return parsed_record_lines(spark, folder).where(F.col("problem").isNull()).select(
        "file_name", "line_no", "key"
    )


def with_content_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Content hash of every valid record line."""
    return parsed_record_lines(spark, folder).where(F.col("problem").isNull()).select(
        "file_name", "line_no", "hash"
    )


def read_records(
    spark: SparkSession, folder: str, source: str = "hrb-specimen", files: list[str] | None = None
) -> DataFrame:
    """Documents of dump files in arrival order, as sent (default: the source's first batch).

    An invalid line fails the load with an error.
    """
    t = feed(spark, folder)
    lines = L.without_file_ends(t.record_lines().unionByName(t.taxon_lines()))
    files = files or list(batch_step(spark, folder, source).files)
    return L.read_records(lines, files, t.catalog[source].id_field).select(
        "file_name", "line_no", "seq", F.col("line").alias("rec")
    )


def read_delete_ids(spark: SparkSession, folder: str) -> DataFrame:
    return L.read_delete_ids(feed(spark, folder).delete_lines())


def read_job_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return M.read_job_inputs(feed(spark, folder).job_manifests()).drop("type_pos")


def parse_manifests(spark: SparkSession, folder: str) -> DataFrame:
    return M.parse_manifests(feed(spark, folder).job_manifests())


def job_order(spark: SparkSession, folder: str) -> DataFrame:
    return M.job_order(feed(spark, folder).job_manifests())


def duplicate_manifests(spark: SparkSession, folder: str) -> DataFrame:
    return M.duplicate_manifests(feed(spark, folder).job_manifests())


def late_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return M.late_jobs(feed(spark, folder).job_manifests())


def orphan_files(spark: SparkSession, folder: str) -> DataFrame:
    t = feed(spark, folder)
    return M.orphan_files(t.job_manifests(), t.record_lines(), t.taxon_lines(), t.delete_lines())


def tombstones(spark: SparkSession, folder: str) -> DataFrame:
    """A ``REMOVED`` tombstone per non-empty delete line, with its source's code."""
    t = feed(spark, folder)
    codes = spark.createDataFrame(
        [(n, st.system_code) for n, st in t.catalog.sources.items()], "source string, code string"
    )
    ids = L.read_delete_ids(t.delete_lines()).withColumn("source", source_of_file(F.col("file_name")))
    return ids.join(codes, "source", "left").select(
        "file_name", "line_no", F.col("id").alias("unitID"),
        F.coalesce("code", F.lit("")).alias("sourceSystemCode"), F.lit("REMOVED").alias("status"),
    )


def lookup_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stored records whose key is exactly one of the ids listed for deletion, as stored."""
    t = feed(spark, folder)
    keys = L.read_delete_ids(t.delete_lines()).select(F.col("id").alias("key")).distinct()
    cur = t.current_records().select("source", "key", "rec")
    return cur.join(keys, "key", "left_semi").dropDuplicates(["source", "key"]).select(
        "source", "key", "rec"
    )


def rehash_state(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows with the hash the jobs use; the rehashed state is written too."""
    t = feed(spark, folder)
    cur = t.current_records()
    out = cur.select(
        "source", "key", J.canonical_text(F.col("rec")).alias("rec"), "loaded_at"
    ).withColumn("hash", J.content_hash(F.col("rec")))
    path = work_folder(spark, folder, "rehashed_state")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("source", "key", F.col("hash").alias("new_hash"))


def shared_keys_across_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Business keys seen in two or more sources (stored state or valid record lines)."""
    t = feed(spark, folder)
    stored = t.current_records().select("key", "source")
    sent = parsed_record_lines(spark, folder).where(F.col("problem").isNull()).select("key", "source")
    both = stored.unionByName(sent).where(F.col("source").isNotNull()).distinct()
    return (
        both.groupBy("key")
        .agg(F.sort_array(F.collect_list("source")).alias("sources"))
        .withColumn("n_sources", F.size("sources").cast("long"))
        .where("n_sources > 1")
    )


def records_without_identifications(spark: SparkSession, folder: str) -> DataFrame:
    """Per record source: records whose identifications are absent, null or empty."""
    t = feed(spark, folder)
    cur = t.current_records().where(F.col("source").isin(t.catalog.record_sources()))
    v = F.try_variant_get(F.try_parse_json("rec"), "$.identifications", "variant")
    case = (
        F.when(v.isNull(), "absent")
        .when(F.is_variant_null(v), "null")
        .when(F.to_json(v) == "[]", "empty")
    )
    return (
        cur.select("source", case.alias("case"))
        .where(F.col("case").isNotNull())
        .groupBy("source", "case")
        .agg(F.count("*").alias("n"))
    )


def deletion_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ledger plus one ``REMOVED`` event per non-empty delete line.

    An event's time is the timestamp in its file name; the new ledger is written.
    """
    t = feed(spark, folder)
    ids = L.read_delete_ids(t.delete_lines())
    events = ids.select(
        F.col("id").alias("recid"), F.lit("REMOVED").alias("status"),
        timestamp_of_file(F.col("file_name")).alias("time"),
        F.lit(0).cast("long").alias("step"), F.col("line_no").cast("long").alias("sub"),
    )
    path = work_folder(spark, folder, "deletion_ledger")
    update_ledger(t.deletion_ledger(), events).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# The same reports stated as plain SQL over the input tables, registered as
# views under their table names.  They are written for DuckDB and serve as an
# independent statement of each report's result in the tests.
# ---------------------------------------------------------------------------

# One body per manifest file name: the last delivered (ties: greatest text).
LATEST_MANIFESTS_CTE = """
latest_manifests AS (
  SELECT file_name AS manifest,
         max(arrived_at) AS arrived_at,
         arg_max(body, struct_pack(t := arrived_at, b := body)) AS body
  FROM job_manifests
  GROUP BY file_name
)"""

# Every path a manifest names: record type, kind, 0-based position, base name.
MANIFEST_FILES_CTE = LATEST_MANIFESTS_CTE + """,
manifest_lists AS (
  SELECT manifest, body, k AS record_type, 'import' AS kind,
         CAST(json_extract(body, '$.validator."' || k || '".results.outfiles.valid') AS VARCHAR[]) AS paths
  FROM latest_manifests, unnest(json_keys(body, '$.validator')) AS t(k)
  UNION ALL
  SELECT manifest, body, k, 'delete',
         CAST(json_extract(body, '$.delete."' || k || '"') AS VARCHAR[])
  FROM latest_manifests, unnest(json_keys(body, '$.delete')) AS t(k)
),
manifest_files AS (
  SELECT json_extract_string(body, '$.id') AS job_id,
         manifest,
         lower(json_extract_string(body, '$.data_supplier')) || '-' || lower(record_type) AS source,
         kind,
         CAST(position AS BIGINT) AS position,
         regexp_extract(path, '[^/]*$') AS file,
         coalesce(CAST(json_extract(body, '$.tabula_rasa') AS VARCHAR) = 'true', false) AS tabula_rasa
  FROM (SELECT *, unnest(paths) AS path, unnest(range(len(paths))) AS position
        FROM manifest_lists WHERE paths IS NOT NULL) AS f
)"""

PARSED_MANIFESTS_CTE = LATEST_MANIFESTS_CTE + """,
parsed_manifests AS (
  SELECT manifest,
         json_extract_string(body, '$.id') AS job_id,
         lower(json_extract_string(body, '$.data_supplier')) AS supplier,
         coalesce(try_strptime(json_extract_string(body, '$.date'), '%Y-%m-%d %H:%M:%S'),
                  try_strptime(json_extract_string(body, '$.date'), '%Y-%m-%dT%H:%M:%SZ'),
                  try_strptime(json_extract_string(body, '$.date'), '%d-%m-%Y %H:%M')) AS job_date,
         coalesce(CAST(json_extract(body, '$.tabula_rasa') AS VARCHAR) = 'true', false) AS tabula_rasa,
         arrived_at,
         CAST(coalesce(list_sum([coalesce(json_array_length(body,
                  '$.validator."' || k || '".results.outfiles.valid'), 0)
                  FOR k IN json_keys(body, '$.validator')]), 0) AS BIGINT) AS n_import_files,
         CAST(coalesce(list_sum([coalesce(json_array_length(body, '$.delete."' || k || '"'), 0)
                  FOR k IN json_keys(body, '$.delete')]), 0) AS BIGINT) AS n_delete_files
  FROM latest_manifests
)"""

JOB_RANKS_CTE = """
job_ranks AS (
  SELECT manifest,
         CAST(row_number() OVER (ORDER BY substr(manifest, instr(manifest, '-') + 1), manifest)
              AS BIGINT) AS rank
  FROM (SELECT DISTINCT file_name AS manifest FROM job_manifests) AS m
)"""

# Record lines with their source, the first problem of each line and its key.
CHECKED_LINES_CTE = """
raw_lines AS (
  SELECT l.file_name, l.line_no, l.line,
         nullif(regexp_extract(l.file_name, '^(.+?)-([0-9]{14})-', 1), '') AS source,
         '$."' || coalesce(s.id_field, 'id') || '"' AS id_path,
         try_cast(l.line AS JSON) AS doc
  FROM {lines} AS l
  LEFT JOIN source_settings AS s
    ON s.source = regexp_extract(l.file_name, '^(.+?)-([0-9]{14})-', 1)
),
checked_lines AS (
  SELECT file_name, line_no, line, source,
         CASE WHEN regexp_matches(line, '^\\s*$') THEN 'blank'
              WHEN doc IS NULL OR NOT json_valid(line) THEN 'malformed'
              WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
              WHEN coalesce(json_type(json_extract(doc, id_path)), 'NULL') = 'NULL' THEN 'no_key'
         END AS reason,
         CASE WHEN json_type(json_extract(doc, id_path)) = 'VARCHAR'
              THEN json_extract_string(doc, id_path)
              ELSE CAST(json_extract(doc, id_path) AS VARCHAR) END AS key
  FROM raw_lines
)"""

JOB_ORDER_SQL = "WITH" + JOB_RANKS_CTE + "\nSELECT manifest, rank FROM job_ranks"

PARSE_MANIFESTS_SQL = "WITH" + PARSED_MANIFESTS_CTE + "\nSELECT * FROM parsed_manifests"

READ_JOB_INPUTS_SQL = "WITH" + MANIFEST_FILES_CTE + """
SELECT job_id, manifest, source, kind, position, file, tabula_rasa FROM manifest_files"""

DUPLICATE_MANIFESTS_SQL = """
SELECT file_name AS manifest,
       count(*) AS n,
       count(DISTINCT CAST(coalesce(try_cast(body AS JSON), body) AS VARCHAR)) = 1 AS same_body
FROM job_manifests
GROUP BY file_name
HAVING count(*) > 1"""

LATE_JOBS_SQL = "WITH" + PARSED_MANIFESTS_CTE + "," + JOB_RANKS_CTE + """,
dated AS (
  SELECT p.manifest, p.supplier, p.job_date,
         max(p.job_date) OVER (PARTITION BY p.supplier ORDER BY r.rank
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM parsed_manifests AS p JOIN job_ranks AS r USING (manifest)
  WHERE p.job_date IS NOT NULL
)
SELECT manifest, supplier, job_date, latest_before FROM dated WHERE job_date < latest_before"""

ORPHAN_FILES_SQL = "WITH" + MANIFEST_FILES_CTE + """,
present AS (
  SELECT file_name AS file FROM record_lines
  UNION SELECT file_name FROM taxon_lines
  UNION SELECT file_name FROM delete_lines
),
named AS (SELECT DISTINCT file FROM manifest_files)
SELECT coalesce(p.file, n.file) AS file,
       CASE WHEN n.file IS NULL THEN 'unnamed' ELSE 'missing' END AS problem
FROM present AS p FULL OUTER JOIN named AS n ON p.file = n.file
WHERE p.file IS NULL OR n.file IS NULL"""

READ_DELETE_IDS_SQL = """
SELECT file_name, line_no, line AS id FROM delete_lines WHERE line <> ''"""

TOMBSTONES_SQL = """
SELECT d.file_name, d.line_no, d.line AS unitID,
       coalesce(s.system_code, '') AS sourceSystemCode, 'REMOVED' AS status
FROM delete_lines AS d
LEFT JOIN source_settings AS s
  ON s.source = regexp_extract(d.file_name, '^(.+?)-([0-9]{14})-', 1)
WHERE d.line <> ''"""

DELETION_LEDGER_SQL = """
WITH events AS (
  SELECT recid, status, count AS n, first_deleted_at AS time,
         0 AS prio, 0 AS sub
  FROM deletion_ledger
  UNION ALL
  SELECT line, 'REMOVED', 1,
         strptime(regexp_extract(file_name, '^(.+?)-([0-9]{14})-', 2), '%Y%m%d%H%M%S'),
         1, line_no
  FROM delete_lines
  WHERE line <> ''
)
SELECT recid,
       arg_min(status, struct_pack(p := prio, t := time, s := sub)) AS status,
       CAST(sum(n) AS BIGINT) AS count,
       arg_min(time, struct_pack(p := prio, t := time, s := sub)) AS first_deleted_at
FROM events
GROUP BY recid"""

VALIDATE_LINES_SQL = (
    "WITH" + CHECKED_LINES_CTE.replace(
        "{lines}", "(SELECT * FROM record_lines UNION ALL SELECT * FROM taxon_lines)"
    )
    + "\nSELECT file_name, line_no, reason FROM checked_lines WHERE reason IS NOT NULL"
)

WITH_KEY_SQL = (
    "WITH" + CHECKED_LINES_CTE.replace("{lines}", "record_lines")
    + "\nSELECT file_name, line_no, key FROM checked_lines WHERE reason IS NULL"
)

SHARED_KEYS_ACROSS_SOURCES_SQL = (
    "WITH" + CHECKED_LINES_CTE.replace("{lines}", "record_lines") + """,
seen AS (
  SELECT DISTINCT key, source FROM (
    SELECT key, source FROM current_records
    UNION ALL
    SELECT key, source FROM checked_lines WHERE reason IS NULL
  ) AS k
  WHERE source IS NOT NULL
)
SELECT key, list(source ORDER BY source) AS sources, count(*) AS n_sources
FROM seen
GROUP BY key
HAVING count(*) > 1"""
)

# Sources whose taxa enrich others (or that hold taxa), and all the other ones.
SOURCE_ROLES_CTE = """
lookup_sources AS (
  SELECT DISTINCT unnest(enrich_from) AS source FROM source_settings
  UNION SELECT source FROM source_settings WHERE record_type = 'taxa'
),
record_sources AS (
  SELECT source FROM source_settings WHERE source NOT IN (SELECT source FROM lookup_sources)
)"""

RECORDS_WITHOUT_IDENTIFICATIONS_SQL = "WITH" + SOURCE_ROLES_CTE + """,
recs AS (
  SELECT source, key, any_value(rec) AS rec
  FROM current_records
  WHERE source IN (SELECT source FROM record_sources)
  GROUP BY source, key
),
cases AS (
  SELECT source,
         CASE WHEN json_extract(rec, '$.identifications') IS NULL THEN 'absent'
              WHEN json_type(rec, '$.identifications') = 'NULL' THEN 'null'
              WHEN json_type(rec, '$.identifications') = 'ARRAY'
                   AND json_array_length(rec, '$.identifications') = 0 THEN 'empty'
         END AS "case"
  FROM recs
)
SELECT source, "case", count(*) AS n FROM cases WHERE "case" IS NOT NULL GROUP BY source, "case"
"""

LOOKUP_RECORDS_SQL = """
SELECT source, key, any_value(rec) AS rec
FROM current_records
WHERE key IN (SELECT line FROM delete_lines WHERE line <> '')
GROUP BY source, key"""

# The first batch of a source, in job order, whose lines are all valid.
READ_RECORDS_SQL = (
    "WITH" + MANIFEST_FILES_CTE + "," + JOB_RANKS_CTE + ","
    + CHECKED_LINES_CTE.replace("{lines}", "(SELECT * FROM record_lines UNION ALL SELECT * FROM taxon_lines)")
    + """,
batch_files AS (
  SELECT DISTINCT f.manifest, r.rank, f.file
  FROM manifest_files AS f JOIN job_ranks AS r USING (manifest)
  WHERE f.kind = 'import' AND f.source = 'hrb-specimen'
),
chosen AS (
  SELECT DISTINCT file FROM batch_files WHERE rank = (SELECT min(rank) FROM batch_files)
),
ends AS (SELECT file_name, max(line_no) AS line_no FROM record_lines GROUP BY file_name)
SELECT c.file_name, c.line_no,
       CAST(row_number() OVER (ORDER BY c.file_name, c.line_no) AS BIGINT) AS seq,
       c.line AS rec
FROM checked_lines AS c JOIN chosen AS f ON f.file = c.file_name
JOIN ends AS e ON e.file_name = c.file_name
WHERE c.line <> '' OR c.line_no < e.line_no"""
)
