"""Reports over one batch of one source: dedupe, duplicates and the diff.

A batch is the valid lines of one source's files in one job, in file-name then
line order.  The default batch is the source's first job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.operators import diff as D
from snapdiff.operators.records import dedupe_keep_last as _dedupe
from snapdiff.operators.records import duplicate_keys as _duplicates
from snapdiff.operators.records import last_hashes, load_state
from snapdiff.reports.common import batch_lines, batch_step, feed
from snapdiff.reports.inputs import CHECKED_LINES_CTE, JOB_RANKS_CTE, MANIFEST_FILES_CTE
from snapdiff.sources import lines as L
from snapdiff.sources import manifests as M
from snapdiff.sources.tables import source_of_file


def valid_batch(spark: SparkSession, folder: str, source: str, manifest: str | None = None) -> DataFrame:
    """Parsed valid lines of ``source``'s batch in job ``manifest`` (default its first job)."""
    step = batch_step(spark, folder, source, manifest)
    id_field = feed(spark, folder).catalog[source].id_field
    return L.valid_lines(batch_lines(spark, folder, step), id_field)


def state_of(spark: SparkSession, folder: str, source: str) -> DataFrame:
    return load_state(feed(spark, folder).current_records(), source)


def dedupe_keep_last(
    spark: SparkSession, folder: str, source: str = "hrb-specimen", manifest: str | None = None
) -> DataFrame:
    """The last line per key of the batch, as the text that was sent."""
    batch = valid_batch(spark, folder, source, manifest).withColumn("rec", F.col("line"))
    return _dedupe(batch).select("key", "file_name", "line_no", "rec")


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys sent more than once within a record batch (one source's files of one job).

    Positions count the batch's valid lines in file-name then line order.  The
    numbering is chunked (see :func:`snapdiff.sources.lines.arrival_positions`)
    and the per-key position lists are built by a partial aggregate, so neither a
    large file nor a key re-sent in bulk lands whole in one task before the
    final merge of its own list.
    """
    t = feed(spark, folder)
    inputs = M.read_job_inputs(t.job_manifests()).where(F.col("kind") == "import").select(
        "job_id", "source", F.col("file").alias("file_name")
    ).distinct()
    lines = t.record_lines().withColumn("source", source_of_file(F.col("file_name")))
    ids = {n: st.id_field for n, st in t.catalog.sources.items()}
    parsed = L.parse_source_lines(lines.drop("source").join(inputs, "file_name"), ids)
    numbered = L.arrival_positions(parsed, ["source", "job_id"], keep=F.col("problem").isNull())
    return _duplicates(numbered.where(F.col("problem").isNull()), ["source", "job_id"]).select(
        "source", "job_id", "key", "n", F.col("positions").cast("array<bigint>")
    )


def incoming_only(
    spark: SparkSession, folder: str, source: str = "hrb-specimen", manifest: str | None = None
) -> DataFrame:
    """Batch keys whose content is not stored for the source (new or changed)."""
    batch = last_hashes(valid_batch(spark, folder, source, manifest))
    return D.incoming_only(batch, state_of(spark, folder, source)).select("key")


def current_only(
    spark: SparkSession, folder: str, source: str = "hrb-specimen", manifest: str | None = None
) -> DataFrame:
    """Stored keys whose content the batch no longer holds, and whether the key is still sent."""
    batch = last_hashes(valid_batch(spark, folder, source, manifest))
    return D.current_only(state_of(spark, folder, source), batch).select("key", "in_batch")


def diff_snapshot(
    spark: SparkSession, folder: str, source: str = "hrb-specimen", manifest: str | None = None
) -> DataFrame:
    """Keys of a whole dump that are new, updated or deleted against the state."""
    batch = last_hashes(valid_batch(spark, folder, source, manifest))
    return D.diff(batch, state_of(spark, folder, source), snapshot=True).select("key", "action")


def diff_incremental(
    spark: SparkSession, folder: str, source: str = "ent-specimen", manifest: str | None = None
) -> DataFrame:
    """Keys of an upsert batch that are new or updated; absence deletes nothing."""
    batch = last_hashes(valid_batch(spark, folder, source, manifest))
    return D.diff(batch, state_of(spark, folder, source), snapshot=False).select("key", "action")


# The duplicate-key report as plain SQL over the input tables (DuckDB), an
# independent statement of its result for the tests.
DUPLICATE_KEYS_SQL = (
    "WITH" + MANIFEST_FILES_CTE + "," + CHECKED_LINES_CTE.replace("{lines}", "record_lines") + """,
batch_files AS (SELECT DISTINCT job_id, source, file FROM manifest_files WHERE kind = 'import'),
numbered AS (
  SELECT b.source, b.job_id, c.key,
         row_number() OVER (PARTITION BY b.source, b.job_id ORDER BY c.file_name, c.line_no) AS pos
  FROM checked_lines AS c JOIN batch_files AS b ON b.file = c.file_name
  WHERE c.reason IS NULL
)
SELECT source, job_id, key, count(*) AS n, list(CAST(pos AS BIGINT) ORDER BY pos) AS positions
FROM numbered
GROUP BY source, job_id, key
HAVING count(*) > 1"""
)

# The last valid line per key of a source's first batch (as sent), in SQL.
DEDUPE_KEEP_LAST_SQL = (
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
ranked AS (
  SELECT c.key, c.file_name, c.line_no, c.line,
         row_number() OVER (PARTITION BY c.key ORDER BY c.file_name DESC, c.line_no DESC) AS n
  FROM checked_lines AS c JOIN chosen AS f ON f.file = c.file_name
  WHERE c.reason IS NULL
)
SELECT key, file_name, line_no, line AS rec FROM ranked WHERE n = 1"""
)
