"""Job manifests.

A manifest is one JSON object per file: ``id``, ``data_supplier``, ``date``,
optional ``tabula_rasa``, ``validator`` (record type -> valid output paths) and
optional ``delete`` (record type -> delete-list paths).  Jobs apply in ascending
order of the manifest file name after its first ``-``, ties broken by the full
name; the stated date plays no part in that order.

The manifest table is control data (one row per job), so ordering it with a
global window is cheap whatever the size of the dumps it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

MANIFEST_SCHEMA = (
    "id STRING, data_supplier STRING, date STRING, tabula_rasa BOOLEAN, "
    "validator MAP<STRING, STRUCT<results: STRUCT<outfiles: STRUCT<valid: ARRAY<STRING>>>>>, "
    "`delete` MAP<STRING, ARRAY<STRING>>"
)

# Date layouts accepted in a manifest, all read as UTC.
DATE_FORMATS = ("yyyy-MM-dd HH:mm:ssX", "yyyy-MM-dd'T'HH:mm:ssX", "dd-MM-yyyy HH:mmX")


def parse_job_date(text):
    """Lenient UTC parse of a manifest date; null when missing or unreadable."""
    with_zone = F.when(text.endswith("Z"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.coalesce(*[F.try_to_timestamp(with_zone, F.lit(f)) for f in DATE_FORMATS])


def distinct_manifests(manifests: DataFrame) -> DataFrame:
    """One row per manifest file name; a file delivered twice counts once."""
    return manifests.groupBy("file_name").agg(
        F.max_by("body", F.struct("arrived_at", "body")).alias("body"),
        F.max("arrived_at").alias("arrived_at"),
    )


def first_deliveries(manifests: DataFrame) -> DataFrame:
    """``file_name, body, arrived_at`` of each manifest as it first arrived; later ones count for nothing."""
    first = F.min_by(F.struct("body", "arrived_at"), F.struct("arrived_at", "body")).alias("first")
    return manifests.groupBy("file_name").agg(first).select("file_name", "first.*")


def job_order(manifests: DataFrame) -> DataFrame:
    """``manifest, rank``: the order in which pending jobs are applied."""
    names = manifests.select(F.col("file_name").alias("manifest")).distinct()
    after_first_dash = F.expr("substring(manifest, instr(manifest, '-') + 1)")
    order = Window.orderBy(after_first_dash, F.col("manifest"))
    return names.withColumn("rank", F.row_number().over(order).cast("long"))


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """One row per job: id, supplier, parsed date, reload flag, arrival, file counts."""
    body = F.from_json("body", MANIFEST_SCHEMA)
    parsed = distinct_manifests(manifests).withColumn("m", body)
    n_import = F.aggregate(
        F.map_values("m.validator"),
        F.lit(0).cast("long"),
        lambda acc, v: acc + F.coalesce(F.size(v["results"]["outfiles"]["valid"]), F.lit(0)),
    )
    n_delete = F.aggregate(
        F.map_values(F.col("m")["delete"]),
        F.lit(0).cast("long"),
        lambda acc, v: acc + F.coalesce(F.size(v), F.lit(0)),
    )
    return parsed.select(
        F.col("file_name").alias("manifest"),
        F.col("m.id").alias("job_id"),
        F.lower("m.data_supplier").alias("supplier"),
        parse_job_date(F.col("m.date")).alias("job_date"),
        F.coalesce(F.col("m.tabula_rasa"), F.lit(False)).alias("tabula_rasa"),
        F.col("arrived_at").cast("timestamp").alias("arrived_at"),
        F.coalesce(n_import, F.lit(0)).cast("long").alias("n_import_files"),
        F.coalesce(n_delete, F.lit(0)).cast("long").alias("n_delete_files"),
    )


def read_job_inputs(manifests: DataFrame) -> DataFrame:
    """Resolve manifests into the files they name.

    One row per path: ``job_id, manifest, source, kind, position, file,
    tabula_rasa`` plus ``type_pos`` (the record type's place in the manifest).
    """
    parsed = distinct_manifests(manifests).select(
        F.col("file_name").alias("manifest"), F.from_json("body", MANIFEST_SCHEMA).alias("m")
    )
    base = [
        F.col("m.id").alias("job_id"),
        "manifest",
        F.lower("m.data_supplier").alias("supplier"),
        F.coalesce(F.col("m.tabula_rasa"), F.lit(False)).alias("tabula_rasa"),
    ]
    imports = (
        parsed.select(*base, F.posexplode("m.validator").alias("type_pos", "record_type", "v"))
        .select("*", F.posexplode("v.results.outfiles.valid").alias("position", "path"))
        .withColumn("kind", F.lit("import"))
    )
    deletes = (
        parsed.select(*base, F.posexplode(F.col("m")["delete"]).alias("type_pos", "record_type", "v"))
        .select("*", F.posexplode("v").alias("position", "path"))
        .withColumn("kind", F.lit("delete"))
    )
    cols = [
        "job_id", "manifest",
        F.concat_ws("-", "supplier", F.lower("record_type")).alias("source"),
        "kind", F.col("position").cast("long").alias("position"),
        F.substring_index("path", "/", -1).alias("file"),
        "tabula_rasa", F.col("type_pos").cast("long").alias("type_pos"),
    ]
    return imports.select(*cols).unionByName(deletes.select(*cols))


def duplicate_manifests(manifests: DataFrame) -> DataFrame:
    """Manifest files delivered more than once, and whether their bodies agree."""
    canon = F.to_json(F.try_parse_json("body"))
    return (
        manifests.groupBy(F.col("file_name").alias("manifest"))
        .agg(F.count("*").alias("n"), F.count_distinct(F.coalesce(canon, F.col("body"))).alias("bodies"))
        .where("n > 1")
        .select("manifest", "n", (F.col("bodies") == 1).alias("same_body"))
    )


def late_jobs(manifests: DataFrame) -> DataFrame:
    """Jobs whose stated date precedes a date of an earlier-applied job of the supplier."""
    jobs = parse_manifests(manifests).join(job_order(manifests), "manifest")
    dated = jobs.where(F.col("job_date").isNotNull())
    before = (
        Window.partitionBy("supplier").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        dated.withColumn("latest_before", F.max("job_date").over(before))
        .where(F.col("job_date") < F.col("latest_before"))
        .select("manifest", "supplier", "job_date", "latest_before")
    )


def orphan_files(manifests: DataFrame, *line_tables: DataFrame) -> DataFrame:
    """Files present but named by no manifest, and named files that are absent."""
    present = None
    for t in line_tables:
        names = t.select(F.col("file_name").alias("file")).distinct()
        present = names if present is None else present.unionByName(names)
    present = present.distinct().withColumn("present", F.lit(True))
    named = read_job_inputs(manifests).select("file").distinct().withColumn("named", F.lit(True))
    both = present.join(named, "file", "full_outer")
    return both.where(F.col("present").isNull() | F.col("named").isNull()).select(
        "file", F.when(F.col("named").isNull(), "unnamed").otherwise("missing").alias("problem")
    )
