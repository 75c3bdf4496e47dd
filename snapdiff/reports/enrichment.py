"""Reports on taxonomy enrichment of the stored state."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapdiff.operators import enrich as E
from snapdiff.operators.records import load_state
from snapdiff.plans.replay import Replayer, write_table
from snapdiff.reports.common import feed, replay, taxon_steps, work_folder
from snapdiff.reports.inputs import SOURCE_ROLES_CTE
from snapdiff.sources import lines as L
from snapdiff.sources.tables import source_of_file


def stored_taxa(spark: SparkSession, folder: str) -> DataFrame:
    """``source, key, rec`` of every lookup source's stored state."""
    t = feed(spark, folder)
    parts = [
        load_state(t.current_records(), s).select(F.lit(s).alias("source"), "key", "rec")
        for s in t.catalog.lookup_sources()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stored_records(spark: SparkSession, folder: str) -> DataFrame:
    """``source, key, rec`` of every record source's stored state (one row per key)."""
    t = feed(spark, folder)
    cur = t.current_records().where(F.col("source").isin(t.catalog.record_sources()))
    return cur.select("source", "key", "rec")


def stored_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return E.build_lookup(E.taxon_payloads(stored_taxa(spark, folder)))


def lookup_order(spark: SparkSession, folder: str) -> DataFrame:
    cat = feed(spark, folder).catalog
    return E.lookup_order(spark, {s: st.enrich_from for s, st in cat.sources.items()})


def _last_taxon_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid taxon lines, the last line per taxon id within each file."""
    t = feed(spark, folder)
    lines = t.taxon_lines().withColumn("source", source_of_file(F.col("file_name")))
    ids = {n: st.id_field for n, st in t.catalog.sources.items()}
    valid = L.parse_source_lines(lines, ids).where(F.col("problem").isNull())
    return valid.groupBy("file_name", "key").agg(
        F.max(F.struct("line_no", "rec")).alias("last")
    ).select("file_name", "key", "last.rec")


def vernacular_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Each taxon's common names reduced to their non-empty name and language."""
    return E.summaries(_last_taxon_lines(spark, folder), "vernacularNames", E.VERNACULAR_FIELDS)


def synonym_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Each taxon's synonyms reduced to the seven non-empty name fields."""
    return E.summaries(_last_taxon_lines(spark, folder), "synonyms", E.SYNONYM_FIELDS)


def enrichment_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The enrichment payload of every stored taxon."""
    return E.taxon_payloads(stored_taxa(spark, folder))


def refresh_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup table after every taxon dump, each applied as a snapshot in job order.

    Taxa replaced by id, groups rebuilt only where a taxon entered or left them;
    the written lookup table holds every group's taxa through time.
    """
    res = replay(spark, folder, taxon_steps(spark, folder), "taxon-replay")
    return res.final_lookup()


def lookup_taxa(spark: SparkSession, folder: str) -> DataFrame:
    """For each group used by records, the taxa of each lookup source in that group."""
    groups = E.identification_groups(stored_records(spark, folder)).select("name_group").distinct()
    taxa = E.taxon_payloads(stored_taxa(spark, folder)).select("source", "taxon_id", "name_group")
    return taxa.join(groups, "name_group", "left_semi").select("name_group", "source", "taxon_id")


def enrich_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored record with taxon payloads attached to its identifications."""
    out = E.enrich(stored_records(spark, folder), stored_lookup(spark, folder), lookup_order(spark, folder))
    return out.select("source", "key", "enriched")


def export_records(spark: SparkSession, folder: str, source: str = "hrb-specimen") -> DataFrame:
    """Every current record of one source, enriched; also written as JSON lines."""
    if feed(spark, folder).catalog[source].enrich_from:
        recs = stored_records(spark, folder).where(F.col("source") == source)
        out = E.enrich(recs, stored_lookup(spark, folder), lookup_order(spark, folder))
    else:  # taxa and other sources without a lookup go out as they are stored
        recs = feed(spark, folder).current_records().where(F.col("source") == source)
        out = recs.select("key", F.col("rec").alias("enriched"))
    path = work_folder(spark, folder, f"export/{source}")
    out = write_table(out.select("key", "enriched"), f"{path}-records")
    out.select("enriched").write.mode("overwrite").text(path)
    return out


def identification_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Per record identification, the taxa attached to it, with their positions."""
    m = E.identification_matches(
        stored_records(spark, folder), stored_lookup(spark, folder), lookup_order(spark, folder)
    )
    per = m.select(
        "source", "key", "ident_pos", "lookup_pos", F.col("lookup_source").alias("taxon_source"),
        F.posexplode("taxon_ids").alias("tpos", "taxon_id"),
    )
    w = Window.partitionBy("source", "key", "ident_pos").orderBy("lookup_pos", "tpos")
    return per.select(
        "source", "key", "ident_pos", (F.row_number().over(w) - 1).cast("long").alias("enr_pos"),
        "taxon_id", "taxon_source",
    )


def unmatched_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups used by enriched sources that none of their lookup sources describe."""
    cat = feed(spark, folder).catalog
    enriched = [s for s in cat.record_sources() if cat[s].enrich_from]
    recs = stored_records(spark, folder).where(F.col("source").isin(enriched))
    groups = E.identification_groups(recs)
    m = E.identification_matches(recs, stored_lookup(spark, folder), lookup_order(spark, folder))
    matched = m.select("source", "name_group").distinct()
    return (
        groups.join(matched, ["source", "name_group"], "left_anti")
        .groupBy("source", "name_group")
        .agg(F.count("*").alias("n_elements"), F.count_distinct("key").alias("n_records"))
    )


def group_reference_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records, elements, sources and taxa per name group, to size cascades."""
    groups = E.identification_groups(stored_records(spark, folder))
    refs = groups.groupBy("name_group").agg(
        F.count_distinct("source", "key").alias("n_records"),
        F.count("*").alias("n_elements"),
        F.count_distinct("source").alias("n_sources"),
    )
    taxa = E.taxon_payloads(stored_taxa(spark, folder)).groupBy("name_group").agg(
        F.count("*").alias("n_taxa")
    )
    return refs.join(taxa, "name_group", "left").select(
        "name_group", "n_records", "n_elements", "n_sources",
        F.coalesce("n_taxa", F.lit(0)).cast("long").alias("n_taxa"),
    )


def stale_enrichments(spark: SparkSession, folder: str) -> DataFrame:
    """Identifications whose enrichments as sent differ from what would be attached now."""
    recs = stored_records(spark, folder)
    idents = F.try_variant_get(F.try_parse_json("rec"), "$.identifications", "array<variant>")
    carried = recs.select("source", "key", F.posexplode(idents).alias("ident_pos", "e")).select(
        "source", "key", F.col("ident_pos").cast("long"),
        F.to_json(F.try_variant_get("e", "$.taxonomicEnrichments", "variant")).alias("sent"),
    ).where(F.col("sent").isNotNull())
    m = E.identification_matches(recs, stored_lookup(spark, folder), lookup_order(spark, folder))
    now = m.groupBy("source", "key", "ident_pos").agg(
        F.sort_array(F.collect_list(F.struct("lookup_pos", "payloads"))).alias("p")
    ).select(
        "source", "key", "ident_pos",
        F.to_json(F.parse_json(F.concat(
            F.lit("["), F.array_join(F.flatten(F.transform("p", lambda x: x["payloads"])), ","), F.lit("]")
        ))).alias("would"),
    )
    both = carried.join(now, ["source", "key", "ident_pos"], "left")
    return both.where(F.col("would").isNull() | (F.col("would") != F.col("sent"))).select(
        "source", "key", "ident_pos", F.col("would").isNotNull().alias("has_match")
    )


def changed_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups touched by each taxon file, under complete and under narrow triggers."""
    steps = taxon_steps(spark, folder)
    files = spark.createDataFrame([(s.g, s.first_file) for s in steps], "g int, file_name string")
    events = replay(spark, folder, steps, "taxon-states", publish=False).events()
    out = None
    for triggers in ("complete", "narrow"):
        touched = Replayer(feed(spark, folder), triggers=triggers).touched(events)
        part = touched.join(files, "g").select(
            "file_name", F.lit(triggers).alias("triggers"), "name_group"
        ).distinct()
        out = part if out is None else out.unionByName(part)
    return out


def taxon_group_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Taxa whose accepted name group changed between successive taxonomy states."""
    steps = taxon_steps(spark, folder)
    files = spark.createDataFrame([(s.g, s.first_file) for s in steps], "g int, file_name string")
    ev = replay(spark, folder, steps, "taxon-states", publish=False).events()
    old = E.accepted_group(F.col("prior_rec"))
    new = E.accepted_group(F.col("rec"))
    moved = ev.where((F.col("action") == "update") & ~old.eqNullSafe(new)).select(
        "g", F.col("key").alias("taxon_id"), old.alias("old_group"), new.alias("new_group")
    )
    return moved.join(files, "g").select("file_name", "taxon_id", "old_group", "new_group")


def cascade_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Dependent records re-emitted by each taxon file, once per file and record."""
    steps = taxon_steps(spark, folder)
    files = spark.createDataFrame([(s.g, s.first_file) for s in steps], "g int, file_name string")
    ch = replay(spark, folder, steps, "taxon-replay").changes().where(F.col("action") == "enrich")
    return ch.join(files, "g").select(
        "file_name", "source", "key", "index", "action", F.col("doc").alias("enriched")
    )


def taxon_import_cascade(
    spark: SparkSession, folder: str, source: str = "col-taxa", triggers: str = "complete"
) -> DataFrame:
    """Import one taxonomy dump (default the first) and re-emit the touched dependents."""
    first = next(s for s in taxon_steps(spark, folder) if s.source == source)
    step = replace(first, g=1)
    res = replay(spark, folder, [step], f"taxon-import-{source}-{triggers}", triggers)
    return res.changes().where(F.col("action") == "enrich").select(
        "source", "key", F.col("doc").alias("enriched")
    )


def impacted_records(
    spark: SparkSession, folder: str, source: str = "col-taxa", groups: list[str] | None = None
) -> DataFrame:
    """Records that ``source`` enriches with an identification in some name groups, and how many.

    By default the groups are those that the first dump of ``source`` touches (complete triggers).
    """
    if groups is None:
        first = next(s for s in taxon_steps(spark, folder) if s.source == source)
        res = replay(spark, folder, [replace(first, g=1)], f"taxon-states-{source}", publish=False)
        groups = Replayer(feed(spark, folder)).touched(res.events()).select("name_group").distinct()
    else:
        groups = spark.createDataFrame([(g,) for g in groups], "name_group string")
    deps = feed(spark, folder).catalog.dependents(source)
    recs = stored_records(spark, folder).where(F.col("source").isin(deps))
    return E.impacted_records(recs, groups)


# ---------------------------------------------------------------------------
# Group reports as plain SQL over the input tables (DuckDB), an independent
# statement of their results for the tests.
# ---------------------------------------------------------------------------

# Name groups of record identifications and accepted groups of stored taxa.
GROUP_USE_CTE = SOURCE_ROLES_CTE + """,
recs AS (
  SELECT source, key, any_value(rec) AS rec
  FROM current_records
  WHERE source IN (SELECT source FROM record_sources)
  GROUP BY source, key
),
elements AS (
  SELECT source, key, ident_pos,
         json_extract_string(e, '$.scientificName.scientificNameGroup') AS name_group
  FROM (SELECT source, key, unnest(ids) AS e, unnest(range(len(ids))) AS ident_pos
        FROM (SELECT source, key, CAST(json_extract(rec, '$.identifications') AS JSON[]) AS ids
              FROM recs WHERE json_type(rec, '$.identifications') = 'ARRAY') AS a) AS x
),
used_groups AS (SELECT * FROM elements WHERE name_group IS NOT NULL AND name_group <> ''),
taxa AS (
  SELECT source AS lookup_source, key AS taxon_id,
         json_extract_string(any_value(rec), '$.acceptedName.scientificNameGroup') AS name_group
  FROM current_records
  WHERE source IN (SELECT source FROM lookup_sources)
  GROUP BY source, key
)"""

GROUP_REFERENCE_COUNTS_SQL = "WITH" + GROUP_USE_CTE + """,
taxon_counts AS (SELECT name_group, count(*) AS n_taxa FROM taxa GROUP BY name_group)
SELECT g.name_group,
       count(DISTINCT [g.source, g.key]) AS n_records,
       count(*) AS n_elements,
       count(DISTINCT g.source) AS n_sources,
       CAST(coalesce(any_value(t.n_taxa), 0) AS BIGINT) AS n_taxa
FROM used_groups AS g LEFT JOIN taxon_counts AS t USING (name_group)
GROUP BY g.name_group"""

UNMATCHED_NAME_GROUPS_SQL = "WITH" + GROUP_USE_CTE + """,
lookup_of AS (
  SELECT source, unnest(enrich_from) AS lookup_source
  FROM source_settings
  WHERE source IN (SELECT source FROM record_sources)
),
described AS (
  SELECT DISTINCT l.source, t.name_group FROM lookup_of AS l JOIN taxa AS t USING (lookup_source)
)
SELECT g.source, g.name_group, count(*) AS n_elements, count(DISTINCT g.key) AS n_records
FROM used_groups AS g
WHERE g.source IN (SELECT source FROM lookup_of)
  AND NOT EXISTS (SELECT 1 FROM described AS d
                  WHERE d.source = g.source AND d.name_group = g.name_group)
GROUP BY g.source, g.name_group"""

LOOKUP_TAXA_SQL = "WITH" + GROUP_USE_CTE + """
SELECT t.name_group, t.lookup_source AS source, t.taxon_id
FROM taxa AS t
WHERE t.name_group IN (SELECT name_group FROM used_groups)"""

IDENTIFICATION_MATCHES_SQL = "WITH" + GROUP_USE_CTE + """,
lookup_of AS (
  SELECT source, unnest(enrich_from) AS lookup_source, unnest(range(len(enrich_from))) AS lookup_pos
  FROM source_settings
  WHERE source IN (SELECT source FROM record_sources)
),
matched AS (
  SELECT g.source, g.key, g.ident_pos, l.lookup_pos, t.taxon_id, t.lookup_source
  FROM used_groups AS g
  JOIN lookup_of AS l ON l.source = g.source
  JOIN taxa AS t ON t.lookup_source = l.lookup_source AND t.name_group = g.name_group
)
SELECT source, key, CAST(ident_pos AS BIGINT) AS ident_pos,
       CAST(row_number() OVER (PARTITION BY source, key, ident_pos
                               ORDER BY lookup_pos, taxon_id) - 1 AS BIGINT) AS enr_pos,
       taxon_id, lookup_source AS taxon_source
FROM matched"""
