"""Taxonomy enrichment.

Taxonomy sources (``taxa``) hold taxon documents.  Each taxon becomes one
*payload*: ``taxonId`` (always), ``vernacularNames`` and ``synonyms`` reduced to a
few truthy fields, ``sourceSystem.code`` when non-empty and, for taxa whose own
code is ``COL``, their ``defaultClassification``.  The *lookup* table holds, per
lookup source and accepted name group, the taxa of that group sorted by id with
their payloads.

A record is enriched by setting ``taxonomicEnrichments`` on every element of its
``identifications`` whose ``scientificName.scientificNameGroup`` matches at least
one taxon: the payloads of all matching taxa of the record source's first lookup
source, then of the next, and so on.  Elements without a match, and records
without identifications, are left exactly as they are.

Everything is joins and aggregations on name groups and record keys.  A name
group shared by a large part of the records is a skewed join key; the lookup
side holds one row per group, so adaptive execution either broadcasts it (its
measured size is small) or splits the skewed partition of the record side.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapdiff.functions import json as J

# Fields kept from each vernacular name and each synonym, in this order.
VERNACULAR_FIELDS = ("name", "language")
SYNONYM_FIELDS = (
    "fullScientificName",
    "taxonomicStatus",
    "genusOrMonomial",
    "subgenus",
    "specificEpithet",
    "infraspecificEpithet",
    "authorshipVerbatim",
)
# The taxonomy whose taxa also carry their default classification.
CLASSIFICATION_CODE = "COL"

ACCEPTED_GROUP_PATH = "$.acceptedName.scientificNameGroup"
IDENT_GROUP_PATH = "$.scientificName.scientificNameGroup"


def accepted_group(rec_text) -> F.Column:
    """Accepted name group of a taxon document given as JSON text."""
    return F.try_variant_get(F.try_parse_json(rec_text), ACCEPTED_GROUP_PATH, "string")


def summaries(taxa: DataFrame, array_field: str, fields: tuple[str, ...]) -> DataFrame:
    """One row per taxon and element of ``array_field``: ``taxon_id, pos, summary``.

    ``taxa`` has ``key`` (taxon id) and ``rec`` (JSON text), plus any other
    columns to carry along.
    """
    doc = "try_parse_json(rec)"
    arr = F.expr(J.summaries_sql(doc, array_field, fields))
    carry = [c for c in taxa.columns if c not in ("key", "rec")]
    return taxa.select(
        *carry, F.col("key").alias("taxon_id"), F.posexplode(arr).alias("pos", "s")
    ).select(*carry, "taxon_id", F.col("pos").cast("long"), F.to_json("s").alias("summary"))


def payload_sql(doc: str = "d") -> str:
    """SQL expression: the enrichment payload (a variant object) of taxon ``doc``."""
    code = f"try_variant_get({doc}, '$.sourceSystem.code', 'variant')"
    code_str = f"try_variant_get({doc}, '$.sourceSystem.code', 'string')"
    vern = f"try_variant_get({doc}, '$.vernacularNames', 'variant')"
    syn = f"try_variant_get({doc}, '$.synonyms', 'variant')"
    dc = f"try_variant_get({doc}, '$.defaultClassification', 'variant')"
    vern_list = J.summaries_sql(doc, "vernacularNames", VERNACULAR_FIELDS)
    syn_list = J.summaries_sql(doc, "synonyms", SYNONYM_FIELDS)
    return f"""to_variant_object(map_filter(map(
        'taxonId', try_variant_get({doc}, '$.id', 'variant'),
        'vernacularNames', CASE WHEN NOT {J.falsy_sql(vern)} THEN to_variant_object({vern_list}) END,
        'synonyms', CASE WHEN NOT {J.falsy_sql(syn)} THEN to_variant_object({syn_list}) END,
        'sourceSystem', CASE WHEN NOT {J.falsy_sql(code)} THEN to_variant_object(map('code', {code})) END,
        'defaultClassification', CASE WHEN {code_str} = '{CLASSIFICATION_CODE}' AND NOT {J.falsy_sql(dc)}
                                      THEN {dc} END
      ), (k, x) -> k = 'taxonId' OR x IS NOT NULL))"""


def taxon_payloads(taxa: DataFrame) -> DataFrame:
    """``source, taxon_id, name_group, payload`` for taxa given as ``source, key, rec``."""
    return (
        taxa.withColumn("d", F.try_parse_json("rec"))
        .select(
            "source",
            F.col("key").alias("taxon_id"),
            F.try_variant_get("d", ACCEPTED_GROUP_PATH, "string").alias("name_group"),
            F.to_json(F.expr(payload_sql("d"))).alias("payload"),
        )
    )


def build_lookup(payloads: DataFrame) -> DataFrame:
    """Group payloads into ``source, name_group, taxon_ids, payloads`` (sorted by id).

    Taxa without a group are left out.
    """
    entries = F.sort_array(F.collect_list(F.struct("taxon_id", "payload")))
    return (
        payloads.where(F.col("name_group").isNotNull() & (F.col("name_group") != ""))
        .groupBy("source", "name_group")
        .agg(entries.alias("e"))
        .select(
            "source",
            "name_group",
            F.transform("e", lambda x: x["taxon_id"]).alias("taxon_ids"),
            F.transform("e", lambda x: x["payload"]).alias("payloads"),
        )
    )


def refresh_lookup(lookup: DataFrame, groups: DataFrame, changed: DataFrame, payloads: DataFrame) -> DataFrame:
    """Bring ``lookup`` up to date after a taxon batch, without reading unchanged taxa.

    Only ``groups`` (``source, name_group``: old and new groups of every changed taxon) are
    rebuilt: from the entries they hold, less those of ``changed`` taxa (``source, taxon_id``),
    and the ``payloads`` of changed taxa that are still there.  The result equals a full rebuild.
    """
    keys = ["source", "name_group"]
    held = lookup.join(groups, keys, "left_semi").select(*keys, F.inline(F.arrays_zip("taxon_ids", "payloads")))
    held = held.select(*keys, F.col("taxon_ids").alias("taxon_id"), F.col("payloads").alias("payload"))
    entries = held.join(changed, ["source", "taxon_id"], "left_anti").unionByName(payloads)
    return lookup.join(groups, keys, "left_anti").unionByName(build_lookup(entries))


def identification_groups(records: DataFrame, carry: Iterable[str] = ()) -> DataFrame:
    """``source, key, *carry, ident_pos, name_group`` for identifications with a group."""
    carry = list(carry)
    idents = F.try_variant_get(F.try_parse_json("rec"), "$.identifications", "array<variant>")
    return (
        records.select("source", "key", *carry, F.posexplode(idents).alias("ident_pos", "e"))
        .select(
            "source",
            "key",
            *carry,
            F.col("ident_pos").cast("long"),
            F.try_variant_get("e", IDENT_GROUP_PATH, "string").alias("name_group"),
        )
        .where(F.col("name_group").isNotNull() & (F.col("name_group") != ""))
    )


def lookup_order(spark: SparkSession, enrich_from: dict[str, Iterable[str]]) -> DataFrame:
    """``source, lookup_source, lookup_pos`` from each source's ordered lookup list.

    Built from settings (one row per source and lookup), so it is a tiny table.
    """
    rows = [
        (src, lk, i) for src, lks in enrich_from.items() for i, lk in enumerate(lks)
    ]
    return spark.createDataFrame(rows, "source string, lookup_source string, lookup_pos int")


def identification_matches(
    records: DataFrame, lookup: DataFrame, order: DataFrame
) -> DataFrame:
    """Per identification with a match: ``source, key, ident_pos, lookup_pos,
    lookup_source, taxon_ids, payloads``."""
    groups = identification_groups(records).join(order, "source")
    lk = lookup.select(
        F.col("source").alias("lookup_source"), "name_group", "taxon_ids", "payloads"
    )
    return groups.join(lk, ["lookup_source", "name_group"])


_BY_POSITION = """map_from_entries(transform(array_distinct(transform(m, x -> x.ident_pos)),
     p -> struct(p, concat('[', array_join(flatten(transform(
           array_sort(filter(m, x -> x.ident_pos = p),
                      (a, b) -> a.lookup_pos - b.lookup_pos),
           x -> x.payloads)), ','), ']'))))"""

_REWRITE = """to_json(to_variant_object(map_concat(
     map_filter(cast(try_parse_json(rec) AS map<string, variant>),
                (k, x) -> k != 'identifications'),
     map('identifications', to_variant_object(transform(
         try_variant_get(try_parse_json(rec), '$.identifications', 'array<variant>'),
         (e, i) -> CASE WHEN _enr[cast(i AS bigint)] IS NULL THEN e ELSE to_variant_object(map_concat(
             map_filter(try_variant_get(e, '$', 'map<string, variant>'),
                        (k, x) -> k != 'taxonomicEnrichments'),
             map('taxonomicEnrichments', parse_json(_enr[cast(i AS bigint)])))) END))))))"""


def apply_matches(records: DataFrame, matches: DataFrame, keys: list[str]) -> DataFrame:
    """Rewrite ``records`` with ``matches`` (``*keys, ident_pos, lookup_pos, payloads``).

    Adds ``enriched``.  Matches are gathered per record (bounded by its number of
    identifications and lookup sources) and joined back once.
    """
    per_record = matches.groupBy(*keys).agg(
        F.collect_list(F.struct("ident_pos", "lookup_pos", "payloads")).alias("m")
    ).select(*keys, F.expr(_BY_POSITION).alias("_enr"))
    joined = records.join(per_record, keys, "left")
    return joined.withColumn(
        "enriched", F.when(F.col("_enr").isNull(), F.col("rec")).otherwise(F.expr(_REWRITE))
    ).drop("_enr")


def enrich(records: DataFrame, lookup: DataFrame, order: DataFrame) -> DataFrame:
    """Add ``enriched`` (JSON text) to ``records`` (``source, key, rec, ...``).

    One output row per input row.  Matching elements get ``taxonomicEnrichments``
    replaced by the combined payloads; everything else in the document is kept.
    """
    matches = identification_matches(records.select("source", "key", "rec"), lookup, order)
    return apply_matches(records, matches, ["source", "key"])


def enrich_at(
    records: DataFrame, lookup_versions: DataFrame, order: DataFrame, step: str = "g"
) -> DataFrame:
    """Like :func:`enrich`, against the lookup as it stood at each row's ``step``.

    ``lookup_versions`` holds ``source, name_group, from_g, to_g, payloads``: the
    taxa of a group valid from step ``from_g`` up to (not including) ``to_g``.
    """
    groups = identification_groups(records.select("source", "key", step, "rec"), [step])
    groups = groups.join(order, "source")
    lv = lookup_versions.select(
        F.col("source").alias("lookup_source"), "name_group", "from_g", "to_g", "payloads"
    )
    matches = groups.join(lv, ["lookup_source", "name_group"]).where(
        (F.col("from_g") <= F.col(step)) & (F.col("to_g").isNull() | (F.col(step) < F.col("to_g")))
    )
    return apply_matches(records, matches, ["source", "key", step])


def lookup_versions(taxon_versions: DataFrame) -> DataFrame:
    """Lookup table through time: ``source, name_group, from_g, to_g, taxon_ids, payloads``.

    ``taxon_versions`` has ``source, taxon_id, name_group, payload, from_g, to_g``
    (a taxon version is valid from ``from_g`` up to ``to_g``, null meaning still
    valid).  Each group's taxa change only at the steps where one of its taxa
    starts or ends, so the group gets one row per interval between those steps.
    """
    tv = taxon_versions.where(F.col("name_group").isNotNull() & (F.col("name_group") != ""))
    bounds = (
        tv.select("source", "name_group", F.explode(F.array("from_g", "to_g")).alias("b"))
        .where(F.col("b").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("source", "name_group").orderBy("b")
    intervals = bounds.withColumn("e", F.lead("b").over(w))
    covering = intervals.join(tv, ["source", "name_group"]).where(
        (F.col("from_g") <= F.col("b")) & (F.col("to_g").isNull() | (F.col("b") < F.col("to_g")))
    )
    entries = F.sort_array(F.collect_list(F.struct("taxon_id", "payload")))
    return (
        covering.groupBy("source", "name_group", "b", "e")
        .agg(entries.alias("t"))
        .select(
            "source", "name_group", F.col("b").alias("from_g"), F.col("e").alias("to_g"),
            F.transform("t", lambda x: x["taxon_id"]).alias("taxon_ids"),
            F.transform("t", lambda x: x["payload"]).alias("payloads"),
        )
    )


def impacted_records(records: DataFrame, groups: DataFrame) -> DataFrame:
    """``source, key, n_matching`` for records with an identification in ``groups``."""
    wanted = groups.select("name_group").distinct()
    return (
        identification_groups(records)
        .join(wanted, "name_group", "left_semi")
        .groupBy("source", "key")
        .agg(F.count("*").alias("n_matching"))
    )


def touched_groups(changes: DataFrame, triggers: str = "complete") -> DataFrame:
    """Name groups touched by a taxon change set (``action, rec, old_rec``).

    ``complete``: old and new groups of new, updated and deleted taxa;
    ``narrow``: only the new group of updated taxa.
    """
    if triggers == "narrow":
        g = changes.where(F.col("action") == "update").select(
            accepted_group(F.col("rec")).alias("name_group")
        )
    elif triggers == "complete":
        g = changes.select(
            F.explode(
                F.array(accepted_group(F.col("rec")), accepted_group(F.col("old_rec")))
            ).alias("name_group")
        )
    else:
        raise ValueError(f"unknown triggers {triggers!r}; use 'complete' or 'narrow'")
    return g.where(F.col("name_group").isNotNull() & (F.col("name_group") != "")).distinct()
