"""Dump lines: validation, parsing and arrival order.

A dump is a set of JSON-lines files.  Lines are read as text and parsed once:
each line gets its first problem (if any), its business key, its canonical JSON
text and its content hash.  A batch is a set of files; its lines are ordered by
file name, then line number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from snapdiff.functions import json as J

# Lines per chunk when numbering lines.  A chunk is the unit that one task
# numbers on its own, so it bounds the work of one window partition whatever the
# size of a file.
CHUNK_LINES = 1 << 20


class InvalidBatchError(ValueError):
    """A batch holds lines that are not one JSON object with a key each."""


def settled(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, whose column ``name`` a filter can test without working it out again.

    Optimised, a filter moves below the expressions that it depends on and repeats them for each
    use, which would parse every line several times.  It can't move below a generator.
    """
    return rows.select(*[c for c in rows.columns if c != name], F.explode(F.array(name)).alias(name))


def with_documents(parsed: DataFrame) -> DataFrame:
    """Replace ``_doc``, the parsed lines, by ``rec`` and ``hash``; the text is written once for each line."""
    text = F.when(F.col("problem").isNull(), J.canonical_json(F.col("_json")))
    parsed = parsed.withColumn("_json", F.to_json("_doc")).withColumn("rec", text)
    return parsed.withColumn("hash", J.content_hash(F.col("rec"))).drop("_doc", "_json")


def parse_lines(lines: DataFrame, id_field: str = "id") -> DataFrame:
    """Add ``problem``, ``key``, ``rec`` (canonical JSON) and ``hash`` to dump lines.

    ``rec``, ``key`` and ``hash`` are null on lines that have a problem.
    """
    doc = F.col("_doc")
    parsed = (
        lines.withColumn("_w", J.wrapped_parse(F.col("line")))
        .withColumn("_doc", J.doc_from_wrapped(F.col("_w")))
        .withColumn("key", J.exact_key(F.col("line"), doc, id_field))
        .withColumn("problem", J.line_problem(F.col("line"), F.col("_w"), id_field, doc))
        .drop("_w")
    )
    parsed = settled(parsed, "problem").withColumn("key", F.when(F.col("problem").isNull(), F.col("key")))
    return with_documents(parsed)


def without_file_ends(lines: DataFrame) -> DataFrame:
    """``lines`` less each file's last line where that is empty: it only ends the file.

    The text is read once; the ends, one small row for each file, go to every task.
    """
    ends = lines.groupBy("file_name").agg(F.max("line_no").alias("end"))
    return lines.join(F.broadcast(ends), "file_name").where("line is null or line <> '' or line_no < end").drop("end")


def invalid_lines(lines: DataFrame, id_field: str = "id") -> DataFrame:
    """Every invalid line with its reason: ``file_name, line_no, reason``."""
    parsed = lines.withColumn("_w", J.wrapped_parse(F.col("line"), exact=False))
    problem = J.line_problem(F.col("line"), F.col("_w"), id_field)
    found = settled(parsed.select("file_name", "line_no", problem.alias("reason")), "reason")
    return found.where("reason is not null")


def valid_lines(lines: DataFrame, id_field: str = "id") -> DataFrame:
    return parse_lines(lines, id_field).where(F.col("problem").isNull()).drop("problem")


def require_valid(parsed: DataFrame, what: str = "batch") -> None:
    """Fail when any parsed line has a problem (one small aggregate action)."""
    bad = (
        parsed.where(F.col("problem").isNotNull())
        .groupBy("problem")
        .agg(F.count("*").alias("n"), F.min(F.struct("file_name", "line_no")).alias("first"))
        .collect()
    )
    if bad:
        detail = ", ".join(
            f"{r['n']} {r['problem']} (first {r['first']['file_name']}:{r['first']['line_no']})"
            for r in bad
        )
        raise InvalidBatchError(f"{what} has invalid lines: {detail}")


def arrival_positions(
    lines: DataFrame,
    group_cols: Sequence[str] = (),
    keep: Column | None = None,
    name: str = "pos",
) -> DataFrame:
    """Number lines 1, 2, ... within each group, by file name then line number.

    Only rows where ``keep`` holds are numbered (others get null).  The numbering
    never puts a whole file or group into one task: lines are cut into chunks of
    :data:`CHUNK_LINES` line numbers and shuffled once by chunk; a running count
    over each chunk gives a line its place in the chunk, and the chunk totals
    (taken from the same shuffled data, so the lines are parsed and shuffled
    only once) give each chunk its offset in a small table of one row per chunk.
    """
    group_cols = list(group_cols)
    keep = F.lit(True) if keep is None else keep
    chunk_keys = group_cols + ["file_name", "_chunk"]
    flagged = lines.withColumn("_keep", F.coalesce(keep, F.lit(False)).cast("long")).withColumn(
        "_chunk", F.floor((F.col("line_no") - 1) / CHUNK_LINES)
    )
    within = (
        Window.partitionBy(*chunk_keys)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = flagged.withColumn("_local", F.sum("_keep").over(within))
    counts = local.groupBy(*chunk_keys).agg(F.max("_local").alias("_n"))
    order = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                order.orderBy("file_name", "_chunk").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_n")
    numbered = local.join(offsets, chunk_keys).withColumn(
        name, F.when(F.col("_keep") == 1, F.col("_offset") + F.col("_local"))
    )
    return numbered.drop("_offset", "_keep", "_chunk", "_local")


def read_records(
    lines: DataFrame, files: Sequence[str] | None = None, id_field: str = "id"
) -> DataFrame:
    """Load dump lines as documents in arrival order; fail on any invalid line.

    Returns ``file_name, line_no, seq, key, line, rec, hash`` where ``seq`` is
    the 1-based arrival position over all the given files, ``line`` the text as
    sent and ``rec`` its canonical form.
    """
    if files is not None:
        lines = lines.where(F.col("file_name").isin(list(files)))
    parsed = parse_lines(lines, id_field)
    require_valid(parsed, "load")
    return arrival_positions(parsed.drop("problem"), name="seq").select(
        "file_name", "line_no", "seq", "key", "line", "rec", "hash"
    )


def read_delete_ids(delete_lines: DataFrame) -> DataFrame:
    """Ids of delete lists, one per non-empty line, exactly as sent."""
    return delete_lines.where(F.col("line") != "").select(
        "file_name", "line_no", F.col("line").alias("id")
    )


def key_by_source(line: Column, doc: Column, source: Column, id_fields: dict[str, str]) -> Column:
    """Business key of ``doc`` using the id field configured for its ``source``.

    Sources that are not configured use ``id``.  One branch per distinct field.
    """
    fields = sorted(set(id_fields.values()) | {"id"})
    by_source = F.create_map(*[x for s, f in sorted(id_fields.items()) for x in (F.lit(s), F.lit(f))]) \
        if id_fields else F.create_map().cast("map<string,string>")
    field = F.coalesce(by_source[source], F.lit("id"))
    expr = None
    for f in fields:
        branch = J.exact_key(line, doc, f)
        expr = F.when(field == f, branch) if expr is None else expr.when(field == f, branch)
    return expr


def parse_source_lines(lines: DataFrame, id_fields: dict[str, str], exact: bool = True) -> DataFrame:
    """Like :func:`parse_lines` for lines of many sources (``source`` column required).

    Without ``exact``, which is faster, only ``problem`` is to be relied on.
    """
    wrapped = J.wrapped_parse(F.col("line"), exact)
    doc = F.col("_doc")
    parsed = (
        lines.withColumn("_w", wrapped)
        .withColumn("_doc", J.doc_from_wrapped(F.col("_w")))
        .withColumn("key", key_by_source(F.col("line"), doc, F.col("source"), id_fields))
        .withColumn("problem", J.line_problem(F.col("line"), F.col("_w"), "id", doc))
        .drop("_w")
    )
    problem = F.when(
        F.col("problem").isNotNull() & (F.col("problem") != J.NO_KEY), F.col("problem")
    ).when(F.col("key").isNull(), F.lit(J.NO_KEY))
    parsed = settled(parsed.withColumn("problem", problem), "problem")
    parsed = parsed.withColumn("key", F.when(F.col("problem").isNull(), F.col("key")))
    return with_documents(parsed)
