"""How far the sources of each language differ in the terms they use.

Every group of texts (a language and a source) gives each term a share of its own.  A group differs
from another by the sum, over all terms, of the squared difference of their shares relative to the
other's; its typical terms are those whose share exceeds that in the whole language most.

Two groups are compared as sorted arrays of term numbers and counts, one range of numbers at a time,
so that no task ever holds a whole vocabulary.  A galloping search finds the terms that both have;
those that one or both lack have the same price each, so they are counted, not visited.  One pass
prices the pair in both directions.

A term is a run of letters: ASCII ones, lower-cased, and all characters beyond ASCII.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.llm.tables import documents, mapped, ship_package, written

TERM = re.compile(rb"[a-z\x80-\xff]+")
NO_TERM = re.compile(rb"[^A-Za-z\x80-\xff]")
#: Shares are whole numbers, in units of 1 / UNIT.
UNIT = 1_000_000_000
#: Long texts are cut into pieces of about so many bytes, between terms.
PIECE = 1 << 20
#: A task passes its counts on when it has so many.
MOST_COUNTS = 400_000
#: Groups are compared over about so many terms at a time.
RANGE_TERMS = 8192


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, piece by piece."""
    start = 0
    while start < len(text):
        gap = NO_TERM.search(text, start + PIECE)
        end = gap.end() if gap else len(text)
        yield TERM.findall(text[start:end].lower())
        start = end


def count_terms(df: DataFrame, text: str, group: str, source: str) -> DataFrame:
    """(lang, source, term, n, docs): how often each group has each term, and in how many texts."""
    schema = "lang string, source string, term string, n long, docs long"

    def rows(counts: dict[tuple, tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, origin), (n, docs) in counts.items():
            columns = [
                pa.array([lang] * len(n), pa.string()),
                pa.array([origin] * len(n), pa.string()),
                pa.array(list(n), pa.binary()).cast(pa.string()),
                pa.array(list(n.values()), pa.int64()),
                pa.array([docs[term] for term in n], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, tuple[Counter, Counter]] = {}
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            for lang, origin, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
                n, docs = counts.setdefault((lang, origin), (Counter(), Counter()))
                seen: set[bytes] = set()
                for found in terms(value.as_py()):
                    n.update(found)
                    seen.update(found)
                docs.update(seen)
                if sum(len(c) for c, _ in counts.values()) > MOST_COUNTS:
                    yield from rows(counts)
                    counts = {}
        yield from rows(counts)

    ship_package(df.sparkSession)
    given = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (group, source, text)]
    found = df.select(given[0].alias("lang"), given[1].alias("source"), given[2].alias("text")).mapInArrow(run, schema)
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share_sql(count: str, total: str) -> str:
    """SQL for a term's share of a group with `total` occurrences; each of `n_terms` terms counts once more."""
    whole = f"cast({total} + n_terms as decimal(19, 0))"
    return f"1 + cast({count} + 1 as decimal(19, 0)) * cast({UNIT} as decimal(10, 0)) div {whole}"


def shares(counts: np.ndarray, total: int, n_terms: int) -> np.ndarray:
    """Like `share_sql`, three digits at a time so that no number overflows."""
    out, rest = np.zeros(len(counts), np.int64), counts + 1
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total + n_terms)
        out = out * 1000 + digits
    return out + 1


def price(p: np.ndarray | int, q: np.ndarray | int) -> int:
    """How far shares `p` are from `q`, summed."""
    return int(np.sum((p - q) * (p - q) // q))


def gallop(wanted: np.ndarray, held: np.ndarray) -> np.ndarray:
    """For each of `wanted`, how many of `held` are smaller; both are sorted.

    Each search starts where the number would lie if `held` were even, and moves on in doubling
    steps until it has passed the number; only the last step is then searched by halves.
    """
    low = np.arange(len(wanted)) * len(held) // max(len(wanted), 1)
    high, ends = low.copy(), np.concatenate([[-1], held, [np.iinfo(np.int64).max]])
    step = 1
    while (far := ends[low] >= wanted).any():  # ends[i] is the number before place i
        low[far], high[far] = np.maximum(low[far] - step, 0), low[far]
        step *= 2
    step = 1
    while (far := ends[high + 1] < wanted).any():
        low[far], high[far] = high[far] + 1, np.minimum(high[far] + step, len(held))
        step *= 2
    while (wide := low < high).any():
        middle = (low + high) // 2
        less = wide & (ends[middle + 1] < wanted)
        low, high = np.where(less, middle + 1, low), np.where(wide & ~less, middle, high)
    return low


def divergence(a: tuple, b: tuple, n_terms: int, size: int) -> tuple[int, int]:
    """How far group `a` is from `b` and `b` from `a`, over a range of `size` terms.

    Each group has its sorted term numbers, their counts, and its occurrences of all terms.
    """
    if not size:
        return 0, 0
    if len(a[0]) > len(b[0]):
        return divergence(b, a, n_terms, size)[::-1]
    (ids, counts, total), (others, other_counts, other_total) = a, b
    p, q = shares(counts, total, n_terms), shares(other_counts, other_total, n_terms)
    p0, q0 = (int(shares(np.zeros(1, np.int64), t, n_terms)[0]) for t in (total, other_total))
    at = gallop(ids, others)
    common = np.append(others, -1)[at] == ids
    alone = np.ones(len(others), bool)
    alone[at[common]] = False
    absent = size - len(ids) - int(alone.sum())
    priced = [(p[common], q[at[common]]), (p[~common], q0), (p0, q[alone])]
    return (
        sum(price(x, y) for x, y in priced) + absent * price(p0, q0),
        sum(price(y, x) for x, y in priced) + absent * price(q0, p0),
    )


def compare_sources(
    df: DataFrame,
    text: str = "text",
    group: str = "lang",
    source: str = "source",
    min_docs: int = 3,
    top: int = 200,
) -> DataFrame:
    """(lang, source, part, item, value, rank) for each group of texts, that is each `group` and `source`.

    Part `pair` has each other source of the same `group` and how far this one is from it; part
    `term` has the `top` terms that are typical of this source.  Only terms in at least `min_docs`
    texts of their `group` count.  Ranks start with the largest value; ties go by item.

    Null texts, groups and sources count as empty strings.  A group without terms takes part in
    pairs and has no typical terms.  Repeated rows count each time.
    """
    names = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(n) for c, n in ((group, "lang"), (source, "source"))]
    counts = count_terms(df, text, group, source)
    kept = written(
        counts.groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .where(F.col("docs") >= min_docs),
        "terms",
    )
    # Ranges hold about RANGE_TERMS terms each, which are numbered within them.
    ranges = 1 + kept.count() // RANGE_TERMS
    place = F.row_number().over(Window.partitionBy("lang", "range").orderBy("term"))
    numbered = kept.withColumn("range", F.pmod(F.xxhash64("term"), F.lit(ranges))).withColumn("id", place)
    entries = kept.select("lang", "term", "lang_n", F.inline("sources"))

    langs = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    groups = (
        df.select(*names).distinct()
        .join(entries.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .fillna(0, ["total", "n_terms", "lang_total"])
    )
    groups = written(groups, "groups")

    typical = (
        entries.join(groups, ["lang", "source"])
        .withColumn("p", F.expr(share_sql("n", "total")))
        .withColumn("q", F.expr(share_sql("lang_n", "lang_total")))
        .where("p > q")
        .selectExpr("lang", "source", "'term' as part", "term as item", "(p - q) * (p - q) div q as value")
    )

    sizes = numbered.groupBy("lang", "range").agg(F.count("*").alias("size"))
    arrays = (
        numbered.select("lang", "range", "id", F.inline("sources"))
        .groupBy("lang", "range", "source")
        .agg(F.sort_array(F.collect_list(F.struct("id", "n"))).alias("counts"))
    )
    held = (
        groups.join(sizes, "lang", "left")
        .join(arrays, ["lang", "range", "source"], "left")
        .selectExpr("lang", "coalesce(range, -1) as range", "source", "total", "n_terms", "coalesce(size, 0) as size",
                    "coalesce(counts.id, array()) as ids", "coalesce(counts.n, array()) as counts")
    )
    held = written(held, "ranges")
    other = held.select("lang", "range", *(F.col(c).alias(f"other_{c}") for c in ("source", "total", "ids", "counts")))
    pairs = held.join(other, ["lang", "range"]).where("source < other_source")

    def compare(columns: list[pa.Array]) -> dict:
        totals, other_totals, n_terms, sizes = (c.to_pylist() for c in columns[:4])
        arrays = zip(*(map(lambda x: x.values.to_numpy(zero_copy_only=False).astype(np.int64), c) for c in columns[4:]))
        found = [
            divergence((ids, n, total), (others, other_n, other_total), terms_, size)
            for (ids, n, others, other_n), total, other_total, terms_, size in zip(
                arrays, totals, other_totals, n_terms, sizes
            )
        ]
        return {"to_other": [f[0] for f in found], "from_other": [f[1] for f in found]}

    inputs = ["total", "other_total", "n_terms", "size", "ids", "counts", "other_ids", "other_counts"]
    compared = mapped(pairs, [F.col(c) for c in inputs], compare, "to_other long, from_other long", drop=inputs)
    both_ways = "stack(2, source, other_source, to_other, other_source, source, from_other) as (source, item, value)"
    apart = (
        compared.selectExpr("lang", both_ways).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
        .selectExpr("lang", "source", "'pair' as part", "item", "value")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return typical.withColumn("rank", rank).where(F.col("rank") <= top).unionByName(apart.withColumn("rank", rank))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source of `documents` is from the others of its language, and its typical terms."""
    return compare_sources(documents(spark, folder))
