"""Drop lines that many documents share, such as menus, notices and licences.

Which lines the documents hold is kept in *runs*: tables of line hashes, each sorted within the same
buckets.  Every batch of documents adds a run of its own.  Once a level has two runs they are merged
into one run of the next level, so few runs ever exist and each line is rewritten rarely.  As all
runs lie in the same buckets, they are merged where they lie, without a shuffle.

The lines of a batch are then anti-joined with the runs: those that too many documents hold, and
that another document keeps, drop out.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.tables import documents, free_name, mapped, written
from snapdiff.plans.storage import checkpoint_root

#: A bucket holds about so many distinct lines.
BUCKET_LINES = 4_000_000
#: Documents are added in so many batches.
BATCHES = 4
SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The hash of a line without white space at its ends and with A-Z in lower case; None if short."""
    line = line.strip(SPACE)
    if len(line) < min_chars or not line.isascii() and len(line.decode(errors="replace")) < min_chars:
        return None
    return hashlib.md5(line.lower()).digest()


class LineRuns:
    """Which lines documents hold, in levelled sorted runs of (hash, docs, holder).

    `docs` counts the documents with a line, and `holder` is the largest key among them.
    """

    def __init__(self, spark: SparkSession, buckets: int):
        self.spark, self.buckets = spark, buckets
        self.levels: list[list[str]] = []

    def _write(self, rows: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        run = rows.write.bucketBy(self.buckets, "hash").sortBy("hash")
        run.option("path", f"{checkpoint_root(self.spark)}/{name}").saveAsTable(name)
        return name

    def _merged(self, runs: list[str]) -> DataFrame:
        """All lines of some runs: two runs at a time, merged where they lie."""

        def merge(a: DataFrame, b: DataFrame) -> DataFrame:
            return a.join(b.toDF("hash", "more", "other"), "hash", "full").select(
                "hash",
                (F.coalesce("docs", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("docs"),
                F.greatest("holder", "other").alias("holder"),
            )

        return reduce(merge, (self.spark.table(name) for name in runs))

    def add(self, lines: DataFrame) -> None:
        """Add the lines of a batch, given as (key, hashes) with each line once per document."""
        held = lines.select("key", F.explode("hashes").alias("hash")).groupBy("hash")
        held = held.agg(F.count("*").alias("docs"), F.max("key").alias("holder"))
        run = self._write(held.repartition(self.buckets, "hash"))
        for level in self.levels:
            if not level:
                level.append(run)
                return
            run = self._write(self._merged([level.pop(), run]))
        self.levels.append([run])

    def known(self) -> DataFrame:
        """(hash, docs, holder) of all lines added so far."""
        runs = [name for level in self.levels for name in level]
        return self._merged(runs)

    def kept(self, lines: DataFrame, min_docs: int) -> DataFrame:
        """(key, hash) of the given lines less those in `min_docs` documents, which only their holder keeps.

        Lines in more than one of 10,000 cases are looked up first, in a table that can't have over
        10,000 rows; what is left has no hash that is frequent enough to burden one task.
        """
        cases = self.known().agg(F.sum("docs")).first()[0] or 0
        repeated = self.known().where(F.col("docs") >= min_docs)
        frequent = F.col("docs") * 10_000 > cases
        left = lines.select("key", F.explode("hashes").alias("hash"))
        for runs in (F.broadcast(repeated.where(frequent)), repeated.where(~frequent)):
            elsewhere = (left["hash"] == runs["hash"]) & ~left["key"].eqNullSafe(runs["holder"])
            left = left.join(runs, elsewhere, "left_anti")
        return left


def line_hashes(df: DataFrame, key: str, text: str, min_chars: int) -> DataFrame:
    """(key, hashes) of each row: its distinct lines of at least `min_chars` characters."""

    def run(columns: list[pa.Array]) -> dict:
        texts = columns[0].cast(pa.binary()).to_pylist()
        found = ({line_key(line, min_chars) for line in (t or b"").split(b"\n")} for t in texts)
        return {"hashes": [list(keys - {None}) for keys in found]}

    rows = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    return mapped(rows, [F.col("text")], run, "hashes array<binary>", drop=["text"])


def drop_repeated_lines(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_docs: int = 5,
    min_chars: int = 40,
    batches: int = BATCHES,
) -> DataFrame:
    """`df` with `kept_text`, `n_lines` and `n_dropped`: texts without the lines that others hold too.

    Lines of at least `min_chars` characters that occur in at least `min_docs` rows stay only in the
    row with the largest key that has them, there each time they occur.  Null and empty texts are one
    empty line.  Rows that share a key keep the same lines; a null key is smaller than all others.
    """
    found = line_hashes(df, key, text, min_chars)
    found = written(found.withColumn("batch", F.pmod(F.xxhash64("key"), F.lit(batches))), "lines", "batch")
    n = found.agg(F.sum(F.size("hashes"))).first()[0] or 0
    runs = LineRuns(df.sparkSession, buckets=8 + n // BUCKET_LINES)
    for batch in range(batches):
        runs.add(found.where(F.col("batch") == batch))

    kept = runs.kept(found, min_docs).distinct().groupBy("key").agg(F.collect_list("hash").alias("hashes"))
    of_row, hashes = free_name(df, "kept_key"), free_name(df, "kept_hashes")
    kept = kept.select(F.col("key").alias(of_row), F.col("hashes").alias(hashes))
    rows = df.join(kept, df[f"`{key}`"].eqNullSafe(kept[of_row]), "left")

    def clean(columns: list[pa.Array]) -> dict:
        out = {"kept_text": [], "n_lines": [], "n_dropped": []}
        for value, stay in zip(columns[0].cast(pa.binary()).to_pylist(), columns[1].to_pylist()):
            lines, stay = (value or b"").split(b"\n"), {None, *(stay or [])}
            left = [line for line in lines if line_key(line, min_chars) in stay]
            out["kept_text"].append(b"\n".join(left).decode())
            out["n_lines"].append(len(lines))
            out["n_dropped"].append(len(lines) - len(left))
        return out

    added = "kept_text string, n_lines long, n_dropped long"
    return mapped(rows, [F.col(f"`{text}`"), F.col(hashes)], clean, added, drop=[of_row, hashes])


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses as others hold them too, and a digest of the text that stays."""
    rows = drop_repeated_lines(documents(spark, folder).select("doc_id", "text"))
    return rows.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
