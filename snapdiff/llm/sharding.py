"""Cut a table into shards of bounded size by extendible hashing.

The directory is indexed by the leading bits of a row's hash.  It starts as one bucket; a bucket
that exceeds the byte limit splits on its next bit, and only that bucket does, until every shard
fits.  Shards therefore differ in depth, and a new row finds its shard from its hash alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.mixing import row_hash
from snapdiff.llm.tables import documents, written

SHARD_BYTES = 64_000_000
#: Levels of the directory that one pass over the hashes decides, and the deepest level.
STEP, DEEPEST = 8, 56


def _lead(key: str, bits: int) -> Column:
    """The first `bits` bits of a 64-bit hash, as a number."""
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")


def shard_directory(keys: DataFrame, limit: int) -> DataFrame:
    """The buckets (depth, prefix, shard_rows, shard_bytes) that rows of `keys` (key, bytes) end in.

    A bucket of one row never splits, nor does one whose rows agree in their first 56 hash bits
    (equal rows); only such buckets can exceed the limit.
    """
    leaves, depth = [], 0
    while depth < DEEPEST:
        low = depth + STEP
        fine = keys.groupBy(_lead("key", low).alias("fine")).agg(
            F.count("*").alias("n"), F.sum("bytes").alias("b")
        )
        sums = (
            fine.withColumn("depth", F.explode(F.sequence(F.lit(depth), F.lit(low))))
            .groupBy("depth", F.expr(f"shiftright(fine, {low} - depth)").alias("prefix"))
            .agg(F.sum("n").alias("shard_rows"), F.sum("b").alias("shard_bytes"))
        )
        fits = (F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1) | (F.col("depth") == DEEPEST)
        sums = written(sums.withColumn("fits", fits), "shard-sums")
        # A bucket exists if the one above it had to split; the first one always exists.
        above = sums.filter(~F.col("fits")).select(
            (F.col("depth") + 1).alias("depth"), F.col("prefix").alias("above")
        )
        born = sums.withColumn("above", F.shiftright("prefix", 1)).join(above, ["depth", "above"], "left_semi")
        if depth == 0:
            born = born.drop("above").unionByName(sums.filter("depth = 0"))
        leaves.append(born.filter("fits").select("depth", "prefix", "shard_rows", "shard_bytes"))
        large = sums.filter(f"not fits and depth = {low}").select("prefix")
        if large.isEmpty():
            break
        keys = keys.join(large, _lead("key", low) == F.col("prefix"), "left_semi")
        depth = low
    return written(reduce(DataFrame.unionByName, leaves), "shard-directory")


def shard_rows(
    df: DataFrame, limit: int = SHARD_BYTES, size: Column | None = None, seed: int = 29
) -> DataFrame:
    """`df` with the shard of each row: `shard` (its hash bits as text), its rows and its bytes.

    The size of a row is that of its `text` unless given; a null counts as 0 bytes.  The hash
    covers all columns, so a frequent value in one of them never fills a shard.  An empty table
    gives an empty result.  Existing columns of the added names are replaced.
    """
    size = F.octet_length("text") if size is None else size
    size = F.coalesce(size.cast("long"), F.lit(0).cast("long"))
    keys = written(df.select(row_hash(df, seed).alias("key"), size.alias("bytes")), "shard-keys")
    directory = shard_directory(keys, limit)
    top = directory.agg(F.min("depth")).first()[0] or 0
    # Every leaf lies at or below level `top`; a row meets the few leaves under its bucket there.
    directory = directory.select(
        F.when(F.lit(top) > 0, F.expr(f"shiftright(prefix, depth - {top})")).otherwise(F.lit(0)).alias("_top"),
        F.col("depth").alias("_depth"),
        F.col("prefix").alias("_prefix"),
        F.expr("lpad(right(bin(prefix), depth), depth, '0')").alias("shard"),
        "shard_rows",
        "shard_bytes",
    )
    rows = df.drop("shard", "shard_rows", "shard_bytes").withColumn("_key", row_hash(df, seed))
    mine = F.expr("_depth = 0 or shiftrightunsigned(_key, 64 - _depth) = _prefix")
    return rows.join(directory, (_lead("_key", top) == F.col("_top")) & mine).drop(
        "_key", "_top", "_depth", "_prefix"
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, at the default limit of text bytes for each shard."""
    return shard_rows(documents(spark, folder)).select(
        "doc_id", F.octet_length("text").alias("n_bytes"), "shard", "shard_rows", "shard_bytes"
    )
