"""Mix sources to target weights with exact block quotas for every output shard.

Every source is cut into `blocks` blocks by a hash of its rows.  A source that should contribute
1.4 times its size gives each block once and 0.4 of its blocks a second time.  A splitting tree
deals these block draws to the output shards: at each node a multivariate-hypergeometric draw
decides how many blocks of each source go left, so that every shard has a random but exact quota
of each source, and the quotas add up to the whole mix.  Each shard then takes its quota from the
source's permuted blocks, disjointly, and orders its rows by a hash.

Rows are taken whole.  The blocks that a source gives once more than others are those that together
fill its target best.  What is still open is less than any block left: one of these is split into
PARTS parts by further bits of the hash, and gives as many of them as come closest to the target.

Only sums per source and block reach Spark's driver: `blocks` rows for each source.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.llm.tables import documents, free_name

BLOCKS = 256
PARTS = 4096
SHARDS = 64
MOST = 3.0
WORD = r"[^\x20\x09-\x0D]+"


def capped_targets(sizes: np.ndarray, weights: np.ndarray, most: float = MOST) -> np.ndarray:
    """Shares of the total size by weight; what exceeds `most` times a source's size is reshared."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, open_ = np.zeros(len(sizes)), (weights > 0) & (sizes > 0)
    while open_.any():
        left = sizes.sum() - targets[~open_].sum()
        share = left * weights / weights[open_].sum()
        over = open_ & (share > most * sizes)
        if not over.any():
            targets[open_] = share[open_]
            break
        targets[over] = most * sizes[over]
        open_ &= ~over
    return targets


def split_quotas(counts: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal `counts[s]` draws of each source s to `shards` shards: a (shards, sources) table."""
    if shards == 1:
        return counts[None, :]
    left, total = shards // 2, int(counts.sum())
    taken = rng.multivariate_hypergeometric(counts, total * left // shards, method="marginals")
    return np.vstack(
        [split_quotas(taken, left, rng), split_quotas(counts - taken, shards - left, rng)]
    )


def row_hash(df: DataFrame, seed: int) -> Column:
    """A hash of all columns that can be hashed; equal rows have equal hashes."""
    plain = [F.col(f"`{c}`") for c, kind in df.dtypes if "map<" not in kind and kind != "variant"]
    return F.xxhash64(F.lit(seed), *plain)


def filling_blocks(sizes: np.ndarray, target: float, rng: np.random.Generator, tries: int = 32) -> list[int]:
    """Blocks that together come close to the target from below: the best of several random choices."""
    best, least = [], np.inf
    for _ in range(tries):
        chosen, left = [], target
        for b in rng.permutation(np.flatnonzero(sizes)):
            if sizes[b] <= left:
                chosen.append(int(b))
                left -= sizes[b]
        if left < least:
            best, least = chosen, left
        if least <= target / 1000:
            break
    return best


def last_parts(df: DataFrame, source: Column, size: Column, at: Column, part: Column, ends: list[tuple]) -> dict:
    """How many parts of its last block each source gives.

    `ends` has (source, block, what is left of the target there); `at` and `part` place a row.
    """
    if not ends:
        return {}
    blocks = F.broadcast(df.sparkSession.createDataFrame(ends, "_source string, _block int, _left double"))
    rows = df.join(blocks, source.cast("string").eqNullSafe(F.col("_source")) & (at == F.col("_block")))
    sums = rows.groupBy("_source", "_left", part.alias("part")).agg(F.sum(size).alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("_source").orderBy("part"))  # PARTS rows for each source at most
    best = (
        sums.withColumn("off", F.abs(so_far - F.col("_left")))
        .groupBy("_source", "_left")
        .agg(F.min(F.struct("off", F.col("part") + 1)).alias("best"))
    )
    return {r._source: r.best[1] if r.best[0] < r._left else 0 for r in best.collect()}


def mix_sources(
    df: DataFrame,
    source: str = "source",
    size: Column | None = None,
    weights: dict[str | None, float] | None = None,
    blocks: int = BLOCKS,
    shards: int = SHARDS,
    most: float = MOST,
    seed: int = 17,
) -> DataFrame:
    """Every row of `df` with its source's size and target, and where the mix takes it.

    Adds `size`, `source_size`, `target` and `draws`: an array of (shard, amount, position), one
    entry for each time the mix takes the row.  Rows are taken whole, so `amount` equals `size`.
    Without `weights`, sources weigh 1, 2, 3 and so on again, in code point order, null last.
    A null size counts as 0.  Rows of size 0 and sources of size 0 are never drawn.
    Existing columns of the added names are replaced.
    """
    spark = df.sparkSession
    size = F.regexp_count("text", F.lit(WORD)) if size is None else size
    size = F.coalesce(size.cast("long"), F.lit(0).cast("long"))
    source_of = F.col(f"`{source}`")
    added = ["source_size", "target", "draws"]
    given_columns = df.drop("size", *added)
    hashed = row_hash(given_columns, seed)
    block = F.pmod(hashed, F.lit(blocks)).cast("int")
    part = F.pmod(F.shiftrightunsigned(hashed, 32), F.lit(PARTS)).cast("int")
    sized = df.withColumn("size", size)
    sums = sized.groupBy(source_of.alias("source"), block.alias("block")).agg(F.sum("size").alias("n"))
    found = sums.collect()  # `blocks` rows for each source at most

    names = sorted({r.source for r in found}, key=lambda s: (s is None, s or ""))
    at = {name: i for i, name in enumerate(names)}
    table = np.zeros((len(names), blocks), np.int64)
    for r in found:
        table[at[r.source], r.block] = r.n
    sizes = table.sum(1)
    weigh = [weights.get(n, 0) if weights else 1 + i % 3 for i, n in enumerate(names)]
    targets = capped_targets(sizes, weigh, most)

    rng = np.random.default_rng(seed)
    draws: list[list[tuple[int, int]]] = []  # for each source, (block, parts of it)
    ends = []
    for i in range(len(names)):
        times = int(targets[i] // sizes[i]) if sizes[i] else 0
        left = targets[i] - times * sizes[i]
        chosen = filling_blocks(table[i], left, rng)
        left -= table[i, chosen].sum()
        mine = [(int(b), PARTS) for b in [*np.flatnonzero(table[i])] * times + chosen]
        others = np.setdiff1d(np.flatnonzero(table[i]), chosen)
        if left >= 0.5 and len(others):
            ends.append((names[i], int(others[table[i, others].argmin()]), float(left)))
        draws.append(mine)
    given = last_parts(df, source_of, size, block, part, ends)
    for name, b, _ in ends:
        if given[name]:
            draws[at[name]].append((b, given[name]))
    quotas = split_quotas(np.array([len(d) for d in draws], np.int64), shards, rng) if names else []
    plan = []
    for i, mine in enumerate(draws):
        order = rng.permutation(len(mine))
        shard = np.repeat(np.arange(shards), quotas[:, i])
        by_block: dict[int, list] = {b: [] for b in range(blocks)}
        for k, s in zip(order, shard, strict=True):
            by_block[mine[k][0]].append((int(s), mine[k][1]))
        plan += [(names[i], b, int(sizes[i]), float(targets[i]), d) for b, d in by_block.items()]

    schema = (
        "_source string, _block int, source_size long, target double,"
        " _draws array<struct<shard:int,parts:int>>"
    )
    plan = F.broadcast(spark.createDataFrame(plan, schema))  # `blocks` rows for each source
    # The plan's columns and the helpers take names that no column of the user has.
    own = {name: free_name(df, name) for name in ("_source", "_block", "_draws", "_at", "_part", "_row")}
    plan = plan.withColumnsRenamed(own)
    rows = sized.drop(*added).withColumns({own["_at"]: block, own["_part"]: part})
    same = source_of.cast("string").eqNullSafe(F.col(own["_source"])) & (F.col(own["_at"]) == F.col(own["_block"]))
    drawn = F.filter(own["_draws"], lambda d: (F.col("size") > 0) & (F.col(own["_part"]) < d["parts"]))
    taken = F.transform(
        drawn,
        lambda d: F.struct(
            d["shard"].alias("shard"),
            F.col("size").alias("amount"),
            F.xxhash64(d["shard"], F.col(own["_row"])).alias("position"),
        ),
    )
    return (
        rows.withColumn(own["_row"], row_hash(given_columns, seed + 1))
        .join(plan, same)
        .withColumn("draws", taken)
        .drop(*own.values())
    )


def mixed_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: one row for each draw, with `shard` and `position` in it.

    Sort each shard by `position` to read it.
    """
    draw = free_name(mixed, "_draw")
    return (
        mixed.select("*", F.explode("draws").alias(draw))
        .withColumn("shard", F.col(f"{draw}.shard"))
        .withColumn("position", F.col(f"{draw}.position"))
        .drop(draw, "draws", "size", "source_size", "target")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, and for which shards, at the default weights."""
    mixed = mix_sources(documents(spark, folder))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, d: total + d["amount"])
    return mixed.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), F.col("draws.shard").alias("shards"))
