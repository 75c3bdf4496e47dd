"""Link documents whose sets of word shingles are alike, by a prefix-tree join.

Every document is a set of shingle hashes in one global order: frequent shingles last, else by
hash.  Two sets with a Jaccard similarity of 0.8 or more must share one of their first shingles
(a fifth of each set), so only sets that do are compared.  Sets compared with the same set are
stored in a trie: the overlap along a shared path is counted once, and a branch is left as soon as
its remaining length can't reach the overlap it needs.

Equal sets collapse into one node first.  Nodes that share a frequent shingle are compared block
by block, and only links that connect something new leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.llm.components import components
from snapdiff.llm.tables import documents, per_text, ship_package, summed, written
from snapdiff.llm.text import mix, shingles, slices, words

WIDTH = 5
#: Sets link when PERCENT is at most 100 times their Jaccard similarity.
PERCENT = 80
#: Frequent shingles are told apart by so many counters.
COUNTERS = 1 << 22
#: Sets that share a shingle are compared pair by pair up to so many, and beyond in blocks of BLOCK.
SMALL_RUN, BLOCK = 100, 512


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted hashes."""
    w = words(texts)
    found, first = shingles(w.hashes(), w.first, WIDTH)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        mine = np.sort(found[a:b])
        out.append(mine[np.concatenate([[True], mine[1:] != mine[:-1]])] if b > a else mine)
    return out


def _node(one: np.ndarray) -> int:
    """A name for a set that depends on its members only."""
    return int(mix(np.array([mix(one).sum() + np.uint64(len(one))], np.uint64)).view(np.int64)[0])


def frequent_counters(df: DataFrame, text: str) -> np.ndarray:
    """Which of the COUNTERS counters hold shingles of clearly more texts than the mean counter.

    Counts cover all texts.  They only decide the order of shingles, never whether sets link.
    """

    def count(texts: pa.Array) -> np.ndarray:
        sets = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(texts)])
        return np.bincount((sets % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)

    total = summed(df, count, COUNTERS, text, at_most=255)
    mean = total.mean()
    return total > mean + 6 * np.sqrt(mean) + 8


def first_shingles(df: DataFrame, text: str, frequent: np.ndarray) -> DataFrame:
    """(shingle, node, n) for the first shingles of each set in the global order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal sets of a partition count once
        for batch in batches:
            for _, part in slices(batch.column(0)):
                lead, nodes, sizes = [np.zeros(0, np.uint64)], [], []
                for one in shingle_sets(part):
                    if not len(one) or (node := _node(one)) in seen:
                        continue
                    seen.add(node)
                    late = frequent[(one % np.uint64(COUNTERS)).astype(np.int64)]
                    most = len(one) - -(-PERCENT * len(one) // 100) + 1
                    lead.append(np.concatenate([one[~late], one[late]])[:most])
                    nodes.append(node)
                    sizes.append(len(one))
                many = [len(x) for x in lead[1:]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(lead).view(np.int64)),
                        pa.array(np.repeat(np.array(nodes, np.int64), many)),
                        pa.array(np.repeat(np.array(sizes, np.int32), many)),
                    ],
                    names=["shingle", "node", "n"],
                )

    ship_package(df.sparkSession)
    return df.select(F.col(text).alias("text")).mapInArrow(run, "shingle long, node long, n int")


def shared_shingles(lead: DataFrame) -> DataFrame:
    """The distinct rows of `lead` whose shingle more than one node has."""
    same = Window.partitionBy("shingle")
    several = lead.withColumn("_least", F.min("node").over(same)).withColumn("_most", F.max("node").over(same))
    return several.filter("_least < _most").select("shingle", "node", "n").distinct()


def overlap_enough(n: str, m: str) -> Column:
    """Whether sets of these sizes can be alike at all."""
    return 100 * F.least(n, m) >= PERCENT * F.greatest(n, m)


def alike(probe: np.ndarray, sets: list[bytes]) -> list[bool]:
    """Which of the sets link with the probe.

    `sets` are big-endian shingles in order, so sorting them groups them as a trie does: a set
    shares the path of its common prefix with the one before, and the overlap counted there.
    """
    out = [False] * len(sets)
    before, counted = b"", np.zeros(1, np.int64)  # the path so far, and the overlap after each step
    for i in sorted(range(len(sets)), key=sets.__getitem__):
        path = sets[i]
        shared = min(len(commonprefix([before, path])) // 8, len(counted) - 1)
        mine = np.frombuffer(path, ">u8").astype(np.uint64)
        need = -(-PERCENT * (len(probe) + len(mine)) // (100 + PERCENT))  # of the overlap
        counts, at = [counted[: shared + 1]], shared
        overlap = int(counted[shared])
        while at < len(mine):
            left = len(probe) - (int(np.searchsorted(probe, mine[at - 1], "right")) if at else 0)
            if overlap + min(len(mine) - at, left) < need:
                break  # nothing below this branch can link
            step = mine[at : at + 64]
            hit = np.searchsorted(probe, step)
            found = probe[np.minimum(hit, len(probe) - 1)] == step
            counts.append(overlap + np.cumsum(found))
            overlap, at = int(counts[-1][-1]), at + len(step)
        before, counted = path, np.concatenate(counts)
        out[i] = at == len(mine) and 100 * overlap >= PERCENT * (len(probe) + len(mine) - overlap)
    return out


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose sets link; `sets` has (node, members)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, probes, members = (batch.column(i).to_pylist() for i in range(4))
            groups: dict[int, list[int]] = {}
            for i, node in enumerate(a):
                groups.setdefault(node, []).append(i)
            links = []
            for rows in groups.values():
                probe = np.frombuffer(probes[rows[0]], ">u8").astype(np.uint64)
                links += [i for i, yes in zip(rows, alike(probe, [members[i] for i in rows])) if yes]
            yield pa.RecordBatch.from_arrays(
                [pa.array([a[i] for i in links], pa.int64()), pa.array([b[i] for i in links], pa.int64())], names=["a", "b"]
            )

    both = pairs.join(sets.toDF("b", "members"), "b").join(sets.toDF("a", "probe"), "a")
    return both.select("a", "b", "probe", "members").mapInArrow(run, "a long, b long")


def possible_pairs(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) of nodes that share enough of their first shingles to link.

    Sets of sizes n and m that link share `need` shingles, so each lacks at most the rest of the
    other's; the set whose first shingles end earlier must share all but so many of these.
    """
    other = shared.select("shingle", F.col("node").alias("b"), F.col("n").alias("m"))
    need = F.expr(f"ceil({PERCENT} * (n + m) / {100 + PERCENT}) - ceil({PERCENT} * greatest(n, m) / 100) + 1")
    return (
        shared.withColumnRenamed("node", "a").join(other, "shingle")
        .filter((F.col("a") < F.col("b")) & overlap_enough("n", "m"))
        .groupBy("a", "b", "n", "m").count()
        .filter(F.col("count") >= need).select("a", "b")
    )


def linked_in_blocks(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect the nodes which share a frequent shingle.

    The nodes of a shingle are dealt to blocks, and each pair of blocks is compared in a task of its
    own, where overlaps are counted for all sets at once.  Only links that connect something new
    come back, so no more rows than there are nodes.
    """

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node")
        owner = np.repeat(np.arange(len(rows)), rows["members"].str.len() // 8)
        _, token, many = np.unique(np.frombuffer(b"".join(rows["members"]), ">u8"), return_inverse=True, return_counts=True)
        owner, token = owner[many[token] > 1], token[many[token] > 1]
        _, token = np.unique(token, return_inverse=True)
        overlap = np.zeros((len(rows), len(rows)), np.float32)
        order = np.argsort(token, kind="stable")
        owner, token = owner[order], token[order]
        for low in range(0, int(token.max(initial=-1)) + 1, 4096):
            a, b = np.searchsorted(token, [low, low + 4096])
            part = np.zeros((len(rows), 4096), np.float32)
            part[owner[a:b], token[a:b] - low] = 1
            overlap += part @ part.T
        size = (rows["members"].str.len() // 8).to_numpy()
        linked = 100 * overlap >= PERCENT * (size[:, None] + size[None, :] - overlap)
        group, nodes, links = np.arange(len(rows)), rows["node"].to_numpy(), []
        for i, j in zip(*np.nonzero(np.triu(linked, 1))):
            if group[i] != group[j]:
                links.append((nodes[i], nodes[j]))
                group[group == group[i]] = group[j]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    blocks = F.expr(f"cast(ceil(run / {BLOCK}) as int)")
    mine = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    dealt = (
        shared.withColumn("blocks", blocks).withColumn("mine", mine)
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumns({"low": F.least("mine", "other"), "high": F.greatest("mine", "other")})
    )
    dealt = dealt.join(sets, "node").select("shingle", "low", "high", "node", "members")
    return dealt.groupBy("shingle", "low", "high").applyInPandas(link, "a long, b long").distinct()


def link_texts(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component): sets of linked texts share the smallest key among them.

    Words are lower-cased from A to Z.  A text of fewer than five words is one shingle; a null,
    empty or blank text has none and is linked with nothing.  A null key is never a component's
    name unless all its keys are null.
    """
    df = df.select(F.col(key).alias("_key"), F.col(text).alias("text"))

    def sign(texts: pa.Array) -> dict:
        sets = shingle_sets(texts)
        return {"n_shingles": [len(s) for s in sets], "node": [_node(s) if len(s) else None for s in sets]}

    signed = written(per_text(df, sign, "n_shingles long, node long", keep=["_key"]), "signed")
    lead = first_shingles(df, "text", frequent_counters(df, "text"))
    shared = written(shared_shingles(lead), "shared-shingles")

    runs = shared.groupBy("shingle").agg(F.count("*").alias("run"))
    shared = written(shared.join(runs, "shingle"), "shared-shingles")
    rare, frequent = shared.filter(F.col("run") <= SMALL_RUN), shared.filter(F.col("run") > SMALL_RUN)
    pairs = written(possible_pairs(rare), "pairs")

    # Only nodes that may link need their whole sets; one text stands for each.
    wanted = pairs.select("a").union(pairs.select("b")).union(frequent.select("node")).toDF("node").distinct()
    stands = signed.join(wanted, "node").groupBy("node").agg(F.min("_key").alias("_key"))

    def members(texts: pa.Array) -> dict:
        return {"members": [s.astype(">u8").tobytes() for s in shingle_sets(texts)]}

    # A key can have several texts: those of another node go.  Null keys join nothing, so all their texts come.
    fetched = df.join(stands.select("_key").distinct(), "_key").unionByName(df.filter("_key is null"))
    chosen = per_text(fetched, lambda texts: sign(texts) | members(texts), "n_shingles long, node long, members binary", keep=[])
    sets = written(chosen.select("node", "members").join(wanted, "node").dropDuplicates(["node"]), "shingle-sets")
    links = written(verified(pairs, sets).union(linked_in_blocks(frequent, sets)), "links")

    named = signed.join(components(links), "node", "left").withColumn("_part", F.coalesce("component", "node"))
    least = named.filter("node is not null").groupBy("_part").agg(F.min("_key").alias("_least"))
    return named.join(least, "_part", "left").select(
        F.col("_key").alias(key), "n_shingles", F.coalesce("_least", "_key").alias("component")
    )


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return link_texts(documents(spark, folder)).withColumnRenamed("component", "component_id")
