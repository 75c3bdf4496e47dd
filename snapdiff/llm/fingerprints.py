"""Fingerprint texts by locally consistent parsing.

A text is cut into phrases where a rule on the nearby characters says so, and each phrase gets a
name that depends on its content.  The names are cut into phrases again, level by level, until one
is left.  As every cut depends on a few neighbours only, two texts that share a long passage name
its inner phrases alike on every level, wherever the passage stands.  The rule is deterministic
coin tossing: a symbol is relabelled by the lowest bit in which it differs from its left
neighbour, which after three turns leaves labels below 8; their local maxima open a phrase.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from snapdiff.llm.tables import documents, per_text, ship_package
from snapdiff.llm.text import mix, slices

#: A fingerprint holds the smallest so many of a text's phrase names, 8 hex digits each.
NAMES = 64
#: Phrases count from this level on; a level's phrases are two to three times as long as the last's.
FROM_LEVEL = 1
_STEP = np.uint64(0x9E3779B97F4A7C15 | 1)


def _tossed(symbols: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Twice the place of the lowest bit in which a symbol differs from its left one, plus that bit."""
    lowest = (symbols ^ left) & -(symbols ^ left)
    place = np.where(lowest > 0, np.log2(np.maximum(lowest, 1)), 0).astype(np.int64)
    return (2 * place + (symbols >> place & 1)).astype(np.uint8)


#: The place of the lowest bit of each 16-bit number, and the toss for each pair of labels below 64.
_LOWEST = _tossed(np.arange(1 << 16), np.zeros(1 << 16, np.int64)) >> 1
_PAIRS = _tossed(np.arange(1 << 12) & 63, np.arange(1 << 12) >> 6)


def _labels(symbols: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Labels below 8 by three turns of coin tossing on the symbols' lowest 16 bits."""
    low = symbols.astype(np.uint16)
    differs = np.zeros_like(low)
    np.bitwise_xor(low[1:], low[:-1], out=differs[1:])
    differs[opens] = 0
    place = _LOWEST[differs]
    labels = 2 * place + (low >> place & 1).astype(np.uint8)
    for _ in range(2):
        pair = labels.astype(np.uint16)
        pair[1:] |= labels[:-1].astype(np.uint16) << 6
        pair[opens] = labels[opens] * np.uint16(65)  # nothing on the left: the same label
        labels = _PAIRS[pair]
    return labels


def _phrases(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where phrases start: runs of a symbol stay together, and each text starts a phrase."""
    n = len(symbols)
    opens = first[:-1][np.diff(first) > 0]
    new = np.ones(n, bool)
    new[1:] = symbols[1:] != symbols[:-1]
    new[opens] = True
    heads = np.flatnonzero(new)  # one for each run
    at = np.searchsorted(heads, opens)
    labels = _labels(symbols[heads], at)
    higher = np.zeros(len(heads), bool)
    higher[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] >= labels[2:])
    # Neither the second run of a text opens a phrase nor its last: the next text has no say.
    higher[at[at + 1 < len(heads)] + 1] = False
    higher[np.concatenate([at[1:], [len(heads)]]) - 1] = False
    higher[at] = True
    return heads[higher]


def phrase_names(points: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each level the names of all phrases, and each text's first phrase."""
    symbols = mix(points.astype(np.uint64) + np.uint64(1))
    while len(symbols):
        starts = _phrases(symbols, first)
        ends = np.concatenate([starts[1:], [len(symbols)]])
        # A phrase's name hashes its symbols in order: a sum of them times powers of a constant.
        size = ends - starts
        place = np.arange(len(symbols), dtype=np.int32) - np.repeat(starts.astype(np.int32), size)
        powers = np.multiply.accumulate(np.full(int(size.max()), _STEP))
        symbols = mix(np.add.reduceat(symbols * powers[place], starts) + size.astype(np.uint64))
        first = np.searchsorted(starts, first)
        yield symbols, first
        if len(symbols) == np.count_nonzero(np.diff(first)):
            return


def fingerprints(texts: list[str], names: int = NAMES) -> list[str]:
    """The fingerprint of each text: the smallest names of its phrases, as hex digits.

    The name of the whole text counts too, so texts too short for phrases of `FROM_LEVEL` have a
    fingerprint; that of an empty text is empty.
    """
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    found: list[list[np.ndarray]] = [[] for _ in texts]
    open_ = np.diff(first) > 0
    for level, (symbols, at) in enumerate(phrase_names(points, first)):
        count = np.diff(at)
        for i in np.flatnonzero(open_ & ((level >= FROM_LEVEL) | (count == 1))):
            found[i].append(symbols[at[i] : at[i + 1]])
        open_ &= count > 1  # a text that is one phrase is done
    out = []
    for mine in found:
        smallest = np.sort(np.concatenate(mine) >> np.uint64(32)) if mine else np.zeros(0, np.uint64)
        smallest = smallest[np.diff(smallest, prepend=np.uint64(1 << 63)) != 0][:names]
        out.append(smallest.astype(">u4").tobytes().hex())
    return out


def likeness(a: str, b: str, names: int = NAMES) -> float:
    """Which share of two texts' phrases is common, estimated from their fingerprints (0 to 1)."""
    if a == b:
        return 1.0
    x, y = ({f[i : i + 8] for i in range(0, len(f), 8)} for f in (a, b))
    smallest = sorted(x | y)[: min(names, max(len(x), len(y)))]
    common = sum(1 for name in smallest if name in x and name in y) / len(smallest)
    return 2 * common / (1 + common)


def fingerprint_texts(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`df` with the `fingerprint` of each whole text; null counts as empty."""

    def run(texts: pa.Array) -> dict:
        return {"fingerprint": fingerprints([t or "" for t in texts.to_pylist()])}

    return per_text(df, run, "fingerprint string", text, keep)


#: About so many rows are put in order together.
RANGE_ROWS = 2_000


def in_descending_order(df: DataFrame, key: str, rows: int = RANGE_ROWS) -> DataFrame:
    """`df` dealt out so that each row is followed by the row of the next smaller key.

    Adds `range` and `echo`.  Rows of a range lie in one partition, sorted; after them comes, as an
    echo, a copy of the row that follows them in the next range, and after the last range the very
    first row.  Nulls count as the smallest key, and equal keys are ordered by all their columns.
    """
    plain = [c for c, kind in df.dtypes if c != key and "map<" not in kind and kind != "variant"]
    n = df.count()
    parts = max(2, -(-n // rows))
    cuts = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.2 / parts) if n else []
    cuts = [-float("inf"), *sorted({*cuts, 0.0}), float("inf")]
    place = Bucketizer(splits=cuts, inputCol="_key", outputCol="range", handleInvalid="keep")
    # A null lies below all numbers; the smallest double stands for it.
    placed = place.transform(df.withColumn("_key", F.coalesce(F.col(key).cast("double"), F.lit(-1.7e308)))).drop("_key")
    heads = placed.groupBy("range").agg(F.max(key).alias("head")).orderBy(F.desc("range")).collect()
    before = [heads[-1].range, *(h.range for h in heads)] if heads else []  # heads: a row for each range
    to = df.sparkSession.createDataFrame(
        [(h.range, h.head, b) for h, b in zip(heads, before)], f"_range double, _head {dict(df.dtypes)[key]}, _to double"
    )
    placed = placed.join(F.broadcast(to), (F.col("range") == F.col("_range")) & F.col(key).eqNullSafe(F.col("_head")), "left")
    stay = F.struct(F.col("range"), F.lit(False).alias("echo"))
    move = F.struct(F.col("_to").alias("range"), F.lit(True).alias("echo"))
    spots = F.when(F.col("_to").isNull(), F.array(stay)).otherwise(F.array(stay, move))
    return (
        placed.withColumn("_spot", F.explode(spots))
        .select(*df.columns, "_spot.range", "_spot.echo")
        .repartition("range")
        .sortWithinPartitions(F.desc("range"), "echo", F.desc(key), *plain)
    )


def compare_with_edits(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text, of an edited text, and how like they are.

    The edited text ends in the start of the next row's text (by descending key, the first row
    after the last) instead of its own last third.
    """
    kind = df.schema[key].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the row before the next slice: key, text, range, echo, fingerprint
        for batch in batches:
            for row, part in slices(batch.column(1)):
                size = len(part)
                keys, ranges, echoes = (batch.column(i).slice(row, size).to_pylist() for i in (0, 2, 3))
                texts = [t or "" for t in part.to_pylist()]
                rows = [*([last] if last else []), *zip(keys, texts, ranges, echoes, fingerprints(texts))]
                last = rows[-1]
                # Nothing follows an echo, and each other row is followed by one of its range.
                pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[3]]
                edited = [a[1][: len(a[1]) - len(a[1]) // 3] + b[1][: len(a[1]) // 3] for a, b in pairs]
                prints = fingerprints(edited)
                columns = [
                    pa.array([a[0] for a, _ in pairs], to_arrow_type(kind)),
                    pa.array([len(a[1]) for a, _ in pairs], pa.int64()),
                    pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
                    pa.array([a[4] for a, _ in pairs], pa.string()),
                    pa.array(prints, pa.string()),
                    pa.array([likeness(a[4], p) for (a, _), p in zip(pairs, prints)], pa.float64()),
                    pa.array([likeness(a[4], b[4]) for a, b in pairs], pa.float64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    added = StructType.fromDDL(
        "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double"
    )
    schema = StructType([StructField(key, kind), *added])
    ship_package(df.sparkSession)
    return in_descending_order(df.select(key, text), key).mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document, and how it changes when the last third is replaced."""
    return compare_with_edits(documents(spark, folder))
