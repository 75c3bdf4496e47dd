"""Fill-in-middle examples: texts reordered so that a model learns to write what is missing.

Texts are kept as *frames*: independently compressed pieces, each with the number of units and
characters before it.  A cut at any unit is found by unpacking one frame; all the others are moved
as they are, still compressed.  Whole texts are read by streaming their frames in order, one
unpacked frame at a time.

A unit is a word with the white space before it; white space at the end of a text is a unit too.
Marks such as `<P>` hold no white space, so none ever crosses the end of a frame.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.tables import documents, mapped
from snapdiff.llm.text import IS_SPACE

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = re.compile(b"(<[PSM]>)")
#: A frame ends with the unit in which it reaches so many bytes.
FRAME_BYTES = 1 << 14
LEVEL = 3
FRAMES = "array<struct<units_before:long,chars_before:long,marked:boolean,data:binary>>"


@dataclass
class Frames:
    """One text as frames; `units` and `chars` count what precedes each frame, then the whole text."""

    data: list[bytes]
    units: list[int]
    chars: list[int]

    def cut(self, unit: int) -> tuple[int, bytes, bytes]:
        """The frame that holds the cut before `unit`, and its unpacked parts on both sides."""
        at = max(0, min(bisect_right(self.units, unit), len(self.data)) - 1)
        text = unpack(self.data[at])
        ends = unit_ends(text)
        end = ends[unit - self.units[at] - 1] if unit > self.units[at] else 0
        return at, text[:end], text[end:]


def pack(text: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=LEVEL).compress(text)


def unpack(frame: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(frame)


def characters(text: bytes) -> int:
    """Code points of UTF-8 text: its bytes other than continuation bytes."""
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def unit_ends(text: bytes) -> np.ndarray:
    """The byte after each unit."""
    space = IS_SPACE[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(text)) if text else ends


def frames_of(text: bytes, size: int = FRAME_BYTES) -> tuple[Frames, list[bool]]:
    """The frames of a text, and which of them hold a mark; an empty text has none."""
    ends = unit_ends(text)
    frames, marked, unit, start = Frames([], [0], [0]), [], 0, 0
    while start < len(text):
        unit = min(int(np.searchsorted(ends, start + size)) + 1, len(ends))
        piece, start = text[start : ends[unit - 1]], int(ends[unit - 1])
        frames.data.append(pack(piece))
        frames.units.append(unit)
        frames.chars.append(frames.chars[-1] + characters(piece))
        marked.append(bool(MARKS.search(piece)))
    return frames, marked


def between(frames: Frames, first: tuple[int, bytes, bytes], last: tuple[int, bytes, bytes]) -> list[bytes]:
    """Frames of the text from cut `first` to cut `last`; only those that a cut divides are packed anew."""
    (low, left, right), (high, head, tail) = first, last
    if low == high:
        return [pack(right[: len(right) - len(tail)])]
    start = pack(right) if left else frames.data[low]
    return [start, *frames.data[low + 1 : high], pack(head) if tail else frames.data[high]]


def reordered(frames: Frames, a: int, b: int, form: str) -> tuple[list[bytes], int, int]:
    """The text cut before the units `a` <= `b`, in order of `form`, and the characters of prefix and middle."""
    start, low, high, end = (frames.cut(unit) for unit in (0, a, b, frames.units[-1]))
    prefix, middle, suffix = between(frames, start, low), between(frames, low, high), between(frames, high, end)
    before = [frames.chars[at] + characters(left) for at, left, _ in (low, high)]
    p, s, m = ([pack(mark)] for mark in (PREFIX, SUFFIX, MIDDLE))
    ordered = s + suffix + p + prefix + m + middle if form == "spm" else p + prefix + s + suffix + m + middle
    return ordered, before[0], before[1] - before[0]


def with_frames(df: DataFrame, text: str = "text", size: int = FRAME_BYTES) -> DataFrame:
    """`df` with `frames` and `n_units` in place of its texts; null counts as empty and has no frame."""

    def run(columns: list[pa.Array]) -> dict:
        out, counts = [], []
        for value in columns[0].cast(pa.binary()).to_pylist():
            frames, marked = frames_of(value or b"", size)
            counts.append(frames.units[-1])
            out.append(
                [
                    {"units_before": u, "chars_before": c, "marked": m, "data": d}
                    for u, c, m, d in zip(frames.units, frames.chars, marked, frames.data)
                ]
            )
        return {"frames": out, "n_units": counts}

    return mapped(df, [F.col(f"`{text}`")], run, f"frames {FRAMES}, n_units long", drop=[text])


def dealt(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 for each key: the first 8-digit groups of a seeded SHA-256."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(
    df: DataFrame,
    key: str = "doc_id",
    seed: int = 42,
    share: int = 50,
    suffix_first: int = 80,
) -> DataFrame:
    """Reorder the framed texts of `df` (see `with_frames`) as prefix, suffix and middle.

    Of each 100 texts about `share` are reordered, of these about `suffix_first` with the suffix
    ahead (`spm`, else `psm`).  Empty texts and those that hold a mark stay `plain`.  Two numbers
    drawn from `seed` and the row's `key` choose the cuts, so reruns agree; null keys count as empty.

    Adds `form`, `prefix_chars`, `middle_chars` (null if plain) and `output`: the frames of the new
    text, in order.  Existing columns of those names are replaced.
    """
    h1, h2, h3, h4 = dealt(F.col(f"`{key}`"), seed)
    units = F.col("n_units") + 1
    plain = (F.size("frames") == 0) | F.exists("frames", lambda f: f["marked"]) | (h3 % 100 >= share)
    form = F.when(plain, "plain").when(h4 % 100 < suffix_first, "spm").otherwise("psm")
    cuts = [F.least(h1 % units, h2 % units), F.greatest(h1 % units, h2 % units)]

    def run(columns: list[pa.Array]) -> dict:
        found = {"form": columns[1], "prefix_chars": [], "middle_chars": [], "output": []}
        for framed, kind, a, b, n in zip(*(c.to_pylist() for c in columns)):
            data, before, middle = [f["data"] for f in framed], None, None
            if kind != "plain":
                ends = [f["units_before"] for f in framed] + [n], [f["chars_before"] for f in framed]
                data, before, middle = reordered(Frames(data, *ends), a, b, kind)
            found["prefix_chars"].append(before)
            found["middle_chars"].append(middle)
            found["output"].append(data)
        return found

    added = "form string, prefix_chars long, middle_chars long, output array<binary>"
    return mapped(df, [F.col("frames"), form, *cuts, F.col("n_units")], run, added)


def streamed(frames: Iterable[bytes]) -> Iterator[bytes]:
    """The text that frames hold, one unpacked frame after the other."""
    return map(unpack, frames)


def restored(frames: Iterable[bytes], form: str) -> Iterator[bytes]:
    """The original text of an output, found by its marks alone; plain ones are as they were."""
    if form == "plain":
        yield from streamed(frames)
        return
    parts: dict[bytes, list[bytes]] = {PREFIX: [], MIDDLE: [], SUFFIX: []}
    now: list[bytes] = []
    for frame in frames:
        for piece in MARKS.split(unpack(frame)):
            if piece in parts:
                now = parts[piece]
            else:
                now.append(pack(piece))
    for part in parts.values():
        yield from streamed(part)


def sha256_of(pieces: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for piece in pieces:
        digest.update(piece)
    return digest.hexdigest()


def with_digests(df: DataFrame) -> DataFrame:
    """`df` with the SHA-256 of each output's text and of the text restored from it, for `output`."""

    def run(columns: list[pa.Array]) -> dict:
        rows = list(zip(*(c.to_pylist() for c in columns)))
        return {
            "output_sha256": [sha256_of(streamed(frames)) for frames, _ in rows],
            "restored_sha256": [sha256_of(restored(frames, form)) for frames, form in rows],
        }

    added = "output_sha256 string, restored_sha256 string"
    return mapped(df, [F.col("output"), F.col("form")], run, added, drop=["output"])


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is reordered as a fill-in-middle example, with digests of both texts."""
    framed = with_frames(documents(spark, folder).select("doc_id", "text"))
    found = with_digests(fill_in_middle(framed).drop("frames"))
    return found.withColumnRenamed("n_units", "n")
