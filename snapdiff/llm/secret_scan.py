"""Find secrets in texts, also inside URL-escaped, \\u-escaped, base64 and compressed layers.

A text is scanned as it stands.  Whatever in it decodes to readable text joins a worklist as a
further layer; layers are scanned and unwrapped in turn until none yields anything new.  Each
layer carries a map back to the original text, so every finding has a span there.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from snapdiff.llm.tables import documents, per_text

#: For each kind, its pattern, the group that holds the secret and the least length of that.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    # Runs are maximal, so asking for the length at once finds the same spans.
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
KINDS = list(PATTERNS)

_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_LAST_LINE = re.compile(r"\r?\n([A-Za-z0-9+/_-]+={0,2})(?![A-Za-z0-9+/_=-])")
#: Compressed layers are unwrapped and scanned in pieces of about so many bytes, as a few bytes can
#: stand for gigabytes.
PIECE = 1 << 20
#: Where a piece may end: nothing that is searched for or decoded goes on over these.
_BREAK = re.compile(r"""[^A-Za-z0-9+/_.=\-"'\x20:%\\\t\r\n]|(?<![A-Za-z0-9+/_=\r-]{16})\n""")


class Finding(NamedTuple):
    start: int  #: first code point in the original text
    end: int  #: code point after the last
    kind: str
    depth: int  #: layers around the secret; 0 is plain text


@dataclass
class Layer:
    """A text, and for each code point of it the span of the original that it came from."""

    text: str
    starts: np.ndarray | None  # None: the original itself
    ends: np.ndarray | None
    depth: int

    def span(self, start: int, end: int) -> tuple[int, int]:
        if self.starts is None:
            return start, end
        return int(self.starts[start]), int(self.ends[end - 1])


def _unescape(escaped: str) -> str | None:
    if escaped[0] == "%":
        try:
            return bytes.fromhex(escaped.replace("%", "")).decode()
        except UnicodeDecodeError:
            return None
    units = bytes.fromhex(escaped.replace("\\u", ""))
    return units.decode("utf-16-be", "replace")


def _unescaped(layer: Layer) -> Layer | None:
    """The layer with all URL and Unicode escapes resolved, or None if it has none."""
    parts, starts, ends, done = [], [], [], 0

    def add(text: str, a: int, b: int, whole: bool) -> None:
        parts.append(text)
        if whole:  # each code point of it stands for the whole escaped run
            first, last = layer.span(a, b)
            starts.append(np.full(len(text), first))
            ends.append(np.full(len(text), last))
        else:
            starts.append(np.arange(a, b) if layer.starts is None else layer.starts[a:b])
            ends.append(np.arange(a + 1, b + 1) if layer.ends is None else layer.ends[a:b])

    for m in _ESCAPES.finditer(layer.text):
        if decoded := _unescape(m[0]):
            add(layer.text[done : m.start()], done, m.start(), False)
            add(decoded, m.start(), m.end(), True)
            done = m.end()
    if not parts:
        return None
    add(layer.text[done:], done, len(layer.text), False)
    return Layer("".join(parts), np.concatenate(starts), np.concatenate(ends), layer.depth + 1)


def _packed(data: bytes) -> bool:
    """Whether data starts as gzip or zlib data does."""
    return data[:2] == b"\x1f\x8b" or len(data) > 2 and data[0] & 0x0F == 8 and (data[0] << 8 | data[1]) % 31 == 0


def _inflated(packed: Iterable[bytes]) -> Iterator[bytes]:
    """The content of all compressed members in a row, in pieces.

    Fails if the first member is broken; a later broken one, or other data, ends the content.
    """
    member, first, rest = None, True, b""
    for data in packed:
        data, rest, out = rest + data, b"", b""
        while data or len(out) == PIECE:  # a full piece may leave more to come without new data
            if member is None:
                if len(data) < 3:
                    rest = data
                    break
                if not _packed(data):
                    return
                member = zlib.decompressobj(wbits=47)
            try:
                out = member.decompress(data, PIECE)
            except zlib.error:
                if first:
                    raise
                return
            if out:
                yield out
            data = member.unconsumed_tail
            if member.eof:
                data, out, member, first = member.unused_data, b"", None, False


def _unpacked(data: bytes, times: int) -> Iterator[bytes]:
    pieces: Iterator[bytes] = (data[i : i + 65536] for i in range(0, len(data), 65536))
    for _ in range(times):
        pieces = _inflated(pieces)
    return pieces


def _times_packed(data: bytes) -> int:
    """How often data is compressed."""
    times, seen = 0, set()  # compressed data can unwrap to itself
    while _packed(b"".join(piece for piece, _ in zip(_unpacked(data, times), range(3)))):
        digest = hashlib.blake2b(digest_size=16)
        try:
            for piece in _unpacked(data, times + 1):
                digest.update(piece)
        except zlib.error:
            break
        if digest.digest() in seen:
            break
        seen.add(digest.digest())
        times += 1
    return times


def _encoding(pieces: Iterator[bytes]) -> str:
    """How content is written: UTF-16 if it says so or every other byte is null, else UTF-8, else Latin-1."""
    decoder, head = codecs.getincrementaldecoder("utf-8")(), None
    try:
        for piece in pieces:
            if head is None:
                head = piece[:4096]
                if head[:2] in (b"\xff\xfe", b"\xfe\xff"):
                    return "utf-16"
                for encoding, nulls, others in (("utf-16-le", head[1::2], head[::2]), ("utf-16-be", head[::2], head[1::2])):
                    if 2 * nulls.count(0) > len(nulls) > 2 * others.count(0):
                        return encoding
            decoder.decode(piece)
        decoder.decode(b"", True)
    except UnicodeDecodeError:
        return "latin-1"
    return "utf-8"


def _texts(data: bytes, times: int) -> Iterator[str]:
    """The content of data that is compressed so many times: all of it, whatever it holds."""
    decoder = codecs.getincrementaldecoder(_encoding(_unpacked(data, times)))("replace")
    for piece in _unpacked(data, times):
        yield decoder.decode(piece)
    yield decoder.decode(b"", True)


def _whole_pieces(texts: Iterable[str]) -> Iterator[str]:
    """The texts joined and cut again where nothing is open."""
    parts, size, enough = [], 0, PIECE
    for text in texts:
        parts.append(text)
        size += len(text)
        if size >= enough:
            text = "".join(parts)
            cut = max((m.end() for m in _BREAK.finditer(text, max(0, size - 4096))), default=0)
            cut = cut or max((m.end() for m in _BREAK.finditer(text)), default=0)
            if cut:
                yield text[:cut]
            parts, size = [text[cut:]], size - cut
            enough = max(PIECE, 2 * size)
    yield "".join(parts)


def _decoded(run: str) -> Iterator[str] | None:
    """The text that a base64 run stands for, in pieces; None if it can't be base64."""
    plain = run.rstrip("=").replace("-", "+").replace("_", "/")
    if len(plain) % 4 == 1:
        return None
    try:
        data = base64.b64decode(plain + "=" * (-len(plain) % 4))
    except binascii.Error:
        return None
    times = _times_packed(data)
    return _whole_pieces(_texts(data, times)) if times else iter(["".join(_texts(data, 0))])


def _base64_runs(text: str) -> Iterator[tuple[int, int, Iterator[str]]]:
    """Start, end and content of each base64 run: every line alone, and lines of equal width joined."""
    lines: list[re.Match] = []

    def joined() -> Iterator[tuple[int, int, Iterator[str]]]:
        if not lines:
            return
        full, width = "".join(m[0] for m in lines), len(lines[0][0])
        last = _LAST_LINE.match(text, lines[-1].end())
        # The line after the full ones may be the run's end or already something else.
        if last and len(last[1]) < width and full[-1] != "=" and (inner := _decoded(full + last[1])):
            yield lines[0].start(), last.end(), inner
        elif len(lines) > 1 and (inner := _decoded(full)):
            yield lines[0].start(), lines[-1].end(), inner

    for m in _BASE64.finditer(text):
        if inner := _decoded(m[0]):
            yield *m.span(), inner
        if lines and not (
            text[lines[-1].end() : m.start()] in ("\n", "\r\n") and len(m[0]) == len(lines[0][0]) and lines[-1][0][-1] != "="
        ):
            yield from joined()
            lines.clear()
        lines.append(m)
    yield from joined()


def _below(layer: Layer) -> Iterator[Layer]:
    """The layers that a layer's text holds."""
    for start, end, pieces in _base64_runs(layer.text):
        a, b = layer.span(start, end)
        for inner in pieces:
            if inner:
                yield Layer(inner, np.full(len(inner), a), np.full(len(inner), b), layer.depth + 1)
    if ("%" in layer.text or "\\u" in layer.text) and (plain := _unescaped(layer)):
        yield plain


def find_secrets(text: str) -> list[Finding]:
    """All secrets in a text, in order of start and then kind, each span and kind once."""
    found: dict[tuple[int, int, str], int] = {}
    work, seen = [iter([Layer(text, None, None, 0)])], {}
    while work:
        if (layer := next(work[-1], None)) is None:
            work.pop()
            continue
        if layer.starts is not None:
            # The same text at the same place again: a cycle, or the same layer reached by two ways.
            digest = hashlib.blake2b(layer.text.encode("utf-8", "surrogatepass"), digest_size=16).digest()
            mark = digest, int(layer.starts[0]), int(layer.ends[-1])
            if seen.get(mark, layer.depth + 1) <= layer.depth:
                continue
            seen[mark] = layer.depth
        for kind, (pattern, group, least) in PATTERNS.items():
            for m in pattern.finditer(layer.text):
                if m.end(group) - m.start(group) >= least:
                    span = *layer.span(*m.span()), kind
                    found[span] = min(found.get(span, layer.depth), layer.depth)
        work.append(_below(layer))
    return sorted(
        (Finding(a, b, kind, depth) for (a, b, kind), depth in found.items()),
        key=lambda f: (f.start, KINDS.index(f.kind), f.end),
    )


def scan_texts(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`df` with `secrets`: an array of (kind, start, end, depth) for each whole text.

    Positions are code points of the text, the end exclusive; null and empty texts have none.
    """

    def scan(texts: pa.Array) -> dict:
        return {
            "secrets": [
                [{"kind": f.kind, "start": f.start, "end": f.end, "depth": f.depth} for f in find_secrets(t or "")]
                for t in texts.to_pylist()
            ]
        }

    return per_text(df, scan, "secrets array<struct<kind:string,start:int,end:int,depth:int>>", text, keep)


SPAN_TEXT = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document: how many of each kind in plain text, and all spans."""
    found = scan_texts(documents(spark, folder), keep=["doc_id"])
    plain = found.selectExpr("doc_id", "secrets", "filter(secrets, s -> s.depth = 0) as plain")
    return plain.selectExpr(
        "doc_id",
        *(f"cast(size(filter(plain, s -> s.kind = '{kind}')) as long) as n_{kind}" for kind in KINDS),
        f"sha2({SPAN_TEXT.format('plain')}, 256) as base_sha256",
        f"{SPAN_TEXT.format('secrets')} as spans",
    )
