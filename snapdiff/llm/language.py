"""Identify languages by rank-order profiles of character n-grams.

A language's profile ranks the most frequent n-grams (1 to 3 letters, word edges included) of all
its learning texts.  A document is ranked likewise; its distance to a profile sums how far each
n-gram is out of place, and the nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.llm.tables import documents, per_text, ship_package
from snapdiff.llm.text import slices, string_bytes

PROFILE = 300
UNKNOWN = "und"
_LETTERS_END = 0x33480  # no letter lies beyond


@cache
def _letters() -> np.ndarray:
    """The lower-case code point of every letter, and 0 for anything else."""
    out = np.zeros(_LETTERS_END, np.uint32)
    for code in range(_LETTERS_END):
        if (c := chr(code)).isalpha():
            out[code] = ord(c.lower()[0])
    return out


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the texts as numbers, and the first n-gram of each text."""
    data, starts = string_bytes(texts)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    upto = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    starts = upto[starts]
    letters = np.where(points < _LETTERS_END, _letters()[np.minimum(points, _LETTERS_END - 1)], 0)

    # A 0 before each text and after each word; nothing else that isn't a letter stays.
    letters = np.insert(letters, starts[:-1], 0).astype(np.uint64)
    starts = starts + np.arange(len(starts))
    opens = np.zeros(len(letters), bool)
    opens[starts[:-1]] = True
    stay = (letters > 0) | opens
    stay[1:] |= letters[:-1] > 0
    kept = np.concatenate([[0], np.cumsum(stay)])
    letters, starts = letters[stay], kept[starts]

    one = letters
    two = np.zeros_like(one)
    two[1:] = (one[:-1] << np.uint64(18)) | one[1:]
    three = np.zeros_like(one)
    three[2:] = (one[:-2] << np.uint64(36)) | two[2:]
    # An n-gram belongs to a text if all of it does: none reaches over the 0 that opens the text.
    two[starts[starts < len(one)]] = 0
    three[starts[starts < len(one)]] = 0
    after = starts[starts + 1 < len(one)] + 1
    three[after] = 0
    two[(two & np.uint64(0x3FFFF) == 0) & (two >> np.uint64(18) == 0)] = 0
    grams = np.stack([one, two | np.uint64(1 << 62), three | np.uint64(1 << 63)], 1)
    grams[two == 0, 1] = 0
    grams[three == 0, 2] = 0
    return grams.ravel(), 3 * starts


def ranked(grams: np.ndarray, most: int = PROFILE) -> np.ndarray:
    """The most frequent n-grams, most frequent first and the smaller number first among equals."""
    found, counts = np.unique(grams, return_counts=True)
    if len(found) and found[0] == 0:
        found, counts = found[1:], counts[1:]
    return found[np.argsort(-counts, kind="stable")[:most]]


def learn_profiles(df: DataFrame, lang: str = "lang", text: str = "text", most: int = PROFILE) -> dict[str, list[int]]:
    """The n-grams of each language, most frequent first, counted over all rows of `df`.

    Rows without a language or text teach nothing.  `most` rows for each language are collected.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            langs = np.asarray(batch.column(0).to_pylist(), object)
            for row, part in slices(batch.column(1)):
                grams, first = ngrams(part)
                mine = np.repeat(langs[row : row + len(part)], np.diff(first))
                for name in set(langs[row : row + len(part)]):
                    found, counts = np.unique(grams[mine == name], return_counts=True)
                    if name in held:
                        found, where = np.unique(np.concatenate([held[name][0], found]), return_inverse=True)
                        counts = np.bincount(where, np.concatenate([held[name][1], counts])).astype(np.int64)
                    held[name] = found, counts
        for name, (found, counts) in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(found)), pa.array(found.view(np.int64)), pa.array(counts)],
                names=["lang", "gram", "n"],
            )

    ship_package(df.sparkSession)
    rows = df.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counts = rows.mapInArrow(count, "lang string, gram long, n long").filter("gram <> 0")
    # Grams compare as unsigned numbers: negative ones last.
    order = Window.partitionBy("lang").orderBy(F.desc("n"), F.col("gram") < 0, "gram")
    top = (
        counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    )
    profiles: dict[str, list[int]] = {}
    for r in sorted(top.collect(), key=lambda r: (r.lang, r.rank)):
        profiles.setdefault(r.lang, []).append(r.gram)
    return profiles


def identify_languages(
    df: DataFrame, profiles: dict[str, list[int]], text: str = "text", keep: list[str] | None = None, most: int = PROFILE
) -> DataFrame:
    """`df` with `lang_pred`, the language whose profile is nearest to the whole text, and `score`.

    The score is 1 for a text ranked exactly like the profile and 0 for one that shares nothing
    with it.  Texts without a letter, nulls included, get `und` and 0, as do all without profiles.
    Of equally near languages the first in code point order wins.
    """
    names = sorted(profiles)
    known = np.unique(np.array([g for n in names for g in profiles[n]], np.int64).view(np.uint64))
    places = np.full((len(known) + 1, len(names)), -1, np.int64)  # the last row is for unknown n-grams
    for k, name in enumerate(names):
        places[np.searchsorted(known, np.array(profiles[name], np.int64).view(np.uint64)), k] = np.arange(len(profiles[name]))

    def identify(texts: pa.Array) -> dict:
        grams, first = ngrams(texts)
        langs, scores = [], []
        for a, b in zip(first[:-1], first[1:]):
            mine = ranked(grams[a:b], most)
            if not len(mine) or not names:
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            at = np.minimum(np.searchsorted(known, mine), len(known) - 1)
            there = places[np.where(known[at] == mine, at, len(known))]
            out = np.where(there < 0, most, np.abs(there - np.arange(len(mine))[:, None])).sum(0)
            best = int(out.argmin())
            langs.append(names[best])
            scores.append(float(1 - out[best] / (most * len(mine))))
        return {"lang_pred": langs, "score": scores}

    return per_text(df, identify, "lang_pred string, score double", text, keep)


def held_out(key: str = "doc_id") -> Column:
    """True for a third of the documents, which no profile learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; profiles never see the held-out third."""
    docs = documents(spark, folder)
    found = identify_languages(docs, learn_profiles(docs.filter(~held_out())), keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
