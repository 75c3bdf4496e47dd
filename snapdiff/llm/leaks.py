"""Find benchmark texts, also reworded ones, in documents by latent semantic retrieval.

Passages are weighted by TF-IDF and projected on the leading factors of a randomised singular value
decomposition over all passages of the corpus and the benchmark.  Each benchmark text is compared
there with overlapping passages of about its own length, and those near it are candidates.  A
candidate is a leak if its longest common subsequence of words with the benchmark text is long
enough, and if some of the words that matter for the answer, the rarest ones, are there too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm.tables import documents, per_text, summed
from snapdiff.llm.text import IS_MARK, Words, words

#: Length of the passages from which the factors are learned.
PASSAGE_WORDS = 32
#: Benchmark texts up to so many times as long as each other share their passages, and each passage
#: starts about a STEPS-th of its length after the one before it.
SPREAD, STEPS = 1.4, 4
FEATURES, FACTORS = 1 << 14, 32
#: Least cosine of a candidate, least share of a benchmark text's words found in order, and of its
#: rarest quarter found at all.
NEAR, IN_ORDER, ANSWER = 0.6, 0.6, 1 / 3
#: Shorter texts need a greater share in order, up to all words, as a few words often recur by chance.
SURE_WORDS = 16
#: Passages times benchmark texts that are compared at once.
AT_ONCE = 1 << 21
#: The benchmark is sent to all tasks, so it must not be larger than this.
MOST_ITEMS = 200_000


@dataclass
class Index:
    """The benchmark in the latent space."""

    keys: list
    tokens: list[np.ndarray]  #: the word hashes of each benchmark text
    rare: list[set[int]]  #: those that matter for the answer
    factors: np.ndarray  #: (features, factors), weighted by inverse document frequency
    items: np.ndarray  #: (factors, benchmark texts), of length 1


def _read(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of the texts in lower case, their hashes and their features."""
    w = words(pc.utf8_lower(texts), lower=False, space=IS_MARK)
    hashes = w.hashes()
    return w, hashes, (hashes >> np.uint64(50)).astype(np.int64)


def _blocks(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every block of `size` words, and the first block of every text."""
    blocks = -(-np.diff(first) // size)
    at = np.concatenate([[0], np.cumsum(blocks)])
    return np.repeat(first[:-1] - size * at[:-1], blocks) + size * np.arange(at[-1]), at


def passage_frequencies(df: DataFrame, text: str) -> np.ndarray:
    """How many passages have each feature; the last number is that of all passages."""

    def count(texts: pa.Array) -> np.ndarray:
        w, _, feature = _read(texts)
        starts, _ = _blocks(w.first, PASSAGE_WORDS)
        passage = np.zeros(len(feature), np.int64)
        passage[starts] = 1
        key = np.sort(np.cumsum(passage) * FEATURES + feature)
        once = key[np.concatenate([[True], key[1:] != key[:-1]])] if len(key) else key
        return np.append(np.bincount(once % FEATURES, minlength=FEATURES), len(starts))

    return summed(df, count, FEATURES + 1, text)


def _sums(table: np.ndarray, feature: np.ndarray, starts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The sum of `table` rows over the features of each passage, word by word for all at once."""
    out = np.zeros((len(starts), table.shape[1]), np.float32)
    for k in range(int(size.max(initial=0))):
        if (long := size > k).all():
            out += table[feature[starts + k]]
        else:
            out[long] += table[feature[starts[long] + k]]
    return out


def _spread(feature: np.ndarray, starts: np.ndarray, start: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """AᵀA times `start`, where A has a row of length 1 with the TF-IDF of each passage."""
    size = np.diff(np.append(starts, len(feature)))
    norm = _sums(weight[:, None] ** 2, feature, starts, size) + 1e-9
    rows = _sums(weight[:, None] * start, feature, starts, size) / norm
    columns = [np.bincount(feature, np.repeat(column, size), len(weight)) for column in rows.T]
    return np.stack(columns, 1).astype(np.float32) * weight[:, None]


def fit_index(df: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", seed: int = 3) -> Index:
    """Decompose all passages of `df` and `benchmark` (item, text) and place the benchmark.

    The benchmark's passages weigh as much as the corpus, so that the factors tell them apart.
    Benchmark texts that are null or have no word are left out.
    """
    known = benchmark.select(item, "text").dropna().limit(MOST_ITEMS + 1).toPandas()
    if len(known) > MOST_ITEMS:
        raise ValueError(f"the benchmark has more than {MOST_ITEMS} texts; split it")
    w, hashes, feature = _read(pa.array(known["text"], pa.string()))
    some = np.diff(w.first) > 0
    starts = w.first[:-1][some]

    counts = passage_frequencies(df, text)
    weight = np.log((counts[-1] + 2) / (counts[:-1] + 1)).astype(np.float32)
    start = np.random.default_rng(seed).normal(size=(FEATURES, FACTORS)).astype(np.float32)

    def spread(texts: pa.Array) -> np.ndarray:
        w, _, feature = _read(texts)
        return _spread(feature, _blocks(w.first, PASSAGE_WORDS)[0], start, weight).ravel()

    corpus = summed(df, spread, start.size, text).reshape(start.shape)
    share = counts[-1] / max(1, len(starts))
    factors, _ = np.linalg.qr(corpus + share * _spread(feature, starts, start, weight))
    factors = np.ascontiguousarray(factors * weight[:, None], np.float32)

    items = _sums(factors, feature, starts, np.diff(np.append(starts, len(feature))))
    items /= np.linalg.norm(items, axis=1, keepdims=True) + 1e-9
    tokens = [hashes[a:b] for a, b in zip(w.first[:-1], w.first[1:]) if b > a]
    rare = []
    for a, b in zip(w.first[:-1], w.first[1:]):
        if b > a:
            order = np.argsort(-weight[feature[a:b]], kind="stable")
            rare.append(set(hashes[a:b][order[: -(-(b - a) // 4)]].tolist()))
    return Index(known[item][some].tolist(), tokens, rare, factors, np.ascontiguousarray(items.T))


def words_needed(n: int) -> float:
    """How many words of a benchmark text of `n` words a leak has in order."""
    return n * (1 - (1 - IN_ORDER) * min(1, n / SURE_WORDS))


def length_classes(lengths: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Benchmark texts of similar length: the length of their passages, and which texts they are."""
    order = np.argsort(lengths, kind="stable")
    out = []
    while len(order):
        least = lengths[order[0]]
        n = int(np.searchsorted(lengths[order], least * SPREAD, side="right"))
        out.append((max(1, round(float(np.sqrt(least * lengths[order[n - 1]])))), order[:n]))
        order = order[n:]
    return out


def _windows(at: np.ndarray, size: int, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of `size` blocks at every `step` blocks of each text: first block, end and text.

    `at` has each text's first block.  The last run of a text ends with it; it may be shorter.
    """
    blocks = np.diff(at)
    counts = np.where(blocks > 0, 1 + -(-np.maximum(blocks - size, 0) // step), 0)
    text = np.repeat(np.arange(len(blocks)), counts)
    begin = at[text] + step * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
    return begin, np.minimum(begin + size, at[text + 1]), text


def common_words(item: list[int], region: list[int]) -> int:
    """The length of the longest common subsequence, with one bit for each word of the item."""
    places: dict[int, int] = {}
    for i, token in enumerate(item):
        places[token] = places.get(token, 0) | 1 << i
    every = (1 << len(item)) - 1
    row = every
    for token in region:
        hit = row & places.get(token, 0)
        row = ((row + hit) | (row - hit)) & every
    return len(item) - row.bit_count()


def _have_answers(
    hashes: np.ndarray, begin: np.ndarray, end: np.ndarray, rare: np.ndarray, n_rare: np.ndarray, item: np.ndarray
) -> np.ndarray:
    """Whether the words from `begin` to `end` hold enough of the rarest words of a benchmark text."""
    out = np.zeros(len(item), bool)
    longest = int((end - begin).max(initial=1))
    rows = max(1, (1 << 20) // longest)
    for low in range(0, len(item), rows):
        a, b, k = begin[low : low + rows], end[low : low + rows], item[low : low + rows]
        region = hashes[np.minimum(a[:, None] + np.arange(longest), b[:, None] - 1)]
        found = np.zeros(len(k), np.int64)
        for j in range(int(n_rare[k].max(initial=0))):
            found += (j < n_rare[k]) & (region == rare[k, j][:, None]).any(1)
        out[low : low + rows] = found >= ANSWER * n_rare[k]
    return out


def find_leaks(df: DataFrame, index: Index, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`df` with `leaks`: for each benchmark text found, its key, cosine and share found in order.

    The benchmark keys must be whole numbers.  Null and empty texts have no leaks.
    """

    lengths = np.array([len(item) for item in index.tokens], np.int64)
    classes = length_classes(lengths)
    block = max(1, classes[0][0] // STEPS) if classes else 1
    most_rare = max(map(len, index.rare), default=0)
    rare = np.zeros((len(index.keys), most_rare), np.uint64)  # padded with the first of them
    for k, found in enumerate(index.rare):
        rare[k] = (sorted(found) + [min(found)] * most_rare)[:most_rare]
    n_rare = np.array([len(found) for found in index.rare], np.int64)

    def search(texts: pa.Array) -> dict:
        w, hashes, feature = _read(texts)
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        if not len(feature) or not index.keys:
            return {"leaks": out}
        starts, at = _blocks(w.first, block)
        ends = np.append(starts[1:], len(feature))
        sums = np.zeros((len(starts) + 1, index.factors.shape[1]))
        np.cumsum(_sums(index.factors, feature, starts, ends - starts), axis=0, out=sums[1:])
        best: dict[tuple[int, int], tuple[float, float]] = {}
        for size, items in classes:
            step = max(1, size // STEPS // block)
            first, last, owner = _windows(at, max(1, round(size / block)), step)
            vectors, rows = index.items[:, items], max(1, AT_ONCE // len(items))
            for low in range(0, len(first), rows):
                a, b = first[low : low + rows], last[low : low + rows]
                passages = (sums[b] - sums[a]).astype(np.float32)
                passages /= np.linalg.norm(passages, axis=1, keepdims=True) + 1e-9
                near = passages @ vectors
                passage, k = np.nonzero(near >= NEAR)
                cosine, k, of = near[passage, k], items[k], owner[low + passage]
                # The text around the passage, as the benchmark text may start before it or end after it.
                begin = np.maximum(w.first[of], starts[a[passage]] - lengths[k] // 2 - 1)
                end = np.minimum(w.first[of + 1], ends[b[passage] - 1] + lengths[k] // 2 + 1)
                for i in np.flatnonzero(_have_answers(hashes, begin, end, rare, n_rare, k)):
                    item, key = index.tokens[k[i]], (int(of[i]), int(k[i]))
                    common = common_words(item.tolist(), hashes[begin[i] : end[i]].tolist())
                    if common >= words_needed(len(item)):
                        best[key] = max(best.get(key, (0.0, 0.0)), (common / len(item), float(cosine[i])))
        for (of, k), (share, cosine) in sorted(best.items()):
            out[of].append({"item": int(index.keys[k]), "cosine": cosine, "in_order": share})
        return {"leaks": out}

    return per_text(df, search, "leaks array<struct<item:long,cosine:double,in_order:double>>", text, keep)


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark text, with each text found in them."""
    docs = documents(spark, folder)
    index = fit_index(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    found = find_leaks(docs, index, keep=["doc_id"]).select("doc_id", F.explode("leaks").alias("leak"))
    return found.select("doc_id", F.col("leak.item").alias("item_id"), "leak.cosine", "leak.in_order")
