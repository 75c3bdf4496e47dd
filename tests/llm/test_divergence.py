"""How far sources differ, against a plain version that visits every term of every group."""

import re
from collections import Counter, defaultdict

import numpy as np

from snapdiff.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def plain_version(rows, min_docs=3, top=200):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))

    def share(count, total, n_terms):
        return 1 + 10**9 * (count + 1) // (total + n_terms)

    out = []
    for lang, in_docs in {k: docs[k] for k, _ in counts}.items():
        kept = [t for t, n in in_docs.items() if n >= min_docs]
        groups = {s: [c[t] for t in kept] for (k, s), c in counts.items() if k == lang}
        whole = [sum(column) for column in zip(*groups.values())]
        shares = {s: [share(n, sum(c), len(kept)) for n in c] for s, c in groups.items()}
        in_lang = [share(n, sum(whole), len(kept)) for n in whole]
        for s, mine in shares.items():
            apart = [(sum((p - q) ** 2 // q for p, q in zip(mine, shares[o])), o) for o in groups if o != s]
            typical = [
                ((p - q) ** 2 // q, t) for p, q, t, n in zip(mine, in_lang, kept, groups[s]) if n and p > q
            ]
            for part, values in (("pair", apart), ("term", typical)):
                ranked = sorted(values, key=lambda v: (-v[0], v[1].encode()))
                ranked = ranked[:top] if part == "term" else ranked
                out += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


def made_rows():
    rng = np.random.default_rng(5)
    words = ["Haus", "haus", "ÄPFEL", "äpfel", "don't", "naïve", "x1y", "日本語", "ſ"] + [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(90)]
    rows = []
    for i in range(160):
        lang, source = ["en", "de", None, ""][i % 4], [None, "", "a", "b", "é"][i % 5]
        rows.append((" ".join(rng.choice(words, rng.integers(0, 40)) if i % 7 else []), lang, source))
    rows += [(None, "en", "nothing"), ("", "en", "nothing"), ("123 !", "fr", "alone"), ("rare words only", "it", "x"), ("so", "it", "y")]
    rows += [("common " * 60_000, "en", "long")] + [("one common row", "en", "a")] * 3
    return rows


def test_sources_match_a_plain_version(spark, monkeypatch):
    rows = made_rows()
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, range int")
    monkeypatch.setattr(divergence, "RANGE_TERMS", 16)
    assert sorted(tuple(r) for r in divergence.compare_sources(df).collect()) == plain_version(rows)
    few = divergence.compare_sources(df, top=2, min_docs=1).collect()
    assert sorted(tuple(r) for r in few) == plain_version(rows, min_docs=1, top=2)


def test_no_rows(spark):
    assert divergence.compare_sources(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = "Ein Wörterbuch, naïve  und\n".encode() * 50
    whole = next(divergence.terms(text))
    monkeypatch.setattr(divergence, "PIECE", 7)
    assert [t for part in divergence.terms(text) for t in part] == whole


def test_gallop_finds_every_place():
    rng = np.random.default_rng(3)
    for n, m in [(0, 5), (5, 0), (1, 1), (3, 1000), (400, 500), (1000, 3)]:
        wanted, held = (np.sort(rng.choice(5000, k, replace=False)) for k in (n, m))
        assert (divergence.gallop(wanted, held) == np.searchsorted(held, wanted)).all()
    clustered = np.concatenate([np.arange(900), [10**9]])
    assert (divergence.gallop(np.array([899, 10**9]), clustered) == [899, 900]).all()


def test_shares_of_very_large_groups():
    counts = np.array([0, 7, 5_000_000_000_000])
    assert divergence.shares(counts, 6 * 10**12, 10**9).tolist() == [
        1 + 10**9 * (int(n) + 1) // (6 * 10**12 + 10**9) for n in counts
    ]
