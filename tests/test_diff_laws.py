"""Dedupe and diff on rows built here: the diff laws, with odd keys and bulk resends.

All documents are made up for the tests.
"""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from snapdiff.operators import diff as D
from snapdiff.operators.records import dedupe_keep_last, load_state
from snapdiff.sources import lines as L

KEYS = ["a", "a ", "A", "12", "U.0@BULK", "O'Neel", "é"]


def _doc(rng, key, numeric):
    doc = {"id": int(key) if numeric and key.isdigit() else key, "v": rng.choice([1, 2, None]),
           "tags": rng.sample(["x", "y", "z"], rng.randint(0, 2))}
    if rng.random() < 0.3:
        doc["identifications"] = rng.choice([None, [], [{"scientificName": {"scientificNameGroup": "g"}}]])
    return doc


def _text(rng, doc):
    items = list(doc.items())
    rng.shuffle(items)
    return json.dumps(dict(items), separators=(",", ":") if rng.random() < 0.5 else (", ", ": "))


def _case(spark, seed):
    rng = random.Random(seed)
    state = {k: _doc(rng, k, False) for k in rng.sample(KEYS, 4)}
    lines = []
    for f in ("f1", "f2"):
        for n in range(1, rng.randint(5, 12)):
            key = "U.0@BULK" if rng.random() < 0.4 else rng.choice(KEYS)
            doc = state[key] if key in state and rng.random() < 0.5 else _doc(rng, key, True)
            lines.append((f, n, _text(rng, doc)))
    cur = spark.createDataFrame(
        [("s", k, _text(rng, d), "0" * 32, dt.datetime(2024, 2, 1)) for k, d in state.items()],
        "source string, key string, rec string, hash string, loaded_at timestamp",
    )
    batch = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    return load_state(cur, "s"), dedupe_keep_last(L.valid_lines(batch))


def _as_dict(df):
    return {r["key"]: json.loads(r["rec"]) for r in df.collect()}


@pytest.mark.parametrize("seed", range(4))
def test_applying_the_diff_gives_the_batch(spark, seed):
    state, batch = _case(spark, seed)
    documents = batch.select("key", "hash", "rec")
    changes = D.diff(batch, state, snapshot=True).join(documents, ["key", "hash"], "left").collect()
    after = _as_dict(state)
    for r in changes:
        if r["action"] == "delete":
            del after[r["key"]]
        else:
            assert (r["key"] in after) == (r["action"] == "update")
            after[r["key"]] = json.loads(r["rec"])
    assert after == _as_dict(batch)


@pytest.mark.parametrize("seed", range(4))
def test_a_batch_against_itself_is_unchanged(spark, seed):
    _, batch = _case(spark, seed)
    as_state = batch.select("key", "rec", "hash", F.lit(None).cast("timestamp").alias("loaded_at"))
    assert D.diff(batch, as_state, snapshot=True).count() == 0
    assert D.diff(batch, as_state, snapshot=False).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_incremental_never_deletes(spark, seed):
    state, batch = _case(spark, seed)
    snap = {(r["key"], r["action"]) for r in D.diff(batch, state, snapshot=True).collect()}
    inc = {(r["key"], r["action"]) for r in D.diff(batch, state, snapshot=False).collect()}
    assert inc == {x for x in snap if x[1] != "delete"}


def test_arrival_positions_per_group(spark, monkeypatch):
    monkeypatch.setattr(L, "CHUNK_LINES", 2)
    rows = [(g, f"f{f}", n, "x" if (f + n) % 3 else "") for g in "ab" for f in range(2) for n in range(1, 6)]
    df = spark.createDataFrame(rows, "g string, file_name string, line_no long, line string")
    got = L.arrival_positions(df, ["g"], keep=F.col("line") != "").collect()
    want = {}
    for g in "ab":
        kept = sorted((f, n) for gg, f, n, t in rows if gg == g and t)
        want.update({(g, f, n): i + 1 for i, (f, n) in enumerate(kept)})
    assert {(r["g"], r["file_name"], r["line_no"]): r["pos"] for r in got if r["pos"] is not None} == want
