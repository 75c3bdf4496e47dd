"""Fill-in-middle examples against a plain version that works on whole strings."""

import hashlib
import re

from pyspark.sql import functions as F

from snapdiff.llm import infill

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(key, text, seed=42):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    spm = h[3] % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output


def texts():
    short = ["", None, " ", "one", " one", "one ", "ein schönes Haus\n\n", "a <P> b", "<S>", "x<M", "><P", " wide space", "<"]
    made = [" ".join(f"wörd{i}{'  ' * (k % 3 == 0)}" for k in range(i * 7 % 40)) + "\n" * (i % 2) for i in range(120)]
    return [*short * 4, *made, "very long " * 20_000, "x" * 70_000]


def test_examples_match_a_plain_version(spark):
    rows = [*enumerate(texts()), (None, "a row without a key"), (1, "one more row of this key")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("Form", F.lit("an old value"))
    for size in (1, 50, infill.FRAME_BYTES):
        made = infill.fill_in_middle(infill.with_frames(df, size=size)).withColumn("frames_out", F.col("output"))
        found = []
        for r in infill.with_digests(made).collect():
            output = b"".join(infill.streamed(r.frames_out)).decode()
            assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
            found.append((r.doc_id, r.restored_sha256, (r.n_units, r.form, r.prefix_chars, r.middle_chars, output)))
        expected = [(k, hashlib.sha256((t or "").encode()).hexdigest(), plain_version(k, t)) for k, t in rows]
        assert sorted(found, key=str) == sorted(expected, key=str)


def test_only_frames_with_a_cut_are_packed_anew():
    text = " ".join(f"word{i}" for i in range(5000)).encode()
    frames, _ = infill.frames_of(text, size=1000)
    output, before, middle = infill.reordered(frames, 1200, 3000, "psm")
    assert len(set(frames.data) - set(output)) == 2
    assert b"".join(infill.restored(output, "psm")) == text
    units = UNIT.findall(text.decode())
    assert (before, middle) == (len("".join(units[:1200])), len("".join(units[1200:3000])))


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert infill.with_digests(infill.fill_in_middle(infill.with_frames(empty))).collect() == []
