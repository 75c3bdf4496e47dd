"""Lines that many documents share, against a plain version, and how runs of lines are kept."""

from collections import defaultdict

from pyspark.sql import functions as F

from snapdiff.llm import repeated_lines

SPACE = " \t\n\v\f\r"


def line_key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def plain_version(rows, min_docs=5, min_chars=40):
    holders = defaultdict(list)
    for key, text in rows:
        for line in {line_key(line) for line in (text or "").split("\n")}:
            holders[line].append(-1 if key is None else key)
    out = []
    for key, text in rows:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            held = holders[line_key(line)]
            own = max(held) == (-1 if key is None else key)
            if len(line_key(line)) < min_chars or len(held) < min_docs or own:
                kept.append(line)
        out.append((key, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def made_rows():
    notice = "All rights reserved by the owners of this imaginary page"
    wide = "ä" * 40
    rows = [(i, f"Own line {i}\n{notice if i % 2 else notice.upper()}\t\n\n  {wide}{'x' * (i % 3)}") for i in range(40)]
    rows += [(100 + i, f"{notice} but only four rows have this\nshort") for i in range(4)]
    rows += [(200, f"{notice}\nown\n {notice}"), (201, None), (202, ""), (203, "\n"), (204, " " + notice)]
    rows += [(None, notice), (None, "no key"), (7, notice), (7, "a" * 39), (205, f"{'long ' * 9000}\n" * 3)]
    return rows


def test_lines_match_a_plain_version(spark):
    rows = made_rows()
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("hash", F.lit("x")).withColumn("kept_key", F.lit(1))
    for batches in (1, 3, 4):
        found = repeated_lines.drop_repeated_lines(df, batches=batches)
        assert "hash" in found.columns and "kept_key" in found.columns
        got = sorted(((r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in found.collect()), key=str)
        assert got == plain_version(rows)


def test_text_keys_and_no_rows(spark):
    rows = [(key, text) for key, text in made_rows() if key is not None]
    df = spark.createDataFrame([(f"{key:05d}", text) for key, text in rows], "doc_id string, text string")
    found = repeated_lines.drop_repeated_lines(df).collect()
    got = sorted(((int(r.doc_id), r.n_lines, r.n_dropped, r.kept_text) for r in found), key=str)
    assert got == plain_version(rows)
    assert repeated_lines.drop_repeated_lines(df.limit(0)).collect() == []


def test_runs_are_merged_and_count_every_batch(spark):
    runs = repeated_lines.LineRuns(spark, buckets=4)
    for batch in range(7):
        lines = spark.range(batch, batch + 50).select(
            F.col("id").alias("key"), F.array(F.unhex(F.md5(F.pmod("id", F.lit(20)).cast("string")))).alias("hashes")
        )
        runs.add(lines)
        assert sum(len(level) for level in runs.levels) == (batch + 1).bit_count()
    known = runs.known().collect()
    assert len(known) == 20 and sum(r.docs for r in known) == 350 and max(r.holder for r in known) == 55
