"""Line validation, keys and content hashes on lines built here.

All lines are made up for the tests.
"""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from snapdiff.functions import json as J
from snapdiff.sources import lines as L
from snapdiff.sources.tables import FeedTables


def parse(spark, texts):
    df = spark.createDataFrame(
        [("f.jsonl", i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string"
    )
    return {r["line_no"]: r for r in L.parse_lines(df).collect()}


def test_problems_in_order(spark):
    got = parse(spark, [
        "", "   ", "{\"id\": 1", "[1, 2]", "\"text\"", "{\"unitID\": \"x\"}", "{\"id\": null}",
        "{\"id\": \"a\"} trailing", "{\"id\": \"a\"}]", "{\"id\": \"a\"}", "  {\"id\": \"b\"}  ",
    ])
    reasons = [got[i]["problem"] for i in range(1, 12)]
    assert reasons == [
        "blank", "blank", "malformed", "not_object", "not_object", "no_key", "no_key",
        "malformed", "malformed", None, None,
    ]


def test_keys_as_text(spark):
    got = parse(spark, ['{"id": "HB.O\'Neel.0@HRB"}', '{"id": 12345}', '{"id": "a "}', '{"id": "A"}'])
    assert [got[i]["key"] for i in range(1, 5)] == ["HB.O'Neel.0@HRB", "12345", "a ", "A"]


def test_numeric_keys_keep_their_text(spark):
    got = parse(spark, [
        '{"id": 12.50}', '{"x": {"id": 5}, "id":1e3}', '{"id": "12.50"}', '{"id": ' + "7" * 41 + "}",
    ])
    assert [got[i]["key"] for i in range(1, 5)] == ["12.50", "1e3", "12.50", "7" * 41]


def test_hash_ignores_how_a_number_is_written(spark):
    got = parse(spark, [
        '{"id":"x","n":[1e0,-20.0],"s":"3.0}, \\"4.0]"}', '{"id":"x","n":[1,-20],"s":"3.0}, \\"4.0]"}',
    ])
    assert got[1]["hash"] == got[2]["hash"]
    assert json.loads(got[1]["rec"])["s"] == '3.0}, "4.0]'


def test_numbers_hash_by_their_exact_value(spark):
    texts = [
        "1e-5", "0.00001", "4e10", "40000000000", "12345678901.5", "1.23456789015e10", "-0.50", "-5E-1", "1.2e1", "12",
        "7" * 41, "7" * 40 + "8", "7" * 41 + "e0", "1e60", "1" + "0" * 60, "0." + "3" * 45, "0." + "3" * 44 + "4", "100", "1e2",
        "1.5e300", "0.1", "1e-1", "0e5", "0",
    ]
    got = parse(spark, [f'{{"id":"x","s":"1e5, \\" 2e6","n":[{t}]}}' for t in texts])
    hashes = [got[i]["hash"] for i in range(1, len(texts) + 1)]
    for i, a in enumerate(texts):
        assert json.loads(got[i + 1]["rec"], parse_int=Decimal, parse_float=Decimal)["n"] == [Decimal(a)]
        for j, b in enumerate(texts):
            assert (hashes[i] == hashes[j]) == (Decimal(a) == Decimal(b)), (a, b)
    long = '{"id":"x","n":1e5,"s":"' + 'a\\n"'.replace('"', '\\"') * 100_000 + '"}'
    assert json.loads(parse(spark, [long])[1]["rec"]) == json.loads(long)
    again = spark.createDataFrame([(got[i]["rec"],) for i in got], "rec string").select(J.canonical_text(F.col("rec")), "rec")
    assert all(a == b for a, b in again.collect())


def test_validation_and_parsing_agree_on_numbers(spark):
    texts = ["1e999", "-1e-999", "1e99999", "9" * 500, "1e5", "01e5", "0." + "1" * 400]
    lines = [("f", i, f'{{"id":"x","n":{t}}}') for i, t in enumerate(texts)]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    parsed = L.parse_lines(df).where("problem is not null").select("file_name", "line_no", "problem")
    assert sorted(map(tuple, L.invalid_lines(df).collect())) == sorted(map(tuple, parsed.collect()))


@pytest.mark.parametrize("text", ["01e5", "1e5.3", "1e", "1.e5", "--1e5", "1e5-3", "+1e5", "1.2.3e4"])
def test_malformed_numbers_stay_malformed(spark, text):
    assert parse(spark, [f'{{"id":"x","n":{text}}}'])[1]["problem"] == "malformed"


def test_repeated_fields_are_valid_whatever_the_session_says(spark, small):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    FeedTables(spark, small)
    got = parse(spark, ['{"id":"x","n":1,"n":2}'])
    assert (got[1]["problem"], got[1]["rec"]) == (None, '{"id":"x","n":2}')


def test_hash_ignores_key_order_space_and_escapes(spark):
    got = parse(spark, [
        '{"id":"x","a":{"p":1,"q":[1,2]},"s":"\\u00e9t\\u00e9"}',
        '  { "s" : "été", "a": {"q": [1, 2], "p": 1}, "id": "x" }',
    ])
    assert got[1]["hash"] == got[2]["hash"]
    assert len(got[1]["hash"]) == 32


@pytest.mark.parametrize("a,b", [
    ('{"id":"x","q":[1,2]}', '{"id":"x","q":[2,1]}'),
    ('{"id":"x","n":null}', '{"id":"x"}'),
    ('{"id":"x","n":"1"}', '{"id":"x","n":1}'),
])
def test_hash_sees_real_differences(spark, a, b):
    got = parse(spark, [a, b])
    assert got[1]["hash"] != got[2]["hash"]


def test_all_fields_kept(spark):
    got = parse(spark, ['{"id":"x","n":null,"deep":{"z":[{"k":null}]},"t":"ü"}'])
    assert got[1]["rec"] == '{"deep":{"z":[{"k":null}]},"id":"x","n":null,"t":"ü"}'


def test_read_records_fails_on_invalid_line(spark):
    df = spark.createDataFrame([("f", 1, '{"id":"a"}'), ("f", 2, "")], "file_name string, line_no long, line string")
    with pytest.raises(L.InvalidBatchError):
        L.read_records(df)


def test_arrival_positions_match_sorting(spark, monkeypatch):
    monkeypatch.setattr(L, "CHUNK_LINES", 3)
    rows = [(f"f{f}", n, "x" if (f + n) % 4 else "") for f in range(3) for n in range(1, 9)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = L.arrival_positions(df, keep=F.col("line") != "").collect()
    want = {}
    for i, (f, n, _) in enumerate(sorted(r for r in rows if r[2])):
        want[(f, n)] = i + 1
    assert {(r["file_name"], r["line_no"]): r["pos"] for r in got if r["pos"] is not None} == want
    assert all(r["pos"] is None for r in got if r["line"] == "")


def plan_of_valid_lines(spark, *columns):
    lines = spark.createDataFrame([("f.jsonl", 1, '{"id": "a"}', "s")], "file_name string, line_no long, line string, source string")
    valid = L.parse_source_lines(lines, {"s": "id"}).where("problem is null").select(*columns)
    return valid._jdf.queryExecution().optimizedPlan().toString()


def test_hashes_of_valid_lines_parse_and_write_each_document_once(spark):
    plan = plan_of_valid_lines(spark, "hash")
    assert plan.count("parseJson") == 1
    assert plan.count("StructsToJsonEvaluator") == 1


def test_keys_of_valid_lines_write_no_document(spark):
    plan = plan_of_valid_lines(spark, "key")
    assert plan.count("parseJson") == 1
    assert "StructsToJsonEvaluator" not in plan


def test_documents_are_taken_out_of_their_parsed_lines_once(spark):
    for column in ("key", "hash"):
        assert plan_of_valid_lines(spark, column).count("$[0]") == 1


def test_only_one_whole_value_is_a_valid_line(spark):
    texts = ['{"id": "a"}', '{"id": "a"},{"id": "b"}', '{"id": "a"},"\\ufdd0\\ufdef"', '{"id": "a"} x', '{"id": "a"},null']
    lines = spark.createDataFrame([(t,) for t in texts], "line string")
    problems = {r["line"]: r["problem"] for r in L.parse_lines(lines).collect()}
    assert [problems[t] for t in texts] == [None] + ["malformed"] * 4
