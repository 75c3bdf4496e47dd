"""How the lines of jobs reach the tasks that parse them.  All lines are made up for the tests."""

from pyspark.sql import functions as F

from snapdiff.plans import storage
from snapdiff.plans.replay import IMPORT, Replayer, Step
from snapdiff.sources.tables import FeedTables


def test_lines_of_one_file_go_to_several_tasks(spark):
    text = F.concat(*[F.sha2(F.concat("id", F.lit(f"-{i}")), 512) for i in range(4)])
    lines = spark.range(1, 20001, 1, 1).select(F.lit("a.jsonl").alias("file_name"), F.col("id").alias("line_no"), text.alias("line"))
    batches = storage.control_table(spark, [(1, "a", "a.jsonl"), (2, "a", "a.jsonl")], "g int, source string, file_name string")
    parsed = Replayer.dealt_out(lines, batches).groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.max("line"))
    counts = [r["n"] for r in parsed.collect()]
    assert sum(counts) == 40000
    assert max(counts) < 20000


def test_a_run_takes_only_the_lines_of_its_own_files(spark, scratch):
    schema = "file_name string, line_no long, line string"
    names = ["a.jsonl", "b.jsonl", "c.jsonl", "d.jsonl"]
    spark.createDataFrame([(name, 1, "{}") for name in names], schema).write.parquet(f"{scratch}/record_lines.parquet")
    spark.createDataFrame([("t.jsonl", 1, "{}")], schema).write.parquet(f"{scratch}/taxon_lines.parquet")
    spark.createDataFrame(
        [("s", "s", "specimen", "id", "specimen", "S", "snapshot", [])],
        "source string, data_supplier string, record_type string, id_field string, target_index string, "
        "system_code string, mode string, enrich_from array<string>",
    ).write.parquet(f"{scratch}/source_settings.parquet")
    step = Step(1, 1, "job", "job.json", "s", IMPORT, ("a.jsonl", "c.jsonl"), None)
    lines = Replayer(FeedTables(spark, scratch)).imported_lines([step])
    assert sorted(r["file_name"] for r in lines.collect()) == ["a.jsonl", "c.jsonl"]
    assert "Exchange hashpartitioning" not in lines._jdf.queryExecution().executedPlan().toString()
