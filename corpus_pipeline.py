"""Prepare a text collection for training: from raw documents to shards of a balanced mix.

Each stage takes the documents that the one before it kept, and returns documents.  Between the
stages they are written to the shared folder that the session names in `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm import jaccard, leaks, mixing, quality, sharding
from snapdiff.llm.tables import documents, written


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose quality score is below the accepted one."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~quality.held_out())
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scored.filter(F.col("score") >= quality.ACCEPTED_FROM).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies; equal rows count as one."""
    rows = docs.withColumn("_row", mixing.row_hash(docs, 0))
    groups = jaccard.link_texts(rows, key="_row")
    first = groups.filter("_row = component").select("_row")
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark text."""
    index = leaks.fit_index(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return leaks.find_leaks(docs, index).filter(F.size("leaks") == 0).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source as often as its weight asks for."""
    return mixing.mixed_rows(mixing.mix_sources(docs)).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Name the shard of each document; no shard exceeds the byte limit."""
    return sharding.shard_rows(docs)


STAGES = [
    ("keep good documents", keep_good),
    ("keep one of near copies", keep_one_of_each),
    ("drop benchmark leaks", drop_leaked),
    ("mix sources", mix),
    ("shard", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` table of a folder."""
    docs = documents(spark, folder)
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), "stage")
    return STAGES[-1][1](spark, docs, folder)
