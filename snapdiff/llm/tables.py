"""Input and intermediate tables, and columns computed from texts in Python.

Intermediate tables lie in the shared folder that the session names in `spark.checkpoint.dir`.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from snapdiff.llm.text import SLICE_BYTES, slices
from snapdiff.plans.storage import checkpoint_root


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once for each Spark application."""
    context = spark.sparkContext
    sent = getattr(context, "_snapdiff_sent", None)
    if sent is None:
        folder = Path(tempfile.mkdtemp(prefix="snapdiff-package-"))
        root = Path(__file__).resolve().parents[2]
        with zipfile.ZipFile(folder / "snapdiff-package.zip", "w") as archive:
            for source in sorted((root / "snapdiff").rglob("*.py")):
                archive.write(source, source.relative_to(root))
        context.addPyFile(str(folder / "snapdiff-package.zip"))
        context._snapdiff_sent = folder


def written(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """`df` written as Parquet under the shared folder and read back.

    Cuts the lineage: a lost executor costs a repeated read, not a repeated computation.
    """
    spark: SparkSession = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/pages.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with as many underscores after it as no column of `df` has (in any case of letters)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def per_text(
    df: DataFrame,
    compute: Callable[[pa.Array], dict[str, Any]],
    added: str,
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """`df` with columns that `compute` derives from whole texts, slice by slice.

    `added` is the schema of the new columns in DDL; existing columns of those names are replaced.
    With `keep`, only those columns of `df` come back, so that texts need not.
    """
    new = StructType.fromDDL(added)
    old = [f for f in df.schema.fields if f.name not in new.names]
    back = [f for f in old if keep is None or f.name in keep]
    kinds = [to_arrow_type(f.dataType) for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(back))
            for row, part in slices(texts):
                found = compute(part)
                rest = [batch.column(i).slice(row, len(part)) for i in range(len(back))]
                made = [pa.array(found[f.name], kind) for f, kind in zip(new, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(rest + made, names=[f.name for f in [*back, *new]])

    ship_package(df.sparkSession)
    rows = df.select(*(F.col(f"`{f.name}`") for f in back), F.col(f"`{text}`").alias(free_name(df, "text")))
    return rows.mapInArrow(run, StructType([*back, *new]))


def mapped(
    df: DataFrame,
    inputs: list[Column],
    compute: Callable[[list[pa.Array]], dict[str, Any]],
    added: str,
    drop: Iterable[str] = (),
) -> DataFrame:
    """`df` with columns that `compute` derives from the columns `inputs`, some rows at a time.

    `added` is the schema of the new columns in DDL.  Existing columns of those names are replaced,
    and those in `drop` left out.
    """
    new = StructType.fromDDL(added)
    gone = {name.lower() for name in (*new.names, *drop)}
    back = [f for f in df.schema.fields if f.name.lower() not in gone]
    kinds = [to_arrow_type(f.dataType) for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
            for row in range(0, batch.num_rows, step):
                part = batch.slice(row, step)
                found = compute(part.columns[len(back) :])
                made = [pa.array(found[f.name], kind) for f, kind in zip(new, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(part.columns[: len(back)] + made, names=[f.name for f in [*back, *new]])

    ship_package(df.sparkSession)
    given = [c.alias(free_name(df, f"input{i}")) for i, c in enumerate(inputs)]
    return df.select(*(F.col(f"`{f.name}`") for f in back), *given).mapInArrow(run, StructType([*back, *new]))


def summed(
    df: DataFrame,
    compute: Callable[[pa.Array], np.ndarray],
    size: int,
    text: str = "text",
    parts: int = 16,
    at_most: int | None = None,
) -> np.ndarray:
    """The sum, over all slices of all texts, of an array of `size` numbers that `compute` returns.

    Arrays are added within each task first, then for 64 tasks at a time, then over all, always in
    a stream; only the final array reaches Spark's driver.  With `at_most` (up to 255) a task's own
    sums are whole numbers that stop there, which makes them a quarter as large.
    """
    step = -(-size // parts)
    schema = "part int, salt int, numbers binary"

    small = np.float32 if at_most is None else np.uint8

    def rows(total: np.ndarray, salt: int) -> pa.RecordBatch:
        total = total if at_most is None else np.minimum(total, at_most).astype(small)
        numbers = [total[i * step : (i + 1) * step].tobytes() for i in range(parts)]
        part = np.arange(parts, dtype=np.int32)
        columns = [pa.array(part), pa.array(np.full(parts, salt, np.int32)), pa.array(numbers, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["part", "salt", "numbers"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.float32)
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                total += compute(texts)
        if total.any():
            yield rows(total, TaskContext.get().partitionId() // 64)

    def add(kind: type) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals: dict[int, np.ndarray] = {}
            for batch in batches:
                for part, numbers in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                    totals[part] = totals.get(part, np.float32(0)) + np.frombuffer(numbers, kind)
            for part, total in totals.items():
                columns = [pa.array([part], pa.int32()), pa.array([0], pa.int32()), pa.array([total.tobytes()], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "salt", "numbers"])

        return run

    ship_package(df.sparkSession)
    each_task = df.select(F.col(f"`{text}`").alias("text")).mapInArrow(each, schema)
    by_part = each_task.repartition("part", "salt").mapInArrow(add(small), schema)
    by_part = by_part.repartition("part").mapInArrow(add(np.float32), schema)
    out = np.zeros(size, np.float32)
    for r in by_part.collect():
        out[r.part * step : (r.part + 1) * step] = np.frombuffer(r.numbers, np.float32)
    return out
