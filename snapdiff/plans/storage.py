"""Where jobs keep their outputs, and small file-system helpers.

Outputs go under a *work folder*.  By default that is a folder inside the
session's ``spark.checkpoint.dir`` (a shared folder on a cluster), so that
written tables cut lineage and survive lost executors.  Only a local session
without that setting falls back to a fresh local temporary folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local temp folder only for local sessions."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder, or pass work_dir explicitly"
        )
    root = tempfile.mkdtemp(prefix="snapdiff-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def _path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Short digest of the sizes and modification times of ``paths``."""
    parts = []
    for path in paths:
        fs, p = _path(spark, path)
        if fs.exists(p):
            summary = fs.getContentSummary(p)
            status = fs.getFileStatus(p)
            parts.append(f"{path}:{summary.getLength()}:{status.getModificationTime()}")
        else:
            parts.append(f"{path}:absent")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def write_json_document(spark: SparkSession, path: str, doc: dict) -> None:
    """Write one small JSON document as a file that appears whole, or replaces the one there."""
    fs, target = _path(spark, path)
    new = target if fs.exists(target) else target.suffix(f".{uuid.uuid4().hex}")
    out = fs.create(new, True)
    out.write(bytearray(json.dumps(doc, sort_keys=True, default=str).encode()))
    out.close()
    if new is not target:
        fs.rename(new, target)


def read_json_document(spark: SparkSession, path: str) -> dict | None:
    fs, source = _path(spark, path)
    if not fs.exists(source):
        return None
    stream = fs.open(source)
    text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return json.loads(text)


def control_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table of control data, such as steps and files, that joins send to every task.

    Spark knows its size, so that the large side of a join is not shuffled.  Naive times are local.
    """
    names = [field.split()[0] for field in schema.split(", ")]
    plain = lambda v: v.astimezone(dt.timezone.utc).isoformat() if isinstance(v, dt.datetime) else v
    text = json.dumps([dict(zip(names, map(plain, row))) for row in rows])
    parsed = F.from_json(F.lit(text), f"array<struct<{schema}>>".replace(" ", ": ").replace(",: ", ", "))
    return spark.range(0, 1, 1, 1).select(F.inline(parsed))


def together(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions at the same time; what each returns.  Fails if one of them does."""
    with ThreadPoolExecutor(len(actions)) as pool:
        return [running.result() for running in [pool.submit(action) for action in actions]]


def files_below(spark: SparkSession, path: str) -> dict[str, str]:
    """The path of each file at any depth of a folder by its name, without hidden and unfinished ones."""
    fs, folder = _path(spark, path)
    found, files = {}, fs.listFiles(folder, True)
    while files.hasNext():
        file = files.next().getPath()
        if not file.getName().startswith((".", "_")):
            found[file.getName()] = min(file.toString(), found.get(file.getName(), file.toString()))
    return found


def names_in(spark: SparkSession, path: str) -> list[str]:
    """The names of the files and folders in a folder, in order; none if it isn't there."""
    fs, folder = _path(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(folder)) if fs.exists(folder) else []
