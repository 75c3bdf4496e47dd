"""Input tables of a feed folder.

A feed folder holds one Parquet table per input:

* ``record_lines`` / ``taxon_lines`` (``file_name, line_no, line``): lines of
  record and taxon dump files;
* ``delete_lines`` (same columns): lines of delete lists;
* ``job_manifests`` (``file_name, body, arrived_at``): job manifests;
* ``current_records`` (``source, key, rec, hash, loaded_at``): the accepted state;
* ``deletion_ledger`` (``recid, status, count, first_deleted_at``);
* ``source_settings``: one row per configured source.

Dump and delete files are named ``<source>-<yyyymmddHHMMSS>-...``; the source
and the file's timestamp are derived from that name.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.settings import SourceCatalog, load_catalog

FILE_SOURCE_PATTERN = r"^(.+?)-([0-9]{14})-"


def source_of_file(file_name: Column) -> Column:
    """Source named by a dump or delete file: the part before its timestamp."""
    return F.nullif(F.regexp_extract(file_name, FILE_SOURCE_PATTERN, 1), F.lit(""))


def timestamp_of_file(file_name: Column) -> Column:
    """The ``yyyymmddHHMMSS`` stamp in a file name, as a UTC timestamp."""
    stamp = F.nullif(F.regexp_extract(file_name, FILE_SOURCE_PATTERN, 2), F.lit(""))
    return F.try_to_timestamp(stamp, F.lit("yyyyMMddHHmmss"))


class FeedTables:
    """Lazy readers for the tables of one feed folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        # Whether a line is valid must not depend on the caller's session.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def record_lines(self) -> DataFrame:
        return self.table("record_lines")

    def taxon_lines(self) -> DataFrame:
        return self.table("taxon_lines")

    def dump_lines(self) -> DataFrame:
        """Record and taxon lines together, tagged with the source of their file."""
        return (
            self.record_lines()
            .unionByName(self.taxon_lines())
            .withColumn("source", source_of_file(F.col("file_name")))
        )

    def delete_lines(self) -> DataFrame:
        return self.table("delete_lines")

    def job_manifests(self) -> DataFrame:
        return self.table("job_manifests")

    def current_records(self) -> DataFrame:
        return self.table("current_records")

    def deletion_ledger(self) -> DataFrame:
        return self.table("deletion_ledger")

    def source_settings(self) -> DataFrame:
        return self.table("source_settings")

    @cached_property
    def catalog(self) -> SourceCatalog:
        return load_catalog(self.source_settings())
