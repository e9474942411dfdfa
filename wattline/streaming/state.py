"""Versioned state tables for incremental jobs, rewritten one month at a time.

A state folder holds numbered versions.  Version ``v000007`` of a table has the rows of
only those months that its merge touched, each in a folder of its own, and a manifest
that names for every month the version that holds its rows.  So a merge of yesterday's file
writes one month, whatever the length of the history, and no file is ever replaced.

Under ``_published`` lies one empty marker file for each version that is complete.
Publishing only ever adds a marker, so a stop at any point leaves the last complete version
in place; what it had begun is written again by the next merge.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MONTH = "month"  # the column that tells a row's month while it is written


def version_path(folder: str, version: int) -> str:
    return f"{folder.rstrip('/')}/v{version:06d}"


def _hadoop(spark: SparkSession, name: str):
    """A Hadoop path with its file system."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def published_versions(spark: SparkSession, folder: str) -> list[int]:
    """The published versions of a state folder in ascending order."""
    path, files = _hadoop(spark, f"{folder.rstrip('/')}/_published")
    if not files.exists(path):
        return []
    names = (status.getPath().getName() for status in files.listStatus(path))
    return sorted(int(m[1]) for m in map(re.compile(r"v(\d+)").fullmatch, names) if m)


def latest_version(spark: SparkSession, folder: str) -> int:
    """The last published version of a state folder, 0 when there is none."""
    return max(published_versions(spark, folder), default=0)


def read_version(spark: SparkSession, folder: str, version: int, schema: StructType) -> DataFrame:
    """A table that each version holds whole; only version 0, before any merge, is empty.

    A version that should be there but cannot be read is an error: taking it for
    an empty table would publish a state without its history.
    """
    if version <= 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(folder, version))


def write_version(df: DataFrame, folder: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(folder, version))


def read_manifest(spark: SparkSession, folder: str, version: int) -> dict[str, int]:
    """For each month, the version whose files hold its rows."""
    if version <= 0:
        return {}
    path, files = _hadoop(spark, f"{version_path(folder, version)}.manifest")
    stream = files.open(path)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def read_months(spark: SparkSession, folder: str, months: dict[str, int], schema: StructType) -> DataFrame:
    """The rows of the months of a manifest, or of some of them."""
    if not months:
        return spark.createDataFrame([], schema)
    paths = [f"{version_path(folder, version)}/{MONTH}={month}" for month, version in sorted(months.items())]
    return spark.read.schema(schema).parquet(*paths)


def write_months(df: DataFrame, folder: str, version: int, before: dict[str, int], touched: list[str]) -> None:
    """Store the rows of the touched months, and the manifest of the whole table.

    ``df`` has a column ``month`` besides those of the table; ``before`` is the
    manifest that the merge started from.
    """
    spark, target = df.sparkSession, version_path(folder, version)
    if touched:
        df.write.mode("overwrite").partitionBy(MONTH).parquet(target)
    path, files = _hadoop(spark, f"{target}.manifest")
    stream = files.create(path, True)
    try:
        stream.write(bytearray(json.dumps(before | dict.fromkeys(touched, version)), "utf-8"))
    finally:
        stream.close()


def publish(spark: SparkSession, folder: str, version: int) -> None:
    """Let readers see ``version``, once it is completely written."""
    marker, files = _hadoop(spark, f"{folder.rstrip('/')}/_published/v{version:06d}")
    files.create(marker, False).close()


def unused_paths(spark: SparkSession, folder: str, table: str, keep: int = 2) -> list[str]:
    """Month folders of ``table`` that none of the last ``keep`` versions reads any more.

    They can be deleted once no reader of an older version is left; nothing here deletes them.
    """
    root = f"{folder.rstrip('/')}/{table}"
    manifests = [read_manifest(spark, root, version) for version in published_versions(spark, folder)]
    where = lambda some: {f"{version_path(root, version)}/{MONTH}={month}" for m in some for month, version in m.items()}
    return sorted(where(manifests) - where(manifests[-keep:]))
