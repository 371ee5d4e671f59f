"""Files that tasks write and read by byte range in the cluster's shared storage.

A task may run twice, so every attempt writes under a new name and returns it;
only the names that Spark's successful tasks returned belong to the result.
"""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame

from tripyard.session import new_shared_folder


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a local, hdfs, s3, gs or abfs location, as Hadoop writes it."""
    uri = re.sub(r"^s3[an]:", "s3:", uri)
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def new_name(folder: str, part: int, suffix: str) -> str:
    return f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:12]}{suffix}"


def saved(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows once to the shared folder and go on from there, in far less space than a checkpoint takes."""
    folder = new_shared_folder(rows.sparkSession, purpose)
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
