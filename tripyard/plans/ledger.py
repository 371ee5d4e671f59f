"""The load ledger: which source files are in the fact tables, since when and as what.

Every load of a file adds a row.  Loads are numbered one after the other, so
their order never depends on a clock.  A row also keeps the file's size and time
of change as the landing folder listed them: a file that looks different there was
delivered again and has to be loaded again.  One build at a time may write.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEDGER_DDL = (
    "file_name string, filename string, feed string, rows_loaded bigint, rows_rejected bigint, load_id string, "
    "load_number bigint, loaded_by string, loaded_at timestamp, size_bytes bigint, modified_at timestamp_ntz, "
    "min_pickup timestamp_ntz, max_pickup timestamp_ntz"
)

SOURCE_DDL = "file_name string, filename string, feed string, size_bytes bigint, modified_at timestamp_ntz"


@dataclass(frozen=True)
class SourceFile:
    """A landing file; size and time of change are as listed when its load was planned, or unknown."""

    file_name: str
    stem: str
    feed: str
    size_bytes: int | None = None
    modified_at: dt.datetime | None = None


class LoadLedger:
    def __init__(self, spark: SparkSession, table: str):
        self.spark = spark
        self.table = table

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def listed(self, files: list[SourceFile]) -> DataFrame:
        return self.spark.createDataFrame(
            [(f.file_name, f.stem, f.feed, f.size_bytes, f.modified_at) for f in files], SOURCE_DDL
        )

    def _append(self, entries: DataFrame) -> None:
        last = self.rows().agg(F.max("load_number")).first()[0] or 0
        entries = entries.withColumns({"load_number": F.lit(last + 1), "loaded_at": F.current_timestamp()})
        columns = [
            (F.col(f.name) if f.name in entries.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in self.rows().schema
        ]
        entries.select(columns).coalesce(1).write.insertInto(self.table)

    def record(self, loaded: DataFrame, load_id: str, loaded_by: str) -> None:
        """Add finished loads: SOURCE_DDL with rows_loaded, rows_rejected and the span of pickup times."""
        self._append(loaded.withColumns({"load_id": F.lit(load_id), "loaded_by": F.lit(loaded_by)}))

    def mark_unfinished(self, files: list[SourceFile]) -> None:
        """From now on, and until they are recorded again, the next build takes these files as pending."""
        if files:
            self._append(self.listed(files))

    def latest(self) -> DataFrame:
        """The last row of every file."""
        rows = self.rows()
        last = rows.groupBy("file_name").agg(F.max_by(F.struct("*"), "load_number").alias("last"))
        return last.select("last.*")

    def up_to_date(self, listing: DataFrame) -> DataFrame:
        """file_name of the listed files (file_name, size_bytes, modified_at) whose last load finished with just these contents."""
        now = listing.select("file_name", F.struct("size_bytes", F.col("modified_at").cast("timestamp_ntz")).alias("now"))
        then = self.latest().where("rows_loaded IS NOT NULL").select("file_name", F.struct("size_bytes", "modified_at").alias("then"))
        return now.join(then, "file_name").where("now <=> then").select("file_name")

    def history(self) -> DataFrame:
        """Every finished load of every source file, numbered in load order; loads that failed have no row."""
        loads = Window.partitionBy("file_name").orderBy("load_number")
        return self.rows().where("rows_loaded IS NOT NULL").select(
            "file_name",
            "filename",
            "feed",
            F.row_number().over(loads).cast("int").alias("attempt"),
            "rows_loaded",
            "rows_rejected",
            F.col("loaded_at").alias("finished_at"),
            F.lead("load_number").over(loads).isNull().alias("is_current"),
        )
