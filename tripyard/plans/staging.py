"""Staging CSV round trips: export normalised trips, import staged CSV into the facts.

The export check compares what was written with what is read back as a
multiset, in one aggregation over row fingerprints: written rows count +1,
read-back rows -1, and any fingerprint whose counts do not cancel is a
mismatch.  Grouping absorbs hot groups of repeated rows in its partial
aggregation, so the check never gathers a whole file or a whole group in one
task, and only narrow fingerprints are shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.functions.files import feed_of
from tripyard.functions.fingerprint import row_fingerprint
from tripyard.operators.file_selection import landing_manifest
from tripyard.plans.ledger import SOURCE_DDL, SourceFile
from tripyard.plans.trips import TripSource
from tripyard.plans.warehouse import FACT_OF_FEED, FEEDS_OF_FACT, Warehouse
from tripyard.session import new_shared_folder, path_exists
from tripyard.sources.staging_csv import read_staged_csv, staged_files, staged_stem, write_staged_csv


def normalised_fact_rows(src: TripSource, fact: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [src.normalised(feed) for feed in FEEDS_OF_FACT[fact]])


def round_trip_report(written: DataFrame, read_back: DataFrame) -> DataFrame:
    """Per filename: rows written, rows read back, and the two-way multiset difference.

    Rows are compared by fingerprint: written rows count +1 and read-back rows
    -1 per (filename, fingerprint), so only three narrow columns are shuffled,
    and repeated rows collapse in the partial aggregation before the shuffle.
    """
    cols = [c for c in written.columns if c != "filename"]
    sides = [(written, F.lit(1)), (read_back, F.lit(-1))]
    signed = reduce(
        DataFrame.unionByName,
        [df.select("filename", *row_fingerprint(df, cols), side.alias("_side")) for df, side in sides],
    )
    by_row = signed.groupBy("filename", "_h1", "_h2").agg(
        F.count(F.when(F.col("_side") > 0, 1)).alias("_written"),
        F.count(F.when(F.col("_side") < 0, 1)).alias("_read"),
    )
    return by_row.groupBy("filename").agg(
        F.sum("_written").cast("bigint").alias("rows"),
        F.sum("_read").cast("bigint").alias("rows_read_back"),
        F.sum(F.abs(F.col("_written") - F.col("_read"))).cast("bigint").alias("mismatched_rows"),
    )


def staging_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every eligible source file's normalised rows to CSV and verify the read-back."""
    src = TripSource(spark, data_dir)
    folder = new_shared_folder(spark, "staging")
    reports = []
    for fact in FEEDS_OF_FACT:
        rows = normalised_fact_rows(src, fact)
        write_staged_csv(rows, f"{folder}/{fact}")
        back = read_staged_csv(spark, f"{folder}/{fact}", schemas.FACTS[fact][0])
        reports.append(round_trip_report(rows, back))
    report = reduce(DataFrame.unionByName, reports)
    return report.select("filename", feed_of(F.col("filename")).alias("feed"), "rows", "rows_read_back", "mismatched_rows")


@contextmanager
def staged_rows(spark: SparkSession, folder: str, fact: str, stems: set[str]) -> Iterator[DataFrame]:
    """Staged rows of some source files, for one load.

    A load goes through its rows three times: to find key ranges, to write and to
    quarantine.  Parsing CSV costs most of that, so the parsed columns are kept on the
    executors' disks until the load ends.
    """
    rows = read_staged_csv(spark, folder, schemas.FACTS[fact][0], stems).persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def import_staged(wh: Warehouse, folder: str, fact: str, feeds: tuple[str, ...] | None = None) -> None:
    """Load one fact table's staged CSV outputs, or those of some of its ``feeds``, with the fact load's rules.

    Columns are bound by header name.  The folder may hold outputs of other feeds; the
    names of the source files tell them apart.
    """
    feeds = FEEDS_OF_FACT[fact] if feeds is None else feeds
    stems = {s for s in map(staged_stem, staged_files(wh.spark, folder)) if s.split("_", 1)[0] in feeds}
    with staged_rows(wh.spark, folder, fact, stems) as staged:
        wh.write_fact(fact, staged, sorted(stems))


EXPORTS_DDL = f"{SOURCE_DDL}, rows bigint, export_number bigint, exported_at timestamp"


class StagingFolder:
    """One folder of staged CSV months that exports fill and imports read, feed by feed.

    Every exported month gets a mark once its rows are complete.  A month without a
    mark, such as one whose export stopped half-way, counts as not staged: the next
    export writes it again, and no import reads it.  Marks also keep the size and time
    of change of the source file, so a month delivered again is exported again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._marks = f"{self.folder}/_exports"

    def exports(self) -> DataFrame:
        """The last export of every month."""
        if not path_exists(self.spark, self._marks):
            return self.spark.createDataFrame([], EXPORTS_DDL)
        marks = self.spark.read.schema(EXPORTS_DDL).parquet(self._marks)
        return marks.groupBy("file_name").agg(F.max_by(F.struct("*"), "export_number").alias("last")).select("last.*")

    def not_staged(self, src: TripSource) -> list[SourceFile]:
        """Eligible landing files without a complete export of their present contents."""
        files = landing_manifest(src.tables.landing).where("eligible")
        contents = F.struct("size_bytes", "modified_at")
        done = self.exports().select("file_name", contents.alias("then"))
        rows = files.withColumn("now", contents).join(done, "file_name", "left").where("then IS NULL OR NOT now <=> then")
        # File metadata: one row per month.
        return [SourceFile(r.file_name, r.stem, r.feed, r.size_bytes, r.modified_at) for r in rows.orderBy("file_name").collect()]

    def export(self, src: TripSource) -> list[SourceFile]:
        """Write the normalised rows of every month not yet staged; the outputs of other months stay as they are."""
        files = self.not_staged(src)
        number = (self.exports().agg(F.max("export_number")).first()[0] or 0) + 1
        for fact, feeds in FEEDS_OF_FACT.items():
            raw = {f: src.tables.feed_files(f, [s.file_name for s in files if s.feed == f]) for f in feeds if any(s.feed == f for s in files)}
            if not raw:
                continue
            write_staged_csv(reduce(DataFrame.unionByName, [src.normalise_rows(f, rows) for f, rows in raw.items()]), self.folder)
            counts = reduce(DataFrame.unionByName, [rows.groupBy("source_file").count() for rows in raw.values()])
            held = {r.source_file: r["count"] for r in counts.collect()}
            marks = [
                (f.file_name, f.stem, f.feed, f.size_bytes, f.modified_at, held.get(f.file_name, 0), number) for f in files if f.feed in feeds
            ]
            rows = self.spark.createDataFrame(marks, EXPORTS_DDL.removesuffix(", exported_at timestamp"))
            rows.withColumn("exported_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(self._marks)
        return files

    def import_feed(self, wh: Warehouse, feed: str) -> list[SourceFile]:
        """Load one feed's complete exports into its fact table, unless the ledger has just these contents already."""
        exports = self.exports().where(F.col("feed") == feed)
        rows = exports.join(wh.ledger.up_to_date(exports), "file_name", "left_anti").orderBy("file_name").collect()
        files = [SourceFile(r.file_name, r.filename, r.feed, r.size_bytes, r.modified_at) for r in rows]
        if files:
            fact = FACT_OF_FEED[feed]
            # A month exported without rows may have older outputs.
            stems = {r.filename for r in rows if r.rows}
            with staged_rows(self.spark, self.folder, fact, stems) as staged:
                wh.load_rows(fact, staged, files, uuid.uuid4().hex, loaded_by="import")
        return files


def staging_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage normalised trips as CSV, import them into fresh fact tables, and count rows per file."""
    src = TripSource(spark, data_dir)
    folder = new_shared_folder(spark, "staging")
    wh = Warehouse.fresh(spark, "imported")
    wh.create()
    for fact in FEEDS_OF_FACT:
        write_staged_csv(normalised_fact_rows(src, fact), f"{folder}/{fact}")
        import_staged(wh, f"{folder}/{fact}", fact)
    return wh.file_counts()
