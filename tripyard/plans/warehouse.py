"""The trip warehouse: schema, dimensions, weather view, fact loads and ledger.

Layout (all Parquet, under one root folder, registered in one database):

* ``fhv_trips`` and ``taxi_trips``: fact tables partitioned by ``filename``
  (the source file's stem) and sorted by the table's sort key (company or car
  type, then pickup time), so row-group statistics stay tight; a source file too
  large for one task becomes several Parquet files whose key ranges do not overlap.
* ``fhv_trips_quarantine`` / ``taxi_trips_quarantine``: rows a load refused,
  with a reason, also by ``filename``; views ``*_rejected`` show the rows.
* ``taxi_zones``, ``weather_observations``: dimensions, sorted by their key and
  kept in versions (``table_versions``).
* ``daily_weather_conditions``: a replaceable view in metric units.
* ``load_ledger``: one row per load of a source file.
* ``load_faults``: files that a build set aside, with their fault.

Loads are idempotent: a source file's rows are written by dynamic partition
overwrite, which replaces exactly the partitions of the files being loaded,
and a fact table's files enter the ledger only after their rows committed.  A
load that stops at any point is therefore repeated from the ledger without
duplicates.  A file that cannot be loaded never stops the others.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.functions.casts import strict_unsigned
from tripyard.functions.weather import (
    CM_PER_INCH,
    HOUR_FACTOR,
    KM_PER_MILE_FACTOR,
    MM_PER_CM,
)
from tripyard.operators import conform
from tripyard.operators.file_selection import pending_sources
from tripyard.operators.lookups import checked_dimension
from tripyard.operators.normalise import SPECS, oversized
from tripyard.plans.dimensions import VERSIONS_DDL, VersionedTables
from tripyard.plans.ledger import LEDGER_DDL, LoadLedger, SourceFile
from tripyard.plans.trips import TripSource
from tripyard.session import SPARK_ERRORS, apply_runtime_defaults, new_shared_folder, path_exists

DEFAULT_DATABASE = "trip_warehouse"

FEEDS_OF_FACT = {"fhv_trips": ("fhv", "fhvhv"), "taxi_trips": ("green", "yellow")}
FACT_OF_FEED = {feed: fact for fact, feeds in FEEDS_OF_FACT.items() for feed in feeds}

DAILY_WEATHER_VIEW_SQL = f"""
SELECT observation_date,
  CAST(precipitation AS DOUBLE) * {CM_PER_INCH} AS prec_cm,
  CAST(average_wind_speed AS DOUBLE) * {KM_PER_MILE_FACTOR} / {HOUR_FACTOR} AS avg_wind_ms,
  CAST(snowfall AS DOUBLE) * {CM_PER_INCH} * {MM_PER_CM} AS snowfall_mm,
  CAST(snow_depth AS DOUBLE) * {CM_PER_INCH} * {MM_PER_CM} AS snow_depth_mm,
  (CAST(max_temperature AS DOUBLE) - 32) * 5 / 90 AS max_temperature_tenth_celsius,
  (CAST(min_temperature AS DOUBLE) - 32) * 5 / 90 AS min_temperature_tenth_celsius
FROM {{weather}}
"""

FAULTS_DDL = (
    "file_name string, filename string, feed string, fault string, detail string, size_bytes bigint, "
    "modified_at timestamp_ntz, load_id string, found_at timestamp"
)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, database: str = DEFAULT_DATABASE):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.ledger = LoadLedger(spark, self.name("load_ledger"))
        self.versions = VersionedTables(spark, self.root, self.name)
        apply_runtime_defaults(spark)

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "warehouse") -> Warehouse:
        """A new, empty warehouse in its own folder under the shared checkpoint root."""
        root = new_shared_folder(spark, purpose)
        return cls(spark, root, database=f"tripyard_{root.rsplit('-', 1)[-1]}")

    # Names ---------------------------------------------------------------

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    # Schema --------------------------------------------------------------

    def create(self) -> None:
        """Create the database, tables and view if absent; re-attach existing data."""
        sql = self.spark.sql
        sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION '{self.root}/_database'")
        for fact, (schema, _) in schemas.FACTS.items():
            self._create(fact, schemas.ddl_of(schema), partitioned=True)
            self._create(f"{fact}_quarantine", conform.quarantine_ddl(fact), partitioned=True)
            sql(
                f"CREATE OR REPLACE VIEW {self.name(fact + '_rejected')} AS "
                f"SELECT * FROM {self.name(fact + '_quarantine')} WHERE reason IS NOT NULL"
            )
        self._create("load_ledger", LEDGER_DDL, partitioned=False)
        self._create("load_faults", FAULTS_DDL, partitioned=False)
        self._create("table_versions", VERSIONS_DDL, partitioned=False)
        for table, ddl in (("taxi_zones", schemas.TAXI_ZONES_DDL), ("weather_observations", schemas.WEATHER_DDL)):
            self._create(table, ddl, partitioned=False)
            self.versions.attach(table)
        sql(
            f"CREATE OR REPLACE VIEW {self.name('daily_weather_conditions')} AS "
            + DAILY_WEATHER_VIEW_SQL.format(weather=self.name("weather_observations"))
        )

    def _create(self, table: str, ddl: str, partitioned: bool) -> None:
        part = "PARTITIONED BY (filename)" if partitioned else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({ddl}) USING parquet {part} LOCATION '{self.path(table)}'"
        )
        if partitioned and path_exists(self.spark, self.path(table)):
            self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")

    # Dimensions ------------------------------------------------------------

    def load_zones(self, zones: DataFrame) -> None:
        """Replace the zone dimension; a zone lookup with a repeated location_id leaves it as it is."""
        dim = checked_dimension(zones, "location_id", "zone lookup")
        rows = dim.df.select(
            F.col("location_id").cast("int").alias("location_id"),
            F.col("borough").cast("string").alias("borough"),
            F.col("zone").cast("string").alias("zone"),
            F.lit(None).cast("string").alias("service_zone"),
        )
        self.versions.replace("taxi_zones", rows)

    def load_weather(self, weather: DataFrame) -> None:
        """Replace the weather table; observations with a value too large for it leave it as it is."""
        rows = weather.select(
            F.coalesce(
                F.col("observation_date").cast("date"), F.raise_error(F.lit("NULL observation_date")).cast("date")
            ).alias("observation_date"),
            *[F.col(c).cast("float").alias(c) for c in ("average_wind_speed", "precipitation", "snowfall", "snow_depth")],
            strict_unsigned(F.col("max_temperature"), "max_temperature", 255, "smallint").alias("max_temperature"),
            _signed_byte(F.col("min_temperature")).alias("min_temperature"),
        )
        self.versions.replace("weather_observations", rows)

    # Facts -----------------------------------------------------------------

    def write_fact(self, fact: str, normalised: DataFrame, stems: list[str] | None = None) -> None:
        """Replace the partitions of every source file present in ``normalised``.

        ``stems``, when given, lists every file of this load.  A file whose rows
        are now all rejected loses its old rows once the new ones of the other
        files are written, so a load that fails leaves every old row.  A
        file that had quarantined rows before but has none now gets one
        all-NULL marker row in its quarantine partition (hidden by the
        ``*_rejected`` view), so its stale rejects are replaced too; files
        without an earlier partition need neither.
        """
        earlier = sorted(set(stems or ()) & self.partitions(fact))
        good = conform.accepted(normalised, fact)
        self.replace_partitions(fact, good)
        # Only now, with the new rows in place, do old rows go of files that have no accepted row any more.
        if earlier:
            replaced = {r.filename for r in good.where(F.col("filename").isin(earlier)).select("filename").distinct().collect()}
            for stem in sorted(set(earlier) - replaced):
                self._empty_partition(fact, stem)
        bad = conform.rejected(normalised, fact)
        stale = sorted(set(stems or ()) & self.partitions(f"{fact}_quarantine"))
        if stale:
            bad = bad.unionByName(self._quarantine_markers(fact, stale))
        bad.sortWithinPartitions("filename").write.insertInto(self.name(f"{fact}_quarantine"), overwrite=True)

    def replace_partitions(self, fact: str, rows: DataFrame) -> None:
        """Replace the stored rows of every source file present in ``rows``, which have the fact table's columns."""
        _, sort_cols = schemas.FACTS[fact]
        # Ranges of file and key: a month too large for one task is split into files
        # that follow one another in key order.
        laid_out = rows.repartitionByRange("filename", *sort_cols)
        laid_out.sortWithinPartitions("filename", *sort_cols).write.insertInto(self.name(fact), overwrite=True)

    def _empty_partition(self, table: str, stem: str) -> None:
        """Replace one file's partition with no rows (a static partition overwrite).

        Used after a reload for files whose new rows are all rejected.
        """
        columns = [f for f in self.table(table).schema.fields if f.name != "filename"]
        empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in columns)
        self.spark.sql(
            f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION (filename = :stem) SELECT {empty} WHERE false",
            args={"stem": stem},
        )

    def partitions(self, table: str) -> set[str]:
        """Filenames that have a partition in ``table`` (catalog metadata, no data read)."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        return {unquote(r[0].split("=", 1)[1]) for r in rows}

    def _quarantine_markers(self, fact: str, stems: list[str]) -> DataFrame:
        """One all-NULL row per file (reason NULL), hidden by the ``*_rejected`` view."""
        schema = self.table(f"{fact}_quarantine").schema
        marks = self.spark.createDataFrame([(s,) for s in stems], "filename string")
        return marks.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name != "filename"], "filename")

    def rows_per_file(self, table: str, stems: list[str]) -> DataFrame:
        """Row counts and pickup-time span per filename of ``table``, read from only those partitions."""
        t = self.table(table)
        if table.endswith("_quarantine"):
            t = t.where(F.col("reason").isNotNull())
        return (
            t.where(F.col("filename").isin(stems))
            .groupBy("filename")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.min("pickup_datetime").alias("min_pickup"),
                F.max("pickup_datetime").alias("max_pickup"),
            )
        )

    # Loads -------------------------------------------------------------------

    def load_files(
        self,
        src: TripSource,
        files: list[SourceFile],
        load_id: str,
        before_ledger: Callable[[list[SourceFile]], None] | None = None,
        loaded_by: str = "batch",
    ) -> None:
        """Load the trip rows of ``files``, one fact table after the other, and record each table's files."""
        for fact, feeds in FEEDS_OF_FACT.items():
            mine = [f for f in files if f.feed in feeds]
            if not mine:
                continue
            parts = []
            for feed in feeds:
                names = [f.file_name for f in mine if f.feed == feed]
                if names:
                    parts.append(src.normalise_rows(feed, src.tables.feed_files(feed, names)))
            self.load_rows(fact, reduce(DataFrame.unionByName, parts), mine, load_id, before_ledger, loaded_by)

    def load_rows(
        self,
        fact: str,
        normalised: DataFrame,
        files: list[SourceFile],
        load_id: str,
        before_ledger: Callable[[list[SourceFile]], None] | None = None,
        loaded_by: str = "batch",
    ) -> None:
        """Replace the rows of ``files`` in one fact table, then record them; files without rows are emptied."""
        self.write_fact(fact, normalised, sorted({f.stem for f in files}))
        if before_ledger is not None:
            before_ledger(files)
        self.record_files(fact, files, load_id, loaded_by)

    def record_files(self, fact: str, files: list[SourceFile], load_id: str, loaded_by: str = "batch") -> None:
        """Enter ``files`` into the ledger with the rows that the tables hold of them now."""
        stems = sorted({f.stem for f in files})
        loaded = self.rows_per_file(fact, stems).withColumnRenamed("rows", "rows_loaded")
        rejected = self.rows_per_file(f"{fact}_quarantine", stems).select("filename", F.col("rows").alias("rows_rejected"))
        entries = self.ledger.listed(files).join(loaded, "filename", "left").join(rejected, "filename", "left")
        self.ledger.record(entries.fillna(0, ["rows_loaded", "rows_rejected"]), load_id, loaded_by)

    def pending(self, src: TripSource) -> DataFrame:
        """Eligible landing files neither staged complete nor loaded with their present contents.

        A file whose size or time of change is no longer that of its last load was
        delivered again, and is pending again.
        """
        listing = src.tables.landing.select("file_name", "size_bytes", F.col("modified_at").cast("timestamp_ntz").alias("modified_at"))
        todo = pending_sources(src.tables.landing, src.tables.staged)
        return todo.join(self.ledger.up_to_date(listing), "file_name", "left_anti").join(listing, "file_name")

    def _refuse_shared_stems(self, files: list[SourceFile]) -> None:
        """Two files with one stem would write the same partition and lose rows of one of them."""
        known = self.table("load_ledger").select("file_name", "filename").distinct().collect()
        names: dict[str, set[str]] = {}
        for file_name, stem in [*((r.file_name, r.filename) for r in known), *((f.file_name, f.stem) for f in files)]:
            names.setdefault(stem, set()).add(file_name)
        shared = sorted(", ".join(sorted(n)) for n in names.values() if len(n) > 1)
        if shared:
            raise ValueError(f"landing files share a stem, rename or remove one: {'; '.join(shared)}")

    def find_faults(self, src: TripSource, files: list[SourceFile]) -> dict[SourceFile, tuple[str, str | None]]:
        """(fault, detail) of the files that cannot be loaded.

        ``unreadable``: no Parquet file, or one cut short.  ``missing_column``: without
        a column that every trip needs.  ``bad_value``: holds a number too large for its
        fact table.  The search for such numbers reads only the row groups whose
        statistics allow one.
        """
        found: dict[SourceFile, tuple[str, str | None]] = {}
        for feed in sorted({f.feed for f in files}):
            mine = {f.file_name: f for f in files if f.feed == feed}
            faults = src.tables.file_faults(feed, sorted(mine))
            sound = sorted(mine.keys() - faults.keys())
            if sound:
                rows = oversized(src.tables.feed_files(feed, sound), SPECS[feed])
                faults |= {r.source_file: ("bad_value", None) for r in rows.select("source_file").distinct().collect()}
            found |= {mine[name]: fault for name, fault in faults.items()}
        return found

    def _set_aside(self, faults: dict[SourceFile, tuple[str, str | None]], load_id: str) -> None:
        if faults:
            rows = [(f.file_name, f.stem, f.feed, *fault, f.size_bytes, f.modified_at, load_id) for f, fault in faults.items()]
            faulty = self.spark.createDataFrame(rows, FAULTS_DDL.removesuffix(", found_at timestamp"))
            faulty.withColumn("found_at", F.current_timestamp()).coalesce(1).write.insertInto(self.name("load_faults"))

    def load_sound_files(
        self,
        src: TripSource,
        files: list[SourceFile],
        load_id: str,
        before_ledger: Callable[[list[SourceFile]], None] | None = None,
        loaded_by: str = "batch",
    ) -> None:
        """Load ``files``, setting aside in ``load_faults`` those that cannot be loaded.

        Damage that only shows while rows are read makes a load fail.  Its files are
        then loaded in ever smaller groups until the damaged ones stand alone, with
        the fault ``failed``.  Where not a single file loads, the error is raised.
        """
        faults = self.find_faults(src, files)
        self._set_aside(faults, load_id)
        waiting, errors, loaded = [[f for f in files if f not in faults]], {}, False
        while waiting:
            group = waiting.pop()
            try:
                self.load_files(src, group, load_id, before_ledger, loaded_by)
                loaded = loaded or bool(group)
            except SPARK_ERRORS as error:
                if len(group) > 1:
                    waiting += [group[len(group) // 2 :], group[: len(group) // 2]]
                else:
                    errors[group[0]] = error
        if errors and not loaded:
            raise next(iter(errors.values()))
        self._set_aside({f: ("failed", str(error)[:1000]) for f, error in errors.items()}, load_id)

    def faulty_files(self) -> DataFrame:
        """Files set aside that were not loaded since, with their latest fault."""
        latest = self.table("load_faults").groupBy("file_name").agg(F.max_by(F.struct("*"), "found_at").alias("last"))
        mended = self.ledger.latest().where("rows_loaded IS NOT NULL").select("file_name", "loaded_at")
        return latest.select("last.*").join(mended, "file_name", "left").where("loaded_at IS NULL OR loaded_at < found_at").drop("loaded_at")

    def run(
        self,
        src: TripSource,
        files_per_batch: int | None = None,
        max_batches: int | None = None,
        before_ledger: Callable[[list[SourceFile]], None] | None = None,
    ) -> DataFrame:
        """The whole build: schema, dimensions as they are now, then every pending file, batch by batch.

        Files are taken in name order, ``files_per_batch`` at a time (all at
        once by default).  ``max_batches`` stops the run early, as a scheduler
        would between slots.  Returns the ledger rows this run wrote; files that
        could not be loaded are in :meth:`faulty_files` and stay pending.
        """
        self.create()
        self.load_zones(src.tables.zones)
        self.load_weather(src.tables.weather)
        # The pending list is file metadata (one row per landing file), not trip data.
        pending = self.pending_files(src)
        self._refuse_shared_stems(pending)
        size = files_per_batch or max(len(pending), 1)
        batches = [pending[i : i + size] for i in range(0, len(pending), size)]
        load_id = uuid.uuid4().hex
        for i, batch in enumerate(batches):
            if max_batches is not None and i >= max_batches:
                break
            self.load_sound_files(src, batch, load_id, before_ledger)
        return self.table("load_ledger").where(F.col("load_id") == load_id).select(
            "file_name", "filename", "feed", "rows_loaded", "rows_rejected"
        )

    def pending_files(self, src: TripSource) -> list[SourceFile]:
        rows = self.pending(src).orderBy("file_name").collect()
        return [SourceFile(r.file_name, r.stem, r.feed, r.size_bytes, r.modified_at) for r in rows]

    def reload_file(self, src: TripSource, source: SourceFile, raw_rows: DataFrame) -> None:
        """Replace the rows of one source file with ``raw_rows`` (that file's raw trip rows).

        Only that file's partitions of the fact and quarantine tables are
        rewritten; every other file keeps its rows.  The ledger first marks the file
        as unfinished, so that the next build loads it again if this one stops
        half-way, and then gains a row with the new counts.
        """
        self.ledger.mark_unfinished([source])
        fact = FACT_OF_FEED[source.feed]
        rows = src.normalise_rows(source.feed, raw_rows.where(F.col("source_file") == source.file_name))
        self.write_fact(fact, rows, [source.stem])
        self.record_files(fact, [source], uuid.uuid4().hex)

    def reload_files(self, src: TripSource, sources: list[SourceFile]) -> None:
        """Load ``sources`` again from ``src``, replacing their earlier rows."""
        if sources:
            self.ledger.mark_unfinished(sources)
            self.load_files(src, sources, uuid.uuid4().hex)

    def trips_between(self, fact: str, start, end) -> DataFrame:
        """Rows of ``fact`` with ``start <= pickup_datetime < end``, reading only files that can hold them.

        Each file's pickup span comes from its latest ledger row; only files
        whose span overlaps the range are read (partition pruning on
        ``filename``), so late rows and clock faults are still found.  Files
        reach the ledger through :meth:`run` and :meth:`reload_file`; rows
        written with a bare :meth:`write_fact` are not covered.
        """
        # A file whose last load did not finish still holds the rows of the one before.
        latest = self.table("load_ledger").where("rows_loaded IS NOT NULL").groupBy("filename").agg(
            F.max_by(F.struct("min_pickup", "max_pickup"), F.col("load_number")).alias("_span")
        )
        lo, hi = _wall_clock(start), _wall_clock(end)
        # One row per loaded file: file metadata, not trip data.
        files = [
            r.filename
            for r in latest.where((F.col("_span.min_pickup") < hi) & (F.col("_span.max_pickup") >= lo)).collect()
        ]
        pickup = F.col("pickup_datetime")
        return self.table(fact).where(F.col("filename").isin(files) & (pickup >= lo) & (pickup < hi))

    def file_counts(self) -> DataFrame:
        """Rows per fact table and filename, read from the tables."""
        parts = [
            self.table(fact).groupBy("filename").agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(fact).alias("fact"), "filename", "rows"
            )
            for fact in FEEDS_OF_FACT
        ]
        return reduce(DataFrame.unionByName, parts)


def _wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or text, never shifted by the session zone."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def _signed_byte(c):
    v = c.cast("double")
    bad = (v < -128) | (v > 127)
    return F.when(bad, F.raise_error(F.concat(F.lit("min_temperature out of range: "), v.cast("string"))).cast("tinyint")).otherwise(
        c.cast("tinyint")
    )


# Jobs ------------------------------------------------------------------------


def zone_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zone lookup into the typed zone dimension and read it back."""
    wh = Warehouse.fresh(spark, "zones")
    wh.create()
    wh.load_zones(TripSource(spark, data_dir).tables.zones)
    return wh.table("taxi_zones")


def weather_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily observations into the typed weather table and read it back."""
    wh = Warehouse.fresh(spark, "weather")
    wh.create()
    wh.load_weather(TripSource(spark, data_dir).tables.weather)
    return wh.table("weather_observations")


def daily_weather_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather in metric units, through the warehouse's replaceable view."""
    wh = Warehouse.fresh(spark, "weather")
    wh.create()
    wh.load_weather(TripSource(spark, data_dir).tables.weather)
    return wh.table("daily_weather_conditions")


def _fact_load(spark: SparkSession, data_dir: str, fact: str) -> DataFrame:
    src = TripSource(spark, data_dir)
    wh = Warehouse.fresh(spark, fact)
    wh.create()
    rows = reduce(DataFrame.unionByName, [src.normalised(feed) for feed in FEEDS_OF_FACT[fact]])
    wh.write_fact(fact, rows)
    return wh.table(fact)


def fhv_trips_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load normalised fhv and fhvhv trips into the for-hire fact table and read it back."""
    return _fact_load(spark, data_dir, "fhv_trips")


def taxi_trips_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load normalised green and yellow trips into the taxi fact table and read it back."""
    return _fact_load(spark, data_dir, "taxi_trips")


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse from scratch and report, per pending file, rows loaded and rejected."""
    return Warehouse.fresh(spark).run(TripSource(spark, data_dir))
