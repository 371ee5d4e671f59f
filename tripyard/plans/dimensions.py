"""Small tables that are replaced as a whole, such as zones and weather.

A new version is written beside the stored one, with all its checks, and only
then becomes the table.  A delivery that fails a check, or a build that stops
half-way, thus leaves the stored rows as they were.  Earlier versions stay, so
two builds can be compared.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.functions.fingerprint import row_fingerprint

VERSIONS_DDL = "table_name string, version bigint, location string, written_at timestamp"

# The column that names an entry of each versioned table.
ENTRY_KEYS = {"taxi_zones": "location_id", "weather_observations": "observation_date"}

CHANGES = "table_name string, entry string, change string, rows_before bigint, rows_after bigint"


def changed_entries(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Entries whose rows differ, compared as multisets with NULL equal to NULL: entry, change and row counts."""
    sides = [
        df.select(F.col(key).cast("string").alias("entry"), *row_fingerprint(df, df.columns), F.lit(side).alias("side"))
        for df, side in ((before, -1), (after, 1))
    ]
    rows = sides[0].unionByName(sides[1]).groupBy("entry", "_h1", "_h2").agg(
        F.count(F.when(F.col("side") < 0, 1)).alias("old"), F.count(F.when(F.col("side") > 0, 1)).alias("new")
    )
    entries = rows.groupBy("entry").agg(
        F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after"), F.max(F.col("old") != F.col("new")).alias("differs")
    )
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return entries.where("differs").select("entry", change.alias("change"), "rows_before", "rows_after")


class VersionedTables:
    """Versions of the small tables of one warehouse; ``name`` gives a table's name in the catalog."""

    def __init__(self, spark: SparkSession, root: str, name: Callable[[str], str]):
        self.spark = spark
        self.root = root
        self.name = name

    def _versions(self) -> DataFrame:
        return self.spark.table(self.name("table_versions"))

    def current(self) -> dict[str, int]:
        """The number of each table's current version; a table that was never replaced has none."""
        latest = self._versions().groupBy("table_name").agg(F.max("version").alias("version"))
        return {r.table_name: r.version for r in latest.collect()}

    def location(self, table: str, version: int | None) -> str:
        """Folder of one version; before the first one, that of the empty table."""
        row = self._versions().where((F.col("table_name") == table) & (F.col("version") == version)).first()
        return row.location if row else f"{self.root}/{table}"

    def attach(self, table: str) -> None:
        """Let the catalog's table show the latest version, also after a stop between writing and switching."""
        location = self.location(table, self.current().get(table))
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{location}'")

    def rows(self, table: str, version: int | None) -> DataFrame:
        schema = self.spark.table(self.name(table)).schema
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.location(table, version))

    def replace(self, table: str, rows: DataFrame) -> None:
        """Make ``rows`` the new version of ``table``, unless it holds the same rows already."""
        version = self.current().get(table)
        location = f"{self.root}/_versions/{table}/{uuid.uuid4().hex}"
        # Bounded by the number of zones or days, so one sorted file holds them.
        rows.repartition(1).sortWithinPartitions(ENTRY_KEYS[table]).write.parquet(location)
        new = self.spark.read.schema(self.spark.table(self.name(table)).schema).parquet(location)
        if version is not None and changed_entries(self.rows(table, version), new, ENTRY_KEYS[table]).isEmpty():
            return
        entry = self.spark.createDataFrame([(table, (version or 0) + 1, location)], "table_name string, version bigint, location string")
        entry.withColumn("written_at", F.current_timestamp()).coalesce(1).write.insertInto(self.name("table_versions"))
        self.attach(table)

    def changes_since(self, earlier: dict[str, int]) -> DataFrame:
        """Entries whose rows differ between the versions in ``earlier`` and the current ones: CHANGES."""
        report = self.spark.createDataFrame([], CHANGES)
        current = self.current()
        for table, key in ENTRY_KEYS.items():
            if current.get(table) != earlier.get(table):
                before, after = (self.rows(table, versions.get(table)) for versions in (earlier, current))
                changes = changed_entries(before, after, key).withColumn("table_name", F.lit(table))
                report = report.unionByName(changes)
        return report
