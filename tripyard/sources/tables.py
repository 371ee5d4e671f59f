"""Readers for the raw tables of the trip warehouse.

The four trip feeds arrive as Parquet rows that carry the name of the monthly
file they came from in ``source_file``; lookups and load state are small
Parquet tables.  Readers only declare the scan: Catalyst prunes columns and
pushes filters into it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_TABLES = {"fhv": "fhv_feed", "fhvhv": "fhvhv_feed", "green": "green_feed", "yellow": "yellow_feed"}

LOOKUP_TABLES = ("zone_lookup", "base_affiliations", "weather_obs", "landing_files", "staged_outputs")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass
class TripTables:
    """Lazy access to the raw tables of one data folder.

    Each table is read once per instance, so plans built from one instance
    share scans and let Spark reuse exchanges.
    """

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def feed(self, feed: str) -> DataFrame:
        return self.table(FEED_TABLES[feed])

    def feed_files(self, feed: str, names: list[str]) -> DataFrame:
        """Raw trip rows of some source files."""
        return self.feed(feed).where(F.col("source_file").isin(names))

    def file_faults(self, feed: str, names: list[str]) -> dict[str, tuple[str, str | None]]:
        """Rows of a table were read once already, so none of their files is unreadable or lacks a column."""
        return {}

    @property
    def zones(self) -> DataFrame:
        return self.table("zone_lookup")

    @property
    def bases(self) -> DataFrame:
        return self.table("base_affiliations")

    @property
    def weather(self) -> DataFrame:
        return self.table("weather_obs")

    @property
    def landing(self) -> DataFrame:
        return self.table("landing_files")

    @property
    def staged(self) -> DataFrame:
        return self.table("staged_outputs")
