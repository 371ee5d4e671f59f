"""Normalised trips of the four feeds, planned lazily for reports and loads.

A :class:`TripSource` wraps one folder of raw tables.  It validates each
lookup once and hands out normalised feeds with only the columns a report
asks for, so most reports scan a handful of columns and skip the joins.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.operators.lookups import Dimension, base_dimension, zone_dimension
from tripyard.operators.normalise import SPECS, normalise
from tripyard.sources.tables import TripTables

FEEDS = ("fhv", "fhvhv", "green", "yellow")

# Columns every fact table has; ``all_trips`` unions the feeds over these.
COMMON_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_borough",
    "dropoff_borough",
    "filename",
)


class TripSource:
    """Normalised trips over a set of raw tables.

    ``data_dir`` names a folder of ``<table>.parquet`` files; alternatively
    ``tables`` supplies any object with the same interface, such as
    :class:`tripyard.sources.landing.LandingTables` over a real landing folder.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None, tables=None):
        self.spark = spark
        self.tables = tables if tables is not None else TripTables(spark, data_dir)

    @cached_property
    def zones(self) -> Dimension:
        return zone_dimension(self.tables.zones)

    @cached_property
    def bases(self) -> Dimension:
        return base_dimension(self.tables.bases)

    def _needs(self, feed: str, columns: list[str] | None) -> tuple[bool, bool]:
        spec = SPECS[feed]
        names = columns if columns is not None else spec.schema.fieldNames()
        kinds = {spec.rules[c].kind for c in names}
        return bool(kinds & {"pickup_borough", "dropoff_borough"}), bool(kinds & {"company", "base_licence"})

    def normalised(self, feed: str, columns: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
        """Eligible rows of one feed in its fact shape (all columns by default)."""
        need_zones, need_bases = self._needs(feed, columns)
        return normalise(
            self.tables.feed(feed),
            SPECS[feed],
            zones=self.zones if need_zones else None,
            bases=self.bases if need_bases else None,
            columns=columns,
            keep=keep,
        )

    def normalise_rows(self, feed: str, raw_rows: DataFrame) -> DataFrame:
        """All fact columns for ``raw_rows``, a filtered scan of the feed's raw table."""
        return normalise(raw_rows, SPECS[feed], zones=self.zones, bases=self.bases if feed in ("fhv", "fhvhv") else None)

    def all_trips(self, columns: list[str], feeds: tuple[str, ...] = FEEDS) -> DataFrame:
        """Union of the normalised feeds over common columns, with a ``feed`` column first."""
        unknown = set(columns) - set(COMMON_COLUMNS)
        if unknown:
            raise ValueError(f"not common to all fact tables: {sorted(unknown)}")
        parts = [self.normalised(f, list(columns)).select(F.lit(f).alias("feed"), *columns) for f in feeds]
        return reduce(DataFrame.unionByName, parts)


def fhv_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fhv trips in the 29-column for-hire fact shape, with company, licence and boroughs."""
    return TripSource(spark, data_dir).normalised("fhv")


def fhvhv_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw high-volume trips in the for-hire fact shape; the reported licence is kept as is."""
    return TripSource(spark, data_dir).normalised("fhvhv")


def green_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw green taxi trips in the 25-column taxi fact shape."""
    return TripSource(spark, data_dir).normalised("green")


def yellow_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw yellow taxi trips of files after 2010 in the 25-column taxi fact shape."""
    return TripSource(spark, data_dir).normalised("yellow")
