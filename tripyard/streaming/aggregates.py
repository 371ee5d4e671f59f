"""Continuously maintained aggregates over trip streams.

A stateful streaming aggregation keeps its running counts in the checkpoint's
state store, so a restart resumes from the last committed micro-batch.  No
watermark is set: late rows, including clock faults decades off, still update
their window instead of being dropped.  State holds one entry per group (hour
and borough, or day and car type), which grows with the calendar span of the
data, not with the number of trips.

Each micro-batch's updated groups are written to ``<out>/batch_id=<n>`` by
dynamic partition overwrite, so replaying a batch after a crash rewrites the
same partition instead of appending twice.  The current result is the latest
row per group across batches (``max_by`` over ``batch_id``), computed with a
partial aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripyard.functions.timefn import truncate_to_hour
from tripyard.plans.trips import TripSource
from tripyard.streaming.ingest import feed_stream, normalised_stream


def hourly_pickups(normalised: DataFrame) -> DataFrame:
    """Trips per wall-clock pickup hour and pickup borough (NULL borough is a group)."""
    return normalised.groupBy(
        truncate_to_hour(F.col("pickup_datetime")).alias("window_start"), "pickup_borough"
    ).agg(F.count(F.lit(1)).alias("trips"))


def daily_revenue(normalised: DataFrame) -> DataFrame:
    """Trips, summed totals and summed fares per pickup date and car type."""
    return normalised.groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "car_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("fare_amount").alias("fares"),
    )


@dataclass
class MaintainedAggregate:
    """A streaming aggregate published as an upsert log under ``root``."""

    spark: SparkSession
    root: str
    keys: tuple[str, ...]

    @property
    def output(self) -> str:
        return f"{self.root}/updates"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.output)
        )

    def start(self, aggregated: DataFrame, available_now: bool = True) -> StreamingQuery:
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        writer = (
            aggregated.writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._publish)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def current(self) -> DataFrame:
        """The latest value of every group."""
        updates = self.spark.read.parquet(self.output)
        values = [c for c in updates.columns if c not in (*self.keys, "batch_id")]
        latest = updates.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_latest")
        )
        return latest.select(*self.keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def fhvhv_hourly_pickups_stream(src: TripSource, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    stream = feed_stream(src.spark, landing, src.tables.feed("fhvhv").schema, max_files_per_trigger)
    return hourly_pickups(normalised_stream(src, "fhvhv", stream))


def taxi_daily_revenue_stream(src: TripSource, landing: dict, max_files_per_trigger: int | None = None) -> DataFrame:
    parts = [
        normalised_stream(src, feed, feed_stream(src.spark, landing[feed], src.tables.feed(feed).schema, max_files_per_trigger))
        for feed in ("green", "yellow")
    ]
    return daily_revenue(reduce(DataFrame.unionByName, parts))
