"""Unit conversions of the daily weather view.

The station reports inches, miles per hour and degrees Fahrenheit.  The
constants and their left-to-right order are part of the view's definition, so
they are written out and left to Catalyst's constant folding.  Inputs are
widened to double first; NULL propagates and nothing is rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion constants of the view: centimetres per inch, the view's miles to
# kilometres factor, seconds per hour divided by 100, millimetres per centimetre.
CM_PER_INCH = 2.54
KM_PER_MILE_FACTOR = 16.09
HOUR_FACTOR = 36
MM_PER_CM = 10


def _d(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def prec_cm(c: Column | str) -> Column:
    return _d(c) * CM_PER_INCH


def avg_wind_ms(c: Column | str) -> Column:
    """Miles per hour to metres per second, with the view's 16.09 / 36 factor."""
    return _d(c) * KM_PER_MILE_FACTOR / HOUR_FACTOR


def inches_to_mm(c: Column | str) -> Column:
    return _d(c) * CM_PER_INCH * MM_PER_CM


def fahrenheit_to_tenth_celsius(c: Column | str) -> Column:
    """(F - 32) * 5 / 90: degrees Celsius divided by ten, as the view names it."""
    return (_d(c) - 32) * 5 / 90


def metric_weather_columns() -> list[Column]:
    """The view's six measures, in view order, over a weather_observations row."""
    return [
        prec_cm("precipitation").alias("prec_cm"),
        avg_wind_ms("average_wind_speed").alias("avg_wind_ms"),
        inches_to_mm("snowfall").alias("snowfall_mm"),
        inches_to_mm("snow_depth").alias("snow_depth_mm"),
        fahrenheit_to_tenth_celsius("max_temperature").alias("max_temperature_tenth_celsius"),
        fahrenheit_to_tenth_celsius("min_temperature").alias("min_temperature_tenth_celsius"),
    ]
