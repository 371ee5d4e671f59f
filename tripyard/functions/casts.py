"""Casts between raw feed values and the fact tables' narrow types.

The fact tables declare unsigned 16- and 32-bit integers.  Spark has no
unsigned types, so the checks are explicit range tests with ``raise_error``;
they stay JVM-side and inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UINT16_MAX = 65_535
UINT32_MAX = 4_294_967_295


def typed_null(type_name: str) -> Column:
    return F.lit(None).cast(type_name)


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; any other value, NULL included, passes unchanged."""
    return F.nanvl(c, typed_null("double"))


def strict_unsigned(c: Column, name: str, upper: int = UINT16_MAX, to: str = "int") -> Column:
    """Numeric value to an unsigned integer, failing the job on a bad value.

    NaN and NULL give NULL; fractions truncate toward zero; a truncated value
    outside ``0..upper`` raises an error that names the column.
    """
    v = nan_to_null(c.cast("double"))
    # Truncation toward zero keeps (-1, upper + 1) in range; test the double
    # itself so that huge values cannot overflow before the check.
    bad = (v <= -1) | (v >= upper + 1)
    message = F.concat(F.lit(f"value out of range 0..{upper} in {name}: "), v.cast("string"))
    return F.when(v.isNull(), typed_null(to)).when(bad, F.raise_error(message).cast(to)).otherwise(v.cast(to))


def lenient_unsigned(c: Column, upper: int = UINT16_MAX, to: str = "int") -> Column:
    """Like :func:`strict_unsigned` but an unparsable or out-of-range value gives NULL."""
    v = nan_to_null(c.try_cast("double"))
    return F.when((v > -1) & (v < upper + 1), v.cast(to))


def whole_number(c: Column) -> Column:
    """Double truncated toward zero, NULL for NULL and NaN."""
    v = nan_to_null(c.cast("double"))
    # The remainder keeps the sign of the value, so this truncates toward zero
    # without an integer cast that could overflow.
    return v - (v % 1)
