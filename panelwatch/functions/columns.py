"""Scalar column expressions (all JVM-side, inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL.  Spark sorts NaN above every number and a NaN poisons
    running sums, so measures carry SQL NULL only."""
    c = _c(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def hour_of(c) -> Column:
    """Truncate a timestamp to its whole UTC hour."""
    return F.date_trunc("hour", _c(c))


def clean_token(c) -> Column:
    """Lower-case a label and strip surrounding white space."""
    return F.lower(F.regexp_replace(_c(c), r"^\s+|\s+$", ""))


def iso_z(c) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ssZ`` (UTC session zone)."""
    return F.date_format(_c(c), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def hours_between(later, earlier) -> Column:
    """Signed difference of two timestamps in hours, as a double."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(3.6e9)


def flag(cond: Column) -> Column:
    """Boolean condition as 0/1 INT, with NULL counted as 0."""
    return F.coalesce(cond, F.lit(False)).cast("int")
