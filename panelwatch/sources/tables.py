"""Declared schemas of the panel tables and readers that apply them.

Every table is read with an explicit ``StructType`` so that no schema is
inferred at scale and column pruning / filter push-down reach the parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TS = T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "zones": T.StructType([
        T.StructField("zone_code", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("period_hours", T.IntegerType()),
        T.StructField("capacity_mw", T.DoubleType()),
    ]),
    "series_catalog": T.StructType([
        T.StructField("series_id", T.LongType()),
        T.StructField("zone_code", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("has_wind", T.BooleanType()),
        T.StructField("has_solar", T.BooleanType()),
        T.StructField("created_at", _TS),
        T.StructField("notes", T.StringType()),
    ]),
    "meter_readings": T.StructType([
        T.StructField("reading_id", T.LongType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("zone_code", T.StringType()),
        T.StructField("ts", _TS),
        T.StructField("received_at", _TS),
        T.StructField("load", T.DoubleType()),
        T.StructField("wind", T.DoubleType()),
        T.StructField("solar", T.DoubleType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("source", T.StringType()),
    ]),
    "step_forecasts": T.StructType([
        T.StructField("step_id", T.LongType()), T.StructField("series_id", T.LongType()),
        T.StructField("ts", _TS), T.StructField("train_end", _TS),
        T.StructField("horizon", T.IntegerType()), T.StructField("yhat", T.DoubleType()),
        T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType()),
    ]),
    "forecast_log": T.StructType([
        T.StructField("forecast_id", T.LongType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("train_end", _TS),
        T.StructField("horizon", T.IntegerType()),
        T.StructField("ts", _TS),
        T.StructField("yhat", T.DoubleType()),
        T.StructField("lo", T.DoubleType()),
        T.StructField("hi", T.DoubleType()),
        T.StructField("issued_at", _TS),
    ]),
    "model_updates": T.StructType([
        T.StructField("update_id", T.LongType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("ts", _TS),
        T.StructField("strategy", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("duration_s", T.DoubleType()),
        T.StructField("mase_before", T.DoubleType()),
        T.StructField("mase_after", T.DoubleType()),
        T.StructField("pi_coverage_before", T.DoubleType()),
        T.StructField("pi_coverage_after", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ]),
    "events": T.StructType([
        T.StructField("event_id", T.LongType()), T.StructField("ts", _TS),
        T.StructField("user_id", T.LongType()), T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()), T.StructField("props", T.StringType()),
    ]),
    "anomaly_reviews": T.StructType([
        T.StructField("review_id", T.LongType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("ts", _TS),
        T.StructField("label", T.IntegerType()),
        T.StructField("reviewer", T.StringType()),
        T.StructField("reviewed_at", _TS),
        T.StructField("comment", T.StringType()),
    ]),
}

# Measure columns of the wide export; the zone prefix varies, so the wide
# schema is declared from the file's own column list (all measures DOUBLE).
WIDE_KEY_FIELDS = [
    T.StructField("utc_timestamp", _TS),
    T.StructField("cet_cest_timestamp", T.StringType()),
]


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one panel table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def wide_schema(columns: list[str]) -> T.StructType:
    """Schema of a wide export: the two stamp columns, every other column DOUBLE."""
    keys = {f.name: f.dataType for f in WIDE_KEY_FIELDS}
    return T.StructType([
        T.StructField(c, keys.get(c.strip(), T.DoubleType())) for c in columns
    ])


def read_wide(spark: SparkSession, path: str, fmt: str = "parquet",
              columns: list[str] | None = None) -> DataFrame:
    """Read a wide hourly export with a declared schema.

    ``columns`` is the header of the export.  When it is not given it is taken
    from the file footer (parquet) or the CSV header line, never from the data.
    Column names keep their raw spelling; ``trim_columns`` strips them.
    """
    if columns is None:
        if fmt == "csv":
            columns = spark.read.option("header", True).csv(path).columns
        else:
            columns = spark.read.parquet(path).columns
    schema = wide_schema(columns)
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.parquet(path)
