"""The online model on the live feed: refits and forecasts as readings arrive.

Every batch brings the drift test up to date, decides anew on the refits from the
earliest hour that it changed, and solves those whose 90-day window differs from
what the last fit knew.  Late readings thus correct the refits they touch, and how
the feed is cut into batches makes no difference to the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwatch.operators import anomaly as A
from panelwatch.operators import cleaning as C
from panelwatch.operators import online as O
from panelwatch.operators import sarima
from panelwatch.sources.tables import SCHEMAS
from panelwatch.streaming import jobs, logs

WINDOW = 2160  # loads behind a refit: 90 days
HALO_DAYS = 100  # where they usually lie; a series with longer gaps is read as a whole
SERVED, REFITS, STEPS = "served_from", "refits", "online_forecasts"
TYPES = {"long": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType(),
         "timestamp": T.TimestampType(), "array<double>": T.ArrayType(T.DoubleType())}


def _schema(columns: str) -> T.StructType:
    """Names and types, as in SQL; unlike Spark's own parser this needs no session."""
    return T.StructType([T.StructField(name, TYPES[kind]) for name, kind in (c.split() for c in columns.split(", "))])


SERVED_SCHEMA = T.StructType([T.StructField("series_id", T.LongType()), T.StructField("ts", T.TimestampType())])
REFIT_SCHEMA = _schema(sarima.REFIT_SCHEMA)
STEP_SCHEMA = _schema("series_id long, train_end timestamp, horizon int, ts timestamp, yhat double, lo double, "
                                   "hi double, window long")
KNOWN = REFIT_SCHEMA.fieldNames()[3:]


def _first_served(df: DataFrame) -> DataFrame:
    return df.groupBy("series_id").agg(F.min("ts").alias("ts"))


def _loads(spark: SparkSession, root: str, starts: DataFrame, lo: int | None) -> DataFrame:
    """Clean loads of the touched series, from ``HALO_DAYS`` before ``lo`` on if given."""
    raw = logs.read(spark, root, jobs.READINGS, SCHEMAS["meter_readings"]).drop("batch_id")
    if lo is not None:
        raw = raw.where(F.col("ts") >= jobs._at(lo, 24 * HALO_DAYS))
    raw = raw.join(starts, "series_id", "left_semi")
    return C.with_load(C.dedupe_readings(raw)).select("series_id", "ts", "load")


def current_refits(spark: SparkSession, root: str) -> DataFrame:
    """The update log: one row per refit, as the newest batch left it."""
    rows = logs.newest(logs.read(spark, root, REFITS, REFIT_SCHEMA), "series_id", "ts")
    return rows.where("reason IS NOT NULL").drop("batch_id")


def current_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """The forecast log: the steps of all refits that still stand."""
    steps = logs.read(spark, root, STEPS, STEP_SCHEMA).drop("batch_id").dropDuplicates(["series_id", "train_end", "horizon", "window"])
    stand = current_refits(spark, root).select("series_id", (F.col("ts") + F.expr("INTERVAL 1 HOUR")).alias("train_end"), "window")
    return steps.join(stand, stand.columns, "left_semi").drop("window")


def _refit_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int, held) -> None:
    starts = jobs.drift_batch(spark, root, batch, batch_id, held)
    if starts is None:
        return
    lo = jobs._micros(starts, "t0")
    online = batch.where(F.col("kind") == jobs.FORECASTS).select(f"{jobs.FORECASTS}.*").where("model = 'online'")
    logs.append(_first_served(online).select("series_id", "ts"), root, SERVED, batch_id)
    served = _first_served(logs.read(spark, root, SERVED, SERVED_SCHEMA))
    starts = held(starts.join(served.select("series_id", F.col("ts").alias("start")), "series_id"))

    near = held(_loads(spark, root, starts, lo))
    full = near.join(starts, "series_id").where("ts < t0").groupBy("series_id").count().where(F.col("count") >= WINDOW)
    short = starts.join(full, "series_id", "left_anti")
    loads = held(near.join(full, "series_id", "left_semi").unionByName(_loads(spark, root, short, None)))

    hours = loads.join(starts, "series_id").where("ts >= start").select("series_id", "ts")
    drift = logs.newest(logs.read(spark, root, "drift", jobs.DRIFT_LOG_SCHEMA).where(F.col("ts") >= jobs._at(lo))
                        .join(starts, "series_id", "left_semi"), "series_id", "ts")
    due = A.refit_triggers(hours, drift).join(starts.select("series_id", "t0"), "series_id").where("ts >= t0").drop("t0")
    old = held(current_refits(spark, root).where(F.col("ts") >= jobs._at(lo)).join(starts.select("series_id", "t0"), "series_id")
               .where("ts >= t0").drop("t0"))
    known = old.select("series_id", "ts", F.struct(*KNOWN).alias("known"))
    fits = held(sarima.refits(loads, due.join(known, ["series_id", "ts"], "left"), WINDOW))

    new = held(fits.join(old.select("series_id", "ts", "reason", "window"), ["series_id", "ts", "reason", "window"], "left_anti"))
    gone = old.join(fits, ["series_id", "ts"], "left_anti").select(
        "series_id", "ts", *[F.lit(None).cast(f.dataType).alias(f.name) for f in REFIT_SCHEMA.fields[2:]])
    logs.append(new.unionByName(gone), root, REFITS, batch_id)
    steps = O.forecast_log(new).join(new.select("series_id", (F.col("ts") + F.expr("INTERVAL 1 HOUR")).alias("train_end"), "window"),
                                     ["series_id", "train_end"])
    logs.append(steps.select(*STEP_SCHEMA.fieldNames()), root, STEPS, batch_id)


def start_online_adaptation(spark: SparkSession, source: str, root: str,
                            max_files: int | None = None, available_now: bool = True):
    """Follow the readings and online forecasts in ``source`` and keep the update
    log and the forecast log under ``root``.  Started again, it goes on where it stopped."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        held = jobs._Held()
        try:
            _refit_batch(spark, root, batch, batch_id, held)
        finally:
            held.release()
        jobs.merge_drift(spark, root, batch_id)
        logs.merge(spark, root, SERVED, SERVED_SCHEMA, batch_id, lambda df: _first_served(df).withColumn("batch_id", F.lit(0).cast("long")))
        logs.merge(spark, root, REFITS, REFIT_SCHEMA, batch_id, lambda df: logs.newest(df, "series_id", "ts"))
        logs.merge(spark, root, STEPS, STEP_SCHEMA, batch_id, lambda df: logs.newest(df, "series_id", "train_end", "horizon"))

    stream = jobs._combined_stream(spark, source, max_files)
    return jobs._run(stream, handle, os.path.join(root, "_checkpoint_adaptation"), available_now)
