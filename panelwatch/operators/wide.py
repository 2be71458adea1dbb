"""The raw wide export: measure-column discovery, wide-to-tidy and trailing
retention.

Column discovery reads only the schema (plan-build time); the data pass is a
single scan that unpivots every zone at once with ``inline(array(struct..))``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwatch.functions import iso_z, nan_to_null

# Substring rules that pick a zone's measure columns, in priority order.
# load: actual load from the transparency platform, else any actual load.
# wind: total wind generation, else onshore wind; offshore never counts.
# solar: solar generation.
LOAD_MARK = "_load_actual"
MEASURE_RULES = {
    "load": [["{id}_load_actual", "entsoe_transparency"], ["{id}_load_actual"]],
    "wind": [["{id}_wind_generation_actual"], ["{id}_wind_onshore_generation_actual"]],
    "solar": [["{id}_solar_generation_actual"]],
}
EXCLUDED_WORD = "offshore"


@dataclass(frozen=True)
class MeasureSource:
    series_id: str
    measure: str
    source_column: str | None
    fallback: bool


def trim_columns(df: DataFrame) -> DataFrame:
    """Strip blanks from every column name."""
    return df.toDF(*[c.strip() for c in df.columns])


def zone_ids(columns: list[str]) -> list[str]:
    """Zone prefixes: the text before ``_load_actual`` in any column name."""
    out: list[str] = []
    for c in columns:
        if LOAD_MARK in c:
            z = c[: c.index(LOAD_MARK)]
            if z and z not in out:
                out.append(z)
    return out


def discover(columns: list[str], zone: str) -> list[MeasureSource]:
    """Source column per measure for one zone (first match in schema order).

    Raises ``ValueError`` when the zone has no load column.
    """
    found = []
    for measure, rules in MEASURE_RULES.items():
        pick, fb = None, False
        for level, parts in enumerate(rules):
            subs = [p.format(id=zone) for p in parts]
            hits = [c for c in columns if all(s in c for s in subs) and EXCLUDED_WORD not in c]
            if hits:
                pick, fb = hits[0], level > 0
                break
        if measure == "load" and pick is None:
            raise ValueError(f"zone {zone!r} has no load column")
        found.append(MeasureSource(zone, measure, pick, fb))
    return found


def measure_map(columns: list[str]) -> list[MeasureSource]:
    """Measure sources of every zone found in ``columns`` (names stripped)."""
    cols = [c.strip() for c in columns]
    return [m for z in zone_ids(cols) for m in discover(cols, z)]


def to_tidy(wide: DataFrame) -> DataFrame:
    """Wide export -> (series_id, ts, load, wind, solar) for all zones in one
    pass; NaN becomes NULL, absent measures are NULL columns."""
    wide = trim_columns(wide)
    sources = measure_map(wide.columns)
    zones = {}
    for m in sources:
        zones.setdefault(m.series_id, {})[m.measure] = m.source_column

    def val(col):
        return nan_to_null(F.col(col)) if col else F.lit(None).cast("double")

    structs = [F.struct(F.lit(z).alias("series_id"), F.col("utc_timestamp").alias("ts"),
                        *[val(cols.get(k)).alias(k) for k in ("load", "wind", "solar")])
               for z, cols in zones.items()]
    return wide.select(F.inline(F.array(*structs)))


def tidy_clean(candidates: DataFrame) -> DataFrame:
    """Drop rows without load or stamp, impute wind/solar with the zone mean
    over the remaining candidates (0 if none), keep one row per (zone, ts)."""
    kept = candidates.where(F.col("load").isNotNull() & F.col("ts").isNotNull())
    means = kept.groupBy("series_id").agg(F.avg("wind").alias("mw"), F.avg("solar").alias("ms"))
    filled = kept.join(F.broadcast(means), "series_id").select(
        "series_id", "ts", "load",
        F.coalesce("wind", "mw", F.lit(0.0)).alias("wind"),
        F.coalesce("solar", "ms", F.lit(0.0)).alias("solar"))
    one = filled.groupBy("series_id", "ts").agg(
        F.first(F.struct("load", "wind", "solar")).alias("r"))
    return one.select("series_id", "ts", "r.load", "r.wind", "r.solar")


def retention_start(wide: DataFrame, years: int = 3) -> Column:
    """``utc_timestamp >= max(utc_timestamp) - years`` as a predicate on a
    literal: the maximum is read once (one column, one value), so the cut is
    a plain filter that reaches the parquet scan instead of a join with a
    one-row table.  An empty table keeps nothing."""
    m = wide.agg(F.unix_micros(F.max("utc_timestamp")).alias("m")).first()["m"]
    if m is None:
        return F.lit(False)
    start = F.timestamp_micros(F.lit(int(m))) - F.expr(f"INTERVAL {int(years)} YEARS")
    return F.col("utc_timestamp") >= start


def retention_cut(wide: DataFrame, years: int = 3) -> DataFrame:
    """Rows with ``utc_timestamp >= max - years`` (calendar years, inclusive);
    the stamp is rendered as ``yyyy-MM-ddTHH:mm:ssZ``."""
    wide = trim_columns(wide)
    cut = wide.where(retention_start(wide, years))
    return cut.withColumn("utc_timestamp", iso_z("utc_timestamp"))


def retention_report(wide: DataFrame, years: int = 3) -> DataFrame:
    """Kept rows, removed rows and percent removed of ``retention_cut``."""
    wide = trim_columns(wide)
    keep = F.coalesce(retention_start(wide, years), F.lit(False))
    agg = wide.agg(F.count_if(keep).alias("kept"), F.count_if(~keep).alias("removed"))
    total = F.col("kept") + F.col("removed")
    return agg.select("kept", "removed",
                      F.when(total > 0, 100.0 * F.col("removed") / total).otherwise(0.0)
                      .alias("pct_removed"))
