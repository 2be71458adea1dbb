"""Sequential statistics of sequences too long for one task.

A window over one series puts all of its rows into one task.  Here a sequence
is numbered without that, then cut into blocks of a fixed number of rows.  Each
block also holds the rows just before it, as many as a trailing window needs,
so windows inside a block give what they would give over the whole sequence.
Sums that never forget (CUSUM) continue from one small row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwatch.functions import series_order
from panelwatch.session import dealt_by_size, materialize, tasks_for

#: Rows of a block, besides those it repeats: about seven years of hours.
BLOCK_ROWS = 65536


def in_blocks(df: DataFrame, order: tuple[str, ...], before: int, rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows of each ``series_id`` with ``position`` (from 0, in ``order``, which
    must tell rows apart) and ``block``.  The last ``before`` rows of a block
    stand in the next one as well, marked ``repeated``.

    Ranges of (series, order) spread a hot series over many tasks; only the
    ranges' row counts are added up along a series."""
    if before > rows:
        raise ValueError("a block must hold the rows that the next one repeats")
    stored = materialize(df)
    total = stored.count()
    ranges = max(tasks_for(total), df.sparkSession.sparkContext.defaultParallelism)
    spread = materialize(stored.repartitionByRange(ranges, "series_id", *order).withColumn("__range", F.spark_partition_id()))
    counts = spread.groupBy(F.col("series_id").alias("__id"), F.col("__range").alias("__r")).agg(F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("__id").orderBy("__r")) - F.col("n")
    starts = counts.select("__id", "__r", earlier.alias("__start"))
    row = F.row_number().over(series_order(*order, extra=("__range",))) - 1
    numbered = (dealt_by_size(spread, total, "series_id", "__range").withColumn("__row", row)
                .join(starts, F.col("series_id").eqNullSafe(F.col("__id")) & (F.col("__range") == F.col("__r")))
                .withColumn("position", F.col("__start") + F.col("__row")))
    own = F.floor(F.col("position") / rows)
    blocks = F.when(F.col("position") % rows >= rows - before, F.array(own, own + 1)).otherwise(F.array(own))
    cut = (numbered.withColumn("block", F.explode(blocks)).withColumn("repeated", F.col("block") != own)
           .drop("__range", "__id", "__r", "__start", "__row"))
    return dealt_by_size(cut, 2 * total, "series_id", "block")  # as some tasks get several blocks


def cusum_of_blocks(blocks: DataFrame, col: str, k: float = 0.5) -> DataFrame:
    """``rolling.cusum`` of whole sequences, from their blocks without repeated rows.

    With ``L`` the running sum inside a block and ``s`` the statistic at the end
    of the block before, the statistic is ``L - min(-s, least L so far)``."""
    inside = series_order("position", extra=("block",)).rowsBetween(Window.unboundedPreceding, 0)
    x = F.coalesce(F.col(col), F.lit(0.0))
    for side, up in (("plus", x), ("minus", -x)):
        blocks = blocks.withColumn(f"__{side}", F.sum(F.when(F.col("position") == 0, 0.0).otherwise(up - k)).over(inside))
        blocks = blocks.withColumn(f"__{side}_least", F.min(f"__{side}").over(inside))
    blocks = materialize(blocks)
    ends = blocks.groupBy(F.col("series_id").alias("__id"), F.col("block").alias("__b")).agg(*[
        part for side in ("plus", "minus") for part in (
            F.max_by(f"__{side}", "position").alias(f"{side}_total"), F.min(f"__{side}").alias(f"{side}_least"))])
    past = Window.partitionBy("__id").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)

    for side in ("plus", "minus"):
        before = F.coalesce(F.sum(f"{side}_total").over(past), F.lit(0.0))
        ends = ends.withColumn(f"__{side}_sum", before).withColumn(f"__{side}_low", before + F.col(f"{side}_least"))
        least = F.least(F.min(f"__{side}_low").over(past), F.lit(0.0))
        ends = ends.withColumn(f"__{side}_start", F.col(f"__{side}_sum") - least)
    starts = ends.select("__id", "__b", "__plus_start", "__minus_start")

    def statistic(side: str) -> Column:
        return F.col(f"__{side}") - F.least(F.col(f"__{side}_least"), -F.col(f"__{side}_start"))

    return (blocks.join(starts, F.col("series_id").eqNullSafe(F.col("__id")) & (F.col("block") == F.col("__b")))
            .withColumn("cusum_plus", statistic("plus")).withColumn("cusum_minus", statistic("minus"))
            .withColumn("cusum_max", F.greatest("cusum_plus", "cusum_minus"))
            .drop("__id", "__b", *[f"__{side}{part}" for side in ("plus", "minus") for part in ("", "_least", "_start")]))
