"""Sequential statistics per series without per-row Python.

* Trailing moments over a fixed number of rows are put together from two
  neighbouring blocks of that many rows: running moments from a block's start
  and from its end.  That takes O(n) per series instead of Spark's O(n*w)
  sliding-frame recomputation, and a spike is forgotten with its window
  because nothing is ever subtracted.
* Two-sided CUSUM uses the Lindley identity
  ``S_i = C_i - min(C_0..C_i)`` with ``C`` a running sum, so the recursion
  ``S_i = max(0, S_{i-1} + y_i)`` becomes two running aggregates.
* The EWMA recursion is evaluated block-wise: inside a block of B rows the
  weights ``(1-a)^-(offset)`` stay below ~1e18, and the previous block enters
  as one carried total; older blocks weigh less than 1e-18 and vanish in
  double precision.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwatch.functions import series_order

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def trailing_moments(df: DataFrame, col: str, width: int, *, order=("ts",),
                     prefix: str = "m", exclude_current: bool = False,
                     sample: bool = True, extra: tuple[str, ...] = ()) -> DataFrame:
    """Add ``{prefix}_n``, ``{prefix}_mean`` and ``{prefix}_std`` of the non-NULL
    values of ``col`` over the ``width`` rows ending at the current row (or at
    the row before it when ``exclude_current``).  ``sample`` picks the n-1
    denominator, else the population one.  Empty windows give NULL."""
    w = series_order(*order, extra=extra)
    i, block, part, suffix, both = (f"__{prefix}_{n}" for n in ("i", "block", "part", "suffix", "both"))
    x = F.col(col)
    moments = lambda over: F.struct(F.count(x).over(over).alias("n"), F.avg(x).over(over).alias("mean"),
                                    (F.var_pop(x).over(over) * F.count(x).over(over)).alias("m2"))
    in_block = Window.partitionBy("series_id", *extra, block)
    df = df.withColumn(i, F.row_number().over(w) - 1).withColumn(block, F.floor(F.col(i) / width))
    df = (df.withColumn(suffix, moments(in_block.orderBy(F.desc(i)).rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn(part, moments(in_block.orderBy(i).rowsBetween(Window.unboundedPreceding, 0))))
    # a window is the start of its own block and, unless it fills that, the end of the block before
    end = F.when((F.col(i) + 1) % width != 0, F.lag(suffix, width - 1).over(w))
    df = df.withColumn(suffix, end)
    a, b = F.col(part), F.col(suffix)
    n = a["n"] + b["n"]
    apart = b["mean"] - a["mean"]
    merged = F.struct(n.alias("n"), (a["mean"] + apart * b["n"] / n).alias("mean"),
                      (a["m2"] + b["m2"] + apart * apart * a["n"] * b["n"] / n).alias("m2"))
    df = df.withColumn(both, F.when(F.coalesce(b["n"], F.lit(0)) == 0, a).when(a["n"] == 0, b).otherwise(merged))
    if exclude_current:
        df = df.withColumn(both, F.lag(both).over(w))
    n = F.coalesce(F.col(both)["n"], F.lit(0))
    dof = n - 1 if sample else n
    return (df.withColumn(f"{prefix}_n", n).withColumn(f"{prefix}_mean", F.col(both)["mean"])
              .withColumn(f"{prefix}_std", F.when(dof > 0, F.sqrt(F.col(both)["m2"] / dof)))
              .drop(i, block, part, suffix, both))


def cusum(df: DataFrame, col: str, k: float = 0.5, *, order=("ts",),
          extra: tuple[str, ...] = ()) -> DataFrame:
    """Two-sided CUSUM of ``col`` (NULL as 0): adds ``cusum_plus``,
    ``cusum_minus`` and ``cusum_max``.  The first row of a series is not added
    (both sums start at 0)."""
    w = series_order(*order, extra=extra)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    first = F.row_number().over(w) == 1
    x = F.coalesce(F.col(col), F.lit(0.0))
    df = (df.withColumn("__yp", F.when(first, 0.0).otherwise(x - k))
            .withColumn("__ym", F.when(first, 0.0).otherwise(-x - k)))
    df = (df.withColumn("__cp", F.sum("__yp").over(run))
            .withColumn("__cm", F.sum("__ym").over(run)))
    df = (df.withColumn("cusum_plus",
                        F.greatest(F.col("__cp") - F.least(F.min("__cp").over(run), F.lit(0.0)),
                                   F.lit(0.0)))
            .withColumn("cusum_minus",
                        F.greatest(F.col("__cm") - F.least(F.min("__cm").over(run), F.lit(0.0)),
                                   F.lit(0.0))))
    return (df.withColumn("cusum_max", F.greatest("cusum_plus", "cusum_minus"))
              .drop("__yp", "__ym", "__cp", "__cm"))


def ewma_block(alpha: float) -> int:
    """Rows per block so that (1-alpha)^B < 1e-18."""
    return max(1, math.ceil(math.log(1e-18) / math.log(1.0 - alpha)))


def ewma(df: DataFrame, col: str, alpha: float, out: str = "ewma", *,
         order=("ts",), extra: tuple[str, ...] = ()) -> DataFrame:
    """Exponentially weighted mean ``m_0 = x_0``, ``m_i = a x_i + (1-a) m_{i-1}``
    over the rows of each series in order (``col`` must be non-NULL)."""
    beta = 1.0 - alpha
    bsize = ewma_block(alpha)
    w = series_order(*order, extra=extra)
    i = F.row_number().over(w) - 1
    df = df.withColumn("__i", i)
    blk = F.floor(F.col("__i") / bsize)
    off = F.col("__i") - blk * bsize
    b = F.when(F.col("__i") == 0, F.col(col)).otherwise(F.col(col) * alpha)
    df = (df.withColumn("__blk", blk).withColumn("__off", off)
            .withColumn("__g", F.pow(F.lit(beta), -F.col("__off")) * b))
    wb = Window.partitionBy("series_id", *extra, "__blk").orderBy(*order)
    df = (df.withColumn("__q", F.sum("__g").over(
              wb.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("__qend", F.when(
                F.lead("__i").over(wb).isNull(), F.col("__q"))))
    carry = F.last("__qend", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    carry = F.when(F.col("__blk") > 0, carry * math.pow(beta, bsize)).otherwise(0.0)
    df = df.withColumn("__carry", F.coalesce(carry, F.lit(0.0)))
    return (df.withColumn(out, F.pow(F.lit(beta), F.col("__off"))
                          * (F.col("__q") + F.col("__carry")))
              .drop("__i", "__blk", "__off", "__g", "__q", "__qend", "__carry"))


def rolling_quantile(df: DataFrame, col: str, q: float, width: int, out: str,
                     order: str = "ts", least: int | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Add ``out``: the ``q`` quantile (linear interpolation between order
    statistics) of ``col`` over the ``width`` rows ending at each row of a
    series; NULL until ``least`` (default ``width``) rows exist.

    Spark's sliding-frame ``percentile`` re-sorts the whole frame for every
    row (O(n * w log w)); here each series' rows go through one pandas rolling
    quantile, which keeps the window sorted (O(n log w)).  A group is one
    series' rows of this table, so its size is bounded by that series' span.
    """
    schema = T.StructType(list(df.schema.fields) + [T.StructField(out, T.DoubleType())])
    names = schema.fieldNames()

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="stable")
        vals = pdf[col].astype(float)
        pdf[out] = vals.rolling(width, min_periods=least or width).quantile(q, interpolation="linear")
        return pdf[names]

    return df.groupBy("series_id", *extra).applyInPandas(per_series, schema)
