"""The report job: everything known about each catalogued series in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwatch.functions import series_order
from panelwatch.operators import anomaly as N
from panelwatch.operators import sarima as A
from panelwatch.operators import splits as S
from panelwatch.plans import classify, diagnose, forecast, inputs, metrics
from panelwatch.session import materialize
from panelwatch.sources import read_table


def top_anomalies(rows: DataFrame, n: int = 10) -> DataFrame:
    """Per series the ``n`` hours of largest |z|, ties to the earlier hour."""
    rank = F.row_number().over(series_order(F.abs("z").desc(), "ts"))
    top = rows.where("z IS NOT NULL").select("series_id", "ts", "z", rank.alias("rank")).where(F.col("rank") <= n)
    found = F.array_sort(F.collect_list(F.struct("rank", "ts", "z")))
    return top.groupBy("series_id").agg(
        F.transform(found, lambda a: F.struct(a["ts"].alias("ts"), a["z"].alias("z"))).alias("top_anomalies"))


def series_report(spark: SparkSession, base: str) -> DataFrame:
    """Differencing and model order, dev and test scores, top anomalies,
    detector quality and effect of updates of every catalogued series.

    The clean table, the split rows and the anomaly rows are stored once, as most parts read them."""
    clean = materialize(inputs.clean(spark, base))
    rows = materialize(S.split_positions(inputs.whole_series(spark, base, clean).select("series_id", "ts", "load")))
    anomalies = materialize(N.anomaly_rows(inputs.forecast_rows(spark, base, "backtest", clean)).select("series_id", "ts", "z"))
    reviewed = materialize(classify.reviewed_scores(spark, base, anomalies))
    order = F.format_string("(%d,%d,%d)(%d,%d,%d)%d", "p", "d", "q", "sp", "sd", "sq", "s")
    score = lambda split, m: F.max(F.when(F.col("split") == split, F.col(m))).alias(f"{split}_{m}")
    scores = metrics.evaluation_of(spark, base, rows).where("model = 'backtest'").groupBy("series_id").agg(
        *[score(split, m) for split in ("dev", "test") for m in ("mase", "coverage_80")])
    updates = metrics.update_before_after(spark, base).select("series_id", *[
        F.col(f"{a}_{when}_mean").alias(f"{b}_{when}")
        for a, b in (("mase", "mase"), ("cov", "coverage")) for when in ("before", "after")])
    parts = [
        diagnose.advice_of(rows).select("series_id", "d", "sd"),
        A.mark_selected(forecast.order_grid_of(rows)).where("selected").select("series_id", order.alias("chosen_order")),
        scores,
        top_anomalies(anomalies),
        classify.pr_auc_of(reviewed).select("series_id", "pr_auc"),
        classify.f1_of(reviewed).select("series_id", "f1"),
        updates,
    ]
    out = read_table(spark, base, "series_catalog").select("series_id", "display_name")
    for part in parts:
        out = out.join(part, "series_id", "left")
    none = F.array().cast(out.schema["top_anomalies"].dataType)
    return out.withColumn("top_anomalies", F.coalesce("top_anomalies", none))
