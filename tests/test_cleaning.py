"""Cleaning queries against independent DuckDB formulations and their laws."""

from pyspark.sql import functions as F

from panelwatch.operators import cleaning as C
from panelwatch.plans import cleaning as P
from panelwatch.plans import inputs as I
from tests.conftest import check_against_sql, duck, to_pandas


def test_reading_dedupe_matches_sql(spark, sf01):
    check_against_sql(P.reading_dedupe(spark, sf01), sf01, C.READING_DEDUPE_SQL,
                      ["series_id", "ts"])


def test_reading_dedupe_odd_rows_and_idempotence(spark, odd):
    got = P.reading_dedupe(spark, odd)
    check_against_sql(got, odd, C.READING_DEDUPE_SQL, ["series_id", "ts"])
    raw = spark.read.parquet(f"{odd}/meter_readings.parquet")
    hours = raw.select("series_id", F.date_trunc("hour", "ts")).distinct().count()
    assert got.count() == hours
    again = C.dedupe_readings(got.withColumn("reading_id", F.lit(0).cast("long")))
    assert again.count() == got.count()
    assert again.select(*C.CLEAN_COLUMNS).exceptAll(got.select(*C.CLEAN_COLUMNS)).count() == 0


def test_series_profile(spark, sf01):
    check_against_sql(P.series_profile(spark, sf01), sf01, P.SERIES_PROFILE_SQL, ["series_id"])


def test_cadence_report_and_law(spark, odd):
    got = P.cadence_report(spark, odd)
    check_against_sql(got, odd, P.CADENCE_REPORT_SQL, ["series_id"])
    span = duck(odd).execute(
        "SELECT series_id, (epoch(max(date_trunc('hour', ts))) - epoch(min(date_trunc('hour', ts))))/3600 + 1 AS h "
        "FROM meter_readings GROUP BY 1").df().set_index("series_id")["h"]
    pdf = to_pandas(got).set_index("series_id")
    assert ((pdf.n_hours + pdf.missing_hours) == span.loc[pdf.index]).all()


def test_densify_hourly(spark, sf01):
    got = P.densify_hourly(spark, sf01)
    check_against_sql(got, sf01, P.DENSIFY_HOURLY_SQL, ["series_id", "ts"])
    assert got.where("observed").count() == P.reading_dedupe(spark, sf01).count()


def test_mean_imputation(spark, odd):
    got = P.mean_imputation(spark, odd)
    check_against_sql(got, odd, P.MEAN_IMPUTATION_SQL, ["series_id", "ts"])
    assert got.where("wind IS NULL OR solar IS NULL OR load IS NULL").count() == 0


def test_thinning_and_last_rows(spark, sf01):
    check_against_sql(P.series_thinning(spark, sf01), sf01, P.SERIES_THINNING_SQL,
                      ["series_id", "ts"])
    check_against_sql(P.last_rows_per_series(spark, sf01), sf01, P.LAST_ROWS_SQL,
                      ["series_id", "ts"])


def test_late_row_report(spark, odd):
    check_against_sql(P.late_row_report(spark, odd), odd, P.LATE_ROW_REPORT_SQL, ["series_id"])


def test_columns_that_nobody_reads_are_not_moved(spark, sf01):
    loads = I.clean(spark, sf01).select("series_id", "ts", "load")
    plan = loads._jdf.queryExecution().optimizedPlan().toString()
    read = next(line for line in plan.splitlines() if "Project" in line and "reading_id" in line)
    assert "load" in read and "wind" not in read and "zone_code" not in read
