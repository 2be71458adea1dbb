"""CSV import of the wide export: texts stay exact, unreadable records are set aside."""

from pyspark.sql import functions as F

from panelwatch.plans.wide import csv_import_job

# made-up records: three readable ones, then a bad stamp, a bad measure, a missing and an extra field
RECORDS = [
    '2024-01-01T00:00:00Z," a ""quoted"", text\nin two lines ",1.5,',
    '2024-01-01T01:00:00Z,"",,2.0',
    '2024-01-01T02:00:00Z,,NaN,0.1',
    'yesterday,x,1.0,2.0',
    '2024-01-01T03:00:00Z,x,many,2.0',
    '2024-01-01T04:00:00Z,x,1.0',
    '2024-01-01T05:00:00Z,x,1.0,2.0,3.0',
]


def test_import_keeps_texts_and_sets_unreadable_records_aside(spark, tmp_path):
    source = tmp_path / "export"
    source.mkdir()
    header = "utc_timestamp, cet_cest_timestamp ,bal_load_actual_tso, bal_solar_generation_actual"
    (source / "part.csv").write_text("\n".join([header, *RECORDS]) + "\n")
    rows = csv_import_job(spark, str(source), str(tmp_path / "out"))
    assert rows.columns == [c.strip() for c in header.split(",")]
    got = rows.orderBy("utc_timestamp").withColumn("utc_timestamp", F.hour("utc_timestamp")).collect()
    assert [tuple(r) for r in got] == [
        (0, ' a "quoted", text\nin two lines ', 1.5, None), (1, "", None, 2.0), (2, None, None, 0.1)]
    aside = [r[0].strip() for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()]
    assert sorted(aside) == sorted(RECORDS[3:])
