"""Writers for the tables the jobs produce.

Per-series tables are written partitioned by ``series_id`` (and optionally
further keys) so that a reader of one series prunes every other directory.
Rows are dealt by series first, so that one task writes all of a series and
its directory holds one file.  ``max_records`` bounds the
file size of a long series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwatch.session import dealt_by_size

MAX_RECORDS_PER_FILE = 5_000_000


def write_by_series(df: DataFrame, path: str, *more_keys: str, fmt: str = "parquet",
                    mode: str = "overwrite", max_records: int = MAX_RECORDS_PER_FILE, rows: int = 0) -> None:
    """Write ``df`` as one directory per series (and per ``more_keys``).  ``rows``, the
    size of a large table, keeps the tasks small."""
    writer = (dealt_by_size(df.repartition("series_id"), rows, "series_id").write.mode(mode).format(fmt).option("maxRecordsPerFile", max_records)
              .partitionBy("series_id", *more_keys))
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write an unpartitioned table (summaries, reports, samples)."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a flat document of metrics, one JSON object per row."""
    df.write.mode(mode).json(path)


def read_back(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table written from ``df`` with ``df``'s own schema and column
    order (partition columns included)."""
    return spark.read.schema(df.schema).format(fmt).load(path).select(*df.columns)
