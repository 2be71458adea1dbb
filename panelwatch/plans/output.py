"""Where the jobs put their tables.

A job function takes an output folder and writes every table it produces;
the query form of a job writes into a fresh folder under the session's
shared checkpoint folder and returns its main table read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelwatch.session import run_dir
from panelwatch.sources.sinks import read_back, write_by_series, write_json, write_table


def fresh(spark: SparkSession, job: str) -> str:
    """A new output folder for one run of ``job``."""
    return run_dir(spark, job)


def keep_by_series(spark: SparkSession, df: DataFrame, out: str, name: str,
                   *more_keys: str, rows: int = 0) -> DataFrame:
    """Write ``df`` under ``out/name`` partitioned by series (and
    ``more_keys``) and return the written table."""
    path = os.path.join(out, name)
    write_by_series(df, path, *more_keys, rows=rows)
    return read_back(spark, df, path)


def keep_table(spark: SparkSession, df: DataFrame, out: str, name: str) -> DataFrame:
    path = os.path.join(out, name)
    write_table(df, path)
    return read_back(spark, df, path)


def keep_json(spark: SparkSession, df: DataFrame, out: str, name: str) -> DataFrame:
    path = os.path.join(out, name)
    write_json(df, path)
    return read_back(spark, df, path, "json")
