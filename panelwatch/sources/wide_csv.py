"""The raw wide export as CSV: readable records typed, the others set aside.

Fields may hold line breaks inside quotes, so a file is read by one task; a
large export should come as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwatch.functions import nan_to_null
from panelwatch.sources.tables import wide_schema

RAW = "raw_record"
#: How the export is written.  An empty field is NULL, a quoted empty one is an empty text.
FORMAT = {"header": True, "quote": '"', "escape": '"', "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssX",
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: No field holds this text, so that only unquoted empty fields become NULL.
NO_TEXT = "\u0000"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the CSV files in ``path``; ``raw_record`` has the text
    of those that can't be read: a stamp or measure that doesn't parse, or
    another number of fields than the header's.  Blanks around header names
    are dropped.  A job should store the result before it splits it."""
    reader = spark.read.options(**FORMAT).option("multiLine", True)
    names = [c.strip() for c in reader.csv(path).columns]
    schema = T.StructType(wide_schema(names).fields + [T.StructField(RAW, T.StringType())])
    rows = reader.options(nullValue=NO_TEXT, emptyValue="", mode="PERMISSIVE", columnNameOfCorruptRecord=RAW,
                          columnPruning=False).schema(schema).csv(path)
    measures = [f.name for f in schema if f.dataType == T.DoubleType()]
    return rows.withColumns({c: nan_to_null(F.col(f"`{c}`")) for c in measures})


def write_records(wide: DataFrame, path: str) -> None:
    """Write a wide table as the export's CSV; NULL and NaN measures are empty."""
    measures = [f.name for f in wide.schema if f.dataType == T.DoubleType()]
    wide.withColumns({c: nan_to_null(F.col(f"`{c}`")) for c in measures}) \
        .write.options(**FORMAT).option("emptyValue", '""').csv(path)
