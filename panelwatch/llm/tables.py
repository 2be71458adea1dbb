"""Reading corpus tables, and small helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Bytes of all texts that a model is fitted on, at most.
TRAINING_BYTES = 1 << 25


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``, through Spark's reader so any store works."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, wish: str) -> str:
    """``wish``, prefixed until no column of ``df`` has that name (any case)."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish = f"_{wish}"
    return wish


def id_remainder(doc_id: str | Column, n: int) -> Column:
    """crc32 of the id written as text, modulo ``n``: the split of rows into
    training and held-out parts.  A missing id counts as the empty text."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % n


def training_rows(df: DataFrame, rows: int, key: str = "doc_id", text: str | None = None,
                  labels: DataFrame | None = None) -> DataFrame:
    """Rows of the ``rows`` ids of ``df`` that have the smallest hash: a bounded
    sample that stays the same however the table is partitioned.

    ``labels``, with one row an id, limits the sample to its ids and adds its
    columns.  An id whose ``text`` would take the sample over ``TRAINING_BYTES``
    is passed over.  Ids are chosen from ids, labels and lengths alone; the other
    columns are read for the chosen ones and never shuffled."""
    size = free_name(df, "size")
    ids = df.select(key, (F.octet_length(text) if text else F.lit(0)).alias(size))
    ids = ids if labels is None else ids.join(labels, key)
    chosen, total = {}, 0
    for r in ids.orderBy(F.xxhash64(F.lit(17), key), key).limit(rows).collect():
        if r[key] not in chosen and total + (r[size] or 0) <= TRAINING_BYTES:
            chosen[r[key]], total = r, total + (r[size] or 0)
    few = df.sparkSession.createDataFrame(list(chosen.values()), ids.schema).drop(size)
    return df.join(F.broadcast(few), key).limit(2 * rows)
