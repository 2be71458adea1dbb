"""Compressing vectors into short codes, one small number for each part.

Vectors become integers and are cut into equal parts.  Each part position has a
codebook, improved in rounds: every part goes to its nearest entry, then entries
move to the mean of their parts.  The search for the nearest entry works with
pivots that never change: a part's distances to them are computed once and
stored.  Together with the pivots' distances to the entries they bound every
distance from below (triangle inequality), so entries are tried in the order of
their bounds until no other can be nearer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from panelwatch.llm.tables import read_table
from panelwatch.session import materialize

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Integer steps to one; components count as at most ``LARGEST`` steps, so that squares fit 64 bits.
SCALE, LARGEST = 256, 1 << 28
PIVOTS = 4
#: Distances are stored in single precision; bounds give way by this share.
SLACK = 1e-6
#: Rows that share a label are dealt over so many keys where the label's total is joined to them.
SPREAD = 64


def pivots_of(book: np.ndarray, wanted: int = PIVOTS) -> np.ndarray:
    """Entries of ``book`` that lie far from each other, the first one leading."""
    chosen = [0]
    away = np.full(len(book), np.inf)
    while len(chosen) < min(wanted, len(book)):
        away = np.minimum(away, ((book - book[chosen[-1]]).astype(float) ** 2).sum(1))
        chosen.append(int(away.argmax()))
    return book[chosen]


def distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """(rows of ``x``, pivots): Euclidean distances, rounded."""
    return np.sqrt(((x[:, None] - pivots[None]).astype(float) ** 2).sum(2)).astype(np.float32)


def nearest(x: np.ndarray, to_pivots: np.ndarray, book: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each row's nearest entry of ``book``, ties to the lower one, and its exact squared distance."""
    entries = distances(book, pivots)
    bound = np.zeros((len(x), len(book)), np.float32)
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(to_pivots[:, p, None] - entries[None, :, p]), out=bound)
    bound -= SLACK * (to_pivots.max(1)[:, None] + entries.max())
    np.maximum(bound, 0, out=bound)
    best, at = np.full(len(x), np.iinfo(np.int64).max), np.zeros(len(x), np.int64)
    rows = np.arange(len(x))
    while len(rows):
        entry = bound.argmin(1)
        least = bound[np.arange(len(rows)), entry].astype(float)
        open_ = least ** 2 <= best[rows]  # an equally near entry may have a lower index
        if not open_.all():
            rows, entry, bound = rows[open_], entry[open_], bound[open_]
        exact = ((x[rows] - book[entry]) ** 2).sum(1)
        better = (exact < best[rows]) | (exact == best[rows]) & (entry < at[rows])
        best[rows[better]], at[rows[better]] = exact[better], entry[better]
        bound[np.arange(len(rows)), entry] = np.inf
    return at, best


def _integers(vectors: pa.Array, width: int) -> np.ndarray:
    """(rows, parts, width of a part): scaled components rounded down; missing ones at the end are 0."""
    size = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < size[:, None]] = np.floor(np.clip(flat.astype(float) * SCALE, -LARGEST, LARGEST))
    return out.astype(np.int64).reshape(len(vectors), PARTS, -1)


def _measure(batches: Iterator[pa.RecordBatch], pivots: list[np.ndarray], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = _integers(batch.column("embedding"), width)
        far = np.stack([distances(x[:, p], pivots[p]) for p in range(PARTS)], 1)
        rows = lambda a: pa.array([r.tobytes() for r in a], pa.binary())
        yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "label": batch.column("label"),
                                          "parts": rows(x.astype(np.int32)), "to_pivots": rows(far)})


def _assigned(batch: pa.RecordBatch, books: np.ndarray, pivots: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of a batch, and the nearest entry and squared distance of each."""
    read = lambda name, kind, shape: np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(shape)
    x = read("parts", np.int32, (len(batch), PARTS, books.shape[2])).astype(np.int64)
    far = read("to_pivots", np.float32, (len(batch), PARTS, len(pivots[0])))
    found = [nearest(x[:, p], far[:, p], books[p], pivots[p]) for p in range(PARTS)]
    return x, np.stack([a for a, _ in found], 1), np.stack([d for _, d in found], 1)


def _sum(batches: Iterator[pa.RecordBatch], books: np.ndarray, pivots: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Number of parts at every entry, and the sum of each of their components."""
    count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
    for batch in batches:
        x, entry, _ = _assigned(batch, books, pivots)
        part = np.broadcast_to(np.arange(PARTS), entry.shape)
        np.add.at(count, (part, entry), 1)
        np.add.at(total, (part, entry), x)
    yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "n": np.repeat(count.ravel(), books.shape[2]), "total": total.ravel()})


def _encode(batches: Iterator[pa.RecordBatch], books: np.ndarray, pivots: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, entry, away = _assigned(batch, books, pivots)
        yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "label": batch.column("label"),
                                          "code": [r.tobytes().hex() for r in entry.astype(np.uint8)], "error": away.sum(1)})


def vector_codes(table: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Codes of the vectors of ``table`` (vec_id, embedding, label), and the codebooks.

    The frame has vec_id, label, code (two hex digits a part) and error (squared
    distance to the vector that the code stands for).  Rows whose vector is NULL
    or has missing or non-finite components are left out.  Codebooks start from the smallest
    ids; repeated rows count each.  Shorter vectors are filled up with zeros.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = table.where(fine).select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    id_type, label_type = (kept.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(ENTRIES).select("embedding").collect()
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-longest // PARTS)) * PARTS
    if not first:
        return kept.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((PARTS, 0, 1), np.int64)
    books = _integers(pa.array([r[0] for r in first], pa.list_(pa.float64())), width).transpose(1, 0, 2).copy()
    pivots = [pivots_of(b) for b in books]
    measured = materialize(kept.mapInArrow(partial(_measure, pivots=pivots, width=width),
                                           f"vec_id {id_type}, label {label_type}, parts binary, to_pivots binary"))
    for _ in range(ROUNDS):
        sums = measured.mapInArrow(partial(_sum, books=books, pivots=pivots), "place long, n long, total long")
        flat = books.reshape(-1).copy()
        for place, n, total in sums.groupBy("place").agg(F.sum("n"), F.sum("total")).collect():  # one row per component of an entry
            if n:
                flat[place] = total // n
        books = flat.reshape(books.shape)
    return measured.mapInArrow(partial(_encode, books=books, pivots=pivots),
                               f"vec_id {id_type}, label {label_type}, code string, error long"), books


def with_label_error(codes: DataFrame) -> DataFrame:
    """``codes`` with the error summed over all rows of the same label, NULL being one.
    Labels may be many, and one may hold most rows: its rows meet copies of its total."""
    codes = materialize(codes)
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    totals = totals.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    mine = F.pmod(F.xxhash64("vec_id", "code"), F.lit(SPREAD)).cast("int")
    return codes.withColumn("mine", mine).join(totals, F.col("label").eqNullSafe(F.col("of")) & (F.col("mine") == F.col("copy"))) \
        .drop("of", "copy", "mine")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, the error of its label, and a checksum
    of the codebooks.  A table without usable vectors gives no rows."""
    codes, books = vector_codes(read_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return with_label_error(codes).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
