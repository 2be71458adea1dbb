"""Drawing documents that look like a target collection, by importance resampling.

Runs of one to three words are hashed into buckets.  How much more often a
bucket occurs in the target than in the corpus gives its gain; a document weighs
the sum of its features' gains, and a seeded Gumbel noise on top turns taking the
highest scores into drawing without replacement in proportion to the weights.

Features are hashed with CRC-32 many at a time.  The checksum is linear: a byte
contributes a value that depends only on its distance from the feature's end, so
a feature's checksum is the XOR of table entries and a constant for its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelwatch.llm.tables import read_table
from panelwatch.session import materialize

BUCKETS, LONGEST_RUN, SEED = 10_000, 3, 42
#: Documents with fewer words are never drawn; of the others, this percentage is.
LEAST_WORDS, DRAWN_PERCENT = 20, 5
#: Bytes of a feature looked up in one go; longer ones are folded block by block.
BLOCK = 64
#: Text bytes turned into features, and feature bytes looked up, at a time.
PART_BYTES, LOOKED_UP = 1 << 20, 1 << 21

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: What a byte adds to a checksum, by its distance from the end.
ADDS = np.array([[crc32(bytes([b]) + bytes(d)) ^ crc32(bytes(d + 1)) for b in range(256)] for d in range(BLOCK)], np.uint32)
BY_LENGTH = np.array([crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)


def checksums(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of every span of ``data``; spans may overlap and are not empty."""
    blocks = -(-length // BLOCK)
    first = np.cumsum(blocks) - blocks
    # a span's first block may be short, the others are full
    size = np.full(int(blocks.sum()), BLOCK)
    size[first] = length - (blocks - 1) * BLOCK
    place = np.repeat(start + length - blocks * BLOCK, blocks) + (np.arange(len(size)) - np.repeat(first, blocks)) * BLOCK
    place += BLOCK - size
    adds = np.empty(len(size), np.uint32)
    total, a = np.cumsum(size), 0
    while a < len(size):
        b = max(a + 1, int(np.searchsorted(total, total[a] + LOOKED_UP)))
        n = size[a:b]
        ends = np.cumsum(n)
        step = np.arange(ends[-1])
        at = np.repeat(place[a:b] - (ends - n), n) + step
        from_end = np.repeat(ends - 1, n) - step
        adds[a:b] = np.bitwise_xor.reduceat(ADDS.reshape(-1)[from_end * 256 + data[at]], ends - n)
        a = b
    out = adds[first]
    long = np.flatnonzero(blocks > 1)
    long = long[np.argsort(-blocks[long], kind="stable")]
    for n in range(1, int(blocks[long[0]]) if len(long) else 0):
        now = long[:np.searchsorted(-blocks[long], -n)]  # spans with a further block
        so_far = out[now]
        moved = [ADDS[BLOCK - 1 - k][so_far >> 8 * k & 255] for k in range(4)]
        out[now] = moved[0] ^ moved[1] ^ moved[2] ^ moved[3] ^ adds[first[now] + n]
    constant = BY_LENGTH[np.minimum(length, BLOCK)]
    if len(long):
        sizes, which = np.unique(length[long], return_inverse=True)
        constant[long] = np.array([crc32(bytes(n)) for n in sizes.tolist()], np.uint32)[which]
    return out ^ constant


def text_features(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of texts lying one after another in ``data``, each up to its place in
    ``ends``: the number of words of each, and the text and bucket of every feature."""
    data = LOWER[data]
    inside = np.append(IN_WORD[data], False)
    fresh, last = inside[:-1].copy(), inside[:-1].copy()
    fresh[1:] &= ~inside[:-2]
    last &= ~inside[1:]
    edges = ends[(ends > 0) & (ends < len(data))]
    fresh[edges] |= inside[edges]
    last[edges - 1] |= inside[edges - 1]
    start, stop = np.flatnonzero(fresh), np.flatnonzero(last) + 1
    text = np.searchsorted(ends, start, side="right")
    length = stop - start
    # the words alone, one space after each
    spaced = np.full(int(length.sum()) + len(length), 32, np.uint8)
    spaced[np.arange(int(length.sum())) + np.repeat(np.arange(len(length)), length)] = data[inside[:-1]]
    start = np.cumsum(length) - length + np.arange(len(length))
    stop = start + length
    of, bucket = [], []
    for n in range(LONGEST_RUN):  # runs stay within a text
        same = text[:len(text) - n] == text[n:]
        a, b = start[:len(start) - n][same], stop[n:][same]
        of.append(text[n:][same])
        bucket.append(checksums(spaced, a, b - a) % BUCKETS)
    return np.bincount(text, minlength=len(ends)), np.concatenate(of), np.concatenate(bucket)


def _parts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and ends of the texts of an Arrow column, NULL as empty, a bounded number of bytes (or one text) at a time."""
    if not len(texts):
        return
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    a = 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(ends, ends[a] + PART_BYTES, side="right")) - 1)
        yield data[ends[a]:ends[b]], ends[a + 1:b + 1] - ends[a]
        a = b


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for data, ends in _parts(batch.column(0)):
            counts += np.bincount(text_features(data, ends)[2], minlength=BUCKETS)
    yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "n": counts})


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of the ``text`` column fall in each bucket, over all rows."""
    counts = np.zeros(BUCKETS, np.int64)
    for r in texts.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").sum("n").collect():
        counts[r[0]] = r[1]
    return counts


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandfold logarithm, rounded down, of how much more often each bucket
    occurs in the target than in the corpus, every bucket counted once more than seen."""
    share = (target + 1.0) * (corpus.sum() + float(BUCKETS)) / ((corpus + 1.0) * (target.sum() + float(BUCKETS)))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def _weigh(batches: Iterator[pa.RecordBatch], gain: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [np.zeros((3, 0), np.int64)]
        for data, ends in _parts(batch.column("text")):
            words, of, bucket = text_features(data, ends)
            rows.append(np.stack([words, np.bincount(of, minlength=len(ends)),
                                  np.bincount(of, gain[bucket], len(ends)).astype(np.int64)]))
        words, features, weight = np.concatenate(rows, axis=1)
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_words": words, "n_features": features, "weight": weight})


def noise(doc_id: Column, seed: int = SEED) -> Column:
    """Thousandfold Gumbel noise, rounded down, that depends on the id and seed alone; a missing id counts as the empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))


def numbered(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """``df`` with every row's number from 1 on in the given order.

    The sorted rows are stored once, numbered within their range; the ranges'
    sizes, one number each, then say how many rows come before."""
    placed = materialize(df.orderBy(*order).withColumn(name, F.monotonically_increasing_id()))
    part = F.shiftright(name, 33)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    before = dict(zip([p for p, _ in sizes], np.cumsum([0] + [n for _, n in sizes]).tolist()))
    ahead = df.sparkSession.createDataFrame(list(before.items()), "_part long, _ahead long")
    row = F.col(name).bitwiseAND((1 << 33) - 1)
    return placed.join(ahead, part == F.col("_part")).withColumn(name, row + F.col("_ahead") + 1).drop("_part", "_ahead")


def resampled(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every row of ``docs``; ``rank``
    is set for the ``percent`` of the long enough ones that are drawn to look like ``target``.

    Both have a ``text`` column.  NULL and empty texts have no features and weight
    0.  Ties in score go to the smaller id; repeated rows are drawn one by one."""
    gain = gains(bucket_counts(target), bucket_counts(docs))
    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", "text").mapInArrow(partial(_weigh, gain=gain), f"doc_id {kind}, n_words long, n_features long, weight long")
    scored = materialize(weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)))
    enough = F.col("n_words") >= LEAST_WORDS
    drawn = scored.where(enough).count() * percent // 100
    place = numbered(scored, "rank", enough.desc(), F.desc("score"), F.asc_nulls_last("doc_id"))
    return place.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def document_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank in the draw of every document, with the benchmark
    texts as target.  An empty table of documents gives no rows."""
    return resampled(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
