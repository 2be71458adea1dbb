"""Near-duplicate documents by SimHash fingerprints.

A fingerprint keeps, bit by bit, the majority of the hashes of a text's word
shingles.  Fingerprints that differ in a few bits agree in whole blocks of
bits, so close ones meet by joining on blocks and are then verified by their
Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from panelwatch.llm.components import connected_components
from panelwatch.llm.tables import free_name, read_table
from panelwatch.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: A block shared by more fingerprints than this is linked without forming pairs.
PAIRED_BLOCK = 64


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one UTF-8 text, as a signed integer.

    A-Z are lower-cased, words end at ASCII white space.  A text shorter than
    one shingle is hashed whole; one without words (or NULL) has 0.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    grams = [b" ".join(tokens)] if len(tokens) < words else \
        map(b" ".join, zip(*(tokens[i:] for i in range(words))))
    hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint`` of a text column."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, words) for t in texts], dtype="int64")
    return of(text.cast("binary"))


def _block_masks(max_bits: int) -> list[int]:
    """Signed masks of two out of ``max_bits + 2`` blocks of bits.  Differing
    bits touch ``max_bits`` blocks at most, so two blocks always agree."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    return [int(np.array(x | y, np.uint64).view(np.int64)) for x, y in combinations(blocks, 2)]


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints at ``max_bits`` or fewer
    differing bits; ``prints`` has one column of distinct fingerprints.

    Members of a block shared by few are compared pair by pair.  A block
    shared by many would give a square of pairs, so its members are linked to
    the least one among those that agree after changing one bit (for two bits)
    or ignoring one (for one bit): all that meet there are close, hence the
    links join the same fingerprints, in proportion to their number.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    fp = F.col(prints.columns[0])
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    blocks = prints.select(fp.alias("a"), F.posexplode(
        F.array(*[fp.bitwiseAND(F.lit(m)) for m in _block_masks(max_bits)])).alias("block", "bits"))
    blocks = materialize(blocks)
    shared = blocks.groupBy("block", "bits").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(blocks.join(shared, ["block", "bits"]))
    few = shared.where(F.col("n") <= PAIRED_BLOCK).drop("n")
    pairs = few.join(few.withColumnRenamed("a", "b"), ["block", "bits"]) \
        .where((F.col("a") < F.col("b")) & close).select("a", "b")
    many = shared.where(F.col("n") > PAIRED_BLOCK).select("a").distinct()
    bits = F.explode(F.array(*[F.lit(int(np.array(1 << i, np.uint64).view(np.int64))) for i in range(64)]))
    if max_bits == 2:
        meet = many.select("a", bits.alias("bit")).select("a", F.lit(0).alias("bit"), F.col("a").bitwiseXOR(F.col("bit")).alias("to"))
        meet = meet.union(many.select("a", F.lit(0), F.col("a")))
    else:
        meet = many.select("a", bits.alias("bit")).select("a", "bit", F.col("a").bitwiseAND(F.bitwise_not("bit")).alias("to"))
    least = meet.groupBy("bit", "to").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = meet.join(least, ["bit", "to"]).where((F.col("a") != F.col("b")) & close).select("a", "b")
    return pairs.union(stars).distinct()


def with_roots(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``nodes``, one row per fingerprint ``fp``, with the ``root`` of its component."""
    roots = connected_components(close_fingerprints(nodes.select("fp"), max_bits))
    return nodes.join(roots, nodes.fp == roots.node, "left") \
        .select(*[nodes[c] for c in nodes.columns], F.coalesce("root", "fp").alias("root"))


def near_duplicate_classes(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents are linked when their fingerprints differ in ``max_bits`` or
    fewer bits; component_id is the smallest doc_id reachable over links.
    Equal fingerprints are one node, so copies cost nothing.  Repeated rows stay
    repeated; a NULL doc_id is kept and never names a component unless all its
    members lack an id; an empty table gives an empty result.
    """
    prints = materialize(docs.select("doc_id", fingerprint_column(F.col("text"), words).alias("fp")))
    nodes = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("least")))
    rooted = with_roots(nodes, max_bits)
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = rooted.join(names, "root").select("fp", "component_id")
    return prints.join(classes, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of every near-duplicate component: the one with
    the smallest doc_id, and of different texts under that id the one with the
    smallest hash.  Rows without an id stay only where their component has no other."""
    key = free_name(docs, "text_hash")
    hashed = docs.withColumn(key, F.xxhash64("text"))
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col(key).alias("hash"))
    prints = hashed.select(fingerprint_column(F.col("text"), words).alias("fp"), rank.alias("first"))
    nodes = materialize(prints.groupBy("fp").agg(F.min("first").alias("first")))
    kept = with_roots(nodes, max_bits).groupBy("root").agg(F.min("first").alias("first")).select("first.id", "first.hash")
    return hashed.join(kept, hashed["doc_id"].eqNullSafe(kept["id"]) & (hashed[key] == kept["hash"]), "left_semi") \
        .dropDuplicates(["doc_id", key]).select(docs.columns)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
